"""Parquet source tables, read with their declared schemas."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from barlytics.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return posixpath.join(base.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))

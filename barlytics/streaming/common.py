"""Pieces shared by the streaming jobs."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from barlytics.operators.bars import micros_between

EPOCH = "1970-01-01 00:00:00"


def event_time(ts: str | Column) -> Column:
    """A TIMESTAMP for watermarks from a zone-less time, independent of the session zone.

    Watermarks need TIMESTAMP; the zone-less wall-clock time is read as UTC
    through its microseconds since the epoch.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(micros_between(F.lit(EPOCH).cast("timestamp_ntz"), t))


def _stream_path(spark: SparkSession, path: str) -> str:
    """A folder streams as is; a single file is named through a one-name glob,
    since the file source expects a folder or a pattern."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        parent, name = posixpath.split(path.rstrip("/"))
        return posixpath.join(parent, "{" + name + "}")
    return path


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` (or one Parquet file) read as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(spark, path))


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

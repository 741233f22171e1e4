"""Writers: partitioned tables, per-series CSV folders and atomically replaced tables.

* Partitioned writes use dynamic partition overwrite, so rewriting replaces
  only the partitions (series) present in the data being written.
* Per-series CSV folders hold one file each, in time order. Rows move to the
  series' task once, and not at all where the plan has clustered them already.
* Versioned tables give readers the old or the new table, never a mix:
  each write goes to a fresh version folder, and readers take the newest
  version whose write committed (Spark's ``_SUCCESS`` marker).
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

TIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def in_ranges(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Rows as :func:`write_partitioned` lays them out; unchanged without ``order_by``."""
    keys = [*partition_by, *order_by]
    return df.repartitionByRange(*[F.col(k) for k in keys]).sortWithinPartitions(*keys) if order_by else df


# Partitions of a table whose series share them. Each is one folder, however many series there are.
SERIES_PARTITIONS = 256


def write_series_versioned(df: DataFrame, path: str, keys: Sequence[str], ts: str) -> str:
    """Write ``df`` as a new version of the table at ``path``, partitioned by series, and return its folder.

    A series lies in one partition, the column ``series_partition`` (a hash of ``keys``),
    sorted by ``keys`` and ``ts``.  So a reader of one series skips nearly all files and
    row groups, while the number of files does not grow with the number of series.
    """
    part = F.pmod(F.xxhash64(*keys), F.lit(SERIES_PARTITIONS)).cast("int")
    placed = df.withColumn("series_partition", part).repartition("series_partition")
    return write_versioned(placed.sortWithinPartitions("series_partition", *keys, ts), path, ["series_partition"])


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], order_by: Sequence[str] = (),
                      fmt: str = "parquet") -> None:
    """Write ``df`` under ``path`` partitioned by ``partition_by``, replacing only the
    partitions present in ``df``.

    With ``order_by``, rows are first range-partitioned by (partition
    columns, order columns) and sorted: each partition folder gets a few
    files holding consecutive ranges (good min / max statistics for later
    range filters), and a very large partition is split over several tasks
    instead of one.  Without it, every task would write a file into every
    partition it holds.
    """
    df = in_ranges(df, partition_by, order_by)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).format(fmt).save(path))


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with a declared schema (partition columns included),
    so partition values keep their text exactly."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def write_series_csv(df: DataFrame, path: str, keys: Sequence[str], ts: str, columns: Sequence[str],
                     clustered: bool = False) -> None:
    """One CSV folder per series under ``path``: header row, UTF-8, rows in time order.

    ``columns`` are written in the given order (the series keys go into the
    folder names).  Rewriting replaces only the series written.  ``clustered``
    says that each series lies in one partition, as windows over the series leave it.
    """
    placed = df if clustered else df.repartition(*keys)
    out = placed.sortWithinPartitions(*keys, ts).select(*keys, *columns)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .option("header", True).option("encoding", "UTF-8")
        .option("timestampNTZFormat", TIME_TEXT_FORMAT)
        .partitionBy(*keys).csv(path))


def read_series_csv(spark: SparkSession, path: str, keys_schema: T.StructType, columns_schema: T.StructType) -> DataFrame:
    """Read per-series CSV folders back with declared types; empty values are NULL."""
    schema = T.StructType(list(columns_schema.fields) + list(keys_schema.fields))
    return (spark.read.schema(schema).option("header", True).option("basePath", path)
            .option("encoding", "UTF-8").csv(path))


def _versions(spark: SparkSession, path: str) -> list[int]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            if fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def _all_versions(spark: SparkSession, path: str) -> list[int]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(int(st.getPath().getName()[2:]) for st in fs.listStatus(p)
                  if st.getPath().getName().startswith("v=") and st.getPath().getName()[2:].isdigit())


def current_version_path(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version of a versioned table, or None."""
    versions = _versions(spark, path)
    return posixpath.join(path, f"v={versions[-1]}") if versions else None


def write_versioned(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of the table at ``path`` and return its folder.

    The version becomes visible to :func:`read_versioned` only once the
    write has committed, so readers see the old table or the new one.
    """
    spark = df.sparkSession
    taken = _all_versions(spark, path)
    target = posixpath.join(path, f"v={(taken[-1] + 1) if taken else 1}")
    # Not as a dynamic overwrite, which leaves no mark of success.
    df.write.mode("errorifexists").partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static").parquet(target)
    return target


def read_versioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The newest committed version of a versioned table, or None when there is none."""
    current = current_version_path(spark, path)
    return spark.read.schema(schema).parquet(current) if current else None

"""Session helpers: where shared output goes, and a session for local use."""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must persist something (exports, merged stores, saved state,
    streaming checkpoints) write below this folder, never to a machine-local
    temporary folder.  The setting is read from the session; it is an error
    to run such a job without it.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write into the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(posixpath.join(shared_dir(spark), "lineage"))


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for ``job`` run over the tables in ``source``.

    The folder depends on the input location so that runs over different
    inputs never mix, while a rerun over the same input rewrites in place.
    """
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return posixpath.join(shared_dir(spark), "barlytics", job, tag)


def local_session(app: str = "barlytics", cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark

"""Session helpers: a tuned SparkSession builder and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in the package relies on: UTC session time, adaptive execution with
# partition coalescing and skew-join splitting, and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    # Listing a table with many partition folders runs one task per folder by default (up to
    # 10,000); a bounded fan-out lists just as fast without flooding the scheduler.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(
    app_name: str = "tierflow",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a SparkSession with the package defaults, extra ``conf`` taking precedence."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs put staged table states, stream checkpoints and lineage cuts below it, so it must be
    storage every executor can reach (HDFS, object storage), never a machine-local folder.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return folder.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str = "tierflow") -> str:
    """A fresh, uniquely named folder below :func:`shared_dir` for one run."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"

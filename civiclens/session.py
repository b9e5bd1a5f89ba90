"""Session settings the jobs are tuned for.

The library never changes settings of a session it is given.  This helper is
for command-line runs and tests that start their own session.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def _launched_by_spark_submit() -> bool:
    """True when this Python process was started by spark-submit, which hands it a
    gateway to a JVM that already knows the cluster's master."""
    return "PYSPARK_GATEWAY_PORT" in os.environ


def build_session(
    master: str | None = None,
    app_name: str = "civiclens",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Start (or reuse) a session with adaptive execution, UTC calendar fields and a
    RocksDB state store for the streaming jobs (their de-duplication state keeps
    one entry per request or crime row, so it must be able to live on disk).

    ``master`` None keeps the master given to spark-submit (a builder master
    would override it and run everything on the submitting machine); a plain
    Python process without spark-submit runs locally on all cores.
    ``shuffle_partitions`` None keeps the session's setting (on a cluster, a
    generous count that adaptive execution coalesces; a small fixed count
    would cap every shuffle's parallelism, since adaptive execution only
    merges partitions).
    """
    if master is None and not _launched_by_spark_submit():
        master = "local[*]"
    b = SparkSession.builder
    if master is not None:
        b = b.master(master)
    b = (
        b.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.ansi.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if shuffle_partitions is not None:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark

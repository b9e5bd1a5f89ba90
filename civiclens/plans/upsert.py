"""Merging published request versions into a current-state table, batch by batch.

Request versions arrive as a sequence of batches (for example one per
publication of the open-data feed).  Each batch's newest version per request
is appended to a change log as one committed entry
(``civiclens.streaming.sink.BatchLog``), so merging a batch costs work in
proportion to the batch, not to the whole table.  The current state is the
version with the greatest updated_at per request over the log: a version
replaces the stored one only when it is newer, and merging a batch twice, or
an older version, changes nothing.  Each call ends by compacting the state into
a committed snapshot.  Batches have names; those merged by an earlier call are
skipped, so new batches can be merged at any time, and a call that was stopped
carries on where it was.  A batch that died half-way is simply merged again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civiclens.functions.expressions import norm_name
from civiclens.operators.core import latest_per_key
from civiclens.sources.sinks import output_dir
from civiclens.streaming.sink import BatchLog, latest_view

STATE_COLUMNS = ["request_id", "updated_at", "closed_at", "status", "service_name", "agency", "community"]
STATE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("updated_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()), T.StructField("status", T.StringType()),
    T.StructField("service_name", T.StringType()), T.StructField("agency", T.StringType()),
    T.StructField("community", T.StringType()),
])


def last_committed_batch(log: BatchLog) -> int:
    commits = log.committed()
    if commits is None:
        return 0
    row = commits.agg(F.max("batch_id").alias("b")).collect()[0]
    return int(row["b"] or 0)


def current_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """Newest version per request over every committed batch of the change log."""
    rows = BatchLog(spark, f"{state_dir}/log", STATE_SCHEMA).read()
    return latest_view(rows, ["request_id"], ["updated_at"], STATE_COLUMNS)


def batch_state_rows(batch: DataFrame) -> DataFrame:
    """A batch of raw request versions as state rows: community name normalized,
    one row per request (its newest version in the batch)."""
    rows = batch.select(*STATE_COLUMNS).withColumn("community", norm_name("community"))
    return latest_per_key(rows, "request_id", "updated_at", STATE_COLUMNS)


def merged_batches(spark: SparkSession, state_dir: str) -> set[str]:
    """Names of the batches that the state holds."""
    try:
        rows = spark.read.schema("name string").json(f"{state_dir}/merged").collect()  # one short row per batch
    except AnalysisException:
        return set()
    return {r["name"] for r in rows}


def merge_batches(spark: SparkSession, batches: Mapping[str, DataFrame], state_dir: str) -> DataFrame:
    """Merge raw request-version ``batches``, by name, into the state in ``state_dir``; returns the state.

    Batches whose names are already merged are skipped.
    """
    log = BatchLog(spark, f"{state_dir}/log", STATE_SCHEMA)
    done, last = merged_batches(spark, state_dir), last_committed_batch(log)
    for name in [n for n in batches if n not in done]:
        last += 1
        log.write(batch_state_rows(batches[name]), last)
        spark.createDataFrame([(name,)], "name string").coalesce(1).write.mode("append").json(f"{state_dir}/merged")
    log.compact(["request_id"], ["updated_at"])
    snapshot = log.snapshot()
    return snapshot[0].select(*STATE_COLUMNS) if snapshot else current_state(spark, state_dir)


def upsert_requests(
    spark: SparkSession, batches: Mapping[str, DataFrame], run_id: str, out_dir: str | None = None
) -> DataFrame:
    """Merge ``batches`` (by name) into the current-state table of run ``run_id``.

    The state lives in ``<out_dir>/request_state/<run_id>`` (``out_dir``
    defaults to the session's shared checkpoint folder), so later calls with
    the same run id add to it.
    """
    return merge_batches(spark, batches, output_dir(spark, out_dir, "request_state", run_id))

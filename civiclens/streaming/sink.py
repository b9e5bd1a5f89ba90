"""An exactly-once, append-only sink for ``foreachBatch`` and batch merges.

Each micro-batch (or merge step) is written to its own attempt folder and
then recorded in a ``_commits`` log with its batch id.  Structured Streaming
replays a batch id with the same data after a failure, so when a batch id has
several committed attempts they hold the same rows and readers take exactly
one of them.  Nothing is deleted or overwritten, so a stop at any point leaves
the sink readable and a restart neither loses nor doubles a batch.

Keyed tables are read as the newest row per key over the log
(``latest_view``), which turns the log into an upserted table.  ``compact``
commits that view as a snapshot that records the last batch it covers; later
reads take the snapshot plus the batches after it, so reading the table costs
work in proportion to the table and the new batches, not to the whole history.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civiclens.sources.sinks import commit_table, committed_record

_COMMIT_SCHEMA = "batch_id long, path string, committed_ns long"
SNAPSHOT = "_snapshot"


class BatchLog:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> str:
        attempt = f"{self.path}/batch={int(batch_id)}/attempt={uuid.uuid4().hex[:12]}"
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(attempt)
        df.sparkSession.createDataFrame(
            [(int(batch_id), attempt, time.time_ns())], _COMMIT_SCHEMA
        ).coalesce(1).write.mode("append").json(f"{self.path}/_commits")
        return attempt

    def committed(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.path}/_commits")
        except AnalysisException:
            return None

    def _with_batch(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField("batch_id", T.LongType())])

    def snapshot(self) -> tuple[DataFrame, int] | None:
        """The newest committed snapshot (rows with ``batch_id``) and the last batch it covers."""
        record = committed_record(self.spark, f"{self.path}/{SNAPSHOT}", ("upto",))
        if record is None:
            return None
        return self.spark.read.schema(self._with_batch()).parquet(record["path"]), int(record["upto"])

    def read(self, upto: int | None = None) -> DataFrame:
        """Rows of every committed batch, one attempt per batch id, with ``batch_id``.

        Attempts that were never committed (a batch that died mid-write) are
        skipped by the semi-join with the commit log.  With a snapshot, its rows
        stand for the batches it covers and only later batches are read.
        ``upto`` leaves out batches after that id.
        """
        log = self.committed()
        if log is None:
            return self.spark.createDataFrame([], self.schema).withColumn("batch_id", F.lit(None).cast("long"))
        snap = self.snapshot()
        if snap is not None:
            log = log.filter(F.col("batch_id") > snap[1])
        if upto is not None:
            log = log.filter(F.col("batch_id") <= upto)
        picks = log.groupBy("batch_id").agg(F.min("path").alias("path")).select(
            F.col("batch_id").alias("batch"), F.regexp_extract("path", "attempt=([^/]+)$", 1).alias("attempt")
        )
        full = T.StructType(
            list(self.schema.fields)
            + [T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())]
        )
        rows = self.spark.read.schema(full).option("basePath", self.path).parquet(self.path)
        kept = rows.join(picks, ["batch", "attempt"], "left_semi")
        kept = kept.withColumnRenamed("batch", "batch_id").drop("attempt")
        return kept if snap is None else snap[0].unionByName(kept)

    def compact(self, key: Sequence[str], order: Sequence[str]) -> None:
        """Commit the newest row per ``key`` (by ``order``) over all committed batches as a snapshot.

        Nothing is deleted: a compaction that dies half-way is never read, and
        the batches stay in place for a later compaction or an audit.
        """
        log = self.committed()
        if log is None:
            return
        upto = log.agg(F.max("batch_id").alias("b")).collect()[0]["b"]
        snap = self.snapshot()
        if upto is None or (snap is not None and snap[1] >= upto):
            return
        view = latest_view(self.read(upto=int(upto)), key, order, [*self.schema.fieldNames(), "batch_id"])
        commit_table(view, f"{self.path}/{SNAPSHOT}", info={"upto": str(int(upto))})


def latest_view(rows: DataFrame, key: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Newest row per ``key`` by the ``order`` columns (compared left to right)."""
    keys = list(key)
    payload = [c for c in cols if c not in keys]
    ordering = F.struct(*order)
    out = rows.groupBy(*keys).agg(F.max_by(F.struct(*payload), ordering).alias("_v"))
    return out.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in payload]).select(*cols)

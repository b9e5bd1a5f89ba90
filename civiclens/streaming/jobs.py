"""Structured Streaming jobs over the request feed and the crime statistics feed.

Each job reads its raw table folder as a file stream (new Parquet files are
new data, in any order and any batch sizes), keeps its state in Spark's
checkpointed state store, and writes every micro-batch through ``foreachBatch``
into an exactly-once ``BatchLog``.  The current table is the newest row per key
over that log; each run ends by compacting the log into a snapshot, so reading
the table does not scan every micro-batch ever written.  Restarting a job from
its checkpoint resumes after the last committed micro-batch; a replayed batch
carries the same rows and is read once.

No watermark is set: rows may arrive after any delay and are never dropped,
so de-duplication state keeps one entry per key (Spark's RocksDB state store
keeps that on local disk with checkpointed snapshots).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civiclens.functions.expressions import norm_name, whole_rate
from civiclens.plans.inputs import population_by_year
from civiclens.plans.tables import YEARS
from civiclens.sources.raw import table_path
from civiclens.sources.schemas import CRIME_STATS, SERVICE_REQUESTS
from civiclens.sources.sinks import output_dir, run_tag
from civiclens.streaming.sink import BatchLog, latest_view


# Files read per micro-batch by the registered jobs: bounds the state-store and
# sink work of one micro-batch (about 100 GB at 128 MB files) while keeping the
# number of micro-batches, each with its own commit, small on a large feed.
FILES_PER_BATCH = 1000


def stream_dirs(spark: SparkSession, name: str, source: str, out_dir: str | None) -> tuple[str, str]:
    """Checkpoint and sink folders of a job; stable per source so a re-run resumes."""
    tag = run_tag(name, source)
    base = output_dir(spark, out_dir, "streams", name, tag)
    return f"{base}/checkpoint", f"{base}/sink"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def read_feed(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    """Stream the Parquet files of ``source``: a folder that receives new files,
    or a single file (streamed from its folder through a name filter)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = source.rstrip("/")
    if not _is_dir(spark, path):
        parent, _, name = path.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
        path = parent
    return reader.parquet(path)


def run_to_end(stream: DataFrame, sink, checkpoint: str, output_mode: str, name: str) -> None:
    """Run a streaming query until all currently available input is processed."""
    q = (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ---------------------------------------------------------------- latest request state

REQUEST_STATE = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("updated_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()), T.StructField("status", T.StringType()),
    T.StructField("service_name", T.StringType()), T.StructField("agency", T.StringType()),
    T.StructField("community", T.StringType()),
])


def latest_requests_stream(
    spark: SparkSession, source: str, checkpoint: str, sink_dir: str, files_per_batch: int | None = None
) -> None:
    """Apply every arriving request version to the current-state sink."""
    log = BatchLog(spark, sink_dir, REQUEST_STATE)
    feed = read_feed(spark, source, SERVICE_REQUESTS, files_per_batch).select(
        *[c for c in REQUEST_STATE.fieldNames()]
    ).withColumn("community", norm_name("community"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        newest = latest_view(batch, ["request_id"], ["updated_at"], REQUEST_STATE.fieldNames())
        log.write(newest, batch_id)

    run_to_end(feed, sink, checkpoint, "append", "latest_requests")


def request_state_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The upserted current state: newest version per request over the sink log."""
    rows = BatchLog(spark, sink_dir, REQUEST_STATE).read()
    return latest_view(rows, ["request_id"], ["updated_at"], REQUEST_STATE.fieldNames())


def stream_service_requests_latest(
    spark: SparkSession, root: str, out_dir: str | None = None, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Latest state of every request maintained from the request feed."""
    source = table_path(root, "service_requests")
    checkpoint, sink_dir = stream_dirs(spark, "service_requests_latest", source, out_dir)
    latest_requests_stream(spark, source, checkpoint, sink_dir, files_per_batch)
    BatchLog(spark, sink_dir, REQUEST_STATE).compact(["request_id"], ["updated_at"])
    return request_state_table(spark, sink_dir)


# ---------------------------------------------------------------- yearly crime rates

RATE_ROWS = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("community", T.StringType()),
    T.StructField("incident_count", T.LongType()), T.StructField("population", T.LongType()),
    T.StructField("crime_rate", T.LongType()),
])


def yearly_rates_stream(
    spark: SparkSession, source: str, population: DataFrame, checkpoint: str, sink_dir: str,
    years: Sequence[int] = YEARS, files_per_batch: int | None = None,
) -> None:
    """Keep per-(community, year) counts current; each batch upserts the changed keys.

    Repeated stat_ids are dropped by a streaming de-duplication whose state
    spans batches, then counts are a streaming aggregate in update mode; the
    static population is joined to the changed keys only.
    """
    log = BatchLog(spark, sink_dir, RATE_ROWS)
    feed = read_feed(spark, source, CRIME_STATS, files_per_batch).select(
        "stat_id", norm_name("community").alias("community"), F.col("crime_year").alias("year"), "crime_count"
    ).filter(F.col("community").isNotNull() & F.col("year").isin(list(years)))
    counts = feed.dropDuplicates(["stat_id"]).groupBy("community", "year").agg(
        F.sum("crime_count").alias("incident_count")
    )
    pop = population.select("community", "year", "population")

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(pop, ["community", "year"], "inner").select(
            F.col("year").cast("int").alias("year"), "community", "incident_count", "population",
            whole_rate("incident_count", "population").alias("crime_rate"),
        )
        log.write(rows, batch_id)

    run_to_end(counts, sink, checkpoint, "update", "yearly_crime_rates")


def stream_yearly_crime_rates(
    spark: SparkSession, root: str, out_dir: str | None = None, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Yearly crime rates kept current from the crime statistics feed."""
    source = table_path(root, "crime_stats")
    checkpoint, sink_dir = stream_dirs(spark, "yearly_crime_rates", source, out_dir)
    yearly_rates_stream(spark, source, population_by_year(spark, root, years=YEARS), checkpoint, sink_dir,
                        files_per_batch=files_per_batch)
    log = BatchLog(spark, sink_dir, RATE_ROWS)
    log.compact(["community", "year"], ["batch_id"])
    return latest_view(log.read(), ["community", "year"], ["batch_id"], RATE_ROWS.fieldNames())


# ---------------------------------------------------------------- hourly request counts

FIRST_VERSIONS = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("earliness", T.LongType()),
    T.StructField("requested_at", T.TimestampType()), T.StructField("community", T.StringType()),
])


def first_versions_stream(
    spark: SparkSession, source: str, checkpoint: str, sink_dir: str, files_per_batch: int | None = None
) -> None:
    """Keep the first published version of each request, whenever it arrives.

    ``earliness`` is greater the smaller a version's updated_at is, so the first version wins in the log.
    """
    log = BatchLog(spark, sink_dir, FIRST_VERSIONS)
    feed = read_feed(spark, source, SERVICE_REQUESTS, files_per_batch).select(
        "request_id", (-F.unix_micros("updated_at")).alias("earliness"), "requested_at", norm_name("community").alias("community")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write(latest_view(batch, ["request_id"], ["earliness"], FIRST_VERSIONS.fieldNames()), batch_id)

    run_to_end(feed, sink, checkpoint, "append", "hourly_request_counts")


def hourly_totals(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Requests per aligned hour and community; each counts where its first version puts it."""
    rows = BatchLog(spark, sink_dir, FIRST_VERSIONS).read()
    first = latest_view(rows, ["request_id"], ["earliness"], FIRST_VERSIONS.fieldNames())
    return first.groupBy(F.window("requested_at", "1 hour").alias("w"), "community").agg(
        F.count(F.lit(1)).alias("requests")
    ).select(F.col("w.start").alias("window_start"), "community", "requests")


def stream_hourly_request_counts(
    spark: SparkSession, root: str, out_dir: str | None = None, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """New requests per community in aligned one-hour windows from the request feed."""
    source = table_path(root, "service_requests")
    checkpoint, sink_dir = stream_dirs(spark, "hourly_first_versions", source, out_dir)
    first_versions_stream(spark, source, checkpoint, sink_dir, files_per_batch)
    BatchLog(spark, sink_dir, FIRST_VERSIONS).compact(["request_id"], ["earliness"])
    return hourly_totals(spark, sink_dir)


# ---------------------------------------------------------------- open requests per agency

OPEN_STATE = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("updated_at", T.TimestampType()),
    T.StructField("agency", T.StringType()), T.StructField("is_open", T.BooleanType()),
])


def open_requests_stream(
    spark: SparkSession, source: str, checkpoint: str, sink_dir: str, files_per_batch: int | None = None
) -> None:
    """Keep each request's agency and whether it is open, from the versions that arrive."""
    log = BatchLog(spark, sink_dir, OPEN_STATE)
    feed = read_feed(spark, source, SERVICE_REQUESTS, files_per_batch).select(
        "request_id", "updated_at", "agency", F.col("closed_at").isNull().alias("is_open")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write(latest_view(batch, ["request_id"], ["updated_at"], OPEN_STATE.fieldNames()), batch_id)

    run_to_end(feed, sink, checkpoint, "append", "open_requests_by_agency")


def agency_totals(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Open and total requests per agency; a request counts for the agency of its newest version."""
    rows = BatchLog(spark, sink_dir, OPEN_STATE).read()
    return latest_view(rows, ["request_id"], ["updated_at"], OPEN_STATE.fieldNames()).groupBy("agency").agg(
        F.count_if("is_open").alias("open_requests"), F.count(F.lit(1)).alias("total_requests")
    )


def stream_open_requests_by_agency(
    spark: SparkSession, root: str, out_dir: str | None = None, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Currently open and total requests per agency maintained from the request feed."""
    source = table_path(root, "service_requests")
    checkpoint, sink_dir = stream_dirs(spark, "open_requests_per_agency", source, out_dir)
    open_requests_stream(spark, source, checkpoint, sink_dir, files_per_batch)
    BatchLog(spark, sink_dir, OPEN_STATE).compact(["request_id"], ["updated_at"])
    return agency_totals(spark, sink_dir)

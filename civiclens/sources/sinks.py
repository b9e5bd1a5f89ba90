"""Writing derived tables with all-or-nothing commits.

A table lives in its own folder.  Every write goes to a fresh attempt folder
inside it; only after Spark has committed the attempt is a one-line record
appended to the folder's ``_commits`` log.  Readers follow the newest record,
so a write that dies half-way is never seen and never has to be cleaned up,
and a re-run can tell finished outputs from unfinished ones.  Nothing is ever
deleted or overwritten in place, which makes the scheme safe on object stores
and on clusters that lose executors mid-write.

Output folders default to a sub-folder of the session's
``spark.checkpoint.dir``, the shared folder a cluster names for durable
intermediate data.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for durable intermediate data.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local-mode session without one gets a fresh scratch folder; a cluster
    session must name shared storage, since a machine-local folder would not
    survive the loss of that machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError(
            "spark.checkpoint.dir is not set; pass an output folder explicitly "
            "or start the session with spark.checkpoint.dir on shared storage"
        )
    return path.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` (eager, lineage cut) into the session's shared checkpoint folder.

    Resolves the folder first (see ``shared_dir``), so a session without one
    fails with a clear message on a cluster instead of inside Spark.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str, out_dir: str | None = None, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and return the stored rows.

    The folder lies under ``out_dir``, by default in the session's shared checkpoint
    folder.  Reading the table back cuts the lineage, so later steps neither repeat the
    work nor depend on shuffle files of executors that may be gone.

    Parquet gathers at least 100 rows before it looks at their size, reads them back together, and keeps the smallest and
    largest values until a file ends.  For rows of megabytes ``rows_at_once`` sets how many a task holds in memory.
    """
    path = f"{output_dir(df.sparkSession, out_dir, 'intermediate', name)}-{new_attempt_id()}"
    options = {"parquet.block.row.count.limit": rows_at_once, "parquet.column.statistics.enabled": False} if rows_at_once else {}
    df.write.options(compression="zstd", **options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_dir(spark: SparkSession, out_dir: str | None, *parts: str) -> str:
    base = out_dir.rstrip("/") if out_dir else f"{shared_dir(spark)}/civiclens"
    return "/".join([base, *parts])


def run_tag(*parts: str) -> str:
    """Stable name for a resumable run: the same inputs and library version give the same
    folder, so a second call resumes the first; a new library version starts afresh."""
    from civiclens import __version__

    return hashlib.sha1("|".join([__version__, *parts]).encode()).hexdigest()[:12]


def new_attempt_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def commit_table(
    df: DataFrame,
    table_dir: str,
    *,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    info: dict[str, str] | None = None,
    log: bool = True,
) -> str:
    """Write ``df`` as a new committed version of the table in ``table_dir``.

    ``order_by`` writes the files globally sorted (a range shuffle);
    ``cluster_by`` range-partitions on those columns first so that each task
    writes few ``partition_by`` folders with files of even size.  Returns the
    attempt folder that now holds the table.  With ``log=False`` the caller
    records the attempt in its own log (a run manifest) instead.
    """
    spark = df.sparkSession
    attempt = f"{table_dir.rstrip('/')}/v-{new_attempt_id()}"
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    elif cluster_by:
        out = out.repartitionByRange(*cluster_by)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(attempt)
    if not log:
        return attempt
    record = {"path": attempt, "committed_ns": str(time.time_ns())}
    record.update(info or {})
    keys = sorted(record)
    spark.createDataFrame([tuple(record[k] for k in keys)], ", ".join(f"`{k}` string" for k in keys)) \
        .coalesce(1).write.mode("append").json(f"{table_dir.rstrip('/')}/{COMMITS}")
    return attempt


def committed_record(spark: SparkSession, table_dir: str, fields: Sequence[str] = ()) -> dict | None:
    """The newest commit record of the table (``path`` plus the ``info`` ``fields``), or None."""
    names = ["path", "committed_ns", *[f for f in fields if f not in ("path", "committed_ns")]]
    try:
        log = spark.read.schema(", ".join(f"`{n}` string" for n in names)).json(
            f"{table_dir.rstrip('/')}/{COMMITS}"
        )
    except AnalysisException:
        return None
    row = log.orderBy(F.col("committed_ns").cast("decimal(24,0)").desc(), F.col("path").desc()) \
        .limit(1).collect()
    return row[0].asDict() if row else None


def committed_path(spark: SparkSession, table_dir: str) -> str | None:
    """Attempt folder of the newest committed version, or None if there is none."""
    record = committed_record(spark, table_dir)
    return record["path"] if record else None


def read_committed(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = committed_path(spark, table_dir)
    return spark.read.parquet(path) if path else None


def write_and_read(df: DataFrame, table_dir: str, **kwargs) -> DataFrame:
    """Commit ``df`` to ``table_dir`` and return the stored table read back.

    The declared schema is reused for the read, so partition columns come back
    with their original types and the columns in their original order.
    """
    path = commit_table(df, table_dir, **kwargs)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)

"""Exact per-group medians that never gather a group in one task.

A per-group median over a hot group (one service handled by one agency can
hold a large share of all requests) must not be computed by collecting the
group's values into one aggregation buffer.  Instead the values are range
partitioned on (group, value) — so a large group is spread over many tasks in
sorted order — and materialized once with ``checkpoint()`` so that partition
ids and positions are stable.  Each row's rank in its group is then its
position inside its partition plus the number of the group's rows in earlier
partitions, a small table of at most (partitions x groups) rows.  Only the one
or two middle rows of each group are kept and averaged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclens.sources.sinks import checkpointed

_POS_BITS = 33  # monotonically_increasing_id: partition id above, row position below


def exact_group_median(df: DataFrame, group: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Per group: the exact median of the non-NULL ``value`` (mean of the two middle values
    when the count is even).  Groups with no values are absent."""
    g = list(group)
    vals = df.filter(F.col(value).isNotNull()).select(*g, value)
    ranged = checkpointed(vals.repartitionByRange(*g, value).sortWithinPartitions(*g, value))
    ids = ranged.withColumn("_mid", F.monotonically_increasing_id())
    ids = ids.withColumn("_pid", F.shiftright("_mid", _POS_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    )
    runs = ids.groupBy("_pid", *g).agg(
        F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_c")
    )
    per_group = Window.partitionBy(*g).orderBy("_pid")
    runs = runs.withColumn(
        "_before",
        F.coalesce(F.sum("_c").over(per_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).withColumn("_n", F.sum("_c").over(Window.partitionBy(*g)))
    r = runs.select(*[F.col(c).alias(f"_r_{c}") for c in g], F.col("_pid").alias("_r_pid"), "_start", "_before", "_n")
    cond = F.col("_pid") == F.col("_r_pid")
    for c in g:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_r_{c}"))
    ranked = ids.join(r, cond, "inner").withColumn(
        "_rank", F.col("_before") + F.col("_pos") - F.col("_start") + 1
    )
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    middle = ranked.filter((F.col("_rank") == lo) | (F.col("_rank") == hi))
    return middle.groupBy(*g).agg(F.avg(value).alias(out))

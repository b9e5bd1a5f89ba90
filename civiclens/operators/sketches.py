"""Bounded-memory frequency summaries.

``frequent_items`` finds every value holding more than a given share of the
rows with a Misra-Gries summary (Misra and Gries, 1982), which is mergeable
(Agarwal et al., "Mergeable Summaries", 2012).  Each partition folds its
Arrow batches into a summary of at most ``k`` counters — a batch's exact value
counts are merged in and the (k+1)-th largest counter is subtracted from all —
so a task's memory is bounded by ``k`` plus one batch whatever the data size.
The per-partition summaries are then added up by a small grouped aggregate.
Every estimate undercounts by at most N / (k + 1) and never overcounts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civiclens.sources.sinks import checkpointed

_TOTAL = "__rows__"


def _summaries(column: str, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            vals = pdf[column].dropna()
            total += len(vals)
            if vals.empty:
                continue
            counters = counters.add(vals.value_counts(), fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"item": counters.index.astype(str), "count": counters.values.astype("int64")})
        out["is_total"] = False
        out = pd.concat(
            [out, pd.DataFrame({"item": [_TOTAL], "count": [total], "is_total": [True]})],
            ignore_index=True,
        )
        yield out

    return run


def frequent_items(df: DataFrame, column: str, share: float, slack: float) -> DataFrame:
    """Values of ``column`` with more than ``share`` of the non-NULL rows.

    Returns (column, rows) where ``rows`` is an estimate that undercounts by at
    most ``slack`` x N.  Every value above ``share`` is returned; others may be
    returned only if they exceed ``share - slack``.
    """
    k = max(1, math.ceil(1.0 / slack) - 1)
    schema = T.StructType([
        T.StructField("item", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("is_total", T.BooleanType()),
    ])
    parts = df.select(F.col(column).cast("string").alias(column)).mapInPandas(_summaries(column, k), schema)
    # The merged summaries (at most k counters per partition) are checkpointed, so
    # the total and the counters below both read them instead of each re-running
    # the pass over the whole column.
    merged = checkpointed(parts.groupBy("is_total", "item").agg(F.sum("count").alias("rows")))
    total = merged.filter("is_total").select(F.lit(1).alias("_k"), F.col("rows").alias("_n"))
    items = merged.filter(~F.col("is_total")).withColumn("_k", F.lit(1))
    # ``total`` is a single row, so it is broadcast to the (at most k x partitions) counters.
    out = items.join(F.broadcast(total), "_k", "inner").filter(
        F.col("rows") > F.lit(share - slack) * F.col("_n")
    )
    return out.select(F.col("item").alias(column), F.col("rows").cast("bigint").alias("rows"))

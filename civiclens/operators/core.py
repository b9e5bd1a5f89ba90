"""Reusable DataFrame operators of the study, free of domain column names.

Every operator is a function from DataFrames to a DataFrame built only from
built-in Spark operators, so Catalyst can prune, push down and pick the join
strategy.  Operators that rank or pick within a group always aggregate first,
so a window never sees more than one row per (group, item): a community that
holds a large share of the raw rows is reduced by the map-side partial
aggregate before any shuffle on the community alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclens.functions.expressions import pct_change, rate_per_100k, strict_bands


def _cols(x: str | Sequence[str]) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def classify_bands(
    df: DataFrame, col: str, bounds: Sequence[float], labels: Sequence[str], out: str
) -> DataFrame:
    """Add ``out`` labelling ``col`` by open intervals; values on a bound get NULL."""
    return df.withColumn(out, strict_bands(col, bounds, labels))


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: str,
    cols: Sequence[str],
    *,
    version_count: str | None = None,
) -> DataFrame:
    """Keep, per ``key``, the values of the row with the greatest ``order``.

    Implemented as one aggregation on ``key`` (``max_by`` of a struct) with a
    map-side partial step, so it is independent of row order and never gathers
    a group's rows in a window; Spark runs it sort-based because the kept value
    is a struct.  ``version_count`` adds the number of distinct ``order`` values
    seen per key; exact copies of a row count once.  The rows are then dealt by
    ``key`` first, which serves both aggregates with a single shuffle.
    """
    keys = _cols(key)
    payload = [c for c in cols if c not in keys and c != order]
    aggs = [F.max_by(F.struct(order, *payload), order).alias("_latest")]
    if version_count:
        aggs.append(F.count_distinct(order).alias(version_count))
        df = df.repartition(*keys)
    out = df.groupBy(*keys).agg(*aggs)
    names = [*keys, *(c for c in cols if c not in keys)]
    picked = [F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c) for c in names]
    return out.select(*picked, *([version_count] if version_count else []))


def first_per_key(df: DataFrame, key: str, order: str, cols: Sequence[str]) -> DataFrame:
    """Keep, per ``key``, the values of the row with the smallest ``order``; NULL keys dropped."""
    payload = [c for c in cols if c not in (key, order)]
    out = df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.min_by(F.struct(order, *payload), order).alias("_first")
    )
    return out.select(key, *(F.col(f"_first.{c}").alias(c) for c in [order, *payload]))


def per_capita_rate(
    facts: DataFrame,
    population: DataFrame,
    on: str | Sequence[str],
    count: str,
    *,
    population_col: str = "population",
    out: str = "rate",
) -> DataFrame:
    """Attach population on ``on`` (inner join) and add count x 100,000 / population.

    Facts without a population row are dropped; a 0 or NULL population gives a
    NULL rate.  The population side must have one row per key.
    """
    keys = _cols(on)
    pop = population.select(*keys, population_col)
    return facts.join(pop, keys, "inner").withColumn(out, rate_per_100k(count, population_col))


def group_totals(
    df: DataFrame, group: str | Sequence[str], item: str, measure: str | None, value: str
) -> DataFrame:
    """Per (group, item): sum of ``measure``, or the row count when ``measure`` is None."""
    g = _cols(group)
    agg = F.count(F.lit(1)) if measure is None else F.sum(measure)
    return df.groupBy(*g, item).agg(agg.alias(value))


def top_per_group(
    totals: DataFrame, group: str | Sequence[str], value: str
) -> DataFrame:
    """Keep every row tied for its group's largest ``value``.

    ``totals`` holds one row per (group, item).  Rows with a NULL group key or
    a NULL value never win; a NULL item can.  ``rank() = 1`` lets Spark apply a
    group limit before and after the shuffle on the group key.
    """
    g = _cols(group)
    cond = F.col(value).isNotNull()
    for c in g:
        cond = cond & F.col(c).isNotNull()
    w = Window.partitionBy(*g).orderBy(F.col(value).desc())
    return totals.filter(cond).withColumn("_rank", F.rank().over(w)).filter("_rank = 1").drop("_rank")


def segment_winner_totals(
    winners: DataFrame, segment: DataFrame, on: str, item: str, value: str, out: str
) -> DataFrame:
    """Sum each item's ``value`` over only the groups of ``segment`` that it leads."""
    members = segment.select(on).distinct()
    return winners.join(members, on, "inner").groupBy(item).agg(F.sum(value).alias(out))


def period_change(
    df: DataFrame,
    key: str,
    period: str,
    value: str,
    before,
    after,
    *,
    names: tuple[str, str] = ("before", "after"),
    out: str = "change_pct",
) -> DataFrame:
    """Value of ``before`` and ``after`` side by side per key with the % change.

    ``df`` holds at most one row per (key, period).  Keys seen in only one
    period keep a row with NULL on the other side.  As in a full outer join, a
    NULL key never matches: it yields one row per period.  Done as a single
    conditional aggregation, so the input is scanned and shuffled once.
    """
    b_name, a_name = names
    rows = df.filter(F.col(period).isin(before, after))
    null_side = F.when(F.col(key).isNull(), F.col(period))
    out_df = rows.groupBy(F.col(key), null_side.alias("_null_side")).agg(
        F.max(F.when(F.col(period) == F.lit(before), F.col(value))).alias(b_name),
        F.max(F.when(F.col(period) == F.lit(after), F.col(value))).alias(a_name),
    )
    return out_df.select(key, b_name, a_name, pct_change(b_name, a_name).alias(out))


def keyword_counts(
    base: DataFrame,
    facts: DataFrame,
    key: str,
    match: Column,
    out: str,
) -> DataFrame:
    """Per row of ``base``, count the ``facts`` rows of its key where ``match`` holds; 0 if none."""
    counts = facts.filter(match).groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return base.join(counts, key, "left").withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("bigint"))


def fill_month_gaps(rows: DataFrame, key: str, value: str, last: int, carry: bool = False) -> DataFrame:
    """Extend (``key``, month index ``m``, ``value``) rows to every month up to ``last``.

    Each row covers the months from its own to the one before the key's next
    row (or ``last``): the months after it get 0, or the row's value with
    ``carry``.  One window per key over the rows that exist, then an explode,
    so the input is read once and no month spine is joined back.
    """
    nxt = F.lead("m").over(Window.partitionBy(key).orderBy("m"))
    spans = rows.withColumn("_to", F.coalesce(nxt - 1, F.lit(last)))
    out = spans.select(key, F.posexplode(F.sequence(F.col("m"), F.col("_to"))).alias("_i", "_m"), value)
    filled = F.col(value) if carry else F.when(F.col("_i") == 0, F.col(value)).otherwise(F.lit(0))
    return out.select(key, F.col("_m").alias("m"), filled.cast("bigint").alias(value))

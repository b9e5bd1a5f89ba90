"""Hand-sized cases for the reusable operators: bounds, ties, NULLs, zero denominators."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from civiclens.functions.expressions import (
    contains_any,
    equation_text,
    rate_per_100k,
    rate_rounded_2,
    split_types,
    whole_rate,
)
from civiclens.operators.core import (
    classify_bands,
    group_totals,
    keyword_counts,
    latest_per_key,
    period_change,
    segment_winner_totals,
    top_per_group,
)
from civiclens.operators.quantiles import exact_group_median
from civiclens.operators.regression import grouped_linear_fit, linear_fit
from civiclens.operators.sketches import frequent_items
from civiclens.plans.inputs import INCOME_BOUNDS, INCOME_LABELS


def test_income_bands_leave_bounds_and_missing_unlabelled(spark):
    values = [None, -1, 0, 84705, 112016, 1, 84704, 84706, 112015, 112017]
    df = spark.createDataFrame([(v,) for v in values], "median_income bigint")
    out = {r[0]: r[1] for r in classify_bands(df, "median_income", INCOME_BOUNDS, INCOME_LABELS, "band").collect()}
    assert out == {
        None: None, -1: None, 0: None, 84705: None, 112016: None,
        1: "low", 84704: "low", 84706: "medium", 112015: "medium", 112017: "high",
    }


def test_rates_guard_zero_and_overflow(spark):
    df = spark.createDataFrame(
        [(5, 1000), (5, 0), (5, None), (21475, 100000), (1, 40000), (201, 20000000)], "c bigint, p bigint"
    )
    rows = df.select(
        rate_per_100k("c", "p").alias("r"), whole_rate("c", "p").alias("w"), rate_rounded_2("c", "p").alias("r2")
    ).collect()
    assert [r.r for r in rows[:3]] == [500.0, None, None]
    assert rows[3].r == 21475.0
    assert rows[4].r == 2.5 and rows[4].w == 3
    assert math.isclose(rows[5].r, 1.005) and rows[5].r2 == 1.01


def test_top_per_group_keeps_ties_and_drops_null_groups(spark):
    rows = [
        ("A", "x", 3), ("A", "y", 3), ("A", "z", 1),
        ("B", "x", 2), ("B", "y", 5),
        ("C", "x", None), ("C", "y", None),
        ("D", None, 4), ("D", "x", 1),
        (None, "x", 9),
    ]
    df = spark.createDataFrame(rows, "g string, item string, v bigint")
    totals = group_totals(df, "g", "item", "v", "total")
    winners = {(r.g, r.item) for r in top_per_group(totals, "g", "total").collect()}
    assert winners == {("A", "x"), ("A", "y"), ("B", "y"), ("D", None)}
    seg = spark.createDataFrame([("A",), ("B",)], "g string")
    sums = {r.item: r.n for r in segment_winner_totals(
        top_per_group(totals, "g", "total"), seg, "g", "item", "total", "n").collect()}
    assert sums == {"y": 8, "x": 3}


def test_top_per_group_does_not_depend_on_partitioning(spark):
    rows = [(f"g{i % 7}", f"i{i % 5}", (i * 37) % 11) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, item string, v bigint")
    a = top_per_group(group_totals(df, "g", "item", "v", "t"), "g", "t")
    b = top_per_group(group_totals(df.repartition(13), "g", "item", "v", "t"), "g", "t")
    assert sorted(a.collect()) == sorted(b.collect())


def test_period_change_keeps_one_sided_keys_and_null_keys(spark):
    rows = [("A", 1, 4), ("A", 2, 5), ("B", 1, 4), ("B", 2, 2), ("C", 2, 3), ("D", 1, 3),
            ("E", 1, 0), ("E", 2, 7), (None, 1, 1), (None, 2, 2)]
    df = spark.createDataFrame(rows, "k string, p int, v bigint")
    out = sorted(period_change(df, "k", "p", "v", 1, 2).collect(), key=lambda r: (r.k is None, r.k or "", r.before is None))
    got = [(r.k, r.before, r.after, r.change_pct) for r in out]
    assert got == [
        ("A", 4, 5, 25.0), ("B", 4, 2, -50.0), ("C", None, 3, None), ("D", 3, None, None),
        ("E", 0, 7, None), (None, 1, None, None), (None, None, 2, None),
    ]


@pytest.mark.parametrize(
    "pairs,mode,n,slope,intercept,r",
    [
        ([(1, 2), (2, 1), (3, 4), (4, 3)], "pairwise", 4, 0.6, 1.0, 0.6),
        ([(1, 3), (2, 5), (3, 7), (4, None)], "pairwise", 3, 2.0, 1.0, 1.0),
        ([(1, 3), (2, 5), (3, 7), (4, None)], "per_column", 3, 4.8, -7.0, None),
        ([(1, 3), (1, 5)], "pairwise", 2, None, None, None),
        ([(1, 3), (2, 3)], "pairwise", 2, 0.0, 3.0, None),
        ([(1, 3)], "pairwise", 1, None, None, None),
        ([], "pairwise", 0, None, None, None),
    ],
)
def test_linear_fit_degenerate_cases(spark, pairs, mode, n, slope, intercept, r):
    df = spark.createDataFrame(pairs, "x bigint, y bigint")
    row = linear_fit(df, "x", "y", nulls=mode).collect()[0]
    assert row.n == n

    def same(a, b):
        return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, abs_tol=1e-9))

    assert same(row.slope, slope) and same(row.intercept, intercept) and same(row.correlation, r)
    if mode == "per_column" and n == 3:
        assert row.equation == "Y = 4.800000X + -7.000000"
    if slope is None:
        assert row.equation is None


def test_keyword_counts_count_each_row_once_and_fill_zero(spark):
    base = spark.createDataFrame([("A",), ("B",)], "k string")
    facts = spark.createDataFrame(
        [("A", "Liquor Store"), ("A", "ALCOHOL AND CANNABIS"), ("A", "BAKERY"), ("A", None)], "k string, t string"
    )
    out = {r.k: r.n for r in keyword_counts(base, facts, "k", contains_any("t", ["LIQUOR", "ALCOHOL", "CANNABIS"]), "n").collect()}
    assert out == {"A": 2, "B": 0}


def test_split_types_trims_uppercases_and_drops_empty_parts(spark):
    df = spark.createDataFrame([("Liquor Store, food service ,, Liquor Store",), (None,)], "t string")
    assert [r[0] for r in df.select(split_types("t")).collect()] == [
        ["LIQUOR STORE", "FOOD SERVICE", "LIQUOR STORE"], []
    ]


def test_latest_per_key_is_order_independent(spark):
    rows = [(1, 10, "a"), (1, 30, "c"), (1, 20, "b"), (2, 5, "x"), (2, 5, "x")]
    df = spark.createDataFrame(rows, "k long, t long, v string")
    out = latest_per_key(df.repartition(3), "k", "t", ["k", "t", "v"], version_count="n")
    assert sorted(map(tuple, out.collect())) == [(1, 30, "c", 3), (2, 5, "x", 1)]


def test_equation_text_uses_plain_decimals(spark):
    df = spark.createDataFrame([(-0.0001, 2.5)], "s double, i double")
    assert df.select(equation_text("s", "i")).first()[0] == "Y = -0.000100X + 2.500000"


def test_exact_group_median_matches_brute_force(spark):
    # Made-up values for the test: one hot group holding most rows, one odd-sized, one with a NULL key.
    rows = [("hot", float((i * 7919) % 1000)) for i in range(2001)] + [("b", 1.0), ("b", 4.0), ("b", 2.0), ("b", 10.0)] \
        + [(None, 3.0), (None, 5.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r.median for r in exact_group_median(df, ["g"], "v").collect()}
    hot = sorted(v for g, v in rows if g == "hot")
    assert got["hot"] == hot[len(hot) // 2]
    assert got["b"] == 3.0 and got[None] == 4.0 and "c" not in got


def test_frequent_items_never_overcount_and_find_heavy_values(spark):
    # Made-up names: one value with a third of the rows, several mid-sized ones and a long tail.
    rows = [("HOT",)] * 3000 + [(f"MID{i}",) for i in range(5) for _ in range(150)] \
        + [(f"TAIL{i}",) for i in range(5000)] + [(None,)] * 100
    df = spark.createDataFrame(rows, "c string").repartition(4)
    n = 3000 + 750 + 5000
    got = {r.c: r.rows for r in frequent_items(df, "c", 0.01, 0.005).collect()}
    exact = {"HOT": 3000, **{f"MID{i}": 150 for i in range(5)}}
    for k, v in exact.items():
        assert k in got and v - 0.005 * n <= got[k] <= v
    assert set(got) <= set(exact)


def test_period_change_equals_left_union_right_join(spark):
    rows = [(f"k{i % 13}", 1 + (i % 2), i) for i in range(20)] + [("solo", 2, 5), ("only", 1, 4)]
    df = spark.createDataFrame(rows, "k string, p int, v bigint").groupBy("k", "p").agg(F.max("v").alias("v"))
    b = df.filter("p = 1").select("k", F.col("v").alias("before"))
    a = df.filter("p = 2").select("k", F.col("v").alias("after"))
    left = b.join(a, "k", "left").select("k", "before", "after")
    right = b.join(a, "k", "right").select("k", "before", "after")
    want = left.union(right).distinct()
    got = period_change(df, "k", "p", "v", 1, 2).select("k", "before", "after")
    assert sorted(got.collect()) == sorted(want.collect())


def test_top_per_group_equals_join_on_group_maximum(spark):
    rows = [(f"g{i % 9}", f"i{(i * 7) % 6}", (i * 13) % 5) for i in range(200)]
    totals = group_totals(spark.createDataFrame(rows, "g string, item string, v bigint"), "g", "item", "v", "t")
    best = totals.groupBy("g").agg(F.max("t").alias("t"))
    want = totals.join(best, ["g", "t"], "inner").select("g", "item", "t")
    got = top_per_group(totals, "g", "t").select("g", "item", "t")
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("value", [0.1, 33.3, -100 / 3])
@pytest.mark.parametrize("rows,parts", [(2, 1), (7, 3), (101, 5)])
def test_constant_columns_have_no_slope_or_correlation(spark, value, rows, parts):
    df = spark.range(0, rows, 1, parts).select(F.lit(value).alias("c"), (F.col("id") / 7).alias("v"))
    fit = linear_fit(df, "c", "v").first()
    assert fit.slope is None and fit.correlation is None
    assert linear_fit(df, "v", "c").first().correlation is None
    for x, y in (("c", "v"), ("v", "c")):
        fit = linear_fit(df, x, y, nulls="per_column").first()
        assert fit.correlation is None and (x == "v" or fit.slope is None)
    assert grouped_linear_fit(df.withColumn("g", F.lit(1)), "g", "c", "v").first().slope is None

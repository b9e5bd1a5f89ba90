"""Randomized checks of the operators against plain-Python versions of their definitions."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civiclens.functions.expressions import strict_bands
from civiclens.operators.core import fill_month_gaps, group_totals, period_change, top_per_group
from civiclens.operators.regression import linear_fit
from civiclens.sources.raw import read_qualified

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
small = st.one_of(st.none(), st.integers(-3, 12))
keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"]))


def _band(x, bounds, labels):
    if x is None:
        return None
    for i, label in enumerate(labels):
        if i < len(bounds) - 1 and bounds[i] < x < bounds[i + 1]:
            return label
        if i == len(bounds) - 1 and x > bounds[-1]:
            return label
    return None


@SETTINGS
@given(st.lists(small, max_size=30))
def test_strict_bands_match_definition(spark, values):
    bounds, labels = (0, 4, 8), ("low", "mid", "high")
    df = spark.createDataFrame([(v,) for v in values], "x int")
    got = [r[0] for r in df.select(strict_bands("x", bounds, labels)).collect()]
    assert got == [_band(v, bounds, labels) for v in values]


@SETTINGS
@given(st.lists(st.tuples(keys, st.sampled_from(["x", "y", "z", None]), small), max_size=40))
def test_top_per_group_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, item string, v int")
    got = {(r.g, r.item, r.t) for r in top_per_group(group_totals(df, "g", "item", "v", "t"), "g", "t").collect()}
    totals: dict = {}
    for g, item, v in rows:
        cur = totals.get((g, item), None)
        totals[(g, item)] = cur if v is None else (v if cur is None else cur + v)
    want = set()
    for (g, item), t in totals.items():
        if g is None or t is None:
            continue
        best = max(t2 for (g2, _), t2 in totals.items() if g2 == g and t2 is not None)
        if t == best:
            want.add((g, item, t))
    assert got == want


@SETTINGS
@given(st.dictionaries(st.tuples(keys, st.sampled_from([1, 2])), st.integers(0, 9), max_size=8))
def test_period_change_matches_brute_force(spark, cells):
    rows = [(k, p, v) for (k, p), v in cells.items()]
    df = spark.createDataFrame(rows, "k string, p int, v int")
    got = sorted(
        ((r.k, r.before, r.after, r.change_pct) for r in period_change(df, "k", "p", "v", 1, 2).collect()),
        key=repr,
    )
    want = []
    for k in {k for k, _ in cells if k is not None}:
        b, a = cells.get((k, 1)), cells.get((k, 2))
        want.append((k, b, a, None if a is None or b in (None, 0) else (a - b) * 100.0 / b))
    for (k, p), v in cells.items():
        if k is None:
            want.append((None, v if p == 1 else None, v if p == 2 else None, None))
    assert got == sorted(want, key=repr)


@SETTINGS
@given(st.lists(st.tuples(st.integers(-50, 50), st.integers(-50, 50)), max_size=25))
def test_linear_fit_matches_closed_form(spark, pairs):
    df = spark.createDataFrame(pairs, "x long, y long")
    row = linear_fit(df, "x", "y", corr_places=None).collect()[0]
    n = len(pairs)
    assert row.n == n
    sx, sy = sum(x for x, _ in pairs), sum(y for _, y in pairs)
    sxx, syy = sum(x * x for x, _ in pairs), sum(y * y for _, y in pairs)
    sxy = sum(x * y for x, y in pairs)
    dx, dy, num = n * sxx - sx * sx, n * syy - sy * sy, n * sxy - sx * sy
    if dx == 0:
        assert row.slope is None
    else:
        assert math.isclose(row.slope, num / dx, rel_tol=1e-9, abs_tol=1e-12)
    if dx * dy > 0:
        assert math.isclose(row.correlation, num / math.sqrt(dx * dy), rel_tol=1e-9, abs_tol=1e-12)
    else:
        assert row.correlation is None


def test_qualified_scan_reads_a_catalogue_table(spark, sf01):
    from civiclens.sources.raw import read_raw

    read_raw(spark, sf01, "business_licenses").createOrReplaceGlobalTempView("business_licenses")
    back = read_qualified(spark, "global_temp", "business_licenses")
    assert back.count() == read_raw(spark, sf01, "business_licenses").count()
    assert back.filter(F.col("license_id").isNull()).count() == 0


def _filled(rows, last, carry):
    """Plain-Python gap filling: from each key's first month to ``last``."""
    out = {}
    by_key = {}
    for k, m, v in rows:
        by_key.setdefault(k, {})[m] = v
    for k, months in by_key.items():
        current = None
        for m in range(min(months), last + 1):
            if m in months:
                current = months[m]
                out[(k, m)] = current
            else:
                out[(k, m)] = current if carry else 0
    return out


@SETTINGS
@given(
    st.dictionaries(st.tuples(keys, st.integers(0, 14)), st.integers(-5, 9), max_size=20),
    st.booleans(),
)
def test_fill_month_gaps_matches_definition(spark, cells, carry):
    rows = [(k, m, v) for (k, m), v in cells.items()]
    df = spark.createDataFrame(rows, "k string, m int, v bigint")
    got = {(r.k, r.m): r.v for r in fill_month_gaps(df, "k", "v", 15, carry=carry).collect()}
    assert got == _filled(rows, 15, carry)

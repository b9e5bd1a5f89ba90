"""Approximate queries checked against exact counts; models checked by their own definitions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from civiclens.functions.expressions import hours_between, norm_name
from civiclens.plans import extended as X
from civiclens.plans import models as M
from civiclens.plans.inputs import latest_requests
from civiclens.sources.raw import read_raw


def test_approx_distinct_within_five_percent(spark, sf01):
    got = {r.community: (r.services, r.agencies) for r in X.approx_distinct_services_by_community(spark, sf01).collect()}
    rows = read_raw(spark, sf01, "service_requests").select(norm_name("community").alias("community"), "service_name", "agency")
    exact = rows.filter(F.col("community").isNotNull()).groupBy("community").agg(
        F.count_distinct("service_name").alias("s"), F.count_distinct("agency").alias("a")
    ).collect()
    assert len(got) == len(exact)
    for r in exact:
        s, a = got[r.community]
        for est, true in ((s, r.s), (a, r.a)):
            assert est == true if true <= 1 else abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("catalogue", ["sf0.01", "odd"])
def test_approx_quantiles_are_observed_values_near_the_exact_rank(spark, data_dir, catalogue):
    root = str(data_dir / catalogue)
    got = {r.service_name: r for r in X.approx_resolution_quantiles(spark, root).collect()}
    req = latest_requests(spark, root, ["requested_at", "closed_at", "service_name"]).filter(
        F.col("closed_at").isNotNull() & (F.col("closed_at") >= F.col("requested_at"))
    ).select("service_name", hours_between("requested_at", "closed_at").alias("h"))
    by_service: dict[str, list[float]] = {}
    for r in req.collect():
        by_service.setdefault(r.service_name, []).append(r.h)
    assert set(got) == set(by_service)
    for name, values in by_service.items():
        values.sort()
        n = len(values)
        assert got[name].closed == n
        for q, est in ((0.5, got[name].p50), (0.9, got[name].p90), (0.99, got[name].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_approx_top_communities_finds_every_heavy_community(spark, sf01):
    got = {r.community: r.rows for r in X.approx_top_request_communities(spark, sf01).collect()}
    rows = read_raw(spark, sf01, "service_requests").select(norm_name("community").alias("community")).filter(
        F.col("community").isNotNull()
    )
    n = rows.count()
    exact = {r.community: r["count"] for r in rows.groupBy("community").count().collect()}
    for c, cnt in exact.items():
        if cnt > 0.01 * n:
            assert c in got
    for c, est in got.items():
        assert exact[c] > 0.005 * n and exact[c] - 0.005 * n <= est <= exact[c]


def test_multivariate_model_matches_least_squares(spark, sf01):
    out = {r.term: r for r in M.crime_rate_multivariate_model(spark, sf01).collect()}
    rows = M._model_rows(spark, sf01, 2016, M.MODEL_TERMS).collect()
    y = np.array([r.y for r in rows])
    x = np.array([[1.0, *[r[t] for t in M.MODEL_TERMS]] for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    r2 = 1 - ((y - x @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    for name, b in zip(["intercept", *M.MODEL_TERMS], beta):
        assert math.isclose(out[name].coefficient, b, rel_tol=1e-6, abs_tol=1e-6)
        assert out[name].n == len(rows) and math.isclose(out[name].r2, r2, rel_tol=1e-6)


def test_clusters_assign_every_complete_community_once(spark, sf01):
    out = M.community_clusters(spark, sf01)
    rows = out.collect()
    assert len({r.community for r in rows}) == len(rows) > 0
    assert {r.cluster for r in rows} <= set(range(4))


def test_forecast_extends_the_trend_line(spark, sf01):
    fc = {r.community: r for r in M.crime_rate_forecast(spark, sf01).collect()}
    fit = {r.community: r for r in X.crime_rate_trend_fit(spark, sf01).collect()}
    assert set(fc) == set(fit)
    for c, r in fc.items():
        if fit[c].slope is not None:
            assert math.isclose(r.forecast_rate, max(0.0, fit[c].intercept_2012 + fit[c].slope * 8), rel_tol=1e-9)
        else:
            assert r.forecast_rate == r.last_rate


def test_forecast_of_a_held_out_year_matches_a_per_community_polyfit(spark, sf01):
    """Forecast 2016 from 2012-2015 and check it against numpy's least-squares line per community."""
    from civiclens.plans.tables import yearly_rates

    history = (2012, 2013, 2014, 2015)
    fc = {r.community: r.forecast_rate for r in M.crime_rate_forecast(spark, sf01, history).collect()}
    series: dict[str, list[tuple[int, int]]] = {}
    for r in yearly_rates(spark, sf01, history).collect():
        if r.crime_rate is not None:
            series.setdefault(r.community, []).append((r.year, r.crime_rate))
    assert set(fc) == set(series)
    for c, pts in series.items():
        if len({y for y, _ in pts}) >= 2:
            slope, intercept = np.polyfit([y for y, _ in pts], [v for _, v in pts], 1)
            want = max(0.0, slope * 2016 + intercept)
        else:
            want = float(max(pts)[1])
        assert math.isclose(fc[c], want, rel_tol=1e-6, abs_tol=1e-6), c
    actual = {r.community: r.crime_rate for r in yearly_rates(spark, sf01, (2016,)).collect()}
    errors = [abs(fc[c] - v) for c, v in actual.items() if c in fc and v is not None]
    assert errors and all(math.isfinite(e) for e in errors)


def test_every_community_sits_in_its_nearest_cluster(spark, sf01):
    """At convergence each community's standardized features are closest to its own cluster's mean."""
    rows = M.community_clusters(spark, sf01).collect()
    feats = np.array([[r[f] for f in M.CLUSTER_FEATURES] for r in rows])
    z = (feats - feats.mean(axis=0)) / feats.std(axis=0, ddof=1)
    labels = np.array([r.cluster for r in rows])
    centres = {k: z[labels == k].mean(axis=0) for k in set(labels)}
    for point, label in zip(z, labels):
        dist = {k: float(((point - c) ** 2).sum()) for k, c in centres.items()}
        assert dist[label] <= min(dist.values()) + 1e-9

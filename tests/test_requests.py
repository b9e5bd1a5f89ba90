"""Repeated requests against all pairs in plain Python; histories, survival and predictions on small tables."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from civiclens.operators.proximity import EARTH_RADIUS_M, cells_in_reach, close_groups
from civiclens.plans.requests import (
    duplicate_request_groups, predict_resolution, request_closure_survival, request_demand_forecast, request_history_periods, requests_at,
    resolution_time_prediction, train_resolution_model,
)
from civiclens.sources.schemas import RAW_SCHEMAS

START = datetime(2016, 1, 1, tzinfo=timezone.utc)


def metres(a: tuple, b: tuple) -> float:
    (lat1, lon1), (lat2, lon2) = ((math.radians(x), math.radians(y)) for x, y in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1, h)))


def plain_groups(points: list[tuple], limit_m: float, limit: timedelta) -> list[tuple]:
    """(id, first_id, size) by comparing all pairs of ``points`` (id, key, at, lat, lon)."""
    root = list(range(len(points)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    order = sorted(range(len(points)), key=lambda i: (points[i][1], points[i][2]))
    for n, i in enumerate(order):
        for j in order[n + 1:]:
            if points[j][1] != points[i][1] or points[j][2] - points[i][2] > limit:
                break
            if metres(points[i][3:], points[j][3:]) <= limit_m:
                root[find(j)] = find(i)
    groups: dict = {}
    for i, p in enumerate(points):
        groups.setdefault(find(i), []).append(p)
    return sorted((p[0], min(g, key=lambda q: (q[2], q[0]))[0], len(g)) for g in groups.values() if len(g) > 1 for p in g)


CENTRES = [(47.2, -97.5), (0.0, 179.9999), (0.0005, -180.0), (89.9995, 10.0), (-90.0, 0.0), (60.0, 180.0), (89.9, -120.0)]


@pytest.mark.parametrize("seed", range(3))
def test_close_points_are_grouped_anywhere_on_the_globe(spark, seed):
    rng = random.Random(seed)
    points = []
    for i in range(900):
        lat, lon = rng.choice(CENTRES)
        spread = 0.012 / max(0.001, math.cos(math.radians(lat)))
        lon = (lon + rng.uniform(-spread, spread) + 180) % 360 - 180
        lat = max(-90.0, min(90.0, lat + rng.uniform(-0.012, 0.012)))
        points.append((i, rng.choice("ab"), START + timedelta(hours=rng.randrange(24 * 60)), lat, lon))
    df = spark.createDataFrame(points, "id long, key string, at timestamp, lat double, lon double").repartition(5)
    got = sorted((r.id, r.first_id, r.group_size) for r in close_groups(df, 250, 7 * 86_400).collect())
    expected = plain_groups(points, 250, timedelta(days=7))
    assert expected and got == expected


def test_few_copies_of_a_place_are_compared(spark):
    places = spark.range(5000).select((50 + F.rand(1)).alias("lat"), (-114 + F.rand(2)).alias("lon"), (F.col("id") % 500).alias("slice"))
    assert places.agg(F.avg(F.size(cells_in_reach(250)))).first()[0] < 3


def test_repeats_of_the_odd_catalogue(spark, data_dir):
    root = str(data_dir / "odd")
    rows = {(r.request_id, r.first_request_id, r.group_size): r.hours_after_first for r in duplicate_request_groups(spark, root).collect()}
    table = spark.read.parquet(f"{root}/service_requests.parquet").groupBy("request_id").agg(
        F.max_by(F.struct("service_name", F.unix_micros("requested_at").alias("t"), "latitude", "longitude"), "updated_at").alias("v"))
    points = [
        (r.request_id, r.v.service_name, timedelta(microseconds=r.v.t), r.v.latitude, r.v.longitude) for r in table.collect()
        if r.v.latitude is not None and r.v.longitude is not None and abs(r.v.latitude) <= 90 and abs(r.v.longitude) <= 180]
    assert sorted(rows) == plain_groups(points, 250, timedelta(days=7))
    at = {p[0]: p[2] for p in points}
    for (request_id, first, _), hours in rows.items():
        assert math.isclose(hours, (at[request_id] - at[first]).total_seconds() / 3600, abs_tol=1e-9)


def _requests(spark, root: str, rows: list[dict]) -> str:
    names = RAW_SCHEMAS["service_requests"].fieldNames()
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMAS["service_requests"]).write.parquet(f"{root}/service_requests.parquet")
    return root


def test_history_gives_back_any_past_moment(spark, data_dir):
    root = str(data_dir / "odd")
    history = request_history_periods(spark, root)
    raw = spark.read.parquet(f"{root}/service_requests.parquet")
    low, high = raw.agg(F.min("updated_at"), F.max("updated_at")).first()
    for share in (0, 0.3, 0.71, 1):
        t = low + (high - low) * share
        then = requests_at(history, t).select("request_id", "valid_from", "status", "closed_at")
        expected = raw.where(F.col("updated_at") <= t).groupBy("request_id").agg(F.max_by(F.struct("updated_at", "status", "closed_at"), "updated_at").alias("v")).select("request_id", "v.*")
        assert then.count() == expected.count() and then.exceptAll(expected).count() == 0


def test_survival_counts_open_requests_as_long_as_they_were_watched(spark, scratch_dir):
    hours = [(5, True), (30, True), (30, False), (200, True), (900, False)]  # a request's age when closed, or at the last update
    rows = [{"request_id": i, "service_name": "s", "requested_at": START + timedelta(hours=900 - h if not closed else 0),
             "updated_at": START + timedelta(hours=900), "closed_at": START + timedelta(hours=h) if closed else None} for i, (h, closed) in enumerate(hours)]
    rows.append({"request_id": 9, "service_name": "s", "requested_at": START, "updated_at": START, "closed_at": START - timedelta(seconds=1)})
    got = {r.days: (r.open_share, r.at_risk) for r in request_closure_survival(spark, _requests(spark, scratch_dir, rows), (40, 1, 7)).collect()}
    assert got[1] == (pytest.approx(4 / 5), 4)
    assert got[7] == (pytest.approx(4 / 5 * 3 / 4), 2)
    assert got[40] == (pytest.approx(4 / 5 * 3 / 4 * 1 / 2), 0)


def test_predictions_keep_up_with_the_median_of_each_service(spark, data_dir, scratch_dir):
    root = str(data_dir / "sf0.1")
    rows = resolution_time_prediction(spark, root, out_dir=scratch_dir).toPandas()
    latest = spark.read.parquet(f"{root}/service_requests.parquet").groupBy("request_id").agg(
        F.max_by(F.struct("service_name", "requested_at", "closed_at"), "updated_at").alias("v")).select("v.*")
    hours = (F.unix_micros("closed_at") - F.unix_micros("requested_at")) / 3.6e9
    trained = latest.withColumn("h", hours).where((F.col("closed_at") < F.lit("2019-01-01 00:00:00Z").cast("timestamp")) & (F.col("h") >= 0)).toPandas()
    medians = trained.groupby("service_name").h.median()
    known = rows[rows.actual_hours.notna()]
    assert len(known) >= 1000 and (rows.predicted_hours >= 0).all()
    baseline = (known.actual_hours - known.service_name.map(medians).fillna(trained.h.median())).abs().mean()
    assert (known.actual_hours - known.predicted_hours).abs().mean() <= 1.02 * baseline


def test_predictions_of_unseen_values_and_without_training(spark, scratch_dir):
    schema = "service_name string, agency string, source string, hours double"
    closed = [("a", "x", "web", 10.0)] * 5 + [("a", None, "web", 50.0)] * 4 + [("b", "x", "web", 2.0)]
    train_resolution_model(spark.createDataFrame(closed, schema), f"{scratch_dir}/model", least=4)
    new = spark.createDataFrame([("a", "x", "app", None), ("a", None, None, None), ("a", "new", "web", None), ("b", "x", "web", None), (None, None, None, None)], schema)
    got = {(r.service_name, r.agency): r.predicted_hours for r in predict_resolution(new, f"{scratch_dir}/model").collect()}
    assert got == {("a", "x"): 10, ("a", None): 50, ("a", "new"): 10, ("b", "x"): 2, (None, None): 10}
    train_resolution_model(spark.createDataFrame([], schema), f"{scratch_dir}/none")
    assert {r.predicted_hours for r in predict_resolution(new, f"{scratch_dir}/none").collect()} == {None}


@pytest.mark.parametrize("catalogue", ["sf0.01", "sf0.1"])
def test_demand_forecast_keeps_up_with_plain_forecasts(spark, data_dir, catalogue):
    root = str(data_dir / catalogue)
    got = request_demand_forecast(spark, root).toPandas()
    latest = spark.read.parquet(f"{root}/service_requests.parquet").groupBy("request_id").agg(F.max_by(F.struct("service_name", "requested_at"), "updated_at").alias("v"))
    made = latest.select("v.service_name", F.date_format("v.requested_at", "yyyy-MM").alias("month")).groupBy("service_name", "month").count().toPandas()
    n = {(r.service_name, r.month): r["count"] for _, r in made.iterrows()}
    years = range(2012, 2019)
    names = {s for s, month in n if month < "2019"}
    assert len(got) == 12 * len(names) and set(got.service_name) == names
    error = mean_error = last_error = 0.0
    for r in got.itertuples():
        actual = n.get((r.service_name, f"2019-{r.month.month:02}"), 0)
        assert r.actual_requests == actual and r.predicted_requests >= 0
        mean = sum(n.get((r.service_name, f"{y}-{m:02}"), 0) for y in years for m in range(1, 13)) / 84
        error += abs(actual - r.predicted_requests)
        mean_error += abs(actual - mean)
        last_error += abs(actual - n.get((r.service_name, f"2018-{r.month.month:02}"), 0))
    assert error <= 1.05 * min(mean_error, last_error), (error, mean_error, last_error)


def test_demand_forecast_reads_earlier_requests_only(spark, scratch_dir):
    def table(folder: str, later: int) -> str:
        at = [datetime(2018, 1 + i % 12, 5, tzinfo=timezone.utc) for i in range(30)] + [datetime(2019, 3, 1, tzinfo=timezone.utc)] * later
        return _requests(spark, f"{scratch_dir}/{folder}", [{"request_id": i, "service_name": "s", "requested_at": t, "updated_at": t} for i, t in enumerate(at)])

    few, many = ({r.month.month: r for r in request_demand_forecast(spark, table(f, n)).collect()} for f, n in (("few", 0), ("many", 50)))
    assert [few[m].predicted_requests for m in range(1, 13)] == [many[m].predicted_requests for m in range(1, 13)]
    assert (few[3].actual_requests, many[3].actual_requests, many[4].actual_requests) == (0, 50, 0)

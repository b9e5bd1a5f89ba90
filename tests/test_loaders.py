"""Loaders on a small catalogue built by the test, with the dirty rows the real tables carry."""

from __future__ import annotations

import datetime as dt

import pytest

from civiclens.plans.analyses import crime_rate_by_income
from civiclens.sources import loaders as L
from civiclens.sources.schemas import RAW_SCHEMAS

D = dt.date
T = dt.datetime
UTC = dt.timezone.utc

# Made-up rows for the test: community names, counts and requests are invented.
CENSUS = [
    (1, "Hillside ", "NORTH", 2016, 100, 90000, 80000, 150, 10.0, 40.0, 50.0),
    (2, "HILLSIDE", "NORTH", 2016, 120, 95000, 85000, 180, 12.0, 38.0, 50.0),
    (3, "Lakeview", "SOUTH", 2016, -5, 70000, 60000, 90, 20.0, 30.0, 50.0),
    (4, "Parkdale", None, 2016, 80, 50000, 40000, 100, 20.0, 30.0, 120.0),
    (5, "   ", "EAST", 2016, 10, 1, 1, 1, 1.0, 1.0, 1.0),
    (6, None, "EAST", 2016, 10, 1, 1, 1, 1.0, 1.0, 1.0),
    (7, "riverbend", "WEST", 2016, None, None, None, None, None, None, None),
]
POPULATION = [
    (10, "Hillside", D(2016, 4, 1), 1000, 400),
    (11, "HILLSIDE ", D(2016, 4, 1), 1100, 420),
    (12, "Lakeview", D(2016, 4, 1), 500, 200),
    (13, "Lakeview", D(2016, 4, 1), -1, None),
    (14, "riverbend", D(2016, 4, 1), 0, None),
]
CRIME = [
    (100, "NORTH", "hillside", "Crime", "Assault", 3, None, 2016, 1, T(2016, 2, 3, tzinfo=UTC)),
    (100, "NORTH", "hillside", "Crime", "Assault", 3, None, 2016, 1, T(2016, 2, 3, tzinfo=UTC)),
    (101, "NORTH", "HILLSIDE ", "DISORDER", "Noise", 2, None, 2016, 2, T(2016, 3, 3, tzinfo=UTC)),
    (102, "SOUTH", "Lakeview", "crime", "Theft", -4, None, 2016, 2, T(2016, 3, 3, tzinfo=UTC)),
    (103, None, None, "crime", "Theft", None, None, 2016, 3, T(2016, 9, 3, tzinfo=UTC)),
    (104, "WEST", "Riverbend", "Crime", "Theft", 5, None, 2016, 3, T(2016, 4, 1, tzinfo=UTC)),
]
LICENCES = [
    (200, "Corner Spirits", "Hillside", "Liquor Store, food service ,, Liquor Store", "Licensed", 2016,
     D(2016, 1, 5), D(2015, 1, 1)),
    (201, "Bakery", None, None, "Closed", None, D(2014, 1, 1), None),
]
REQUESTS = [
    (300, T(2016, 1, 1, 8, tzinfo=UTC), T(2016, 1, 1, 9, tzinfo=UTC), None, "Open", "Phone", "Waste - Cart",
     "Waste", "North", "Hillside ", 2016, None, None, None),
    (300, T(2016, 1, 1, 8, tzinfo=UTC), T(2016, 1, 5, 9, tzinfo=UTC), T(2016, 1, 5, 9, tzinfo=UTC), "Closed",
     "Phone", "Waste - Cart", "Waste", "North", "HILLSIDE", 2016, None, None, None),
    (300, T(2016, 1, 1, 8, tzinfo=UTC), T(2016, 1, 5, 9, tzinfo=UTC), T(2016, 1, 5, 9, tzinfo=UTC), "Closed",
     "Phone", "Waste - Cart", "Waste", "North", "HILLSIDE", 2016, None, None, None),
    (301, T(2016, 2, 1, tzinfo=UTC), T(2016, 2, 1, tzinfo=UTC), None, "Open", "App", "Roads - Pothole",
     None, "South", None, 0, 51.0, -114.0, "résumé of a made-up complaint"),
]


@pytest.fixture(scope="module")
def catalogue(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("catalogue"))
    for name, rows in [
        ("community_census", CENSUS), ("population_history", POPULATION), ("crime_stats", CRIME),
        ("business_licenses", LICENCES), ("service_requests", REQUESTS),
    ]:
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def test_census_loader_quarantines_and_reports_conflicts(spark, catalogue):
    t = L.load_community_census_tables(spark, catalogue)
    assert sorted(r.census_id for r in t.table.collect()) == [1, 2, 7]
    assert {r.census_id: r.reason for r in t.quarantine.collect()} == {
        3: "negative household_count", 4: "uni_pct outside 0-100",
    }
    conflicts = t.report.collect()
    assert [(r.community, r.rows) for r in conflicts] == [("HILLSIDE", 2)]


def test_population_loader_quarantines_before_picking_latest(spark, catalogue):
    t = L.load_population_history_tables(spark, catalogue)
    got = {(r.community, r.year): (r.record_id, r.population) for r in t.table.collect()}
    assert got == {("HILLSIDE", 2016): (11, 1100), ("LAKEVIEW", 2016): (12, 500), ("RIVERBEND", 2016): (14, 0)}
    assert [r.record_id for r in t.quarantine.collect()] == [13]
    assert [r.record_id for r in t.report.collect()] == [10]


def test_crime_loader_drops_repeats_and_normalizes(spark, catalogue):
    t = L.load_crime_stats_tables(spark, catalogue)
    rows = {r.stat_id: r for r in t.table.collect()}
    assert sorted(rows) == [100, 101, 103, 104]
    assert rows[101].community == "HILLSIDE" and rows[101].group_category == "disorder"
    assert rows[103].community is None and rows[103].crime_count is None
    assert [r.stat_id for r in t.quarantine.collect()] == [102]


def test_licence_loader_splits_types_and_flags_expiry(spark, catalogue):
    t = L.load_business_licenses_tables(spark, catalogue)
    rows = {r.license_id: r for r in t.table.collect()}
    assert rows[200].license_type_list == ["LIQUOR STORE", "FOOD SERVICE", "LIQUOR STORE"]
    assert rows[201].license_type_list == [] and rows[201].community is None
    assert [r.license_id for r in t.report.collect()] == [200]


def test_request_loader_keeps_latest_version(spark, catalogue):
    rows = {r.request_id: r for r in L.current_requests(spark, catalogue).collect()}
    assert rows[300].status == "Closed" and rows[300].version_count == 2 and rows[300].year == 2016
    assert rows[301].year is None and rows[301].community is None and rows[301].notes.startswith("résumé")


def test_names_match_across_tables_whatever_their_case_and_blanks(spark, catalogue):
    # Analyses read the raw tables: the greatest record id wins even when its population is
    # negative (only the loader quarantines it), and a zero population gives no rate.
    got = {r.community: r.crime_rate for r in crime_rate_by_income(spark, catalogue).collect()}
    assert got == {"HILLSIDE": round(5 * 100000 / 1100, 2), "LAKEVIEW": 400000.0, "RIVERBEND": None}

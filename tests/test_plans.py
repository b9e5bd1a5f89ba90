"""Physical plans stay in the JVM, avoid Cartesian products and prune columns at the scan."""

from __future__ import annotations

import pytest

from civiclens.plans import analyses as A
from civiclens.plans import extended as X
from civiclens.plans import models as M
from civiclens.plans import tables as T
from civiclens.sources.loaders import current_requests

PLAN_QUERIES = [
    T.incident_rates, T.yearly_rates, A.crime_rate_by_income, A.dominant_crime_high_income,
    A.top_businesses_high_income, A.top_service_by_crime_count, A.disorder_crime_regression,
    A.request_volume_by_income, X.community_year_panel, X.crime_rate_rank_by_year,
    X.open_request_backlog_monthly, X.rolling_twelve_month_crime, X.top_crime_rate_communities,
    X.category_rate_by_income_band, X.request_mix_by_income_band, X.license_status_anomalies,
    X.license_rate_per_capita, X.crime_category_trend, X.income_band_rate_trend, X.disorder_leads_crime,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", PLAN_QUERIES, ids=lambda f: f.__name__)
def test_plan_has_no_python_and_no_cartesian_product(spark, sf01, fn):
    plan = _plan(fn(spark, sf01))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_request_scan_reads_only_needed_columns(spark, sf01):
    plan = _plan(A.request_volume_by_income(spark, sf01))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "service_requests" in line]
    assert scans
    for line in scans:
        assert "notes" not in line and "latitude" not in line


def test_year_filter_reaches_the_licence_scan(spark, sf01):
    plan = _plan(A.regulated_outlets_vs_crime(spark, sf01))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "business_licenses" in line]
    assert scans and all("EqualTo(status_year,2016)" in line for line in scans)


def rates_before_ranking(spark, root):
    """What ``crime_rate_rank_by_year`` stores before it ranks."""
    return T.yearly_rates(spark, root, T.YEARS)


@pytest.mark.parametrize(
    "fn,table",
    [
        (A.top_services_high_income, "service_requests"),
        (A.top_businesses_low_income, "business_licenses"),
        (A.dominant_crime_low_income, "crime_stats"),
        (rates_before_ranking, "crime_stats"),
        (X.rolling_twelve_month_crime, "crime_stats"),
        (X.open_request_backlog_monthly, "service_requests"),
        (X.community_backlog_monthly, "service_requests"),
        (M.crime_rate_forecast, "crime_stats"),
    ],
    ids=lambda x: getattr(x, "__name__", x),
)
def test_fact_table_is_scanned_once(spark, sf01, fn, table):
    plan = _plan(fn(spark, sf01))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and f"/{table}.parquet" in line]
    assert len(scans) == 1


def test_current_requests_with_version_counts_take_one_shuffle(spark, sf01):
    plan = _plan(current_requests(spark, sf01))
    assert plan.count("Exchange hashpartitioning(") == 1


def test_resolution_times_are_checkpointed_before_they_are_split(spark, sf01):
    for fn in (X.request_resolution_by_service, X.resolution_time_trend):
        assert "FileScan parquet" not in _plan(fn(spark, sf01))


def test_leaders_are_ranked_after_aggregating(spark, sf01):
    plan = _plan(A.top_agency_by_crime_rate(spark, sf01))
    assert plan.index("Window [rank(") < plan.index("HashAggregate(keys=[community")
    assert "WindowGroupLimit" in plan


def test_staged_crime_rows_are_read_only_for_the_years_asked(spark, sf01, scratch_dir):
    from civiclens.plans.staging import prepare_catalogue

    catalogue = prepare_catalogue(spark, sf01, f"{scratch_dir}/inputs")
    plan = _plan(T.yearly_rates(spark, catalogue, (2015, 2016)))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "crime_stats_unique" in line]
    assert scans and all("PartitionFilters: [crime_year" in line and "IN (2015,2016)" in line for line in scans)

"""Every query against its DuckDB statement on the sf0.01 catalogue (order ignored)."""

from __future__ import annotations

import pytest

from civiclens.plans import analyses as A
from civiclens.plans import extended as X
from civiclens.plans import requests as R
from civiclens.plans import tables as T
from civiclens.plans.oracles import oracle_queries
from civiclens.sources import loaders as L
from civiclens.streaming import jobs as S
from tests.oracle_check import diff, duck, duck_types, rows_of_duck, rows_of_spark

QUERIES = {
    "census_snapshot": T.census_snapshot,
    "census_banded": T.census_banded,
    "income_education": T.income_education,
    "incident_rates": T.incident_rates,
    "yearly_crime_rates": T.yearly_crime_rates,
    "license_change": T.license_change,
    "crime_rate_change": T.crime_rate_change,
    "crime_rate_by_income": A.crime_rate_by_income,
    "dominant_crime_low_income": A.dominant_crime_low_income,
    "dominant_crime_high_income": A.dominant_crime_high_income,
    "income_crime_profile": A.income_crime_profile,
    "income_crime_regression": A.income_crime_regression,
    "crime_rate_by_education": A.crime_rate_by_education,
    "dominant_crime_educated": A.dominant_crime_educated,
    "regulated_outlets_vs_crime": A.regulated_outlets_vs_crime,
    "crime_business_change_regression": A.crime_business_change_regression,
    "top_businesses_high_income": A.top_businesses_high_income,
    "top_businesses_low_income": A.top_businesses_low_income,
    "top_agency_by_crime_rate": A.top_agency_by_crime_rate,
    "top_service_by_crime_count": A.top_service_by_crime_count,
    "disorder_crime_regression": A.disorder_crime_regression,
    "top_services_high_income": A.top_services_high_income,
    "top_services_low_income": A.top_services_low_income,
    "request_volume_by_income": A.request_volume_by_income,
    "load_community_census": L.load_community_census,
    "load_population_history": L.load_population_history,
    "load_crime_stats": L.load_crime_stats,
    "load_business_licenses": L.load_business_licenses,
    "load_service_requests": L.load_service_requests,
    "stream_service_requests_latest": S.stream_service_requests_latest,
    "stream_yearly_crime_rates": S.stream_yearly_crime_rates,
    "stream_hourly_request_counts": S.stream_hourly_request_counts,
    "stream_open_requests_by_agency": S.stream_open_requests_by_agency,
    "unmatched_community_report": X.unmatched_community_report,
    "education_bands": X.education_bands,
    "request_rate_per_capita": X.request_rate_per_capita,
    "top_channel_by_community": X.top_channel_by_community,
    "request_volume_change": X.request_volume_change,
    "population_crime_moments": X.population_crime_moments,
    "crime_population_fit": X.crime_population_fit,
    "household_request_correlation": X.household_request_correlation,
    "regulated_outlet_trend": X.regulated_outlet_trend,
    "disorder_vs_crime_by_community": X.disorder_vs_crime_by_community,
    "crime_rate_trend_fit": X.crime_rate_trend_fit,
    "food_outlets_by_community": X.food_outlets_by_community,
    "sector_leading_categories": X.sector_leading_categories,
    "requests_with_stated_year": X.requests_with_stated_year,
    "service_agency_pairs": X.service_agency_pairs,
    "community_year_panel": X.community_year_panel,
    "crime_rate_trend": X.crime_rate_trend,
    "crime_rate_rank_by_year": X.crime_rate_rank_by_year,
    "category_share_by_community": X.category_share_by_community,
    "monthly_crime_seasonality": X.monthly_crime_seasonality,
    "rolling_twelve_month_crime": X.rolling_twelve_month_crime,
    "income_band_summary": X.income_band_summary,
    "request_resolution_by_service": X.request_resolution_by_service,
    "open_request_backlog_monthly": X.open_request_backlog_monthly,
    "agency_workload_by_year": X.agency_workload_by_year,
    "late_crime_rows_report": X.late_crime_rows_report,
    "request_version_audit": X.request_version_audit,
    "socio_crime_correlations": X.socio_crime_correlations,
    "license_type_counts": X.license_type_counts,
    "top_crime_rate_communities": X.top_crime_rate_communities,
    "request_density_grid": X.request_density_grid,
    "crime_rate_by_sector": X.crime_rate_by_sector,
    "resolution_time_trend": X.resolution_time_trend,
    "community_backlog_monthly": X.community_backlog_monthly,
    "license_status_anomalies": X.license_status_anomalies,
    "category_rate_by_income_band": X.category_rate_by_income_band,
    "request_mix_by_income_band": X.request_mix_by_income_band,
    "license_rate_per_capita": X.license_rate_per_capita,
    "crime_category_trend": X.crime_category_trend,
    "income_band_rate_trend": X.income_band_rate_trend,
    "disorder_leads_crime": X.disorder_leads_crime,
    "crime_spike_alerts": X.crime_spike_alerts,
    "community_density": X.community_density,
    "request_history_periods": R.request_history_periods,
    "request_closure_survival": R.request_closure_survival,
    "request_hot_spots": R.request_hot_spots,
    "outlet_opening_crime_effect": X.outlet_opening_crime_effect,
}

ORACLES = oracle_queries()


def test_every_oracle_has_a_query():
    assert set(ORACLES) <= set(QUERIES)


@pytest.mark.parametrize("catalogue", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_oracle(spark, data_dir, name, catalogue):
    root = str(data_dir / catalogue)
    df = QUERIES[name](spark, root)
    cols, expected = rows_of_duck(duck(root), ORACLES[name])
    assert df.columns == cols
    assert [f.dataType.simpleString() for f in df.schema.fields] == duck_types(duck(root), ORACLES[name])
    problem = diff(rows_of_spark(df), expected)
    assert not problem, problem


TIME_DEPENDENT = [
    "request_volume_change", "agency_workload_by_year", "late_crime_rows_report", "open_request_backlog_monthly",
    "request_density_grid", "request_rate_per_capita", "community_year_panel", "resolution_time_trend",
]

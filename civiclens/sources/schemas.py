"""Declared schemas of the six raw tables of the municipal catalogue.

Reading with a declared schema (never inference) keeps every job's types
stable and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COMMUNITY_CENSUS = _schema(
    ("census_id", _L),
    ("community", _S),
    ("sector", _S),
    ("census_year", _I),
    ("household_count", _L),
    ("mean_income", _L),
    ("median_income", _L),
    ("residents_over_15", _L),
    ("non_edu_pct", _D),
    ("post_sec_pct", _D),
    ("uni_pct", _D),
)

POPULATION_HISTORY = _schema(
    ("record_id", _L),
    ("community", _S),
    ("census_date", T.DateType()),
    ("population", _L),
    ("dwelling_count", _L),
)

CRIME_STATS = _schema(
    ("stat_id", _L),
    ("sector", _S),
    ("community", _S),
    ("group_category", _S),
    ("category", _S),
    ("crime_count", _L),
    ("resident_count", _L),
    ("crime_year", _I),
    ("crime_month", _I),
    ("loaded_at", T.TimestampType()),
)

BUSINESS_LICENSES = _schema(
    ("license_id", _L),
    ("trade_name", _S),
    ("community", _S),
    ("license_types", _S),
    ("status", _S),
    ("status_year", _I),
    ("first_issued", T.DateType()),
    ("expiry_date", T.DateType()),
)

SERVICE_REQUESTS = _schema(
    ("request_id", _L),
    ("requested_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
    ("closed_at", T.TimestampType()),
    ("status", _S),
    ("source", _S),
    ("service_name", _S),
    ("agency", _S),
    ("division", _S),
    ("community", _S),
    ("requested_year", _I),
    ("latitude", _D),
    ("longitude", _D),
    ("notes", _S),
)

COMMUNITY_AREAS = _schema(
    ("area_id", _L),
    ("community", _S),
    ("land_area_km2", _D),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "community_census": COMMUNITY_CENSUS,
    "population_history": POPULATION_HISTORY,
    "crime_stats": CRIME_STATS,
    "business_licenses": BUSINESS_LICENSES,
    "service_requests": SERVICE_REQUESTS,
    "community_areas": COMMUNITY_AREAS,
}

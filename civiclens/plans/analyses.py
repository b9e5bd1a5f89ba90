"""The study's analyses: crime against income, education, businesses and 311 requests.

Each function takes ``(spark, root)`` and the study parameters and returns a
lazy DataFrame.  Group-leader questions ("the dominant category", "the
most-requested agency") keep every tied leader, and always reduce the raw rows
to one row per (community, item) before ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.functions.expressions import contains_any, norm_name, rate_per_100k, rate_rounded_2
from civiclens.operators.core import (
    group_totals,
    keyword_counts,
    segment_winner_totals,
    top_per_group,
)
from civiclens.operators.regression import linear_fit
from civiclens.plans.inputs import banded_census_by_name, crime_rows, latest_requests, population_by_year
from civiclens.plans.tables import (
    YEAR,
    crime_rate_change_frame,
    license_change_frame,
    yearly_rates,
)
from civiclens.sources.raw import read_raw

UNIVERSITY_THRESHOLD = 60.0
# Licence-type keywords of regulated (alcohol and cannabis) outlets.
REGULATED_KEYWORDS = ("LIQUOR", "ALCOHOL", "CANNABIS")
# Service names counted as reported disorder in the broken-windows test:
# seven bylaw complaints, graffiti, and three street or traffic light repairs.
DISORDER_SERVICES = (
    "Bylaw - Long Grass and Weeds",
    "Bylaw - Unsightly Property",
    "Bylaw - Snow and Ice on Sidewalk",
    "Bylaw - Noise Complaint",
    "Bylaw - Abandoned Vehicle",
    "Bylaw - Illegal Dumping",
    "Bylaw - Property Standards",
    "Bylaw - Graffiti Concerns",
    "Streets - Traffic Signal Repair",
    "Streets - Streetlight Repair",
    "Streets - Pedestrian Signal Repair",
)


def _year_population(spark: SparkSession, root: str, year: int) -> DataFrame:
    return population_by_year(spark, root, years=(year,)).select("community", "population")


def _community_totals(spark: SparkSession, root: str, year: int) -> DataFrame:
    """Per community of incident_rates: the total rate over crime rows of every year.

    Counts are summed per community first and divided once by the ``year``
    population, which equals summing the per-row rates of incident_rates but
    joins one row per community instead of every crime row.
    """
    crime = crime_rows(spark, root, ["community", "crime_count"]).filter(F.col("community").isNotNull())
    tot = crime.groupBy("community").agg(F.sum("crime_count").alias("_count"))
    out = tot.join(_year_population(spark, root, year), "community", "inner")
    return out.select(
        "community",
        rate_rounded_2("_count", "population").alias("crime_rate"),
        rate_per_100k("_count", "population").alias("_raw_rate"),
    )


def crime_rate_by_income(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Total crime rate of each community beside its income band, highest rate first."""
    census = banded_census_by_name(spark, root, ["income_band"])
    out = _community_totals(spark, root, year).join(census, "community", "inner")
    return out.orderBy(F.col("crime_rate").desc_nulls_last(), "community").select(
        "community", "crime_rate", "income_band"
    )


def crime_rate_by_education(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Total crime rate of each community beside its university share, highest rate first."""
    census = banded_census_by_name(spark, root, ["uni_pct"])
    out = _community_totals(spark, root, year).join(census, "community", "inner")
    return out.orderBy(F.col("crime_rate").desc_nulls_last(), "community").select(
        "community", "crime_rate", "uni_pct"
    )


def dominant_crime_categories(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Per community, every crime category tied for the largest count.

    Only rows that have a rate count: a non-NULL count and a non-zero
    ``year`` population.  Returns community, category, total and population.
    """
    crime = crime_rows(spark, root, ["community", "group_category", "category", "crime_count"]).filter(
        F.col("community").isNotNull() & (F.col("group_category") == "crime") & F.col("crime_count").isNotNull()
    )
    totals = group_totals(crime, "community", "category", "crime_count", "total")
    pop = _year_population(spark, root, year).filter(F.col("population") != 0)
    return top_per_group(totals.join(pop, "community", "inner"), "community", "total")


def dominant_crime_low_income(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Leading crime category of each low-income community, ties kept, sorted by category."""
    census = banded_census_by_name(spark, root, ["income_band"]).filter(F.col("income_band") == "low")
    out = dominant_crime_categories(spark, root, year).join(
        census.select("community", "income_band"), "community", "inner"
    )
    return out.orderBy("category", "community").select("community", "income_band", "category")


def dominant_crime_high_income(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Leading crime category of each high-income community with its rate and the yearly rate."""
    census = banded_census_by_name(spark, root, ["income_band"]).filter(F.col("income_band") == "high")
    rates = yearly_rates(spark, root, (year,)).select("community", "crime_rate")
    out = (
        dominant_crime_categories(spark, root, year)
        .join(census.select("community", "income_band"), "community", "inner")
        .join(rates, "community", "inner")
    )
    return out.orderBy("category", "community").select(
        "community", "income_band", "category",
        rate_rounded_2("total", "population").alias("category_rate"), "crime_rate",
    )


def dominant_crime_educated(
    spark: SparkSession, root: str, threshold: float = UNIVERSITY_THRESHOLD, year: int = YEAR
) -> DataFrame:
    """Leading crime category and its rate where more than ``threshold``% hold a degree."""
    census = banded_census_by_name(spark, root, ["uni_pct"]).filter(F.col("uni_pct") > F.lit(threshold))
    out = dominant_crime_categories(spark, root, year).join(
        census.select("community", "uni_pct"), "community", "inner"
    )
    return out.select(
        "community", "uni_pct", rate_rounded_2("total", "population").alias("category_rate"), "category"
    )


def income_crime_profile(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Household income measures beside the community's ``year`` crime rate and population."""
    census = banded_census_by_name(spark, root, ["household_count", "mean_income", "median_income"])
    rates = yearly_rates(spark, root, (year,))
    out = rates.join(census, "community", "inner")
    return out.select(
        "community", "income_band", "household_count", "mean_income", "median_income",
        "crime_rate", "population",
    )


def income_crime_regression(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Line and correlation of the ``year`` crime rate on median household income.

    Each sum skips only its own NULLs and n counts non-NULL rates, as the
    study's original five-step calculation did.
    """
    profile = income_crime_profile(spark, root, year)
    return linear_fit(profile, "median_income", "crime_rate", nulls="per_column", corr_places=2)


def regulated_outlets_vs_crime(
    spark: SparkSession, root: str, year: int = YEAR, keywords: Sequence[str] = REGULATED_KEYWORDS
) -> DataFrame:
    """Total crime rate beside the number of ``year`` liquor, alcohol and cannabis licences."""
    totals = _community_totals(spark, root, year)
    lic = read_raw(spark, root, "business_licenses").select(
        norm_name("community").alias("community"), "status_year", "license_types"
    ).filter(F.col("status_year") == year)
    out = keyword_counts(totals, lic, "community", contains_any("license_types", keywords), "business_count")
    return out.orderBy(F.col("_raw_rate").desc_nulls_last(), "community").select(
        "community", "crime_rate", "business_count"
    )


def crime_business_change_regression(
    spark: SparkSession, root: str, prior_year: int = 2015, year: int = YEAR
) -> DataFrame:
    """Line and correlation of licence-count change on crime-rate change over complete pairs."""
    x = crime_rate_change_frame(spark, root, prior_year, year).select(
        "community", F.col("change_pct").alias("x")
    )
    y = license_change_frame(spark, root, prior_year, year).select(
        "community", F.col("change_pct").alias("y")
    )
    pairs = x.join(y, "community", "inner")
    return linear_fit(pairs, "x", "y", nulls="pairwise", corr_places=3)


def _licence_winners(spark: SparkSession, root: str, year: int) -> DataFrame:
    lic = read_raw(spark, root, "business_licenses").select(
        norm_name("community").alias("community"), "status_year", "license_types"
    ).filter((F.col("status_year") == year) & F.col("community").isNotNull())
    totals = group_totals(lic, "community", "license_types", None, "n")
    return top_per_group(totals, "community", "n")


def top_businesses(spark: SparkSession, root: str, band: str, year: int = YEAR) -> DataFrame:
    """Licence types leading ``band`` communities in ``year``, totalled over the ones they lead."""
    members = banded_census_by_name(spark, root, ["income_band"]).filter(F.col("income_band") == band)
    out = segment_winner_totals(
        _licence_winners(spark, root, year), members, "community", "license_types", "n", "business_count"
    )
    return out.select(F.col("license_types").alias("license_type"), "business_count").orderBy(
        F.col("business_count").desc(), F.col("license_type").asc_nulls_last()
    )


def top_businesses_high_income(spark: SparkSession, root: str) -> DataFrame:
    """Licence types leading high-income communities in 2016, totalled over the communities they lead."""
    return top_businesses(spark, root, "high")


def top_businesses_low_income(spark: SparkSession, root: str) -> DataFrame:
    """Licence types leading low-income communities in 2016, totalled over the communities they lead."""
    return top_businesses(spark, root, "low")


def _request_winners(spark: SparkSession, root: str, item: str) -> DataFrame:
    req = latest_requests(spark, root, ["community", item]).filter(F.col("community").isNotNull())
    return top_per_group(group_totals(req, "community", item, None, "request_count"), "community", "request_count")


def top_agency_by_crime_rate(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Each community's most-requested agency (all years) beside its ``year`` crime rate."""
    rates = yearly_rates(spark, root, (year,)).select("community", "crime_rate")
    out = _request_winners(spark, root, "agency").join(rates, "community", "inner")
    return out.orderBy(F.col("crime_rate").desc_nulls_last(), "community", "agency").select(
        "community", "crime_rate", "agency", "request_count"
    )


def service_agency_pairs_frame(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (service_name, agency) over every request version, NULL agency included."""
    return read_raw(spark, root, "service_requests").select("service_name", "agency").distinct()


def top_service_by_crime_count(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Each community's most-requested service, once per agency handling that service anywhere.

    Counts repeat on every agency row, beside the community's ``year`` incident count.
    """
    incidents = (
        crime_rows(spark, root, ["community", "crime_year", "crime_count"])
        .filter((F.col("crime_year") == year) & F.col("community").isNotNull())
        .groupBy("community").agg(F.sum("crime_count").alias("incident_count"))
    )
    winners = _request_winners(spark, root, "service_name").join(incidents, "community", "inner")
    out = winners.join(service_agency_pairs_frame(spark, root), "service_name", "inner")
    return out.orderBy(F.col("incident_count").desc_nulls_last(), "community", "service_name").select(
        "community", "incident_count", "service_name", "agency", "request_count"
    )


def disorder_crime_regression(
    spark: SparkSession, root: str, year: int = YEAR, services: Sequence[str] = DISORDER_SERVICES
) -> DataFrame:
    """Broken-windows test: fit ``year`` incident counts on ``year`` disorder requests."""
    req = latest_requests(spark, root, ["community", "service_name", "requested_year"]).filter(
        (F.col("requested_year") == year) & F.col("service_name").isin(list(services))
        & F.col("community").isNotNull()
    )
    x = req.groupBy("community").agg(F.count(F.lit(1)).alias("x"))
    y = yearly_rates(spark, root, (year,)).select("community", F.col("incident_count").alias("y"))
    pairs = x.join(y, "community", "inner")
    return linear_fit(pairs, "x", "y", nulls="pairwise", corr_places=2)


def top_services(spark: SparkSession, root: str, band: str) -> DataFrame:
    """Services leading ``band`` communities over all years, totalled over the ones they lead."""
    members = banded_census_by_name(spark, root, ["income_band"]).filter(F.col("income_band") == band)
    out = segment_winner_totals(
        _request_winners(spark, root, "service_name"), members, "community", "service_name",
        "request_count", "request_count",
    )
    return out.orderBy(F.col("request_count").desc(), "service_name")


def top_services_high_income(spark: SparkSession, root: str) -> DataFrame:
    """Services leading high-income communities over all years, totalled over the communities they lead."""
    return top_services(spark, root, "high")


def top_services_low_income(spark: SparkSession, root: str) -> DataFrame:
    """Services leading low-income communities over all years, totalled over the communities they lead."""
    return top_services(spark, root, "low")


def request_volume_by_income(spark: SparkSession, root: str) -> DataFrame:
    """Requests per community over all years beside its income band, largest first."""
    req = latest_requests(spark, root, ["community"]).filter(F.col("community").isNotNull())
    counts = req.groupBy("community").agg(F.count("request_id").alias("request_count"))
    census = banded_census_by_name(spark, root, ["income_band"])
    out = counts.join(census, "community", "inner")
    return out.orderBy(F.col("request_count").desc(), "community").select(
        "community", "income_band", "request_count"
    )

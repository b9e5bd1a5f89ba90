"""Derived tables of the study: banded census, incident rates, yearly rates and changes.

Every function takes ``(spark, root)`` — ``root`` is the catalogue folder
holding the raw tables — plus the study's parameters, and returns a lazy
DataFrame.  Tables that are meant to be stored (census_snapshot,
income_education, yearly_crime_rates, crime_rate_change) are committed under
``out_dir`` (default: inside the session's ``spark.checkpoint.dir``) and the
stored copy is returned; the ``*_frame`` and ``yearly_rates`` functions give
the same rows lazily, for composing into other jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.functions.expressions import norm_name, whole_rate
from civiclens.operators.core import per_capita_rate, period_change
from civiclens.plans.inputs import census_rows, crime_rows, income_band, population_by_year
from civiclens.sources.raw import read_raw
from civiclens.sources.sinks import output_dir, write_and_read

YEAR = 2016
PRIOR_YEAR = 2015
YEARS = tuple(range(2012, 2017))


def census_snapshot(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Unchanged copy of the raw census, stored before any derived column is added."""
    raw = read_raw(spark, root, "community_census")
    return write_and_read(raw, output_dir(spark, out_dir, "census_snapshot"))


def census_banded(spark: SparkSession, root: str) -> DataFrame:
    """Every census row labelled low/medium/high by median household income."""
    c = census_rows(spark, root)
    return c.select(
        "census_id", "community", "household_count", "mean_income", "median_income",
        "residents_over_15", "non_edu_pct", "post_sec_pct", "uni_pct",
        income_band().alias("income_band"),
    )


def income_education_frame(spark: SparkSession, root: str) -> DataFrame:
    b = census_banded(spark, root)
    return b.select(
        F.col("census_id").alias("id"), "community", "household_count", "mean_income",
        "median_income", "residents_over_15", "income_band", "non_edu_pct", "post_sec_pct", "uni_pct",
    )


def income_education(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ten-column income and education extract of the banded census, stored as a table."""
    return write_and_read(income_education_frame(spark, root), output_dir(spark, out_dir, "income_education"))


def incident_rates(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Every de-duplicated crime row with its community's ``year`` population and rate.

    Crime rows of every crime_year are kept; rows whose community has no
    population row for ``year`` (and NULL communities) are dropped.
    """
    crime = crime_rows(
        spark, root, ["community", "group_category", "category", "crime_year", "crime_count"]
    ).filter(F.col("community").isNotNull())
    pop = population_by_year(spark, root, years=(year,))
    out = per_capita_rate(crime, pop, "community", "crime_count")
    return out.select(
        "stat_id", "community", "group_category", "category", "crime_year", "crime_count",
        "population", "rate",
    )


def yearly_rates(spark: SparkSession, root: str, years: Sequence[int] = YEARS) -> DataFrame:
    """Incident count, population and whole-number rate per community and year.

    Counts are summed per (community, year) before joining the population,
    so the join sees one row per key even for the busiest community.
    """
    crime = crime_rows(spark, root, ["community", "crime_year", "crime_count"]).filter(
        F.col("community").isNotNull() & F.col("crime_year").isin(list(years))
    )
    counts = crime.groupBy("community", F.col("crime_year").alias("year")).agg(
        F.sum("crime_count").alias("incident_count")
    )
    pop = population_by_year(spark, root, years=years).select("community", "year", "population")
    out = counts.join(pop, ["community", "year"], "inner")
    return out.select(
        F.col("year").cast("int").alias("year"), "community", "incident_count", "population",
        whole_rate("incident_count", "population").alias("crime_rate"),
    )


def yearly_crime_rates(
    spark: SparkSession, root: str, years: Sequence[int] = YEARS, out_dir: str | None = None
) -> DataFrame:
    """Yearly crime rates for ``years``, stored sorted by year and community."""
    return write_and_read(
        yearly_rates(spark, root, years), output_dir(spark, out_dir, "yearly_crime_rates"),
        order_by=["year", "community"],
    )


def license_change_frame(
    spark: SparkSession, root: str, prior_year: int = PRIOR_YEAR, year: int = YEAR
) -> DataFrame:
    lic = read_raw(spark, root, "business_licenses").select(
        norm_name("community").alias("community"), "status_year", "license_id"
    ).filter(F.col("community").isNotNull() & F.col("status_year").isin(prior_year, year))
    counts = lic.groupBy("community", "status_year").agg(F.count("license_id").alias("n"))
    return period_change(
        counts, "community", "status_year", "n", prior_year, year, names=("count_before", "count_after")
    ).select("community", "count_before", "count_after", "change_pct")


def license_change(
    spark: SparkSession, root: str, prior_year: int = PRIOR_YEAR, year: int = YEAR
) -> DataFrame:
    """Per community: licences with status year ``prior_year`` vs ``year`` and the % change."""
    return license_change_frame(spark, root, prior_year, year)


def crime_rate_change_frame(
    spark: SparkSession, root: str, prior_year: int = PRIOR_YEAR, year: int = YEAR
) -> DataFrame:
    rates = yearly_rates(spark, root, (prior_year, year))
    out = period_change(
        rates, "community", "year", "crime_rate", prior_year, year, names=("rate_before", "rate_after")
    )
    return out.select("community", "rate_before", "rate_after", "change_pct")


def crime_rate_change(
    spark: SparkSession, root: str, prior_year: int = PRIOR_YEAR, year: int = YEAR,
    out_dir: str | None = None,
) -> DataFrame:
    """Per community: change of the rounded yearly rate, stored sorted by the change."""
    return write_and_read(
        crime_rate_change_frame(spark, root, prior_year, year),
        output_dir(spark, out_dir, "crime_rate_change"),
        order_by=["change_pct"],
    )

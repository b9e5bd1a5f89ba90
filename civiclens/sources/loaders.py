"""Loading the raw catalogue into clean, typed tables.

Each loader reads its table with the declared schema, normalizes community
names, sets invalid rows aside in a quarantine with a reason, builds a small
validation report and, in its ``*_job`` form, commits all three under the
output folder.  The loaders are order-independent: every pick among
duplicates is by a key (greatest id or timestamp), never by arrival.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.functions.expressions import norm_name, split_types
from civiclens.operators.core import latest_per_key
from civiclens.plans.inputs import latest_requests
from civiclens.sources.raw import read_raw
from civiclens.sources.sinks import output_dir, write_and_read


@dataclass
class Loaded:
    """A loaded table with the rows set aside and a validation report."""

    table: DataFrame
    quarantine: DataFrame
    report: DataFrame


def _reasons(*checks: tuple[Column, str]) -> Column:
    """Array of the reasons whose check is true (NULL checks count as passing)."""
    return F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(msg)) for c, msg in checks]),
        lambda x: x.isNotNull(),
    )


def _split(df: DataFrame, reasons: Column, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("_reasons", reasons)
    good = tagged.filter(F.size("_reasons") == 0).select(*cols)
    bad = tagged.filter(F.size("_reasons") > 0).select(
        *cols, F.array_join("_reasons", "; ").alias("reason")
    )
    return good, bad


CENSUS_COLUMNS = [
    "census_id", "community", "sector", "census_year", "household_count", "mean_income",
    "median_income", "residents_over_15", "non_edu_pct", "post_sec_pct", "uni_pct",
]


def load_community_census_tables(spark: SparkSession, root: str) -> Loaded:
    raw = read_raw(spark, root, "community_census").withColumn("community", norm_name("community"))
    named = raw.filter(F.col("community").isNotNull() & (F.length("community") > 0))
    checks = [
        (F.col(c) < 0, f"negative {c}")
        for c in ("household_count", "mean_income", "median_income", "residents_over_15")
    ] + [
        ((F.col(c) < 0) | (F.col(c) > 100), f"{c} outside 0-100")
        for c in ("non_edu_pct", "post_sec_pct", "uni_pct")
    ]
    good, bad = _split(named, _reasons(*checks), CENSUS_COLUMNS)
    conflicts = (
        named.groupBy("community")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("census_id").alias("first_census_id"),
            F.max("census_id").alias("last_census_id"),
        )
        .filter(F.col("rows") > 1)
        .select(
            F.lit("name repeats after normalization").alias("issue"),
            "community", "rows", "first_census_id", "last_census_id",
        )
    )
    return Loaded(good, bad, conflicts)


def load_community_census(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed, validated census keyed by normalized name; stores table, quarantine and report."""
    t = load_community_census_tables(spark, root)
    write_and_read(t.quarantine, output_dir(spark, out_dir, "community_census_quarantine"))
    write_and_read(t.report, output_dir(spark, out_dir, "community_census_name_conflicts"))
    return write_and_read(t.table, output_dir(spark, out_dir, "community_census"))


POPULATION_COLUMNS = ["community", "year", "record_id", "population", "dwelling_count"]


def load_population_history_tables(spark: SparkSession, root: str) -> Loaded:
    raw = read_raw(spark, root, "population_history").select(
        norm_name("community").alias("community"), F.year("census_date").alias("year"),
        "record_id", "population", "dwelling_count",
    )
    good, bad = _split(raw, _reasons((F.col("population") < 0, "negative population")), POPULATION_COLUMNS)
    winners = latest_per_key(good, ["community", "year"], "record_id", POPULATION_COLUMNS)
    superseded = good.join(
        winners.select("community", "year", F.col("record_id").alias("kept_record_id")),
        ["community", "year"], "inner",
    ).filter(F.col("record_id") != F.col("kept_record_id"))
    return Loaded(winners, bad, superseded)


def load_population_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One population per (community, census year); stored partitioned by year."""
    t = load_population_history_tables(spark, root)
    write_and_read(t.quarantine, output_dir(spark, out_dir, "population_history_quarantine"))
    write_and_read(t.report, output_dir(spark, out_dir, "population_history_superseded"))
    return write_and_read(
        t.table, output_dir(spark, out_dir, "population_history"),
        partition_by=["year"], cluster_by=["year", "community"],
    )


CRIME_COLUMNS = [
    "stat_id", "sector", "community", "group_category", "category", "crime_count",
    "resident_count", "crime_year", "crime_month", "loaded_at",
]


def load_crime_stats_tables(spark: SparkSession, root: str) -> Loaded:
    rows = read_raw(spark, root, "crime_stats").distinct()
    rows = rows.withColumn("community", norm_name("community")).withColumn(
        "group_category", F.lower("group_category")
    )
    good, bad = _split(rows, _reasons((F.col("crime_count") < 0, "negative crime_count")), CRIME_COLUMNS)
    report = rows.groupBy("crime_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("community").isNull()).alias("null_community"),
        F.count_if(F.col("crime_count").isNull()).alias("null_count"),
    )
    return Loaded(good, bad, report)


def load_crime_stats(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """De-duplicated crime statistics; stored partitioned by crime_year."""
    t = load_crime_stats_tables(spark, root)
    write_and_read(t.quarantine, output_dir(spark, out_dir, "crime_stats_quarantine"))
    return write_and_read(
        t.table, output_dir(spark, out_dir, "crime_stats"),
        partition_by=["crime_year"], cluster_by=["crime_year", "stat_id"],
    )


LICENSE_COLUMNS = [
    "license_id", "trade_name", "community", "license_types", "license_type_list", "status",
    "status_year", "first_issued", "expiry_date",
]


def load_business_licenses_tables(spark: SparkSession, root: str) -> Loaded:
    raw = read_raw(spark, root, "business_licenses")
    table = raw.withColumn("community", norm_name("community")).withColumn(
        "license_type_list", split_types("license_types")
    ).select(*LICENSE_COLUMNS)
    flagged = table.filter(F.col("expiry_date") < F.col("first_issued")).select(
        "license_id", "community", "first_issued", "expiry_date",
        F.lit("expiry before first issue").alias("issue"),
    )
    return Loaded(table, table.limit(0), flagged)


def load_business_licenses(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Licences with normalized names and split type lists; stores the validation report."""
    t = load_business_licenses_tables(spark, root)
    write_and_read(t.report, output_dir(spark, out_dir, "business_licenses_validation"))
    return write_and_read(t.table, output_dir(spark, out_dir, "business_licenses"))


REQUEST_STATE_COLUMNS = [
    "request_id", "requested_at", "updated_at", "closed_at", "status", "source", "service_name",
    "agency", "division", "community", "year", "latitude", "longitude", "notes", "version_count",
]


def current_requests(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every request with the count of distinct versions seen."""
    return latest_requests(spark, root, version_count=True).withColumn(
        "year", F.when(F.col("requested_year") > 0, F.col("requested_year")).cast("int")
    ).select(*REQUEST_STATE_COLUMNS)


def load_service_requests(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Current state of every service request, stored as a table."""
    return write_and_read(current_requests(spark, root), output_dir(spark, out_dir, "service_requests"))

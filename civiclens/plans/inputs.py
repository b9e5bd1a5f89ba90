"""Cleaned inputs shared by the derived tables and analyses.

Each function reads one raw table from a catalogue folder and returns a lazy
DataFrame with community names normalized.  When the catalogue carries
prepared inputs (``civiclens.sources.raw.Catalogue``, written by
``civiclens.plans.staging``), the de-duplication and latest-version steps are
read from those tables instead of being recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.functions.expressions import norm_name, strict_bands, utc_year
from civiclens.operators.core import first_per_key, latest_per_key
from civiclens.sources.raw import prepared_path, read_raw
from civiclens.sources.schemas import RAW_SCHEMAS

# Household median income bounds of the study: low (0, 84705), medium
# (84705, 112016), high above 112016; a value on a bound is left unlabelled.
INCOME_BOUNDS = (0, 84705, 112016)
INCOME_LABELS = ("low", "medium", "high")

CENSUS_MEASURES = (
    "household_count", "mean_income", "median_income", "residents_over_15",
    "non_edu_pct", "post_sec_pct", "uni_pct",
)


def income_band(col: str = "median_income"):
    return strict_bands(col, INCOME_BOUNDS, INCOME_LABELS)


def census_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every census row with its community normalized."""
    return read_raw(spark, root, "community_census").withColumn("community", norm_name("community"))


def census_by_name(census: DataFrame) -> DataFrame:
    """One census row per normalized community: the one with the smallest census_id."""
    cols = [c for c in census.columns if c != "community"]
    return first_per_key(census, "community", "census_id", cols)


def banded_census_by_name(spark: SparkSession, root: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Census per community (smallest census_id) with its income band.

    ``cols`` limits the census columns carried (community and income_band are
    always there), so only those are read from the scan.
    """
    staged = prepared_path(root, "census_by_name")
    rows = spark.read.parquet(staged) if staged else census_rows(spark, root)
    if cols is not None:
        keep = ["census_id", "community", "median_income", *[c for c in cols if c not in ("income_band",)]]
        rows = rows.select(*dict.fromkeys(keep))
    out = (rows if staged else census_by_name(rows)).withColumn("income_band", income_band())
    if cols is not None:
        out = out.select("community", *[c for c in dict.fromkeys([*cols, "income_band"]) if c != "community"])
    return out


def population_by_year(
    spark: SparkSession, root: str, cols: Sequence[str] = ("population",), years: Sequence[int] | None = None
) -> DataFrame:
    """One population row per (community, year of census_date): greatest record_id wins.

    ``years`` keeps only those census years; it is also applied as a
    census_date range so that the Parquet scan can skip row groups.
    """
    payload = ["record_id", *[c for c in cols if c != "record_id"]]
    staged = prepared_path(root, "population_by_year")
    if staged:
        out = spark.read.parquet(staged).select("community", "year", *payload)
        return out.filter(F.col("year").isin(list(years))) if years is not None else out
    raw = read_raw(spark, root, "population_history")
    if years is not None:
        ys = list(years)
        raw = raw.filter(
            (F.col("census_date") >= F.make_date(F.lit(min(ys)), F.lit(1), F.lit(1)))
            & (F.col("census_date") < F.make_date(F.lit(max(ys) + 1), F.lit(1), F.lit(1)))
            & F.year("census_date").isin(ys)
        )
    pop = raw.select(
        norm_name("community").alias("community"), F.year("census_date").alias("year"), *payload
    )
    return latest_per_key(
        pop.filter(F.col("community").isNotNull()), ["community", "year"], "record_id", ["community", "year", *payload]
    )


def crime_rows(spark: SparkSession, root: str, cols: Sequence[str]) -> DataFrame:
    """Crime statistics with republished repeats removed, names and groups normalized.

    Rows that share a stat_id are identical copies, so projecting the needed
    columns first and then dropping exact duplicates is one narrow hash
    aggregate that reads only those columns from the scan.
    """
    wanted = ["stat_id", *[c for c in cols if c != "stat_id"]]
    staged = prepared_path(root, "crime_stats_unique")
    if staged:
        # Stored in crime_year folders; the declared schema keeps crime_year's type.
        out = spark.read.schema(RAW_SCHEMAS["crime_stats"]).parquet(staged).select(*wanted)
    else:
        out = read_raw(spark, root, "crime_stats").select(*wanted).distinct()
    if "community" in wanted:
        out = out.withColumn("community", norm_name("community"))
    if "group_category" in wanted:
        out = out.withColumn("group_category", F.lower("group_category"))
    return out


REQUEST_COLUMNS = [
    "request_id", "requested_at", "updated_at", "closed_at", "status", "source",
    "service_name", "agency", "division", "community", "requested_year",
    "latitude", "longitude", "notes",
]
# What the study's outputs read of a request; other columns come from the raw table.
STAGED_REQUEST_COLUMNS = ["request_id", "updated_at", "service_name", "agency", "community", "requested_year"]


def latest_requests(
    spark: SparkSession, root: str, cols: Sequence[str] | None = None, *, version_count: bool = False
) -> DataFrame:
    """Current state of each service request: the version with the greatest updated_at.

    Adds ``year`` (the stated requested_year when positive, else NULL) when
    requested; community is normalized after the pick.
    """
    wanted = list(cols) if cols else list(REQUEST_COLUMNS)
    need = ["request_id", "updated_at", *[c for c in wanted if c not in ("request_id", "updated_at", "year")]]
    if "year" in wanted and "requested_year" not in need:
        need.append("requested_year")
    staged = prepared_path(root, "service_requests_current")
    if staged and not version_count and set(need) <= set(STAGED_REQUEST_COLUMNS):
        out = spark.read.parquet(staged).select(*need)
    else:
        raw = read_raw(spark, root, "service_requests")
        out = latest_per_key(
            raw.select(*need), "request_id", "updated_at", need,
            version_count="version_count" if version_count else None,
        )
    if "community" in need:
        out = out.withColumn("community", norm_name("community"))
    if "year" in wanted:
        out = out.withColumn(
            "year", F.when(F.col("requested_year") > 0, F.col("requested_year")).cast("int")
        )
    return out


def request_year(col: str = "requested_at"):
    """Calendar (UTC) year of a request timestamp."""
    return utc_year(col).cast("int")

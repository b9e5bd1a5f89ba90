"""End-to-end run of the study: every derived table and analysis, each stored as a table.

The cleaned inputs are staged once per run (``civiclens.plans.staging``), then
outputs are written one by one into fresh attempt folders (see
``civiclens.sources.sinks``); an output counts as written once its attempt is
recorded in the run's manifest, which is the run's commit log.  A re-run with the same run folder
skips outputs already in the manifest and writes the others again into fresh
attempt folders, so a stop at any point costs at most the output in flight.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.plans import analyses as A
from civiclens.plans import tables as T
from civiclens.plans.staging import prepare_catalogue
from civiclens.sources.raw import files_version, read_raw
from civiclens.sources.sinks import commit_table, output_dir, run_tag

MANIFEST = "_manifest"
STUDY_TABLES = ("community_census", "population_history", "crime_stats", "business_licenses", "service_requests")
_MANIFEST_SCHEMA = "output string, rows long, path string"


def study_outputs(year: int, prior_year: int, years: tuple[int, ...]) -> list[tuple[str, Callable, dict]]:
    """(name, builder, write options) of every output of the study, in dependency order."""
    return [
        ("census_snapshot", lambda s, r: read_raw(s, r, "community_census"), {}),
        ("census_banded", T.census_banded, {}),
        ("income_education", T.income_education_frame, {}),
        ("incident_rates", lambda s, r: T.incident_rates(s, r, year), {}),
        ("yearly_crime_rates", lambda s, r: T.yearly_rates(s, r, years), {"order_by": ["year", "community"]}),
        ("license_change", lambda s, r: T.license_change_frame(s, r, prior_year, year), {}),
        ("crime_rate_change", lambda s, r: T.crime_rate_change_frame(s, r, prior_year, year),
         {"order_by": ["change_pct"]}),
        ("crime_rate_by_income", lambda s, r: A.crime_rate_by_income(s, r, year), {}),
        ("dominant_crime_low_income", lambda s, r: A.dominant_crime_low_income(s, r, year), {}),
        ("dominant_crime_high_income", lambda s, r: A.dominant_crime_high_income(s, r, year), {}),
        ("income_crime_profile", lambda s, r: A.income_crime_profile(s, r, year), {}),
        ("income_crime_regression", lambda s, r: A.income_crime_regression(s, r, year), {}),
        ("crime_rate_by_education", lambda s, r: A.crime_rate_by_education(s, r, year), {}),
        ("dominant_crime_educated", lambda s, r: A.dominant_crime_educated(s, r, year=year), {}),
        ("regulated_outlets_vs_crime", lambda s, r: A.regulated_outlets_vs_crime(s, r, year), {}),
        ("crime_business_change_regression",
         lambda s, r: A.crime_business_change_regression(s, r, prior_year, year), {}),
        ("top_businesses_high_income", lambda s, r: A.top_businesses(s, r, "high", year), {}),
        ("top_businesses_low_income", lambda s, r: A.top_businesses(s, r, "low", year), {}),
        ("top_agency_by_crime_rate", lambda s, r: A.top_agency_by_crime_rate(s, r, year), {}),
        ("top_service_by_crime_count", lambda s, r: A.top_service_by_crime_count(s, r, year), {}),
        ("disorder_crime_regression", lambda s, r: A.disorder_crime_regression(s, r, year), {}),
        ("top_services_high_income", A.top_services_high_income, {}),
        ("top_services_low_income", A.top_services_low_income, {}),
        ("request_volume_by_income", A.request_volume_by_income, {}),
    ]


def read_manifest(spark: SparkSession, run_dir: str) -> DataFrame | None:
    try:
        return spark.read.schema(_MANIFEST_SCHEMA).json(f"{run_dir}/{MANIFEST}")
    except AnalysisException:
        return None


def run_study(
    spark: SparkSession, root: str, run_dir: str, *, year: int = 2016, prior_year: int = 2015,
    years: tuple[int, ...] = tuple(range(2012, 2017)), parallel: int = 4,
) -> DataFrame:
    """Build and store every output not yet in the run's manifest; return the manifest.

    Outputs don't depend on each other once the inputs are staged, so up to
    ``parallel`` of them run as concurrent Spark jobs (each writes its own
    folder); the manifest is appended from this thread only, after each write.
    """
    catalogue = prepare_catalogue(spark, root, f"{run_dir}/_inputs")
    done_df = read_manifest(spark, run_dir)
    done = {r["output"] for r in done_df.select("output").distinct().collect()} if done_df is not None else set()
    todo = [(n, b, o) for n, b, o in study_outputs(year, prior_year, years) if n not in done]

    def write(item: tuple[str, Callable, dict]) -> tuple[str, int, str]:
        name, build, opts = item
        path = commit_table(build(spark, catalogue), f"{run_dir}/{name}", log=False, **opts)
        return name, spark.read.parquet(path).count(), path

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for name, rows, path in pool.map(write, todo):
            spark.createDataFrame([(name, rows, path)], _MANIFEST_SCHEMA).coalesce(1).write.mode("append").json(
                f"{run_dir}/{MANIFEST}"
            )
    manifest = read_manifest(spark, run_dir)
    if manifest is None:
        return spark.createDataFrame([], "output string, rows long")
    return manifest.groupBy("output").agg(F.max("rows").alias("rows"))


def socio_crime_report_run(
    spark: SparkSession, root: str, out_dir: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Run the whole study over ``root``; one (output, rows) row per stored output.

    The run folder is named by ``run_id`` (default: derived from ``root`` and the state of
    its files), so a second call resumes the first one unless the input has changed.
    """
    tag = run_id or run_tag("report", str(root), files_version(spark, root, STUDY_TABLES))
    return run_study(spark, root, output_dir(spark, out_dir, "report", tag))

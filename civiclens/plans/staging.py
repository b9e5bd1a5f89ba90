"""Preparing the cleaned inputs once, for runs that build many outputs.

The de-duplicated crime rows, the current state of every request, the
population per (community, year) and the census per community are each the
result of a shuffle over a raw table.  A run that builds many outputs commits
them once and hands the jobs a ``Catalogue`` that points at them, so each raw
table is cleaned once per run instead of once per output.  Staged tables are
committed like any other table, so a resumed run reuses those already written.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from civiclens.operators.core import latest_per_key
from civiclens.plans.inputs import STAGED_REQUEST_COLUMNS, census_by_name, census_rows, population_by_year
from civiclens.sources.raw import Catalogue, catalogue_root, read_raw
from civiclens.sources.sinks import commit_table, committed_path


# Write options per staged input: crime rows are stored in one folder per
# crime_year, so the many jobs that read one year or a few read only those
# folders (partition pruning) instead of every crime row.
STAGE_OPTIONS: dict[str, dict] = {"crime_stats_unique": {"partition_by": ("crime_year",)}}


def staged_inputs(spark: SparkSession, root: str) -> dict[str, Callable[[], DataFrame]]:
    return {
        "crime_stats_unique": lambda: read_raw(spark, root, "crime_stats").distinct(),
        "service_requests_current": lambda: latest_per_key(
            read_raw(spark, root, "service_requests").select(*STAGED_REQUEST_COLUMNS), "request_id", "updated_at",
            STAGED_REQUEST_COLUMNS,
        ),
        "population_by_year": lambda: population_by_year(spark, root, ("population", "dwelling_count")),
        "census_by_name": lambda: census_by_name(census_rows(spark, root)),
    }


def prepare_catalogue(
    spark: SparkSession, root: str | Catalogue, stage_dir: str, parallel: int = 4
) -> Catalogue:
    """Commit the cleaned inputs of ``root`` under ``stage_dir`` (reusing committed ones).

    The inputs are independent, so up to ``parallel`` are written as concurrent
    Spark jobs, each into its own folder.
    """
    raw_root = catalogue_root(root)

    def stage(item: tuple[str, Callable[[], DataFrame]]) -> tuple[str, str]:
        name, build = item
        table_dir = f"{stage_dir.rstrip('/')}/{name}"
        return name, committed_path(spark, table_dir) or commit_table(
            build(), table_dir, **STAGE_OPTIONS.get(name, {})
        )

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        paths = list(pool.map(stage, staged_inputs(spark, raw_root).items()))
    return Catalogue(raw_root, tuple(paths))

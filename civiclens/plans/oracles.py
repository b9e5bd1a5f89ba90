"""DuckDB statements that state what each query returns, used to test the Spark jobs.

Each ``sql/<query>.sql`` file sits in the package that holds the query's code
(``civiclens.sources`` for the loaders, ``civiclens.streaming`` for the
streams, ``civiclens.plans`` for the rest).  It is a self-contained DuckDB
query over the raw tables registered as views under their own names
(community_census, population_history, crime_stats, business_licenses,
service_requests), with the session time zone set to UTC.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parents[1]
SQL_DIRS = tuple(PACKAGE_DIR / pkg / "sql" for pkg in ("sources", "plans", "streaming"))


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for d in SQL_DIRS for p in sorted(d.glob("*.sql"))}

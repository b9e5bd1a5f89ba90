"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb

TABLES = ("community_census", "population_history", "crime_stats", "business_licenses", "service_requests", "community_areas")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'America/Edmonton'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return 0.0 if abs(v) < 1e-9 else float(f"{v:.9g}")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return _norm(float(v))
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


SPARK_TYPE_OF_DUCK = {
    "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string", "DATE": "date",
    "TIMESTAMP WITH TIME ZONE": "timestamp", "BOOLEAN": "boolean", "VARCHAR[]": "array<string>",
}


def duck_types(con, sql: str) -> list[str]:
    rel = con.sql(sql)
    return [SPARK_TYPE_OF_DUCK.get(str(t), str(t)) for t in rel.types]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def _key(r):
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str:
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    return (
        f"spark {len(a)} rows, duckdb {len(b)} rows; only in spark: {sorted(sa - sb, key=_key)[:limit]}; "
        f"only in duckdb: {sorted(sb - sa, key=_key)[:limit]}"
    )

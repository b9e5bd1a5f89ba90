"""Exports with every oddity of delimited text, read in blocks of a few bytes. All rows are made up for the tests."""

from __future__ import annotations

import csv
import random
from datetime import date, datetime, timezone

import pytest

from civiclens.sources.exports import _with_earlier_quotes, import_exports, read_export, read_records
from civiclens.sources.schemas import RAW_SCHEMAS


def write(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


@pytest.fixture()
def small_blocks(spark):
    """Makes Spark split files into blocks of 50 bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "50", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("seed", range(3))
def test_records_match_those_of_a_plain_reader(spark, scratch_dir, small_blocks, seed):
    rng = random.Random(seed)
    expected = []
    for k in range(2):
        rows = [["".join(rng.choice(['a', 'é', ' ', ',', '"', '\n', '\r\n', "long words " * 5]) for _ in range(rng.randrange(8))) or "x" for _ in range(3)] for _ in range(60)]
        with open(f"{scratch_dir}/{k}.csv", "w", encoding="utf-8", newline="") as f:
            csv.writer(f, lineterminator="\n").writerows(rows)
        expected += rows
    records = [r.record for r in read_records(spark, scratch_dir).collect()]
    assert sorted(next(csv.reader([r] if "\n" not in r else r.splitlines(keepends=True))) for r in records) == sorted(expected)


def test_quotes_are_counted_where_lines_are_read(spark):
    rows = [("a", 0, 1), ("a", 0, 2), ("a", 0, 0), ("a", 0, 3), ("a", 0, 1), ("a", 50, 1), ("b", 50, 4), ("b", 50, 1), ("c", 0, 0), ("c", 0, 5), ("c", 0, 0)]
    lines = spark.createDataFrame(rows, "file string, block long, quotes int").coalesce(1)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        counted = _with_earlier_quotes(lines)
        assert [r.earlier for r in counted.collect()] == [0, 1, 3, 3, 6, 0, 0, 4, 0, 0, 5]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert "Exchange" not in counted._jdf.queryExecution().executedPlan().toString()


def test_values_of_files_with_different_headers(spark, scratch_dir, small_blocks):
    write(f"{scratch_dir}/a.csv", '﻿population,community,extra,census_date,record_id,dwelling_count\r\n'
          '12,"The ""Old"" Mill, North",x,2016-04-01,1,5\r\n'
          'many,"Two\r\nLines",y,2016-04-01,2,6\r\n')
    write(f"{scratch_dir}/b.csv", 'record_id,community,census_date,dwelling_count,population\n'
          '3,"",2016-13-01,,7\n4,,2017-04-01,1.5,99999999999999999999\n5,  padded  ,2018-04-01,1,1')
    rows = {r.record_id: r for r in read_export(spark, scratch_dir, RAW_SCHEMAS["population_history"]).collect()}
    day = date(2016, 4, 1)
    assert {k: tuple(r)[1:5] for k, r in rows.items()} == {
        1: ('The "Old" Mill, North', day, 12, 5), 2: ("Two\r\nLines", day, None, 6), 3: ("", None, 7, None),
        4: (None, date(2017, 4, 1), None, None), 5: ("  padded  ", date(2018, 4, 1), 1, 1)}
    assert {k: [tuple(b) for b in r.bad_values] for k, r in rows.items() if r.bad_values} == {
        2: [("population", "many")], 3: [("census_date", "2016-13-01")], 4: [("population", "99999999999999999999"), ("dwelling_count", "1.5")]}


def test_a_missing_column_is_named(spark, scratch_dir):
    write(f"{scratch_dir}/short.csv", "record_id,community\n1,A\n")
    with pytest.raises(ValueError, match="short.csv lacks the columns census_date, population, dwelling_count"):
        read_export(spark, scratch_dir, RAW_SCHEMAS["population_history"])


def test_tables_and_report_are_stored(spark, scratch_dir):
    import os

    os.makedirs(f"{scratch_dir}/in/community_areas")
    write(f"{scratch_dir}/in/community_areas/1.csv", "community,land_area_km2,area_id\nA,1.5,1\nB,?,2\nC,?,3\n")
    tables, report = import_exports(spark, f"{scratch_dir}/in", ["community_areas"], f"{scratch_dir}/out")
    assert sorted(tuple(r) for r in tables["community_areas"].collect()) == [(1, "A", 1.5, []), (2, "B", None, ["land_area_km2"]), (3, "C", None, ["land_area_km2"])]
    assert [tuple(r) for r in report.collect()] == [("community_areas", "land_area_km2", "?", 2)]


def test_timestamps_without_a_zone_are_utc(spark, scratch_dir):
    from pyspark.sql import types as T

    write(f"{scratch_dir}/t.csv", 'at\n2016-01-02 03:04:05.000006\n2016-01-02T03:04:05+01:00\n2016-01-02\n')
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Edmonton")
    try:
        rows = read_export(spark, scratch_dir, T.StructType([T.StructField("at", T.TimestampType())])).selectExpr("unix_micros(at) AS t").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    utc = [datetime(2016, 1, 2, 3, 4, 5, 6, timezone.utc), datetime(2016, 1, 2, 2, 4, 5, 0, timezone.utc), datetime(2016, 1, 2, tzinfo=timezone.utc)]
    assert sorted(r.t for r in rows) == sorted(int(u.timestamp()) * 10**6 + u.microsecond for u in utc)

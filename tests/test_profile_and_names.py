"""Column profiles against plain counting, and name matching against all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from civiclens.operators.names import closest_names
from civiclens.plans.profile import catalogue_column_profile, column_values
from civiclens.sources.schemas import RAW_SCHEMAS


@pytest.mark.parametrize("catalogue", ["sf0.001", "odd"])
def test_profile_matches_plain_counts(spark, data_dir, catalogue):
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in catalogue_column_profile(spark, str(data_dir / catalogue)).collect()}
    expected = {}
    for name, schema in RAW_SCHEMAS.items():
        table = pq.read_table(data_dir / catalogue / f"{name}.parquet")
        for column in schema.fieldNames():
            values = ["nan" if v != v else v for v in table[column].to_pylist()]
            counts = Counter(v for v in values if v is not None)
            expected[name, column] = (len(values), values.count(None), len(counts), max(counts.values(), default=0))
    assert got == expected


def test_values_are_told_apart_as_stored(spark):
    rows = [(0.0, "a"), (-0.0, "a "), (float("nan"), "A"), (float("nan"), ""), (None, None)]
    table = spark.createDataFrame(rows, "x double, s string")
    got = sorted(r.n for r in column_values(table, "t").collect() if r.column_name == "x" and r.value is not None)
    assert got == [2, 2]
    assert sum(r.value is not None for r in column_values(table, "t").collect() if r.column_name == "s") == 4
    empty = column_values(table.where("false"), "t").collect()
    assert sorted((r.column_name, r.value, r.n) for r in empty) == [("s", None, 0), ("x", None, 0)]


def test_values_of_a_large_column_are_spread_over_many_tasks(spark):
    table = spark.range(40_000, numPartitions=2).select("id", (F.col("id") % 3).alias("third"))
    rows = column_values(table, "t").where("value is not null").withColumn("task", F.spark_partition_id()).collect()
    assert {r.value: r.n for r in rows if r.column_name == "third"} == {"0": 13_334, "1": 13_333, "2": 13_333}
    assert {r.value: r.n for r in rows if r.column_name == "id"} == {str(i): 1 for i in range(40_000)}
    assert max(Counter(r.task for r in rows).values()) < 400


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_closest_names_match_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("AB É") for _ in range(rng.randrange(9)))
    known, reported = {word() for _ in range(60)}, {word() for _ in range(80)}
    expected = []
    for r in reported:
        fewest = min(edits_between(r, k) for k in known)
        expected += [(r, k, fewest) for k in known if fewest <= 2 and edits_between(r, k) == fewest]
    frame = lambda names, column: spark.createDataFrame([(n,) for n in [*names, *names, None]], f"{column} string")
    got = [tuple(r) for r in closest_names(frame(reported, "reported_name"), frame(known, "name")).collect()]
    assert sorted(got) == sorted(expected) and len({e for _, _, e in expected}) == 3

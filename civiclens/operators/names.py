"""Matching misspelled names to the known names that they most resemble."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_deletions(text: Column, edits: int) -> Column:
    """``text`` and every text left after up to ``edits`` of its characters are deleted."""
    def shorter(t: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(t))), lambda i: F.concat(F.left(t, i - 1), F.substr(t, i + 1)))

    found = last = F.array(text)
    for _ in range(edits):
        last = F.array_distinct(F.flatten(F.transform(last, shorter)))
        found = F.concat(found, last)
    return F.array_distinct(found)


def closest_names(reported: DataFrame, known: DataFrame, edits: int = 2) -> DataFrame:
    """(reported_name, name, edits): the ``known`` names (column name) that need the fewest insertions, deletions and replacements.

    All ties are kept; a name that needs more than ``edits`` has no row.  Two names that close have a text in common
    after up to ``edits`` deletions from each, so only names that meet in such a text are compared.
    NULL names match nothing.
    """
    left = reported.select("reported_name").where("reported_name IS NOT NULL").distinct()
    right = known.select("name").where("name IS NOT NULL").distinct()
    left = left.select("reported_name", F.explode(with_deletions(F.col("reported_name"), edits)).alias("part"))
    right = right.select("name", F.explode(with_deletions(F.col("name"), edits)).alias("part"))
    pairs = left.join(right, "part").select("reported_name", "name").distinct()
    near = pairs.withColumn("edits", F.levenshtein("reported_name", "name")).where(F.col("edits") <= edits)
    fewest = F.min("edits").over(Window.partitionBy("reported_name"))
    return near.withColumn("fewest", fewest).where("edits = fewest").drop("fewest")

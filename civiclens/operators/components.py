"""Connected components of large graphs given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclens.sources.sinks import stored


def _with_smallest(links: DataFrame) -> DataFrame:
    """Each (node, other) link beside the smallest node next to ``node``."""
    smallest = links.groupBy("node").agg(F.min("other").alias("low"))
    return links.join(smallest, "node").select("node", "other", F.least("node", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of ``links`` (src, dst): the smallest node that each node is connected to.

    Roots themselves have no row.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then
    its smaller ones, over to the smallest. Long chains shrink by halves, so the
    number of rounds grows with the logarithm of their length. Minima are combined before they
    are shuffled and joins split hot nodes, so no task holds all links of a node.
    """
    pairs = stored(
        links.where("src <> dst")
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), "links",
    )
    before = None
    while True:
        both = pairs.select(F.col("src").alias("node"), F.col("dst").alias("other")).union(
            pairs.select(F.col("dst").alias("node"), F.col("src").alias("other")))
        large = _with_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        small = _with_smallest(large)
        pairs = stored(
            small.select(F.explode(F.array(
                F.struct(F.col("other").alias("src"), F.col("low").alias("dst")),
                F.struct(F.col("node").alias("src"), F.col("low").alias("dst")),
            )).alias("p")).select("p.*").where("src <> dst").distinct(), "links",
        )
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.select(F.col("src").alias("node"), F.col("dst").alias("root"))
        before = now

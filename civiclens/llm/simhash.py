"""Near-duplicate detection with SimHash fingerprints.

Every text gets a 64-bit fingerprint of its word shingles. Two fingerprints that differ in
at most ``max_distance`` bits have a common value within half that distance of both. So
each distinct fingerprint emits all its variants within half the distance, a shuffle brings
equal variants together, and neighbours there are linked. A variant is met by at most as
many fingerprints as have it in their ball (65 for distance 2), so no group grows with the
data, and copies share one fingerprint before anything is emitted.

Defined results: a null text is an empty text; texts without words have fingerprint zero and
are linked like any other; a null doc_id is never the smallest of its component unless all
are null; rows that share a doc_id are linked each by its own text, and of repeated rows one
stays when near copies are removed; other columns are ignored or, when filtering, kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civiclens.llm.storage import stored
from civiclens.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the words between ASCII white space, A-Z lower-cased, as an unsigned integer."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    ones, n = np.zeros(64, np.int64), max(1, len(words) - shingle_words + 1)
    for a in range(0, n, 1 << 16):
        part = words[a:a + (1 << 16) + shingle_words - 1]
        grams = zip(*(part[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.array([xxh64_intdigest(b" ".join(g), SEED) for g in grams], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def row_hash() -> Column:
    """Tells rows apart whose doc_id is null or repeated."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, row, fp): the fingerprint of each document as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2)
            fps = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(fps.view(np.int64))], ["doc_id", "row", "fp"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_hash().alias("row"), "text")
    return rows.mapInArrow(run, "doc_id long, row long, fp long")


def links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(src, dst) links that connect all fingerprints (column fp) within ``max_distance`` bits.

    ``max_distance`` is even: two fingerprints in one ball are then never further apart.
    """
    if max_distance % 2 or max_distance < 0:
        raise ValueError("max_distance must be even")
    masks = [sum(1 << b for b in bits) for k in range(max_distance // 2 + 1) for bits in combinations(range(64), k)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    variants = distinct.select("fp", F.explode(F.array(*(F.col("fp").bitwiseXOR(F.lit(m)) for m in signed))).alias("variant"))
    neighbour = F.lag("fp").over(Window.partitionBy("variant").orderBy("fp"))
    return (
        variants.select(F.col("fp").alias("src"), neighbour.alias("dst"))
        .where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance)
        .distinct()
    )


def _first_rows(prints: DataFrame, max_distance: int) -> DataFrame:
    """(fp, own, first): the row with the smallest doc_id among those with a fingerprint, and in its whole component."""
    own = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("own")
    distinct = stored(prints.groupBy("fp").agg(own), "simhash-distinct")
    roots = connected_components(stored(links(distinct.select("fp"), max_distance), "simhash-links"))
    grouped = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    grouped = stored(grouped, "simhash-groups")
    return grouped.join(grouped.groupBy("root").agg(F.min("own").alias("first")), "root").select("fp", "own", "first")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fp, component_id): the smallest doc_id that chains of links lead to, itself included."""
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    firsts = _first_rows(prints, max_distance).select("fp", F.col("first.doc_id").alias("component_id"))
    return prints.join(firsts, "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without near copies: of each component the document with the smallest doc_id stays."""
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("place")
    kept = _first_rows(prints, max_distance).where("own = first").select("first.doc_id", "first.row").select(place, "row")
    rows = docs.select(place, row_hash().alias("row"), F.struct("*").alias("doc"))
    return rows.join(kept, ["place", "row"], "left_semi").dropDuplicates(["place", "row"]).select("doc.*")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document of the ``documents`` table."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")

"""Ranked lexical search over max-sketches of documents.

``index_documents`` stores what a search needs of each document, in chunks of bounded size: its terms with
their numbers, and a sketch. The sketch has a fixed number of coordinates, to which terms are hashed; each
holds the greatest number of any of its terms. As a term's impact grows with its number, that is also the greatest
impact, whatever the statistics of the corpus are.

A query looks all its terms up in the sketches at once. The weighted sum of what it finds is never below a document's
score. Documents are then scored exactly by descending bound until the next bound can't enter the best ones found so
far. These are kept from chunk to chunk, so most chunks are settled by their sketches. Each task returns its best documents,
and the best of these are the result.

Queries are a set of any size; they are worked through in blocks of bounded size, each against all documents.

Defined results: a null text has no terms and is never found; rows with the same item_id, nulls included, are one item; an
item without terms finds nothing; a null doc_id comes after others of equal score; repeated rows are
found each; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civiclens.llm.storage import stored, text_slices
from civiclens.llm.words import byte_table, coded_words, translated

TOP = 50
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TERM_BYTES = byte_table({bytes(b for b in range(128) if not chr(b).isalnum()): b" "})
CHUNK_CHARS = 4_000_000
BLOCK_TERMS = 20_000
RESCORED = 64  # documents scored exactly at a time
LEAST_WIDTH = 64  # coordinates of a sketch; at least twice the document's distinct terms
EXACT_COUNTS = 128  # greater ones are rounded up to a power of two in sketches

INDEX = (
    "doc_ids array<bigint>, n_terms array<bigint>, terms array<string>, doc_counts array<int>, "
    "distinct array<int>, places binary, counts binary, widths array<int>, sketches binary"
)


def _sketch_codes(counts: np.ndarray) -> np.ndarray:
    """Counts as single bytes, never rounded down."""
    high = EXACT_COUNTS + np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64)
    return np.where(counts < EXACT_COUNTS, counts, high).astype(np.uint8)


CODE_COUNTS = np.array([c if c < EXACT_COUNTS else 1 << min(c - EXACT_COUNTS, 40) for c in range(256)], np.int64)


def term_hashes(terms: list[str]) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, terms), np.uint64, len(terms)).view(np.int64)


def index_documents(docs: DataFrame) -> DataFrame:
    """Terms and max-sketches of ``docs`` (doc_id, text), one row per chunk of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = translated(batch.column(1), TERM_BYTES)
            for a, b in text_slices(texts.to_pylist(), CHUNK_CHARS):
                terms, codes, doc = coded_words(texts[a:b])
                pairs, counts = np.unique(doc * np.int64(max(1, len(terms))) + codes, return_counts=True)
                doc, codes = np.divmod(pairs, max(1, len(terms)))
                distinct = np.bincount(doc, minlength=b - a)
                widths = np.maximum(LEAST_WIDTH, 1 << np.ceil(np.log2(np.maximum(2 * distinct, 1))).astype(np.int64))
                starts = np.cumsum(widths) - widths
                sketches = np.zeros(widths.sum(), np.uint8)
                np.maximum.at(sketches, starts[doc] + (term_hashes(terms.to_pylist())[codes] & (widths - 1)[doc]), _sketch_codes(counts))
                columns = [
                    batch.column(0)[a:b], np.bincount(doc, counts, minlength=b - a).astype(np.int64), terms,
                    np.bincount(codes, minlength=len(terms)).astype(np.int32), distinct.astype(np.int32),
                    codes.astype(np.int32).tobytes(), counts.astype(np.int32).tobytes(), widths.astype(np.int32), sketches.tobytes(),
                ]
                yield pa.RecordBatch.from_arrays([
                    pa.array([c], pa.binary()) if isinstance(c, bytes) else pa.ListArray.from_arrays([0, len(c)], c if isinstance(c, pa.Array) else pa.array(c))
                    for c in columns], [field.split()[0] for field in INDEX.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, INDEX)


def query_terms(items: DataFrame) -> DataFrame:
    """(item_id, terms): the distinct terms of each item of ``items`` (item_id, text)."""
    lowered = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    found = items.select("item_id", F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0)).alias("terms"))
    return found.groupBy("item_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("terms")))).alias("terms"))


def document_frequencies(index: DataFrame, terms: pa.Array) -> dict[str, int]:
    """How many documents hold each of ``terms``."""
    shared = index.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            at = pc.index_in(batch.column(0).flatten(), shared.value)
            held = at.is_valid().to_numpy(zero_copy_only=False)
            np.add.at(counts, at.drop_null().to_numpy(), batch.column(1).flatten().to_numpy()[held])
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([shared.value.take(pa.array(seen)), pa.array(counts[seen])], ["term", "n"])

    found = index.select("terms", "doc_counts").mapInArrow(run, "term string, n long")
    return {r["term"]: r["n"] for r in found.groupBy("term").agg(F.sum("n").alias("n")).collect()}  # one row per term of the block


class Chunk:
    """A chunk of the index with the bounds and exact scores that queries ask of it."""

    def __init__(self, row: dict, n_docs: int, n_terms: int) -> None:
        self.doc_ids, self.terms = row["doc_ids"].values, row["terms"].values
        self.no_id = self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        self.ids = self.doc_ids.fill_null(0).to_numpy()
        lengths = row["n_terms"].values.to_pylist()
        self.m = np.array([50 + 50 * n * n_docs // n_terms for n in lengths], np.int64)  # in whole numbers of any size
        doc = np.repeat(np.arange(len(lengths)), row["distinct"].values.to_numpy())
        self.pairs = doc * np.int64(max(1, len(self.terms))) + np.frombuffer(row["places"].as_py(), np.int32)
        self.counts = np.frombuffer(row["counts"].as_py(), np.int32)
        self.widths = row["widths"].values.to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.widths) - self.widths
        most = CODE_COUNTS[np.frombuffer(row["sketches"].as_py(), np.uint8)]
        self.impacts = self.impact(most, np.repeat(self.m, self.widths))

    @staticmethod
    def impact(counts: np.ndarray, m: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * counts // (1000 * counts + 20 * m)

    def bounds(self, hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For each document and query an upper bound of the score. Queries follow each other in ``hashes`` from ``starts``."""
        found = np.empty((len(self.m), len(starts)), np.int64)
        rows = max(1, 2_000_000 // len(hashes))
        for a in range(0, len(self.m), rows):
            part = slice(a, a + rows)
            places = self.starts[part, None] + (hashes & (self.widths[part, None] - 1))
            found[part] = np.add.reduceat(self.impacts[places] * weights, starts, axis=1)
        return found

    def scores(self, docs: np.ndarray, codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of ``docs`` for a query whose terms have these places in the chunk's list (-1: not there)."""
        wanted = docs[:, None] * np.int64(max(1, len(self.terms))) + codes
        at = np.minimum(np.searchsorted(self.pairs, wanted), max(0, len(self.pairs) - 1))
        counts = np.where((codes >= 0) & (self.pairs[at] == wanted), self.counts[at], 0).astype(np.int64)
        return (weights * self.impact(counts, self.m[docs][:, None])).sum(axis=1)


class Best:
    """The best documents found for a query: score, then doc_id."""

    def __init__(self, top: int) -> None:
        self.top, self.scores, self.ids, self.no_id = top, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    def may_enter(self, bounds: np.ndarray, ids: np.ndarray, no_id: np.ndarray) -> np.ndarray:
        if len(self.scores) < self.top:
            return bounds > 0
        before = (no_id < self.no_id[-1]) | ((no_id == self.no_id[-1]) & (ids < self.ids[-1]))
        return (bounds > self.scores[-1]) | ((bounds == self.scores[-1]) & before)

    def add(self, scores: np.ndarray, ids: np.ndarray, no_id: np.ndarray) -> None:
        found = scores > 0
        scores, ids, no_id = (np.append(a, b[found]) for a, b in ((self.scores, scores), (self.ids, ids), (self.no_id, no_id)))
        order = np.lexsort((ids, no_id, -scores))[: self.top]
        self.scores, self.ids, self.no_id = scores[order], ids[order], no_id[order]


def _search_block(index: DataFrame, items: list[tuple[int | None, list[str]]], n_docs: int, n_terms: int, top: int) -> DataFrame:
    """(item_id, doc_id, score): the best documents of each task for a block of queries."""
    terms = pa.array(sorted({t for _, own in items for t in own}), pa.string())
    held = document_frequencies(index, terms)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(t, 0) + 1))) for t in terms.to_pylist()}
    shared = index.sparkSession.sparkContext.broadcast(([i for i, _ in items], [own for _, own in items], weight))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, queries, weight = shared.value
        flat = [t for own in queries for t in own]
        weights, hashes, looked_up = np.array([weight[t] for t in flat], np.int64), term_hashes(flat), pa.array(flat, pa.string())
        ends = np.cumsum([len(own) for own in queries])
        starts = ends - [len(own) for own in queries]
        best = [Best(top) for _ in queries]
        for batch in batches:
            for i in range(batch.num_rows):
                chunk = Chunk({name: column[i] for name, column in zip(batch.schema.names, batch.columns)}, n_docs, n_terms)
                bounds = chunk.bounds(hashes, weights, starts)
                codes = pc.index_in(looked_up, chunk.terms).fill_null(-1).to_numpy().astype(np.int64)
                for q, found in enumerate(best):
                    docs = np.flatnonzero(found.may_enter(bounds[:, q], chunk.ids, chunk.no_id))
                    docs = docs[np.lexsort((chunk.ids[docs], chunk.no_id[docs], -bounds[docs, q]))]
                    own = slice(starts[q], ends[q])
                    while len(docs):
                        now, docs = docs[:RESCORED], docs[RESCORED:]
                        found.add(chunk.scores(now, codes[own], weights[own]), chunk.ids[now], chunk.no_id[now])
                        docs = docs[found.may_enter(bounds[docs, q], chunk.ids[docs], chunk.no_id[docs])]
        for item_id, found in zip(item_ids, best):
            yield pa.RecordBatch.from_arrays([
                pa.array([item_id] * len(found.ids), pa.int64()), pa.array(found.ids, mask=found.no_id), pa.array(found.scores),
            ], ["item_id", "doc_id", "score"])

    columns = [c for c in index.columns if c != "doc_counts"]
    return index.select(*columns).mapInArrow(run, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of ``docs`` for each item of ``items`` (item_id, text)."""
    index = stored(index_documents(docs), "search-index", rows_at_once=1)
    total = index.select(
        F.aggregate("n_terms", F.lit(0).cast("long"), lambda a, n: a + n).alias("terms"), F.size(F.filter("n_terms", lambda n: n > 0)).alias("docs"),
    ).agg(F.sum("docs").alias("docs"), F.sum("terms").alias("terms")).first()
    queries = stored(query_terms(items.select(F.col("item_id").cast("long").alias("item_id"), "text")).where(F.size("terms") > 0), "search-queries")
    blocks = math.ceil((queries.agg(F.sum(F.size("terms"))).first()[0] or 0) / block_terms)
    found = []
    for k in range(blocks if total["terms"] else 0):
        block = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).orderBy("item_id").collect()  # about block_terms terms
        if block:
            found.append(_search_block(index, [(r["item_id"], r["terms"]) for r in block], total["docs"], total["terms"], top))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The documents of the ``documents`` table that best match each item of ``benchmark``."""
    return search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))

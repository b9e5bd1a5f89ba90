"""Language-model scores of documents from a log-frequency Bloom filter of word pairs.

Words are counted over all training documents, told apart by 64-bit hashes. Word pairs go into a Bloom filter that holds
quantised counts: a pair that occurs c times is entered once for each level up to
log(c), and probing its levels in turn until one is missing gives the count back within half
a level. A pair's probability mixes that count with the smoothed frequency of its second word.

The filter is split into slices by hash. Slices are broadcast together up to ``FILTER_BYTES``; a
larger filter is probed in several passes, and as every pair lies in one slice, a document's
score is the sum over the passes.

Defined results: a null text is an empty text, which has the end token alone; a null doc_id is
learnt from, never held out; rows that share a doc_id are scored each by its own text; without training
documents all known counts are 0; other columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.llm.storage import stored, text_slices

HELD_OUT_FOLDS = 5
HELD_OUT_FOLD = 1
CHUNK_CHARS = 4_000_000
SLICE_PAIRS = 2_000_000
FILTER_BYTES = 64_000_000
BITS_PER_ENTRY = 10
PROBES = 4
LEVEL = 1.5  # ratio of the counts of one level to those of the level before
BACKOFF = 0.85  # weight of the word's own frequency
END = b"\n"  # never part of a word

CHUNKS = (
    "chunk long, doc_ids array<bigint>, held_out array<boolean>, doc_tokens array<bigint>, "
    "train_tokens long, in_training binary, hashes binary, codes binary"
)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pair_keys(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """64-bit key of each token with the one before it; the end token comes before a document's first."""
    before = np.roll(codes, 1)  # the token before a document is the end of another
    return _mix(_mix(hashes)[before] + hashes[codes])


def level_of(counts: np.ndarray) -> np.ndarray:
    """Levels of counts, from 1."""
    return 1 + np.floor(np.log(counts) / np.log(LEVEL) + 1e-9).astype(np.int64)


def count_of(levels: np.ndarray) -> np.ndarray:
    """Middle of the counts of each level; 0 for level 0."""
    low, high = np.ceil(LEVEL ** (levels - 1.0)), np.ceil(LEVEL ** levels.astype(float)) - 1
    return np.where(levels > 0, (low + np.maximum(low, high)) / 2, 0.0)


def _places(keys: np.ndarray, level: np.ndarray | int, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's 64-bit word of the filter and its ``PROBES`` bits in that word."""
    seed = _mix(keys + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, np.uint64))
    bits = np.zeros(len(keys), np.uint64)
    for i in range(PROBES):
        bits |= np.uint64(1) << (seed >> np.uint64(6 * i) & np.uint64(63))
    return ((seed >> np.uint64(32)) * np.uint64(n_words) >> np.uint64(32)).astype(np.int64), bits


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A filter, as 64-bit words, that holds ``counts`` of ``keys``."""
    levels = level_of(counts)
    packed = np.zeros(1 + int(levels.sum()) * BITS_PER_ENTRY // 64, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys, levels = keys[levels >= level], levels[levels >= level]
        words, bits = _places(keys, level, len(packed))
        np.bitwise_or.at(packed, words, bits)
    return packed


def probe(packed: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Level of each key: how many of its levels in turn are members."""
    levels, left, level = np.zeros(len(keys), np.int64), np.arange(len(keys)), 1
    while len(left):
        words, bits = _places(keys[left], level, len(packed))
        left = left[packed[words] & bits == bits]
        levels[left] = level
        level += 1
    return levels


def _one_list(values: pa.Array) -> pa.ListArray:
    """A column of one row that holds ``values``."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def tokenized_chunks(docs: DataFrame) -> DataFrame:
    """Documents in chunks of bounded size, their words coded by place in the chunk's sorted hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b in text_slices(batch.column(2).to_pylist(), CHUNK_CHARS):
                ids, held, texts = (c.slice(a, b - a) for c in batch.columns)
                split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
                found, doc = split.flatten(), pc.list_parent_indices(split).to_numpy()
                is_word = pc.not_equal(pc.binary_length(found), 0)  # white space at the ends leaves empty strings
                coded = found.filter(is_word).dictionary_encode()
                sizes = np.bincount(doc[is_word.to_numpy(zero_copy_only=False)], minlength=b - a) + 1
                words = [END.decode(), *coded.dictionary.to_pylist()]
                hashes, places = np.unique(np.array([*map(xxh64_intdigest, words)], np.uint64), return_inverse=True)
                codes = np.full(sizes.sum(), places[0], np.int32)
                word_at = np.ones(len(codes), bool)
                word_at[np.cumsum(sizes) - 1] = False
                codes[word_at] = places[1:][coded.indices.to_numpy()]
                in_training = np.bincount(codes[np.repeat(~held.to_numpy(zero_copy_only=False), sizes)], minlength=len(hashes))
                yield pa.RecordBatch.from_arrays([
                    pa.array([chunk]), _one_list(ids), _one_list(held), _one_list(pa.array(sizes)), pa.array([in_training.sum()]),
                    *(pa.array([x.tobytes()], pa.binary()) for x in (in_training.astype(np.int32), hashes, codes)),
                ], ["chunk", "doc_ids", "held_out", "doc_tokens", "train_tokens", "in_training", "hashes", "codes"])
                chunk += 1

    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == HELD_OUT_FOLD, F.lit(False))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text").mapInArrow(run, CHUNKS)


def _tokens(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of a chunk's tokens, where documents start, and the keys of all pairs."""
    hashes = np.frombuffer(row["hashes"], np.uint64)
    codes = np.frombuffer(row["codes"], np.int32)
    sizes = row["doc_tokens"].to_numpy()
    starts = np.cumsum(sizes) - sizes
    return codes, starts, pair_keys(hashes, codes)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows as dictionaries, with lists as Arrow arrays (None for a null list)."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: column[i] for name, column in zip(batch.schema.names, batch.columns)}
            yield {name: value.values if isinstance(value, pa.ListScalar) else value.as_py() for name, value in row.items()}


def _slices(hashes: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """(slice, start, end) of the slices that sorted ``hashes`` fall into by their first ``bits`` bits."""
    own, starts = np.unique(hashes >> np.uint64(63 - bits) >> np.uint64(1), return_index=True)
    return [*zip(own.tolist(), starts.tolist(), [*starts[1:].tolist(), len(hashes)])]


def word_counts(chunks: DataFrame, bits: int) -> DataFrame:
    """(chunk, slice, counts, distinct): training counts of each chunk's words, by slice of their hashes.

    ``distinct`` adds up to the number of distinct training words.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            hashes, counts = np.frombuffer(row["hashes"], np.uint64), np.frombuffer(row["in_training"], np.int32)
            parts = _slices(hashes, bits)
            yield pa.RecordBatch.from_arrays([
                pa.array([s for s, _, _ in parts], pa.int32()), pa.array([row["chunk"]] * len(parts)),
                pa.array([hashes[a:b].tobytes() for _, a, b in parts], pa.binary()), pa.array([counts[a:b].tobytes() for _, a, b in parts], pa.binary()),
            ], ["slice", "chunk", "hashes", "counts"])

    def count(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [*_rows(batches)]
        _, place = np.unique(np.concatenate([np.frombuffer(r["hashes"], np.uint64) for r in rows]), return_inverse=True)
        n = np.bincount(place, np.concatenate([np.frombuffer(r["counts"], np.int32) for r in rows])).astype(np.int64)
        end = 0
        for i, row in enumerate(rows):
            start, end = end, end + len(row["counts"]) // 4
            yield pa.RecordBatch.from_arrays([
                pa.array([row["chunk"]]), pa.array([key[0].as_py()], pa.int32()), pa.array([n[place[start:end]].tobytes()], pa.binary()),
                pa.array([int((n > 0).sum()) if i == 0 else 0]),
            ], ["chunk", "slice", "counts", "distinct"])

    found = chunks.select("chunk", "hashes", "in_training").mapInArrow(split, "slice int, chunk long, hashes binary, counts binary")
    return found.groupBy("slice").applyInArrow(count, "chunk long, slice int, counts binary, distinct long")


def pair_filter(chunks: DataFrame, bits: int) -> DataFrame:
    """(slice, filter): the Bloom filter of each of 2**``bits`` slices of all training pairs.

    Within a slice, 32 bits tell pairs apart: two of its pairs meet far less often than the filter errs.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            codes, _, keys = _tokens(row)
            learnt = np.repeat(~row["held_out"].to_numpy(zero_copy_only=False), row["doc_tokens"].to_numpy())
            found, counts = np.unique(keys[learnt], return_counts=True)
            parts = _slices(found, bits)
            yield pa.RecordBatch.from_arrays([
                pa.array([s for s, _, _ in parts], pa.int32()), pa.array([found[a:b].astype(np.uint32).tobytes() for _, a, b in parts], pa.binary()),
                pa.array([counts[a:b].astype(np.int32).tobytes() for _, a, b in parts], pa.binary()),
            ], ["slice", "pairs", "counts"])

    def build(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = [(np.frombuffer(r["pairs"], np.uint32), np.frombuffer(r["counts"], np.int32)) for r in _rows(batches)]
        keys, place = np.unique(np.concatenate([k for k, _ in read]), return_inverse=True)
        packed = build_filter(keys.astype(np.uint64), np.bincount(place, np.concatenate([c for _, c in read])))
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([packed.tobytes()], pa.binary())], ["slice", "filter"])

    found = chunks.select("held_out", "doc_tokens", "hashes", "codes").mapInArrow(pairs, "slice int, pairs binary, counts binary")
    return found.groupBy("slice").applyInArrow(build, "slice int, filter binary")


def score_documents(docs: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score); scores are log10 probabilities."""
    spark = docs.sparkSession
    chunks = stored(tokenized_chunks(docs), "word-chunks", rows_at_once=1)
    total = chunks.agg(F.coalesce(F.sum("train_tokens"), F.lit(0))).first()[0]
    bits = max(0, total // SLICE_PAIRS).bit_length()
    counts = stored(word_counts(chunks, bits), "word-counts")
    distinct = counts.agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]
    by_chunk = counts.groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("slice", "counts"))).alias("counts"))
    counted = chunks.drop("in_training", "train_tokens").join(by_chunk.select("chunk", F.col("counts.counts").alias("counts")), "chunk")
    filters = stored(pair_filter(chunks, bits), "pair-filter")
    sizes = filters.select("slice", F.length("filter").alias("size")).orderBy("slice").collect()  # one short row per slice
    filled = np.array([s["slice"] for s in sizes], np.uint64)
    passes: list[list[int]] = [[]]
    room = filter_bytes
    for s in sizes:
        if passes[-1] and s["size"] > room:
            passes.append([])
            room = filter_bytes
        passes[-1].append(s["slice"])
        room -= s["size"]

    def scored(slices: list[int], first: bool) -> DataFrame:
        rows = filters.where(F.col("slice").isin(slices)).collect() if slices else []  # filter_bytes at most
        shared = spark.sparkContext.broadcast({r["slice"]: bytes(r["filter"]) for r in rows})

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = {s: np.frombuffer(b, np.uint64) for s, b in shared.value.items()}
            for row in _rows(batches):
                codes, starts, keys = _tokens(row)
                n = np.frombuffer(b"".join(row["counts"].to_pylist()), np.int64)  # slices are in the order of the hashes
                base = (n + 0.5) / (total + 0.5 * (distinct + 1))
                before = np.roll(codes, 1)
                keys, place = np.unique(keys, return_inverse=True)  # each pair is looked up once
                own_slice = keys >> np.uint64(63 - bits) >> np.uint64(1)
                seen = np.full(len(keys), -1.0)  # of pairs that another pass looks up
                if first:
                    seen[~np.isin(own_slice, filled)] = 0
                for s, packed in parts.items():
                    start, end = np.searchsorted(own_slice, np.array([s, s + 1], np.uint64))
                    seen[start:end] = count_of(probe(packed, keys[start:end] & np.uint64(0xFFFFFFFF)))
                context, single = n[before], base[codes]
                seen = np.minimum(seen[place], context)
                mixed = (1 - BACKOFF) * np.maximum(seen, 0) / np.maximum(context, 1) + BACKOFF * single
                logs = np.where(seen < 0, 0, np.log10(np.where(context > 0, mixed, single)))
                add = lambda x: np.add.reduceat(x, starts)
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["chunk"]] * len(starts)), pa.array(np.arange(len(starts))), row["doc_ids"],
                    row["held_out"], row["doc_tokens"], pa.array(add((n > 0)[codes].astype(np.int64))),
                    pa.array(add(np.log10(base)[codes])), pa.array(add(logs)),
                ], ["chunk", "place", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

        return counted.mapInArrow(run, "chunk long, place long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")

    scores = [scored(slices, first=i == 0) for i, slices in enumerate(passes)]
    result = scores[0]
    if len(scores) > 1:
        same = [F.first(c).alias(c) for c in ("doc_id", "held_out", "n_tokens", "n_known", "base_score")]
        result = reduce(DataFrame.union, scores).groupBy("chunk", "place").agg(*same, F.sum("score").alias("score"))
    return result.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document of the ``documents`` table."""
    return score_documents(spark.read.parquet(f"{root}/documents.parquet"))

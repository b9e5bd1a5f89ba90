"""Phrases whose words occur together more often than apart.

Every word of the corpus starts a suffix that runs to the end of its piece of text. The suffixes are dealt by their leading
words, so those that share a phrase meet in one task. There their pointers are sorted by a three-way quicksort that looks
at one word at a time, no deeper than the longest phrase. What equals the pivot shares one more word, so the
size of that part is a phrase's count, and parts that are too small for a frequent phrase are left unsorted.

Equal suffixes of a chunk of texts travel as one pointer with a number. Leading words that are still too many for one task
are split by the word after them, and their counts are added up.

Words are told apart by 64-bit hashes while they are sorted; the phrases found get their words back by a join.

Defined results: a null text is an empty text; a null lang is the language ``und``; null and repeated doc_ids don't
matter, repeated rows count each; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civiclens.llm.storage import stored, text_slices
from civiclens.llm.words import byte_table, coded_words, translated

MAX_WORDS = 3
MIN_COUNT = 10
TOP = 2000
COVERED_PERCENT = 50  # a phrase that occurs this often inside one longer phrase is dropped
PIECE_BYTES = byte_table({b".,;:!?\n\x0b\x0c\r": b".", b"\t": b" "})
CHUNK_CHARS = 4_000_000
BUCKETS = 1 << 14  # of leading words
ROUTE_SUFFIXES = 1 << 19
NO_LANG = "und"

CHUNKS = "langs array<string>, words array<string>, counts array<bigint>, hashes array<bigint>, codes binary, buckets binary"
PHRASES = "w1 long, w2 long, w3 long, n long"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _bucket(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Bucket of the two leading words of a suffix."""
    return (_mix(_mix(first) + second) % np.uint64(BUCKETS)).astype(np.int64)


def _suffixes(hashes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the words of each suffix of at least two words; the third is the last place where a piece ends before it."""
    padded = np.append(codes, [-1, -1])
    first, second, third = padded[:-2], padded[1:-1], padded[2:]
    whole = (first >= 0) & (second >= 0)
    return first[whole], second[whole], np.where(third < 0, len(hashes), third)[whole]


def coded_texts(docs: DataFrame) -> DataFrame:
    """Texts in chunks of bounded size: the words of each language with their numbers, and their places in turn (-1 between pieces)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in batches:
            texts = translated(batch.column(0), PIECE_BYTES)
            for a, b in text_slices(texts.to_pylist(), CHUNK_CHARS):
                spaced = pc.replace_substring(pc.binary_join_element_wise(texts[a:b], "", "."), ".", " . ")
                words, codes, text = coded_words(spaced)
                langs = batch.column(1)[a:b].dictionary_encode()
                lang = langs.indices.to_numpy()[text].astype(np.int64)
                stop = pc.index(words, ".").as_py()
                is_word = codes != stop
                found, places, counts = np.unique(lang[is_word] * len(words) + codes[is_word], return_inverse=True, return_counts=True)
                coded = np.full(len(codes), -1, np.int32)
                coded[is_word] = places
                own_langs, own_words = langs.dictionary.take(pa.array(found // len(words))), words.take(pa.array(found % len(words)))
                names = zip(own_langs.to_pylist(), own_words.to_pylist())
                hashes = np.array([max(1, xxh64_intdigest(f"{lang} {word}")) for lang, word in names], np.uint64)
                first, second, _ = _suffixes(hashes, coded)
                yield pa.RecordBatch.from_arrays([
                    *(pa.ListArray.from_arrays([0, len(x)], x) for x in (own_langs, own_words, pa.array(counts.astype(np.int64)), pa.array(hashes.view(np.int64)))),
                    *(pa.array([x.tobytes()], pa.binary()) for x in (
                        coded, np.bincount(_bucket(hashes[first], hashes[second]), minlength=BUCKETS).astype(np.int32))),
                ], [field.split()[0] for field in CHUNKS.split(", ")])

    return docs.select("text", F.coalesce("lang", F.lit(NO_LANG)).alias("lang")).mapInArrow(run, CHUNKS)


def bucket_sizes(chunks: DataFrame) -> np.ndarray:
    """Suffixes in each bucket of leading words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in batch.column(0):
                sizes += np.frombuffer(buckets.as_py(), np.int32)
        filled = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(sizes[filled])], ["bucket", "n"])

    sizes = np.zeros(BUCKETS, np.int64)
    for r in chunks.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        sizes[r["bucket"]] = r["n"]
    return sizes


def routes_of(sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """First route of each bucket, and over how many routes it is split. Small buckets share a route."""
    splits = np.maximum(1, -(-sizes // most))
    alone = splits > 1
    shared = np.cumsum(np.where(alone, 0, sizes)) // most
    first = np.cumsum(np.where(alone, splits, 0)) - splits + shared.max(initial=0) + 1
    return np.where(alone, first, shared), splits


def sorted_counts(words: list[np.ndarray], n: np.ndarray, least: int, partial: bool = False) -> list[tuple[int, int, int]]:
    """(pointer, depth, count) of the phrases that occur ``least`` times: the first ``depth`` words at the pointer.

    ``n`` is the number of suffixes that a pointer stands for. With ``partial``, phrases shorter than the suffixes are returned
    whatever their count is, since other tasks hold the rest of it. A word 0 ends a suffix.
    """
    found = []
    waiting = [(np.arange(len(n)), 0)]
    while waiting:
        pointers, depth = waiting.pop()
        if n[pointers].sum() < (1 if partial and depth < len(words) - 1 else least):
            continue
        keys = words[depth][pointers]
        pivot = keys[len(keys) // 2]
        equal = pointers[keys == pivot]
        if len(equal) < len(pointers):
            waiting += [(pointers[keys < pivot], depth), (pointers[keys > pivot], depth)]
        if pivot == 0:
            continue
        count = int(n[equal].sum())
        if depth and count >= (1 if partial and depth < len(words) - 1 else least):
            found.append((int(equal[0]), depth + 1, count))
        if depth < len(words) - 1:
            waiting.append((equal, depth + 1))
    return found


def phrase_counts(chunks: DataFrame, least: int = MIN_COUNT, route_suffixes: int = ROUTE_SUFFIXES) -> DataFrame:
    """(w1, w2, w3, n): hashes and number of all phrases of two (w3 = 0) and three words that occur ``least`` times."""
    first_route, splits = routes_of(bucket_sizes(chunks), route_suffixes)
    shared = chunks.sparkSession.sparkContext.broadcast((first_route, splits))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_route, splits = shared.value
        for batch in batches:
            for hashes, codes in zip(*batch.columns):
                hashes = hashes.values.to_numpy().view(np.uint64)
                first, second, third = _suffixes(hashes, np.frombuffer(codes.as_py(), np.int32))
                width = np.int64(len(hashes) + 1)
                pairs, pair = np.unique(first * width + second, return_inverse=True)
                suffixes, n = np.unique(pair * width + third, return_counts=True)
                pair, third = np.divmod(suffixes, width)
                first, second = np.divmod(pairs[pair], width)
                keys = [hashes[first], hashes[second], np.append(hashes, np.uint64(0))[third]]
                bucket = _bucket(keys[0], keys[1])
                route = first_route[bucket] + (_mix(keys[2]) % splits[bucket].astype(np.uint64)).astype(np.int64)
                order = np.argsort(route, kind="stable")
                own, starts = np.unique(route[order], return_index=True)
                parts = [*zip(starts, [*starts[1:], len(order)])]
                columns = [k[order] for k in keys] + [n[order].astype(np.int32)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(own), pa.array(splits[bucket[order[starts]]] > 1),
                    *(pa.array([c[a:b].tobytes() for a, b in parts], pa.binary()) for c in columns),
                ], ["route", "partial", "w1", "w2", "w3", "n"])

    def count(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = [[c.to_pylist() for c in batch.select(["w1", "w2", "w3", "n"]).columns] for batch in batches]
        *words, n = (np.frombuffer(b"".join(part for columns in read for part in columns[i]), t) for i, t in enumerate([np.uint64] * 3 + [np.int32]))
        found = sorted_counts(words, n, least, key[1].as_py())
        at, depth, counts = (np.array(x, np.int64) for x in (zip(*found) if found else ([], [], [])))
        w1, w2, w3 = (w[at].view(np.int64) for w in words)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (w1, w2, np.where(depth == MAX_WORDS, w3, 0), counts)], ["w1", "w2", "w3", "n"])

    dealt = chunks.select("hashes", "codes").mapInArrow(deal, "route long, partial boolean, w1 binary, w2 binary, w3 binary, n binary")
    counted = dealt.groupBy("route", "partial").applyInArrow(count, PHRASES)
    return counted.groupBy("w1", "w2", "w3").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 a² / (left right)) in whole numbers of up to 38 digits."""
    wide = [x.cast("decimal(15,0)") for x in (a, left, right)]
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * wide[0] * wide[0], wide[1] * wide[2])


def collocations(docs: DataFrame, least: int = MIN_COUNT, top: int = TOP, route_suffixes: int = ROUTE_SUFFIXES) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language of ``docs`` (text, lang).

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the cut where they hold together least, ``n`` all words of the language.
    """
    chunks = stored(coded_texts(docs), "phrase-chunks", rows_at_once=1)
    entries = chunks.select(F.explode(F.arrays_zip("langs", "words", "counts", "hashes")).alias("e")).select("e.*")
    words = entries.groupBy(F.col("langs").alias("lang"), F.col("words").alias("word")).agg(F.sum("counts").alias("f"), F.min("hashes").alias("hash"))
    words = stored(words, "phrase-words")
    phrases = stored(phrase_counts(chunks, least, route_suffixes), "phrase-counts")
    scored = _scored(phrases, words.where(F.col("f") >= least))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of the phrases that no longer one covers."""
    pairs = phrases.where("w3 = 0").select("w1", "w2", F.col("n").alias("a"))
    triples = phrases.where("w3 <> 0").withColumnRenamed("n", "a")

    def with_word(df: DataFrame, k: int) -> DataFrame:
        return df.join(words.select(F.col("hash").alias(f"w{k}"), F.col("word").alias(f"word{k}"), F.col("f").alias(f"f{k}"), *(["lang"] if k == 1 else [])), f"w{k}")

    inside = triples.select(F.inline(F.array(F.struct("w1", "w2", "a"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))))
    longest = inside.groupBy("w1", "w2").agg(F.max("a").alias("longer"))
    free = pairs.join(longest, ["w1", "w2"], "left").where(F.coalesce(100 * F.col("longer") < COVERED_PERCENT * F.col("a"), F.lit(True)))
    two = with_word(with_word(free, 1), 2).select(
        "lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", F.col("f1").alias("l"), F.col("f2").alias("r"), _score(F.col("a"), F.col("f1"), F.col("f2")).alias("score"))

    parts = triples.join(pairs.withColumnRenamed("a", "f12"), ["w1", "w2"]).join(
        pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("f23")), ["w2", "w3"])
    cuts = [F.struct(_score(F.col("a"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
            for k, (left, right) in enumerate([("f1", "f23"), ("f12", "f3")])]
    three = with_word(with_word(with_word(parts, 1), 2), 3).select(
        "lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", F.least(*cuts).alias("cut"))
    return two.unionByName(three.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Phrases of the ``documents`` table that hold together best, for each language."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))

"""Homomorphic multiset fingerprints of documents.

A text is cut into passages: lines, their sentences, and within these stretches of words that end
where the last two words say so. Every cut depends only on the words beside it, so an edit changes the
passages that it touches and no others, also in a text without line breaks or full stops.

A passage hashes to a wide vector of bits, and a document's fingerprint is
the sum of its passages' vectors in each lane, modulo ``2**20``. So the order of passages
doesn't matter, and inserting or deleting one adds or subtracts its vector. Equal multisets of
passages have equal fingerprints. Centred on their mean, the lanes are random
projections, so the angle between two fingerprints estimates how much the multisets share.

Three lanes share one 64-bit number, each with a spare bit that takes the carry and is then
cleared. A fingerprint is an array of these numbers, the last being the number of
passages.

Defined results: a null text is an empty text; empty texts have fingerprint zero and are alike
(1.0); a null doc_id comes last; rows that share a doc_id follow each other by their text; other
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


LANE = 21  # bits of a lane with its spare bit
ONES = 1 | 1 << LANE | 1 << 2 * LANE
KEPT = ((1 << LANE - 1) - 1) * ONES  # without the spare bits
SEEDS = (0, 1, 2)  # each gives 63 lanes
STRETCH = 8  # mean number of words after which a stretch ends; a power of two
SENTENCE_END = r"\n|(?<=[.!?])[\x20\x09-\x0D]+|(?<=[。！？])"
#: A word with the white space after it. Of a run of more than 32 characters, as in scripts without spaces, each counts as a word up to the last 32.
WORD = r"[^\x20\x09-\x0D](?=[^\x20\x09-\x0D]{32})|[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"


def _passages(sentence: Column) -> Column:
    """Stretches of a sentence. The hash of a word and the word before says whether one ends; where a word repeats, its place counts too."""
    def ended(words: Column, word: Column, i: Column) -> Column:
        last = F.get(words, i - 1)
        ends = last.isNotNull() & (F.xxhash64(last, word, F.when(word == last, i)).bitwiseAND(F.lit(STRETCH - 1)) == 0)
        return F.when(ends, F.concat(word, F.lit("\n"))).otherwise(word)

    marked = F.transform(F.array(F.regexp_extract_all(sentence, F.lit(WORD), F.lit(0))), lambda words: F.array_join(F.transform(words, lambda word, i: ended(words, word, i)), ""))
    return F.split(marked[0], "\n")


def passage_hashes(text: Column) -> Column:
    """64-bit hashes of the passages of a text, one array element for each."""
    sentences = F.split(F.coalesce(text, F.lit("")), SENTENCE_END)
    passages = F.transform(F.flatten(F.transform(sentences, lambda s: _passages(s))), lambda passage: F.rtrim(passage, F.lit(" \t\r\x0b\x0c")))
    passages = F.filter(passages, lambda passage: passage != "")
    return F.transform(passages, lambda passage: F.struct(*(F.xxhash64(F.lit(seed), passage).alias(f"h{seed}") for seed in SEEDS)))


def multiset_hash(hashes: Column) -> Column:
    """Fingerprint of the passages with these hashes, as an array of numbers."""
    def lanes(seed: int, shift: int) -> Column:
        return F.aggregate(
            hashes, F.lit(0).cast("long"),
            lambda total, h: (total + F.shiftrightunsigned(h[f"h{seed}"], shift).bitwiseAND(F.lit(ONES))).bitwiseAND(F.lit(KEPT)))

    return F.array(*(lanes(seed, shift) for seed in SEEDS for shift in range(LANE)), F.size(hashes).cast("long"))


def add(a: Column, b: Column) -> Column:
    """Fingerprint of the passages of both; a document extended by more passages."""
    n = len(SEEDS) * LANE
    lanes = F.zip_with(F.slice(a, 1, n), F.slice(b, 1, n), lambda x, y: (x + y).bitwiseAND(F.lit(KEPT)))
    return F.concat(lanes, F.array(F.element_at(a, -1) + F.element_at(b, -1)))


def subtract(a: Column, b: Column) -> Column:
    """Fingerprint of ``a`` after the passages of ``b`` are deleted from it."""
    spare, n = (1 << LANE - 1) * ONES, len(SEEDS) * LANE
    lanes = F.zip_with(F.slice(a, 1, n), F.slice(b, 1, n), lambda x, y: (x.bitwiseOR(F.lit(spare)) - y).bitwiseAND(F.lit(KEPT)))
    return F.concat(lanes, F.array(F.element_at(a, -1) - F.element_at(b, -1)))


def as_text(fingerprint: Column) -> Column:
    """Fixed-width lowercase hex of a fingerprint."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def _centred(fingerprint: Column) -> Column:
    """Twice each lane less the number of passages: a sum of random signs."""
    words = F.slice(fingerprint, 1, len(SEEDS) * LANE)
    n, mask = F.element_at(fingerprint, -1), F.lit((1 << LANE - 1) - 1)
    return F.flatten(F.transform(words, lambda w: F.array(*(
        (2 * F.shiftrightunsigned(w, k * LANE).bitwiseAND(mask) - n).cast("double") for k in range(3)))))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def likeness(a: Column, b: Column) -> Column:
    """Share of passages in common, estimated from two centred fingerprints (0 to 1)."""
    both = _dot(a, a) + _dot(b, b)
    return F.when(both == 0, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide(2 * _dot(a, b), both))))


def with_print(docs: DataFrame, text: str = "text", out: str = "print") -> DataFrame:
    """``docs`` with the fingerprint of a text. Its hashes are a column of their own, so they are made once for all lanes."""
    return docs.withColumn("_hashes", passage_hashes(F.col(text))).withColumn(out, multiset_hash(F.col("_hashes"))).drop("_hashes")


def with_next(docs: DataFrame, ranges_per_partition: int = 4) -> DataFrame:
    """(doc_id, text, print, next): each text with its fingerprint, and both of the next document by descending doc_id; after the last comes the first.

    Documents are dealt into ranges of doc_id of about equal numbers. The first document of each range is
    copied to the range before it, so each range finds its neighbours alone.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = with_print(docs)  # once, before rows are dealt
    ranges = ranges_per_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 100 * ranges).alias("c")).first()["c"]
    cuts = sorted(set(cuts or []))
    steps = [1 << k for k in reversed(range(len(cuts).bit_length()))]
    known = F.lit(cuts).cast("array<bigint>")
    # binary search: the number of cuts at or below the id; the null ids lie below all
    below = F.aggregate(F.lit(steps), F.lit(0), lambda n, step: F.when(F.get(known, n + step - 1) <= F.col("doc_id"), n + step).otherwise(n)) if cuts else F.lit(0)
    dealt = docs.withColumn("range", F.when(F.col("doc_id").isNull(), -1).otherwise(below))
    tops = dealt.groupBy("range").agg(F.max("doc_id").alias("doc_id")).orderBy(F.desc("range")).collect()  # one row per range
    if not tops:
        return docs.withColumn("next", F.struct("text", "print"))
    before = {row["range"]: above["range"] for above, row in zip([tops[-1], *tops], tops)}
    firsts = {row["doc_id"]: before[row["range"]] for row in tops}
    borrowed_range = F.element_at(F.create_map(*(F.lit(x) for i, r in firsts.items() if i is not None for x in (i, r))), F.col("doc_id")) if any(i is not None for i in firsts) else F.lit(None)
    if None in firsts:
        borrowed_range = F.when(F.col("doc_id").isNull(), firsts[None]).otherwise(borrowed_range)
    copies = F.array_compact(F.array(
        F.struct(F.col("range"), F.lit(0).alias("borrowed")),
        F.when(borrowed_range.isNotNull(), F.struct(borrowed_range.alias("range"), F.lit(1).alias("borrowed")))))
    rows = dealt.select("doc_id", "text", "print", F.inline(copies))
    order = Window.partitionBy("range").orderBy("borrowed", F.desc_nulls_last("doc_id"), "text")
    return rows.withColumn("next", F.lead(F.struct("text", "print")).over(order)).where("borrowed = 0").drop("range", "borrowed")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, whose last third comes from the next document."""
    n = F.length("text")
    cut = F.floor(n / 3).cast("int")
    edited = with_next(docs).select(
        "doc_id", n.cast("long").alias("n_chars"), "print", F.col("next.print").alias("next_print"), F.concat(F.left("text", n - cut), F.left("next.text", cut)).alias("edited"))
    prints = with_print(edited, "edited", "edited_print").withColumn("edited_sha256", F.sha2("edited", 256))
    centred = prints.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("print")).alias("fingerprint"), as_text(F.col("edited_print")).alias("edited_fingerprint"),
        *(_centred(F.col(c)).alias(c) for c in ("print", "edited_print", "next_print")))
    return centred.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"), likeness(F.col("print"), F.col("next_print")).alias("near_next"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Multiset fingerprints of the ``documents`` table, and how they respond to an edit."""
    return fingerprint_edits(spark.read.parquet(f"{root}/documents.parquet"))

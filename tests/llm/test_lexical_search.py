"""The search against scores worked out for every document and item in plain Python."""

from __future__ import annotations

import math
import re
import string
from collections import Counter

import numpy as np
import pytest

from civiclens.llm.lexical_search import CODE_COUNTS, _sketch_codes, benchmark_search, search

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_search(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item in {i for i, _ in items}:
        own = {t for i, text in items if i == item for t in terms(text)}
        found = []
        for doc_id, count in counts:
            m = 50 + (50 * sum(count.values()) * n_docs) // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 20 * m)) for t in own)
            if score > 0:
                found.append((-score, doc_id is None, doc_id or 0))
        out += [(item, i + 1, None if none else doc_id, -s) for i, (s, none, doc_id) in enumerate(sorted(found)[:top])]
    return sorted(out, key=str)


def result(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


ITEMS = [
    (1, "The river, the mill and the TOWN"), (2, "word"), (3, "ΣΑΣ café 3.14 東京"), (4, None), (5, "... !"), (6, "unheard"),
    (None, "line one"), (None, "evening"), (1, "people"), (7, "x" * 50_000), (8, "one two line words again")]


@pytest.mark.parametrize("top,block_terms", [(50, 20_000), (3, 4)])
def test_odd_rows_match_plain_scores(spark, odd_docs, odd_rows, top, block_terms):
    items = spark.createDataFrame([(*i, "x") for i in ITEMS], "item_id long, text string, rank string")
    assert result(search(odd_docs, items, top, block_terms)) == plain_search([r[:2] for r in odd_rows], ITEMS, top)


def test_small_chunks_and_equal_documents(spark, sample, sample_rows):
    """Bests are carried from chunk to chunk, and of copies with equal scores the smallest ids stay."""
    docs = [r[:2] for r in sample_rows] + [(10_000 + i, "the same copy of a passage") for i in range(300)]
    items = [(1, "the same passage"), (2, sample_rows[3][1][:300]), (3, "copy")]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = result(search(spark.createDataFrame(docs, "doc_id long, text string").repartition(2), spark.createDataFrame(items, "item_id long, text string"), 20))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found == plain_search(docs, items, 20)


def test_benchmark_of_the_sample(spark, sample, sample_rows):
    items = [tuple(r) for r in spark.read.parquet(f"{sample}/benchmark.parquet").select("item_id", "text").collect()]
    assert result(benchmark_search(spark, sample)) == plain_search([r[:2] for r in sample_rows], items, 50)


def test_nothing_to_search(spark, odd_docs, no_docs):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert search(no_docs, items).count() == 0
    assert search(odd_docs, items.where("false")).count() == 0


def test_sketches_never_round_counts_down():
    counts = np.append(np.arange(1, 5000), [1 << 20, (1 << 20) + 1, 50_000_000])
    kept = CODE_COUNTS[_sketch_codes(counts)]
    assert (kept >= counts).all() and (kept < 2 * counts).all()

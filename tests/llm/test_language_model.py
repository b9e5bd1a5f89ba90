"""Language-model scores against exact counts."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from civiclens.llm.language_model import BACKOFF, build_filter, count_of, document_scores, level_of, probe, score_documents


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


def check(rows: list[tuple], found: list) -> None:
    held = lambda d: d is not None and zlib.crc32(str(d).encode()) % 5 == 1
    counts = Counter(t for d, text, _ in rows if not held(d) for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    want = []
    for d, text, _ in rows:
        words = tokens(text)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in words)
        want.append((d, held(d), len(words), sum(counts[t] > 0 for t in words), total, round(base, 4)))
    assert sorted(((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found), key=str) == sorted(want, key=str)


def test_base_scores(spark, odd_docs, odd_rows, no_docs, sample, sample_rows):
    check(odd_rows, score_documents(odd_docs).collect())
    found = document_scores(spark, sample).collect()
    check(sample_rows, found)
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert score_documents(no_docs).count() == 0


def test_several_passes_give_the_same_scores(spark, sample, monkeypatch):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    monkeypatch.setattr("civiclens.llm.language_model.SLICE_PAIRS", 20_000)
    one, many = ({r.doc_id: r.score for r in score_documents(docs, size).collect()} for size in (1 << 30, 20_000))
    assert one.keys() == many.keys() and all(one[d] == pytest.approx(many[d]) for d in one)


def test_scores_do_not_depend_on_partitioning(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    one, many = ({r.doc_id: r.score for r in score_documents(docs.repartition(n)).collect()} for n in (1, 7))
    assert one.keys() == many.keys() and all(one[d] == pytest.approx(many[d], rel=1e-9) for d in one)


def test_scores_are_near_those_of_exact_pair_counts(spark, sample, sample_rows):
    """Counts are quantised to within half a level, so a token's score is off by less than 0.05 on average."""
    held = lambda d: zlib.crc32(str(d).encode()) % 5 == 1
    words, pairs = Counter(), Counter()
    for d, text, _ in sample_rows:
        if not held(d):
            own = tokens(text)
            words.update(own)
            pairs.update(zip(["\n", *own], own))
    total, distinct = sum(words.values()), len(words)

    def exact(text: str) -> float:
        score = 0.0
        for before, word in zip(["\n", *tokens(text)], tokens(text)):
            single = (words[word] + 0.5) / (total + 0.5 * (distinct + 1))
            score += math.log10(((1 - BACKOFF) * pairs[before, word] / words[before] + BACKOFF * single) if words[before] else single)
        return score

    found = {r.doc_id: r for r in document_scores(spark, sample).collect()}
    errors = [abs(found[d].score - exact(text)) / found[d].n_tokens for d, text, _ in sample_rows]
    assert np.mean(errors) < 0.05 and max(errors) < 0.2


def test_filter_returns_quantised_counts():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 1 << 63, 50_000).astype(np.uint64))
    counts = rng.geometric(0.2, len(keys))
    known, unknown = keys[::2], keys[1::2]
    packed = build_filter(known, counts[::2])
    levels = probe(packed, known)
    assert (levels >= level_of(counts[::2])).all() and (levels == level_of(counts[::2])).mean() > 0.95
    assert (probe(packed, unknown) > 0).mean() < 0.05
    assert (np.abs(count_of(level_of(counts)) - counts) <= 0.5 * counts).all()

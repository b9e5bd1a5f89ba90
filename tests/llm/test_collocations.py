"""Phrase counts and scores against plain Python over all phrases."""

from __future__ import annotations

import re
import string
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civiclens.llm.collocations import collocations, document_collocations, routes_of, sorted_counts

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_collocations(docs: list[tuple], least: int, top: int) -> list[tuple]:
    """``docs`` holds (text, lang)."""
    count, total = Counter(), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            count.update((lang, *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found: dict = {lang: [] for lang in total}
    longest: Counter = Counter()
    for phrase, a in count.items():
        if len(phrase) == 4 and a >= least:
            for part in (phrase[:3], (phrase[0], *phrase[2:])):
                longest[part] = max(longest[part], a)
    for (lang, *words), a in count.items():
        if len(words) > 1 and a >= least and not (longest[(lang, *words)] and 100 * longest[(lang, *words)] >= 50 * a):
            cuts = [(count[(lang, *words[:k])], count[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return sorted(
        (lang, i + 1, phrase.decode(), -a, l, r, total[lang], -score)
        for lang, rows in found.items() for i, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top]))


def result(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("route_suffixes", [1 << 19, 5])
def test_odd_rows_match_plain_counts(spark, odd_docs, odd_rows, route_suffixes):
    langs = {"a": "en", "b": None, "c": "und", None: "de"}
    docs = spark.createDataFrame(
        [(r[1], langs[r[2]], "x", 1) for r in odd_rows for _ in range(3)], "text string, lang string, word string, n int").repartition(3)
    expected = plain_collocations([(r[1], langs[r[2]]) for r in odd_rows for _ in range(3)], 3, 2000)
    assert expected and result(collocations(docs, 3, route_suffixes=route_suffixes)) == expected
    assert collocations(docs.where("false")).count() == 0


def test_sample_matches_plain_counts(spark, sample):
    docs = [tuple(r) for r in spark.read.parquet(f"{sample}/documents.parquet").select("text", "lang").collect()]
    assert result(document_collocations(spark, sample)) == plain_collocations(docs, 10, 2000)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 3), st.integers(0, 3), st.integers(1, 4)), max_size=60), st.booleans())
def test_quicksort_counts_every_frequent_phrase(rows, partial):
    *words, n = (np.array(x, np.uint64) for x in (zip(*rows) if rows else [[]] * 4))
    found = {tuple(int(w[at]) for w in words[:depth]): count for at, depth, count in sorted_counts(words, n.astype(np.int64), 5, partial)}
    expected: Counter = Counter()
    for a, b, c, k in rows:
        expected[a, b] += k
        if c:
            expected[a, b, c] += k
    assert found == {p: k for p, k in expected.items() if k >= 5 or (partial and len(p) == 2)}


def test_routes_are_bounded_and_distinct():
    first, splits = routes_of(np.array([3, 0, 25, 4, 9, 1, 11]), 10)
    assert splits.tolist() == [1, 1, 3, 1, 1, 1, 2]
    alone = [set(range(f, f + s)) for f, s in zip(first, splits) if s > 1]
    shared = {int(f) for f, s in zip(first, splits) if s == 1}
    assert not (alone[0] & alone[1]) and not (shared & (alone[0] | alone[1]))

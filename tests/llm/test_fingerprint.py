"""Multiset fingerprints: order, insertion, deletion and edited texts."""

from __future__ import annotations

import hashlib
from collections import Counter

from pyspark.sql import functions as F

from civiclens.llm.fingerprint import (
    add, as_text, document_fingerprints, fingerprint_edits, likeness, multiset_hash, passage_hashes, subtract, with_next,
)


def neighbours(rows: list[tuple]) -> list[tuple]:
    """(doc_id, text, text of the next document) by descending doc_id, the null ids last."""
    order = sorted(((d, t or "") for d, t, _ in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1].encode()))
    return [(*a, b[1]) for a, b in zip(order, order[1:] + order[:1])]


def check(found: list, rows: list[tuple]) -> None:
    want = []
    for doc_id, text, after in neighbours(rows):
        cut = len(text) // 3
        edited = text[:len(text) - cut] + after[:cut]
        want.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted(((r.doc_id, r.n_chars, r.edited_sha256) for r in found), key=str) == sorted(want, key=str)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)


def test_edits_of_odd_rows_and_the_sample_table(spark, odd_docs, odd_rows, no_docs, sample, sample_rows):
    found = fingerprint_edits(odd_docs).collect()
    check(found, odd_rows)
    prints = {r.doc_id: r.fingerprint for r in found if r.doc_id}
    assert prints[12] == prints[13] != prints[1] and prints[3] == prints[4] == prints[5]
    check(document_fingerprints(spark, sample).collect(), sample_rows)
    assert fingerprint_edits(no_docs).count() == 0


def test_next_document_across_all_ranges(spark):
    docs = spark.range(1000).select((F.col("id") * 7 % 1000).alias("doc_id"), F.col("id").cast("string").alias("text"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: r.next.text for r in with_next(docs).collect()} == {i: texts[(i - 1) % 1000] for i in range(1000)}


def test_fingerprints_add_and_subtract(spark):
    row = spark.createDataFrame([("a\nb\nb", "c\na", "c\nb\na\nb\na", "b\na\nb", "x\ny\nz")], "p string, q string, both string, turned string, other string")
    prints = row.select(*(multiset_hash(passage_hashes(F.col(c))).alias(c) for c in row.columns))
    got = prints.select(
        (add(F.col("p"), F.col("q")) == F.col("both")).alias("inserted"), (subtract(F.col("both"), F.col("q")) == F.col("p")).alias("deleted"),
        (as_text(F.col("p")) == as_text(F.col("turned"))).alias("any_order"), (as_text(F.col("p")) != as_text(F.col("other"))).alias("apart")).first()
    assert all(got)


def test_likeness_estimates_the_share_in_common(spark):
    from civiclens.llm.fingerprint import _centred

    lines = lambda a, b: "\n".join(f"line {i}" for i in range(a, b))
    rows = spark.createDataFrame([(0.0, lines(0, 40), lines(40, 80)), (0.5, lines(0, 40), lines(20, 60)), (1.0, lines(0, 40), lines(0, 40))], "share double, a string, b string")
    prints = rows.select("share", *(_centred(multiset_hash(passage_hashes(F.col(c)))).alias(c) for c in "ab"))
    assert all(abs(r.share - r.found) < 0.25 for r in prints.select("share", likeness(F.col("a"), F.col("b")).alias("found")).collect())


def test_likeness_is_near_that_of_exact_multisets(spark, sample, sample_rows):
    """189 random projections estimate the share with a standard error of about 0.07."""
    rows = []
    for doc_id, text, after in neighbours(sample_rows):
        cut = len(text) // 3
        rows.append((doc_id, text, text[:len(text) - cut] + after[:cut], after))
    hashes = spark.createDataFrame(rows, "doc_id long, text string, edited string, next string").select(
        "doc_id", *(F.transform(passage_hashes(F.col(c)), lambda h: h["h0"]).alias(c) for c in ("text", "edited", "next")))
    found = {r.doc_id: r for r in document_fingerprints(spark, sample).collect()}

    def share(a: Counter, b: Counter) -> float:
        both = sum(n * n for c in (a, b) for n in c.values())
        return 2 * sum(n * b[x] for x, n in a.items()) / both if both else 1.0

    errors = []
    for r in hashes.collect():
        text, edited, after = (Counter(x) for x in (r.text, r.edited, r.next))
        errors += [found[r.doc_id].near_edited - share(text, edited), found[r.doc_id].near_next - share(text, after)]
    assert sum(map(abs, errors)) / len(errors) < 0.06 and max(map(abs, errors)) < 0.35


def test_texts_without_line_breaks_stay_like_their_edited_texts(spark):
    words = lambda name: [f"{name}{i * i}" for i in range(600)]
    texts = [join(words(name)) for join in (" ".join, "".join, ". ".join) for name in "ab"] + ["again " * 600, "other " * 600]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = fingerprint_edits(docs).collect()
    assert min(r.near_edited for r in found) > 0.3
    assert max(r.near_next for r in found) < 0.4

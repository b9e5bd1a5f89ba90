"""Source mixing: targets, amounts taken and the order over training."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from civiclens.llm.mixing import document_mix, mixed_documents, plan_mix, ranked, source_mix, words_per_weight

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def target_words(sizes: list[int], weights: list[int]) -> list[float]:
    """Share all words by weight; fix the sources that are over their limit and share the rest again."""
    fixed: dict[int, float] = {i: 0.0 for i, size in enumerate(sizes) if not size}
    while True:
        rest, open_ = sum(sizes) - sum(fixed.values()), [i for i in range(len(sizes)) if i not in fixed]
        due = {i: rest * weights[i] / sum(weights[j] for j in open_) for i in open_}
        over = {i: 3.0 * sizes[i] for i in open_ if due[i] > 3 * sizes[i]}
        if not over:
            return [(fixed | due)[i] for i in range(len(sizes))]
        fixed |= over


@pytest.mark.parametrize("sizes", [[10, 10, 10], [100, 1, 0], [50, 3, 40, 9], [5, 1, 1, 400, 2, 30], [], [0]])
def test_all_words_are_shared_up_to_the_limit(spark, sizes):
    weights = [i % 3 + 1 for i in range(len(sizes))]
    unit = words_per_weight(spark.createDataFrame([*zip(sizes, weights)], "words long, weight int"))
    assert [min(3 * s, unit * w) for s, w in zip(sizes, weights)] == pytest.approx(target_words(sizes, weights))


def test_ranks_across_tasks(spark):
    names = [f"s{i}" for i in range(500)] + [None]
    found = ranked(spark.createDataFrame([(n,) for n in names], "source string").repartition(7), F.col("source").isNull(), F.col("source"))
    assert [r.source for r in sorted(found.collect(), key=lambda r: r["rank"])] == [*sorted(names[:-1]), None]
    assert sorted(r["rank"] for r in found.collect()) == list(range(501))


def test_odd_rows(odd_docs, odd_rows, no_docs):
    found = document_mix(odd_docs).collect()
    size = lambda text: len(WORD.findall(text or ""))
    assert Counter((r.doc_id, r["size"]) for r in found) == Counter((d, size(t)) for d, t, _ in odd_rows)
    assert all(r.taken in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in found)
    assert document_mix(no_docs).count() == 0 and mixed_documents(no_docs).count() == 0
    mixed = mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == sum((Counter({r.doc_id: len(r.times)}) for r in found), Counter())


def test_each_source_meets_its_target(spark, data_dir):
    root = str(data_dir / "sf0.01")
    found = source_mix(spark, root)
    rows = {r.doc_id: r for r in found.collect()}
    by_source = defaultdict(list)
    for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source").collect():
        by_source[r.source].append(rows[r.doc_id])
    names = sorted(by_source, key=lambda s: (s is None, s or ""))
    sizes = [sum(r["size"] for r in by_source[s]) for s in names]
    for name, size, target in zip(names, sizes, target_words(sizes, [i % 3 + 1 for i in range(len(names))])):
        docs = by_source[name]
        assert {r.source_size for r in docs} == {size} and docs[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in docs) - target) <= 2 * max(r["size"] for r in docs) + 0.02 * target
    assert found.exceptAll(source_mix(spark, root)).count() == 0


def test_schedules_shape_the_mix_over_time(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.element_at(F.array(*map(F.lit, "xyz")), (F.col("id") % 3 + 1).cast("int")).alias("source"))
    times = plan_mix(docs).select("doc.source", F.explode("_times").alias("t"))
    early = {r.source: r.share for r in times.groupBy("source").agg(F.avg((F.col("t") < 0.5).cast("int")).alias("share")).collect()}
    assert early["x"] == pytest.approx(0.625, abs=0.02)
    assert early["y"] == pytest.approx(0.5, abs=0.02)
    assert early["z"] == pytest.approx(0.375, abs=0.02)
    assert times.where("t < 0 or t > 1").count() == 0

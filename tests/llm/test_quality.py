"""Quality scores on held-out labels and odd rows."""

from __future__ import annotations

import math

import pytest

from civiclens.llm.quality import QualityModel, document_quality, keep_good, quality_scores, statistics


def test_held_out_labels_are_predicted(spark, data_dir):
    root = str(data_dir / "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").where("quality is not null").select("doc_id", "quality")
    rows = document_quality(spark, root).join(labels, "doc_id").where("held_out").collect()
    good, bad = ([r.score for r in rows if r.quality == c] for c in (1, 0))
    wins = sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))
    right = sum(r.predicted == r.quality for r in rows) / len(rows)
    kept = sum(r.predicted for r in rows if r.quality) / len(good)
    print(f"AUC {wins:.4f}, accuracy {right:.4f}, good kept {kept:.4f}, n {len(rows)}")
    assert wins > 0.9 and right > 0.85 and kept > 0.9


def test_odd_rows(spark, odd_docs, odd_rows, no_docs):
    labels = spark.createDataFrame([(1, 1), (2, 1), (6, 0), (7, 0), (8, 1), (9, None), (None, 1), (1, 1), (11, 0), (10, 0), (99, 1)], "doc_id long, quality int")
    scored = quality_scores(odd_docs, labels).collect()
    assert len(scored) == len(odd_rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scored)
    kept = keep_good(odd_docs, labels)
    assert kept.columns == odd_docs.columns and kept.count() == sum(r.predicted for r in scored)
    assert quality_scores(no_docs, labels).count() == 0 and keep_good(no_docs, labels).count() == 0
    assert {r.score for r in quality_scores(odd_docs, labels.where("false")).collect()} == {0.5}


@pytest.mark.parametrize("text", [None, "", " ", "\x00", "é" * 10, "1" * 100_000, "A A A"])
def test_statistics_are_finite(text):
    assert all(map(math.isfinite, statistics(text)))

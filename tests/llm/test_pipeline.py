"""The corpus pipeline from documents to tokens."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from civiclens.llm.storage import stored


def test_stages_keep_the_columns_and_thin_the_documents(spark, data_dir):
    root = str(data_dir / "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, counts = docs.columns, {"documents": docs.count()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, root), name)
        counts[name] = docs.count()
        assert name == "tokens" or docs.columns == columns
    assert counts["documents"] > counts["quality"] > counts["near_duplicates"] > counts["decontamination"] > 0
    assert counts["tokens"] == counts["mixing"]


def test_tokens_keep_the_order_of_a_sorted_table(spark, odd_docs):
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    ordered = stored(docs.repartitionByRange(4, F.desc("doc_id")).sortWithinPartitions(F.desc("doc_id")), "ordered")
    found = corpus_pipeline.tokens(spark, ordered, "").orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in docs.collect()), reverse=True)


def test_stages_take_odd_and_empty_tables(spark, odd_docs, no_docs, sample):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES:
            docs = stored(stage(spark, docs, sample), "odd")
        assert "n_tokens" in docs.columns

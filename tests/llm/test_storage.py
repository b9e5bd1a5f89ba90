"""Rows of megabytes are written and read one at a time, so a task's memory doesn't grow with its part of the corpus."""

from __future__ import annotations

from glob import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from civiclens.llm.collocations import collocations
from civiclens.llm.language_model import score_documents
from civiclens.llm.lexical_search import search
from civiclens.sources.sinks import output_dir


def chunk_files(spark, name: str) -> set[str]:
    return set(glob(f"{output_dir(spark, None, 'intermediate', name).removeprefix('file:')}-*/*.parquet"))


@pytest.mark.parametrize("name, job", [
    ("search-index", lambda docs: search(docs, docs.select(F.col("doc_id").alias("item_id"), "text"))),
    ("phrase-chunks", collocations),
    ("word-chunks", score_documents),
])
def test_each_chunk_is_stored_by_itself(spark, name, job):
    docs = spark.range(3, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 500_000).alias("text"), F.lit("en").alias("lang"))
    before = chunk_files(spark, name)
    job(docs)
    files = [pq.ParquetFile(f).metadata for f in chunk_files(spark, name) - before]
    assert sum(f.num_rows for f in files) == 3
    assert all(f.row_group(i).num_rows == 1 for f in files for i in range(f.num_row_groups))

"""From raw documents to training tokens: the stages of the corpus pipeline.

Each stage takes (spark, docs, sf_dir) and returns the documents that it keeps; the last one
returns the tokenized documents. ``run`` stores every stage's result and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civiclens.llm.decontamination import keep_clean
from civiclens.llm.mixing import mixed_documents
from civiclens.llm.quality import keep_good
from civiclens.llm.simhash import keep_one_per_group
from civiclens.llm.storage import stored
from civiclens.llm.token_output import encode_in_stored_order


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return keep_clean(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, taken as often as their source's weight asks."""
    return mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token-id files of the mixed documents, in training order, one row per document."""
    return encode_in_stored_order(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs

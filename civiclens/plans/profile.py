"""Publishing a catalogue folder as named tables, and a profile of every column.

Same conventions as ``civiclens.plans.analyses``: ``(spark, root)`` plus parameters in, a DataFrame out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civiclens.sources.raw import publish_catalogue, read_qualified
from civiclens.sources.schemas import RAW_SCHEMAS

# Up to 200 partitions, Spark writes shuffled rows straight to files; beyond that it gathers them in memory first.
VALUE_PARTITIONS = 200


def _comparable(field: T.StructField) -> Column:
    """Text that is equal for equal values only, whatever the session's time zone."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.DoubleType):
        c = F.when(c == 0, 0.0).otherwise(c)  # -0.0 too
    elif isinstance(field.dataType, T.TimestampType):
        c = F.unix_micros(c)
    return c.cast("string")


def _batch_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(column_name, value, n) of each column within each batch, so that frequent values leave a task as few rows."""
    for batch in batches:
        for name, column in zip(batch.schema.names, batch.columns):
            values, counts = column.value_counts().flatten()
            yield pa.record_batch([pa.repeat(pa.scalar(name, values.type), len(values)), values, counts], ["column_name", "value", "n"])


def column_values(table: DataFrame, name: str) -> DataFrame:
    """(table_name, column_name, value, n): how often each value occurs in each column, from one scan of ``table``.

    The scan counts batch by batch and keeps no values; the counts are added up where equal values meet.
    Each column also has a NULL value that occurs 0 times, so the columns of an empty table are listed.
    """
    cells = table.select(*[_comparable(f).alias(f.name) for f in table.schema]).mapInArrow(_batch_counts, "column_name string, value string, n long")
    counted = cells.repartition(VALUE_PARTITIONS, "column_name", "value").groupBy("column_name", "value").agg(F.sum("n").alias("n"))
    row = lambda field: F.struct(F.lit(field.name).alias("column_name"), F.lit(None).cast("string").alias("value"))
    listed = table.sparkSession.range(1).select(F.inline(F.array(*[row(f) for f in table.schema])), F.lit(0).cast("long").alias("n"))
    return counted.unionByName(listed).select(F.lit(name).alias("table_name"), "column_name", "value", "n")


def catalogue_column_profile(spark: SparkSession, root: str, schema_name: str | None = None) -> DataFrame:
    """Rows, NULLs, distinct values and the count of the most frequent value of every column of the catalogue.

    The tables are published first and read by their qualified names.
    """
    schema_name = publish_catalogue(spark, root, schema_name)
    values = reduce(DataFrame.unionByName, [column_values(read_qualified(spark, schema_name, name), name) for name in RAW_SCHEMAS])
    known = F.col("value").isNotNull()
    return values.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.when(known, F.col("n")).otherwise(0)).alias("top_count"),
    )

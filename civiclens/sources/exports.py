"""Loading delimited text exports of the data sets into typed tables.

An export is a folder or file of comma-separated UTF-8 text.  Every file starts with its own header
line, and its columns are found by name, so files of one data set may differ in their column order.  Fields
that hold commas, quotes or line breaks are quoted, with inner quotes doubled.  An empty field is NULL and ``""`` is
empty text.

Files are read in blocks like any other text, however large they are.  A quoted line break cuts a record into
several lines; whether a line continues a record follows from the number of quotes before it in the file.  That number
is first summed per block, so each block is judged where it is read, and only the lines of cut records are shuffled and put together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civiclens.sources.schemas import RAW_SCHEMAS
from civiclens.sources.sinks import output_dir, stored, write_and_read

FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def _with_earlier_quotes(lines: DataFrame) -> DataFrame:
    """``lines`` (file, block, quotes, ...) as they are read, with the number of quotes ``earlier`` in their block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, total = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            file, block, quotes = batch.column("file").dictionary_encode(), batch.column("block").to_numpy(), batch.column("quotes").to_numpy()
            new = np.append(True, (np.diff(file.indices.to_numpy()) != 0) | (np.diff(block) != 0))
            earlier = np.cumsum(quotes, dtype=np.int64) - quotes
            starts = np.flatnonzero(new)
            offsets = -earlier[starts]
            if place == (file[0].as_py(), block[0]):  # the block goes on from the batch before
                offsets[0] += total
            earlier += offsets[np.cumsum(new) - 1]
            place, total = (file[-1].as_py(), block[-1]), earlier[-1] + quotes[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(earlier)], [*batch.schema.names, "earlier"])

    return lines.mapInArrow(run, T.StructType([*lines.schema, T.StructField("earlier", T.LongType())]))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, block, at, record): every record of the text files in ``path``, line breaks in quotes kept.

    ``block`` is where the record's part of the file starts, ``at`` rises with its place in that part.  A quote
    that is never closed makes the rest of its file one record.
    """
    place = ["file", "block"]
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), "value", (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # a row for each block
    blocks = lines.groupBy(*place).agg(F.sum("quotes").alias("n")).select(*place, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    before = F.col("before") + F.col("earlier")
    judged = _with_earlier_quotes(lines).join(F.broadcast(blocks), place).select(
        *place, "at", "value", (before % 2 == 1).alias("continues"), ((before + F.col("quotes")) % 2 == 1).alias("goes_on"))
    # Many small blocks would leave as many small files; no more are written than a shuffle would give.
    judged = stored(judged.coalesce(int(spark.conf.get("spark.sql.shuffle.partitions"))), "export-lines")

    upto = Window.partitionBy(*place).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    cut = judged.where("continues OR goes_on").withColumn("start", F.max(F.when(~F.col("continues"), F.col("at"))).over(upto))
    last = cut.groupBy(*place).agg(F.max("start").alias("last"))
    begun = last.select(*place, F.last(F.when(F.col("last").isNotNull(), F.struct("block", "last")), ignorenulls=True).over(earlier).alias("begun"))
    cut = cut.join(begun, place).select(
        "file", F.col("block").alias("own"), "at", "value",
        F.when(F.col("start").isNull(), F.col("begun.block")).otherwise(F.col("block")).alias("block"), F.coalesce("start", "begun.last").alias("start"))
    parts = F.transform(F.array_sort(F.collect_list(F.struct("own", "at", "value"))), lambda line: line["value"])
    joined = cut.groupBy("file", "block", F.col("start").alias("at")).agg(F.array_join(parts, "\n").alias("record"))
    records = judged.where("NOT continues AND NOT goes_on").select("file", "block", "at", F.col("value").alias("record")).unionByName(joined)
    record = F.when(F.endswith("record", F.lit("\r")), F.left("record", F.length("record") - 1)).otherwise(F.col("record"))
    return records.withColumn("record", record).where("record <> ''")


def _fields(record: Column) -> Column:
    """Fields as they are written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), F.lit(1))


def _text(field: Column) -> Column:
    """A field's text: NULL if nothing is written."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field == "", None).when(F.startswith(field, F.lit('"')), inner).otherwise(field)


def _typed(text: Column, kind: T.DataType) -> Column:
    """``text`` as a value of type ``kind``, NULL if it doesn't fit; a timestamp without a zone is UTC."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.TimestampType):
        text = F.when(F.rlike(text, F.lit(r"[ T]\d+:\d+(:\d+(\.\d+)?)?$")), F.concat(text, F.lit("Z"))).when(
            F.rlike(text, F.lit(r"^\d+-\d+-\d+$")), F.concat(text, F.lit(" 00:00:00Z"))).otherwise(text)
    return text.try_cast(kind)


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The records of an export with the columns of ``schema`` and ``bad_values``.

    ``bad_values`` lists (column, value) for each value that doesn't fit its column's type; it is NULL in the
    record, whose other values are kept.  A file whose header lacks a column raises an error; further columns are left out.
    """
    records = read_records(spark, path)
    first = records.where("block = 0").groupBy("file").agg(F.min_by("record", "at").alias("header"), F.min("at").alias("header_at"))
    names = F.transform(_fields(F.ltrim(F.col("header"), F.lit("\ufeff"))), _text)
    headers = stored(first.select("file", "header_at", names.alias("names")), "export-headers")
    wanted = F.array(*(F.lit(c) for c in schema.fieldNames()))
    lacking = headers.select("file", F.array_except(wanted, "names").alias("missing")).where(F.size("missing") > 0).first()
    if lacking:
        raise ValueError(f"{lacking['file']} lacks the columns {', '.join(lacking['missing'])}")

    rows = records.join(headers, "file").where((F.col("block") > 0) | (F.col("at") != F.col("header_at"))).select("names", _fields(F.col("record")).alias("fields"))
    texts = rows.select(*[_text(F.get("fields", F.array_position("names", f.name).cast("int") - 1)).alias(f.name) for f in schema])
    values = [_typed(F.col(f.name), f.dataType) for f in schema]
    bad = [
        F.when(F.col(f.name).isNotNull() & value.isNull(), F.struct(F.lit(f.name).alias("column"), F.col(f.name).alias("value")))
        for f, value in zip(schema, values)]
    return texts.select(*[value.alias(f.name) for f, value in zip(schema, values)], F.array_compact(F.array(*bad)).alias("bad_values"))


def import_exports(
    spark: SparkSession, exports: str, names: Iterable[str] = RAW_SCHEMAS, out_dir: str | None = None
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load the exports ``<exports>/<name>`` into typed tables and report the values that don't fit.

    Returns the stored tables, each with a column ``bad_columns`` that names the columns of such values, and the
    stored report (data_set, column, value, records).  The tables on disk keep the values too, in ``bad_values``.
    """
    tables, reports = {}, []
    for name in names:
        rows = read_export(spark, f"{exports.rstrip('/')}/{name}", RAW_SCHEMAS[name])
        bad_columns = F.transform("bad_values", lambda b: b["column"])
        table = write_and_read(rows.withColumn("bad_columns", bad_columns), output_dir(spark, out_dir, "imported", name))
        tables[name] = table.drop("bad_values")
        reports.append(table.select(F.lit(name).alias("data_set"), F.inline("bad_values")))
    report = reduce(DataFrame.unionByName, reports).groupBy("data_set", "column", "value").agg(F.count(F.lit(1)).alias("records"))
    return tables, write_and_read(report, output_dir(spark, out_dir, "imported", "bad_values"))

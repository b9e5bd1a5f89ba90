"""Reading the raw catalogue tables.

A catalogue folder holds one Parquet data set per table, named
``<table>.parquet``.  Tables are read with their declared schemas so that
dirty files can't change a column's type, and so that Spark prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.sources.schemas import RAW_SCHEMAS


@dataclass(frozen=True)
class Catalogue:
    """A raw catalogue folder together with cleaned inputs already prepared from it.

    Jobs accept either a folder or a ``Catalogue``.  With a ``Catalogue``,
    inputs such as the de-duplicated crime rows or the current state of each
    request are read from the prepared tables instead of being recomputed
    from the raw ones (see ``civiclens.plans.staging``).
    """

    root: str
    prepared: tuple[tuple[str, str], ...] = ()

    def __str__(self) -> str:
        return self.root


def catalogue_root(root: str | Catalogue) -> str:
    return root.root if isinstance(root, Catalogue) else root


def prepared_path(root: str | Catalogue, name: str) -> str | None:
    """Folder of the prepared input ``name``, if ``root`` carries one."""
    return dict(root.prepared).get(name) if isinstance(root, Catalogue) else None


def table_path(root: str | Catalogue, name: str) -> str:
    return f"{catalogue_root(root).rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str | Catalogue, name: str) -> DataFrame:
    """Scan one raw table of the catalogue folder ``root`` with its declared schema."""
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def files_version(spark: SparkSession, root: str | Catalogue, names: Iterable[str]) -> str:
    """Changes whenever a file of the raw tables ``names`` is added, removed or rewritten.

    Built from the paths, sizes and times of the files; their content isn't read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([table_path(root, n) for n in names])
    entry = F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(38,0)")
    row = files.agg(F.count(F.lit(1)).alias("n"), F.sum(entry).alias("h")).first()
    return f"{row['n']}-{int(row['h'] or 0) % (1 << 64):016x}"


def quoted_name(*parts: str) -> str:
    """A qualified name with every part in back-quotes."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def publish_catalogue(spark: SparkSession, root: str | Catalogue, schema_name: str | None = None) -> str:
    """Register the raw tables of ``root`` as external tables of one schema and return its name.

    Nothing is copied.  By default each folder has a schema of its own, named by a number that belongs to its path.
    Tables that are there already are kept, and their lists of files are read afresh.
    """
    schema_name = schema_name or str(zlib.crc32(catalogue_root(root).encode()))
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted_name(schema_name)}")
    for name, schema in RAW_SCHEMAS.items():
        table = quoted_name(schema_name, name)
        if spark.catalog.tableExists(table):
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, table_path(root, name), "parquet", schema)
    return schema_name


def read_qualified(spark: SparkSession, schema_name: str, table: str) -> DataFrame:
    """Read a catalogue table through a schema-qualified, back-quoted name."""
    return spark.table(quoted_name(schema_name, table))

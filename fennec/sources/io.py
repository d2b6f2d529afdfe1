"""Reading, declaring and writing tables.

* ``load_table``      reads a whole named table with its declared schema
* ``create_table``    declares a typed table in the catalog if it is absent
* ``key_violations``  key values that occur more than once
* ``table_profile``   row count per table
* ``write_report``    saves a report or a batch of memo texts
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fennec.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as one Parquet file or folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(
    spark: SparkSession,
    path: str,
    name: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a whole table with its declared schema.

    ``path`` is the file or folder holding the table; ``name`` selects the
    declared schema when ``schema`` is not given.  CSV input is read with a
    header row.  The schema is declared, never inferred, so a scan reads only
    the columns a job later selects.
    """
    declared = schema or SCHEMAS[name]
    reader = spark.read.schema(declared).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``base_dir``."""
    return load_table(spark, table_path(base_dir, name), name)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
) -> None:
    """Declare a typed table at ``location``; do nothing if it exists."""
    declared = schema or SCHEMAS[name]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{name}` ({_ddl(declared)}) "
        f"USING {fmt} LOCATION '{location}'"
    )


def key_violations(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Key values held by more than one row, with their row count.

    Files carry no key constraint, so uniqueness is checked after the fact.
    The count is a partial (map-side) aggregate, so a hot key costs one row
    per task before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count`` as stored.

    Each count is a global aggregate of partial counts; the union of the
    one-row results is tiny.  Use ``preview`` for a few rows of a table.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def preview(df: DataFrame, rows: int = 5) -> DataFrame:
    """The first few rows of a table, for a quick look."""
    return df.limit(rows)


def write_report(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
) -> None:
    """Save a report.

    ``fmt`` is ``parquet``, ``csv`` (with a header) or ``text``; text needs
    exactly one string column, such as a column of memo documents.  Writing
    in ``overwrite`` mode makes a rerun replace, not add to, the output.
    """
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a Parquet table that is a folder of files or a single file.

    A file stream watches a folder.  A table stored as one local file is
    streamed from its folder with a file-name filter, so no other table in
    that folder is read.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)

"""Add columns computed from a text column, one Arrow slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fennec.llm.words import slices


def add_columns(
    docs: DataFrame,
    text: str,
    fields: dict[str, T.DataType],
    compute: Callable[[pa.Array], Sequence],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``docs`` with the columns ``fields``, which ``compute`` makes from the text column.

    ``keep`` names the columns to return beside the new ones (default: all).
    A column of ``docs`` that has the name of a new one is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in fields]
    given = docs.select(*dict.fromkeys([*keep, text]))
    schema = T.StructType([*(given.schema[c] for c in keep), *(T.StructField(c, kind) for c, kind in fields.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            made = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(part.column(text))]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *made], [*keep, *fields])

    return given.mapInArrow(run, schema)


def numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with its columns named by number, and these names by the old ones, so that no column clashes with an operator's own."""
    names = {name: f"given_{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def free_name(docs: DataFrame, name: str) -> str:
    """``name`` with as many underscores as it takes to differ from all columns."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def row_digest(docs: DataFrame) -> Column:
    """A 128-bit digest of all columns of a row.  Only rows that are equal throughout share it."""
    return F.unhex(F.md5(F.to_json(F.struct(*docs.columns), {"ignoreNullFields": "false"}).cast("binary")))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, label: str, most_rows: int) -> DataFrame:
    """At most ``most_rows`` labelled rows, up to half of them of each label, as ``text`` and 0/1 ``label``.

    The bound holds a fit on one machine to a fixed size.  Rows are chosen by a
    hash of the key, so the choice is the same in every run.
    """
    known = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
    bad, good = (known.where(F.col("_label") == value).orderBy(F.xxhash64("_key"), "_key").limit(most_rows // 2) for value in (0, 1))
    chosen = bad.unionAll(good)
    return docs.select(F.col(key).alias("_key"), "text").join(chosen, "_key").select("text", F.col("_label").alias("label"))

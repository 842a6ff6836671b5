"""Helpers shared by the operators: words, computed columns, saved tables.

A word is a run of characters other than ASCII white space.  Texts are handled
as UTF-8 bytes, whose ``lower`` and ``split`` follow exactly that definition
and touch ASCII only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstar.session import fresh_dir

WORD = r"[^\x20\x09-\x0D]+"


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text; a null text is empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [text or b"" for text in column.cast(kind).to_pylist()]


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The batches in parts of a few rows, so that texts are not all copied at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def with_computed(df: DataFrame, text: str, fields: str,
                  compute: Callable[[list[bytes]], list[list]],
                  keep: list[str] | None = None) -> DataFrame:
    """``keep`` (default: all columns) and the columns declared in ``fields``.

    ``compute`` gets a batch of texts and returns one list per new column.  A
    column of ``df`` that bears the name of a new one is replaced by it.
    """
    new = T.StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    source = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias("__text")) \
        if text not in kept else df.select(*[F.col(f"`{c}`") for c in kept])
    at = kept.index(text) if text in kept else len(kept)
    schema = T.StructType([source.schema[i] for i in range(len(kept))] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(new).types
        names = kept + [f.name for f in new]
        for batch in batches:
            found = compute(text_bytes(batch.column(at)))
            columns = [batch.column(i) for i in range(len(kept))]
            columns += [pa.array(v, kind) for v, kind in zip(found, types)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return source.mapInArrow(run, schema)


def keep_texts(df: DataFrame, text: str, decide: Callable[[list[bytes]], list[bool]]) -> DataFrame:
    """The rows of ``df`` whose text ``decide`` accepts, with the same columns."""
    at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(decide(text_bytes(batch.column(at))), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new table in the cluster's shared folder and read it back.

    Later steps start from the files, so a lost executor costs no more than its
    own tasks.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_fold(ident: str, folds: int = 5) -> Column:
    """crc32 of the id as text, modulo ``folds``; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(ident).cast("string"), F.lit(""))) % folds

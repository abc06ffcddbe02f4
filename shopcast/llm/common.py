"""Helpers shared by the corpus operators: cut lineage, whole groups from sorted batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.session import work_dir

SMALL_ROWS = 1_000_000  # a table of a few numbers a row is broadcast up to this many rows


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read on from there."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, limit: int = SMALL_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it was counted to have at most ``limit`` rows, else as is.

    ``df`` should be a checkpoint, or cheap to compute, since it is counted here.
    """
    return F.broadcast(df) if df.count() <= limit else df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def text_bytes(column) -> object:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("binary")


def row_keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, check, text, given_id)``: ``id`` without nulls, ``check`` a hash of id and text.

    The two together also tell rows with null or repeated ids apart.
    """
    given = F.col(id_col).cast("long")
    return docs.select(F.coalesce(given, F.lit(0)).alias("id"), F.xxhash64(given, F.col(text_col)).alias("check"),
                       F.col(text_col).alias("text"), given.alias("given_id"))


def without_rows(docs: DataFrame, keys: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` without the rows that ``keys(id, check)`` names, all columns kept."""
    given = docs[id_col].cast("long")
    keys = small_side(keys.select("id", "check"))
    return docs.join(keys, (F.coalesce(given, F.lit(0)) == keys["id"])
                     & (F.xxhash64(given, docs[text_col]) == keys["check"]), "left_anti")


def batch_of(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)],
                                      schema=schema)


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Row numbers at which a new combination of the whole-number columns ``keys`` begins."""
    new = np.zeros(table.num_rows, dtype=bool)
    new[:1] = True
    for key in keys:
        values = table.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[pa.Table]:
    """Re-cut batches sorted by ``keys`` into tables of about ``rows`` rows that split no group."""
    held, n, want = [], 0, rows
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n < want:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        last = int(group_starts(table, keys)[-1])
        if last:
            yield table.slice(0, last)
            table = table.slice(last)
        held, n = table.to_batches(), table.num_rows
        want = max(rows, 2 * n)
    if n:
        yield pa.Table.from_batches(held).combine_chunks()

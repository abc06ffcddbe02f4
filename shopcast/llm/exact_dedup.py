"""Exact duplicates by complete content, with tables that never outgrow their memory.

Equal texts meet in a Grace hash job. Each scan task first folds the copies it sees itself, so
a text that fills a third of the corpus crosses the network once a task, not once a row. Rows
are then dealt by content hash. A task that gets more distinct content than fits its
open-addressing table writes the rest to spill files by the next hash bits and works through
those one at a time, splitting again where needed. The files live in the task's own temporary
folder, like any shuffle spill: they are read by nobody else and are gone when the task ends.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.llm.common import batch_of, free_name, text_bytes

TABLE_BYTES = 64 << 20   # content one table holds before the rest is spilled
FAN_OUT = 16             # spill files of each level
OUT_BYTES = 8 << 20      # content in one batch handed on

Entry = tuple[int, bytes, int | None, int]  # hash, content, largest id, copies


def later(a: int | None, b: int | None) -> int | None:
    """The larger id; null only if both are."""
    return b if a is None else a if b is None else max(a, b)


class ContentTable:
    """Open addressing with linear probing; two entries are equal only if all their bytes are."""

    def __init__(self, room: int = TABLE_BYTES):
        self.room, self.used = room, 0
        self.slots = np.full(1024, -1, dtype=np.int64)
        self.entries: list[Entry] = []

    def add(self, entry: Entry) -> bool:
        """Fold the entry into its equal or store it; False if it is new and there is no room."""
        key, content, last, copies = entry
        mask = len(self.slots) - 1
        at = (key >> 20) & mask
        while (i := self.slots[at]) >= 0:
            known = self.entries[i]
            if known[0] == key and known[1] == content:
                self.entries[i] = (key, known[1], later(known[2], last), known[3] + copies)
                return True
            at = (at + 1) & mask
        if self.entries and self.used + len(content) > self.room:
            return False
        self.slots[at] = len(self.entries)
        self.entries.append(entry)
        self.used += len(content) + 200
        if 2 * len(self.entries) > len(self.slots):
            self._grow()
        return True

    def _grow(self) -> None:
        self.slots = np.full(2 * len(self.slots), -1, dtype=np.int64)
        mask = len(self.slots) - 1
        for i, entry in enumerate(self.entries):
            at = (entry[0] >> 20) & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = i


def grace_fold(entries: Iterator[Entry], room: int = TABLE_BYTES, level: int = 0) -> Iterator[Entry]:
    """One entry for each distinct content, with its largest id and number of copies."""
    table = ContentTable(room)
    with tempfile.TemporaryDirectory(prefix="spill-") as folder:
        files: dict[int, object] = {}
        for entry in entries:
            if not table.add(entry):
                part = xxhash.xxh64_intdigest(entry[0].to_bytes(8, "little"), level) % FAN_OUT
                if part not in files:
                    files[part] = open(f"{folder}/{part}", "w+b")
                pickle.dump(entry, files[part])
        yield from table.entries
        del table
        for file in files.values():
            file.seek(0)
            yield from grace_fold(_spilled(file), room, level + 1)
            file.close()


def _spilled(file) -> Iterator[Entry]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _fold_scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold the copies within a scan task as far as one table reaches, then hand its content on."""
    schema = pa.schema([("key", pa.int64()), ("content", pa.binary()), ("last", pa.int64()), ("copies", pa.int64())])
    table = ContentTable()
    for batch in batches:
        for last, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            entry = (xxhash.xxh3_64_intdigest(content) >> 1, content, last, 1)
            if not table.add(entry):
                yield from _handed_on(table.entries, schema)
                table = ContentTable()
                table.add(entry)
    yield from _handed_on(table.entries, schema)


def _handed_on(entries: list[Entry], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for entry in entries:
        held.append(entry)
        size += len(entry[1])
        if size > OUT_BYTES:
            yield batch_of(schema, *zip(*held))
            held, size = [], 0
    if held:
        yield batch_of(schema, *zip(*held))


def _fold_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("text_sha256", pa.string()), ("keep_id", pa.int64()), ("group_size", pa.int64())])
    rows = (r for b in batches for r in zip(b.column(0).to_pylist(), b.column(1).to_pylist(),
                                            b.column(2).to_pylist(), b.column(3).to_pylist()))
    held = []
    for _, content, last, copies in grace_fold(rows):
        held.append((hashlib.sha256(content).hexdigest(), last, copies))
        if len(held) >= 10_000:
            yield batch_of(schema, *zip(*held))
            held = []
    if held:
        yield batch_of(schema, *zip(*held))


def content_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(text_sha256, keep_id, group_size)``, one row for each distinct text; null counts as empty."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text"))
    folded = rows.mapInArrow(_fold_scan, "key long, content binary, last long, copies long")
    return (folded.repartition("key")
            .mapInArrow(_fold_content, "text_sha256 string, keep_id long, group_size long"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` of every row.

    Of equal texts the row with the largest id stays; a null id stays only in a group that has
    no other. Rows that repeat both text and id are all marked as kept; ``without_duplicates``
    leaves one of them. An empty table gives no rows. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.sha2(text_bytes(text_col), 256).alias("text_sha256"))
    return (rows.join(content_groups(docs, id_col, text_col), "text_sha256")
            .select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the largest id, all columns kept."""
    name = free_name(docs, "content_and_id")

    def key(digest, number):
        return F.concat_ws(":", digest, F.col(number).cast("long").cast("string")).alias(name)

    stay = content_groups(docs, id_col, text_col).select(key(F.col("text_sha256"), "keep_id"))
    return (docs.select("*", key(F.sha2(text_bytes(text_col), 256), id_col))
            .join(stay, name, "left_semi")
            .dropDuplicates([name]).select(*[F.col(f"`{c}`") for c in docs.columns]))

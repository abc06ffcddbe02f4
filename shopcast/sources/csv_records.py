"""CSV files as records, where quoted fields may hold line breaks, without giving up file splits.

A line begins a record if the quotes before it in the file are even in number. One pass counts the
quotes of each file split, which tells every split whether it begins inside a quoted field. The
second pass then puts the lines of each split together to records on its own; only the record that
crosses the end of a split is joined over the shuffle. A line is checked against the header, and
typed or set aside with its reason, as it stands in the file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.session import path_exists, work_dir
from shopcast.sources.csv_lines import null_token, split_fields, strip_line_end

SPLIT = ["file", "start"]
RECORDS = "file string, owner long, start long, record string"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file, start, quotes, line)``: lines in file order within each file split."""
    raw = spark.read.option("lineSep", "\n").text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return raw.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                      quotes.alias("quotes"), F.col("value").alias("line"))


def _by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], bool, pa.RecordBatch]]:
    """Parts of batches that lie in one file split, and whether the split begins there."""
    last = None
    for batch in batches:
        files, starts = batch.column(0).dictionary_encode(), batch.column(1).to_numpy()
        codes = files.indices.to_numpy()
        cuts = np.flatnonzero((starts[1:] != starts[:-1]) | (codes[1:] != codes[:-1])) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if b > a:
                split = files.dictionary[int(codes[a])].as_py(), int(starts[a])
                yield split, split != last, batch.slice(a, b - a)
                last = split


def _count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split: whether its quotes are odd, and if a record begins in it when it begins outside or inside quotes."""
    found: dict[tuple[str, int], list[bool]] = {}
    for split, _, part in _by_split(batches):
        entry = found.setdefault(split, [False, False, False])
        quotes = part.column(2).to_numpy().astype(int)
        inside = (np.cumsum(quotes) - quotes + entry[0]) % 2
        entry[1] |= bool((inside == 0).any())
        entry[2] |= bool((inside == 1).any())
        entry[0] ^= bool(quotes.sum() % 2)
    if found:
        yield pa.RecordBatch.from_pydict({
            "file": [f for f, _ in found], "start": [s for _, s in found], "odd": [e[0] for e in found.values()],
            "outside": [e[1] for e in found.values()], "inside": [e[2] for e in found.values()]})


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of each split but the file's first, its header.

    ``owner`` is null for whole ones; parts carry the split that their record begins in.
    """
    schema = pa.schema([("file", pa.string()), ("owner", pa.int64()), ("start", pa.int64()), ("record", pa.string())])
    held: list[str] = []
    split, state = None, (0, 0)  # quotes so far, modulo 2, and the split that the held lines belong to
    header = False               # whether the next record is a header

    def rows(whole: list[str], rest: str | None = None, owner: int = 0) -> pa.RecordBatch:
        texts = whole if rest is None else [*whole, rest]
        owners = [None] * len(whole) + ([] if rest is None else [owner])
        return pa.RecordBatch.from_arrays([pa.array([split[0]] * len(texts), pa.string()), pa.array(owners, pa.int64()),
                                           pa.array([split[1]] * len(texts), pa.int64()), pa.array(texts, pa.string())],
                                          schema=schema)

    for now, begins, part in _by_split(batches):
        if begins:
            if held:
                yield rows([], "\n".join(held), state[1])
            first = part.slice(0, 1).to_pylist()[0]
            split, held, state, header = now, [], (int(first["entered"]), first["owner"]), now[1] == 0
        quotes = part.column("quotes").to_numpy().astype(int)
        ends = (np.cumsum(quotes) + state[0]) % 2 == 0  # no field is open after the line
        whole, lines = [], part.column("line").to_pylist()
        for line, end in zip(lines, ends.tolist()):
            held.append(line)
            if end:
                if header:
                    header = False
                elif state[1] == now[1]:
                    whole.append("\n".join(held))
                else:  # the record began in an earlier split
                    yield rows([], "\n".join(held), state[1])
                held, state = [], (0, now[1])
        state = (int(not ends[-1]), state[1])
        yield rows(whole)
    if held:
        yield rows([], "\n".join(held), state[1])


def joined_lines(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """One row ``record`` per CSV record of a file or folder, without the header of each file.

    Line breaks inside quotes stay as they are; a quote that is never closed raises a ValueError.
    Without ``line_breaks`` every line is a record.
    """
    lines = _lines(spark, path)
    if not line_breaks:
        plain = lines.select(*SPLIT, F.lit(0).alias("quotes"), "line", F.lit(False).alias("entered"), F.col("start").alias("owner"))
        return plain.mapInArrow(_join_lines, RECORDS).select("record")
    splits = lines.select(*SPLIT, "quotes").mapInArrow(_count_quotes, "file string, start long, odd boolean, "
                                                                     "outside boolean, inside boolean")
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    entered = F.coalesce(F.sum(F.col("odd").cast("int")).over(before), F.lit(0)) % 2 == 1
    own = F.when(F.when(F.col("entered"), F.col("inside")).otherwise(F.col("outside")), F.col("start"))
    places = (splits.withColumn("entered", entered).withColumn("own", own)
              .withColumn("owner", F.when(F.col("entered"), F.last("own", ignorenulls=True).over(before))
                          .otherwise(F.col("start"))))
    work_dir(spark)
    places = places.checkpoint()  # one short row for each file split, of 128 MB by default
    open_files = places.groupBy("file").agg(F.sum(F.col("odd").cast("int")).alias("n")).where("n % 2 = 1")
    if unclosed := open_files.first():
        raise ValueError(f"a quoted field is never closed in {unclosed.file}")
    marked = lines.join(F.broadcast(places.select(*SPLIT, "entered", "owner")), SPLIT, "left").select(
        *SPLIT, "quotes", "line", F.coalesce("entered", F.raise_error(F.lit("the file splits have changed")).cast("boolean"))
        .alias("entered"), "owner")
    found = marked.mapInArrow(_join_lines, RECORDS)
    parts = (found.where(F.col("owner").isNotNull()).groupBy("file", "owner")
             .agg(F.sort_array(F.collect_list(F.struct("start", "record"))).alias("parts"))
             .select(F.array_join(F.col("parts.record"), "\n").alias("record")))
    return found.where(F.col("owner").isNull()).select("record").unionByName(parts)


def csv_records(spark: SparkSession, path: str, line_breaks: bool = False) -> tuple[list[str], DataFrame]:
    """The header, and ``(line, fields)`` of every other record that is not blank.

    Without ``line_breaks`` every line is a record, so that a stray quote spoils one line only.
    Each file of a folder has the same header.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    header = spark.read.option("header", True).option("quote", '"').option("escape", '"').csv(path).columns
    line = strip_line_end(F.col("record"))
    return header, (joined_lines(spark, path, line_breaks).select(line.alias("line")).where(F.col("line") != "")
                    .withColumn("fields", split_fields(F.col("line"))))


def checked_records(header: list[str], records: DataFrame, schema: T.StructType) -> DataFrame:
    """The typed columns, ``reason`` and ``line`` of each record.

    ``reason`` is 'fields' if the number of fields differs from the header's, 'value' if a field
    does not fit its column's type, else null. A record with a reason has null columns and its
    text in ``line``; a good one has a null ``line``. Missing-value tokens are null.
    """
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    right = F.size("fields") == len(header)
    texts = records.select("line", right.alias("right"), *[
        F.when(right, null_token(F.get("fields", F.lit(i)))).alias(f"t{i}") for i in range(len(header))])
    cells = texts.select("*", *[F.col(f"t{i}").try_cast(types.get(name, "string")).alias(f"v{i}")
                                for i, name in enumerate(header)])
    unfit = F.lit(False)
    for i in range(len(header)):
        unfit = unfit | (F.col(f"t{i}").isNotNull() & F.col(f"v{i}").isNull())
    judged = cells.withColumn("reason", F.when(~F.col("right"), F.lit("fields")).when(unfit, F.lit("value")))
    good = F.col("reason").isNull()

    def when_good(i: int) -> Column:
        return F.when(good, F.col(f"v{i}"))

    return judged.select(*[when_good(i).alias(name) for i, name in enumerate(header)], "reason",
                         F.when(~good, F.col("line")).alias("line"))


def fitting_records(header: list[str], records: DataFrame) -> DataFrame:
    """The fields of each record as text columns, missing-value tokens as null; a wrong number of fields fails."""
    wrong = F.raise_error(F.concat(F.lit(f"a record has not {len(header)} fields: "), F.substring("line", 1, 200)))
    fields = F.when(F.size("fields") == len(header), F.col("fields")).otherwise(wrong.cast("array<string>"))
    return records.select(fields.alias("f")).select(*[null_token(F.get("f", F.lit(i))).alias(c) for i, c in enumerate(header)])

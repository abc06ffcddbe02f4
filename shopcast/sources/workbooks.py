"""Sales workbooks: read the first sheet of every .xlsx file in a folder as one table.

Each workbook is one binary row; a pandas function on the executors opens it as a zip,
finds the first sheet from the workbook part, and streams that sheet's rows with an
incremental XML parser. The first row is the header; blank rows are skipped; empty cells
are null. Every cell keeps its kind -- number, date, text or boolean -- as a one-letter
prefix, so that text "0" stays text while a numeric 0 may become an integer.

The parsed cells are checkpointed to the shared work folder once. Column names come from
the headers (first appearance, files by path). A column without a header is named by its place
("Unnamed: 3" is the fourth), and repeated names are numbered ("Price", "Price.1"). Types come from one aggregate over the
kinds: a column of whole numbers is bigint, of other numbers (or of no values) double, of
date cells date (timestamp when any has a time), of booleans boolean, anything else text.
A given schema replaces the inference.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections import Counter
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.session import work_dir

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that show a date or time (ECMA-376 part 1, 18.8.30).
DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}

PARSED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("cells", T.MapType(T.StringType(), T.StringType())),
])


def _column_index(ref: str | None) -> int | None:
    """Zero-based column of a cell reference such as 'AB12'."""
    if not ref:
        return None
    idx = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            idx = idx * 26 + (ord(ch) - 64)
        else:
            break
    return idx - 1 if idx else None


def _is_date_format(code: str) -> bool:
    """Whether a custom number format shows a date or time."""
    plain = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return plain != "general" and re.search(r"[dmyhs]", plain) is not None


def _text_of(node: ET.Element) -> str:
    """Text of a shared or inline string, rich runs joined, phonetic runs left out."""
    parts = []
    for child in node:
        if child.tag == _MAIN + "t":
            parts.append(child.text or "")
        elif child.tag == _MAIN + "r":
            parts.extend(t.text or "" for t in child.iter(_MAIN + "t"))
    return "".join(parts)


def _first_sheet(zf: zipfile.ZipFile) -> tuple[str, bool]:
    """Part name of the first sheet in workbook order, and whether dates count from 1904."""
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = book.find(_MAIN + "workbookPr")
    date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
    sheet = book.find(f"{_MAIN}sheets/{_MAIN}sheet")
    if sheet is None:
        raise ValueError("workbook has no sheets")
    rid = sheet.get(_REL + "id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(_PKG_REL + "Relationship") if r.get("Id") == rid)
    part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return part, date1904


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    for _, node in ET.iterparse(zf.open("xl/sharedStrings.xml")):
        if node.tag == _MAIN + "si":
            out.append(_text_of(node))
            node.clear()
    return out


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell formats whose number format is a date or time."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    styles = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "")
              for f in styles.iter(_MAIN + "numFmt")}
    xfs = styles.find(_MAIN + "cellXfs")
    out = set()
    for i, xf in enumerate(xfs if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])):
            out.add(i)
    return out


def _serial_text(serial: float, date1904: bool) -> str:
    """A date serial as 'YYYY-MM-DD', or 'YYYY-MM-DD HH:MM:SS' when it has a time of day."""
    base = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    moment = base + dt.timedelta(days=serial)
    if serial == int(serial):
        return moment.date().isoformat()
    return (moment + dt.timedelta(microseconds=500_000)).replace(microsecond=0).isoformat(sep=" ")


def sheet_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """(row number, kind-prefixed cell texts by column) for every non-blank row of the
    first sheet. Kinds: n number, d date, s text, b boolean, e error."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    part, date1904 = _first_sheet(zf)
    strings = _shared_strings(zf)
    dates = _date_styles(zf)
    row_tag, cell_tag = _MAIN + "row", _MAIN + "c"
    seq_row = 0
    rows = None  # the element that holds the rows, emptied after each
    for event, node in ET.iterparse(zf.open(part), events=("start", "end")):
        if event == "start":
            rows = node if node.tag == _MAIN + "sheetData" else rows
            continue
        if node.tag != row_tag:
            continue
        seq_row = int(node.get("r", seq_row + 1))
        cells: dict[int, str] = {}
        pos = -1
        for c in node.iter(cell_tag):
            idx = _column_index(c.get("r"))
            pos = idx if idx is not None else pos + 1
            kind = c.get("t", "n")
            v = c.find(_MAIN + "v")
            if kind == "inlineStr":
                inline = c.find(_MAIN + "is")
                text = None if inline is None else "s:" + _text_of(inline)
            elif v is None or v.text is None:
                text = None
            elif kind == "s":
                text = "s:" + strings[int(v.text)]
            elif kind == "str":
                text = "s:" + v.text
            elif kind == "b":
                text = "b:" + ("true" if v.text.strip() in ("1", "true") else "false")
            elif kind == "e":
                text = "e:" + v.text
            elif kind == "d":
                text = "d:" + v.text.replace("T", " ").rstrip("Z")
            elif int(c.get("s", "0")) in dates:
                text = "d:" + _serial_text(float(v.text), date1904)
            else:
                text = "n:" + v.text.strip()
            if text is not None:
                cells[pos] = text
        rows.clear()
        if cells:
            width = max(cells) + 1
            yield seq_row, [cells.get(i) for i in range(width)]


ROWS_PER_CHUNK = 50_000
_PARSED_COLUMNS = ["path", "row_no", "header", "cells"]


def column_names(header: list[str], width: int) -> list[str]:
    """A name of its own for each of ``width`` columns; given names go before made-up ones."""
    header = header + [""] * (width - len(header))
    names = [name or f"Unnamed: {i}" for i, name in enumerate(header)]
    uses: Counter[str] = Counter()
    for i in sorted(range(len(names)), key=lambda i: header[i] == ""):
        given = name = names[i]
        n = uses[given]
        while n:
            uses[given] = n + 1
            name = f"{given}.{n}"
            n = n + 1 if name in names else uses[name]
        names[i] = name
        uses[name] += 1
    return names


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Parsed rows of each workbook in the batch, yielded in bounded chunks."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            out = []
            header: list[str] | None = None
            for row_no, cells in sheet_rows(content):
                if header is None:
                    header, header_row = [(c or "")[2:] for c in cells], row_no
                    names = column_names(header, len(header))
                    continue
                if len(cells) > len(names):
                    names = column_names(header, len(cells))
                named = {name: c for name, c in zip(names, cells) if c is not None}
                out.append((path, row_no, None, named))
                if len(out) >= ROWS_PER_CHUNK:
                    yield pd.DataFrame(out, columns=_PARSED_COLUMNS)
                    out = []
            if header is not None:  # last, as any row may add columns
                out.append((path, header_row, names, None))
            if out:
                yield pd.DataFrame(out, columns=_PARSED_COLUMNS)


def parse_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Header and data rows of the first sheet of every .xlsx file under ``path``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", True).load(path).select("path", "content"))
    return files.mapInPandas(_parse_batches, PARSED_SCHEMA)


def header_order(parsed: DataFrame) -> list[str]:
    """Column names in order of first appearance: files by path, then header position."""
    cols = (parsed.where(F.col("header").isNotNull())
            .select("path", F.posexplode("header").alias("pos", "name"))
            .groupBy("name").agg(F.min(F.struct("path", "pos")).alias("first"))
            .orderBy("first"))
    return [r["name"] for r in cols.collect()]


def _kind(cell: Column) -> Column:
    return F.substring(cell, 1, 1)


def _value(cell: Column) -> Column:
    return F.substring(cell, 3, 1 << 30)


def infer_kinds(data: DataFrame, names: list[str]) -> dict[str, str]:
    """The Spark type of each column from its cells' kinds (one aggregate)."""
    checks = []
    for i, name in enumerate(names):
        cell = F.col("cells")[name]
        k, v = _kind(cell), _value(cell)
        num = v.try_cast("double")
        checks += [
            F.count(cell).alias(f"{i}_all"),
            F.count_if(k == "n").alias(f"{i}_n"),
            F.count_if((k == "n") & ((num != F.floor(num)) | num.isNull()
                                     | (F.abs(num) >= F.lit(2.0 ** 63)))).alias(f"{i}_frac"),
            F.count_if(k == "d").alias(f"{i}_d"),
            F.count_if((k == "d") & (F.length(v) > 10)).alias(f"{i}_time"),
            F.count_if(k == "b").alias(f"{i}_b"),
        ]
    row = data.agg(*checks).first().asDict()
    types = {}
    for i, name in enumerate(names):
        total = row[f"{i}_all"]
        if total == 0:
            types[name] = "double"
        elif row[f"{i}_n"] == total:
            types[name] = "double" if row[f"{i}_frac"] else "bigint"
        elif row[f"{i}_d"] == total:
            types[name] = "timestamp" if row[f"{i}_time"] else "date"
        elif row[f"{i}_b"] == total:
            types[name] = "boolean"
        else:
            types[name] = "string"
    return types


def cast_cell(cell: Column, type_name: str) -> Column:
    """A kind-prefixed cell as ``type_name``; plain numbers given for dates count as day
    serials from 1899-12-30 (date cells were already turned into dates by the parser)."""
    k, v = _kind(cell), _value(cell)
    if type_name in ("date", "timestamp"):
        serial = F.timestamp_add("SECOND", F.round(v.try_cast("double") * 86400).cast("bigint"),
                                 F.lit("1899-12-30").cast("timestamp"))
        out = F.when(k == "n", serial).otherwise(v.try_cast("timestamp"))
        return out.cast(type_name)
    if type_name == "string":
        return v
    if type_name in ("bigint", "int", "smallint", "tinyint"):
        whole = v.try_cast(type_name)
        return F.when(k.isin("n", "s"), F.coalesce(whole, v.try_cast("double").try_cast(type_name)))
    if type_name == "boolean":
        return F.when(k == "b", v == "true").otherwise(v.try_cast("boolean"))
    return F.when(k.isin("n", "s"), v.try_cast(type_name))


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """One row per data row of the first sheet of every workbook under ``path``."""
    work_dir(spark)
    parsed = parse_workbooks(spark, path).checkpoint(eager=True)
    names = header_order(parsed)
    data = parsed.where(F.col("header").isNull())
    if schema is not None:
        types = {f.name: f.dataType.simpleString() for f in schema.fields}
        names = [f.name for f in schema.fields]
    else:
        types = infer_kinds(data, names)
    return data.select(*[cast_cell(F.col("cells")[n], types.get(n, "string")).alias(n) for n in names])

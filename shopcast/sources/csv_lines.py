"""CSV files stored one line per row: (file id, line number, line text).

Uploaded files arrive as a table of lines rather than as files, so the CSV grammar is applied
with column expressions: one regular expression pulls every field out of a line (a field is
either double-quoted, with doubled quotes inside, or runs to the next comma), quotes are then
removed, and null tokens become null. Every line is parsed independently, so the work spreads
over all partitions however the lines of one file are distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field text read as missing: the empty field and these tokens (compared exactly, no trimming).
NULL_TOKENS = ["", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
               "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]

# One field after a comma: quoted (doubled quotes inside) or plain. Lines are matched with a
# comma put in front, so every field, the first included, is found after its own comma. The
# quantifiers never give back, so fields of any length take constant stack.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def strip_line_end(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def unquote(field: Column) -> Column:
    """A field's value: surrounding quotes removed and doubled quotes made single."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_fields(line: Column) -> Column:
    """The unquoted fields of a CSV line, as an array of strings."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(raw, unquote)


def null_token(value: Column, tokens: list[str] | None = None) -> Column:
    """The value, or null when it is one of the missing-value tokens."""
    return F.when(~value.isin(*(tokens if tokens is not None else NULL_TOKENS)), value)


def parse_lines(lines: DataFrame, file_id: str = "upload_id", line_no: str = "line_no",
                line: str = "line") -> DataFrame:
    """Non-empty lines with their fields: file id, line number, fields (array), n_fields.

    Line 1 is kept even when empty, since it is the header.
    """
    text = strip_line_end(F.col(line))
    return (lines.select(file_id, line_no, text.alias("_text"))
            .where((F.col("_text") != "") | (F.col(line_no) == 1))
            .select(file_id, line_no, split_fields(F.col("_text")).alias("fields"))
            .withColumn("n_fields", F.size("fields")))


def headers(parsed: DataFrame, file_id: str = "upload_id", line_no: str = "line_no") -> DataFrame:
    """One row per file with a first line: file id and the header field names."""
    return parsed.where(F.col(line_no) == 1).select(file_id, F.col("fields").alias("header"),
                                                    F.col("n_fields").alias("n_expected"))


def data_lines(parsed: DataFrame, file_id: str = "upload_id", line_no: str = "line_no") -> DataFrame:
    """Non-empty data lines joined to their file's header (one header row per file)."""
    return parsed.where(F.col(line_no) > 1).join(headers(parsed, file_id, line_no), file_id)


def field_named(name: str) -> Column:
    """The value of the field whose header name is exactly ``name`` (null when absent)."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))

"""The state-holiday code used by the scoring path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lettered state-holiday spellings and the integer codes the scoring service uses.
HOLIDAY_CODES = {"0": 0, "a": 1, "b": 2, "c": 3}

# Unicode white space at either end of a value (Java regex, Unicode classes on).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_unicode(col: Column) -> Column:
    """Text with Unicode white space (spaces, tabs, no-break spaces) removed at both ends."""
    return F.regexp_replace(col.cast("string"), _EDGE_SPACE, "")


def holiday_code(col: Column, codes: dict[str, int] | None = None, default: int = 0) -> Column:
    """Integer code of a state-holiday value: stripped, case kept, unknown or null -> default."""
    codes = codes or HOLIDAY_CODES
    mapping = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, strip_unicode(col)), F.lit(default)).cast("int")

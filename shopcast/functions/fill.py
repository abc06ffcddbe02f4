"""Zero filling, as the training features require."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def fill_zero(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace missing values with zero: 0 in numbers, '0' in text, false in booleans.

    Float NaN counts as missing as well. Dates and timestamps are left alone.
    """
    from pyspark.sql import functions as F
    wanted = set(columns) if columns is not None else None
    exprs = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if wanted is not None and field.name not in wanted:
            exprs.append(c)
            continue
        t = field.dataType
        if isinstance(t, (T.FloatType, T.DoubleType)):
            c = F.when(c.isNull() | F.isnan(c), F.lit(0.0).cast(t)).otherwise(c)
        elif isinstance(t, _NUMERIC):
            c = F.coalesce(c, F.lit(0).cast(t))
        elif isinstance(t, T.StringType):
            c = F.coalesce(c, F.lit("0"))
        elif isinstance(t, T.BooleanType):
            c = F.coalesce(c, F.lit(False))
        exprs.append(c.alias(field.name))
    return df.select(*exprs)


def is_numeric_type(t: T.DataType) -> bool:
    return isinstance(t, _NUMERIC)

"""Feature tables: the eight scoring inputs and the one-hot training features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.functions.calendar import date_parts
from shopcast.functions.fill import fill_zero
from shopcast.functions.holiday import holiday_code
from shopcast.operators.running import running_totals

# The eight model inputs of the scoring service, in the order the model reads them.
SCORING_INPUTS = ["Store", "DayOfWeek", "Promo", "StateHoliday", "SchoolHoliday", "Year", "Month", "Day"]


def scoring_inputs(df: DataFrame, keep: list[str] | None = None, date: str = "Date") -> DataFrame:
    """The eight integer inputs from daily rows: weekday and date parts from Date, holiday code,
    nulls as 0. ``keep`` columns are carried along unchanged, after the inputs."""
    parts = date_parts(F.col(date))
    inputs = {
        "Store": F.coalesce(F.col("Store").cast("int"), F.lit(0)),
        "DayOfWeek": F.coalesce(parts["DayOfWeek"], F.lit(0)),
        "Promo": F.coalesce(F.col("Promo").cast("int"), F.lit(0)),
        "StateHoliday": holiday_code(F.col("StateHoliday")),
        "SchoolHoliday": F.coalesce(F.col("SchoolHoliday").cast("int"), F.lit(0)),
        "Year": F.coalesce(parts["Year"], F.lit(0)),
        "Month": F.coalesce(parts["Month"], F.lit(0)),
        "Day": F.coalesce(parts["Day"], F.lit(0)),
    }
    cols = [inputs[c].alias(c) for c in SCORING_INPUTS]
    return df.select(*cols, *[F.col(f"`{k}`") for k in (keep or [])])


def text_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def category_levels(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct levels of each text column after zero fill, ranked by code point order.

    All columns are unpivoted into (column_name, level) once, so one aggregate serves every
    column. slot 0 is the level one-hot encoding drops.
    """
    columns = text_columns(df) if columns is None else columns
    if not columns:
        return df.sparkSession.createDataFrame(
            [], "column_name string, level string, slot int, dropped boolean, n_rows bigint")
    filled = fill_zero(df.select(*[F.col(f"`{c}`") for c in columns]))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("level"))
                      for c in columns])
    counts = (filled.select(F.inline(pairs)).groupBy("column_name", "level")
              .agg(F.count(F.lit(1)).alias("n_rows")))
    ranked = running_totals(counts.withColumn("one", F.lit(1)), ["column_name"], "level", ["one"], ["level"])
    return (ranked.withColumn("slot", (F.col("upto_one") - 1).cast("int"))
            .withColumn("dropped", F.col("slot") == 0)
            .select("column_name", "level", "slot", "dropped", "n_rows"))


def indicator_name(column: str, level: str, taken: set[str]) -> str:
    """`<column>_<level>`, made unique without regard to case, as Spark resolves names."""
    name = f"{column}_{level}"
    candidate, k = name, 2
    while candidate.lower() in taken:
        candidate = f"{name}#{k}"
        k += 1
    taken.add(candidate.lower())
    return candidate


def training_features(df: DataFrame, levels: dict[str, list[str]], target: str = "Sales",
                      date: str = "Date", keep: list[str] | None = None,
                      exclude: tuple[str, ...] = ()) -> DataFrame:
    """The training feature table.

    Date (if present) gives Year, Month, Day and DayOfWeek (Monday 0, replacing any given one)
    and is dropped; every missing value becomes zero ('0' in text); each text column becomes
    0/1 indicator columns ``<column>_<level>`` for every level after the first, placed after the
    other columns. ``levels`` maps each text column to its sorted levels (see category_levels).
    """
    base = df
    if date in base.columns:
        parts = date_parts(F.col(date))
        base = base.withColumns(parts)
    base = fill_zero(base)
    text = [c for c in levels]
    keep = keep or []
    plain = [c for c in base.columns
             if c not in text and c != date and c not in exclude and c not in keep]
    taken = {c.lower() for c in plain}
    indicators = []
    for column in text:
        for level in levels[column][1:]:
            name = indicator_name(column, level, taken)
            indicators.append((F.col(f"`{column}`") == F.lit(level)).cast("int").alias(name))
    return base.select(*[F.col(f"`{k}`") for k in keep], *[F.col(f"`{c}`") for c in plain], *indicators)

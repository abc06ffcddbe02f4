"""Data-quality profiles of the daily extract: nulls, repeats, gaps and weekday errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.functions.calendar import iso_weekday

_BLANK = r"(?U)^\s*$"


def null_profile(df: DataFrame, blank_columns: tuple[str, ...] = ("StateHoliday",)) -> DataFrame:
    """Per column, in table order: position, row count, nulls and blank text values.

    One aggregate pass over the table, then the one wide row is unpivoted.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(f"`{c}`").isNull()).alias(f"_null{i}"))
        if c in blank_columns:
            aggs.append(F.count_if(F.col(f"`{c}`").isNotNull() & F.col(f"`{c}`").rlike(_BLANK))
                        .alias(f"_blank{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"_blank{i}"))
    wide = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("position"),
                                 F.col(f"_null{i}").alias("n_null"), F.col(f"_blank{i}").alias("n_blank"))
                        for i, c in enumerate(cols)])
    return (wide.select(F.col("_rows").alias("n_rows"), F.inline(entries))
            .select("column", "position", "n_rows", "n_null", "n_blank"))


def store_day_versions(df: DataFrame, keys: tuple[str, str] = ("Store", "Date"),
                       value: str = "Sales") -> DataFrame:
    """Key groups with more than one row: row count, distinct versions, value range and kind.

    Exact repeats are combined map-side by the first aggregate (one row per version), so the
    second aggregate only sees distinct versions.
    """
    cols = df.columns
    versions = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy(*keys)
            .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
                 F.min(value).alias("min_sales"), F.max(value).alias("max_sales"))
            .where(F.col("n_rows") > 1)
            .withColumn("kind", F.when(F.col("n_versions") == 1, "repeat").otherwise("conflict")))


def day_gaps(df: DataFrame, key: str = "Store", date: str = "Date") -> DataFrame:
    """Maximal runs of missing calendar days between each key's first and last date.

    Days are de-duplicated first; the window then holds one row per key and day, so a task
    never holds more rows than one key has days.
    """
    days = df.select(key, date).where(F.col(date).isNotNull()).distinct()
    w = Window.partitionBy(key).orderBy(date)
    return (days.withColumn("_next", F.lead(date).over(w))
            .where(F.date_diff(F.col("_next"), F.col(date)) > 1)
            .select(key, F.date_add(F.col(date), 1).alias("gap_start"),
                    F.date_sub(F.col("_next"), 1).alias("gap_end"),
                    (F.date_diff(F.col("_next"), F.col(date)) - 1).cast("int").alias("n_days")))


def weekday_mismatches(df: DataFrame) -> DataFrame:
    """Rows whose stored ISO weekday (Monday 1) disagrees with their date, counted per value."""
    iso = iso_weekday(F.col("Date")).cast("int")
    return (df.where(F.col("DayOfWeek").isNotNull() & (F.col("DayOfWeek") != iso))
            .groupBy("Store", "Date", "DayOfWeek")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select("Store", "Date", "DayOfWeek", iso_weekday(F.col("Date")).cast("int").alias("iso_weekday"),
                    "n_rows"))

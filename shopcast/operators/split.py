"""Unshuffled holdout split: the newest share of rows validates, the rest trains.

The split needs every row's position in a total order. Positions are computed
without funnelling rows through one task: a distributed range sort, a
per-partition row count (one small row per partition), running offsets over
those counts, and a broadcast of the offsets back to the rows. The sorted,
numbered table is checkpointed to the shared work folder so that the counts
and the final positions come from the same materialised data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcast.session import work_dir

# Order used by the training split: day, store, then every other column of the extract.
SPLIT_ORDER = ["Date", "Store", "Sales", "Customers", "Open", "Promo", "StateHoliday",
               "SchoolHoliday", "DayOfWeek"]

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


class EmptySplitError(ValueError):
    """Raised when one side of a split would be empty."""


def holdout_size(n: int, test_size: float | int = 0.2) -> int:
    """Rows on the holdout side: ceil(test_size * n) in floating point, or an integer count."""
    if isinstance(test_size, int) and not isinstance(test_size, bool):
        n_hold = test_size
    else:
        n_hold = int(math.ceil(float(test_size) * float(n)))
    if n_hold <= 0 or n_hold >= n:
        raise EmptySplitError(f"a split of {n} rows with test_size={test_size} leaves one side empty")
    return n_hold


def _offsets(numbered: DataFrame, part_col: str, local_col: str) -> DataFrame:
    """Rows before each partition, from one count row per partition (a bounded, tiny table)."""
    counts = numbered.groupBy(part_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(part_col).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(part_col, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))


def with_positions(df: DataFrame, order: list[Column | str], pos_col: str = "row_pos",
                   checkpoint: bool = True) -> DataFrame:
    """Add a 1-based position in ``order`` (ascending, nulls first) to every row."""
    keys = [F.col(f"`{c}`").asc_nulls_first() if isinstance(c, str) else c for c in order]
    numbered = (df.orderBy(*keys)
                .withColumn("_mid", F.monotonically_increasing_id())
                .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
                .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    if checkpoint:
        work_dir(df.sparkSession)
        numbered = numbered.checkpoint(eager=True)
    offsets = _offsets(numbered, "_part", "_local")
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(pos_col, F.col("_offset") + F.col("_local") + F.lit(1))
            .drop("_mid", "_part", "_local", "_offset"))


def with_file_positions(df: DataFrame, pos_col: str = "file_pos") -> DataFrame:
    """Add a 1-based position in stored order: files sorted by path, rows in file order.

    Uses the Parquet row index of each file, so no sort or shuffle of the rows is needed;
    only one count per file is aggregated.
    """
    tagged = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))
    counts = tagged.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_file")
            .withColumn(pos_col, F.col("_offset") + F.col("_row") + F.lit(1))
            .drop("_file", "_row", "_offset"))


def label_split(positioned: DataFrame, n: int, test_size: float | int = 0.2,
                pos_col: str = "row_pos", split_col: str = "split") -> DataFrame:
    """Label rows 'train' or 'holdout': the last holdout_size(n) positions validate."""
    n_train = n - holdout_size(n, test_size)
    return positioned.withColumn(
        split_col, F.when(F.col(pos_col) > F.lit(n_train), F.lit("holdout")).otherwise(F.lit("train")))


def time_split(df: DataFrame, order: list[str] | None = None, test_size: float | int = 0.2,
               pos_col: str = "row_pos") -> tuple[DataFrame, int, int]:
    """Positions and split labels in the given order; returns (labelled, n, n_train)."""
    n = df.count()
    n_hold = holdout_size(n, test_size)
    labelled = label_split(with_positions(df, order or SPLIT_ORDER, pos_col), n, test_size, pos_col)
    return labelled, n, n - n_hold


def row_order(df: DataFrame) -> list[str]:
    """The columns that put the rows of ``df`` in time order: the usual ones it has, then all others."""
    usual = [c for c in SPLIT_ORDER if c in df.columns]
    return usual + [c for c in df.columns if c not in usual]


def newest_split(df: DataFrame, order: list[str] | None = None,
                 test_size: float | int = 0.2) -> tuple[DataFrame, int, int]:
    """The split labels of ``time_split`` without positions, so hardly anything is sorted.

    Rows are counted per value of the first column of ``order``, a day. Only the rows of the
    day on which the holdout begins are put in order; all others are compared with that day.
    """
    order = order or row_order(df)
    n = df.count()
    n_train = n - holdout_size(n, test_size)
    day = F.col(f"`{order[0]}`")
    upto = Window.orderBy(F.col("_day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (df.groupBy(day.alias("_day")).agg(F.count(F.lit(1)).alias("_n"))  # one row for each day
            .withColumn("_upto", F.sum("_n").over(upto)))
    first = days.where(F.col("_upto") > n_train).orderBy("_upto").first()
    boundary = F.lit(first["_day"])
    on_day = day.eqNullSafe(boundary)
    earlier = F.lit(False) if first["_day"] is None else F.coalesce(day < boundary, F.lit(True))
    others = df.where(~on_day).withColumn("split", F.when(earlier, "train").otherwise("holdout"))
    left = n_train - (first["_upto"] - first["_n"])  # training rows on that day
    if not left:
        return others.unionByName(df.where(on_day).withColumn("split", F.lit("holdout"))), n, n_train
    ranked = with_positions(df.where(on_day), order[1:], "_pos")
    ranked = ranked.withColumn("split", F.when(F.col("_pos") > left, "holdout").otherwise("train")).drop("_pos")
    return others.unionByName(ranked), n, n_train


def file_order_split(df: DataFrame, test_size: float | int = 0.2,
                     pos_col: str = "file_pos") -> tuple[DataFrame, int, int]:
    """The literal split: the last rows in stored order validate, nothing is sorted."""
    n = df.count()
    n_hold = holdout_size(n, test_size)
    return label_split(with_file_positions(df, pos_col), n, test_size, pos_col), n, n - n_hold

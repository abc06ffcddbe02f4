"""Running totals over groups of any size, without a window that holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.session import work_dir


def running_totals(rows: DataFrame, group: list[str], order: str, amounts: list[str],
                   ahead: list[str]) -> DataFrame:
    """``rows`` with ``upto_<amount>``, summed over the group's rows up to this one by ``order``, and
    ``next``, a struct of the ``ahead`` columns of the row after it (null for the last).

    Values are dealt out by range, so a group with many values spreads over many tasks; running
    totals are taken per range and offset by those of earlier ranges.
    """
    work_dir(rows.sparkSession)
    ranged = rows.repartitionByRange(*group, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy(*group, "_range").agg(*[F.sum(a).alias(f"_{a}") for a in amounts],
                                                  F.min_by(F.struct(*ahead), order).alias("_first"))
    over_ranges = Window.partitionBy(*group).orderBy("_range")
    before = over_ranges.rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*group, "_range",
                           *[F.coalesce(F.sum(f"_{a}").over(before), F.lit(0)).alias(f"_{a}") for a in amounts],
                           F.lead("_first").over(over_ranges).alias("_first"))
    within = Window.partitionBy(*group, "_range").orderBy(order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranged.join(totals, [*group, "_range"]).select(
        *rows.columns, *[(F.col(f"_{a}") + F.sum(a).over(upto)).alias(f"upto_{a}") for a in amounts],
        F.coalesce(F.lead(F.struct(*ahead)).over(within), F.col("_first")).alias("next"))

"""Drift of many groups against one baseline that all of them share.

Each week of requests, or each client's uploads, is compared with the same training inputs.
The baseline is never copied to the groups. It is summed up once: for every value, how many
baseline rows lie at or below it and the area under the baseline's distribution function so
far. Each group looks up only the values it holds itself:

* between two neighbouring values of a group its distribution function is flat while the
  baseline's rises, so their largest gap lies at one of the two ends;
* the area between the functions is a difference of two looked-up areas, unless they cross.
  The crossing is at a known rank of the baseline, which a second lookup turns into a value;
* levels that a group lacks enter the categorical statistics by their total baseline share.

What is shuffled grows with the distinct values of the baseline plus those of the groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.operators import drift as D
from shopcast.operators.running import running_totals
from shopcast.session import work_dir


def _counts(df: DataFrame, compared: dict[str, bool], keys: tuple[str, ...], name: str) -> DataFrame:
    """keys, column_name, value, x and how often it occurs; numbers that are equal as double are one value."""
    x = F.when(F.col("x") == 0, F.lit(0.0)).otherwise(F.col("x"))
    cells = D._melt(df, compared, keys, "").withColumn("x", x)
    return (cells.withColumn("value", F.coalesce(F.col("x").cast("string"), F.col("value")))
            .groupBy(*keys, "column_name", "value", "x").agg(F.count(F.lit(1)).alias(name)))


def _baseline_sizes(base: DataFrame, compared: dict[str, bool]) -> DataFrame:
    """One row per compared column: rows, distinct values, mean and population standard deviation."""
    spark = base.sparkSession
    names = spark.createDataFrame([(c,) for c in compared], "column_name string")
    means = names.join(base.groupBy("column_name").agg(
        F.sum("n_b").alias("n_baseline"), F.count(F.lit(1)).alias("n_values"),
        (F.sum(F.col("n_b") * F.col("x")) / F.sum("n_b")).alias("mean_baseline")), "column_name", "left")
    spread = base.join(F.broadcast(means), "column_name").groupBy("column_name").agg(
        F.sqrt(F.sum(F.col("n_b") * F.pow(F.col("x") - F.col("mean_baseline"), 2)) / F.sum("n_b")).alias("std_baseline"))
    return means.join(spread, "column_name", "left").fillna(0, ["n_baseline", "n_values"])


def _known_values(base: DataFrame, current: DataFrame, sizes: DataFrame) -> DataFrame:
    """The baseline at every value of either side.

    column_name, value, x, n_b and, for numbers, upto_n_b (baseline rows at or below x) and area
    (under the baseline's distribution function, up to x).
    """
    numbers = (base.unionByName(current.select("column_name", "value", "x", F.lit(0).cast("bigint").alias("n_b")))
               .where("x is not null").groupBy("column_name", "value", "x").agg(F.sum("n_b").alias("n_b"))
               .join(F.broadcast(sizes.select("column_name", "n_baseline", "mean_baseline")), "column_name"))
    # Values are taken from the mean, so that areas of large numbers keep their digits.
    from_mean = F.col("x") - F.col("mean_baseline")
    numbers = running_totals(numbers.withColumn("moment", F.col("n_b") * from_mean), ["column_name"], "x",
                             ["n_b", "moment"], ["x"])
    area = F.try_divide(F.col("upto_n_b") * from_mean - F.col("upto_moment"), F.col("n_baseline"))
    texts = base.where("x is null").select("column_name", "value", "x", "n_b", F.lit(None).cast("bigint").alias("upto_n_b"),
                                           F.lit(None).cast("double").alias("area"))
    return numbers.select("column_name", "value", "x", "n_b", "upto_n_b", area.alias("area")).unionByName(texts)


def _values_at_ranks(known: DataFrame, ranks: DataFrame) -> DataFrame:
    """column_name, rank, cross: the smallest baseline value with ``rank`` rows at or below it, and its area."""
    at = F.struct("x", "area").alias("at")
    rows = known.where("n_b > 0 and x is not null").select("column_name", F.col("upto_n_b").alias("rank"), at)
    rows = rows.unionByName(ranks.select("column_name", "rank").distinct(), allowMissingColumns=True)
    work_dir(rows.sparkSession)
    ranged = rows.repartitionByRange("column_name", "rank").withColumn("_range", F.spark_partition_id()).checkpoint()
    later = Window.partitionBy("column_name").orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = (ranged.groupBy("column_name", "_range")
              .agg(F.min_by("at", F.when(F.col("at").isNotNull(), F.col("rank"))).alias("first"))
              .select("column_name", "_range", F.last("first", ignorenulls=True).over(later).alias("later")))
    within = (Window.partitionBy("column_name", "_range").orderBy(F.desc("rank"), F.col("at").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ranged.withColumn("found", F.last("at", ignorenulls=True).over(within)).where("at is null")
            .join(firsts, ["column_name", "_range"])
            .select("column_name", "rank", F.coalesce("found", "later").alias("cross")))


class GroupComparison:
    """Groups of ``current``, named by its ``keys`` (without nulls), against one ``baseline``.

    Methods, thresholds and edge rules are those of ``drift.Comparison``. Each group with any
    value has a row for every compared column; one without values there has a null verdict.
    """

    def __init__(self, baseline: DataFrame, current: DataFrame, columns: list[str], keys: tuple[str, ...]):
        self.keys, self.group = tuple(keys), [*keys, "column_name"]
        compared, _ = D.plan_columns(baseline, current, columns, self.keys)
        work_dir(baseline.sparkSession)
        # Each step is written down: plans that hold all earlier ones would fill the driver.
        base = _counts(baseline, compared, (), "n_b").checkpoint()
        counts = _counts(current, compared, self.keys, "n_c").checkpoint()
        sizes = _baseline_sizes(base, compared).checkpoint()
        self.known = _known_values(base, counts, sizes).checkpoint()
        self.counts = (counts.join(self.known.drop("x"), ["column_name", "value"], "left")
                       .fillna(0, ["n_b"]).checkpoint())
        self.profile = self._profile(compared, sizes).checkpoint()

    def _profile(self, compared: dict[str, bool], sizes: DataFrame) -> DataFrame:
        """One row per group and column, with the columns of ``drift.profile``."""
        found = self.counts.groupBy(*self.group).agg(F.sum("n_c").alias("n_current"),
                                                     F.count_if(F.col("n_b") == 0).alias("n_new"))
        names = F.explode(F.array(*[F.lit(c) for c in compared])).alias("column_name")
        rows = (found.select(*self.keys).distinct().select(*self.keys, names).join(found, self.group, "left")
                .fillna(0, ["n_current", "n_new"]).join(F.broadcast(sizes), "column_name")
                .withColumn("n_distinct", F.col("n_values") + F.col("n_new")))
        kind, method = D.kind_and_method(compared)
        return rows.select(*self.group, kind.alias("kind"), method.alias("method"), "n_baseline", "n_current",
                           "n_distinct", "mean_baseline", "std_baseline")

    def numeric_stats(self) -> DataFrame:
        """The columns of ``drift.numeric_stats`` for each group's numeric columns."""
        prof = self.profile.where("kind = 'num' and n_baseline > 0")
        rows = self.counts.join(prof.select(*self.group, "n_baseline", "n_current", "mean_baseline"), self.group)
        rows = running_totals(rows.withColumn("below", (F.col("upto_n_b") - F.col("n_b")) / F.col("n_baseline")),
                              self.group, "x", ["n_c"], ["x", "below", "area"])
        share = F.col("upto_n_c") / F.col("n_current")
        rows = rows.select(
            *self.group, "x", "below", "area", "next", "mean_baseline", (F.col("upto_n_b") / F.col("n_baseline")).alias("f_b"),
            share.alias("f_c"), ((F.col("upto_n_c") - F.col("n_c")) / F.col("n_current")).alias("f_c_before"),
            F.ceil(share * F.col("n_baseline")).alias("rank"))
        crossing = (F.col("f_b") < F.col("f_c")) & (F.col("f_c") < F.col("next.below"))
        rows = rows.withColumn("rank", F.when(crossing, F.col("rank")))
        crosses = _values_at_ranks(self.known, rows.where("rank is not null"))
        rows = rows.join(crosses, ["column_name", "rank"], "left")

        def between(x: str, area: str, x_to: str, area_to: str):
            """The baseline's area less the group's, from one place to a later one."""
            return F.col(area_to) - F.col(area) - F.col("f_c") * (F.col(x_to) - F.col(x))

        inner = F.when(F.col("cross").isNotNull(),
                       F.abs(between("x", "area", "cross.x", "cross.area"))
                       + F.abs(between("cross.x", "cross.area", "next.x", "next.area"))) \
            .otherwise(F.abs(between("x", "area", "next.x", "next.area")))
        # Beyond the group's last value its share is 1; before its first value it is 0.
        beyond = F.greatest(F.col("mean_baseline") - F.col("x") + F.col("area"), F.lit(0.0))
        ahead = F.when(F.col("f_c_before") == 0, F.col("area")).otherwise(F.lit(0.0))
        agg = rows.groupBy(*self.group).agg(
            F.max(F.greatest(F.abs(F.col("f_b") - F.col("f_c")), F.abs(F.col("below") - F.col("f_c_before")))).alias("_d"),
            F.sum(ahead + F.when(F.col("next").isNull(), beyond).otherwise(inner)).alias("_area"))
        return D.numeric_measures(agg, self.profile, self.group)

    def categorical_stats(self) -> DataFrame:
        """The columns of ``drift.categorical_stats`` for each group's categorical columns."""
        cat = self.profile.where("kind = 'cat'").select(*self.group, "n_baseline", "n_current", "n_distinct")
        cells = self.counts.join(cat, self.group).select(
            *self.group, "value", "n_b", "n_c", "n_baseline", "n_current",
            F.coalesce(F.try_divide("n_b", "n_baseline"), F.lit(0.0)).alias("p"),
            (F.col("n_c") / F.col("n_current")).alias("q"))
        expected, half = F.col("n_current") * F.col("p"), (F.col("p") + F.col("q")) / 2
        # Baseline share of the levels that the group lacks.
        absent = F.coalesce(F.try_divide(F.max("n_baseline") - F.sum("n_b"), F.max("n_baseline")), F.lit(0.0))
        agg = cells.groupBy(*self.group).agg(
            F.count_if(F.col("n_b") == 0).alias("_unseen"),
            (F.coalesce(F.sum(F.try_divide(F.pow(F.col("n_c") - expected, 2), expected)), F.lit(0.0))
             + absent * F.max("n_current")).alias("_chi"),
            (F.sum(F.when(F.col("p") > 0, F.col("p") * F.log(F.col("p") / half)).otherwise(F.lit(0.0))
                   + F.col("q") * F.log(F.col("q") / half)) + absent * F.log(F.lit(2.0))).alias("_kl"),
            # With two levels, either one gives the same z.
            F.max_by(F.struct("p", "q"), "value").alias("_top"))
        return D.categorical_measures(agg, cat, self.group)

    def verdicts(self) -> DataFrame:
        return D.decide(self.profile, self.numeric_stats(), self.categorical_stats(), self.keys)

    def summary(self) -> DataFrame:
        return D.summary(self.verdicts(), self.keys)

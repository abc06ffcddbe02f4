"""Column-by-column distribution drift between a baseline and a current table.

Everything is derived from one table of value counts: for each compared column and each
distinct non-null value, how often it occurs on each side (``value_counts``). That table is
built with one aggregate whose map-side partial step collapses repeated values before the
shuffle, so a hot value costs one row, not one task. Every statistic is then an aggregate or
a window over that (much smaller) table:

* kinds and methods: a column is categorical when it is text or has at most 5 distinct values
  over both sides; the baseline size picks the test (KS, z, chi-square) or distance
  (Wasserstein, Jensen-Shannon);
* empirical distribution functions for KS and Wasserstein come from running totals in two
  levels: value ranges as Spark's range partitioning cuts them, then values within a range;
* p-values come from small pandas UDFs applied to one row per column.

Optional ``keys``, which both sides must have, run the same comparison per group (per store).
Groups that share one baseline are compared in ``operators.group_drift``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.functions.stats import p_value
from shopcast.operators.running import running_totals

# Default test thresholds: p-values for tests, distances for the large-sample measures.
TEST_THRESHOLD = 0.05
DISTANCE_THRESHOLD = 0.1
SMALL_SAMPLE = 1000          # baseline rows at or below which tests are used
MAX_CAT_DISTINCT = 5         # numeric columns with at most this many values are categorical
DATASET_SHARE = 0.5          # share of drifted columns at which the dataset has drifted
N_BINS = 10                  # histogram bins of numeric columns

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _is_text(t: T.DataType) -> bool:
    return isinstance(t, (T.StringType, T.BooleanType))


def _comparable(t: T.DataType) -> bool:
    return _is_text(t) or isinstance(t, _NUMERIC)


def plan_columns(baseline: DataFrame, current: DataFrame, columns: list[str] | None = None,
                 keys: tuple[str, ...] = ()) -> tuple[dict[str, bool], list[str]]:
    """Compared columns (name -> is text) and skipped ones (one side only, dates and others)."""
    b_types = {f.name: f.dataType for f in baseline.schema.fields}
    c_types = {f.name: f.dataType for f in current.schema.fields}
    names = columns if columns is not None else (
        [c for c in b_types if c not in keys] + [c for c in c_types if c not in b_types and c not in keys])
    compared, skipped = {}, []
    for name in names:
        bt, ct = b_types.get(name), c_types.get(name)
        if bt is None or ct is None or not _comparable(bt) or not _comparable(ct):
            skipped.append(name)
        else:
            compared[name] = _is_text(bt) or _is_text(ct)
    return compared, skipped


def _melt(df: DataFrame, compared: dict[str, bool], keys: tuple[str, ...], side: str,
          as_double: frozenset[str] = frozenset()) -> DataFrame:
    """(keys, column_name, value text, x, side) for every non-null value of every column.

    Columns in ``as_double`` have another number type on the other side, so both become double.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = []
    for name, text in compared.items():
        c = F.col(f"`{name}`")
        if isinstance(types[name], (T.FloatType, T.DoubleType)):
            c = F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
        c = c.cast("double") if name in as_double else c
        x = F.lit(None).cast("double") if text else c.cast("double")
        cells.append(F.struct(F.lit(name).alias("column_name"), c.cast("string").alias("value"), x.alias("x")))
    return (df.select(*[F.col(f"`{k}`") for k in keys], F.inline(F.array(*cells)))
            .where(F.col("value").isNotNull())
            .withColumn("_side", F.lit(side)))


def value_counts(baseline: DataFrame, current: DataFrame, compared: dict[str, bool],
                 keys: tuple[str, ...] = ()) -> DataFrame:
    """keys, column_name, value, x (null for text), n_b, n_c: one row per distinct value."""
    mixed = frozenset(c for c, text in compared.items()
                      if not text and baseline.schema[c].dataType != current.schema[c].dataType)
    both = _melt(baseline, compared, keys, "b", mixed).unionByName(_melt(current, compared, keys, "c", mixed))
    return (both.groupBy(*keys, "column_name", "value", "x")
            .agg(F.count_if(F.col("_side") == "b").alias("n_b"), F.count_if(F.col("_side") == "c").alias("n_c")))


def kind_and_method(compared: dict[str, bool], small_sample: int = SMALL_SAMPLE,
                    max_cat: int = MAX_CAT_DISTINCT) -> tuple[Column, Column]:
    """A column's kind and its test or distance, from column_name, n_baseline and n_distinct."""
    text_map = F.create_map(*[v for name, text in compared.items() for v in (F.lit(name), F.lit(text))])
    is_text = F.coalesce(F.element_at(text_map, F.col("column_name")), F.lit(True))
    kind = F.when(is_text | (F.col("n_distinct") <= max_cat), F.lit("cat")).otherwise(F.lit("num"))
    small = F.col("n_baseline") <= small_sample
    method = (F.when(small & (kind == "num"), F.lit("ks"))
              .when(small & (F.col("n_distinct") <= 2), F.lit("z"))
              .when(small, F.lit("chisquare"))
              .when(kind == "num", F.lit("wasserstein"))
              .otherwise(F.lit("jensenshannon")))
    return kind, method


def profile(counts: DataFrame, compared: dict[str, bool], keys: tuple[str, ...] = (),
            small_sample: int = SMALL_SAMPLE, max_cat: int = MAX_CAT_DISTINCT) -> DataFrame:
    """keys, column_name, kind, method, n_baseline, n_current, n_distinct, baseline mean and
    population standard deviation (numeric columns)."""
    agg = (counts.groupBy(*keys, "column_name")
           .agg(F.sum("n_b").cast("bigint").alias("n_baseline"), F.sum("n_c").cast("bigint").alias("n_current"),
                F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
                F.sum(F.col("n_b") * F.col("x")).alias("_sx")))
    # Columns without any value keep their row.
    names = F.explode(F.array(*[F.lit(c) for c in compared])).alias("column_name")
    groups = counts.select(*keys).distinct() if keys else counts.sparkSession.range(1)
    agg = (groups.select(*keys, names).join(agg, [*keys, "column_name"], "left")
           .fillna(0, ["n_baseline", "n_current", "n_distinct"]))
    kind, method = kind_and_method(compared, small_sample, max_cat)
    prof = agg.select(*keys, "column_name", kind.alias("kind"), method.alias("method"), "n_baseline",
                      "n_current", "n_distinct",
                      F.try_divide(F.col("_sx"), F.col("n_baseline")).alias("mean_baseline"))
    # Second pass for a numerically stable baseline variance around the known mean.
    dev = (counts.join(prof.select(*keys, "column_name", "mean_baseline"), [*keys, "column_name"])
           .groupBy(*keys, "column_name")
           .agg((F.sum(F.col("n_b") * F.pow(F.col("x") - F.col("mean_baseline"), 2))).alias("_ss")))
    return (prof.join(dev, [*keys, "column_name"], "left")
            .withColumn("std_baseline", F.sqrt(F.try_divide(F.col("_ss"), F.col("n_baseline")))).drop("_ss"))


def running_cdfs(counts: DataFrame, prof: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Numeric values with both empirical distribution functions and the next value.

    keys, column_name, x, f_b, f_c (share of each side at or below x) and next_x (null for
    the largest value).
    """
    group = [*keys, "column_name"]
    num_prof = prof.where(F.col("kind") == "num").select(*group, "n_baseline", "n_current")
    num = counts.join(num_prof, group).select(*group, "x", "n_b", "n_c", "n_baseline", "n_current")
    return running_totals(num, group, "x", ["n_b", "n_c"], ["x"]).select(
        *group, "x", "n_baseline", "n_current", F.try_divide("upto_n_b", "n_baseline").alias("f_b"),
        F.try_divide("upto_n_c", "n_current").alias("f_c"), F.col("next.x").alias("next_x"))


def numeric_stats(counts: DataFrame, prof: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """keys, column_name, n_baseline, n_current, ks (largest CDF gap), ks_lambda, distance
    (area between the CDFs) and normed distance, for numeric columns; nulls when a side is
    empty."""
    group = [*keys, "column_name"]
    cdfs = running_cdfs(counts, prof, keys)
    gap = F.abs(F.col("f_b") - F.col("f_c"))
    agg = cdfs.groupBy(*group).agg(
        F.max(gap).alias("_d"),
        F.sum(F.coalesce(gap * (F.col("next_x") - F.col("x")), F.lit(0.0))).alias("_area"))
    return numeric_measures(agg, prof, group)


def numeric_measures(agg: DataFrame, prof: DataFrame, group: list[str]) -> DataFrame:
    """The columns of ``numeric_stats`` from each group's largest gap ``_d`` and ``_area``."""
    base = prof.where(F.col("kind") == "num").select(*group, "n_baseline", "n_current", "std_baseline")
    out = base.join(agg, group, "left")
    ok = (F.col("n_baseline") > 0) & (F.col("n_current") > 0)
    n, m = F.col("n_baseline").cast("double"), F.col("n_current").cast("double")
    d = F.when(ok, F.col("_d"))
    return out.select(*group, "n_baseline", "n_current", d.alias("ks"),
                      (d * F.sqrt(F.try_divide(n * m, n + m))).alias("ks_lambda"),
                      F.when(ok, F.col("_area")).alias("distance"),
                      F.when(ok, F.col("_area") / F.greatest(F.col("std_baseline"), F.lit(0.001))).alias("normed"))


def categorical_stats(counts: DataFrame, prof: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """keys, column_name, levels and the chi-square, z and Jensen-Shannon statistics of each
    categorical column, from one aggregate over its levels.

    Chi-square: null when a current level has no baseline share (its p-value is then 0), 0
    for one level. z: for at most two values, on the larger value in text order; 0 when the
    pooled share is 0 or 1. All null when a side is empty.
    """
    group = [*keys, "column_name"]
    cat = prof.where(F.col("kind") == "cat").select(*group, "n_baseline", "n_current", "n_distinct")
    cells = counts.join(cat, group).select(
        *group, "value", "n_b", "n_c", "n_baseline", "n_current", "n_distinct",
        F.try_divide(F.col("n_b"), F.col("n_baseline")).alias("p"), F.try_divide(F.col("n_c"), F.col("n_current")).alias("q"))
    expected = F.col("n_current") * F.col("p")
    h = (F.col("p") + F.col("q")) / 2

    def kl_term(share: Column) -> Column:
        return F.when(share > 0, share * F.log(F.try_divide(share, h))).otherwise(F.lit(0.0))

    agg = cells.groupBy(*group).agg(
        F.count_if((F.col("n_c") > 0) & (F.col("n_b") == 0)).alias("_unseen"),
        F.sum(F.when(F.col("n_b") > 0, F.try_divide(F.pow(F.col("n_c") - expected, 2), expected))).alias("_chi"),
        F.sum(kl_term(F.col("p")) + kl_term(F.col("q"))).alias("_kl"),
        F.max_by(F.struct("p", "q"), F.col("value")).alias("_top"))
    return categorical_measures(agg, cat, group)


def categorical_measures(agg: DataFrame, cat: DataFrame, group: list[str]) -> DataFrame:
    """The columns of ``categorical_stats`` from sums over the levels of each column.

    ``_unseen`` (levels without a baseline share), ``_chi``, ``_kl`` (both halves of
    the Jensen-Shannon divergence) and ``_top`` (both shares of one level).
    """
    agg = cat.join(agg, group, "left").fillna(0, ["_unseen"]).withColumn("levels", F.col("n_distinct").cast("int"))
    ok = (F.col("n_baseline") > 0) & (F.col("n_current") > 0)
    chi = F.when(~ok, F.lit(None)).when(F.col("levels") == 1, F.lit(0.0)) \
        .when(F.col("_unseen") > 0, F.lit(None)).otherwise(F.col("_chi"))
    n, m = F.col("n_baseline").cast("double"), F.col("n_current").cast("double")
    p, q = F.col("_top.p"), F.col("_top.q")
    pooled = (n * p + m * q) / (n + m)
    z = F.abs(p - q) / F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
    z = F.when(~ok | (F.col("n_distinct") > 2), F.lit(None)) \
        .when((pooled <= 0) | (pooled >= 1), F.lit(0.0)).otherwise(z)
    return agg.select(*group, "n_baseline", "n_current", "levels",
                      chi.cast("double").alias("chi_square"),
                      F.when(ok & (F.col("_unseen") > 0) & (F.col("levels") > 1), F.lit(True))
                      .otherwise(F.lit(False)).alias("unseen_level"),
                      z.cast("double").alias("z"),
                      F.when(ok, F.sqrt(F.greatest(F.col("_kl") / 2, F.lit(0.0)))).alias("jensen_shannon"))


def _chi_p(stats: DataFrame) -> Column:
    return (F.when(F.col("unseen_level"), F.lit(0.0))
            .when(F.col("levels") == 1, F.when(F.col("chi_square").isNotNull(), F.lit(1.0)))
            .otherwise(p_value(F.lit("chisquare"), F.col("chi_square"), (F.col("levels") - 1).cast("double"))))


def ks_test(counts: DataFrame, prof: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """keys, column_name, n_baseline, n_current, statistic, p_value for numeric columns."""
    stats = numeric_stats(counts, prof, keys)
    return stats.select(*keys, "column_name", "n_baseline", "n_current", F.col("ks").alias("statistic"),
                        p_value(F.lit("ks"), F.col("ks_lambda"), F.lit(None).cast("double")).alias("p_value"))


def wasserstein(counts: DataFrame, prof: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """keys, column_name, distance, normed for numeric columns."""
    return numeric_stats(counts, prof, keys).select(*keys, "column_name", "distance", "normed")


def chi_square(counts: DataFrame, prof: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """keys, column_name, levels, statistic, p_value: current counts against baseline shares."""
    stats = categorical_stats(counts, prof, keys)
    return stats.select(*keys, "column_name", "levels", F.col("chi_square").alias("statistic"),
                        _chi_p(stats).alias("p_value"))


def z_test(counts: DataFrame, prof: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """keys, column_name, statistic, p_value for categorical columns with at most two values."""
    stats = categorical_stats(counts, prof, keys).join(
        prof.where(F.col("n_distinct") <= 2).select(*keys, "column_name"), [*keys, "column_name"])
    return stats.select(*keys, "column_name", F.col("z").alias("statistic"),
                        p_value(F.lit("z"), F.col("z"), F.lit(None).cast("double")).alias("p_value"))


def jensen_shannon(counts: DataFrame, prof: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """keys, column_name, levels, distance (natural log) for categorical columns."""
    return categorical_stats(counts, prof, keys).select(*keys, "column_name", "levels",
                                                        F.col("jensen_shannon").alias("distance"))


def verdicts(counts: DataFrame, prof: DataFrame, keys: tuple[str, ...] = (),
             test_threshold: float = TEST_THRESHOLD, distance_threshold: float = DISTANCE_THRESHOLD,
             skipped: list[str] | None = None) -> DataFrame:
    """keys, column_name, kind, method, n_baseline, n_current, score, threshold, drifted.

    ``skipped`` columns are listed with kind 'skipped' (only without keys).
    """
    result = decide(prof, numeric_stats(counts, prof, keys), categorical_stats(counts, prof, keys), keys,
                    test_threshold, distance_threshold)
    if skipped and not keys:
        spark = counts.sparkSession
        rows = spark.createDataFrame([(c,) for c in skipped], "column_name string").select(
            "column_name", F.lit("skipped").alias("kind"), F.lit(None).cast("string").alias("method"),
            F.lit(None).cast("bigint").alias("n_baseline"), F.lit(None).cast("bigint").alias("n_current"),
            F.lit(None).cast("double").alias("score"), F.lit(None).cast("double").alias("threshold"),
            F.lit(None).cast("boolean").alias("drifted"))
        result = result.unionByName(rows)
    return result


def decide(prof: DataFrame, numeric: DataFrame, categorical: DataFrame, keys: tuple[str, ...] = (),
           test_threshold: float = TEST_THRESHOLD, distance_threshold: float = DISTANCE_THRESHOLD) -> DataFrame:
    """Each column's score and verdict from its profile and statistics.

    One numeric and one categorical aggregate feed every column's score; p-values are taken
    in one Python pass over the per-column table. A column with one value over both sides has
    not drifted; an empty side gives a null score and verdict.
    """
    on = [*keys, "column_name"]
    num = numeric.select(*on, "ks_lambda", "normed")
    cat = categorical.select(*on, "levels", "chi_square", "unseen_level", "z", "jensen_shannon")
    out = prof.join(num, on, "left").join(cat, on, "left")
    method = F.col("method")
    test_input = (F.when(method == "ks", F.col("ks_lambda")).when(method == "z", F.col("z"))
                  .when(method == "chisquare", F.col("chi_square")))
    degrees = F.when(method == "chisquare", (F.col("levels") - 1).cast("double"))
    tested = p_value(method, test_input, degrees)
    score = (F.when(method == "wasserstein", F.col("normed"))
             .when(method == "jensenshannon", F.col("jensen_shannon"))
             .when(method == "chisquare", _chi_p(out))
             .otherwise(tested))
    is_test = method.isin("ks", "z", "chisquare")
    threshold = F.when(is_test, F.lit(test_threshold)).otherwise(F.lit(distance_threshold))
    empty = (F.col("n_baseline") == 0) | (F.col("n_current") == 0)
    raw = (F.when(method == "ks", F.col("score") <= F.col("threshold"))
           .when(is_test, F.col("score") < F.col("threshold"))
           .otherwise(F.col("score") >= F.col("threshold")))
    drifted = F.when(empty | F.col("score").isNull(), F.lit(None)).when(F.col("n_distinct") == 1, F.lit(False)) \
        .otherwise(raw)
    return (out.withColumn("score", F.when(~empty, score)).withColumn("threshold", threshold)
            .select(*keys, "column_name", "kind", "method", "n_baseline", "n_current", "score", "threshold",
                    drifted.cast("boolean").alias("drifted")))


def summary(verdict: DataFrame, keys: tuple[str, ...] = (), share_threshold: float = DATASET_SHARE) -> DataFrame:
    """keys, n_columns (scored), n_drifted, share and drifted (share >= threshold)."""
    agg = verdict.groupBy(*keys).agg(F.count("score").alias("n_columns"),
                                     F.count_if(F.col("score").isNotNull() & F.col("drifted")).alias("n_drifted"))
    share = F.when(F.col("n_columns") > 0, F.col("n_drifted") / F.col("n_columns"))
    return agg.select(*keys, "n_columns", "n_drifted", share.alias("share"),
                      (share >= F.lit(share_threshold)).alias("drifted"))


def distributions(counts: DataFrame, prof: DataFrame, keys: tuple[str, ...] = (), n_bins: int = N_BINS) -> DataFrame:
    """Both sides' distributions: value counts of categorical columns, shared-edge histograms
    of numeric ones (equal-width bins from the overall minimum to maximum, all bins listed)."""
    on = [*keys, "column_name"]
    share_b = F.try_divide(F.col("n_b"), F.col("n_baseline"))
    share_c = F.try_divide(F.col("n_c"), F.col("n_current"))
    cat = (counts.join(prof.where(F.col("kind") == "cat").select(*on, "n_baseline", "n_current"), on)
           .select(*on, "value", F.lit(None).cast("int").alias("bin"), F.lit(None).cast("double").alias("bin_low"),
                   F.lit(None).cast("double").alias("bin_high"), F.col("n_b").alias("n_baseline_v"),
                   F.col("n_c").alias("n_current_v"), "n_baseline", "n_current"))
    num = counts.join(prof.where(F.col("kind") == "num").select(*on, "n_baseline", "n_current"), on)
    edges = num.groupBy(*on).agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    edges = edges.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(n_bins))
    with_edges = num.join(edges, on)
    guess = F.floor((F.col("x") - F.col("lo")) / F.col("w")).cast("int")

    def low_of(b: Column) -> Column:
        return F.col("lo") + b * F.col("w")

    adjusted = (F.when(F.col("x") < low_of(guess), guess - 1)
                .when(F.col("x") >= low_of(guess + 1), guess + 1).otherwise(guess))
    bin_ = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(F.least(F.greatest(adjusted, F.lit(0)),
                                                                          F.lit(n_bins - 1)))
    binned = (with_edges.withColumn("bin", bin_).groupBy(*on, "bin")
              .agg(F.sum("n_b").alias("_b"), F.sum("n_c").alias("_c")))
    all_bins = edges.select(*on, "lo", "w", F.explode(
        F.when(F.col("w") == 0, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(n_bins - 1)))).alias("bin"))
    sizes = prof.select(*on, "n_baseline", "n_current")
    hist = (all_bins.join(binned, [*on, "bin"], "left").join(sizes, on)
            .select(*on, F.lit(None).cast("string").alias("value"), "bin",
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_low"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_high"),
                    F.coalesce(F.col("_b"), F.lit(0)).cast("bigint").alias("n_baseline_v"),
                    F.coalesce(F.col("_c"), F.lit(0)).cast("bigint").alias("n_current_v"),
                    "n_baseline", "n_current"))
    both = cat.unionByName(hist).withColumnRenamed("n_baseline_v", "n_b").withColumnRenamed("n_current_v", "n_c")
    return both.select(*on, "value", "bin", "bin_low", "bin_high",
                       F.col("n_b").cast("bigint").alias("n_baseline"), F.col("n_c").cast("bigint").alias("n_current"),
                       share_b.alias("share_baseline"), share_c.alias("share_current"))


class Comparison:
    """A baseline/current pair with its value counts computed once and reused by every report."""

    def __init__(self, baseline: DataFrame, current: DataFrame, columns: list[str] | None = None,
                 keys: tuple[str, ...] = (), persist: bool = True):
        self.keys = tuple(keys)
        self.compared, self.skipped = plan_columns(baseline, current, columns, self.keys)
        counts = value_counts(baseline, current, self.compared, self.keys)
        self.counts = counts.persist() if persist else counts
        prof = profile(self.counts, self.compared, self.keys)
        self.profile = prof.persist() if persist else prof

    @classmethod
    def from_counts(cls, counts: DataFrame, compared: dict[str, bool], keys: tuple[str, ...] = (),
                    persist: bool = True) -> "Comparison":
        """A comparison from an existing value-count table (keys, column_name, value, x, n_b, n_c)."""
        comp = cls.__new__(cls)
        comp.keys, comp.compared, comp.skipped = tuple(keys), dict(compared), []
        comp.counts = counts.persist() if persist else counts
        prof = profile(comp.counts, comp.compared, comp.keys)
        comp.profile = prof.persist() if persist else prof
        return comp

    def release(self) -> None:
        """Free what is cached, once no report is needed any more."""
        self.counts.unpersist()
        self.profile.unpersist()

    def kinds(self) -> DataFrame:
        return self.profile.select(*self.keys, "column_name", "kind", "n_baseline", "n_current",
                                   "n_distinct", "method")

    def verdicts(self, **kw) -> DataFrame:
        return verdicts(self.counts, self.profile, self.keys, skipped=self.skipped, **kw)

    def summary(self) -> DataFrame:
        return summary(self.verdicts(), self.keys)

    def distributions(self) -> DataFrame:
        return distributions(self.counts, self.profile, self.keys)

    def ks(self) -> DataFrame:
        return ks_test(self.counts, self.profile, self.keys)

    def wasserstein(self) -> DataFrame:
        return wasserstein(self.counts, self.profile, self.keys)

    def chi_square(self) -> DataFrame:
        return chi_square(self.counts, self.profile, self.keys)

    def z_test(self) -> DataFrame:
        return z_test(self.counts, self.profile, self.keys)

    def jensen_shannon(self) -> DataFrame:
        return jensen_shannon(self.counts, self.profile, self.keys)


# --- bounded-size summaries ----------------------------------------------------------------

def quantile_sketches(baseline: DataFrame, current: DataFrame, numeric: list[str],
                      points: int = 1000, accuracy: int = 20000) -> DataFrame:
    """column_name, exact side counts, baseline population std and ``points`` quantiles per side.

    One aggregate per side builds fixed-size quantile sketches (percentile_approx), so memory
    does not grow with the rows; nothing is sorted.
    """
    probs = F.array(*[F.lit((i + 0.5) / points) for i in range(points)])

    def side(df: DataFrame, tag: str) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("x"))
                          for c in numeric])
        melted = df.select(F.inline(cells)).where(F.col("x").isNotNull() & ~F.isnan("x"))
        return melted.groupBy("column_name").agg(
            F.count(F.lit(1)).alias(f"n_{tag}"), F.stddev_pop("x").alias(f"std_{tag}"),
            F.percentile_approx("x", probs, F.lit(accuracy)).alias(f"q_{tag}"))

    names = baseline.sparkSession.createDataFrame([(c,) for c in numeric], "column_name string")
    return (names.join(side(baseline, "b"), "column_name", "left").join(side(current, "c"), "column_name", "left")
            .select("column_name", F.coalesce("n_b", F.lit(0)).alias("n_baseline"),
                    F.coalesce("n_c", F.lit(0)).alias("n_current"), "std_b", "q_b", "q_c"))


def ks_from_sketches(sketches: DataFrame) -> DataFrame:
    """Approximate KS statistic: the largest gap between the two sketched distribution
    functions, evaluated at every sketched quantile of either side."""
    def cdf(q: str, x: Column) -> Column:
        return F.size(F.filter(F.col(q), lambda v: v <= x)) / F.size(F.col(q))

    grid = F.array_distinct(F.concat(F.col("q_b"), F.col("q_c")))
    gaps = F.transform(grid, lambda x: F.abs(cdf("q_b", x) - cdf("q_c", x)))
    empty = (F.col("n_baseline") == 0) | (F.col("n_current") == 0)
    return sketches.select("column_name", "n_baseline", "n_current",
                           F.when(~empty, F.array_max(gaps)).cast("double").alias("statistic"))


def wasserstein_from_sketches(sketches: DataFrame, threshold: float = DISTANCE_THRESHOLD) -> DataFrame:
    """Approximate normed Wasserstein distance: mean gap between matching quantiles of the two
    sides (the quantile form of the area between the distribution functions)."""
    gap = F.aggregate(F.zip_with("q_b", "q_c", lambda a, b: F.abs(a - b)), F.lit(0.0), lambda acc, v: acc + v)
    empty = (F.col("n_baseline") == 0) | (F.col("n_current") == 0)
    normed = F.when(~empty, gap / F.size("q_b") / F.greatest(F.col("std_b"), F.lit(0.001)))
    return sketches.select("column_name", normed.alias("normed"), (normed >= F.lit(threshold)).alias("drifted"))

"""Drift monitoring jobs: the extract's older against newer period, live inputs against
training inputs, per store and per week, and the report writer.

Each job builds one ``Comparison`` (value counts persisted once) and derives its reports from
it, so the raw tables are scanned once per job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.functions.stats import exact_ks_p
from shopcast.operators import drift as D
from shopcast.operators import requests as R
from shopcast.operators import split
from shopcast.operators import uploads as U
from shopcast.operators.features import SCORING_INPUTS, scoring_inputs
from shopcast.operators.group_drift import GroupComparison
from shopcast.session import scratch_path
from shopcast.sources.files import load_training_file
from shopcast.sources.tables import read_table, score_requests, store_days

# Columns of the daily extract compared between periods, and the first day of the newer period.
EXTRACT_COLUMNS = ["Store", "DayOfWeek", "Sales", "Customers", "Open", "Promo", "StateHoliday", "SchoolHoliday"]
PERIOD_START = dt.date(2023, 1, 1)


def period_pair(days: DataFrame, start: dt.date = PERIOD_START) -> tuple[DataFrame, DataFrame]:
    """Rows dated before ``start`` (baseline) and the rest (current), repeats counted."""
    newer = F.col("Date") >= F.lit(start)
    return days.where(~newer), days.where(newer)


def extract_comparison(spark: SparkSession, folder: str, columns: list[str] | None = None) -> D.Comparison:
    base, cur = period_pair(store_days(spark, folder))
    return D.Comparison(base, cur, columns or EXTRACT_COLUMNS)


def training_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """The eight model inputs of every daily row, as the scoring features derive them."""
    return scoring_inputs(store_days(spark, folder))


def live_inputs(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The eight inputs of valid requests, one per distinct (request_id, received_at)."""
    reqs = R.distinct_records(score_requests(spark, folder)).where("valid")
    return reqs.select(*SCORING_INPUTS, *keep)


# --- the extract's two periods -------------------------------------------------------------

def drift_column_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Kind, side sizes, distinct values and chosen method of each compared column."""
    return extract_comparison(spark, folder).kinds()


def drift_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Value counts of categorical columns and ten-bin shared-edge histograms of numeric ones."""
    return extract_comparison(spark, folder).distributions()


def drift_ks(spark: SparkSession, folder: str) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic and p-value of every numeric column."""
    return extract_comparison(spark, folder).ks()


def drift_chi_square(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square goodness of fit of current counts to baseline shares, categorical columns."""
    return extract_comparison(spark, folder).chi_square()


def drift_z_test(spark: SparkSession, folder: str) -> DataFrame:
    """Two-proportion z-test of categorical columns with at most two values."""
    return extract_comparison(spark, folder).z_test()


def drift_wasserstein(spark: SparkSession, folder: str) -> DataFrame:
    """Wasserstein distance, raw and normed by the baseline standard deviation, numeric columns."""
    return extract_comparison(spark, folder).wasserstein()


def drift_jensen_shannon(spark: SparkSession, folder: str) -> DataFrame:
    """Jensen-Shannon distance of value shares, categorical columns."""
    return extract_comparison(spark, folder).jensen_shannon()


def _verdict_columns(df: DataFrame) -> DataFrame:
    return df.select("column_name", "kind", "method", "score", "threshold", "drifted")


def drift_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """One verdict per column of the extract (Date listed as skipped)."""
    return _verdict_columns(extract_comparison(spark, folder, EXTRACT_COLUMNS + ["Date"]).verdicts())


def drift_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Number and share of drifted columns, and the dataset verdict."""
    return extract_comparison(spark, folder, EXTRACT_COLUMNS + ["Date"]).summary()


def drift_holdout_vs_train(spark: SparkSession, folder: str, test_size: float = 0.2) -> DataFrame:
    """Verdicts of the time split's holdout side against its training side."""
    labelled, _, _ = split.newest_split(store_days(spark, folder), split.SPLIT_ORDER, test_size)
    train = labelled.where(F.col("split") == "train")
    hold = labelled.where(F.col("split") == "holdout")
    return _verdict_columns(D.Comparison(train, hold, EXTRACT_COLUMNS + ["Date"]).verdicts())


def write_report(comparison: D.Comparison, out: str) -> DataFrame:
    """Write verdicts, distributions and the summary as Parquet tables under ``out``.

    Returns the summary read back from what was written.
    """
    comparison.verdicts().write.mode("overwrite").parquet(f"{out}/columns")
    comparison.distributions().write.mode("overwrite").parquet(f"{out}/distributions")
    comparison.summary().write.mode("overwrite").parquet(f"{out}/summary")
    return comparison.counts.sparkSession.read.parquet(f"{out}/summary")


def drift_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The report job over the extract's period pair; tables are written below ``out``."""
    out = out or scratch_path(spark, "drift_report")
    base, cur = period_pair(store_days(spark, folder))
    return write_report(D.Comparison(base, cur), out)


def compare_files(spark: SparkSession, baseline_path: str, current_path: str, out: str) -> DataFrame:
    """The report job for two training files; returns the verdict of every column in either."""
    compare_tables(load_training_file(spark, baseline_path), load_training_file(spark, current_path), out)
    return _verdict_columns(spark.read.parquet(f"{out}/columns"))


def compare_tables(baseline: DataFrame, current: DataFrame, out: str) -> DataFrame:
    """The report job for any two tables, e.g. two CSV files read with ``sources.files``."""
    return write_report(D.Comparison(baseline, current), out)


# --- live inputs against training inputs ---------------------------------------------------

def drift_live_vs_training(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of the eight inputs of valid requests against the training inputs."""
    comp = D.Comparison(training_inputs(spark, folder), live_inputs(spark, folder), SCORING_INPUTS)
    return _verdict_columns(comp.verdicts())


def drift_uploads_vs_training(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of the eight inputs of accepted batch uploads against the training inputs.

    A client whose exports are broken (shifted columns, wrong holiday codes) shows up here
    before its predictions are used.
    """
    rows = U.feature_rows(read_table(spark, folder, "uploads"), read_table(spark, folder, "upload_lines"))
    comp = D.Comparison(training_inputs(spark, folder), rows.select(*SCORING_INPUTS), SCORING_INPUTS)
    return _verdict_columns(comp.verdicts())


# Group name of uploads sent without an account, so they form one group of their own.
NO_UPLOADER = ""


def upload_drift_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """Per uploader and input: accepted upload inputs against the training inputs.

    One client's broken exports (a shifted column, another holiday coding) show up as its
    drifted inputs while the other clients stay clean. The training side is counted once and
    shared by every uploader; uploads without an account are grouped under the empty name.
    """
    uploads = read_table(spark, folder, "uploads")
    rows = U.feature_rows(uploads, read_table(spark, folder, "upload_lines"))
    owners = uploads.select("upload_id", F.coalesce(F.col("uploader"), F.lit(NO_UPLOADER)).alias("uploader"))
    current = rows.join(owners, "upload_id").select("uploader", *SCORING_INPUTS)
    comp = GroupComparison(training_inputs(spark, folder), current, SCORING_INPUTS, keys=("uploader",))
    return comp.verdicts().select("uploader", "column_name", "kind", "method", "n_baseline", "n_current",
                                  "score", "threshold", "drifted")


def drift_requests_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Per week of traffic (Monday 00:00 UTC): requests, scored and drifted inputs."""
    week = F.date_sub(R.day_of(), F.weekday(R.day_of()))
    live = (R.distinct_records(score_requests(spark, folder)).where("valid")
            .select(*SCORING_INPUTS, week.alias("week_start")))
    comp = GroupComparison(training_inputs(spark, folder), live, SCORING_INPUTS, keys=("week_start",))
    # Valid requests have all inputs, so any input counts them.
    sizes = comp.profile.where(F.col("column_name") == SCORING_INPUTS[0]).select("week_start", F.col("n_current").alias("n_requests"))
    return (comp.summary().join(sizes, "week_start")
            .select("week_start", "n_requests", "n_columns", "n_drifted", "share", "drifted"))


def drift_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and column: its older against newer days, tests chosen per store."""
    columns = [c for c in EXTRACT_COLUMNS if c != "Store"]
    base, cur = period_pair(store_days(spark, folder))
    comp = D.Comparison(base, cur, columns, keys=("Store",))
    return comp.verdicts().select("Store", "column_name", "kind", "method", "n_baseline", "n_current",
                                  "score", "drifted")


def store_sales_shift_alerts(spark: SparkSession, folder: str, days: int = 28, level: float = 0.05) -> DataFrame:
    """Per store: whether its last four weeks of sales differ from the same weeks a year before.

    The Kolmogorov-Smirnov test with its exact distribution, as both sides are small. Weeks are
    counted back from the store's own latest day; an empty side gives no verdict.
    """
    known = store_days(spark, folder)
    last = known.groupBy("Store").agg(F.max("Date").alias("last"))
    ago = F.datediff("last", "Date")
    values = known.join(last, "Store").groupBy("Store", F.col("Sales").alias("x")).agg(
        F.count_if(ago.between(364, 363 + days)).alias("b"), F.count_if(ago < days).alias("c"))
    values = values.withColumns({s: F.when(F.col("x").isNotNull(), F.col(s)).otherwise(0) for s in "bc"})
    group = Window.partitionBy("Store")
    upto = group.orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n, m = F.sum("b").over(group), F.sum("c").over(group)
    # Gaps between the distribution functions times n * m, in whole numbers.
    gaps = values.select("Store", n.alias("n_baseline"), m.alias("n_current"),
                         F.abs(F.sum("b").over(upto) * m - F.sum("c").over(upto) * n).alias("gap"))
    stores = gaps.groupBy("Store", "n_baseline", "n_current").agg(F.max("gap").alias("gap"))
    stores = stores.withColumn("gap", F.when(F.col("n_baseline") * F.col("n_current") > 0, F.col("gap")))
    return (stores.withColumn("p_value", exact_ks_p("n_baseline", "n_current", "gap"))
            .select("Store", "n_baseline", "n_current", F.try_divide("gap", F.col("n_baseline") * F.col("n_current")).alias("statistic"),
                    "p_value", (F.col("p_value") <= level).alias("alert")))


# --- bounded-size summaries ----------------------------------------------------------------

def drift_ks_approx(spark: SparkSession, folder: str) -> DataFrame:
    """KS statistics of the numeric columns from fixed-size quantile sketches of each side."""
    base, cur = period_pair(store_days(spark, folder))
    numeric = approx_numeric_columns(base, cur)
    return D.ks_from_sketches(D.quantile_sketches(base, cur, numeric))


def drift_wasserstein_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Normed Wasserstein distances of the numeric columns from fixed-size quantile sketches."""
    base, cur = period_pair(store_days(spark, folder))
    numeric = approx_numeric_columns(base, cur)
    return D.wasserstein_from_sketches(D.quantile_sketches(base, cur, numeric))


def approx_numeric_columns(base: DataFrame, cur: DataFrame, columns: list[str] | None = None) -> list[str]:
    """Numeric-kind columns: number columns with more than five distinct values.

    The distinct counts come from fixed-size HyperLogLog sketches (one aggregate over both
    sides). A sketch holding a few values lists their hashes one by one, so the five-value
    cut is exact up to hash collisions; fractional columns are sketched by a hash of the
    value with -0.0 and NaN folded into one value each, as Spark's distinct counts them.
    """
    columns = columns or EXTRACT_COLUMNS
    compared, _ = D.plan_columns(base, cur, columns)
    number_cols = [c for c, text in compared.items() if not text]
    integral = {f.name for f in base.schema.fields
                if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))}

    def sketched(c: str) -> Column:
        x = F.col(f"`{c}`")
        if c in integral:
            return x.cast("bigint")
        x = x.cast("double")
        return F.xxhash64(F.when(F.isnan(x), F.lit(float("nan"))).when(x == 0, F.lit(0.0)).otherwise(x))

    both = base.select(*number_cols).unionByName(cur.select(*number_cols))
    row = both.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(sketched(c), 12)).alias(c) for c in number_cols]).first()
    return [c for c in number_cols if row[c] > D.MAX_CAT_DISTINCT]


# --- SQL of the results (DuckDB) for the extract's period pair ----------------------------------

_TEXT_COLUMNS = {"StateHoliday"}


def _melt_sql(column: str) -> str:
    x = "CAST(NULL AS DOUBLE)" if column in _TEXT_COLUMNS else f"CAST({column} AS DOUBLE)"
    return (f"SELECT is_b, '{column}' AS column_name, CAST({column} AS VARCHAR) AS value, {x} AS x "
            f"FROM src WHERE {column} IS NOT NULL")


# Value counts per column and side, and each column's kind, sizes and method.
PAIR_PROFILE_SQL = (
    "WITH src AS (SELECT *, Date < DATE '2023-01-01' AS is_b FROM store_days), m AS ("
    + " UNION ALL ".join(_melt_sql(c) for c in EXTRACT_COLUMNS) + "), "
    "c AS (SELECT column_name, value, x, count(*) FILTER (WHERE is_b) AS n_b, "
    "count(*) FILTER (WHERE NOT is_b) AS n_c FROM m GROUP BY column_name, value, x), "
    "p0 AS (SELECT column_name, sum(n_b)::BIGINT AS n_baseline, sum(n_c)::BIGINT AS n_current, "
    "count(*)::BIGINT AS n_distinct, sum(n_b * x) / sum(n_b) AS mean_b, "
    "CASE WHEN column_name IN (" + ", ".join(f"'{c}'" for c in sorted(_TEXT_COLUMNS)) + ") "
    "OR count(*) <= 5 THEN 'cat' ELSE 'num' END AS kind FROM c GROUP BY column_name), "
    "p AS (SELECT *, CASE WHEN n_baseline <= 1000 THEN CASE WHEN kind = 'num' THEN 'ks' "
    "WHEN n_distinct <= 2 THEN 'z' ELSE 'chisquare' END "
    "ELSE CASE WHEN kind = 'num' THEN 'wasserstein' ELSE 'jensenshannon' END END AS method FROM p0) ")

DRIFT_COLUMN_KINDS_SQL = PAIR_PROFILE_SQL + """
SELECT column_name, kind, n_baseline, n_current, n_distinct, method FROM p
"""

_CDF_SQL = PAIR_PROFILE_SQL + """
, f AS (
  SELECT c.column_name, c.x, p.n_baseline, p.n_current, p.mean_b, c.n_b,
         sum(c.n_b) OVER w / p.n_baseline AS f_b, sum(c.n_c) OVER w / p.n_current AS f_c,
         lead(c.x) OVER (PARTITION BY c.column_name ORDER BY c.x) AS next_x
  FROM c JOIN p USING (column_name) WHERE p.kind = 'num'
  WINDOW w AS (PARTITION BY c.column_name ORDER BY c.x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
s AS (
  SELECT column_name, max(n_baseline) AS n, max(n_current) AS m, max(abs(f_b - f_c)) AS d,
         sum(coalesce(abs(f_b - f_c) * (next_x - x), 0)) AS area,
         sqrt(sum(n_b * (x - mean_b) ^ 2) / max(n_baseline)) AS sd
  FROM f GROUP BY column_name)
"""

DRIFT_KS_SQL = _CDF_SQL + """
, l AS (SELECT *, d * sqrt(CAST(n AS DOUBLE) * m / (n + m)) AS lam FROM s)
SELECT column_name, n AS n_baseline, m AS n_current,
       CASE WHEN n > 0 AND m > 0 THEN d END AS statistic,
       CASE WHEN n > 0 AND m > 0 THEN CASE WHEN lam < 0.18 THEN 1.0 ELSE
         least(1.0, greatest(0.0, 2 * (SELECT sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END
                                              * exp(-2.0 * k * k * lam * lam))
                                       FROM range(1, 200) t(k)))) END END AS p_value
FROM l
"""

DRIFT_WASSERSTEIN_SQL = _CDF_SQL + """
SELECT column_name, CASE WHEN n > 0 AND m > 0 THEN area END AS distance,
       CASE WHEN n > 0 AND m > 0 THEN area / greatest(sd, 0.001) END AS normed
FROM s
"""

DRIFT_JENSEN_SHANNON_SQL = PAIR_PROFILE_SQL + """
, q AS (SELECT c.column_name, p.n_baseline, p.n_current, c.n_b / p.n_baseline AS ps, c.n_c / p.n_current AS qs
        FROM c JOIN p USING (column_name) WHERE p.kind = 'cat')
SELECT column_name, count(*)::INTEGER AS levels,
       CASE WHEN max(n_baseline) > 0 AND max(n_current) > 0 THEN sqrt(greatest(0, sum(
         CASE WHEN ps > 0 THEN ps * ln(ps / ((ps + qs) / 2)) ELSE 0 END
         + CASE WHEN qs > 0 THEN qs * ln(qs / ((ps + qs) / 2)) ELSE 0 END) / 2)) END AS distance
FROM q GROUP BY column_name
"""

DRIFT_DISTRIBUTIONS_SQL = PAIR_PROFILE_SQL + """
, cat AS (
  SELECT c.column_name, c.value, CAST(NULL AS INTEGER) AS bin, CAST(NULL AS DOUBLE) AS bin_low,
         CAST(NULL AS DOUBLE) AS bin_high, c.n_b::BIGINT AS n_baseline, c.n_c::BIGINT AS n_current,
         CASE WHEN p.n_baseline > 0 THEN c.n_b / p.n_baseline END AS share_baseline,
         CASE WHEN p.n_current > 0 THEN c.n_c / p.n_current END AS share_current
  FROM c JOIN p USING (column_name) WHERE p.kind = 'cat'),
e AS (SELECT c.column_name, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 10 AS w,
             max(p.n_baseline) AS nb, max(p.n_current) AS nc
      FROM c JOIN p USING (column_name) WHERE p.kind = 'num' GROUP BY c.column_name),
g AS (SELECT c.column_name, c.n_b, c.n_c, e.*, CAST(floor((c.x - e.lo) / e.w) AS INTEGER) AS g0, c.x
      FROM c JOIN e USING (column_name)),
b AS (SELECT column_name, CASE WHEN hi = lo THEN 0 ELSE least(greatest(
          CASE WHEN x < lo + g0 * w THEN g0 - 1 WHEN x >= lo + (g0 + 1) * w THEN g0 + 1 ELSE g0 END, 0), 9) END AS bin,
          sum(n_b) AS sb, sum(n_c) AS sc FROM g GROUP BY 1, 2),
allb AS (SELECT e.*, i AS bin FROM e, range(0, 10) t(i) WHERE e.w > 0 OR i = 0)
SELECT * FROM cat
UNION ALL
SELECT a.column_name, NULL, CAST(a.bin AS INTEGER), a.lo + a.bin * a.w, a.lo + (a.bin + 1) * a.w,
       coalesce(b.sb, 0)::BIGINT, coalesce(b.sc, 0)::BIGINT,
       CASE WHEN a.nb > 0 THEN coalesce(b.sb, 0) / a.nb END, CASE WHEN a.nc > 0 THEN coalesce(b.sc, 0) / a.nc END
FROM allb a LEFT JOIN b ON a.column_name = b.column_name AND a.bin = b.bin
"""


def drift_stream_vs_training(spark: SparkSession, folder: str, source: str | None = None,
                             out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Live-input verdicts kept up to date over the request stream; returns the latest table."""
    from shopcast.plans.serving import request_stream
    from shopcast.streaming import requests as RS
    base = scratch_path(spark, "drift_stream")
    out, checkpoint = out or f"{base}/out", checkpoint or f"{base}/checkpoint"
    query = RS.drift_stream(spark, training_inputs(spark, folder), request_stream(spark, folder, source),
                            out, checkpoint)
    query.awaitTermination()
    return _verdict_columns(RS.latest_verdicts(spark, out))

"""Jobs over the daily sales extract (``store_days``): calendar and holiday features,
zero fill, category levels, data-quality profiles and the holdout split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.functions.calendar import date_parts
from shopcast.functions.fill import fill_zero
from shopcast.functions.holiday import holiday_code, strip_unicode
from shopcast.operators import features, quality, split
from shopcast.operators.metrics import rmspe, scored_count
from shopcast.sources.tables import store_days

# Unicode white space as a character class for engines whose \s is ASCII only.
UNICODE_SPACE_CLASS = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

ORDER_SQL = ("Date ASC NULLS FIRST, Store ASC NULLS FIRST, Sales ASC NULLS FIRST, "
             "Customers ASC NULLS FIRST, Open ASC NULLS FIRST, Promo ASC NULLS FIRST, "
             "StateHoliday ASC NULLS FIRST, SchoolHoliday ASC NULLS FIRST, DayOfWeek ASC NULLS FIRST")


# --- calendar_features -------------------------------------------------------------------

def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month, day and Monday-0 weekday of every row's Date, with the stored weekday."""
    df = store_days(spark, folder)
    parts = date_parts(F.col("Date"))
    return df.select("Store", "Date", parts["Year"].alias("Year"), parts["Month"].alias("Month"),
                     parts["Day"].alias("Day"), parts["DayOfWeek"].alias("DayOfWeek"),
                     F.col("DayOfWeek").alias("given_day_of_week"))


CALENDAR_FEATURES_SQL = """
SELECT Store, Date, CAST(year(Date) AS INT) AS Year, CAST(month(Date) AS INT) AS Month,
       CAST(day(Date) AS INT) AS Day, CAST(isodow(Date) - 1 AS INT) AS DayOfWeek,
       DayOfWeek AS given_day_of_week
FROM store_days
"""


# --- holiday_codes -----------------------------------------------------------------------

def holiday_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored StateHoliday spelling with its stripped text, scoring code and row count."""
    df = store_days(spark, folder)
    return (df.groupBy(F.col("StateHoliday").alias("raw_value")).agg(F.count(F.lit(1)).alias("n_rows"))
            .select("raw_value", strip_unicode(F.col("raw_value")).alias("normalized"),
                    holiday_code(F.col("raw_value")).alias("code"), "n_rows"))


HOLIDAY_CODES_SQL = f"""
WITH v AS (
  SELECT StateHoliday AS raw_value, count(*) AS n_rows FROM store_days GROUP BY 1
), n AS (
  SELECT raw_value, n_rows,
         regexp_replace(raw_value, '^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$', '', 'g') AS normalized
  FROM v
)
SELECT raw_value, normalized,
       CAST(CASE normalized WHEN '0' THEN 0 WHEN 'a' THEN 1 WHEN 'b' THEN 2 WHEN 'c' THEN 3 ELSE 0 END AS INT) AS code,
       n_rows
FROM n
"""


# --- zero_filled_days --------------------------------------------------------------------

def zero_filled_days(spark: SparkSession, folder: str) -> DataFrame:
    """The extract with every null number as 0 and a null StateHoliday as '0'."""
    return fill_zero(store_days(spark, folder))


ZERO_FILLED_DAYS_SQL = """
SELECT Store, coalesce(DayOfWeek, 0) AS DayOfWeek, Date, coalesce(Sales, 0) AS Sales,
       coalesce(Customers, 0) AS Customers, coalesce(Open, 0) AS Open, coalesce(Promo, 0) AS Promo,
       coalesce(StateHoliday, '0') AS StateHoliday, coalesce(SchoolHoliday, 0) AS SchoolHoliday
FROM store_days
"""


# --- category_levels ---------------------------------------------------------------------

def category_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted levels of each text column after zero fill, with the level one-hot drops."""
    return features.category_levels(store_days(spark, folder))


CATEGORY_LEVELS_SQL = """
WITH c AS (
  SELECT 'StateHoliday' AS column_name, coalesce(StateHoliday, '0') AS level, count(*) AS n_rows
  FROM store_days GROUP BY 2
)
SELECT column_name, level,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS INT) AS slot,
       row_number() OVER (PARTITION BY column_name ORDER BY level) = 1 AS dropped,
       n_rows
FROM c
"""


# --- scoring_features --------------------------------------------------------------------

def scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """The eight scoring inputs of every day, then Sales with null as 0."""
    df = store_days(spark, folder)
    return (features.scoring_inputs(df, keep=["Sales"])
            .withColumn("Sales", F.coalesce(F.col("Sales"), F.lit(0).cast("bigint"))))


SCORING_FEATURES_SQL = f"""
SELECT Store, CAST(isodow(Date) - 1 AS INT) AS DayOfWeek, coalesce(Promo, 0) AS Promo,
       CAST(CASE regexp_replace(StateHoliday, '^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$', '', 'g')
            WHEN '0' THEN 0 WHEN 'a' THEN 1 WHEN 'b' THEN 2 WHEN 'c' THEN 3 ELSE 0 END AS INT) AS StateHoliday,
       coalesce(SchoolHoliday, 0) AS SchoolHoliday, CAST(year(Date) AS INT) AS Year,
       CAST(month(Date) AS INT) AS Month, CAST(day(Date) AS INT) AS Day, coalesce(Sales, 0) AS Sales
FROM store_days
"""


# --- training_features -------------------------------------------------------------------

def training_features(spark: SparkSession, folder: str) -> DataFrame:
    """The training feature table over the whole extract: date parts replacing
    Date, zero fill, and one 0/1 column per stored StateHoliday spelling after the first.

    Levels are learned from the whole input here; the training jobs learn them from the
    training side only. Store and Date are carried in front as row keys.
    """
    df = store_days(spark, folder)
    levels = level_lists(features.category_levels(df))
    return features.training_features(df, levels, keep=["Store", "Date"])


def level_lists(levels_df: DataFrame) -> dict[str, list[str]]:
    """Learned levels per column; each becomes a column of the result."""
    out: dict[str, list[str]] = {}
    for row in levels_df.orderBy("column_name", "slot").collect():
        out.setdefault(row["column_name"], []).append(row["level"])
    return out


# --- extract_null_profile ----------------------------------------------------------------

def extract_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of the extract: missing values, and blank holiday texts, in one pass."""
    return quality.null_profile(store_days(spark, folder))


EXTRACT_NULL_PROFILE_SQL = f"""
WITH t AS (SELECT count(*) AS n FROM store_days)
SELECT * FROM (
  SELECT 'Store' AS "column", 1 AS position, (SELECT n FROM t) AS n_rows, count(*) FILTER (WHERE Store IS NULL) AS n_null, 0::BIGINT AS n_blank FROM store_days
  UNION ALL SELECT 'DayOfWeek', 2, (SELECT n FROM t), count(*) FILTER (WHERE DayOfWeek IS NULL), 0 FROM store_days
  UNION ALL SELECT 'Date', 3, (SELECT n FROM t), count(*) FILTER (WHERE Date IS NULL), 0 FROM store_days
  UNION ALL SELECT 'Sales', 4, (SELECT n FROM t), count(*) FILTER (WHERE Sales IS NULL), 0 FROM store_days
  UNION ALL SELECT 'Customers', 5, (SELECT n FROM t), count(*) FILTER (WHERE Customers IS NULL), 0 FROM store_days
  UNION ALL SELECT 'Open', 6, (SELECT n FROM t), count(*) FILTER (WHERE Open IS NULL), 0 FROM store_days
  UNION ALL SELECT 'Promo', 7, (SELECT n FROM t), count(*) FILTER (WHERE Promo IS NULL), 0 FROM store_days
  UNION ALL SELECT 'StateHoliday', 8, (SELECT n FROM t), count(*) FILTER (WHERE StateHoliday IS NULL),
        count(*) FILTER (WHERE StateHoliday IS NOT NULL AND regexp_matches(StateHoliday, '^{UNICODE_SPACE_CLASS}*$')) FROM store_days
  UNION ALL SELECT 'SchoolHoliday', 9, (SELECT n FROM t), count(*) FILTER (WHERE SchoolHoliday IS NULL), 0 FROM store_days
)
"""


# --- store_day_versions, store_day_gaps, weekday_mismatches --------------------------------

def store_day_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Store days present more than once: plain repeats versus re-exports with new figures."""
    return quality.store_day_versions(store_days(spark, folder))


STORE_DAY_VERSIONS_SQL = """
WITH v AS (
  SELECT Store, DayOfWeek, Date, Sales, Customers, Open, Promo, StateHoliday, SchoolHoliday, count(*) AS n
  FROM store_days GROUP BY ALL
)
SELECT Store, Date, sum(n)::BIGINT AS n_rows, count(*) AS n_versions, min(Sales) AS min_sales,
       max(Sales) AS max_sales, CASE WHEN count(*) = 1 THEN 'repeat' ELSE 'conflict' END AS kind
FROM v GROUP BY Store, Date HAVING sum(n) > 1
"""


def store_day_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of calendar days missing between each store's first and last day."""
    return quality.day_gaps(store_days(spark, folder))


STORE_DAY_GAPS_SQL = """
WITH d AS (SELECT DISTINCT Store, Date FROM store_days),
n AS (SELECT Store, Date, lead(Date) OVER (PARTITION BY Store ORDER BY Date) AS nxt FROM d)
SELECT Store, CAST(Date + 1 AS DATE) AS gap_start, CAST(nxt - 1 AS DATE) AS gap_end,
       CAST(nxt - Date - 1 AS INT) AS n_days
FROM n WHERE nxt - Date > 1
"""


def weekday_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose stored weekday (Monday 1) disagrees with their date."""
    return quality.weekday_mismatches(store_days(spark, folder))


WEEKDAY_MISMATCHES_SQL = """
SELECT Store, Date, DayOfWeek, CAST(isodow(Date) AS INT) AS iso_weekday, count(*) AS n_rows
FROM store_days WHERE DayOfWeek IS NOT NULL AND DayOfWeek <> isodow(Date)
GROUP BY Store, Date, DayOfWeek
"""


# --- holdout split family ----------------------------------------------------------------

def holdout_split(spark: SparkSession, folder: str, test_size: float = 0.2) -> DataFrame:
    """Every row labelled 'train' or 'holdout' by the unshuffled time split, with its position."""
    labelled, _, _ = split.time_split(store_days(spark, folder), split.SPLIT_ORDER, test_size)
    return labelled


HOLDOUT_SPLIT_SQL = f"""
WITH p AS (
  SELECT *, row_number() OVER (ORDER BY {ORDER_SQL}) AS row_pos, count(*) OVER () AS n FROM store_days
)
SELECT Store, DayOfWeek, Date, Sales, Customers, Open, Promo, StateHoliday, SchoolHoliday, row_pos,
       CASE WHEN row_pos > n - ceil(CAST(0.2 AS DOUBLE) * n) THEN 'holdout' ELSE 'train' END AS split
FROM p
"""


def holdout_boundary(spark: SparkSession, folder: str, test_size: float = 0.2) -> DataFrame:
    """Side sizes, the first holdout row, the last training day and non-zero holdout rows."""
    labelled, n, n_train = split.newest_split(store_days(spark, folder), split.SPLIT_ORDER, test_size)
    held = F.col("split") == "holdout"
    first = F.min(F.when(held, F.struct("Date", "Store")))
    return labelled.agg(
        F.lit(n).cast("bigint").alias("n_rows"),
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.lit(n - n_train).cast("bigint").alias("n_holdout"),
        first["Date"].alias("first_holdout_date"),
        first["Store"].alias("first_holdout_store"),
        F.max(F.when(~held, F.col("Date"))).alias("last_train_date"),
        F.count_if(held & F.col("Sales").isNotNull() & (F.col("Sales") != 0)).alias("n_holdout_nonzero"))


HOLDOUT_BOUNDARY_SQL = f"""
WITH p AS (
  SELECT *, row_number() OVER (ORDER BY {ORDER_SQL}) AS row_pos, count(*) OVER () AS n FROM store_days
), k AS (SELECT max(n) AS n, max(n) - ceil(CAST(0.2 AS DOUBLE) * max(n)) AS n_train FROM p)
SELECT k.n::BIGINT AS n_rows, k.n_train::BIGINT AS n_train, (k.n - k.n_train)::BIGINT AS n_holdout,
       max(Date) FILTER (WHERE row_pos = k.n_train + 1) AS first_holdout_date,
       max(Store) FILTER (WHERE row_pos = k.n_train + 1) AS first_holdout_store,
       max(Date) FILTER (WHERE row_pos = k.n_train) AS last_train_date,
       count(*) FILTER (WHERE row_pos > k.n_train AND Sales IS NOT NULL AND Sales <> 0) AS n_holdout_nonzero
FROM p, k GROUP BY k.n, k.n_train
"""


def holdout_split_file_order(spark: SparkSession, folder: str, test_size: float = 0.2) -> DataFrame:
    """The literal split: the last rows in stored order validate, no sorting."""
    labelled, _, _ = split.file_order_split(store_days(spark, folder), test_size)
    return labelled


def baseline_mean_rmspe(spark: SparkSession, folder: str, test_size: float = 0.2) -> DataFrame:
    """Holdout RMSPE of predicting the training mean of Sales (null as 0) for every row."""
    labelled, n, n_train = split.newest_split(store_days(spark, folder), split.SPLIT_ORDER, test_size)
    labelled = labelled.withColumn("Sales", F.coalesce(F.col("Sales"), F.lit(0).cast("bigint")))
    return baseline_from_split(labelled, n, n_train)


def baseline_from_split(labelled: DataFrame, n: int, n_train: int, label: str = "Sales") -> DataFrame:
    """Training-mean forecast scored on the holdout side of a labelled split."""
    train_mean = labelled.where(F.col("split") == "train").agg(F.avg(label)).first()[0]
    hold = labelled.where(F.col("split") == "holdout")
    p = F.lit(train_mean).cast("double")
    return hold.agg(F.lit(n_train).cast("bigint").alias("n_train"),
                    p.alias("train_mean"),
                    F.lit(n - n_train).cast("bigint").alias("n_holdout"),
                    scored_count(F.col(label)).alias("n_scored"),
                    rmspe(F.col(label), p).alias("rmspe"))


BASELINE_MEAN_RMSPE_SQL = f"""
WITH p AS (
  SELECT *, coalesce(Sales, 0) AS y, row_number() OVER (ORDER BY {ORDER_SQL}) AS row_pos,
         count(*) OVER () AS n FROM store_days
), k AS (SELECT max(n) AS n, max(n) - ceil(CAST(0.2 AS DOUBLE) * max(n)) AS n_train FROM p),
m AS (SELECT avg(y) AS train_mean FROM p, k WHERE row_pos <= k.n_train)
SELECT k.n_train::BIGINT AS n_train, m.train_mean, (k.n - k.n_train)::BIGINT AS n_holdout,
       count(*) FILTER (WHERE y <> 0) AS n_scored,
       sqrt(avg(CASE WHEN y <> 0 THEN ((y - m.train_mean) / y) ^ 2 END)) AS rmspe
FROM p, k, m WHERE row_pos > k.n_train GROUP BY k.n, k.n_train, m.train_mean
"""


def holdout_boundary_approx(spark: SparkSession, folder: str, share: float = 0.2,
                            accuracy: int = 10000) -> DataFrame:
    """First day of the newest share of rows, from a quantile sketch of Date.

    The sketch (percentile_approx over the day number) is bounded in size and merges across
    partitions; a second pass counts the rows on or after the chosen day exactly.
    """
    df = store_days(spark, folder).select("Date")
    day = F.unix_date(F.col("Date"))
    row = df.agg(F.count(F.lit(1)), F.percentile_approx(day, F.lit(1.0 - share), F.lit(accuracy))).first()
    n_rows, boundary = row[0], row[1]
    return (df.agg(F.count_if(F.col("Date") >= F.date_from_unix_date(F.lit(boundary))).alias("n_on_or_after"))
            .select(F.lit(n_rows).cast("bigint").alias("n_rows"),
                    F.date_from_unix_date(F.lit(boundary)).alias("boundary_date"),
                    "n_on_or_after",
                    (F.col("n_on_or_after") / F.lit(n_rows)).alias("holdout_share")))


# --- curated daily table --------------------------------------------------------------------

def merge_store_day_reexports(spark: SparkSession, folder: str, curated_root: str | None = None) -> DataFrame:
    """Upsert the extract into the curated daily table (one row per store day) and return the
    new version: each store day's latest copy, with how many copies and versions were seen."""
    from shopcast.operators import curate
    from shopcast.session import scratch_path
    root = curated_root or scratch_path(spark, "curated_store_days")
    merged, _ = curate.upsert(spark, store_days(spark, folder), root)
    return merged.select(*[c for c in merged.columns if c not in ("source_file", "source_row", "versions")])

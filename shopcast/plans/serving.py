"""Scoring-service jobs over the request log: typed records, answers, traffic reports.

Scoring loads the serving model once per job. Distinct requests are written down, and those that
are alike to the model are predicted once; the eight values go to the model as sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.functions.calendar import make_date_or_null, weekday0
from shopcast.functions.holiday import holiday_code
from shopcast.operators import model as M
from shopcast.operators import requests as R
from shopcast.operators.metrics import rmspe, scored_count
from shopcast.plans.training import TreeSettings, serving_run
from shopcast.session import path_exists, scratch_path, work_dir
from shopcast.sources.tables import read_table, store_days
from shopcast.sources.tables import score_requests as read_requests


CHALLENGER = TreeSettings(n_trees=100, max_depth=6)
REQUEST_SCHEMA = "request_id bigint, received_at timestamp, client string, body string"
UPLOAD_SCHEMA = "upload_id bigint, file_name string, uploaded_at timestamp"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df``, written below the work folder and read from there."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def score_request_table(model, requests: DataFrame) -> DataFrame:
    """Distinct requests with valid flag, store_id, prediction (null when refused) and reason.

    Only refused requests keep their body, so that hardly any text is shuffled.
    """
    parsed = R.parse_bodies(requests)
    reqs = R.distinct_requests(parsed.withColumn("body", F.when(~F.col("valid"), F.col("body"))))
    scored = M.predict_alike(model, written(reqs, "distinct_requests"))
    return scored.select(
        "request_id", "received_at", "valid",
        F.col("Store").alias("store_id"),
        F.when(F.col("valid"), F.col("predicted_sales")).alias("predicted_sales"),
        R.refusal_text(F.col("bad_fields")).alias("error"),
        "body", "bad_fields")


def answer_json(store_id: str = "store_id", prediction: str = "predicted_sales"):
    """The service's answer object: exactly store_id and predicted_sales."""
    return F.to_json(F.struct(F.col(store_id).alias("store_id"), F.col(prediction).alias("predicted_sales")))


def write_scored(spark: SparkSession, scored: DataFrame, name: str) -> tuple[str, DataFrame]:
    """Materialise scored requests once, then write the answers as JSON lines from it."""
    out = scratch_path(spark, name)
    scored.write.parquet(f"{out}/scored")
    table = spark.read.parquet(f"{out}/scored")
    table.where("valid").select("store_id", "predicted_sales").write.json(f"{out}/answers")
    return out, table


# --- queries -------------------------------------------------------------------------------

def request_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every request row with its eight typed fields, validity and refused field names."""
    return R.request_records(read_requests(spark, folder))


def score_requests(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Score every distinct request with the model of ``run_id``, or the serving model; refused
    requests keep their reason.

    Valid answers are written as JSON lines and the whole result as Parquet below the work
    folder; the returned table is read back from that Parquet copy.
    """
    _, model = serving_run(spark, folder, run_id=run_id)
    _, table = write_scored(spark, score_request_table(model, read_requests(spark, folder)), "score_requests")
    return table.select("request_id", "received_at", "valid", "store_id", "predicted_sales", "error")


def compare_models_on_requests(spark: SparkSession, folder: str, served_id: str | None = None,
                               challenger_id: str | None = None) -> DataFrame:
    """Both models' predictions for every distinct valid request.

    Without ids, the serving model meets one with fewer and shallower trees. Both are loaded
    before any request is read.
    """
    _, served = serving_run(spark, folder, run_id=served_id)
    _, challenger = serving_run(spark, folder, CHALLENGER, run_id=challenger_id)
    requests = written(R.distinct_records(read_requests(spark, folder)).where("valid"), "compared_requests")
    both = M.predict_alike(challenger, M.predict_alike(served, requests, "served_sales"), "challenger_sales")
    return both.select("request_id", "received_at", F.col("Store").alias("store_id"), "served_sales", "challenger_sales")


def prediction_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The answers of valid requests as JSON objects with store_id and predicted_sales."""
    _, model = serving_run(spark, folder)
    _, table = write_scored(spark, score_request_table(model, read_requests(spark, folder)),
                            "prediction_json_lines")
    return (table.where("valid")
            .select("request_id", "received_at", "store_id", "predicted_sales",
                    answer_json().alias("answer")))


def request_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Requests sent more than once: attempts, first and last arrival, span, same body."""
    return R.retries(read_requests(spark, folder))


def daily_request_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Daily traffic per client: rows, requests, ids, valid requests and refused share."""
    return R.daily_volume(read_requests(spark, folder))


def request_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Refused requests per UTC day, client and field, with that day's and client's total."""
    return R.error_counts(read_requests(spark, folder))


def request_calendar_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Valid requests naming no real day, or a weekday that disagrees with the day."""
    return R.calendar_mismatches(read_requests(spark, folder))


def request_hot_stores_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Stores drawing at least 1% of valid requests, from a frequent-items sketch."""
    return R.hot_stores(read_requests(spark, folder))


def request_distinct_stores_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: valid requests and the HLL estimate of distinct stores among them."""
    return R.distinct_stores(read_requests(spark, folder))


def request_latency_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and client: requests, answered ones and seconds until their first answer.

    Repeated requests and answers count once. The median and the 95th percentile are latencies
    that occurred; all figures are null where nothing was answered.
    """
    answers = (read_table(spark, folder, "score_answers").groupBy(*R.REQUEST_KEYS)
               .agg(F.min("answered_at").alias("answered_at")))
    asked = R.distinct_requests(read_requests(spark, folder).select(*R.REQUEST_KEYS, "client"))
    micros = F.unix_micros("answered_at") - F.unix_micros("received_at")
    timed = asked.join(answers, R.REQUEST_KEYS, "left").select(R.day_of().alias("day"), "client", micros.alias("us"))

    def seconds(of: str) -> Column:
        return F.expr(of) / F.lit(1e6)

    return timed.groupBy("day", "client").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count("us").alias("n_answered"), seconds("avg(us)").alias("mean_s"),
        seconds("percentile_disc(0.5) WITHIN GROUP (ORDER BY us)").alias("median_s"),
        seconds("percentile_disc(0.95) WITHIN GROUP (ORDER BY us)").alias("p95_s"), seconds("max(us)").alias("max_s"))


REQUEST_LATENCY_BY_DAY_SQL = """
WITH r AS (SELECT request_id, received_at, any_value(client) AS client FROM score_requests GROUP BY ALL),
a AS (SELECT request_id, received_at, min(answered_at) AS answered_at FROM score_answers GROUP BY ALL),
t AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, client,
             epoch_us(answered_at) - epoch_us(received_at) AS us
      FROM r LEFT JOIN a USING (request_id, received_at))
SELECT day, client, count(*) AS n_requests, count(us) AS n_answered, avg(us) / 1e6 AS mean_s,
       quantile_disc(us, 0.5) / 1e6 AS median_s, quantile_disc(us, 0.95) / 1e6 AS p95_s, max(us) / 1e6 AS max_s
FROM t GROUP BY day, client
"""


def latest_forecasts(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Per store and real day asked about: how often, and the prediction of the latest request."""
    _, model = serving_run(spark, folder, run_id=run_id)
    valid = R.distinct_records(read_requests(spark, folder)).where("valid")
    dated = (valid.withColumn("forecast_date", make_date_or_null(F.col("Year"), F.col("Month"), F.col("Day")))
             .where(F.col("forecast_date").isNotNull()))
    latest = dated.groupBy("Store", "forecast_date").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.max(F.struct("received_at", "request_id", *[c for c in R.REQUEST_FIELDS if c != "Store"])).alias("last"))
    return (M.predict(model, latest.select("Store", "forecast_date", "n_requests", "last.*"))
            .select("Store", "forecast_date", "n_requests", "request_id", F.col("received_at").alias("requested_at"),
                    "predicted_sales"))


def forecast_errors(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Per week of forecast days, from Monday: how far forecasts were off once the sales are known.

    ``forecasts(Store, forecast_date, predicted_sales)`` meet all rows of ``actuals(Store, Date,
    Sales)`` for the same store and day; null sales count as 0, and days without sales are left out
    of the error. Weeks without a match give no row.
    """
    week = F.date_sub("forecast_date", F.weekday("forecast_date"))
    given = forecasts.select("Store", "forecast_date", "predicted_sales", week.alias("week_start"))
    work_dir(forecasts.sparkSession)
    given = given.checkpoint()  # used twice, and the model is slow
    known = actuals.select("Store", F.col("Date").alias("forecast_date"), F.coalesce("Sales", F.lit(0)).alias("y"))
    y, p = F.col("y"), F.col("predicted_sales")
    matched = given.join(known, ["Store", "forecast_date"]).groupBy("week_start").agg(
        F.count(F.lit(1)).alias("n_matched"), scored_count(y).alias("n_scored"), F.sum(y).cast("bigint").alias("actual_sales"),
        F.sum(p).alias("predicted_sales"), rmspe(y, p).alias("rmspe"))
    return (given.groupBy("week_start").agg(F.count(F.lit(1)).alias("n_forecasts")).join(matched, "week_start")
            .select("week_start", "n_forecasts", "n_matched", "n_scored", "actual_sales", "predicted_sales", "rmspe"))


def forecast_coming_weeks(spark: SparkSession, folder: str, days: int = 42, run_id: str | None = None) -> DataFrame:
    """The sales forecast of every store for the ``days`` days after the extract ends, written as a table.

    Promotions and school holidays are planned as on the same weekday a year (364 days) before,
    state holidays as on the same day of the year before; the 29th of February has none.
    """
    _, model = serving_run(spark, folder, run_id=run_id)
    known = store_days(spark, folder)
    last = known.agg(F.max("Date")).first()[0]
    coming = F.explode(F.sequence(F.date_add(F.lit(last), 1), F.date_add(F.lit(last), days))).alias("Date")
    year_ago = known.where(F.col("Date") > F.add_months(F.lit(last), -13)).groupBy("Store", "Date").agg(
        F.max(F.coalesce("Promo", F.lit(0))).alias("Promo"), F.max(F.coalesce("SchoolHoliday", F.lit(0))).alias("SchoolHoliday"),
        F.max(F.coalesce(holiday_code(F.col("StateHoliday")), F.lit(0))).alias("StateHoliday"))
    leap_day = (F.month("Date") == 2) & (F.dayofmonth("Date") == 29)
    planned = (known.select("Store").distinct().select("Store", coming)
               .withColumns({"weekday_before": F.date_sub("Date", 364), "day_before": F.when(~leap_day, F.add_months("Date", -12))})
               .join(year_ago.select("Store", F.col("Date").alias("weekday_before"), "Promo", "SchoolHoliday"),
                     ["Store", "weekday_before"], "left")
               .join(year_ago.select("Store", F.col("Date").alias("day_before"), "StateHoliday"), ["Store", "day_before"], "left")
               .select("Store", "Date", weekday0(F.col("Date")).cast("int").alias("DayOfWeek"),
                       *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("Promo", "StateHoliday", "SchoolHoliday")]))
    out = scratch_path(spark, "forecast_coming_weeks")
    M.predict(model, planned).write.parquet(out)
    return spark.read.parquet(out)


def answer_missed_requests(spark: SparkSession, folder: str, log: str | None = None, run_id: str | None = None) -> DataFrame:
    """Answer the latest attempt of every request that has no answer to any attempt.

    The answers so far are copied to ``log``, unless it is there already, and the new ones, refusals
    included, are added to it. So a second run on the same log finds nothing left to answer.
    """
    _, model = serving_run(spark, folder, run_id=run_id)
    log = log or f"{scratch_path(spark, 'answer_log')}/answers"
    if not path_exists(spark, log):
        read_table(spark, folder, "score_answers").write.parquet(log)
    requests = read_requests(spark, folder)
    attempts = requests.select(*R.REQUEST_KEYS).distinct()
    answered = attempts.join(spark.read.parquet(log), R.REQUEST_KEYS, "left_semi").select("request_id").distinct()
    missed = (attempts.join(answered, "request_id", "left_anti").groupBy("request_id")
              .agg(F.max("received_at").alias("received_at"), F.count(F.lit(1)).alias("n_attempts")))
    latest = requests.join(missed, R.REQUEST_KEYS).dropDuplicates(R.REQUEST_KEYS)
    scored = M.predict(model, R.parse_bodies(latest)).select(
        *R.REQUEST_KEYS, "n_attempts", "valid", F.col("Store").alias("store_id"),
        F.when(F.col("valid"), F.col("predicted_sales")).alias("predicted_sales"), R.refusal_text(F.col("bad_fields")).alias("error"))
    out = scratch_path(spark, "missed_requests")
    scored.write.parquet(out)
    found = spark.read.parquet(out)
    found.select(*R.REQUEST_KEYS, F.current_timestamp().alias("answered_at")).write.mode("append").parquet(log)
    return found


# --- SQL of the results (DuckDB) for the request reports ------------------------------------------

def _field_sql(name: str) -> str:
    t = f"json_type(jb, '$.{name}')"
    s = f"json_extract_string(jb, '$.{name}')"
    n = (f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT', 'HUGEINT') THEN TRY_CAST({s} AS HUGEINT) "
         f"WHEN {t} = 'DOUBLE' AND TRY_CAST({s} AS DOUBLE) = floor(TRY_CAST({s} AS DOUBLE)) "
         f"THEN TRY_CAST(TRY_CAST({s} AS DOUBLE) AS HUGEINT) "
         f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '-?[0-9]+') THEN TRY_CAST({s} AS HUGEINT) END")
    return (f"CASE WHEN ok_obj AND ({n}) BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST(({n}) AS INTEGER) END AS f_{name}")


_FIELDS = ["Store", "DayOfWeek", "Promo", "StateHoliday", "SchoolHoliday", "Year", "Month", "Day"]

# Every request row with its parsed fields (null when refused) and its refused-field list.
PARSED_REQUESTS_SQL = (
    "WITH j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM score_requests), "
    "o AS (SELECT *, coalesce(json_type(jb) = 'OBJECT', false) AS ok_obj FROM j), f AS (SELECT *, " + ", ".join(_field_sql(n) for n in _FIELDS) + " FROM o) "
    "SELECT *, CASE WHEN NOT ok_obj THEN ['body'] ELSE list_filter(["
    + ", ".join(f"CASE WHEN f_{n} IS NULL THEN '{n}' END" for n in _FIELDS)
    + "], lambda x: x IS NOT NULL) END AS bad_fields FROM f")

REQUEST_RECORDS_SQL = (
    "WITH p AS (" + PARSED_REQUESTS_SQL + ") SELECT request_id, received_at, "
    + ", ".join(f"CASE WHEN len(bad_fields) = 0 THEN f_{n} END AS {n}" for n in _FIELDS)
    + ", len(bad_fields) = 0 AS valid, bad_fields FROM p")

_DISTINCT_PARSED = ("WITH p AS (" + PARSED_REQUESTS_SQL + "), d AS (SELECT request_id, received_at, "
                    "any_value(client) AS client, count(*) AS n_rows, any_value(bad_fields) AS bad_fields, "
                    + ", ".join(f"any_value(f_{n}) AS {n}" for n in _FIELDS)
                    + " FROM p GROUP BY request_id, received_at) ")

DAILY_REQUEST_VOLUME_SQL = _DISTINCT_PARSED + """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, client, sum(n_rows)::BIGINT AS n_rows,
       count(*) AS n_requests, count(DISTINCT request_id) AS n_ids,
       count(*) FILTER (WHERE len(bad_fields) = 0) AS n_valid,
       (count(*) - count(*) FILTER (WHERE len(bad_fields) = 0)) / count(*) AS refused_share
FROM d GROUP BY 1, 2
"""

REQUEST_ERROR_COUNTS_SQL = _DISTINCT_PARSED + """
, t AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, client, bad_fields FROM d),
tot AS (SELECT day, client, count(*) AS n_requests FROM t GROUP BY 1, 2),
e AS (SELECT day, client, unnest(bad_fields) AS field FROM t)
SELECT e.day, e.client, e.field, count(*) AS n_refused, max(tot.n_requests) AS n_requests
FROM e JOIN tot ON e.day = tot.day AND e.client IS NOT DISTINCT FROM tot.client
GROUP BY 1, 2, 3
"""

REQUEST_CALENDAR_MISMATCHES_SQL = _DISTINCT_PARSED + """
, v AS (SELECT *, CASE WHEN Month BETWEEN 1 AND 12 AND Year BETWEEN 1 AND 9999 AND Day >= 1
        AND Day <= day(last_day(make_date(Year, Month, 1))) THEN make_date(Year, Month, Day) END AS dt
        FROM d WHERE len(bad_fields) = 0)
SELECT request_id, received_at, Store, Year, Month, Day, DayOfWeek,
       CASE WHEN dt IS NULL THEN 'bad_date' ELSE 'weekday' END AS problem
FROM v WHERE dt IS NULL OR isodow(dt) - 1 <> DayOfWeek
"""

REQUEST_RETRIES_SQL = """
WITH a AS (SELECT DISTINCT request_id, received_at, body FROM score_requests)
SELECT request_id, count(DISTINCT received_at) AS n_attempts, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at,
       CAST(epoch_us(max(received_at)) - epoch_us(min(received_at)) AS DOUBLE) / 1e6 AS span_s,
       count(DISTINCT body) = 1 AS same_body
FROM a GROUP BY request_id HAVING count(DISTINCT received_at) >= 2
"""


# --- streams --------------------------------------------------------------------------------

def request_stream(spark: SparkSession, folder: str, source: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """The request log read as a stream: the table itself, or files arriving in ``source``."""
    from shopcast.streaming.folders import read_stream, stream_path
    if source is None:
        schema = read_requests(spark, folder).schema
        return read_stream(spark, stream_path(folder, "score_requests"), schema, files_per_batch)
    return read_stream(spark, source, spark.read.parquet(source).schema, files_per_batch)


def score_requests_stream(spark: SparkSession, folder: str, source: str | None = None,
                          out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Score requests as they arrive with the serving model loaded once; answers and refused
    requests go to their own tables. Returns the answers written so far."""
    from shopcast.streaming import requests as RS
    _, model = serving_run(spark, folder)
    base = scratch_path(spark, "score_requests_stream")
    out, checkpoint = out or f"{base}/out", checkpoint or f"{base}/checkpoint"
    query = RS.score_stream(spark, request_stream(spark, folder, source), model, out, checkpoint)
    query.awaitTermination()
    return RS.read_batches(spark, f"{out}/answers")


def scoring_service(spark: SparkSession, incoming: str, out: str, run_id: str, interval: str = "10 seconds"):
    """Start the scoring service on the files arriving below ``incoming``; returns the running query.

    ``requests`` and ``uploads`` below it receive Parquet files; ``upload_lines`` holds the lines
    of each upload before the upload itself arrives, in folders by the UTC day of its arrival.
    Without a model of ``run_id`` the service does not start. Started again with the same
    ``out``, it goes on where it stopped. ``streaming.service`` tells what it writes.
    """
    from shopcast.plans.training import load_model
    from shopcast.streaming.folders import read_stream
    from shopcast.streaming.service import lines_by_day, start_service
    model = load_model(spark, run_id)
    return start_service(spark, read_stream(spark, f"{incoming}/requests", REQUEST_SCHEMA),
                         read_stream(spark, f"{incoming}/uploads", UPLOAD_SCHEMA),
                         lines_by_day(spark, f"{incoming}/upload_lines"), model, out, f"{out}/checkpoint", interval)


def request_rejects_stream(spark: SparkSession, folder: str, source: str | None = None,
                           out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Quarantine refused requests as they arrive: raw body and refused fields, each once."""
    from shopcast.plans.watching import stream_to_table
    from shopcast.streaming import requests as RS
    return stream_to_table(spark, RS.rejects(request_stream(spark, folder, source)), "request_rejects", out,
                           checkpoint)


REQUEST_REJECTS_SQL = _DISTINCT_PARSED.replace("any_value(client) AS client,",
                                               "any_value(client) AS client, any_value(body) AS body,") + """
SELECT request_id, received_at, client, body, bad_fields FROM d WHERE len(bad_fields) > 0
"""

"""Scoring requests: validate JSON bodies into typed records, score them, report traffic.

A body is valid when it is a JSON object holding the eight model inputs (names
case-sensitive), each an integral JSON number (3, 3.0) or a string of ASCII digits with an
optional leading minus ('007'), within 32 bits. Null, absent, booleans, fractions and other
strings are refused; extra fields are ignored, and the last of repeated fields counts. Text that is
not JSON and JSON that is no object refuse the whole body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcast.functions.calendar import make_date_or_null, weekday0
from shopcast.operators.features import SCORING_INPUTS

REQUEST_FIELDS = list(SCORING_INPUTS)
REQUEST_KEYS = ["request_id", "received_at"]

_DIGITS = r"\A-?[0-9]+\z"
# A JSON number with a fraction or exponent, as its text form shows it.
_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
# A bracket that closes a list right after an object.
_LIST_END = r"\}[ \t\r\n]*\]"
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _fields(field_type: str) -> str:
    return "struct<" + ", ".join(f"{n}: {field_type}" for n in REQUEST_FIELDS) + ">"


def body_fields(body: Column) -> Column:
    """A list with one struct: the text of each field; null unless the body is one JSON object.

    The parser stops after the first value it finds. Within a list, anything after the object is
    an error, except after a bracket that closes the list, which a second parse tells apart.
    """
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{_fields('string')}>", _STRICT)
    member = F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")), f"v {_fields('string')}", _STRICT)
    alone = ~body.rlike(_LIST_END) | member["v"].isNotNull()

    def checked(found: Column) -> Column:
        return F.when((F.size(found) == 1) & alone, F.transform(found, lambda f: F.when(f.isNotNull(), F.struct(
            F.lit(True).alias("_obj"), *[f[n].alias(f"_t_{n}") for n in REQUEST_FIELDS]))))

    return F.get(F.transform(F.array(listed), checked), 0)  # so that the body is parsed once


def integer_value(text: Column, is_number: Column) -> Column:
    """The 32-bit integer that the text of a JSON field stands for, or null when it is refused.

    Digits are accepted whether they came as a number or a string. Only what looks like a
    fraction or exponent has to be a number (3.0, 1e2, not "3.0"). Digits beyond 32 bits are refused.
    """
    approx = text.try_cast("double")
    from_number = F.when(text.rlike(_NUMBER) & is_number & (approx == F.floor(approx))
                         & approx.between(_INT_MIN, _INT_MAX), approx.cast("int"))
    return F.when(text.rlike(_DIGITS), text.try_cast("int")).otherwise(from_number)


def parse_bodies(df: DataFrame, body: str = "body") -> DataFrame:
    """Add the eight fields as int (all null unless valid), ``valid`` and ``bad_fields``.

    ``bad_fields`` names the refused fields in input order; ['body'] alone when the body is
    not a JSON object. Each body is parsed once; the few with a fraction are parsed again to
    see whether it is a number or a string.
    """
    parsed = df.select("*", F.inline_outer(body_fields(F.col(body))))

    def is_number(name: str) -> Column:
        typed = F.from_json(F.col(body), f"{name} variant", _STRICT)[name]
        return F.schema_of_variant(typed) != F.lit("STRING")

    fields = parsed.select(*[F.col(f"`{c}`") for c in df.columns], "_obj",
                           *[integer_value(F.col(f"_t_{n}"), is_number(n)).alias(f"_f_{n}") for n in REQUEST_FIELDS])
    bad = F.array_compact(F.array(*[F.when(F.col(f"_f_{n}").isNull(), F.lit(n)) for n in REQUEST_FIELDS]))
    bad_fields = F.when(F.col("_obj"), bad).otherwise(F.array(F.lit("body")))
    checked = fields.withColumn("bad_fields", bad_fields).withColumn("valid", F.size("bad_fields") == 0)
    typed = [F.when(F.col("valid"), F.col(f"_f_{n}")).alias(n) for n in REQUEST_FIELDS]
    return checked.select(*[F.col(f"`{c}`") for c in df.columns], *typed, "valid", "bad_fields")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per (request_id, received_at): rows equal in those columns are copies.

    ``n_rows`` keeps how many copies arrived. The partial aggregate removes repeats before
    the shuffle.
    """
    others = [c for c in requests.columns if c not in REQUEST_KEYS]
    return requests.groupBy(*REQUEST_KEYS).agg(*[F.first(c).alias(c) for c in others],
                                               F.count(F.lit(1)).alias("n_rows"))


def distinct_records(requests: DataFrame) -> DataFrame:
    """The typed record of each distinct request; bodies are parsed where they are read and
    never shuffled."""
    return distinct_requests(parse_bodies(requests).drop("body"))


def request_records(requests: DataFrame) -> DataFrame:
    """Every request row, repeats included, with its typed record and refused fields."""
    return parse_bodies(requests).select(*REQUEST_KEYS, *REQUEST_FIELDS, "valid", "bad_fields")


def refusal_text(bad_fields: Column) -> Column:
    """A reason naming the refused fields, null when nothing was refused."""
    return F.when(F.size(bad_fields) > 0,
                  F.when(F.array_contains(bad_fields, "body"), F.lit("body is not a JSON object"))
                  .otherwise(F.concat(F.lit("refused fields: "), F.array_join(bad_fields, ", "))))


def day_of(ts: str = "received_at") -> Column:
    """The UTC day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def retries(requests: DataFrame) -> DataFrame:
    """request_ids with two or more attempts (distinct received_at), their span and whether
    every attempt carried the same body text."""
    attempts = requests.select("request_id", "received_at", F.sha2(F.encode("body", "UTF-8"), 256).alias("body")).distinct()
    return (attempts.groupBy("request_id")
            .agg(F.count_distinct("received_at").alias("n_attempts"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"),
                 (F.count_distinct("body") == 1).alias("same_body"))
            .where(F.col("n_attempts") >= 2)
            .select("request_id", F.col("n_attempts").cast("bigint"), "first_received_at", "last_received_at",
                    ((F.unix_micros("last_received_at") - F.unix_micros("first_received_at")) / F.lit(1e6))
                    .cast("double").alias("span_s"), "same_body"))


def daily_volume(requests: DataFrame) -> DataFrame:
    """Per UTC day and client: rows, distinct requests, distinct ids, valid ones, refused share."""
    reqs = distinct_records(requests)
    return (reqs.groupBy(day_of().alias("day"), "client")
            .agg(F.sum("n_rows").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_requests"),
                 F.count_distinct("request_id").alias("n_ids"),
                 F.count_if("valid").alias("n_valid"))
            .withColumn("refused_share", (F.col("n_requests") - F.col("n_valid")) / F.col("n_requests")))


def error_counts(requests: DataFrame) -> DataFrame:
    """Per UTC day, client and refused field: refused requests, and all requests of that day
    and client.

    One aggregate: each request contributes one row for its day and client (field null) and
    one per refused field; the per-group totals are then spread with a window over the small
    aggregated table.
    """
    reqs = distinct_records(requests).select(day_of().alias("day"), "client", "bad_fields")
    tagged = reqs.select("day", "client", F.explode(F.concat(F.array(F.lit(None).cast("string")),
                                                             F.col("bad_fields"))).alias("field"))
    counts = tagged.groupBy("day", "client", "field").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("day", "client")
    return (counts.withColumn("n_requests", F.max(F.when(F.col("field").isNull(), F.col("n"))).over(w))
            .where(F.col("field").isNotNull())
            .select("day", "client", "field", F.col("n").alias("n_refused"), "n_requests"))


def calendar_mismatches(requests: DataFrame) -> DataFrame:
    """Valid requests whose Year/Month/Day is no real day, or whose weekday (Monday 0)
    disagrees with it."""
    reqs = distinct_records(requests).where("valid")
    day = make_date_or_null(F.col("Year"), F.col("Month"), F.col("Day"))
    problem = F.when(day.isNull(), F.lit("bad_date")).when(weekday0(day) != F.col("DayOfWeek"), F.lit("weekday"))
    return (reqs.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("request_id", "received_at", "Store", "Year", "Month", "Day", "DayOfWeek", "problem"))


def hot_stores(requests: DataFrame, threshold: float = 0.01, max_items: int = 10000) -> DataFrame:
    """Stores drawing at least ``threshold`` of valid requests, from a frequent-items sketch.

    The sketch tracks at most ``max_items`` items, whatever the traffic; its count error is
    a small fraction of the total (about 3.5 / max_items of it), and the exact total comes
    from the same pass.
    """
    reqs = distinct_records(requests).where("valid")
    k = int(1.0 / threshold) * 2 + 1
    summary = reqs.agg(F.count(F.lit(1)).alias("n_valid"),
                       F.expr(f"approx_top_k(Store, {k}, {max_items})").alias("top"))
    return (summary.select("n_valid", F.inline("top"))
            .select(F.col("item").cast("int").alias("Store"), F.col("count").cast("bigint").alias("est_requests"),
                    "n_valid")
            .withColumn("share", F.col("est_requests") / F.col("n_valid"))
            .where(F.col("share") >= threshold)
            .select("Store", "est_requests", "share", "n_valid"))


def daily_store_sketches(requests: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per UTC day: exact valid requests and a mergeable HLL sketch of their stores."""
    reqs = distinct_records(requests).where("valid")
    return (reqs.groupBy(day_of().alias("day"))
            .agg(F.count(F.lit(1)).alias("n_requests"), F.hll_sketch_agg("Store", lg_k).alias("stores_sketch")))


def distinct_stores(requests: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per UTC day: valid requests and the estimated number of distinct stores among them."""
    return (daily_store_sketches(requests, lg_k)
            .select("day", "n_requests",
                    F.greatest(F.round(F.hll_sketch_estimate("stores_sketch")).cast("bigint"), F.lit(1))
                    .alias("est_stores")))

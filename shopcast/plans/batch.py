"""Batch scoring of uploaded CSV files: parsing, validation, model inputs, scored files.

The scorer loads the serving model once (and refuses to start without one), accepts or
rejects each upload whole, scores every data line of the accepted ones in one shuffle-free
model pass, and writes one CSV file per accepted upload plus a table of rejected uploads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopcast.operators import uploads as U
from shopcast.operators.features import SCORING_INPUTS
from shopcast.plans.training import serving_run
from shopcast.session import scratch_path
from shopcast.sources.csv_lines import NULL_TOKENS
from shopcast.sources.tables import read_table


def upload_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "uploads"), read_table(spark, folder, "upload_lines")


def csv_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of every well-formed data line: position, header name, value."""
    _, lines = upload_tables(spark, folder)
    return U.cells(lines)


def upload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines with more or fewer fields than their header."""
    _, lines = upload_tables(spark, folder)
    return U.rejects(lines)


def upload_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The Date field of well-formed data lines, parsed, with bad values flagged."""
    _, lines = upload_tables(spark, folder)
    return U.dates(lines)


def upload_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload: header present, required inputs missing, complete."""
    return U.missing_columns(*upload_tables(spark, folder))


def upload_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload: line counts, malformed lines, bad dates, accepted or rejected and why."""
    return U.validation(*upload_tables(spark, folder))


def upload_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The eight model inputs of every data line of each accepted upload."""
    return U.feature_rows(*upload_tables(spark, folder))


def score_uploads(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Score every accepted upload with the model of ``run_id``, or the serving model; files are
    written back as CSV."""
    _, model = serving_run(spark, folder, run_id=run_id)
    scored = U.write_scored(*upload_tables(spark, folder), model, scratch_path(spark, "score_uploads"))
    return scored.select("upload_id", "line_no", *SCORING_INPUTS, "predicted_sales")


def scored_upload_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The text of each scored CSV file, one row per line in file order."""
    _, model = serving_run(spark, folder)
    out = scratch_path(spark, "scored_upload_csv")
    U.write_scored(*upload_tables(spark, folder), model, out)
    return spark.read.parquet(f"{out}/lines").select("upload_id", "line_no", "line")


# --- SQL of the results (DuckDB) ----------------------------------------------------------------

NULL_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)

# Every kept line (non-empty, or the header) with its unquoted fields, and its file's header.
PARSED_UPLOAD_LINES_SQL = r"""
WITH t AS (SELECT upload_id, line_no, regexp_replace(line, '\r$', '') AS text FROM upload_lines),
k AS (SELECT * FROM t WHERE text <> '' OR line_no = 1),
p AS (SELECT upload_id, line_no,
             list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
                            lambda f: CASE WHEN starts_with(f, '"') AND ends_with(f, '"') AND length(f) >= 2
                                           THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
      FROM k),
h AS (SELECT upload_id, fields AS header, len(fields) AS n_expected FROM p WHERE line_no = 1),
d AS (SELECT p.upload_id, p.line_no, p.fields, len(p.fields) AS n_fields, h.header, h.n_expected
      FROM p JOIN h USING (upload_id) WHERE p.line_no > 1)
"""

CSV_CELLS_SQL = PARSED_UPLOAD_LINES_SQL + f"""
, c AS (SELECT upload_id, line_no, header, fields, generate_subscripts(fields, 1) AS i
        FROM d WHERE n_fields = n_expected)
SELECT upload_id, line_no, CAST(i AS INTEGER) AS column_pos, header[i] AS column_name,
       CASE WHEN fields[i] IN ({NULL_TOKENS_SQL}) THEN NULL ELSE fields[i] END AS value
FROM c
"""

UPLOAD_REJECTS_SQL = PARSED_UPLOAD_LINES_SQL + """
SELECT upload_id, line_no, CAST(n_fields AS INTEGER) AS n_fields, CAST(n_expected AS INTEGER) AS n_expected
FROM d WHERE n_fields <> n_expected
"""

_DATE_FIELD_SQL = (f"CASE WHEN list_position(header, 'Date') > 0 AND fields[list_position(header, 'Date')] "
                   f"NOT IN ({NULL_TOKENS_SQL}) THEN fields[list_position(header, 'Date')] END")
_TRIMMED_SQL = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"
_DAY_SQL = ("CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            "THEN TRY_CAST(TRY_STRPTIME({t}, '%Y-%m-%d') AS DATE) END")

UPLOAD_DATES_SQL = PARSED_UPLOAD_LINES_SQL + f"""
, x AS (SELECT upload_id, line_no, {_DATE_FIELD_SQL} AS date_text FROM d
        WHERE n_fields = n_expected AND list_contains(header, 'Date'))
SELECT upload_id, line_no, date_text, {_DAY_SQL.format(t=_TRIMMED_SQL.format('date_text'))} AS date,
       date_text IS NOT NULL AND {_DAY_SQL.format(t=_TRIMMED_SQL.format('date_text'))} IS NULL AS bad
FROM x
"""

_REQUIRED_SQL = "['Store', 'DayOfWeek', 'Promo', 'StateHoliday', 'SchoolHoliday', 'Year', 'Month', 'Day']"
_MISSING_SQL = ("list_filter(" + _REQUIRED_SQL + ", lambda r: NOT (list_contains(header, r) OR "
                "(r IN ('Year', 'Month', 'Day') AND list_contains(header, 'Date'))))")

UPLOAD_MISSING_COLUMNS_SQL = PARSED_UPLOAD_LINES_SQL + f"""
SELECT u.upload_id, h.header IS NOT NULL AS has_header,
       CASE WHEN h.header IS NULL THEN {_REQUIRED_SQL} ELSE {_MISSING_SQL} END AS missing,
       h.header IS NOT NULL AND len({_MISSING_SQL}) = 0 AS complete
FROM uploads u LEFT JOIN h USING (upload_id)
"""

_DERIVE_SQL = ("(list_contains(header, 'Date') AND NOT (list_contains(header, 'Year') AND "
               "list_contains(header, 'Month') AND list_contains(header, 'Day')))")

UPLOAD_VALIDATION_SQL = PARSED_UPLOAD_LINES_SQL + f"""
, f AS (SELECT upload_id, count(*) AS n_data_lines, count(*) FILTER (WHERE n_fields <> n_expected) AS n_malformed,
               count(*) FILTER (WHERE {_DERIVE_SQL} AND n_fields = n_expected AND {_DATE_FIELD_SQL} IS NOT NULL
                 AND {_DAY_SQL.format(t=_TRIMMED_SQL.format(_DATE_FIELD_SQL))} IS NULL) AS n_bad_dates
        FROM d GROUP BY upload_id),
j AS (SELECT u.upload_id, u.file_name, h.header, coalesce(f.n_data_lines, 0)::BIGINT AS n_data_lines,
             coalesce(f.n_malformed, 0)::BIGINT AS n_malformed, coalesce(f.n_bad_dates, 0)::BIGINT AS n_bad_dates
      FROM uploads u LEFT JOIN h USING (upload_id) LEFT JOIN f USING (upload_id)),
r AS (SELECT *, CASE WHEN header IS NULL THEN 'empty' WHEN n_malformed > 0 THEN 'malformed'
                     WHEN n_bad_dates > 0 THEN 'bad_date' WHEN len({_MISSING_SQL}) > 0 THEN 'missing_columns' END AS reason
      FROM j)
SELECT upload_id, file_name, n_data_lines, n_malformed, n_bad_dates,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason
FROM r
"""


def _field_sql(name: str) -> str:
    return (f"CASE WHEN list_position(header, '{name}') > 0 AND fields[list_position(header, '{name}')] "
            f"NOT IN ({NULL_TOKENS_SQL}) THEN fields[list_position(header, '{name}')] END")


def _int_sql(name: str) -> str:
    f = _field_sql(name)
    return (f"CASE WHEN regexp_full_match({f}, '-?[0-9]+(\\.0+)?') "
            f"THEN TRY_CAST(regexp_replace({f}, '\\.0+$', '') AS INTEGER) END")


def _input_sql(name: str) -> str:
    if name == "StateHoliday":
        code = ("CASE regexp_replace(" + _field_sql(name) + ", '^\\s+|\\s+$', '', 'g') "
                "WHEN '0' THEN 0 WHEN 'a' THEN 1 WHEN 'b' THEN 2 WHEN 'c' THEN 3 END")
        return f"CAST(coalesce({code}, 0) AS INTEGER) AS {name}"
    if name in U.DATE_PARTS:
        part = {"Year": "year", "Month": "month", "Day": "day"}[name]
        day = _DAY_SQL.format(t=_TRIMMED_SQL.format(_DATE_FIELD_SQL))
        return (f"CAST(coalesce(CASE WHEN {_DERIVE_SQL} THEN {part}({day}) ELSE {_int_sql(name)} END, 0) "
                f"AS INTEGER) AS {name}")
    return f"CAST(coalesce({_int_sql(name)}, 0) AS INTEGER) AS {name}"


UPLOAD_FEATURE_ROWS_SQL = ("WITH v AS (" + UPLOAD_VALIDATION_SQL + ") , " + PARSED_UPLOAD_LINES_SQL.strip()[5:]
                           + " SELECT d.upload_id, d.line_no, " + ", ".join(_input_sql(n) for n in SCORING_INPUTS)
                           + " FROM d JOIN v ON d.upload_id = v.upload_id AND v.status = 'accepted'")


def score_uploads_stream(spark: SparkSession, folder: str, source: str | None = None,
                         out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Score uploads as they land (the upload table read as a stream, or files arriving in
    ``source``), with the model loaded once; returns the scored rows written so far."""
    from shopcast.streaming.folders import read_stream, stream_path
    from shopcast.streaming.uploads import score_stream
    _, model = serving_run(spark, folder)
    base = scratch_path(spark, "score_uploads_stream")
    out, checkpoint = out or f"{base}/out", checkpoint or f"{base}/checkpoint"
    if source is None:
        stream = read_stream(spark, stream_path(folder, "uploads"), read_table(spark, folder, "uploads").schema)
    else:
        stream = read_stream(spark, source, spark.read.parquet(source).schema)
    query = score_stream(spark, stream, f"{folder.rstrip('/')}/upload_lines.parquet", model, out, checkpoint)
    query.awaitTermination()
    return spark.read.parquet(f"{out}/scored").select("upload_id", "line_no", *SCORING_INPUTS, "predicted_sales")

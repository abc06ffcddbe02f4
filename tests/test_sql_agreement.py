"""Each query with a SQL statement of its result agrees with DuckDB on the same tables."""

import math
import os

import duckdb
import pytest

from shopcast.plans import batch, extract, monitoring, runlog, serving, watching

CASES = [
    (extract.calendar_features, extract.CALENDAR_FEATURES_SQL),
    (extract.holiday_codes, extract.HOLIDAY_CODES_SQL),
    (extract.zero_filled_days, extract.ZERO_FILLED_DAYS_SQL),
    (extract.category_levels, extract.CATEGORY_LEVELS_SQL),
    (extract.scoring_features, extract.SCORING_FEATURES_SQL),
    (extract.extract_null_profile, extract.EXTRACT_NULL_PROFILE_SQL),
    (extract.store_day_versions, extract.STORE_DAY_VERSIONS_SQL),
    (extract.store_day_gaps, extract.STORE_DAY_GAPS_SQL),
    (extract.weekday_mismatches, extract.WEEKDAY_MISMATCHES_SQL),
    (extract.holdout_split, extract.HOLDOUT_SPLIT_SQL),
    (extract.holdout_boundary, extract.HOLDOUT_BOUNDARY_SQL),
    (extract.baseline_mean_rmspe, extract.BASELINE_MEAN_RMSPE_SQL),
    (serving.request_records, serving.REQUEST_RECORDS_SQL),
    (serving.request_retries, serving.REQUEST_RETRIES_SQL),
    (serving.daily_request_volume, serving.DAILY_REQUEST_VOLUME_SQL),
    (serving.request_error_counts, serving.REQUEST_ERROR_COUNTS_SQL),
    (serving.request_calendar_mismatches, serving.REQUEST_CALENDAR_MISMATCHES_SQL),
    (serving.request_latency_by_day, serving.REQUEST_LATENCY_BY_DAY_SQL),
    (runlog.rmspe_by_run_and_store, runlog.RMSPE_BY_RUN_AND_STORE_SQL),
    (runlog.run_history, runlog.RUN_HISTORY_SQL),
    (runlog.best_run, runlog.BEST_RUN_SQL),
    (runlog.run_params_long, runlog.RUN_PARAMS_LONG_SQL),
    (runlog.run_metric_trend, runlog.RUN_METRIC_TREND_SQL),
    (monitoring.drift_column_kinds, monitoring.DRIFT_COLUMN_KINDS_SQL),
    (monitoring.drift_distributions, monitoring.DRIFT_DISTRIBUTIONS_SQL),
    (monitoring.drift_ks, monitoring.DRIFT_KS_SQL),
    (monitoring.drift_wasserstein, monitoring.DRIFT_WASSERSTEIN_SQL),
    (monitoring.drift_jensen_shannon, monitoring.DRIFT_JENSEN_SHANNON_SQL),
    (batch.csv_cells, batch.CSV_CELLS_SQL),
    (batch.upload_rejects, batch.UPLOAD_REJECTS_SQL),
    (batch.upload_dates, batch.UPLOAD_DATES_SQL),
    (batch.upload_missing_columns, batch.UPLOAD_MISSING_COLUMNS_SQL),
    (batch.upload_validation, batch.UPLOAD_VALIDATION_SQL),
    (batch.upload_feature_rows, batch.UPLOAD_FEATURE_ROWS_SQL),
    (watching.landing_folder_state, watching.LANDING_FOLDER_STATE_SQL),
    (watching.listing_sequence_check, watching.LISTING_SEQUENCE_CHECK_SQL),
    (watching.watch_event_report, watching.WATCH_EVENT_REPORT_SQL),
    (watching.landing_arrivals_stream, watching.LANDING_ARRIVALS_SQL),
    (watching.landing_new_files, watching.LANDING_NEW_FILES_SQL),
    (watching.landing_changes_stream, watching.LANDING_CHANGES_SQL),
    (watching.watch_event_stream, watching.WATCH_EVENT_REPORT_SQL),
]

FOLDERS = ["sf0.001", "odd"]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
    yield folder, con
    con.close()


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, tables, query, sql):
    folder, con = tables
    got = _rows(query(spark, folder).collect())
    expected = _rows(con.sql(sql).fetchall())
    assert got == expected

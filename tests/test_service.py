"""Running jobs: the scoring service and the folder watcher across stops and restarts."""

import datetime as dt
import json
import os

import pytest

from shopcast.operators import model as M
from shopcast.plans import serving, training, watching

AT = dt.datetime(2024, 2, 1, 12)
FIELDS = ["Store", "DayOfWeek", "Promo", "StateHoliday", "SchoolHoliday", "Year", "Month", "Day"]


@pytest.fixture(scope="module")
def run(spark):
    """A small model of made-up sales."""
    days = [(s, dt.date(2023, 1, 1) + dt.timedelta(d), 100 * s + d % 7, d % 2, "0", 0) for s in (1, 2, 3) for d in range(60)]
    table = spark.createDataFrame(days, "Store int, Date date, Sales bigint, Promo int, StateHoliday string, SchoolHoliday int")
    return training.train(spark, table, settings=training.TreeSettings(3, 3))


def body(store, **extra):
    return json.dumps(dict(zip(FIELDS, [store, 2, 1, 0, 0, 2024, 2, 1])) | extra)


def expected_sales(spark, model, stores):
    rows = spark.createDataFrame([(s, 2, 1, 0, 0, 2024, 2, 1) for s in stores], ", ".join(f"{f} int" for f in FIELDS))
    return [r.predicted_sales for r in M.predict(model, rows).collect()]


def test_service_does_not_start_without_a_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        serving.scoring_service(spark, str(tmp_path), f"{tmp_path}/out", "0" * 32)


def test_watching_starts_at_the_same_listing_after_old_ones_are_gone(spark, tmp_path):
    schema = "listing_seq bigint, listed_at timestamp, path string, is_dir boolean, mtime_ms bigint, size_bytes bigint"

    def deliver(seq, *names):
        rows = [(seq, AT, f"{watching.W.LANDING_FOLDER}/{n}", False, 1, 1) for n in names]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/feed{seq}/part")

    places = {"out": f"{tmp_path}/out", "checkpoint": f"{tmp_path}/checkpoint"}
    deliver(1, "old")
    assert watching.landing_new_files(spark, "", source=f"{tmp_path}/feed1/*", **places).count() == 0
    deliver(2, "old", "new")  # the first listing is gone, and this one is now the oldest
    found = watching.landing_new_files(spark, "", source=f"{tmp_path}/feed2/*", **places).collect()
    assert [(os.path.basename(r.path), r.first_seq) for r in found] == [("new", 2)]

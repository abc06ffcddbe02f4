"""Forecasts, missed answers, retraining and small-sample alerts on small made-up tables."""

import datetime as dt
import itertools
import json
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shopcast.functions.stats import exact_ks_tail
from shopcast.operators import model as M
from shopcast.operators import runs
from shopcast.plans import extract, monitoring, serving, training

FIELDS = ["Store", "DayOfWeek", "Promo", "StateHoliday", "SchoolHoliday", "Year", "Month", "Day"]
SMALL = training.TreeSettings(3, 3)
DAYS = "Store int, Date date, Sales bigint, Promo int, StateHoliday string, SchoolHoliday int"


def made_up_days(first="2023-03-01", n=400, stores=(1, 2)):
    start = dt.date.fromisoformat(first)
    return [(s, start + dt.timedelta(d), 100 * s + 60 * (d % 2) + 1, d % 2, " a" if d % 9 == 0 else "0", None if d % 5 else 1)
            for s in stores for d in range(n)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two stores, the second of which closed early; requests with copies, retries and refusals."""
    path = str(tmp_path_factory.mktemp("jobs"))
    days = made_up_days() + made_up_days(n=100, stores=(3,)) + made_up_days(n=1)
    spark.createDataFrame(days, DAYS).write.parquet(f"{path}/store_days.parquet")
    at = [dt.datetime(2024, 3, 1) + dt.timedelta(hours=h) for h in range(20)]

    def body(store, day, **extra):
        return json.dumps(dict(zip(FIELDS, [store, 4, 1, 0, 0, 2024, 3, day])) | extra)

    requests = [(1, at[0], "a", body(1, 1)), (1, at[0], "a", body(1, 1)), (1, at[1], "a", body(1, 1)),
                (2, at[2], "a", body(2, 1)), (3, at[3], "b", "{"), (4, at[4], None, body(1, 1)), (4, at[5], None, body(2, 2)),
                (5, at[6], "a", body(9, 31)), (6, at[7], "a", body(1, 8)), (7, at[8], "b", body(1, 40))]
    spark.createDataFrame(requests, "request_id bigint, received_at timestamp, client string, body string").write.parquet(
        f"{path}/score_requests.parquet")
    answers = [(1, at[0], at[9]), (1, at[0], at[10]), (2, at[3], at[9]), (99, at[0], at[9]), (6, at[7], at[9])]
    spark.createDataFrame(answers, "request_id bigint, received_at timestamp, answered_at timestamp").write.parquet(
        f"{path}/score_answers.parquet")
    return path


@pytest.fixture(scope="module")
def run(spark, folder):
    return training.train(spark, spark.read.parquet(f"{folder}/store_days.parquet"), settings=SMALL)


@pytest.fixture
def served(spark, folder, run):
    """The small model answers all scoring jobs on the folder."""
    runs.record_served(spark, f"{folder}/store_days.parquet", run.run_id)


def predictions(spark, model, records):
    rows = spark.createDataFrame([(i, *r) for i, r in enumerate(records)], "i int, " + ", ".join(f"{f} int" for f in FIELDS))
    return [r.predicted_sales for r in sorted(M.predict(model, rows).collect())]


def test_answers_of_requests(spark, folder, run):
    found = {(r.request_id, r.received_at.hour): r for r in serving.score_requests(spark, folder, run.run_id).collect()}
    assert len(found) == 9
    one, two = predictions(spark, run.model, [(s, 4, 1, 0, 0, 2024, 3, 1) for s in (1, 2)])
    assert (found[1, 0].store_id, found[1, 0].predicted_sales, found[1, 0].error) == (1, one, None)
    assert found[2, 2].predicted_sales == two
    assert (found[3, 3].valid, found[3, 3].store_id, found[3, 3].error) == (False, None, "body is not a JSON object")


def test_two_models_side_by_side(spark, folder, run):
    other = training.train(spark, spark.read.parquet(f"{folder}/store_days.parquet"), settings=training.TreeSettings(1, 1))
    rows = serving.compare_models_on_requests(spark, folder, run.run_id, other.run_id).collect()
    assert len(rows) == 8
    row = next(r for r in rows if r.request_id == 2)
    record = [(2, 4, 1, 0, 0, 2024, 3, 1)]
    assert [row.served_sales, row.challenger_sales] == predictions(spark, run.model, record) + predictions(spark, other.model, record)


def test_latest_forecasts_and_their_errors(spark, folder, run):
    forecasts = serving.latest_forecasts(spark, folder, run.run_id)
    found = {(r.Store, str(r.forecast_date)): (r.n_requests, r.request_id, r.requested_at.hour) for r in forecasts.collect()}
    assert found == {(1, "2024-03-01"): (3, 4, 4), (2, "2024-03-01"): (1, 2, 2), (2, "2024-03-02"): (1, 4, 5),
                     (9, "2024-03-31"): (1, 5, 6), (1, "2024-03-08"): (1, 6, 7)}
    sales = [(1, dt.date(2024, 3, 1), 100), (1, dt.date(2024, 3, 1), None), (2, dt.date(2024, 3, 2), -50), (5, dt.date(2024, 3, 8), 9)]
    errors = serving.forecast_errors(forecasts, spark.createDataFrame(sales, "Store int, Date date, Sales bigint")).collect()
    p = {(r.Store, r.forecast_date.day): r.predicted_sales for r in forecasts.collect()}
    assert len(errors) == 1 and str(errors[0].week_start) == "2024-02-26"
    assert tuple(errors[0])[1:5] == (3, 3, 2, 50)
    assert errors[0].predicted_sales == pytest.approx(2 * p[1, 1] + p[2, 2])
    assert errors[0].rmspe == pytest.approx(((((100 - p[1, 1]) / 100) ** 2 + ((-50 - p[2, 2]) / -50) ** 2) / 2) ** 0.5)


def test_missed_requests_are_answered_once(spark, folder, run, tmp_path):
    log = f"{tmp_path}/answers"
    found = {r.request_id: r for r in serving.answer_missed_requests(spark, folder, log, run.run_id).collect()}
    assert found.keys() == {2, 3, 4, 5, 7}
    assert (found[4].received_at.hour, found[4].n_attempts, found[4].store_id) == (5, 2, 2)
    assert (found[3].valid, found[3].predicted_sales, found[3].error) == (False, None, "body is not a JSON object")
    assert found[7].predicted_sales == predictions(spark, run.model, [(1, 4, 1, 0, 0, 2024, 3, 40)])[0]
    assert spark.read.parquet(log).count() == 10
    assert serving.answer_missed_requests(spark, folder, log, run.run_id).count() == 0


def test_forecast_of_coming_weeks(spark, folder, run):
    rows = {(r.Store, r.Date): r for r in serving.forecast_coming_weeks(spark, folder, run_id=run.run_id).collect()}
    last = dt.date(2023, 3, 1) + dt.timedelta(399)
    assert rows.keys() == {(s, last + dt.timedelta(d)) for s in (1, 2, 3) for d in range(1, 43)}
    known = {(s, d): (p, "a" in h, k or 0) for s, d, _, p, h, k in made_up_days() + made_up_days(n=100, stores=(3,))}
    for (store, day), r in rows.items():
        promo, _, school = known.get((store, day - dt.timedelta(364)), (0, 0, 0))
        holiday = known.get((store, day.replace(year=day.year - 1)), (0, 0, 0))[1]
        assert (r.DayOfWeek, r.Promo, r.StateHoliday, r.SchoolHoliday) == (day.weekday(), promo, int(holiday), school)
    some = list(rows.values())[:20]
    records = [(r.Store, r.DayOfWeek, r.Promo, r.StateHoliday, r.SchoolHoliday, r.Date.year, r.Date.month, r.Date.day) for r in some]
    assert [r.predicted_sales for r in some] == predictions(spark, run.model, records)


def test_training_runs_again_only_for_other_rows_or_settings(spark, tmp_path):
    days = spark.createDataFrame(made_up_days(n=40), DAYS)
    path, served = f"{tmp_path}/days", []

    def call(table, settings=SMALL):
        table.write.mode("overwrite").parquet(path)
        served.append(training.train_on_change(spark, path, settings, f"change {tmp_path}"))

    call(days)
    call(days.sort("Sales").repartition(3))
    assert served == [(served[0][0], True), (served[0][0], False)]
    call(days.union(days))
    call(days.withColumn("SchoolHoliday", F.coalesce("SchoolHoliday", F.lit(0))))
    call(days.select("Store", "Date", "Sales", F.col("SchoolHoliday").alias("Promo"), "StateHoliday", F.col("Promo").alias("SchoolHoliday")))
    call(days, training.TreeSettings(2, 3))
    assert [trained for _, trained in served[2:]] == [True] * 4
    call(days)
    assert served[-1] == (served[0][0], False)


def test_tuning_chooses_by_validation_days_alone(spark, tmp_path):
    rows = made_up_days(n=100)
    first_held = sorted(rows, key=lambda r: (r[1], r[0]))[160][1]
    choices = [training.TreeSettings(1, 1), training.TreeSettings(4, 3), training.TreeSettings(4, 4)]
    results = []
    for name, factor in (("a", 1), ("b", 7)):
        table = [(s, d, y * (factor if d > first_held else 1), *rest) for s, d, y, *rest in rows]
        spark.createDataFrame(table, DAYS).write.parquet(f"{tmp_path}/{name}/store_days.parquet")
        results.append(training.tune_scoring_model(spark, f"{tmp_path}/{name}", choices, f"tune {tmp_path}{name}").collect())
    a, b = results
    assert [(r.n_fit, r.n_valid) for r in a] == [(128, 32)] * 3
    assert [(r.valid_rmspe, r.chosen) for r in a] == [(r.valid_rmspe, r.chosen) for r in b]
    best = next(r for r in a if r.chosen)
    assert best.valid_rmspe == min(r.valid_rmspe for r in a) and [r.holdout_rmspe is None for r in a].count(False) == 1
    logged = runs.read_log(spark).where(F.col("experiment") == f"tune {tmp_path}a")
    assert logged.count() == 3
    saved = logged.where("model_path is not null").first()
    assert training.load_model(spark, saved.model_path).stages[-1].getNumTrees == best.n_estimators


def test_missing_inputs_inform_the_forecast(spark):
    """Made-up stores with even numbers leave Promo blank while a promotion runs."""
    rows = [(s, d, 100 + 100 * (i % 2), None if i % 2 and s % 2 == 0 else i % 2, "0", 0)
            for s in range(1, 5) for i, d in enumerate(dt.date(2023, 1, 1) + dt.timedelta(7 * k) for k in range(60))]
    days = spark.createDataFrame(rows, DAYS)
    held = F.col("Date") >= "2023-12-01"
    found = training.train_with_blanks(spark, days.where(~held), days.where(held), ["Promo"], training.TreeSettings(10, 3)).collect()
    even = [r for r in found if r.Store % 2 == 0]
    error, zero_fill = (sum(abs(r.Sales - r[c]) for r in even) for c in ("predicted_sales", "zero_fill_sales"))
    assert len(found) == days.where(held).count() and error < zero_fill / 2


def plain_ks(a, b):
    points = sorted({*a, *b})
    return max(abs(Fraction(sum(x <= p for x in a), len(a)) - Fraction(sum(x <= p for x in b), len(b))) for p in points)


@pytest.mark.parametrize(("n", "m"), [(3, 3), (1, 4), (5, 4), (2, 7)])
def test_exact_tail_counts_all_ways_to_mix_the_ranks(n, m):
    gaps = [plain_ks(a, [r for r in range(n + m) if r not in a]) for a in itertools.combinations(range(n + m), n)]
    for gap in {*gaps, Fraction(0)}:
        want = Fraction(sum(g >= gap for g in gaps), len(gaps))
        assert exact_ks_tail(n, m, int(gap * n * m)) == exact_ks_tail(m, n, int(gap * n * m)) == pytest.approx(float(want))


def test_large_samples_meet_the_asymptotic_tail(monkeypatch):
    exact = exact_ks_tail(1500, 1500, 60 * 1500)
    monkeypatch.setattr("shopcast.functions.stats.EXACT_STEPS", 0)
    assert exact_ks_tail(1500, 1500, 60 * 1500) == pytest.approx(exact, rel=0.05)


def test_alerts_for_shifted_stores(spark, tmp_path):
    last = dt.date(2023, 12, 31)
    rows = [(s, last - dt.timedelta(d), 100 + d + (500 if s == 2 and d < 28 else 0)) for s in (1, 2) for d in (*range(28), *range(364, 392))]
    rows = [(s, d, y if d.day % 9 else None) for s, d, y in rows] + [(3, last, 5), (1, last, 100), (4, last, None), (1, last - dt.timedelta(200), 0)]
    spark.createDataFrame(rows, "Store int, Date date, Sales bigint").write.parquet(f"{tmp_path}/store_days.parquet")
    found = {r.Store: r for r in monitoring.store_sales_shift_alerts(spark, str(tmp_path)).collect()}
    for store in (1, 2):
        sides = [[y for s, d, y in rows if s == store and y is not None and low <= (last - d).days <= low + 27] for low in (364, 0)]
        assert (found[store].n_baseline, found[store].n_current) == tuple(map(len, sides))
        assert found[store].statistic == pytest.approx(float(plain_ks(*sides)))
    assert [found[s].alert for s in (2, 3, 4)] == [True, None, None] and found[3].p_value is None


def test_answers_as_json_and_as_a_stream(spark, folder, served):
    scored = serving.score_requests(spark, folder).collect()
    lines = {(r.request_id, r.received_at): json.loads(r.answer) for r in serving.prediction_json_lines(spark, folder).collect()}
    assert lines == {(r.request_id, r.received_at): {"store_id": r.store_id, "predicted_sales": r.predicted_sales}
                     for r in scored if r.valid}
    streamed = serving.score_requests_stream(spark, folder).select(*scored[0].__fields__).collect()
    assert sorted(map(str, streamed)) == sorted(map(str, scored))


def test_live_drift_as_a_stream_equals_the_batch_report(spark, folder):
    batch = monitoring.drift_live_vs_training(spark, folder)
    assert sorted(map(str, monitoring.drift_stream_vs_training(spark, folder).select(batch.columns).collect())) == sorted(
        map(str, batch.collect()))


def test_errors_by_store_segment_and_trees(spark, folder, run, served):
    """The summaries agree with the predictions of every holdout row."""
    rows = M.predict(run.model, training.sales_label(run.holdout)).collect()

    def rmspe(some):
        parts = [((r.Sales - r.predicted_sales) / r.Sales) ** 2 for r in some if r.Sales]
        return pytest.approx((sum(parts) / len(parts)) ** 0.5)

    for r in training.rmspe_by_store(spark, folder).collect():
        some = [x for x in rows if x.Store == r.Store]
        assert (r.holdout_days, r.actual_sales, r.rmspe) == (len(some), sum(x.Sales for x in some), rmspe(some))
    segments = {(r.segment, r.value): r for r in training.rmspe_by_segment(spark, folder).collect()}
    for promo in (0, 1):
        assert segments["Promo", promo].rmspe == rmspe([x for x in rows if x.Promo == promo])
    assert sum(r.holdout_days for (s, _), r in segments.items() if s == "Month") == len(rows)
    curve = {r.n_trees: r.holdout_rmspe for r in training.tree_count_curve(spark, folder).collect()}
    assert sorted(curve) == [1, 2, 3] and curve[3] == rmspe(rows)


def test_logged_run_has_the_settings_used(spark, run):
    row = runs.flat_run(run.log_row).first()
    assert (row.n_estimators, row.max_depth, row.learning_rate, row.seed, row.status) == (3, 3, 0.1, 42, "FINISHED")
    assert row.val_rmspe == run.val_rmspe and row.train_rows == run.n_train
    assert runs.read_log(spark).where(F.col("run_id") == run.run_id).count() == 1


def test_written_drift_report(spark, tmp_path):
    days = [(1, dt.date(year, 1, d), y, "0") for year, y in ((2022, 5), (2023, 900)) for d in range(1, 31)]
    spark.createDataFrame(days, "Store int, Date date, Sales bigint, StateHoliday string").write.parquet(f"{tmp_path}/store_days.parquet")
    found = monitoring.drift_report(spark, str(tmp_path), f"{tmp_path}/report").first()
    assert (found.n_columns, found.n_drifted) == (3, 1)
    columns = {r.column_name: r.drifted for r in spark.read.parquet(f"{tmp_path}/report/columns").collect() if r.kind != "skipped"}
    assert columns == {"Store": False, "Sales": True, "StateHoliday": False}
    sales = spark.read.parquet(f"{tmp_path}/report/distributions").where("column_name = 'Sales'").collect()
    assert {(r.value, r.n_baseline, r.n_current) for r in sales} == {("5", 30, 0), ("900", 0, 30)}


def test_training_features_of_all_rows(spark, tmp_path):
    days = [(1, dt.date(2024, 2, 29), 5, None), (2, None, None, "a"), (3, dt.date(2024, 3, 3), 7, "b")]
    spark.createDataFrame(days, "Store int, Date date, Sales bigint, StateHoliday string").write.parquet(f"{tmp_path}/store_days.parquet")
    rows = {r.Store: r.asDict() for r in extract.training_features(spark, str(tmp_path)).collect()}
    parts = ("Year", "Month", "Day", "DayOfWeek", "StateHoliday_a", "StateHoliday_b", "Sales")
    assert [tuple(rows[s][p] for p in parts) for s in (1, 2, 3)] == [
        (2024, 2, 29, 3, 0, 0, 5), (0, 0, 0, 0, 1, 0, 0), (2024, 3, 3, 6, 0, 1, 7)]


def test_reexports_replace_earlier_copies_and_all_versions_count(spark, tmp_path):
    root, day = f"{tmp_path}/curated", dt.date(2024, 1, 1)
    for load, sales in enumerate(([10, 10], [20], [30], [10])):
        rows = [(1, day, s) for s in sales] + ([(2, day, 5)] if load == 0 else [])
        spark.createDataFrame(rows, "Store int, Date date, Sales bigint").coalesce(1).write.parquet(f"{tmp_path}/{load}/store_days.parquet")
        found = {r.Store: r for r in extract.merge_store_day_reexports(spark, f"{tmp_path}/{load}", root).collect()}
    assert (found[1].Sales, found[1].n_copies, found[1].n_versions, found[1].load_no) == (10, 5, 3, 4)
    assert (found[2].Sales, found[2].n_copies, found[2].n_versions, found[2].load_no) == (5, 1, 1, 1)

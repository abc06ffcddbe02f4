"""Training, saved models and scoring on small made-up extracts built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.operators import model as M
from shopcast.operators import split
from shopcast.operators.metrics import rmspe_table
from shopcast.plans import serving, training
from shopcast.plans.training import TreeSettings
from shopcast.sources import files


def test_onehot_features_leave_out_target_and_label(spark):
    rows = [(s, 1, dt.date(2023, 1, 1) + dt.timedelta(days=d), 100 * s + 7 * d, 5, 1, d % 2,
             ["0", "a", "b"][d % 3], 0) for s in (1, 2) for d in range(30)]
    df = spark.createDataFrame(rows, "Store int, DayOfWeek int, Date date, Sales bigint, Customers bigint, "
                                     "Open int, Promo int, StateHoliday string, SchoolHoliday int")
    model = M.onehot_pipeline(exclude=["Sales", "Customers"], n_trees=3, max_depth=3).fit(M.with_label(df))
    names = model.stages[0].feature_names()
    assert not {"Sales", "Customers", "_label", "Date"} & set(names)
    assert {"Store", "Year", "Month", "Day", "DayOfWeek", "Promo"} <= set(names)
    scored = M.predict(model, df.drop("Sales")).collect()
    assert len(scored) == len(rows) and all(r["predicted_sales"] is not None for r in scored)


SMALL = TreeSettings(n_trees=3, max_depth=3)


def small_extract(spark, levels: int = 3):
    """Made-up days of two stores; ``levels`` different holiday texts."""
    rows = [(s, dt.date(2020, 1, 1) + dt.timedelta(days=d), 100 * s + 50 * (d % 2) + 1, d % 2, f"h{d % levels}")
            for s in (1, 2) for d in range(max(60, levels))]
    return spark.createDataFrame(rows, "Store int, Date date, Sales bigint, Promo int, StateHoliday string")


def test_training_from_csv_without_usual_columns(spark, tmp_path):
    small_extract(spark).coalesce(1).write.option("header", True).csv(f"{tmp_path}/days.csv")
    answers = training.train_from_file(spark, f"{tmp_path}/days.csv", SMALL).collect()
    assert len(answers) == 24 and min(r["Date"] for r in answers) == dt.date(2020, 2, 18)
    errors = [abs(r["Sales"] - r["predicted_sales"]) for r in answers]
    assert sum(errors) / len(errors) < 20


def test_many_levels_train_and_a_saved_model_predicts_the_same(spark):
    df = small_extract(spark, levels=1200)
    run = training.train(spark, df, "onehot", SMALL)
    assert len(run.model.stages[0].feature_names()) > 900
    again = training.load_model(spark, run.run_id)
    key = ["Store", "Date", "predicted_sales"]
    assert (M.predict(run.model, run.holdout).select(key).sort(key).collect()
            == M.predict(again, run.holdout).select(key).sort(key).collect())


def test_scoring_refuses_to_start_without_its_model(spark, data_root):
    with pytest.raises(FileNotFoundError):
        serving.score_requests(spark, f"{data_root}/sf0.001", run_id="0" * 32)
    with pytest.raises(ValueError, match="Sales"):
        training.train(spark, small_extract(spark).drop("Sales"), "onehot", SMALL)


def test_rmspe_leaves_out_zero_sales(spark):
    df = spark.createDataFrame([(100, 110.0), (200, 180.0), (0, 5.0), (50, 50.0)], "Sales bigint, prediction double")
    row = rmspe_table(df).first()
    assert row["n_scored"] == 3 and round(row["rmspe"], 6) == 0.08165
    assert tuple(rmspe_table(df.where("Sales = 0")).first()) == (0, None)


@pytest.mark.parametrize("n,holdout", [(10, 2), (11, 3), (2, 1)])
def test_holdout_sizes(n, holdout):
    assert split.holdout_size(n) == holdout


def test_tables_with_a_dot_in_a_name_are_split(spark):
    rows = spark.range(20).selectExpr("date_add(date'2024-01-01', int(id)) as Date", "id as `Price.1`")
    assert split.newest_split(rows, rows.columns, 0.2)[1:] == (20, 16)


def test_one_row_cannot_be_split():
    with pytest.raises(split.EmptySplitError):
        split.holdout_size(1)


def test_csv_lines_and_values_that_do_not_fit_fail(spark, tmp_path):
    for name, text in (("long", "a,b\n1,2\n1,2,3\n"), ("text", "a,b\n1,x\n")):
        (tmp_path / f"{name}.csv").write_text(text)
    with pytest.raises(Exception, match="(?i)malformed"):
        files.load_training_file(spark, f"{tmp_path}/long.csv").collect()
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())])
    with pytest.raises(Exception, match="another type"):
        files.load_training_file(spark, f"{tmp_path}/text.csv", schema).collect()


@pytest.mark.parametrize("test_size", [1, 2, 3, 5, 6, 0.2])
def test_split_by_day_agrees_with_the_full_order(spark, test_size):
    """Days with several rows, repeated rows and a null day, which comes first."""
    days = [None, "2020-01-01", "2020-01-02", "2020-01-02", "2020-01-02", "2020-01-03", "2020-01-03"]
    df = spark.createDataFrame([(d, s) for d, s in zip(days, [1, 2, 3, None, 3, 4, 5])], "Date string, Store int")
    df = df.withColumn("Date", F.col("Date").cast("date"))
    full, *sizes = split.time_split(df, ["Date", "Store"], test_size)
    quick, *quick_sizes = split.newest_split(df, ["Date", "Store"], test_size)
    assert quick_sizes == sizes
    assert sorted(map(str, quick.collect())) == sorted(map(str, full.drop("row_pos").collect()))


def test_retraining_serves_the_better_model(spark, tmp_path):
    small_extract(spark).withColumn("SchoolHoliday", F.lit(0)).write.parquet(f"{tmp_path}/store_days.parquet")
    days = spark.read.parquet(f"{tmp_path}/store_days.parquet")
    poor = training.train(spark, days.withColumn("Sales", F.col("Sales") * 9), "ordinal8", SMALL).run_id
    first = training.retrain_and_promote(spark, str(tmp_path), poor, SMALL).first()
    assert first["promoted"] and first["candidate_rmspe"] < first["served_rmspe"] and first["n_holdout"] == 24
    winner, _ = training.serving_run(spark, str(tmp_path))
    assert winner != poor
    assert not training.retrain_and_promote(spark, str(tmp_path), winner, SMALL).first()["promoted"]  # a tie
    assert training.serving_run(spark, str(tmp_path))[0] == winner


def test_backtest_trains_on_earlier_days_alone(spark, tmp_path):
    days = small_extract(spark, levels=200).withColumn("SchoolHoliday", F.lit(0))
    days = days.withColumn("StateHoliday", F.lit("0"))
    days.write.parquet(f"{tmp_path}/a/store_days.parquet")
    days.withColumn("Sales", F.when(F.col("Date") < "2020-04-01", F.col("Sales")).otherwise(0)).write.parquet(
        f"{tmp_path}/b/store_days.parquet")
    a, b = (training.rolling_backtest(spark, f"{tmp_path}/{x}", 2020, SMALL).sort("quarter_start").collect() for x in "ab")
    assert [(str(r["quarter_start"]), r["n_train"], r["n_test"]) for r in a] == [
        ("2020-04-01", 182, 182), ("2020-07-01", 364, 36)]
    assert a[0]["rmspe"] < a[0]["mean_rmspe"] and b[0]["n_scored"] == 0 and b[0]["rmspe"] is None


def test_days_of_one_file_are_scored_by_many_tasks(spark, tmp_path):
    days = small_extract(spark, levels=400).withColumn("SchoolHoliday", F.lit(0))
    days.coalesce(1).write.parquet(f"{tmp_path}/store_days.parquet")
    run = training.train(spark, spark.read.parquet(f"{tmp_path}/store_days.parquet"), "ordinal8", SMALL)
    scored = training.holdout_answers(run)
    by_task = [r["count"] for r in scored.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(by_task) == run.n_rows - run.n_train and max(by_task) <= sum(by_task) / 4


def test_trees_on_groups_of_alike_rows_equal_trees_on_all_rows(spark):
    days = small_extract(spark).withColumn("SchoolHoliday", F.lit(0))
    days = M.with_label(days.union(days).union(days.withColumn("Sales", F.col("Sales") * 3)))
    grouped = M.scoring_pipeline(n_trees=4, max_depth=4).fit(days)
    rows = M.ScoringInputs().transform(days)
    plain = M.boosted_trees(4, 4, label="_label").fit(rows)
    assert M.alike_rows(rows, "features", "_label").count() == 120
    expected = [r["prediction"] for r in plain.transform(rows).sort("Store", "Date", "Sales").collect()]
    found = [r["predicted_sales"] for r in M.predict(grouped, days).sort("Store", "Date", "Sales").collect()]
    assert found == pytest.approx(expected)


def test_trees_see_many_stores_as_ranges(spark, tmp_path):
    """5,000 stores with two rows each on one day: no more groups than ranges, and a saved model keeps them."""
    days = spark.range(10000).selectExpr("int(id % 5000) as Store", "date'2020-01-01' as Date", "id % 5000 as Sales",
                                         "0 as Promo", "'0' as StateHoliday", "0 as SchoolHoliday")
    rows = M.ScoringInputs().transform(M.with_label(days)).select("features", "_label")
    groups = M.alike_rows(M.learn_ranges(rows).transform(rows), "features", "_label").agg(F.count("*"), F.max("_weight")).first()
    assert groups[0] == M.MAX_BINS and groups[1] == 40
    model = M.scoring_pipeline(n_trees=20, max_depth=6).fit(M.with_label(days))
    model.write().save(f"{tmp_path}/model")
    for m in (model, M.load_pipeline(f"{tmp_path}/model")):
        scored = M.predict(m, days)
        assert scored.columns == [*days.columns, "predicted_sales"]
        assert scored.agg(F.max(F.abs(F.col("Sales") - F.col("predicted_sales")))).first()[0] < 400


def test_days_that_are_alike_to_the_trees_are_predicted_once(spark, monkeypatch):
    rows = [(store % 7, dt.date(2021, 1, 1) + dt.timedelta(days=store % 5), store % 3 or None, None if store % 4 else "a",
             0, 100 * store) for store in range(200)]
    days = spark.createDataFrame(rows, "Store int, Date date, Promo int, StateHoliday string, SchoolHoliday int, Sales bigint")
    model = M.scoring_pipeline(n_trees=3, max_depth=3).fit(M.with_label(days))
    want = sorted(M.predict(model, days).collect(), key=repr)
    seen, trees = [], model.stages[-1]
    transform = trees.transform
    monkeypatch.setattr(trees, "transform", lambda df: seen.append(df.count()) or transform(df))
    for limit in (M.SENT_GROUPS, 1):  # sent to every task, and joined by a shuffle
        monkeypatch.setattr(M, "SENT_GROUPS", limit)
        found = M.predict_days(model, days)
        assert found.columns == [*days.columns, "predicted_sales"]
        assert sorted(found.collect(), key=repr) == want
    n_alike = len({(r[0], r[1], r[2] or 0, r[3]) for r in rows})
    assert seen == [n_alike, n_alike] and n_alike < 200

"""Training jobs: fit boosted trees on the daily extract, score the holdout, log the run.

A run splits the extract in time order (the newest 20% of rows validate), fits the feature
stages and the trees on the training side only, saves the fitted pipeline, scores the
holdout, and appends one row to the run log -- after the model is saved. A run that fails
is logged as FAILED with no model path, and the error is raised.

Scoring jobs use the latest finished run trained on the same rows with the same settings,
and train one when there is none, so a model is fitted once per state of the table and setting.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopcast.operators import model as M
from shopcast.operators import runs, split
from shopcast.operators.features import SCORING_INPUTS
from shopcast.operators.metrics import rmspe, scored_count, squared_pct_error
from shopcast.session import path_exists
from shopcast.sources.files import load_training_file
from shopcast.sources.tables import read_table, table_path
from shopcast.sources.workbooks import read_workbooks

EXPERIMENT = "store_sales_forecasting"
PRESETS = ("ordinal8", "onehot")


@dataclass
class TreeSettings:
    n_trees: int = M.N_TREES
    max_depth: int = M.MAX_DEPTH
    learning_rate: float = M.LEARNING_RATE
    seed: int = M.SEED

    def params(self) -> dict[str, object]:
        return {"n_estimators": self.n_trees, "max_depth": self.max_depth,
                "learning_rate": self.learning_rate, "seed": self.seed}

    def tree_args(self) -> dict[str, object]:
        return {"n_trees": self.n_trees, "max_depth": self.max_depth,
                "learning_rate": self.learning_rate, "seed": self.seed}


@dataclass
class TrainingRun:
    run_id: str
    model: PipelineModel
    holdout: DataFrame          # holdout rows of the split, as read
    n_rows: int
    n_train: int
    val_rmspe: float | None
    log_row: DataFrame          # the appended run row


def sales_label(df: DataFrame, target: str = "Sales") -> DataFrame:
    """The target with null as 0, as the features' zero fill treats it."""
    return df.withColumn(target, F.coalesce(F.col(target), F.lit(0).cast("bigint")))


def train(spark: SparkSession, df: DataFrame, preset: str = "ordinal8",
          settings: TreeSettings | None = None, experiment: str = EXPERIMENT,
          data_path: str | None = None, test_size: float = 0.2,
          order: list[str] | None = None, exclude: list[str] | None = None,
          target: str = "Sales") -> TrainingRun:
    """Split, fit on the training side, save, score the holdout and log the run."""
    if preset not in PRESETS:
        raise ValueError(f"preset must be one of {PRESETS}")
    if target not in df.columns:
        raise ValueError(f"the training table has no target column {target}")
    settings = settings or TreeSettings()
    order = order or split.row_order(df)
    run_id = runs.new_run_id()
    started = runs.utc_now()
    params = {"model_type": "boosted_trees", **settings.params(), "preset": preset,
              "data_path": data_path or "", "test_size": test_size, "data_digest": runs.table_digest(df)}
    try:
        # Without a day to count by, all rows have to be put in order.
        by_day = order[0] == "Date"
        labelled, n, n_train = (split.newest_split if by_day else split.time_split)(df, order, test_size)
        labelled = labelled.drop("row_pos")
        training = M.with_label(labelled.where(F.col("split") == "train").drop("split"), target)
        holdout = labelled.where(F.col("split") == "holdout").drop("split")
        pipeline = (M.scoring_pipeline(**settings.tree_args()) if preset == "ordinal8"
                    else M.onehot_pipeline(exclude=exclude, target=target, **settings.tree_args()))
        model = pipeline.fit(training)
        uri = save_model(spark, run_id, model)
        val = holdout_rmspe(model, holdout, target)
    except Exception:
        runs.append_run(spark, run_id, experiment, "FAILED", started, runs.utc_now(), params, {}, None)
        raise
    log_row = runs.append_run(spark, run_id, experiment, "FINISHED", started, runs.utc_now(), params,
                              {"val_rmspe": val, "train_rows": float(n_train)}, uri)
    return TrainingRun(run_id, model, holdout, n, n_train, val, log_row)


def save_model(spark: SparkSession, run_id: str, model: PipelineModel) -> str:
    """Save the model of a run; returns its ``runs:/`` address."""
    uri = runs.model_uri(run_id)
    model.write().save(runs.model_location(spark, uri))
    return uri


def holdout_rmspe(model: PipelineModel, holdout: DataFrame, target: str = "Sales") -> float | None:
    scored = M.predict_days(model, sales_label(holdout, target))
    return scored.agg(rmspe(F.col(target), F.col("predicted_sales"))).first()[0]


def load_model(spark: SparkSession, run_or_uri: str) -> PipelineModel:
    """Load a saved pipeline by run id, ``runs:/<run_id>/model`` or path; fail at once if absent."""
    path = runs.model_location(spark, run_or_uri)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no saved model at {path}")
    return PipelineModel.load(path)


def require_input(spark: SparkSession, path: str) -> None:
    if not path_exists(spark, path):
        raise FileNotFoundError(f"training input {path} does not exist")


def serving_run(spark: SparkSession, folder: str, settings: TreeSettings | None = None,
                experiment: str = EXPERIMENT, run_id: str | None = None) -> tuple[str, PipelineModel]:
    """The model of ``run_id``, or else the one recorded as served for the extract in ``folder``,
    or else the latest run's with ``settings``.

    ``settings`` asks for a model fitted with them, whichever is served. A model is trained first
    if none was fitted with them on the extract as it is now. A logged model that cannot be
    loaded is an error.
    """
    if run_id is not None:
        return run_id, load_model(spark, run_id)
    path = table_path(folder, "store_days")
    if settings is None and (served := runs.served_run(spark, path)):
        return served, load_model(spark, served)
    run_id, _ = train_on_change(spark, path, settings, experiment)
    return run_id, load_model(spark, run_id)


def train_on_change(spark: SparkSession, path: str, settings: TreeSettings | None = None,
                    experiment: str = EXPERIMENT) -> tuple[str, bool]:
    """The run trained on the rows now at ``path`` with ``settings``, and whether it was trained just now.

    Rows in another order or in other files are the same rows; one more, less or changed leads to
    a new run.
    """
    require_input(spark, path)
    days = spark.read.parquet(path)
    settings = settings or TreeSettings()
    wanted = {"model_type": "boosted_trees", **settings.params(), "preset": "ordinal8", "test_size": 0.2,
              "data_digest": runs.table_digest(days)}
    run_id = runs.find_run(spark, experiment, wanted)
    if run_id is not None:
        return run_id, False
    return train(spark, days, "ordinal8", settings, experiment, path).run_id, True


def train_scoring_run(spark: SparkSession, folder: str, settings: TreeSettings | None = None,
                      experiment: str = EXPERIMENT) -> TrainingRun:
    path = table_path(folder, "store_days")
    require_input(spark, path)
    return train(spark, spark.read.parquet(path), "ordinal8", settings, experiment, path)


def holdout_answers(run: TrainingRun) -> DataFrame:
    """The columns that name a day's row, Sales (null as 0) and the prediction of every holdout row."""
    scored = M.predict_days(run.model, sales_label(run.holdout))
    return scored.select(*[c for c in ("Store", "Date") if c in scored.columns], "Sales", "predicted_sales")


# --- queries -------------------------------------------------------------------------------

def train_scoring_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the model the scoring jobs serve (the eight scoring inputs) and return its holdout
    predictions; the model is saved and the run logged."""
    return holdout_answers(train_scoring_run(spark, folder))


def train_sales_model(spark: SparkSession, folder: str) -> DataFrame:
    """The full training job: every column but Sales and Customers as features, one-hot
    holidays learned on the training side, holdout predictions, saved model, logged run."""
    return train_from_file(spark, table_path(folder, "store_days"))


def train_from_file(spark: SparkSession, path: str, settings: TreeSettings | None = None) -> DataFrame:
    """The full training job on one file or folder: Parquet, workbooks or CSV, by its suffix."""
    require_input(spark, path)
    df = spark.read.parquet(path) if path.endswith(".parquet") else load_training_file(spark, path)
    run = train(spark, df, "onehot", settings, data_path=path, exclude=["Sales", "Customers"])
    return holdout_answers(run)


def train_on_table(spark: SparkSession, df: DataFrame, target: str, order: list[str],
                   settings: TreeSettings | None = None) -> DataFrame:
    """The full training job on any table: every column but ``target`` becomes a feature.

    The last fifth of the rows in ``order`` is held out; it is returned with its predictions.
    """
    run = train(spark, df, "onehot", settings, order=order, exclude=[], target=target)
    return M.predict_days(run.model, sales_label(run.holdout, target)).drop("split")


def train_sales_model_from_workbooks(spark: SparkSession, path: str,
                                     schema: StructType | None = None) -> DataFrame:
    """The full training job on a folder of .xlsx workbooks of the daily extract: every
    workbook's first sheet is read in parallel (typed by ``schema`` when given), then the
    job trains, saves and logs exactly as on the Parquet extract."""
    require_input(spark, path)
    df = read_workbooks(spark, path, schema)
    run = train(spark, df, "onehot", data_path=path, exclude=["Sales", "Customers"])
    return holdout_answers(run)


def log_training_run(spark: SparkSession, folder: str) -> DataFrame:
    """Train the scoring model as a new run and return the run row appended to the log."""
    run = train_scoring_run(spark, folder)
    return runs.flat_run(run.log_row)


def scored_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout rows of the serving model's split with their inputs, Sales (null as 0) and
    predictions."""
    _, model = serving_run(spark, folder)
    df = spark.read.parquet(table_path(folder, "store_days"))
    labelled, _, _ = split.newest_split(df)
    hold = sales_label(labelled.where(F.col("split") == "holdout"))
    stage = model.stages[0]
    inputs = stage.input_columns(hold)
    return M.predict_days(model, hold).select("Store", "Date", "Sales", "predicted_sales",
                                         *[c.alias(f"in_{k}") for k, c in inputs.items()])


def error_summary(df: DataFrame, *keys) -> DataFrame:
    y, p = F.col("Sales"), F.col("predicted_sales")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("holdout_days"),
        scored_count(y).alias("scored_days"),
        F.sum(y).cast("bigint").alias("actual_sales"),
        F.sum(p).alias("predicted_sales"),
        rmspe(y, p).alias("rmspe"))


def rmspe_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: holdout days, scored days, actual and predicted sales, and RMSPE."""
    return error_summary(scored_holdout(spark, folder), "Store")


SEGMENT_INPUTS = ["DayOfWeek", "Promo", "StateHoliday", "SchoolHoliday", "Month"]


def rmspe_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout error per value of each segment input; every segment covers the whole holdout.

    The segments are unpivoted into (segment, value) so one aggregate serves all of them.
    """
    scored = scored_holdout(spark, folder)
    pairs = F.array(*[F.struct(F.lit(s).alias("segment"), F.col(f"in_{s}").cast("int").alias("value"))
                      for s in SEGMENT_INPUTS])
    long = scored.select("Sales", "predicted_sales", F.inline(pairs))
    return error_summary(long, "segment", "value").select(
        "segment", "value", "holdout_days", "scored_days", "actual_sales", "predicted_sales", "rmspe")


def staged_rmspe(model: PipelineModel, holdout: DataFrame, label: str = "Sales") -> DataFrame:
    """Holdout RMSPE of the first k trees, for every k, in one pass over the holdout.

    Each tree predicts every row once; running sums of the weighted tree outputs give the
    ensemble of the first k trees, and the (k, row) errors are aggregated map-side into one
    small row per k.
    """
    features = model.stages[0].getOutputCol()
    gbt = model.stages[-1]
    df = PipelineModel(model.stages[:-1]).transform(M.spread(holdout))
    df = df.select(F.col(label).cast("double").alias("_y"), features)
    cols = []
    for i, (tree, w) in enumerate(zip(gbt.trees, gbt.treeWeights)):
        name = f"_t{i}"
        tree = tree.copy()
        tree.setFeaturesCol(features).setPredictionCol(name)
        df = tree.transform(df)
        cols.append(F.col(name) * F.lit(float(w)))
    sums = F.aggregate(F.array(*cols), F.array(F.lit(0.0)),
                       lambda found, x: F.concat(found, F.array(F.element_at(found, -1) + x)))
    prefix = F.slice(sums, 2, len(cols))
    long = df.select("_y", F.posexplode(prefix).alias("_k", "_p"))
    return (long.groupBy((F.col("_k") + 1).cast("int").alias("n_trees"))
            .agg(F.sqrt(F.avg(squared_pct_error(F.col("_y"), F.col("_p")))).alias("holdout_rmspe")))


def tree_count_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout RMSPE of the scoring model after each number of trees."""
    _, model = serving_run(spark, folder)
    df = spark.read.parquet(table_path(folder, "store_days"))
    labelled, _, _ = split.newest_split(df)
    hold = sales_label(labelled.where(F.col("split") == "holdout"))
    return staged_rmspe(model, hold)


def fit_scoring_model(rows: DataFrame, settings: TreeSettings | None = None) -> PipelineModel:
    """The scoring model fitted on all of ``rows``, neither saved nor logged."""
    return M.scoring_pipeline(**(settings or TreeSettings()).tree_args()).fit(M.with_label(rows))


def retrain_and_promote(spark: SparkSession, folder: str, served_id: str,
                        settings: TreeSettings | None = None) -> DataFrame:
    """Train a new scoring model and serve it if it beats the served one on the new holdout.

    Later scoring jobs on the extract use the winner. On equal errors, or if one is null, the
    served model stays.
    """
    served = load_model(spark, served_id)
    run = train_scoring_run(spark, folder, settings)
    both = M.predict(run.model, M.predict_days(served, sales_label(run.holdout), "served_sales"))
    y = F.col("Sales")
    result = both.agg(F.count(F.lit(1)).alias("n_holdout"), scored_count(y).alias("n_scored"),
                      rmspe(y, F.col("served_sales")).alias("served_rmspe"),
                      rmspe(y, F.col("predicted_sales")).alias("candidate_rmspe"))
    result = result.withColumn("promoted", F.coalesce(F.col("candidate_rmspe") < F.col("served_rmspe"), F.lit(False)))
    row = result.first()
    runs.record_served(spark, table_path(folder, "store_days"), run.run_id if row["promoted"] else served_id)
    return spark.createDataFrame([row], result.schema)


def tune_scoring_model(spark: SparkSession, folder: str, choices: list[TreeSettings] | None = None,
                       experiment: str = f"{EXPERIMENT}_tuning") -> DataFrame:
    """Choose the trees of the scoring model on the last fifth of the training days.

    Each setting is fitted on the other training days. The one with the lowest error is fitted
    anew on all training days, saved, and judged once on the holdout, which has no say before.
    Every setting gets a row in the run log. Ties go to fewer, then to shallower trees.
    """
    choices = choices or [TreeSettings(n, depth) for n in (100, 150) for depth in (6, 8)]
    labelled, _, _ = split.newest_split(read_table(spark, folder, "store_days"))
    labelled = labelled.withColumnRenamed("split", "part").persist()
    training = labelled.where("part = 'train'").drop("part")
    parts, n, n_fit = split.newest_split(training)
    parts = parts.persist()
    fitted, valid = (parts.where(F.col("split") == s).drop("split") for s in ("train", "holdout"))
    started = runs.utc_now()
    with ThreadPoolExecutor(len(choices)) as pool:
        errors = list(pool.map(lambda s: holdout_rmspe(fit_scoring_model(fitted, s), valid), choices))
    best = min(range(len(choices)), key=lambda i: (errors[i] is None, errors[i] or 0.0, choices[i].n_trees, choices[i].max_depth))
    model = fit_scoring_model(training, choices[best])
    final = holdout_rmspe(model, labelled.where("part = 'holdout'").drop("part"))
    rows = []
    for i, (settings, error) in enumerate(zip(choices, errors)):
        run_id, chosen = runs.new_run_id(), i == best
        uri = save_model(spark, run_id, model) if chosen else None
        runs.append_run(spark, run_id, experiment, "FINISHED", started, runs.utc_now(),
                        {"model_type": "boosted_trees", **settings.params(), "chosen": chosen},
                        {"valid_rmspe": error, "val_rmspe": final if chosen else None, "train_rows": float(n_fit)}, uri)
        rows.append((settings.n_trees, settings.max_depth, n_fit, n - n_fit, error, chosen, final if chosen else None))
    labelled.unpersist()
    parts.unpersist()
    return spark.createDataFrame(rows, "n_estimators int, max_depth int, n_fit bigint, n_valid bigint, valid_rmspe double, "
                                       "chosen boolean, holdout_rmspe double")


def train_with_blanks(spark: SparkSession, training: DataFrame, holdout: DataFrame, blanks: list[str],
                      settings: TreeSettings | None = None) -> DataFrame:
    """Holdout predictions of a scoring model that learns what a missing value in ``blanks`` means.

    ``zero_fill_sales`` beside them come from a model that takes the same values for 0. The first
    model is saved and logged.
    """
    settings = settings or TreeSettings()
    started, run_id = runs.utc_now(), runs.new_run_id()
    labelled = M.with_label(training).persist()
    with ThreadPoolExecutor(2) as pool:
        model, zero_fill = pool.map(lambda b: M.scoring_pipeline(b, **settings.tree_args()).fit(labelled), [blanks, []])
    labelled.unpersist()
    uri = save_model(spark, run_id, model)
    runs.append_run(spark, run_id, EXPERIMENT, "FINISHED", started, runs.utc_now(),
                    {"model_type": "boosted_trees", **settings.params(), "preset": "ordinal8", "blanks": ",".join(blanks)},
                    {"val_rmspe": holdout_rmspe(model, holdout)}, uri)
    both = M.predict(zero_fill, M.predict_days(model, sales_label(holdout)), "zero_fill_sales")
    return both.select("Store", "Date", "Sales", "predicted_sales", "zero_fill_sales")


def rolling_backtest(spark: SparkSession, folder: str, year: int = 2023,
                     settings: TreeSettings | None = None) -> DataFrame:
    """Error of the scoring model in each quarter of ``year`` when trained on all days before it.

    The mean of the same training rows is scored beside it. Quarters without training or test
    rows are left out. The quarters' models are fitted side by side.
    """
    days = sales_label(spark.read.parquet(table_path(folder, "store_days")))
    starts = [dt.date(year, month, 1) for month in (1, 4, 7, 10)] + [dt.date(year + 1, 1, 1)]

    def quarter(start: dt.date, end: dt.date) -> DataFrame | None:
        before = days.where(F.col("Date") < F.lit(start))
        tested = days.where((F.col("Date") >= F.lit(start)) & (F.col("Date") < F.lit(end)))
        n_train, mean = before.agg(F.count(F.lit(1)), F.avg("Sales")).first()
        if not n_train or tested.isEmpty():
            return None
        y = F.col("Sales")
        return M.predict_days(fit_scoring_model(before, settings), tested).agg(
            F.lit(start).alias("quarter_start"), F.lit(n_train).cast("bigint").alias("n_train"),
            F.count(F.lit(1)).alias("n_test"), scored_count(y).alias("n_scored"),
            rmspe(y, F.col("predicted_sales")).alias("rmspe"), rmspe(y, F.lit(mean)).alias("mean_rmspe"))

    with ThreadPoolExecutor(4) as pool:
        results = [r for r in pool.map(quarter, starts, starts[1:]) if r is not None]
    out = spark.createDataFrame([], "quarter_start date, n_train bigint, n_test bigint, n_scored bigint, "
                                    "rmspe double, mean_rmspe double")
    for result in results:
        out = out.unionByName(result)
    return out


def score_table_with_saved_model(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Load the scoring model by run id (once) and predict every daily row of the extract."""
    _, model = serving_run(spark, folder, run_id=run_id)
    df = spark.read.parquet(table_path(folder, "store_days"))
    return M.predict_days(model, df).select("Store", "Date", "Sales", "predicted_sales")


__all__ = ["train", "load_model", "serving_run", "SCORING_INPUTS", "scored_count"]

"""The training run log: one row per run, with parameters and metrics as key/value lists.

The log is a Parquet table below the shared work folder. Its schema is the usual run-log
layout (run_id, experiment, status, started_at, ended_at, params, metrics, model_path), so the
same flattening jobs read this library's own runs and logs exported from elsewhere. Models are
saved under ``<run root>/<run_id>/model`` and addressed as ``runs:/<run_id>/model``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.session import path_exists, work_dir

KV_STRING = T.ArrayType(T.StructType([T.StructField("key", T.StringType()),
                                      T.StructField("value", T.StringType())]))
KV_DOUBLE = T.ArrayType(T.StructType([T.StructField("key", T.StringType()),
                                      T.StructField("value", T.DoubleType())]))

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("experiment", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("started_at", T.TimestampType(), False),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("params", KV_STRING, False),
    T.StructField("metrics", KV_DOUBLE, False),
    T.StructField("model_path", T.StringType()),
])

RUN_URI_PREFIX = "runs:/"


def run_root(spark: SparkSession) -> str:
    return f"{work_dir(spark)}/shopcast_runs"


def log_path(spark: SparkSession) -> str:
    return f"{run_root(spark)}/log"


def new_run_id() -> str:
    return uuid.uuid4().hex


def model_uri(run_id: str) -> str:
    return f"{RUN_URI_PREFIX}{run_id}/model"


def model_location(spark: SparkSession, uri_or_path: str) -> str:
    """The storage path of ``runs:/<run_id>/model`` (or a plain path, unchanged)."""
    if uri_or_path.startswith(RUN_URI_PREFIX):
        return f"{run_root(spark)}/{uri_or_path[len(RUN_URI_PREFIX):]}"
    if len(uri_or_path) == 32 and all(ch in "0123456789abcdef" for ch in uri_or_path):
        return f"{run_root(spark)}/{uri_or_path}/model"
    return uri_or_path


def append_run(spark: SparkSession, run_id: str, experiment: str, status: str,
               started_at: dt.datetime, ended_at: dt.datetime | None,
               params: dict[str, object], metrics: dict[str, float | None],
               model_path: str | None) -> DataFrame:
    """Append one run row to the log (earlier rows stay untouched) and return it."""
    row = (run_id, experiment, status, started_at, ended_at,
           [(k, None if v is None else str(v)) for k, v in params.items()],
           [(k, float(v)) for k, v in metrics.items() if v is not None],
           model_path)
    df = spark.createDataFrame([row], RUN_LOG_SCHEMA)
    df.write.mode("append").parquet(log_path(spark))
    return df


def read_log(spark: SparkSession) -> DataFrame:
    """This library's run log; empty if no run was logged yet."""
    path = log_path(spark)
    if not path_exists(spark, path):
        return spark.createDataFrame([], RUN_LOG_SCHEMA)
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(path)


def record_served(spark: SparkSession, data_path: str, run_id: str) -> None:
    """Name the run whose model scoring jobs on ``data_path`` use from now on."""
    row = spark.createDataFrame([(data_path, run_id, utc_now())], "data_path string, run_id string, since timestamp")
    row.write.mode("append").parquet(f"{run_root(spark)}/served")


def served_run(spark: SparkSession, data_path: str) -> str | None:
    """The run last recorded as served for ``data_path``."""
    path = f"{run_root(spark)}/served"
    if not path_exists(spark, path):
        return None
    served = spark.read.parquet(path).where(F.col("data_path") == data_path)
    return served.agg(F.max_by("run_id", "since")).first()[0]


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


# --- reading parameters and metrics --------------------------------------------------------

def last_value(entries: Column, key: str) -> Column:
    """The value of the last entry whose key equals ``key`` exactly (null when absent)."""
    hits = F.filter(entries, lambda e: e["key"] == F.lit(key))
    return F.try_element_at(hits, F.lit(-1))["value"]


def metric(entries: Column, key: str) -> Column:
    """A logged metric, with NaN read as missing."""
    v = last_value(entries, key)
    return F.when(~F.isnan(v), v)


def run_history(runs: DataFrame) -> DataFrame:
    """One row per run: parameters as typed columns, duration and holdout RMSPE."""
    duration = (F.unix_micros(F.col("ended_at")) - F.unix_micros(F.col("started_at"))) / F.lit(1e6)
    return runs.select(
        "run_id", "experiment", "status", "started_at",
        duration.cast("double").alias("duration_s"),
        last_value(F.col("params"), "model_type").alias("model_type"),
        last_value(F.col("params"), "n_estimators").try_cast("int").alias("n_estimators"),
        last_value(F.col("params"), "max_depth").try_cast("int").alias("max_depth"),
        last_value(F.col("params"), "learning_rate").try_cast("double").alias("learning_rate"),
        metric(F.col("metrics"), "val_rmspe").alias("val_rmspe"),
        "model_path")


def best_run(runs: DataFrame) -> DataFrame:
    """Per experiment, the finished run with a saved model and the lowest holdout RMSPE.

    Candidates are few per experiment (one per run), so the window holds little per key.
    """
    cand = (runs.where((F.col("status") == "FINISHED") & F.col("model_path").isNotNull())
            .select("experiment", "run_id", "started_at", "model_path",
                    metric(F.col("metrics"), "val_rmspe").alias("val_rmspe"),
                    last_value(F.col("params"), "n_estimators").try_cast("int").alias("n_estimators"),
                    last_value(F.col("params"), "max_depth").try_cast("int").alias("max_depth"))
            .where(F.col("val_rmspe").isNotNull()))
    w = Window.partitionBy("experiment")
    rank = Window.partitionBy("experiment").orderBy(F.col("val_rmspe").asc(), F.col("started_at").desc(),
                                                    F.col("run_id").asc())
    return (cand.withColumn("n_candidates", F.count(F.lit(1)).over(w))
            .withColumn("_rank", F.row_number().over(rank))
            .where(F.col("_rank") == 1)
            .select("experiment", "run_id", "val_rmspe", "model_path", "n_estimators", "max_depth",
                    F.col("n_candidates").cast("bigint").alias("n_candidates")))


def params_long(runs: DataFrame) -> DataFrame:
    """Every logged parameter and metric as one row: kind, position, name and value."""
    params = runs.select("run_id", "experiment", F.posexplode("params").alias("_pos", "_e")).select(
        "run_id", "experiment", F.lit("param").alias("kind"), (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_e.key").alias("name"), F.col("_e.value").alias("text_value"),
        F.col("_e.value").try_cast("double").alias("num_value"))
    metrics = runs.select("run_id", "experiment", F.posexplode("metrics").alias("_pos", "_e")).select(
        "run_id", "experiment", F.lit("metric").alias("kind"), (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_e.key").alias("name"), F.lit(None).cast("string").alias("text_value"),
        F.col("_e.value").cast("double").alias("num_value"))
    return params.unionByName(metrics)


def metric_trend(runs: DataFrame) -> DataFrame:
    """Finished runs per experiment in start order, with the best RMSPE so far."""
    v = last_value(F.col("metrics"), "val_rmspe")
    done = (runs.where((F.col("status") == "FINISHED") & v.isNotNull() & ~F.isnan(v))
            .select("experiment", "run_id", "started_at", v.alias("val_rmspe")))
    order = Window.partitionBy("experiment").orderBy("started_at", "run_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_best = F.min("val_rmspe").over(before)
    return done.select(
        "experiment", "run_id", "started_at",
        F.row_number().over(order).cast("int").alias("run_no"), "val_rmspe",
        F.min("val_rmspe").over(upto).alias("best_so_far"),
        (prev_best.isNull() | (F.col("val_rmspe") < prev_best)).alias("is_new_best"))


def table_digest(df: DataFrame) -> str:
    """A digest of a table's columns and rows, repeats counted, whatever their order and files."""
    columns = sorted(df.dtypes)
    cells = [c for name, _ in columns for c in (F.col(f"`{name}`"), F.col(f"`{name}`").isNull())]
    sums = [F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(38,0)")) for seed in (1, 2)]
    found = df.agg(F.count(F.lit(1)), *sums).first()
    return hashlib.sha256(repr((columns, *map(str, found))).encode()).hexdigest()


def flat_run(runs: DataFrame) -> DataFrame:
    """A run row with this library's logged settings as columns."""
    p = F.col("params")
    return runs.select(
        "run_id", "experiment", "status", "started_at", "ended_at",
        last_value(p, "model_type").alias("model_type"),
        last_value(p, "n_estimators").try_cast("int").alias("n_estimators"),
        last_value(p, "max_depth").try_cast("int").alias("max_depth"),
        last_value(p, "learning_rate").try_cast("double").alias("learning_rate"),
        last_value(p, "seed").try_cast("int").alias("seed"),
        last_value(F.col("metrics"), "train_rows").cast("bigint").alias("train_rows"),
        last_value(F.col("metrics"), "val_rmspe").alias("val_rmspe"),
        "model_path")


def find_run(spark: SparkSession, experiment: str, params: dict[str, object]) -> str | None:
    """The latest finished run of ``experiment`` whose logged parameters include ``params``."""
    runs = read_log(spark).where((F.col("experiment") == experiment) & (F.col("status") == "FINISHED")
                                 & F.col("model_path").isNotNull())
    for key, value in params.items():
        runs = runs.where(last_value(F.col("params"), key) == F.lit(str(value)))
    row = runs.orderBy(F.col("ended_at").desc(), F.col("run_id")).select("run_id").first()
    return None if row is None else row[0]

"""Reports over a training run log: history, model selection, long parameters, metric trend.

The log holds one row per run with parameters and metrics as ordered key/value lists, the
layout this library writes (``shopcast.operators.runs``) and common experiment trackers export.
Every report is a projection or a window partitioned by experiment over that table, so it
scales with the number of runs without any step running on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcast.operators import runs as RL
from shopcast.operators.metrics import rmspe, squared_pct_error
from shopcast.sources.tables import read_table


def model_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_runs")


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per run: typed parameters, duration in seconds and holdout RMSPE."""
    return RL.run_history(model_runs(spark, folder))


def best_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per experiment, the finished run with a saved model and the lowest holdout RMSPE."""
    return RL.best_run(model_runs(spark, folder))


def run_params_long(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged parameter and metric of every run as one row."""
    return RL.params_long(model_runs(spark, folder))


def run_metric_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Finished runs per experiment in start order, with best-so-far RMSPE and new bests."""
    return RL.metric_trend(model_runs(spark, folder))


def rmspe_by_run_and_store(spark: SparkSession, folder: str) -> DataFrame:
    """Per logged run and store: the error on that run's own holdout, and the best of any run."""
    runs = model_runs(spark, folder).select("run_id", "experiment")
    rows = read_table(spark, folder, "holdout_predictions").join(runs, "run_id")
    y = F.coalesce(F.col("Sales"), F.lit(0))
    p = F.when(~F.isnan("predicted_sales"), F.col("predicted_sales"))
    return (rows.groupBy("run_id", "experiment", "Store")
            .agg(F.count(F.lit(1)).alias("holdout_days"), F.count(squared_pct_error(y, p)).alias("scored_days"),
                 rmspe(y, p).alias("rmspe"))
            .withColumn("store_best_rmspe", F.min("rmspe").over(Window.partitionBy("Store"))))


RMSPE_BY_RUN_AND_STORE_SQL = """
WITH s AS (
  SELECT run_id, experiment, Store, coalesce(Sales, 0) AS y, predicted_sales AS p,
         coalesce(Sales, 0) <> 0 AND NOT isnan(predicted_sales) AS ok
  FROM holdout_predictions JOIN model_runs USING (run_id)),
g AS (SELECT run_id, experiment, Store, count(*) AS holdout_days, count(*) FILTER (WHERE ok) AS scored_days,
             sqrt(avg(((y - p) / y) ^ 2) FILTER (WHERE ok)) AS rmspe
      FROM s GROUP BY ALL)
SELECT *, min(rmspe) OVER (PARTITION BY Store) AS store_best_rmspe FROM g
"""


# --- SQL of the results (DuckDB) ----------------------------------------------------------------

def _last(entries: str, key: str) -> str:
    return f"list_filter({entries}, lambda e: e.key = '{key}')[-1].value"


RUN_HISTORY_SQL = f"""
SELECT run_id, experiment, status, started_at,
       CAST(epoch_us(ended_at) - epoch_us(started_at) AS DOUBLE) / 1e6 AS duration_s,
       {_last('params', 'model_type')} AS model_type,
       TRY_CAST({_last('params', 'n_estimators')} AS INTEGER) AS n_estimators,
       TRY_CAST({_last('params', 'max_depth')} AS INTEGER) AS max_depth,
       TRY_CAST({_last('params', 'learning_rate')} AS DOUBLE) AS learning_rate,
       CASE WHEN NOT isnan({_last('metrics', 'val_rmspe')}) THEN {_last('metrics', 'val_rmspe')} END
           AS val_rmspe,
       model_path
FROM model_runs
"""

BEST_RUN_SQL = f"""
WITH c AS (
  SELECT experiment, run_id, started_at, model_path,
         {_last('metrics', 'val_rmspe')} AS val_rmspe,
         TRY_CAST({_last('params', 'n_estimators')} AS INTEGER) AS n_estimators,
         TRY_CAST({_last('params', 'max_depth')} AS INTEGER) AS max_depth
  FROM model_runs WHERE status = 'FINISHED' AND model_path IS NOT NULL),
k AS (SELECT * FROM c WHERE val_rmspe IS NOT NULL AND NOT isnan(val_rmspe)),
r AS (SELECT *, count(*) OVER (PARTITION BY experiment) AS n_candidates,
             row_number() OVER (PARTITION BY experiment ORDER BY val_rmspe, started_at DESC, run_id) AS rn
      FROM k)
SELECT experiment, run_id, val_rmspe, model_path, n_estimators, max_depth, n_candidates
FROM r WHERE rn = 1
"""

RUN_PARAMS_LONG_SQL = """
WITH p AS (SELECT run_id, experiment, unnest(params) AS e, generate_subscripts(params, 1) AS position
           FROM model_runs),
m AS (SELECT run_id, experiment, unnest(metrics) AS e, generate_subscripts(metrics, 1) AS position
      FROM model_runs)
SELECT run_id, experiment, 'param' AS kind, CAST(position AS INTEGER) AS position, e.key AS name,
       e.value AS text_value, TRY_CAST(e.value AS DOUBLE) AS num_value FROM p
UNION ALL
SELECT run_id, experiment, 'metric', CAST(position AS INTEGER), e.key, NULL, e.value FROM m
"""

RUN_METRIC_TREND_SQL = f"""
WITH d AS (SELECT experiment, run_id, started_at, {_last('metrics', 'val_rmspe')} AS val_rmspe
           FROM model_runs WHERE status = 'FINISHED'),
k AS (SELECT * FROM d WHERE val_rmspe IS NOT NULL AND NOT isnan(val_rmspe))
SELECT experiment, run_id, started_at,
       CAST(row_number() OVER w AS INTEGER) AS run_no, val_rmspe,
       min(val_rmspe) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far,
       coalesce(val_rmspe < min(val_rmspe) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
           AS is_new_best
FROM k WINDOW w AS (PARTITION BY experiment ORDER BY started_at, run_id)
"""

"""Structured Streaming over the scoring-request log: scoring, quarantine and live drift.

Copies of one request (equal request_id and received_at) are dropped by a streaming
de-duplication whose seen keys live in the state store, so copies landing in different
micro-batches count once and a restart from the checkpoint remembers them.

``score_stream`` loads the model once (before the query starts) and writes each micro-batch
with ``foreachBatch`` into a folder named after the batch id, answers and quarantined
requests apart. A batch replayed after a failure overwrites its own folders, so no answer is
written twice; readers take the union of the batch folders.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.operators import drift as D
from shopcast.operators import model as M
from shopcast.operators import requests as R
from shopcast.operators.features import SCORING_INPUTS
from shopcast.streaming.folders import use_disk_state


def distinct_stream(stream: DataFrame) -> DataFrame:
    """One row per (request_id, received_at), the first copy to arrive."""
    return stream.dropDuplicates(R.REQUEST_KEYS)


def rejects(stream: DataFrame) -> DataFrame:
    """Refused requests with their raw body and refused fields."""
    parsed = R.parse_bodies(distinct_stream(stream))
    return parsed.where(~F.col("valid")).select("request_id", "received_at", "client", "body", "bad_fields")


def scored(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Parsed requests, cached or written down, with validity, answer and refusal reason."""
    out = M.predict_alike(model, requests)
    return out.select("request_id", "received_at", "valid", F.col("Store").alias("store_id"),
                      F.when(F.col("valid"), F.col("predicted_sales")).alias("predicted_sales"),
                      R.refusal_text(F.col("bad_fields")).alias("error"))


def score_stream(spark: SparkSession, stream: DataFrame, model: PipelineModel, out: str, checkpoint: str):
    """Start scoring ``stream`` into ``out``/answers and ``out``/quarantine; returns the query."""
    use_disk_state(spark)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        scored(model, batch).write.mode("overwrite").parquet(f"{out}/answers/batch={batch_id}")
        (batch.where(~F.col("valid")).select("request_id", "received_at", "client", "body", "bad_fields")
         .write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}"))
        batch.unpersist()

    return (R.parse_bodies(distinct_stream(stream)).writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The union of the per-batch folders written by ``score_stream``."""
    return spark.read.parquet(path).drop("batch")


# --- live drift against a fixed baseline ----------------------------------------------------

def live_value_counts(stream: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Running counts of each input value of valid, distinct requests (streaming aggregate)."""
    columns = columns or SCORING_INPUTS
    valid = R.parse_bodies(distinct_stream(stream)).where("valid")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                               F.col(c).cast("double").alias("x")) for c in columns])
    return (valid.select(F.inline(cells)).where(F.col("value").isNotNull())
            .groupBy("column_name", "value", "x").agg(F.count(F.lit(1)).alias("n_c")))


def drift_stream(spark: SparkSession, baseline: DataFrame, stream: DataFrame, out: str, checkpoint: str,
                 columns: list[str] | None = None):
    """Keep the verdict table ``out``/verdicts up to date as requests stream in.

    The baseline's value counts are computed once; after each micro-batch the running current
    counts (complete output of a stateful aggregate) are joined to them and the verdicts are
    written as a new version, ``out``/verdicts/batch=<id>; the latest version is current.
    """
    columns = columns or SCORING_INPUTS
    use_disk_state(spark)
    compared = {c: False for c in columns}
    base = (D._melt(baseline, compared, (), "b").groupBy("column_name", "value", "x")
            .agg(F.count(F.lit(1)).alias("n_b")))
    base_path = f"{out}/baseline_counts"
    base.write.mode("overwrite").parquet(base_path)

    def write_batch(current: DataFrame, batch_id: int) -> None:
        base_counts = current.sparkSession.read.parquet(base_path)
        counts = (base_counts.join(current, ["column_name", "value", "x"], "full")
                  .select("column_name", "value", "x", F.coalesce("n_b", F.lit(0)).cast("bigint").alias("n_b"),
                          F.coalesce("n_c", F.lit(0)).cast("bigint").alias("n_c")))
        comp = D.Comparison.from_counts(counts, compared)
        comp.verdicts().write.mode("overwrite").parquet(f"{out}/verdicts/batch={batch_id}")
        comp.release()

    return (live_value_counts(stream, columns).writeStream.outputMode("complete").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_verdicts(spark: SparkSession, out: str) -> DataFrame:
    """The verdict table written after the latest micro-batch."""
    versions = spark.read.parquet(f"{out}/verdicts")
    last = versions.agg(F.max("batch")).first()[0]
    return versions.where(F.col("batch") == last).drop("batch")

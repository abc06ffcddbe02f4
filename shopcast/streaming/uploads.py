"""Structured Streaming over uploads: score each upload as it lands, accept or reject whole.

The upload table is the stream; an upload's lines are complete when it arrives, so each
micro-batch joins its uploads to the line table, validates and scores them with the model
loaded once before the query starts, and writes into folders named after the batch id
(scored rows, written CSV lines, rejected uploads). A replayed batch overwrites its own
folders, so no upload is scored twice; a rejected upload never stops the stream.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from shopcast.operators import uploads as U
from shopcast.streaming.folders import use_disk_state


def score_stream(spark: SparkSession, uploads: DataFrame, lines_path: str, model: PipelineModel,
                 out: str, checkpoint: str):
    """Start scoring the upload stream; returns the query."""
    use_disk_state(spark)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select("upload_id", "file_name").dropDuplicates(["upload_id"]).persist()
        lines = batch.sparkSession.read.parquet(lines_path).join(arrived.select("upload_id"), "upload_id", "left_semi")
        U.write_scored(arrived, lines, model, out, f"/batch={batch_id}", "overwrite")
        arrived.unpersist()

    return (uploads.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())

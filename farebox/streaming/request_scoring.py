"""Scoring tip requests as they arrive, with a model fitted beforehand.

Request files (``request_id, received_at, body``) land in a folder; a file
stream scores every instance of every readable request and sets unreadable
requests aside. Each micro-batch writes its output into its own
``batch=<id>`` folder with overwrite, so a batch replayed after a failure
replaces its earlier output instead of scoring requests twice; the checkpoint
lets a restarted stream resume after the last committed batch. No watermark is
used: requests are never dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.models.linear import LinearModel
from farebox.plans.tip import score_requests, unreadable_requests
from farebox.sinks.tables import replace_partitions

REQUEST_SCHEMA = "request_id bigint, received_at timestamp_ntz, body string"


def start_scoring_stream(spark: SparkSession, source_dir: str, model: LinearModel, out_path: str,
                         rejects_path: str, checkpoint: str, max_files_per_trigger: int = 1,
                         available_now: bool = True) -> StreamingQuery:
    def score_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        scored = score_requests(model, batch).withColumn("batch", F.lit(batch_id))
        replace_partitions(scored, out_path, ["batch"])
        rejects = unreadable_requests(batch).withColumn("batch", F.lit(batch_id))
        replace_partitions(rejects, rejects_path, ["batch"])
        batch.unpersist()

    stream = (spark.readStream.schema(REQUEST_SCHEMA)
                   .option("maxFilesPerTrigger", max_files_per_trigger)
                   .parquet(source_dir))
    writer = stream.writeStream.foreachBatch(score_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_scoring_stream(spark: SparkSession, source_dir: str, model: LinearModel, out_path: str,
                       rejects_path: str, checkpoint: str, max_files_per_trigger: int = 1) -> None:
    query = start_scoring_stream(spark, source_dir, model, out_path, rejects_path, checkpoint,
                                 max_files_per_trigger)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def scored_output(spark: SparkSession, out_path: str) -> DataFrame:
    """The scored instances written so far, without the batch column."""
    schema = ("request_id bigint, instance_index int, passenger_count bigint, trip_distance double, "
              "PULocationID string, DOLocationID string, payment_type string, fare_amount double, "
              "tolls_amount double, predicted_tip_amount double, batch int")
    return spark.read.schema(schema).parquet(out_path).drop("batch")

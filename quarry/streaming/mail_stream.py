"""Scoring mail with a fitted spam model as deliveries arrive.

Each micro-batch collapses its repeated deliveries, scores the messages and
writes them as its own partition, without looking at earlier output. A
message delivered again in a later batch has a row in each; reading keeps the
earliest arrival and the score of the first body over all deliveries, as a
batch job over all mail would. A replayed batch overwrites its partition, so
a restart neither loses nor repeats a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.mail import SpamModel, message_features, messages

MAIL_SCHEMA = (
    "msg_id bigint, received_at timestamp, sender string, subject string, body string, is_spam int"
)
SCORED_SCHEMA = "msg_id bigint, received_at timestamp, probability double, prediction int, body string, batch bigint"


def _ensure(spark: SparkSession, output: str) -> None:
    spark.createDataFrame([], SCORED_SCHEMA).write.mode("append").partitionBy("batch").parquet(output)


def run_mail_stream(
    spark: SparkSession,
    source: str,
    model: SpamModel,
    output: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> None:
    """Score every mail file that has arrived under ``source``, then stop."""
    _ensure(spark, output)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = messages(batch)
        feats = message_features(fresh).join(fresh.select("msg_id", "received_at", "body"), "msg_id")
        scored = model.score(feats).select(
            "msg_id", "received_at", "probability", "prediction", "body", F.lit(batch_id).cast("bigint").alias("batch")
        )
        (
            scored.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(output)
        )

    deliveries = spark.readStream.schema(MAIL_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (
        deliveries.writeStream.foreachBatch(score_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """(msg_id, received_at, probability, prediction), one row per message."""
    scored = spark.read.schema(SCORED_SCHEMA).parquet(output)
    return scored.groupBy("msg_id").agg(
        F.min("received_at").alias("received_at"),
        F.min_by("probability", "body").alias("probability"),
        F.min_by("prediction", "body").alias("prediction"),
    )

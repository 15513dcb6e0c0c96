"""Watching for messages that reach held-out customers, which would spoil the control group.

The hold-out list and the send log are both followed as streams. A hold-out may be announced
before or long after the message it forbids, so either side is simply stored, once per
batch and without any state in the stream; reading brings them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crosslift.sources.schemas import HOLDOUTS_SCHEMA
from crosslift.streaming.batches import read_batches, write_batch
from crosslift.streaming.sends import start_batches

PAIR = ["customer_id", "campaign_id"]
STORED_SCHEMA = "customer_id bigint, campaign_id string, message_id string, held boolean, first_send_date date, last_send_date date, batch_id bigint"


def holdout_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder of hold-out rows as a stream."""
    reader = spark.readStream.schema(HOLDOUTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _merged(rows: DataFrame) -> DataFrame:
    """One row per message, and per hold-out, whose message_id is NULL."""
    dates = [F.min("first_send_date").alias("first_send_date"), F.max("last_send_date").alias("last_send_date")]
    return rows.groupBy(*PAIR, "message_id", "held").agg(*dates, F.max("batch_id").alias("batch_id"))


def start_breach_watch(
    sends: DataFrame, holdouts: DataFrame, breaches_path: str, checkpoint: str,
    *, success_status: str = "SENT", available_now: bool = False,
) -> StreamingQuery:
    """Store delivered messages and hold-outs by customer and campaign as they arrive."""
    known = F.col("customer_id").isNotNull() & F.col("campaign_id").isNotNull()
    delivered = sends.filter(known & (F.col("send_status") == success_status)).select(*PAIR, "message_id", "send_date", F.lit(False).alias("held"))
    held = holdouts.filter(known).select(*PAIR, F.lit(None).cast("string").alias("message_id"), F.lit(None).cast("date").alias("send_date"), F.lit(True).alias("held"))

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = batch.groupBy(*PAIR, "message_id", "held").agg(F.min("send_date").alias("first_send_date"), F.max("send_date").alias("last_send_date"))
        write_batch(rows, breaches_path, batch_id, _merged)

    return start_batches(delivered.unionByName(held), "holdout_breaches", checkpoint, store, available_now)


def holdout_breaches(spark: SparkSession, breaches_path: str) -> DataFrame:
    """Per customer and campaign: the messages that should not have been sent, and their dates."""
    stored = read_batches(spark, breaches_path)
    rows = spark.createDataFrame([], STORED_SCHEMA) if stored is None else stored
    pairs = _merged(rows).groupBy(*PAIR).agg(
        F.bool_or("held").alias("_held"),
        F.count_if(~F.col("held")).alias("messages"),
        F.min("first_send_date").alias("first_send_date"),
        F.max("last_send_date").alias("last_send_date"),
    )
    return pairs.filter("_held and messages > 0").drop("_held")

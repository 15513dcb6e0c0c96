"""Structured Streaming jobs over the send log as it lands.

The loader drops Parquet files of raw send rows into a landing folder, in `loaded_at`
order. Three jobs follow that folder:

* `start_send_ingest` keeps the message table (one final row per message_id) and its
  quarantine current. Each micro-batch is merged with the same idempotent partition
  merge as a late batch (`ingest.upsert_send_log`), so a batch replayed after a crash
  rewrites the same partitions with the same rows.
* `start_exposure_tracker` keeps the study's exposed customers. A streaming aggregation
  per (customer_id, campaign_id) holds its state in the checkpoint; each batch's updated
  groups are written under their batch id, and the current value of a group is its row
  from the latest batch. No watermark is set, so a row however late still counts.
* `start_daily_send_counts` keeps per-day, per-campaign counts. Each batch is reduced to
  partial counts per (send_date, campaign_id, customer_id) and written under its batch
  id; reading sums the partials, which also yields exact distinct recipients.

Every sink write replaces exactly the folder of its own batch id, and Spark records a
batch in the checkpoint only after its sink write returns, so a restart after a stop,
between or within batches, loses nothing and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crosslift.config import StudyConfig
from crosslift.functions.columns import delivered, in_window
from crosslift.operators.ingest import latest_per_key, read_send_log, upsert_send_log
from crosslift.sources.schemas import SENDS_SCHEMA
from crosslift.streaming.batches import read_batches, write_batch

EXPOSURE_GROUP = ["customer_id", "campaign_id"]
DAILY_GROUP = ["send_date", "campaign_id", "customer_id"]


def send_log_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of raw send rows, read with the declared schema."""
    reader = spark.readStream.schema(SENDS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def start_batches(stream: DataFrame, name: str, checkpoint: str, handle, available_now: bool, output_mode: str = "append") -> StreamingQuery:
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if not batch.isEmpty():
                handle(batch, batch_id)
        finally:
            batch.unpersist()

    writer = (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(run)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- message table -----------------------------------------------------------------------


def start_send_ingest(
    stream: DataFrame, messages_path: str, quarantine_path: str, checkpoint: str, *, available_now: bool = False
) -> StreamingQuery:
    """Merge every micro-batch into the message table by message_id; rejected rows go to
    the quarantine under the batch id."""
    spark = stream.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_send_log(spark, messages_path, batch, quarantine_path, str(batch_id))

    return start_batches(stream, "send_ingest", checkpoint, merge, available_now)


def streamed_messages(spark: SparkSession, messages_path: str) -> DataFrame:
    return read_send_log(spark, messages_path)


# --- exposed customers -------------------------------------------------------------------


def exposure_updates(stream: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Running totals of delivered sends in the window per (customer, campaign)."""
    hits = stream.filter(F.col("customer_id").isNotNull() & delivered("send_status", cfg) & in_window("send_date", cfg))
    return hits.groupBy(*EXPOSURE_GROUP).agg(
        F.min("send_date").alias("first_sent_date"),
        F.max("send_date").alias("last_sent_date"),
        F.count(F.lit(1)).alias("delivered_sends"),
    )


def _latest_exposures(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, EXPOSURE_GROUP, order="batch_id")


def start_exposure_tracker(
    stream: DataFrame, cfg: StudyConfig, state_path: str, checkpoint: str, *, available_now: bool = False
) -> StreamingQuery:
    updates = exposure_updates(stream, cfg)
    return start_batches(
        updates,
        "exposure_tracker",
        checkpoint,
        lambda batch, batch_id: write_batch(batch, state_path, batch_id, _latest_exposures),
        available_now,
        output_mode="update",
    )


def tracked_exposures(spark: SparkSession, state_path: str) -> DataFrame:
    """One row per exposed customer from the latest value of each (customer, campaign)."""
    cols = ["customer_id", "first_sent_date", "last_sent_date", "delivered_sends", "campaigns"]
    rows = read_batches(spark, state_path)
    if rows is None:
        return spark.createDataFrame([], "customer_id bigint, first_sent_date date, last_sent_date date, delivered_sends bigint, campaigns bigint")
    return _latest_exposures(rows).groupBy("customer_id").agg(
        F.min("first_sent_date").alias("first_sent_date"),
        F.max("last_sent_date").alias("last_sent_date"),
        F.sum("delivered_sends").cast("bigint").alias("delivered_sends"),
        F.count("campaign_id").alias("campaigns"),
    ).select(*cols)


# --- daily counts ------------------------------------------------------------------------


def daily_partials(batch: DataFrame, success_status: str = "SENT", failed_status: str = "FAILED") -> DataFrame:
    """One batch reduced to counts per (send_date, campaign_id, customer_id)."""
    return (
        batch.filter(F.col("send_date").isNotNull())
        .groupBy(*DAILY_GROUP)
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("send_status") == success_status).alias("delivered"),
            F.count_if(F.col("send_status") == failed_status).alias("failed"),
        )
    )


def _summed(partials: DataFrame) -> DataFrame:
    counts = [F.sum(c).alias(c) for c in ("attempts", "delivered", "failed")]
    return partials.groupBy(*DAILY_GROUP).agg(*counts, F.max("batch_id").alias("batch_id"))


def start_daily_send_counts(stream: DataFrame, partials_path: str, checkpoint: str, *, available_now: bool = False) -> StreamingQuery:
    return start_batches(
        stream,
        "daily_send_counts",
        checkpoint,
        lambda batch, batch_id: write_batch(daily_partials(batch), partials_path, batch_id, _summed),
        available_now,
    )


def daily_send_counts(spark: SparkSession, partials_path: str) -> DataFrame:
    """Per (send_date, campaign_id): attempts, delivered, failed and distinct recipients."""
    partials = read_batches(spark, partials_path)
    if partials is None:
        return spark.createDataFrame(
            [], "send_date date, campaign_id string, attempts bigint, delivered bigint, failed bigint, distinct_recipients bigint"
        )
    return _summed(partials).groupBy("send_date", "campaign_id").agg(
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.sum("delivered").cast("bigint").alias("delivered"),
        F.sum("failed").cast("bigint").alias("failed"),
        F.count("customer_id").alias("distinct_recipients"),
    )

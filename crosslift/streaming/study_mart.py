"""Keeping a study's compare mart current while snapshots and messages arrive.

Both inputs are followed as streams and stored by batch: snapshots of the two compared months,
and every message. After a batch, the rows of the customers it touches are computed anew from
what is stored, with the same operators as a whole run, so late, restated and withdrawn rows
need no rules of their own. A customer that leaves the study gets a row that says so.

Most messages never count for the study. Those that do are also stored by message and customer,
with the day they count for, or NULL once they no longer do. A new version of a message can only
be superseded by rows loaded since, so a batch looks at the messages loaded since its earliest
row and not at the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crosslift.config import StudyConfig
from crosslift.functions.columns import delivered, in_window
from crosslift.operators.compare import customer_compare
from crosslift.operators.ingest import (
    FEATURE_KEY,
    MESSAGE_KEY,
    clean_feature_snapshots,
    feature_reject_reason,
    latest_per_key,
    send_reject_reason,
)
from crosslift.operators.population import population
from crosslift.operators.scoring import customer_month
from crosslift.sources.schemas import FEATURES_SCHEMA, SENDS_SCHEMA
from crosslift.streaming.batches import read_batches, write_batch
from crosslift.streaming.sends import start_batches

CUSTOMER = ["customer_id"]
DELIVERY = ["message_id", "customer_id"]
DELIVERY_SCHEMA = T.StructType([f for f in SENDS_SCHEMA.fields if f.name in (*DELIVERY, "send_date")] + [T.StructField("batch_id", T.LongType())])


def snapshot_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder of raw snapshot rows as a stream."""
    reader = spark.readStream.schema(FEATURES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _latest_deliveries(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*DELIVERY).agg(F.max_by("send_date", "batch_id").alias("send_date"), F.max("batch_id").alias("batch_id"))


def _stored(spark: SparkSession, path: str, schema) -> DataFrame:
    rows = read_batches(spark, path)
    return spark.createDataFrame([], schema) if rows is None else rows.select(*schema.names)


def _changed_deliveries(recent: DataFrame, deliveries: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Per recent message, and customer it counts or once counted for: the day it counts for now, or NULL."""
    counts = delivered("send_status", cfg) & in_window("send_date", cfg)
    latest = latest_per_key(recent, MESSAGE_KEY).select("message_id", F.col("customer_id").alias("_now"), F.when(counts, F.col("send_date")).alias("_day"))
    before = latest.join(deliveries.select(*DELIVERY), MESSAGE_KEY, "left")
    either = F.array_compact(F.array("customer_id", F.when(F.col("_day").isNotNull(), F.col("_now"))))
    each = before.select("message_id", "_now", "_day", F.explode(either).alias("customer_id"))
    return each.select(*DELIVERY, F.when(F.col("customer_id") == F.col("_now"), F.col("_day")).alias("send_date")).distinct()


def start_study_mart(
    features: DataFrame, sends: DataFrame, cfg: StudyConfig, target: str, checkpoint: str, *, available_now: bool = False
) -> StreamingQuery:
    """Follow both inputs and keep the mart under `target` current; read it with `current_compare_mart`."""
    spark = features.sparkSession
    both = features.select(F.struct("*").alias("snapshot"), F.lit(None).cast(SENDS_SCHEMA).alias("send")).unionByName(
        sends.select(F.lit(None).cast(FEATURES_SCHEMA).alias("snapshot"), F.struct("*").alias("send"))
    )

    def update(batch: DataFrame, batch_id: int) -> None:
        compared = F.col("base_month").isin(cfg.pre_month, cfg.post_month)
        snapshots = batch.filter("snapshot is not null").select("snapshot.*").filter(feature_reject_reason().isNull() & compared)
        messages = batch.filter("send is not null").select("send.*").filter(send_reject_reason().isNull())
        if not snapshots.isEmpty():
            write_batch(latest_per_key(snapshots, FEATURE_KEY), f"{target}/snapshots", batch_id, lambda every: latest_per_key(every, FEATURE_KEY))
        touched = snapshots.select(*CUSTOMER)
        earliest = messages.agg(F.min("loaded_at").cast("string")).first()[0]
        if earliest is not None:
            write_batch(messages, f"{target}/messages", batch_id, lambda every: latest_per_key(every, MESSAGE_KEY))
            recent = _stored(spark, f"{target}/messages", SENDS_SCHEMA).filter(F.col("loaded_at") >= F.lit(earliest).cast("timestamp_ntz"))
            changes = _changed_deliveries(recent, _stored(spark, f"{target}/deliveries", DELIVERY_SCHEMA), cfg).checkpoint()
            if not changes.isEmpty():
                write_batch(changes, f"{target}/deliveries", batch_id, _latest_deliveries)
            touched = touched.union(changes.select(*CUSTOMER))
        # A row for nobody, which readers skip, gives a mart without customers its columns.
        touched = touched.union(spark.range(1).select(F.lit(None).cast("bigint"))).distinct().checkpoint()
        known = clean_feature_snapshots(_stored(spark, f"{target}/snapshots", FEATURES_SCHEMA).join(touched, CUSTOMER, "left_semi"))
        sent = _latest_deliveries(_stored(spark, f"{target}/deliveries", DELIVERY_SCHEMA)).withColumn("send_status", F.lit(cfg.success_status))
        compare = customer_compare(customer_month(known, population(known, sent, cfg), cfg), cfg)
        rows = touched.join(compare.withColumn("in_study", F.lit(True)), CUSTOMER, "left")
        write_batch(rows, f"{target}/compare", batch_id, lambda every: latest_per_key(every, CUSTOMER, "batch_id"))

    return start_batches(both, "study_mart", checkpoint, update, available_now)


def current_compare_mart(spark: SparkSession, target: str) -> DataFrame:
    """The compare mart of all rows that have arrived, one row per customer."""
    rows = read_batches(spark, f"{target}/compare")
    if rows is None:
        raise FileNotFoundError(f"no batch has been stored in {target}")
    return latest_per_key(rows, CUSTOMER, "batch_id").filter("in_study").drop("in_study", "batch_id")

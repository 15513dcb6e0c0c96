"""Loading raw inputs into clean tables: rejected rows set aside, one current row per key.

Rows arrive raw: restatements of a snapshot with a later `loaded_at`, receipts that
follow a PENDING row of the same message, exact re-deliveries. The clean tables keep the
latest version per key. Latest-per-key is a `row_number` over the key ordered by
`loaded_at` descending, filtered to 1; Spark plans that as a per-partition group limit
before the shuffle, so even a key repeated across a third of the input ships one row per
map task.

Late batches of snapshots rewrite only the months they touch, through a staging copy in the
shared folder; late batches of messages are stored beside the earlier ones and reconciled on
reading. Either way, merging the same batch twice leaves the same rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from crosslift.functions.columns import well_formed_month
from crosslift.session import shared_root
from crosslift.sources.schemas import FEATURES_SCHEMA, MESSAGE_COLUMNS
from crosslift.sources.sinks import overwrite_partitions, path_exists, read_table, table_exists, write_table

FEATURE_KEY = ["customer_id", "base_month"]
MESSAGE_KEY = ["message_id"]
FIRST_BATCH = "first load"
FEATURE_COLUMNS = [f.name for f in FEATURES_SCHEMA.fields]


def _latest_first(df: DataFrame, keys: Sequence[str], order: str) -> WindowSpec:
    """Per key, the greatest `order` first. Rows tied on it are told apart by their other
    columns, in column order, smallest first and NULL last, so the same row comes first in
    every run, task retry or replayed batch."""
    ties = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys and c != order]
    return Window.partitionBy(*keys).orderBy(F.col(order).desc(), *ties)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str = "loaded_at") -> DataFrame:
    """One row per key: the row with the greatest `order`, ties as in `_latest_first`."""
    first = F.row_number().over(_latest_first(df, keys, order))
    return df.withColumn("_rn", first).filter(F.col("_rn") == 1).drop("_rn")


def versions_on(df: DataFrame, keys: Sequence[str], dates: Sequence[dt.date], day: str) -> DataFrame:
    """The rows `latest_per_key` would have kept on each of `dates`, from those loaded before
    that day; the column `day` names the date. A row is current from the day after it was
    loaded until a newer version of its key is."""
    newer = F.lag("loaded_at").over(_latest_first(df, keys, "loaded_at"))
    all_dates = F.array(*[F.lit(d) for d in sorted(set(dates))])

    def current(d: Column) -> Column:
        start = d.cast("timestamp_ntz")
        return (F.col("loaded_at") < start) & (F.col("_newer").isNull() | (F.col("_newer") >= start))

    return df.withColumn("_newer", newer).withColumn(day, F.explode(F.filter(all_dates, current))).drop("_newer")


# --- snapshots ---------------------------------------------------------------------------


def feature_reject_reason() -> Column:
    return F.when(F.col("customer_id").isNull(), F.lit("null_customer_id")).when(
        ~well_formed_month("base_month"), F.lit("bad_base_month")
    )


def quarantine_feature_rows(features: DataFrame) -> DataFrame:
    """Rejected snapshot rows with their reason; exact copies each give a row."""
    reason = feature_reject_reason()
    return features.select("customer_id", "base_month", "loaded_at", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def clean_feature_snapshots(features: DataFrame) -> DataFrame:
    """Accepted rows, one per (customer_id, base_month): the latest loaded, unchanged."""
    accepted = features.filter(feature_reject_reason().isNull())
    return latest_per_key(accepted, FEATURE_KEY).select(*FEATURE_COLUMNS)


# --- send log ----------------------------------------------------------------------------


def send_reject_reason() -> Column:
    return (
        F.when(F.col("customer_id").isNull(), F.lit("null_customer_id"))
        .when(F.col("send_date").isNull(), F.lit("null_send_date"))
        .when(F.col("send_status").isNull(), F.lit("null_send_status"))
    )


def quarantine_send_rows(sends: DataFrame) -> DataFrame:
    reason = send_reject_reason()
    return sends.select(
        "message_id", "customer_id", "send_date", "send_status", "loaded_at", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


def clean_send_log(sends: DataFrame) -> DataFrame:
    """One final row per message_id: the latest loaded row, so a receipt that follows a
    PENDING row wins. Status text is kept as given."""
    accepted = sends.filter(send_reject_reason().isNull())
    return latest_per_key(accepted, MESSAGE_KEY).select(*MESSAGE_COLUMNS)


# --- stored tables -----------------------------------------------------------------------


def _ordered(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns)


def ingest_feature_snapshots(features: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write the clean snapshot table (partitioned by base_month) and its quarantine; a
    rerun replaces both. Returns the stored clean table."""
    spark = features.sparkSession
    write_table(quarantine_feature_rows(features), quarantine_path, replace=True)
    write_table(clean_feature_snapshots(features), clean_path, replace=True, partition_by=["base_month"])
    return read_feature_snapshots(spark, clean_path)


def read_feature_snapshots(spark: SparkSession, path: str) -> DataFrame:
    return _ordered(read_table(spark, path), FEATURE_COLUMNS)


def _message_versions(sends: DataFrame, batch_id: str) -> DataFrame:
    return clean_send_log(sends).withColumn("batch_id", F.lit(batch_id))


def ingest_send_log(sends: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write the message table and its quarantine; a rerun replaces both. Returns the stored
    messages.

    The table holds, per loaded batch, the batch's latest row of each message. Reading it
    picks the latest of those, so a later batch never has to search or rewrite older rows.
    """
    spark = sends.sparkSession
    write_table(quarantine_send_rows(sends), quarantine_path, replace=True)
    write_table(_message_versions(sends, FIRST_BATCH), clean_path, replace=True, partition_by=["batch_id"])
    return read_send_log(spark, clean_path)


def read_send_log(spark: SparkSession, path: str) -> DataFrame:
    """One row per message_id: the latest over all loaded batches."""
    return latest_per_key(_ordered(read_table(spark, path), MESSAGE_COLUMNS), MESSAGE_KEY)


def compact_send_log(spark: SparkSession, path: str, compact_path: str, *, replace: bool = False) -> DataFrame:
    """Write the messages at `path` to a new table without superseded rows; further batches
    can be merged into that one."""
    messages = read_send_log(spark, path).withColumn("batch_id", F.lit(FIRST_BATCH))
    write_table(messages, compact_path, replace=replace, partition_by=["batch_id"])
    return read_send_log(spark, compact_path)


def _staging(spark: SparkSession, what: str) -> str:
    return f"{shared_root(spark)}/crosslift/_staging/{what}-{uuid.uuid4().hex[:12]}"


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this run created."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def _merge_partitions(
    spark: SparkSession, target_path: str, target: DataFrame, batch: DataFrame, keys: Sequence[str], partition_col: str
) -> None:
    """Rewrite the batch's partitions with the latest row per key of the target's rows there
    plus the batch. `partition_col` is part of the key, so no row changes partition. The few
    partition values are read first: as literals they keep the scan to those partitions."""
    touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
    affected = target.filter(F.col(partition_col).isin(touched))
    merged = latest_per_key(affected.unionByName(batch), keys)
    staging = _staging(spark, "merge")
    merged.write.partitionBy(partition_col).parquet(staging)
    overwrite_partitions(spark.read.schema(merged.schema).parquet(staging), target_path, [partition_col])
    _delete_own(spark, staging)


def _write_batch_quarantine(rejected: DataFrame, quarantine_path: str, batch_id: str) -> None:
    """Quarantine rows of one batch under batch_id; a repeated batch rewrites its own part."""
    overwrite_partitions(rejected.withColumn("batch_id", F.lit(batch_id)), quarantine_path, ["batch_id"])


def upsert_feature_snapshots(
    spark: SparkSession, target_path: str, batch_raw: DataFrame, quarantine_path: str, batch_id: str
) -> DataFrame:
    """Merge a late batch of raw snapshot rows into the stored clean table by
    (customer_id, base_month). Only the batch's months are rewritten."""
    _write_batch_quarantine(quarantine_feature_rows(batch_raw), quarantine_path, batch_id)
    batch = clean_feature_snapshots(batch_raw)
    if not path_exists(spark, target_path):
        write_table(batch, target_path, partition_by=["base_month"])
        return read_feature_snapshots(spark, target_path)
    target = spark.read.parquet(target_path).select(*FEATURE_COLUMNS)
    _merge_partitions(spark, target_path, target, batch, FEATURE_KEY, "base_month")
    return read_feature_snapshots(spark, target_path)


def upsert_send_log(
    spark: SparkSession, target_path: str, batch_raw: DataFrame, quarantine_path: str, batch_id: str
) -> DataFrame:
    """Merge a late batch of raw send rows into the stored message table by message_id.

    Only the batch itself is read and written. Merging a batch again replaces its own rows.
    """
    _write_batch_quarantine(quarantine_send_rows(batch_raw), quarantine_path, batch_id)
    versions = _message_versions(batch_raw, f"batch {batch_id}")
    if table_exists(spark, target_path):
        overwrite_partitions(versions, target_path, ["batch_id"])
    else:
        write_table(versions, target_path, partition_by=["batch_id"])
    return read_send_log(spark, target_path)

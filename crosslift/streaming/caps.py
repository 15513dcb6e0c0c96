"""Alerts when a customer gets more messages within seven days than a limit allows.

The stream keeps each delivered message once. It remembers a message for `lateness`; after
that no row of it counts any more. The alerts follow from the messages stored so far, so a
late one can raise those of its own and the following six days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crosslift.streaming.batches import read_batches, write_batch
from crosslift.streaming.sends import start_batches

MESSAGE = ["customer_id", "send_date", "message_id"]
MESSAGE_SCHEMA = "customer_id bigint, send_date date, message_id string"
DAYS = 7
LATENESS = dt.timedelta(days=60)


def _merged(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*MESSAGE).agg(F.max("batch_id").alias("batch_id"))


def start_contact_watch(
    sends: DataFrame, messages_path: str, checkpoint: str,
    *, lateness: dt.timedelta = LATENESS, success_status: str = "SENT", available_now: bool = False,
) -> StreamingQuery:
    """Store every delivered message that was loaded less than `lateness` after its day began.

    Rows must arrive about in the order of loaded_at, as loaders deliver them.
    """
    in_time = F.col("loaded_at") < F.col("send_date").cast("timestamp_ntz") + F.lit(lateness)
    counting = sends.filter((F.col("send_status") == success_status) & F.col("customer_id").isNotNull() & in_time)
    new = (
        counting.withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))
        .withWatermark("loaded_at", f"{lateness // dt.timedelta(seconds=1)} seconds")
        .dropDuplicatesWithinWatermark(MESSAGE)
    )
    return start_batches(
        new.select(*MESSAGE), "contact_watch", checkpoint,
        lambda batch, batch_id: write_batch(batch, messages_path, batch_id, _merged), available_now,
    )


def contact_cap_alerts(spark: SparkSession, messages_path: str, cap: int = 3) -> DataFrame:
    """Per customer and day with a message: the messages of the seven days up to it, where they exceed `cap`.

    A message counts once in each window, also if it was logged under several days.
    """
    stored = read_batches(spark, messages_path)
    rows = spark.createDataFrame([], MESSAGE_SCHEMA) if stored is None else stored.select(*MESSAGE)
    # Both the distinct rows and each message's next day need its rows together: one shuffle serves both.
    together = rows.repartition("customer_id", "message_id").distinct()
    next_day = F.lead("send_date").over(Window.partitionBy("customer_id", "message_id").orderBy("send_date"))
    logged = together.select("customer_id", "send_date", next_day.alias("_next"))
    # A message logged again within the window would count twice from that day until its first day has left.
    once = F.struct("send_date", F.lit(1).alias("_logged"), F.lit(0).alias("_twice"))
    begins = F.struct(F.col("_next").alias("send_date"), F.lit(0).alias("_logged"), F.lit(1).alias("_twice"))
    ends = F.struct(F.date_add("send_date", DAYS).alias("send_date"), F.lit(0).alias("_logged"), F.lit(-1).alias("_twice"))
    again = F.datediff("_next", "send_date") < DAYS
    counts = logged.select("customer_id", F.inline(F.when(again, F.array(once, begins, ends)).otherwise(F.array(once))))
    per_day = counts.groupBy("customer_id", "send_date").agg(F.sum("_logged").alias("_logged"), F.sum("_twice").alias("_twice"))
    days = Window.partitionBy("customer_id").orderBy(F.unix_date("send_date"))
    messages = F.sum("_logged").over(days.rangeBetween(1 - DAYS, 0)) - F.sum("_twice").over(days.rangeBetween(Window.unboundedPreceding, 0))
    return per_day.withColumn("messages", messages).filter((F.col("_logged") > 0) & (F.col("messages") > cap)).select("customer_id", "send_date", "messages")

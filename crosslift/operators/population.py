"""Who is studied and in which arm.

A customer enters the study with a valid snapshot in both compared months (a balanced
panel) and is *exposed* when the send log holds a delivered message to them inside the
campaign window; everyone else in the panel is *control*.

Plan shape: both steps are aggregations on `customer_id`, so Spark combines map-side before
the shuffle. A customer who received a tenth of all messages therefore costs one row per
partition, not one row per message, and NULL ids collapse the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosslift.config import StudyConfig
from crosslift.functions.columns import delivered, in_window, is_zero_or_null


def valid_snapshots(features: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Snapshot rows of the two compared months whose test and closed flags are 0 or NULL.

    Months are matched as exact text; flags of other months are ignored. The month filter
    reaches the Parquet scan (and prunes partitions on a month-partitioned table).
    """
    return features.filter(
        F.col("base_month").isin(cfg.pre_month, cfg.post_month)
        & is_zero_or_null("is_test_customer")
        & is_zero_or_null("is_closed_customer")
    )


def exposed_customers(sends: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Distinct customers with a delivered send inside the window (both ends inclusive),
    whatever the campaign. Status is compared exactly: 'sent' or 'SENT ' do not count."""
    return (
        sends.filter(
            delivered("send_status", cfg) & in_window("send_date", cfg) & F.col("customer_id").isNotNull()
        )
        .select("customer_id")
        .distinct()
        .withColumn("sms_received_yn", F.lit(1))
    )


def balanced_panel(valid: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Customers with a valid row in both months; NULL ids together form one customer."""
    month = F.col("base_month")
    return (
        valid.groupBy("customer_id")
        .agg(
            F.max(F.when(month == cfg.pre_month, F.lit(1)).otherwise(F.lit(0))).alias("has_pre_month"),
            F.max(F.when(month == cfg.post_month, F.lit(1)).otherwise(F.lit(0))).alias("has_post_month"),
        )
        .filter((F.col("has_pre_month") == 1) & (F.col("has_post_month") == 1))
    )


def population(features: DataFrame, sends: DataFrame, cfg: StudyConfig) -> DataFrame:
    """The population mart: one row per panel customer with its arm.

    Columns: customer_id, sms_received_yn, has_pre_month, has_post_month,
    analysis_included_yn. Repeated snapshot or send rows change nothing.
    """
    panel = balanced_panel(valid_snapshots(features, cfg), cfg)
    exposed = exposed_customers(sends, cfg)
    joined = panel.join(exposed, "customer_id", "left")
    both = (F.col("has_pre_month") == 1) & (F.col("has_post_month") == 1)
    return joined.select(
        "customer_id",
        F.coalesce(F.col("sms_received_yn"), F.lit(0)).alias("sms_received_yn"),
        "has_pre_month",
        "has_post_month",
        F.when(both, F.lit(1)).otherwise(F.lit(0)).alias("analysis_included_yn"),
    )

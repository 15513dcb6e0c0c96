"""Cheap approximate answers in one pass: HyperLogLog distinct counts and Greenwald-Khanna
quantiles, both built-in Spark aggregates that combine map-side and keep a fixed-size sketch
per group however large the group is.

Error targets: `REACH_RSD` keeps a per-campaign reach within 5 % and `INDEX_SKETCH` keeps the
satisfied-customer count within 2 %, both with a wide margin: 2**15 cells have a standard
error of about 0.6 %. `QUANTILE_ACCURACY` bounds the rank error of a quantile by 1/accuracy
of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosslift.config import StudyConfig
from crosslift.functions.columns import delivered
from crosslift.operators.reports import ARM

REACH_RSD = 0.01
INDEX_SKETCH = 15
QUANTILE_ACCURACY = 10_000


def approx_reach_by_campaign(sends: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Per campaign: estimated distinct recipients of delivered rows, and exact row count."""
    rows = sends.filter(delivered("send_status", cfg) & F.col("campaign_id").isNotNull())
    return rows.groupBy("campaign_id").agg(
        F.approx_count_distinct("customer_id", REACH_RSD).cast("double").alias("approx_recipients"),
        F.count(F.lit(1)).alias("delivered_rows"),
    )


def approx_item_count_quantiles(month: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of the item count per arm and month."""
    q = F.percentile_approx("satisfied_item_count", [0.5, 0.9], QUANTILE_ACCURACY)
    out = month.groupBy(ARM, "base_month").agg(q.alias("_q"), F.count(F.lit(1)).alias("rows"))
    return out.select(
        ARM, "base_month", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"), "rows"
    )


def approx_group_index(month: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Group index per arm and month with the satisfied-customer count estimated."""
    months = month.filter(F.col("base_month").isin(cfg.pre_month, cfg.post_month))
    satisfied_id = F.when(F.col("satisfied_item_count") >= 1, F.col("customer_id"))
    out = months.groupBy(ARM, "base_month").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(satisfied_id, INDEX_SKETCH)), F.lit(0)).cast("double").alias("satisfied_customers"),
        F.sum("product_total_count").cast("bigint").alias("product_total_count"),
    )
    return out.withColumn(
        "group_cross_index",
        F.when(F.col("satisfied_customers") > 0, F.col("product_total_count") / F.col("satisfied_customers")),
    )

"""Scoring snapshots on the cross-sell items.

Each item is a threshold rule on one measure. A snapshot's item count is the number of
rules it passes, and its customer cross index is that count, or NULL when it is 0.
Everything is one projection of built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosslift.config import ItemRule, StudyConfig
from crosslift.functions.columns import flag_sum, rule_flag
from crosslift.operators.population import valid_snapshots

ATTRIBUTES = ["customer_grade", "age_band", "tenure_months", "channel_active_yn"]


def item_flags(df: DataFrame, items: tuple[ItemRule, ...], keep: list[str]) -> DataFrame:
    """`keep` columns followed by one 0/1 flag per rule; a NULL measure gives 0."""
    return df.select(*keep, *[rule_flag(r).alias(r.flag_column) for r in items])


def item_counts(df: DataFrame, items: tuple[ItemRule, ...]) -> DataFrame:
    """Adds satisfied_item_count and product_total_count, both the sum of the flags."""
    n = flag_sum([r.flag_column for r in items])
    return df.withColumn("satisfied_item_count", n).withColumn("product_total_count", F.col("satisfied_item_count"))


def customer_index(df: DataFrame) -> DataFrame:
    """Adds customer_cross_index: the item count as a double when at least 1, else NULL."""
    n = F.col("product_total_count")
    return df.withColumn("customer_cross_index", F.when(F.col("satisfied_item_count") >= 1, n.cast("double")))


def score_rows(rows: DataFrame, items: tuple[ItemRule, ...], keep: list[str]) -> DataFrame:
    return customer_index(item_counts(item_flags(rows, items, keep), items))


def customer_month(features: DataFrame, population: DataFrame, cfg: StudyConfig) -> DataFrame:
    """The customer-month mart: every valid pre or post snapshot of an included customer.

    The inner join on customer_id drops NULL ids and keeps repeated snapshot rows repeated.
    Arm comes from the population; attributes are the row's own. Rows are scored before the
    join, so its shuffle carries flags and counts instead of the raw measures.
    """
    included = population.filter(F.col("analysis_included_yn") == 1).select("customer_id", "sms_received_yn")
    scored = score_rows(valid_snapshots(features, cfg), cfg.items, ["customer_id", "base_month", *ATTRIBUTES])
    rows = scored.join(included, "customer_id", "inner")
    return rows.select("customer_id", "base_month", "sms_received_yn", *scored.columns[2:])

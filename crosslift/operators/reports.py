"""The study's reports: group summary, effect, item contribution and movement.

Distinct customer counts are computed in two steps: first one row per (group, month,
customer) — a partial aggregation that needs no shuffle on data already partitioned by
customer — then plain sums over at most a few rows per group. This keeps the counts exact
with a single scan and avoids the row expansion Spark uses for several distinct aggregates.
Months and arms become columns by conditional aggregation over those few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosslift.config import StudyConfig
from crosslift.functions.columns import ratio, sms_group, verdict

ARM = "sms_received_yn"


def group_month_stats(month: DataFrame, by: Sequence[str] = (), assume_unique: bool = False) -> DataFrame:
    """Per (by..., arm, base_month): distinct customers, distinct satisfied customers, item
    total (every row counts, repeats included) and the group cross index."""
    return month_stats(month, [*by, ARM, "base_month"], assume_unique)


def month_stats(month: DataFrame, keys: Sequence[str], assume_unique: bool = False) -> DataFrame:
    """The group statistics of month rows per `keys`.

    With `assume_unique` the caller guarantees one row per (customer, month), as after
    loading through `ingest`; distinct counts are then plain counts, aggregated map-side
    per group, and no customer id is shuffled at all. On repeated rows the fast path
    would count a customer twice, so it is never the default.
    """
    if assume_unique:
        known = F.col("customer_id").isNotNull()
        return (
            month.groupBy(*keys)
            .agg(
                F.count("customer_id").alias("customer_count"),
                F.count_if(known & (F.col("satisfied_item_count") >= 1)).alias("satisfied_customer_count"),
                F.sum("product_total_count").alias("product_total_count"),
            )
            .withColumn("group_cross_index", ratio("product_total_count", "satisfied_customer_count"))
        )
    per_customer = month.groupBy(*keys, "customer_id").agg(
        F.max(F.when(F.col("satisfied_item_count") >= 1, F.lit(1)).otherwise(F.lit(0))).alias("_sat"),
        F.sum("product_total_count").alias("_items"),
    )
    known = F.col("customer_id").isNotNull()
    return (
        per_customer.groupBy(*keys)
        .agg(
            F.count("customer_id").alias("customer_count"),
            F.coalesce(F.sum(F.when(known, F.col("_sat"))), F.lit(0)).cast("bigint").alias("satisfied_customer_count"),
            F.sum("_items").alias("product_total_count"),
        )
        .withColumn("group_cross_index", ratio("product_total_count", "satisfied_customer_count"))
    )


_SUMMARY_MEASURES = ["customer_count", "satisfied_customer_count", "product_total_count", "group_cross_index"]


def group_summary(month: DataFrame, cfg: StudyConfig, by: Sequence[str] = (), assume_unique: bool = False) -> DataFrame:
    """One row per arm present: both months' counts and indexes, their change and growth.
    `assume_unique` is the fast path of `month_stats` for data with unique snapshots."""
    stats = group_month_stats(month, by, assume_unique)
    months = [(cfg.pre_suffix, cfg.pre_month), (cfg.post_suffix, cfg.post_month)]
    wide = stats.groupBy(*by, ARM).agg(
        *[
            F.max(F.when(F.col("base_month") == m, F.col(c))).alias(f"{c}_{sfx}")
            for sfx, m in months
            for c in _SUMMARY_MEASURES
        ]
    )
    pre_idx = F.col(f"group_cross_index_{cfg.pre_suffix}")
    post_idx = F.col(f"group_cross_index_{cfg.post_suffix}")
    return wide.select(
        *by,
        sms_group(ARM, cfg.labels).alias("sms_group"),
        ARM,
        *[f"{c}_{sfx}" for sfx, _ in months for c in _SUMMARY_MEASURES],
        (post_idx - pre_idx).alias("group_cross_index_diff"),
        (ratio(post_idx, pre_idx) - F.lit(1.0)).alias("group_cross_index_growth_rate"),
    )


def sms_effect(summary: DataFrame, cfg: StudyConfig, by: Sequence[str] = ()) -> DataFrame:
    """Difference in differences of the group index and its verdict.

    Without `by` this is a global aggregate, so it has exactly one row even when the
    summary is empty; a missing arm gives NULLs.
    """
    diff = F.col("group_cross_index_diff")
    grouped = summary.groupBy(*by) if by else summary.groupBy()
    eff = grouped.agg(
        F.max(F.when(F.col(ARM) == 1, diff)).alias("sms_received_cross_index_diff"),
        F.max(F.when(F.col(ARM) == 0, diff)).alias("sms_not_received_cross_index_diff"),
    )
    effect = F.col("sms_received_cross_index_diff") - F.col("sms_not_received_cross_index_diff")
    return eff.select(
        *by,
        "sms_received_cross_index_diff",
        "sms_not_received_cross_index_diff",
        effect.alias("estimated_sms_effect"),
        verdict(effect, cfg).alias("interpretation"),
    )


def item_contribution(month: DataFrame, cfg: StudyConfig, assume_unique: bool = False) -> DataFrame:
    """Per item: distinct customers holding it, by arm and month, each arm's change and the
    gap between the changes.

    One scan: per (arm, month, customer) the max of each flag, then per arm the sums of
    those maxima for each month (at most two rows of 2×16 counts), then those rows are
    turned into one row per item. No customer id leaves the first aggregation; with
    `assume_unique` (one row per customer and month) that aggregation is skipped and the
    flags are summed directly.
    """
    flags = cfg.flag_columns
    if assume_unique:
        per_customer = month.select(ARM, "base_month", "customer_id", *flags)
    else:
        per_customer = month.groupBy(ARM, "base_month", "customer_id").agg(*[F.max(f).alias(f) for f in flags])
    known = F.col("customer_id").isNotNull()

    def count_in(m: str, f: str):
        return F.coalesce(F.sum(F.when(known & (F.col("base_month") == m), F.col(f))), F.lit(0)).cast("bigint")

    per_arm = per_customer.groupBy(ARM).agg(
        *[count_in(cfg.pre_month, f).alias(f"{f}__pre") for f in flags],
        *[count_in(cfg.post_month, f).alias(f"{f}__post") for f in flags],
    )
    items = F.array(
        *[
            F.struct(
                F.lit(r.item_no).alias("item_no"),
                F.lit(r.label).alias("item_name"),
                F.col(f"{r.flag_column}__pre").alias("pre"),
                F.col(f"{r.flag_column}__post").alias("post"),
            )
            for r in cfg.items
        ]
    )
    long = per_arm.select(ARM, F.explode(items).alias("it")).select(ARM, "it.*")

    def arm_val(arm: int, c: str):
        return F.max(F.when(F.col(ARM) == arm, F.col(c)))

    wide = long.groupBy("item_no", "item_name").agg(
        arm_val(1, "pre").alias("sms_received_satisfied_count_pre"),
        arm_val(1, "post").alias("sms_received_satisfied_count_post"),
        arm_val(0, "pre").alias("sms_not_received_satisfied_count_pre"),
        arm_val(0, "post").alias("sms_not_received_satisfied_count_post"),
    )
    pre_s, post_s = cfg.pre_suffix, cfg.post_suffix
    e_diff = F.col("sms_received_satisfied_count_post") - F.col("sms_received_satisfied_count_pre")
    c_diff = F.col("sms_not_received_satisfied_count_post") - F.col("sms_not_received_satisfied_count_pre")
    return wide.select(
        "item_name",
        F.col("sms_received_satisfied_count_pre").alias(f"sms_received_satisfied_count_{pre_s}"),
        F.col("sms_received_satisfied_count_post").alias(f"sms_received_satisfied_count_{post_s}"),
        e_diff.alias("sms_received_diff"),
        F.col("sms_not_received_satisfied_count_pre").alias(f"sms_not_received_satisfied_count_{pre_s}"),
        F.col("sms_not_received_satisfied_count_post").alias(f"sms_not_received_satisfied_count_{post_s}"),
        c_diff.alias("sms_not_received_diff"),
        (e_diff - c_diff).alias("diff_gap"),
    )


def customer_movement(compare: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Compare rows per arm and movement type, and their share of the arm's rows."""
    counts = compare.groupBy(ARM, "movement_type").agg(F.count(F.lit(1)).alias("customer_count"))
    arm_total = F.sum("customer_count").over(Window.partitionBy(ARM))
    return counts.select(
        sms_group(ARM, cfg.labels).alias("sms_group"),
        ARM,
        "movement_type",
        "customer_count",
        ratio(F.col("customer_count"), arm_total).alias("customer_ratio"),
    )

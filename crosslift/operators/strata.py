"""Stratified effects: the difference in differences within each stratum of the compare mart.

Within a stratum and arm, customer_count is the number of compare rows and each month's
index is the item total over the rows with at least one item. The effect is the exposed
change minus the control change; an arm absent from a stratum leaves NULLs, not zeros.

Each report is a partial aggregation keyed by (stratum, arm) — only per-stratum totals
are shuffled — followed by a pivot of at most two rows per stratum. The stacked and
rollup reports expand each row into its strata before that aggregation, so six or three
reports still take one scan and one small shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosslift.config import StudyConfig
from crosslift.functions.columns import ratio

ARM = "sms_received_yn"

EFFECT_COLUMNS = [
    "sms_received_customer_count",
    "sms_received_cross_index_diff",
    "sms_not_received_customer_count",
    "sms_not_received_cross_index_diff",
    "estimated_sms_effect",
]


def _measures(cfg: StudyConfig) -> list[Column]:
    pre, post = cfg.pre_suffix, cfg.post_suffix
    return [
        F.col(f"product_total_count_{pre}").alias("_p0"),
        F.col(f"satisfied_item_count_{pre}").alias("_s0"),
        F.col(f"product_total_count_{post}").alias("_p1"),
        F.col(f"satisfied_item_count_{post}").alias("_s1"),
    ]


def effects_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """`rows` holds `keys`, the arm and the measures _p0, _s0, _p1, _s1."""
    per_arm = rows.groupBy(*keys, ARM).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_p0").alias("_items0"),
        F.count_if(F.col("_s0") >= 1).alias("_sat0"),
        F.sum("_p1").alias("_items1"),
        F.count_if(F.col("_s1") >= 1).alias("_sat1"),
    ).withColumn("_diff", ratio("_items1", "_sat1") - ratio("_items0", "_sat0"))

    def arm_val(arm: int, c: str) -> Column:
        return F.max(F.when(F.col(ARM) == arm, F.col(c)))

    out = per_arm.groupBy(*keys).agg(
        arm_val(1, "_n").alias("sms_received_customer_count"),
        arm_val(1, "_diff").alias("sms_received_cross_index_diff"),
        arm_val(0, "_n").alias("sms_not_received_customer_count"),
        arm_val(0, "_diff").alias("sms_not_received_cross_index_diff"),
    )
    return out.withColumn(
        "estimated_sms_effect", F.col("sms_received_cross_index_diff") - F.col("sms_not_received_cross_index_diff")
    )


def stratified_effect(compare: DataFrame, stratum: Column, name: str, cfg: StudyConfig) -> DataFrame:
    rows = compare.select(stratum.alias(name), ARM, *_measures(cfg))
    return effects_by_keys(rows, [name]).select(name, *EFFECT_COLUMNS)


def strata_columns(cfg: StudyConfig) -> list[tuple[str, Column]]:
    """The six strata as (name, expression), with each report's NULL replacement."""
    lab = cfg.labels
    return [
        ("pre_satisfied_item_count_band", F.col("pre_satisfied_item_count_band")),
        ("customer_grade", F.coalesce(F.col("customer_grade"), F.lit(lab.unknown))),
        ("pre_cross_index_band", F.col("pre_cross_index_band")),
        ("age_band", F.coalesce(F.col("age_band"), F.lit(lab.unknown))),
        ("tenure_band", F.col("tenure_band")),
        ("channel_active_yn", F.coalesce(F.col("channel_active_yn"), F.lit(lab.channel_fill))),
    ]


def _preset(name: str):
    def report(compare: DataFrame, cfg: StudyConfig) -> DataFrame:
        expr = dict(strata_columns(cfg))[name]
        return stratified_effect(compare, expr, name, cfg)

    report.__name__ = f"effect_by_{name}"
    report.__doc__ = f"The campaign effect within each value of {name}."
    return report


adjusted_by_pre_item_band = _preset("pre_satisfied_item_count_band")
adjusted_by_customer_grade = _preset("customer_grade")
adjusted_by_pre_cross_index_band = _preset("pre_cross_index_band")
adjusted_by_age_band = _preset("age_band")
adjusted_by_tenure_band = _preset("tenure_band")
adjusted_by_channel_active = _preset("channel_active_yn")

# report table suffix -> report function
STRATA_REPORTS = {
    "pre_item_band": adjusted_by_pre_item_band,
    "customer_grade": adjusted_by_customer_grade,
    "pre_cross_index_band": adjusted_by_pre_cross_index_band,
    "age_band": adjusted_by_age_band,
    "tenure_band": adjusted_by_tenure_band,
    "channel_active": adjusted_by_channel_active,
}


def all_strata_effects(compare: DataFrame, cfg: StudyConfig) -> DataFrame:
    """The six stratified reports stacked, from one scan of the compare mart."""
    strata = F.array(
        *[F.struct(F.lit(n).alias("stratum_type"), e.cast("string").alias("stratum")) for n, e in strata_columns(cfg)]
    )
    rows = compare.select(F.explode(strata).alias("_s"), ARM, *_measures(cfg)).select("_s.*", ARM, "_p0", "_s0", "_p1", "_s1")
    return effects_by_keys(rows, ["stratum_type", "stratum"]).select("stratum_type", "stratum", *EFFECT_COLUMNS)


def effect_rollup_grade_age(compare: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Effects per (grade, age band), per grade over all ages, and in total.

    grouping_level is 0 for pairs, 1 for grade subtotals (age_band NULL) and 2 for the
    total (both NULL). NULL grades and ages are first replaced by the unknown label.
    """
    unknown = F.lit(cfg.labels.unknown)
    grade = F.coalesce(F.col("customer_grade"), unknown)
    age = F.coalesce(F.col("age_band"), unknown)
    none = F.lit(None).cast("string")
    levels = F.array(
        F.struct(grade.alias("customer_grade"), age.alias("age_band"), F.lit(0).alias("grouping_level")),
        F.struct(grade.alias("customer_grade"), none.alias("age_band"), F.lit(1).alias("grouping_level")),
        F.struct(none.alias("customer_grade"), none.alias("age_band"), F.lit(2).alias("grouping_level")),
    )
    rows = compare.select(F.explode(levels).alias("_g"), ARM, *_measures(cfg)).select("_g.*", ARM, "_p0", "_s0", "_p1", "_s1")
    keys = ["customer_grade", "age_band", "grouping_level"]
    return effects_by_keys(rows, keys).select(*keys, *EFFECT_COLUMNS)

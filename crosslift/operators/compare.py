"""Before and after: each customer's pre and post scores on one row.

The pair is an inner equi-join of the pre and post slices of the month mart on
customer_id. Both slices come from data already hash-partitioned on customer_id, so the
join adds no shuffle of its own. Repeated snapshots multiply, as a join does; the quality
checks report them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosslift.config import StudyConfig
from crosslift.functions.columns import index_band, item_count_band, movement_type, tenure_band

SCORES = ["satisfied_item_count", "product_total_count", "customer_cross_index"]


def pair_periods(month: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Pre and post scores side by side; arm and attributes come from the pre row."""
    pre_sfx, post_sfx = cfg.pre_suffix, cfg.post_suffix
    pre = month.filter(F.col("base_month") == cfg.pre_month).select(
        "customer_id",
        "sms_received_yn",
        "customer_grade",
        "age_band",
        "tenure_months",
        "channel_active_yn",
        *[F.col(c).alias(f"{c}_{pre_sfx}") for c in SCORES],
    )
    post = month.filter(F.col("base_month") == cfg.post_month).select(
        "customer_id", *[F.col(c).alias(f"{c}_{post_sfx}") for c in SCORES]
    )
    return pre.join(post, "customer_id", "inner")


def period_deltas(paired: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Post minus pre for the three scores; NULL when either side is NULL."""
    pre_sfx, post_sfx = cfg.pre_suffix, cfg.post_suffix
    for c in SCORES:
        paired = paired.withColumn(f"{c}_diff", F.col(f"{c}_{post_sfx}") - F.col(f"{c}_{pre_sfx}"))
    return paired


def customer_compare(month: DataFrame, cfg: StudyConfig) -> DataFrame:
    """The compare mart: pairs, deltas, movement type and the three pre-period bands."""
    pre_sfx, post_sfx = cfg.pre_suffix, cfg.post_suffix
    lab = cfg.labels
    d = period_deltas(pair_periods(month, cfg), cfg)
    pre_n = F.col(f"satisfied_item_count_{pre_sfx}")
    post_n = F.col(f"satisfied_item_count_{post_sfx}")
    return d.select(
        "customer_id",
        "sms_received_yn",
        "customer_grade",
        "age_band",
        "tenure_months",
        "channel_active_yn",
        *[f"{c}_{pre_sfx}" for c in SCORES],
        *[f"{c}_{post_sfx}" for c in SCORES],
        *[f"{c}_diff" for c in SCORES],
        movement_type(pre_n, post_n, lab).alias("movement_type"),
        item_count_band(pre_n, lab).alias("pre_satisfied_item_count_band"),
        index_band(f"customer_cross_index_{pre_sfx}", lab).alias("pre_cross_index_band"),
        tenure_band("tenure_months", lab).alias("tenure_band"),
    )

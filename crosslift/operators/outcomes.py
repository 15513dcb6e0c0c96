"""A customer's before-and-after result on one row.

The group cross index needs, per month, the items held and the customers holding any. Once
each customer is reduced to these four numbers, a group's index change is a ratio of plain
sums, whatever groups are formed: no distinct counts and no further pass over the snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosslift.config import StudyConfig
from crosslift.functions.columns import ratio, verdict
from crosslift.operators.reports import ARM

MEASURES = ["pre_items", "pre_satisfied", "post_items", "post_satisfied"]


def customer_outcomes(month: DataFrame, cfg: StudyConfig, by: Sequence[str] = (ARM,)) -> DataFrame:
    """Per customer (and `by`): items held before and after, repeated snapshots adding up,
    and 1 where any snapshot of the month holds an item. NULL without a snapshot that month."""
    n = F.col("satisfied_item_count")
    aggs = []
    for period, m in (("pre", cfg.pre_month), ("post", cfg.post_month)):
        here = F.col("base_month") == m
        aggs.append(F.sum(F.when(here, n)).alias(f"{period}_items"))
        aggs.append(F.max(F.when(here, (n >= 1).cast("int"))).alias(f"{period}_satisfied"))
    return month.filter(F.col("customer_id").isNotNull()).groupBy(*by, "customer_id").agg(*aggs)


def index_change(member: Column | None = None) -> Column:
    """Aggregate expression: the group index after, minus before, of the rows in `member`."""

    def index(period: str) -> Column:
        items, satisfied = F.col(f"{period}_items"), F.col(f"{period}_satisfied")
        if member is not None:
            items, satisfied = F.when(member, items), F.when(member, satisfied)
        return ratio(F.sum(items), F.sum(satisfied))

    return index("post") - index("pre")


def effects(outcomes: DataFrame, cases: DataFrame, cfg: StudyConfig, customers: dict[str, Column]) -> DataFrame:
    """The study's effect for each row of `cases`, whose columns name the case in `outcomes`.

    `customers` names further counts to take per case, 0 where a case has no outcomes.
    """
    keys = cases.columns
    found = outcomes.groupBy(*keys).agg(
        *[c.alias(name) for name, c in customers.items()],
        index_change(F.col(ARM) == 1).alias("sms_received_cross_index_diff"),
        index_change(F.col(ARM) == 0).alias("sms_not_received_cross_index_diff"),
    )
    effect = F.col("sms_received_cross_index_diff") - F.col("sms_not_received_cross_index_diff")
    return cases.join(found, keys, "left").select(
        *keys,
        *[F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name) for name in customers],
        "sms_received_cross_index_diff",
        "sms_not_received_cross_index_diff",
        effect.alias("estimated_sms_effect"),
        verdict(effect, cfg).alias("interpretation"),
    )

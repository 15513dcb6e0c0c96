"""Hold-outs: customers a campaign chooses but deliberately does not message.

Chosen at random before the campaign, they are the cleanest comparison there is, since
nothing but the message tells them from the customers who got it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosslift.config import StudyConfig
from crosslift.functions.columns import in_window, is_zero_or_null, item_count_band
from crosslift.operators.outcomes import MEASURES, customer_outcomes, index_change
from crosslift.operators.scoring import score_rows
from crosslift.operators.targeting import exact_ranks


def assign_campaign_holdout(snapshots: DataFrame, cfg: StudyConfig, share: float = 0.1, seed: int = 0) -> DataFrame:
    """Split the customers of the latest month at random into held out (1) and to message (0).

    `snapshots` hold one row per customer and month. Within each band of items held, exactly
    `share` of the customers, rounded down, are held out: those first in the order of a seeded
    hash of their id. The same customers, share and seed therefore always give the same split.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, got {share}")
    latest = snapshots.agg(F.max("base_month")).first()[0]
    rows = snapshots.filter(
        (F.col("base_month") == latest) & is_zero_or_null("is_test_customer") & is_zero_or_null("is_closed_customer")
    )
    scored = score_rows(rows, cfg.items, ["customer_id"])
    customers = scored.select("customer_id", item_count_band("satisfied_item_count", cfg.labels).alias("item_band"))
    # There are five bands, so their sizes always fit a broadcast.
    sizes = customers.groupBy("item_band").agg(F.floor(F.count(F.lit(1)) * F.lit(Decimal(str(share)))).alias("_held"))
    ranked = exact_ranks(customers, ["item_band"], seed).join(F.broadcast(sizes), "item_band")
    return ranked.select(
        "customer_id", "item_band", (F.col("match_rank") <= F.col("_held")).cast("int").alias("holdout_yn")
    )


def _compared(month: DataFrame, exposures: DataFrame, holdouts: DataFrame, campaigns: DataFrame, cfg: StudyConfig) -> DataFrame:
    """One row per campaign and customer it messaged (`_sent`) or held out (`_held`), with the customer's outcomes."""
    pair = ["customer_id", "campaign_id"]
    held = (
        holdouts.filter(in_window("planned_send_date", cfg) & F.col("customer_id").isNotNull())
        .join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
        .select(*pair, F.lit(False).alias("_sent"), F.lit(True).alias("_held"))
    )
    sent = exposures.select(*pair, F.lit(True).alias("_sent"), F.lit(False).alias("_held"))
    members = sent.unionByName(held).groupBy(*pair).agg(F.max("_sent").alias("_sent"), F.max("_held").alias("_held"))
    return customer_outcomes(month, cfg).join(members, "customer_id")


def _effects(compared: DataFrame, *more: Column) -> DataFrame:
    exposed, control = F.col("_sent"), ~F.col("_sent")
    diffs = compared.groupBy("campaign_id").agg(
        F.count_if(exposed).alias("exposed_customers"),
        F.count_if(control).alias("holdout_customers"),
        F.count_if(exposed & F.col("_held")).alias("messaged_holdouts"),
        index_change(exposed).alias("exposed_cross_index_diff"),
        index_change(control).alias("holdout_cross_index_diff"),
        *more,
    )
    effect = F.col("exposed_cross_index_diff") - F.col("holdout_cross_index_diff")
    return diffs.filter(F.col("holdout_customers") > 0).withColumn("estimated_effect", effect)


def holdout_effect(
    month: DataFrame, exposures: DataFrame, holdouts: DataFrame, campaigns: DataFrame, cfg: StudyConfig
) -> DataFrame:
    """Per campaign: the index change of its exposed customers against that of its hold-outs.

    `exposures` are distinct (customer_id, campaign_id) pairs of delivered messages. A hold-out
    whom the campaign messaged by mistake counts as exposed, and in `messaged_holdouts`.
    """
    return _effects(_compared(month, exposures, holdouts, campaigns, cfg))


# Below this a campaign's variance is rounding error: all its customers moved alike.
LEAST_VARIANCE = 1e-12


def pooled_holdout_effect(
    month: DataFrame, exposures: DataFrame, holdouts: DataFrame, campaigns: DataFrame, cfg: StudyConfig
) -> DataFrame:
    """The effects of `holdout_effect` averaged by their precision, with a 95 % interval.

    A customer's influence on a campaign's effect is how much the effect moves with that
    customer (an index is a ratio of sums, so this is linear in the customer's items). A
    campaign's variance is the sum of its squared influences. Campaigns share customers, so the
    interval comes from each customer's influence on the pooled effect, summed over campaigns.
    Campaigns with one customer on either side, or without an effect, are left out.
    """
    compared = _compared(month, exposures, holdouts, campaigns, cfg).checkpoint()
    sums = []
    for side, member in (("_exposed", F.col("_sent")), ("_control", ~F.col("_sent"))):
        sums += [F.sum(F.when(member, F.col(m))).cast("double").alias(f"{side}_{m}") for m in MEASURES]
    effects = _effects(compared, *sums).filter("estimated_effect is not null and exposed_customers > 1 and holdout_customers > 1")

    def influence(side: str) -> Column:
        def part(period: str) -> Column:
            items, satisfied = F.col(f"{side}_{period}_items"), F.col(f"{side}_{period}_satisfied")
            return (F.col(f"{period}_items") - items / satisfied * F.col(f"{period}_satisfied")) / satisfied

        return part("post") - part("pre")

    # One row per campaign: AQE broadcasts it where it is small.
    moved = compared.join(effects.drop("exposed_customers", "holdout_customers"), "campaign_id").select(
        "customer_id", "campaign_id", F.when(F.col("_sent"), influence("_exposed")).otherwise(-influence("_control")).alias("_influence")
    )
    variances = moved.groupBy("campaign_id").agg(F.sum(F.col("_influence") ** 2).alias("_variance")).filter(F.col("_variance") >= LEAST_VARIANCE)
    weights = variances.select("campaign_id", (1 / F.col("_variance")).alias("_weight"))
    pooled = effects.join(weights, "campaign_id").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum("_weight").alias("_total"),
        F.sum(F.col("_weight") * F.col("estimated_effect")).alias("_effect"),
    )
    per_customer = moved.join(weights, "campaign_id").groupBy("customer_id").agg(F.sum(F.col("_weight") * F.col("_influence")).alias("_moved"))
    squares = per_customer.agg(F.sum(F.col("_moved") ** 2).alias("_squares"))
    error, effect = F.sqrt("_squares") / F.col("_total"), F.col("_effect") / F.col("_total")
    # Both sides are single rows.
    return pooled.join(F.broadcast(squares), F.lit(True)).select(
        "campaigns",
        effect.alias("pooled_effect"),
        error.alias("standard_error"),
        (effect - 1.96 * error).alias("lower"),
        (effect + 1.96 * error).alias("upper"),
    )

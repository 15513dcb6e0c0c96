"""Which product a message should push to whom.

Per item, customers alike before the campaign form a cell: whether they hold the item, how
many items they hold, their grade and age band. A cell's share of customers holding the item
afterwards, taken per arm, is the learned probability with and without a message. Cells too
small to trust in either arm are pooled, so the probabilities still average to what was
observed. All of it is one aggregation; nothing is fitted in passes over the customers.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosslift.config import StudyConfig
from crosslift.functions.columns import ratio
from crosslift.operators.gains import held_items
from crosslift.operators.reports import ARM
from crosslift.operators.scoring import score_rows
from crosslift.operators.targeting import clean_text
from crosslift.session import shared_root

PROFILE = ["pre_items", "grade_key", "age_key"]
CELL = ["item_no", "held_pre", *PROFILE]


def customer_items(month: DataFrame, cfg: StudyConfig) -> DataFrame:
    """One row per customer and item: held before, held after, and the profile before. Of
    several snapshots before, the one with the most items gives the profile."""
    profile = F.struct(
        F.col("satisfied_item_count").alias("pre_items"),
        clean_text("customer_grade").alias("grade_key"),
        clean_text("age_band").alias("age_key"),
    )
    customers = month.groupBy("customer_id", ARM).agg(
        held_items(cfg, cfg.pre_month).alias("_before"),
        held_items(cfg, cfg.post_month).alias("_after"),
        F.max(F.when(F.col("base_month") == cfg.pre_month, profile)).alias("_profile"),
    )
    items = F.array(
        *[
            F.struct(
                F.lit(r.item_no).alias("item_no"),
                F.getbit("_before", F.lit(i)).cast("int").alias("held_pre"),
                F.getbit("_after", F.lit(i)).cast("int").alias("held_post"),
            )
            for i, r in enumerate(cfg.items)
        ]
    )
    # The profile and bits are read twice: to learn the cells and to score the customers.
    shared_root(month.sparkSession)
    return customers.checkpoint().select("customer_id", ARM, "_profile.*", F.inline(items))


def learned_cells(rows: DataFrame, min_cell: int) -> DataFrame:
    """Per cell, the probability of holding the item afterwards with and without a message.

    An arm that a pool lacks takes the share over all customers who held the item alike, then
    over all customers; an arm without any customer gives NULL. For cells that `rows` lack,
    those without a profile hold what such a cell would get.
    """
    counts = rows.groupBy(*CELL).agg(
        *[F.count_if(F.col(ARM) == arm).alias(f"_n{arm}") for arm in (0, 1)],
        *[F.sum(F.when(F.col(ARM) == arm, F.col("held_post")).otherwise(0)).alias(f"_k{arm}") for arm in (0, 1)],
    )
    unseen = [F.lit(None).alias(c) for c in PROFILE] + [F.lit(0).alias(c) for c in ("_n0", "_n1", "_k0", "_k1")]
    both = F.explode(F.array(F.lit(0), F.lit(1))).alias("held_pre")
    counts = counts.unionByName(counts.select("item_no").distinct().select("item_no", both).select("*", *unseen))
    enough = (F.col("_n0") >= min_cell) & (F.col("_n1") >= min_cell)
    pooled = counts.withColumn("_own", F.when(enough, F.struct(*PROFILE)))

    def share(arm: int) -> Column:
        levels = (["item_no", "held_pre", "_own"], ["item_no", "held_pre"], ["item_no"])
        windows = [Window.partitionBy(*keys) for keys in levels]
        return F.coalesce(*[ratio(F.sum(f"_k{arm}").over(w), F.sum(f"_n{arm}").over(w)) for w in windows])

    return pooled.select(*CELL, share(1).alias("p_if_messaged"), share(0).alias("p_if_not"))


def item_uplift_scores(month: DataFrame, cfg: StudyConfig, min_cell: int = 200) -> DataFrame:
    """Per customer and item: the learned probability of holding it if messaged and if not, the
    gap, and the rank of the items not yet held by that gap."""
    rows = customer_items(month, cfg)
    scored = rows.join(learned_cells(rows, min_cell), CELL).withColumn("uplift", F.col("p_if_messaged") - F.col("p_if_not"))
    best = Window.partitionBy("customer_id", "held_pre").orderBy(F.col("uplift").desc_nulls_last(), "item_no")
    return scored.select(
        "customer_id",
        "item_no",
        "held_pre",
        "p_if_messaged",
        "p_if_not",
        "uplift",
        F.when(F.col("held_pre") == 0, F.row_number().over(best)).alias("push_rank"),
    )


def next_campaign_audience(month: DataFrame, snapshots: DataFrame, holdout: DataFrame, cfg: StudyConfig, min_cell: int = 200) -> DataFrame:
    """Whom the next campaign messages, whom it holds out, and which item each message pushes.

    Learns from the study's customer-month mart, as `item_uplift_scores`, and applies that to
    `snapshots`, the latest row of each customer of `holdout` (with holdout_yn). The item pushed
    is the one not yet held with the greatest gain; customers whom no message would move are
    skipped. Customers alike are judged once.
    """
    flags = [F.col(c).cast("long") * F.lit(1 << i) for i, c in enumerate(cfg.flag_columns)]
    scored = score_rows(snapshots, cfg.items, ["customer_id", "customer_grade", "age_band"])
    likeness = ["_held", *PROFILE]
    customers = scored.select(
        "customer_id", functools.reduce(operator.add, flags).alias("_held"), F.col("satisfied_item_count").alias("pre_items"),
        clean_text("customer_grade").alias("grade_key"), clean_text("age_band").alias("age_key"),
    )
    missing = F.array_compact(F.array(*[F.when(F.getbit("_held", F.lit(i)) == 0, F.lit(r.item_no)) for i, r in enumerate(cfg.items)]))
    open_items = customers.select(*likeness).distinct().select("*", F.explode(missing).alias("item_no"), F.lit(0).alias("held_pre"))
    gain = F.col("p_if_messaged") - F.col("p_if_not")
    cells = learned_cells(customer_items(month, cfg), min_cell).select(*CELL, gain.alias("gain")).checkpoint()
    others = cells.filter("pre_items is null").select("item_no", "held_pre", F.col("gain").alias("other_gain"))
    seen = cells.filter("pre_items is not null").withColumn("seen", F.lit(True))
    gains = open_items.join(seen, CELL, "left").join(others, ["item_no", "held_pre"], "left")
    gains = gains.withColumn("gain", F.when(F.col("seen"), F.col("gain")).otherwise(F.col("other_gain"))).filter("gain is not null")
    best = gains.groupBy(*likeness).agg(F.min(F.struct((-F.col("gain")).alias("loss"), "item_no")).alias("_best"))
    decision = F.when(F.col("holdout_yn") == 1, "hold_out").when(F.col("_best.loss") < 0, "message").otherwise("skip")
    rows = holdout.select("customer_id", "holdout_yn").join(customers, "customer_id").join(best, likeness, "left")
    return rows.select("customer_id", decision.alias("decision"), "_best.item_no", (-F.col("_best.loss")).alias("expected_gain"))

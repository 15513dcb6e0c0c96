"""What lies behind a change of the index: which customers moved it, whether the gains last,
how they grow after the first message, whether the promoted item was taken up, and whether the
balances themselves rose."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosslift.config import StudyConfig
from crosslift.functions.columns import delivered, in_window, ratio
from crosslift.operators.population import exposed_customers, valid_snapshots
from crosslift.operators.reports import ARM


def index_change_decomposition(compare: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Each arm's index change, split into what kept, newly satisfied and lapsed rows did.

    The index averages items over satisfied customers only, so winning a one-item customer can
    lower it. The three parts sum to the change; a part without its divisor is NULL.
    """
    pre, post = (F.col(f"satisfied_item_count_{s}") for s in (cfg.pre_suffix, cfg.post_suffix))
    kept = (pre >= 1) & (post >= 1)
    sums = compare.groupBy(ARM).agg(
        F.count_if(kept).alias("kept_rows"),
        F.count_if((pre < 1) & (post >= 1)).alias("new_rows"),
        F.count_if((pre >= 1) & (post < 1)).alias("lapsed_rows"),
        F.sum(pre).alias("_pre"),
        F.sum(post).alias("_post"),
        F.sum(F.when(kept, pre)).alias("_kept_pre"),
        F.sum(F.when(kept, post)).alias("_kept_post"),
    )
    pre_index = ratio(F.col("_pre"), F.col("kept_rows") + F.col("lapsed_rows"))
    post_index = ratio(F.col("_post"), F.col("kept_rows") + F.col("new_rows"))
    kept_pre, kept_post = ratio("_kept_pre", "kept_rows"), ratio("_kept_post", "kept_rows")
    return sums.select(
        ARM,
        "kept_rows",
        "new_rows",
        "lapsed_rows",
        (post_index - pre_index).alias("index_diff"),
        (kept_post - kept_pre).alias("kept_change"),
        (post_index - kept_post).alias("new_change"),
        (kept_pre - pre_index).alias("lapsed_change"),
    )


def held_items(cfg: StudyConfig, month: str | None = None) -> Column:
    """Aggregate expression: the items that any row of the group (of `month`, if given) holds,
    one bit per item in rule order."""
    bits = functools.reduce(operator.add, [F.col(f).cast("long") * F.lit(1 << i) for i, f in enumerate(cfg.flag_columns)])
    return F.bit_or(bits if month is None else F.when(F.col("base_month") == month, bits))


def _bit(mask: str, i: int) -> Column:
    return F.col(mask).bitwiseAND(F.lit(1 << i)) != 0


def gain_persistence(scored: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Per arm, item and later month: of the customers who gained the item between the compared
    months, how many are still observed and still hold it.

    `scored` holds the population's scored rows of all months. Customers are reduced to the
    items they gained and hold, as bits, and counted per pattern; only patterns become rows.
    """
    month, held = F.col("base_month"), F.col("_held")
    per_month = scored.groupBy(ARM, "customer_id", "base_month").agg(held_items(cfg).alias("_held"))
    later = F.when(month > cfg.post_month, F.struct(month.alias("base_month"), held.alias("_held")))
    gained = F.col("_after").bitwiseAND(F.bitwise_not("_before"))
    customers = (
        per_month.groupBy(ARM, "customer_id")
        .agg(
            F.max(F.when(month == cfg.pre_month, held)).alias("_before"),
            F.max(F.when(month == cfg.post_month, held)).alias("_after"),
            F.collect_list(later).alias("_later"),
        )
        .select(ARM, gained.alias("_gained"), "_later")
        .filter(F.col("_gained") != 0)
    )
    # An entry without a month stands for the customer itself, whether observed later or not.
    itself = F.array(F.struct(F.lit(None).cast("string").alias("base_month"), F.lit(0).cast("long").alias("_held")))
    patterns = (
        customers.select(ARM, "_gained", F.inline(F.concat(itself, "_later")))
        .groupBy(ARM, "_gained", "base_month", F.col("_held").bitwiseAND(F.col("_gained")).alias("_kept"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    items = F.array(
        *[
            F.when(_bit("_gained", i), F.struct(F.lit(r.label).alias("item_name"), _bit("_kept", i).alias("_still")))
            for i, r in enumerate(cfg.items)
        ]
    )
    counts = (
        patterns.select(ARM, "base_month", "_n", F.inline(F.array_compact(items)))
        .groupBy(ARM, "item_name", "base_month")
        .agg(F.sum("_n").alias("observed"), F.coalesce(F.sum(F.when(F.col("_still"), F.col("_n"))), F.lit(0)).alias("still_held"))
    )
    gainers = F.max(F.when(month.isNull(), F.col("observed"))).over(Window.partitionBy(ARM, "item_name"))
    return (
        counts.withColumn("gained", gainers)
        .filter(month.isNotNull())
        .select(ARM, "item_name", "base_month", "gained", "observed", "still_held", ratio("still_held", "observed").alias("held_share"))
    )


def _month_number(date_text: Column) -> Column:
    return F.substring(date_text, 1, 4).cast("int") * 12 + F.substring(date_text, 6, 2).cast("int")


def effect_by_months_since_message(scored: DataFrame, sends: DataFrame, cfg: StudyConfig) -> DataFrame:
    """The exposed customers' index by months since their first delivered message in the window,
    against the control arm's index in the same calendar months.

    `scored` holds the population's scored rows of all months. Months before the message show
    whether the gap was there already.
    """
    first = (
        sends.filter(delivered("send_status", cfg) & in_window("send_date", cfg) & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("send_date").alias("_first"))
    )
    n = F.col("satisfied_item_count")
    per_customer = scored.groupBy(ARM, "customer_id", "base_month").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(n).alias("_items"), F.max((n >= 1).cast("int")).alias("_satisfied")
    )
    since = _month_number(F.col("base_month")) - _month_number(F.col("_first").cast("string"))
    months = (
        per_customer.join(first, "customer_id", "left")
        .groupBy(ARM, "base_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("_customers"), *[F.sum(c).alias(c) for c in ("_rows", "_items", "_satisfied")])
    )
    control = F.max(F.when(F.col(ARM) == 0, ratio("_items", "_satisfied"))).over(Window.partitionBy("base_month"))
    exposed = months.withColumn("_control", control).filter(F.col(ARM) == 1)
    compared = F.when(F.col("_control").isNotNull(), F.col("_rows"))
    # A customer has one first message, so it appears once per month and distance: sums of
    # customers over months count nobody twice.
    out = exposed.groupBy("months_since").agg(
        F.sum("_customers").alias("customers"),
        ratio(F.sum("_items"), F.sum("_satisfied")).alias("exposed_cross_index"),
        ratio(F.sum(F.col("_control") * F.col("_rows")), F.sum(compared)).alias("control_cross_index"),
    )
    return out.withColumn("index_gap", F.col("exposed_cross_index") - F.col("control_cross_index"))


def promoted_item_effect(month: DataFrame, sends: DataFrame, promoted: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Per campaign that promoted an item: the change in the share of its exposed customers
    holding that very item, against the same change among control customers.

    `promoted` gives each campaign's `flag_column`; one that no rule has means no item.
    """
    items = month.sparkSession.createDataFrame(
        [(i, r.flag_column, r.label) for i, r in enumerate(cfg.items)], "_item int, flag_column string, item_name string"
    )
    pairs = (
        sends.filter(delivered("send_status", cfg) & in_window("send_date", cfg) & F.col("customer_id").isNotNull())
        .select("customer_id", "campaign_id")
        .distinct()
        .join(promoted.join(items, "flag_column").select("campaign_id", "_item", "item_name"), "campaign_id")
    )
    customers = month.groupBy(ARM, "customer_id").agg(
        held_items(cfg, cfg.pre_month).alias("_before"), held_items(cfg, cfg.post_month).alias("_after")
    )

    def change(holds) -> Column:
        before, after = (F.sum(holds(c).cast("int")) for c in ("_before", "_after"))
        return ratio(after, F.count(F.lit(1))) - ratio(before, F.count(F.lit(1)))

    shares = customers.filter(F.col(ARM) == 0).agg(
        F.array(*[change(functools.partial(_bit, i=i)) for i in range(len(cfg.items))]).alias("_changes")
    )
    control = shares.select(F.posexplode("_changes").alias("_item", "control_share_diff"))
    exposed = (
        customers.join(pairs, "customer_id")
        .groupBy("campaign_id", "_item", "item_name")
        .agg(
            F.count(F.lit(1)).alias("exposed_customers"),
            change(lambda c: F.getbit(F.col(c), F.col("_item")) == 1).alias("exposed_share_diff"),
        )
    )
    return exposed.join(control, "_item", "left").select(
        "campaign_id",
        "item_name",
        "exposed_customers",
        "exposed_share_diff",
        "control_share_diff",
        (F.col("exposed_share_diff") - F.col("control_share_diff")).alias("item_effect"),
    )


def measure_value_effect(features: DataFrame, sends: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Per item: the difference in differences of its measure's own mean, without a threshold.

    One pass over the snapshots: each customer's values are summed per compared month, and the
    same row tells whether the customer is in the panel. NULL values count as 0.
    """
    rows = valid_snapshots(features, cfg).filter(F.col("customer_id").isNotNull())
    periods = {"pre": F.col("base_month") == cfg.pre_month, "post": F.col("base_month") == cfg.post_month}
    columns = {f"_{p}_{i}": F.when(here, F.coalesce(F.col(r.source_column), F.lit(0)))
               for p, here in periods.items() for i, r in enumerate(cfg.items)}
    panel = (
        rows.groupBy("customer_id")
        .agg(*[F.count_if(here).alias(f"_{p}") for p, here in periods.items()], *[F.sum(c).alias(n) for n, c in columns.items()])
        .filter((F.col("_pre") > 0) & (F.col("_post") > 0))
    )
    arms = (
        panel.join(exposed_customers(sends, cfg), "customer_id", "left")
        .groupBy(F.coalesce(F.col(ARM), F.lit(0)).alias(ARM))
        .agg(*[F.sum(c).alias(c) for c in ("_pre", "_post", *columns)])
    )
    values = F.array(
        *[
            F.struct(
                F.lit(r.source_column).alias("source_column"),
                F.lit(r.label).alias("item_name"),
                (ratio(f"_post_{i}", "_post") - ratio(f"_pre_{i}", "_pre")).alias("_diff"),
            )
            for i, r in enumerate(cfg.items)
        ]
    )
    out = arms.select(ARM, F.inline(values)).groupBy("source_column", "item_name").agg(
        F.max(F.when(F.col(ARM) == 1, F.col("_diff"))).alias("sms_received_diff"),
        F.max(F.when(F.col(ARM) == 0, F.col("_diff"))).alias("sms_not_received_diff"),
    )
    return out.withColumn("value_effect", F.col("sms_received_diff") - F.col("sms_not_received_diff"))

"""How customers come to hold items: when the first one, which ones together, and in what order.

A customer's items are kept as bits of one number, in rule order. Customers alike are counted
first; sets and sequences of items are then drawn up once per kind of customer.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosslift.config import StudyConfig
from crosslift.functions.columns import col, is_zero_or_null, ratio, rule_flag
from crosslift.operators.gains import held_items
from crosslift.operators.population import exposed_customers
from crosslift.operators.reports import ARM


def open_snapshots(snapshots: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Rows of customers that are neither test accounts nor closed, with their item flags."""
    rows = snapshots.filter(is_zero_or_null("is_test_customer") & is_zero_or_null("is_closed_customer"))
    return rows.select("customer_id", "base_month", *[rule_flag(r).alias(r.flag_column) for r in cfg.items])


def item_mask(cfg: StudyConfig) -> Column:
    """The row's items, one bit each."""
    return functools.reduce(operator.add, [F.col(c).cast("long") * F.lit(1 << i) for i, c in enumerate(cfg.flag_columns)])


def items_in(mask: Column, cfg: StudyConfig) -> Column:
    """The item_no of each bit set in `mask`, in rule order."""
    return F.array_compact(F.array(*[F.when(mask.bitwiseAND(F.lit(1 << i)) != 0, F.lit(r.item_no)) for i, r in enumerate(cfg.items)]))


def _months(month: str | Column) -> Column:
    """Months since year 0 of a yyyy-MM text."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def time_to_first_item(snapshots: DataFrame, sends: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Per arm and month after the pre month: customers still without an item, and how many hold a first one.

    Follows customers whose pre-month row holds nothing; one who leaves counts until its last
    row. `share_without` is the estimated share that holds nothing yet (Kaplan and Meier).
    """
    month, holds = F.col("base_month"), item_mask(cfg) != 0
    later = month > cfg.pre_month
    followed = (
        open_snapshots(snapshots, cfg)
        .groupBy("customer_id")
        .agg(
            F.bool_or(F.when(month == cfg.pre_month, holds)).alias("_held"),
            F.min(F.when(later & holds, month)).alias("_first"),
            F.max(F.when(later, month)).alias("_last"),
        )
        .filter("not _held and _last is not null")
    )
    ends = _months(F.coalesce("_first", "_last")) - _months(F.lit(cfg.pre_month))
    arms = followed.join(exposed_customers(sends, cfg), "customer_id", "left").groupBy(F.coalesce(ARM, F.lit(0)).alias(ARM), ends.alias("end"))
    counts = arms.agg(F.count(F.lit(1)).alias("n"), F.count("_first").alias("gained"))
    # From here on there is a row per arm and month.
    per_arm = counts.groupBy(ARM).agg(F.collect_list(F.struct("end", "n", "gained")).alias("_ends"), F.max("end").alias("_until"))
    rows = per_arm.select(ARM, "_ends", F.explode(F.sequence(F.lit(1), "_until")).alias("months"))

    def total(name: str, where) -> Column:
        return F.aggregate(F.filter("_ends", where), F.lit(0).cast("long"), lambda acc, x: acc + x[name])

    rows = rows.select(
        ARM, "months", total("n", lambda x: x["end"] >= F.col("months")).alias("at_risk"), total("gained", lambda x: x["end"] == F.col("months")).alias("gained")
    )
    so_far = Window.partitionBy(ARM).orderBy("months")
    return rows.withColumn("share_without", F.product(1 - F.col("gained") / F.col("at_risk")).over(so_far))


def _subsets(bits: Column) -> Column:
    """All sums of the different powers of two in the array `bits`."""
    return F.aggregate(bits, F.array(F.lit(0).cast("long")), lambda acc, b: F.concat(acc, F.transform(acc, lambda x: x + b)))


def _bits(mask: Column, cfg: StudyConfig) -> Column:
    return F.filter(F.array(*[F.lit(1 << i).cast("long") for i in range(len(cfg.items))]), lambda b: mask.bitwiseAND(b) != 0)


def _often(customers: str | Column, everyone: int, min_share: float) -> Column:
    return (col(customers) >= 1) & (col(customers) / F.lit(max(1, everyone)).cast("double") >= min_share)


def frequent_items(masks: DataFrame, everyone: int, min_share: float, cfg: StudyConfig) -> DataFrame:
    """`masks` without items that too few of the customers (summed over n) have.

    No set or sequence with such an item can have more, so leaving them out changes no result.
    """
    per_item = [F.sum(F.when(F.col("mask").bitwiseAND(F.lit(1 << i)) != 0, F.col("n")).otherwise(0)) for i in range(len(cfg.items))]
    often = functools.reduce(operator.add, [F.when(_often(n, everyone, min_share), F.lit(1 << i)).otherwise(0).cast("long") for i, n in enumerate(per_item)])
    # A single row.
    return masks.join(F.broadcast(masks.agg(often.alias("_kept"))), F.lit(True)).withColumn("mask", F.col("mask").bitwiseAND(F.col("_kept"))).drop("_kept")


def item_sets_gained(month: DataFrame, cfg: StudyConfig, min_share: float = 0.005) -> DataFrame:
    """Sets of three or more items gained together by at least `min_share` of the customers, overall and per arm.

    `month` is the customer-month mart. A customer gains an item that no pre-month row holds and
    some post-month row does.
    """
    customers = month.filter("customer_id is not null").groupBy(ARM, "customer_id").agg(held_items(cfg, cfg.pre_month).alias("_pre"), held_items(cfg, cfg.post_month).alias("_post"))
    gained = F.coalesce("_post", F.lit(0)).bitwiseAND(F.bitwise_not(F.coalesce("_pre", F.lit(0))))
    masks = customers.groupBy(ARM, gained.alias("mask")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    totals = masks.agg(F.sum("n").alias("_all"), *[F.sum(F.when(F.col(ARM) == arm, F.col("n"))).alias(f"_arm{arm}") for arm in (0, 1)]).first()
    everyone = totals["_all"] or 0
    sets = frequent_items(masks, everyone, min_share, cfg).filter(F.bit_count("mask") > 2)
    sets = sets.select(ARM, "n", F.explode(_subsets(_bits(F.col("mask"), cfg))).alias("mask")).filter(F.bit_count("mask") > 2)
    counts = sets.groupBy("mask").agg(F.sum("n").alias("customers"), *[F.sum(F.when(F.col(ARM) == arm, F.col("n")).otherwise(0)).alias(f"_n{arm}") for arm in (0, 1)])
    return counts.filter(_often("customers", everyone, min_share)).select(
        F.array_join(F.array_sort(items_in(F.col("mask"), cfg)), ",").alias("items"),
        "customers",
        ratio("customers", F.lit(everyone)).alias("share"),
        ratio("_n1", F.lit(totals["_arm1"]).cast("long")).alias("sms_received_share"),
        ratio("_n0", F.lit(totals["_arm0"]).cast("long")).alias("sms_not_received_share"),
    )


def item_adoption_order(snapshots: DataFrame, cfg: StudyConfig, min_share: float = 0.01) -> DataFrame:
    """Sequences of items that at least `min_share` of the customers took up in that order.

    `snapshots` hold one row per customer and month. An item is taken up in the first month that
    holds it; those of the customer's first row don't count. Each step is a later month.
    """
    rows = open_snapshots(snapshots, cfg)
    firsts = [F.min(F.when(F.col(c) == 1, F.col("base_month"))).alias(c) for c in cfg.flag_columns]
    customers = rows.groupBy("customer_id").agg(F.min("base_month").alias("_start"), *firsts)
    taken = F.array(*[F.when(F.col(c) > F.col("_start"), F.struct(F.col(c).alias("month"), F.lit(1 << i).cast("long").alias("bit"))) for i, c in enumerate(cfg.flag_columns)])
    taken = F.array_compact(taken)
    # Only the order counts, not the months: one mask per month with new items.
    months = F.array_sort(F.array_distinct(F.transform(taken, lambda x: x["month"])))
    steps = F.transform(months, lambda m: F.aggregate(F.filter(taken, lambda x: x["month"] == m), F.lit(0).cast("long"), lambda acc, x: acc + x["bit"]))
    orders = customers.select(steps.alias("steps")).groupBy("steps").agg(F.count(F.lit(1)).alias("n"))
    orders = orders.withColumn("mask", F.aggregate("steps", F.lit(0).cast("long"), lambda acc, x: acc + x)).checkpoint()
    everyone = orders.agg(F.sum("n")).first()[0] or 0
    often = frequent_items(orders, everyone, min_share, cfg).filter(F.bit_count("mask") > 1)

    sequence = "struct<items:string,mask:bigint>"
    start = F.array(F.struct(F.lit("").alias("items"), F.lit(0).cast("long").alias("mask")).cast(sequence))

    def further(acc: Column, step: Column) -> Column:
        """The sequences so far, and each of them with one more item of this step."""
        new = F.filter(F.array(*[F.struct(F.lit(str(r.item_no)).alias("items"), F.lit(1 << i).cast("long").alias("mask")) for i, r in enumerate(cfg.items)]), lambda x: step.bitwiseAND(x["mask"]) != 0)
        longer = F.transform(acc, lambda s: F.transform(new, lambda x: F.struct(F.concat(s["items"], F.lit(">"), x["items"]).alias("items"), (s["mask"] + x["mask"]).alias("mask")).cast(sequence)))
        return F.concat(acc, F.flatten(longer))

    kept = F.transform("steps", lambda x: x.bitwiseAND(F.col("mask")))
    found = often.select("n", F.inline(F.aggregate(kept, start, further))).filter(F.bit_count("mask") > 1)
    followers = found.groupBy("items", "mask").agg(F.sum("n").alias("customers")).filter(_often("customers", everyone, min_share))
    both = often.select("n", F.explode(_subsets(_bits(F.col("mask"), cfg))).alias("mask")).groupBy("mask").agg(F.sum("n").alias("took_all"))
    return followers.join(both, "mask").select(F.substring("items", 2, 1 << 20).alias("items"), "customers", "took_all", ratio("customers", "took_all").alias("order_share"))

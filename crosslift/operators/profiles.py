"""Profiles of the raw inputs: what arrived, what is missing, malformed, late or repeated.

These run before a study to show what its exact-text rules will silently drop (a status
spelled 'sent', a month written '2025/12') and how complete the panel is. Each is a
single scan with partial aggregation; distinct counts are taken in two steps (one row per
group and id, then a count), and wide per-column counters are computed in one
aggregation and only then turned into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosslift.config import ItemRule, StudyConfig
from crosslift.functions.columns import delivered, in_window, is_zero_or_null, ratio, rule_flag, well_formed_month
from crosslift.sources.schemas import FEATURES_SCHEMA


def _distinct_count(df: DataFrame, keys: list[str], id_col: str, extra: list[Column] | None = None) -> DataFrame:
    """Per `keys`: rows (every row counts) and distinct non-NULL `id_col`, plus `extra`
    aggregates which must be sums or extrema of per-(keys, id) partial columns."""
    per_id = df.groupBy(*keys, id_col).agg(F.count(F.lit(1)).alias("_rows"))
    return per_id.groupBy(*keys).agg(
        F.sum("_rows").alias("rows"), F.count(id_col).alias("_ids"), *(extra or [])
    )


def attribute_value_profile(features: DataFrame) -> DataFrame:
    """Each value of grade, age band and channel exactly as given (NULL is a value), with
    its rows and distinct customers."""
    attrs = F.array(
        *[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ("customer_grade", "age_band", "channel_active_yn")]
    )
    long = features.select("customer_id", F.explode(attrs).alias("_a")).select("_a.attribute", "_a.value", "customer_id")
    out = _distinct_count(long, ["attribute", "value"], "customer_id")
    return out.select("attribute", "value", "rows", F.col("_ids").alias("customers"))


def feature_null_profile(features: DataFrame) -> DataFrame:
    """Per base_month as given and per input column: rows, NULLs and their share."""
    cols = [f.name for f in FEATURES_SCHEMA.fields]
    wide = features.groupBy("base_month").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    )
    per_col = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)])
    long = wide.select("base_month", "_rows", F.explode(per_col).alias("_c"))
    return long.select(
        "base_month",
        "_c.column_name",
        F.col("_rows").alias("rows"),
        F.col("_c.nulls").alias("nulls"),
        ratio(F.col("_c.nulls"), F.col("_rows")).alias("null_share"),
    )


def feature_value_anomalies(features: DataFrame, items: tuple[ItemRule, ...]) -> DataFrame:
    """Per well-formed month and rule column: NULL, negative, on-threshold and held values."""
    rows = features.filter(well_formed_month("base_month"))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for r in items:
        v = F.col(r.source_column)
        aggs += [
            F.count_if(v.isNull()).alias(f"_null{r.item_no}"),
            F.count_if(v < 0).alias(f"_neg{r.item_no}"),
            F.count_if(v == F.lit(r.threshold)).alias(f"_on{r.item_no}"),
            F.sum(rule_flag(r)).cast("bigint").alias(f"_held{r.item_no}"),
        ]
    wide = rows.groupBy("base_month").agg(*aggs)
    per_col = F.array(
        *[
            F.struct(
                F.lit(r.source_column).alias("source_column"),
                F.col(f"_null{r.item_no}").alias("nulls"),
                F.col(f"_neg{r.item_no}").alias("negatives"),
                F.col(f"_on{r.item_no}").alias("on_threshold"),
                F.col(f"_held{r.item_no}").alias("held"),
            )
            for r in items
        ]
    )
    return wide.select("base_month", F.col("_rows").alias("rows"), F.explode(per_col).alias("_c")).select(
        "base_month", "_c.source_column", "rows", "_c.nulls", "_c.negatives", "_c.on_threshold", "_c.held"
    )


def month_coverage(features: DataFrame) -> DataFrame:
    """Per base_month as given: rows, distinct customers, usable rows, well-formedness."""
    usable = (
        F.col("customer_id").isNotNull() & is_zero_or_null("is_test_customer") & is_zero_or_null("is_closed_customer")
    )
    per_id = features.groupBy("base_month", "customer_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(usable).alias("_valid")
    )
    out = per_id.groupBy("base_month").agg(
        F.sum("_rows").alias("rows"), F.count("customer_id").alias("customers"), F.sum("_valid").alias("valid_rows")
    )
    return out.withColumn("well_formed", well_formed_month("base_month"))


def month_number(month: str | Column) -> Column:
    """A 'yyyy-MM' month as a running month count, so gaps are differences."""
    m = F.col(month) if isinstance(month, str) else month
    return F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 6, 2).cast("int")


def panel_gaps(features: DataFrame) -> DataFrame:
    """Customers whose months between their first and last snapshot are not all present."""
    rows = features.filter(F.col("customer_id").isNotNull() & well_formed_month("base_month"))
    months = rows.select("customer_id", "base_month").distinct()
    per = months.groupBy("customer_id").agg(
        F.min("base_month").alias("first_month"),
        F.max("base_month").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("months_present"),
    )
    span = month_number("last_month") - month_number("first_month") + 1
    return per.withColumn("missing_months", (span - F.col("months_present")).cast("int")).filter(
        F.col("missing_months") >= 1
    )


def restated_snapshots(features: DataFrame) -> DataFrame:
    """(customer, month) keys delivered more than once, and how many distinct versions.

    Versions are grouped over all 25 columns (NULLs equal), so exact copies collapse in
    the first, map-side-combined aggregation.
    """
    cols = [f.name for f in FEATURES_SCHEMA.fields]
    rows = features.filter(F.col("customer_id").isNotNull() & F.col("base_month").isNotNull())
    versions = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy("customer_id", "base_month").agg(
        F.sum("_copies").alias("row_count"),
        F.count(F.lit(1)).alias("version_count"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per_key.filter(F.col("row_count") >= 2)


def late_arriving_snapshots(features: DataFrame) -> DataFrame:
    """Per well-formed month: rows loaded on or after the 10th of the following month."""
    rows = features.filter(well_formed_month("base_month"))
    cutoff = F.add_months(F.to_date(F.concat(F.col("base_month"), F.lit("-10"))), 1).cast("timestamp_ntz")
    return rows.groupBy("base_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("loaded_at") >= cutoff).alias("late_rows"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


# --- send log ----------------------------------------------------------------------------


def send_status_profile(sends: DataFrame, success_status: str = "SENT") -> DataFrame:
    out = _distinct_count(sends, ["send_status"], "message_id")
    return out.select(
        "send_status",
        "rows",
        F.col("_ids").alias("messages"),
        F.coalesce(F.col("send_status") == F.lit(success_status), F.lit(False)).alias("counts_as_success"),
    )


def orphan_campaign_sends(sends: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Send rows whose non-NULL campaign_id is unknown to the campaign table."""
    orphans = sends.filter(F.col("campaign_id").isNotNull()).join(
        campaigns.select("campaign_id"), "campaign_id", "left_anti"
    )
    per_id = orphans.groupBy("campaign_id", "customer_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("send_date").alias("_first"), F.max("send_date").alias("_last")
    )
    return per_id.groupBy("campaign_id").agg(
        F.sum("_rows").alias("rows"),
        F.count("customer_id").alias("customers"),
        F.min("_first").alias("first_send_date"),
        F.max("_last").alias("last_send_date"),
    )


def sends_outside_campaign_dates(sends: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign: dated sends, those outside its planned run, and inconsistent dates.

    Sends are counted per campaign and day first, so an always-on campaign joins as a few rows.
    """
    plan = campaigns.select("campaign_id", "start_date", "end_date")
    days = sends.filter(F.col("send_date").isNotNull()).groupBy("campaign_id", "send_date").agg(F.count(F.lit(1)).alias("_n"))
    dated = days.join(plan, "campaign_id")
    outside = (F.col("send_date") < F.col("start_date")) | (
        F.col("end_date").isNotNull() & (F.col("send_date") > F.col("end_date"))
    )
    counts = dated.groupBy("campaign_id").agg(F.sum("_n").alias("_sends"), F.sum(F.when(outside, F.col("_n"))).alias("_outside"))
    return plan.join(counts, "campaign_id", "left").select(
        "campaign_id",
        F.coalesce(F.col("_sends"), F.lit(0)).cast("bigint").alias("sends"),
        F.coalesce(F.col("_outside"), F.lit(0)).cast("bigint").alias("outside"),
        F.coalesce(F.col("end_date") < F.col("start_date"), F.lit(False)).alias("bad_dates"),
    )


def late_arriving_sends(sends: DataFrame) -> DataFrame:
    """Per send month (UTC): rows, rows logged over 24 hours after sending, largest lag."""
    rows = sends.filter(F.col("sent_at").isNotNull())
    lag_us = F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("loaded_at"))
    return (
        rows.select(F.date_format("sent_at", "yyyy-MM").alias("send_month"), lag_us.alias("_lag"))
        .groupBy("send_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_lag") > 24 * 3600 * 1_000_000).alias("late_rows"),
            (F.max("_lag") / F.lit(3600 * 1_000_000.0)).alias("max_lag_hours"),
        )
    )


def delivery_rate_by_campaign(messages: DataFrame, success_status: str = "SENT") -> DataFrame:
    """Per campaign_id (NULL a group) over final message rows: attempted, delivered,
    failed, other, and the delivered share."""
    status = F.col("send_status")
    out = messages.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(status == F.lit(success_status)).alias("delivered"),
        F.count_if(status == F.lit("FAILED")).alias("failed"),
    )
    return out.select(
        "campaign_id",
        "messages",
        "delivered",
        "failed",
        (F.col("messages") - F.col("delivered") - F.col("failed")).alias("other"),
        ratio("delivered", "messages").alias("delivery_rate"),
    )


def top_recipients(messages: DataFrame, n: int = 10, success_status: str = "SENT") -> DataFrame:
    """The `n` customers with most delivered messages and their share of all deliveries.

    Per-customer counts are combined map-side; the top rows are a distributed top-k and
    the total is a scalar subquery, so no step holds more than `n` rows per task.
    """
    per_customer = (
        messages.filter(F.col("send_status") == F.lit(success_status))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("delivered"))
    )
    total = per_customer.agg(F.sum("delivered")).scalar()
    top = per_customer.orderBy(F.col("delivered").desc(), F.col("customer_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("delivered").desc(), F.col("customer_id").asc()))
    return top.select(
        rank.cast("int").alias("rank_no"), "customer_id", "delivered", ratio(F.col("delivered"), total).alias("share")
    )


def weekly_contact_frequency(messages: DataFrame, min_messages: int = 3, success_status: str = "SENT") -> DataFrame:
    """Customer-weeks (Monday start) with at least `min_messages` delivered messages."""
    rows = messages.filter(F.col("send_status") == F.lit(success_status)).select(
        "customer_id", F.date_trunc("week", F.col("send_date")).cast("date").alias("week_start"), "campaign_id"
    )
    per_campaign = rows.groupBy("customer_id", "week_start", "campaign_id").agg(F.count(F.lit(1)).alias("_n"))
    out = per_campaign.groupBy("customer_id", "week_start").agg(
        F.sum("_n").alias("delivered_messages"), F.count("campaign_id").alias("campaigns")
    )
    return out.filter(F.col("delivered_messages") >= min_messages)


def messaged_prospects(sends: DataFrame, features: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Recipients of delivered messages in the window with no snapshot in any month."""
    hits = sends.filter(
        delivered("send_status", cfg) & in_window("send_date", cfg) & F.col("customer_id").isNotNull()
    )
    per_customer = hits.groupBy("customer_id").agg(F.count(F.lit(1)).alias("delivered_sends"))
    known = features.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return per_customer.join(known, "customer_id", "left_anti")

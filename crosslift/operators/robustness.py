"""How far the effect rests on choices the study made: the edges of its exposure window, the
day on which it was computed, and the customers it had to leave out."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosslift.config import StudyConfig
from crosslift.functions.columns import delivered, in_window, is_zero_or_null, ratio
from crosslift.operators.ingest import FEATURE_KEY, MESSAGE_KEY, feature_reject_reason, send_reject_reason, versions_on
from crosslift.operators.outcomes import MEASURES, customer_outcomes, effects
from crosslift.operators.population import exposed_customers, valid_snapshots
from crosslift.operators.reports import ARM
from crosslift.operators.scoring import score_rows


def window_shifts(weeks: int) -> list[tuple[int, int]]:
    """(start, end) moves in weeks: the whole window to either side, then each end inwards."""
    whole = [(k, k) for k in range(-weeks, weeks + 1)]
    return whole + [(k, 0) for k in range(1, weeks + 1)] + [(0, -k) for k in range(1, weeks + 1)]


def effect_by_window_shift(month: DataFrame, sends: DataFrame, cfg: StudyConfig, weeks: int = 4) -> DataFrame:
    """The effect under every moved or shortened exposure window of `window_shifts`.

    The sends are read once: a customer keeps one yes or no per window. Customers alike in all
    of them are summed before the windows are told apart, so only that small table is expanded.
    """
    moves = [
        (s, e, cfg.campaign_start_date + dt.timedelta(weeks=s), cfg.campaign_end_date + dt.timedelta(weeks=e))
        for s, e in window_shifts(weeks)
    ]
    date = F.col("send_date")
    hits = (
        sends.filter(
            delivered("send_status", cfg)
            & F.col("customer_id").isNotNull()
            & date.between(F.lit(min(m[2] for m in moves)), F.lit(max(m[3] for m in moves)))
        )
        .groupBy("customer_id")
        .agg(F.array(*[F.max(date.between(F.lit(start), F.lit(end))) for _, _, start, end in moves]).alias("_hits"))
    )
    alike = (
        customer_outcomes(month, cfg, by=())
        .join(hits, "customer_id", "left")
        .groupBy("_hits")
        .agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(c) for c in MEASURES])
    )
    per_window = F.array(
        *[
            F.struct(
                F.lit(s).alias("start_shift_weeks"),
                F.lit(e).alias("end_shift_weeks"),
                F.coalesce(F.get("_hits", F.lit(i)), F.lit(False)).cast("int").alias(ARM),
            )
            for i, (s, e, _, _) in enumerate(moves)
        ]
    )
    arms = alike.select("_n", *MEASURES, F.inline(per_window))
    cases = month.sparkSession.createDataFrame(
        moves, "start_shift_weeks int, end_shift_weeks int, window_start date, window_end date"
    )
    found = effects(
        arms, cases.select("start_shift_weeks", "end_shift_weeks"), cfg,
        {"exposed_customers": F.sum(F.when(F.col(ARM) == 1, F.col("_n")))},
    )
    out = cases.join(found, ["start_shift_weeks", "end_shift_weeks"])
    return out.select(*cases.columns, *found.columns[2:])


def effect_as_reported_on(features: DataFrame, sends: DataFrame, cfg: StudyConfig, dates: Sequence[dt.date]) -> DataFrame:
    """The effect on cleaned inputs as a run on each of `dates` would have given it, from the
    rows loaded before that day (00:00, in the inputs' own UTC time).

    Each row is given the dates on which it was its key's latest version, so all dates share
    one pass over each input. Later loads never change an earlier date's row.
    """
    day = "as_of_date"
    months = F.col("base_month").isin(cfg.pre_month, cfg.post_month)
    known = versions_on(features.filter(feature_reject_reason().isNull() & months), FEATURE_KEY, dates, day)
    scored = score_rows(valid_snapshots(known, cfg), cfg.items, [day, "customer_id", "base_month"])
    panel = customer_outcomes(scored, cfg, by=[day]).filter(
        F.col("pre_items").isNotNull() & F.col("post_items").isNotNull()
    )
    messages = versions_on(sends.filter(send_reject_reason().isNull()), MESSAGE_KEY, dates, day)
    exposed = (
        messages.filter(delivered("send_status", cfg) & in_window("send_date", cfg))
        .select(day, "customer_id")
        .distinct()
        .withColumn(ARM, F.lit(1))
    )
    arms = panel.join(exposed, [day, "customer_id"], "left").withColumn(ARM, F.coalesce(F.col(ARM), F.lit(0)))
    cases = features.sparkSession.createDataFrame([(d,) for d in sorted(set(dates))], f"{day} date")
    return effects(arms, cases, cfg, {"customers": F.count(F.lit(1))})


def attrition_by_arm(features: DataFrame, sends: DataFrame, cfg: StudyConfig) -> DataFrame:
    """What became of the customers with a valid snapshot before the campaign, per arm.

    'kept' customers are the study's own. The others closed, turned out to be test accounts,
    or have no snapshot afterwards; their items before tell whether their loss is one-sided.
    """
    rows = features.filter(F.col("base_month").isin(cfg.pre_month, cfg.post_month) & F.col("customer_id").isNotNull())
    flags = ["customer_id", "base_month", "is_test_customer", "is_closed_customer"]
    open_, real = is_zero_or_null("is_closed_customer"), is_zero_or_null("is_test_customer")
    before = (F.col("base_month") == cfg.pre_month) & open_ & real
    after = F.col("base_month") == cfg.post_month
    per_customer = (
        score_rows(rows, cfg.items, flags)
        .groupBy("customer_id")
        .agg(
            F.count_if(before).alias("_rows"),
            F.sum(F.when(before, F.col("satisfied_item_count"))).alias("_items"),
            F.max(after & open_ & real).alias("_kept"),
            F.max(after & ~open_).alias("_closed"),
            F.max(after).alias("_seen"),
        )
        .filter(F.col("_rows") > 0)
    )
    outcome = (
        F.when(F.col("_kept"), F.lit("kept"))
        .when(F.col("_closed"), F.lit("closed"))
        .when(F.col("_seen"), F.lit("test"))
        .otherwise(F.lit("missing"))
    )
    counts = (
        per_customer.join(exposed_customers(sends, cfg), "customer_id", "left")
        .groupBy(F.coalesce(F.col(ARM), F.lit(0)).alias(ARM), outcome.alias("outcome"))
        .agg(F.count(F.lit(1)).alias("customers"), ratio(F.sum("_items"), F.sum("_rows")).alias("mean_pre_items"))
    )
    total = F.sum("customers").over(Window.partitionBy(ARM))
    return counts.select(ARM, "outcome", "customers", ratio(F.col("customers"), total).alias("share"), "mean_pre_items")


def study_row_changes(earlier: DataFrame, later: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Customers whose row in the compare mart differs between two versions of it, or is only in one.

    Both hold one row per customer. Two NULLs count as equal.
    """
    columns = [c for c in earlier.columns if c != "customer_id"]
    rows = [df.select("customer_id", F.struct(*columns).alias(side)) for df, side in ((earlier, "earlier"), (later, "later"))]
    both = rows[0].join(rows[1], "customer_id", "full").filter(~F.col("earlier").eqNullSafe(F.col("later")))
    change = F.when(F.col("earlier").isNull(), "entered").when(F.col("later").isNull(), "left").otherwise("changed")
    figures = [F.col(f"{side}.{c}").alias(f"{side}_{name}") for c, name in ((ARM, "arm"), ("satisfied_item_count_diff", "items_diff")) for side in ("earlier", "later")]
    return both.select("customer_id", change.alias("change"), *figures)

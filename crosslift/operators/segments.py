"""Where the effect comes from and how the arms differ: per campaign, channel, objective
and dose; trends, transitions, co-holding and drift; and the population funnel.

Exposure to a campaign is a distinct (customer, group) pair taken from the delivered,
in-window sends; the pair table is at most customers × campaigns and is built with
map-side combining, so a customer messaged a million times still yields one pair per
campaign. Month rows are then joined to those pairs on customer_id.

Where the compare mart's pairs would be needed only to be counted, each side is first
aggregated per customer and the counts multiplied, so repeated snapshots never expand
into all their pairs.
"""

from __future__ import annotations

import functools
import itertools
import operator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosslift.config import StudyConfig
from crosslift.functions.columns import delivered, in_window, is_zero_or_null, ratio, well_formed_month
from crosslift.operators.outcomes import customer_outcomes, index_change
from crosslift.operators.population import exposed_customers
from crosslift.operators.reports import ARM, month_stats
from crosslift.operators.scoring import score_rows


def delivered_exposures(sends: DataFrame, campaigns: DataFrame, group_col: str, cfg: StudyConfig) -> DataFrame:
    """Distinct (customer_id, group value) of delivered in-window sends of known campaigns."""
    hits = sends.filter(delivered("send_status", cfg) & in_window("send_date", cfg) & F.col("customer_id").isNotNull())
    pairs = hits.select("customer_id", "campaign_id").distinct()
    known = campaigns.select("campaign_id", *([] if group_col == "campaign_id" else [group_col]))
    return pairs.join(known, "campaign_id", "inner").select("customer_id", group_col).distinct()


def effect_by_exposure_group(month: DataFrame, exposures: DataFrame, group_col: str, cfg: StudyConfig) -> DataFrame:
    """For each group: its exposed population customers against the whole control arm.

    `exposures` come from the sends that set the arms, so control customers have none and
    form the one group without a name.
    """
    groups = (
        customer_outcomes(month, cfg)
        .join(exposures, "customer_id", "left")
        .groupBy(group_col, ARM)
        .agg(F.count(F.lit(1)).alias("exposed_customers"), index_change().alias("exposed_cross_index_diff"))
    )
    control = F.max(F.when(F.col(ARM) == 0, F.col("exposed_cross_index_diff"))).over(Window.partitionBy())
    return (
        groups.withColumn("control_cross_index_diff", control)
        .filter(F.col(group_col).isNotNull())
        .select(
            group_col,
            "exposed_customers",
            "exposed_cross_index_diff",
            "control_cross_index_diff",
            (F.col("exposed_cross_index_diff") - F.col("control_cross_index_diff")).alias("estimated_sms_effect"),
        )
    )


def _effect_by_band(month: DataFrame, per_customer: DataFrame, band: F.Column, name: str, cfg: StudyConfig) -> DataFrame:
    """The index change per band of a customer's messages, and its gap to band '0'."""
    bands = (
        customer_outcomes(month, cfg)
        .join(per_customer, "customer_id", "left")
        .groupBy(band.alias(name))
        .agg(F.count(F.lit(1)).alias("customers"), index_change().alias("cross_index_diff"))
    )
    none = F.max(F.when(F.col(name) == "0", F.col("cross_index_diff"))).over(Window.partitionBy())
    return bands.withColumn("effect_vs_control", F.when(F.col(name) != "0", F.col("cross_index_diff") - none))


DOSE_BANDS = ("0", "1", "2-5", "6-20", "21+")


def send_dose(sends: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Per customer: distinct delivered message ids in the window."""
    hits = sends.filter(delivered("send_status", cfg) & in_window("send_date", cfg) & F.col("customer_id").isNotNull())
    return (
        hits.select("customer_id", "message_id").distinct().groupBy("customer_id").agg(F.count(F.lit(1)).alias("dose"))
    )


def dose_band(dose: str = "dose") -> F.Column:
    d = F.coalesce(F.col(dose), F.lit(0))
    b = DOSE_BANDS
    return (
        F.when(d == 0, F.lit(b[0]))
        .when(d == 1, F.lit(b[1]))
        .when(d <= 5, F.lit(b[2]))
        .when(d <= 20, F.lit(b[3]))
        .otherwise(F.lit(b[4]))
    )


def effect_by_send_count_band(month: DataFrame, sends: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Dose response: group index change per band of delivered messages, against band '0'."""
    return _effect_by_band(month, send_dose(sends, cfg), dose_band(), "send_band", cfg)


def weekly_peak(sends: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Per customer: the most distinct delivered messages in one Monday-to-Sunday week of the window."""
    hits = sends.filter(delivered("send_status", cfg) & in_window("send_date", cfg) & F.col("customer_id").isNotNull())
    weekly = hits.select("customer_id", F.date_trunc("week", "send_date").alias("_week"), "message_id").distinct()
    return weekly.groupBy("customer_id", "_week").agg(F.count("message_id").alias("_n")).groupBy("customer_id").agg(F.max("_n").alias("peak"))


def effect_by_weekly_contact_band(month: DataFrame, sends: DataFrame, cfg: StudyConfig) -> DataFrame:
    """The index change by a customer's busiest week, against customers without a message:
    where more messages a week stop helping."""
    peak = F.coalesce(F.col("peak"), F.lit(0))
    band = F.when(peak >= 5, F.lit("5+")).otherwise(peak.cast("string"))
    return _effect_by_band(month, weekly_peak(sends, cfg), band, "weekly_band", cfg)


def scored_months(features: DataFrame, population: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Every valid, well-formed snapshot month of the population, scored, with its arm."""
    arms = population.filter(F.col("customer_id").isNotNull()).select("customer_id", ARM)
    rows = features.filter(
        well_formed_month("base_month") & is_zero_or_null("is_test_customer") & is_zero_or_null("is_closed_customer")
    )
    return score_rows(rows, cfg.items, ["customer_id", "base_month"]).join(arms, "customer_id", "inner")


def monthly_index_trend(features: DataFrame, population: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Group index per arm in every well-formed snapshot month of the population."""
    return month_stats(scored_months(features, population, cfg), [ARM, "base_month"]).select(
        ARM, "base_month", "customer_count", "satisfied_customer_count", "product_total_count", "group_cross_index"
    )


def exposure_share_by_grade(compare: DataFrame, cfg: StudyConfig) -> DataFrame:
    grade = F.coalesce(F.col("customer_grade"), F.lit(cfg.labels.unknown)).alias("customer_grade")
    out = compare.groupBy(grade).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col(ARM) == 1).alias("exposed"),
        F.avg(F.col(f"satisfied_item_count_{cfg.pre_suffix}")).alias("mean_pre_items"),
    )
    return out.select("customer_grade", "customers", "exposed", ratio("exposed", "customers").alias("exposed_share"), "mean_pre_items")


def _side_counts(month: DataFrame, m: str, keys: list[str], cols: list) -> DataFrame:
    return month.filter(F.col("base_month") == m).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), *cols)


def attribute_drift(month: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Pre grade to post grade per arm, counted over pre×post row pairs of a customer."""
    unknown = F.lit(cfg.labels.unknown)
    g = F.coalesce(F.col("customer_grade"), unknown)
    pre = month.filter(F.col("base_month") == cfg.pre_month).groupBy("customer_id", ARM, g.alias("pre_grade")).agg(
        F.count(F.lit(1)).alias("_a")
    )
    post = month.filter(F.col("base_month") == cfg.post_month).groupBy("customer_id", g.alias("post_grade")).agg(
        F.count(F.lit(1)).alias("_b")
    )
    pairs = pre.join(post, "customer_id", "inner")
    out = pairs.groupBy(ARM, "pre_grade", "post_grade").agg(F.sum(F.col("_a") * F.col("_b")).alias("pairs"))
    return out.withColumn("changed", F.col("pre_grade") != F.col("post_grade"))


def item_transition_counts(month: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Per arm and item: pre×post row pairs by (pre flag, post flag).

    Per customer each side keeps its row count and, per item, the rows holding it; the
    four combinations are products of those counts, summed per arm before they become rows.
    """
    flags = cfg.flag_columns
    pre = _side_counts(month, cfg.pre_month, ["customer_id", ARM], [F.sum(f).alias(f"_a{i}") for i, f in enumerate(flags)])
    pre = pre.withColumnRenamed("_rows", "_ra")
    post = _side_counts(month, cfg.post_month, ["customer_id"], [F.sum(f).alias(f"_b{i}") for i, f in enumerate(flags)])
    post = post.withColumnRenamed("_rows", "_rb")
    joined = pre.join(post, "customer_id", "inner")
    sums, cells = [], []
    for i, r in enumerate(cfg.items):
        held = {1: (F.col(f"_a{i}"), F.col(f"_b{i}"))}
        held[0] = (F.col("_ra") - held[1][0], F.col("_rb") - held[1][1])
        for before, after in itertools.product((0, 1), repeat=2):
            name = f"_{i}_{before}{after}"
            sums.append(F.sum(held[before][0] * held[after][1]).cast("bigint").alias(name))
            cells.append(
                F.struct(
                    F.lit(r.label).alias("item_name"),
                    F.lit(before).alias("pre_flag"),
                    F.lit(after).alias("post_flag"),
                    F.col(name).alias("pairs"),
                )
            )
    per_arm = joined.groupBy(ARM).agg(*sums)
    return per_arm.select(ARM, F.inline(F.array(*cells))).filter(F.col("pairs") > 0)


def item_pair_cooccurrence(month: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Per arm and unordered item pair: distinct customers with a post row holding both.

    Each post row's flags become one bitmask. A customer is reduced to the set of its
    rows' masks (normally one; a repeated snapshot may add another), and customers are
    counted per distinct mask set, a table bounded by the item patterns rather than by the
    data. Only that small table is expanded into the 120 pairs, and a customer counts for
    a pair when any one of its masks holds both items.
    """
    post = month.filter((F.col("base_month") == cfg.post_month) & F.col("customer_id").isNotNull())
    mask = functools.reduce(
        operator.add,
        [F.col(r.flag_column).cast("long") * F.lit(1 << (r.item_no - 1)) for r in cfg.items],
    )
    per_customer = post.groupBy(ARM, "customer_id").agg(F.array_sort(F.collect_set(mask)).alias("_masks"))
    patterns = per_customer.groupBy(ARM, "_masks").agg(F.count(F.lit(1)).alias("_n"))
    patterns = patterns.withColumn("_customers", F.sum("_n").over(Window.partitionBy(ARM)))
    pairs = F.array(
        *[
            F.struct(
                F.lit(a.item_no).alias("item_a"),
                F.lit(b.item_no).alias("item_b"),
                F.lit((1 << (a.item_no - 1)) | (1 << (b.item_no - 1))).cast("long").alias("_both"),
            )
            for a, b in itertools.combinations(cfg.items, 2)
        ]
    )
    expanded = patterns.select(ARM, "_masks", "_n", "_customers", F.inline(pairs))
    held = F.exists("_masks", lambda m: m.bitwiseAND(F.col("_both")) == F.col("_both"))
    counts = expanded.filter(held).groupBy(ARM, "item_a", "item_b", "_customers").agg(F.sum("_n").cast("bigint").alias("customers"))
    return counts.select(ARM, "item_a", "item_b", "customers", ratio("customers", "_customers").alias("share"))


def item_count_distribution(month: DataFrame) -> DataFrame:
    counts = month.groupBy(ARM, "base_month", "satisfied_item_count").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(ARM, "base_month"))
    return counts.select(ARM, "base_month", "satisfied_item_count", "rows", ratio(F.col("rows"), total).alias("share"))


def study_population_funnel(features: DataFrame, sends: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Rows and customers surviving each step from raw snapshots to the compared population.

    One pass over the snapshots: per customer, its valid rows before (a) and after (b) tell
    whether it is in the population, its month rows (a + b) and its compared rows (a * b).
    Rows without a customer id count as one customer of the population but join with nothing.
    """
    month = F.col("base_month")
    valid = is_zero_or_null("is_test_customer") & is_zero_or_null("is_closed_customer")
    per_customer = features.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(month.isin(cfg.pre_month, cfg.post_month)).alias("_in_months"),
        F.count_if(valid & (month == cfg.pre_month)).alias("_a"),
        F.count_if(valid & (month == cfg.post_month)).alias("_b"),
    )
    a, b, exposed = F.col("_a"), F.col("_b"), F.col(ARM).isNotNull()
    panel = (a > 0) & (b > 0)
    known = panel & F.col("customer_id").isNotNull()
    stages = {
        "feature_rows": F.sum("_rows"),
        "pre_post_rows": F.sum("_in_months"),
        "valid_rows": F.sum(a + b),
        "population": F.count_if(panel),
        "exposed": F.count_if(panel & exposed),
        "control": F.count_if(panel & ~exposed),
        "month_rows": F.sum(F.when(known, a + b)),
        "compare_rows": F.sum(F.when(known, a * b)),
    }
    counts = per_customer.join(exposed_customers(sends, cfg), "customer_id", "left").agg(
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(name) for name, c in stages.items()]
    )
    rows = [
        F.struct(F.lit(i).alias("stage_no"), F.lit(name).alias("stage"), F.col(name).alias("count"))
        for i, name in enumerate(stages, 1)
    ]
    return counts.select(F.inline(F.array(*rows)))

"""Data-quality checks over the marts and the group summary.

Each check returns one row (check_name, issue_count); 0 passes. Comparisons follow SQL
three-valued logic: a NULL makes a rule unknown and the row passes, except where a check
names NULL explicitly. Row rules on one table share a single aggregation; key rules are an
aggregation on the key (combined map-side) and a count of the repeated keys.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosslift.config import StudyConfig
from crosslift.functions.columns import flag_sum, ratio

ARM = "sms_received_yn"
TOLERANCE = 1e-6


def _one(df: DataFrame, name: str, count: Column) -> DataFrame:
    return df.agg(count.cast("bigint").alias("issue_count")).select(
        F.lit(name).alias("check_name"), "issue_count"
    )


def _repeated_keys(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return _one(per_key, name, F.count_if(F.col("_n") > 1))


def check_population_unique(population: DataFrame) -> DataFrame:
    return _repeated_keys(population, ["customer_id"], "mart_cross_population duplicate customer")


def check_population_included(population: DataFrame) -> DataFrame:
    bad = (F.col("has_pre_month") != 1) | (F.col("has_post_month") != 1) | (F.col("analysis_included_yn") != 1)
    return _one(population, "population must have both months and be included", F.count_if(bad))


def check_month_unique(month: DataFrame) -> DataFrame:
    return _repeated_keys(month, ["customer_id", "base_month"], "mart_cross_customer_month duplicate customer/month")


def check_both_months(month: DataFrame, cfg: StudyConfig) -> DataFrame:
    per_customer = month.groupBy("customer_id").agg(F.count_distinct("base_month").alias("_m"))
    return _one(
        per_customer, f"customer must have both {cfg.pre_month} and {cfg.post_month}", F.count_if(F.col("_m") != 2)
    )


def check_month_keys(month: DataFrame, cfg: StudyConfig) -> DataFrame:
    """The two key checks of the month mart (repeated customer/month keys, and customers
    whose number of distinct months is not 2) from one pass: rows are counted per
    (customer, month), those counts are summarised per customer, and both issue counts are
    read from that. The month mart is shuffled once instead of twice."""
    per_key = month.groupBy("customer_id", "base_month").agg(F.count(F.lit(1)).alias("_n"))
    per_customer = per_key.groupBy("customer_id").agg(
        F.count_if(F.col("_n") > 1).alias("_repeated"),
        F.count("base_month").alias("_months"),
    )
    counts = per_customer.agg(
        F.coalesce(F.sum("_repeated"), F.lit(0)).cast("bigint").alias("_c0"),
        F.count_if(F.col("_months") != 2).cast("bigint").alias("_c1"),
    )
    names = ["mart_cross_customer_month duplicate customer/month", f"customer must have both {cfg.pre_month} and {cfg.post_month}"]
    stacked = F.array(
        *[F.struct(F.lit(n).alias("check_name"), F.col(f"_c{i}").alias("issue_count")) for i, n in enumerate(names)]
    )
    return counts.select(F.explode(stacked).alias("c")).select("c.*")


def _month_row_rules(cfg: StudyConfig) -> list[tuple[str, Column]]:
    flags = cfg.flag_columns
    n = F.col("satisfied_item_count")
    arm = F.col(ARM)
    index = F.col("customer_cross_index")
    return [
        ("sms_received_yn must be 0 or 1", ~arm.isin(0, 1) | arm.isNull()),
        ("item flags must be 0 or 1", functools.reduce(operator.or_, [~F.col(f).isin(0, 1) for f in flags])),
        (f"satisfied_item_count must be between 0 and {len(flags)}", (n < 0) | (n > len(flags))),
        ("satisfied_item_count recalculation mismatch", n != flag_sum(flags)),
        (
            "customer cross index recalculation mismatch",
            ((n >= 1) & (F.abs(index - F.col("product_total_count")) > TOLERANCE)) | ((n == 0) & index.isNotNull()),
        ),
    ]


def check_month_rows(month: DataFrame, cfg: StudyConfig) -> DataFrame:
    """The five row rules of the month mart in one aggregation, one output row each."""
    rules = _month_row_rules(cfg)
    counts = month.agg(*[F.count_if(rule).alias(f"_c{i}") for i, (_, rule) in enumerate(rules)])
    stacked = F.array(
        *[
            F.struct(F.lit(name).alias("check_name"), F.col(f"_c{i}").cast("bigint").alias("issue_count"))
            for i, (name, _) in enumerate(rules)
        ]
    )
    return counts.select(F.explode(stacked).alias("c")).select("c.*")


def _month_row_check(month: DataFrame, cfg: StudyConfig, i: int) -> DataFrame:
    name, rule = _month_row_rules(cfg)[i]
    return _one(month, name, F.count_if(rule))


def check_arm_domain(month: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Month rows whose arm is not 0 or 1; a NULL arm counts as an issue."""
    return _month_row_check(month, cfg, 0)


def check_flag_domain(month: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Month rows with any item flag outside {0, 1}; a NULL flag makes the rule unknown and passes."""
    return _month_row_check(month, cfg, 1)


def check_count_range(month: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Month rows whose item count lies outside 0 to the number of items."""
    return _month_row_check(month, cfg, 2)


def check_count_recomputed(month: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Month rows whose item count differs from the sum of their flags."""
    return _month_row_check(month, cfg, 3)


def check_customer_index(month: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Month rows whose customer cross index disagrees with their item count."""
    return _month_row_check(month, cfg, 4)


def check_compare_unique(compare: DataFrame) -> DataFrame:
    return _repeated_keys(compare, ["customer_id"], "mart_cross_customer_compare duplicate customer")


def check_arm_totals(summary: DataFrame, compare: DataFrame, cfg: StudyConfig) -> DataFrame:
    """1 unless the arms' post-month customer counts add up to the compare rows; an empty
    summary sums to NULL and fails."""
    none = F.lit(None).cast("bigint")
    arm_counts = summary.select(F.col(f"customer_count_{cfg.post_suffix}").cast("bigint").alias("_t"), none.alias("_r"))
    compare_rows = compare.select(none.alias("_t"), F.lit(1).cast("bigint").alias("_r"))
    both = arm_counts.unionByName(compare_rows)
    total, rows = F.sum("_t"), F.coalesce(F.sum("_r"), F.lit(0))
    return _one(both, "sms group count must equal total customer count", F.when(total == rows, 0).otherwise(1))


def check_group_index(summary: DataFrame, month: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Arms whose stored index strays over the tolerance from a recount of the month mart.
    An arm missing from the summary is not reported (inner join)."""
    per_customer = month.groupBy(ARM, "customer_id").agg(
        *[
            F.max(F.when((F.col("base_month") == m) & (F.col("satisfied_item_count") >= 1), F.lit(1))).alias(f"_sat{i}")
            for i, m in enumerate([cfg.pre_month, cfg.post_month])
        ],
        *[
            F.sum(F.when(F.col("base_month") == m, F.col("product_total_count")).otherwise(F.lit(0))).alias(f"_p{i}")
            for i, m in enumerate([cfg.pre_month, cfg.post_month])
        ],
    )
    known = F.col("customer_id").isNotNull()
    recount = per_customer.groupBy(ARM).agg(
        *[
            ratio(F.sum(f"_p{i}"), F.coalesce(F.sum(F.when(known, F.col(f"_sat{i}"))), F.lit(0))).alias(f"_idx{i}")
            for i in range(2)
        ]
    )
    joined = summary.join(recount, ARM, "inner")
    bad = (F.abs(F.col(f"group_cross_index_{cfg.pre_suffix}") - F.col("_idx0")) > TOLERANCE) | (
        F.abs(F.col(f"group_cross_index_{cfg.post_suffix}") - F.col("_idx1")) > TOLERANCE
    )
    return _one(joined, "group cross index recalculation mismatch", F.count_if(bad))


def quality_report(
    population: DataFrame, month: DataFrame, compare: DataFrame, summary: DataFrame, cfg: StudyConfig
) -> DataFrame:
    """All twelve checks, in their usual order."""
    parts = [
        check_population_unique(population),
        check_population_included(population),
        check_month_keys(month, cfg),
        check_month_rows(month, cfg),
        check_compare_unique(compare),
        check_arm_totals(summary, compare, cfg),
        check_group_index(summary, month, cfg),
    ]
    return functools.reduce(DataFrame.unionByName, parts)

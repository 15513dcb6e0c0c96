"""Sensitivity of the effect to the item thresholds, for several rule sets in one pass.

The population and arms do not depend on the rules, so the month rows are built once and
each row carries one item count per rule set; the rows are then expanded by rule set and
summarised with the rule set as an extra grouping key. One scan and one shuffle serve
every rule set.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosslift.config import ItemRule, StudyConfig
from crosslift.functions.columns import rule_flag, verdict
from crosslift.operators.population import population, valid_snapshots
from crosslift.operators.reports import group_summary, sms_effect


def counts_by_rule_set(rows: DataFrame, sets: Mapping[str, tuple[ItemRule, ...]], keep: list[str]) -> DataFrame:
    """`keep` columns, rule_set, and the row's item count under that rule set."""
    per_set = F.array(
        *[
            F.struct(
                F.lit(name).alias("rule_set"),
                sum((rule_flag(r) for r in rules), F.lit(0)).alias("satisfied_item_count"),
            )
            for name, rules in sets.items()
        ]
    )
    return (
        rows.select(*keep, F.explode(per_set).alias("_r"))
        .select(*keep, "_r.rule_set", "_r.satisfied_item_count")
        .withColumn("product_total_count", F.col("satisfied_item_count"))
    )


def effect_by_rule_set(
    features: DataFrame, sends: DataFrame, cfg: StudyConfig, sets: Mapping[str, tuple[ItemRule, ...]]
) -> DataFrame:
    """One effect row per rule set; a rule set with no scored rows still gets its row."""
    pop = population(features, sends, cfg)
    included = pop.filter(F.col("analysis_included_yn") == 1).select("customer_id", "sms_received_yn")
    long = counts_by_rule_set(valid_snapshots(features, cfg), sets, ["customer_id", "base_month"]).join(included, "customer_id", "inner")
    eff = sms_effect(group_summary(long, cfg, by=["rule_set"]), cfg, by=["rule_set"]).drop("interpretation")
    spark: SparkSession = features.sparkSession
    names = spark.createDataFrame([(n,) for n in sets], "rule_set string")
    out = names.join(eff, "rule_set", "left")
    return out.withColumn("interpretation", verdict("estimated_sms_effect", cfg))

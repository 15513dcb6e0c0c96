"""Each check fires on its own fault, applied to the hand-checked study's outputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import golden
from crosslift.config import StudyConfig
from crosslift.operators.quality import quality_report
from crosslift.operators.reports import group_summary
from crosslift.plans import study

CFG = StudyConfig()

CHECKS = [
    "mart_cross_population duplicate customer",
    "population must have both months and be included",
    "mart_cross_customer_month duplicate customer/month",
    "customer must have both 2025-12 and 2026-06",
    "sms_received_yn must be 0 or 1",
    "item flags must be 0 or 1",
    "satisfied_item_count must be between 0 and 16",
    "satisfied_item_count recalculation mismatch",
    "customer cross index recalculation mismatch",
    "mart_cross_customer_compare duplicate customer",
    "sms group count must equal total customer count",
    "group cross index recalculation mismatch",
]


@pytest.fixture(scope="module")
def base(spark):
    marts = study.study_marts(golden.features(spark), golden.sends(spark), CFG)
    # Materialise once so faults are applied to fixed outputs, as to stored marts.
    out = {k: spark.createDataFrame(v.collect(), v.schema) for k, v in marts.items()}
    out["summary"] = spark.createDataFrame(
        group_summary(out["mart_cross_customer_month"], CFG).collect(),
        group_summary(out["mart_cross_customer_month"], CFG).schema,
    )
    return out


def issues(o) -> dict[str, int]:
    r = quality_report(o["mart_cross_population"], o["mart_cross_customer_month"], o["mart_cross_customer_compare"], o["summary"], CFG)
    return {row.check_name: row.issue_count for row in r.collect()}


def set_where(df, cond, column, value):
    return df.withColumn(column, F.when(cond, value).otherwise(F.col(column)).cast(df.schema[column].dataType))


def is_row(cid, month=None):
    c = F.col("customer_id") == cid
    return c & (F.col("base_month") == month) if month else c


def fault(name, o):
    pop, month, compare, summary = (
        o["mart_cross_population"],
        o["mart_cross_customer_month"],
        o["mart_cross_customer_compare"],
        o["summary"],
    )
    o = dict(o)
    if name == CHECKS[0]:
        extra = pop.filter("customer_id = 1")
        o["mart_cross_population"] = pop.unionByName(extra).unionByName(extra)
    elif name == CHECKS[1]:
        o["mart_cross_population"] = set_where(pop, F.col("customer_id") == 1, "has_post_month", F.lit(0))
    elif name == CHECKS[2]:
        o["mart_cross_customer_month"] = month.unionByName(month.filter(is_row(3, "2025-12")))
    elif name == CHECKS[3]:
        o["mart_cross_customer_month"] = month.filter(~is_row(1, "2026-06"))
    elif name == CHECKS[4]:
        o["mart_cross_customer_month"] = set_where(month, is_row(3, "2025-12"), "sms_received_yn", F.lit(None))
    elif name == CHECKS[5]:
        o["mart_cross_customer_month"] = set_where(month, is_row(3, "2025-12"), "trust_satisfied", F.lit(2))
    elif name == CHECKS[6]:
        o["mart_cross_customer_month"] = set_where(month, is_row(3, "2025-12"), "satisfied_item_count", F.lit(17))
    elif name == CHECKS[7]:
        o["mart_cross_customer_month"] = set_where(
            month, is_row(2, "2025-12"), "satisfied_item_count", F.col("satisfied_item_count") + 1
        )
    elif name == CHECKS[8]:
        o["mart_cross_customer_month"] = set_where(month, is_row(6, "2025-12"), "customer_cross_index", F.lit(0.0))
    elif name == CHECKS[9]:
        o["mart_cross_customer_compare"] = compare.unionByName(compare.filter("customer_id = 4"))
    elif name == CHECKS[10]:
        o["mart_cross_customer_compare"] = compare.filter("customer_id <> 4")
    elif name == CHECKS[11]:
        o["summary"] = set_where(summary, F.col("sms_received_yn") == 1, "group_cross_index_2606", F.col("group_cross_index_2606") + 0.001)
    return o


def test_clean_outputs_pass(base):
    got = issues(base)
    assert list(got) == CHECKS
    assert set(got.values()) == {0}


@pytest.mark.parametrize("check", CHECKS)
def test_fault_fires(base, check):
    assert issues(fault(check, base))[check] >= 1


def test_flag_null_passes(base):
    """An unexpected NULL makes a row rule unknown, and the row passes."""
    month = set_where(base["mart_cross_customer_month"], is_row(3, "2025-12"), "trust_satisfied", F.lit(None))
    got = issues({**base, "mart_cross_customer_month": month})
    assert got["item flags must be 0 or 1"] == 0


def test_arm_totals_fail_on_empty(spark, base):
    empty = {k: v.limit(0) for k, v in base.items()}
    got = issues(empty)
    assert got["sms group count must equal total customer count"] == 1
    assert sum(got.values()) == 1


@pytest.mark.parametrize(
    "check,index",
    [("check_arm_domain", 4), ("check_flag_domain", 5), ("check_count_range", 6), ("check_count_recomputed", 7), ("check_customer_index", 8)],
)
def test_single_row_checks_match_the_fused_one(base, check, index):
    from crosslift.operators import quality

    faulty = fault(CHECKS[index], base)["mart_cross_customer_month"]
    (row,) = getattr(quality, check)(faulty, CFG).collect()
    assert row.check_name == CHECKS[index] and row.issue_count >= 1
    (clean,) = getattr(quality, check)(base["mart_cross_customer_month"], CFG).collect()
    assert clean.issue_count == 0

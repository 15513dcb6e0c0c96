"""Reports over the hand-checked study and a few single rows, with every value worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

import golden
from crosslift.config import DEFAULT_ITEMS, StudyConfig
from crosslift.operators.profiles import feature_value_anomalies
from crosslift.operators.rule_sets import effect_by_rule_set
from crosslift.operators.segments import study_population_funnel
from crosslift.operators.strata import effect_rollup_grade_age
from crosslift.plans import queries
from crosslift.plans.study import study_marts
from crosslift.sources.schemas import ITEM_RULES_SCHEMA, STUDY_PARAMS_SCHEMA

CFG = StudyConfig()
UNKNOWN = CFG.labels.unknown


def test_funnel(spark):
    got = study_population_funnel(golden.features(spark), golden.sends(spark), CFG).collect()
    # 12 rows before, 12 after and 2 between; one test account and one customer who closed drop 3.
    want = {"feature_rows": 26, "pre_post_rows": 24, "valid_rows": 21, "population": 9, "exposed": 5, "control": 4, "month_rows": 18, "compare_rows": 9}
    assert [tuple(r) for r in got] == [(i, stage, n) for i, (stage, n) in enumerate(want.items(), 1)]


def test_rollup(spark):
    compare = study_marts(golden.features(spark), golden.sends(spark), CFG)["mart_cross_customer_compare"]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in effect_rollup_grade_age(compare, CFG).collect()}
    assert got == {
        ("A", "20s", 0): (2, 1.5, 2, 0.0, 1.5),  # 0-2 and 1-3 against 0-0 and 1-1
        ("B", "30s", 0): (2, -0.5, 1, 1.0, -1.5),  # 2-2 and 3-0 against 2-3
        ("B", "40s", 0): (None, None, 1, -2.0, None),
        (UNKNOWN, UNKNOWN, 0): (1, 11.0, None, None, None),
        ("A", None, 1): (2, 1.5, 2, 0.0, 1.5),
        ("B", None, 1): (2, -0.5, 2, -0.5, 0.0),
        (UNKNOWN, None, 1): (1, 11.0, None, None, None),
        (None, None, 2): (5, 3.0, 4, pytest.approx(-1 / 3), pytest.approx(10 / 3)),
    }


def test_rule_sets(spark):
    """With the first rule alone every satisfied customer holds one item, so no index can move."""
    rows = effect_by_rule_set(golden.features(spark), golden.sends(spark), CFG, {"default": DEFAULT_ITEMS, "first": DEFAULT_ITEMS[:1], "empty": ()})
    got = {r.rule_set: r for r in rows.collect()}
    assert (got["default"].estimated_sms_effect, got["default"].interpretation) == (pytest.approx(10 / 3), CFG.labels.exposed_better)
    assert (got["first"].estimated_sms_effect, got["first"].interpretation) == (0.0, CFG.labels.no_difference)
    assert got["empty"].estimated_sms_effect is None and len(got) == 3


def test_value_anomalies(spark):
    savings, loan = DEFAULT_ITEMS[0], next(r for r in DEFAULT_ITEMS if r.comparison == ">")
    values = [(None, loan.threshold), (Decimal(-5), Decimal(-1)), (savings.threshold, loan.threshold + 1), (savings.threshold, None)]
    rows = [golden.snapshot(i, "2026-01", set()) | {savings.source_column: a, loan.source_column: b} for i, (a, b) in enumerate(values)]
    rows.append(golden.snapshot(9, "2026/01", {1}))
    got = {(r.base_month, r.source_column): tuple(r)[2:] for r in feature_value_anomalies(golden.features(spark, rows), DEFAULT_ITEMS).collect()}
    assert len(got) == 16
    assert got["2026-01", savings.source_column] == (4, 1, 1, 2, 2)
    assert got["2026-01", loan.source_column] == (4, 1, 1, 1, 1)


def test_clean_study_ignores_copies_and_older_versions(spark, tmp_path):
    older = [r | {"loaded_at": golden.LOADED - dt.timedelta(days=9), "installment_savings_amt": Decimal(10**6), "is_closed_customer": 1} for r in golden.feature_rows()]
    pending = [r | {"loaded_at": r["loaded_at"] - dt.timedelta(hours=9), "customer_id": 6, "send_status": "SENT"} for r in golden.send_rows()]
    params = [("base", CFG.pre_month, CFG.post_month, CFG.campaign_start_date, CFG.campaign_end_date, "SENT")]
    rules = [(f"r{r.item_no}", "default", r.item_no, r.source_column, r.comparison, r.threshold, r.flag_column, r.label) for r in DEFAULT_ITEMS]
    tables = {
        "customer_monthly_features": golden.features(spark, older + golden.feature_rows() * 2),
        "sms_campaign_send": golden.sends(spark, pending + golden.send_rows() * 2),
        "item_rules": spark.createDataFrame(rules, ITEM_RULES_SCHEMA),
        "study_params": spark.createDataFrame(params, STUDY_PARAMS_SCHEMA),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    # Customer 6 counts as exposed only in versions that later ones replace.
    assert queries.clean_study_effect(spark, str(tmp_path)).first().estimated_sms_effect == pytest.approx(10 / 3)

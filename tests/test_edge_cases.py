"""Thresholds, missing inputs, duplicates and ties."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

import golden
from crosslift.config import DEFAULT_ITEMS, StudyConfig
from crosslift.operators.reports import group_summary, item_contribution, sms_effect
from crosslift.operators.scoring import item_flags
from crosslift.plans import study
from crosslift.sources.schemas import FEATURES_SCHEMA

CFG = StudyConfig()


def run(spark, features_rows=None, send_rows=None):
    marts = study.study_marts(golden.features(spark, features_rows), golden.sends(spark, send_rows), CFG)
    month = marts["mart_cross_customer_month"]
    summary = group_summary(month, CFG)
    return marts, summary, sms_effect(summary, CFG)


@pytest.mark.parametrize("rule", DEFAULT_ITEMS, ids=lambda r: r.flag_column)
def test_threshold_edges(spark, rule):
    counter = rule.source_column.endswith("_3m")
    t = rule.threshold
    if rule.comparison == ">":
        values = [None, Decimal("-5"), Decimal("0"), Decimal("0.01")]
    elif counter:
        values = [None, -1, int(t) - 1, int(t)]
    else:
        values = [None, Decimal("-1"), t - Decimal("0.01"), t]
    rows = []
    for i, v in enumerate(values):
        r = golden.feature_row(i, "2025-12", 0, ("A", "20s", 1, "Y"))
        r[rule.source_column] = v
        rows.append(r)
    df = golden.features(spark, rows)
    flags = item_flags(df, DEFAULT_ITEMS, ["customer_id"]).orderBy("customer_id")
    assert [r[rule.flag_column] for r in flags.collect()] == [0, 0, 0, 1]


def test_no_sends(spark):
    marts, summary, effect = run(spark, send_rows=[])
    assert summary.count() == 1
    (row,) = effect.collect()
    assert row.estimated_sms_effect is None
    assert row.interpretation == CFG.labels.control_better
    items = item_contribution(marts["mart_cross_customer_month"], CFG).collect()
    assert all(r.sms_received_satisfied_count_2512 is None for r in items)


def test_no_features(spark):
    marts, summary, effect = run(spark, features_rows=[])
    (row,) = effect.collect()
    assert row.estimated_sms_effect is None and row.sms_received_cross_index_diff is None
    assert summary.count() == 0
    assert all(m.count() == 0 for m in marts.values())


def test_repeated_pre_row(spark):
    rows = golden.feature_rows()
    rows.append(next(r for r in rows if r["customer_id"] == 2 and r["base_month"] == "2025-12"))
    marts, summary, _ = run(spark, features_rows=rows)
    exposed = summary.filter("sms_received_yn = 1").first()
    assert math.isclose(exposed.group_cross_index_2512, 12 / 4)
    assert marts["mart_cross_customer_compare"].count() == 10


def test_null_id_in_both_months(spark):
    rows = golden.feature_rows()
    rows.append(golden.feature_row(None, "2025-12", 2, ("A", "20s", 1, "Y")))
    rows.append(golden.feature_row(None, "2026-06", 2, ("A", "20s", 1, "Y")))
    marts, _, effect = run(spark, features_rows=rows)
    assert marts["mart_cross_population"].count() == 10
    assert marts["mart_cross_customer_month"].count() == 18
    assert math.isclose(effect.first().estimated_sms_effect, 10 / 3)


def test_tie_reads_as_no_difference(spark):
    rows = []
    exposed = [(101, 1, 2), (102, 1, 1), (103, 1, 1)]
    control = [(201, 2, 3), (202, 2, 2), (203, 2, 2)]
    for cid, pre, post in exposed + control:
        rows.append(golden.feature_row(cid, "2025-12", pre, ("A", "20s", 1, "Y")))
        rows.append(golden.feature_row(cid, "2026-06", post, ("A", "20s", 1, "Y")))
    sends = [
        dict(customer_id=cid, send_date=dt.date(2026, 3, 1), campaign_id="C1", send_status="SENT",
             message_id=f"t{cid}", sent_at=None, loaded_at=dt.datetime(2026, 3, 1))
        for cid, _, _ in exposed
    ]
    _, _, effect = run(spark, features_rows=rows, send_rows=sends)
    (row,) = effect.collect()
    assert abs(row.estimated_sms_effect) < 1e-12
    assert row.interpretation == CFG.labels.no_difference


def test_declared_schema_is_used(spark):
    assert golden.features(spark).schema == FEATURES_SCHEMA


def test_unique_fast_path_matches_on_unique_rows(spark):
    marts = study.study_marts(golden.features(spark), golden.sends(spark), CFG)
    month = marts["mart_cross_customer_month"]
    exact = sorted(tuple(r) for r in group_summary(month, CFG).collect())
    fast = sorted(tuple(r) for r in group_summary(month, CFG, assume_unique=True).collect())
    assert exact == fast
    exact_items = sorted(tuple(r) for r in item_contribution(month, CFG).collect())
    fast_items = sorted(tuple(r) for r in item_contribution(month, CFG, assume_unique=True).collect())
    assert exact_items == fast_items


def test_unique_fast_path_is_not_for_repeated_rows(spark):
    rows = golden.feature_rows()
    rows.append(next(r for r in rows if r["customer_id"] == 2 and r["base_month"] == "2025-12"))
    marts, summary, _ = run(spark, features_rows=rows)
    fast = group_summary(marts["mart_cross_customer_month"], CFG, assume_unique=True)
    assert fast.filter("sms_received_yn = 1").first().customer_count_2512 == 6
    assert summary.filter("sms_received_yn = 1").first().customer_count_2512 == 5

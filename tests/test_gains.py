"""What lies behind the index change of the small study in `golden`, worked out by hand.

Items held before and after: exposed 0-2, 1-3, 2-2, 3-0, 5-16; control 0-0, 1-1, 2-3, 4-2.
"""

from __future__ import annotations

import pytest

import golden
from crosslift.config import StudyConfig
from crosslift.operators import gains as G
from crosslift.operators.segments import scored_months
from crosslift.plans.study import study_marts

CFG = StudyConfig()


def marts(spark, rows=None):
    return study_marts(golden.features(spark, rows), golden.sends(spark), CFG)


def test_index_change_decomposition(spark):
    rows = G.index_change_decomposition(marts(spark)["mart_cross_customer_compare"], CFG).collect()
    exposed, control = sorted(rows, key=lambda r: -r.sms_received_yn)
    assert tuple(exposed)[1:4] == (3, 1, 1) and tuple(control)[1:4] == (3, 0, 0)
    assert tuple(exposed)[4:] == pytest.approx((3.0, 7 - 8 / 3, 23 / 4 - 7, 8 / 3 - 11 / 4))
    assert tuple(control)[4:] == pytest.approx((-1 / 3, -1 / 3, 0.0, 0.0))


def test_gain_persistence(spark):
    # Customer 1 gained items 1 and 2 and keeps the first in July; 2 gained 2 and 3 and has only August.
    july = golden.feature_row(1, "2026-07", 1, golden.POST_ATTRS)
    august = golden.feature_row(2, "2026-08", 3, golden.POST_ATTRS)
    features = golden.features(spark, [*golden.feature_rows(), july, july, august])
    population = study_marts(features, golden.sends(spark), CFG)["mart_cross_population"]
    got = {tuple(r) for r in G.gain_persistence(scored_months(features, population, CFG), CFG).collect()}
    first, second, third = (r.label for r in CFG.items[:3])
    assert got == {
        (1, first, "2026-07", 1, 1, 1, 1.0),
        (1, second, "2026-07", 2, 1, 0, 0.0),
        (1, second, "2026-08", 2, 1, 1, 1.0),
        (1, third, "2026-08", 1, 1, 1, 1.0),
    }


def test_effect_by_months_since_message(spark):
    features, sends = golden.features(spark), golden.sends(spark)
    population = study_marts(features, sends, CFG)["mart_cross_population"]
    rows = G.effect_by_months_since_message(scored_months(features, population, CFG), sends, CFG).collect()
    got = {r.months_since: tuple(r)[1:] for r in rows}
    assert set(got) == {-6, -3, -2, -1, 0, 3, 4, 5}
    # Three months before: 3 and 5 items in December, 16 in March, when no control customer has a snapshot.
    assert got[-3] == pytest.approx((3, 8.0, 7 / 3, 8 - 7 / 3))
    assert got[-1] == (1, None, pytest.approx(7 / 3), None)
    assert got[3] == pytest.approx((2, 16.0, 2.0, 14.0))


def test_promoted_item_effect(spark):
    third = CFG.items[2]
    promoted = spark.createDataFrame(
        [("C1", third.flag_column), ("C2", "no such item"), ("C3", None)], "campaign_id string, flag_column string"
    )
    rows = G.promoted_item_effect(marts(spark)["mart_cross_customer_month"], golden.sends(spark), promoted, CFG).collect()
    # C1 reached 0-2, 1-3, 2-2; among control customers one wins the third item and one loses it.
    assert [tuple(r) for r in rows] == [("C1", third.label, 3, pytest.approx(1 / 3), 0.0, pytest.approx(1 / 3))]


def test_measure_value_effect(spark):
    rows = G.measure_value_effect(golden.features(spark), golden.sends(spark), CFG).collect()
    got = {r.source_column: tuple(r)[2:] for r in rows}
    assert len(got) == 16
    # Holders of the second item have 100,000 each: 3 then 4 of 5 exposed, 2 and 2 of 4 control customers.
    assert got["lump_savings_amt"] == (20_000.0, 0.0, 20_000.0)
    assert G.measure_value_effect(golden.features(spark, []), golden.sends(spark), CFG).count() == 0

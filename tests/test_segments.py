"""Segment reports of the small study in `golden`, with the values worked out by hand.

Items held before and after: exposed 0-2, 1-3, 2-2, 3-0, 5-16; control 0-0, 1-1, 2-3, 4-2.
"""

from __future__ import annotations

import datetime as dt

import pytest

import golden
from crosslift.config import StudyConfig
from crosslift.operators import segments as G
from crosslift.plans.study import study_marts

CFG = StudyConfig()


@pytest.fixture(scope="module")
def marts(spark):
    return study_marts(golden.features(spark), golden.sends(spark), CFG)


@pytest.fixture(scope="module")
def month(marts):
    return marts["mart_cross_customer_month"]


def test_exposure_share_by_grade(marts):
    got = {tuple(r) for r in G.exposure_share_by_grade(marts["mart_cross_customer_compare"], CFG).collect()}
    assert got == {("A", 4, 2, 0.5, 0.5), ("B", 4, 2, 0.5, 2.75), (CFG.labels.unknown, 1, 1, 1.0, 5.0)}


def test_effect_by_send_count_band(spark, month):
    got = {r.send_band: r for r in G.effect_by_send_count_band(month, golden.sends(spark), CFG).collect()}
    # Control 7/3 to 6/3; one message 9/3 to 21/3; two messages 2 to 2.
    assert {b: r.customers for b, r in got.items()} == {"0": 4, "1": 4, "2-5": 1}
    assert got["0"].cross_index_diff == pytest.approx(-1 / 3) and got["0"].effect_vs_control is None
    assert got["1"].effect_vs_control == pytest.approx(4 + 1 / 3)
    assert got["2-5"].effect_vs_control == pytest.approx(1 / 3)


def test_effect_by_weekly_contact_band(spark, month):
    rows = golden.send_rows()
    # A second message to customer 2 in the same week, delivered twice, and one just past its Sunday to customer 1.
    again = rows[1] | {"message_id": "again", "send_date": dt.date(2026, 6, 29)}
    apart = rows[0] | {"message_id": "apart", "send_date": dt.date(2026, 1, 5)}
    sends = golden.sends(spark, [*rows, again, again, apart])
    got = {r.weekly_band: r for r in G.effect_by_weekly_contact_band(month, sends, CFG).collect()}
    # Band 1 holds 0-2, 2-2, 3-0, 5-16: from 10/3 to 20/3. Band 2 holds 1-3.
    assert {b: r.customers for b, r in got.items()} == {"0": 4, "1": 4, "2": 1}
    assert got["0"].effect_vs_control is None
    assert got["1"].effect_vs_control == pytest.approx(10 / 3 + 1 / 3)
    assert got["2"].effect_vs_control == pytest.approx(2 + 1 / 3)


def test_effect_by_campaign(spark, month):
    campaigns = spark.createDataFrame([("C1",), ("C2",), ("C3",)], "campaign_id string")
    exposures = G.delivered_exposures(golden.sends(spark), campaigns, "campaign_id", CFG)
    got = {r.campaign_id: r.estimated_sms_effect for r in G.effect_by_exposure_group(month, exposures, "campaign_id", CFG).collect()}
    # C1 reached 0-2, 1-3, 2-2: from 3/2 to 7/3. C2 reached 2-2, 3-0, 5-16: from 10/3 to 18/2.
    assert got["C1"] == pytest.approx(7 / 3 - 3 / 2 + 1 / 3)
    assert got["C2"] == pytest.approx(9 - 10 / 3 + 1 / 3)


def test_item_transitions(month):
    first = CFG.items[0].label
    rows = [r for r in G.item_transition_counts(month, CFG).collect() if r.item_name == first]
    got = {(r.sms_received_yn, r.pre_flag, r.post_flag): r.pairs for r in rows if r.pairs}
    assert got == {(1, 0, 1): 1, (1, 1, 1): 3, (1, 1, 0): 1, (0, 0, 0): 1, (0, 1, 1): 3}


def test_item_pairs(month):
    got = {(r.sms_received_yn, r.item_a, r.item_b): (r.customers, r.share) for r in G.item_pair_cooccurrence(month, CFG).collect()}
    assert got[1, 1, 2] == (4, pytest.approx(0.8))
    assert got[0, 1, 2] == (2, pytest.approx(0.5))
    assert got[0, 2, 3] == (1, pytest.approx(0.25))


def test_item_count_distribution(month):
    got = {(r[0], r[1], r[2]): r[3] for r in G.item_count_distribution(month).collect()}
    want = {(1, "2025-12", n): 1 for n in (0, 1, 2, 3, 5)} | {(1, "2026-06", n): 1 for n in (0, 3, 16)} | {(1, "2026-06", 2): 2}
    assert {k: v for k, v in got.items() if k[0] == 1 and v} == want


def test_monthly_trend(spark, marts):
    rows = G.monthly_index_trend(golden.features(spark), marts["mart_cross_population"], CFG).collect()
    got = {(r.sms_received_yn, r.base_month): r.group_cross_index for r in rows}
    want = {(1, "2025-12"): 11 / 4, (1, "2026-03"): 16.0, (1, "2026-06"): 23 / 4, (0, "2025-12"): 7 / 3, (0, "2026-06"): 2.0}
    assert got == pytest.approx(want)


def test_attribute_drift(month):
    got = {tuple(r)[:4] for r in G.attribute_drift(month, CFG).collect()}
    assert got == {(1, "A", "Z", 2), (1, "B", "Z", 2), (1, CFG.labels.unknown, "Z", 1), (0, "A", "Z", 2), (0, "B", "Z", 2)}

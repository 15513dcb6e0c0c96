"""Moved windows, earlier reporting dates and left-out customers of the small study in `golden`.

Items held before and after: exposed 0-2, 1-3, 2-2, 3-0, 5-16; control 0-0, 1-1, 2-3, 4-2.
"""

from __future__ import annotations

import datetime as dt

import pytest

import golden
from crosslift.config import StudyConfig
from crosslift.operators import robustness
from crosslift.plans.study import study_marts

CFG = StudyConfig()
BASE_EFFECT = 3 + 1 / 3


def test_window_shifts(spark):
    sends = golden.sends(spark)
    month = study_marts(golden.features(spark), sends, CFG)["mart_cross_customer_month"]
    got = {(r.start_shift_weeks, r.end_shift_weeks): r for r in robustness.effect_by_window_shift(month, sends, CFG, 1).collect()}
    # Customers 1 and 8 are reached on 1 January and the day before, 2 and 9 on 30 June and the day after.
    assert {k: r.exposed_customers for k, r in got.items()} == {(-1, -1): 5, (0, 0): 5, (1, 1): 5, (1, 0): 4, (0, -1): 4}
    assert got[0, 0].estimated_sms_effect == pytest.approx(BASE_EFFECT)
    # A later start leaves 1-3, 2-2, 3-0, 5-16 against 0-2 and the control customers.
    assert got[1, 0].sms_received_cross_index_diff == pytest.approx(21 / 3 - 11 / 4)
    assert got[1, 0].sms_not_received_cross_index_diff == pytest.approx(8 / 4 - 7 / 3)
    assert (got[1, 0].window_start, got[1, 0].window_end) == (dt.date(2026, 1, 8), dt.date(2026, 6, 30))
    empty = robustness.effect_by_window_shift(month.limit(0), sends, CFG, 1).collect()
    assert [(r.exposed_customers, r.estimated_sms_effect) for r in empty] == [(0, None)] * 5


def test_effect_as_reported_on(spark):
    # Customer 1 is restated on 1 August; a message to customer 6 gets its receipt on 1 September.
    restated = golden.feature_row(1, golden.POST, 16, golden.POST_ATTRS) | {"loaded_at": dt.datetime(2026, 8, 1, 10)}
    pending = golden.send_rows()[0] | {"customer_id": 6, "message_id": "late", "send_status": "PENDING"}
    receipt = pending | {"send_status": "SENT", "loaded_at": dt.datetime(2026, 9, 1)}
    features = golden.features(spark, [*golden.feature_rows(), restated])
    sends = golden.sends(spark, [*golden.send_rows(), pending, receipt])
    days = [dt.date(2026, 7, 5), dt.date(2026, 7, 6), dt.date(2026, 8, 1), dt.date(2026, 8, 2), dt.date(2026, 9, 1), dt.date(2026, 9, 2)]
    got = {r.as_of_date: r for r in robustness.effect_as_reported_on(features, sends, CFG, days).collect()}
    assert [got[d].customers for d in days] == [0, 9, 9, 9, 9, 9]
    restated_effect = 37 / 4 - 11 / 4 + 1 / 3
    want = [None, BASE_EFFECT, BASE_EFFECT, restated_effect, restated_effect, restated_effect]
    assert [got[d].estimated_sms_effect for d in days] == [w if w is None else pytest.approx(w) for w in want]
    # Customer 6 holds nothing, so its receipt changes neither index.
    assert got[days[0]].interpretation == CFG.labels.control_better


def test_attrition(spark):
    got = {tuple(r) for r in robustness.attrition_by_arm(golden.features(spark), golden.sends(spark), CFG).collect()}
    assert got == {
        (1, "kept", 5, 5 / 7, 11 / 5),
        (1, "missing", 1, 1 / 7, 1.0),
        (1, "closed", 1, 1 / 7, 1.0),
        (0, "kept", 4, 1.0, 7 / 4),
    }

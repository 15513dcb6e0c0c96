"""Properties that hold for any input with unique keys and both arms present, checked on
small random populations (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import golden
from crosslift.config import StudyConfig
from crosslift.operators.reports import customer_movement, group_summary, sms_effect
from crosslift.operators.strata import adjusted_by_customer_grade
from crosslift.plans import study

CFG = StudyConfig()

customer = st.tuples(st.integers(0, 16), st.integers(0, 16), st.sampled_from(["A", "B", None]), st.booleans())
populations = st.lists(customer, min_size=4, max_size=24).filter(
    lambda cs: any(c[3] and c[0] > 0 and c[1] > 0 for c in cs) and any(not c[3] and c[0] > 0 and c[1] > 0 for c in cs)
)


def build(spark, cs, flip=False, repeat_sends=1):
    rows, sends = [], []
    for cid, (pre, post, grade, exposed) in enumerate(cs):
        rows.append(golden.feature_row(cid, golden.PRE, pre, (grade, "20s", 12, "Y")))
        rows.append(golden.feature_row(cid, golden.POST, post, (grade, "20s", 12, "Y")))
        if exposed != flip:
            for k in range(repeat_sends):
                sends.append(dict(customer_id=cid, send_date=dt.date(2026, 2, 1), campaign_id="C1", send_status="SENT",
                                  message_id=f"p{cid}-{k}", sent_at=None, loaded_at=golden.LOADED))
    return study.study_marts(golden.features(spark, rows), golden.sends(spark, sends), CFG)


def effect(marts):
    return sms_effect(group_summary(marts["mart_cross_customer_month"], CFG), CFG).first().estimated_sms_effect


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(populations)
def test_swapping_arms_negates_the_effect(spark, cs):
    a, b = effect(build(spark, cs)), effect(build(spark, cs, flip=True))
    assert math.isclose(a, -b, abs_tol=1e-9)


@SETTINGS
@given(populations)
def test_repeated_sends_change_nothing(spark, cs):
    assert math.isclose(effect(build(spark, cs)), effect(build(spark, cs, repeat_sends=3)), abs_tol=1e-12)


@SETTINGS
@given(populations)
def test_shares_and_strata_add_up(spark, cs):
    marts = build(spark, cs)
    compare = marts["mart_cross_customer_compare"]
    arms = {r.sms_received_yn: r["count"] for r in compare.groupBy("sms_received_yn").count().collect()}
    shares = {}
    for r in customer_movement(compare, CFG).collect():
        shares[r.sms_received_yn] = shares.get(r.sms_received_yn, 0) + r.customer_ratio
    assert all(math.isclose(v, 1.0) for v in shares.values())
    strata = adjusted_by_customer_grade(compare, CFG).collect()
    assert sum(r.sms_received_customer_count or 0 for r in strata) == arms.get(1, 0)
    assert sum(r.sms_not_received_customer_count or 0 for r in strata) == arms.get(0, 0)
    for r in marts["mart_cross_customer_month"].select("customer_cross_index").collect():
        assert r.customer_cross_index is None or 1 <= r.customer_cross_index <= 16

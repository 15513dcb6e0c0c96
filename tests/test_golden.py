"""The hand-checked study: marts, all ten reports and the twelve checks."""

from __future__ import annotations

import math
from fractions import Fraction as Q

import pytest

import golden
from crosslift.config import StudyConfig
from crosslift.operators.quality import quality_report
from crosslift.plans import study

CFG = StudyConfig()
EXPOSED, CONTROL = "문자수신", "문자미수신"


@pytest.fixture(scope="module")
def outputs(spark):
    marts = study.study_marts(golden.features(spark), golden.sends(spark), CFG)
    reports = study.study_reports(marts["mart_cross_customer_month"], marts["mart_cross_customer_compare"], CFG)
    return {**marts, **reports}


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)


def test_mart_sizes(outputs):
    assert outputs["mart_cross_population"].count() == 9
    assert outputs["mart_cross_customer_month"].count() == 18
    assert outputs["mart_cross_customer_compare"].count() == 9


def test_population_arms(outputs):
    arms = {r.customer_id: r.sms_received_yn for r in outputs["mart_cross_population"].collect()}
    assert arms == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 0, 7: 0, 8: 0, 9: 0}
    flags = outputs["mart_cross_population"].select("has_pre_month", "has_post_month", "analysis_included_yn")
    assert {tuple(r) for r in flags.collect()} == {(1, 1, 1)}


def test_attributes_come_from_pre_month(outputs):
    rows = outputs["mart_cross_customer_compare"].collect()
    assert all(r.customer_grade != "Z" and r.tenure_months != 999 for r in rows)


def test_group_summary_and_effect(outputs):
    rows = {r.sms_group: r for r in outputs["report_cross_group_summary"].collect()}
    e, c = rows[EXPOSED], rows[CONTROL]
    assert (e.customer_count_2512, e.satisfied_customer_count_2512, e.product_total_count_2512) == (5, 4, 11)
    assert (e.customer_count_2606, e.satisfied_customer_count_2606, e.product_total_count_2606) == (5, 4, 23)
    assert (c.customer_count_2512, c.satisfied_customer_count_2512, c.product_total_count_2512) == (4, 3, 7)
    assert (c.customer_count_2606, c.satisfied_customer_count_2606, c.product_total_count_2606) == (4, 3, 6)
    assert close(e.group_cross_index_2512, Q(11, 4)) and close(e.group_cross_index_2606, Q(23, 4))
    assert close(c.group_cross_index_2512, Q(7, 3)) and close(c.group_cross_index_2606, 2)
    assert close(e.group_cross_index_diff, 3) and close(e.group_cross_index_growth_rate, Q(12, 11))
    assert close(c.group_cross_index_diff, Q(-1, 3)) and close(c.group_cross_index_growth_rate, Q(-1, 7))
    (effect,) = outputs["report_cross_sms_effect"].collect()
    assert close(effect.estimated_sms_effect, Q(10, 3))
    assert effect.interpretation == "문자수신군 개선폭이 더 큼"


def test_item_contribution(outputs):
    rows = {r.item_name: tuple(r)[1:] for r in outputs["report_cross_item_contribution"].collect()}
    labels = [i.label for i in CFG.items]
    expected = {
        labels[0]: (4, 4, 0, 3, 3, 0, 0),
        labels[1]: (3, 4, 1, 2, 2, 0, 1),
        labels[2]: (2, 2, 0, 1, 1, 0, 0),
        labels[3]: (1, 1, 0, 1, 0, -1, 1),
        labels[4]: (1, 1, 0, 0, 0, 0, 0),
    }
    for label in labels[5:]:
        expected[label] = (0, 1, 1, 0, 0, 0, 1)
    assert rows == expected


def test_customer_movement(outputs):
    rows = {(r.sms_group, r.movement_type): (r.customer_count, r.customer_ratio) for r in outputs["report_cross_customer_movement"].collect()}
    expected = {
        (EXPOSED, "신규만족"): (1, Q(1, 5)),
        (EXPOSED, "유지개선"): (2, Q(2, 5)),
        (EXPOSED, "유지동일"): (1, Q(1, 5)),
        (EXPOSED, "이탈"): (1, Q(1, 5)),
        (CONTROL, "유지개선"): (1, Q(1, 4)),
        (CONTROL, "유지동일"): (2, Q(1, 2)),
        (CONTROL, "악화"): (1, Q(1, 4)),
    }
    assert rows.keys() == expected.keys()
    for k, (n, share) in expected.items():
        assert rows[k][0] == n and close(rows[k][1], share)


N = None
STRATA = {
    "report_cross_adjusted_by_pre_item_band": {
        "0개": (1, N, 1, N, N),
        "1개": (1, 2, 1, 0, 2),
        "2개": (1, 0, 1, 1, -1),
        "3~4개": (1, N, 1, -2, N),
        "5개 이상": (1, 11, N, N, N),
    },
    "report_cross_adjusted_by_customer_grade": {
        "A": (2, Q(3, 2), 2, 0, Q(3, 2)),
        "B": (2, Q(-1, 2), 2, Q(-1, 2), 0),
        "미상": (1, 11, N, N, N),
    },
    "report_cross_adjusted_by_pre_cross_index_band": {
        "미산출": (1, N, 1, N, N),
        "1~2 미만": (1, 2, 1, 0, 2),
        "2~3 미만": (1, 0, 1, 1, -1),
        "3 이상": (2, 12, 1, -2, 14),
    },
    "report_cross_adjusted_by_age_band": {
        "20s": (2, Q(3, 2), 2, 0, Q(3, 2)),
        "30s": (2, Q(-1, 2), 1, 1, Q(-3, 2)),
        "40s": (N, N, 1, -2, N),
        "미상": (1, 11, N, N, N),
    },
    "report_cross_adjusted_by_tenure_band": {
        "1년 미만": (1, N, 1, N, N),
        "1~3년 미만": (2, 1, 1, 0, 1),
        "3~5년 미만": (1, N, 1, 1, N),
        "5년 이상": (N, N, 1, -2, N),
        "미상": (1, 11, N, N, N),
    },
    "report_cross_adjusted_by_channel_active": {
        "Y": (3, 4, 2, -1, 5),
        "N": (2, Q(-1, 2), 2, 1, Q(-3, 2)),
    },
}


@pytest.mark.parametrize("report", sorted(STRATA))
def test_strata(outputs, report):
    rows = {r[0]: tuple(r)[1:] for r in outputs[report].collect()}
    expected = STRATA[report]
    assert rows.keys() == expected.keys()
    for stratum, values in expected.items():
        got = rows[stratum]
        assert got[0] == values[0] and got[2] == values[2], (stratum, got)
        for g, v in zip((got[1], got[3], got[4]), (values[1], values[3], values[4])):
            assert close(g, v), (report, stratum, got, values)


def test_all_checks_pass(outputs):
    report = quality_report(
        outputs["mart_cross_population"],
        outputs["mart_cross_customer_month"],
        outputs["mart_cross_customer_compare"],
        outputs["report_cross_group_summary"],
        CFG,
    )
    rows = report.collect()
    assert len(rows) == 12
    assert {r.issue_count for r in rows} == {0}

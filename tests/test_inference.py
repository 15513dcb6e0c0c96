"""The bootstrap and the permutation test against brute force over individual customers."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

import golden
from crosslift.config import StudyConfig
from crosslift.operators import inference
from crosslift.plans import study

CFG = StudyConfig()


@pytest.fixture(scope="module")
def month(spark):
    return study.study_marts(golden.features(spark), golden.sends(spark), CFG)["mart_cross_customer_month"]


def customers(month):
    rows = inference.customer_outcomes(month, CFG).collect()
    return (
        np.array([r.sms_received_yn for r in rows]),
        np.array([r.pre_items for r in rows]),
        np.array([r.post_items for r in rows]),
    )


def effect_of_labels(arm, pre, post):
    return inference.effect_of((arm == 1).astype(int), (arm == 0).astype(int), pre, post)


def test_observed_effect_is_the_study_effect(month):
    patterns = inference.outcome_patterns(inference.customer_outcomes(month, CFG))
    assert math.isclose(inference.observed_effect(patterns), 10 / 3)
    arm, pre, post = customers(month)
    assert math.isclose(effect_of_labels(arm, pre, post), 10 / 3)


def test_permutation_matches_full_enumeration(month):
    arm, pre, post = customers(month)
    observed = effect_of_labels(arm, pre, post)
    n, k = len(arm), int(arm.sum())
    effects = []
    for chosen in itertools.combinations(range(n), k):
        labels = np.zeros(n, dtype=int)
        labels[list(chosen)] = 1
        effects.append(effect_of_labels(labels, pre, post))
    effects = np.array([e for e in effects if not math.isnan(e)])
    exact = (np.abs(effects) >= abs(observed) - 1e-12).mean()
    (row,) = inference.permutation_effect_test(month, CFG, permutations=4000).collect()
    assert math.isclose(row.estimated_sms_effect, observed)
    share = row.as_large_count / row.valid_permutations
    assert abs(share - exact) < 4 * math.sqrt(exact * (1 - exact) / row.valid_permutations) + 1e-3


def test_bootstrap_matches_customer_resampling(spark):
    # A made-up population of 400 customers with varied item counts in both arms.
    rng = np.random.default_rng(3)
    rows = []
    for cid in range(400):
        pre = int(rng.integers(0, 6))
        gain = int(rng.integers(-1, 3)) + (1 if cid % 2 else 0)
        rows.append(golden.feature_row(cid, golden.PRE, pre, ("A", "20s", 1, "Y")))
        rows.append(golden.feature_row(cid, golden.POST, max(0, pre + gain), ("A", "20s", 1, "Y")))
    sends = [
        dict(customer_id=cid, send_date=golden.dt.date(2026, 3, 1), campaign_id="C1", send_status="SENT",
             message_id=f"b{cid}", sent_at=None, loaded_at=golden.LOADED)
        for cid in range(1, 400, 2)
    ]
    month = study.study_marts(golden.features(spark, rows), golden.sends(spark, sends), CFG)["mart_cross_customer_month"]
    arm, pre, post = customers(month)
    brute = []
    for _ in range(3000):
        idx = np.concatenate([rng.choice(np.flatnonzero(arm == a), (arm == a).sum()) for a in (1, 0)])
        brute.append(effect_of_labels(arm[idx], pre[idx], post[idx]))
    brute = np.array(brute)
    (row,) = inference.bootstrap_effect_interval(month, CFG, replicates=3000).collect()
    assert math.isclose(row.estimated_sms_effect, effect_of_labels(arm, pre, post))
    assert abs(row.standard_error - brute.std(ddof=1)) / brute.std(ddof=1) < 0.1
    assert abs(row.ci_lower - np.quantile(brute, 0.025)) < 0.5 * brute.std()
    assert abs(row.ci_upper - np.quantile(brute, 0.975)) < 0.5 * brute.std()
    assert row.ci_lower < row.estimated_sms_effect < row.ci_upper


def test_replicates_do_not_depend_on_partitioning(month):
    a = inference.bootstrap_effect_interval(month, CFG, replicates=200).collect()
    b = inference.bootstrap_effect_interval(month.repartition(7), CFG, replicates=200).collect()
    assert a == b

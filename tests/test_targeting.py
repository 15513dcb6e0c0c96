"""Exact ranking and matching against brute force; the learned adjustments on made-up
populations whose true effect is known."""

from __future__ import annotations

import collections
import datetime as dt

import numpy as np
from pyspark.sql import functions as F

import golden
from crosslift.config import StudyConfig
from crosslift.operators import targeting
from crosslift.plans import study

CFG = StudyConfig()


def population(spark, n, gain, exposed, grade, seed=5):
    """Made-up customers: `grade(cid)` on the pre row, pre items random, post items pre +
    gain(cid, exposed), SENT messages to those with exposed(cid)."""
    rng = np.random.default_rng(seed)
    rows, sends = [], []
    for cid in range(n):
        pre = int(rng.integers(1, 5))
        g = grade(cid, rng)
        e = exposed(cid, g, rng)
        post = max(0, min(16, pre + gain(g, e, rng)))
        rows.append(golden.feature_row(cid, golden.PRE, pre, (g, "30s", 24, "Y")))
        rows.append(golden.feature_row(cid, golden.POST, post, (g, "30s", 24, "Y")))
        if e:
            sends.append(dict(customer_id=cid, send_date=dt.date(2026, 3, 1), campaign_id="C1", send_status="SENT",
                              message_id=f"t{cid}", sent_at=None, loaded_at=golden.LOADED))
    marts = study.study_marts(golden.features(spark, rows), golden.sends(spark, sends), CFG)
    return marts["mart_cross_customer_compare"]


def test_exact_ranks_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(targeting, "RANK_BUCKET_ROWS", 7)
    df = spark.range(0, 100).select(F.col("id").alias("customer_id"), (F.col("id") % 3).alias("g"))
    ranks = targeting.exact_ranks(df, ["g"]).collect()
    by_group = collections.defaultdict(list)
    for r in ranks:
        by_group[r.g].append(r.match_rank)
    sizes = collections.Counter(i % 3 for i in range(100))
    assert {g: sorted(v) for g, v in by_group.items()} == {g: list(range(1, sizes[g] + 1)) for g in sizes}


def test_matching_pairs_as_many_as_the_smaller_arm(spark):
    compare = population(
        spark, 300, lambda g, e, r: 1, lambda cid, g, r: r.random() < (0.7 if g == "A" else 0.3),
        lambda cid, r: "A" if cid % 3 else "B",
    )
    profiles = targeting.customer_profiles(compare, CFG)
    pairs = targeting.matched_pairs(profiles).collect()
    keys = targeting.PROFILE + ["pre_items"]
    arms = collections.defaultdict(lambda: [0, 0])
    for r in profiles.collect():
        arms[tuple(r[k] for k in keys)][r.sms_received_yn] += 1
    assert len(pairs) == sum(min(c) for c in arms.values())
    ids = [r.exposed_customer_id for r in pairs] + [r.control_customer_id for r in pairs]
    assert len(ids) == len(set(ids))


def test_adjustments_remove_targeting_bias(spark):
    # Grade A customers gain 2 items whatever happens and are messaged far more often;
    # the message itself adds 1 item to everyone. The plain comparison is biased upward.
    compare = population(
        spark,
        1200,
        lambda g, e, r: (2 if g == "A" else 0) + (1 if e else 0),
        lambda cid, g, r: r.random() < (0.85 if g == "A" else 0.15),
        lambda cid, r: "A" if r.random() < 0.5 else "B",
    )
    (p,) = targeting.propensity_weighted_effect(compare, CFG).collect()
    (m,) = targeting.matched_control_effect(compare, CFG).collect()
    truth_gap = 1.0
    assert p.estimated_sms_effect > truth_gap + 0.5
    assert abs(m.mean_pair_item_change_gap - truth_gap) < 0.15
    assert abs(p.att_weighted_effect - m.matched_effect) < 0.5
    assert p.propensity_auc > 0.75


def test_uplift_held_out(spark):
    # Only grade A customers respond to the message (+3 items); others do not.
    compare = population(
        spark,
        1600,
        lambda g, e, r: (3 if (g == "A" and e) else 0) + int(r.integers(0, 2)),
        lambda cid, g, r: r.random() < 0.5,
        lambda cid, r: "A" if r.random() < 0.4 else "B",
        seed=9,
    )
    profiles = targeting.customer_profiles(compare, CFG)
    train, test = profiles.filter(F.col("customer_id") % 4 != 0), profiles.filter(F.col("customer_id") % 4 == 0)
    features, forests = targeting.fit_uplift_models(train)
    scored = targeting.score_uplift(test, features, forests).join(test.select("customer_id", "grade_key"), "customer_id")
    by_grade = {r.grade_key: r.u for r in scored.groupBy("grade_key").agg(F.avg("uplift_score").alias("u")).collect()}
    assert by_grade["A"] > 2.2 and abs(by_grade["B"]) < 0.6

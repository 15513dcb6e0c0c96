"""Choosing hold-outs, measuring against them, and learning which item to push."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

import golden
from crosslift.config import StudyConfig
from crosslift.operators.holdouts import assign_campaign_holdout, holdout_effect
from crosslift.operators.ingest import clean_feature_snapshots
from crosslift.operators.item_uplift import item_uplift_scores, next_campaign_audience
from crosslift.operators.robustness import study_row_changes
from crosslift.operators.segments import delivered_exposures
from crosslift.plans.study import study_marts
from crosslift.sources.readers import InputTables, read_features, read_sends
from crosslift.sources.schemas import HOLDOUTS_SCHEMA

CFG = StudyConfig()


def test_holdout_assignment(spark):
    rows = [golden.feature_row(i, "2026-08", int(i < 29), golden.POST_ATTRS) for i in range(40)]
    rows.append(golden.feature_row(50, "2026-07", 1, golden.POST_ATTRS))
    rows.append(golden.feature_row(51, "2026-08", 1, golden.POST_ATTRS, test=1))

    def split(order, seed):
        got = assign_campaign_holdout(golden.features(spark, order), CFG, 0.29, seed).collect()
        assert {r.customer_id for r in got} == set(range(40))
        # 0.29 of 29 customers with one item and of 11 without: 8.41 and 3.19.
        assert Counter(r.item_band for r in got if r.holdout_yn) == {CFG.labels.count_bands[1]: 8, CFG.labels.count_bands[0]: 3}
        return {r.customer_id for r in got if r.holdout_yn}

    assert split(rows, 0) == split(rows[::-1], 0) != split(rows, 1)


def test_exact_share(spark):
    rows = [golden.feature_row(i, "2026-08", 1, golden.POST_ATTRS) for i in range(100)]
    # 0.29 * 100 is below 29 in binary floating point.
    assert assign_campaign_holdout(golden.features(spark, rows), CFG, 0.29).filter("holdout_yn = 1").count() == 29


def test_holdout_effect(spark):
    sends = golden.sends(spark)
    month = study_marts(golden.features(spark), sends, CFG)["mart_cross_customer_month"]
    campaigns = spark.createDataFrame([("C1",), ("C2",)], "campaign_id string")
    inside, outside = dt.date(2026, 6, 30), dt.date(2026, 7, 1)
    held = [(6, "C1", inside), (8, "C1", inside), (8, "C1", inside), (2, "C1", inside), (99, "C1", inside),
            (9, "C1", outside), (7, "unknown", inside), (None, "C1", inside), (7, None, inside)]
    holdouts = spark.createDataFrame([(*h, golden.LOADED) for h in held], HOLDOUTS_SCHEMA)
    exposures = delivered_exposures(sends, campaigns, "campaign_id", CFG)
    rows = [tuple(r) for r in holdout_effect(month, exposures, holdouts, campaigns, CFG).collect()]
    # C1 reached 0-2, 1-3, 2-2 (customer 2 by mistake); customers 6 and 8 hold 0-0 and 2-3.
    assert rows == [("C1", 3, 2, 1, pytest.approx(5 / 6), 1.0, pytest.approx(-1 / 6))]


def made_up_months(spark, arms: int):
    """3,000 customers: messages raise the second item from a third to two thirds, no other."""
    flags = CFG.flag_columns
    draw = F.pmod(F.xxhash64("customer_id"), F.lit(3))
    arm = F.col("customer_id") % arms
    held = {c: F.lit(0) for c in flags} | {
        flags[0]: (F.col("customer_id") % 5 == 0).cast("int"),
        flags[1]: ((F.col("base_month") == CFG.post_month) & (draw <= arm)).cast("int"),
    }
    months = F.explode(F.array(F.lit(CFG.pre_month), F.lit(CFG.post_month)))
    rows = spark.range(3000).select(F.col("id").alias("customer_id"), months.alias("base_month"))
    rows = rows.select("*", arm.cast("int").alias("sms_received_yn"), *[c.alias(n) for n, c in held.items()])
    grade = F.when(F.col("customer_id") % 7 > 0, F.concat(F.lit("G"), F.col("customer_id") % 7))
    return rows.select("*", (F.col(flags[0]) + F.col(flags[1])).alias("satisfied_item_count"),
                       grade.alias("customer_grade"), F.lit("20s").alias("age_band"))


def test_item_uplift(spark):
    month = made_up_months(spark, 2)
    scores = item_uplift_scores(month, CFG).persist()
    assert scores.count() == 3000 * 16
    second = scores.filter("item_no = 2").agg(F.avg("uplift"), F.min("push_rank"), F.max("push_rank")).first()
    assert second[0] == pytest.approx(1 / 3, abs=0.05) and second[1:] == (1, 1)
    held = scores.filter("held_pre = 1").agg(F.countDistinct("item_no"), F.count("push_rank")).first()
    assert tuple(held) == (1, 0)
    # Per arm, the mean probability is the share that holds the item afterwards.
    after = month.filter(F.col("base_month") == CFG.post_month).select("customer_id", "sms_received_yn", CFG.flag_columns[1])
    for r in scores.filter("item_no = 2").join(after, "customer_id").groupBy("sms_received_yn").agg(
        F.avg("p_if_messaged").alias("p1"), F.avg("p_if_not").alias("p0"), F.avg(CFG.flag_columns[1]).alias("share")
    ).collect():
        assert (r.p1 if r.sms_received_yn else r.p0) == pytest.approx(r.share)


def test_item_uplift_without_an_arm(spark):
    got = item_uplift_scores(made_up_months(spark, 1), CFG).filter("customer_id = 1").collect()
    assert [(r.uplift, r.p_if_messaged) for r in got] == [(None, None)] * 16
    assert {r.item_no: r.push_rank for r in got} == {i: i for i in range(1, 17)}


def test_audience_takes_the_best_learned_item(spark, sf001):
    """Customers whose latest row repeats their pre-month row get the uplifts the study learned for them."""
    tables = InputTables.in_directory(sf001)
    features, sends = clean_feature_snapshots(read_features(spark, tables.features)), read_sends(spark, tables.sends)
    month = study_marts(features, sends, CFG)["mart_cross_customer_month"]
    latest = features.filter(F.col("base_month") == CFG.pre_month).withColumn("base_month", F.lit("2027-01"))
    holdout = assign_campaign_holdout(latest, CFG, 0.2)
    new = golden.features(spark, [golden.snapshot(-1, "2027-01", set(range(1, 17))), golden.snapshot(-2, "2027-01", {1}, customer_grade="never seen")])
    more = spark.createDataFrame([(-1, 0), (-2, 0)], "customer_id long, holdout_yn int")
    audience = next_campaign_audience(month, latest.union(new), holdout.select("customer_id", "holdout_yn").union(more), CFG, 5)
    got = {r.customer_id: r for r in audience.collect()}
    assert len(got) == holdout.count() + 2 and (got[-1].decision, got[-1].item_no) == ("skip", None) and got[-2].item_no > 1
    held_out = {r.customer_id for r in holdout.filter("holdout_yn = 1").collect()}
    best = {r.customer_id: r for r in item_uplift_scores(month, CFG, 5).filter("push_rank = 1").collect()}
    assert len(best) > 500 and set(best) <= set(got)
    for c, r in best.items():
        assert (got[c].item_no, got[c].expected_gain) == (r.item_no, pytest.approx(r.uplift))
    for c, r in got.items():
        assert r.decision == ("hold_out" if c in held_out else "message" if (r.expected_gain or 0) > 0 else "skip")


def test_row_changes_between_two_versions(spark):
    before = study_marts(golden.features(spark), golden.sends(spark), CFG)["mart_cross_customer_compare"]
    rows = [r for r in golden.feature_rows() if r["customer_id"] != 6]
    rows = [r | {"tenure_months": 7} if r["customer_id"] == 7 and r["base_month"] == golden.PRE else r for r in rows]
    rows += [golden.snapshot(20, m, {1}) for m in (golden.PRE, golden.POST)]
    sends = [r for r in golden.send_rows() if r["customer_id"] != 1]
    after = study_marts(golden.features(spark, rows), golden.sends(spark, sends), CFG)["mart_cross_customer_compare"]
    got = {tuple(r) for r in study_row_changes(before, after, CFG).collect()}
    assert got == {(1, "changed", 1, 0, 2, 2), (6, "left", 0, None, 0, None), (7, "changed", 0, 0, 0, 0), (20, "entered", None, 0, None, 0)}
    assert study_row_changes(before, before, CFG).count() == 0

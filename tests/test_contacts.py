"""Messages in a customer's time, campaigns' reach and caps, against plain Python over made-up messages."""

from __future__ import annotations

import datetime as dt
import random

import pytest

import golden
from crosslift.config import StudyConfig
from crosslift.operators import reach
from crosslift.operators.holdouts import pooled_holdout_effect
from crosslift.operators.segments import delivered_exposures
from crosslift.plans.study import study_marts
from crosslift.sources.schemas import HOLDOUTS_SCHEMA
from crosslift.streaming import batches, caps
from crosslift.streaming.sends import send_log_stream

CFG = StudyConfig()
DAY = dt.date(2026, 1, 1)


def message(i, customer, day, campaign="C1", status="SENT", hour=9.0, loaded=1):
    start = dt.datetime.combine(day, dt.time())
    return dict(customer_id=customer, send_date=day, campaign_id=campaign, send_status=status, message_id=f"m{i:04}",
                sent_at=None if hour is None else start + dt.timedelta(hours=hour), loaded_at=start + dt.timedelta(days=loaded))


@pytest.fixture(scope="module")
def log():
    draw = random.Random(3)
    return [message(i, draw.choice([1, 1, 1, 2, 3, 4, 5, 6]), DAY + dt.timedelta(draw.randrange(150)), draw.choice(["C1", "C2", "C3", "C4", "gone", None]),
                    draw.choice(["SENT", "SENT", "SENT", "FAILED", "sent"]), draw.choice([None, 0, 9, 9, 23.5]), draw.choice([0, 1, 59, 60, 61])) for i in range(400)]


def test_contact_caps_across_batches_and_a_restart(spark, log, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "COMPACT_EVERY", 2)
    landing, stored = str(tmp_path / "landing"), str(tmp_path / "messages")
    rows = sorted(log + log[::5] + [log[7] | {"send_date": log[7]["send_date"] + dt.timedelta(2)}], key=lambda r: r["loaded_at"])
    for i in range(0, len(rows), 90):
        golden.sends(spark, rows[i : i + 90]).coalesce(1).write.mode("append").parquet(landing)
        if i in (180, 360):  # stopped, and started again from its checkpoint
            caps.start_contact_watch(send_log_stream(spark, landing, 1), stored, str(tmp_path / "state"), available_now=True).awaitTermination()
    caps.start_contact_watch(send_log_stream(spark, landing, 1), stored, str(tmp_path / "state"), available_now=True).awaitTermination()
    counting = {(r["customer_id"], r["send_date"], r["message_id"]) for r in rows
                if r["send_status"] == "SENT" and r["loaded_at"] < dt.datetime.combine(r["send_date"], dt.time()) + dt.timedelta(60)}
    want = set()
    for c, d in {(c, d) for c, d, _ in counting}:
        n = len({m for x, y, m in counting if x == c and 0 <= (d - y).days < 7})
        if n > 3:
            want.add((c, d, n))
    got = [tuple(r) for r in caps.contact_cap_alerts(spark, stored).collect()]
    assert len(got) == len(want) and set(got) == want != set()
    assert caps.contact_cap_alerts(spark, str(tmp_path / "nothing")).count() == 0


def test_reach_of_sets(spark):
    """Campaign c reaches customers 1,000 c to 1,000 c + 2,999, so neighbours share two thirds."""
    rows = [(f"C{c}", 1_000 * c + i) for c in range(5) for i in range(3_000)]
    sends = spark.createDataFrame(rows, "campaign_id string, customer_id long").selectExpr("*", "'SENT' as send_status")
    summaries = reach.campaign_summaries(sends.union(sends).unionByName(sends.selectExpr("campaign_id", "customer_id + 9000000 as customer_id", "'FAILED' as send_status")), CFG)
    sets = {"first": ["C0", "C0"], "ends": ["C0", "C4", "unknown"], "all": [f"C{c}" for c in range(5)], "none": ["unknown"]}
    got = {r.set_name: tuple(r)[1:] for r in reach.reach_of_campaign_sets(summaries, sets).collect()}
    exact = {"first": (1, 3_000, 1_000), "ends": (3, 6_000, 2_000), "all": (5, 7_000, 7_000), "none": (1, 0, 0)}
    for name, (n, some, only) in exact.items():
        assert got[name] == (n, pytest.approx(some, rel=0.05), pytest.approx(only, abs=0.05 * 7_000))
    assert {tuple(r) for r in reach.reach_of_campaign_sets(summaries.limit(0), sets).select("approx_reach", "approx_only").collect()} == {(0.0, 0.0)}


def test_pooled_holdout_effect(spark):
    draw = random.Random(8)
    items = {c: (draw.randrange(4), draw.randrange(5)) for c in range(40)}
    groups = {"C1": ([*range(12)], [*range(20, 29)]), "C2": ([*range(6, 18)], [*range(24, 34)]), "C3": ([1], [30, 31]), "C4": ([1, 2], [35])}
    features = golden.features(spark, [golden.snapshot(c, m, set(range(1, n + 1))) for c, two in items.items() for m, n in zip((golden.PRE, golden.POST), two, strict=True)])
    sends = golden.sends(spark, [message(i, c, DAY, name) for i, (name, c) in enumerate((name, c) for name, (sent, _) in groups.items() for c in sent)])
    campaigns = spark.createDataFrame([(c,) for c in groups], "campaign_id string")
    held = spark.createDataFrame([(c, name, DAY, golden.LOADED) for name, (_, out) in groups.items() for c in out], HOLDOUTS_SCHEMA)

    def change(some):
        def index(k):
            return sum(items[c][k] for c in some) / sum(items[c][k] > 0 for c in some)

        return index(1) - index(0)

    effects, moved = [], []
    for name in ("C1", "C2"):
        sent, out = groups[name]
        influence = {}
        for some, sign in ((sent, 1), (out, -1)):
            for c in some:
                influence[c] = 0
                for k, to in ((0, -1), (1, 1)):
                    total, satisfied = sum(items[x][k] for x in some), sum(items[x][k] > 0 for x in some)
                    influence[c] += sign * to * (items[c][k] - total / satisfied * (items[c][k] > 0)) / satisfied
        effects.append(change(sent) - change(out))
        moved.append(influence)
    weights = [1 / sum(x * x for x in m.values()) for m in moved]
    weights = [w / sum(weights) for w in weights]
    effect = sum(w * e for w, e in zip(weights, effects, strict=True))
    error = sum(sum(w * m.get(c, 0) for w, m in zip(weights, moved, strict=True)) ** 2 for c in items) ** 0.5
    month = study_marts(features, sends, CFG)["mart_cross_customer_month"]
    exposures = delivered_exposures(sends, campaigns, "campaign_id", CFG)
    got = pooled_holdout_effect(month, exposures, held, campaigns, CFG).collect()
    assert [tuple(r) for r in got] == [(2, *map(pytest.approx, (effect, error, effect - 1.96 * error, effect + 1.96 * error)))]
    assert [tuple(r) for r in pooled_holdout_effect(month, exposures, held.limit(0), campaigns, CFG).collect()] == [(0, None, None, None, None)]

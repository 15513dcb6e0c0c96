"""The streaming jobs on small landed batches: late receipts, exact copies, rejected rows
and a restart from the checkpoint must give what a batch run over all rows gives."""

from __future__ import annotations

import datetime as dt

import pytest

import golden
from crosslift.config import StudyConfig
from crosslift.operators.ingest import clean_feature_snapshots, clean_send_log
from crosslift.plans.study import study_marts
from crosslift.sources.schemas import HOLDOUTS_SCHEMA
from crosslift.streaming import batches
from crosslift.streaming import holdouts as H
from crosslift.streaming import sends as S
from crosslift.streaming import study_mart as M

CFG = StudyConfig()
T0 = dt.datetime(2026, 3, 1, 9, 0)


def row(mid, cid, day, status, campaign, loaded_days):
    return dict(
        customer_id=cid,
        send_date=day,
        campaign_id=campaign,
        send_status=status,
        message_id=mid,
        sent_at=dt.datetime.combine(day, dt.time(9)) if day else None,
        loaded_at=T0 + dt.timedelta(days=loaded_days),
    )


# Three landings. m1 is PENDING first and gets its receipt two landings later; m2 is
# delivered twice (an exact copy); m4 lacks a customer and is rejected; m5 falls outside
# the window; m6 has no campaign; m7 is a late row for an early day.
LANDINGS = [
    [
        row("m1", 1, dt.date(2026, 3, 1), "PENDING", "C1", 0),
        row("m2", 2, dt.date(2026, 3, 1), "SENT", "C1", 0),
        row("m2", 2, dt.date(2026, 3, 1), "SENT", "C1", 0),
        row("m3", 2, dt.date(2026, 3, 2), "FAILED", "C2", 1),
    ],
    [
        row("m4", None, dt.date(2026, 3, 2), "SENT", "C2", 2),
        row("m5", 3, dt.date(2025, 12, 31), "SENT", "C1", 2),
        row("m6", 3, dt.date(2026, 3, 3), "SENT", None, 3),
    ],
    [
        row("m1", 1, dt.date(2026, 3, 1), "SENT", "C1", 5),
        row("m7", 4, dt.date(2026, 1, 1), "SENT", "C2", 40),
        row("m8", 4, dt.date(2026, 3, 2), "SENT", "C2", 41),
    ],
]


@pytest.fixture(params=[100, 2, 1], ids=lambda n: f"compacted every {n}")
def run_dir(request, tmp_path, monkeypatch):
    """Results are the same however often the stored batches are compacted."""
    monkeypatch.setattr(batches, "COMPACT_EVERY", request.param)
    return str(tmp_path)


def land_and_run(spark, run_dir, start):
    """Land each batch, stopping and restarting the job after every landing."""
    landing = f"{run_dir}/landing"
    for rows in LANDINGS:
        golden.sends(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        start(S.send_log_stream(spark, landing, 1), run_dir).awaitTermination()


def all_rows(spark):
    return golden.sends(spark, [r for rows in LANDINGS for r in rows])


def test_send_ingest_equals_batch_load(spark, run_dir):
    land_and_run(
        spark,
        run_dir,
        lambda st, d: S.start_send_ingest(st, f"{d}/messages", f"{d}/quarantine", f"{d}/ck", available_now=True),
    )
    got = sorted(tuple(r) for r in S.streamed_messages(spark, f"{run_dir}/messages").collect())
    want = sorted(tuple(r) for r in clean_send_log(all_rows(spark)).collect())
    assert got == want
    statuses = {r.message_id: r.send_status for r in S.streamed_messages(spark, f"{run_dir}/messages").collect()}
    assert statuses["m1"] == "SENT" and "m4" not in statuses
    quarantined = spark.read.parquet(f"{run_dir}/quarantine").collect()
    assert [r.message_id for r in quarantined] == ["m4"]


def test_send_ingest_replayed_batch_changes_nothing(spark, run_dir):
    start = lambda st, d: S.start_send_ingest(st, f"{d}/messages", f"{d}/quarantine", f"{d}/ck", available_now=True)
    land_and_run(spark, run_dir, start)
    before = sorted(tuple(r) for r in S.streamed_messages(spark, f"{run_dir}/messages").collect())
    # Re-apply the last batch as if it were replayed after a crash before its commit.
    from crosslift.operators.ingest import upsert_send_log

    upsert_send_log(spark, f"{run_dir}/messages", golden.sends(spark, LANDINGS[-1]), f"{run_dir}/quarantine", "2")
    after = sorted(tuple(r) for r in S.streamed_messages(spark, f"{run_dir}/messages").collect())
    assert before == after


def test_exposure_tracker(spark, run_dir):
    land_and_run(
        spark, run_dir, lambda st, d: S.start_exposure_tracker(st, CFG, f"{d}/state", f"{d}/ck", available_now=True)
    )
    got = {r.customer_id: tuple(r)[1:] for r in S.tracked_exposures(spark, f"{run_dir}/state").collect()}
    assert got == {
        1: (dt.date(2026, 3, 1), dt.date(2026, 3, 1), 1, 1),
        2: (dt.date(2026, 3, 1), dt.date(2026, 3, 1), 2, 1),
        3: (dt.date(2026, 3, 3), dt.date(2026, 3, 3), 1, 0),
        4: (dt.date(2026, 1, 1), dt.date(2026, 3, 2), 2, 1),
    }


def test_daily_send_counts(spark, run_dir):
    land_and_run(spark, run_dir, lambda st, d: S.start_daily_send_counts(st, f"{d}/partials", f"{d}/ck", available_now=True))
    got = {(r.send_date, r.campaign_id): tuple(r)[2:] for r in S.daily_send_counts(spark, f"{run_dir}/partials").collect()}
    assert got == {
        (dt.date(2026, 3, 1), "C1"): (4, 3, 0, 2),
        (dt.date(2026, 3, 2), "C2"): (3, 2, 1, 2),
        (dt.date(2025, 12, 31), "C1"): (1, 1, 0, 1),
        (dt.date(2026, 3, 3), None): (1, 1, 0, 1),
        (dt.date(2026, 1, 1), "C2"): (1, 1, 0, 1),
    }


def test_breaches_across_restarts(spark, run_dir):
    """A hold-out counts whether it arrives before or after the message, repeats included."""
    listed = [[(4, "C2"), (2, "C2")], [(2, "C1"), (2, "C1"), (None, "C2")], [(1, "C1"), (3, None)]]
    for sends, held in zip(LANDINGS, listed):
        golden.sends(spark, sends).coalesce(1).write.mode("append").parquet(f"{run_dir}/sends")
        rows = [(c, campaign, dt.date(2026, 3, 1), T0) for c, campaign in held]
        spark.createDataFrame(rows, HOLDOUTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run_dir}/held")
        H.start_breach_watch(
            S.send_log_stream(spark, f"{run_dir}/sends"), H.holdout_stream(spark, f"{run_dir}/held"),
            f"{run_dir}/breaches", f"{run_dir}/checkpoint", available_now=True,
        ).awaitTermination()
    got = {tuple(r) for r in H.holdout_breaches(spark, f"{run_dir}/breaches").collect()}
    first = dt.date(2026, 3, 1)
    assert got == {(2, "C1", 1, first, first), (1, "C1", 1, first, first), (4, "C2", 2, dt.date(2026, 1, 1), dt.date(2026, 3, 2))}


def test_study_mart_equals_a_whole_run_after_every_batch(spark, tmp_path, monkeypatch):
    """Snapshots are restated, a customer closes, and a message is withdrawn and moves to another customer."""
    monkeypatch.setattr(batches, "COMPACT_EVERY", 2)
    later = {"loaded_at": golden.LOADED + dt.timedelta(days=9)}
    rows, sent = golden.feature_rows(), golden.send_rows()
    before = [r for r in rows if r["base_month"] == golden.PRE]
    restated = [r | later | {"customer_grade": "Z"} for r in before if r["customer_id"] == 1] + [r | later | {"is_closed_customer": 1} for r in before if r["customer_id"] == 2]
    steps = [(before, []), ([], sent[:6]), ([r for r in rows if r["base_month"] != golden.PRE], sent[6:]), (restated, []),
             ([], [sent[0] | later | {"send_status": "FAILED"}, sent[2] | later | {"customer_id": 6}, sent[3] | later | {"customer_id": None}])]
    seen = [[], []]
    for i, parts in enumerate(steps):
        for own, part, name, make in zip(seen, parts, ("snapshots", "sends"), (golden.features, golden.sends), strict=True):
            own += part
            make(spark, part).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        features, sends = M.snapshot_stream(spark, str(tmp_path / "snapshots")), S.send_log_stream(spark, str(tmp_path / "sends"))
        M.start_study_mart(features, sends, CFG, str(tmp_path / "mart"), str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
        whole = study_marts(clean_feature_snapshots(golden.features(spark, seen[0])), clean_send_log(golden.sends(spark, seen[1])), CFG)["mart_cross_customer_compare"]
        got = M.current_compare_mart(spark, str(tmp_path / "mart"))
        assert got.columns == whole.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, whole.collect())) and (i < 2) == whole.isEmpty()


def test_study_mart_computes_only_customers_whose_study_rows_can_change(spark, tmp_path):
    """Messages outside the window, and versions older than the stored one, move nobody."""
    at = lambda days: {"loaded_at": golden.LOADED + dt.timedelta(days=days)}
    delivered = next(r for r in golden.send_rows() if r["customer_id"] is not None and r["send_status"] == "SENT" and CFG.campaign_start_date <= r["send_date"] <= CFG.campaign_end_date)
    outside = [delivered | at(20) | {"message_id": f"o{i}", "customer_id": i, "send_date": CFG.campaign_start_date - dt.timedelta(days=9)} for i in range(1, 6)]
    steps = [[delivered | at(5) | {"send_status": "FAILED"}], outside, [delivered | at(1)], [delivered | at(30)]]
    golden.features(spark, golden.feature_rows()).coalesce(1).write.parquet(str(tmp_path / "snapshots"))
    arms, computed = [], []
    for i, rows in enumerate(steps):
        golden.sends(spark, rows).coalesce(1).write.mode("append").parquet(str(tmp_path / "sends"))
        features, sends = M.snapshot_stream(spark, str(tmp_path / "snapshots")), S.send_log_stream(spark, str(tmp_path / "sends"))
        M.start_study_mart(features, sends, CFG, str(tmp_path / "mart"), str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
        arms.append({r.customer_id: r.sms_received_yn for r in M.current_compare_mart(spark, str(tmp_path / "mart")).collect()})
        computed.append({r.customer_id for r in batches.read_batches(spark, str(tmp_path / "mart/compare")).filter(f"batch_id = {i}").collect()} - {None})
    who = delivered["customer_id"]
    assert computed[1:] == [set(), set(), {who}]
    assert arms[0] == arms[1] == arms[2] and arms[0][who] == 0 and arms[3] == arms[0] | {who: 1}

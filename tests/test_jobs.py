"""Stored tables across merges, stops and reruns, and inputs with a user's own types."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import golden
from crosslift.config import StudyConfig
from crosslift.functions.columns import well_formed_month
from crosslift.operators import ingest, targeting
from crosslift.operators.inference import draw_customers
from crosslift.plans import queries, study
from crosslift.session import job_folder
from crosslift.sources.readers import conform_features
from crosslift.sources.sinks import TableExistsError, table_exists

CFG = StudyConfig()


def message(status: str, day: dt.date, loaded: int) -> dict[str, object]:
    at = dt.datetime(2026, 2, loaded)
    return dict(customer_id=1, send_date=day, campaign_id="C1", send_status=status, message_id="m1", sent_at=at, loaded_at=at)


def test_message_that_changes_month_stays_one_row(spark, tmp_path):
    target, rejects = str(tmp_path / "messages"), str(tmp_path / "rejects")
    ingest.ingest_send_log(golden.sends(spark, [message("PENDING", dt.date(2026, 1, 31), 1)]), target, rejects)
    batch = golden.sends(spark, [message("SENT", dt.date(2026, 2, 1), 2)])
    for _ in range(2):  # merging a batch again changes nothing
        got = ingest.upsert_send_log(spark, target, batch, rejects, "b1").collect()
        assert [(r.message_id, r.send_status, r.send_date) for r in got] == [("m1", "SENT", dt.date(2026, 2, 1))]
    late = golden.sends(spark, [message("PENDING", dt.date(2026, 1, 31), 1)])
    assert ingest.upsert_send_log(spark, target, late, rejects, "b2").first().send_status == "SENT"
    compact = ingest.compact_send_log(spark, target, str(tmp_path / "compact"))
    assert [r.send_status for r in compact.collect()] == ["SENT"]
    assert spark.read.parquet(str(tmp_path / "compact")).count() == 1


def test_snapshot_merge_reads_only_touched_months(spark, tmp_path):
    target, rejects = str(tmp_path / "snapshots"), str(tmp_path / "rejects")
    ingest.ingest_feature_snapshots(golden.features(spark), target, rejects)
    before = {str(p): p.stat().st_mtime_ns for p in (tmp_path / "snapshots" / f"base_month={golden.PRE}").iterdir()}
    row = golden.feature_row(1, golden.POST, 5, golden.POST_ATTRS) | {"loaded_at": dt.datetime(2026, 8, 1)}
    merged = ingest.upsert_feature_snapshots(spark, target, golden.features(spark, [row]), rejects, "b1")
    assert merged.count() == len(golden.feature_rows())
    assert merged.where("customer_id = 1 and base_month = '2026-06'").first().loaded_at == dt.datetime(2026, 8, 1)
    assert before == {str(p): p.stat().st_mtime_ns for p in (tmp_path / "snapshots" / f"base_month={golden.PRE}").iterdir()}


@pytest.mark.parametrize("stage", ["produce_cross_reports", "write_quality_report", "build_analysis_marts"])
def test_stopped_study_is_resumed(spark, tmp_path, monkeypatch, stage):
    inputs, target = study.StudyInputs(golden.features(spark), golden.sends(spark), CFG), str(tmp_path / "study")

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(study, stage, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            study.run_study(spark, inputs, target)
    effect = study.run_study(spark, inputs, target).collect()
    assert len(effect) == 1 and effect[0].estimated_sms_effect == pytest.approx(3 + 1 / 3)
    assert all(table_exists(spark, f"{target}/{n}") for n in study.ALL_NAMES)
    assert spark.table("report_cross_group_summary").count() == 2
    with pytest.raises(TableExistsError):
        study.run_study(spark, inputs, target)
    if stage == "build_analysis_marts":
        assert study.run_study(spark, inputs, target, replace=True).collect() == effect


def test_published_study_is_found_by_name(spark, tmp_path):
    inputs = study.StudyInputs(golden.features(spark), golden.sends(spark), CFG)
    spark.sql("CREATE DATABASE published")
    names = {*study.MART_NAMES, *study.REPORT_NAMES}
    for i, as_views in enumerate((False, True, False)):  # each run replaces the one before
        target = str(tmp_path / f"run{i}")
        counts = study.publish_study(spark, inputs, target, database="published", reports_as_views=as_views)
        got = {r.table_name: r.row_count for r in counts.collect()}
        assert set(got) == names and got["mart_cross_population"] == 9 and got["report_cross_sms_effect"] == 1
        later = spark.newSession()
        assert later.table("published.mart_cross_customer_month").count() == 18 == got["mart_cross_customer_month"]
        kinds = {t.name: t.tableType for t in later.catalog.listTables("published")}
        assert set(kinds) == names and (kinds["report_cross_sms_effect"] == "VIEW") == as_views
    with pytest.raises(TableExistsError):
        study.publish_study(spark, inputs, str(tmp_path / "refused"), database="published", replace=False)
    assert not (tmp_path / "refused").exists()


def test_month_with_a_line_break_is_malformed(spark):
    rows = spark.createDataFrame([("2025-12",), ("2025-12\n",), ("2025-13",), (None,)], "base_month string")
    assert [r[0] for r in rows.select(well_formed_month()).collect()] == [True, False, False, False]


def test_own_types_are_kept(spark):
    rows = golden.features(spark, [golden.feature_row(1, golden.PRE, 0, ("A", "20s", 1, "Y"))])
    own = rows.withColumn("customer_id", F.lit("c-1")).withColumn("installment_savings_amt", F.lit(99999.996)).withColumn("other_loan_balance", F.lit(0.004))
    got = conform_features(own.withColumn("fund_amt", F.lit(float("nan")))).first()
    assert (got.customer_id, got.installment_savings_amt, got.other_loan_balance, got.fund_amt) == ("c-1", 99999.996, 0.004, None)
    assert isinstance(golden.measures(1)["installment_savings_amt"], Decimal)


def test_draw_of_customers_is_uniform_at_any_size():
    rng = np.random.default_rng(1)
    draws = np.array([draw_customers(rng, np.array([3, 5, 2]), 4) for _ in range(20_000)])
    assert (draws.sum(1) == 4).all() and (draws <= [3, 5, 2]).all()
    assert draws.mean(0) == pytest.approx([1.2, 2.0, 0.8], abs=0.03)
    # Variance of a hypergeometric count: n K/N (1 - K/N) (N - n) / (N - 1).
    assert draws.var(0) == pytest.approx([4 * p * (1 - p) * 6 / 9 for p in (0.3, 0.5, 0.2)], abs=0.03)
    large = np.array([2_000_000_000, 3_000_000_000])
    taken = draw_customers(rng, large, 1_500_000_000)
    assert taken.sum() == 1_500_000_000 and taken[0] == pytest.approx(600_000_000, rel=1e-3)


def test_ranks_do_not_depend_on_the_bucket_size(spark, monkeypatch):
    rows = spark.range(500).select(F.col("id").alias("customer_id"), (F.col("id") % 3).alias("g"))
    whole = {tuple(r) for r in targeting.exact_ranks(rows, ["g"]).select("customer_id", "match_rank").collect()}
    monkeypatch.setattr(targeting, "RANK_BUCKET_ROWS", 20)
    assert {tuple(r) for r in targeting.exact_ranks(rows, ["g"]).select("customer_id", "match_rank").collect()} == whole


def test_registered_jobs_keep_one_set_of_tables(spark, sf0001, monkeypatch):
    """A second run, and one after a stop, leave one complete set in the job's own folder."""
    for job, run, names in (
        ("marts", queries.build_analysis_marts, study.MART_NAMES),
        ("reports", queries.produce_cross_reports, (*study.MART_NAMES, *study.REPORT_NAMES)),
        ("study-base", queries.campaign_cross_study, study.ALL_NAMES),
    ):
        folder = job_folder(spark, job, sf0001)
        first = sorted(map(str, run(spark, sf0001).collect()))
        stage = "customer_month" if job == "marts" else "produce_cross_reports"

        def stop(*_, **__):
            raise RuntimeError("stopped")

        with monkeypatch.context() as m:
            m.setattr(study, stage, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                run(spark, sf0001)
        # The stopped run's tables are no complete set, so they may be replaced unasked.
        assert sorted(map(str, run(spark, sf0001, replace=False).collect())) == first
        assert {p.name for p in Path(folder).iterdir() if not p.name.startswith((".", "_"))} == set(names)
        with pytest.raises(TableExistsError):
            run(spark, sf0001, replace=False)
        assert sorted(map(str, run(spark, sf0001).collect())) == first


def test_no_mapping_makes_an_item_of_nan(spark):
    rows = golden.features(spark, [golden.feature_row(1, golden.PRE, 0, ("A", "20s", 1, "Y"))])
    own = rows.withColumn("fund", F.lit(float("nan"))).withColumn("logins", F.lit(float("nan")))
    for fund in ("fund", F.col("fund"), F.col("fund") * 2, F.col("fund").cast("float")):
        assert conform_features(own, {"fund_amt": fund, "digital_login_cnt_3m": F.col("logins") + 1}).first()[5:6] == (None,)
    assert conform_features(own, {"digital_login_cnt_3m": F.col("logins") + 1}).first().digital_login_cnt_3m is None

"""Plan shape: filters reach the scans, core plans stay in the JVM, the item report reads
the month mart once."""

from __future__ import annotations

import pytest

import golden
from crosslift.config import StudyConfig
from crosslift.operators.quality import quality_report
from crosslift.operators.reports import group_summary, item_contribution, sms_effect
from crosslift.operators.strata import all_strata_effects
from crosslift.plans import study
from crosslift.sources.readers import read_features, read_sends

CFG = StudyConfig()
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("inputs")
    golden.features(spark).write.parquet(str(d / "features"))
    golden.sends(spark).write.parquet(str(d / "sends"))
    return read_features(spark, str(d / "features")), read_sends(spark, str(d / "sends"))


def test_filters_reach_the_scans(stored):
    features, sends = stored
    plan = plan_text(sms_effect(group_summary(study.study_marts(features, sends, CFG)["mart_cross_customer_month"], CFG), CFG))
    assert "PushedFilters: [In(base_month" in plan or "PushedFilters: [IsNotNull(base_month), In(base_month" in plan
    assert "EqualTo(send_status,SENT)" in plan


def test_core_plans_run_no_python(stored):
    features, sends = stored
    marts = study.study_marts(features, sends, CFG)
    month, compare = marts["mart_cross_customer_month"], marts["mart_cross_customer_compare"]
    summary = group_summary(month, CFG)
    for df in (
        sms_effect(summary, CFG),
        item_contribution(month, CFG),
        all_strata_effects(compare, CFG),
        quality_report(marts["mart_cross_population"], month, compare, summary, CFG),
    ):
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES)


def test_item_report_reads_month_mart_once(spark, stored, tmp_path):
    features, sends = stored
    month = study.study_marts(features, sends, CFG)["mart_cross_customer_month"]
    month.write.parquet(str(tmp_path / "month"))
    plan = plan_text(item_contribution(spark.read.parquet(str(tmp_path / "month")), CFG))
    assert plan.count("FileScan parquet") == 1


def test_every_shuffle_of_the_summary_is_pre_aggregated(stored):
    """Each exchange under the summary's aggregations is fed by a partial aggregate, so a
    customer holding a large share of rows ships one row per map task, not all its rows."""
    features, sends = stored
    month = study.study_marts(features, sends, CFG)["mart_cross_customer_month"]
    lines = [line.strip() for line in plan_text(group_summary(month, CFG)).splitlines()]
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert exchanges
    for i in exchanges:
        assert "HashAggregate" in lines[i + 1], lines[i + 1]

"""The approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crosslift.plans import queries as q
from crosslift.sources.readers import InputTables, read_sends


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_reach_within_five_percent(spark, data_dir):
    approx = {r.campaign_id: r for r in q.approx_reach_by_campaign(spark, data_dir).collect()}
    sends = read_sends(spark, InputTables.in_directory(data_dir).sends)
    exact = (
        sends.filter((F.col("send_status") == "SENT") & F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(F.count_distinct("customer_id").alias("n"), F.count(F.lit(1)).alias("rows"))
        .collect()
    )
    assert set(approx) == {r.campaign_id for r in exact}
    for r in exact:
        assert abs(approx[r.campaign_id].approx_recipients - r.n) <= 0.05 * r.n
        assert approx[r.campaign_id].delivered_rows == r.rows


def test_group_index_within_two_percent(spark, data_dir):
    approx = {(r.sms_received_yn, r.base_month): r for r in q.approx_group_index(spark, data_dir).collect()}
    exact = q.group_summary(spark, data_dir).collect()
    for r in exact:
        for sfx, month in (("2512", "2025-12"), ("2606", "2026-06")):
            a = approx[(r.sms_received_yn, month)]
            assert a.product_total_count == r[f"product_total_count_{sfx}"]
            n = r[f"satisfied_customer_count_{sfx}"]
            assert abs(a.satisfied_customers - n) <= 0.02 * n


def test_item_count_quantiles(spark, data_dir):
    got = {(r.sms_received_yn, r.base_month): r for r in q.approx_item_count_quantiles(spark, data_dir).collect()}
    rows = q.customer_month_scores(spark, data_dir).select("sms_received_yn", "base_month", "satisfied_item_count").collect()
    groups: dict = {}
    for r in rows:
        groups.setdefault((r.sms_received_yn, r.base_month), []).append(r.satisfied_item_count)
    for key, values in groups.items():
        v = np.sort(np.array(values))
        for col, p in (("p50", 0.5), ("p90", 0.9)):
            rank = np.searchsorted(v, got[key][col], side="right") / len(v)
            lower = np.searchsorted(v, got[key][col], side="left") / len(v)
            assert lower - 0.01 <= p <= rank + 0.01, (key, col, got[key][col])

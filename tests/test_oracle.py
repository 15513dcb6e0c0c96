"""The loading jobs and profiles of the raw tables against SQL statements run by DuckDB on the same files,
on the smallest scale and on the data set with nulls, repeats and duplicate keys."""

from __future__ import annotations

import pytest

from crosslift.operators import profile_sql as P
from crosslift.plans import queries as q
from oracle import compare_with_sql, duck_connection

PAIRS = {
    "send_status_profile": (q.send_status_profile, P.SEND_STATUS_PROFILE_SQL),
    "orphan_campaign_sends": (q.orphan_campaign_sends, P.ORPHAN_CAMPAIGN_SENDS_SQL),
    "quarantine_send_rows": (q.quarantine_send_rows, P.QUARANTINE_SEND_ROWS_SQL),
    "quarantine_feature_rows": (q.quarantine_feature_rows, P.QUARANTINE_FEATURE_ROWS_SQL),
    "month_coverage": (q.month_coverage, P.MONTH_COVERAGE_SQL),
    "attribute_value_profile": (q.attribute_value_profile, P.ATTRIBUTE_VALUE_PROFILE_SQL),
    "delivery_rate_by_campaign": (q.delivery_rate_by_campaign, P.DELIVERY_RATE_BY_CAMPAIGN_SQL),
    "top_recipients": (q.top_recipients, P.TOP_RECIPIENTS_SQL),
    "messaged_prospects": (q.messaged_prospects, P.MESSAGED_PROSPECTS_SQL),
    "feature_null_profile": (q.feature_null_profile, P.FEATURE_NULL_PROFILE_SQL),
    "ingest_feature_snapshots": (q.ingest_feature_snapshots, P.INGEST_FEATURE_SNAPSHOTS_SQL),
    "ingest_send_log": (q.ingest_send_log, P.INGEST_SEND_LOG_SQL),
    "upsert_feature_snapshots": (q.upsert_feature_snapshots, P.UPSERT_FEATURE_SNAPSHOTS_SQL),
    "upsert_send_log": (q.upsert_send_log, P.UPSERT_SEND_LOG_SQL),
    "panel_gaps": (q.panel_gaps, P.PANEL_GAPS_SQL),
    "restated_snapshots": (q.restated_snapshots, P.RESTATED_SNAPSHOTS_SQL),
    "late_arriving_sends": (q.late_arriving_sends, P.LATE_ARRIVING_SENDS_SQL),
    "late_arriving_snapshots": (q.late_arriving_snapshots, P.LATE_ARRIVING_SNAPSHOTS_SQL),
    "weekly_contact_frequency": (q.weekly_contact_frequency, P.WEEKLY_CONTACT_FREQUENCY_SQL),
    "sends_outside_campaign_dates": (q.sends_outside_campaign_dates, P.SENDS_OUTSIDE_CAMPAIGN_DATES_SQL),
}


@pytest.fixture(scope="module")
def smallest(sf0001):
    return sf0001, duck_connection(sf0001)


@pytest.fixture(scope="module")
def odd(odd_dir):
    return odd_dir, duck_connection(odd_dir)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql_smallest(spark, smallest, name):
    data_dir, con = smallest
    fn, sql = PAIRS[name]
    compare_with_sql(fn(spark, data_dir), con, sql)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql_odd(spark, odd, name):
    data_dir, con = odd
    fn, sql = PAIRS[name]
    compare_with_sql(fn(spark, data_dir), con, sql)

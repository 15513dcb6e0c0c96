"""A small hand-checked study: fourteen customers chosen so that every arm, movement type,
band and exclusion rule occurs, with results worked out by hand from the formulas.

A customer's item count n means items 1..n sit exactly on their threshold (1 for the two
loans, whose rule is "> 0") and all other measures are NULL. Post rows carry attributes
(grade Z, age 90s, tenure 999, channel N) that must never reach a report, since every
attribute is taken from the pre month. All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from crosslift.config import DEFAULT_ITEMS
from crosslift.sources.schemas import FEATURES_SCHEMA, SENDS_SCHEMA

PRE, MID, POST = "2025-12", "2026-03", "2026-06"
LOADED = dt.datetime(2026, 7, 5, 3, 0, 0)
POST_ATTRS = ("Z", "90s", 999, "N")

# (id, pre count, post count, grade, age, tenure, channel, test flag, closed flag)
# None for a count means the customer has no row that month.
CUSTOMERS = [
    (1, 0, 2, "A", "20s", 11, "Y", 0, 0),
    (2, 1, 3, "A", "20s", 12, "Y", 0, 0),
    (3, 2, 2, "B", "30s", 35, "N", 0, 0),
    (4, 3, 0, "B", "30s", 36, None, 0, 0),
    (5, 5, 16, None, None, None, "Y", None, None),
    (6, 0, 0, "A", "20s", 0, "N", 0, 0),
    (7, 1, 1, "A", "20s", 12, "Y", 0, 0),
    (8, 2, 3, "B", "30s", 59, "N", 0, 0),
    (9, 4, 2, "B", "40s", 60, "Y", 0, 0),
    (10, 1, None, "A", "20s", 1, "Y", 0, 0),
    (11, None, 1, "A", "20s", 1, "Y", 0, 0),
    (12, 1, 1, "A", "20s", 1, "Y", 1, 0),
    (13, 1, 1, "A", "20s", 1, "Y", 0, 0),
]

# (customer, send date, status, campaign)
SENDS = [
    (1, dt.date(2026, 1, 1), "SENT", "C1"),
    (2, dt.date(2026, 6, 30), "SENT", "C1"),
    (3, dt.date(2026, 2, 1), "SENT", "C1"),
    (3, dt.date(2026, 3, 1), "SENT", "C2"),
    (3, dt.date(2026, 4, 1), "FAILED", "C3"),
    (4, dt.date(2026, 3, 15), "SENT", "C2"),
    (5, dt.date(2026, 3, 15), "SENT", "C2"),
    (7, dt.date(2026, 3, 15), "FAILED", "C2"),
    (8, dt.date(2025, 12, 31), "SENT", "C1"),
    (9, dt.date(2026, 7, 1), "SENT", "C3"),
    (10, dt.date(2026, 3, 15), "SENT", "C2"),
    (13, dt.date(2026, 3, 15), "SENT", "C2"),
    (99, dt.date(2026, 3, 15), "SENT", "C2"),
]


def measures(n: int) -> dict[str, object]:
    """Items 1..n exactly on their threshold, the rest NULL."""
    out: dict[str, object] = {}
    for rule in DEFAULT_ITEMS:
        if rule.item_no > n:
            out[rule.source_column] = None
            continue
        value = rule.threshold if rule.comparison == ">=" else Decimal("1")
        out[rule.source_column] = int(value) if rule.source_column.endswith("_3m") else Decimal(value)
    return out


def feature_row(cid, month, n, attrs, test=0, closed=0) -> dict[str, object]:
    grade, age, tenure, channel = attrs
    row: dict[str, object] = {"customer_id": cid, "base_month": month}
    row.update(measures(n))
    row.update(
        customer_grade=grade,
        age_band=age,
        tenure_months=tenure,
        channel_active_yn=channel,
        is_test_customer=test,
        is_closed_customer=closed,
        loaded_at=LOADED,
    )
    return row


def snapshot(cid, month, held, **other) -> dict[str, object]:
    """A row that holds exactly the items numbered in `held`."""
    row, full = feature_row(cid, month, 0, POST_ATTRS), measures(16)
    return row | {r.source_column: full[r.source_column] for r in DEFAULT_ITEMS if r.item_no in held} | other


def feature_rows() -> list[dict[str, object]]:
    rows = []
    for cid, pre, post, grade, age, tenure, channel, test, closed in CUSTOMERS:
        if pre is not None:
            rows.append(feature_row(cid, PRE, pre, (grade, age, tenure, channel), test, 0 if cid != 5 else None))
        if post is not None:
            post_closed = 1 if cid == 13 else closed
            rows.append(feature_row(cid, POST, post, POST_ATTRS, test, post_closed))
    rows.append(feature_row(1, MID, 16, POST_ATTRS, 0, 1))
    rows.append(feature_row(2, MID, 16, POST_ATTRS, 0, 0))
    return rows


def send_rows() -> list[dict[str, object]]:
    out = []
    for i, (cid, day, status, campaign) in enumerate(SENDS):
        at = dt.datetime.combine(day, dt.time(1, 0))
        out.append(
            dict(
                customer_id=cid,
                send_date=day,
                campaign_id=campaign,
                send_status=status,
                message_id=f"m{i:03d}",
                sent_at=at,
                loaded_at=at + dt.timedelta(hours=1),
            )
        )
    return out


def _frame(spark: SparkSession, rows: list[dict[str, object]], schema) -> DataFrame:
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def features(spark: SparkSession, rows: list[dict[str, object]] | None = None) -> DataFrame:
    return _frame(spark, feature_rows() if rows is None else rows, FEATURES_SCHEMA)


def sends(spark: SparkSession, rows: list[dict[str, object]] | None = None) -> DataFrame:
    return _frame(spark, send_rows() if rows is None else rows, SENDS_SCHEMA)

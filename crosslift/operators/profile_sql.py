"""Input profiles and send-log reports stated in plain SQL (DuckDB dialect), as an
independent statement of what the DataFrame operators compute. Counts are cast to BIGINT
and ratios computed in DOUBLE, matching the operators' types."""


WELL_FORMED = "regexp_full_match({c}, '[0-9]{{4}}-(0[1-9]|1[0-2])')"

# The final row per message of the accepted send rows: the latest loaded.
_FINAL_MESSAGES = """
WITH final AS (
    SELECT * FROM sms_campaign_send
    WHERE customer_id IS NOT NULL AND send_date IS NOT NULL AND send_status IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY message_id ORDER BY loaded_at DESC, customer_id ASC NULLS LAST, send_date ASC NULLS LAST, campaign_id ASC NULLS LAST, send_status ASC NULLS LAST, sent_at ASC NULLS LAST) = 1
)
"""

SEND_STATUS_PROFILE_SQL = """
SELECT send_status,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT message_id) AS BIGINT) AS messages,
       COALESCE(send_status = 'SENT', FALSE) AS counts_as_success
FROM sms_campaign_send
GROUP BY send_status
"""

ORPHAN_CAMPAIGN_SENDS_SQL = """
SELECT s.campaign_id,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT s.customer_id) AS BIGINT) AS customers,
       MIN(s.send_date) AS first_send_date,
       MAX(s.send_date) AS last_send_date
FROM sms_campaign_send s
WHERE s.campaign_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM campaigns c WHERE c.campaign_id = s.campaign_id)
GROUP BY s.campaign_id
"""

QUARANTINE_SEND_ROWS_SQL = """
SELECT message_id, customer_id, send_date, send_status, loaded_at,
       CASE WHEN customer_id IS NULL THEN 'null_customer_id'
            WHEN send_date IS NULL THEN 'null_send_date'
            ELSE 'null_send_status' END AS reason
FROM sms_campaign_send
WHERE customer_id IS NULL OR send_date IS NULL OR send_status IS NULL
"""

QUARANTINE_FEATURE_ROWS_SQL = f"""
SELECT customer_id, base_month, loaded_at,
       CASE WHEN customer_id IS NULL THEN 'null_customer_id' ELSE 'bad_base_month' END AS reason
FROM customer_monthly_features
WHERE customer_id IS NULL OR base_month IS NULL OR NOT {WELL_FORMED.format(c="base_month")}
"""

MONTH_COVERAGE_SQL = f"""
SELECT base_month,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(COUNT(CASE WHEN customer_id IS NOT NULL
                        AND COALESCE(is_test_customer, 0) = 0
                        AND COALESCE(is_closed_customer, 0) = 0 THEN 1 END) AS BIGINT) AS valid_rows,
       COALESCE({WELL_FORMED.format(c="base_month")}, FALSE) AS well_formed
FROM customer_monthly_features
GROUP BY base_month
"""

ATTRIBUTE_VALUE_PROFILE_SQL = """
WITH long AS (
    SELECT 'customer_grade' AS attribute, customer_grade AS value, customer_id FROM customer_monthly_features
    UNION ALL
    SELECT 'age_band', age_band, customer_id FROM customer_monthly_features
    UNION ALL
    SELECT 'channel_active_yn', channel_active_yn, customer_id FROM customer_monthly_features
)
SELECT attribute, value,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM long
GROUP BY attribute, value
"""

DELIVERY_RATE_BY_CAMPAIGN_SQL = (
    _FINAL_MESSAGES
    + """
SELECT campaign_id,
       CAST(COUNT(*) AS BIGINT) AS messages,
       CAST(COUNT(CASE WHEN send_status = 'SENT' THEN 1 END) AS BIGINT) AS delivered,
       CAST(COUNT(CASE WHEN send_status = 'FAILED' THEN 1 END) AS BIGINT) AS failed,
       CAST(COUNT(CASE WHEN send_status NOT IN ('SENT', 'FAILED') THEN 1 END) AS BIGINT) AS other,
       CAST(COUNT(CASE WHEN send_status = 'SENT' THEN 1 END) AS DOUBLE) / COUNT(*) AS delivery_rate
FROM final
GROUP BY campaign_id
"""
)

TOP_RECIPIENTS_SQL = (
    _FINAL_MESSAGES
    + """
, per AS (
    SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS delivered FROM final WHERE send_status = 'SENT' GROUP BY customer_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY delivered DESC, customer_id ASC) AS INTEGER) AS rank_no,
       customer_id, delivered,
       CAST(delivered AS DOUBLE) / (SELECT SUM(delivered) FROM per) AS share
FROM per
QUALIFY rank_no <= 10
"""
)

MESSAGED_PROSPECTS_SQL = """
WITH p AS (SELECT * FROM study_params WHERE study_id = 'base')
SELECT s.customer_id, CAST(COUNT(*) AS BIGINT) AS delivered_sends
FROM sms_campaign_send s, p
WHERE s.customer_id IS NOT NULL
  AND s.send_status = p.success_status
  AND s.send_date BETWEEN p.campaign_start_date AND p.campaign_end_date
  AND NOT EXISTS (SELECT 1 FROM customer_monthly_features f WHERE f.customer_id = s.customer_id)
GROUP BY s.customer_id
"""

PANEL_GAPS_SQL = f"""
WITH months AS (
    SELECT DISTINCT customer_id, base_month FROM customer_monthly_features
    WHERE customer_id IS NOT NULL AND {WELL_FORMED.format(c="base_month")}
), per AS (
    SELECT customer_id, MIN(base_month) AS first_month, MAX(base_month) AS last_month,
           CAST(COUNT(*) AS INTEGER) AS months_present
    FROM months GROUP BY customer_id
)
SELECT customer_id, first_month, last_month, months_present,
       CAST((CAST(left(last_month, 4) AS INTEGER) * 12 + CAST(right(last_month, 2) AS INTEGER))
          - (CAST(left(first_month, 4) AS INTEGER) * 12 + CAST(right(first_month, 2) AS INTEGER)) + 1
          - months_present AS INTEGER) AS missing_months
FROM per
WHERE (CAST(left(last_month, 4) AS INTEGER) * 12 + CAST(right(last_month, 2) AS INTEGER))
    - (CAST(left(first_month, 4) AS INTEGER) * 12 + CAST(right(first_month, 2) AS INTEGER)) + 1
    - months_present >= 1
"""

RESTATED_SNAPSHOTS_SQL = """
SELECT customer_id, base_month,
       CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(DISTINCT f) AS BIGINT) AS version_count,
       MIN(loaded_at) AS first_loaded_at,
       MAX(loaded_at) AS last_loaded_at
FROM customer_monthly_features f
WHERE customer_id IS NOT NULL AND base_month IS NOT NULL
GROUP BY customer_id, base_month
HAVING COUNT(*) >= 2
"""

LATE_ARRIVING_SENDS_SQL = """
SELECT strftime(sent_at, '%Y-%m') AS send_month,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(CASE WHEN loaded_at - sent_at > INTERVAL 24 HOUR THEN 1 END) AS BIGINT) AS late_rows,
       MAX(epoch(loaded_at) - epoch(sent_at)) / 3600.0 AS max_lag_hours
FROM sms_campaign_send
WHERE sent_at IS NOT NULL
GROUP BY send_month
"""

LATE_ARRIVING_SNAPSHOTS_SQL = f"""
SELECT base_month,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(CASE WHEN loaded_at >= CAST(CAST(base_month || '-01' AS DATE) + INTERVAL 1 MONTH + INTERVAL 9 DAY AS TIMESTAMP)
                  THEN 1 END) AS BIGINT) AS late_rows,
       MAX(loaded_at) AS last_loaded_at
FROM customer_monthly_features
WHERE {WELL_FORMED.format(c="base_month")}
GROUP BY base_month
"""

WEEKLY_CONTACT_FREQUENCY_SQL = (
    _FINAL_MESSAGES
    + """
SELECT customer_id, CAST(date_trunc('week', send_date) AS DATE) AS week_start,
       CAST(COUNT(*) AS BIGINT) AS delivered_messages,
       CAST(COUNT(DISTINCT campaign_id) AS BIGINT) AS campaigns
FROM final
WHERE send_status = 'SENT'
GROUP BY customer_id, week_start
HAVING COUNT(*) >= 3
"""
)

SENDS_OUTSIDE_CAMPAIGN_DATES_SQL = """
SELECT c.campaign_id,
       CAST(COUNT(s.send_date) AS BIGINT) AS sends,
       CAST(COUNT(CASE WHEN s.send_date < c.start_date OR (c.end_date IS NOT NULL AND s.send_date > c.end_date) THEN 1 END) AS BIGINT) AS outside,
       COALESCE(c.end_date < c.start_date, FALSE) AS bad_dates
FROM campaigns c
LEFT JOIN sms_campaign_send s ON s.campaign_id = c.campaign_id AND s.send_date IS NOT NULL
GROUP BY c.campaign_id, c.start_date, c.end_date
"""


def _latest(table: str, keys: list[str], columns: list[str], where: str) -> str:
    """The accepted rows of `table`, latest loaded per key; ties broken by the other
    columns in order, smallest first and NULL last."""
    ties = ", ".join(f"{c} ASC NULLS LAST" for c in columns if c not in keys and c != "loaded_at")
    return f"""SELECT {", ".join(columns)} FROM {table}
    WHERE {where}
    QUALIFY ROW_NUMBER() OVER (PARTITION BY {", ".join(keys)} ORDER BY loaded_at DESC, {ties}) = 1"""


def _feature_null_profile_sql() -> str:
    from crosslift.sources.schemas import FEATURES_SCHEMA

    return "\nUNION ALL\n".join(
        f"""SELECT base_month, '{f.name}' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT({f.name}) AS BIGINT) AS nulls,
       CAST(COUNT(*) - COUNT({f.name}) AS DOUBLE) / COUNT(*) AS null_share
FROM customer_monthly_features GROUP BY base_month"""
        for f in FEATURES_SCHEMA.fields
    )


# Per month as given and per input column: rows, NULLs and their share.
FEATURE_NULL_PROFILE_SQL = _feature_null_profile_sql()


def _ingest_sql() -> tuple[str, str]:
    from crosslift.sources.schemas import FEATURES_SCHEMA, MESSAGE_COLUMNS, SENDS_SCHEMA

    features = _latest(
        "customer_monthly_features",
        ["customer_id", "base_month"],
        [f.name for f in FEATURES_SCHEMA.fields],
        f"customer_id IS NOT NULL AND COALESCE({WELL_FORMED.format(c='base_month')}, FALSE)",
    )
    sends = _latest(
        "sms_campaign_send",
        ["message_id"],
        [f.name for f in SENDS_SCHEMA.fields],
        "customer_id IS NOT NULL AND send_date IS NOT NULL AND send_status IS NOT NULL",
    )
    return features, f"SELECT {', '.join(MESSAGE_COLUMNS)} FROM ({sends})"


# The clean snapshot table and the message table, as loaded from all rows; a merge of the
# late rows into a table loaded from the early rows ends with the same rows.
INGEST_FEATURE_SNAPSHOTS_SQL, INGEST_SEND_LOG_SQL = _ingest_sql()
UPSERT_FEATURE_SNAPSHOTS_SQL, UPSERT_SEND_LOG_SQL = INGEST_FEATURE_SNAPSHOTS_SQL, INGEST_SEND_LOG_SQL

"""Declared schemas of the study's inputs.

Reading with a declared schema means a file with a changed column type fails loudly at the
scan instead of silently changing a comparison further down.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

MEASURE_COLUMNS: tuple[str, ...] = (
    "installment_savings_amt",
    "lump_savings_amt",
    "trust_amt",
    "fund_amt",
    "bancassurance_amt",
    "subscription_savings_amt",
    "personal_pension_amt",
    "retirement_pension_amt",
    "mortgage_loan_balance",
    "other_loan_balance",
    "salary_transfer_cnt_3m",
    "auto_transfer_cnt_3m",
    "withdrawal_transfer_cnt_3m",
    "digital_login_cnt_3m",
    "fx_remittance_usd_amt",
    "hana_money_login_cnt_3m",
)

_COUNTERS = {
    "salary_transfer_cnt_3m",
    "auto_transfer_cnt_3m",
    "withdrawal_transfer_cnt_3m",
    "digital_login_cnt_3m",
    "hana_money_login_cnt_3m",
}

ATTRIBUTE_COLUMNS: tuple[str, ...] = ("customer_grade", "age_band", "tenure_months", "channel_active_yn")

FEATURES_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType()), T.StructField("base_month", T.StringType())]
    + [T.StructField(c, T.IntegerType() if c in _COUNTERS else MONEY) for c in MEASURE_COLUMNS]
    + [
        T.StructField("customer_grade", T.StringType()),
        T.StructField("age_band", T.StringType()),
        T.StructField("tenure_months", T.IntegerType()),
        T.StructField("channel_active_yn", T.StringType()),
        T.StructField("is_test_customer", T.IntegerType()),
        T.StructField("is_closed_customer", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# The 24 columns the study itself reads, without the loader's timestamp.
STUDY_FEATURE_COLUMNS: tuple[str, ...] = tuple(f.name for f in FEATURES_SCHEMA.fields if f.name != "loaded_at")

SENDS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("send_date", T.DateType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("send_status", T.StringType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

MESSAGE_COLUMNS: tuple[str, ...] = (
    "message_id",
    "customer_id",
    "send_date",
    "campaign_id",
    "send_status",
    "sent_at",
    "loaded_at",
)

CAMPAIGNS_SCHEMA = T.StructType(
    [
        T.StructField("campaign_id", T.StringType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("objective", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

ITEM_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.StringType()),
        T.StructField("rule_set", T.StringType()),
        T.StructField("item_no", T.IntegerType()),
        T.StructField("source_column", T.StringType()),
        T.StructField("comparison", T.StringType()),
        T.StructField("threshold", MONEY),
        T.StructField("flag_column", T.StringType()),
        T.StructField("item_label", T.StringType()),
    ]
)

STUDY_PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("study_id", T.StringType()),
        T.StructField("pre_month", T.StringType()),
        T.StructField("post_month", T.StringType()),
        T.StructField("campaign_start_date", T.DateType()),
        T.StructField("campaign_end_date", T.DateType()),
        T.StructField("success_status", T.StringType()),
    ]
)

HOLDOUTS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("planned_send_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

PROMOTED_ITEMS_SCHEMA = T.StructType(
    [T.StructField("campaign_id", T.StringType()), T.StructField("flag_column", T.StringType())]
)

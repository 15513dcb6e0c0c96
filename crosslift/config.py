"""Study configuration: snapshot months, exposure window, item rules and output labels.

One `StudyConfig` drives every operator, so a study on other months, another window or
another rule set needs no code change. The defaults describe the base study.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from decimal import Decimal

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ItemRule:
    """One cross-sell item: held when `source_column <comparison> threshold`; NULL never holds."""

    item_no: int
    source_column: str
    comparison: str
    threshold: Decimal
    flag_column: str
    label: str

    def __post_init__(self) -> None:
        if self.comparison not in (">=", ">"):
            raise ValueError(f"unsupported comparison {self.comparison!r} for item {self.item_no}")


# The sixteen default items of the study: (input column, comparison, threshold, flag column,
# report label). Labels are the Korean names the reports print; items 11 and 12 keep the
# labels the study has always used for them.
DEFAULT_ITEMS: tuple[ItemRule, ...] = tuple(
    ItemRule(i + 1, col, op, Decimal(th), flag, label)
    for i, (col, op, th, flag, label) in enumerate(
        [
            ("installment_savings_amt", ">=", "100000", "installment_savings_satisfied", "적립식"),
            ("lump_savings_amt", ">=", "100000", "lump_savings_satisfied", "거치식"),
            ("trust_amt", ">=", "100000", "trust_satisfied", "신탁"),
            ("fund_amt", ">=", "100000", "fund_satisfied", "집합투자"),
            ("bancassurance_amt", ">=", "50000", "bancassurance_satisfied", "방카"),
            ("subscription_savings_amt", ">=", "100000", "subscription_savings_satisfied", "청약"),
            ("personal_pension_amt", ">=", "100000", "personal_pension_satisfied", "개인연금"),
            ("retirement_pension_amt", ">=", "100000", "retirement_pension_satisfied", "퇴직연금"),
            ("mortgage_loan_balance", ">", "0", "mortgage_loan_satisfied", "담보대출"),
            ("other_loan_balance", ">", "0", "other_loan_satisfied", "기타대출"),
            ("salary_transfer_cnt_3m", ">=", "2", "salary_transfer_satisfied", "요구불"),
            ("auto_transfer_cnt_3m", ">=", "2", "auto_transfer_satisfied", "입금이체"),
            ("withdrawal_transfer_cnt_3m", ">=", "1", "withdrawal_transfer_satisfied", "출금이체"),
            ("digital_login_cnt_3m", ">=", "1", "digital_satisfied", "디지털"),
            ("fx_remittance_usd_amt", ">=", "1000", "fx_remittance_satisfied", "환전송금"),
            ("hana_money_login_cnt_3m", ">=", "1", "hana_money_satisfied", "하나머니"),
        ]
    )
)


@dataclass(frozen=True)
class Labels:
    """Output text of the reports, kept as the study's Korean defaults."""

    # sms_group for arm 1 and arm 0
    exposed_group: str = "문자수신"
    control_group: str = "문자미수신"
    # movement types: newly satisfied, lapsed, improved, unchanged, worsened
    newly_satisfied: str = "신규만족"
    lapsed: str = "이탈"
    improved: str = "유지개선"
    unchanged: str = "유지동일"
    worsened: str = "악화"
    # pre item-count bands
    count_bands: tuple[str, str, str, str, str] = ("0개", "1개", "2개", "3~4개", "5개 이상")
    # pre cross-index bands: not computed, under 1, 1 to 2, 2 to 3, 3 or more
    index_bands: tuple[str, str, str, str, str] = ("미산출", "1 미만", "1~2 미만", "2~3 미만", "3 이상")
    # tenure bands: unknown, under 1 year, 1-3 years, 3-5 years, 5 years or more
    tenure_bands: tuple[str, str, str, str, str] = ("미상", "1년 미만", "1~3년 미만", "3~5년 미만", "5년 이상")
    # replacement for a NULL grade or age band, and for a NULL channel flag
    unknown: str = "미상"
    channel_fill: str = "N"
    # verdicts: exposed improved more, no difference, control improved more
    exposed_better: str = "문자수신군 개선폭이 더 큼"
    no_difference: str = "차이 없음"
    control_better: str = "문자미수신군 개선폭이 더 큼"


@dataclass(frozen=True)
class StudyConfig:
    """Months compared, inclusive exposure window, delivered status and item rules."""

    study_id: str = "base"
    pre_month: str = "2025-12"
    post_month: str = "2026-06"
    campaign_start_date: dt.date = dt.date(2026, 1, 1)
    campaign_end_date: dt.date = dt.date(2026, 6, 30)
    success_status: str = "SENT"
    items: tuple[ItemRule, ...] = DEFAULT_ITEMS
    labels: Labels = field(default_factory=Labels)
    # An effect whose magnitude is at most this counts as no difference; doubles rarely hit 0.
    zero_tolerance: float = 1e-12

    @property
    def pre_suffix(self) -> str:
        return _yymm(self.pre_month)

    @property
    def post_suffix(self) -> str:
        return _yymm(self.post_month)

    @property
    def flag_columns(self) -> list[str]:
        return [r.flag_column for r in self.items]

    def with_items(self, items: tuple[ItemRule, ...]) -> "StudyConfig":
        return replace(self, items=tuple(items))


def _yymm(month: str) -> str:
    """'2025-12' -> '2512', the suffix of month-specific output columns."""
    if len(month) != 7 or month[4] != "-":
        raise ValueError(f"month must be yyyy-MM, got {month!r}")
    return month[2:4] + month[5:7]


def load_rules(item_rules: DataFrame, rule_set: str = "default") -> tuple[ItemRule, ...]:
    """The rules of one rule set, ordered by item_no."""
    rows = item_rules.filter(item_rules.rule_set == rule_set).collect()
    if not rows:
        raise ValueError(f"rule set {rule_set!r} has no rules")
    return tuple(
        ItemRule(
            int(r.item_no), r.source_column, r.comparison, Decimal(r.threshold), r.flag_column, r.item_label
        )
        for r in sorted(rows, key=lambda r: r.item_no)
    )


def rule_sets(item_rules: DataFrame) -> list[str]:
    return sorted(r.rule_set for r in item_rules.select("rule_set").distinct().collect())


def load_study(study_params: DataFrame, study_id: str = "base", items: tuple[ItemRule, ...] = DEFAULT_ITEMS) -> StudyConfig:
    rows = study_params.filter(study_params.study_id == study_id).collect()
    if len(rows) != 1:
        raise ValueError(f"study {study_id!r} must be defined exactly once, found {len(rows)}")
    return _study_from_row(rows[0], items)


def load_studies(study_params: DataFrame, items: tuple[ItemRule, ...] = DEFAULT_ITEMS) -> list[StudyConfig]:
    rows = study_params.collect()
    return [_study_from_row(r, items) for r in sorted(rows, key=lambda r: r.study_id)]


def _study_from_row(r, items: tuple[ItemRule, ...]) -> StudyConfig:
    return StudyConfig(
        study_id=r.study_id,
        pre_month=r.pre_month,
        post_month=r.post_month,
        campaign_start_date=r.campaign_start_date,
        campaign_end_date=r.campaign_end_date,
        success_status=r.success_status,
        items=items,
    )

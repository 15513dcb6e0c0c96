"""Column expressions shared by the operators. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from crosslift.config import ItemRule, Labels, StudyConfig

# A well-formed snapshot month: four digits, a hyphen and a month 01 to 12, nothing else.
WELL_FORMED_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def well_formed_month(c: str | Column = "base_month") -> Column:
    """True for `yyyy-MM` months; NULL and malformed text give false."""
    return F.coalesce(col(c).rlike(WELL_FORMED_MONTH), F.lit(False))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    n, d = col(num), col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def is_zero_or_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(0)) == 0


def rule_flag(rule: ItemRule, source: Column | None = None) -> Column:
    """1 when the rule's measure passes its threshold, else 0; a NULL measure gives 0."""
    value = col(rule.source_column) if source is None else source
    threshold = F.lit(rule.threshold)
    passed = value >= threshold if rule.comparison == ">=" else value > threshold
    return F.when(passed, F.lit(1)).otherwise(F.lit(0))


def flag_sum(flags: list[str]) -> Column:
    return functools.reduce(operator.add, [F.col(f) for f in flags])


def sms_group(arm: str | Column, labels: Labels) -> Column:
    return F.when(col(arm) == 1, F.lit(labels.exposed_group)).otherwise(F.lit(labels.control_group))


def movement_type(pre: str | Column, post: str | Column, labels: Labels) -> Column:
    """Classify the change of a customer's item count; the first matching branch wins."""
    pre, post = col(pre), col(post)
    return (
        F.when((pre == 0) & (post >= 1), F.lit(labels.newly_satisfied))
        .when((pre >= 1) & (post == 0), F.lit(labels.lapsed))
        .when(post > pre, F.lit(labels.improved))
        .when(post == pre, F.lit(labels.unchanged))
        .otherwise(F.lit(labels.worsened))
    )


def item_count_band(n: str | Column, labels: Labels) -> Column:
    n = col(n)
    b = labels.count_bands
    return (
        F.when(n == 0, F.lit(b[0]))
        .when(n == 1, F.lit(b[1]))
        .when(n == 2, F.lit(b[2]))
        .when(n.between(3, 4), F.lit(b[3]))
        .otherwise(F.lit(b[4]))
    )


def index_band(x: str | Column, labels: Labels) -> Column:
    x = col(x)
    b = labels.index_bands
    return (
        F.when(x.isNull(), F.lit(b[0]))
        .when(x < 1, F.lit(b[1]))
        .when(x < 2, F.lit(b[2]))
        .when(x < 3, F.lit(b[3]))
        .otherwise(F.lit(b[4]))
    )


def tenure_band(months: str | Column, labels: Labels) -> Column:
    m = col(months)
    b = labels.tenure_bands
    return (
        F.when(m.isNull(), F.lit(b[0]))
        .when(m < 12, F.lit(b[1]))
        .when(m < 36, F.lit(b[2]))
        .when(m < 60, F.lit(b[3]))
        .otherwise(F.lit(b[4]))
    )


def verdict(effect: str | Column, cfg: StudyConfig) -> Column:
    """Exposed better above the tolerance, no difference within it, control better otherwise
    (a NULL effect included)."""
    e = col(effect)
    lab = cfg.labels
    return (
        F.when(e > cfg.zero_tolerance, F.lit(lab.exposed_better))
        .when(F.abs(e) <= cfg.zero_tolerance, F.lit(lab.no_difference))
        .otherwise(F.lit(lab.control_better))
    )


def in_window(date_col: str | Column, cfg: StudyConfig) -> Column:
    return col(date_col).between(F.lit(cfg.campaign_start_date), F.lit(cfg.campaign_end_date))


def delivered(sends_status: str | Column, cfg: StudyConfig) -> Column:
    return col(sends_status) == F.lit(cfg.success_status)

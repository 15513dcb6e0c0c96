"""A whole study: marts, reports and checks, lazily or as written tables.

`study_marts` and `study_reports` only build plans. The `build_*`/`produce_*` jobs write
each stage as a table and read the next stage from what was written, exactly as the
stored marts are meant to be used: the lineage is cut at every mart, a failed executor
only recomputes from the last stored table, and reports never rescan the raw inputs.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosslift.config import StudyConfig, load_rules, load_study
from crosslift.operators.compare import customer_compare
from crosslift.operators.population import population
from crosslift.operators.quality import quality_report
from crosslift.operators.reports import customer_movement, group_summary, item_contribution, sms_effect
from crosslift.operators.scoring import customer_month
from crosslift.operators.strata import STRATA_REPORTS
from crosslift.sources.readers import (
    InputTables,
    conform_features,
    conform_sends,
    read_features,
    read_item_rules,
    read_sends,
    read_study_params,
)
from crosslift.sources.sinks import (
    TableExistsError,
    read_marker,
    read_table,
    register_views,
    table_exists,
    write_marker,
    write_table,
    write_tables_together,
)

MONTH_MART = "mart_cross_customer_month"
MART_NAMES = ("mart_cross_population", MONTH_MART, "mart_cross_customer_compare")
REPORT_NAMES = (
    "report_cross_group_summary",
    "report_cross_sms_effect",
    "report_cross_item_contribution",
    "report_cross_customer_movement",
    *[f"report_cross_adjusted_by_{k}" for k in STRATA_REPORTS],
)
QUALITY_NAME = "quality_report"
ColumnMap = Mapping[str, str | Column]
ALL_NAMES = (*MART_NAMES, *REPORT_NAMES, QUALITY_NAME)


@dataclass(frozen=True)
class StudyInputs:
    features: DataFrame
    sends: DataFrame
    cfg: StudyConfig


def load_inputs(spark: SparkSession, tables: InputTables, study_id: str = "base", rule_set: str = "default") -> StudyInputs:
    """Scans of both raw inputs and the study's configuration from its tables."""
    items = load_rules(read_item_rules(spark, tables.item_rules), rule_set)
    cfg = load_study(read_study_params(spark, tables.study_params), study_id, items)
    return StudyInputs(read_features(spark, tables.features), read_sends(spark, tables.sends), cfg)


def study_marts(features: DataFrame, sends: DataFrame, cfg: StudyConfig) -> dict[str, DataFrame]:
    pop = population(features, sends, cfg)
    month = customer_month(features, pop, cfg)
    return {
        "mart_cross_population": pop,
        "mart_cross_customer_month": month,
        "mart_cross_customer_compare": customer_compare(month, cfg),
    }


def study_reports(month: DataFrame, compare: DataFrame, cfg: StudyConfig, summary: DataFrame | None = None) -> dict[str, DataFrame]:
    """The ten reports; `summary` may be a stored group summary to derive the effect from."""
    summary = group_summary(month, cfg) if summary is None else summary
    out = {
        "report_cross_group_summary": summary,
        "report_cross_sms_effect": sms_effect(summary, cfg),
        "report_cross_item_contribution": item_contribution(month, cfg),
        "report_cross_customer_movement": customer_movement(compare, cfg),
    }
    for key, report in STRATA_REPORTS.items():
        out[f"report_cross_adjusted_by_{key}"] = report(compare, cfg)
    return out


def _path(target: str, name: str) -> str:
    return f"{target.rstrip('/')}/{name}"


class _JobState:
    """A job's marker in its target folder: 'waiting' or 'running' until it is 'complete'.

    Tables left by a run that never reached 'complete' belong to a stopped run and are
    replaced on the next run; a complete set is only replaced on request.
    """

    def __init__(self, spark: SparkSession, target: str, job: str):
        self.spark, self.path = spark, _path(target, f"_{job}_state")

    def read(self) -> str | None:
        return read_marker(self.spark, self.path)

    def begin(self, names: tuple[str, ...], replace: bool, target: str) -> None:
        """Refuses to go on when that would replace complete tables unasked."""
        existing = [n for n in names if table_exists(self.spark, _path(target, n))]
        if existing and not replace and self.read() not in ("running", "waiting"):
            raise TableExistsError(f"tables {existing} exist in {target}; pass replace=True to replace them")
        self.mark("running")

    def mark(self, state: str) -> None:
        write_marker(self.spark, self.path, state)

    def complete(self) -> None:
        self.mark("complete")


def build_analysis_marts(
    spark: SparkSession, features: DataFrame, sends: DataFrame, cfg: StudyConfig, target: str, *, replace: bool = False
) -> DataFrame:
    """Write the population, customer-month and compare marts under `target` and return
    the stored compare mart. Each mart is computed from the one written before it."""
    state = _JobState(spark, target, "marts")
    state.begin(MART_NAMES, replace, target)
    pop_path, month_path, compare_path = (_path(target, n) for n in MART_NAMES)
    write_table(population(features, sends, cfg), pop_path, replace=True)
    month = customer_month(features, read_table(spark, pop_path), cfg)
    write_table(month, month_path, replace=True, partition_by=["base_month"])
    stored_month = _month_mart(spark, month_path)
    write_table(customer_compare(stored_month, cfg), compare_path, replace=True)
    state.complete()
    return read_table(spark, compare_path)


def _month_mart(spark: SparkSession, path: str) -> DataFrame:
    """The stored month mart with base_month back in second position (partition columns
    are appended on read)."""
    df = read_table(spark, path)
    cols = [c for c in df.columns if c != "base_month"]
    return df.select(cols[0], "base_month", *cols[1:])


def read_marts(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    pop, month, compare = (_path(target, n) for n in MART_NAMES)
    return {
        "mart_cross_population": read_table(spark, pop),
        "mart_cross_customer_month": _month_mart(spark, month),
        "mart_cross_customer_compare": read_table(spark, compare),
    }


def produce_cross_reports(spark: SparkSession, target: str, cfg: StudyConfig, *, replace: bool = False) -> DataFrame:
    """From the stored marts, write the ten reports, publish them as views of the same
    names and return the stored group summary."""
    marts = read_marts(spark, target)
    state = _JobState(spark, target, "reports")
    state.begin(REPORT_NAMES, replace, target)
    month, compare = marts["mart_cross_customer_month"], marts["mart_cross_customer_compare"]
    summary_path = _path(target, "report_cross_group_summary")
    write_table(group_summary(month, cfg), summary_path, replace=True)
    reports = study_reports(month, compare, cfg, summary=read_table(spark, summary_path))
    rest = {name: df for name, df in reports.items() if name != "report_cross_group_summary"}
    paths = {"report_cross_group_summary": summary_path, **{name: _path(target, name) for name in rest}}
    write_tables_together(rest, paths, replace=True)
    state.complete()
    register_views(spark, paths)
    return read_table(spark, summary_path)


def write_quality_report(spark: SparkSession, target: str, cfg: StudyConfig, *, replace: bool = False) -> DataFrame:
    marts = read_marts(spark, target)
    summary = read_table(spark, _path(target, "report_cross_group_summary"))
    report = quality_report(
        marts["mart_cross_population"], marts["mart_cross_customer_month"], marts["mart_cross_customer_compare"], summary, cfg
    )
    state = _JobState(spark, target, "quality")
    state.begin((QUALITY_NAME,), replace, target)
    path = _path(target, QUALITY_NAME)
    write_table(report.coalesce(1), path, replace=True)
    state.complete()
    return read_table(spark, path)


def write_study(spark: SparkSession, inputs: StudyInputs, target: str, *, replace: bool = False, quality: bool = True) -> DataFrame:
    """Marts, reports, checks (if `quality`) and views for one study; returns its stored group summary.

    After a stop, a rerun goes on with the stage that was not complete.
    """
    whole = _JobState(spark, target, "study")
    stages = {
        "marts": lambda: build_analysis_marts(spark, inputs.features, inputs.sends, inputs.cfg, target),
        "reports": lambda: produce_cross_reports(spark, target, inputs.cfg),
    }
    if quality:
        stages["quality"] = lambda: write_quality_report(spark, target, inputs.cfg)
    names = ALL_NAMES if quality else (*MART_NAMES, *REPORT_NAMES)
    if whole.read() != "running":
        if not replace and any(table_exists(spark, _path(target, n)) for n in names):
            raise TableExistsError(f"{target} holds a study; pass replace=True to replace it")
        for stage in stages:
            _JobState(spark, target, stage).mark("waiting")
        whole.mark("running")
    for stage, run in stages.items():
        if _JobState(spark, target, stage).read() != "complete":
            run()
    whole.complete()
    register_views(spark, {n: _path(target, n) for n in names})
    return read_table(spark, _path(target, "report_cross_group_summary"))


def run_study(spark: SparkSession, inputs: StudyInputs, target: str, *, replace: bool = False) -> DataFrame:
    """A whole study as in `write_study`; returns its stored effect row."""
    write_study(spark, inputs, target, replace=replace)
    return read_table(spark, _path(target, "report_cross_sms_effect"))


def mapped_study_marts(
    features: DataFrame, sends: DataFrame, feature_columns: ColumnMap, send_columns: ColumnMap, cfg: StudyConfig
) -> dict[str, DataFrame]:
    """The study's marts from tables with names and types of their own. The two maps give, for
    each declared input column, the source's column or an expression over it; ids and amounts
    keep the source's type."""
    return study_marts(conform_features(features, feature_columns), conform_sends(sends, send_columns), cfg)


def _names_in_use(spark: SparkSession, names: Sequence[str], database: str) -> dict[str, str]:
    """Which of `names` the database has, with each one's type (EXTERNAL, MANAGED or VIEW)."""
    return {t.name: t.tableType for t in spark.catalog.listTables(database) if t.name in names and not t.isTemporary}


def publish_study(
    spark: SparkSession,
    inputs: StudyInputs,
    target: str,
    *,
    database: str | None = None,
    reports_as_views: bool = False,
    replace: bool = True,
) -> DataFrame:
    """Run a study into the new folder `target` and name its marts and reports in the catalog,
    where later sessions and other users find them. Returns each name with its row count.

    The tables are external, so a rerun only points the names to its own files and leaves the
    earlier ones alone. A name that a managed table holds is never taken over, since that would
    delete the table's files. With `replace=False` any taken name stops the run before it starts.
    """
    database = database or spark.catalog.currentDatabase()
    names = [*MART_NAMES, *REPORT_NAMES]
    in_use = _names_in_use(spark, names, database)
    refused = sorted(n for n, kind in in_use.items() if not replace or kind == "MANAGED")
    if refused:
        raise TableExistsError(f"{database} already has {refused}")
    build_analysis_marts(spark, inputs.features, inputs.sends, inputs.cfg, target)
    produce_cross_reports(spark, target, inputs.cfg)
    counts = []
    for name in names:
        full, path = f"`{database}`.`{name}`", _path(target, name)
        # One name at a time, so that a stop leaves at most one of them missing.
        if name in in_use:
            spark.sql(f"DROP {'VIEW' if in_use[name] == 'VIEW' else 'TABLE'} IF EXISTS {full}")
        if reports_as_views and name in REPORT_NAMES:
            spark.sql(f"CREATE VIEW {full} AS SELECT * FROM parquet.`{path}`")
        else:
            spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{path}'")
            if name == MONTH_MART:
                spark.sql(f"MSCK REPAIR TABLE {full}")
        counts.append(spark.table(full).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    return functools.reduce(DataFrame.unionByName, counts)


def effect_row(features: DataFrame, sends: DataFrame, cfg: StudyConfig, assume_unique: bool = False) -> DataFrame:
    """The effect row of one study, as a plan; `assume_unique` when the features hold one
    row per customer and month (as a table loaded through `ingest` does)."""
    marts = study_marts(features, sends, cfg)
    return sms_effect(group_summary(marts["mart_cross_customer_month"], cfg, assume_unique=assume_unique), cfg)

"""Ready-to-run study queries over a data directory.

Each function takes a session and a directory holding the inputs as `<table>.parquet`
(see `InputTables`) and returns a DataFrame. Jobs that write tables return what they wrote.
A study's marts and reports go to `target`, by default the job's own folder for these inputs
under the session's shared checkpoint folder, where each run replaces the one before; with
`replace=False` complete tables are refused instead. Loading jobs write to a fresh folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosslift.config import StudyConfig, load_rules, load_studies, rule_sets
from crosslift.operators import adoption, approx, gains, holdouts, inference, ingest, profiles, reach, regression, robustness, segments, strata, targeting
from crosslift.operators.compare import customer_compare as _customer_compare
from crosslift.operators.population import exposed_customers as _exposed_customers
from crosslift.operators.population import population
from crosslift.operators.quality import quality_report as _quality_report
from crosslift.operators.reports import customer_movement as _customer_movement
from crosslift.operators.reports import group_summary as _group_summary
from crosslift.operators.reports import item_contribution as _item_contribution
from crosslift.operators.reports import sms_effect as _sms_effect
from crosslift.operators.item_uplift import item_uplift_scores as _item_uplift_scores
from crosslift.operators.item_uplift import next_campaign_audience as _next_campaign_audience
from crosslift.operators.rule_sets import effect_by_rule_set as _effect_by_rule_set
from crosslift.plans import study
from crosslift.session import job_folder, run_folder
from crosslift.sources.readers import (
    InputTables,
    read_campaigns,
    read_features,
    read_holdouts,
    read_item_rules,
    read_promoted_items,
    read_sends,
    read_study_params,
)
from crosslift.sources.sinks import read_table, write_table


def _inputs(spark: SparkSession, data_dir: str, study_id: str = "base") -> study.StudyInputs:
    return study.load_inputs(spark, InputTables.in_directory(data_dir), study_id)


def _marts(spark: SparkSession, data_dir: str) -> tuple[dict[str, DataFrame], study.StudyInputs]:
    inp = _inputs(spark, data_dir)
    return study.study_marts(inp.features, inp.sends, inp.cfg), inp


def cross_population(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return population(inp.features, inp.sends, inp.cfg)


def exposed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return _exposed_customers(inp.sends, inp.cfg)


def customer_month_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    marts, _ = _marts(spark, data_dir)
    return marts["mart_cross_customer_month"]


def customer_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    marts, _ = _marts(spark, data_dir)
    return marts["mart_cross_customer_compare"]


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    marts, inp = _marts(spark, data_dir)
    return _group_summary(marts["mart_cross_customer_month"], inp.cfg)


def sms_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    marts, inp = _marts(spark, data_dir)
    return _sms_effect(_group_summary(marts["mart_cross_customer_month"], inp.cfg), inp.cfg)


def item_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    marts, inp = _marts(spark, data_dir)
    return _item_contribution(marts["mart_cross_customer_month"], inp.cfg)


def customer_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    marts, inp = _marts(spark, data_dir)
    return _customer_movement(marts["mart_cross_customer_compare"], inp.cfg)


def _strata_query(report):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        marts, inp = _marts(spark, data_dir)
        return report(marts["mart_cross_customer_compare"], inp.cfg)

    return run


effect_by_pre_item_band = _strata_query(strata.adjusted_by_pre_item_band)
effect_by_customer_grade = _strata_query(strata.adjusted_by_customer_grade)
effect_by_pre_index_band = _strata_query(strata.adjusted_by_pre_cross_index_band)
effect_by_age_band = _strata_query(strata.adjusted_by_age_band)
effect_by_tenure_band = _strata_query(strata.adjusted_by_tenure_band)
effect_by_channel_active = _strata_query(strata.adjusted_by_channel_active)
all_strata_effects = _strata_query(strata.all_strata_effects)
effect_rollup_grade_age = _strata_query(strata.effect_rollup_grade_age)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve checks over marts written first, so that each check reads a stored table."""
    inp = _inputs(spark, data_dir)
    target = run_folder(spark, "quality")
    study.build_analysis_marts(spark, inp.features, inp.sends, inp.cfg, target)
    marts = study.read_marts(spark, target)
    month = marts["mart_cross_customer_month"]
    summary = _group_summary(month, inp.cfg)
    return _quality_report(marts["mart_cross_population"], month, marts["mart_cross_customer_compare"], summary, inp.cfg)


def build_analysis_marts(spark: SparkSession, data_dir: str, target: str | None = None, *, replace: bool = True) -> DataFrame:
    """Write the three marts; returns the compare mart."""
    inp = _inputs(spark, data_dir)
    return study.build_analysis_marts(spark, inp.features, inp.sends, inp.cfg, target or job_folder(spark, "marts", data_dir), replace=replace)


def produce_cross_reports(spark: SparkSession, data_dir: str, target: str | None = None, *, replace: bool = True) -> DataFrame:
    """Write the marts and, from them, the ten reports; returns the group summary."""
    return study.write_study(spark, _inputs(spark, data_dir), target or job_folder(spark, "reports", data_dir), replace=replace, quality=False)


def campaign_cross_study(
    spark: SparkSession, data_dir: str, study_id: str = "base", target: str | None = None, *, replace: bool = True
) -> DataFrame:
    """Write a study's marts, reports and checks; returns its effect."""
    target = target or job_folder(spark, f"study-{study_id}", data_dir)
    return study.run_study(spark, _inputs(spark, data_dir, study_id), target, replace=replace)


def publish_study_tables(
    spark: SparkSession, data_dir: str, *, reports_as_views: bool = False, replace: bool = True
) -> DataFrame:
    """Run the base study and name its marts and reports in the catalog."""
    target = run_folder(spark, "published-study")
    inp = _inputs(spark, data_dir)
    return study.publish_study(spark, inp, target, reports_as_views=reports_as_views, replace=replace)


def effect_by_rule_set(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = InputTables.in_directory(data_dir)
    inp = _inputs(spark, data_dir)
    rules_df = read_item_rules(spark, tables.item_rules)
    sets = {rs: load_rules(rules_df, rs) for rs in rule_sets(rules_df)}
    return _effect_by_rule_set(inp.features, inp.sends, inp.cfg, sets)


# --- ingest ------------------------------------------------------------------------------


def _raw(spark: SparkSession, data_dir: str) -> InputTables:
    return InputTables.in_directory(data_dir)


def quarantine_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.quarantine_feature_rows(read_features(spark, _raw(spark, data_dir).features))


def quarantine_send_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.quarantine_send_rows(read_sends(spark, _raw(spark, data_dir).sends))


def ingest_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    target = run_folder(spark, "ingest-features")
    features = read_features(spark, _raw(spark, data_dir).features)
    return ingest.ingest_feature_snapshots(features, f"{target}/feature_snapshots", f"{target}/feature_quarantine")


def ingest_send_log(spark: SparkSession, data_dir: str) -> DataFrame:
    target = run_folder(spark, "ingest-sends")
    sends = read_sends(spark, _raw(spark, data_dir).sends)
    return ingest.ingest_send_log(sends, f"{target}/send_messages", f"{target}/send_quarantine")


def utc_wall_time(t: dt.datetime) -> F.Column:
    """A UTC wall-clock literal comparable with the inputs' timestamp_ntz columns, whatever
    the session time zone."""
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


FEATURE_CUTOFF = dt.datetime(2026, 6, 15)
SEND_CUTOFF = dt.datetime(2026, 7, 1)


def upsert_feature_snapshots(spark: SparkSession, data_dir: str, cutoff: dt.datetime = FEATURE_CUTOFF) -> DataFrame:
    """Build the clean table from rows loaded before `cutoff`, then merge the later rows."""
    target = run_folder(spark, "upsert-features")
    raw = read_features(spark, _raw(spark, data_dir).features)
    early = raw.filter(F.col("loaded_at") < utc_wall_time(cutoff))
    batch = raw.filter(F.col("loaded_at") >= utc_wall_time(cutoff))
    ingest.ingest_feature_snapshots(early, f"{target}/feature_snapshots", f"{target}/feature_quarantine")
    return ingest.upsert_feature_snapshots(
        spark, f"{target}/feature_snapshots", batch, f"{target}/batch_quarantine", cutoff.isoformat()
    )


def upsert_send_log(spark: SparkSession, data_dir: str, cutoff: dt.datetime = SEND_CUTOFF) -> DataFrame:
    """Build the message table from rows loaded before `cutoff`, then merge the later rows."""
    target = run_folder(spark, "upsert-sends")
    raw = read_sends(spark, _raw(spark, data_dir).sends)
    early = raw.filter(F.col("loaded_at") < utc_wall_time(cutoff))
    batch = raw.filter(F.col("loaded_at") >= utc_wall_time(cutoff))
    ingest.ingest_send_log(early, f"{target}/send_messages", f"{target}/send_quarantine")
    return ingest.upsert_send_log(spark, f"{target}/send_messages", batch, f"{target}/batch_quarantine", cutoff.isoformat())


def clean_study_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base effect on the cleaned snapshot and message tables."""
    inp = _inputs(spark, data_dir)
    target = run_folder(spark, "clean-study")
    features = ingest.ingest_feature_snapshots(inp.features, f"{target}/feature_snapshots", f"{target}/feature_quarantine")
    sends = ingest.ingest_send_log(inp.sends, f"{target}/send_messages", f"{target}/send_quarantine")
    # The loaded snapshot table holds one row per customer and month by construction.
    return study.effect_row(features, sends, inp.cfg, assume_unique=True)


# --- profiles ----------------------------------------------------------------------------


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_features(spark, _raw(spark, data_dir).features)


def _sends(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sends(spark, _raw(spark, data_dir).sends)


def _campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_campaigns(spark, _raw(spark, data_dir).campaigns)


def attribute_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.attribute_value_profile(_features(spark, data_dir))


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.feature_null_profile(_features(spark, data_dir))


def feature_value_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    items = load_rules(read_item_rules(spark, _raw(spark, data_dir).item_rules), "default")
    return profiles.feature_value_anomalies(_features(spark, data_dir), items)


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.month_coverage(_features(spark, data_dir))


def panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.panel_gaps(_features(spark, data_dir))


def restated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.restated_snapshots(_features(spark, data_dir))


def late_arriving_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.late_arriving_snapshots(_features(spark, data_dir))


def send_status_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.send_status_profile(_sends(spark, data_dir))


def orphan_campaign_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.orphan_campaign_sends(_sends(spark, data_dir), _campaigns(spark, data_dir))


def sends_outside_campaign_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.sends_outside_campaign_dates(_sends(spark, data_dir), _campaigns(spark, data_dir))


def late_arriving_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.late_arriving_sends(_sends(spark, data_dir))


def delivery_rate_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.delivery_rate_by_campaign(ingest.clean_send_log(_sends(spark, data_dir)))


def top_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.top_recipients(ingest.clean_send_log(_sends(spark, data_dir)))


def weekly_contact_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.weekly_contact_frequency(ingest.clean_send_log(_sends(spark, data_dir)))


def messaged_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return profiles.messaged_prospects(inp.sends, inp.features, inp.cfg)


# --- segments ----------------------------------------------------------------------------


def _group_effect(group_col: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        marts, inp = _marts(spark, data_dir)
        exposures = segments.delivered_exposures(inp.sends, _campaigns(spark, data_dir), group_col, inp.cfg)
        return segments.effect_by_exposure_group(marts["mart_cross_customer_month"], exposures, group_col, inp.cfg)

    return run


effect_by_campaign = _group_effect("campaign_id")
effect_by_campaign_channel = _group_effect("channel")
effect_by_objective = _group_effect("objective")


def effect_by_send_count_band(spark: SparkSession, data_dir: str) -> DataFrame:
    marts, inp = _marts(spark, data_dir)
    return segments.effect_by_send_count_band(marts["mart_cross_customer_month"], inp.sends, inp.cfg)


def effect_by_weekly_contact_band(spark: SparkSession, data_dir: str) -> DataFrame:
    marts, inp = _marts(spark, data_dir)
    return segments.effect_by_weekly_contact_band(marts["mart_cross_customer_month"], inp.sends, inp.cfg)


def monthly_index_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    marts, inp = _marts(spark, data_dir)
    return segments.monthly_index_trend(inp.features, marts["mart_cross_population"], inp.cfg)


def exposure_share_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    marts, inp = _marts(spark, data_dir)
    return segments.exposure_share_by_grade(marts["mart_cross_customer_compare"], inp.cfg)


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    marts, inp = _marts(spark, data_dir)
    return segments.attribute_drift(marts["mart_cross_customer_month"], inp.cfg)


def item_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    marts, inp = _marts(spark, data_dir)
    return segments.item_transition_counts(marts["mart_cross_customer_month"], inp.cfg)


def item_pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    marts, inp = _marts(spark, data_dir)
    return segments.item_pair_cooccurrence(marts["mart_cross_customer_month"], inp.cfg)


def item_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    marts, _ = _marts(spark, data_dir)
    return segments.item_count_distribution(marts["mart_cross_customer_month"])


def study_population_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return segments.study_population_funnel(inp.features, inp.sends, inp.cfg)


# --- robustness --------------------------------------------------------------------------


def effect_by_window_shift(spark: SparkSession, data_dir: str, weeks: int = 4) -> DataFrame:
    marts, inp = _marts(spark, data_dir)
    return robustness.effect_by_window_shift(marts["mart_cross_customer_month"], inp.sends, inp.cfg, weeks)


REPORT_DATES = (dt.date(2026, 7, 10), dt.date(2026, 8, 1), dt.date(2026, 9, 1), dt.date(2026, 10, 1))


def effect_as_reported_on(spark: SparkSession, data_dir: str, dates: Sequence[dt.date] = REPORT_DATES) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return robustness.effect_as_reported_on(inp.features, inp.sends, inp.cfg, dates)


def study_row_changes(spark: SparkSession, data_dir: str, earlier: dt.date = REPORT_DATES[0], later: dt.date = REPORT_DATES[-1]) -> DataFrame:
    """Which customers' study rows differ between runs on two dates, each from the rows loaded before it."""
    inp = _inputs(spark, data_dir)

    def known_on(day: dt.date) -> DataFrame:
        loaded = F.col("loaded_at") < F.lit(day).cast("timestamp_ntz")
        features, sends = ingest.clean_feature_snapshots(inp.features.filter(loaded)), ingest.clean_send_log(inp.sends.filter(loaded))
        return study.study_marts(features, sends, inp.cfg)["mart_cross_customer_compare"]

    return robustness.study_row_changes(known_on(earlier), known_on(later), inp.cfg)


def attrition_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return robustness.attrition_by_arm(inp.features, inp.sends, inp.cfg)


# --- what lies behind the effect ---------------------------------------------------------


def _scored_months(spark: SparkSession, data_dir: str) -> tuple[DataFrame, study.StudyInputs]:
    inp = _inputs(spark, data_dir)
    return segments.scored_months(inp.features, population(inp.features, inp.sends, inp.cfg), inp.cfg), inp


def index_change_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    marts, inp = _marts(spark, data_dir)
    return gains.index_change_decomposition(marts["mart_cross_customer_compare"], inp.cfg)


def gain_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, inp = _scored_months(spark, data_dir)
    return gains.gain_persistence(scored, inp.cfg)


def effect_by_months_since_message(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, inp = _scored_months(spark, data_dir)
    return gains.effect_by_months_since_message(scored, inp.sends, inp.cfg)


def promoted_item_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    marts, inp = _marts(spark, data_dir)
    promoted = read_promoted_items(spark, _raw(spark, data_dir).promoted_items)
    return gains.promoted_item_effect(marts["mart_cross_customer_month"], inp.sends, promoted, inp.cfg)


def measure_value_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return gains.measure_value_effect(inp.features, inp.sends, inp.cfg)


# --- hold-outs ---------------------------------------------------------------------------


def assign_campaign_holdout(spark: SparkSession, data_dir: str, share: float = 0.1, seed: int = 0) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return holdouts.assign_campaign_holdout(ingest.clean_feature_snapshots(inp.features), inp.cfg, share, seed)


def _holdout_query(report):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        marts, inp = _marts(spark, data_dir)
        campaigns = _campaigns(spark, data_dir)
        exposures = segments.delivered_exposures(inp.sends, campaigns, "campaign_id", inp.cfg)
        held = read_holdouts(spark, _raw(spark, data_dir).holdouts)
        return report(marts["mart_cross_customer_month"], exposures, held, campaigns, inp.cfg)

    return run


holdout_effect = _holdout_query(holdouts.holdout_effect)
effect_pooled_over_holdouts = _holdout_query(holdouts.pooled_holdout_effect)


# --- contacts ----------------------------------------------------------------------------


def reach_of_campaign_sets(spark: SparkSession, data_dir: str, sets: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Reach of one set of campaigns per objective, from summaries that this stores per campaign.

    Given `sets` of campaign ids, answers from the summaries that the last call without stored.
    """
    path = f"{job_folder(spark, 'campaign-reach', data_dir)}/summaries"
    if sets is None:
        write_table(reach.campaign_summaries(_sends(spark, data_dir), StudyConfig()), path, replace=True)
        rows = _campaigns(spark, data_dir).groupBy("objective").agg(F.collect_set("campaign_id").alias("ids")).collect()
        sets = {r.objective: r.ids for r in rows}
    return reach.reach_of_campaign_sets(read_table(spark, path), sets)


# --- adoption ----------------------------------------------------------------------------


def time_to_first_item(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return adoption.time_to_first_item(ingest.clean_feature_snapshots(inp.features), inp.sends, inp.cfg)


def item_sets_gained(spark: SparkSession, data_dir: str, min_share: float = 0.005) -> DataFrame:
    marts, inp = _marts(spark, data_dir)
    return adoption.item_sets_gained(marts["mart_cross_customer_month"], inp.cfg, min_share)


def item_adoption_order(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return adoption.item_adoption_order(ingest.clean_feature_snapshots(inp.features), inp.cfg, min_share)


def covariate_adjusted_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    marts = study.study_marts(ingest.clean_feature_snapshots(inp.features), ingest.clean_send_log(inp.sends), inp.cfg)
    return regression.covariate_adjusted_effect(marts["mart_cross_customer_month"], inp.cfg)


# --- approximate -------------------------------------------------------------------------


def approx_reach_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return approx.approx_reach_by_campaign(inp.sends, inp.cfg)


def approx_item_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    marts, _ = _marts(spark, data_dir)
    return approx.approx_item_count_quantiles(marts["mart_cross_customer_month"])


def approx_group_index(spark: SparkSession, data_dir: str) -> DataFrame:
    marts, inp = _marts(spark, data_dir)
    return approx.approx_group_index(marts["mart_cross_customer_month"], inp.cfg)


# --- inference ---------------------------------------------------------------------------


def bootstrap_effect_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    marts, inp = _marts(spark, data_dir)
    return inference.bootstrap_effect_interval(marts["mart_cross_customer_month"], inp.cfg)


def permutation_effect_test(spark: SparkSession, data_dir: str) -> DataFrame:
    marts, inp = _marts(spark, data_dir)
    return inference.permutation_effect_test(marts["mart_cross_customer_month"], inp.cfg)


# --- targeting ---------------------------------------------------------------------------


def propensity_weighted_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    marts, inp = _marts(spark, data_dir)
    return targeting.propensity_weighted_effect(marts["mart_cross_customer_compare"], inp.cfg)


def uplift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    marts, inp = _marts(spark, data_dir)
    return targeting.uplift_scores(marts["mart_cross_customer_compare"], inp.cfg)


def matched_control_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    marts, inp = _marts(spark, data_dir)
    return targeting.matched_control_effect(marts["mart_cross_customer_compare"], inp.cfg)


def item_uplift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    marts, inp = _marts(spark, data_dir)
    return _item_uplift_scores(marts["mart_cross_customer_month"], inp.cfg)


def next_campaign_audience(spark: SparkSession, data_dir: str, target: str | None = None, share: float = 0.1, seed: int = 0) -> DataFrame:
    """Decide whom the next campaign messages and store that as a table; a rerun replaces it."""
    marts, inp = _marts(spark, data_dir)
    snapshots = ingest.clean_feature_snapshots(inp.features)
    latest = snapshots.agg(F.max("base_month")).first()[0]
    holdout = holdouts.assign_campaign_holdout(snapshots, inp.cfg, share, seed)
    audience = _next_campaign_audience(marts["mart_cross_customer_month"], snapshots.filter(F.col("base_month") == latest), holdout, inp.cfg)
    path = f"{target or job_folder(spark, 'next-campaign', data_dir)}/audience"
    write_table(audience, path, replace=True)
    return read_table(spark, path)

"""How sure is the estimated effect? A bootstrap interval and a permutation test.

The effect depends on the customers only through, per arm and month, the item total and
the number of satisfied customers. Every customer is therefore described by an *outcome
pattern* (arm, pre items, post items), and one distributed aggregation reduces the
compared population to the count of customers per pattern. The pattern table is bounded
by the item counts (at most 2 x 17 x 17 rows with unique snapshots), not by the data.

* **Bootstrap.** Resampling n customers of an arm with replacement gives every pattern a
  multinomial count with probabilities n_pattern / n; a replicate draws those counts per
  arm, which is exactly a customer-level resample with both arm sizes kept.
* **Permutation.** Relabelling the arms at random with the arm sizes kept gives the
  patterns (without arm) a multivariate hypergeometric number of exposed customers; a
  relabelling draws that split, exactly as shuffling the customers' labels would.

Replicates are spread over Spark tasks by replicate id; each draws from its own seeded
generator, so results do not depend on partitioning or retries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosslift.config import StudyConfig
from crosslift.session import shared_root

ARM = "sms_received_yn"


def customer_outcomes(month: DataFrame, cfg: StudyConfig) -> DataFrame:
    """One row per compared customer: arm and item totals of the pre and post months."""
    in_month = lambda m: F.coalesce(F.sum(F.when(F.col("base_month") == m, F.col("product_total_count"))), F.lit(0))
    return (
        month.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", ARM)
        .agg(in_month(cfg.pre_month).cast("bigint").alias("pre_items"), in_month(cfg.post_month).cast("bigint").alias("post_items"))
    )


def outcome_patterns(outcomes: DataFrame) -> DataFrame:
    """Customers per (arm, pre items, post items), checkpointed to the shared folder: the
    table is tiny and is read by the observed effect and by every replicate."""
    shared_root(outcomes.sparkSession)
    return outcomes.groupBy(ARM, "pre_items", "post_items").agg(F.count(F.lit(1)).alias("customers")).checkpoint()


def _index_change(k: np.ndarray, pre: np.ndarray, post: np.ndarray) -> float:
    """Post minus pre group cross index of customers weighted by counts `k`."""
    sat_pre, sat_post = (k * (pre > 0)).sum(), (k * (post > 0)).sum()
    if sat_pre == 0 or sat_post == 0:
        return float("nan")
    return (k * post).sum() / sat_post - (k * pre).sum() / sat_pre


def effect_of(k_exposed, k_control, pre, post) -> float:
    return _index_change(k_exposed, pre, post) - _index_change(k_control, pre, post)


def _replicate_frame(patterns: DataFrame, replicates: int, seed: int) -> DataFrame:
    """The pattern table once per replicate, grouped for one draw each."""
    return patterns.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates)))).withColumn(
        "seed", F.lit(seed)
    )


def _bootstrap_draw(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values([ARM, "pre_items", "post_items"], kind="stable")
    rng = np.random.default_rng([int(pdf["seed"].iloc[0]), int(pdf["replicate"].iloc[0])])
    pre, post = pdf["pre_items"].to_numpy(), pdf["post_items"].to_numpy()
    arm, n = pdf[ARM].to_numpy(), pdf["customers"].to_numpy()
    k = {}
    for a in (1, 0):
        sel = arm == a
        draw = np.zeros(len(pdf), dtype=np.int64)
        total = n[sel].sum()
        if total:
            draw[sel] = rng.multinomial(total, n[sel] / total)
        k[a] = draw
    return pd.DataFrame({"replicate": [int(pdf["replicate"].iloc[0])], "effect": [effect_of(k[1], k[0], pre, post)]})


def draw_customers(rng: np.random.Generator, customers: np.ndarray, chosen: int) -> np.ndarray:
    """How many of `chosen` customers, drawn without replacement, fall into each pattern.

    Every customer is first taken with the same probability; the surplus over `chosen` is
    then put back, or the shortfall taken, at random. By symmetry the result is a uniform
    draw, and it works for populations of any size.
    """
    total = int(customers.sum())
    taken = rng.binomial(customers, chosen / total) if total else np.zeros_like(customers)
    surplus = int(taken.sum()) - chosen
    pool = taken if surplus > 0 else customers - taken
    places = rng.choice(int(pool.sum()), size=abs(surplus), replace=False) if surplus else np.zeros(0, np.int64)
    moved = np.bincount(np.searchsorted(np.cumsum(pool), places, side="right"), minlength=len(customers))
    return taken - moved if surplus > 0 else taken + moved


def _permutation_draw(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["pre_items", "post_items"], kind="stable")
    rng = np.random.default_rng([int(pdf["seed"].iloc[0]), int(pdf["replicate"].iloc[0])])
    pre, post = pdf["pre_items"].to_numpy(), pdf["post_items"].to_numpy()
    n = pdf["customers"].to_numpy().astype(np.int64)
    exposed = int(pdf["exposed_total"].iloc[0])
    k1 = draw_customers(rng, n, exposed)
    return pd.DataFrame({"replicate": [int(pdf["replicate"].iloc[0])], "effect": [effect_of(k1, n - k1, pre, post)]})


REPLICATE_SCHEMA = "replicate int, effect double"


def observed_effect(patterns: DataFrame) -> float | None:
    """The effect of the data as observed, computed in Spark from the pattern table; one
    number comes back to the driver."""
    sums = patterns.groupBy(ARM).agg(
        F.sum(F.col("customers") * F.col("pre_items")).alias("pre_items"),
        F.sum(F.col("customers") * F.col("post_items")).alias("post_items"),
        F.sum(F.when(F.col("pre_items") > 0, F.col("customers"))).alias("pre_sat"),
        F.sum(F.when(F.col("post_items") > 0, F.col("customers"))).alias("post_sat"),
    )
    change = F.try_divide(F.col("post_items").cast("double"), F.col("post_sat")) - F.try_divide(
        F.col("pre_items").cast("double"), F.col("pre_sat")
    )
    per_arm = sums.select(ARM, change.alias("change"))
    return per_arm.agg(
        F.max(F.when(F.col(ARM) == 1, F.col("change"))) - F.max(F.when(F.col(ARM) == 0, F.col("change")))
    ).first()[0]


def bootstrap_effect_interval(
    month: DataFrame, cfg: StudyConfig, replicates: int = 1000, confidence: float = 0.95, seed: int = 20260101
) -> DataFrame:
    """The effect with its bootstrap standard error and percentile interval."""
    patterns = outcome_patterns(customer_outcomes(month, cfg))
    reps = (
        _replicate_frame(patterns, replicates, seed)
        .groupBy("replicate")
        .applyInPandas(_bootstrap_draw, REPLICATE_SCHEMA)
        .filter(~F.isnan("effect"))
    )
    lo, hi = (1 - confidence) / 2, 1 - (1 - confidence) / 2
    observed = observed_effect(patterns)
    return reps.agg(
        F.lit(observed).cast("double").alias("estimated_sms_effect"),
        F.lit(replicates).alias("replicates"),
        F.count(F.lit(1)).alias("valid_replicates"),
        F.avg("effect").alias("bootstrap_mean"),
        F.stddev_samp("effect").alias("standard_error"),
        F.lit(confidence).alias("confidence"),
        F.percentile("effect", lo).alias("ci_lower"),
        F.percentile("effect", hi).alias("ci_upper"),
    )


def permutation_effect_test(
    month: DataFrame, cfg: StudyConfig, permutations: int = 1000, seed: int = 20260102, tolerance: float = 1e-12
) -> DataFrame:
    """Share of random relabellings (arm sizes kept) whose effect is at least as large as
    the observed one, two-sided on magnitude and one-sided upward, with the +1 correction
    that keeps the p-value valid."""
    patterns = outcome_patterns(customer_outcomes(month, cfg))
    pooled = patterns.groupBy("pre_items", "post_items").agg(F.sum("customers").alias("customers"))
    exposed_total = patterns.agg(F.coalesce(F.sum(F.when(F.col(ARM) == 1, F.col("customers"))), F.lit(0))).first()[0]
    reps = (
        _replicate_frame(pooled.withColumn("exposed_total", F.lit(exposed_total)), permutations, seed)
        .groupBy("replicate")
        .applyInPandas(_permutation_draw, REPLICATE_SCHEMA)
        .filter(~F.isnan("effect"))
    )
    observed = observed_effect(patterns)
    obs = F.lit(observed).cast("double")
    n = F.count(F.lit(1))
    as_large = F.count_if(F.abs(F.col("effect")) >= F.abs(obs) - tolerance)
    upward = F.count_if(F.col("effect") >= obs - tolerance)
    return reps.agg(
        obs.alias("estimated_sms_effect"),
        F.lit(permutations).alias("permutations"),
        n.alias("valid_permutations"),
        as_large.alias("as_large_count"),
        ((as_large + 1) / (n + 1)).alias("p_value"),
        upward.alias("as_large_upward_count"),
        ((upward + 1) / (n + 1)).alias("one_sided_p_value"),
        F.stddev_samp("effect").alias("null_standard_deviation"),
    )

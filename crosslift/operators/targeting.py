"""Who was targeted, and whom to target next: effects adjusted for the pre-month profile.

The exposed arm is not a random sample: the campaign chose whom to message. These
operators compare like with like on pre-month attributes and items, all from the compare
mart (one row per compared customer):

* `propensity_weighted_effect` learns P(exposed | pre-month profile) with a distributed
  logistic regression and re-weights the control arm (ATT) or both arms (ATE) before the
  difference in differences of the group cross index.
* `uplift_scores` learns, per arm, the expected post-month item count from the pre-month
  profile (two random forests, a "T-learner") and scores every customer with the gap
  between the two predictions.
* `matched_control_effect` pairs every exposed customer with one control customer of the
  same exact profile, as many pairs as the smaller arm of the profile allows, and measures
  the effect on the matched customers only.

Profile columns are cleaned the way a report would group them: text trimmed and
upper-cased, empty text and NULL becoming UNKNOWN, tenure banded.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosslift.config import StudyConfig
from crosslift.functions.columns import ratio, tenure_band
from crosslift.session import shared_root

ARM = "sms_received_yn"
PROFILE = ["grade_key", "age_key", "tenure_key", "channel_key"]
UNKNOWN = "UNKNOWN"
# Propensities are clipped to this band so a near-certain profile cannot dominate a weight.
CLIP = 0.01
# Rows per ranking task when exact ranks are built within one matching profile.
RANK_BUCKET_ROWS = 1_000_000
# Broadcast the per-profile statistics only when there are at most this many profiles.
BROADCAST_PROFILES = 200_000


def clean_text(c: str) -> Column:
    v = F.upper(F.trim(F.col(c)))
    return F.when(v.isNull() | (v == ""), F.lit(UNKNOWN)).otherwise(v)


def stored_profiles(compare: DataFrame, cfg: StudyConfig) -> DataFrame:
    """`customer_profiles` checkpointed to the session's shared folder. Model fitting and
    matching read their input several times; reading a stored copy keeps each pass from
    recomputing the marts from the raw tables, and cuts the lineage a lost executor would
    otherwise replay."""
    shared_root(compare.sparkSession)
    return customer_profiles(compare, cfg).checkpoint()


def customer_profiles(compare: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Compare rows with cleaned profile keys, pre and post items and satisfied flags."""
    pre, post = cfg.pre_suffix, cfg.post_suffix
    return compare.filter(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.col(ARM).cast("int").alias(ARM),
        clean_text("customer_grade").alias("grade_key"),
        clean_text("age_band").alias("age_key"),
        tenure_band("tenure_months", cfg.labels).alias("tenure_key"),
        clean_text("channel_active_yn").alias("channel_key"),
        F.col(f"satisfied_item_count_{pre}").cast("double").alias("pre_items"),
        F.col(f"satisfied_item_count_{post}").cast("double").alias("post_items"),
    )


def _feature_pipeline(extra_numeric: list[str]) -> list:
    ix = [f"{c}_ix" for c in PROFILE]
    oh = [f"{c}_oh" for c in PROFILE]
    return [
        StringIndexer(inputCols=PROFILE, outputCols=ix, handleInvalid="keep"),
        OneHotEncoder(inputCols=ix, outputCols=oh, handleInvalid="keep"),
        VectorAssembler(inputCols=[*oh, *extra_numeric], outputCol="features"),
    ]


def weighted_effect(rows: DataFrame, weight: Column) -> Column:
    """Aggregate expression: weighted difference in differences of the group index."""

    def index(arm: int, items: str) -> Column:
        w = F.when(F.col(ARM) == arm, weight)
        return ratio(F.sum(w * F.col(items)), F.sum(w * (F.col(items) > 0).cast("double")))

    change = lambda arm: index(arm, "post_items") - index(arm, "pre_items")
    return change(1) - change(0)


# --- propensity --------------------------------------------------------------------------


def exposure_propensity(profiles: DataFrame, reg_param: float = 0.01) -> tuple[DataFrame, float]:
    """Profiles with a learned `propensity` of exposure, and the model's training AUC.

    Customers alike in profile and arm are counted first and the model is fitted on those
    counts, so its many passes read a small table; the coefficients are the same.
    """
    keys = [*PROFILE, "pre_items", ARM]
    counted = profiles.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("_n"))
    data = counted.withColumn("label", F.col(ARM).cast("double")).checkpoint()
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="_n", regParam=reg_param, maxIter=100)
    scored = Pipeline(stages=[*_feature_pipeline(["pre_items"]), lr]).fit(data).transform(data)
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label", weightCol="_n").evaluate(scored)
    p = F.least(F.greatest(vector_to_array("probability")[1], F.lit(CLIP)), F.lit(1 - CLIP))
    return profiles.join(scored.select(*keys, p.alias("propensity")), keys).select(*profiles.columns, "propensity"), auc


def propensity_weighted_effect(compare: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Unweighted, ATT-weighted and ATE-weighted effects, with the model's fit and the
    weights' effective control size."""
    profiles = stored_profiles(compare, cfg)
    scored, auc = exposure_propensity(profiles)
    p, exposed = F.col("propensity"), F.col(ARM) == 1
    att_w = F.when(exposed, F.lit(1.0)).otherwise(p / (1 - p))
    ate_w = F.when(exposed, 1 / p).otherwise(1 / (1 - p))
    control_w = F.when(~exposed, att_w)
    return scored.agg(
        weighted_effect(scored, F.lit(1.0)).alias("estimated_sms_effect"),
        weighted_effect(scored, att_w).alias("att_weighted_effect"),
        weighted_effect(scored, ate_w).alias("ate_weighted_effect"),
        F.count_if(exposed).alias("exposed_customers"),
        F.count_if(~exposed).alias("control_customers"),
        F.avg(F.when(exposed, p)).alias("mean_propensity_exposed"),
        F.avg(F.when(~exposed, p)).alias("mean_propensity_control"),
        (F.pow(F.sum(control_w), 2) / F.sum(control_w * control_w)).alias("effective_control_size"),
        F.lit(auc).alias("propensity_auc"),
    )


# --- uplift ------------------------------------------------------------------------------


def fit_uplift_models(profiles: DataFrame, num_trees: int = 40, max_depth: int = 6, seed: int = 7):
    """One feature pipeline fitted on all customers and a post-item forest per arm."""
    features = Pipeline(stages=_feature_pipeline(["pre_items"])).fit(profiles)
    data = features.transform(profiles)
    forests = {}
    for arm in (1, 0):
        rf = RandomForestRegressor(
            featuresCol="features", labelCol="post_items", numTrees=num_trees, maxDepth=max_depth, seed=seed
        )
        forests[arm] = rf.fit(data.filter(F.col(ARM) == arm))
    return features, forests


def score_uplift(profiles: DataFrame, features, forests) -> DataFrame:
    data = features.transform(profiles)
    with_msg = forests[1].setPredictionCol("expected_items_if_messaged").transform(data)
    both = forests[0].setPredictionCol("expected_items_if_not").transform(with_msg)
    return both.select(
        "customer_id",
        ARM,
        F.col("pre_items").cast("int").alias("pre_satisfied_item_count"),
        F.col("post_items").cast("int").alias("post_satisfied_item_count"),
        "expected_items_if_messaged",
        "expected_items_if_not",
        (F.col("expected_items_if_messaged") - F.col("expected_items_if_not")).alias("uplift_score"),
    )


def uplift_scores(compare: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Per compared customer: expected post-month items if messaged and if not, and the
    gap (uplift) used to rank whom to message next."""
    profiles = stored_profiles(compare, cfg)
    features, forests = fit_uplift_models(profiles)
    return score_uplift(profiles, features, forests)


# --- matching ----------------------------------------------------------------------------


def _maybe_broadcast(small: DataFrame, limit: int) -> DataFrame:
    """Broadcast a per-profile table only after counting that it is small."""
    return F.broadcast(small) if small.count() <= limit else small


def exact_ranks(rows: DataFrame, keys: list[str], seed: int = 11) -> DataFrame:
    """A random rank 1..n within each `keys` group, exact and unique, without putting a
    large group into one task: the hash that orders the rows is cut into equal ranges, as
    many as the group's size asks for, each range is ranked on its own, and offsets come from
    the small table of range sizes. Ranks are the same for any number of ranges."""
    order = F.xxhash64("customer_id", F.lit(seed))
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumn("_buckets", F.greatest(F.lit(1), F.ceil(F.col("_n") / RANK_BUCKET_ROWS)).cast("long"))
    bucketed = rows.join(_maybe_broadcast(sizes, BROADCAST_PROFILES), keys).withColumn(
        "_bucket", F.shiftright((F.shiftright(order, 32) + F.lit(1 << 31)) * F.col("_buckets"), 32)
    )
    local = bucketed.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(order, "customer_id"))
    )
    counts = bucketed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    offsets = _maybe_broadcast(offsets.select(*keys, "_bucket", "_offset"), BROADCAST_PROFILES)
    ranked = local.join(offsets, [*keys, "_bucket"]).withColumn("match_rank", F.col("_offset") + F.col("_local"))
    return ranked.drop("_n", "_buckets", "_bucket", "_local", "_offset")


def matched_pairs(profiles: DataFrame, seed: int = 11) -> DataFrame:
    """One row per pair: an exposed and a control customer with the same exact profile
    (cleaned attributes and pre-month item count)."""
    keys = [*PROFILE, "pre_items"]
    ranked = exact_ranks(profiles, [*keys, ARM], seed)
    side = lambda arm, tag: ranked.filter(F.col(ARM) == arm).select(
        *keys,
        "match_rank",
        F.col("customer_id").alias(f"{tag}_customer_id"),
        F.col("post_items").alias(f"{tag}_post_items"),
    )
    return side(1, "exposed").join(side(0, "control"), [*keys, "match_rank"])


def matched_control_effect(compare: DataFrame, cfg: StudyConfig) -> DataFrame:
    """The effect on matched customers: both arms' group-index change over the pairs, and
    the mean within-pair difference of the item-count change."""
    profiles = stored_profiles(compare, cfg)
    pairs = matched_pairs(profiles)
    long = pairs.select(
        F.lit(1).alias(ARM), F.col("pre_items"), F.col("exposed_post_items").alias("post_items")
    ).unionByName(pairs.select(F.lit(0).alias(ARM), F.col("pre_items"), F.col("control_post_items").alias("post_items")))
    totals = profiles.agg(
        F.count_if(F.col(ARM) == 1).alias("exposed_customers"),
        F.count_if(F.col(ARM) == 0).alias("control_customers"),
        weighted_effect(profiles, F.lit(1.0)).alias("unmatched_effect"),
    ).first()
    n_pairs = F.count_if(F.col(ARM) == 1)
    post_sum = lambda arm: F.coalesce(F.sum(F.when(F.col(ARM) == arm, F.col("post_items"))), F.lit(0.0))
    return long.agg(
        F.lit(totals.exposed_customers).alias("exposed_customers"),
        F.lit(totals.control_customers).alias("control_customers"),
        n_pairs.alias("matched_pairs"),
        (F.lit(totals.exposed_customers) - n_pairs).alias("unmatched_exposed"),
        F.lit(totals.unmatched_effect).cast("double").alias("unmatched_effect"),
        weighted_effect(long, F.lit(1.0)).alias("matched_effect"),
        # Pairs share their pre-month item count, so the gap of post counts is the gap of changes.
        F.try_divide(post_sum(1) - post_sum(0), n_pairs).alias("mean_pair_item_change_gap"),
    )

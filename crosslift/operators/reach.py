"""The reach of any set of campaigns, from one small summary stored per campaign.

A summary is a HyperLogLog sketch of the customers that the campaign reached. Sketches can be
united, so further sets are answered without the send log.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosslift.config import StudyConfig
from crosslift.functions.columns import delivered

SKETCH_SIZE = 14  # 2**14 cells, about 8 KB: a standard error of 0.8 %


def campaign_summaries(sends: DataFrame, cfg: StudyConfig) -> DataFrame:
    """(campaign_id, customers): a sketch of the customers that each campaign's delivered messages reached."""
    hits = sends.filter(delivered("send_status", cfg) & F.col("customer_id").isNotNull() & F.col("campaign_id").isNotNull())
    return hits.groupBy("campaign_id").agg(F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"))


def reach_of_campaign_sets(summaries: DataFrame, sets: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per named set of campaign ids: about how many customers it reached, and how many only it did.

    `summaries` are those of all campaigns. Customers that only the set reached are all customers
    less those of the other campaigns, so their error is relative to all customers reached.
    """
    names = summaries.sparkSession.createDataFrame([(k, len(set(v))) for k, v in sets.items()], "set_name string, campaigns bigint")

    def reach(member: Column | None = None) -> Column:
        sketches = F.col("customers") if member is None else F.when(member, F.col("customers"))
        return F.hll_sketch_estimate(F.hll_union_agg(sketches)).cast("double")

    members = F.array(*[F.struct(F.lit(k).alias("set_name"), F.col("campaign_id").isin(list(set(v))).alias("inside")) for k, v in sets.items()])
    found = summaries.select("customers", F.inline(members)).groupBy("set_name").agg(
        reach(F.col("inside")).alias("_inside"), reach(~F.col("inside")).alias("_outside"), reach().alias("_all")
    )
    zero = F.lit(0.0)
    return names.join(found, "set_name", "left").select(
        "set_name",
        "campaigns",
        F.coalesce("_inside", zero).alias("approx_reach"),
        F.greatest(F.coalesce(F.col("_all") - F.coalesce("_outside", zero), zero), zero).alias("approx_only"),
    )

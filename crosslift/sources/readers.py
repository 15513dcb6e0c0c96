"""Scans of the study's inputs and the mapping of user tables onto the declared inputs.

`InputTables` names where each input lives: a directory with one Parquet dataset per table
(`<dir>/<name>.parquet`), or explicit paths. Every reader applies the declared schema, so
Catalyst prunes columns and pushes filters straight into the Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosslift.sources.schemas import (
    CAMPAIGNS_SCHEMA,
    FEATURES_SCHEMA,
    HOLDOUTS_SCHEMA,
    ITEM_RULES_SCHEMA,
    PROMOTED_ITEMS_SCHEMA,
    SENDS_SCHEMA,
    STUDY_PARAMS_SCHEMA,
)


@dataclass(frozen=True)
class InputTables:
    """Locations of the study's five inputs and of two about its campaigns."""

    features: str
    sends: str
    campaigns: str
    item_rules: str
    study_params: str
    holdouts: str
    promoted_items: str

    @classmethod
    def in_directory(cls, data_dir: str) -> "InputTables":
        def p(name: str) -> str:
            return os.path.join(data_dir, f"{name}.parquet")

        return cls(
            features=p("customer_monthly_features"),
            sends=p("sms_campaign_send"),
            campaigns=p("campaigns"),
            item_rules=p("item_rules"),
            study_params=p("study_params"),
            holdouts=p("campaign_holdouts"),
            promoted_items=p("campaign_products"),
        )


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, FEATURES_SCHEMA)


def read_sends(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, SENDS_SCHEMA)


def read_campaigns(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, CAMPAIGNS_SCHEMA)


def read_item_rules(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, ITEM_RULES_SCHEMA)


def read_study_params(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, STUDY_PARAMS_SCHEMA)


def read_holdouts(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, HOLDOUTS_SCHEMA)


def read_promoted_items(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, PROMOTED_ITEMS_SCHEMA)


def _conform(df: DataFrame, schema: T.StructType, mapping: Mapping[str, str | Column] | None) -> DataFrame:
    """Project `df` onto `schema`: each declared column is the mapped source column or
    expression (default: the column of the same name). Ids and amounts keep their type; other
    columns are cast to the declared one."""
    mapping = dict(mapping or {})
    sources = {f.name: mapping.get(f.name, f.name) for f in schema.fields}
    # The types of expressions are known only once they are projected.
    found = df.select(*[(F.col(s) if isinstance(s, str) else s).alias(name) for name, s in sources.items()])
    cols = []
    for f, own in zip(schema.fields, found.schema.fields, strict=True):
        expr = F.col(f.name)
        if isinstance(own.dataType, (T.FloatType, T.DoubleType)):
            expr = F.when(~F.isnan(expr), expr)
        keeps_type = f.name == "customer_id" or isinstance(f.dataType, T.DecimalType)
        cols.append((expr if keeps_type else expr.cast(f.dataType)).alias(f.name))
    return found.select(*cols)


def conform_features(df: DataFrame, mapping: Mapping[str, str | Column] | None = None) -> DataFrame:
    """Map a user's snapshot table onto the declared input columns.

    NaN measures become NULL, since NaN compares above every threshold; amounts are never
    rounded, which could push a value over a threshold.
    """
    return _conform(df, FEATURES_SCHEMA, mapping)


def conform_sends(df: DataFrame, mapping: Mapping[str, str | Column] | None = None) -> DataFrame:
    """Map a user's send log onto the declared input columns; `send_date` is cast to a date so a
    timestamp on the window's last day still falls inside it."""
    return _conform(df, SENDS_SCHEMA, mapping)

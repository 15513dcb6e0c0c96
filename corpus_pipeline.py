"""From raw documents to a mixed, tokenised training corpus.

Each stage takes (spark, docs, folder), where `folder` holds the tables that stages read
beside the documents, and works on all that the stage before it kept. `run` writes every
stage's result as Parquet to the cluster's shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosslift.llm import decontamination, mixing, quality, simhash
from crosslift.llm.queries import tokenised
from crosslift.llm.tables import stored, table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.good_documents(docs, table(spark, folder, "labels"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near copies."""
    return simhash.without_near_duplicates(docs)


def free_of_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.without_contaminated(docs, table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the weighted mix, each as often as the mix takes it."""
    return mixing.mixed_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids in files; returns where each document stands in them."""
    return tokenised(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("SimHash near-dedup", one_of_each_group),
    ("benchmark decontamination", free_of_benchmark),
    ("mixing sources to target weights", mixed_sources),
    ("token-ID / binary output", token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of `folder`."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline-" + "".join(c if c.isalnum() else "-" for c in name.lower()))
    return docs

"""The operators of this package applied to the tables of a data folder.

Each function takes (spark, folder) and returns one row per document, page or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosslift.llm import decontamination, lines, mixing, packing, pages, personal, phrases, quality, secrets, simhash, vectors, wavelet
from crosslift.llm.tables import table
from crosslift.session import run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_definition(folder: str | None = None, file: str = TOKENIZER_FILE) -> str:
    """Content of a tokenizer file in `folder`, by default the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


def tokenised(docs: DataFrame) -> DataFrame:
    """Writes the documents' token ids to files and returns what the files hold."""
    path = run_folder(docs.sparkSession, "tokens")
    wavelet.write_token_files(docs, path, tokenizer_definition())
    return wavelet.read_token_files(docs.sparkSession, path)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    return decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_articles(table(spark, folder, "pages"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages that an earlier one has."""
    return lines.without_repeated_lines(table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids stand in the written files, and their checksum."""
    return tokenised(table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials left in documents."""
    return secrets.find_secrets(table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in documents, and the words that give it away."""
    return personal.find_personal_data(table(spark, folder, "documents"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return vectors.linked_vectors(table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, learned from the labelled ones."""
    return quality.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix with weighted sources takes."""
    return mixing.mix(table(spark, folder, "documents"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return phrases.collocations(table(spark, folder, "documents"))


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens stand in training windows, and their checksums."""
    pieces = packing.packed(table(spark, folder, "documents"), tokenizer_definition(file=WORD_TOKENIZER_FILE))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")

"""The stages from raw documents to token files, one after the other on small made-up texts."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

WORDS = "river stone amber quiet lantern orchard velvet compass meadow harbor thistle copper willow ember saddle".split()
# Columns beyond the operators' own, with names that their results use too.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size string, fingerprint string"


def prose(seed: int, n: int = 80) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def row(doc_id, text, source="a"):
    return (doc_id, text, "en", source, len(text or ""), "s", "t", "u")


@pytest.fixture()
def folder(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    labels = [(i, int(i < 500)) for i in [*range(120), *range(500, 620)]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    benchmark = [(1, prose(7, 30)), (2, None)]
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def run_stages(spark, docs, folder):
    """Each stage's documents by stage name, the last one's being the tokens."""
    out = {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, folder)
        if i < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == docs.columns, name
        result.write.parquet(f"{folder}/stage{i}")
        docs = spark.read.parquet(f"{folder}/stage{i}")
        out[name] = [r.doc_id for r in docs.collect()]
    return out


def test_every_stage_takes_effect(spark, folder):
    # Good and bad texts are of all lengths, so that length alone tells nothing.
    good = [row(i, prose(1000 + i, 40 + i), "ab"[i % 2]) for i in range(120)]
    shouted = [row(500 + i, prose(i, 25 + i).upper().replace(" ", "!! "), "ab"[i % 2]) for i in range(120)]
    copy, leak = row(200, good[3][1]), row(201, prose(8, 40) + " " + prose(7, 30) + " " + prose(9, 40))
    odd = [(None,) * 8, row(300, None), row(301, ""), row(302, prose(5)), row(302, prose(5))]
    got = run_stages(spark, spark.createDataFrame([*good, *shouted, copy, leak, *odd], SCHEMA), folder)
    kept, single, clean, mixed, tokens = got.values()
    assert {*range(120), 200, 201} <= set(kept) and not set(range(500, 620)) & set(kept)
    assert {*range(120), 201} <= set(single) and 200 not in single
    assert set(range(120)) <= set(clean) and 201 not in clean
    assert set(mixed) <= set(clean) and len(mixed) <= 3 * len(clean)
    assert sorted(tokens, key=str) == sorted(mixed, key=str)


def test_no_documents(spark, folder):
    assert set(map(len, run_stages(spark, spark.createDataFrame([], SCHEMA), folder).values())) == {0}

"""Removing passages that an earlier document already has, by windows of three lines.

A line ends at a line break or after a sentence. Every three consecutive lines make a
window; windows overlap, so a repeated passage of any length is a run of repeated windows.
All lines inside a window that an earlier document has, or that the document itself had
further up, are removed. A text of fewer lines is one window, so whole copies of it go too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosslift.llm.hashing import BASE
from crosslift.llm.tables import stored

LINE_END = re.compile(rb"\n|(?<=[.!?]) ")
WINDOW = 3


def split_lines(text: bytes) -> tuple[list[bytes], list[bytes]]:
    """The lines, each with what ends it left out, and those ends."""
    ends = LINE_END.findall(text)
    return LINE_END.split(text), [*ends, b""]


def window_hashes(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash per window of non-blank lines, and the places of those lines."""
    places = np.array([i for i, line in enumerate(lines) if line.strip()], np.int64)
    hashes = np.array([xxhash.xxh64_intdigest(lines[i].strip()) for i in places], np.uint64)
    size = min(WINDOW, len(hashes))
    n = len(hashes) - size + 1 if size else 0
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = (out ^ (out >> np.uint64(31))) * np.uint64(BASE) + hashes[i : n + i]
    return out.view(np.int64), places


def without_windows(text: bytes, earlier: set[int]) -> tuple[bytes, int, int]:
    """The text without lines covered by windows in `earlier` or seen further up; lines before, and removed."""
    lines, ends = split_lines(text)
    hashes, places = window_hashes(lines)
    covered = np.zeros(len(lines), bool)
    seen: set[int] = set()
    for i, h in enumerate(hashes.tolist()):
        if h in earlier or h in seen:
            covered[places[i : i + WINDOW]] = True
        seen.add(h)
    if not covered.any():
        return text, len(places), 0
    return b"".join(a + b for a, b, gone in zip(lines, ends, covered, strict=True) if not gone), len(places), int(covered.sum())


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every document without the passages that repeat.

    `docs` needs doc_id and text; other columns are ignored. Of documents that share a
    window, the one with the smallest doc_id keeps it; a null doc_id counts as the largest,
    and rows that share a doc_id do not affect each other. Returns doc_id, text, n_lines
    (non-blank lines before) and n_removed. A null text stays null.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(window_hashes(split_lines(x.as_py() or b"")[0])[0]) for x in batch.column(1)]
            owner = np.repeat(np.arange(len(found)), [len(x) for x in found])
            hashes = np.concatenate([np.zeros(0, np.int64), *found])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(hashes)], ["doc_id", "window"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = texts.schema["doc_id"]
    every = stored(texts.mapInArrow(windows, T.StructType([kind, T.StructField("window", T.LongType())])), "line-windows")
    repeated = every.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1 and first_id is not null")
    repeated = stored(repeated.select("window", "first_id"), "line-repeated")
    later = every.join(repeated, "window").where("doc_id is null or doc_id > first_id")
    later = stored(later.groupBy(F.col("doc_id").alias("later_id")).agg(F.collect_set("window").alias("windows")), "line-later")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(None, 0, 0) if t is None else without_windows(t, set(w or ())) for t, w in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            columns = [pa.array([r[0] for r in rows], pa.binary()).cast(pa.string()), *(pa.array([r[i] for r in rows], pa.int64()) for i in (1, 2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "text", "n_lines", "n_removed"])

    schema = T.StructType([kind, T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_removed", T.LongType())])
    both = texts.join(later, texts["doc_id"].eqNullSafe(later["later_id"]), "left").select("doc_id", "text", "windows")
    return both.mapInArrow(clean, schema)

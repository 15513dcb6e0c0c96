"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints differ in at most d bits (d even) exactly when some value lies within d/2
bits of both. So every fingerprint stands for all its variants within d/2 bits, and
fingerprints that share a variant are linked; no pair further apart than d can share one.

The variants are never written out as rows. A variant belongs to the bucket given by
XOR-folding its bits, and since folding is linear, the few buckets that a fingerprint's
variants fall into follow from the fingerprint alone: it is sent once to each of those, and
the bucket's task unfolds exactly the variants that belong there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosslift.llm.components import local_roots, smallest_members
from crosslift.llm.tables import stored

BITS = 64
VARIANTS_PER_BUCKET = 4_000_000  # what one task sorts at a time, about 100 MB
HASH_SEED = 42


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or b"").lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1 :].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), ">u8", n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, 65_535):
        ones += np.unpackbits(hashes[i : i + 65_535].view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.uint16)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id_column, fingerprint) per row of `docs`; the fingerprint is a long holding 64 bits."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(x.as_py(), shingle) for x in batch.column(1)]
            marks = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), marks], [id_column, "fingerprint"])

    kind = docs.schema[id_column].dataType
    schema = T.StructType([T.StructField(id_column, kind), T.StructField("fingerprint", T.LongType())])
    return docs.select(id_column, F.col(text_column).cast("binary")).mapInArrow(scan, schema)


def _fold(x: np.ndarray, width: int) -> np.ndarray:
    out = x.copy()
    for shift in range(width, BITS, width):
        out ^= x >> np.uint64(shift)
    return out & np.uint64((1 << width) - 1)


def _ball(radius: int) -> np.ndarray:
    """All 64-bit values with at most `radius` bits set."""
    return np.array([sum(1 << i for i in c) for r in range(radius + 1) for c in combinations(range(BITS), r)], np.uint64)


def shared_variants(marks: np.ndarray, bucket: int, width: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the distinct fingerprints `marks` that share a variant in this bucket.

    Each linked fingerprint is paired with the representative of its group within the
    bucket, so a dense group gives a row per member and not one per pair.
    """
    flips = _ball(radius)
    flips_at, marks_at = _fold(flips, width), _fold(marks, width) ^ np.uint64(bucket)
    variants, owners = [], []
    for offset in np.unique(marks_at):
        own, flip = np.flatnonzero(marks_at == offset), flips[flips_at == offset]
        variants.append((marks[own][:, None] ^ flip[None, :]).ravel())
        owners.append(np.repeat(own.astype(np.int32), len(flip)))
    values, owner = np.concatenate(variants), np.concatenate(owners)
    ordered = np.sort(values)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    seen = np.zeros(1 << 22, bool)  # a first, coarse test for the values that occur twice
    seen[(twice * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)] = True
    likely = seen[(values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)]
    values, owner = values[likely], owner[likely]
    by = np.argsort(values, kind="stable")
    values, owner = values[by], owner[by]
    same = values[1:] == values[:-1]
    a, b = owner[:-1][same], owner[1:][same]
    near = np.bitwise_count(marks[a] ^ marks[b]) <= 2 * radius
    root = local_roots(len(marks), a[near], b[near])
    linked = np.flatnonzero(root != np.arange(len(marks)))
    return marks[linked], marks[root[linked]]


def near_fingerprints(marks: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links (a, b) that connect all fingerprints of `marks` within `max_distance` bits.

    `marks` has one column, fingerprint, of distinct longs. Following the links reaches
    exactly what following all pairs within the distance would.
    """
    if max_distance % 2 or not 0 <= max_distance <= 8:
        raise ValueError("max_distance must be 0, 2, 4, 6 or 8: both halves of it are whole bits")
    radius = max_distance // 2
    total = marks.count() * len(_ball(radius))
    width = max(7, math.ceil(math.log2(max(1, total) / VARIANTS_PER_BUCKET)))
    offsets = np.unique(_fold(_ball(radius), width)).tolist()
    folded = F.col("fingerprint")
    for shift in range(width, BITS, width):
        folded = folded.bitwiseXOR(F.shiftrightunsigned("fingerprint", shift))
    home = folded.bitwiseAND(F.lit((1 << width) - 1))
    sent = marks.select("fingerprint", home.alias("home"), F.explode(F.lit(offsets)).alias("offset"))

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
        a, b = shared_variants(own, int(key[0]), width, radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    sent = sent.select(F.col("home").bitwiseXOR(F.col("offset").cast("long")).alias("bucket"), "fingerprint")
    return sent.groupBy("bucket").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Fingerprint and group of near copies per document.

    `docs` needs doc_id and text; other columns are ignored. Returns doc_id, fingerprint (16
    lowercase hex digits) and component_id, the smallest doc_id reachable over links of at
    most `max_distance` differing bits, the document's own included. A null or empty text
    has no words: its fingerprint is zero, and such documents link with each other. Rows
    that repeat a doc_id each get a row; a null doc_id is never the smallest unless its
    group has no other.
    """
    marked = stored(fingerprints(docs, shingle), "simhash-fingerprints")
    classes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-classes")
    links = near_fingerprints(classes.select("fingerprint"), max_distance)
    named = smallest_members(classes.withColumnRenamed("fingerprint", "node"), links, "simhash").withColumnRenamed("node", "fingerprint")
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.join(named, "fingerprint").select("doc_id", hexed.alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """The rows of `docs` with only the smallest doc_id of each group of near copies; rows that share a doc_id stay or go together."""
    groups = near_duplicates(docs, shingle, max_distance)
    first = F.max(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("first")
    copies = stored(groups.groupBy(F.col("doc_id").alias("_copy_id")).agg(first).where("not first").select("_copy_id"), "simhash-copies")
    return docs.join(copies, docs["doc_id"].eqNullSafe(copies["_copy_id"]), "left_anti")

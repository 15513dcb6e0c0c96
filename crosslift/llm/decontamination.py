"""Finding benchmark passages in training documents with suffix arrays.

The training text is handled in shards of a few megabytes. In each, the word positions from
which a benchmark passage could start are sorted by the words that follow them, which makes
a sparse suffix array, and every suffix of every benchmark item is looked up in it by binary
search. Matches of at least `window` words are joined into the longest verbatim ones.

Words are compared by 64-bit hashes, computed for a whole shard at once. Both the hashes
and the array exist only inside a task; the benchmark's suffixes are sent to the tasks in
blocks of bounded size.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosslift.llm.hashing import BASE, stretch_hashes
from crosslift.llm.tables import stored

SHARD_BYTES = 4_000_000
BENCHMARK_BLOCK_BYTES = 16_000_000  # text of the benchmark items that tasks hold at a time

# Bytes that belong to words (digits, letters and all of non-ASCII), A-Z in lower case; 0 for the rest.
WORD_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint64)
COARSE_BITS = 20


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word of `text`."""
    codes = WORD_BYTES[np.frombuffer(text, np.uint8)]
    inside = np.concatenate(([False], codes != 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return stretch_hashes(codes, starts, ends), starts


def _coarse(x: np.ndarray) -> np.ndarray:
    return (x * np.uint64(BASE)) >> np.uint64(64 - COARSE_BITS)


class Members:
    """Positions of values in a sorted set; a small table rules most values out first."""

    def __init__(self, values: np.ndarray):
        self.values = np.unique(values)
        self.maybe = np.zeros(1 << COARSE_BITS, bool)
        self.maybe[_coarse(self.values)] = True

    def find(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes into x of the members found there, and their positions in the set."""
        at = np.flatnonzero(self.maybe[_coarse(x)])
        place = np.searchsorted(self.values, x[at])
        place[place == len(self.values)] = 0
        found = self.values[place] == x[at] if len(self.values) else np.zeros(len(at), bool)
        return at[found], place[found]


def _as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word codes as byte strings that sort like the rows."""
    return np.ascontiguousarray(rows.astype(">u4")).view(np.dtype((np.void, 4 * rows.shape[1]))).ravel()


class BenchmarkSuffixes:
    """The suffixes of benchmark items, cut to `window` words, ready to be looked up.

    An item of fewer words than the window counts as one window of its own length.
    """

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.window = window
        hashed = [(name, word_hashes(text)[0]) for name, text in items]
        self.words = Members(np.concatenate([h for _, h in hashed] or [np.zeros(0, np.uint64)]))
        owners: dict[tuple[int, ...], dict[str, set[int]]] = defaultdict(lambda: defaultdict(set))
        for name, hashes in hashed:
            codes = (np.searchsorted(self.words.values, hashes) + 1).tolist()
            for i in range(max(len(codes) - window, 0) + 1 if codes else 0):
                owners[tuple(codes[i : i + window])][name].add(i)
        self.suffixes = sorted(owners)
        self.owners = [sorted(owners[s].items()) for s in self.suffixes]  # items, and where the suffix stands in each
        self.lengths = np.array([len(s) for s in self.suffixes], np.int64)
        low, high = np.zeros((2, len(self.suffixes), window), np.int64)
        high += 0xFFFFFFFF
        for i, s in enumerate(self.suffixes):
            low[i, : len(s)] = high[i, : len(s)] = s
        self.low, self.high = _as_keys(low), _as_keys(high)
        self.alone = np.unique([s[0] for s in self.suffixes if len(s) == 1]).astype(np.int64)
        self.pairs = Members(np.array([s[0] << 32 | s[1] for s in self.suffixes if len(s) > 1], np.uint64))

    def matches(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, suffix) of each occurrence in `codes`, which hold 0 for words the benchmark lacks."""
        padded = np.concatenate((codes, np.zeros(self.window, np.int64)))
        known = np.flatnonzero(codes)
        first, second = padded[known], padded[known + 1]
        starts = known[self.pairs.find((first << 32 | second).astype(np.uint64))[0]]
        if len(self.alone):
            starts = np.union1d(starts, known[np.isin(first, self.alone)])
        suffix_keys = _as_keys(padded[starts[:, None] + np.arange(self.window)])
        order = np.argsort(suffix_keys, kind="stable")  # the shard's suffix array
        suffix_keys, starts = suffix_keys[order], starts[order]
        a, b = np.searchsorted(suffix_keys, self.low, "left"), np.searchsorted(suffix_keys, self.high, "right")
        n = b - a
        which = np.repeat(np.arange(len(n)), n)
        return starts[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(a, n)], which


def _shards(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in runs of about SHARD_BYTES, each with the index of its first."""
    begin, size, parts = 0, 0, []
    for i, text in enumerate(texts):
        parts.append(text.as_py() or b"")
        size += len(parts[-1])
        if size >= SHARD_BYTES or i == len(texts) - 1:
            yield begin, parts
            begin, size, parts = i + 1, 0, []


def shard_matches(texts: list[bytes], suffixes: BenchmarkSuffixes) -> tuple[list[int], dict[int, list[tuple[str, int, int]]]]:
    """Words per text, and for texts with matches their (item, first word, words), longest stretches only."""
    hashes, starts = word_hashes(b"\n".join(texts))
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    first = np.searchsorted(starts, offsets)
    # A 0 before each text's first code keeps matches from running over into the next text.
    first_code = first[:-1] + np.arange(1, len(texts) + 1)
    at, place = suffixes.words.find(hashes)
    codes = np.zeros(len(hashes) + len(texts) + 1, np.int64)
    codes[at + np.searchsorted(first[:-1], at, "right")] = place + 1
    position, which = suffixes.matches(codes)
    owner = np.searchsorted(first_code, position, "right") - 1
    found: dict[int, list[tuple[str, int, int]]] = defaultdict(list)
    # Of the stretch being joined: its first word, the start of its last suffix, its end, and how far ahead of the text it may stand in the item.
    last: dict[tuple[int, str], tuple[int, int, int, set[int]]] = {}
    for i in np.argsort(position, kind="stable").tolist():
        text, begin = int(owner[i]), int(position[i] - first_code[owner[i]])
        end = begin + int(suffixes.lengths[which[i]])
        for item, places in suffixes.owners[which[i]]:
            since, before, until, ahead = last.get((text, item), (0, -2, 0, set()))
            goes_on = {a for a in ahead if a + begin in places} if begin == before + 1 else set()
            if not goes_on:
                if until:
                    found[text].append((item, since, until - since))
                since, goes_on = begin, {p - begin for p in places}
            last[text, item] = since, begin, end, goes_on
    for (text, item), (since, _, until, _) in last.items():
        found[text].append((item, since, until - since))
    return np.diff(first).tolist(), found


MATCHES = T.ArrayType(T.StructType([T.StructField("item_id", T.StringType()), T.StructField("word", T.LongType()), T.StructField("n_words", T.LongType())]))


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark's items in blocks of bounded size, each read when it is needed."""
    block, size = [], 0
    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("binary")).toLocalIterator():
        block.append((row[0], bytes(row[1] or b"")))
        size += len(block[-1][1])
        if size >= BENCHMARK_BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The longest verbatim benchmark passages in every document.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower case. A passage
    has at least `window` words, or is a whole item that is shorter. `docs` needs doc_id and
    text, `benchmark` item_id and text; other columns are ignored, a null item_id counts as
    an empty one. Returns doc_id, n_words and matches, an array of (item_id, word, n_words).
    A null text has no words. Rows that repeat a doc_id each get a row.
    """
    columns = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.monotonically_increasing_id().alias("row"))
    schema = T.StructType([columns.schema["doc_id"], T.StructField("row", T.LongType()), T.StructField("n_words", T.LongType()), T.StructField("matches", MATCHES)])

    def against(block: list[tuple[str, bytes]]) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast(BenchmarkSuffixes(block, window))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts: list[int] = []
                matches: list[list[dict]] = []
                for _, texts in _shards(batch.column(1)):
                    n_words, found = shard_matches(texts, sent.value)
                    counts += n_words
                    matches += [[dict(zip(("item_id", "word", "n_words"), m, strict=True)) for m in found.get(i, ())] for i in range(len(texts))]
                kind = pa.list_(pa.struct([("item_id", pa.string()), ("word", pa.int64()), ("n_words", pa.int64())]))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64()), pa.array(matches, kind)], schema.names)

        return columns.mapInArrow(scan, schema)

    scans = [against(block) for block in _blocks(benchmark)] or [against([])]
    if len(scans) == 1:
        return scans[0].drop("row")
    every = scans[0]
    for scan in scans[1:]:
        every = every.union(scan)
    joined = every.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))
    return joined.drop("row")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: how many of its words lie in benchmark passages, and of which items.

    Takes what `benchmark_matches` takes. Returns doc_id, n_words, n_hit (words inside any
    passage), n_items, items_sha256 (hash of the item ids, sorted as strings and joined by
    commas), contaminated (n_hit > 0) and matches.
    """
    found = benchmark_matches(docs, benchmark, window)
    items = F.array_sort(F.array_distinct("matches.item_id"))
    zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit"))

    def add(so_far, m):
        end = F.greatest(so_far["end"], m["word"] + m["n_words"])
        return F.struct(end.alias("end"), (so_far["hit"] + end - F.greatest(so_far["end"], F.least(m["word"], end))).alias("hit"))

    in_order = F.array_sort(F.transform("matches", lambda m: F.struct(m["word"].alias("word"), m["n_words"].alias("n_words"))))
    hit = F.aggregate(in_order, zero, add, lambda x: x["hit"])
    counted = found.select("doc_id", "n_words", hit.alias("n_hit"), items.alias("items"), "matches")
    return counted.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "matches",
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of `docs` whose text holds no benchmark passage; a null doc_id is kept only if no null one is affected."""
    bad = contamination(docs, benchmark, window).where("contaminated").select(F.col("doc_id").alias("_bad_id")).distinct()
    # Stored, its size is known, so that the texts are shuffled only where very many go.
    bad = stored(bad, "benchmark-affected")
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["_bad_id"]), "left_anti")

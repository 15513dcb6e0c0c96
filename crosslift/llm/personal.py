"""Finding personal data, and the words that give it away.

Patterns find e-mail and IP addresses, card and phone numbers. Each such value is a protected
entity, and the words of the documents that mention it are compared with the whole corpus: a
word that hardly ever occurs elsewhere tells a reader which entity is meant. The measure is
pointwise mutual information as a share of all the information that naming the entity would
give. A word above the threshold counts as personal data wherever it occurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosslift.llm.decontamination import word_hashes
from crosslift.llm.spans import Span
from crosslift.llm.tables import stored

KINDS = ("email", "ip", "card", "phone", "term")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NON_DIGITS = re.compile(r"[^0-9]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CELLS = 1 << 22


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        m = DOMAIN.match(text, at + 1) if start < at else None
        if m:
            yield start, m.end()
            done = m.end()
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Matches of the four patterns, in order of KINDS, then of start."""
    found: list[Span] = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        parts = m[0].split(".")
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = NON_DIGITS.sub("", m[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(NON_DIGITS.sub("", m[0])) <= 15]
    return found


def _entity_hashes(text: str, spans: list[Span]) -> list[int]:
    """A hash for each different value among the spans, however it is written."""
    values = {kind + (text[a:b].lower() if kind == "email" else NON_DIGITS.sub("x" if kind == "ip" else "", text[a:b])) for kind, a, b in spans}
    return [xxhash.xxh64_intdigest(v) - (1 << 63) for v in sorted(values)]


def _mentions(docs: DataFrame) -> DataFrame:
    """(entities, text) of the documents that mention any, stored."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.as_py() or "" for x in batch.column(0)]
            found = [(_entity_hashes(t, s), t) for t in texts if (s := base_spans(t))]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.list_(pa.int64())), pa.array([f[1] for f in found], pa.string())], ["entities", "text"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(scan, "entities array<long>, text string")
    return stored(found.withColumn("row", F.monotonically_increasing_id()), "personal-mentions")


def _outside_words(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """Where the words of a text stand that touch no span."""
    taken = np.zeros(len(text) + 1, bool)
    for _, a, b in spans:
        taken[a:b] = True
    return [m.span() for m in WORD.finditer(text) if not taken[m.start() : m.end()].any()]


def words_told(mentions: DataFrame) -> DataFrame:
    """(row, word, n, and the least and greatest word `before` and `after` it) for each document's different words; words are hashes."""
    names = ["row", "word", "n", "before_min", "before_max", "after_min", "after_max"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                places = _outside_words(text, base_spans(text))
                if not places:
                    continue
                hashes = word_hashes(" ".join(text[a:b] for a, b in places).encode())[0].view(np.int64)
                order = np.argsort(hashes, kind="stable")
                words, first, n = np.unique(hashes[order], return_index=True, return_counts=True)
                columns = [np.full(len(words), row), words, n]
                for beside in (np.append(0, hashes[:-1]), np.append(hashes[1:], 0)):
                    columns += [ends.reduceat(beside[order], first) for ends in (np.minimum, np.maximum)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return mentions.select("row", "text").mapInArrow(scan, ", ".join(f"{n} long" for n in names))


def _cells(words: DataFrame) -> Broadcast:
    """A table of fixed size that tells of most word hashes that they are not in `words`."""
    cell = F.pmod("word", F.lit(CELLS)).cast("int")
    wanted = np.zeros(CELLS, bool)  # at most CELLS numbers come to the driver
    wanted[words.select(cell.alias("cell")).distinct().toPandas()["cell"].to_numpy(np.int64)] = True
    return words.sparkSession.sparkContext.broadcast(np.packbits(wanted))


def _in_cells(hashes: np.ndarray, cells: np.ndarray) -> np.ndarray:
    at = (hashes & np.uint64(CELLS - 1)).astype(np.int64)
    return (cells[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)


def word_counts(docs: DataFrame, words: DataFrame) -> DataFrame:
    """How often each word hash in `words` occurs in all of `docs`: (word, n); and all words under a null word.

    Few other words are counted too, which are harmless.
    """
    sent = _cells(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, texts, size = 0, [], 0
            for i, text in enumerate(batch.column(0)):
                texts.append(text.as_py() or b"")
                size += len(texts[-1])
                if size >= 4_000_000 or i == batch.num_rows - 1:
                    hashes = word_hashes(b"\n".join(texts))[0]
                    total += len(hashes)
                    found, n = np.unique(hashes[_in_cells(hashes, sent.value)].view(np.int64), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["word", "n"])
                    texts, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([total], pa.int64())], ["word", "n"])

    return docs.select(F.col("text").cast("binary")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def revealing_words(docs: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Hashes of the words that give some entity away, in the column word.

    A word needs two different words before and after it in the entity's documents, so that
    a chance meeting, or copies of one document, prove nothing. Entities of a single document
    therefore need no look at its words.
    """
    mentions = _mentions(docs)
    entities = mentions.select("row", F.explode("entities").alias("entity"))
    texts = mentions.select("row", F.xxhash64("text").alias("content"))
    often = entities.join(texts, "row").groupBy("entity").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a <> b")
    shared = stored(entities.join(often.select("entity"), "entity"), "personal-shared")
    words = stored(words_told(mentions.join(shared.select("row").distinct(), "row", "left_semi")), "personal-words")
    ends = [end(f"{side}_{name}").alias(f"{side}_{name}") for side in ("before", "after") for name, end in (("min", F.min), ("max", F.max))]
    pairs = stored(words.join(shared, "row").groupBy("entity", "word").agg(F.sum("n").alias("together"), *ends), "personal-pairs")
    around = pairs.groupBy("entity").agg(F.sum("together").alias("n_entity"))

    def tells(n_word: str, total: float) -> Column:
        """Whether log(p(both) / p(entity) p(word)) reaches its share of -log p(entity)."""
        common = F.greatest(F.col(n_word), F.col("together")) / F.col("together")
        return F.log(common) <= (1 - threshold) * F.log(F.greatest(F.lit(total) / F.col("n_entity"), F.lit(1.0)))

    # A word that these documents alone have too often needs no counting elsewhere.
    most_words = float((docs.agg(F.sum(F.length("text"))).first()[0] or 0) + 1)
    least = words.groupBy("word").agg(F.sum("n").alias("n_told"))
    pairs = pairs.where("before_min <> before_max and after_min <> after_max").join(around, "entity").join(least, "word").where(tells("n_told", most_words))
    pairs = stored(pairs.select("word", "together", "n_entity"), "personal-candidates")
    counts = stored(word_counts(docs, pairs.select("word")), "personal-counts")
    total = float((counts.where("word is null").agg(F.sum("n")).first()[0] or 0) + 1)
    return pairs.join(counts.withColumnRenamed("n", "n_word"), "word").where(tells("n_word", total)).select("word").distinct()


SPANS = "array<struct<kind:string,start:long,end:long>>"


def _marked(docs: DataFrame, telling: DataFrame, *keep: str) -> DataFrame:
    """`keep` and, per row, the patterns' spans (`base`) and those of the telling words (`terms`)."""
    sent = _cells(telling)
    kinds = [docs.schema[c] for c in keep]
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    likely = pa.list_(pa.struct([("word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, terms = [], []
            for text in batch.column(len(keep)):
                text = text.as_py() or ""
                own = base_spans(text)
                base.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in own])
                hashes = word_hashes(text.encode())[0]
                near = []
                if _in_cells(hashes, sent.value).any():
                    places = _outside_words(text, own)
                    hashes = word_hashes(" ".join(text[a:b] for a, b in places).encode())[0]
                    found = np.flatnonzero(_in_cells(hashes, sent.value))
                    near = [{"word": h, "start": places[i][0], "end": places[i][1]} for i, h in zip(found.tolist(), hashes[found].view(np.int64).tolist(), strict=True)]
                terms.append(near)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(base, spans), pa.array(terms, likely)], [*keep, "base", "likely"])

    schema = T.StructType([*kinds, *T.StructType.fromDDL(f"base {SPANS}, likely array<struct<word:long,start:long,end:long>>").fields])
    found = docs.select(*keep, F.col("text").cast("string").alias("_text")).mapInArrow(scan, schema)
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "personal-spans")
    terms = found.select("row", F.inline("likely")).join(telling, "word").groupBy(F.col("row").alias("term_row"))
    terms = terms.agg(F.transform(F.array_sort(F.collect_list(F.struct("start", "end"))), lambda x: F.struct(F.lit("term").alias("kind"), x["start"].alias("start"), x["end"].alias("end"))).alias("terms"))
    return found.join(terms, found["row"] == terms["term_row"], "left").select(*keep, "base", F.coalesce("terms", F.array().cast(SPANS)).alias("terms"))


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Personal data in every document.

    `docs` needs doc_id and text; other columns are ignored, and a null text is an empty one.
    Returns per row doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (hash of the patterns'
    spans as kind:start:end, joined by commas) and spans (these and the revealing words, of
    kind term, joined so; words come last). Word statistics cover all documents.
    """
    found = _marked(docs, stored(revealing_words(docs, threshold), "personal-telling"), "doc_id")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(_joined("base").cast("binary"), 256).alias("base_sha256"), _joined(F.concat("base", "terms")).alias("spans"))


def sanitised(text: str, spans: str) -> str:
    """The text with each span replaced by its kind in brackets; revealing words are removed."""
    out, done = [], 0
    for start, end, kind in sorted((int(a), int(b), k) for k, a, b in (s.split(":") for s in spans.split(",") if s)):
        if start >= done:
            out += [text[done:start], "" if kind == "term" else f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def without_personal_data(docs: DataFrame, threshold: float = 0.9) -> DataFrame:
    """(doc_id, text) of every row with personal data generalised or removed, found as by `find_personal_data`."""
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    found = _marked(texts, stored(revealing_words(docs, threshold), "personal-telling"), "doc_id", "text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [sanitised(text, spans) if text and spans else text for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return found.select("doc_id", "text", _joined(F.concat("base", "terms")).alias("spans")).mapInArrow(clean, texts.schema)

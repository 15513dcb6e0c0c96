"""Document quality by co-training.

Two classifiers see different views of a document: its text, and its metadata (source,
language, stated length). Both start from the same labelled documents. In each round, either
labels all unlabelled documents that it is sure about, and the other learns from them. At the
end both are calibrated on labelled documents held back for that, and a document's score is
the calibrated combination of the two.

The classifiers are logistic regressions on a few numbers per document, which are taken from
the text once. A round is one pass over these: each task sums up what its documents
contribute to the next step of Newton's method, so no sample stands for the unlabelled ones.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosslift.llm.tables import stored

GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b"\t\r\x0b\x0c", b".,", b"!?", b"|", b"#$%&*+=~^@", b"<>/\\{}[]()_`", b":;-\"'"]
GROUP_OF = np.zeros((256, len(GROUPS) + 1))
for _i, _group in enumerate(GROUPS):
    GROUP_OF[list(_group), _i] = 1
GROUP_OF[128:, len(GROUPS)] = 1


def text_view(text: bytes | None) -> list[float]:
    """Shares of kinds of characters, word lengths, and how much of the text repeats."""
    text = text or b""
    words = text.split()
    n, n_words = max(1, len(text)), max(1, len(words))
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ GROUP_OF / n
    repeated = sum(a == b for a, b in zip(words, words[1:], strict=False)) / n_words
    packed = len(zlib.compress(text, 1)) / n
    rest = [math.log1p(n), n / n_words / 10, len(set(words)) / n_words, repeated, packed]
    return [*np.sqrt(shares).tolist(), *rest, packed * math.log1p(n), len(set(words)) / n_words * math.log1p(n)]


@dataclass
class Metadata:
    """The metadata view: how good labelled documents of the same source and language are, and the stated length.

    There are never more sources and languages here than labelled documents.
    """

    odds: dict[tuple[str, str | None], list[int]] = field(default_factory=dict)  # (column, value): good and bad ones

    def learn(self, sources: list, langs: list, labels: np.ndarray) -> Metadata:
        for column, values in (("source", sources), ("lang", langs)):
            for value, label in zip(values, labels.tolist(), strict=True):
                self.odds.setdefault((column, value), [0, 0])[label != 1] += 1
        return self

    def view(self, sources: list, langs: list, n_chars: list, own: np.ndarray | None = None) -> np.ndarray:
        """Four numbers per document. `own` are labels that were learned from, and then don't count for their own document."""
        out = np.zeros((len(sources), 4))
        for i, (column, values) in enumerate((("source", sources), ("lang", langs))):
            counts = np.array([self.odds.get((column, v), (0, 0)) for v in values], float).reshape(-1, 2)
            if own is not None:
                counts[np.arange(len(own)), (own != 1).astype(int)] -= 1
            out[:, i] = np.log((counts[:, 0] + 0.5) / (counts[:, 1] + 0.5))
        size = np.log1p(np.maximum(0, np.array([n or 0 for n in n_chars], float)))
        out[:, 2], out[:, 3] = size / 10, (size / 10) ** 2
        return out


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class Logistic:
    """Logistic regression with an L2 penalty, fitted by Newton's method on scaled inputs."""

    penalty: float = 1.0
    mean: np.ndarray = field(default_factory=lambda: np.zeros(0))
    scale: np.ndarray = field(default_factory=lambda: np.ones(0))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 30) -> Logistic:
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-9
        self.weights = np.zeros(x.shape[1] + 1)
        for _ in range(steps):
            if self.step(self.sums(x, y)) < 1e-6:
                break
        return self

    def sums(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """What rows contribute to a step: gradient and second derivatives, one row of a matrix each. Sums of rows add up."""
        z = np.column_stack([(x - self.mean) / self.scale, np.ones(len(x))])
        p = _sigmoid(z @ self.weights)
        return np.vstack([z.T @ (y - p), (z * (p * (1 - p))[:, None]).T @ z])

    def step(self, sums: np.ndarray) -> float:
        """One step of Newton's method; returns its size."""
        ridge = np.full(len(self.weights), self.penalty)
        ridge[-1] = 1e-6
        step = np.linalg.solve(sums[1:] + np.diag(ridge + 1e-9), sums[0] - ridge * self.weights)
        self.weights = self.weights + step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        return float(np.abs(step).max())

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(((x - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1], -15, 15)


@dataclass
class CoTrained:
    """The two views' classifiers and the calibrated combination of them."""

    metadata: Metadata
    models: tuple[Logistic, Logistic]
    both: Logistic = field(default_factory=Logistic)

    def logits(self, views: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        return np.column_stack([m.logit(x) for m, x in zip(self.models, views, strict=True)])

    def views(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Both views of the rows of a batch that has VIEW_COLUMNS."""
        text = batch.column("text_view").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        return text, self.metadata.view(*(batch.column(c).to_pylist() for c in VIEW_COLUMNS[1:]))


VIEW_COLUMNS = ("text_view", "source", "lang", "n_chars")
VIEW_SCHEMA = "text_view array<double>, source string, lang string, n_chars long"


def document_views(docs: DataFrame) -> DataFrame:
    """doc_id and VIEW_COLUMNS of every document, stored."""
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(VIEW_SCHEMA).fields])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([text_view(x.as_py()) for x in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), text, *batch.columns[2:]], schema.names)

    others = [F.col(c).cast(t).alias(c) for c, t in (("source", "string"), ("lang", "string"), ("n_chars", "long"))]
    return stored(docs.select("doc_id", F.col("text").cast("binary"), *others).mapInArrow(look, schema), "quality-views")


def _taught(views: DataFrame, model: CoTrained, sure: float) -> list[tuple[int, np.ndarray]]:
    """For each view: how many documents the other one is sure about, and the sums of these for the next step."""
    sizes = [len(m.weights) for m in model.models]

    def teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(1 + n * (n + 1) for n in sizes))
        for batch in batches:
            if batch.num_rows:
                both = model.views(batch)
                p = _sigmoid(model.logits(both))
                parts = []
                for i, own in enumerate(model.models):
                    other = p[:, 1 - i]
                    told = np.maximum(other, 1 - other) >= sure
                    parts += [[told.sum()], own.sums(both[i][told], np.round(other[told])).ravel()]
                total += np.concatenate(parts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "sum"])

    # A few hundred numbers, whatever the number of documents.
    sums = views.select(*VIEW_COLUMNS).mapInArrow(teach, "place long, sum double").groupBy("place").agg(F.sum("sum").alias("sum"))
    flat = np.zeros(sum(1 + n * (n + 1) for n in sizes))
    for row in sums.collect():
        flat[row["place"]] = row["sum"]
    cut = 1 + sizes[0] * (sizes[0] + 1)
    return [(int(part[0]), part[1:].reshape(-1, n)) for part, n in zip((flat[:cut], flat[cut:]), sizes, strict=True)]


def fit_quality(views: DataFrame, labels: DataFrame, max_labelled: int = 20_000, rounds: int = 5, sure: float = 0.98) -> CoTrained | None:
    """Co-trains on up to `max_labelled` labelled and all other documents.

    `views` come from document_views(); `labels` has doc_id and quality (1 good, 0 bad; null is
    no label). The labelled sample are the documents whose ids hash lowest; every fourth is held
    back for the calibration. In a round a view passes on all labels that are at least `sure`;
    together they weigh as much as the given ones. Returns None when the labels are not of both
    kinds.
    """
    order = F.xxhash64("doc_id", F.lit(7))
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    ids = views.select("doc_id").where("doc_id is not null").distinct()
    chosen = stored(ids.join(known, "doc_id").orderBy(order, "doc_id").limit(max_labelled), "quality-labelled")
    # The sample is bounded, so sending it to all tasks and to the driver is safe.
    seen = views.join(F.broadcast(chosen), "doc_id").select(order.alias("key"), "label", *VIEW_COLUMNS).toPandas()
    seen = seen.sort_values(["key", "label", "n_chars"], ignore_index=True)
    label = seen["label"].to_numpy(float)
    held = np.arange(len(label)) % 4 == 0
    if len(set(label[held])) < 2 or len(set(label[~held])) < 2:
        return None
    text = np.stack(seen["text_view"].to_list())
    others = [[None if x != x else x for x in seen[c]] for c in VIEW_COLUMNS[1:]]
    sources, langs, _ = ([v for v, h in zip(c, held.tolist(), strict=True) if not h] for c in others)
    metadata = Metadata().learn(sources, langs, label[~held])
    meta = metadata.view(*others)
    meta[~held] = metadata.view(*([v for v, h in zip(c, held.tolist(), strict=True) if not h] for c in others), label[~held])
    given = [(x[~held], label[~held]) for x in (text, meta)]
    model = CoTrained(metadata, tuple(Logistic().fit(*rows) for rows in given))
    rest = views.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_anti")
    for _ in range(rounds):
        for own, rows, (n, sums) in zip(model.models, given, _taught(rest, model, sure), strict=True):
            own.step(own.sums(*rows) + (sums * min(1.0, len(rows[1]) / n) if n else 0))
    model.both.fit(model.logits((text[held], meta[held])), label[held])
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, **options) -> DataFrame:
    """Quality of every document.

    `docs` needs doc_id, text, source, lang and n_chars, any of them null; other columns are
    ignored. Takes the options of `fit_quality`. Returns doc_id, score (the probability that
    the document is good) and kept (score at least `threshold`). Without labels of both
    kinds nothing can be learned: every score is 1 and all documents are kept.
    """
    views = document_views(docs)
    model = fit_quality(views, labels, **options)
    schema = T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.ones(batch.num_rows)
            if model is not None and batch.num_rows:
                found = _sigmoid(model.both.logit(model.logits(model.views(batch))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], schema.names)

    return views.mapInArrow(score, schema).withColumn("kept", F.col("score") >= threshold)


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, **options) -> DataFrame:
    """The rows of `docs` that `quality_scores` keeps; rows that share a doc_id stay or go together."""
    scores = quality_scores(docs, labels, threshold, **options)
    bad = scores.groupBy(F.col("doc_id").alias("_scored_id")).agg(F.max("score").alias("_best")).where(F.col("_best") < threshold)
    # Stored, its size is known, so that the texts are shuffled only where very many go.
    bad = stored(bad.select("_scored_id"), "quality-rejected")
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["_scored_id"]), "left_anti")

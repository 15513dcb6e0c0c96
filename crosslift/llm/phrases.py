"""Phrases that stand out, mined from a weighted de Bruijn graph of the corpus.

The graph's edges are the longest phrases that are asked for, weighted by how often they
occur; an edge leads from the node of its first words to the node of its last words. Only
edges are counted in the texts. How often a shorter phrase occurs follows from the flow
through its node: what leaves it over edges, plus the pieces that end there. Paths on which
every node has one way in and one way out are compacted: they are passages whose words
always go on in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosslift.llm.tables import stored
from crosslift.llm.words import marks, numbered_words

PIECE_ENDS = marks(breaks=b".,;:!?\n\x0b\x0c\r", spaces=b" \t")
UNKNOWN_LANGUAGE = "und"
CHUNK_BYTES = 16_000_000  # text whose phrases a task counts at a time, about 500 MB of memory
ROWS_AT_ONCE = 200_000
FLOW_SCHEMA = "lang string, node string, next string, n long"


def _flows(texts: list[bytes], longest: int) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
    """(node, next, n) for the graph of some texts.

    The edges come last; next is null where a piece ends with the node. Nodes shorter than an
    edge's come with their flow already summed, the empty one with the number of words.
    """
    ids, words, breaks = numbered_words(texts, PIECE_ENDS)
    if not len(ids):
        return
    words = words.cast(pa.large_string())
    yield pa.array([""], pa.large_string()), pa.nulls(1, pa.large_string()), np.array([len(ids)])
    size = len(words) + 1
    nodes, node_of = words, ids
    last = len(ids) - 1
    place = np.arange(len(ids))
    for length in range(1, longest):
        at = np.minimum(place + length, last)
        goes_on = (place + length <= last) & (breaks[at] == breaks[place])
        pairs = node_of * size + np.where(goes_on, ids[at] + 1, 0)
        if length < longest - 1:
            n = np.bincount(node_of, minlength=len(nodes))
            yield nodes, pa.nulls(len(nodes), pa.large_string()), n
            # Only places where the piece goes on have a longer phrase.
            place = place[goes_on]
            pairs, node_of = np.unique(pairs[goes_on], return_inverse=True)
            if not len(pairs):
                return
            nodes = pc.binary_join_element_wise(nodes.take(pa.array(pairs // size)), words.take(pa.array(pairs % size - 1)), pa.scalar(" ", pa.large_string()))
        else:
            pairs, n = np.unique(pairs, return_counts=True)
            following = pairs % size - 1
            yield nodes.take(pa.array(pairs // size)), words.take(pa.array(following, mask=following < 0)), n


def graph_flows(docs: DataFrame, longest: int = 3) -> DataFrame:
    """(lang, node, next, n): edges and flows of the phrase graph, summed within each task."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, texts in held.items():
                for node, following, n in _flows(texts, longest):
                    for i in range(0, len(n), ROWS_AT_ONCE):
                        k = len(n[i : i + ROWS_AT_ONCE])
                        columns = [pa.repeat(lang, k), node[i : i + k].cast(pa.string()), following[i : i + k].cast(pa.string()), pa.array(n[i : i + k], pa.int64())]
                        yield pa.RecordBatch.from_arrays(columns, ["lang", "node", "next", "n"])
            held.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py().lower()  # bytes: only A-Z change
                held.setdefault(lang, []).append(text)
                size += len(text)
                if size >= CHUNK_BYTES:
                    yield from counted()
                    size = 0
        yield from counted()

    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text"))
    return texts.where("text is not null").mapInArrow(scan, FLOW_SCHEMA)


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """(lang, phrase, words, n) for all phrases of up to `longest` words that occur `least` times.

    The phrase of no words has the number of all words as n.
    """
    if longest < 2:
        raise ValueError("longest must be 2 or more: an edge needs a node at either end")
    parts = graph_flows(docs, longest).repartition("lang", "node")
    # `ends` makes both sums read the same columns, so that they share one shuffle.
    ends = F.sum(F.when(F.col("next").isNull(), F.col("n")).otherwise(0)).alias("ends")
    through = parts.groupBy("lang", "node").agg(F.sum("n").alias("n"), ends)
    edges = parts.groupBy("lang", "node", "next").agg(F.sum("n").alias("n"))
    found = through.select("lang", "node", F.lit(None).cast("string").alias("next"), "n", "ends")
    found = found.union(edges.select("lang", "node", "next", "n", F.lit(None).cast("long"))).where(F.col("n") >= least)
    graph = stored(found, "phrase-graph").where("ends is not null or next is not null")
    phrase = F.concat_ws(" ", "node", "next")
    words = F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " ")))
    return graph.select("lang", phrase.alias("phrase"), words.alias("words"), "n")


def _part(first: int, n: int) -> F.Column:
    """Words first + 1 to first + n of the column phrase."""
    return F.array_join(F.slice(F.split("phrase", " "), first + 1, n), " ")


def compacted_paths(counts: DataFrame, longest: int = 3) -> DataFrame:
    """(lang, phrase, passage) for the edges of phrase_counts() that lie on a compacted path.

    The passage is the path's text. Every edge learns the path's end by doubling its reach, so
    a path of n edges takes about log2(n) rounds, and only those edges are shuffled.
    """
    edges = counts.where(F.col("words") == longest)
    through = counts.where(F.col("words") == longest - 1).select("lang", F.col("phrase").alias("node"), "n")
    ways_in = edges.select("lang", "phrase", _part(1, longest - 1).alias("node"), "n").join(through, ["lang", "node", "n"])
    ways_out = edges.select("lang", F.col("phrase").alias("following"), _part(0, longest - 1).alias("node"), "n")
    links = stored(ways_in.join(ways_out, ["lang", "node", "n"]).select("lang", "phrase", "following"), "phrase-links")
    ends = links.select("lang", F.col("following").alias("phrase")).join(links, ["lang", "phrase"], "left_anti")
    reach = links.select("lang", "phrase", F.col("following").alias("last"), F.lit(1).cast("long").alias("ahead"))
    reach = stored(reach.union(ends.select("lang", "phrase", "phrase", F.lit(0).cast("long"))), "phrase-paths")
    while True:
        further = reach.select("lang", F.col("phrase").alias("last"), F.col("last").alias("beyond"), F.col("ahead").alias("more"))
        reach = stored(reach.join(further, ["lang", "last"]).select("lang", "phrase", F.col("beyond").alias("last"), (F.col("ahead") + F.col("more")).alias("ahead"), "more"), "phrase-paths")
        if reach.where("more > 0").isEmpty():
            break
        reach = reach.drop("more")
    in_order = F.array_sort(F.collect_list(F.struct((-F.col("ahead")).alias("place"), "phrase")))["phrase"]
    paths = reach.groupBy("lang", "last").agg(in_order.alias("edges"))
    rest = F.transform(F.slice("edges", 2, F.greatest(F.size("edges") - 1, F.lit(0))), lambda x: F.substring_index(x, " ", -1))
    paths = paths.select("lang", "last", F.array_join(F.concat(F.slice("edges", 1, 1), rest), " ").alias("passage"))
    return reach.join(paths, ["lang", "last"]).select("lang", "phrase", "passage")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words stand together far more often than apart.

    `docs` needs lang and text; other columns are ignored. Texts are split at punctuation and
    line ends, and phrases never reach across. A phrase is scored at its weakest cut:
    a * a * 1,000,000 / (l * r), rounded down, where a, l and r count the phrase and the parts
    before and after the cut. One that lies in a longer phrase with at least
    `covered_percent` of its occurrences is left out.

    Returns lang, rank, phrase, a, l, r, n (all words of the language), score and passage, the
    longest text that the phrase always occurs in. A null lang counts as 'und'; null or empty
    texts have no words; ties rank by a, then by the phrase's bytes.
    """
    counts = stored(phrase_counts(docs, longest, least), "phrase-counts")
    candidates = counts.where("words > 1")
    cuts = candidates.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": _part(0, F.col("k")), "rest": _part(F.col("k"), F.col("words") - F.col("k"))})
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    exact = "cast({} as decimal(15, 0))".format
    score = F.expr(f"{exact('a')} * {exact('a')} * cast(1000000 as decimal(7, 0)) div ({exact('l')} * {exact('r')})")
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")

    within = candidates.where("words > 2").select("lang", "phrase", "words", F.col("n").alias("longer"), F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    within = within.select("*", F.explode(F.sequence(F.lit(0), F.col("words") - F.col("size"))).alias("at"))
    within = within.select("lang", _part(F.col("at"), F.col("size")).alias("phrase"), "longer").groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = weakest.join(within, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    first = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    total = counts.where("words = 0").select("lang", "n")
    passages = compacted_paths(counts, longest)
    best = first.join(total, "lang").join(passages, ["lang", "phrase"], "left")
    numbers = [F.col(c).cast("long").alias(c) for c in ("a", "l", "r", "n", "score")]
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", *numbers, F.coalesce("passage", "phrase").alias("passage"))

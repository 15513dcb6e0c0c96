"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of equal length in words. Slot i is given the i-th point of
the golden-ratio sequence, and the source whose share of the unit interval holds that point
fills the slot: every stretch of the sequence then holds each source in nearly its target
share. A source's documents, in shuffled order, are cut into blocks of a slot's length, and
its k-th slot takes its k-th block, starting over when the blocks run out.

Only DataFrame functions are used. Ranks and running totals are computed in two levels,
within bounded pieces and over the pieces' totals, so no source is ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crosslift.llm.tables import stored

GRID = 1 << 31
GOLDEN_STEP = 1_327_217_885  # GRID divided by the golden ratio, to the nearest odd number
SLOTS_PER_CHUNK = 1 << 14
PARTS_PER_SOURCE = 256


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Words the mix should take from each source.

    `sizes` has source and size. The weights go round the sources in code-point order, null
    last. A target stops at `max_repeats` times its source's size, and what lies above is
    shared among the others by weight until no target is above. Returns source, place
    (0, 1, ... in that order), source_size and target.
    """
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    each = each.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    turn = F.col("place") % len(weights)
    each = each.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    each = each.withColumn("most", F.col("source_size") * float(max_repeats)).withColumn("full_at", F.col("most") / F.col("weight"))
    # If exactly the sources that fill up before this one are full, the others get this much per unit of weight.
    by_fill = Window.orderBy("full_at", "place")
    before = F.coalesce(F.sum("most").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    each = each.withColumn("level", (F.sum("source_size").over(everything) - before) / open_weight)
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    target = F.least("most", F.coalesce(level, F.lit(0.0)) * F.col("weight"))
    return each.select("source", "place", "source_size", target.alias("target"))


def _before(value: str, part: str) -> Column:
    """Sum of `value` over the parts of the same place that come before this one."""
    w = Window.partitionBy("place").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(w), F.lit(0)).alias("before")


def _laid_out(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Each document with the word position `start` at which it begins in its source's shuffled order."""
    keyed = sizes.withColumn("shuffle", F.xxhash64("doc_id", F.lit(seed)))
    keyed = keyed.withColumn("part", F.pmod(F.shiftright("shuffle", 40), F.lit(PARTS_PER_SOURCE)))
    same = keyed["source"].eqNullSafe(targets["source"])
    keyed = stored(keyed.join(targets, same).drop(targets["source"]), "mix-keyed")
    parts = keyed.groupBy("place", "part").agg(F.sum("size").alias("words")).select("place", "part", _before("words", "part"))
    within = Window.partitionBy("place", "part").orderBy("shuffle", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(parts, ["place", "part"]).withColumn("start", F.col("before") + F.col("within"))
    return stored(placed.select("doc_id", "source", "size", "place", "source_size", "target", "start"), "mix-placed")


def _schedule(targets: DataFrame, block_words: int, max_repeats: int) -> DataFrame:
    """(place, block, takes): how often the schedule takes each block of each source."""
    spark = targets.sparkSession
    blocks = F.ceil(F.col("source_size") / block_words)
    shares = targets.where("target > 0").select("place", blocks.alias("blocks"), (F.col("target") * blocks / F.col("source_size")).alias("slots"))
    total = shares.agg(F.sum("slots"), F.count("*")).first()
    n_slots, n_sources = round(total[0] or 0), total[1]
    cells = 1 << max(10, min(30, (4 * n_sources).bit_length()))
    upto = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edge = F.round(F.sum("slots").over(upto) / (total[0] or 1.0) * GRID).cast("long")
    spans = shares.withColumn("end", edge)
    spans = spans.withColumn("begin", F.coalesce(F.lag("end").over(Window.orderBy("place")), F.lit(0))).where("begin < end")
    width = GRID // cells
    first, last = F.floor(F.col("begin") / width), F.floor((F.col("end") - 1) / width)
    spans = spans.withColumn("cell", F.explode(F.sequence(first, last)))
    points = spark.range(n_slots).withColumn("point", F.pmod(F.pmod("id", F.lit(GRID)) * GOLDEN_STEP, F.lit(GRID)))
    points = points.withColumn("cell", F.floor(F.col("point") / width))
    slots = points.join(spans, "cell").where("begin <= point and point < end")
    slots = stored(slots.select("place", "blocks", "id", F.floor(F.col("id") / SLOTS_PER_CHUNK).alias("chunk")), "mix-slots")
    chunks = slots.groupBy("place", "chunk").agg(F.count("*").alias("n")).select("place", "chunk", _before("n", "chunk"))
    within = F.row_number().over(Window.partitionBy("place", "chunk").orderBy("id")) - 1
    ranked = slots.withColumn("within", within).join(chunks, ["place", "chunk"]).withColumn("rank", F.col("before") + F.col("within"))
    ranked = ranked.where(F.col("rank") < F.col("blocks") * max_repeats)
    return ranked.groupBy("place", (F.col("rank") % F.col("blocks")).alias("block")).agg(F.count("*").alias("takes"))


def mix(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3, block_words: int = 64, seed: int = 42) -> DataFrame:
    """How many words the mix takes of each document.

    `docs` needs doc_id, source and text; other columns are ignored. Returns doc_id, source,
    size (words of the text, 0 for null), source_size, target (see `source_targets`) and
    taken, repeats counted. No document is taken more than `max_repeats` times. The result
    depends only on the rows and the arguments. Documents without words take part with
    nothing taken; an empty table gives no rows; rows that repeat a doc_id each get a row.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = stored(source_targets(sizes, weights, max_repeats), "mix-targets")
    placed = _laid_out(sizes, targets, seed)
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = placed.where("size > 0").select("place", "start", "size", F.explode(F.sequence(first, last)).alias("block"))
    begin = F.greatest("start", F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    pieces = pieces.select("place", "start", "block", (end - begin).alias("words"))
    taken = pieces.join(_schedule(targets, block_words, max_repeats), ["place", "block"])
    taken = taken.groupBy("place", "start").agg(F.sum(F.col("words") * F.col("takes")).alias("taken"))
    # A document without words begins where the next one does, and takes nothing.
    n = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long")
    return placed.join(taken, ["place", "start"], "left").select("doc_id", "source", "size", "source_size", "target", n.alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it, to the nearest whole copy.

    Takes the options of `mix` and returns the columns of `docs`.
    """
    columns = docs.columns
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    plan = mix(docs, **options).select(F.col("doc_id").alias("_mix_id"), copies.alias("_mix_copies")).where("_mix_copies > 0")
    plan = plan.groupBy("_mix_id").agg(F.max("_mix_copies").alias("_mix_copies"))
    both = docs.join(plan, docs["doc_id"].eqNullSafe(plan["_mix_id"]))
    return both.withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), "_mix_copies"))).select(*columns)

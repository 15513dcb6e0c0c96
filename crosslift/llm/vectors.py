"""Near-duplicate embeddings by Euclidean (p-stable) hashing.

A vector of length 1 is projected on random directions, and each projection is cut into
steps of equal width. Vectors that agree on all the steps of one table share a bucket there,
and the members of a bucket are compared exactly. There are so many tables that a pair at the
least cosine shares a bucket in at least one of them with a probability of 0.999, and closer
pairs more surely still. The more vectors there are, the more projections a table has, so that
a vector meets about as many unrelated ones in a bucket at any size.

A pair is counted in the first table that brings it together, so links are summed up where
they are found and pairs are never written out. Buckets with many members are dealt out as
pairs of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosslift.llm.components import local_roots, smallest_members
from crosslift.llm.hashing import BASE
from crosslift.llm.tables import stored

WIDTH = 2.0
LEAST_PROJECTIONS = 10
CHANCE_MEETINGS = 75  # unrelated vectors that one meets in a table
MISSED = 0.001  # share of pairs at the least cosine that no table brings together
BLOCK_ROWS = 1000
CELL_ROWS = 20_000  # small buckets that one call compares together


def unit(vectors: np.ndarray) -> np.ndarray:
    """The rows at length 1, in double precision."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _agreement(cosine: float) -> float:
    """Probability that two vectors at this cosine fall into the same step of a projection."""
    r = WIDTH / math.sqrt(2 - 2 * cosine)
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


def table_sizes(rows: int, min_cosine: float) -> tuple[int, int]:
    """(tables, projections in each) for so many vectors."""
    needed = math.log(max(1, rows) / CHANCE_MEETINGS) / -math.log(_agreement(0.0))
    projections = max(LEAST_PROJECTIONS, math.ceil(needed))
    return math.ceil(math.log(MISSED) / math.log1p(-(_agreement(min(min_cosine, 0.9999)) ** projections))), projections


def buckets(units: np.ndarray, labels: np.ndarray, tables: int, projections: int) -> np.ndarray:
    """The bucket of every row in every table.

    Vectors and directions are rounded to whole multiples of small powers of two. Their
    products are then exact in any order, so a row's buckets are the same wherever and with
    whatever other rows they are computed.
    """
    rng = np.random.default_rng(42)
    directions = np.round(rng.standard_normal((units.shape[1], tables * projections)) * (1 << 12))
    offsets = np.floor(rng.random(tables * projections) * WIDTH * (1 << 32))
    steps = np.floor((np.round(units * (1 << 20)) @ directions + offsets) / (WIDTH * (1 << 32))).astype(np.int64)
    out = np.broadcast_to(labels.astype(np.int64).view(np.uint64)[:, None] + np.arange(tables, dtype=np.uint64), (len(units), tables)).copy()
    for i in range(projections):
        out = (out ^ (out >> np.uint64(31))) * np.uint64(BASE) + steps[:, i::projections].view(np.uint64)
    return ((out ^ (out >> np.uint64(31))) * np.uint64(BASE)).view(np.int64)


def _unpack(values: pd.Series, kind: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of each length, at length 1, with their positions."""
    sizes = values.str.len().to_numpy(np.int64)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        flat = np.frombuffer(b"".join(values.iloc[at]), kind).astype(np.float64)
        yield at, unit(flat.reshape(len(at), -1))


def _compare(rows: pd.DataFrame, kind: str, min_cosine: float, sizes: tuple[int, int]) -> Iterator[pd.DataFrame]:
    """Links among rows of the same bucket: per linked row its root and its newly found links."""
    for at, units in _unpack(rows["vector"], kind):
        part = rows.iloc[at]
        bucket, table, label = (part[c].to_numpy() for c in ("bucket", "table_no", "label"))
        block, pair = part["block"].to_numpy(), part["other"].to_numpy() != part["block"].to_numpy()
        side = np.maximum(block, part["other"].to_numpy()) * (1 << 20) + np.minimum(block, part["other"].to_numpy())
        order = np.lexsort((side, bucket))
        bucket, side, table, label, block, pair, units = (x[order] for x in (bucket, side, table, label, block, pair, units))
        node, copies = part["node"].to_numpy()[order], part["copies"].to_numpy()[order]
        own = np.zeros((len(node), 0), np.int64)
        found, links_a, links_b = np.zeros(len(node), np.int64), [], []
        i, apart = np.arange(len(node)), 0
        while True:
            apart += 1
            i = i[i + apart < len(node)]
            i = i[(bucket[i] == bucket[i + apart]) & (side[i] == side[i + apart])]
            if not len(i):
                break
            a = i[~pair[i] | (block[i] != block[i + apart])]
            for a in np.array_split(a, len(a) // 100_000 + 1):
                a = a[np.einsum("ij,ij->i", units[a], units[a + apart]) >= min_cosine]
                if len(a):
                    if not own.shape[1]:
                        own = buckets(units, label, *sizes)
                    new = a[(own[a] == own[a + apart]).argmax(axis=1) == table[a]]
                    np.add.at(found, new, copies[new + apart])
                    np.add.at(found, new + apart, copies[new])
                    links_a.append(new)
                    links_b.append(new + apart)
        if links_a:
            a, b = np.concatenate(links_a), np.concatenate(links_b)
            linked = np.union1d(a, b)
            root = local_roots(len(node), a, b)
            yield pd.DataFrame({"a": node[linked], "b": node[root[linked]], "n": found[linked]})


def linked_vectors(vectors: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """Groups of vectors linked by a cosine of at least `min_cosine`, within each label.

    `vectors` needs vec_id (an integer), embedding (an array of floats or doubles) and label;
    other columns are ignored. Returns per row vec_id, n_links (other rows linked with it
    directly), component_id (the smallest vec_id reachable over links, its own included) and
    kept (vec_id = component_id). A row without label, or whose vector is null, empty, all
    zero or holds a null, NaN or infinite component, links with nothing; so do vectors of
    different lengths. Equal vectors are compared once and counted as often as they occur.
    """
    kind = "<f4" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "<f8"
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "label", "embedding", usable.alias("usable"))
    classes = rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "vector-classes")

    n_classes = classes.count()
    sizes = table_sizes(n_classes, min_cosine)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = pd.Series([np.asarray(x, kind).tobytes() for x in batch["embedding"]], dtype=object)
            for at, units in _unpack(packed, kind) if len(packed) else ():
                label = batch["label"].to_numpy()[at]
                each = pd.DataFrame({"node": batch["node"].to_numpy()[at], "label": label, "copies": batch["copies"].to_numpy()[at], "vector": packed.to_numpy()[at]})
                each = each.loc[each.index.repeat(sizes[0])]
                yield each.assign(bucket=buckets(units, label, *sizes).ravel(), table_no=np.tile(np.arange(sizes[0]), len(at)))

    hashed = classes.select("node", F.xxhash64("label").alias("label"), "copies", "embedding")
    placed = hashed.mapInPandas(place, "node long, label long, copies long, vector binary, bucket long, table_no long")
    large = hashed.mapInPandas(place, placed.schema).groupBy("bucket").count().where(F.col("count") > BLOCK_ROWS)
    large = stored(large.select("bucket", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks")), "vector-buckets")
    dealt = placed.join(large, "bucket", "left")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    cells = max(1, n_classes * sizes[0] // CELL_ROWS)
    alone = F.xxhash64("bucket", F.greatest("block", "other"), F.least("block", "other"))
    cell = F.when(F.col("blocks").isNull(), F.pmod("bucket", F.lit(cells))).otherwise(alone)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([pd.DataFrame({"a": [], "b": [], "n": []}, dtype=np.int64), *_compare(group, kind, min_cosine, sizes)])

    found = stored(dealt.withColumn("cell", cell).drop("blocks").groupBy("cell").applyInPandas(compare, "a long, b long, n long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    members = smallest_members(classes, found.select("a", "b"), "vector")
    known = classes.join(members, "node").join(counts, "node", "left")
    known = known.select("label", "embedding", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.lit(True).alias("usable"))
    own = F.coalesce("component_id", "vec_id")
    return rows.join(known, ["label", "embedding", "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"), F.col("vec_id").eqNullSafe(own).alias("kept")
    )

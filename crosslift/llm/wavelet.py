"""Token ids in compressed files that answer questions without being unpacked.

A shard's ids are stored as a wavelet matrix: one plane per bit, the highest first, where
each plane holds that bit of every id in an order in which the plane above has been stably
sorted by its own bit. With the number of ones before every 4096th bit (`ranks`), the token
at a position, the count of an id before a position, and the position of its k-th occurrence
each need one step per plane.

The file format is Parquet, written and read by Spark, with one row per shard: the ids and
sizes of its documents and its planes, all compressed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from crosslift.llm.tokens import Encoder

RANK_STEP = 4096
SHARD_TOKENS = 4_000_000


class WaveletMatrix:
    """A sequence of ids with access, rank and select."""

    def __init__(self, length: int, planes: list[np.ndarray], zeros: list[int], ranks: list[np.ndarray]):
        self.length, self.planes, self.zeros, self.ranks = length, planes, zeros, ranks

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = int(ids.max()).bit_length() if len(ids) else 0
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes, zeros, ranks = [], [], []
        for level in reversed(range(bits)):
            ones = (ids & ids.dtype.type(1 << level)) != 0
            plane = np.packbits(ones, bitorder="little")
            counts = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), RANK_STEP // 8), dtype=np.uint32)
            planes.append(plane)
            ranks.append(np.cumsum(counts, dtype=np.uint32) - counts)
            low = ids[~ones]
            zeros.append(len(low))
            ids = np.concatenate((low, ids[ones]))
        return cls(len(ids), planes, zeros, ranks)

    def _ones(self, level: int, i: int) -> int:
        """Ones among the first i bits of a plane."""
        if i >= self.length:
            return self.length - self.zeros[level]
        step = i // RANK_STEP
        part = self.planes[level][step * RANK_STEP // 8 : i // 8 + 1]
        extra = int(part[-1]) >> (i % 8)
        return int(self.ranks[level][step]) + int(np.bitwise_count(part).sum()) - extra.bit_count()

    def __getitem__(self, i: int) -> int:
        """The id at position i."""
        if not 0 <= i < self.length:
            raise IndexError(i)
        out = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[i // 8]) >> (i % 8) & 1
            ones = self._ones(level, i)
            i = self.zeros[level] + ones if bit else i - ones
            out = out << 1 | bit
        return out

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before position `end` lie below the last plane."""
        if token >> len(self.planes):
            return 0, 0
        begin = 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, begin), self._ones(level, end)
            bit = token >> (len(self.planes) - 1 - level) & 1
            begin, end = (self.zeros[level] + a, self.zeros[level] + b) if bit else (begin - a, end - b)
        return begin, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often the token occurs before position `end`, or at all."""
        begin, end = self._range(token, self.length if end is None else min(end, self.length))
        return end - begin

    def _find(self, level: int, bit: int, k: int) -> int:
        """Position of the k-th (from 0) one or zero of a plane."""
        low, high = 0, self.length
        while high - low > 1:
            middle = (low + high) // 2
            before = self._ones(level, middle)
            low, high = (middle, high) if (before if bit else middle - before) <= k else (low, middle)
        return low

    def select(self, token: int, k: int) -> int:
        """Position of the token's k-th occurrence, counted from 0."""
        begin, end = self._range(token, self.length)
        if not 0 <= k < end - begin:
            raise IndexError(k)
        i = begin + k
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            i = self._find(level, bit, i - self.zeros[level] if bit else i)
        return i

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[level], count=self.length, bitorder="little").view(bool)
            above = np.empty_like(out)
            above[~ones] = out[: self.zeros[level]]
            above[ones] = out[self.zeros[level] :] | out.dtype.type(1 << (len(self.planes) - 1 - level))
            out = above
        return out


PLANES = pa.list_(pa.struct([("zeros", pa.int64()), ("bits", pa.binary()), ("ranks", pa.binary())]))


def _shard_schema(id_type: T.DataType) -> T.StructType:
    plane = T.StructType([T.StructField("zeros", T.LongType()), T.StructField("bits", T.BinaryType()), T.StructField("ranks", T.BinaryType())])
    return T.StructType(
        [
            T.StructField("shard", T.LongType()),
            T.StructField("doc_ids", T.ArrayType(id_type)),
            T.StructField("n_tokens", T.ArrayType(T.LongType())),
            T.StructField("length", T.LongType()),
            T.StructField("planes", T.ArrayType(plane)),
        ]
    )


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encodes whole texts and writes the ids under `path`, in ascending order of doc_id.

    `docs` needs doc_id and text; `tokenizer` is the content of a tokenizer file of the
    `tokenizers` library. Each document's ids are followed by `end_id`; a null text has no
    others. Null doc_ids come first, and rows that repeat a doc_id stand in order of text.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer))
    schema = _shard_schema(docs.schema["doc_id"].dataType)

    def shard(number: int, names: list[pa.Array], ids: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        matrix = WaveletMatrix.of(np.concatenate(ids))
        planes = [{"zeros": z, "bits": p.tobytes(), "ranks": r.astype("<u4").tobytes()} for z, p, r in zip(matrix.zeros, matrix.planes, matrix.ranks, strict=True)]
        row = [[(TaskContext.get().partitionId() << 32) + number], [pa.concat_arrays(names).to_pylist()], [np.concatenate(counts).tolist()], [matrix.length]]
        kinds = [pa.int64(), pa.list_(names[0].type), pa.list_(pa.int64()), pa.int64()]
        columns = [pa.array(x, kind) for x, kind in zip(row, kinds, strict=True)]
        return pa.RecordBatch.from_arrays([*columns, pa.array([planes], PLANES)], schema.names)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, names, ids, counts = 0, 0, [], [], []
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                found, n = encoder.value.encode([x.as_py() or b"" for x in part.column(1)], end_id)
                names.append(part.column(0))
                ids.append(found)
                counts.append(n)
                size += len(found)
                if size >= SHARD_TOKENS:
                    yield shard(number, names, ids, counts)
                    number, size, names, ids, counts = number + 1, 0, [], [], []
        if names:
            yield shard(number, names, ids, counts)

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.mapInArrow(encode, schema)
    shards.write.option("compression", "zstd").option("parquet.block.size", 32 << 20).parquet(path)


def read_matrix(row) -> WaveletMatrix:
    """The wavelet matrix in a row of a token file."""
    planes = row["planes"]
    bits = [np.frombuffer(p["bits"], np.uint8) for p in planes]
    return WaveletMatrix(row["length"], bits, [p["zeros"] for p in planes], [np.frombuffer(p["ranks"], "<u4") for p in planes])


def read_token_files(spark, path: str) -> DataFrame:
    """What the files under `path` hold, per document in file order.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32, the CRC-32
    of its ids as little-endian unsigned 32-bit integers. A folder without documents gives
    no rows.
    """
    shards = spark.read.parquet(path)
    kind = shards.schema["doc_ids"].dataType.elementType
    fields = [("doc_id", kind), ("shard", T.LongType()), ("offset", T.LongType()), ("n_tokens", T.LongType()), ("ids_crc32", T.LongType())]
    schema = T.StructType([T.StructField(*f) for f in fields])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in ("shard", "length", "planes")}
                ids = read_matrix(row).ids()
                names, counts = batch.column("doc_ids")[i].values, np.array(batch.column("n_tokens")[i].as_py(), np.int64)
                ends = np.cumsum(counts)
                sums = [zlib.crc32(ids[b - n : b].astype("<u4")) for b, n in zip(ends.tolist(), counts.tolist(), strict=True)]
                columns = [pa.array([row["shard"]] * len(counts), pa.int64()), pa.array(ends - counts), pa.array(counts), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays([names, *columns], schema.names)

    earlier = F.sum("length").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    bases = shards.select("shard", F.coalesce(earlier, F.lit(0)).alias("base"))
    each = shards.mapInArrow(decode, schema).join(bases, "shard")
    return each.select("doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")

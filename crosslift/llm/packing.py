"""Packing documents into training windows by the sum-of-squares rule.

Documents are placed as they come. Each goes to the window fill level at which it leaves the
smallest sum of squared counts of partly filled windows, so that no level piles up and most
windows meet a document that fills them exactly. All that the rule needs is the number of
open windows at each level. A partition is packed by its own task, without a shuffle.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosslift.llm.words import marks, numbered_words

ENCODED_BYTES = 4_000_000  # text encoded at a time
OPEN_TOKENS = 8_000_000  # tokens in open windows before a task closes them all
WORDS_KNOWN = 1_000_000  # distinct words whose ids a worker remembers, about 150 MB
WORDS_AT_ONCE = 200
PIECES_AT_ONCE = 4_000
FAR = np.iinfo(np.int64).max
WHITE_SPACE = marks(breaks=b"", spaces=b" \t\n\r")

# Letters that the tokenizer keeps together and whose lower case is one letter too.
LATIN_WORD = re.compile("[A-Za-zªµºÀ-ÖØ-öø-įĲ-ɏ]+")
LETTER, MARK, QUOTE, OTHER = range(4)
KIND = np.array([OTHER if b >= 128 or b <= 32 else QUOTE if b == 39 else LETTER if chr(b).isalpha() else MARK for b in range(256)], np.uint8)


def _always_parted(text: np.ndarray) -> np.ndarray:
    """Whether the tokenizer parts each byte but the first from the one before: a letter from a mark, and the reverse.

    A quotation mark may belong to the letters behind it, and other bytes to characters of any kind.
    """
    kind = KIND[text]
    before, after = kind[:-1], kind[1:]
    return (before == LETTER) & ((after == MARK) | (after == QUOTE)) | (before == MARK) & (after == LETTER)


class WordEncoder:
    """Token ids of whole texts, for a tokenizer that drops white space and parts words from marks.

    Each distinct word is then encoded once per task. It is made from the tokenizer file's
    content, so that tasks need not see the file. `end` follows each text.
    """

    def __init__(self, definition: str, end: int):
        self.definition, self.end = definition, end
        self.special = [t["content"].encode() for t in json.loads(definition)["added_tokens"]]
        self._tokenizer = None
        self._forget()

    def __reduce__(self) -> tuple:
        return type(self), (self.definition, self.end)

    def _forget(self) -> None:
        self._numbers: dict[bytes, int] = {}  # of the words known; 0 is the end of a text
        self._ids = np.array([self.end], np.uint32)  # of all known words, one after the other
        self._sizes = np.ones(1, np.int64)

    def _learn(self, words: list[bytes]) -> None:
        if self._tokenizer is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
            from tokenizers import Tokenizer

            self._tokenizer = Tokenizer.from_str(self.definition)
        texts = b"\n".join(words).decode().split("\n")
        plain = list(map(LATIN_WORD.fullmatch, texts))
        # Plain words are one word to the tokenizer too, so many fit into one text.
        joined = [t for t, p in zip(texts, plain, strict=True) if p]
        joined = [" ".join(joined[i : i + WORDS_AT_ONCE]) for i in range(0, len(joined), WORDS_AT_ONCE)]
        found = self._tokenizer.encode_batch(joined, add_special_tokens=False)
        sizes = [np.bincount(np.array(x.word_ids, np.int64)) for x in found]
        other = self._tokenizer.encode_batch_fast([t for t, p in zip(texts, plain, strict=True) if not p], add_special_tokens=False)
        sizes.append(np.array([len(x.ids) for x in other], np.int64))
        in_order = [w for w, p in zip(words, plain, strict=True) if p] + [w for w, p in zip(words, plain, strict=True) if not p]
        self._numbers.update(zip(in_order, range(len(self._sizes), len(self._sizes) + len(words)), strict=True))
        self._ids = np.concatenate([self._ids, *(np.array(x.ids, np.uint32) for x in (*found, *other))])
        self._sizes = np.concatenate([self._sizes, *sizes])

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text, given in UTF-8, and the end id after them."""
        # A special token is one id although it holds letters and marks.
        cut = None if any(s in t for s in self.special for t in texts) else _always_parted
        if cut is None and len(texts) > 1:
            return [ids for t in texts for ids in self.encode([t])]
        words, distinct, text_of = numbered_words(texts, WHITE_SPACE, cut)
        distinct = distinct.to_pylist()
        new = [w for w in distinct if w not in self._numbers]
        if len(self._numbers) + len(new) > WORDS_KNOWN:
            self._forget()
            new = distinct
        if new:
            self._learn(new)
        numbers = np.array(list(map(self._numbers.__getitem__, distinct)), np.int64)[words]
        last = np.searchsorted(text_of, np.arange(len(texts)), "right")
        numbers = np.insert(numbers, last, 0)
        n = self._sizes[numbers]
        upto = np.cumsum(n)
        at = np.repeat(((np.cumsum(self._sizes) - self._sizes)[numbers] - upto + n).astype(np.int32), n)
        at += np.arange(len(at), dtype=np.int32)
        return np.split(self._ids[at], upto[last + np.arange(len(texts))][:-1])


class Packer:
    """Places documents into windows of `size` tokens; finished pieces gather in `done`.

    A piece is (document, start in it, its ids, window, offset there).
    """

    def __init__(self, size: int, first_window: int = 0):
        self.size = size
        self.next_window = first_window
        self.levels = np.zeros(size + 1, np.int64)  # open windows by fill; full ones are closed
        self.open: list[list[list[tuple]]] = [[] for _ in range(size + 1)]  # the windows' pieces, by fill
        self.open_tokens = 0
        self.done: list[tuple] = []

    def _finish(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids in pieces:
            self.done.append((doc, start, ids, self.next_window, offset))
            offset += len(ids)
        self.next_window += 1

    def _best_level(self, n: int) -> int:
        """The fill level, 0 for a new window, whose use adds least to the sum of squares; the fullest if several do."""
        levels, full = self.levels, self.size
        grows = 2 * (levels[n + 1 :] - levels[1 : full - n + 1]) + 2
        grows[-1:] -= 1  # a full window is no longer counted
        grows[levels[1 : full - n + 1] == 0] = FAR
        if len(grows):
            best = len(grows) - 1 - int(grows[::-1].argmin())
            if grows[best] <= 2 * levels[n] + 1:
                return best + 1
        return 0

    def place(self, doc: object, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            self._finish([(doc, start, ids[start : start + self.size])])
        n = len(ids) - whole
        if not n:
            return
        level = self._best_level(n)
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.levels[level] -= 1
        pieces.append((doc, whole, ids[whole:].copy()))
        if level + n == self.size:
            self._finish(pieces)
            self.open_tokens -= level
        else:
            self.open[level + n].append(pieces)
            self.levels[level + n] += 1
            self.open_tokens += n
        if self.open_tokens > OPEN_TOKENS:
            self.close()

    def close(self) -> None:
        """Cuts what the open windows hold into full ones, and the rest at powers of two, which need no padding."""
        left = self.open_tokens
        window, room = [], 0
        for pieces in (p for level in reversed(self.open) for p in level):
            for doc, start, ids in pieces:
                while len(ids):
                    if not room:
                        room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
                    window.append((doc, start, ids[:room]))
                    n = len(window[-1][2])
                    start, ids, room, left = start + n, ids[n:], room - n, left - n
                    if not room:
                        self._finish(window)
                        window = []
        self.levels[:] = 0
        self.open = [[] for _ in range(self.size + 1)]
        self.open_tokens = 0


def _portions(batch: pa.RecordBatch) -> Iterator[tuple[list, list[bytes]]]:
    """Keys and texts of a few rows at a time, so that their ids fit in memory."""
    keys, texts, size = [], [], 0
    for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
        keys.append(key)
        texts.append(text.as_py() or b"")
        size += len(texts[-1])
        if size >= ENCODED_BYTES:
            yield keys, texts
            keys, texts, size = [], [], 0
    if keys:
        yield keys, texts


def packed(docs: DataFrame, definition: str, window: int = 2048, end: int = 1) -> DataFrame:
    """The pieces of all documents, each with its place in a training window.

    `docs` needs doc_id and text; other columns are ignored. `definition` is the content of a
    tokenizer file whose pre-tokenizer drops white space; `end` follows each document's ids.

    Returns doc_id, start (its document's ids before the piece), length, ids (unsigned 32-bit
    little-endian integers), doc_tokens, sequence_id and offset (the piece's place in that
    window, from 0 without gaps). Windows are full, but for a few that end a partition and
    whose lengths are powers of two. Documents are cut only where they exceed a window or
    stand in one that is still open at the end. A null or empty text has the end id alone; rows
    that repeat a doc_id are packed each by itself.
    """
    # A broadcast lives as long as a Python worker, so the words known serve its later tasks too.
    encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(definition, end))
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def rows(packer: Packer, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(packer.done), PIECES_AT_ONCE):
            owners, starts, ids, windows, offsets = zip(*packer.done[i : i + PIECES_AT_ONCE], strict=True)
            keys, totals = zip(*owners, strict=True)
            data = [x.astype("<u4").tobytes() for x in ids]
            columns = [(keys, kind), (starts, pa.int64()), (map(len, ids), pa.int64()), (data, pa.binary()), (totals, pa.int64()), (windows, pa.int64()), (offsets, pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(list(x), t) for x, t in columns], names)
        packer.done.clear()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window, TaskContext.get().partitionId() << 33)
        kind = pa.int64()
        for batch in batches:
            kind = batch.column(0).type
            for keys, texts in _portions(batch):
                for key, ids in zip(keys, encoder.value.encode(texts), strict=True):
                    packer.place((key, len(ids)), ids)
                yield from rows(packer, kind)
        packer.close()
        yield from rows(packer, kind)

    kinds = [docs.schema["doc_id"].dataType, T.LongType(), T.LongType(), T.BinaryType(), T.LongType(), T.LongType(), T.LongType()]
    schema = T.StructType([T.StructField(n, k) for n, k in zip(names, kinds, strict=True)])
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(scan, schema)

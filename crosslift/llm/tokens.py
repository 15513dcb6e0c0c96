"""Encoding texts into token ids with a tokenizer of the `tokenizers` library.

A byte-level tokenizer first splits a text into words with their leading space, numbers,
punctuation and white space, and then encodes each by itself. Cutting the text at borders
that this split always respects therefore changes no id. The pieces repeat a lot, so each
distinct one is encoded once per task and its ids are looked up afterwards, for millions of
pieces at a time.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np

from crosslift.llm.hashing import stretch_hashes

SHARD_BYTES = 4_000_000
PIECES_KEPT = 4_000_000  # distinct pieces whose ids a task remembers, at about 20 bytes each
PIECES_AT_ONCE = 50

ALL_SPACES = bytes(32 if 9 <= b <= 13 else b for b in range(256))
LATIN_WORD = re.compile(" ?[A-Za-zªµºÀ-ÖØ-öø-ɏ]+")

SPACE, LETTER, OTHER, HIGH = 0, 1, 2, 3
KIND = np.array([SPACE if b == 32 or 9 <= b <= 13 else HIGH if b >= 128 or b == 39 else LETTER if chr(b).isalpha() else OTHER for b in range(256)], np.uint8)

# The printable character that stands for each byte in a byte-level vocabulary: itself where
# it is printable, else the next free one from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: b for b in PRINTABLE} | {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}


def _borders(text: np.ndarray) -> np.ndarray:
    """Where to cut: at each i the split has a border between text[i - 1] and text[i].

    There are no two ASCII spaces in a row. An apostrophe counts as HIGH, since it may
    belong to the letters after it; so do bytes of non-ASCII characters of any kind.
    """
    kind = KIND[text]
    a, b = kind[:-1], kind[1:]
    known_after = np.append((b[1:] == LETTER) | (b[1:] == OTHER), False)
    space = (b == SPACE) & ((a == LETTER) | (a == OTHER) | (text[1:] == 32) & known_after)
    return np.flatnonzero(space | (a == LETTER) & (b == OTHER) | (a == OTHER) & (b == LETTER)) + 1


class Encoder:
    """Token ids of whole texts.

    It is made from the tokenizer's file content, so that it can be sent to tasks that do not
    see the file. A text with the string of a special token is never cut, since that is one id.
    """

    def __init__(self, definition: str):
        self.definition = definition
        parsed = json.loads(definition)
        self.special = [t["content"].encode() for t in parsed.get("added_tokens", [])]
        split = parsed.get("pre_tokenizer") or {}
        byte_level = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        self.cuts = byte_level and not parsed.get("normalizer") and parsed["model"]["type"] == "BPE"
        self._whole = self._words = None
        self._forget()

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    def __setstate__(self, state: dict) -> None:
        self.__init__(state["definition"])

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)  # of the pieces known, sorted
        self._at = self._n = np.zeros(0, np.int64)  # where each one's ids are in _ids
        self._ids = np.zeros(0, np.uint32)

    def _load(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        from tokenizers import Tokenizer, pre_tokenizers

        self._whole = Tokenizer.from_str(self.definition)
        if self.cuts:
            self._words = Tokenizer.from_str(self.definition)
            self._words.pre_tokenizer = pre_tokenizers.WhitespaceSplit()

    def _encode_whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self._whole.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that the tokenizer would not split, one after the other, and their numbers."""
        table = BYTE_LETTERS | {10: " "}
        joined = ["\n".join(words[i : i + PIECES_AT_ONCE]).encode().decode("latin-1").translate(table) for i in range(0, len(words), PIECES_AT_ONCE)]
        found = self._words.encode_batch(joined, add_special_tokens=False)
        counts = [np.bincount(np.array(x.word_ids, np.int64)) for x in found]
        return np.concatenate([np.array(x.ids, np.uint32) for x in found]), np.concatenate(counts)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        if len(self._hashes) + len(hashes) > PIECES_KEPT:
            self._forget()
        plain = np.fromiter((LATIN_WORD.fullmatch(p) is not None for p in pieces), bool, len(pieces))
        ids, counts, order = [self._ids], [self._n], [self._hashes]
        if plain.any():
            i, n = self._encode_words([p for p, x in zip(pieces, plain, strict=True) if x])
            ids, counts, order = [*ids, i], [*counts, n], [*order, hashes[plain]]
        if not plain.all():
            each = self._encode_whole([p for p, x in zip(pieces, plain, strict=True) if not x])
            ids, counts, order = [*ids, *each], [*counts, np.array([len(x) for x in each])], [*order, hashes[~plain]]
        new = np.concatenate(counts[1:])
        at = np.concatenate((self._at, len(self._ids) + np.cumsum(new) - new))
        self._ids, all_hashes, n = np.concatenate(ids), np.concatenate(order), np.concatenate(counts)
        by = np.argsort(all_hashes, kind="stable")
        self._hashes, self._at, self._n = all_hashes[by], at[by], n[by]

    def _encode_shard(self, texts: list[bytes], end: int) -> tuple[np.ndarray, np.ndarray]:
        joined = b"\n".join(texts) + b"\n"
        text = np.frombuffer(joined, np.uint8)
        stops = np.cumsum([len(t) + 1 for t in texts]) - 1  # the line break after each text
        cuts = np.zeros(len(text) + 1, bool)
        cuts[_borders(text)] = True
        cuts[0] = cuts[stops] = cuts[stops + 1] = True
        edges = np.flatnonzero(cuts)
        starts, ends = edges[:-1], edges[1:]
        hashes, first, inverse = np.unique(stretch_hashes(text + np.uint64(1), starts, ends), return_index=True, return_inverse=True)
        place = np.searchsorted(self._hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = place < len(self._hashes)
        known[inside] = self._hashes[place[inside]] == hashes[inside]
        if not known.all():
            if len(self._hashes) + (~known).sum() > PIECES_KEPT:
                known[:] = False
            new = first[~known]
            self._learn(hashes[~known], [joined[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)])
            place = np.searchsorted(self._hashes, hashes)
        piece = place[inverse]
        n, at = self._n[piece], self._at[piece]
        stop = np.searchsorted(starts, stops)  # the pieces that are those line breaks
        n[stop] = 1
        upto = np.cumsum(n)
        ids = self._ids[np.repeat(at - upto + n, n) + np.arange(upto[-1])]
        ids[upto[stop] - 1] = end
        return ids, np.diff(upto[stop], prepend=0)

    def encode(self, texts: list[bytes], end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, given in UTF-8, one after the other and each followed by `end`; and their numbers."""
        if self._whole is None:
            self._load()
        ids: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        run: list[bytes] = []
        size = 0
        for text in [*texts, None]:
            whole = text is not None and (not self.cuts or b"  " in (b" " + text + b" ").translate(ALL_SPACES) or any(s in text for s in self.special))
            if text == b"":
                whole = False
            if run and (text is None or whole or size >= SHARD_BYTES):
                i, n = self._encode_shard(run, end)
                ids.append(i)
                counts.append(n)
                run, size = [], 0
            if whole:
                ids.append(np.append(self._encode_whole([text.decode()])[0], np.uint32(end)))
                counts.append(np.array([len(ids[-1])]))
            elif text is not None:
                run.append(text)
                size += len(text)
        if not ids:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        return np.concatenate(ids), np.concatenate(counts)

"""Packing into training windows; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from crosslift.llm import packing

ODD_TEXTS = ["", " \n\t ", "It's  ONE\x0bword, naïve—café 42 km x", "a<|endoftext|>b <|startoftext|>", "ΣΑΣ ß İ 日本語のテキスト 🙂🙂", "don't 'S'", "é" * 9_000, "\x00 \x1c\x85 ."]


@pytest.fixture(scope="module")
def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_ids_are_the_tokenizers_own(definition, monkeypatch):
    monkeypatch.setattr(packing, "WORDS_KNOWN", 40)  # the store is emptied on the way
    encoder, plain = packing.WordEncoder(definition, 1), Tokenizer.from_str(definition)
    draw = random.Random(1)
    texts = ODD_TEXTS + ["".join(draw.choices("aBst'é ,1²İ\u0301\n\tſ", k=draw.randrange(60))) for _ in range(200)]
    for some in (texts[:9], texts[9:], texts, texts[:3:-1]):
        got = encoder.encode([t.encode() for t in some])
        assert [x.tolist() for x in got] == [[*plain.encode(t, add_special_tokens=False).ids, 1] for t in some]


def test_levels_follow_the_sum_of_squares():
    """Each placement leaves the smallest sum of squares that any open or new window allows."""
    size, draw = 12, random.Random(2)
    packer, fills = packing.Packer(size), Counter()
    for i in range(600):
        n = draw.randint(1, size - 1)
        options = {}
        for level in [0, *(f for f in fills if f + n <= size)]:
            after = fills.copy()
            after[level] -= level > 0
            after[level + n] += level + n < size
            options[level] = sum(x * x for x in after.values()), -level
        best = min(options, key=options.get)
        fills[best] -= best > 0
        fills[best + n] += best + n < size
        fills = +fills
        packer.place(i, np.arange(n))
        assert {f: int(k) for f, k in enumerate(packer.levels) if k} == dict(fills)


@pytest.mark.parametrize("held", [packing.OPEN_TOKENS, 3_000])
def test_every_id_is_packed_once(spark, definition, monkeypatch, held):
    monkeypatch.setattr(packing, "OPEN_TOKENS", held)
    draw = random.Random(3)
    texts = dict(enumerate(ODD_TEXTS + [" ".join(draw.choices(["river", "Stone", "thistle,"], k=int(draw.paretovariate(0.6)) % 9_000)) for _ in range(300)]))
    rows = [*texts.items(), (None, "no id"), (900, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, length string").repartition(3)
    got = packing.packed(docs, definition, window=256).collect()
    plain = Tokenizer.from_str(definition)
    of, windows = defaultdict(list), defaultdict(list)
    for r in got:
        of[r.doc_id].append(r)
        windows[r.sequence_id].append(r)
        assert r.length == len(r.ids) // 4 > 0
    assert set(of) == {i for i, _ in rows}
    for i, text in rows:
        pieces = sorted(of[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1] and {r.doc_tokens for r in pieces} == {len(ids)}
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
    short = 0
    for pieces in windows.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        total = sum(r.length for r in pieces)
        assert total <= 256 and total.bit_count() == 1
        short += total < 256
    assert short <= 3 * 8 * (1 if held > 3_000 else 40)


def test_no_documents(spark, definition):
    assert packing.packed(spark.createDataFrame([], "doc_id long, text string"), definition).count() == 0

"""Phrase mining against plain counting; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from crosslift.llm import phrases

WORDS = ["río", "Stone", "amber", "quiet", "a", "b", "lantern", "Ä"]
SAYING = "as sure as the tide turns twice a day"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def expected(rows, longest, least, covered, top):
    """What the docstring of collocations() says, counted phrase by phrase."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower(text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        often = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        kept = []
        for p, a in often.items():
            if any(100 * n >= covered * a and f" {' '.join(p)} " in f" {' '.join(q)} " for q, n in often.items() if len(q) > len(p)):
                continue
            score, k = min((a * a * 1_000_000 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1):
            out.add((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return out


def corpus(seed: int, n: int):
    draw = random.Random(seed)
    for i in range(n):
        words = draw.choices(WORDS, weights=range(1, len(WORDS) + 1), k=draw.randrange(30))
        text = "".join(w + draw.choice([" ", " ", " ", "  ", "\t", ", ", ". ", "\n", " "]) for w in words)
        yield draw.choice(["en", "fr", None]), text + draw.choice(["", f"{SAYING}. "]) * (i % 3)


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_scores_match_plain_counts(spark, monkeypatch, longest):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 700)
    rows = [*corpus(longest, 120), (None, None), ("en", ""), ("de", " \n ,"), ("fr", "é" * 50_000)]
    docs = spark.createDataFrame([(a, t, "x", 1) for a, t in rows], "lang string, text string, n string, score int")
    got = phrases.collocations(docs, longest=longest, least=5, top=25)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score", "passage"]
    found = [tuple(r)[:-1] for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, longest, 5, 50, 25) != set()


def test_passages_are_whole_paths(spark):
    docs = spark.createDataFrame([("en", f"w{i} {SAYING} v{i}") for i in range(12)] + [("en", "sure as rain")], "lang string, text string")
    got = {r.phrase: r.passage for r in phrases.collocations(docs).collect()}
    # "sure as" also begins the last text, so the passage starts there.
    assert got["the tide turns"] == got["sure as the"] == SAYING[3:] and got["as sure as"] == "as sure as"
    assert phrases.collocations(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        phrases.phrase_counts(docs, longest=1)

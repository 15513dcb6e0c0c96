"""Conversation repair against a search through all edits; all chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from crosslift.llm import conversations

TURNS = ["Hello.", "What now?", "cut off", "", " \t", "Fine!\n", "Hello."]


def searched(rows):
    """(cost, audit, repaired lines) by trying edits in order of (cost, audit), least first."""
    faults, seen = [], set()
    for _, role, text in rows:
        bare = (text or "").strip(" \t\n\x0b\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, initials, lines = heapq.heappop(heap)
        if not re.fullmatch("s?(ua)*u?", initials) or (i, initials[-1:]) in done:
            continue
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, faults, list(lines)
        done.add((i, initials[-1:]))
        # The state is what the initials end with; keep them short.
        initials = {"a": "ua", "u": "u", "s": "s", "": ""}[initials[-1:]]
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", i, initials + role[0], (*lines, f"{role}:")))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, initials, lines))
            if faults[i] in ("", "truncated"):
                extra = 3 * (faults[i] == "truncated")
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, initials + ((role or " ")[:1] or "?"), (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + extra + 3, audit + "R", i + 1, initials + new[0], (*lines, f"{new}:{text}")))
    raise AssertionError


def test_repairs_match_a_full_search(spark):
    draw, rows = random.Random(5), []
    for c in range(150):
        for t in sorted(draw.sample(range(30), draw.randrange(1, 14))):
            rows.append((c, t, draw.choice(["user", "assistant", "system", "tool", "user", "assistant", None, ""]), draw.choice(TURNS) if draw.random() < 0.5 else f"Turn {t}."))
    rows += [(700, None, "user", "No turn."), (700, 3, "assistant", None), (701, 1, "user", "Same."), (701, 1, "user", "Same."), (None, 1, "user", "No id?")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    names = spark.createDataFrame([(5,), (5,), (900,), (None,)], "conv_id long")
    report = conversations.repair_report(frame, names).collect()
    assert sorted(-1 if r.conv_id is None else r.conv_id for r in report) == [-1, *range(150), 700, 701, 900]
    repaired = {}
    for r in sorted(conversations.repaired_messages(frame).collect(), key=lambda r: r.place):
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for r in report:
        own = sorted((x[1:] for x in rows if x[0] == r.conv_id), key=lambda x: (x[0] is not None, x[0] or 0))
        cost, audit, faults, lines = searched(own)
        turns = {t for t, _, _ in own if t is not None}
        pairs = [(a[1] or " ")[:1] + (b[1] or " ")[:1] if a[1] != "" and b[1] != "" else "?" for a, b in zip(own, own[1:], strict=False)]
        assert (r.cost, r.audit) == (cost, audit)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert repaired.get(r.conv_id, []) == lines


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 50, 1_000])
def test_long_conversations_keep_their_cost(n):
    draw = random.Random(n)
    messages = [(draw.randrange(4), draw.choice(["", "", "blank", "truncated", "duplicate"])) for _ in range(n)]
    edits = list(conversations.cheapest_edits(messages))
    best = {0: 0, 2: 3, 3: 6}
    for message in messages:
        after = {}
        for state, cost in best.items():
            for _, extra, to in conversations._edits(state, message):
                after[to] = min(after.get(to, 1 << 40), cost + extra)
        for to, source in ((2, 0), (2, 1), (3, 2), (2, 3), (3, 2)):
            after[to] = min(after.get(to, 1 << 40), after.get(source, 1 << 40) + 3)
        best = after
    assert sum(cost for _, _, cost in edits) == min(best[0], best.get(3, 1 << 40))
    assert sum(edit != "I" for edit, _, _ in edits) == n


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert conversations.repair_report(empty).count() == conversations.repaired_messages(empty).count() == 0

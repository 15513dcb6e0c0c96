"""Repairing the structure of chat conversations with the fewest changes.

A sound conversation is empty, or has an optional system message and then user and assistant
in turn. Blank and repeated messages must go; any other may stay, change its role or go, and
missing messages may be put in. The cheapest edits are found by dynamic programming from the
last message to the first. Of its cost vectors only about the square root of their number is
kept, at checkpoints; walking forward, the vectors between two checkpoints are computed again
and the edits are read off them.

A conversation is never held whole. Its messages come twice, in the same order: first as
short marks, from which the edits follow, then with their texts, to which they apply.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import cache
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
NEVER = 1 << 40

# What the messages kept so far end with: nothing, a system, user or assistant message.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
REQUIRED = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
SOUND_PAIRS = {"su", "ua", "au"}

WHITE = " \t\n\x0b\f\r"
ROWS_AT_ONCE = 1_000
NAMED, MARKED, TOLD = range(3)  # a conversation's name; its messages' marks; their texts

Costs = tuple[int, int, int, int]
Message = tuple[int, str]  # its role as above, 0 for another one; its fault, or ''


def _with_inserts(costs: list[int]) -> Costs:
    user, assistant = costs[USER], costs[ASSISTANT]
    costs[USER], costs[ASSISTANT] = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(costs[EMPTY], INSERT + costs[USER]), min(costs[SYSTEM], INSERT + costs[USER]), costs[USER], costs[ASSISTANT]


AT_END = _with_inserts([0, NEVER, NEVER, 0])


def _edits(state: int, message: Message) -> Iterator[tuple[str, int, int]]:
    """(initial, cost, next state) of the ways to treat a message, initials in ASCII order."""
    role, fault = message
    yield "D", DELETE, state
    if fault in ("", "truncated"):
        extra = TRUNCATED if fault else 0
        if role == REQUIRED[state] or (role == SYSTEM and state == EMPTY):
            yield "K", extra, role
        yield "R", RENAME + extra, REQUIRED[state]


@cache
def _step(after: Costs, message: Message) -> tuple[int, Costs]:
    """Costs before a message from those after it: (what all have in common, the rest)."""
    costs = _with_inserts([min(cost + after[to] for _, cost, to in _edits(state, message)) for state in range(4)])
    least = min(costs)
    return least, tuple(c - least for c in costs)


def cheapest_edits(messages: list[Message]) -> Iterator[tuple[str, str, int]]:
    """(initial, role, cost) of the cheapest edits, in order: D, K and R take the next message, I takes none.

    Of equally cheap ways, the initials of the one given are least in ASCII order. The role is
    that of a renamed or inserted message.
    """
    block = math.isqrt(len(messages)) + 1
    checkpoints = {len(messages): AT_END}
    costs = AT_END
    for i in range(len(messages) - 1, -1, -1):
        _, costs = _step(costs, messages[i])
        if i % block == 0:
            checkpoints[i] = costs
    state = EMPTY
    for first in range(0, len(messages), block):
        end = min(first + block, len(messages))
        vectors = [(0, checkpoints[end])]
        for message in reversed(messages[first:end]):
            vectors.append(_step(vectors[-1][1], message))
        for i in range(first, end):
            shared, now = vectors.pop()
            after = vectors[-1][1]
            taken = False
            while not taken:
                tight = [e for e in _edits(state, messages[i]) if e[1] + after[e[2]] == shared + now[state]]
                if INSERT + now[REQUIRED[state]] == now[state]:
                    tight.append(("I", INSERT, REQUIRED[state]))
                edit, cost, state = min(tight)
                taken = edit != "I"
                yield edit, ROLE_NAMES[state] if edit in "IR" else "", cost
    while AT_END[state]:
        state = REQUIRED[state]
        yield "I", ROLE_NAMES[state], INSERT


class Conversation:
    """One conversation's marks and, once it is judged, its counts and edits."""

    def __init__(self, key: object):
        self.key = key
        self.initials: list[str] = []
        self.faults: list[str] = []
        self.digests = bytearray()
        self.least = self.greatest = None
        self.distinct_turns = 0
        self.counts: dict[str, int] = {}
        self.edits: Iterator[tuple[str, str, int]] | None = None

    def mark(self, turn: int | None, role: str, digest: bytes, fault: str) -> None:
        """Adds a message; they come by turn."""
        self.initials.append(role[:1])
        self.faults.append(fault)
        self.digests += digest
        if turn is not None and turn != self.greatest:
            self.least = turn if self.least is None else self.least
            self.greatest = turn
            self.distinct_turns += 1

    def judge(self) -> None:
        digests = np.frombuffer(bytes(self.digests), "S16")
        seen = np.ones(len(digests), bool)
        seen[np.unique(digests, return_index=True)[1]] = False
        faults = ["duplicate" if s and f != "blank" else f for f, s in zip(self.faults, seen.tolist(), strict=True)]
        self.counts = {
            "gaps": self.greatest - self.least + 1 - self.distinct_turns if self.distinct_turns else 0,
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in SOUND_PAIRS for a, b in pairwise(self.initials)),
        }
        self.edits = cheapest_edits([(INITIALS.get(i, 0), f) for i, f in zip(self.initials, faults, strict=True)])


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, str, str, str, int]]:
    """(conversation, edit, role, text, cost) for each edit, and one with an empty edit after the last."""

    def rest(conversation: Conversation) -> Iterator[tuple[Conversation, str, str, str, int]]:
        if conversation.edits is None:
            conversation.judge()
        for edit, role, cost in conversation.edits:
            yield conversation, edit, role, "", cost
        yield conversation, "", "", "", 0

    current = None
    for batch in batches:
        for key, phase, turn, role, digest, fault, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if current is None or key != current.key:
                if current is not None:
                    yield from rest(current)
                current = Conversation(key)
            if phase == MARKED:
                current.mark(turn, role, digest, fault)
            elif phase == TOLD:
                if current.edits is None:
                    current.judge()
                for edit, new_role, cost in current.edits:
                    if edit != "I":
                        yield current, edit, new_role or role, text, cost
                        break
                    yield current, edit, new_role, "", cost
    if current is not None:
        yield from rest(current)


def _in_order(conversations: DataFrame, names: DataFrame | None) -> DataFrame:
    """Marks and texts of each conversation, one after the other in one partition.

    Messages stand by turn, nulls first; those of one turn by role and text (after 40
    characters of text, by its hash).
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(""))
    last = F.right(F.rtrim(text, F.lit(WHITE)), F.lit(1))
    fault = F.when(last == "", "blank").when(last.isin(*".!?"), "").otherwise("truncated")
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), digest.alias("digest"), fault.alias("fault"))
    rows = rows.select("*", F.substring("text", 1, 40).alias("begin"), F.explode(F.array(F.lit(MARKED), F.lit(TOLD))).alias("phase"))
    rows = rows.withColumn("text", F.when(F.col("phase") == TOLD, F.col("text")))
    if names is not None:
        rows = rows.unionByName(names.select("conv_id", F.lit(NAMED).alias("phase")).distinct(), allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "phase", "turn", "role", "begin", "digest")
    return rows.select("conv_id", "phase", "turn", "role", "digest", "fault", "text")


def _scanned(conversations: DataFrame, names: DataFrame | None, rows: Callable[[Iterator], Iterator[tuple]], columns: dict[str, pa.DataType]) -> DataFrame:
    """`rows` of the repaired conversations, whose first value is the conversation's id."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        kinds = [first.column(0).type, *columns.values()]
        for some in batched(rows(_repaired(chain([first], batches))), ROWS_AT_ONCE):
            values = zip(*some, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], ["conv_id", *columns])

    fields = [T.StructField(n, from_arrow_type(k)) for n, k in columns.items()]
    return _in_order(conversations, names).mapInArrow(scan, T.StructType([conversations.schema["conv_id"], *fields]))


def repaired_messages(conversations: DataFrame) -> DataFrame:
    """The messages of sound conversations made from `conversations` by the fewest edits.

    Takes conv_id, turn, role and text; other columns are ignored. Returns conv_id, place
    (from 1), edit (K for kept, R for renamed, I for put in), role and text, which is empty
    for a message put in. A null role fits nowhere, a null text is blank; a null conv_id is
    one conversation of its own. Conversations without a message left have no rows.
    """

    def rows(repaired: Iterator) -> Iterator[tuple]:
        current, place = None, 0
        for conversation, edit, role, text, _ in repaired:
            if conversation is not current:
                current, place = conversation, 0
            if edit not in ("", "D"):
                place += 1
                yield conversation.key, place, edit, role, text

    return _scanned(conversations, None, rows, {"place": pa.int64(), "edit": pa.string(), "role": pa.string(), "text": pa.string()})


def repair_report(conversations: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and what repairing it takes.

    `conversations` is as for repaired_messages(). Conversations that only `names` has, by
    conv_id, count as without messages. Returns per conversation: conv_id, gaps (turns
    missing between the least and the greatest), blank, duplicate and truncated (messages by
    their first fault), illegal (neighbours whose roles may not follow each other), cost,
    audit (the edits' initials, D for deleted) and repaired_sha256, the hash of the repaired
    messages as role:text lines.
    """

    def rows(repaired: Iterator) -> Iterator[tuple]:
        audit, total, digest = [], 0, hashlib.sha256()
        kept = 0
        for conversation, edit, role, text, cost in repaired:
            if edit:
                audit.append(edit)
                total += cost
                if edit != "D":
                    digest.update(("\n" if kept else "").encode() + f"{role}:{text}".encode())
                    kept += 1
            else:
                yield conversation.key, *conversation.counts.values(), total, "".join(audit), digest.hexdigest()
                audit, total, digest, kept = [], 0, hashlib.sha256(), 0

    counts = dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], pa.int64())
    return _scanned(conversations, names, rows, counts | {"audit": pa.string(), "repaired_sha256": pa.string()})

"""Finding secrets in text.

Three patterns find assignments to telling names, access keys and long hexadecimal strings.
Beyond them, source code and configuration are read as assignments of literals to names: a
literal is followed through the names it is copied to, and is a secret when one of those
names is sensitive and the literal looks random enough for it. Literals are quoted, key
blocks, or bare values as in .env, INI, properties and YAML files; a bare value that is a
name defined in the same text is a copy.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosslift.llm.spans import Span, digest, joined

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "literal")

NAME = r"(?<![\w.$-])[A-Za-z_$][\w.$-]*+"
STATEMENT = re.compile(
    rf"""(?P<line>^[ \t]*+(?:(?:export|set|env|-)[ \t]++)?)?(?P<name>{NAME})["'\]]{{0,2}}[ \t]*+(?:=>|:=|=|:)[ \t]*+
    (?:(?:[|>][+-]?\s*+)?["'`]{{0,3}}(?P<block>-----BEGIN[ ][A-Z ]+-----(?:(?!-----)[\s\S])*+-----END[ ][A-Z ]+-----)
      | "(?P<double>(?:[^"\\\n]|\\.)++)" | '(?P<single>(?:[^'\\\n]|\\.)++)'
      | (?P<bare>[^\s"'`,;:(){{}}\[\]<>|&=\#][^\s"'`,;:(){{}}\[\]<>|&]*+)(?![(\[](?:[ \t]*$|[^\n]{{0,200}}[)\]])))""",
    re.MULTILINE | re.VERBOSE,
)
COMMENT = re.compile(r"(?<![ \t])[ \t]++(?:#|//|;)")
# What tells that a line goes on with code or further assignments after its first value.
MORE_CODE = re.compile(r"""[ \t][\w.-]+=|[\w)\]][(\[](?:$|.{0,200}[)\]])|[;,]$|["'`]|[ \t](?:[-+*/%|&<>?]|and|or|if|else)[ \t]""")
# Bare values that are names in code, addresses without credentials, or files.
NO_LITERAL = re.compile(r"[A-Za-z_$]+\d{0,3}(?:[._-]+[A-Za-z]+\d{0,3})*|\w+://[^@?]*|(?:~|\.{0,2})/[\w./-]*\.\w{1,5}")
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# How sensitive a part of a name makes it, from 0 to 1.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 0.9, "secret": 1.0, "credential": 1.0, "credentials": 1.0,
    "token": 0.9, "apikey": 1.0, "auth": 0.7, "authorization": 0.9, "private": 0.7, "key": 0.7, "bearer": 0.9, "signature": 0.6, "salt": 0.6,
}
PLACEHOLDER = re.compile(r"(?i)[x*.]+|.*(?:\$\{|\{\{|<[a-z _-]+>|example|change.?me|your[-_ ]).*")
PRIVATE_BLOCK = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY")
# Words of messages and prompts, which no passphrase is likely to have.
MESSAGE_WORDS = frozenset("please enter invalid required must your missing wrong incorrect cannot failed forgot reset".split()) | SENSITIVE.keys()
MIN_SCORE = 0.5


def name_score(name: str) -> float:
    """How sensitive a name is: that of its most sensitive part."""
    return max((SENSITIVE.get(p.lower(), 0.0) for p in NAME_PART.findall(name)), default=0.0)


def literal_score(literal: str) -> float:
    """How much a literal looks like a secret: near 1 when long and varied, less for passphrases."""
    if literal.lstrip().startswith("-----BEGIN "):
        return 1.0 if PRIVATE_BLOCK.match(literal.lstrip()) else 0.0
    if len(literal) < 8 or PLACEHOLDER.fullmatch(literal):
        return 0.0
    if " " in literal:
        words = re.findall(r"\w+", literal.lower())
        return 0.55 if len(words) >= 3 and not MESSAGE_WORDS.intersection(words) else 0.0
    n = len(literal)
    bits = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    mixed = any(c.isdigit() for c in literal) + any(c.isalpha() for c in literal) + any(not c.isalnum() for c in literal)
    return min(1.0, bits / 3.5) * (0.5 if mixed < 2 else 1.0)


def _looks_random(value: str) -> bool:
    """Whether one long run of letters changes case too often for a name."""
    return value.isalnum() and len(value) >= 16 and len(re.findall(r"[a-z][A-Z]", value)) >= len(value) / 6


def _bare_span(text: str, m: re.Match) -> tuple[int, int]:
    """Where an unquoted value stands: up to the end of its line if that holds nothing else."""
    start, end = m.span("bare")
    if m["line"] is not None:
        stop = text.find("\n", end)
        rest = text[start : stop if stop >= 0 else len(text)]
        comment = COMMENT.search(rest)
        rest = rest[: comment.start() if comment else len(rest)].rstrip(" \t\r")
        if not MORE_CODE.search(rest):
            return start, start + len(rest)
    return start, end


def assigned_secrets(text: str) -> list[Span]:
    """Literals that reach a sensitive name, directly or through other names."""
    if "=" not in text and ":" not in text:
        return []
    statements = list(STATEMENT.finditer(text))
    defined = {m["name"] for m in statements}
    held: dict[str, tuple[int, int]] = {}
    copies: list[tuple[str, str]] = []
    names: dict[tuple[int, int], set[str]] = {}
    for m in statements:
        name, bare = m["name"], m["bare"]
        if bare and bare in defined:
            copies.append((name, bare))
            span = held.get(bare, (-1, -1))
        elif bare:
            span = _bare_span(text, m)
            if NO_LITERAL.fullmatch(text, *span) and not _looks_random(text[slice(*span)]):
                continue
        else:
            span = m.span(m.lastgroup)
        if span[0] >= 0:
            held[name] = span
            names.setdefault(span, set()).add(name)
    for target, source in copies:  # names that were used above their definition
        if source in held:
            names[held[source]].add(target)
    found = [(a, b) for (a, b), own in names.items() if max(map(name_score, own)) * literal_score(text[a:b]) >= MIN_SCORE]
    return [("literal", a, b) for a, b in sorted(found)]


def _in_order(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def secret_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The spans of the three patterns, and all spans; in order of start, then of KINDS."""
    base = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    base += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    base += [("hex", *m.span()) for m in HEX.finditer(text)]
    more = [s for s in assigned_secrets(text) if not any(a <= s[1] and s[2] <= b for _, a, b in base)]
    return sorted(base, key=_in_order), sorted(base + more, key=_in_order)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every document.

    `docs` needs doc_id and text; other columns are ignored, and a null text is an empty one.
    Returns per row doc_id, n_assign, n_access, n_hex, base_sha256 (hash of the three
    patterns' spans as kind:start:end, joined by commas) and spans (all spans, joined so).
    """
    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    kinds = [T.LongType()] * 3 + [T.StringType()] * 2
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(n, k) for n, k in zip(names[1:], kinds, strict=True))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                base, every = secret_spans(text.as_py() or "")
                rows.append((*(sum(s[0] == k for s in base) for k in KINDS[:3]), digest(base), joined(every)))
            columns = [pa.array([r[i] for r in rows], pa.int64() if i < 3 else pa.string()) for i in range(5)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(scan, schema)

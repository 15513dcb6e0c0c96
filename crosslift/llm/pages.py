"""Extracting the main text of web pages with wrappers inferred per host.

Pages of one host share a template. Their streams of tags and texts are aligned one after the
other with the wrapper found so far, a regular expression without alternatives: where a page
lacks a part or has one more, that part becomes optional; where parts recur, they become a
repeated group; and texts that differ become slots, while those that all pages have are part
of the template. Partial wrappers made next to the data are aligned with each other in the
same way, so a host of any size is spread over many tasks.

What the pages put into each slot, how much text and how much of it in links, then tells
which slots hold the article, and every page's text is read off from those. An article
element is taken as a whole; elsewhere the template's texts are left out.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosslift.llm.tables import stored

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|template|noscript|svg|iframe|textarea|select|object|canvas|title)\b.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^"'<>]|"[^"]*"|'[^']*'|["'])*+)(?:>|(?=<)|\Z)
      | <[!?][^>]*>
      | (?P<text>[^<]+|<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_PART = re.compile(r"[a-z]+")

INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
CLOSED_BY = {"p": frozenset("p div section article main ul ol dl table form h1 h2 h3 h4 h5 h6 blockquote pre figure nav aside header footer hr".split())}
CLOSED_BY |= {"li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"])}
CLOSED_BY |= {"head": frozenset(["body"]), "option": frozenset(["option"])}
# Elements that are not the article, and class, id and role names that say the same of others. Such a name may also hold
# words of BOX_NAMES, as in ad-box; any other word, as in has-sidebar, makes it a name for something else.
OFF_TAGS = frozenset("head nav header footer aside form menu dialog button".split())
OFF_NAMES = frozenset(
    """ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer
    login masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo promotion recommended related replies
    reply share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar""".split()
)
BOX_NAMES = frozenset(
    """area bar block body bottom box btn button buttons container fb form global google group holder icons inner item items js left link links list
    message page panel post posts primary right secondary section site text title top unit widget wrap wrapper x""".split()
)
MAIN_NAMES = frozenset("main content article story post entry".split())
LEAST_PAGES = 3
DEEPEST = 150  # elements further in count as part of the one at this depth, so that no page exhausts the stack
MERGED_AT_ONCE = 64  # groups in which a host's partial wrappers are first merged


def _role(tag: str, rest: str) -> str:
    """off for parts that are not the article, main for names that promise it, else nothing."""
    if tag in ("html", "body"):
        return ""
    if tag in OFF_TAGS:
        return "off"
    names = [n for m in NAMED.findall(rest) for n in "".join(m).lower().split()] if "=" in rest else []
    words = [set(NAME_PART.findall(n)) for n in names]
    off = OFF_NAMES | {"header"} if tag in ("div", "section") else OFF_NAMES
    if any(w & off and w <= off | BOX_NAMES for w in words):
        return "off"
    return "main" if tag in ("article", "main") or any(w & MAIN_NAMES for w in words) else ""


def page_texts(page: str) -> Iterator[tuple[tuple[str, ...], str, bool]]:
    """Each text of a page with the open elements around it and whether it is in a link.

    A break between blocks is an empty text. Elements are named tag or tag.role; inline ones
    count only when they have a role.
    """
    stack: list[tuple[str, tuple[str, ...]]] = []  # the open elements' tags, each with the path to its inside
    is_open: Counter[str] = Counter()
    link = False
    path: tuple[str, ...] = ()

    def close(at: int) -> None:
        is_open.subtract(t for t, _ in stack[at:])
        del stack[at:]

    for m in TOKEN.finditer(page):
        if m["text"]:
            yield path, m["text"], link
            continue
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            link = not m["end"]
        if tag in VOID:
            if tag in ("br", "hr"):
                yield path, "", link
            continue
        role = "" if m["end"] else _role(tag, m["rest"])
        if tag in INLINE and role != "off" and not (m["end"] and is_open[tag]):
            continue
        if m["end"]:
            if tag not in INLINE:
                yield path, "", link
            at = next((i for i in reversed(range(len(stack))) if stack[i][0] == tag), None) if is_open[tag] else None
            if at is not None and (tag not in INLINE or all(t in INLINE for t, _ in stack[at:])):
                close(at)
        else:
            for i in reversed(range(len(stack))):
                if tag in CLOSED_BY.get(stack[i][0], ()):
                    close(i)
                    break
                if stack[i][0] not in INLINE and stack[i][0] not in CLOSED_BY:
                    break
            outside = stack[-1][1] if stack else ()
            if tag not in INLINE:
                yield outside, "", link
            stack.append((tag, _within(outside, f"{tag}.{role}" if role else tag, role)))
            is_open[tag] += 1
        path = stack[-1][1] if stack else ()


def _within(path: tuple[str, ...], name: str, role: str) -> tuple[str, ...]:
    """The path into an element; beyond DEEPEST only the first one with a role is told apart."""
    if len(path) < DEEPEST or (len(path) == DEEPEST and role):
        return (*path, name)
    return path


def page_blocks(page: str) -> Iterator[tuple[tuple[str, ...], str, int, int]]:
    """Each unbroken text of a page with the elements around it, its characters and those in links; breaks are empty texts."""
    around: tuple[str, ...] = ()
    texts: list[str] = []
    chars = link_chars = 0
    for path, text, link in page_texts(page):
        if texts and (not text or path != around):
            yield around, "".join(texts), chars, link_chars
            texts, chars, link_chars = [], 0, 0
        if text:
            size = len(text.strip())
            around, chars, link_chars = path, chars + size, link_chars + size * link
            texts.append(text)
        else:
            yield path, "", 0, 0
    if texts:
        yield around, "".join(texts), chars, link_chars


def text_hash(text: str) -> int:
    """Hash of a text whose white space counts as one space."""
    return xxhash.xxh64_intdigest(" ".join(text.split()))


@dataclass
class Part:
    """A part of a wrapper: an element, what it holds in order, and the text put into its slot.

    `fixed` has the hashes and sizes of the texts that each of the `filled` pages with text here has.
    """

    name: str
    parts: list[Part] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    filled: int = 0
    fixed: dict[int, int] = field(default_factory=dict)

    def pack(self) -> list:
        counts = [self.pages, self.chars, self.link_chars, self.filled, sorted(self.fixed.items())]
        return [self.name, [p.pack() for p in self.parts], self.optional, self.repeated, *counts]

    @classmethod
    def unpack(cls, row: list) -> Part:
        return cls(row[0], [cls.unpack(r) for r in row[1]], *row[2:-1], dict(row[-1]))

    def pattern(self) -> str:
        """The wrapper as a regular expression over tags and text slots."""
        inside = ("#text " if self.chars else "") + " ".join(p.pattern() for p in self.parts)
        mark = "*" if self.optional and self.repeated else "?" if self.optional else "+" if self.repeated else ""
        return f"(<{self.name}> {inside.strip()} </{self.name}>){mark}"


def align(known: Part, other: Part, same_page: bool = False) -> None:
    """Widens `known` until it matches `other` too."""
    if same_page or not (known.filled and other.filled):
        known.fixed = known.fixed | other.fixed
    else:
        known.fixed = {h: n for h, n in known.fixed.items() if h in other.fixed}
    known.filled = max(known.filled, other.filled) if same_page else known.filled + other.filled
    known.chars, known.link_chars = known.chars + other.chars, known.link_chars + other.link_chars
    known.optional, known.repeated = known.optional or other.optional, known.repeated or other.repeated or same_page
    known.pages += 0 if same_page else other.pages
    at = 0
    for part in other.parts:
        place = next((i for i, p in enumerate(known.parts) if p.name == part.name), None)
        if place is None:  # a part that was missing so far
            part.optional = True
            known.parts.insert(at, part)
            at += 1
            continue
        if place >= at:
            for skipped in known.parts[at:place]:
                skipped.optional = True
        else:  # out of order: everything since then may recur
            for again in known.parts[place:at]:
                again.repeated = True
        align(known.parts[place], part, same_page)
        at = max(at, place + 1)
    for missing in known.parts[at:]:
        missing.optional = True


def page_wrapper(page: str) -> Part:
    """The wrapper that a single page makes: its elements, with neighbours of one name as a repeated group."""
    root = Part("#page")
    open_parts: list[Part] = [root]
    names: tuple[str, ...] = ()
    for path, text, chars, link_chars in page_blocks(page):
        if path != names:
            same = next((i for i, (a, b) in enumerate(zip(path, names, strict=False)) if a != b), min(len(path), len(names)))
            del open_parts[same + 1 :]
            for name in path[same:]:
                inside = open_parts[-1].parts
                part = next((p for p in inside if p.name == name), None)
                if part is None:
                    inside.append(part := Part(name))
                else:
                    for again in inside[inside.index(part) :]:
                        again.repeated = True
                open_parts.append(part)
            names = path
        if chars:
            part = open_parts[-1]
            part.chars, part.link_chars, part.filled = part.chars + chars, part.link_chars + link_chars, 1
            part.fixed[text_hash(text)] = chars
    return root


def _inside(part: Part, path: tuple[str, ...]) -> Iterator[tuple[tuple[str, ...], Part]]:
    """The part and those in it with their paths; parts that are off come without what they hold."""
    yield path, part
    for p in part.parts:
        if p.name.endswith(".off"):
            yield (*path, p.name), p
        else:
            yield from _inside(p, (*path, p.name))


def _open_parts(wrapper: Part) -> list[tuple[tuple[str, ...], Part]]:
    """The parts outside all that is off.

    An off part around the host's only article is a container, and so is a form with more
    text than all around it; what they hold counts as outside.
    """

    def is_off(path: tuple[str, ...]) -> bool:
        return bool(path) and path[-1].endswith(".off")

    def has_main(part: Part) -> bool:
        return part.name.endswith(".main") or any(map(has_main, part.parts))

    def plain_chars(parts: list[tuple[tuple[str, ...], Part]]) -> int:
        return sum(p.chars - p.link_chars for _, p in parts)

    every = list(_inside(wrapper, ()))
    found, closed = [x for x in every if not is_off(x[0])], [x for x in every if is_off(x[0])]
    while closed and not any(p.name.endswith(".main") for _, p in found):
        containers = [x for x in closed if has_main(x[1])]
        if not containers:
            inner = {path: [y for y in _inside(p, path) if y[0] == path or not is_off(y[0])] for path, p in closed if p.name == "form.off"}
            containers = [x for x in closed if x[0] in inner and plain_chars(inner[x[0]]) > plain_chars(found)]
        if not containers:
            break
        closed = [x for x in closed if x not in containers]
        for path, part in containers:
            for x in _inside(part, path):
                (closed if is_off(x[0]) and x[0] != path else found).append(x)
    return found


def _is_menu(part: Part) -> bool:
    return part.repeated and part.pages >= LEAST_PAGES and part.link_chars > 0.9 * part.chars


def article_slots(wrapper: Part) -> dict[str, list[int]]:
    """The paths of the slots that hold article text, each with the hashes of the template's texts there.

    Pages that are mostly equal are copies of one page and tell nothing about their template,
    however many there are.
    """
    slots = [(path, p) for path, p in _open_parts(wrapper) if p.chars and (any(n.endswith(".main") for n in path) or not _is_menu(p))]
    shared = sum(p.filled * sum(p.fixed.values()) for _, p in slots if p.filled > 1)
    differing = sum(p.chars for _, p in slots) - shared
    told = differing >= shared
    return {"/".join(path): sorted(p.fixed) if told and p.filled >= min(LEAST_PAGES, wrapper.pages) > 1 else [] for path, p in slots}


@lru_cache(4096)
def _slots(packed: str) -> dict[tuple[str, ...], frozenset[int]]:
    return {tuple(s.split("/")) if s else (): frozenset(fixed) for s, fixed in json.loads(packed).items()}


def article_text(page: str, slots: dict[tuple[str, ...], frozenset[int]]) -> str:
    """The texts in the given slots of the article element, else of the main one, else of parts named like it, else of the page.

    An element with less than half the text of the next wider choice is a teaser in it, not the
    article; only the whole page is no such choice.
    """
    choices: list[list[str]] = [[], [], [], []]
    for path, text, _, _ in page_blocks(page):
        if not text:
            for texts in choices:
                texts.append(" ")
        elif path in slots:
            rank = 0 if "article.main" in path else 1 if "main.main" in path else 2 if any(p.endswith(".main") for p in path) else 3
            if rank == 0 or not slots[path] or text_hash(text) not in slots[path]:
                for texts in choices[rank:]:
                    texts.append(html.unescape(text))
    article, main, named, whole = (" ".join("".join(c).split()) for c in choices)
    best = article
    for wider in (main, named):
        if 2 * len(best) < len(wider):
            best = wider
    return best or whole


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) for each host of `pages`, which has host and html; see `Part.pack` for the format."""

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[str, Part] = {}
            for host, page in zip(batch["host"], batch["html"], strict=True):
                own = page_wrapper(page or "")
                if host in found:
                    align(found[host], own)
                else:
                    found[host] = own
            yield pd.DataFrame({"host": list(found), "wrapper": [json.dumps(p.pack()) for p in found.values()]}, dtype=object)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        rows = sorted(group["wrapper"])
        whole = Part.unpack(json.loads(rows[0]))
        for row in rows[1:]:
            align(whole, Part.unpack(json.loads(row)))
        return pd.DataFrame({"host": group["host"].iloc[:1], "wrapper": [json.dumps(whole.pack())]})

    shape = "host string, wrapper string"
    parts = pages.select("host", "html").mapInPandas(infer, shape)
    some = parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(MERGED_AT_ONCE))).applyInPandas(merge, shape)
    return some.groupBy("host").applyInPandas(merge, shape)


def extract_articles(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    `pages` needs page_id, url and html; other columns are ignored. Returns page_id, url, text
    (character references decoded, white space runs as one space; empty when there is none,
    as for a null page) and n_chars. Pages with a null url share a wrapper.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", host.alias("host"), F.col("html").cast("string").alias("html"))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"host": batch["host"], "slots": [json.dumps(article_slots(Part.unpack(json.loads(w)))) for w in batch["wrapper"]]}, dtype=object)

    slots = stored(host_wrappers(rows).mapInPandas(choose, "host string, slots string"), "page-slots")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article_text(p.as_py() or "", _slots(s.as_py())) for p, s in zip(batch.column(2), batch.column(3), strict=True)]
            columns = [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["page_id", "url", "text", "n_chars"])

    schema = T.StructType([rows.schema["page_id"], rows.schema["url"], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    return rows.join(slots, "host").select("page_id", "url", "html", "slots").mapInArrow(read, schema)

"""The text-preparation operators against brute force on small rows.

All texts, credentials, addresses and pages here are made up for the tests.
"""

from __future__ import annotations

import json
import os
import random
import re
import time
import zlib

import numpy as np
import pytest

from crosslift.llm import decontamination, lines, mixing, pages, personal, quality, secrets, simhash, vectors, wavelet
from crosslift.llm.components import components, local_roots
from crosslift.llm.queries import tokenizer_definition

WORDS = "river stone amber quiet lantern orchard velvet compass meadow harbor thistle copper willow ember saddle".split()


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, rows):
    """Rows (doc_id, text) with an extra column whose name clashes with results."""
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, size string")


ODD = [(None, None), (50, None), (51, ""), (52, " \n\t "), (53, "one"), (53, "one"), (54, "é—" * 20_000)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901), (7, 7)], "a long, b long")
    got = {r.node: r.representative for r in components(links, "test").collect()}
    assert len({got[i] for i in range(201)}) == 1 and got[900] == got[901] != got[0] and len(got) == 203
    assert components(links.limit(0), "test").count() == 0


def test_simhash_groups(spark):
    texts = [(i, prose(i, 300)) for i in range(12)] + [(20 + i, prose(i, 300) + " last") for i in range(12)] + [(40, prose(3, 300))]
    got = simhash.near_duplicates(documents(spark, texts + ODD)).collect()
    assert len(got) == len(texts + ODD)
    marks = np.array([int(r.fingerprint, 16) for r in got], np.uint64)
    a, b = np.nonzero(np.bitwise_count(marks[:, None] ^ marks[None, :]) <= 4)
    root = local_roots(len(got), a, b)
    ids = [r.doc_id for r in got]
    for i, r in enumerate(got):
        assert r.component_id == min((x for x, y in zip(ids, root, strict=True) if y == root[i] and x is not None), default=None)
    assert {r.component_id for r in got if r.doc_id in (50, 51, 52)} == {50}
    with pytest.raises(ValueError):
        simhash.near_fingerprints(spark.range(1).toDF("fingerprint"), 3)


def test_benchmark_passages(spark, monkeypatch):
    item = prose(1, 25)
    docs = [(1, prose(2, 30) + " " + item.upper() + ", " + prose(3, 5)), (2, prose(4, 40)), (3, "before Short Item after"), (4, " ".join(item.split()[:9]))]
    benchmark = spark.createDataFrame([(7, item), (8, "short item"), (9, None), (10, prose(5, 60))], "item_id long, text string")
    for size in (16_000_000, 100):  # in one block and in several
        monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", size)
        got = {r.doc_id: r for r in decontamination.contamination(documents(spark, docs), benchmark).collect()}
        assert (got[1].n_words, got[1].n_hit, got[1].n_items) == (60, 25, 1)
        assert [tuple(m) for m in got[1].matches] == [("7", 30, 25)]
        assert (got[3].n_hit, got[3].contaminated) == (2, True)
        assert not got[2].contaminated and not got[4].contaminated
    assert decontamination.contamination(documents(spark, ODD), benchmark.limit(0)).where("contaminated").count() == 0
    assert sorted(r.doc_id for r in decontamination.without_contaminated(documents(spark, docs), benchmark).collect()) == [2, 4]


def test_benchmark_matches_are_verbatim(spark):
    """Against plain search: the hits, and passages that the item holds word for word and that no further word extends."""
    draw, window = random.Random(9), 3
    items = {str(i): draw.choices("abcd", k=draw.choice([0, 1, 2, 5, 12, 30])) for i in range(12)}
    docs = {i: draw.choices("abcde", k=draw.randrange(40)) for i in range(60)}
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id string, text string")
    got = decontamination.contamination(documents(spark, [(i, " ".join(w)) for i, w in docs.items()]), benchmark, window).collect()
    for r in got:
        words, hit, owners = docs[r.doc_id], set(), set()
        for name, item in items.items():
            size = min(window, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
            places = [i for i in range(len(words) - size + 1) if tuple(words[i : i + size]) in windows]
            hit |= {i + k for i in places for k in range(size)}
            owners |= {name} if places else set()
            own, text = [m for m in r.matches if m.item_id == name], f" {' '.join(item)} "
            assert {i for m in own for i in range(m.word, m.word + m.n_words)} == {i + k for i in places for k in range(size)}
            for m in own:
                assert f" {' '.join(words[m.word : m.word + m.n_words])} " in text
                assert m.word + m.n_words == len(words) or f" {' '.join(words[m.word : m.word + m.n_words + 1])} " not in text
        assert (r.n_words, r.n_hit, r.n_items) == (len(words), len(hit), len(owners))


def test_article_text():
    page = """<html><head><title>t</title><script>"</p><article>no"</script></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>Fish &amp; chips</h1><p>One <b>tw</b>o<br>three<p>four <a href=x>link</a>
    <aside>side</aside><div class="ad-box">Buy</div><form><label>Name</label></form><section id=comments><p>Nice!</p></section><p>end</article><footer>f</footer>"""
    slots = pages._slots(json.dumps(pages.article_slots(pages.page_wrapper(page))))
    assert pages.article_text(page, slots) == "Fish & chips One two three four link end"


@pytest.mark.parametrize(
    "page",
    [
        '<body class="single-post has-sidebar"><p>{}</p><div class="sidebar">side</div>',
        '<div class="content no-sidebar"><p>{}</p><div class="right-sidebar">side</div></div>',
        '<div class="modal"><nav>menu</nav><article><p>{}</p></article></div><footer>end</footer>',
        '<a href="#x">Skip</a><form id="page"><nav>menu</nav><div><p>{}</p></div></form>',
    ],
)
def test_elements_around_the_article_do_not_hide_it(page):
    text = prose(1, 30)
    page = page.format(text)
    slots = pages._slots(json.dumps(pages.article_slots(pages.page_wrapper(page))))
    assert pages.article_text(page, slots).removeprefix("Skip ") == text


def test_pages_of_a_host_share_a_wrapper(spark):
    made = [(i, "http://a.example/x", f"<nav>m{i}</nav><article><p>{prose(i, 20)}</p>{'<ul><li>a<li>b</ul>' * (i % 2)}</article>") for i in range(6)]
    rows = spark.createDataFrame([*made, (90, None, None), (91, "http://a.example/", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in pages.extract_articles(rows).collect()}
    assert got == {i: prose(i, 20) + " a b" * (i % 2) for i in range(6)} | {90: "", 91: ""}
    wrapper = pages.page_wrapper(made[0][2])
    pages.align(wrapper, pages.page_wrapper(made[1][2]))
    assert "(<li> #text </li>)+" in wrapper.pattern() and "</ul>)?" in wrapper.pattern()


def test_texts_of_the_template_are_no_article(spark):
    frame = "<div class=q1>All rights are ours.</div><div class=q2><p>{}</p><p>{}</p><p>Write to us.</p></div><div class=q1>Printed on paper.</div>"
    made = [(i, "http://a.example/x", frame.format(prose(i, 20), prose(i + 50, 9))) for i in range(4)]
    copies = [(10 + i, "http://b.example/x", frame.format(prose(1, 20), "same")) for i in range(3)]
    got = {r.page_id: r.text for r in pages.extract_articles(spark.createDataFrame(made + copies, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"{prose(i, 20)} {prose(i + 50, 9)}" for i in range(4))
    assert all(prose(1, 20) in got[10 + i] for i in range(3))


@pytest.mark.parametrize("n", [2, 3, 9])
def test_near_copies_keep_their_article(spark, n):
    frame = "<div><p>{}</p><p>{}</p><p>Copy {}.</p></div>"
    made = [(i, "http://a.example/x", frame.format(prose(1, 40), prose(2, 30), i)) for i in range(n)]
    got = {r.page_id: r.text for r in pages.extract_articles(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert got == {i: f"{prose(1, 40)} {prose(2, 30)} Copy {i}." for i in range(n)}


def test_deep_and_broken_pages(spark):
    """Pages with 5,000 nested elements, with elements closed that were never open, and a megabyte of tags without an end."""
    text = prose(3, 50)
    deep = "<div>" * 5_000
    made = ["<nav>menu</nav>" + deep + f"<p>{text}</p><div class=sidebar>side</div>" + "</div>" * 5_000, deep + "</p></ul>" * 5_000 + text,
            f"<p>{text}</p>" + "<a " * 350_000, f"<p>{text}</p>" + "<a \"" * 250_001, f"<p title='it>{text}</p>"]
    rows = spark.createDataFrame([(i, f"http://{i}.example/x", page, "x") for i, page in enumerate(made)], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in pages.extract_articles(rows).collect()}
    assert got == dict.fromkeys(range(5), text)
    assert pages.extract_articles(rows.limit(0)).count() == 0


def test_a_teaser_is_not_the_article():
    page = f"<main><h1>Title</h1><p>{prose(1, 60)}</p><article>Read this too</article></main>"
    slots = pages._slots(json.dumps(pages.article_slots(pages.page_wrapper(page))))
    assert prose(1, 60) in pages.article_text(page, slots)


def test_lists_of_links_stay_in_the_article(spark):
    links = "<ul><li><a href=a>{0} one</a><li><a href=b>{0} two</a></ul>"
    made = [(i, "http://a.example/x", f"{links.format('menu')}<article><p>{prose(i, 20)}</p>{links.format(i)}</article>") for i in range(4)]
    got = {r.page_id: r.text for r in pages.extract_articles(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert got == {i: f"{prose(i, 20)} {i} one {i} two" for i in range(4)}


def test_repeated_lines(spark):
    shared = "First line here.\nSecond line here.\nThird one. Fourth one."
    docs = [(1, "Own start.\n" + shared), (2, shared + "\nOwn end."), (3, "Third one.\nOther."), (4, None)]
    got = {r.doc_id: (r.text, r.n_removed) for r in lines.without_repeated_lines(documents(spark, docs)).collect()}
    assert got == {1: (docs[0][1], 0), 2: ("Own end.", 4), 3: (docs[2][1], 0), 4: (None, 0)}
    assert lines.without_repeated_lines(documents(spark, ODD)).count() == len(ODD)


def test_copies_of_short_texts_are_removed(spark):
    docs = [(1, "Only line here"), (2, "Only line here"), (3, "One. Two."), (4, "One. Two."), (5, "Two."), (6, "One. Two. Three.")]
    got = {r.doc_id: (r.text, r.n_removed) for r in lines.without_repeated_lines(documents(spark, docs)).collect()}
    assert got == {i: (t, 0) for i, t in docs} | {2: ("", 1), 4: ("", 2)}


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    draw = random.Random(5)
    odd = ["a <|endoftext|> b", "x<|endoftext|>"] + ["".join(draw.choices(["a", "b's", "'", "  ", " ", "\n", "\t", ".", "1", "é", "—", " ", "日"], k=draw.randint(0, 12))) for _ in range(400)]
    rows = [(i, t) for i, t in enumerate([*odd, prose(1, 500)], 100)] + ODD
    definition = tokenizer_definition()
    wavelet.write_token_files(documents(spark, rows), str(tmp_path / "t"), definition)
    got = wavelet.read_token_files(spark, str(tmp_path / "t")).orderBy("start").collect()
    plain, start = Tokenizer.from_str(definition), 0
    for (doc_id, text), r in zip(sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0)), got, strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(r) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_wavelet_matrix():
    ids = np.array(random.Random(2).choices([0, 1, 5, 70, 40_000], k=9000), np.uint32)
    matrix = wavelet.WaveletMatrix.of(ids)
    assert (matrix.ids() == ids).all() and all(matrix[i] == ids[i] for i in range(0, 9000, 97))
    for token in (0, 5, 40_000, 6, 1 << 20):
        at = np.flatnonzero(ids == token)
        assert matrix.rank(token) == len(at) and matrix.rank(token, 4097) == (at < 4097).sum()
        assert all(matrix.select(token, k) == at[k] for k in range(0, len(at), 211))
    assert len(wavelet.WaveletMatrix.of(np.zeros(0, np.uint32)).ids()) == 0


def test_secrets_follow_constants():
    text = 'key_one = "aB3xk9Qm2Lz0"\nconn.password = key_one\nnote = "aB3xk9Qm2Lz1"\nAPI_KEY: zzTop123\npassword=abc secret=token:abcdefg'
    base, every = secrets.secret_spans(text)
    assert [(k, text[a:b]) for k, a, b in base] == [("assign", "password = key_one"), ("assign", "API_KEY: zzTop123")]
    assert [text[a:b] for k, a, b in every if k == "literal"] == ["aB3xk9Qm2Lz0"]


@pytest.mark.parametrize(
    ("text", "literal"),
    [  # credentials made up for the test
        ("AWS_SECRET_ACCESS_KEY=wJq1rXUt9FEM/K7MD+bPx", "wJq1rXUt9FEM/K7MD+bPx"),
        ("[db]\nuser = me\nDB_PWD = x7Kq:9(s,Lm2 # live\n", "x7Kq:9(s,Lm2"),
        ("run DB_USER=me DB_PWD=x7Kq9sLm2 now", "x7Kq9sLm2"),
        ("app:\n  private_key: abc9Kd83hQz\n", "abc9Kd83hQz"),
        ("private_key: |\n  -----BEGIN PRIVATE KEY-----\n  aB3x\n  -----END PRIVATE KEY-----\n", "-----BEGIN PRIVATE KEY-----\n  aB3x\n  -----END PRIVATE KEY-----"),
        ('private_key: "-----BEGIN PRIVATE KEY-----\\naB3x\\n"', "-----BEGIN PRIVATE KEY-----\\naB3x\\n"),
        ('passphrase = "copper lantern quiet 7 orchard"', "copper lantern quiet 7 orchard"),
        (f'signing_key = "{"aB3xk9Qm2Lz0" * 500}"', "aB3xk9Qm2Lz0" * 500),
        ("db_pwd = user.name\napi_auth = get_auth(1)\nkey_file=/etc/a/b.pem\npwd_hint = 'Please enter it here'", None),
    ],
)
def test_secrets_in_configuration(text, literal):
    assert [text[a:b] for k, a, b in secrets.secret_spans(text)[1] if k == "literal"] == [literal] * (literal is not None)


@pytest.mark.parametrize("text", [f"db_pwd{' ' * 90}={' ' * 90}{{}}", "a" * 300 + "_pwd = {}", "db_pwd = {}" + " " * 300_000 + "\nnext", "db_pwd = {}" + " " * 300_000 + "# why", "x = 1\n" + "word " * 60_000 + "\ndb_pwd={}"])
def test_secrets_of_any_spacing(text):
    """Long names and runs of blanks hide nothing, and take time in proportion to their length."""
    text, began = text.format("x7Kq9sLm2"), time.process_time()
    assert [text[a:b] for k, a, b in secrets.secret_spans(text)[1] if k == "literal"] == ["x7Kq9sLm2"]
    assert time.process_time() - began < 5


def plain_base_spans(text):
    """The three patterns as they are stated, each searched for from left to right."""
    kinds = (("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
             ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24))
    found = [(m.start(), i, kind, m.end()) for i, (kind, p, test) in enumerate(kinds) for m in re.finditer(p, text, re.IGNORECASE if not i else 0) if test(m)]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def test_base_secrets_match_the_plain_patterns():
    draw = random.Random(6)
    parts = ["password", "Secret", "TOKEN", "api_key", "apikey", "=", ":", " ", " ", '"', "'", "abc1", "/x.", "AKIA", "Z9" * 9, "0af3" * 3, "é", "\n"]
    for _ in range(3_000):
        text = "".join(draw.choices(parts, k=draw.randrange(14)))
        assert secrets.secret_spans(text)[0] == plain_base_spans(text)


def test_secret_rows(spark):
    got = secrets.find_secrets(documents(spark, [(1, "AKIA" + "A1" * 8 + " " + "0af" * 8), *ODD])).collect()
    assert len(got) == 1 + len(ODD) and (got[0].n_access, got[0].n_hex, got[0].spans) == (1, 1, "access:0:20,hex:21:45")


def test_personal_patterns():
    email, draw = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), random.Random(3)
    for _ in range(3000):
        text = "".join(draw.choices("ab@.@-. 12_", k=draw.randint(0, 25)))
        assert [s[1:] for s in personal.base_spans(text) if s[0] == "email"] == [m.span() for m in email.finditer(text)]
    text = "at 10.0.0.256 or 10.0.0.25, card 4111-1111 1111 1111, not 4111111111111112, call +1 (555) 010-9999."
    assert [(k, text[a:b]) for k, a, b in personal.base_spans(text)] == [("ip", "10.0.0.25"), ("card", "4111-1111 1111 1111"), ("phone", "+1 (555) 010-9999")]


def test_revealing_words(spark):
    docs = [(i, f"{prose(i, 4)} zorbax joe@x.example.com {prose(i + 9, 4)}") for i in range(3)] + [(10 + i, prose(i, 200)) for i in range(40)]
    found = {r.doc_id: r.spans for r in personal.find_personal_data(documents(spark, docs + ODD)).collect()}
    for i in range(3):
        terms = [docs[i][1][int(a) : int(b)] for k, a, b in (s.split(":") for s in found[i].split(",")) if k == "term"]
        assert terms == ["zorbax"]
    assert found[10] == "" and found[None] == ""
    clean = {r.doc_id: r.text for r in personal.without_personal_data(documents(spark, docs)).collect()}
    assert "[email]" in clean[0] and "zorbax" not in clean[0] and clean[10] == docs[3][1]


def test_revealing_words_count_in_whole_documents(spark):
    """A word far from the address, and in a document without it, is found; copies of one document prove nothing."""
    docs = [(i, f"{prose(i, 90)} Zorbax {prose(i + 9, 90)} joe@x.example.com {prose(i + 5, 9)}") for i in range(3)]
    docs += [(5, f"Only zorbax {prose(8, 20)}"), (None, "zorbax"), (None, "+1 555 010 9999")] + [(10 + i, prose(i, 3_000)) for i in range(40)]
    docs += [(60 + i, f"Quuxly {prose(70, 50)} ann@x.example.com copy {i}") for i in range(3)]
    rows = documents(spark, docs).withColumnRenamed("size", "row")
    found = {}
    for r in personal.find_personal_data(rows).collect():
        found.setdefault(r.doc_id, []).append(r.spans)
    for i, text in docs:
        if i is not None:
            terms = [text[int(a) : int(b)].lower() for k, a, b in (s.split(":") for s in found[i][0].split(",") if s) if k == "term"]
            assert terms == ["zorbax"] * text.lower().count("zorbax")
    assert sorted(found[None]) == ["phone:0:15", "term:0:6"]
    assert {r.text for r in personal.without_personal_data(rows).where("doc_id is null").collect()} == {"", "[phone]"}
    assert personal.find_personal_data(rows.limit(0)).count() == 0


def test_linked_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((60, 32))
    near = base[:30] + 0.12 * rng.standard_normal((30, 32))
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(base)] + [(100 + i, v.tolist(), i % 3) for i, v in enumerate(near)] + [(200, base[0].tolist(), 0), (201, base[0].tolist(), 1)]
    odd = [(300, None, 0), (301, [0.0] * 32, 0), (302, [float("nan")] * 32, 0), (303, base[0].tolist(), None), (304, [], 0), (305, [1.0, None], 0)]
    got = {r.vec_id: r for r in vectors.linked_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    units, label = vectors.unit(np.array([r[1] for r in rows])), np.array([r[2] for r in rows])
    link = (units @ units.T >= 0.93) & (label[:, None] == label[None, :])
    root = local_roots(len(rows), *np.nonzero(link))
    for i, r in enumerate(rows):
        assert (got[r[0]].n_links, got[r[0]].component_id) == (link[i].sum() - 1, min(rows[j][0] for j in np.flatnonzero(root == root[i])))
    assert all((got[r[0]].n_links, got[r[0]].component_id, got[r[0]].kept) == (0, r[0], True) for r in odd)


def test_tables_grow_with_the_vectors():
    """Pairs at the threshold meet in some table; unrelated ones meet ever more rarely as there are more vectors."""
    rng = np.random.default_rng(2)
    a, b = (vectors.unit(rng.standard_normal((4_000, 24))) for _ in range(2))
    across = vectors.unit(b - a * (a * b).sum(1, keepdims=True))
    near = 0.93 * a + np.sqrt(1 - 0.93**2) * across
    shares, label = [], np.zeros(len(a), np.int64)
    assert vectors.table_sizes(1_000, 0.93) == vectors.table_sizes(50_000, 0.93) == (32, 10)
    for rows in (50_000, 5_000_000):
        sizes = vectors.table_sizes(rows, 0.93)
        own, other, far = (vectors.buckets(x, label, *sizes) for x in (a, near, across))
        assert (own == other).any(axis=1).mean() >= 0.995
        shares.append((own == far).any(axis=1).mean())
    assert shares[1] < shares[0] / 10


def test_quality_learns_from_labels(spark):
    good, bad = [(i, prose(i, 80)) for i in range(150)], [(500 + i, prose(i, 80).upper().replace(" ", "!! ")) for i in range(150)]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in good + bad] + [(900, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i < 500)) for i, _ in good + bad if i % 3], "doc_id long, quality int")
    got = {r.doc_id: r.kept for r in quality.quality_scores(docs, labels).collect()}
    held = [i for i, _ in good + bad if i % 3 == 0]
    assert sum(got[i] == (i < 500) for i in held) >= 0.97 * len(held) and len(got) == len(rows)
    assert quality.good_documents(docs, labels.limit(0)).count() == len(rows)


def test_mix_meets_its_targets(spark):
    rows = [(i, "abc d"[i % 5 : i % 5 + 1].strip() or None, prose(i, 30 + i % 90)) for i in range(300)] + [(900, "a", None), (901, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows) and all(r.taken <= 3 * r.size for r in got)
    total = sum(r.size for r in got)
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        assert sum(r.taken for r in got if r.source == source) == pytest.approx(target, rel=0.05)
    assert sorted(map(str, mixing.mix(docs.repartition(5)).collect())) == sorted(map(str, got))
    assert mixing.mix(docs.limit(0)).count() == 0
    few = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000)], "source string, size long")
    # a stops at 3 times its size; the other 1980 words go 2 to 1.
    assert {r.source: round(r.target) for r in mixing.source_targets(few).collect()} == {"a": 30, "b": 1320, "c": 660}

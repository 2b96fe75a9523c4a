"""Duplicate removal, search and packing against brute force. All texts are made up for the test."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

from pricelake.llm.components import connected_components
from pricelake.llm.decontamination import build_index, search_index
from pricelake.llm.html_text import extract_main_text, learn_wrapper, main_text
from pricelake.llm.jaccard_join import signatures, similar_documents
from pricelake.llm.line_dedup import remove_repeated_lines
from pricelake.llm.packing import pack_documents
from pricelake.llm.passages import remove_repeated_passages
from pricelake.llm.vector_dedup import similar_vectors

SCHEMA = "doc_id long, text string, source string, id string, component string"


def roots(nodes: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    out = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            out[a] = out[b] = min(out[a], out[b])
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Prose with copies, near copies, shared lines, and odd rows; two columns have clashing names."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefghijklmnopqrstuvwxyzé") for _ in range(draw.randint(2, 8)))
    lines = [" ".join(word() for _ in range(12)) for _ in range(200)]
    texts = ["\n".join(draw.choice(lines) for _ in range(draw.randint(1, 4))) + "\n" + " ".join(word() for _ in range(draw.randint(1, 80))) for _ in range(60)]
    for text in texts[:12]:
        words = text.split(" ")
        for _ in range(4):
            words[draw.randrange(len(words))] = word()
            texts += [text, " ".join(words), "X\n" + text[draw.randrange(30):]]
    texts += [None, "", " \n ", "one", "one two", "ONE", "\n\n\n\n", " ".join(word() for _ in range(20000))]
    draw.shuffle(texts)
    return [(i * 3, text, draw.choice(["a", "b", None]), "x", None) for i, text in enumerate(texts)]


def test_components(spark):
    draw = random.Random(6)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(200)] + [(1000 + i, 1001 + i) for i in range(70)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = roots(sorted({n for link in links for n in link}), links)
    assert all(found.get(n, n) == root for n, root in expected.items())


def test_similar_documents(spark, rows):
    sets = {}
    for i, text, *_ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = roots(list(sets), links)
    found = {r.id: (r.size, r.component) for r in similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: (len(sets[i]), expected[i]) for i in sets}


def test_rows_without_id_and_repeated_ids_join_their_group(spark):
    words = [f"w{k}" for k in range(200)]
    near = [" ".join(words[:k] + ["new"] + words[k + 1:]) for k in (20, 90, 160)]
    rows = [(None, near[0]), (7, near[1]), (8, near[2]), (9, "quite another text of seven words"), (9, near[0] + " end"), (None, "alone here")]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), percent=80).collect()
    assert sorted((r.id or 0, r.component or 0) for r in found) == [(0, 0), (0, 7), (7, 7), (8, 7), (9, 7), (9, 9)]
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("size", [300, 3000])
def test_unrelated_sets_share_no_signature(size):
    draw = np.random.default_rng(3)
    names = [set(signatures(np.unique(draw.integers(0, 1 << 63, size).astype(np.uint64) * np.uint64(2)), 80).tolist()) for _ in range(60)]
    shared = sum(bool(a & b) for k, a in enumerate(names) for b in names[:k])
    assert shared <= 0.02 * 60 * 59 / 2


def test_similar_vectors(spark):
    draw = np.random.default_rng(7)
    base = draw.normal(size=(60, 16))
    v = np.concatenate([base, base[:20], base[:30] + 0.25 * draw.normal(size=(30, 16))])
    vectors = [(i, x.tolist()) for i, x in enumerate(v)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, []), (904, [1.0, None])]
    found = {r.id: (r.n_links, r.component) for r in similar_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), recall=0.9999).collect()}
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    expected = roots(list(range(len(v))), [(int(a), int(b)) for a, b in np.argwhere(linked) if a < b])
    assert {i: found[i] for i in range(len(v))} == {i: (int(linked[i].sum()) - 1, expected[i]) for i in expected}
    assert all(found[i] == (0, i) for i in range(900, 905))


def test_repeated_lines(spark, rows):
    seen, expected = set(), {}
    for i, text, *_ in rows:
        lines = text.split("\n") if text is not None else []
        gone = set()
        for k in range(max(1, len(lines) - 2)):
            window = tuple(x.strip(" ") for x in lines[k:k + 3])
            if any(window):
                gone |= set(range(k, k + 3)) if window in seen else set()
                seen.add(window)
        expected[i] = None if text is None else "\n".join(x for k, x in enumerate(lines) if k not in gone)
    found = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert {r.doc_id: r.text for r in found.collect()} == expected
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
    assert {r.doc_id: r.n_removed_lines for r in remove_repeated_lines(found).collect()}.keys() == expected.keys()


def test_repeated_sentences(spark):
    shared = "Rain fell all night. Was the bridge safe? Nobody went to look."
    texts = [
        f"First of all.\n{shared}", f"New start. {shared} New end.", f"One more. {shared}\nLast line.", f"{shared}  Alone here.", "Short one. Two.", "Short one. Two.",
        "Books by J. R. R. Tolkien sell.", "Films of J. R. R. Tolkien's books.", "雨下了一夜。桥安全吗？没有人去看。", "新的。雨下了一夜。桥安全吗？没有人去看。",
    ]
    found = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in found] == [texts[0], "New start. New end.", "One more. \nLast line.", "Alone here.", texts[4], "", *texts[6:9], "新的。"]
    assert [r.n_removed_lines for r in found] == [0, 3, 3, 3, 0, 2, 0, 0, 0, 3]


def test_repeated_passages(spark, rows):
    seen, expected = {}, {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            covered[k:k + 50] |= seen.setdefault(data[k:k + 50], i) < i
        expected[i] = (len(data), int(covered.sum()), bytes(np.frombuffer(data, np.uint8)[~covered]))
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in found} == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_benchmark_search(spark, rows, block_bytes):
    split = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower())
    items = [(k, " ".join(split(text)[3:40])) for k, (_, text, *_) in enumerate(rows[::9])] + [(77, "One two"), (78, None), (79, "?!"), (None, "one")]
    expected = {}
    for i, text, *_ in rows:
        words, hit, names = split(text), set(), set()
        for name, item in items:
            own = split(item) if name is not None else []
            for run in {tuple(own[k:k + 10]) for k in range(max(1, len(own) - 9))} if own else ():
                for k in range(len(words) - len(run) + 1):
                    if tuple(words[k:k + len(run)]) == run:
                        hit |= set(range(k, k + len(run)))
                        names.add(str(name))
        expected[i] = (len(words), len(hit), names)
    found = search_index(build_index(spark.createDataFrame(rows, SCHEMA)), spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    assert {r.doc_id: (r.n_words, sum(b - a for a, b in zip(r.starts, r.ends)), set(r.item_ids)) for r in found.collect()} == expected


def test_packing_round_trip(spark, rows):
    pieces: dict[int, dict[int, str]] = {}
    for r in pack_documents(spark.createDataFrame(rows, SCHEMA), capacity=1000).collect():
        at, held = 0, {}
        assert len(r.text) == r.n_chars <= 1000
        for i, start, length in zip(r.doc_ids, r.starts, r.lengths):
            pieces.setdefault(i, {})[start] = held[i] = r.text[at:at + length]
            at += length
        whole = [dict((x[0], x[1]) for x in rows)[i] for i in r.doc_ids]
        assert len(set(whole)) == len(whole)
    assert {i: "".join(p for _, p in sorted(x.items())) for i, x in pieces.items()} == {i: text for i, text, *_ in rows if text}


def test_page_text(spark):
    page = '<html><head><title>t</title></head><body><nav>menu</nav><div class="ad">buy</div><article><h1>Head {0}</h1><p><b>A &amp; b{0}<br>c<p>d  \n e{0}<script>"</p>"</script></article><div id="comments">no</div><footer>f</footer>'
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)] + [(90, None, "plain <i>te</i>xt"), (91, "x", None), (92, "http://a.example/", "<p" * 50 + "<b>" * 3000 + "deep")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Head {i} A & b{i} c d e{i}" for i in range(8))
    assert found[90] == "plain text" and found[91] == "" and found[92].endswith("deep")
    assert main_text("<p>a</p><p>b</p>", "") == "a b"


def test_page_frames_are_no_asides():
    page = '<body class="has-sidebar menu"><main class="no-sidebar"><article class="post category-social"><div class="ad-free">text</div><div class="box ad">buy</div></article></main></body>'
    assert main_text(page, "") == "text"


def test_title_and_lead_stay_beside_a_long_body():
    pages = [f'<body><p>Site</p><article><h1>Head {i}</h1><p>Lead {i}</p><div class="body"><p>{f"long {i} " * 90}</p></div></article></body>' for i in range(4)]
    assert main_text(pages[1], learn_wrapper(pages)).startswith("Head 1 Lead 1 long 1")


def test_pages_without_head_end_and_titles_in_article_headers():
    assert main_text("<head><title>t</title><body><header>Site</header><article><header><h1>Title</h1></header><p>text</article>") == "Title text"


def test_menus_below_many_levels_stay_out():
    assert main_text("<div>" * 5000 + "text<ul class=menu><li><div>Home</div><li>About</ul>") == "text"


def test_template_blocks_inside_the_article_are_left_out():
    page = '<body><article id="post-{0}" class="post post-{0}"><p>All rights kept.</p><h1>Head {0}</h1>{1}<p>Copies {2}.</p></article></body>'
    pages = [page.format(i, "".join(f"<p>A paragraph of page {i} with number {k}.</p>" for k in range(1 + i % 4)), "of a text may differ" if i == 3 else "are free") for i in range(9)]
    assert main_text(pages[2], learn_wrapper(pages)) == "Head 2 " + "".join(f"A paragraph of page 2 with number {k}. " for k in range(3)) + "Copies are free."
    copies = [pages[0].replace("post-0", f"post-{k}") for k in range(9)]
    assert main_text(copies[1], learn_wrapper(copies)) == main_text(copies[1])


def test_each_layout_has_its_own_wrapper(spark):
    post = '<body><p>Shop</p><div class="post"><h1>Head {0}</h1><p>Text {0}</p></div></body>'
    wiki = '<body><section><p>Wiki</p><main><p>Entry {0}</p></main></section></body>'
    rows = [(i, "http://b.example/", (post if i % 2 else wiki).format(i)) for i in range(60)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Head {i} Text {i}" if i % 2 else f"Entry {i}" for i in range(60)}
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_long_pages_are_aligned_in_bearable_time():
    page = lambda i: "<body><p>Site</p><article>" + "".join(f"<h2>h {i} {k}</h2><p>p {i} {k}</p>" for k in range(5000)) + "</article></body>"
    started = time.monotonic()
    assert main_text(page(0), learn_wrapper([page(0), page(1)])).startswith("h 0 0 p 0 0 h 0 1")
    assert time.monotonic() - started < 60

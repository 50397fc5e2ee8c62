"""Web pages, archives and embeddings: exact round trips and plain comparisons on small odd tables."""

import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from basketlens.llm import near_vectors, page_text, web_archive
from basketlens.llm.components import components
from basketlens.session import new_run_id, work_path


def test_vectors_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + rng.normal(size=16) * (0.05 + i % 5 * 0.07)).tolist()) for i in range(150)]
    rows += [(200, rows[0][1]), (201, rows[0][1]), (202, [2 * x for x in rows[0][1]]), (203, [0.0] * 16), (204, None),
             (205, [float("nan")] * 16), (206, [None, 1.0]), (207, []), (208, [1.0, 2.0]), (209, [2.0, 4.0])]
    found = {r.vec_id: r for r in near_vectors.link_vectors(
        spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<double>, links int")).collect()}
    sound = [(i, np.array(v)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: {j for j, y in sound if j != i and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.9}
             for i, x in sound}
    assert len(found) == len(rows)
    for i, _ in rows:
        reached, todo = {i}, [i]
        while todo:
            new = links.get(todo.pop(), set()) - reached
            reached |= new
            todo += new
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (len(links.get(i, ())), min(reached), min(reached) == i)
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert near_vectors.link_vectors(none).count() == 0


def test_cells_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 20)  # many cells and blocks
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(40, 8)).repeat(6, axis=0) + rng.normal(size=(240, 8)) * 0.25
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(1) - 1
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id bigint, embedding array<double>")
    assert [r.n_links for r in near_vectors.link_vectors(table).orderBy("vec_id").collect()] == want.tolist()


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 300).select(F.col("id"), F.col("id") + 1).union(spark.createDataFrame([(900, 901), (5, 5)], "a bigint, b bigint"))
    found = {r.id: r.component for r in components(chain).collect()}
    assert found == {**{i: 1 for i in range(1, 301)}, 900: 900, 901: 900}


def test_archives_give_back_every_page(spark):
    big = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n</p>" * 40
    rows = [(1, "http://a.example/x", big), (2, "http://a.example/x", big), (3, None, big), (4, "http://b.example/\r\nX: y", "short"),
            (5, "http://b.example/", "short"), (6, "http://c.example/", None), (7, "u", ""), (8, "u", big + "!"), (8, "u", big + "!")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    path = work_path(spark, "archive-test", new_run_id())
    web_archive.write_archive(pages, path, F.lit("2024-01-01T00:00:00Z"))
    records = web_archive.read_archive(spark, path).collect()
    found = Counter((r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in records)
    want = Counter()
    for i, kind, to in [(1, "revisit", 3), (2, "revisit", 3), (3, "response", None), (4, "response", None), (5, "response", None),
                        (6, "response", None), (7, "response", None), (8, "response", None), (8, "revisit", 8)]:
        raw = (dict((r[0], r[2]) for r in rows)[i] or "").encode()
        want[f"<urn:page:{i}>", kind, to and f"<urn:page:{to}>", len(raw), hashlib.sha1(raw).hexdigest()] += 1
    assert found == want
    assert {bytes(r.payload) for r in records if r.record_id == "<urn:page:3>"} == {big.encode()}
    index = web_archive.merge_index(spark.createDataFrame(records, web_archive._RECORDS)).collect()
    keys = [(r.url_key, r.captured_at, r.record_id) for r in index]
    assert len(keys) == len(rows) and keys == sorted(keys)


def test_loser_tree_merges_sorted_runs():
    rng = random.Random(4)
    for k in range(30):
        runs = [sorted(rng.choices(range(20), k=rng.randrange(8))) for _ in range(k)]
        assert list(web_archive.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(8)
    for _ in range(200):
        a, b = (rng.choices(range(5), k=rng.randrange(12)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        found = sorted(page_text.common_lines(a, b))
        rest = iter(b)
        assert len(found) == table[-1][-1] and all(a[i] in rest for i in found)


def test_text_outside_an_article_is_kept_unless_neighbours_share_it(spark):
    page = "<body><div>Shop of things</div><article>Card</article><div><p>{}</p></div><div>Call us today</div>"
    rows = [(1, "http://y.example/1", page.format("Red shoes")), (2, "http://y.example/2", page.format("Blue hats"))]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    assert sorted((r.page_id, r.text) for r in page_text.extract(pages).collect()) == [(1, "Card\n\nRed shoes"), (2, "Card\n\nBlue hats")]


def test_names_do_not_hide_articles_and_what_holds_them():
    for page in ('<div class="content has-sidebar"><p>Text</div>', '<article class="post comments-open">Text</article>',
                 '<div class="content sidebar"><p>Text<main class="social">More</main></div>', '<main><div class="related"><article>Text</article></div></main>'):
        assert page_text.main_text(f"<body>{page}<div class='sidebar'>Side</div>", []).split() == ["Text", "More"][:1 + ("More" in page)]


def test_common_markup_loses_no_text():
    cases = {
        '<article>One <svg class="i"/>two<svg-icon></svg-icon> three <svg><text>x</text></svg>four</article>': "One two three four",
        '<form id="aspnetForm"><nav>Menu</nav><article><p>Text</p></article></form>': "Text",
        '<form id="aspnetForm"><p>One<p>Two<p>Three</form>': "One\n\nTwo\n\nThree",
        '<form><p>Your mail</p><input></form><p>Text': "Text",
        '<h2 id="navigation-systems">Heading</h2><p id="social-history">Text</p><div id="comments">Nice</div>': "Heading\n\nText",
        '<p title="a > b" data-x=\'<p>"\'>Text</p><nav/><p>more': "Text\n\nmore",
        '<p>One</p><p class="x>Two</p>': "One\n\nTwo",
    }
    for page, text in cases.items():
        for head in ("", "<title>" + "İ" * 9 + "</title>", "<script>document.write(\"<body>no\")</script>", "<script src='x'/>"):
            assert page_text.main_text(f"<html><head>{head}</head><body class='x'>{page}</body></html>", []) == text, (head, page)


def test_malformed_tags_take_linear_time():
    import time

    began = time.process_time()
    for page in ('<a href="x>' * 40_001, "<a title='x" * 40_001, "<p class=\"" * 40_001, "<" * 100_000):
        page_text.main_text(page, [])
    assert time.process_time() - began < 20


def test_main_text_by_structure_and_by_neighbours(spark):
    article = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><header>Site</header><nav><ul><li>Home</li></ul></nav>"
               "<div class='cookie-notice'>We use <b>cookies</b></div><article><h1>Title &amp; more</h1><p>First  <i>line</i>\n of text.<br>Next"
               "<p>Second&nbsp;one.<form><input>Search</form><section id=\"comments\"><article>Nice!</article></section></article>"
               "<aside>Side</aside><footer>&copy; Site</footer></body></html>")
    plain = "<body><div>Shop of things</div><p>{}</p><div>Call us today</div>"
    rows = [(1, "http://x.example/a", article), (2, "http://y.example/1", plain.format("Red shoes")), (3, "http://y.example/2", plain.format("Blue hats")),
            (4, None, None), (5, "http://z.example/", ""), (6, "http://z.example/2", "just text"), (6, "http://z.example/2", "just text")]
    pages = spark.createDataFrame([(*r, "old") for r in rows], "page_id bigint, url string, html string, text string")
    found = sorted((r.page_id, r.text) for r in page_text.extract(pages).collect())
    assert found == [(1, "Title & more\n\nFirst line of text. Next\n\nSecond one."), (2, "Red shoes"), (3, "Blue hats"), (4, ""), (5, ""),
                     (6, "just text"), (6, "just text")]
    assert page_text.extract(pages.limit(0)).count() == 0

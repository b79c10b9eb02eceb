"""Page, URL and vector operators, and the pipeline, on small rows."""

import os
import random
import tracemalloc

import numpy as np
import pytest

import corpus_pipeline
from halfstar.llm import jobs
from halfstar.llm.common import stored
from halfstar.llm.projections import near_vectors
from halfstar.llm.site_style import main_text, page_blocks
from halfstar.llm.url_verdicts import url_verdicts


@pytest.fixture(scope="session")
def corpus_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_blocks_of_a_page():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Home</ul></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>Fish &amp; chips</h1><p>One <b>bold</b>
    word<br>more<p>Two<script>var a="</p>";</script><div id="comments"><p>First!</p></div><form>Mail</form></article>
    <aside>Ads</aside><footer>&copy;</footer>"""
    assert [text for _, text, _ in page_blocks(page)] == ["Fish & chips", "One bold word more", "Two"]


@pytest.mark.parametrize("page", [
    '<div class="no-sidebar"><article>{}</article></div>',
    '<div class="content-with-sidebar"><p>{}</p></div>',
    '<div id="widget"><div class="menu">Home</div><main>{}<div class="comments"><article>First!</article></div></main></div>',
    '<form><article>{}</article><p class="share">Share</p></form>',
    '<div class="sidebar"><article>Teaser</article></div><article>{}</article>',
    '<p>{}</p><div class="related-ads"><article>Teaser</article></div><p class="cookie-notice">We use cookies</p>'])
def test_elements_around_the_article_do_not_hide_it(page):
    assert [text for _, text, _ in page_blocks(page.format("The article"))] == ["The article"]


@pytest.mark.parametrize("html,texts", [
    ('<main><p>One</p><div class="user-comments"><p>First!</p></div><div class="no-comments">Two</div></main>', ["One", "Two"]),
    ("<article><p>So <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds</p></article>", ["So x=1 holds"]),
    ("<article><header><h1>Title</h1><p>By us</p></header><p>One</p></article><header><h1>Site</h1></header>", ["Title", "One"])])
def test_what_belongs_to_an_article(html, texts):
    assert [text for _, text, _ in page_blocks(html)] == texts


def test_memory_does_not_grow_with_the_square_of_nesting():
    def peak(depth):
        tracemalloc.start()
        assert len(page_blocks("<div class=level>Text</x>" * depth)) == depth
        used = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return used

    assert peak(10_000) < 3 * peak(5_000) < 60_000_000


def _words(draw, n):
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.mark.parametrize("broadcast_nodes", [0, 200_000])
def test_articles_are_found_where_no_tag_or_class_tells_them(spark, monkeypatch, broadcast_nodes):
    # Made-up pages of plain containers: a menu, a changing notice, the article, a footer.
    monkeypatch.setattr("halfstar.llm.site_style.BROADCAST_NODES", broadcast_nodes)
    draw, rows, want = random.Random(5), [], {}
    for i in range(40):
        menu = "".join(f"<li><a href='/{i}'>{_words(draw, 1)}</a></li>" for _ in range(draw.choice([5, 6])))
        title, parts = _words(draw, 4), [_words(draw, draw.randrange(20, 60)) for _ in range(draw.randrange(1, 9))]
        body = f"<h1>{title}</h1>" + "".join(f"<p>{p}</p>" for p in parts)
        rows.append((i, f"http://c.example/{i}", f"<body><div><ul>{menu}</ul></div><div>{_words(draw, 6)}</div><div>{body}</div>"
                     f"<div>&copy; us, {_words(draw, 3)}</div></body>"))
        want[i] = "\n".join([title, *parts])
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.row.page_id: r.text for r in found} == want


def test_unlabelled_frame_is_found_by_the_style_tree(spark):
    rows = [(i, "http://a.example/x", f"<div class=top>All our pages say this</div><div class=body><p>Text number {i}</p></div>") for i in range(30)]
    rows += [(40, None, None), (41, "http://b.example", ""), (42, "http://b.example", "<p>Alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS host", "2 AS frame")
    texts = {r.row.page_id: r.text for r in main_text(pages).collect()}
    assert texts[7] == "Text number 7" and texts[40] == texts[41] == "" and texts[42] == "Alone"
    assert main_text(pages.where("page_id < 0")).count() == 0


def test_copies_of_a_page_and_marked_articles_make_no_frame(spark):
    copied = ["<p>Copied</p>"] * 95 + [f"<p>Own {i}</p><ul><li>Point {i}</ul>" for i in range(12)]
    marked = [f"<article><h2>Ingredients</h2><p>Dish {i}</p></article>" for i in range(12)]
    rows = [(i, f"http://{host}.example/{i}", html) for host, pages in (("a", copied), ("b", marked)) for i, html in enumerate(pages)]
    texts = {r.row.url: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts["http://a.example/0"] == "Copied" and texts["http://a.example/99"] == "Own 4\nPoint 4"
    assert texts["http://b.example/7"] == "Ingredients\nDish 7"


def test_longest_rule_wins(spark):
    urls = ["http://a.Example.NET/en/1", "https://x.net/en/", "http://example.com/de/2?x#y", "http://notexample.com/de/",
            "ftp://s.org/fr/", "http://net", "no url", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 AS host", "2 AS features")
    rows = sorted(url_verdicts(pages, jobs.URL_RULES).collect(), key=lambda r: r.row.page_id)
    assert [r.rule for r in rows] == ["example.net/en/", "net/", "example.com/de/", None, "org/fr/", None, None, None]
    assert [r.verdict for r in rows[:3]] == ["allow", "block", "block"] and rows[0].host == "a.example.net"
    assert {r.verdict for r in rows} == {"allow", "block"}
    assert url_verdicts(pages.where("page_id < 0"), jobs.URL_RULES).count() == 0


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(40, 32))
    vectors = np.concatenate([centres, centres[:10].repeat(20, 0) + draw.normal(size=(200, 32)) * 0.1, centres[:3]])
    labels = np.arange(len(vectors)) % 2
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = ((unit @ unit.T >= 0.98) & (labels[:, None] == labels)).sum(1) - 1
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 0), (901, [0.0] * 32, 0), (902, [None] + [1.0] * 31, 0), (903, [float("nan")] * 32, 0),
           (904, centres[0].tolist(), None), (905, [1.0], 0)]
    found = near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).orderBy("id").collect()
    exact = [r.n_links for r in found[:len(rows)]]
    assert sum(exact) >= 0.9 * links.sum() and all(a <= b for a, b in zip(exact, links))
    assert [(r.n_links, r.component) for r in found[len(rows):]] == [(0, i) for i in range(900, 906)]


def test_pipeline_stages_keep_the_columns_of_documents(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, corpus_dir), "tested-stage")
        assert docs.columns == columns
    assert 0.5 * n < docs.count() < n
    assert corpus_pipeline.run(spark, corpus_dir).where("n_tokens IS NULL").count() == 0

"""Page text, URL verdicts and source mixing on small made-up rows."""

from __future__ import annotations

import time
from itertools import product

import pytest
from pyspark.sql import functions as F

from helioframe.llm.html_text import extract_main_text, main_text, minimum_cut
from helioframe.llm.mixing import leaf_budgets, mix_sources
from helioframe.llm.url_filter import RULES, judge_urls, propagate, rule_table

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu one</a><li><a href="/b">Menu two</a></ul></nav><div class="cookie-notice">We use cookies. Accept?</div>
<article><h1>Fish &amp;   chips</h1><p>First <b>para</b>graph,<br>with a line break.<p>Second one &lt;here&gt;.<aside>Read this too.</aside></article>
<section id="comments"><p>A reader says that this is a long and thoughtful comment.</p></section><form>Name <input></form><footer>&copy; x</footer>"""


def test_article_text_without_the_rest(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>cut off &am")], "page_id long, url string, html string")
    found = {r["page_id"]: r for r in extract_main_text(pages).collect()}
    assert found[1]["text"] == "Fish & chips\nFirst paragraph, with a line break.\nSecond one <here>."
    assert [found[k]["text"] for k in (2, 3)] == ["", ""]
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())


@pytest.mark.parametrize("layout", ["has-sidebar", "no-sidebar", "page with-nav", "sidebar"])
def test_wrappers_do_not_hide_the_article(layout):
    wanted = "Fish & chips\nFirst paragraph, with a line break.\nSecond one <here>."
    assert main_text(PAGE.replace("<body>", f'<body class="{layout}">')) == wanted
    wrapped = PAGE.replace("<body>", '<body><form id="page">').replace("<form>Name <input></form>", "") + "</form>"
    assert main_text(wrapped) == wanted
    plain = "<form><div class='no-sidebar'><h1>Title</h1><p>A paragraph of some length that tells the story.</p></div></form>"
    assert main_text(plain) == "Title\nA paragraph of some length that tells the story."


@pytest.mark.parametrize(
    ("page", "wanted"),
    [
        ("<article><p title=don't>It isn't lost.</p><p>Nor is this.</p></article>", "It isn't lost.\nNor is this."),
        ("<nav><a href=/x/>Menu</a></nav><div><h2>What to pack</h2><p>Take these along:</p><ul><li>Warm socks<li>A map</ul></div>", "What to pack\nTake these along:\nWarm socks\nA map"),
        ("<article><p>Read on.</p><ul><li><a href=1>First source</a></li><li><a href=2>Second source</a></li></ul></article>", "Read on.\nFirst source\nSecond source"),
        ("<main><section class='related-work'><h2>Related work</h2><p>Others did it too.</p></section><div class='related-posts'><p>More posts.</p></div></main>", "Related work\nOthers did it too."),
        ("<header><p>The site.</p></header><article><header class='entry-header'><h1>Title</h1></header><p>Text.</p></article>", "Title\nText."),
        ("<article><p>Whole.</p></article><a href='cut off", "Whole."),
    ],
)
def test_ordinary_markup_keeps_the_whole_article(page, wanted):
    assert main_text(page) == wanted


@pytest.mark.parametrize("markup", ["<a ", "<div>", "<b>", "<div>x", "<!", "</p>", "<p><b>", '<a x="'])
def test_broken_markup_takes_linear_time(markup):
    started = time.process_time()
    main_text(markup * (1_000_000 // len(markup)))
    assert time.process_time() - started < 10


def test_cut_is_the_cheapest_of_all_labellings():
    content, other = [5, 1, 4, 0, 3], [1, 4, 3, 2, 3]
    edges = [(0, 1, 2), (1, 2, 3), (2, 3, 1), (3, 4, 2), (0, 4, 1)]

    def cost(labels):
        own = sum(other[k] if keep else content[k] for k, keep in enumerate(labels))
        return own + sum(c for a, b, c in edges if labels[a] != labels[b])

    assert cost(minimum_cut(content, other, edges)) == min(cost(x) for x in product([True, False], repeat=5))


def test_rules_come_before_the_link_graph(spark):
    urls = {
        "https://a.example.NET/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://a.example.net/de/1?x=/en/": ("a.example.net", "/de/1", "net/", "block"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://x.org/fr/#top": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://x.net": ("x.net", "", None, "block"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(k, url, None, "clash") for k, url in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = {r["page_id"]: tuple(r)[1:5] for r in judge_urls(pages, rule_table(spark, RULES)).collect()}
    assert found == dict(enumerate(urls.values()))


def test_trust_follows_links_and_distrust_goes_against_them(spark):
    links = spark.createDataFrame([("good", "friend"), ("shady", "bad")], "source string, target string")
    seeds = spark.createDataFrame([("trust", "good", 1.0), ("distrust", "bad", 1.0)], "kind string, host string, seed double")
    scores = {(r["kind"], r["host"]): r["score"] for r in propagate(links, seeds).collect()}
    assert scores["trust", "friend"] == pytest.approx(0.15 * 0.85)
    assert scores["distrust", "shady"] == pytest.approx(0.15 * 0.85)
    assert ("trust", "bad") not in scores


def test_siblings_take_over_what_a_short_leaf_leaves(spark):
    leaves = [("long", "en", "a", 10), ("long", "en", "b", 1000), ("long", "de", "a", 1000), ("short", "en", "a", 1000)]
    table = spark.createDataFrame(leaves, "domain string, language string, origin string, tokens long")
    weights = {"domain": {"long": 0.5, "short": 0.5}, "language": {"en": 0.5, "de": 0.5}}
    found = {(r["domain"], r["language"], r["origin"]): r["budget"] for r in leaf_budgets(table, weights, 800, 1).collect()}
    assert found == pytest.approx({("long", "en", "a"): 10, ("long", "en", "b"): 190, ("long", "de", "a"): 200, ("short", "en", "a"): 400})


def test_mixed_documents_fill_their_budgets(spark):
    rows = [(k, "word " * (1 + k % 7), ["en", "de", None][k % 3], f"s{k % 2}", "clash") for k in range(600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, tokens string")
    mixed = mix_sources(documents, total_tokens=1500, max_epochs=2)
    assert mixed.columns == [*documents.columns, "epoch"]
    size = F.size(F.split(F.trim("text"), " "))
    total = mixed.agg(F.sum(size)).first()[0]
    assert 1500 - 6 * 7 <= total <= 1500
    assert mixed.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0
    again = mix_sources(documents, total_tokens=1500, max_epochs=2)
    assert sorted(map(tuple, mixed.select("doc_id", "epoch").collect())) == sorted(map(tuple, again.select("doc_id", "epoch").collect()))
    assert mix_sources(documents.limit(0)).count() == 0

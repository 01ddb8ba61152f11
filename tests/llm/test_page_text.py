"""Main text of made-up pages."""

from collections import Counter

from salesmith.llm.page_text import host, main_text, parse
from tests.conftest import data_dir

NAV = "<nav><ul><li><a href='/x'>Home</a></li><li>News</li></ul></nav>"


def test_one_page():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style>
    <script>var t="</p>";</script></head><body>{NAV}<!-- ad --><div class="ad">Buy</div>
    <article><h1>Fish &amp; chips</h1><p><b>One  two<br><p>a<i>b</i>&nbsp;c
    <p>x<br>y</p><div class="share-buttons">Share</div><ul><li>i<li>j</ul>
    <section class="comments"><p>Nice!</p></section></article><footer>&copy; F</footer></body></html>"""
    assert parse(page).text(set()) == "Fish & chips\nOne two\nab c\nx y\ni\nj"


def test_broken_pages():
    assert parse(None).text(set()) == parse("").text(set()) == ""
    assert parse("only text < 3").text(set()) == "only text < 3"
    assert parse("<article><p>cut &am").text(set()) == "cut &am"
    assert parse("<article><p>cut <b cla").text(set()) == "cut"
    assert parse("</div></p>x<!-- open").text(set()) == "x"
    assert parse("<div>" * 3000 + "deep").text(set()) == "deep"


def test_site_template_goes_and_repeated_article_text_stays(spark):
    """The cookie line has no telling name or class; it recurs on pages without an article."""
    def plain(i):
        return f"<div><span>We use biscuits</span></div><div><p>Story {i}</p><p>Same end</p></div>"

    rows = [(i, "http://A.org/x", plain(i), i) for i in range(6)]
    rows += [(10 + i, "http://b.org/", plain(0), i) for i in range(6)]  # one page, crawled six times
    rows += [(20 + i, "http://c.org/", f"{NAV}<article><p>Licence</p><p>{i}</p></article>", i)
             for i in range(6)]
    rows += [(30, None, None, 0), (31, "x", "", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host long")
    found = main_text(pages)
    assert found.columns == [*pages.columns, "text"]
    texts = {r["page_id"]: r["text"] for r in found.collect()}
    assert texts[3] == "Story 3\nSame end"
    assert texts[12] == "We use biscuits\nStory 0\nSame end"
    assert texts[24] == "Licence\n4"
    assert texts[30] == texts[31] == ""
    assert main_text(pages.limit(0)).count() == 0


def test_recurring_boxes_inside_an_article_go(spark):
    """The box has no telling name or class; one article stands under several addresses."""
    box = "<div><p>We use biscuits</p></div>"
    rows = [(i, "http://a.org/", f"<main>{box}<div><p>Story {i}</p></div></main>") for i in range(4)]
    rows += [(10 + i, "http://b.org/", f"<i>{i}</i><article><div><p>Same story</p></div></article>")
             for i in range(4)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in found.collect()} == {
        **{i: f"Story {i}" for i in range(4)}, **{10 + i: "Same story" for i in range(4)}}


def test_boxes_of_a_small_section_of_a_large_site_go(spark):
    box = "<div><span>Section notice</span></div>"
    rows = [(i, "http://a.org/", f"{box if i < 3 else ''}<p>Story {i}</p>") for i in range(400)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in found.collect()} == {i: f"Story {i}" for i in range(400)}


def test_passages_that_few_articles_share_stay(spark):
    """Three of 60 articles quote the same text, each after another number of paragraphs."""
    quote = "<div><p>As the law says</p></div>"
    rows = [(i, "http://a.org/", f"<article>{'<p>x</p>' * i}{'<div>y</div>' * i}"
                                 f"{quote if i < 3 else ''}<p>Story {i}</p></article>", "old")
            for i in range(60)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert found.columns == ["page_id", "url", "html", "text"]
    texts = {r["page_id"]: r["text"] for r in found.collect()}
    assert all("As the law says" in texts[i] for i in range(3))


def test_the_template_alone_leaves_the_article(spark):
    """On stored pages, what a site repeats is all that stands beside its articles."""
    pages = spark.read.parquet(data_dir("sf0.01") + "/pages.parquet")
    named = {r["page_id"]: (r["host"], r["text"])
             for r in main_text(pages).withColumn("host", host("url")).collect()}
    alone = {r["page_id"]: r["text"] for r in main_text(pages, by_name=False).collect()}
    sizes = Counter(site for site, _ in named.values())
    large = [i for i, (site, _) in named.items() if sizes[site] >= 5]
    assert len(large) > len(named) / 2
    assert [i for i in large if alone[i] != named[i][1]] == []

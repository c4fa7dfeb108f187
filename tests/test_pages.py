"""Page extraction on made-up HTML: titles, bodies, selector counts, links and result cards."""

from __future__ import annotations

import pandas as pd

from newslean.operators import pages as px
from newslean.plans import page_reports

PAGES = "page_id long, url string, html string"

# Made-up article pages; page 1 has a script that writes a fake body element.
ARTICLE_PAGES = [
    (1, "https://n.news.portal.example/mnews/article/1/1",
     '<html><head><title> Doc &amp; Title </title><meta property="og:title" content="OG &quot;T&quot;"></head>'
     "<body><script>document.write('<div id=\"dic_area\">fake</div>');</script>"
     '<div id="dic_area">Hello <b>world</b><br>second&nbsp;line<script>var x = "<p>no</p>";</script>'
     "<style>p{}</style>\n  </div><a href=\"/x\">short</a></body></html>"),
    (2, "https://n.news.portal.example/mnews/article/1/2",
     "<html><head><title>\n Plain title \t</title></head><body><div id=\"dic_area\"></div>"
     '<div id="newsct_article">kept?</div></body></html>'),
    (3, "https://n.news.portal.example/mnews/article/1/3",
     '<html><head><meta property="og:title" content=""></head><body>'
     '<div id="newsct_article"> New <i>layout</i> </div>'
     "<a> this anchor text is long </a><a>tiny</a></body></html>"),
    (4, "https://n.news.portal.example/mnews/article/1/4", "<html><body><p>nothing here</p></body></html>"),
]


def _by_id(df, key="page_id"):
    return {r[key]: r for r in df.collect()}


def test_titles_prefer_og_title_then_title(spark):
    got = _by_id(px.page_titles(spark.createDataFrame(ARTICLE_PAGES, PAGES)))
    assert got[1]["title"] == 'OG "T"'
    assert got[2]["title"] == "Plain title"
    assert got[3]["title"] == ""
    assert got[4]["title"] is None


def test_body_is_first_existing_element_even_when_empty(spark):
    got = _by_id(px.page_bodies(spark.createDataFrame(ARTICLE_PAGES, PAGES)))
    assert (got[1]["source"], got[1]["body"]) == ("dic_area", "Helloworldsecond\xa0line")
    assert (got[2]["source"], got[2]["body"]) == ("dic_area", "")
    assert (got[3]["source"], got[3]["body"]) == ("newsct_article", "Newlayout")
    assert (got[4]["source"], got[4]["body"]) == (None, None)


def test_selector_coverage_ignores_script_markup(spark):
    got = _by_id(px.selector_coverage(spark.createDataFrame(ARTICLE_PAGES, PAGES), "dic_area"))
    assert (got[1]["matches"], got[1]["anchors"]) == (1, None)
    assert (got[3]["matches"], got[3]["anchors"]) == (0, 1)
    assert (got[4]["matches"], got[4]["anchors"]) == (0, 0)


def test_page_texts_fall_back_to_the_whole_body(spark):
    old = (5, "u5", '<html><BODY><p>menu</p><div id="articeBody">5 < 6</div></BODY></html>')
    bare = (6, "u6", "no tags")
    got = _by_id(px.page_texts(spark.createDataFrame([*ARTICLE_PAGES, old, bare, (7, None, None)], PAGES)))
    assert (got[2]["source"], got[2]["body"], got[2]["title"]) == ("dic_area", "", "Plain title")
    assert (got[3]["source"], got[3]["body"]) == ("body", "Newlayoutthis anchor text is longtiny")
    assert (got[4]["source"], got[4]["body"]) == ("body", "nothing here")
    assert (got[5]["source"], got[5]["body"], got[5]["url"]) == ("articeBody", "5 < 6", "u5")
    assert (got[6]["source"], got[6]["body"]) == (got[7]["source"], got[7]["body"]) == (None, None)


def test_selector_samples_show_matches_or_candidates(spark):
    drifted = ('<a class="x  news_title">A long enough headline</a><a>another long headline</a><a>short</a>'
               "<script>'<a class=\"news_tit\">never shown</a>'</script>")
    pages = spark.createDataFrame([(10, "u", RESULT_PAGE), (11, "u", drifted), (12, "u", None)], PAGES)
    got = _by_id(px.selector_samples(pages))
    assert (got[10]["matches"], got[10]["samples"], got[10]["candidates"]) == (3, ["Title & one", "Second", "No press here"], [])
    assert (got[11]["matches"], got[11]["samples"]) == (0, [])
    assert [tuple(c) for c in got[11]["candidates"]] == [("A long enough headline", "x  news_title"), ("another long headline", None)]
    assert (got[12]["matches"], got[12]["samples"], got[12]["candidates"]) == (0, [], [])


# A made-up result page: a badge on a press name, a card with no press, an
# unclosed li, entities in titles and links, and a repeated article link.
PORTAL = "https://n.news.portal.example/mnews/article"
RESULT_PAGE = (
    f'<html><body><script>var s = "<li class=\'bx\'><a class=\'info press\'>Fake</a></li>";</script><ul>'
    f'<li class="bx"><a class="info press">Daily One언론사 선정</a>'
    f'<a class="info" href="https://other.example/a">other</a>'
    f'<a class="info" href="{PORTAL}/001/0001?x=1&amp;y=2">portal</a>'
    f'<a class="news_tit" href="https://press.example/1">Title &amp; one</a>'
    f'<div class="dsc_wrap">Snippet <b>one</b></div></li>'
    f'<li class="bx"><a class="info press">Weekly Two</a><a class="news_tit">Second</a>'
    f'<a href="{PORTAL}/001/0001?x=1&amp;y=2">again</a>'
    f'<li class="bx"><a class="news_tit">No press here</a>'
    f'<a href="{PORTAL}/002/0002">third</a></li>'
    f"</ul></body></html>")


def test_result_cards_keep_cards_with_press_and_title(spark):
    pages = spark.createDataFrame([(10, "https://search.example/?q=a", RESULT_PAGE)], PAGES)
    cards = sorted(px.result_cards(pages).collect(), key=lambda r: r["card_no"])
    assert [c["press"] for c in cards] == ["Daily One", "Weekly Two"]
    first, second = cards
    assert first["title"] == "Title & one"
    assert first["link"] == f"{PORTAL}/001/0001?x=1&y=2"
    assert first["snippet"] == "Snippetone"
    assert second["link"] is None and second["snippet"] is None


def test_article_links_are_distinct_in_order_and_limited(spark):
    pages = spark.createDataFrame([(10, "https://search.example/?q=a", RESULT_PAGE)], PAGES)
    got = [(r["rank"], r["link"]) for r in px.article_links(pages).orderBy("rank").collect()]
    assert got == [(1, f"{PORTAL}/001/0001?x=1&y=2"), (2, f"{PORTAL}/002/0002")]
    one = [(r["rank"], r["link"]) for r in px.article_links(pages, limit=1).collect()]
    assert one == [(1, f"{PORTAL}/001/0001?x=1&y=2")]


def test_press_rules_take_the_first_matching_rule(spark):
    cards = spark.createDataFrame([("Daily One",), ("Weekly Two",), ("Nobody",), (None,)], "press string")
    rules = spark.createDataFrame([(1, "Daily", 1), (2, "One", 0), (3, "Two", 0)],
                                  "rule_no int, fragment string, label int")
    got = {r["press"]: (r["rule_no"], r["label"]) for r in px.with_press_rule(cards, rules).collect()}
    assert got == {"Daily One": (1, 1), "Weekly Two": (3, 0), "Nobody": (None, None), None: (None, None)}
    assert px.label_by_press(cards, rules).count() == 2


def test_press_profiles_count_verdicts_by_host(spark):
    # Made-up publisher links: a port, capitals, a link without address and one inside a script.
    pages = [(2, "u", '<a class="info press" href="https://One.example/b">Later name</a>'),
             (1, "u", '<a class="press x info" href="http://one.example:80/a">Daily One언론사 선정</a><a class="info press">No address</a>'
                      '<a class="info" href="https://other.example">other</a>'
                      "<script>'<a class=\"info press\" href=\"https://fake.example\">Fake</a>'</script>"
                      '<a class="info press" href="https://two.example?x=1">Weekly Two</a>'), (3, "u", None)]
    rules = spark.createDataFrame([(1, "One", 1)], "rule_no int, fragment string, label int")
    articles = spark.createDataFrame([("https://one.example/1", "CONS", 0.5), ("https://ONE.example/1", "PROG", None), (None, "CONS", 1.0),
                                      ("https://unlisted.example/", "CONS", 1.0)], "link string, vector_verdict string, bias_level double")
    got = {r["host"]: tuple(r)[1:] for r in page_reports.press_profiles(spark.createDataFrame(pages, PAGES), rules, articles).collect()}
    assert got == {"one.example": ("Daily One", 1, 2, 1, 1, 0, 0.5), "two.example": ("Weekly Two", None, 0, 0, 0, 0, None)}


def test_fields_of_many_pages_are_handed_on_in_parts(spark, monkeypatch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    monkeypatch.setattr(type(pages), "mapInPandas", lambda self, run, schema: run)
    batch = pd.DataFrame({"page_id": range(50), "html": ["<title>t</title>" + "x" * 100_000] * 50})
    parts = list(px.extract_pages(pages)(iter([batch])))
    assert max(map(len, parts)) <= 20 and [i for part in parts for i in part["page_id"]] == list(range(50))

"""Field extraction from stored web pages.

Pages are a ``(page_id, url, html)`` table.  One ``mapInPandas`` pass per
page runs the standard library's ``html.parser`` over the markup and emits
candidate fields (titles, element texts by id, link targets, news cards);
every choice among the candidates - which title, which body, which links -
is a Spark expression afterwards.  The pass sees one page at a time, so its
memory is bounded by the largest page, and it only reads the two columns it
needs.

Text rules: entities are decoded; text inside ``script`` and ``style`` never
counts; markup inside a script (for instance a ``document.write`` of a fake
body) creates no elements, because the parser reads script content as raw
text.  An ``li`` start tag closes an open ``li`` of the same list and a block
start tag closes an open ``p``, as HTML does, so unclosed cards do not nest.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser
from itertools import islice
from urllib.parse import urlsplit

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The extraction code travels to Python workers by value, so executors need
# only the standard library, pandas and PySpark, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Host of the portal's own article pages, and the path of its article links.
PORTAL_HOST = "n.news.portal.example"
ARTICLE_PATH = "n.news.portal.example/mnews/article"
# Badge a press name can carry on a result card ("publisher's pick").
PRESS_BADGE = "언론사 선정"

# Body element ids in priority order: the portal article id and its newer layout.
BODY_IDS = ("dic_area", "newsct_article")

# Body element ids of older article pages, as those pages spell them.
TEXT_IDS = ("dic_area", "articeBody")
# Tag, and name as a source, of a page's whole text.
WHOLE_PAGE = "body"

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
         "track", "wbr"}
_RAW = {"script", "style"}
_CLOSES_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1",
             "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section",
             "table", "ul"}


class _Element:
    __slots__ = ("tag", "attrs", "parent", "start", "end")

    def __init__(self, tag, attrs, parent, start):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.start = start
        self.end = None

    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())


class _PageTree(HTMLParser):
    """A flat element list with text-node spans, built from parser events."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements: list[_Element] = []
        self.texts: list[tuple[str, bool]] = []   # (data, inside script or style)
        self.stack: list[int] = []
        self.in_text = False   # whether only text has come since the last tag or comment

    def _close_to(self, pos: int) -> None:
        while len(self.stack) > pos:
            self.elements[self.stack.pop()].end = len(self.texts)

    def handle_starttag(self, tag, attrs):
        self.in_text = False
        if tag == "li":
            for pos in range(len(self.stack) - 1, -1, -1):
                t = self.elements[self.stack[pos]].tag
                if t in ("ul", "ol"):
                    break
                if t == "li":
                    self._close_to(pos)
                    break
        if tag in _CLOSES_P:
            for pos in range(len(self.stack) - 1, -1, -1):
                t = self.elements[self.stack[pos]].tag
                if t == "p":
                    self._close_to(pos)
                    break
                if t in ("div", "article", "section", "li", "td", "body"):
                    break
        parent = self.stack[-1] if self.stack else -1
        el = _Element(tag, {k: (v if v is not None else "") for k, v in attrs}, parent, len(self.texts))
        self.elements.append(el)
        if tag in _VOID:
            el.end = len(self.texts)
        else:
            self.stack.append(len(self.elements) - 1)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and self.stack and self.elements[self.stack[-1]].tag == tag:
            self._close_to(len(self.stack) - 1)

    def handle_endtag(self, tag):
        self.in_text = False
        for pos in range(len(self.stack) - 1, -1, -1):
            if self.elements[self.stack[pos]].tag == tag:
                self._close_to(pos)
                return

    def handle_data(self, data):
        # The parser delivers text around a stray "<" in pieces; they are one text node.
        if self.in_text:
            before, raw = self.texts[-1]
            self.texts[-1] = (before + data, raw)
            return
        raw = any(self.elements[i].tag in _RAW for i in self.stack)
        self.texts.append((data, raw))
        self.in_text = True

    def handle_comment(self, data):
        self.in_text = False

    def finish(self):
        self.close()
        self._close_to(0)
        return self

    # ------------------------------------------------------------ queries

    def text_of(self, el: _Element, joined: bool = True) -> str:
        parts = [d for d, raw in self.texts[el.start:el.end] if not raw]
        if joined:
            return "".join(p.strip() for p in parts if p.strip())
        return "".join(parts)

    def in_raw(self, idx: int) -> bool:
        p = self.elements[idx].parent
        while p >= 0:
            if self.elements[p].tag in _RAW:
                return True
            p = self.elements[p].parent
        return False

    def descendants(self, idx: int) -> list[int]:
        """Elements inside element ``idx``, in document order.

        An element's parent is the innermost open element when it starts, so
        the first later element whose parent precedes ``idx`` shows that
        ``idx`` has closed, and nothing after it can be inside.
        """
        out = []
        for j in range(idx + 1, len(self.elements)):
            p = self.elements[j].parent
            if p < idx:
                break
            out.append(j)
        return out


CARD = T.StructType([
    T.StructField("card_no", T.IntegerType()),
    T.StructField("has_press", T.BooleanType()),
    T.StructField("press", T.StringType()),
    T.StructField("has_title", T.BooleanType()),
    T.StructField("title", T.StringType()),
    T.StructField("portal_link", T.StringType()),
    T.StructField("has_snippet", T.BooleanType()),
    T.StructField("snippet", T.StringType()),
])
BODY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("found", T.BooleanType()),
    T.StructField("joined", T.StringType()),
    T.StructField("concat", T.StringType()),
])
EXTRACT_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("has_title", T.BooleanType()),
    T.StructField("title_text", T.StringType()),
    T.StructField("has_og", T.BooleanType()),
    T.StructField("og_title", T.StringType()),
    T.StructField("hrefs", T.ArrayType(T.StringType())),
    T.StructField("bodies", T.ArrayType(BODY)),
    T.StructField("id_matches", T.IntegerType()),
    T.StructField("long_anchors", T.IntegerType()),
    T.StructField("cards", T.ArrayType(CARD)),
])


def _parsed(html: str | None) -> _PageTree:
    tree = _PageTree()
    tree.feed(html or "")
    return tree.finish()


def _extract_one(html: str, body_ids, coverage_id, want_cards: bool, portal_host: str, whole_page: bool) -> dict:
    tree = _parsed(html)
    els = tree.elements
    out = {"has_title": False, "title_text": None, "has_og": False, "og_title": None, "hrefs": [],
           "bodies": [], "id_matches": 0, "long_anchors": 0, "cards": []}
    by_id: dict[str, int] = {}
    for i, el in enumerate(els):
        if tree.in_raw(i):
            continue
        eid = el.attrs.get("id")
        if eid is not None:
            by_id.setdefault(eid, i)
            if eid == coverage_id:
                out["id_matches"] += 1
        if el.tag == "title" and not out["has_title"]:
            out["has_title"] = True
            out["title_text"] = tree.text_of(el, joined=False).strip()
        elif el.tag == "meta" and el.attrs.get("property") == "og:title" and not out["has_og"]:
            out["has_og"] = True
            out["og_title"] = el.attrs.get("content", "")
        elif el.tag == "a":
            if "href" in el.attrs:
                out["hrefs"].append(el.attrs["href"])
            if len(tree.text_of(el, joined=False).strip()) > 10:
                out["long_anchors"] += 1
    for bid in body_ids:
        i = by_id.get(bid)
        if i is None:
            out["bodies"].append({"id": bid, "found": False, "joined": None, "concat": None})
        else:
            out["bodies"].append({"id": bid, "found": True, "joined": tree.text_of(els[i]),
                                  "concat": tree.text_of(els[i], joined=False).strip()})
    if whole_page and not any(b["found"] for b in out["bodies"]):
        body = next((el for i, el in enumerate(els) if el.tag == WHOLE_PAGE and not tree.in_raw(i)), None)
        if body is not None:
            out["bodies"].append({"id": WHOLE_PAGE, "found": True, "joined": tree.text_of(body),
                                  "concat": tree.text_of(body, joined=False).strip()})
    if want_cards:
        n = 0
        for i, el in enumerate(els):
            if el.tag != "li" or "bx" not in el.classes() or tree.in_raw(i):
                continue
            n += 1
            press = title = link = snippet = None
            for j in tree.descendants(i):
                d = els[j]
                cls = d.classes()
                if d.tag == "a" and press is None and {"info", "press"} <= cls:
                    press = tree.text_of(d)
                elif d.tag == "a" and title is None and "news_tit" in cls:
                    title = tree.text_of(d)
                if d.tag == "a" and link is None and "info" in cls and "press" not in cls:
                    href = d.attrs.get("href", "")
                    if urlsplit(href).hostname == portal_host:
                        link = href
                if d.tag == "div" and snippet is None and "dsc_wrap" in cls:
                    snippet = tree.text_of(d)
            out["cards"].append({"card_no": n, "has_press": press is not None, "press": press,
                                 "has_title": title is not None, "title": title, "portal_link": link,
                                 "has_snippet": snippet is not None, "snippet": snippet})
    return out


# Fields are handed on after about this many characters of pages, however many rows a batch has.
HELD_CHARS = 2_000_000


def extract_pages(pages: DataFrame, body_ids=BODY_IDS, coverage_id: str = "dic_area",
                  cards: bool = False, portal_host: str = PORTAL_HOST, keep: tuple[str, ...] = (),
                  whole_page: bool = False) -> DataFrame:
    """One row of candidate fields per page (see ``EXTRACT_SCHEMA``).

    With ``whole_page`` a page that has none of ``body_ids`` offers the text
    of its body tag instead.

    Columns named in ``keep`` pass through unchanged, so a caller needs no
    join back to the pages for them.
    """
    body_ids = tuple(body_ids)
    keep = tuple(keep)
    schema = T.StructType(EXTRACT_SCHEMA.fields + [pages.schema[c] for c in keep])
    names = [f.name for f in schema.fields]

    def run(batches):
        for pdf in batches:
            rows, held = [], 0
            for i, (pid, html) in enumerate(zip(pdf["page_id"], pdf["html"])):
                d = _extract_one(html, body_ids, coverage_id, cards, portal_host, whole_page)
                d["page_id"] = int(pid)
                for c in keep:
                    d[c] = pdf[c].iloc[i]
                rows.append(d)
                held += len(html or "")
                if held >= HELD_CHARS:
                    yield pd.DataFrame(rows, columns=names)
                    rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=names)

    return pages.select("page_id", "html", *keep).mapInPandas(run, schema)


# ---------------------------------------------------------------- operators

def extracted_title() -> Column:
    """The og:title content, else the document title, else null, of an extracted page."""
    return F.when(F.col("has_og"), F.col("og_title")).when(F.col("has_title"), F.col("title_text"))


def page_titles(pages: DataFrame) -> DataFrame:
    """The og:title content, else the document title, else null."""
    return extract_pages(pages, body_ids=(), keep=("url",)).select("page_id", "url", extracted_title().alias("title"))


def first_existing(bodies: Column) -> Column:
    return F.try_element_at(F.filter(bodies, lambda b: b["found"]), F.lit(1))


def page_bodies(pages: DataFrame, ids=BODY_IDS) -> DataFrame:
    """Text of the first element, in id priority order, that exists."""
    ex = extract_pages(pages, body_ids=ids)
    pick = first_existing(F.col("bodies"))
    return ex.select("page_id", pick["id"].alias("source"), pick["joined"].alias("body"))


def page_texts(pages: DataFrame, ids=TEXT_IDS) -> DataFrame:
    """Headline and text of every page: the first element of ``ids`` that exists, else the whole body tag.

    ``source`` tells which it was; it and ``body`` are null for a page with
    neither.  The text of a whole page includes its menus and footers.
    """
    ex = extract_pages(pages, body_ids=ids, keep=("url",), whole_page=True)
    pick = first_existing(F.col("bodies"))
    return ex.select("page_id", "url", extracted_title().alias("title"), pick["id"].alias("source"), pick["joined"].alias("body"))


def selector_samples(pages: DataFrame, name: str = "news_tit", samples: int = 3, candidates: int = 5,
                     min_chars: int = 10) -> DataFrame:
    """What links of class ``name`` say on each page, or which links could replace them.

    ``samples`` holds the texts of the first matches.  A page without matches
    lists as ``candidates`` the first links whose text is longer than
    ``min_chars``, with their class attribute.
    """
    def run(batches):
        for pdf in batches:
            rows = []
            for pid, html in zip(pdf["page_id"], pdf["html"]):
                tree = _parsed(html)
                links = [el for i, el in enumerate(tree.elements) if el.tag == "a" and not tree.in_raw(i)]
                found = [el for el in links if name in el.classes()]
                others = ({"text": text, "classes": el.attrs.get("class")} for el in ([] if found else links)
                          if len(text := tree.text_of(el)) > min_chars)
                rows.append((int(pid), len(found), [tree.text_of(el) for el in found[:samples]], list(islice(others, candidates))))
            yield pd.DataFrame(rows, columns=["page_id", "matches", "samples", "candidates"])

    return pages.select("page_id", "html").mapInPandas(
        run, "page_id bigint, matches int, samples array<string>, candidates array<struct<text:string,classes:string>>")


def selector_coverage(pages: DataFrame, element_id: str = "dic_area") -> DataFrame:
    ex = extract_pages(pages, body_ids=(), coverage_id=element_id)
    return ex.select("page_id", "id_matches",
                     F.when(F.col("id_matches") == 0, F.col("long_anchors")).alias("long_anchors")
                     ).withColumnRenamed("id_matches", "matches").withColumnRenamed("long_anchors", "anchors")


def article_links(pages: DataFrame, pattern: str = ARTICLE_PATH, limit: int = 20) -> DataFrame:
    """Distinct links containing ``pattern`` per page, in document order, the first ``limit``."""
    ex = extract_pages(pages, body_ids=())
    kept = F.slice(F.array_distinct(F.filter("hrefs", lambda h: F.instr(h, F.lit(pattern)) > 0)), 1, limit)
    return ex.select("page_id", F.posexplode(kept).alias("pos", "link")).select(
        "page_id", (F.col("pos") + 1).cast("int").alias("rank"), "link")


def result_cards(pages: DataFrame, badge: str = PRESS_BADGE, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per news card with a press and a title element.

    The press name loses its badge; a missing snippet element gives null.
    Page columns named in ``keep`` are carried onto every card.
    """
    ex = extract_pages(pages, body_ids=(), cards=True, keep=keep)
    cards = ex.select("page_id", *keep, F.explode("cards").alias("c")).filter(F.col("c.has_press") & F.col("c.has_title"))
    return cards.select("page_id", F.col("c.card_no").alias("card_no"),
                        F.replace(F.col("c.press"), F.lit(badge), F.lit("")).alias("press"),
                        F.col("c.title").alias("title"), F.col("c.portal_link").alias("link"),
                        F.col("c.snippet").alias("snippet"), *keep)


def press_links(pages: DataFrame, badge: str = PRESS_BADGE) -> DataFrame:
    """Every link to a publisher on each page: its number in document order, the press name without badge, its address."""
    def run(batches):
        for pdf in batches:
            rows = []
            for pid, html in zip(pdf["page_id"], pdf["html"]):
                tree = _parsed(html)
                links = (el for i, el in enumerate(tree.elements)
                         if el.tag == "a" and not tree.in_raw(i) and {"info", "press"} <= set(el.classes()))
                rows += [(int(pid), n, tree.text_of(el).replace(badge, ""), el.attrs.get("href")) for n, el in enumerate(links)]
            yield pd.DataFrame(rows, columns=["page_id", "link_no", "press", "href"])

    return pages.select("page_id", "html").mapInPandas(run, "page_id bigint, link_no int, press string, href string")


def with_press_rule(cards: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule_no`` and ``label`` of the first rule whose fragment occurs in the press name.

    Both are null when no rule matches.  A short rule table becomes one
    expression: the first non-null of one containment test per rule, in rule
    order.  A longer one is searched for with an automaton.
    """
    from newslean.functions.text import sql_string
    from newslean.operators.common import TooLargeToInline, gather_bounded
    from newslean.operators.terms import INLINE_TERMS, contained_rows

    rules = rules.select("rule_no", "fragment", "label")
    try:
        rows = sorted(gather_bounded(rules, INLINE_TERMS), key=lambda r: r["rule_no"])
    except TooLargeToInline:
        first = F.get(contained_rows(rules, "fragment", [F.coalesce("press", F.lit(""))]), F.lit(0))
        return cards.withColumn("rule_no", first["rule_no"]).withColumn("label", first["label"])
    if not rows:
        return cards.withColumn("rule_no", F.lit(None).cast("int")).withColumn("label", F.lit(None).cast("int"))
    tests = [f"CASE WHEN instr(coalesce(press, ''), {sql_string(r['fragment'])}) > 0 "
             f"THEN named_struct('rule_no', {int(r['rule_no'])}, 'label', {int(r['label'])}) END" for r in rows]
    first = F.expr(f"coalesce({', '.join(tests)})" if len(tests) > 1 else tests[0])
    return (cards.withColumn("_rule", first)
            .withColumn("rule_no", F.col("_rule.rule_no")).withColumn("label", F.col("_rule.label")).drop("_rule"))


def label_by_press(cards: DataFrame, rules: DataFrame) -> DataFrame:
    """Label each card by the first rule whose fragment occurs in its press name; drop unmatched cards."""
    return with_press_rule(cards, rules).filter(F.col("label").isNotNull())


def resolve_content(cards: DataFrame, bodies: DataFrame, min_body: int = 10) -> DataFrame:
    """The article body when it has ``min_body`` characters, else the snippet, else the title.

    ``bodies`` is (url, body); cards join it on their portal link.
    """
    joined = cards.join(bodies.select(F.col("url").alias("link"), "body"), "link", "left")
    content = F.when(F.length("body") >= min_body, F.col("body")).otherwise(F.coalesce("snippet", "title"))
    return joined.withColumn("content", content)


def pages_for_links(pages: DataFrame, links: DataFrame, link_col: str = "link") -> DataFrame:
    """The stored pages whose url is one of ``links``: the first (smallest page_id) per url.

    The links (a run's candidates, far fewer than the stored pages) are
    broadcast after a size check, so the page table is filtered where it is
    read instead of being shuffled; only the surviving pages are
    deduplicated.  ``links`` should be materialized, since it is counted and
    then joined.
    """
    from newslean.operators.articles import keep_first
    from newslean.operators.common import broadcast_if_small

    wanted = links.select(F.col(link_col).alias("url")).filter(F.col("url").isNotNull()).distinct()
    hit = pages.select("page_id", "url", "html").join(broadcast_if_small(wanted), "url", "left_semi")
    return keep_first(hit, "url", "page_id", ["page_id", "url", "html"])

"""Page extraction on the stored pages against a brute-force reading with regular expressions.

The brute force removes script and style blocks, then finds elements by
pattern: a different technique from the library's parser, so the two agree
only if both follow the same rules.
"""

from __future__ import annotations

import html
import os
import re

import pytest
from pyspark.sql import functions as F

from newslean.operators import pages as px

RAW = re.compile(r"<(script|style)\b[^>]*>.*?</\1\s*>", re.S | re.I)
TAG = re.compile(r"<[^>]*>")
ATTR = re.compile(r'([\w:-]+)\s*=\s*"([^"]*)"')
PORTAL = "n.news.portal.example/mnews/article"


def _clean(page):
    return RAW.sub("", page)


def _attrs(tag):
    return {k: html.unescape(v) for k, v in ATTR.findall(tag)}


def _title(page):
    page = _clean(page)
    for tag in re.findall(r"<meta\b[^>]*>", page, re.I):
        a = _attrs(tag)
        if a.get("property") == "og:title":
            return a.get("content", "")
    m = re.search(r"<title\b[^>]*>(.*?)</title\s*>", page, re.S | re.I)
    return html.unescape(m.group(1)).strip() if m else None


def _element_text(page, start):
    """Text nodes of the element whose start tag ends at ``start``: stripped, empty ones dropped, joined."""
    name = re.match(r"<(\w+)", page[page.rfind("<", 0, start):]).group(1).lower()
    depth, pos = 1, start
    for m in re.finditer(r"<(/?)(\w+)[^>]*>", page[start:]):
        if m.group(2).lower() != name:
            continue
        depth += -1 if m.group(1) else 1
        if depth == 0:
            inner = page[start:start + m.start()]
            break
    else:
        inner = page[start:]
    parts = [html.unescape(t).strip() for t in TAG.split(inner)]
    return "".join(p for p in parts if p)


def _body(page, ids=("dic_area", "newsct_article")):
    page = _clean(page)
    for i in ids:
        m = re.search(rf'<\w+\b[^>]*\bid="{re.escape(i)}"[^>]*>', page)
        if m:
            return i, _element_text(page, m.end())
    return None, None


def _coverage(page, element_id="dic_area"):
    page = _clean(page)
    matches = sum(1 for tag in re.findall(r"<\w+\b[^>]*>", page) if _attrs(tag).get("id") == element_id)
    if matches:
        return matches, None
    texts = re.findall(r"<a\b[^>]*>(.*?)</a\s*>", page, re.S | re.I)
    return 0, sum(1 for t in texts if len("".join(html.unescape(p) for p in TAG.split(t)).strip()) > 10)


def _links(page, limit=20):
    out = []
    for tag in re.findall(r"<a\b[^>]*>", _clean(page), re.I):
        href = _attrs(tag).get("href")
        if href is not None and PORTAL in href and href not in out:
            out.append(href)
    return out[:limit]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_titles_bodies_and_coverage_match_brute_force(spark, folder):
    pages = spark.read.parquet(f"{folder}/article_pages.parquet")
    raw = {r["page_id"]: r["html"] for r in pages.select("page_id", "html").collect()}
    titles = {r["page_id"]: r["title"] for r in px.page_titles(pages).collect()}
    bodies = {r["page_id"]: (r["source"], r["body"]) for r in px.page_bodies(pages).collect()}
    cover = {r["page_id"]: (r["matches"], r["anchors"]) for r in px.selector_coverage(pages).collect()}
    for pid, page in raw.items():
        assert titles[pid] == _title(page), pid
        assert bodies[pid] == _body(page), pid
        assert cover[pid] == _coverage(page), pid


def test_article_links_match_brute_force(spark, folder):
    pages = spark.read.parquet(f"{folder}/result_pages.parquet")
    raw = {r["page_id"]: r["html"] for r in pages.select("page_id", "html").collect()}
    got: dict[int, list] = {}
    for r in px.article_links(pages).orderBy("page_id", "rank").collect():
        got.setdefault(r["page_id"], []).append(r["link"])
    want = {pid: _links(page) for pid, page in raw.items()}
    assert got == {pid: links for pid, links in want.items() if links}


def test_unseen_links_match_brute_force(spark, folder):
    from newslean.plans import model_reports

    pages = spark.read.parquet(f"{folder}/result_pages.parquet")
    articles = spark.read.parquet(f"{folder}/news_articles.parquet")
    stored = {r["link"] for r in articles.select("link").collect()}
    best: dict[str, tuple[int, int]] = {}
    for r in pages.select("page_id", "html").collect():
        for rank, link in enumerate(_links(r["html"]), start=1):
            if link not in stored and (link not in best or (r["page_id"], rank) < best[link]):
                best[link] = (r["page_id"], rank)
    got = {r["link"]: (r["page_id"], r["rank"]) for r in model_reports.unseen_links(pages, articles).collect()}
    assert got == best


def _passing_body(page, element_id="dic_area"):
    """Character data inside the element, tags removed, entities decoded, then trimmed."""
    page = _clean(page)
    m = re.search(rf'<\w+\b[^>]*\bid="{re.escape(element_id)}"[^>]*>', page)
    if not m:
        return None
    start = m.end()
    name = re.match(r"<(\w+)", m.group(0)).group(1).lower()
    depth, inner = 1, page[start:]
    for t in re.finditer(r"<(/?)(\w+)[^>]*>", page[start:]):
        if t.group(2).lower() == name:
            depth += -1 if t.group(1) else 1
            if depth == 0:
                inner = page[start:start + t.start()]
                break
    return "".join(html.unescape(p) for p in TAG.split(inner)).strip()


def test_passing_pages_match_brute_force(spark, folder):
    from newslean.streaming import feeds

    pages = spark.read.parquet(f"{folder}/article_pages.parquet")
    want = set()
    for r in pages.select("page_id", "url", "html").collect():
        body = _passing_body(r["html"])
        if body is not None and len(body) >= 50:
            want.add((r["url"], r["page_id"]))
    got = {(r["url"], r["page_id"]) for r in feeds.passing_bodies(pages).collect()}
    assert got == want


def _joined_text(fragment):
    parts = [html.unescape(t).strip() for t in TAG.split(fragment)]
    return "".join(p for p in parts if p)


def _classes(tag):
    return set(_attrs(tag).get("class", "").split())


def _cards(page, badge="언론사 선정", host="n.news.portal.example"):
    """Cards of a result page: each li.bx up to the next li or the end of its list."""
    from urllib.parse import urlsplit

    page = _clean(page)
    starts = [m for m in re.finditer(r"<li\b[^>]*>", page) if "bx" in _classes(m.group(0))]
    cards = []
    for no, m in enumerate(starts, start=1):
        end = re.compile(r"<li\b|</li\s*>|</ul\s*>").search(page, m.end())
        chunk = page[m.end():end.start() if end else len(page)]
        press = title = link = snippet = None
        for a in re.finditer(r"<a\b[^>]*>(.*?)</a\s*>", chunk, re.S):
            cls = _classes(re.match(r"<a\b[^>]*>", a.group(0)).group(0))
            tag = re.match(r"<a\b[^>]*>", a.group(0)).group(0)
            if press is None and {"info", "press"} <= cls:
                press = _joined_text(a.group(1))
            elif title is None and "news_tit" in cls:
                title = _joined_text(a.group(1))
            if link is None and "info" in cls and "press" not in cls:
                href = _attrs(tag).get("href", "")
                if urlsplit(href).hostname == host:
                    link = href
        d = re.search(r'<div\b[^>]*class="[^"]*\bdsc_wrap\b[^"]*"[^>]*>', chunk)
        if d:
            snippet = _element_text(chunk, d.end())
        if press is not None and title is not None:
            cards.append((no, press.replace(badge, ""), title, link, snippet))
    return cards


def test_result_cards_match_brute_force(spark, folder):
    pages = spark.read.parquet(f"{folder}/result_pages.parquet")
    raw = {r["page_id"]: r["html"] for r in pages.select("page_id", "html").collect()}
    got = {(r["page_id"], r["card_no"], r["press"], r["title"], r["link"], r["snippet"])
           for r in px.result_cards(pages).collect()}
    want = {(pid, *card) for pid, page in raw.items() for card in _cards(page)}
    assert got == want


def test_weak_labels_match_brute_force(spark, folder):
    from newslean.plans import page_reports

    rules = sorted((r["rule_no"], r["fragment"], r["label"])
                   for r in spark.read.parquet(f"{folder}/press_rules.parquet").collect())
    first_page: dict[str, tuple[int, str]] = {}
    for r in spark.read.parquet(f"{folder}/article_pages.parquet").select("page_id", "url", "html").collect():
        if r["url"] not in first_page or r["page_id"] < first_page[r["url"]][0]:
            first_page[r["url"]] = (r["page_id"], r["html"])
    best: dict[str, tuple] = {}
    for r in spark.read.parquet(f"{folder}/result_pages.parquet").select("page_id", "html").collect():
        for no, press, title, link, snippet in _cards(r["html"]):
            label = next((lab for _, frag, lab in rules if frag in press), None)
            if label is None:
                continue
            body = _body(first_page[link][1])[1] if link in first_page else None
            content = body if body is not None and len(body) >= 10 else (snippet if snippet is not None else title)
            row = (r["page_id"], no, title, content, label)
            if title not in best or row[:2] < best[title][:2]:
                best[title] = row
    got = {(r["page_id"], r["card_no"], r["title"], r["content"], r["labels"])
           for r in page_reports.weak_labels(spark, folder).collect()}
    assert got == set(best.values())

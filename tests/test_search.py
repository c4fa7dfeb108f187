"""Search responses: items, paging, requests and batches, on replies written here."""

from __future__ import annotations

import json

from newslean.sources import search as sx

RESPONSE = "response_id long, run_id long, query string, query_no int, start int, display int, status int, body string"


def _body(titles):
    return json.dumps({"items": [{"title": t, "originallink": "", "link": f"p/{t}", "description": "d"}
                                 for t in titles]})


def test_search_items_skips_bad_replies(spark):
    rows = [(1, 1, "q", None, 1, 20, 200, _body(["a", "a"])),
            (2, 1, "q", None, 21, 20, 500, '{"errorMessage": "x"}'),
            (3, 1, "q", None, 41, 20, 200, '{"items": [{"title": "trunc'),
            (4, 1, "q", None, 61, 20, 200, '{"total": 0}'),
            (5, 1, "q", None, 81, 20, 200, '{"items": []}')]
    got = sx.search_items(spark.createDataFrame(rows, RESPONSE)).collect()
    assert sorted((r["response_id"], r["pos"], r["title"]) for r in got) == [(1, 0, "a"), (1, 1, "a")]


def test_paging_stops_at_first_failed_page(spark):
    rows = [(1, 1, "q", None, 1, 100, 200, _body([f"a{i}" for i in range(100)])),
            (2, 1, "q", None, 101, 100, 500, "{}"),
            (3, 1, "q", None, 201, 100, 200, _body([f"c{i}" for i in range(100)])),
            (4, 2, "q", None, 1, 100, 200, _body(["x", "y", "z"])),
            (5, 2, "q", None, 101, 100, 200, _body(["w"]))]
    got = sx.paged_items(spark.createDataFrame(rows, RESPONSE), total=3).collect()
    run1 = sorted((r["n"], r["title"]) for r in got if r["run_id"] == 1)
    assert run1 == [(1, "a0"), (2, "a1"), (3, "a2")]
    all_run1 = sx.paged_items(spark.createDataFrame(rows, RESPONSE), total=1000).filter("run_id = 1").count()
    assert all_run1 == 100
    run2 = sorted(r["title"] for r in got if r["run_id"] == 2)
    assert run2 == ["x", "y", "z"]


def test_search_requests_offsets(spark):
    lex = spark.createDataFrame([(0, "k1"), (1, "k2")], "row_no int, keyword_clean string")
    got = sx.search_requests(lex, total=500, page_size=100, prefix="정치 ").collect()
    assert sorted(r["start"] for r in got if r["row_no"] == 0) == [1, 101, 201, 301, 401]
    assert {r["query"] for r in got} == {"정치 k1", "정치 k2"}
    html_pages = sx.search_requests(lex, total=50, page_size=10, suffix=" 사설").collect()
    assert sorted({r["start"] for r in html_pages}) == [1, 11, 21, 31, 41]


def test_combined_batches_keep_duplicates_and_query_order(spark):
    rows = [(3, 1, "b", None, 1, 20, 200, _body(["x"])),
            (1, 1, "a", None, 1, 20, 200, _body(["x", "x"])),
            (2, 2, "c", None, 1, 20, 200, _body(["y"]))]
    got = sorted((r["run_id"], r["batch"], r["response_id"], r["pos"])
                 for r in sx.combined_batches(spark.createDataFrame(rows, RESPONSE)).collect())
    assert got == [(1, 1, 1, 0), (1, 1, 1, 1), (1, 2, 3, 0), (2, 1, 2, 0)]


def test_tag_category_matches_row_not_keyword_text(spark):
    lex = spark.createDataFrame([(0, "외교", "same"), (1, "노동", "same")], "row_no int, category string, keyword string")
    items = spark.createDataFrame([(1, 0), (2, 1), (3, 7)], "response_id long, query_no int")
    got = sorted(tuple(r) for r in sx.tag_category(items, lex).select("response_id", "category").collect())
    assert got == [(1, "외교"), (2, "노동"), (3, None)]

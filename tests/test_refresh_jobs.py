"""Jobs that rebuild what scoring rests on: new word vectors with rescored articles, and the search corpus."""

from __future__ import annotations

import os

import pytest

from newslean.plans import jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_refreshed_scores_obey_the_verdict_rule_and_keep_other_rows(spark, tables):
    stored = {r["id"]: r for r in spark.read.parquet(f"{tables}/news_articles.parquet").collect()}
    rows = jobs.vector_refresh_job(spark, tables).collect()
    assert {r["id"] for r in rows} == set(stored) and len(rows) == len(stored)
    assert any(r["updated"] for r in rows)
    for r in rows:
        if r["updated"]:
            assert abs(r["sim_cons"]) <= 1 + 1e-9 and abs(r["sim_prog"]) <= 1 + 1e-9
            assert r["bias_level"] == pytest.approx(r["sim_cons"] - r["sim_prog"])
            assert r["vector_verdict"] == ("CONS" if r["bias_level"] > 0.03 else "PROG" if r["bias_level"] < -0.03 else "NEUTRAL")
        else:
            old = stored[r["id"]]
            assert (r["sim_cons"], r["vector_verdict"], r["detected_keyword"]) == (old["sim_cons"], old["vector_verdict"], old["detected_keyword"])


def test_search_corpus_counts_the_items_behind_each_link(spark):
    body = '{"items": [{"title": "<b>t</b>", "link": "a", "description": " d "}, {"title": "u", "link": "a"}, {"title": null}]}'
    replies = spark.createDataFrame([(2, "q", 0, 200, body), (1, "q", 9, 200, body), (3, "q", None, 200, body)],
                                    "response_id long, query string, query_no int, status int, body string")
    lexicon = spark.createDataFrame([(0, "c")], "row_no int, category string")
    got = {r["link"]: r for r in jobs.search_corpus(replies, lexicon).collect()}
    assert set(got) == {"a", None}
    assert (got["a"]["response_id"], got["a"]["pos"], got["a"]["category"], got["a"]["content"], got["a"]["copies"]) == (1, 0, None, "t  d ", 4)
    assert (got[None]["pos"], got[None]["content"], got[None]["copies"]) == (2, None, 2)

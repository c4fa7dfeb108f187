"""Reports without an exact SQL statement, checked against exact answers computed in DuckDB."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from newslean.plans import article_reports


def _duck(folder):
    duckdb = pytest.importorskip("duckdb")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW news_articles AS SELECT * FROM read_parquet('{folder}/news_articles.parquet')")
    return con


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_link_estimates_are_within_tolerance(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    got = {r["keyword"]: r for r in article_reports.distinct_links_estimate(spark, folder).collect()}
    exact = _duck(folder).execute(
        "SELECT keyword, count(*), count(DISTINCT link) FROM news_articles GROUP BY keyword").fetchall()
    assert set(got) == {k for k, _, _ in exact}
    for keyword, rows, links in exact:
        assert got[keyword]["rows"] == rows
        est = got[keyword]["est_links"]
        allowed = 2 if links < 40 else 0.05 * links
        assert abs(est - links) <= allowed, (keyword, est, links)


def _utc_text(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_feed_json_holds_the_latest_rows_per_category(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    got = {r["category"]: json.loads(r["body"]) for r in article_reports.latest_feed_json(spark, folder).collect()}
    rows = _duck(folder).execute("""
        SELECT category, id, title, created_at FROM (
          SELECT *, row_number() OVER (PARTITION BY category ORDER BY created_at DESC, id DESC) AS rn
          FROM news_articles WHERE category IS NOT NULL)
        WHERE rn <= 30 ORDER BY category, rn""").fetchall()
    want: dict[str, list] = {}
    for category, id_, title, created in rows:
        want.setdefault(category, []).append((id_, title, _utc_text(created)))
    assert set(got) == set(want)
    for category, body in got.items():
        assert body["status"] == "success"
        assert body["count"] == len(body["data"]) == len(want[category])
        seen = [(d["id"], d["title"], _utc_text(dt.datetime.fromisoformat(d["created_at"].replace("Z", "+00:00"))))
                for d in body["data"]]
        assert seen == want[category]
        assert all(d["category"] == category for d in body["data"])

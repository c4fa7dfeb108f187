"""The article store: uniting rows, merging batches in any order, and leaving other days alone."""

from __future__ import annotations

import datetime as dt

import pytest

from newslean.sources.day_store import DayStore
from newslean.sources.tables import ARTICLE_SCHEMA, conform
from tests.conftest import sorted_rows

COLUMNS = ("id long, link string, day int, category string, title string, vector_verdict string, sim_cons double, "
           "bias string, bias_score double")
ROWS = [(1, "a", 3, None, "first", None, None, None, None), (2, "b", 1, "x", None, "CONS", 0.5, None, None),
        (3, "a", 1, "late", "second", "PROG", 0.1, "보수", 80.0), (4, None, 2, "y", "t", None, None, None, None),
        (5, None, 2, "y", "t", None, None, None, None), (6, "", 2, "", "", None, None, None, None),
        (7, "b", 2, "z", "named", "NEUTRAL", None, None, None), (8, "c", 4, None, None, None, None, "진보", None),
        (9, "a", 5, None, None, None, 0.9, "진보", 60.0)]


def _articles(spark, rows):
    return conform(spark.createDataFrame(rows, COLUMNS).selectExpr("*", "timestamp_seconds(1700000000 + day * 86400) created_at"), ARTICLE_SCHEMA)


def _contents(store):
    df = store.read()
    return sorted_rows(df.collect(), df.columns)


def test_rows_of_one_link_are_united_by_their_ids(spark, scratch_dir):
    store = DayStore(spark, f"{scratch_dir}/store")
    assert store.merge(_articles(spark, ROWS)) == {"rows_read": 9, "articles_written": 6, "rows_united": 3}
    got = {r["id"]: r for r in store.read().collect()}
    assert sorted(got) == [1, 2, 4, 5, 6, 8]
    a, b = got[1], got[2]
    assert (a.copies, a.category, a.title, a.vector_verdict, a.sim_cons, a.bias, a.bias_score) == (3, "late", "first", "PROG", 0.1, "진보", 60.0)
    assert (b.copies, b.category, b.title, b.vector_verdict, b.sim_cons, b.bias) == (2, "x", "named", "NEUTRAL", None, None)
    again = DayStore(spark, f"{scratch_dir}/again")
    again.merge(store.read())
    assert [r[:-1] for r in _contents(again)] == [r[:-1] for r in _contents(store)]


@pytest.mark.parametrize("order", [ROWS, ROWS[::-1]])
def test_merged_batches_equal_one_full_run(spark, scratch_dir, order):
    whole, parts = DayStore(spark, f"{scratch_dir}/whole"), DayStore(spark, f"{scratch_dir}/parts")
    whole.merge(_articles(spark, ROWS))
    counts = [parts.merge(_articles(spark, batch)) for batch in (order[:4], order[4:7], [], order[7:])]
    assert _contents(parts) == _contents(whole)
    assert sum(c["rows_read"] for c in counts) == 9 and sum(c["rows_united"] for c in counts) == 3


def test_a_merge_writes_only_the_days_it_changes(spark, scratch_dir):
    store = DayStore(spark, f"{scratch_dir}/store")
    assert store.read().count() == 0
    store.merge(_articles(spark, ROWS))
    before = {d["day"]: d["folder"] for d in store.days()}
    # The article of link "c" gets a text; a new row of link "b" is stored on day 5, but the article stays on its own day.
    store.merge(_articles(spark, [(20, "c", 4, None, "text", None, None, None, None), (21, "b", 5, None, None, None, None, None, None)]))
    after = {d["day"]: d["folder"] for d in store.days()}
    start = dt.datetime.fromtimestamp(1700000000, dt.timezone.utc).date()
    assert {day for day in after if after[day] != before.get(day)} == {str(start + dt.timedelta(days=n)) for n in (1, 4)}
    newest = store.newest(2)
    assert [r["id"] for r in newest.collect()] == [8, 1]
    assert len(newest.inputFiles()) == 2

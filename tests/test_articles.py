"""Dedup, counts, top-k, merges and ids over small article tables built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newslean.operators import articles as ax
from newslean.operators.common import with_ordinals

ARTICLE = "id long, keyword string, title string, link string, content string, bias string, bias_score double"


def test_keep_first_and_report_count_null_and_empty_groups(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, None), (5, "")], "id long, link string")
    kept = sorted(r["id"] for r in ax.keep_first(df, "link", "id", ["id", "link"]).collect())
    assert kept == [1, 3, 5]
    report = ax.dedup_report(df, "link").first()
    assert (report["before"], report["after"], report["removed"]) == (5, 3, 2)


def test_dedup_report_of_empty_table(spark):
    df = spark.createDataFrame([], "id long, link string")
    report = ax.dedup_report(df, "link").first()
    assert (report["before"], report["after"], report["removed"]) == (0, 0, 0)


def test_strongest_per_side_breaks_ties_on_id(spark):
    rows = [(5, "k", "t5", "l5", "c", "보수", 99.99), (3, "k", "t3", "l3", "c", "보수", 99.99),
            (4, "k", "t4", "l4", "c", "진보", 70.0), (6, "k", "t6", "l6", "c", "진보", None),
            (7, None, "t7", "l7", "c", "진보", 100.0)]
    best = {(r["keyword"], r["bias"]): r["id"] for r in ax.strongest_per_side(spark.createDataFrame(rows, ARTICLE)).collect()}
    assert best == {("k", "보수"): 3, ("k", "진보"): 4}


def test_opposing_pairs_status(spark):
    rows = [(1, "one", "t", "l", "c", "보수", 80.0)]
    strongest = ax.strongest_per_side(spark.createDataFrame(rows, ARTICLE))
    kws = spark.createDataFrame([("one",), ("none",)], "keyword string")
    got = {r["keyword"]: r for r in ax.opposing_pairs(strongest, kws).collect()}
    assert got["one"]["status"] == "success" and got["one"]["liberal"] is None
    assert got["one"]["conservative"]["id"] == 1
    assert got["none"]["status"] == "empty"
    assert got["none"]["conservative"] is None and got["none"]["liberal"] is None


def _stored(spark):
    rows = [(1, "a", 0.1, 0.2, -0.1, "PROG", "old"), (2, "b", None, None, None, None, None),
            (3, "c", 0.5, 0.1, 0.4, "CONS", "old")]
    return spark.createDataFrame(rows, "id long, link string, sim_cons double, sim_prog double, bias_level double, "
                                       "vector_verdict string, detected_keyword string")


def test_merge_updates_only_found_and_nonzero(spark):
    updates = spark.createDataFrame([(1, 0.6, 0.1, "kw"), (2, 0.0, 0.0, "kw"), (3, 0.9, 0.1, None)],
                                    "id long, new_cons double, new_prog double, new_keyword string")
    merged = {r["id"]: r for r in ax.merge_scores(_stored(spark), updates).collect()}
    assert merged[1]["updated"] and merged[1]["vector_verdict"] == "CONS"
    assert merged[1]["bias_level"] == pytest.approx(0.5) and merged[1]["detected_keyword"] == "kw"
    assert not merged[2]["updated"] and merged[2]["sim_cons"] is None
    assert not merged[3]["updated"] and merged[3]["sim_cons"] == 0.5


def test_merge_is_idempotent(spark):
    updates = spark.createDataFrame([(1, 0.6, 0.1, "kw")], "id long, new_cons double, new_prog double, new_keyword string")
    cols = ["id", "sim_cons", "sim_prog", "bias_level", "vector_verdict", "detected_keyword"]
    once = ax.merge_scores(_stored(spark), updates).select(*cols)
    twice = ax.merge_scores(once, updates).select(*cols)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_latest_articles_order_and_category(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [(i, "A" if i % 2 else "B", f"t{i}", t0 + dt.timedelta(hours=i % 5)) for i in range(1, 12)]
    df = spark.createDataFrame(rows, "id long, category string, title string, created_at timestamp")
    top = ax.latest_articles(df, None, 3).orderBy("rank").collect()
    assert [r["id"] for r in top] == [9, 4, 8]
    only_a = ax.latest_articles(df, "A", 2).orderBy("rank").collect()
    assert [r["id"] for r in only_a] == [9, 3]
    assert [r["id"] for r in ax.latest_articles(df, "", 1).collect()] == [9]


def test_ordinals_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    for parts in (1, 3, 8):
        got = with_ordinals(df.repartition(parts), ["k"], "n", start=11).collect()
        assert sorted((r["k"], r["n"]) for r in got) == [(k, k + 11) for k in range(1000)]


def test_confidence_bands_and_label_counts(spark):
    rows = [(1, "k", "t", "l", "c", "보수", 99.99), (2, "k", "t", "l", "c", "보수", 90.0),
            (3, "k", "t", "l", "c", "진보", 55.5), (4, "k", "t", "l", "c", None, None)]
    bands = sorted(map(tuple, ax.confidence_bands(spark.createDataFrame(rows, ARTICLE)).collect()))
    assert bands == [("k", "보수", 90, 2), ("k", "진보", 50, 1)]
    labels = spark.createDataFrame([(1,), (1,), (0,), (None,)], "label int")
    assert [tuple(r) for r in ax.label_counts(labels).collect()] == [(1, 2), (None, 1), (0, 1)]

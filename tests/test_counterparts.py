"""Counterparts of the other side against a comparison of all pairs. All articles are made up for the tests."""

from __future__ import annotations

import os
import tracemalloc
from collections import defaultdict

import numpy as np
import pytest

from newslean.operators import counterparts as cp
from newslean.operators.counterparts import counterparts
from newslean.plans import vector_reports


def nearest(rows):
    """The greatest cosine to a possible counterpart for every article that has one."""
    groups = defaultdict(list)
    for r in rows:
        if r[1] is not None and r[2] in ("L", "R") and r[4] is not None and np.linalg.norm(r[4]) > 0:
            groups[r[1], r[2]].append(r)
    best = {}
    for (keyword, side), own in groups.items():
        others = groups.get((keyword, "R" if side == "L" else "L"), [])
        if not others:
            continue
        unit = lambda part: np.array([r[4] / np.linalg.norm(r[4]) for r in part])
        near = unit(own) @ unit(others).T
        links = np.array([r[3] or "" for r in own])[:, None], np.array([r[3] or "" for r in others])
        near[(links[0] == links[1]) & (links[1] != "")] = -np.inf
        best |= {r[0]: x for r, x in zip(own, near.max(1)) if x > -np.inf}
    return best


@pytest.mark.parametrize("cell_articles", [2000, 40])
def test_every_article_gets_its_counterpart(spark, cell_articles):
    rng = np.random.default_rng(2)
    stories = rng.normal(0, 1, (60, 16))
    rows = [(i, ["a", "a", "a", "b"][i % 4], "LR"[i // 4 % 2], [None, "", f"link{i // 9}"][i % 3], (stories[rng.integers(60)] + rng.normal(0, 0.25, 16)).tolist()) for i in range(2400)]
    rows += [(9001, "same", "L", "x", [1.0] * 16), (9002, "same", "R", "x", [1.0] * 16), (9003, "c", "L", "x", [1.0] * 16), (9004, "a", "L", "y", [0.0] * 16),
             (9005, "a", "other", "y", [1.0] * 16), (9006, None, "L", "y", [1.0] * 16), (9007, "a", "R", "y", None)]
    table = spark.createDataFrame(rows, "id long, keyword string, side string, link string, vector array<double>")
    got = {r.id: r for r in counterparts(table, ("L", "R"), cell_articles=cell_articles, probes=8).collect()}
    best, by_id = nearest(rows), {r[0]: r for r in rows}
    assert set(got) == set(best)
    for i, r in got.items():
        one, other = by_id[i], by_id[r.counterpart_id]
        assert one[1] == other[1] and one[2] != other[2] and (one[3] != other[3] or not one[3])
        assert r.cosine == pytest.approx(np.dot(one[4], other[4]) / np.linalg.norm(one[4]) / np.linalg.norm(other[4]), abs=1e-9)
    missed = [i for i, r in got.items() if best[i] - r.cosine > (1e-6 if cell_articles == 2000 else 0.02)]
    assert len(missed) <= (0 if cell_articles == 2000 else 0.05 * len(got))
    assert counterparts(table.where("false"), ("L", "R")).count() == 0


def test_stored_articles_get_counterparts(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    rows = vector_reports.counterpart_job(spark, tables).collect()
    stored = {r["id"]: r for r in spark.read.parquet(f"{tables}/news_articles.parquet").collect()}
    assert rows and all(stored[r["id"]]["keyword"] == r["keyword"] == stored[r["counterpart_id"]]["keyword"] for r in rows)
    assert all({stored[r["id"]]["bias"], stored[r["counterpart_id"]]["bias"]} == {"보수", "진보"} for r in rows)


def test_finding_the_nearest_cells_holds_few_similarities_at_once():
    rng = np.random.default_rng(3)
    vectors, around = rng.normal(0, 1, (5000, 8)).astype(np.float32), rng.normal(0, 1, (cp.MOST_CELLS, 8)).astype(np.float32)
    tracemalloc.start()
    nearest, several = cp._nearest_cells(vectors, around, 12)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5000 * cp.MOST_CELLS  # a byte for each pair; all similarities take four
    near = vectors[:300] @ around.T
    assert (nearest[:300] == near.argmax(1)).all()
    assert (np.sort(several[:300]) == np.sort(np.argsort(-near)[:, :12])).all()

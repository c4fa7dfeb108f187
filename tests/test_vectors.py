"""Word-vector scoring on hand-derived vectors, and a brute-force check of article vectors."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from newslean.operators import vectors as vx
from newslean.plans.vector_reports import bias_levels_for, stored_tokens
from newslean.session import work_root
from tests.test_lexicon import LEXICON_COLUMNS, LEXICON_ROWS

VECTORS = {"nuclear": (1, 0), "solar": (0, 1), "wind": (0, 2), "farm": (2, 0), "tax": (1, 0), "cut": (1, 2),
           "welfare": (0, 1), "union": (0, 1), "market": (1, 0), "reform": (1, 1), "close": (28, 29),
           "anti": (-1, 0), "x": (9, 9)}
# text, keyword, live sim_cons, live sim_prog, live verdict, rescore verdict (None: unchanged), service level
CASES = [
    ("nuclear nuclear solar x", "nuclear", 0.894427, 0.8, "CONS", "CONS", 0.094427),
    ("solar", "nuclear", 0.0, 0.894427, "PROG", "PROG", -0.894427),
    ("close", "union", 0.719401, 0.694595, "CONS", "NEUTRAL", 0.024807),
    ("welfare", "tax cut", 0.707107, 1.0, "PROG", None, None),
    ("x unknown", "nuclear", 0.0, 0.0, "NEUTRAL", None, 0.0),
    ("solar", "reform", 0.0, 0.0, "NEUTRAL", None, None),
    ("nuclear anti", "nuclear", 0.0, 0.0, "NEUTRAL", None, 0.0),
]


@pytest.fixture()
def vocab(spark):
    rows = [(w, [float(x) for x in v]) for w, v in VECTORS.items()]
    return vx.vocabulary(spark.createDataFrame(rows, "word string, vector array<float>"))


@pytest.fixture()
def lexicon(spark):
    return spark.createDataFrame(LEXICON_ROWS, LEXICON_COLUMNS)


@pytest.fixture()
def articles(spark):
    return spark.createDataFrame([(i, c[0], c[1]) for i, c in enumerate(CASES)], "id long, text string, kw string")


def _scores(articles, vocab, lexicon, fallback, threshold):
    tok = vx.tokens(articles, ["id"], F.col("text"), vocab)
    vecs = vx.article_vectors(tok, ["id"], vocab)
    rows = articles.select("id", "kw").join(vecs, "id", "left")
    scored = vx.dual_similarity(rows, "kw", "vector", vx.keyword_anchors(lexicon, vocab, fallback=fallback),
                                vx.antonym_anchors(lexicon, vocab), threshold)
    return {r["id"]: r for r in scored.collect()}


def test_antonym_anchor_is_mean_of_entry_means(lexicon, vocab):
    anchors = {r["keyword"]: r["anchor"] for r in vx.antonym_anchors(lexicon, vocab).collect()}
    assert anchors["nuclear"] == pytest.approx([0.5, 1.0])
    assert anchors["union"] == pytest.approx([1.0, 0.0])
    assert "reform" not in anchors


def test_live_profile(articles, vocab, lexicon):
    got = _scores(articles, vocab, lexicon, fallback=True, threshold=0.02)
    for i, (_, _, cons, prog, verdict, _, _) in enumerate(CASES):
        r = got[i]
        assert r["sim_cons"] == pytest.approx(cons, abs=1e-6), i
        assert r["sim_prog"] == pytest.approx(prog, abs=1e-6), i
        assert r["vector_verdict"] == verdict, i


def test_rescore_profile(articles, vocab, lexicon):
    got = _scores(articles, vocab, lexicon, fallback=False, threshold=0.03)
    for i, case in enumerate(CASES):
        r = got[i]
        if case[5] is None:
            assert (r["sim_cons"], r["sim_prog"]) == (0.0, 0.0), i
            assert not r["scored"], i
        else:
            assert r["vector_verdict"] == case[5], i


def test_service_profile(articles, vocab, lexicon):
    for i, case in enumerate(CASES):
        one = articles.filter(F.col("id") == i).select("id", "text")
        row = bias_levels_for(one, vocab, lexicon, case[1]).first()
        if case[6] is None:
            assert row["bias_level"] is None, i
        else:
            assert row["bias_level"] == pytest.approx(case[6], abs=1e-6), i


def test_swapping_anchors_negates_level(articles, vocab, lexicon):
    tok = vx.tokens(articles, ["id"], F.col("text"), vocab)
    rows = articles.select("id", "kw").join(vx.article_vectors(tok, ["id"], vocab), "id", "left")
    ka = vx.keyword_anchors(lexicon, vocab).select("keyword", "anchor")
    aa = vx.antonym_anchors(lexicon, vocab).select("keyword", "anchor")
    a = {r["id"]: r["bias_level"] for r in vx.dual_similarity(rows, "kw", "vector", ka, aa, 0.02).collect()}
    b = {r["id"]: r["bias_level"] for r in vx.dual_similarity(rows, "kw", "vector", aa, ka, 0.02).collect()}
    assert all(a[i] == pytest.approx(-b[i]) for i in a)


def test_nearest_words_break_ties_by_word(spark, vocab):
    probes = spark.createDataFrame([("nuclear",)], "probe string")
    got = [(r["word"], r["cosine"]) for r in vx.similar_words(vocab, probes, 3).orderBy("rank").collect()]
    assert [w for w, _ in got] == ["farm", "market", "tax"]
    assert all(c == pytest.approx(1.0) for _, c in got)


def test_longest_known_prefix_for_attached_particles(spark):
    vocab = vx.vocabulary(spark.createDataFrame([("정부", [1.0, 0.0]), ("원전", [0.0, 1.0])],
                                                "word string, vector array<float>"))
    df = spark.createDataFrame([(1, "정부가 원전을")], "id long, text string")
    got = sorted(r["token"] for r in vx.tokens(df, ["id"], F.col("text"), vocab).collect())
    assert got == ["원전", "정부"]


def test_vector_table_check_reasons(spark):
    rows = [("a", [1.0, 2.0]), ("b", [0.0, 0.0]), ("c", [float("nan"), 1.0]), ("d", [1.0]),
            ("e", None), ("f", [1.0, 1.0]), ("f", [2.0, 2.0])]
    checked, dim = vx.vector_table_check(spark.createDataFrame(rows, "word string, vector array<float>"))
    reasons = sorted((r["word"], r["reason"]) for r in checked.collect())
    assert dim == 2
    assert reasons == [("a", None), ("b", None), ("c", "nan"), ("d", "bad length"), ("e", "null vector"),
                       ("f", "repeated word"), ("f", "repeated word")]


def _brute_force_vectors(texts, vectors):
    """Plain-Python article vectors: longest known prefix per letter run, mean over occurrences."""
    import regex

    out = {}
    for key, text in texts:
        picked = []
        for run in regex.findall(r"[\p{L}\p{N}]+", text or ""):
            for n in range(len(run), 1, -1):
                if run[:n] in vectors:
                    picked.append(run[:n])
                    break
        if picked:
            out[key] = np.mean([vectors[w] for w in picked], axis=0)
    return out


def test_article_vectors_match_brute_force(spark, data_root):
    tables = f"{data_root}/sf0.001"
    raw = spark.read.parquet(f"{tables}/word_vectors.parquet")
    vocab = vx.vocabulary(raw)
    usable = {r["word"]: np.array(r["vector"], dtype=float) for r in vocab.vectors.collect()}
    arts = spark.read.parquet(f"{tables}/news_articles.parquet").select(
        "id", F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("description", F.lit(""))).alias("text"))
    want = _brute_force_vectors([(r["id"], r["text"]) for r in arts.collect()], usable)
    tok = vx.tokens(arts, ["id"], F.col("text"), vocab)
    got = {r["id"]: r["vector"] for r in vx.article_vectors(tok, ["id"], vocab).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert np.allclose(got[k], v, atol=1e-9), k
    assert not math.isnan(sum(len(v) for v in got.values()))


def _made_up_texts(n_texts: int, n_words: int, seed: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return [" ".join(f"w{k}" for k in rng.integers(0, n_words, 300)) for _ in range(n_texts)]


def test_neighbour_links_equal_a_count_of_all_pairs(spark):
    texts = ["a b rare c a", "a b c d e f g a a", "", "b c d", *_made_up_texts(3, 40, 1)]
    words, links, n = vx.neighbour_links(spark.createDataFrame([(t,) for t in texts], "t string"), F.col("t"), 2)
    names = {r["id"]: r["word"] for r in words.collect()}
    split = [t.split() for t in texts]
    seen = Counter(w for ws in split for w in ws)
    near = Counter()
    for ws in split:
        for i, x in enumerate(ws):
            for d, y in enumerate(ws[i + 1:i + 6], 1):
                if min(seen[x], seen[y]) >= 2:
                    near[tuple(sorted((x, y)))] += 1 / d
    own = Counter()
    for (x, y), count in near.items():
        for word in {x, y}:
            own[word] += count
    total = sum(own.values())
    got = {tuple(sorted((names[r["a"]], names[r["b"]]))): r["weight"] for r in links.collect()}
    assert n == len(names) == sum(count >= 2 for count in seen.values())
    assert got == {pair: pytest.approx(max(math.log(count * total / own[pair[0]] / own[pair[1]]), 0.01)) for pair, count in near.items()}


def test_training_stores_few_bytes_for_each_pair_of_neighbours(spark):
    def stored() -> int:
        return sum(f.stat().st_size for f in Path(work_root(spark)).rglob("*") if f.is_file())

    before = stored()
    texts = spark.createDataFrame([(t,) for t in _made_up_texts(200, 2000, 2)], "t string")
    assert vx.train_vectors(texts, F.col("t"), dim=4, rounds=1).count() == 2000
    assert stored() - before < 20 * 200 * 300 * vx.NEIGHBOUR_DISTANCE


def test_more_text_is_shared_by_more_tasks(spark, vocab, monkeypatch):
    rows = spark.createDataFrame([(i, "nuclear solar solar") for i in range(100)], "id long, text string")
    monkeypatch.setattr(vx, "TASK_TEXT_BYTES", 100)
    found = stored_tokens(rows, vocab)
    assert found.rdd.getNumPartitions() == 20
    assert {(r["token"], r["count"]) for r in found.collect()} == {("nuclear", 1), ("solar", 2)} and found.count() == 200


def test_a_task_holds_the_matches_of_few_megabytes_of_text(spark):
    rows = spark.range(200).select("id", F.repeat(F.lit("x"), 1 << 20).alias("text"))
    assert vx.text_parts(rows, F.col("text")) >= 50


def test_bias_levels_of_more_articles_take_more_tasks(spark, vocab, monkeypatch):
    rows = spark.createDataFrame([(i, "nuclear solar solar") for i in range(100)], "id long, text string")
    lexicon = spark.createDataFrame([(1, "nuclear", "solar")], "row_no int, keyword string, antonym string")
    monkeypatch.setattr(vx, "TASK_TEXT_BYTES", 100)
    levels = bias_levels_for(rows, vocab, lexicon, "nuclear")
    assert "hashpartitioning(id" in (plan := levels._jdf.queryExecution().toString()) and ", 20)" in plan
    assert levels.count() == 100

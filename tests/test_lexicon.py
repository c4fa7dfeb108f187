"""Lexicon scoring on hand-derived rows: expansion order, matching, sums and verdicts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from newslean.functions.text import joined_text
from newslean.operators import lexicon as lx
from newslean.operators.terms import contained_rows

LEXICON_COLUMNS = "row_no long, category string, keyword string, tendency string, weight long, " \
                  "synonyms string, antonym string"
LEXICON_ROWS = [
    (0, "환경", "nuclear", "보수", 3, "reactor, atom", "solar, wind farm"),
    (1, "노동", "union", "진보", 2, "strike,, atom", "market"),
    (2, "노동", "tax cut", "보수", 2, None, "welfare"),
    (3, "사법", "reform", "진보", 1, None, None),
]
# title, description, prog, cons, verdict, matched terms, first keyword
CASES = [
    ("nuclear nuclear", "reactor", 0, 6, "보수 우세", "nuclear, reactor", "nuclear"),
    ("reunion", "atomic", 4, 0, "진보 우세", "atom, union", "union"),
    ("union tax", "cut", 2, 2, "중립", "union, tax cut", "union"),
    ("tax", "cut", 0, 2, "보수 우세", "tax cut", None),
    ("Nuclear", "news", 0, 0, "판단 불가", "", None),
]


@pytest.fixture()
def lexicon(spark):
    return spark.createDataFrame(LEXICON_ROWS, LEXICON_COLUMNS)


@pytest.fixture()
def articles(spark):
    return spark.createDataFrame([(i, c[0], c[1]) for i, c in enumerate(CASES)],
                                 "id long, title string, description string")


def test_expansion_order_and_last_side(lexicon):
    terms = {r["term"]: r for r in lx.expand_lexicon(lexicon).collect()}
    order = [t for t, _ in sorted(terms.items(), key=lambda kv: kv[1]["position"])]
    assert order == ["nuclear", "reactor", "atom", "union", "strike", "tax cut", "reform"]
    # 'atom' keeps its first position (row 0) but takes row 1's side and weight.
    assert terms["atom"]["position"] == 3
    assert (terms["atom"]["tendency"], terms["atom"]["weight"]) == ("진보", 2)


def test_scores_verdicts_and_matches(lexicon, articles):
    scored = lx.score_articles(articles, lexicon, joined_text(F.col("title"), F.col("description")))
    got = {r["id"]: r for r in scored.collect()}
    for i, (_, _, prog, cons, verdict, matched, _) in enumerate(CASES):
        row = got[i]
        assert (row["prog_score"], row["cons_score"], row["lexicon_verdict"]) == (prog, cons, verdict), i
        assert row["matched_terms"] == matched, i


def test_first_keyword_tests_fields_separately(lexicon, articles):
    found = lx.first_keyword(articles, lexicon, F.col("title"), F.col("description"))
    got = {r["id"]: r["keyword"] for r in found.collect()}
    assert [got[i] for i in range(len(CASES))] == [c[6] for c in CASES]


def test_empty_lexicon_gives_error_verdict(spark, articles):
    empty = spark.createDataFrame([(0, "외교", None, "보수", 1, None, None)], LEXICON_COLUMNS)
    scored = lx.score_articles(articles, empty, joined_text(F.col("title"), F.col("description")))
    rows = scored.collect()
    assert {r["lexicon_verdict"] for r in rows} == {"Error"}
    assert {(r["prog_score"], r["cons_score"]) for r in rows} == {(0, 0)}


def test_dirty_rows_are_rejected_with_reasons(spark):
    rows = [(0, "외교", None, "보수", 1, None, None),
            (1, "외교", " \t ", "보수", 1, None, None),
            (2, "외교", "\tpadded ", "중도", 1, None, None),
            (3, "외교", "\tpadded ", "진보", None, "a,, b ", " x y ,")]
    loaded = {r["row_no"]: r for r in lx.load_lexicon(spark.createDataFrame(rows, LEXICON_COLUMNS)).collect()}
    assert [loaded[i]["reason"] for i in range(4)] == ["null keyword", "blank keyword", "bad tendency", None]
    assert loaded[3]["keyword_clean"] == "padded"
    assert loaded[3]["synonyms_list"] == ["a", "b"]
    assert loaded[3]["antonyms_list"] == ["x y"]


def test_null_weight_adds_nothing(spark):
    lex = spark.createDataFrame([(0, "외교", "alpha", "진보", None, None, None),
                                 (1, "외교", "beta", "진보", 2, None, None)], LEXICON_COLUMNS)
    df = spark.createDataFrame([(1, "alpha beta", "")], "id long, title string, description string")
    row = lx.score_articles(df, lex, joined_text(F.col("title"), F.col("description"))).first()
    assert (row["prog_score"], row["cons_score"], row["matched_terms"]) == (2, 0, "alpha, beta")


def test_automaton_matches_inline_form(lexicon, articles):
    terms = lx.expand_lexicon(lexicon)
    text = joined_text(F.col("title"), F.col("description"))
    inline = lx.match_terms(articles, terms, text, "m").select("id", F.transform("m", lambda t: t["term"]).alias("t"))
    found = contained_rows(terms.select("position", "term"), "term", [text])
    searched = articles.select("id", F.transform(found, lambda t: t["term"]).alias("t"))
    assert sorted(map(tuple, inline.collect())) == sorted(map(tuple, searched.collect()))


def test_scoring_plan_has_no_python_and_no_shuffle(lexicon, articles):
    scored = lx.score_articles(articles, lexicon, joined_text(F.col("title"), F.col("description")))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_term_impact_searches_each_text_once(spark):
    terms = spark.createDataFrame([("alpha", 1, "진보", 2), ("beta", 2, "보수", 2), ("gamma", 3, "보수", None), ("delta", 4, "진보", 1)],
                                  "term string, position int, tendency string, weight long")
    df = spark.createDataFrame([("alpha", "beta"), ("alpha", "beta"), ("beta gamma", None), ("alpha alphabeta delta", ""), (None, None)],
                               "title string, description string")
    impact = lx.term_impact(df, terms, joined_text(F.col("title"), F.col("description")))
    assert sorted(map(tuple, impact.collect())) == [
        ("alpha", "진보", 3, 3), ("beta", "보수", 4, 3), ("delta", "진보", 1, 1), ("gamma", "보수", 1, 0)]
    plan = impact._jdf.queryExecution().optimizedPlan().toString()
    assert sum("instr(" in line for line in plan.splitlines()) == 1


def test_matching_finds_every_term_wherever_it_stands(spark):
    words = ["ab", "abc", "bc", "c", "한국", "한국은행", "국은", "😀x", "it's", "a\\b", "e\nf", "end", "none"]
    terms = spark.createDataFrame([(w, i, "진보", None if i % 3 else i) for i, w in enumerate(words, 1)],
                                  "term string, position int, tendency string, weight long")
    texts = ["abcabc", "c", "한국은행", "한국 은행", "x😀x", "it's a\\b", "e\nf", "the end", "en d", "", None, "abcabc"]
    df = spark.createDataFrame([(i % 11, t) for i, t in enumerate(texts)], "id int, text string")
    found = lx.match_terms(df, terms, F.col("text")).collect()
    assert len(found) == len(texts)
    for row in found:
        assert [(m.term, m.weight) for m in row.matched] == [
            (w, None if i % 3 else i) for i, w in enumerate(words, 1) if w in (row.text or "")]


def test_matching_does_not_search_for_every_term(lexicon, articles):
    matched = lx.match_terms(articles, lx.expand_lexicon(lexicon), joined_text(F.col("title"), F.col("description")))
    assert matched._jdf.queryExecution().optimizedPlan().toString().count("instr(") == 1


def test_scores_of_odd_rows_take_one_search(spark, lexicon):
    rows = [(1, "union", None), (1, "union", None), (None, None, "nuclear"), (2, None, None), (3, "", "reformation")]
    df = spark.createDataFrame(rows, "id long, title string, description string")
    scored = lx.score_articles(df, lexicon, joined_text(F.col("title"), F.col("description"))).select(
        "id", "prog_score", "cons_score", "lexicon_verdict")
    assert sorted(map(tuple, scored.collect()), key=str) == [
        (1, 2, 0, "진보 우세"), (1, 2, 0, "진보 우세"), (2, 0, 0, "판단 불가"), (3, 1, 0, "진보 우세"), (None, 0, 3, "보수 우세")]
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("instr(") == 1

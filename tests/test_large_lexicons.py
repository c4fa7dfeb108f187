"""Term lists of any length, odd search replies and exact CSV files. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from newslean.operators import lexicon as lx
from newslean.operators import pages as px
from newslean.operators import vectors as vx
from newslean.sources import search as sx
from newslean.sources.sinks import write_corpus_csv
from newslean.sources.tables import read_corpus_csv, read_lexicon_csv

LEXICON = "row_no int, category string, keyword string, tendency string, weight long, synonyms string, antonym string"


@pytest.mark.parametrize("size", [300, 5_000, 60_000])
def test_first_keyword_and_matches_for_any_number_of_keywords(spark, size):
    words = [f"k{i}e" for i in range(size)]
    lexicon = spark.createDataFrame([(i, "외교", w, lx.PROG if i % 2 else lx.CONS, i % 3, None, None) for i, w in enumerate(words)], LEXICON)
    texts = [(1, "k7e and k3e", None), (2, None, f"xk{size - 1}ey"), (3, "none", "k"), (4, "k12", "3e"), (5, "k250e k1e", "k0e")]
    articles = spark.createDataFrame(texts, "id long, title string, description string")
    got = {r.id: r.keyword for r in lx.first_keyword(articles, lexicon, F.col("title"), F.col("description")).collect()}
    assert got == {i: next((w for w in words if w in (t or "") or w in (d or "")), None) for i, t, d in texts}
    matched = lx.match_terms(articles, lx.expand_lexicon(lexicon), F.concat_ws(" ", "title", "description"))
    for r in matched.collect():
        text = " ".join(x for x in (r.title, r.description) if x is not None)
        assert [m.term for m in r.matched] == [w for w in words if w in text]


def test_many_press_rules_keep_their_order(spark):
    rules = spark.createDataFrame([(i, f"p{i}q", i % 2) for i in range(1000)], "rule_no int, fragment string, label int")
    cards = spark.createDataFrame([("p5q p3q",), ("none",), (None,)], "press string")
    assert [(r.rule_no, r.label) for r in px.with_press_rule(cards, rules).collect()] == [(3, 1), (None, None), (None, None)]


def test_one_odd_element_does_not_spoil_a_reply(spark):
    bodies = ['{"items":[{"title":"a"},"x",null,{"title":"b"}]}', '{"items":[{"title":"c"}]} more', '{"items":[{"title":"d"', '{"items":[]}', "[]"]
    replies = spark.createDataFrame([(i, 1, "q", i, 20, 200, i, b) for i, b in enumerate(bodies)],
                                    "response_id long, run_id long, query string, start int, display int, status int, fetched_at int, body string")
    assert [(r.response_id, r.pos, r.title) for r in sx.search_items(replies).orderBy("response_id", "pos").collect()] == [
        (0, 0, "a"), (0, 1, None), (0, 2, None), (0, 3, "b")]
    assert sx.paged_items(replies.filter("response_id = 0")).count() == 4
    failed = {(r.start, r.reason, r.attempts, r.failures) for r in sx.failed_requests(replies).collect()}
    assert failed == {(1, "body", 1, 1), (2, "body", 1, 1), (4, "body", 1, 1)}


def test_csv_fields_come_back_unchanged(spark, scratch_dir):
    fields = ["  lead and trail  ", "\ttab\t", 'a "quote", comma', "line\nbreak", "back\\slash\\", " "]
    write_corpus_csv(spark.createDataFrame([(i, f) for i, f in enumerate(fields)], "line_no int, title string"), f"{scratch_dir}/csv")
    got = {int(r.line_no): r.title for r in read_corpus_csv(spark, f"{scratch_dir}/csv", "UTF-8").collect()}
    assert got == dict(enumerate(fields))


def test_lexicon_columns_are_found_by_name(spark, scratch_dir):
    path = f"{scratch_dir}/lexicon.csv"
    with open(path, "w", encoding="utf-8") as file:
        file.write("﻿keyword,weight,category,synonyms,antonym,tendency\n평화,2,외교,화해,전쟁,진보\n")
    row = read_lexicon_csv(spark, path).first()
    assert (row.row_no, row.category, row.keyword, row.weight, row.tendency) == (0, "외교", "평화", 2, "진보")
    with open(f"{scratch_dir}/short.csv", "w", encoding="utf-8") as file:
        file.write("keyword,weight\n평화,2\n")
    with pytest.raises(ValueError):
        read_lexicon_csv(spark, f"{scratch_dir}/short.csv")


def test_text_around_a_stray_bracket_stays_whole():
    tree = px._PageTree()
    tree.feed("<p>5 < 6 and <b> bold </b> end<!-- x --> more</p>")
    tree.finish()
    assert tree.text_of(tree.elements[0]) == "5 < 6 andboldendmore"


def test_trained_vectors_bring_words_of_one_context_together(spark):
    rows = [(" ".join((("apple pear plum", "iron zinc lead")[i % 2] + " ").split() * 6),) for i in range(200)]
    learned = {r.word: r.vector for r in vx.train_vectors(spark.createDataFrame(rows, "t string"), F.col("t"), dim=8).collect()}
    assert set(learned) == {"apple", "pear", "plum", "iron", "zinc", "lead"}
    cosine = lambda a, b: sum(x * y for x, y in zip(learned[a], learned[b])) / (sum(x * x for x in learned[a]) * sum(y * y for y in learned[b])) ** 0.5
    assert cosine("apple", "pear") > cosine("apple", "zinc") + 0.2


def test_training_gathers_only_small_matrices_and_keeps_every_frequent_word(spark, monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame

    gathered, collect = [], DataFrame.collect
    monkeypatch.setattr(DataFrame, "collect", lambda self: gathered.append(collect(self)) or gathered[-1])
    monkeypatch.setattr(DataFrame, "toPandas", None)
    texts = [f"w{i % 300} w{(i + 1) % 300} rare{i}" for i in range(1500)] + ["alone"] * 5 + ["", None]
    learned = vx.train_vectors(spark.createDataFrame([(t,) for t in texts], "t string"), F.col("t"), dim=4, min_count=5)
    words = {r.word: r.vector for r in learned.toLocalIterator()}
    assert set(words) == {f"w{i}" for i in range(300)} | {"alone"}
    assert all(len(v) == 4 and all(x == x for x in v) for v in words.values())
    assert gathered and max(map(len, gathered)) <= 16

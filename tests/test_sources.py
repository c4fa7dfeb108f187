"""Readers: word2vec text vectors and CSV lexicons and corpora, on files written here."""

from __future__ import annotations

import os

import pytest

from newslean.sources import tables as tx
from newslean.sources.sinks import write_corpus_csv
from newslean.sources.tables import read_corpus_csv


def test_word2vec_text_skips_the_header_and_keeps_every_value(spark, scratch_dir):
    path = os.path.join(scratch_dir, "vectors.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("3 2\n원자력 0.5 -1.25\nsolar 0 1\n  wind\t2 3.5  \n")
    got = {r["word"]: list(r["vector"]) for r in tx.read_vectors_text(spark, path).collect()}
    assert got == {"원자력": [0.5, -1.25], "solar": [0.0, 1.0], "wind": [2.0, 3.5]}


def test_lexicon_csv_with_byte_order_mark_keeps_file_order(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lexicon.csv")
    with open(path, "w", encoding="utf-8-sig") as f:
        f.write("category,keyword,tendency,weight,synonyms,antonym\n")
        f.write('환경,원자력,보수,3,"원전, 핵",태양광\n')
        f.write("노동,노조,진보,2,,시장\n")
        f.write("노동,감세,보수,1,,\n")
    rows = tx.read_lexicon_csv(spark, path).orderBy("row_no").collect()
    assert [(r["row_no"], r["keyword"], r["weight"], r["synonyms"]) for r in rows] == [
        (0, "원자력", 3, "원전, 핵"), (1, "노조", 2, None), (2, "감세", 1, None)]


def test_lexicon_in_the_korean_code_page_is_detected(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lexicon_cp949.csv")
    with open(path, "w", encoding="cp949") as f:
        f.write("category,keyword,tendency,weight,synonyms,antonym\n")
        f.write('환경,원자력,보수,3,"원전, 핵",태양광\n')
    assert tx.detect_encoding(spark, path) == "MS949"
    row = tx.read_lexicon_csv(spark, path).first()
    assert (row["category"], row["keyword"], row["tendency"], row["synonyms"]) == ("환경", "원자력", "보수", "원전, 핵")


def test_corpus_round_trip_keeps_newlines_quotes_and_commas(spark, scratch_dir):
    # Made-up corpus rows with the awkward characters a CSV export must survive.
    rows = [(1, "정치", "제목, 쉼표", "https://a.example/1", 'line one\nline "two"', "c"),
            (2, None, "", "", None, None)]
    df = spark.createDataFrame(rows, "line_no long, category string, title string, link string, "
                                     "description string, content string")
    write_corpus_csv(df, os.path.join(scratch_dir, "corpus"))
    back = tx.read_corpus_csv(spark, os.path.join(scratch_dir, "corpus"))
    got = {r["line_no"]: r for r in back.collect()}
    assert got["1"]["title"] == "제목, 쉼표"
    assert got["1"]["description"] == 'line one\nline "two"'
    assert got["2"]["category"] is None


@pytest.mark.parametrize("name", sorted(tx.GROWING_TABLES))
def test_growing_tables_are_read_with_every_core_busy(spark, data_root, name):
    df = tx.read_table(spark, os.path.join(data_root, "sf0.001"), name)
    assert df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_empty_and_missing_fields_stay_apart_in_csv(spark, scratch_dir):
    rows = [(1, "", None), (2, None, ""), (3, " ", "x"), (4, None, None), (5, "", "")]
    write_corpus_csv(spark.createDataFrame(rows, "line_no int, category string, title string"), f"{scratch_dir}/csv")
    got = read_corpus_csv(spark, f"{scratch_dir}/csv", "UTF-8").collect()
    assert sorted((int(r.line_no), r.category, r.title) for r in got) == rows


@pytest.mark.parametrize("encoding,ending", [("utf-8-sig", "\n"), ("cp949", "\r\n")])
def test_one_csv_file_is_cut_into_blocks_without_losing_a_record(spark, scratch_dir, encoding, ending):
    # Made-up fields with everything that can mislead a reader that starts in the middle of a file.
    fields = ["", None, "쉼표, 하나", 'say "yes"', "a\nb", "\n", '"', '",\n"', "x\n\n\ny" * 40, "한\n" * 300, " "]
    rows = [(str(i), fields[i % len(fields)], fields[(i * 7 + i // 11) % len(fields)]) for i in range(400)]

    def quoted(value):
        return "" if value is None else '"' + value.replace('"', '""') + '"'

    path = f"{scratch_dir}/corpus.csv"
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(ending.join(["no,title,text", *(",".join(map(quoted, r)) for r in rows), "", ""]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (before, "6000", "2500"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = read_corpus_csv(spark, path)
            assert got.columns == ["no", "title", "text"]
            assert sorted(map(tuple, got.collect()), key=lambda r: int(r[0])) == rows
            if size != before:
                assert got.rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_csv_file_with_only_a_header_has_no_rows(spark, scratch_dir):
    with open(f"{scratch_dir}/corpus.csv", "w", encoding="utf-8") as f:
        f.write("no,title\n")
    got = read_corpus_csv(spark, f"{scratch_dir}/corpus.csv")
    assert (got.columns, got.collect()) == (["no", "title"], [])

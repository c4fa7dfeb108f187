"""Stems learned from a corpus, on made-up words and against the stored vocabulary."""

from __future__ import annotations

from newslean.operators.stems import word_stems
from newslean.plans import vector_reports


def test_stems_show_by_their_forms_and_short_words_stay_whole(spark):
    stems, endings = ["가나", "다라마", "바사", "아자차카"], ["", "은", "에서", "으로다"]
    words = [(s + e, s) for s in stems for e in endings] + [("하", "하"), ("파타", "파타")]
    got = word_stems(spark.createDataFrame(words, "word string, true_stem string")).collect()
    assert len(got) == len(words) and all(r["stem"] == r["true_stem"] for r in got)
    assert word_stems(spark.createDataFrame([], "word string")).count() == 0


def test_stems_of_the_stored_texts_are_the_known_words(spark, data_root):
    tables = f"{data_root}/sf0.01"
    known = {r["word"] for r in spark.read.parquet(f"{tables}/word_vectors.parquet").select("word").collect()}
    right = total = 0
    for word, stem, occurrences in vector_reports.stem_vocabulary_job(spark, tables).collect():
        longest = next((word[:n] for n in range(len(word), max(1, len(word) - 4), -1) if word[:n] in known and n >= 2), None)
        if longest:
            total += occurrences
            right += occurrences * (stem == longest)
    assert total and right / total >= 0.9

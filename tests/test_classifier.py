"""Stance classifier: held-out accuracy on separable texts, save and load, label and confidence."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from newslean.operators import classifier as cx
from newslean.operators import vectors as vx
from newslean.plans import model_reports

# Made-up vocabulary: words that lean conservative point along +x, progressive
# ones along -x, and neutral words along y.
LEAN_CONS = [f"보수어{i}" for i in range(8)]
LEAN_PROG = [f"진보어{i}" for i in range(8)]
NEUTRAL = [f"중간어{i}" for i in range(8)]


@pytest.fixture(scope="module")
def vocab(spark):
    rng = random.Random(3)
    rows = ([(w, [1.0 + rng.random() * 0.2, rng.random() * 0.2 - 0.1]) for w in LEAN_CONS]
            + [(w, [-1.0 - rng.random() * 0.2, rng.random() * 0.2 - 0.1]) for w in LEAN_PROG]
            + [(w, [rng.random() * 0.2 - 0.1, 1.0]) for w in NEUTRAL])
    return vx.vocabulary(spark.createDataFrame(rows, "word string, vector array<float>"))


def _texts(spark, n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label = i % 2
        lean = LEAN_CONS if label == 1 else LEAN_PROG
        # Particles attach to some words, as in running Korean text.
        words = [rng.choice(lean) + rng.choice(["", "은", "에서"]) for _ in range(3)]
        words += [rng.choice(NEUTRAL) for _ in range(5)]
        rng.shuffle(words)
        rows.append((i, " ".join(words), label))
    return spark.createDataFrame(rows, "text_id long, text string, label int")


def test_separable_texts_are_learned_and_generalize(spark, vocab):
    model = cx.train_classifier(_texts(spark, 80, 1), ["text_id"], vocab)
    scored = model.transform(_texts(spark, 40, 2), ["text_id"])
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc >= 0.95
    row = scored.first()
    assert row["p_prog"] + row["p_cons"] == pytest.approx(1.0)


def test_text_without_known_words_gets_a_zero_vector(spark, vocab):
    rows = spark.createDataFrame([(1, "unknown words only"), (2, "")], "text_id long, text string")
    feats = {r["text_id"]: r for r in cx.featurize(rows, ["text_id"], F.col("text"), vocab).collect()}
    assert feats[1]["n_tokens"] == 0 and list(feats[1]["features"]) == [0.0, 0.0]
    assert feats[2]["n_tokens"] == 0


def test_saved_model_scores_identically(spark, vocab, scratch_dir):
    model = cx.train_classifier(_texts(spark, 40, 4), ["text_id"], vocab)
    model.save(f"{scratch_dir}/model")
    loaded = cx.StanceModel.load(spark, f"{scratch_dir}/model")
    test = _texts(spark, 20, 5)
    a = {r["text_id"]: (r["prediction"], r["p_cons"]) for r in model.transform(test, ["text_id"]).collect()}
    b = {r["text_id"]: (r["prediction"], r["p_cons"]) for r in loaded.transform(test, ["text_id"]).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0] and a[k][1] == pytest.approx(b[k][1], abs=1e-12)


def _observe_metrics(spark):
    from pyspark.sql import Observation

    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3


def test_a_model_scores_texts_after_the_session_observed_metrics(spark, vocab):
    _observe_metrics(spark)
    model = cx.train_classifier(_texts(spark, 40, 4), ["text_id"], vocab)
    assert model.transform(_texts(spark, 20, 5), ["text_id"]).where("prediction = label").count() >= 19


def test_round_trip_after_the_session_observed_metrics(spark, vocab, scratch_dir):
    _observe_metrics(spark)
    _texts(spark, 40, 4).write.parquet(f"{scratch_dir}/labelled_texts.parquet")
    vocab.vectors.write.parquet(f"{scratch_dir}/word_vectors.parquet")
    rows = model_reports.model_roundtrip(spark, scratch_dir).collect()
    assert sorted(r["text_id"] for r in rows) == list(range(40)) and all(r["same"] for r in rows)


def test_held_out_texts_are_measured_after_the_session_observed_metrics(spark, vocab):
    _observe_metrics(spark)
    row = model_reports.evaluate_holdout(_texts(spark, 40, 4), ["text_id"], _texts(spark, 20, 5), ["text_id"], vocab).first()
    assert (row["n_train"], row["n_test"], row["majority"]) == (40, 20, 50.0) and row["accuracy"] >= 95


def test_label_goes_to_progressive_on_a_tie(spark):
    df = spark.createDataFrame([(0.5, 0.5), (0.2, 0.8), (0.6, 0.4)], "p_prog double, p_cons double")
    bias, score = cx.label_confidence(F.col("p_prog"), F.col("p_cons"))
    got = [(r[0], r[1]) for r in df.select(bias, score).collect()]
    assert got == [("진보", 50.0), ("보수", 80.0), ("진보", 60.0)]


def test_user_supplied_batch_model_gives_probabilities(spark):
    # A stand-in for an exported model: logits from counts of two made-up side
    # words.  Defined here so it travels to the Python workers by value.
    def _word_count_model():
        import numpy as np

        def predict(texts):
            cons = np.array([t.count("보수어") for t in texts], dtype=float)
            prog = np.array([t.count("진보어") for t in texts], dtype=float)
            return np.stack([prog, cons], axis=1)

        return predict

    rows = [(1, "보수어 보수어 진보어"), (2, "진보어 진보어"), (3, ""), (4, None)]
    df = spark.createDataFrame(rows, "text_id long, text string")
    got = {r["text_id"]: r for r in cx.batch_model_probabilities(df, "text", _word_count_model, 2).collect()}
    assert got[1]["p_cons"] == pytest.approx(1 / (1 + pow(2.718281828459045, -1)))
    assert got[2]["p_cons"] < 0.5
    assert got[3]["p_cons"] == pytest.approx(0.5) and got[4]["p_prog"] == pytest.approx(0.5)
    bias, _ = cx.label_confidence(F.col("p_prog"), F.col("p_cons"))
    labels = {r["text_id"]: r["b"] for r in cx.batch_model_probabilities(df, "text", _word_count_model)
              .select("text_id", bias.alias("b")).collect()}
    assert labels == {1: "보수", 2: "진보", 3: "진보", 4: "진보"}

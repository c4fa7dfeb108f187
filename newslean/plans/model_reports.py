"""Classifier training, evaluation and scoring over a folder of stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslean.functions.text import excerpt, remove_literal
from newslean.operators import articles as ax
from newslean.operators import classifier as cx
from newslean.operators import pages as px
from newslean.operators import vectors as vx
from newslean.operators.common import broadcast_if_small, materialize_small
from newslean.plans.page_reports import weak_labels
from newslean.session import new_run_dir
from newslean.sources.search import EDITORIAL_SUFFIX
from newslean.sources.sinks import ArticleStore
from newslean.sources.tables import read_table, table_path

def _training(spark, tables_dir) -> DataFrame:
    return cx.training_rows(read_table(spark, tables_dir, "labelled_texts"))


def vocabulary_of(spark: SparkSession, tables_dir: str) -> vx.Vocabulary:
    """The usable word vectors of a tables folder, the classifier's featurizer."""
    return vx.vocabulary(read_table(spark, tables_dir, "word_vectors"))


def train_stance_model(spark: SparkSession, tables_dir: str) -> cx.StanceModel:
    """The stance model fitted on the usable labelled texts and the stored word vectors."""
    return cx.train_classifier(_training(spark, tables_dir), ["text_id"], vocabulary_of(spark, tables_dir))


def save_model(model: cx.StanceModel, path: str) -> None:
    model.save(path)


def load_model(spark: SparkSession, path: str) -> cx.StanceModel:
    return cx.StanceModel.load(spark, path)


def stance_classifier_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the stance model on the labelled texts, save it, and score the training rows."""
    rows = _training(spark, tables_dir)
    model = cx.train_classifier(rows, ["text_id"], vocabulary_of(spark, tables_dir))
    path = f"{new_run_dir(spark, 'stance-model')}/model"
    save_model(model, path)
    scored = model.transform(rows, ["text_id"], max_tokens=cx.TRAIN_TOKENS)
    return scored.select("text_id", "label", "prediction", "p_cons")


def training_metrics(spark: SparkSession, tables_dir: str, steps: int = 10) -> DataFrame:
    """Mean log loss and training accuracy per fitted step, written as a small table and read back."""
    out = f"{new_run_dir(spark, 'training-metrics')}/metrics"
    return cx.step_metrics(_training(spark, tables_dir), ["text_id"], vocabulary_of(spark, tables_dir), out, steps)


def best_checkpoint_of_training(spark: SparkSession, tables_dir: str, steps: int = 10) -> DataFrame:
    """The most accurate training step of the fitted candidates."""
    return cx.best_step(training_metrics(spark, tables_dir, steps))


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, save, reload in a fresh session and compare predictions row by row.

    The reloaded model scores the texts in its own session and writes them
    out; the comparison joins the two score tables on text_id.
    """
    model = train_stance_model(spark, tables_dir)
    run = new_run_dir(spark, "roundtrip")
    save_model(model, f"{run}/model")

    def texts(session):
        return read_table(session, tables_dir, "labelled_texts").select(
            "text_id", F.coalesce("text", F.lit("")).alias("text"))

    fresh = spark.newSession()
    loaded = load_model(fresh, f"{run}/model")
    loaded.transform(texts(fresh), ["text_id"]).select("text_id", "prediction", "p_cons").write.parquet(
        f"{run}/reloaded_scores")
    before = model.transform(texts(spark), ["text_id"]).select(
        "text_id", F.col("prediction").alias("a_pred"), F.col("p_cons").alias("a_p"))
    after = spark.read.parquet(f"{run}/reloaded_scores").select(
        "text_id", F.col("prediction").alias("b_pred"), F.col("p_cons").alias("b_p"))
    same = (F.col("a_pred") == F.col("b_pred")) & (F.abs(F.col("a_p") - F.col("b_p")) <= 1e-12)
    return before.join(after, "text_id", "full").select("text_id", F.coalesce(same, F.lit(False)).alias("same"))


def evaluate_holdout(train: DataFrame, train_keys: list[str], test: DataFrame, test_keys: list[str],
                     vocab: vx.Vocabulary, test_name: str = "n_test") -> DataFrame:
    """Fit on ``train``, score ``test``: sizes, percent accuracy and the majority-class rate.

    ``majority`` is the percent of test rows carrying the most common training
    label (the smaller label on a tie), the score a constant guess would get.
    Both inputs are (keys..., text, label) tables; only the fitted
    coefficients and one summary row reach the driver.
    """
    model = cx.train_classifier(train, train_keys, vocab)
    major = train.groupBy("label").count().orderBy(F.desc("count"), F.asc("label")).first()
    major_label = int(major[0]) if major else 0
    scored = model.transform(test, test_keys, max_tokens=cx.TRAIN_TOKENS)
    return scored.agg(
        F.lit(train.count()).cast("bigint").alias("n_train"),
        F.count(F.lit(1)).cast("bigint").alias(test_name),
        (F.lit(100.0) * F.avg((F.col("prediction") == F.col("label")).cast("double"))).alias("accuracy"),
        (F.lit(100.0) * F.avg((F.col("label") == F.lit(major_label)).cast("double"))).alias("majority"),
    )


def confidence_calibration(train: DataFrame, train_keys: list[str], test: DataFrame, test_keys: list[str],
                           vocab: vx.Vocabulary) -> DataFrame:
    """Per ten-point band of stated confidence on held-out rows: rows, mean confidence and percent right.

    Fit on ``train``, label ``test``; a well calibrated model is right about
    as often as it says (a band's accuracy near its mean confidence).  Bands
    start at 50, 60, ... 90; 100 falls in the 90 band.
    """
    model = cx.train_classifier(train, train_keys, vocab)
    scored = model.transform(test, test_keys, max_tokens=cx.TRAIN_TOKENS)
    _, score = cx.label_confidence(F.col("p_prog"), F.col("p_cons"))
    band = F.least(F.floor(score / 10) * 10, F.lit(90)).cast("int")
    return (scored.select(band.alias("band"), score.alias("confidence"),
                          (F.col("prediction") == F.col("label")).cast("double").alias("right"))
            .groupBy("band").agg(F.count(F.lit(1)).alias("rows"), F.avg("confidence").alias("mean_confidence"),
                                 (F.lit(100.0) * F.avg("right")).alias("accuracy")))


def training_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled texts usable for training (non-blank text)."""
    return _training(spark, tables_dir)


def class_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every classifier article's excerpt with a model trained on the labelled texts."""
    model = train_stance_model(spark, tables_dir)
    arts = read_table(spark, tables_dir, "news_articles").filter(F.col("content").isNotNull())
    texts = arts.select("id", excerpt(F.col("title"), F.col("content")).alias("text"))
    return model.transform(texts, ["id"], max_tokens=cx.SCORE_TOKENS).select("id", "p_prog", "p_cons")


def text_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model features of labelled texts (cut at 128 tokens) and article excerpts (cut at 512)."""
    vocab = vocabulary_of(spark, tables_dir)
    rows = _training(spark, tables_dir)
    train_f = cx.featurize(rows, ["text_id"], F.col("text"), vocab, cx.TRAIN_TOKENS).select(
        F.lit("labelled").alias("source"), F.col("text_id").alias("row_id"), "n_tokens", "features")
    arts = read_table(spark, tables_dir, "news_articles").filter(F.col("content").isNotNull())
    texts = arts.select("id", excerpt(F.col("title"), F.col("content")).alias("text"))
    art_f = cx.featurize(texts, ["id"], F.col("text"), vocab, cx.SCORE_TOKENS).select(
        F.lit("article").alias("source"), F.col("id").alias("row_id"), "n_tokens", "features")
    return train_f.unionByName(art_f)


def weak_label_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on press-labelled editorial cards; evaluate on the curated labelled texts."""
    weak = weak_labels(spark, tables_dir).select(
        "page_id", "card_no",
        F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("content", F.lit(""))).alias("text"),
        F.col("labels").alias("label"))
    train = cx.training_rows(weak)
    return evaluate_holdout(train, ["page_id", "card_no"], _training(spark, tables_dir), ["text_id"],
                            vocabulary_of(spark, tables_dir), test_name="n_eval")


# ---------------------------------------------------------------- classify job

def unseen_links(result_pages: DataFrame, articles: DataFrame, limit: int = 20) -> DataFrame:
    """Candidate links not yet stored: the per-page limit first, then one row per new link.

    The candidates are materialized and broadcast after a size check; the
    article table is semi-joined to them where it is read, so only the
    stored links that are candidates move, never the whole table's links.
    """
    cands, n = materialize_small(px.article_links(result_pages, limit=limit))
    wanted = broadcast_if_small(cands.select("link").distinct(), rows=n)
    stored = articles.select("link").join(wanted, "link", "left_semi").distinct()
    new = cands.join(stored, "link", "left_anti")
    return ax.keep_first(new.withColumn("_o", F.struct("page_id", "rank")), "link", "_o",
                         ["link", "page_id", "rank"])


def unseen_links_report(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    """Links on the stored result pages that the article table does not hold yet."""
    return unseen_links(read_table(spark, tables_dir, "result_pages"),
                        read_table(spark, tables_dir, "news_articles"), limit)


def classify_pages(result_pages: DataFrame, article_pages: DataFrame, articles: DataFrame, model: cx.StanceModel,
                   min_chars: int = 50, limit: int = 20) -> DataFrame:
    """Find unseen article links, extract title and body, drop short bodies and classify.

    Cheap filters run before the model: the anti-join against stored links,
    the join to stored pages and the body-length check.
    """
    links = unseen_links(result_pages, articles, limit)
    keyword = result_pages.select("page_id", remove_literal(F.col("query"), EDITORIAL_SUFFIX).alias("keyword"))
    links, _ = materialize_small(links.join(keyword, "page_id", "left"))
    pages = px.pages_for_links(article_pages, links)
    ex = px.extract_pages(pages, body_ids=("dic_area",), keep=("url",))
    body = px.first_existing(F.col("bodies"))["joined"]
    title = F.when(F.col("has_og"), F.col("og_title")).when(F.col("has_title"), F.col("title_text"))
    fields = ex.select(F.col("page_id").alias("article_page_id"), F.col("url").alias("link"), title.alias("title"),
                       body.alias("content")).filter(F.col("content").isNotNull() & (F.length("content") >= min_chars))
    rows = fields.join(links.select("link", "keyword"), "link")
    scored = model.transform(rows.withColumn("text", excerpt(F.col("title"), F.col("content"))), ["link"],
                             max_tokens=cx.SCORE_TOKENS)
    bias, score = cx.label_confidence(F.col("p_prog"), F.col("p_cons"))
    return scored.select("link", "article_page_id", "keyword", "title", "content", bias.alias("bias"),
                         score.alias("bias_score"))


def classify_job(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Classify unseen linked articles and append them to the article table."""
    out = new_run_dir(spark, "classify")
    model = train_stance_model(spark, tables_dir)
    rows = classify_pages(read_table(spark, tables_dir, "result_pages"), read_table(spark, tables_dir, "article_pages"),
                          read_table(spark, tables_dir, "news_articles"), model).checkpoint(eager=True)
    store = ArticleStore(spark, [table_path(tables_dir, "news_articles")], f"{out}/articles")
    if not rows.isEmpty():
        store.append(rows.select("keyword", "title", "link", "content", "bias", "bias_score"), now, written=True)
    rows.groupBy("keyword").agg(F.count(F.lit(1)).alias("new_rows")).write.parquet(f"{out}/report")
    return rows

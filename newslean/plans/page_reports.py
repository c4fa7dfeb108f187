"""Reports over stored result pages and article pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslean.functions.text import address_host, remove_literal
from newslean.operators import articles as ax
from newslean.operators import pages as px
from newslean.operators.common import materialize_small
from newslean.operators.vectors import CONS_LABEL, NEUTRAL_LABEL, PROG_LABEL
from newslean.session import new_run_dir
from newslean.sources.search import EDITORIAL_SUFFIX
from newslean.sources.sinks import write_corpus_csv
from newslean.sources.tables import read_table


def result_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per news card of the stored editorial result pages: press name, title, portal link and
    snippet.
    """
    return px.result_cards(read_table(spark, tables_dir, "result_pages"))


def article_links(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    """The distinct portal article links of each result page in document order, the first ``limit`` per
    page.
    """
    return px.article_links(read_table(spark, tables_dir, "result_pages"), limit=limit)


def page_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each article page's headline: its og:title, else its document title."""
    return px.page_titles(read_table(spark, tables_dir, "article_pages"))


def page_bodies(spark: SparkSession, tables_dir: str, ids=px.BODY_IDS) -> DataFrame:
    """Each article page's body text, from the first element of the id list that exists."""
    return px.page_bodies(read_table(spark, tables_dir, "article_pages"), ids)


def page_text_job(spark: SparkSession, tables_dir: str, ids=px.TEXT_IDS) -> DataFrame:
    """Each article page's headline and readable text, from the whole page where it has no known body element."""
    return px.page_texts(read_table(spark, tables_dir, "article_pages"), ids)


def selector_samples(spark: SparkSession, tables_dir: str, name: str = "news_tit") -> DataFrame:
    """What the headline selector finds on each result page, or the links that could replace it, to repair
    a crawl after the page layout changed.
    """
    return px.selector_samples(read_table(spark, tables_dir, "result_pages"), name)


def selector_coverage(spark: SparkSession, tables_dir: str, element_id: str = "dic_area") -> DataFrame:
    """How many elements a body selector finds per page, with long-anchor counts where it finds none,
    to spot selector drift.
    """
    return px.selector_coverage(read_table(spark, tables_dir, "article_pages"), element_id)


def _bodies_by_url(spark, tables_dir, cards: DataFrame, ids=px.BODY_IDS) -> DataFrame:
    """(url, body) of the stored article pages the cards link to; a url stored twice keeps its first page."""
    pages = px.pages_for_links(read_table(spark, tables_dir, "article_pages"), cards)
    bodies = px.extract_pages(pages, body_ids=ids, keep=("url",))
    return bodies.select("url", px.first_existing(F.col("bodies"))["joined"].alias("body"))


def _cards(spark, tables_dir) -> DataFrame:
    """Result cards, materialized once: several joins of one plan read them."""
    cards, _ = materialize_small(px.result_cards(read_table(spark, tables_dir, "result_pages")))
    return cards


def resolved_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's content: body of at least 10 characters, else snippet, else title."""
    cards = _cards(spark, tables_dir)
    return px.resolve_content(cards, _bodies_by_url(spark, tables_dir, cards)).select(
        "page_id", "card_no", "link", "title", "snippet", "body", "content")


def press_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result cards labelled by the first press rule their press name matches; unmatched cards are left
    out.
    """
    cards = px.result_cards(read_table(spark, tables_dir, "result_pages"))
    return px.label_by_press(cards, read_table(spark, tables_dir, "press_rules")).select(
        "page_id", "card_no", "press", "title", "link", "rule_no", "label")


def weak_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(title, content, labels) from press-labelled editorial cards, first card per title."""
    cards = _cards(spark, tables_dir)
    labelled = px.label_by_press(cards, read_table(spark, tables_dir, "press_rules"))
    resolved = px.resolve_content(labelled, _bodies_by_url(spark, tables_dir, labelled))
    ordered = resolved.withColumn("_order", F.struct("page_id", "card_no"))
    first = ax.keep_first(ordered, "title", "_order", ["page_id", "card_no", "title", "content", "label"])
    return first.select("page_id", "card_no", "title", "content", F.col("label").alias("labels"))


def weak_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the weakly labelled training set, write it as CSV with its label counts."""
    out = new_run_dir(spark, "weak-labels")
    labels = weak_labels(spark, tables_dir)
    labels.write.parquet(f"{out}/weak_labels.parquet")
    stored = spark.read.parquet(f"{out}/weak_labels.parquet")
    write_corpus_csv(stored.select("title", "content", "labels"), f"{out}/weak_labels_csv")
    ax.label_counts(stored, "labels").write.parquet(f"{out}/label_counts")
    return stored


def press_profiles(result_pages: DataFrame, rules: DataFrame, articles: DataFrame) -> DataFrame:
    """Per publisher's host: its name, the side the press rules give it, and the verdicts of its stored articles.

    The name is that of the host's first link on the result pages.  Both the
    links and the articles are reduced to one row per host before they meet.
    """
    links = px.press_links(result_pages).withColumn("host", address_host(F.col("href"))).filter(F.col("host") != "")
    presses = links.groupBy("host").agg(F.min_by("press", F.struct("page_id", "link_no")).alias("press"))
    verdicts = (articles.select(address_host(F.col("link")).alias("host"), "vector_verdict", "bias_level")
                .filter(F.col("host") != "").groupBy("host")
                .agg(F.count(F.lit(1)).alias("articles"),
                     *(F.count_if(F.col("vector_verdict") == v).alias(v.lower()) for v in (CONS_LABEL, PROG_LABEL, NEUTRAL_LABEL)),
                     F.avg("bias_level").alias("mean_level")))
    counts = ["articles", "cons", "prog", "neutral"]
    return (px.with_press_rule(presses, rules).join(verdicts, "host", "left").fillna(0, counts)
            .select("host", "press", F.col("label").cast("int").alias("label"), *counts, "mean_level"))


def press_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each publisher by the verdicts of its stored articles, next to the side that the press rules
    assume for it, to test those rules.
    """
    return press_profiles(*(read_table(spark, tables_dir, name) for name in ("result_pages", "press_rules", "news_articles")))


# Side names of the press labels: 1 conservative, 0 progressive.
PRESS_SIDES = {1: "보수", 0: "진보"}


def press_side_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Editorial cards per searched keyword and press side, to see which side's press dominates a topic.

    A card's side is that of the first press rule its press name matches;
    cards no rule matches are counted as ``unmatched``.  ``share_pct`` is the
    side's percent of the keyword's cards.
    """
    pages = read_table(spark, tables_dir, "result_pages")
    cards = px.result_cards(pages, keep=("query",))
    ruled = px.with_press_rule(cards, read_table(spark, tables_dir, "press_rules"))
    side = (F.when(F.col("label") == 1, F.lit(PRESS_SIDES[1])).when(F.col("label") == 0, F.lit(PRESS_SIDES[0]))
            .otherwise(F.lit("unmatched")))
    counted = (ruled.select(remove_literal(F.col("query"), EDITORIAL_SUFFIX).alias("keyword"), side.alias("side"),
                            "press")
               .groupBy("keyword", "side")
               .agg(F.count(F.lit(1)).alias("cards"), F.countDistinct("press").alias("presses")))
    total = F.sum("cards").over(Window.partitionBy("keyword"))
    return counted.select("keyword", "side", "cards", "presses",
                          F.round(F.lit(100.0) * F.col("cards") / total, 2).alias("share_pct"))

"""Reports over the stored article table and the labelled texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslean.functions.text import content_text as content_expr
from newslean.functions.text import excerpt, joined_text, preview, strip_ws
from newslean.operators import articles as ax
from newslean.operators.common import scalar
from newslean.session import new_run_dir
from newslean.sources.day_store import DayStore
from newslean.sources.tables import read_table, table_path


def _articles(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "news_articles")


def content_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored article's scoring text: title, a space, description; null when either is null."""
    a = _articles(spark, tables_dir)
    return a.select("id", content_expr(F.col("title"), F.col("description")).alias("content_text"),
                    joined_text(F.col("title"), F.col("description")).alias("filled_text"))


def import_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus rows with missing text fields set to '' and a missing category set to General."""
    rows = read_table(spark, tables_dir, "corpus_rows")
    return ax.fill_defaults(rows).select("line_no", "category", "title", "link", "description")


def clipped_fields(spark: SparkSession, tables_dir: str, link_max: int = ax.LINK_MAX,
                   description_max: int = ax.DESCRIPTION_MAX) -> DataFrame:
    """Stored links cut to 999 and descriptions to 2,000 characters, as stored after scoring."""
    return ax.clip_fields(_articles(spark, tables_dir), link_max, description_max).select(
        "id", "link", "description")


def long_bodies(spark: SparkSession, tables_dir: str, min_chars: int = 50) -> DataFrame:
    """Classifier articles whose body is present and at least ``min_chars`` long."""
    return ax.long_bodies(_articles(spark, tables_dir), min_chars).select(
        "id", F.length("content").cast("int").alias("length"))


def classifier_excerpts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each classifier article's model input: title, then the body, long bodies cut to head and tail."""
    a = _articles(spark, tables_dir).filter(F.col("content").isNotNull())
    return a.select("id", excerpt(F.col("title"), F.col("content")).alias("excerpt"))


def article_lookup(spark: SparkSession, tables_dir: str, article_id: int | None = None) -> DataFrame:
    """One article by id (zero rows for an unknown id).

    Without an id argument the most recently assigned id is looked up.
    """
    a = _articles(spark, tables_dir)
    if article_id is None:
        article_id = scalar(a.agg(F.max("id")))
    return a.filter(F.col("id") == F.lit(article_id)).select(
        "id", "category", "title", "link", "description", "created_at", "vector_verdict", "detected_keyword")


def previews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored titles shortened for display: with an ellipsis always, never, or only when cut."""
    t = F.col("title")
    return _articles(spark, tables_dir).select(
        "id", preview(t, 20, "always").alias("p20"), preview(t, 200, "never").alias("p200"),
        preview(t, 300, "when_cut").alias("p300"))


def article_append(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Append the corpus rows, with import defaults, to the article table.

    New ids continue above the stored maximum in ``line_no`` order and every
    new row gets the insertion time ``now`` (the current time by default).
    The stored table is not rewritten: new rows go to their own folder and
    the result reads both.
    """
    from newslean.sources.sinks import ArticleStore

    out = new_run_dir(spark, "append")
    store = ArticleStore(spark, [table_path(tables_dir, "news_articles")], f"{out}/articles")
    batch = ax.fill_defaults(read_table(spark, tables_dir, "corpus_rows").select(
        "line_no", "category", "title", "link", "description"))
    if not batch.isEmpty():
        store.append(batch, now, order=["line_no"])
    return store.read().select("id", "category", "title", "link", "description", "created_at")


def width_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows over the stored column widths, with the broken columns.

    Accepted and rejected rows are written to two tables under the work root.
    """
    accepted, rejected = ax.split_rejects(_articles(spark, tables_dir))
    out = new_run_dir(spark, "width-check")
    accepted.write.parquet(f"{out}/accepted")
    rejected.write.parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/rejected").select("id", "reason")


def first_per_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored articles deduplicated on the exact link, keeping the earliest stored row."""
    return ax.keep_first(_articles(spark, tables_dir), "link", "id", ["id", "link"])


def first_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled texts deduplicated on the exact text, keeping the first row whatever its label."""
    return ax.keep_first(read_table(spark, tables_dir, "labelled_texts"), "text", "text_id",
                         ["text_id", "text", "label"])


def dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stored rows a deduplication on link keeps and removes (null and empty links are groups
    too).
    """
    return ax.dedup_report(_articles(spark, tables_dir), "link")


def article_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of stored articles, counted where they are read, without an exchange of rows."""
    return spark.read.parquet(table_path(tables_dir, "news_articles")).agg(F.count(F.lit(1)).alias("n"))


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled texts per label, largest first, to show class balance before training."""
    return ax.label_counts(read_table(spark, tables_dir, "labelled_texts"))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword: rows stored, rows with a non-zero cosine and rows classified."""
    return ax.run_summary(_articles(spark, tables_dir))


def latest_articles(spark: SparkSession, tables_dir: str, category: str | None = None, n: int = 30) -> DataFrame:
    """The ``n`` most recently stored articles, optionally of one category, newest first."""
    return ax.latest_articles(_articles(spark, tables_dir), category, n)


def recent_preview(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The three highest-id articles with a shortened title and their verdicts, as a quick table check."""
    return ax.recent_preview(_articles(spark, tables_dir), n)


def strongest_per_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every keyword, the highest-confidence classified article on each side."""
    return ax.strongest_per_side(_articles(spark, tables_dir))


def opposing_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lexicon keyword's strongest conservative and progressive articles side by side, with a status."""
    lex = read_table(spark, tables_dir, "lexicon_terms")
    kws = lex.filter(F.col("keyword").isNotNull()).select(strip_ws(F.col("keyword")).alias("keyword")).filter(
        F.col("keyword") != "")
    return ax.opposing_pairs(ax.strongest_per_side(_articles(spark, tables_dir)), kws)


def latest_feed_json(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """The latest-articles answer as one JSON envelope per category, as a web endpoint returns it."""
    return ax.feed_envelopes(ax.latest_per_category(_articles(spark, tables_dir), n))


def distinct_links_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword, stored rows and an estimate of distinct links (HyperLogLog, cheap at cluster scale)."""
    return ax.distinct_links_estimate(_articles(spark, tables_dir))


def keyword_stance_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored vector verdicts per detected keyword and UTC day, to follow how each topic's coverage leans."""
    return ax.stance_daily(_articles(spark, tables_dir))


def classified_confidence_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified articles per keyword, side and ten-point confidence band."""
    return ax.confidence_bands(_articles(spark, tables_dir))


# DuckDB statements of the same results, over views named like the tables.
CONTENT_TEXT_SQL = """
SELECT id, title || ' ' || description AS content_text,
       coalesce(title, '') || ' ' || coalesce(description, '') AS filled_text
FROM news_articles
"""

IMPORT_DEFAULTS_SQL = """
SELECT line_no, coalesce(category, 'General') AS category, coalesce(title, '') AS title,
       coalesce(link, '') AS link, coalesce(description, '') AS description
FROM corpus_rows
"""

CLIPPED_FIELDS_SQL = """
SELECT id, substring(link, 1, 999) AS link, substring(description, 1, 2000) AS description FROM news_articles
"""

LONG_BODIES_SQL = """
SELECT id, CAST(length(content) AS INTEGER) AS length FROM news_articles
WHERE content IS NOT NULL AND length(content) >= 50
"""

CLASSIFIER_EXCERPTS_SQL = """
SELECT id, coalesce(title, '') || ' ' ||
       CASE WHEN length(content) > 300 THEN substring(content, 1, 150) || ' ... ' || right(content, 150)
            ELSE content END AS excerpt
FROM news_articles WHERE content IS NOT NULL
"""

PREVIEWS_SQL = """
SELECT id, substring(title, 1, 20) || '...' AS p20, substring(title, 1, 200) AS p200,
       CASE WHEN length(title) > 300 THEN substring(title, 1, 300) || '...' ELSE title END AS p300
FROM news_articles
"""

WIDTH_REJECTS_SQL = """
SELECT id, reason FROM (
  SELECT id, concat_ws(',', CASE WHEN length(category) > 50 THEN 'category' END,
                            CASE WHEN length(title) > 500 THEN 'title' END,
                            CASE WHEN length(link) > 500 THEN 'link' END) AS reason
  FROM news_articles) WHERE reason <> ''
"""

FIRST_PER_LINK_SQL = """
SELECT min(id) AS id, link FROM news_articles GROUP BY link
"""

FIRST_PER_TITLE_SQL = """
SELECT arg_min(text_id, text_id) AS text_id, text, arg_min(label, text_id) AS label
FROM labelled_texts GROUP BY text
"""

DEDUP_REPORT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS before,
       CAST(count(DISTINCT link) + max(CASE WHEN link IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS after,
       CAST(count(*) - count(DISTINCT link) - max(CASE WHEN link IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS removed
FROM news_articles
"""

ARTICLE_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM news_articles"

LABEL_COUNTS_SQL = """
SELECT label, CAST(count(*) AS BIGINT) AS n FROM labelled_texts GROUP BY label ORDER BY n DESC, label NULLS FIRST
"""

RUN_SUMMARY_SQL = """
SELECT keyword, CAST(count(*) AS BIGINT) AS stored,
       CAST(count(*) FILTER (WHERE coalesce(sim_cons, 0) <> 0 OR coalesce(sim_prog, 0) <> 0) AS BIGINT) AS vector_scored,
       CAST(count(bias) AS BIGINT) AS classified,
       CAST(count(DISTINCT link) AS BIGINT) AS links
FROM news_articles GROUP BY keyword
"""

LATEST_ARTICLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank,
       id, category, title, created_at
FROM news_articles ORDER BY created_at DESC, id DESC LIMIT 30
"""

RECENT_PREVIEW_SQL = """
SELECT id, category, substring(title, 1, 20) || '...' AS title_preview, coalesce(vector_verdict, bias) AS verdict
FROM news_articles ORDER BY id DESC LIMIT 3
"""

STRONGEST_PER_SIDE_SQL = """
SELECT keyword, bias, id, title, link, content, bias_score FROM (
  SELECT *, row_number() OVER (PARTITION BY keyword, bias ORDER BY bias_score DESC, id) AS rn
  FROM news_articles WHERE keyword IS NOT NULL AND bias IS NOT NULL AND bias_score IS NOT NULL)
WHERE rn = 1
"""

KEYWORD_STANCE_DAILY_SQL = """
SELECT detected_keyword, CAST(timezone('UTC', created_at) AS DATE) AS day,
       CAST(count(*) FILTER (WHERE vector_verdict = 'CONS') AS BIGINT) AS cons,
       CAST(count(*) FILTER (WHERE vector_verdict = 'PROG') AS BIGINT) AS prog,
       CAST(count(*) FILTER (WHERE vector_verdict = 'NEUTRAL') AS BIGINT) AS neutral,
       avg(bias_level) AS mean_level
FROM news_articles WHERE vector_verdict IS NOT NULL GROUP BY ALL
"""

CLASSIFIED_CONFIDENCE_BANDS_SQL = """
SELECT keyword, bias, CAST(floor(bias_score / 10) * 10 AS INTEGER) AS band, CAST(count(*) AS BIGINT) AS n
FROM news_articles WHERE bias IS NOT NULL AND bias_score IS NOT NULL GROUP BY ALL
"""

OPPOSING_PAIRS_SQL = r"""
WITH s AS (
  SELECT keyword, bias, id, title, link, content, bias_score FROM (
    SELECT *, row_number() OVER (PARTITION BY keyword, bias ORDER BY bias_score DESC, id) AS rn
    FROM news_articles WHERE keyword IS NOT NULL AND bias IS NOT NULL AND bias_score IS NOT NULL)
  WHERE rn = 1),
k AS (
  SELECT DISTINCT regexp_replace(keyword, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS keyword
  FROM lexicon_terms WHERE keyword IS NOT NULL)
SELECT k.keyword,
       CASE WHEN c.id IS NULL AND l.id IS NULL THEN 'empty' ELSE 'success' END AS status,
       CASE WHEN c.id IS NOT NULL THEN struct_pack(id := c.id, title := c.title, link := c.link,
            content := c.content, bias_score := c.bias_score) END AS conservative,
       CASE WHEN l.id IS NOT NULL THEN struct_pack(id := l.id, title := l.title, link := l.link,
            content := l.content, bias_score := l.bias_score) END AS liberal
FROM k LEFT JOIN s c ON c.keyword = k.keyword AND c.bias = '보수'
       LEFT JOIN s l ON l.keyword = k.keyword AND l.bias = '진보'
WHERE k.keyword <> ''
"""

# With no id given, the most recently assigned id.
ARTICLE_LOOKUP_SQL = """
SELECT id, category, title, link, description, created_at, vector_verdict, detected_keyword
FROM news_articles WHERE id = (SELECT max(id) FROM news_articles)
"""


def keyword_link_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the keyword feeds overlap: per keyword, its distinct links and those also stored under
    another.
    """
    return ax.keyword_link_overlap(_articles(spark, tables_dir).select("keyword", "link"))


KEYWORD_LINK_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT keyword, link FROM news_articles
           WHERE keyword IS NOT NULL AND link IS NOT NULL AND link <> ''),
l AS (SELECT link, count(*) AS n FROM a GROUP BY link)
SELECT a.keyword, CAST(count(*) AS BIGINT) AS links, CAST(count(*) FILTER (WHERE l.n > 1) AS BIGINT) AS shared_links,
       round(100.0 * count(*) FILTER (WHERE l.n > 1) / count(*), 2) AS shared_pct
FROM a JOIN l ON l.link = a.link GROUP BY a.keyword
"""


def relink_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much re-collection the feeds do: per keyword, rows storing an already stored link, and how much later."""
    return ax.relink_lag(_articles(spark, tables_dir).select("keyword", "id", "link", "created_at"))


RELINK_LAG_SQL = """
WITH r AS (SELECT keyword, id, link, created_at FROM news_articles WHERE link IS NOT NULL AND link <> ''),
f AS (SELECT link, arg_min(id, id) AS first_id, arg_min(created_at, id) AS first_at FROM r GROUP BY link),
l AS (SELECT r.keyword, (epoch_us(r.created_at) - epoch_us(f.first_at)) / 3600000000.0 AS lag
      FROM r JOIN f ON f.link = r.link WHERE r.id <> f.first_id)
SELECT keyword, CAST(count(*) AS BIGINT) AS relinks, avg(lag) AS avg_lag_hours, max(lag) AS max_lag_hours
FROM l GROUP BY keyword
"""


def article_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn the article table into a store with one record per article, split by day of insertion.

    Rows under the same link are one article: its first row gives id, link and
    time, texts are the first known ones, and each method's scores are the
    latest. Reports the rows read, articles written and rows united.
    """
    out = new_run_dir(spark, "article-store")
    store = DayStore(spark, f"{out}/store")
    counts = store.merge(_articles(spark, tables_dir))
    spark.createDataFrame([counts], "rows_read long, articles_written long, rows_united long").write.parquet(f"{out}/report")
    return store.read()


ARTICLE_STORE_JOB_SQL = """
WITH g AS (
  SELECT min(id) AS id, arg_min(created_at, id) AS created_at, arg_min(link, id) AS link, count(*) AS copies,
         arg_min(category, id) AS category, arg_min(keyword, id) AS keyword, arg_min(title, id) AS title,
         arg_min(description, id) AS description, arg_min(content, id) AS content,
         max(id) FILTER (WHERE vector_verdict IS NOT NULL) AS v, max(id) FILTER (WHERE bias IS NOT NULL) AS b
  FROM news_articles GROUP BY nullif(link, ''), CASE WHEN coalesce(link, '') = '' THEN id END)
SELECT g.id, g.category, g.keyword, g.title, g.link, g.description, g.content, g.created_at, x.sim_prog, x.sim_cons,
       x.bias_level, x.vector_verdict, x.detected_keyword, y.bias, y.bias_score, g.copies
FROM g LEFT JOIN news_articles x ON x.id = g.v LEFT JOIN news_articles y ON y.id = g.b
"""

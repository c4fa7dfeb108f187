"""End-to-end batch jobs: collect, score, rescore, export and import articles.

Each job is a function of DataFrames plus an ``ArticleStore`` to append to;
a second function of (session, tables folder) runs it over stored tables and
writes into a fresh folder under the work root, so the stored tables are
never rewritten.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslean.functions.text import choose_link, content_text, joined_text, strip_markup
from newslean.operators import articles as ax
from newslean.operators import lexicon as lx
from newslean.operators import vectors as vx
from newslean.operators.common import broadcast_if_small, materialize
from newslean.plans import vector_reports as vr
from newslean.plans.lexicon_reports import TERMS_CTE, strip_sql
from newslean.plans.vector_reports import FEED_THRESHOLD, RESCORE_THRESHOLD
from newslean.session import new_run_dir
from newslean.sources import search as sx
from newslean.sources.sinks import ArticleStore, write_corpus_csv, write_rejects
from newslean.sources.tables import read_corpus_csv, read_table, table_path

# Width rule of the lexicon job: titles and links over 500 characters are refused.
LEXICON_JOB_LIMITS = (("title", 500), ("link", 500))
# Page size of the keyword feed and of bulk collection.
FEED_PAGE_SIZE = 20
BULK_PAGE_SIZE = 100


def _store(spark: SparkSession, tables_dir: str, out: str) -> ArticleStore:
    return ArticleStore(spark, [table_path(tables_dir, "news_articles")], f"{out}/articles")


def _cleaned(items: DataFrame) -> DataFrame:
    return (items
            .withColumn("title", strip_markup(F.col("title")))
            .withColumn("description", strip_markup(F.col("description")))
            .withColumn("link", choose_link(F.col("originallink"), F.col("link"))))


# ------------------------------------------------------------- lexicon job

def score_category_items(responses: DataFrame, lexicon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean and lexicon-score category-search items; (accepted, rejected).

    Scoring sees the full text; the link and description are cut afterwards,
    and rows whose title or link is still over 500 characters are rejected.
    """
    cat = responses.filter(F.col("query").startswith(sx.POLITICS_PREFIX))
    items = sx.search_items(cat, keep=["query"])
    items = _cleaned(items).withColumn("category", sx.category_from_query(F.col("query")))
    scored = lx.score_articles(items, lexicon, joined_text(F.col("title"), F.col("description")))
    clipped = ax.clip_fields(scored)
    cols = ["response_id", "pos", "category", "title", "link", "description", "prog_score", "cons_score",
            "lexicon_verdict", "matched_terms"]
    # Written once, so that the refused rows are not parsed and scored again.
    return ax.split_rejects(materialize(clipped.select(*cols)), LEXICON_JOB_LIMITS)


def lexicon_scoring_job(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Score category search results with the lexicon and append them.

    Returns the accepted rows; rejected rows go to a reject table.
    """
    out = new_run_dir(spark, "lexicon-job")
    accepted, rejected = score_category_items(read_table(spark, tables_dir, "search_responses"),
                                              read_table(spark, tables_dir, "lexicon_terms"))
    if not accepted.isEmpty():
        _store(spark, tables_dir, out).append(accepted, now, written=True)
    write_rejects(rejected, f"{out}/rejects")
    return accepted


# -------------------------------------------------------------- vector feed

@dataclass
class FeedAnchors:
    """What feed scoring needs besides the items: vocabulary and both anchor tables.

    Built once per run and written to the shared folder, so a stream's
    micro-batches and a restarted job reuse them instead of recomputing.
    """

    vocab: vx.Vocabulary
    keyword_anchors: DataFrame   # keyword, own, anchor
    antonym_anchors: DataFrame   # keyword, row_no, anchor
    lexicon_rows: DataFrame      # row_no, keyword, category of usable rows
    anchor_rows: tuple[int, int] = (0, 0)

    @classmethod
    def build(cls, lexicon: DataFrame, vectors: DataFrame, path: str, fallback: bool = True) -> "FeedAnchors":
        spark = lexicon.sparkSession
        vocab = vx.vocabulary(vectors, path=f"{path}/vocabulary")
        vx.keyword_anchors(lexicon, vocab, fallback=fallback).write.parquet(f"{path}/keyword_anchors")
        vx.antonym_anchors(lexicon, vocab).write.parquet(f"{path}/antonym_anchors")
        lx.valid_rows(lexicon).select("row_no", F.col("keyword_clean").alias("keyword"), "category").write.parquet(
            f"{path}/lexicon_rows")
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeedAnchors":
        """Read anchors that ``build`` wrote earlier (for instance before a restart)."""
        words = spark.read.parquet(f"{path}/vocabulary")
        dim, max_len, n_words = words.agg(F.max(F.size("vector")), F.max(F.length("word")),
                                          F.count(F.lit(1))).first()
        kw, ant = spark.read.parquet(f"{path}/keyword_anchors"), spark.read.parquet(f"{path}/antonym_anchors")
        return cls(vx.Vocabulary(words, int(dim or 0), int(max_len or 0), int(n_words)), kw, ant,
                   spark.read.parquet(f"{path}/lexicon_rows"), (kw.count(), ant.count()))


def score_feed_items(responses: DataFrame, anchors: FeedAnchors, threshold: float = FEED_THRESHOLD) -> DataFrame:
    """Score each keyword feed item against its keyword's anchors.

    Items come from status-200 feed responses (page size 20) of a usable
    lexicon row; the keyword and category are that row's.  The keyword
    anchor falls back to the mean of its known runs when the keyword is not a
    vocabulary word.  The replies are parsed once into written items; token
    hits are shuffled by item key and summed into one vector per item, which
    meets the item rows in one more shuffle.
    """
    vocab = anchors.vocab
    feed = responses.filter((F.col("display") == FEED_PAGE_SIZE) & F.col("query_no").isNotNull())
    items = _cleaned(sx.search_items(feed, keep=["query_no"]))
    rows = broadcast_if_small(anchors.lexicon_rows.withColumnRenamed("row_no", "query_no"))
    items = items.join(rows, "query_no").withColumn("text", joined_text(F.col("title"), F.col("description")))
    keys = ["response_id", "pos"]
    # Parsed once: the token branch and the item rows both read the written items.
    items = materialize(items)
    tok = vx.tokens(items.select(*keys, "text"), keys, F.col("text"), vocab, parts=vx.text_parts(items, F.col("text")))
    vecs = vx.article_vectors(tok, keys, vocab)
    joined = items.join(vecs.select(*keys, "vector"), keys, "left")
    scored = vx.dual_similarity(joined, "keyword", "vector", anchors.keyword_anchors, anchors.antonym_anchors,
                                threshold, anchor_rows=anchors.anchor_rows, dim=vocab.dim)
    return scored.select("response_id", "pos", "keyword", "category", "title", "link", "description",
                         "sim_cons", "sim_prog", "bias_level", "vector_verdict")


FEED_COLUMNS = ["response_id", "pos", "keyword", "category", "title", "link", "sim_cons", "sim_prog",
                "bias_level", "vector_verdict"]


def feed_report(rows: DataFrame) -> DataFrame:
    """Per keyword: rows stored and rows with a non-zero cosine."""
    nonzero = (F.col("sim_cons") != 0) | (F.col("sim_prog") != 0)
    return rows.groupBy("keyword").agg(F.count(F.lit(1)).alias("stored"), F.count_if(nonzero).alias("scored"))


def vector_feed_job(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Score the keyword feed responses, append every row and report per keyword."""
    out = new_run_dir(spark, "vector-feed")
    anchors = FeedAnchors.build(read_table(spark, tables_dir, "lexicon_terms"),
                                read_table(spark, tables_dir, "word_vectors"), f"{out}/anchors")
    scored = score_feed_items(read_table(spark, tables_dir, "search_responses"), anchors).checkpoint(eager=True)
    if not scored.isEmpty():
        _store(spark, tables_dir, out).append(scored, now, written=True)
    feed_report(scored).write.parquet(f"{out}/report")
    return scored.select(*FEED_COLUMNS)


# ------------------------------------------------------------------ rescore

def rescore_articles(articles: DataFrame, lexicon: DataFrame, vectors: DataFrame,
                     threshold: float = RESCORE_THRESHOLD) -> DataFrame:
    """Rescore every article against the first lexicon keyword it mentions.

    The keyword test is a projection of the scan.  Token hits are shuffled
    once by ``id`` and summed into one vector per article; the article rows
    are shuffled once to meet those vectors, the anchors are size-checked
    broadcasts, and the merge is computed within each row, so the table is
    shuffled once and no join back is needed.  Only rows with a keyword and
    a non-zero cosine change; all others keep their stored values.
    ``mentions_keyword`` tells which rows have a keyword.
    """
    vocab = vx.vocabulary(vectors)
    found = lx.first_keyword(articles, lexicon, F.col("title"), F.col("description"), out="found")
    text = found.select("id", joined_text(F.col("title"), F.col("description")).alias("text"))
    tok = vr.stored_tokens(text, vocab)
    vecs = vx.article_vectors(tok, ["id"], vocab)
    # The stored scores step aside while the new ones are computed, then
    # the merge picks per row between the two.
    stored = [c for c in ("sim_cons", "sim_prog", "bias_level", "vector_verdict") if c in found.columns]
    rows = found.join(vecs.select("id", F.col("vector").alias("_vector")), "id", "left")
    for c in stored:
        rows = rows.withColumnRenamed(c, f"_stored_{c}")
    scored = vx.dual_similarity(rows, "found", "_vector", vx.keyword_anchors(lexicon, vocab, fallback=False),
                                vx.antonym_anchors(lexicon, vocab), threshold, dim=vocab.dim)
    with_new = (scored.withColumnRenamed("sim_cons", "new_cons").withColumnRenamed("sim_prog", "new_prog")
                .withColumn("new_keyword", F.col("found")).withColumn("mentions_keyword", F.col("found").isNotNull())
                .drop("bias_level", "vector_verdict", "scored", "_vector", "found"))
    for c in stored:
        with_new = with_new.withColumnRenamed(f"_stored_{c}", c)
    return ax.apply_scores(with_new, F.lit(True), threshold)


def merge_snapshot(spark: SparkSession, articles: DataFrame, updates: DataFrame,
                   threshold: float = RESCORE_THRESHOLD) -> DataFrame:
    """Merge (id, new_cons, new_prog, new_keyword) updates into a new table snapshot.

    The merged table is written to a fresh folder and read back; the input
    table is never overwritten.  Merging the same updates again gives the
    same table.
    """
    out = new_run_dir(spark, "score-merge")
    ax.merge_scores(articles, updates, threshold).write.parquet(f"{out}/articles")
    return spark.read.parquet(f"{out}/articles")


def rescore_job(spark: SparkSession, tables_dir: str, vectors: DataFrame | None = None) -> DataFrame:
    """Write a rescored snapshot of the article table and a small report.

    ``vectors`` replaces the stored word vectors.
    """
    out = new_run_dir(spark, "rescore")
    merged = rescore_articles(read_table(spark, tables_dir, "news_articles"),
                              read_table(spark, tables_dir, "lexicon_terms"),
                              read_table(spark, tables_dir, "word_vectors") if vectors is None else vectors)
    merged.write.parquet(f"{out}/articles")
    snapshot = spark.read.parquet(f"{out}/articles")
    # The report reads the written snapshot, so the rescoring plan runs once.
    snapshot.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if("updated").alias("rows_updated"),
                 F.count_if(~F.col("mentions_keyword")).alias("rows_without_keyword")).write.parquet(f"{out}/report")
    return snapshot.select("id", "sim_cons", "sim_prog", "bias_level", "vector_verdict", "detected_keyword",
                           "updated")


def vector_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train new word vectors on everything stored, then rescore the article table with them.

    The vectors are saved as a table that can replace the stored one, and the
    rescored articles as a new snapshot.
    """
    return rescore_job(spark, tables_dir, vr.word_vector_training(spark, tables_dir))


# ------------------------------------------------------------------ collect

def collect_items(responses: DataFrame, lexicon: DataFrame, total: int = 500) -> DataFrame:
    """Unscored article rows from paged bulk responses, first ``total`` per run and query."""
    bulk = responses.filter(F.col("display") == BULK_PAGE_SIZE)
    items = sx.paged_items(bulk, total, keep=["query_no"])
    cats = broadcast_if_small(lexicon.select(F.col("row_no").alias("query_no"), F.col("category").alias("_cat")))
    items = items.join(cats, "query_no", "left")
    category = F.when(F.col("query_no").isNotNull(), F.col("_cat")).otherwise(sx.category_from_query(F.col("query")))
    return _cleaned(items).select("run_id", "query", "n", category.alias("category"), "title", "link",
                                  "description")


def collect_job(spark: SparkSession, tables_dir: str, total: int = 500, now: dt.datetime | None = None) -> DataFrame:
    """Store unscored articles from paged keyword searches: per run and query, pages in order up to the
    first failed one, the first ``total`` items.
    """
    out = new_run_dir(spark, "collect")
    rows = collect_items(read_table(spark, tables_dir, "search_responses"),
                         read_table(spark, tables_dir, "lexicon_terms"), total).checkpoint(eager=True)
    if not rows.isEmpty():
        _store(spark, tables_dir, out).append(rows, now, written=True)
    return rows


# ------------------------------------------------------------ corpus export

def corpus_rows(articles: DataFrame) -> DataFrame:
    """First row per exact link (smallest id), with content = title + ' ' + description."""
    first = ax.keep_first(articles, "link", "id", ["id", "category", "title", "link", "description"])
    return first.withColumn("content", F.concat(F.col("title"), F.lit(" "), F.col("description")))


def corpus_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the deduplicated corpus as CSV and report rows before, after and removed."""
    out = new_run_dir(spark, "corpus-export")
    articles = read_table(spark, tables_dir, "news_articles")
    corpus_rows(articles).write.parquet(f"{out}/corpus.parquet")
    corpus = spark.read.parquet(f"{out}/corpus.parquet")
    write_corpus_csv(corpus.select("category", "title", "link", "description", "content"), f"{out}/corpus_csv")
    _write_removals(corpus.agg(F.lit(articles.count()).alias("before"), F.count(F.lit(1)).alias("after")), out)
    return corpus


def _write_removals(counts: DataFrame, out: str) -> None:
    """Report the rows ``before`` and ``after`` deduplication and how many it removed."""
    counts.select("before", "after", (F.col("before") - F.col("after")).alias("removed")).write.parquet(f"{out}/report")


def search_corpus(responses: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The first item per link of all keyword searches, with ``copies``, the items that share the link.

    Links compare exactly; null links are one group.  The category is that of
    the lexicon row searched, whether or not its keyword is usable.
    """
    items = _cleaned(sx.search_items(responses.filter(F.col("query_no").isNotNull()), keep=["query_no"]))
    row = F.struct("response_id", "pos", "query_no", "title", "link", "description")
    first = items.groupBy("link").agg(F.min_by(row, F.struct("response_id", "pos")).alias("_row"), F.count(F.lit(1)).alias("copies"))
    return sx.tag_category(first.select("_row.*", "copies"), lexicon).select(
        "response_id", "pos", "category", "title", "link", "description",
        content_text(F.col("title"), F.col("description")).alias("content"), "copies")


def search_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the training corpus straight from the stored keyword searches, without the article table.

    Writes it as CSV too, and reports items before, kept and removed.
    """
    out = new_run_dir(spark, "search-corpus")
    search_corpus(read_table(spark, tables_dir, "search_responses"),
                  read_table(spark, tables_dir, "lexicon_terms")).write.parquet(f"{out}/corpus.parquet")
    corpus = spark.read.parquet(f"{out}/corpus.parquet")
    write_corpus_csv(corpus.select("category", "title", "link", "description", "content"), f"{out}/corpus_csv")
    _write_removals(corpus.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("before"), F.count(F.lit(1)).alias("after")), out)
    return corpus.drop("copies")


# ------------------------------------------------------------ corpus import

def import_corpus(spark: SparkSession, csv_path: str, store: ArticleStore, reject_path: str,
                  now: dt.datetime | None = None, encoding: str = "UTF-8") -> DataFrame:
    """Load a corpus CSV as new unscored articles; refuse rows too wide to store.

    A ``line_no`` column in the file is kept as the row's ordinal; the
    ``content`` column is ignored.  Returns the accepted rows.
    """
    raw = read_corpus_csv(spark, csv_path, encoding)
    if "line_no" in raw.columns:
        raw = raw.withColumn("line_no", F.col("line_no").cast("bigint"))
    else:
        raw = raw.withColumn("line_no", F.monotonically_increasing_id())
    rows = ax.fill_defaults(raw.select("line_no", "category", "title", "link", "description"))
    accepted, rejected = ax.split_rejects(rows)
    fixed = accepted.checkpoint(eager=True)
    if not fixed.isEmpty():
        store.append(fixed, now, order=["line_no"])
    write_rejects(rejected, reject_path)
    return fixed



# DuckDB statements of the same results, over views named like the tables.
_CLEAN = r"regexp_replace({c}, '<[^>\n]*>|&quot;|&gt;|&lt;', '', 'g')"

LEXICON_SCORING_JOB_SQL = "WITH " + TERMS_CTE + """,
items AS (
  SELECT response_id, CAST(u.pos - 1 AS INTEGER) AS pos, replace(query, '정치 ', '') AS category,
         """ + _CLEAN.format(c="json_extract_string(u.item, '$.title')") + """ AS title,
         """ + _CLEAN.format(c="json_extract_string(u.item, '$.description')") + """ AS description,
         CASE WHEN coalesce(json_extract_string(u.item, '$.originallink'), '') <> ''
              THEN json_extract_string(u.item, '$.originallink') ELSE json_extract_string(u.item, '$.link') END AS link
  FROM (
    SELECT r.*, unnest(CAST(json_extract(try_cast(body AS JSON), '$.items') AS JSON[])) AS item,
           generate_subscripts(CAST(json_extract(try_cast(body AS JSON), '$.items') AS JSON[]), 1) AS pos
    FROM search_responses r
    WHERE status = 200 AND starts_with(query, '정치 ') AND json_type(try_cast(body AS JSON), '$.items') = 'ARRAY') u
),
scored AS (
  SELECT i.response_id, i.pos, i.category, i.title, i.link, i.description,
         CAST(coalesce(sum(CASE WHEN m.tendency = '진보' THEN m.weight END), 0) AS BIGINT) AS prog_score,
         CAST(coalesce(sum(CASE WHEN m.tendency = '보수' THEN m.weight END), 0) AS BIGINT) AS cons_score,
         coalesce(string_agg(m.term, ', ' ORDER BY m.position), '') AS matched_terms
  FROM items i LEFT JOIN terms m ON contains(coalesce(i.title, '') || ' ' || coalesce(i.description, ''), m.term)
  GROUP BY ALL
)
SELECT response_id, pos, category, title, substring(link, 1, 999) AS link, substring(description, 1, 2000) AS description,
       prog_score, cons_score,
       CASE WHEN prog_score > cons_score THEN '진보 우세' WHEN cons_score > prog_score THEN '보수 우세'
            WHEN prog_score = 0 AND cons_score = 0 THEN '판단 불가' ELSE '중립' END AS lexicon_verdict,
       matched_terms
FROM scored
WHERE coalesce(length(title), 0) <= 500 AND coalesce(length(substring(link, 1, 999)), 0) <= 500
"""

COLLECT_JOB_SQL = """
WITH pages AS (
  SELECT response_id, run_id, query, query_no, start,
         CASE WHEN status = 200 AND json_type(try_cast(body AS JSON), '$.items') = 'ARRAY'
              THEN CAST(json_extract(try_cast(body AS JSON), '$.items') AS JSON[]) END AS items
  FROM search_responses WHERE display = 100
),
flagged AS (
  SELECT *, coalesce(len(items), 0) AS n_items,
         max(CASE WHEN coalesce(len(items), 0) = 0 THEN 1 ELSE 0 END)
           OVER (PARTITION BY run_id, query ORDER BY start, response_id ROWS UNBOUNDED PRECEDING) AS seen_bad,
         sum(coalesce(len(items), 0))
           OVER (PARTITION BY run_id, query ORDER BY start, response_id ROWS UNBOUNDED PRECEDING) AS upto
  FROM pages
),
exploded AS (
  SELECT run_id, query, query_no, upto - n_items AS off, unnest(items) AS item, generate_subscripts(items, 1) AS p
  FROM flagged WHERE seen_bad = 0
)
SELECT run_id, query, CAST(off + p AS INTEGER) AS n,
       CASE WHEN e.query_no IS NOT NULL THEN l.category ELSE replace(query, '정치 ', '') END AS category,
       """ + _CLEAN.format(c="json_extract_string(item, '$.title')") + """ AS title,
       CASE WHEN coalesce(json_extract_string(item, '$.originallink'), '') <> ''
            THEN json_extract_string(item, '$.originallink') ELSE json_extract_string(item, '$.link') END AS link,
       """ + _CLEAN.format(c="json_extract_string(item, '$.description')") + """ AS description
FROM exploded e LEFT JOIN lexicon_terms l ON l.row_no = e.query_no
WHERE off + p <= 500
"""

CORPUS_EXPORT_JOB_SQL = """
SELECT a.id, a.category, a.title, a.link, a.description, a.title || ' ' || a.description AS content
FROM news_articles a JOIN (SELECT min(id) AS id FROM news_articles GROUP BY link) f USING (id)
"""

SEARCH_CORPUS_JOB_SQL = f"""
WITH items AS (
  SELECT response_id, CAST(u.pos - 1 AS INTEGER) AS pos, query_no,
         {_CLEAN.format(c="json_extract_string(u.item, '$.title')")} AS title,
         {_CLEAN.format(c="json_extract_string(u.item, '$.description')")} AS description,
         CASE WHEN coalesce(json_extract_string(u.item, '$.originallink'), '') <> ''
              THEN json_extract_string(u.item, '$.originallink') ELSE json_extract_string(u.item, '$.link') END AS link
  FROM (
    SELECT r.*, unnest(CAST(json_extract(try_cast(body AS JSON), '$.items') AS JSON[])) AS item,
           generate_subscripts(CAST(json_extract(try_cast(body AS JSON), '$.items') AS JSON[]), 1) AS pos
    FROM search_responses r
    WHERE status = 200 AND query_no IS NOT NULL AND json_type(try_cast(body AS JSON), '$.items') = 'ARRAY') u),
ranked AS (SELECT *, row_number() OVER (PARTITION BY link ORDER BY response_id, pos) AS copy FROM items)
SELECT i.response_id, i.pos, l.category, i.title, i.link, i.description, i.title || ' ' || i.description AS content
FROM ranked i LEFT JOIN lexicon_terms l ON l.row_no = i.query_no WHERE i.copy = 1
"""

_KW = strip_sql("keyword")

VECTOR_FEED_JOB_SQL = "WITH " + vr.VOCAB_CTE + f""",
lexicon_rows AS (
  SELECT row_no, {_KW} AS keyword, category FROM lexicon_terms
  WHERE keyword IS NOT NULL AND {_KW} <> '' AND tendency IN ('진보', '보수')),
feed_items AS (
  SELECT u.response_id, CAST(u.pos - 1 AS INTEGER) AS pos, l.keyword, l.category,
         {_CLEAN.format(c="json_extract_string(u.item, '$.title')")} AS title,
         {_CLEAN.format(c="json_extract_string(u.item, '$.description')")} AS description,
         CASE WHEN coalesce(json_extract_string(u.item, '$.originallink'), '') <> ''
              THEN json_extract_string(u.item, '$.originallink') ELSE json_extract_string(u.item, '$.link') END AS link
  FROM (
    SELECT r.*, unnest(CAST(json_extract(try_cast(body AS JSON), '$.items') AS JSON[])) AS item,
           generate_subscripts(CAST(json_extract(try_cast(body AS JSON), '$.items') AS JSON[]), 1) AS pos
    FROM search_responses r
    WHERE status = 200 AND display = 20 AND query_no IS NOT NULL
      AND json_type(try_cast(body AS JSON), '$.items') = 'ARRAY') u
  JOIN lexicon_rows l ON l.row_no = u.query_no),
""" + vr.vectors_cte(
    "SELECT response_id * 100000 + pos AS id, coalesce(title, '') || ' ' || coalesce(description, '') AS text "
    "FROM feed_items") + "," + vr.KEYWORD_ANCHORS_CTE + "," + vr.ANTONYM_ANCHORS_CTE + f""",
cos AS (
  SELECT f.*, {vr.cos_sql('av.vector', 'ka.anchor')} AS ck, {vr.cos_sql('av.vector', 'aa.anchor')} AS ca
  FROM feed_items f LEFT JOIN article_vectors av ON av.id = f.response_id * 100000 + f.pos
  LEFT JOIN keyword_anchors ka ON ka.keyword = f.keyword LEFT JOIN antonym_anchors aa ON aa.keyword = f.keyword),
s AS (
  SELECT *, CASE WHEN ck IS NOT NULL AND ca IS NOT NULL THEN ck ELSE 0.0 END AS sim_cons,
         CASE WHEN ck IS NOT NULL AND ca IS NOT NULL THEN ca ELSE 0.0 END AS sim_prog FROM cos)
SELECT response_id, pos, keyword, category, title, link, sim_cons, sim_prog, sim_cons - sim_prog AS bias_level,
       CASE WHEN sim_cons - sim_prog > 0.02 THEN 'CONS' WHEN sim_cons - sim_prog < -0.02 THEN 'PROG'
            ELSE 'NEUTRAL' END AS vector_verdict
FROM s
"""

RESCORE_JOB_SQL = "WITH " + vr.VOCAB_CTE + "," + vr.ARTICLE_VECTORS_CTE + "," + vr.ANTONYM_ANCHORS_CTE + f""",
valid AS (
  SELECT row_no, {_KW} AS kw FROM lexicon_terms
  WHERE keyword IS NOT NULL AND {_KW} <> '' AND tendency IN ('진보', '보수')),
found AS (
  SELECT a.*, (SELECT v.kw FROM valid v
               WHERE contains(coalesce(a.title, ''), v.kw) OR contains(coalesce(a.description, ''), v.kw)
               ORDER BY v.row_no LIMIT 1) AS found
  FROM news_articles a),
cos AS (
  SELECT f.*, {vr.cos_sql('av.vector', 'kv.vector')} AS ck, {vr.cos_sql('av.vector', 'aa.anchor')} AS ca
  FROM found f LEFT JOIN article_vectors av ON av.id = f.id
  LEFT JOIN vocab kv ON kv.word = f.found LEFT JOIN antonym_anchors aa ON aa.keyword = f.found),
s AS (
  SELECT *, CASE WHEN ck IS NOT NULL AND ca IS NOT NULL THEN ck ELSE 0.0 END AS new_cons,
         CASE WHEN ck IS NOT NULL AND ca IS NOT NULL THEN ca ELSE 0.0 END AS new_prog FROM cos),
u AS (SELECT *, found IS NOT NULL AND (new_cons <> 0 OR new_prog <> 0) AS upd FROM s)
SELECT id,
       CASE WHEN upd THEN new_cons ELSE sim_cons END AS sim_cons,
       CASE WHEN upd THEN new_prog ELSE sim_prog END AS sim_prog,
       CASE WHEN upd THEN new_cons - new_prog ELSE bias_level END AS bias_level,
       CASE WHEN upd THEN (CASE WHEN new_cons - new_prog > 0.03 THEN 'CONS'
                                WHEN new_cons - new_prog < -0.03 THEN 'PROG' ELSE 'NEUTRAL' END)
            ELSE vector_verdict END AS vector_verdict,
       CASE WHEN upd THEN found ELSE detected_keyword END AS detected_keyword,
       upd AS updated
FROM u
"""

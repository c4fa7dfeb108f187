"""Lexicon reports over a folder of stored tables.

Each function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  SQL constants beside
them state the same results for DuckDB over views named like the tables;
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslean.functions.text import joined_text, utc_date
from newslean.operators import lexicon as lx
from newslean.session import new_run_dir
from newslean.sources.tables import read_table


def lexicon_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lexicon row with its cleaned fields and a rejection reason.

    The rejected rows are also written to a reject table under the work root.
    """
    loaded = lx.load_lexicon(read_table(spark, tables_dir, "lexicon_terms")).drop("keyword_raw")
    loaded.filter(F.col("reason").isNotNull()).write.parquet(f"{new_run_dir(spark, 'lexicon-rejects')}/rejects")
    return loaded


def lexicon_expansion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lexicon as one ordered term list (keywords and synonyms) with each term's side and weight."""
    return lx.expand_lexicon(read_table(spark, tables_dir, "lexicon_terms"))


def lexicon_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lexicon terms each stored article mentions, in lexicon order, and how many."""
    articles = read_table(spark, tables_dir, "news_articles").select("id", "title", "description")
    scored = lx.score_articles(articles, read_table(spark, tables_dir, "lexicon_terms"),
                               joined_text(F.col("title"), F.col("description")))
    return scored.select("id", "matched_terms", "n_matched")


def lexicon_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored article: weight sums per side and which side leads."""
    articles = read_table(spark, tables_dir, "news_articles").select("id", "title", "description")
    scored = lx.score_articles(articles, read_table(spark, tables_dir, "lexicon_terms"),
                               joined_text(F.col("title"), F.col("description")))
    return scored.select("id", "prog_score", "cons_score", "lexicon_verdict")


def term_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles per lexicon term and category, to show which terms drive the scores."""
    articles = read_table(spark, tables_dir, "news_articles").select("category", "title", "description")
    return lx.term_hits(articles, read_table(spark, tables_dir, "lexicon_terms"),
                        joined_text(F.col("title"), F.col("description")), ["category"]
                        ).select("term", "category", "articles")


def term_monthly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lexicon term and month of insertion, the share of stored articles that mention it.

    Shows terms whose use rises or fades over time.  Term hits and the
    monthly article counts are both partial (map-side) aggregates; the two
    small results are joined on the month.
    """
    articles = read_table(spark, tables_dir, "news_articles").select(
        F.date_format(utc_date(F.col("created_at")), "yyyy-MM").alias("month"), "title", "description")
    hits = lx.term_hits(articles, read_table(spark, tables_dir, "lexicon_terms"),
                        joined_text(F.col("title"), F.col("description")), ["month"])
    per_month = articles.groupBy("month").agg(F.count(F.lit(1)).alias("month_articles"))
    return hits.join(per_month, "month").select(
        "term", "month", "articles", "month_articles",
        F.round(F.lit(100.0) * F.col("articles") / F.col("month_articles"), 4).alias("share_pct"))


def lexicon_term_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lexicon term, the stored articles that mention it and those whose verdict it decides.

    A term decides an article's verdict when the verdict differs once the
    term's own weight is taken off its side.  Terms that nothing mentions
    count 0.
    """
    articles = read_table(spark, tables_dir, "news_articles").select("title", "description")
    terms = lx.expand_lexicon(read_table(spark, tables_dir, "lexicon_terms"))
    return lx.term_impact(articles, terms, joined_text(F.col("title"), F.col("description")))


def first_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored article, the first lexicon keyword its title or its description contains."""
    articles = read_table(spark, tables_dir, "news_articles").select("id", "title", "description")
    return lx.first_keyword(articles, read_table(spark, tables_dir, "lexicon_terms"),
                            F.col("title"), F.col("description")).select("id", "keyword")


def method_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon verdict against the stored vector verdict, counted per category."""
    articles = (read_table(spark, tables_dir, "news_articles")
                .filter(F.col("vector_verdict").isNotNull())
                .select("category", "title", "description", "vector_verdict"))
    scored = lx.score_articles(articles, read_table(spark, tables_dir, "lexicon_terms"),
                               joined_text(F.col("title"), F.col("description")))
    return (scored.groupBy("category", "lexicon_verdict", "vector_verdict")
            .agg(F.count(F.lit(1)).alias("n")))


# DuckDB statements of the same results, over views named like the tables.
# Leading or trailing white space as Python's str.strip() sees it.
_WS_EDGES = r"'^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$'"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, {_WS_EDGES}, '', 'g')"


def list_sql(expr: str) -> str:
    """A comma list split, stripped, blanks dropped (empty list for null)."""
    return (f"list_filter(list_transform(string_split(coalesce({expr}, ''), ','), lambda x: {strip_sql('x')}),"
            f" lambda x: x <> '')")


TERMS_CTE = r"""
valid AS (
  SELECT row_no, regexp_replace(keyword, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS kw,
         tendency, weight, synonyms
  FROM lexicon_terms
  WHERE keyword IS NOT NULL
    AND regexp_replace(keyword, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') <> ''
    AND tendency IN ('진보', '보수')
),
entries AS (
  SELECT row_no, 0 AS idx, kw AS term, tendency, weight FROM valid
  UNION ALL
  SELECT row_no, s.idx, s.term, tendency, weight FROM (
    SELECT row_no, tendency, weight,
           unnest(list_filter(list_transform(string_split(synonyms, ','),
                  lambda x: regexp_replace(x, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')), lambda x: x <> '')) AS term,
           generate_subscripts(list_filter(list_transform(string_split(synonyms, ','),
                  lambda x: regexp_replace(x, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')), lambda x: x <> ''), 1) AS idx
    FROM valid WHERE synonyms IS NOT NULL) s
),
terms AS (
  SELECT term,
         row_number() OVER (ORDER BY min(row_no * 100000 + idx)) AS position,
         arg_max(tendency, row_no * 100000 + idx) AS tendency,
         arg_max(weight, row_no * 100000 + idx) AS weight
  FROM entries GROUP BY term
)"""

LEXICON_EXPANSION_SQL = "WITH " + TERMS_CTE + """
SELECT term, CAST(position AS INTEGER) AS position, tendency, CAST(weight AS BIGINT) AS weight FROM terms
"""

LEXICON_SCORES_SQL = "WITH " + TERMS_CTE + """,
texts AS (SELECT id, coalesce(title, '') || ' ' || coalesce(description, '') AS text FROM news_articles),
hits AS (SELECT t.id, m.term, m.position, m.tendency, m.weight FROM texts t JOIN terms m ON contains(t.text, m.term)),
sums AS (
  SELECT t.id,
         CAST(coalesce(sum(CASE WHEN h.tendency = '진보' THEN h.weight END), 0) AS BIGINT) AS prog_score,
         CAST(coalesce(sum(CASE WHEN h.tendency = '보수' THEN h.weight END), 0) AS BIGINT) AS cons_score
  FROM texts t LEFT JOIN hits h ON t.id = h.id GROUP BY t.id
)
SELECT id, prog_score, cons_score,
       CASE WHEN prog_score > cons_score THEN '진보 우세'
            WHEN cons_score > prog_score THEN '보수 우세'
            WHEN prog_score = 0 AND cons_score = 0 THEN '판단 불가'
            ELSE '중립' END AS lexicon_verdict
FROM sums
"""

LEXICON_MATCHES_SQL = "WITH " + TERMS_CTE + """,
texts AS (SELECT id, coalesce(title, '') || ' ' || coalesce(description, '') AS text FROM news_articles)
SELECT t.id,
       coalesce(string_agg(m.term, ', ' ORDER BY m.position), '') AS matched_terms,
       CAST(count(m.term) AS INTEGER) AS n_matched
FROM texts t LEFT JOIN terms m ON contains(t.text, m.term)
GROUP BY t.id
"""

TERM_HIT_COUNTS_SQL = "WITH " + TERMS_CTE + """,
texts AS (SELECT id, category, coalesce(title, '') || ' ' || coalesce(description, '') AS text FROM news_articles)
SELECT m.term, t.category, CAST(count(*) AS BIGINT) AS articles
FROM texts t JOIN terms m ON contains(t.text, m.term)
GROUP BY m.term, t.category
"""

FIRST_KEYWORD_SQL = "WITH " + TERMS_CTE + """
SELECT a.id,
       (SELECT v.kw FROM valid v
        WHERE contains(coalesce(a.title, ''), v.kw) OR contains(coalesce(a.description, ''), v.kw)
        ORDER BY v.row_no LIMIT 1) AS keyword
FROM news_articles a
"""

def _verdict_sql(prog: str, cons: str) -> str:
    return (f"CASE WHEN {prog} > {cons} THEN '진보 우세' WHEN {cons} > {prog} THEN '보수 우세' "
            f"WHEN {prog} = 0 AND {cons} = 0 THEN '판단 불가' ELSE '중립' END")


LEXICON_TERM_IMPACT_SQL = "WITH " + TERMS_CTE + f""",
texts AS (SELECT row_number() OVER () AS n, coalesce(title, '') || ' ' || coalesce(description, '') AS text FROM news_articles),
hits AS MATERIALIZED (
  SELECT t.n, m.term, CASE WHEN m.tendency = '진보' THEN coalesce(m.weight, 0) ELSE 0 END AS p,
         CASE WHEN m.tendency = '보수' THEN coalesce(m.weight, 0) ELSE 0 END AS c
  FROM texts t JOIN terms m ON contains(t.text, m.term)),
both_ways AS (
  SELECT h.term, {_verdict_sql("s.p", "s.c")} <> {_verdict_sql("s.p - h.p", "s.c - h.c")} AS changed
  FROM hits h JOIN (SELECT n, sum(p) AS p, sum(c) AS c FROM hits GROUP BY n) s ON s.n = h.n)
SELECT m.term, m.tendency, count(b.term) AS articles, count(*) FILTER (WHERE b.changed) AS changed
FROM terms m LEFT JOIN both_ways b ON b.term = m.term GROUP BY m.term, m.tendency
"""

LEXICON_LOAD_SQL = f"""
SELECT row_no, category, {strip_sql('keyword')} AS keyword_clean, tendency, CAST(weight AS BIGINT) AS weight,
       {list_sql('synonyms')} AS synonyms_list, {list_sql('antonym')} AS antonyms_list,
       CASE WHEN keyword IS NULL THEN 'null keyword'
            WHEN {strip_sql('keyword')} = '' THEN 'blank keyword'
            WHEN tendency IS NULL OR tendency NOT IN ('진보', '보수') THEN 'bad tendency' END AS reason
FROM lexicon_terms
"""

METHOD_AGREEMENT_SQL = "WITH " + TERMS_CTE + """,
texts AS (SELECT id, category, vector_verdict, coalesce(title, '') || ' ' || coalesce(description, '') AS text
          FROM news_articles WHERE vector_verdict IS NOT NULL),
sums AS (
  SELECT t.id, t.category, t.vector_verdict,
         coalesce(sum(CASE WHEN m.tendency = '진보' THEN m.weight END), 0) AS p,
         coalesce(sum(CASE WHEN m.tendency = '보수' THEN m.weight END), 0) AS c
  FROM texts t LEFT JOIN terms m ON contains(t.text, m.term) GROUP BY t.id, t.category, t.vector_verdict
)
SELECT category,
       CASE WHEN p > c THEN '진보 우세' WHEN c > p THEN '보수 우세' WHEN p = 0 AND c = 0 THEN '판단 불가'
            ELSE '중립' END AS lexicon_verdict,
       vector_verdict, CAST(count(*) AS BIGINT) AS n
FROM sums GROUP BY ALL
"""

TERM_MONTHLY_SHARE_SQL = "WITH " + TERMS_CTE + """,
texts AS (SELECT id, strftime(created_at, '%Y-%m') AS month,
                 coalesce(title, '') || ' ' || coalesce(description, '') AS text FROM news_articles),
months AS (SELECT month, count(*) AS month_articles FROM texts GROUP BY month)
SELECT m.term, t.month, CAST(count(*) AS BIGINT) AS articles, CAST(mo.month_articles AS BIGINT) AS month_articles,
       round(100.0 * count(*) / mo.month_articles, 4) AS share_pct
FROM texts t JOIN terms m ON contains(t.text, m.term) JOIN months mo ON mo.month = t.month
GROUP BY m.term, t.month, mo.month_articles
"""

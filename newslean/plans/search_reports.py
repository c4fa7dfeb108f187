"""Reports over stored search responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslean.functions.text import choose_link, strip_markup as strip_markup_expr
from newslean.operators import lexicon as lx
from newslean.sources import search as sx
from newslean.sources.tables import read_table


def _responses(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "search_responses")


def search_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item of the stored search replies; failed, malformed and empty replies give none."""
    return sx.search_items(_responses(spark, tables_dir)).select(
        "response_id", "pos", "query", "title", "description", "originallink", "link")


def retry_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search requests whose latest reply failed, so that the next run can ask for just those pages."""
    return sx.failed_requests(_responses(spark, tables_dir))


def strip_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search item titles and descriptions with tags and three entities deleted, nothing decoded."""
    items = sx.search_items(_responses(spark, tables_dir))
    return items.select("response_id", "pos",
                        strip_markup_expr(F.col("title")).alias("title_clean"),
                        strip_markup_expr(F.col("description")).alias("description_clean"))


def chosen_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each search item's stored link: the press link unless it is empty, else the portal link."""
    items = sx.search_items(_responses(spark, tables_dir))
    return items.select("response_id", "pos", choose_link(F.col("originallink"), F.col("link")).alias("link"))


def category_from_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category of each category-search reply: its query without the politics prefix."""
    r = _responses(spark, tables_dir).filter(F.col("query").isNotNull())
    return r.select("response_id", sx.category_from_query(F.col("query")).alias("category"))


def search_requests(spark: SparkSession, tables_dir: str, total: int = 500, page_size: int = 100,
                    prefix: str = "", suffix: str = "") -> DataFrame:
    """The (query, start) requests a collection would make for every usable lexicon keyword."""
    return sx.search_requests(lx.valid_rows(read_table(spark, tables_dir, "lexicon_terms")),
                              total, page_size, prefix, suffix)


def paged_items(spark: SparkSession, tables_dir: str, total: int = 1000) -> DataFrame:
    """Per run and query, the items of the pages in order up to the first failed or empty page, the
    first ``total``.
    """
    return sx.paged_items(_responses(spark, tables_dir), total).select(
        "run_id", "query", "n", "response_id", "title", "link", "originallink")


def combined_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run's per-query item batches concatenated in query order, duplicates kept, with a batch ordinal."""
    return sx.combined_batches(_responses(spark, tables_dir))


def category_tagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyword-search item with the category of the lexicon row searched (matched on the row, not
    the text).
    """
    r = _responses(spark, tables_dir).filter(F.col("query_no").isNotNull())
    items = sx.search_items(r, keep=["query_no"])
    return sx.tag_category(items, read_table(spark, tables_dir, "lexicon_terms")).select(
        "response_id", "pos", "category")


# DuckDB statements of the same results, over views named like the tables.
_ITEMS_CTE = """
items AS (
  SELECT response_id, run_id, query, query_no, CAST(u.pos - 1 AS INTEGER) AS pos,
         json_extract_string(u.item, '$.title') AS title,
         json_extract_string(u.item, '$.description') AS description,
         json_extract_string(u.item, '$.originallink') AS originallink,
         json_extract_string(u.item, '$.link') AS link
  FROM (
    SELECT r.*, unnest(CAST(json_extract(try_cast(body AS JSON), '$.items') AS JSON[])) AS item,
           generate_subscripts(CAST(json_extract(try_cast(body AS JSON), '$.items') AS JSON[]), 1) AS pos
    FROM search_responses r
    WHERE status = 200 AND json_type(try_cast(body AS JSON), '$.items') = 'ARRAY') u
)"""

SEARCH_ITEMS_SQL = "WITH " + _ITEMS_CTE + """
SELECT response_id, pos, query, title, description, originallink, link FROM items
"""

STRIP_MARKUP_SQL = "WITH " + _ITEMS_CTE + r"""
SELECT response_id, pos,
       regexp_replace(title, '<[^>\n]*>|&quot;|&gt;|&lt;', '', 'g') AS title_clean,
       regexp_replace(description, '<[^>\n]*>|&quot;|&gt;|&lt;', '', 'g') AS description_clean
FROM items
"""

CHOSEN_LINK_SQL = "WITH " + _ITEMS_CTE + """
SELECT response_id, pos, CASE WHEN originallink IS NOT NULL AND originallink <> '' THEN originallink ELSE link END AS link
FROM items
"""

CATEGORY_FROM_QUERY_SQL = """
SELECT response_id, replace(query, '정치 ', '') AS category FROM search_responses WHERE query IS NOT NULL
"""

CATEGORY_TAGGING_SQL = "WITH " + _ITEMS_CTE + """
SELECT i.response_id, i.pos, l.category FROM items i LEFT JOIN lexicon_terms l ON l.row_no = i.query_no
WHERE i.query_no IS NOT NULL
"""

COMBINED_BATCHES_SQL = "WITH " + _ITEMS_CTE + """,
batches AS (
  SELECT run_id, query, CAST(row_number() OVER (PARTITION BY run_id ORDER BY min(response_id), query) AS INTEGER) AS batch
  FROM search_responses GROUP BY run_id, query
)
SELECT i.run_id, b.batch, i.response_id, i.pos,
       CASE WHEN originallink IS NOT NULL AND originallink <> '' THEN originallink ELSE link END AS link
FROM items i JOIN batches b USING (run_id, query)
"""

PAGED_ITEMS_SQL = """
WITH pages AS (
  SELECT response_id, run_id, query, start,
         CASE WHEN status = 200 AND json_type(try_cast(body AS JSON), '$.items') = 'ARRAY'
              THEN CAST(json_extract(try_cast(body AS JSON), '$.items') AS JSON[]) END AS items
  FROM search_responses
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
  SELECT run_id, query, response_id, upto - n_items AS off, unnest(items) AS item, generate_subscripts(items, 1) AS p
  FROM flagged WHERE seen_bad = 0
)
SELECT run_id, query, CAST(off + p AS INTEGER) AS n, response_id,
       json_extract_string(item, '$.title') AS title, json_extract_string(item, '$.link') AS link,
       json_extract_string(item, '$.originallink') AS originallink
FROM exploded WHERE off + p <= 1000
"""

SEARCH_REQUESTS_SQL = r"""
WITH valid AS (
  SELECT row_no, regexp_replace(keyword, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g') AS kw
  FROM lexicon_terms
  WHERE keyword IS NOT NULL AND tendency IN ('진보', '보수')
    AND regexp_replace(keyword, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g') <> ''
)
SELECT row_no, kw AS query, CAST(s AS INTEGER) AS start FROM valid, range(1, 501, 100) t(s)
"""

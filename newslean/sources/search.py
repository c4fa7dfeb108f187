"""Stored news-search responses: requests, items, paging and batches.

A response row holds one reply of the search API as JSON text.  Parsing is
``from_json`` with a declared schema, so a truncated body, an error body or a
body without an ``items`` array simply yields no items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslean.functions.text import choose_link, remove_literal

ITEM_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("originallink", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("pubDate", T.LongType()),
])
# Each element is parsed on its own, so an odd one does not spoil the others.
BODY_SCHEMA = T.StructType([T.StructField("items", T.ArrayType(T.StringType()))])

# Query prefix of category searches ("politics " + category).
POLITICS_PREFIX = "정치 "
# Query suffix of editorial searches.
EDITORIAL_SUFFIX = " 사설"


def reply_items(body: Column) -> Column:
    """The elements of a reply's items array, as JSON texts; null when the body is not one JSON object with such an array."""
    # In brackets, a body with anything behind its object is no array of one element.
    whole = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.when(whole, F.from_json(body, BODY_SCHEMA)["items"])


def _item(element: str) -> Column:
    """The fields of one items element; all null when it is not an object."""
    return F.from_json(element, ITEM_SCHEMA).alias("item")


def search_items(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per item of each status-200 response with an items array.

    ``pos`` counts from 0 in array order; a repeated item gives two rows.
    ``keep`` names response columns to carry along.
    """
    keep = keep or ["query"]
    ok = responses.filter(F.col("status") == 200)
    exploded = ok.select(
        "response_id", *keep,
        F.posexplode(reply_items(F.col("body"))).alias("pos", "element"),
    ).select("response_id", "pos", *keep, _item("element"))
    return exploded.select(
        "response_id", F.col("pos").cast("int").alias("pos"), *keep,
        F.col("item.title").alias("title"),
        F.col("item.description").alias("description"),
        F.col("item.originallink").alias("originallink"),
        F.col("item.link").alias("link"),
    )


def search_requests(lexicon_valid: DataFrame, total: int = 500, page_size: int = 100,
                    prefix: str = "", suffix: str = "", max_start: int = 1000) -> DataFrame:
    """Expand keywords into (row_no, query, start) search requests.

    Starts run 1, 1 + page_size, ... up to and including ``total`` and never
    past ``max_start`` (the API's last offset).
    """
    last = min(total, max_start)
    if last < 1:
        return lexicon_valid.select("row_no", F.lit(None).cast("string").alias("query"),
                                    F.lit(None).cast("int").alias("start")).limit(0)
    return lexicon_valid.select(
        "row_no",
        F.concat(F.lit(prefix), F.col("keyword_clean"), F.lit(suffix)).alias("query"),
        F.explode(F.sequence(F.lit(1), F.lit(last), F.lit(page_size))).alias("start"),
    )


def category_from_query(col, prefix: str = POLITICS_PREFIX):
    """Category of a category search: the query with every prefix removed."""
    return remove_literal(col, prefix)


def paged_items(responses: DataFrame, total: int = 1000,
                keep: list[str] | None = None) -> DataFrame:
    """Per (run_id, query): pages in start order, cut at the first bad page.

    A page is bad when its status is not 200, its body has no items array or
    the array is empty.  Items of the good pages are numbered ``n`` from 1 in
    (start, position) order and the first ``total`` are kept.

    The window runs over pages, not items, and is partitioned by
    (run_id, query), so a task holds at most the pages of one query's run.
    """
    keep = keep or []
    items = reply_items(F.col("body"))
    pages = responses.select(
        "run_id", "query", "start", "response_id", *keep,
        F.when(F.col("status") == 200, items).alias("items"),
    ).withColumn("n_items", F.coalesce(F.size("items"), F.lit(-1)))
    pages = pages.withColumn("bad", (F.col("n_items") <= 0).cast("int"))
    w = (Window.partitionBy("run_id", "query").orderBy("start", "response_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    pages = (pages
             .withColumn("seen_bad", F.max("bad").over(w))
             .withColumn("upto", F.sum(F.greatest(F.col("n_items"), F.lit(0))).over(w)))
    good = pages.filter(F.col("seen_bad") == 0).withColumn("offset", F.col("upto") - F.col("n_items"))
    good = good.filter(F.col("offset") < total)
    exploded = good.select(
        "run_id", "query", "response_id", "offset", *keep,
        F.posexplode("items").alias("pos", "element"),
    ).withColumn("item", _item("element"))
    return (exploded
            .withColumn("n", (F.col("offset") + F.col("pos") + 1).cast("int"))
            .filter(F.col("n") <= total)
            .select("run_id", "query", "n", "response_id", *keep,
                    F.col("pos").cast("int").alias("pos"),
                    F.col("item.title").alias("title"),
                    F.col("item.description").alias("description"),
                    F.col("item.link").alias("link"),
                    F.col("item.originallink").alias("originallink")))


def combined_batches(responses: DataFrame) -> DataFrame:
    """Concatenate a run's per-query item batches in query order.

    Within each run the distinct queries are numbered ``batch`` from 1 in
    order of their first response id.  The numbering is computed on one row
    per (run, query) and joined back to the items, so no window spans items.
    Repeated items stay.
    """
    firsts = responses.groupBy("run_id", "query").agg(F.min("response_id").alias("first_response"))
    numbered = firsts.withColumn(
        "batch", F.row_number().over(Window.partitionBy("run_id").orderBy("first_response", "query"))
    ).drop("first_response")
    items = search_items(responses, keep=["run_id", "query"])
    return (items.join(numbered, ["run_id", "query"])
            .select("run_id", F.col("batch").cast("int").alias("batch"), "response_id", "pos",
                    choose_link(F.col("originallink"), F.col("link")).alias("link")))


def tag_category(items: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Give each keyword-search item the category of the lexicon row searched.

    Matching is on the row number, not the keyword text, so a keyword on
    several rows keeps each row's own category.  The lexicon side is small
    and fixed-size, and is broadcast after a size check.
    """
    from newslean.operators.common import broadcast_if_small

    cats = broadcast_if_small(lexicon.select(F.col("row_no").alias("query_no"), "category"))
    return items.join(cats, "query_no", "left")


def failed_requests(responses: DataFrame) -> DataFrame:
    """The requests whose latest reply failed, with how often they were tried and failed.

    A request is a distinct (query, start, display).  A reply fails by its
    ``status``, or by a ``body`` that is not one JSON object with an items
    array; an empty array is no failure.  Counts and the latest reply come
    from one aggregate, so a request with many replies is combined on the
    map side.
    """
    reason = F.when(F.col("status") != 200, "status").when(reply_items(F.col("body")).isNull(), "body")
    replies = responses.select("query", "start", "display", "status", "fetched_at", "response_id", reason.alias("reason"))
    latest = F.max_by(F.struct("reason", "status"), F.struct("fetched_at", "response_id"))
    return (replies.groupBy("query", "start", "display")
            .agg(latest.alias("latest"), F.count("*").alias("attempts"), F.count("reason").alias("failures"))
            .where("latest.reason is not null")
            .select("query", "start", "display", "latest.reason", "latest.status", "attempts", "failures"))

"""Operators over the stored article table: cleaning, dedup, counts, top-k.

Grouped results use aggregates with map-side partial aggregation (``min_by``,
``max_by``, counts), never a window over a whole group, so a key holding a
third of the rows still reduces to one row per task before the shuffle.
Top-k answers use ``orderBy(...).limit(n)`` or a ranked window with a small
limit, which Spark plans as a per-partition top-k followed by a tiny merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslean.functions.text import utc_date
from newslean.operators.vectors import CONS_LABEL, NEUTRAL_LABEL, PROG_LABEL

# Column widths of the stored article table, in characters.
WIDTH_LIMITS = (("category", 50), ("title", 500), ("link", 500))
# Cuts applied after scoring and before storing.
LINK_MAX = 999
DESCRIPTION_MAX = 2000
# Category given to imported rows that have none.
DEFAULT_CATEGORY = "General"

# Classifier labels: conservative and progressive.
LABEL_CONS = "보수"
LABEL_PROG = "진보"


# ------------------------------------------------------------ projections

def fill_defaults(df: DataFrame) -> DataFrame:
    """Null title, link and description become ''; a null category 'General'."""
    return df.fillna({"title": "", "link": "", "description": "", "category": DEFAULT_CATEGORY})


def clip_fields(df: DataFrame, link_max: int = LINK_MAX, description_max: int = DESCRIPTION_MAX) -> DataFrame:
    return (df.withColumn("link", F.substring("link", 1, link_max))
            .withColumn("description", F.substring("description", 1, description_max)))


def width_reason(limits=WIDTH_LIMITS) -> Column:
    """Comma list of the columns over their width, null when none is."""
    parts = [F.when(F.length(c) > n, F.lit(c)) for c, n in limits]
    joined = F.concat_ws(",", *parts)
    return F.when(joined != "", joined)


def split_rejects(df: DataFrame, limits=WIDTH_LIMITS) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with a ``reason`` column)."""
    marked = df.withColumn("reason", width_reason(limits))
    return (marked.filter(F.col("reason").isNull()).drop("reason"),
            marked.filter(F.col("reason").isNotNull()))


def long_bodies(df: DataFrame, min_chars: int = 50) -> DataFrame:
    return df.filter(F.col("content").isNotNull() & (F.length("content") >= min_chars))


# ------------------------------------------------------------------ dedup

def keep_first(df: DataFrame, key: str, order: str, cols: list[str]) -> DataFrame:
    """One row per exact ``key`` value (null is its own group): the row with the smallest ``order``."""
    picked = df.groupBy(key).agg(F.min_by(F.struct(*cols), F.col(order)).alias("_row"))
    return picked.select("_row.*")


def dedup_report(df: DataFrame, key: str) -> DataFrame:
    """Rows before, distinct key values after (null counted once), and removed."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.sum("_n").cast("bigint").alias("before"),
                       F.count(F.lit(1)).cast("bigint").alias("after")).select(
        F.coalesce("before", F.lit(0)).cast("bigint").alias("before"),
        "after", (F.coalesce("before", F.lit(0)) - F.col("after")).cast("bigint").alias("removed"))


# ----------------------------------------------------------------- counts

def label_counts(df: DataFrame, label: str = "label") -> DataFrame:
    return (df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc_nulls_first(label)))


def run_summary(df: DataFrame, by: str = "keyword") -> DataFrame:
    """Per keyword: rows stored, rows with a non-zero cosine, rows classified, distinct links."""
    nonzero = (F.coalesce(F.col("sim_cons"), F.lit(0.0)) != 0) | (F.coalesce(F.col("sim_prog"), F.lit(0.0)) != 0)
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("stored"),
        F.count_if(nonzero).alias("vector_scored"),
        F.count_if(F.col("bias").isNotNull()).alias("classified"),
        F.count_distinct("link").alias("links"),
    )


def distinct_links_estimate(df: DataFrame, by: str = "keyword", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null links per group, and exact rows."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"),
                              F.approx_count_distinct("link", rsd).cast("bigint").alias("est_links"))


def keyword_link_overlap(df: DataFrame, by: str = "keyword") -> DataFrame:
    """Per group: distinct stored links, and how many of them another group also stores.

    Links are gathered per link into the set of groups storing them (a set
    bounded by the number of groups, built with map-side partial sets), then
    counted per group; two shuffles and no pair table.  Null and empty links
    and null groups are left out.
    """
    rows = df.filter(F.col(by).isNotNull() & F.col("link").isNotNull() & (F.col("link") != ""))
    per_link = rows.groupBy("link").agg(F.collect_set(by).alias("_groups"))
    spread = per_link.select(F.explode("_groups").alias(by), (F.size("_groups") > 1).alias("_shared"))
    counted = spread.groupBy(by).agg(F.count(F.lit(1)).alias("links"), F.count_if("_shared").alias("shared_links"))
    return counted.select(by, "links", "shared_links",
                          F.round(F.lit(100.0) * F.col("shared_links") / F.col("links"), 2).alias("shared_pct"))


def relink_lag(df: DataFrame, by: str = "keyword") -> DataFrame:
    """Per group: how many stored rows repeat an earlier-stored link, and how long after the first copy.

    The first copy of a link is its row with the smallest id, found by a
    grouped minimum with map-side partial aggregation; the rows meet it in a
    join on link, which adaptive execution can split if one link is hot (a
    window could not be split).  Null and empty links are left out.  Later
    copies are counted per group of the later row; ``lag_hours`` can be
    negative, since insertion times do not always grow with ids.
    """
    rows = df.filter(F.col("link").isNotNull() & (F.col("link") != "")).select(by, "id", "link", "created_at")
    firsts = rows.groupBy("link").agg(F.min(F.struct("id", "created_at")).alias("_first"))
    later = rows.join(firsts, "link").filter(F.col("id") != F.col("_first.id"))
    lag = (F.unix_micros(F.col("created_at")) - F.unix_micros(F.col("_first.created_at"))) / F.lit(3_600_000_000.0)
    return (later.withColumn("_lag", lag).groupBy(by)
            .agg(F.count(F.lit(1)).alias("relinks"), F.avg("_lag").alias("avg_lag_hours"),
                 F.max("_lag").alias("max_lag_hours")))


def stance_daily(df: DataFrame) -> DataFrame:
    """Vector verdict counts and mean bias level per detected keyword and UTC day."""
    rows = df.filter(F.col("vector_verdict").isNotNull())
    return rows.groupBy("detected_keyword", utc_date(F.col("created_at")).alias("day")).agg(
        F.count_if(F.col("vector_verdict") == CONS_LABEL).alias("cons"),
        F.count_if(F.col("vector_verdict") == PROG_LABEL).alias("prog"),
        F.count_if(F.col("vector_verdict") == NEUTRAL_LABEL).alias("neutral"),
        F.avg("bias_level").alias("mean_level"),
    )


def confidence_bands(df: DataFrame) -> DataFrame:
    rows = df.filter(F.col("bias").isNotNull() & F.col("bias_score").isNotNull())
    band = (F.floor(F.col("bias_score") / 10) * 10).cast("int")
    return rows.groupBy("keyword", "bias", band.alias("band")).agg(F.count(F.lit(1)).alias("n"))


# ------------------------------------------------------------------ top-k

def latest_articles(df: DataFrame, category: str | None = None, n: int = 30) -> DataFrame:
    """The n newest rows, optionally of one category, ranked from 1."""
    rows = df if not category else df.filter(F.col("category") == F.lit(category))
    order = [F.desc("created_at"), F.desc("id")]
    top = rows.select("id", "category", "title", "created_at").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "id", "category", "title", "created_at")


def latest_per_category(df: DataFrame, n: int = 30) -> DataFrame:
    """The n newest rows of every non-null category, ranked from 1 within it."""
    w = Window.partitionBy("category").orderBy(F.desc("created_at"), F.desc("id"))
    rows = df.filter(F.col("category").isNotNull()).select("id", "category", "title", "created_at")
    return rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def feed_envelopes(ranked: DataFrame) -> DataFrame:
    """One JSON envelope {status, count, data} per category of ranked rows.

    Each group holds at most n rows (the ranking's limit), so gathering the
    rows of one category is bounded.  Every row object carries all four keys,
    a null value included.
    """
    grouped = ranked.groupBy("category").agg(F.sort_array(F.collect_list(
        F.struct("rank", "id", "category", "title", "created_at"))).alias("rows"))
    data = F.transform("rows", lambda r: F.struct(r["id"].alias("id"), r["category"].alias("category"),
                                                  r["title"].alias("title"), r["created_at"].alias("created_at")))
    body = F.to_json(F.struct(F.lit("success").alias("status"), F.size("rows").alias("count"), data.alias("data")),
                     {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC",
                      "ignoreNullFields": "false"})
    return grouped.select("category", body.alias("body"))


def recent_preview(df: DataFrame, n: int = 3) -> DataFrame:
    from newslean.functions.text import preview

    top = df.select("id", "category", "title", "vector_verdict", "bias").orderBy(F.desc("id")).limit(n)
    return top.select("id", "category", preview(F.col("title"), 20, "always").alias("title_preview"),
                      F.coalesce("vector_verdict", "bias").alias("verdict"))


def strongest_per_side(df: DataFrame) -> DataFrame:
    """Per (keyword, bias): the highest bias_score row, ties to the smallest id."""
    rows = df.filter(F.col("keyword").isNotNull() & F.col("bias").isNotNull() & F.col("bias_score").isNotNull())
    best = rows.groupBy("keyword", "bias").agg(F.max_by(
        F.struct("id", "title", "link", "content", "bias_score"),
        F.struct(F.col("bias_score"), (-F.col("id")).alias("neg_id"))).alias("b"))
    return best.select("keyword", "bias", "b.id", "b.title", "b.link", "b.content", "b.bias_score")


def opposing_pairs(strongest: DataFrame, keywords: DataFrame) -> DataFrame:
    """Side-by-side strongest conservative and progressive rows per requested keyword."""
    row = F.struct("id", "title", "link", "content", "bias_score")
    sides = strongest.groupBy("keyword").agg(
        F.max(F.when(F.col("bias") == LABEL_CONS, row)).alias("conservative"),
        F.max(F.when(F.col("bias") == LABEL_PROG, row)).alias("liberal"),
    )
    joined = keywords.select("keyword").distinct().join(sides, "keyword", "left")
    status = F.when(F.col("conservative").isNull() & F.col("liberal").isNull(), F.lit("empty")).otherwise(
        F.lit("success"))
    return joined.select("keyword", status.alias("status"), "conservative", "liberal")


# ------------------------------------------------------------------ merge

def merge_scores(articles: DataFrame, updates: DataFrame, threshold: float = 0.03) -> DataFrame:
    """Apply new vector scores by id where a keyword was found and a cosine is non-zero.

    ``updates`` has (id, new_cons, new_prog, new_keyword).  Updated rows get
    both cosines, their difference, a verdict and the keyword; all other rows
    and columns are copied unchanged.  Applying the same updates twice gives
    the same table.
    """
    u = updates.select("id", "new_cons", "new_prog", "new_keyword").withColumn("_has", F.lit(True))
    return apply_scores(articles.join(u, "id", "left"), F.coalesce(F.col("_has"), F.lit(False)), threshold)


def apply_scores(rows: DataFrame, has_update: Column, threshold: float = 0.03) -> DataFrame:
    """The merge of :func:`merge_scores` on rows that already carry new_cons, new_prog and new_keyword.

    A row is updated when ``has_update`` holds, a keyword was found and a
    cosine is non-zero; ``updated`` says which rows were.
    """
    from newslean.operators.vectors import verdict

    take = has_update & F.col("new_keyword").isNotNull() & ((F.col("new_cons") != 0) | (F.col("new_prog") != 0))
    level = F.col("new_cons") - F.col("new_prog")
    merged = (rows
              .withColumn("_take", take)
              .withColumn("sim_cons", F.when(F.col("_take"), F.col("new_cons")).otherwise(F.col("sim_cons")))
              .withColumn("sim_prog", F.when(F.col("_take"), F.col("new_prog")).otherwise(F.col("sim_prog")))
              .withColumn("bias_level", F.when(F.col("_take"), level).otherwise(F.col("bias_level")))
              .withColumn("vector_verdict", F.when(F.col("_take"), verdict(level, threshold))
                          .otherwise(F.col("vector_verdict")))
              .withColumn("detected_keyword", F.when(F.col("_take"), F.col("new_keyword"))
                          .otherwise(F.col("detected_keyword")))
              .withColumn("updated", F.col("_take")))
    return merged.drop("new_cons", "new_prog", "new_keyword", "_has", "_take")

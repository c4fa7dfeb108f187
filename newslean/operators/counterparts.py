"""Find for every article the most similar one of the opposing side on the same keyword.

The articles of a keyword's side are spread over cells, each around one of
them. An article looks for its counterpart only in the cells nearest to it, so
the work does not grow with the square of a popular keyword. A keyword with few
articles has a single cell, where the search is exhaustive.

Every task holds a bounded part: articles are dealt over several tasks before
they are assigned, and a large cell is searched block by block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslean.functions import vectors as V
from newslean.operators.common import broadcast_if_small, materialize

#: Articles in a cell on average, and the most cells for one side of a keyword.
CELL_ARTICLES, MOST_CELLS = 2_000, 4_096
#: Cells that an article searches.
PROBES = 12
#: Articles that one task assigns to cells, or compares with as many others, at a time.
BLOCK_ARTICLES = 20_000
#: Articles of a block whose similarities are held at once.
SLICE_ARTICLES = 250

_INDEX = ["keyword", "side"]


def _nearest_cells(vectors: np.ndarray, around: np.ndarray, probes: int) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the nearest row of ``around``, and the ``probes`` nearest ones in any order."""
    count = min(probes, len(around))
    nearest, several = np.zeros(len(vectors), np.int64), np.zeros((len(vectors), count), np.int64)
    for at in range(0, len(vectors), SLICE_ARTICLES):
        some = slice(at, at + SLICE_ARTICLES)
        near = vectors[some] @ around.T
        nearest[some] = near.argmax(1)
        several[some] = np.argpartition(-near, count - 1, axis=1)[:, :count]
    return nearest, several


def _assigned(rows: DataFrame, centers: DataFrame, probes: int) -> DataFrame:
    """Add the ``cell`` of each indexed article (``asks`` false), and the nearest ones of each that searches.

    Both tables hold ``keyword``, ``side`` and ``part``.
    """
    def assign(articles: pd.DataFrame, around: pd.DataFrame) -> pd.DataFrame:
        if not len(articles) or not len(around):
            return articles.assign(cells=[[0]] * len(articles))
        nearest, others = _nearest_cells(np.vstack(articles["vector"]), np.vstack(around.sort_values("id")["vector"]), probes)
        return articles.assign(cells=[several if asks else [one] for asks, one, several in zip(articles["asks"], nearest, others)])

    keys = [*_INDEX, "part"]
    found = rows.groupBy(*keys).cogroup(centers.groupBy(*keys)).applyInPandas(
        assign, "keyword string, side string, part int, asks boolean, id bigint, link string, vector array<float>, cells array<bigint>")
    # Python hands back each article once; it is repeated for its cells only here.
    return found.withColumn("cell", F.explode("cells")).drop("cells")


def _best(assigned: DataFrame) -> DataFrame:
    """The most similar article with another link in the cells that each article searches: (id, counterpart_id)."""
    keys = [*_INDEX, "cell"]
    sizes = materialize(assigned.groupBy(*keys).agg(F.count_if("asks").alias("asking"), F.count_if(~F.col("asks")).alias("members")).where("asking > 0 and members > 0"))
    blocks = {name: F.ceil(F.col(name) / BLOCK_ARTICLES).cast("int") for name in ("asking", "members")}
    rows = assigned.join(broadcast_if_small(sizes), keys)
    own = {name: F.pmod(F.xxhash64("id"), count).cast("int") for name, count in blocks.items()}
    every = {name: F.explode(F.sequence(F.lit(0), count - 1)) for name, count in blocks.items()}
    # Each block of searching articles meets each block of members once.
    rows = (rows.where("asks").withColumn("a", own["asking"]).withColumn("m", every["members"])
            .unionByName(rows.where("not asks").withColumn("m", own["members"]).withColumn("a", every["asking"])))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        asks = part["asks"].to_numpy()
        asking, members = part[asks], part[~asks]
        out = []
        if len(asking) and len(members):
            links, _ = pd.factorize(part["link"].where(part["link"] != ""))  # missing links get -1
            vectors, others = np.vstack(members["vector"]), links[~asks]
            for at in range(0, len(asking), SLICE_ARTICLES):
                some = slice(at, at + SLICE_ARTICLES)
                near = np.vstack(asking["vector"].iloc[some]) @ vectors.T
                link = links[asks][some]
                near[(link[:, None] == others) & (link[:, None] >= 0)] = -np.inf
                best = near.argmax(1)
                out.append(pd.DataFrame({"id": asking["id"].to_numpy()[some], "counterpart_id": members["id"].to_numpy()[best], "near": near.max(1)}))
        return pd.concat(out).query("near > -inf") if out else pd.DataFrame({"id": [], "counterpart_id": [], "near": []})

    found = rows.groupBy(*keys, "a", "m").applyInPandas(compare, "id bigint, counterpart_id bigint, near float")
    return found.groupBy("id").agg(F.max_by("counterpart_id", "near").alias("counterpart_id"))


def counterparts(articles: DataFrame, sides: tuple[str, str], cell_articles: int = CELL_ARTICLES, probes: int = PROBES) -> DataFrame:
    """The most similar article of the other side for each article: (id, keyword, side, counterpart_id, cosine).

    ``articles`` has ``id``, ``keyword``, ``side`` (one of ``sides``),
    ``link`` and ``vector``. A counterpart has exactly the same keyword and
    another link; null and empty links are never the same. Articles without a
    possible counterpart, and those with a missing or zero vector, are left
    out; no other is. ``cosine`` is exact for the pair returned, but now and
    then a slightly more similar article lies in a cell that was not searched.
    """
    length = V.norm(F.col("vector"))
    known = materialize(articles.where(F.col("side").isin(*sides) & F.col("keyword").isNotNull() & (length > 0))
                        .select("id", "keyword", "side", "link", F.transform("vector", lambda x: x / length).alias("unit")))
    groups = materialize(known.groupBy(*_INDEX).agg(F.count("*").alias("n")))
    other = F.when(F.col("side") == sides[0], sides[1]).otherwise(sides[0])
    small = known.select("keyword", "side", "id", "link", F.transform("unit", lambda x: x.cast("float")).alias("vector"))
    # Every article is listed on its own side and searches the other one, where that has articles.
    rows = small.withColumn("asks", F.lit(False)).unionByName(small.withColumns({"side": other, "asks": F.lit(True)}))
    rows = rows.join(broadcast_if_small(groups), _INDEX)

    cells = F.least(F.ceil(F.col("n") / cell_articles), F.lit(MOST_CELLS))
    asking = groups.select("keyword", other.alias("side"), F.col("n").alias("asking"))
    parts = F.ceil((F.col("n") + F.coalesce("asking", F.lit(0))) / BLOCK_ARTICLES).cast("int")
    dealt = materialize(groups.join(asking, _INDEX, "left").select(*_INDEX, parts.alias("parts")))
    centers = (small.join(broadcast_if_small(groups), _INDEX).where((cells > 1) & (F.pmod(F.xxhash64("id"), F.col("n")) < cells))
               .join(broadcast_if_small(dealt), _INDEX)
               .select(*(F.col(c).alias(c) for c in (*_INDEX, "id", "vector")), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
    rows = rows.join(broadcast_if_small(dealt), _INDEX).select(*_INDEX, F.pmod(F.xxhash64("id", F.lit("part")), "parts").cast("int").alias("part"), "asks", "id", "link", "vector")
    assigned = materialize(_assigned(rows, centers, probes))
    best = materialize(_best(assigned))

    # An article can meet nothing but its own link in the cells it searched; it then searches all of them.
    left = assigned.where("asks").join(best, "id", "left_anti").dropDuplicates(["id"])
    left = materialize(left)
    if not left.isEmpty():
        everything = assigned.where("not asks").join(broadcast_if_small(left.select(*_INDEX).distinct()), _INDEX, "left_semi")
        best = best.unionByName(_best(left.unionByName(everything).withColumn("cell", F.lit(0).cast("bigint"))))
    pairs = best.join(known.select("id", "keyword", "side", "unit"), "id").join(known.select(F.col("id").alias("counterpart_id"), F.col("unit").alias("found")), "counterpart_id")
    return pairs.select("id", "keyword", "side", "counterpart_id", V.dot(F.col("unit"), F.col("found")).alias("cosine"))

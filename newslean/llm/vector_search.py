"""Exact top-k search by inner product with score bounds.

Each vector component is a term. Within a block of candidates, the range of
a component bounds what it can add to a score. The terms with the widest
bounds are essential and are summed for every candidate; the others are
looked up only for candidates that can still reach the query's k-th best
score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslean.operators.common import materialize

#: Vectors of one candidate block and queries of one query block.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024
#: So many candidates of a block are scored in full first, for a first bound.
SEED_VECTORS = 256


def _packed(vectors: DataFrame, rows: int, scale: float) -> DataFrame:
    """Pack vectors (``id``, ``vector``) into blocks of integers; unusable vectors are left out."""
    def pack(batches):
        ids, parts = [], []

        def block(n):
            width = max(map(len, parts[:n]))
            matrix = np.zeros((n, width))
            for row, part in zip(matrix, parts):
                row[:len(part)] = part
            order = np.argsort(ids[:n], kind="stable")
            out = pa.RecordBatch.from_pydict({"ids": [np.array(ids[:n], np.int64)[order].tobytes()], "width": [width],
                                              "matrix": [matrix[order].tobytes()]}, pa.schema([("ids", pa.binary()), ("width", pa.int64()), ("matrix", pa.binary())]))
            del ids[:n], parts[:n]
            return out

        for batch in batches:
            for id, vector in zip(*(c.to_pylist() for c in batch.columns)):
                if id is None or vector is None or None in vector or not np.isfinite(vector := np.array(vector, np.float64)).all():
                    continue
                ids.append(id)
                parts.append(np.floor(scale * vector))
                if len(ids) == rows:
                    yield block(rows)
        if ids:
            yield block(len(ids))

    return vectors.mapInArrow(pack, "ids binary, width bigint, matrix binary")


def _best(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """For each query the rows of its k best candidates and their scores; ``ids`` ascend, ties go to the first."""
    high, low = vectors.max(0), vectors.min(0)
    most = np.maximum(queries * high, queries * low)
    least = np.minimum(queries * high, queries * low)
    exact = (np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, vectors.shape[1])) < 2 ** 53
    if not exact:  # beyond the whole numbers that floating point holds
        queries, vectors = (np.array([[int(x) for x in r] for r in m], dtype=object) for m in (queries, vectors))
    seed = queries @ vectors[:SEED_VECTORS].T
    seed = np.where(own[:, None] == ids[:SEED_VECTORS], -np.inf, seed.astype(float))
    bound = np.partition(seed, -k, 1)[:, -k] if seed.shape[1] >= k else np.full(len(queries), -np.inf)

    terms = np.argsort(-(most - least).sum(0), kind="stable")
    slack = np.cumsum((most - least)[:, terms[::-1]], 1)[:, ::-1]  # what the terms from here on can add
    needed = np.where(np.isfinite(bound), bound, 0) - least.sum(1)
    split = int(np.ceil((slack >= needed[:, None]).sum(1).mean())) if np.isfinite(bound).all() else len(terms)
    essential, others = terms[:split], terms[split:]
    partial = queries[:, essential] @ vectors[:, essential].T
    rest = most[:, others].sum(1)
    for row in range(len(queries)):
        margin = 0 if exact else abs(bound[row]) * 1e-9
        near = np.flatnonzero((partial[row] + rest[row] >= bound[row] - margin) & (ids != own[row])) if np.isfinite(bound[row]) else np.flatnonzero(ids != own[row])
        scores = partial[row, near]
        if len(others):
            scores = scores + vectors[np.ix_(near, others)] @ queries[row, others]
        if len(near) > 4 * k and exact:
            top = scores >= np.partition(scores, -k)[-k]
            near, scores = near[top], scores[top]
        order = np.argsort(-scores, kind="stable")[:k]
        yield near[order], scores[order]


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5, id: str = "vec_id", vector: str = "embedding", scale: float = 256.0,
                    block_vectors: int = BLOCK_VECTORS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query row.

    Components are turned into whole numbers, ``floor(scale * x)``, so scores
    are exact. Returns ``query_id``, ``rank`` (from 1), the id of the vector
    under its own name and ``score``; ties go to the smaller id, and fewer
    than ``k`` rows come back only where there are fewer candidates.

    A query is not compared with vectors of its own id. Rows without id, null
    vectors and vectors that hold a null, NaN or infinity take no part.
    Shorter vectors count as filled up with zeros. Rows that repeat a query
    are answered one by one.

    Queries and vectors are packed into blocks, and every pair of blocks is
    one unit of work, so neither side has to fit into a task or the driver.
    """
    def blocks(df: DataFrame, size: int) -> tuple[DataFrame, int]:
        rows = df.select(F.col(id).cast("bigint").alias("id"), F.col(vector).alias("vector"))
        n = max(1, -(-rows.count() // size))
        packed = materialize(_packed(rows.repartition(n, F.xxhash64("id")), size, scale)
                             .withColumn("block", F.monotonically_increasing_id()))
        return packed, packed.count()

    ours, _ = blocks(queries, block_queries)
    theirs, n = blocks(vectors, block_vectors)
    numbers = theirs.select("block").sort("block")
    theirs = theirs.join(F.broadcast(numbers.withColumn("lane", F.row_number().over(Window.orderBy("block")) - 1)), "block")
    pairs = (ours.select(F.col("block").alias("query_block"), F.struct("ids", "width", "matrix").alias("q"),
                         F.explode(F.sequence(F.lit(0), F.lit(max(0, n - 1)))).alias("lane"))
             .join(theirs.select("lane", F.struct("ids", "width", "matrix").alias("v")), "lane"))

    def search(batches):
        for batch in batches:
            for pair in batch.to_pylist():
                (own, a), (ids, b) = ((np.frombuffer(x["ids"], np.int64), np.frombuffer(x["matrix"]).reshape(-1, x["width"])) for x in (pair["q"], pair["v"]))
                width = max(a.shape[1], b.shape[1])
                a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
                found = list(_best(a, own, b, ids, k))
                counts = [len(r) for r, _ in found]
                rows = np.concatenate([r for r, _ in found])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(rows), pair["query_block"])), pa.array(np.repeat(np.arange(len(own)), counts)), pa.array(np.repeat(own, counts)),
                    pa.array(ids[rows]), pa.array([int(x) for _, s in found for x in s], pa.int64())], names=["query_block", "row", "query_id", "id", "score"])

    found = pairs.select("query_block", "q", "v").mapInArrow(search, "query_block bigint, row bigint, query_id bigint, id bigint, score bigint")
    best = Window.partitionBy("query_block", "row").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id), "score"))

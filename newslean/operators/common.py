"""Helpers shared by the operators: size-checked broadcasts and ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension table (lexicon, anchors, probe words) is broadcast only when it
# has at most this many rows and, where its row width is known, at most this
# many estimated bytes; beyond either the join falls back to a shuffle.
BROADCAST_ROW_LIMIT = 200_000
BROADCAST_BYTE_LIMIT = 64 << 20

# Lexicon-sized lists that are inlined into expressions (term arrays) are
# checked against this bound before they are gathered.
INLINE_LIST_LIMIT = 50_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, rows: int | None = None,
                       row_bytes: int | None = None) -> DataFrame:
    """Broadcast ``df`` when a count proves it small; else leave the join to AQE.

    The count is one cheap action on a dimension table; pass ``rows`` when
    the size is already known (a materialized table) to skip it, and
    ``row_bytes`` for wide rows (vectors) so the estimated bytes are bounded
    too.  Past a bound the planner keeps a shuffle join (and AQE may still
    convert it at run time from measured sizes).
    """
    n = rows if rows is not None else df.limit(limit + 1).count()
    small = n <= limit and (row_bytes is None or n * row_bytes <= BROADCAST_BYTE_LIMIT)
    return F.broadcast(df) if small else df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, cutting its lineage.

    For an expensive intermediate that several branches of one plan read
    (for instance parsed search items): it is computed once, and a lost
    executor re-reads it instead of recomputing it.
    """
    from newslean.session import work_root

    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_small(df: DataFrame) -> tuple[DataFrame, int]:
    """Write a derived table to the shared checkpoint folder and count it.

    Used for tables that several joins of one plan read (anchors,
    vocabularies, a run's candidate links) or whose generated values must not
    change on recomputation: their lineage runs once, the size check reads
    the written rows, and a lost executor does not recompute them.
    """
    from newslean.session import work_root

    work_root(df.sparkSession)
    fixed = df.checkpoint(eager=True)
    return fixed, fixed.count()


class TooLargeToInline(ValueError):
    """A list meant to be inlined into an expression is over the bound."""


def gather_bounded(df: DataFrame, limit: int = INLINE_LIST_LIMIT) -> list:
    """Collect a small dimension table after proving its size bound."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLargeToInline(f"more than {limit} rows; use the join form instead")
    return rows


def scalar(df: DataFrame, default=None):
    """First column of the first row of a one-row aggregate."""
    row = df.first()
    return default if row is None or row[0] is None else row[0]


def with_ordinals(df: DataFrame, order: list, out: str = "ordinal", start: int = 1, written: bool = False) -> DataFrame:
    """Add ``out``: dense ordinals ``start, start + 1, ...`` in ``order``.

    The rows are range-partitioned and sorted by ``order`` and checkpointed to
    the shared folder, so every partition holds a contiguous, fixed slice of
    the order.  Only one count per partition reaches the driver; each row's
    ordinal is its partition's offset plus its place in the partition, so no
    single task sees all rows and a retried task gets the same numbers.
    ``order`` must be a total order (end it with a unique key); an empty
    ``order`` numbers the rows in their current partition order.  With
    ``written``, ``df`` is a projection or filter of a checkpoint: its rows are
    numbered where they lie, without a sort or another copy, and ``order``
    must be empty.
    """
    from newslean.session import work_root

    if written and order:
        raise ValueError("written rows are numbered where they lie, in no other order")
    work_root(df.sparkSession)
    fixed = df if written else (df.orderBy(*order) if order else df).checkpoint(eager=True)
    counts = fixed.groupBy(F.spark_partition_id().alias("p")).count().collect()
    sizes = {r["p"]: r["count"] for r in counts}
    offsets, acc = [], 0
    for p in range(fixed.rdd.getNumPartitions()):
        offsets.append(acc)
        acc += sizes.get(p, 0)
    if not offsets:
        return fixed.withColumn(out, F.lit(None).cast("bigint"))
    # Partition ids and places are taken on the written rows before any join,
    # then each partition's offset (one small row per partition) is
    # broadcast-joined in.
    pid = F.spark_partition_id()
    placed = (fixed.withColumn("_pid", pid)
              .withColumn("_within", F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)))
    table = df.sparkSession.createDataFrame(list(enumerate(offsets)), "_pid int, _offset bigint")
    joined = placed.join(broadcast_if_small(table, rows=len(offsets)), "_pid")
    return (joined.withColumn(out, F.lit(start).cast("bigint") + F.col("_offset") + F.col("_within"))
            .drop("_pid", "_within", "_offset"))

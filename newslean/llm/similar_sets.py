"""Exact Jaccard join of documents on their word shingles.

A document's shingles are kept in hash order. Two sets whose similarity
reaches the threshold differ in few shingles, so if that order is cut into
more blocks than they can differ in, at least one block is the same in both.
The blocks form an index whose lists are kept by position and set size: a
document reads only the lists of its own blocks and skips all others.

Documents that share a list take over the answers of a similar one that is
already known: each is compared with one document of each of its lists, and
only documents that this leaves in different groups are compared with each
other. Similar documents share many lists but few such first documents, so
they meet once under each of those instead of once in every list.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslean.llm.components import components
from newslean.llm.tables import stored
from newslean.llm.words import SPACED_WORDS, mixed, runs, small_batches, word_spans
from newslean.operators.common import broadcast_if_small, materialize

#: Bits of the sketch that is kept beside every entry of a list.
SMALL_BITS = 256
#: One in so many documents is read to find the lists that are too long for one task; each of these is split into so many parts.
SAMPLED, LIST_PARTS = 128, 256
#: Orders of its shingles in which a set is cut before single shingles are listed.
CUTS = 6
#: Families of more documents are cut into parts of about so many, and each pair of parts is compared by itself.
PART_DOCUMENTS = 4096
#: So many of the families that a document is in are kept beside it, so that a pair which shares several is taken from one.
FAMILIES_KEPT = 16
#: Document ids up to this number are broadcast as 8-byte keys.
BROADCAST_IDS = 1_000_000


class Blocks:
    """How sets of each size are cut into blocks for a similarity of ``percent``."""

    def __init__(self, percent: int):
        self.percent, self.limits = percent, [1]
        while self.limits[-1] < 1 << 40:
            self.limits.append(100 * self.limits[-1] // percent + 1)

    @cache
    def scheme(self, c: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Inner borders of the blocks, a code for each block, and how many small blocks a set leaves out."""
        both = 2 * (self.limits[c + 1] - 1)
        apart = (100 - self.percent) * both // (100 + self.percent)  # shingles in which sets of so many or fewer can differ
        spare = (apart + 1) // 10
        blocks = apart + 1 + 2 * spare
        borders = np.array([(k << 64) // blocks for k in range(1, blocks)], dtype=np.uint64)
        return borders, mixed((np.arange(blocks, dtype=np.uint64) << np.uint64(8)) + np.uint64(c + 1)), spare

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """The index lists of one set.

        A set of size class c is listed as a larger set of c and as a smaller
        one of c + 1. The smallest blocks, which many sets share by chance,
        are left out; enough further blocks are the same to make up for them.

        An empty block is never listed. Sets with more empty blocks than they
        leave out are cut again in another order of the shingles, until one
        cut fills enough blocks. Similar sets meet in the first cut that
        suits one of them. If none does, single shingles are listed: of those
        that come first, one is the same in both sets.
        """
        c = int(np.searchsorted(self.limits, len(shingles), "right")) - 1
        out = []
        for scheme in (c, c + 1):
            borders, codes, spare = self.scheme(scheme)
            for cut in range(CUTS):
                own = shingles if not cut else np.sort(mixed(shingles + np.uint64(cut)))
                sums = np.concatenate(([np.uint64(0)], np.cumsum(mixed(own))))
                at = np.concatenate(([0], np.searchsorted(own, borders), [len(own)]))
                sizes = np.diff(at)
                order = np.argsort(sizes, kind="stable")[spare:]
                out.append(mixed(sums[at[1:]] - sums[at[:-1]] + codes + np.uint64(cut))[order[sizes[order] > 0]])
                if sizes[order[0]]:
                    break
            else:
                out.append(mixed(shingles[:len(codes) - 2 * spare] + codes[0] + np.uint64(CUTS)))
        return np.concatenate(out)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *parts])))


def _shingle_sets(texts: pa.Array, words: int):
    """Each text's distinct shingles as sorted hashes."""
    hashes, first, _, _ = word_spans(texts, SPACED_WORDS)
    all_runs = runs(hashes, words)
    for start, stop in zip(first[:-1].tolist(), first[1:].tolist()):
        own = all_runs[start:stop - words + 1] if stop - start >= words else runs(hashes[start:stop], max(1, stop - start))
        yield np.unique(own)


def _parities(shingles: np.ndarray, bits: int) -> np.ndarray:
    """One bit per bucket: whether it holds an odd number of shingles.

    A shingle that only one of two sets has turns one bit, so the sets differ
    in at least as many shingles as their sketches do in bits.
    """
    buckets = (shingles & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(buckets, minlength=bits) & 1, bitorder="little").view(np.int64)


def _common_enough(apart: Column, percent: int) -> Column:
    """Whether two sets that are at least so far apart can be linked: with d shingles apart, they share (n - d) / 2 of n."""
    both = F.col("l.n") + F.col("r.n")
    return ((100 * F.least("l.n", "r.n") >= percent * F.greatest("l.n", "r.n"))
            & ((100 + percent) * (both - apart) >= 2 * percent * both))


def _may_link_by_small(percent: int) -> Column:
    """A first test of rows ``l`` and ``r`` by their sizes and small sketches."""
    return _common_enough(sum(F.bit_count(F.col("l.small")[i].bitwiseXOR(F.col("r.small")[i])) for i in range(SMALL_BITS // 64)), percent)


def _may_link(percent: int) -> Column:
    """Whether two rows ``l`` and ``r`` can be linked, by their sizes and sketches.

    Sets of similar size have sketches of equal length or of twice the
    length; the longer one is folded, which leaves the parities of fewer
    buckets.
    """
    sketch = lambda side, other: F.when(F.size(f"{side}.sketch") > F.size(f"{other}.sketch"), F.col(f"{side}.folded")).otherwise(F.col(f"{side}.sketch"))
    apart = F.aggregate(F.zip_with(sketch("l", "r"), sketch("r", "l"), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda a, b: a + b)
    return _common_enough(apart, percent)


def _possible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that the full sketches do not rule out."""
    return (pairs.join(sketches.alias("l"), F.col("a") == F.col("l.id")).join(sketches.alias("r"), F.col("b") == F.col("r.id"))
            .where(_may_link(percent)).select("a", "b").distinct())


def _outlined(docs: DataFrame, id: str, text: str, words: int) -> DataFrame:
    """Per document: the size of its set, a 128-bit sum that equal sets share, and two sketches."""
    def outline(batches):
        for batch in small_batches(batches, 1):
            sets = list(_shingle_sets(batch.column(1), words))
            sums = ([mixed(s).sum(dtype=np.uint64) for s in sets], [mixed(s ^ np.uint64(len(s))).sum(dtype=np.uint64) for s in sets])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()), *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in sums),
                _lists([_parities(s, 64 << max(0, (len(s) - 1).bit_length() - 6)) for s in sets]),  # about a bit per shingle
                _lists([_parities(s, SMALL_BITS) for s in sets])], names=["id", "n", "high", "low", "sketch", "small"])

    return docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text")).mapInArrow(
        outline, "id bigint, n bigint, high bigint, low bigint, sketch array<bigint>, small array<bigint>")


def _listed(docs: DataFrame, id: str, text: str, words: int, percent: int) -> DataFrame:
    """Per document the keys of the index lists that hold it."""
    def index(batches):
        blocks = Blocks(percent)
        for batch in small_batches(batches, 1):
            keys = [blocks.keys(s).view(np.int64) if len(s) else np.zeros(0, np.int64) for s in _shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(keys)], names=["id", "keys"])

    return docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text")).mapInArrow(index, "id bigint, keys array<bigint>")


def _sets(docs: DataFrame, id: str, text: str, words: int) -> DataFrame:
    def read(batches):
        for batch in small_batches(batches, 1):
            sets = _lists([s.view(np.int64) for s in _shingle_sets(batch.column(1), words)])
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], names=["id", "shingles"])

    return docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text")).mapInArrow(
        read, "id bigint, shingles array<bigint>")


def _linked(pairs: DataFrame, docs: DataFrame, id: str, text: str, words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough, counted exactly on the sets of these documents alone."""
    pairs = materialize(pairs)
    wanted = pairs.select(F.col("a").alias(id)).union(pairs.select("b")).distinct()
    sets = stored(_sets(docs.join(broadcast_if_small(materialize(wanted), BROADCAST_IDS), id, "left_semi"), id, text, words), "shingle-sets")
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    other = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y")).cast("bigint")
    return (pairs.join(one, "a").join(other, "b")
            .where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b"))


def _long_lists(lists: DataFrame, rows: int) -> DataFrame:
    """The lists (``key``) that hold a notable share of all documents, each with one ``member``.

    They are found in the lists of a sample of all ``rows`` documents. That
    decides only how many tasks share a list and which of its documents the
    others are compared with first.
    """
    return materialize(lists.groupBy("key").agg(F.min("id").alias("member"), F.count("*").alias("n")).where(F.col("n") >= max(8, rows // SAMPLED // 1000)).drop("n"))


def _families(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents (id, group) that may be similar though they are in different groups, by the first document (least) of a list they share."""
    # Lists with several groups are few, so the groups are summed up before the rows are shuffled.
    grouped = (lists.join(broadcast_if_small(groups, BROADCAST_IDS), lists["id"] == groups["node"], "left")
               .select("key", "least", "id", F.coalesce("component", "id").alias("group")))
    several = materialize(grouped.groupBy("key").agg(F.min("group").alias("from"), F.max("group").alias("to")).where("from < to").select("key"))
    return materialize(grouped.join(broadcast_if_small(several, BROADCAST_IDS), "key").select("least", "id", "group").distinct())


def _pairs_within(families: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of each family that are in different groups and that no sketch rules out."""
    large = materialize(families.groupBy("least").agg(F.ceil(F.count("*") / PART_DOCUMENTS).alias("parts")).where("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    kept = families.groupBy("id").agg(F.slice(F.sort_array(F.collect_set("least")), 1, FAMILIES_KEPT).alias("in"))
    rows = stored(families.join(broadcast_if_small(large, BROADCAST_IDS), "least", "left").withColumn("part", F.pmod(F.xxhash64("id"), parts))
                  .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts").join(sketches, "id").join(kept, "id"), "families")
    earlier = F.coalesce(F.array_min(F.array_intersect("l.in", "r.in")) < F.col("l.least"), F.lit(False))
    return (rows.alias("l").join(rows.alias("r"), (F.col("l.least") == F.col("r.least")) & (F.col("l.part") == F.col("r.other")) & (F.col("l.other") == F.col("r.part"))
                                 & (F.col("l.id") < F.col("r.id")) & (F.col("l.group") != F.col("r.group")) & _may_link_by_small(percent) & _may_link(percent) & ~earlier)
            .select(F.col("l.id").alias("a"), F.col("r.id").alias("b")).distinct())


def similar_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by shingle similarity.

    Returns one row per row of ``docs``: ``id`` under its own name,
    ``n_shingles`` and ``component_id``, the smallest id of the group.

    Two documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``percent`` / 100. Words are cut at
    ASCII white space and compared without regard to the case of A-Z. A text
    with fewer words is one shingle. Null texts and texts without words have
    no shingles and are linked with nothing. Rows that repeat an id count as
    one document that has each of their texts. Rows without an id keep a null
    component.

    Equal sets are merged first, by a 128-bit sum of their shingles, so
    copies never meet in a list. Every other link rests on an exact count.
    """
    index = stored(_outlined(docs, id, text, words), "shingle-outlines")
    copies = materialize(index.where("n > 0 and id is not null").groupBy("high", "low").agg(
        F.min("id").alias("first"), F.count("*").alias("rows")).where("rows > 1").drop("rows"))
    copies = broadcast_if_small(copies, BROADCAST_IDS)
    known = index.where("n > 0 and id is not null").join(copies, ["high", "low"], "left")

    repeats = known.groupBy("id").agg(F.every(F.coalesce(F.col("first") < F.col("id"), F.lit(False))).alias("only")).where("only").select("id")
    repeats = broadcast_if_small(materialize(repeats), BROADCAST_IDS)
    # The keys are made from the texts again rather than stored: they are larger than the texts.
    lists, sampled = (_listed(some, id, text, words, percent).where("id is not null").join(repeats, "id", "left_anti").select("id", F.explode("keys").alias("key"))
                      for some in (docs, docs.where(F.pmod(F.xxhash64(id), F.lit(SAMPLED)) == 0)))
    long = broadcast_if_small(_long_lists(sampled, index.count()), BROADCAST_IDS)
    own = Window.partitionBy("key", F.when(F.col("member").isNotNull(), F.pmod(F.xxhash64("id"), F.lit(LIST_PARTS))))
    lists = stored(lists.join(long, "key", "left").withColumns({"least": F.coalesce("member", F.min("id").over(own)), "most": F.max("id").over(own)})
                   .where("member is not null or least < most").select("key", "id", "least"), "shingle-lists")
    wanted = materialize(lists.select("id").distinct())
    half = F.size("sketch") / 2
    sketches = stored(index.join(broadcast_if_small(wanted, BROADCAST_IDS), "id", "left_semi").select("id", "n", "small", "sketch", F.when(half >= 1, F.zip_with(
        F.slice("sketch", 1, half.cast("int")), F.slice("sketch", half.cast("int") + 1, half.cast("int")), lambda x, y: x.bitwiseXOR(y))).alias("folded")), "shingle-sketches")
    small = sketches.select("id", "n", "small")

    # A document has few different first documents in all its lists, and most copies are similar to one of them.
    first = (lists.where("least != id").select(F.col("least").alias("a"), F.col("id").alias("b")).distinct()
             .join(small.alias("l"), F.col("a") == F.col("l.id")).join(small.alias("r"), F.col("b") == F.col("r.id"))
             .where(_may_link_by_small(percent)).select("a", "b"))
    links = materialize(_linked(_possible(first, sketches, percent), docs, id, text, words, percent))
    rest = _pairs_within(_families(lists, components(links)), sketches, percent)
    alike = known.where("first < id").select(F.col("first").alias("a"), F.col("id").alias("b"))
    group = components(links.union(_linked(rest, docs, id, text, words, percent)).union(alike))
    return (index.select("id", "n").join(broadcast_if_small(group, BROADCAST_IDS), index["id"] == group["node"], "left")
            .select(F.col("id").alias(id), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))


def one_per_group(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Keep of each group of similar documents the one with the smallest id, with its columns unchanged.

    Rows without an id are kept. Of rows that repeat a kept id all are kept
    unless they are equal in every column.
    """
    groups = similar_groups(docs, id, text, words, percent)
    gone = materialize(groups.where(f"component_id < `{id}`").select(id).distinct())
    return docs.join(broadcast_if_small(gone, BROADCAST_IDS), id, "left_anti").select(*docs.columns)

"""A content-addressed manifest of a dataset, and proofs that rows belong to it.

Every row has a digest. Per group, runs of neighbouring digests are hashed
into one until a single digest is left, and those of all groups are hashed in
the same way into the root. Each digest is stored with the digests it was made
of. A request for a row descends from the root by the digits of the row's
place and collects the digests it passes by; read backwards, they prove that
the row lies under the root.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslean.llm.ordering import with_running_sums
from newslean.llm.tables import stored
from newslean.operators.common import broadcast_if_small, materialize, scalar

BROADCAST_GROUPS = 100_000

_STEPS = "array<struct<digit: int, others: array<string>>>"


def row_digest(*columns: str | Column) -> Column:
    """The sha256 of several values, each with its length in bytes; a null is told from an empty text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def joined_digest(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


class Shape(NamedTuple):
    """Digests hashed into one, and levels stored in one block, which a descent reads at once instead of joining once a level."""

    fan: int = 2
    levels: int = 8

    @property
    def width(self) -> int:
        """The lowest digests of a full block."""
        return self.fan ** self.levels


def _levels(rows: int, block: int, shape: Shape) -> int:
    """Levels between a block's root and its lowest digests, in a tree over so many rows."""
    height = 0
    while shape.fan ** height < rows:
        height += 1
    return min(shape.levels, max(0, height - block * shape.levels))


def _hashed(row: dict, block: int, shape: Shape) -> tuple[str, dict[str, list[str]]]:
    """The root of a block, and for each digest in it the run that it was made of."""
    digests, records = [n["digest"] for n in row["nodes"]], {}
    for _ in range(_levels(row["rows"], block, shape)):
        runs = [digests[i:i + shape.fan] for i in range(0, len(digests), shape.fan)]
        digests = [joined_digest(run) for run in runs]
        records.update(zip(digests, runs))
    return digests[0], records


def _rows(batches):
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1)


def _blocks(nodes: DataFrame, shape: Shape) -> list[DataFrame]:
    """Hash the ``nodes`` (tree, place, rows of the tree, digest) of every tree up to its root, a block of levels at a time.

    The last table has a single block per tree.
    """
    most, width, out = nodes.agg(F.max("rows")).first()[0] or 0, shape.width, []
    records = pa.map_(pa.string(), pa.list_(pa.string()))
    while True:
        def hashed(batches, block=len(out)):
            for part in _rows(batches):
                digest, found = _hashed(part.to_pylist()[0], block, shape)
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array([digest]), pa.array([list(found.items())], records)],
                                                 names=["tree", "place", "rows", "digest", "records"])

        runs = (nodes.groupBy("tree", F.floor(F.col("place") / width).alias("place"))
                .agg(F.max("rows").alias("rows"), F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("nodes")))
        out.append(stored(runs.mapInArrow(hashed, "tree bigint, place bigint, rows bigint, digest string, records map<string, array<string>>"), "manifest"))
        if most <= width ** len(out):
            return out
        nodes = out[-1].drop("records")


def _followed(row: dict, block: int, shape: Shape) -> tuple[list[str], list[list[tuple[int, list[str]]]]]:
    """The digest at each wanted place of a block, and the steps from there up to the root of all."""
    records, levels = dict(row["records"]), range(_levels(row["rows"], block, shape))
    above = [(s["digit"], s["others"]) for s in row["steps"]]
    found, paths = [], []
    for place in row["places"]:
        digest, path = row["digest"], []
        for level in reversed(levels):
            run, digit = records[digest], place // shape.fan ** level % shape.fan
            path.append((digit, run[:digit] + run[digit + 1:]))
            digest = run[digit]
        found.append(digest)
        paths.append(path[::-1] + above)
    return found, paths


def _steps(paths: list[list[tuple[int, list[str]]]]) -> pa.Array:
    flat = [step for path in paths for step in path]
    ends = lambda parts: pa.array([0, *accumulate(map(len, parts))], pa.int32())
    others = pa.ListArray.from_arrays(ends([o for _, o in flat]), pa.array([x for _, o in flat for x in o], pa.string()))
    return pa.ListArray.from_arrays(ends(paths), pa.StructArray.from_arrays([pa.array([d for d, _ in flat], pa.int32()), others], names=["digit", "others"]))


def _descend(roots: DataFrame, blocks: list[DataFrame], asked: DataFrame, shape: Shape) -> DataFrame:
    """Follow each asked place (tree, place, row) from the root of its tree, a block of levels at a time.

    ``roots`` holds each tree's digest and the steps above it. Returns
    ``tree``, ``place``, ``row``, ``digest`` and ``steps``: from that digest up
    to the root, its place in each run and the run's other digests.
    """
    width = shape.width
    at = roots.select("tree", F.lit(0).cast("bigint").alias("place"), "digest", "steps")
    for block in reversed(range(len(blocks))):
        # Further up, one request per block is enough for all rows asked for below it.
        wanted = asked if not block else asked.select("tree", F.floor(F.col("place") / width ** block).alias("place"), F.lit(0).alias("row")).distinct()
        requests = wanted.groupBy("tree", F.floor(F.col("place") / width).alias("place")).agg(F.collect_list(F.struct("place", "row")).alias("wanted"))
        rows = (requests.join(at, ["tree", "place"]).join(blocks[block], ["tree", "place", "digest"])
                .select("tree", "digest", "rows", "records", "steps", F.col("wanted.place").alias("places"), F.col("wanted.row").alias("row")))

        def follow(batches, block=block):
            for part in _rows(batches):
                found, paths = _followed(part.drop_columns(["row"]).to_pylist()[0], block, shape)
                trees = pa.array([part.column("tree")[0].as_py()] * len(found), pa.int64())
                yield pa.RecordBatch.from_arrays([trees, part.column("places").flatten(), part.column("row").flatten(), pa.array(found, pa.string()), _steps(paths)],
                                                 names=["tree", "place", "row", "digest", "steps"])

        at = rows.mapInArrow(follow, wanted.select("tree", "place", "row", F.lit(None).cast("string").alias("digest"), F.lit(None).cast(_STEPS).alias("steps")).schema)
    return at


@dataclass
class Manifest:
    """The stored digests of a dataset: its rows with their places, the trees of its groups and the tree over these."""

    rows: DataFrame
    trees: list[DataFrame]
    top: list[DataFrame]
    shape: Shape

    def proofs(self, where: Column | str = "true") -> DataFrame:
        """Descend to all rows that meet a condition on their own columns.

        Returns these columns with ``found`` (the digest at the row's place),
        ``steps`` (what :func:`folded` needs to get from there to the root),
        ``subroot`` (the group's digest) and ``root``. Columns of the dataset
        with these names are replaced.
        """
        asked = self.rows.select("row.*", F.struct("tree", "place", "row").alias("_asked")).where(where).select("_asked.*")
        none = F.array().cast(_STEPS)
        roots = self.top[-1].select("tree", "digest", none.alias("steps"))
        groups = asked.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"), F.lit(0).alias("row")).distinct()
        groups = materialize(_descend(roots, self.top, groups, self.shape).select(F.col("place").alias("tree"), "digest", "steps"))
        root = scalar(self.top[-1].select("digest"))
        found = _descend(groups, self.trees, asked, self.shape).join(broadcast_if_small(groups.select("tree", F.col("digest").alias("subroot")), BROADCAST_GROUPS), "tree")
        kept = [F.col("row")[c].alias(c) for c in self.rows.select("row.*").columns if c not in ("found", "steps", "subroot", "root")]
        return found.select(*kept, F.col("digest").alias("found"), "steps", "subroot", F.lit(root).alias("root"))


def folded(digest: Column, steps: Column) -> Column:
    """The root that a row's digest leads to along its steps; the true root only if the digest is the stored one."""
    def up(below: Column, step: Column) -> Column:
        left = F.slice(step["others"], F.lit(1), step["digit"])
        right = F.slice(step["others"], step["digit"] + 1, F.size(step["others"]))
        return F.sha2(F.concat(F.array_join(left, ""), below, F.array_join(right, "")), 256)

    return F.aggregate(steps, digest, up)


def build_manifest(docs: DataFrame, digest: str, group: str, order: str, shape: Shape = Shape()) -> Manifest:
    """Hash the rows' digests (column ``digest``) into a tree per ``group`` and these into one root.

    Rows of a group are ordered by ``order``, repeated values by their digest;
    groups by their name, a null group first. Runs of ``shape.fan`` digests are
    hashed into one while there are several; the last run may be shorter, even
    a single digest, which is then hashed alone. A group of one row is that
    row's digest. All records are written to the shared folder. No rows give a
    manifest without a root, whose proofs are empty.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(group).alias("group"), F.col(order).alias("order"),
                       F.col(digest).alias("digest"), F.lit(1).cast("bigint").alias("one"))
    placed = with_running_sums(rows, ["group", "order", "digest"], {"before": "one"})
    groups = placed.groupBy("group").agg(F.count("*").alias("rows"), F.min("before").alias("start"), F.lit(1).cast("bigint").alias("one"))
    groups = materialize(with_running_sums(groups, ["group"], {"tree": "one"}).select(F.col("group").alias("name"), "rows", "start", "tree"))
    rows = (placed.join(broadcast_if_small(groups, BROADCAST_GROUPS), F.col("group").eqNullSafe(F.col("name")))
            .select("tree", (F.col("before") - F.col("start")).alias("place"), "rows", "digest", "row"))
    trees = _blocks(rows.drop("row"), shape)
    subroots = trees[-1].select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"), F.lit(groups.count()).cast("bigint").alias("rows"), "digest")
    return Manifest(rows.select("tree", "place", "row"), trees, _blocks(subroots, shape), shape)

"""Lay out documents along a Hilbert curve and cut it into shards.

Several properties of a document are cut into steps of equal frequency and
combined to its place on the curve. Neighbours on the curve are alike in all
of them, so each shard covers a small range of every property and a reader
that filters on any of them can skip most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslean.llm.ordering import with_running_sums

SHARDS = 8
#: Each property is cut into 2 to this power steps.
STEP_BITS = 6
#: Equal texts stay in one shard if they make up at most this part of it.
WHOLE_GROUP = 0.05


def text_properties(text: str = "text", lang: str = "lang") -> list[Column]:
    """Language, length and number of lines, as numbers; equal texts of a language have equal properties."""
    size = F.coalesce(F.octet_length(text), F.lit(0))
    lines = size - F.coalesce(F.octet_length(F.replace(F.col(text), F.lit("\n"), F.lit(""))), F.lit(0))
    return [name_place(lang), size, lines]


def name_place(name: str) -> Column:
    """A number that orders names by their first six bytes; 0 for null."""
    start = F.rpad(F.hex(F.substring(F.encode(F.coalesce(F.col(name).cast("string"), F.lit("")), "utf-8"), 1, 6)), 12, "0")
    return F.conv(start, 16, 10).cast("double")


def hilbert_index(steps: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of steps, by Skilling's bit transform."""
    x = steps.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        mask = (1 << level) - 1
        for i in range(n):
            high = (x[i] >> level & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[i]) & mask)
            x[0] ^= np.where(high, mask, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            place = place << 1 | x[i] >> level & 1
    return place


def property_steps(df: DataFrame, properties: list[Column], bits: int = STEP_BITS) -> list[np.ndarray]:
    """The borders that cut each property into steps of nearly equal frequency over all rows."""
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    row = df.agg(*(F.percentile_approx(p.cast("double"), shares, 10_000).alias(f"p{i}") for i, p in enumerate(properties))).first()
    return [np.array(sorted(set(row[i] or []))) for i in range(len(properties))]


def curve_place(properties: list[Column], steps: list[np.ndarray], bits: int = STEP_BITS) -> Column:
    """The place of each row on the Hilbert curve; null properties take the lowest step.

    Only the properties go through Python, not the texts.
    """
    @F.pandas_udf("bigint")
    def place(*columns: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack([np.searchsorted(s, c.to_numpy(), "right") for s, c in zip(steps, columns)], 1), bits))

    return place(*(F.coalesce(p.cast("double"), F.lit(float("-inf"))) for p in properties))


def _placed(docs: DataFrame, curve: Column, shards: int, id: str, text: str, whole_group: float) -> DataFrame:
    """Every row's order, size, shard and place."""
    keyed = docs.select(F.col(id).alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
                        F.crc32(F.encode(F.coalesce(text, F.lit("")), "utf-8")).alias("text_crc32"), F.xxhash64(text).alias("same"), curve.alias("curve"))
    rows = with_running_sums(keyed.withColumn("one", F.lit(1)), ["curve", "same", "id"], {"before": "size", "place": "one"})
    total = rows.agg(F.sum("size")).first()[0] or 0
    cuts = [total * i / shards for i in range(1, shards)]
    crossed = F.lit(False)
    for cut in cuts:
        crossed = crossed | ((F.col("before") < cut) & (F.col("before") + F.col("size") >= cut))
    at = rows.where(crossed).select("curve", "same").distinct()  # at most one row per cut
    groups = (rows.join(F.broadcast(at), ["curve", "same"]).groupBy("curve", "same")
              .agg(F.min("before").alias("start"), F.max(F.col("before") + F.col("size")).alias("end")).collect())
    shard = F.lit(0)
    for cut in cuts:
        group = next((g for g in groups if g["start"] < cut <= g["end"]), None)
        if group and group["end"] - group["start"] <= whole_group * total / shards:
            cut = min(group["start"], group["end"], key=lambda x: abs(x - cut))
        shard = shard + F.when(F.col("before") >= cut, 1).otherwise(0)
    return rows.withColumn("shard", shard)


def shard_rows(docs: DataFrame, shards: int = SHARDS, id: str = "doc_id", text: str = "text", properties: list[Column] | None = None,
               whole_group: float = WHOLE_GROUP) -> DataFrame:
    """Assign every document to one of ``shards`` shards of nearly equal size.

    Returns the id, ``size`` (UTF-8 bytes and 1), ``text_crc32``, ``curve``,
    ``shard`` and ``slot``, the row's place in its shard from 0.

    Rows are sorted by curve, text and id, and the order is cut where the
    running size passes each shard's share. A cut does not part equal texts
    unless they make up more than ``whole_group`` of a shard. Null texts
    count as empty. Repeated rows are neighbours. An empty table gives no
    rows; with few rows some shards stay empty.
    """
    properties = text_properties(text) if properties is None else properties
    placed = _placed(docs, curve_place(properties, property_steps(docs, properties)), shards, id, text, whole_group)
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return (placed.join(F.broadcast(first), "shard")
            .select(F.col("id").alias(id), "size", "text_crc32", "curve", "shard", (F.col("place") - F.col("first")).alias("slot")))


def sharded(docs: DataFrame, shards: int = SHARDS, id: str = "doc_id", text: str = "text", properties: list[Column] | None = None,
            whole_group: float = WHOLE_GROUP) -> DataFrame:
    """The documents in curve order with their ``curve`` and ``shard``, as ``shard_rows`` assigns them.

    The borders between shards are found on narrow rows. Then the texts are
    moved once, in ranges of the order, so each file that is written holds
    one run of the curve. Columns of these two names are replaced.
    """
    properties = text_properties(text) if properties is None else properties
    curve = curve_place(properties, property_steps(docs, properties))
    order = F.struct(F.col("curve"), F.xxhash64(text).alias("same"), F.col(id).alias("id"))
    borders = (_placed(docs, curve, shards, id, text, whole_group).groupBy("shard").agg(F.min(F.struct("curve", "same", "id")).alias("first"))
               .where("shard > 0"))  # one row per shard
    kind = borders.schema["first"].dataType
    shard = F.lit(0)
    for row in borders.collect():
        first = F.struct(*(F.lit(row["first"][f.name]).cast(f.dataType).alias(f.name) for f in kind))
        shard = F.greatest(shard, F.when(F.col("_order") >= first, row["shard"]).otherwise(0))
    return (docs.withColumn("curve", curve).withColumn("_order", order).withColumn("shard", shard)
            .repartitionByRange("_order").sortWithinPartitions("_order").drop("_order"))

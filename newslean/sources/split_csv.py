"""Read one large quoted CSV file with many tasks.

A quoted field may hold line breaks, so a task that starts in the middle of a
file cannot tell by looking whether its first line starts a record. The number
of quotes before it tells: odd means that a field is still open. One pass
counts the quotes of every block of the file, and the next cuts each block
into records where it is read. Only records that cross the border of a block
are sent between tasks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslean.operators.common import BROADCAST_ROW_LIMIT, broadcast_if_small, materialize_small

BLOCK = ["file", "block"]
# A record as cut from a block: all of it, its start, or what goes on from an earlier block.
WHOLE, START, REST = 0, 1, 2


def read_records(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """The records of CSV files as texts (``record``), without each file's header and empty lines.

    Quotes must stand only around fields, doubled inside them. A field that
    is never closed makes the rest of its file one record. The encoding must
    keep line feeds and quotes as single bytes.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        (F.col("value") if encoding.upper() in ("UTF-8", "UTF8") else F.decode(F.col("value").cast("binary"), encoding)).alias("line"))
    quotes = lines.groupBy(*BLOCK).agg(F.sum(F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))).alias("quotes"))
    so_far = Window.partitionBy("file").orderBy("block")
    open_after = F.sum("quotes").over(so_far) % 2 == 1
    borders = quotes.select(*BLOCK, open_after.alias("open_after")).withColumn("open", F.lag("open_after", 1, False).over(so_far))
    borders, n = materialize_small(borders.where("open or open_after"))

    known = lines.join(broadcast_if_small(borders.select(*BLOCK, "open"), rows=n), BLOCK, "left")
    if n > BROADCAST_ROW_LIMIT:  # the join has moved the lines
        known = known.repartition(*BLOCK).sortWithinPartitions(*BLOCK, "place")
    cut = known.select(*BLOCK, F.coalesce("open", F.lit(False)).alias("open"), "line").mapInPandas(
        _cut_blocks, "file string, block long, part int, record string")
    whole = cut.where(F.col("part") == WHOLE).select("record")
    if n == 0:
        return whole
    parts = cut.where(F.col("part") != WHOLE)
    # Within a block, what goes on from before comes ahead of what starts there.
    started = F.count_if(F.col("part") == START).over(Window.partitionBy("file").orderBy("block", F.desc("part")))
    joined = parts.withColumn("number", started).groupBy("file", "number").agg(
        F.array_sort(F.collect_list(F.struct("block", "record"))).alias("parts"))
    return whole.union(joined.select(F.regexp_replace(F.array_join("parts.record", "\n"), "\r$", "").alias("record")))


def _cut_blocks(batches):
    """Join the lines of each block to records; what a block's border cuts is marked as a part."""
    at, held, part, inside, header = None, [], WHOLE, False, False

    def left_over():
        return [(*at, START if part == WHOLE else part, "\n".join(held))] if held else []

    for batch in batches:
        out = []
        for file, block, opened, line in batch.itertuples(index=False, name=None):
            if (file, block) != at:
                out += left_over()
                at, held, inside, header = (file, block), [], opened, block == 0
                part = REST if opened else WHOLE
            held.append(line)
            inside ^= line.count('"') % 2 == 1
            if inside:
                continue
            record = "\n".join(held)
            if part == WHOLE:
                record = record.removesuffix("\r")
            if record and header:
                header = False
            elif record or part == REST:
                out.append((*at, part, record))
            held, part = [], WHOLE
        yield pd.DataFrame(out, columns=["file", "block", "part", "record"])
    yield pd.DataFrame(left_over(), columns=["file", "block", "part", "record"])

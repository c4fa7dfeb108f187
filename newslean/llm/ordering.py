"""Running sums over a total order of all rows, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslean.llm.tables import stored


def with_running_sums(df: DataFrame, order: list[str], sums: dict[str, str]) -> DataFrame:
    """Add, for each ``new column: value column``, the sum over all rows before this one.

    Rows are dealt out by ranges of ``order``, so a value that a third of them
    share spreads over many tasks. The sums within each range are written to
    the shared folder once; the ranges' totals, one row each, are then added.
    Rows that are equal in every column of ``order`` come in any sequence.
    """
    part = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    fixed = stored(ranged.withColumns({new: F.coalesce(F.sum(value).over(part), F.lit(0)) for new, value in sums.items()}), "running-sums")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (fixed.groupBy("_part").agg(*(F.sum(value).alias(f"_{new}") for new, value in sums.items()))
              .select("_part", *(F.coalesce(F.sum(f"_{new}").over(before), F.lit(0)).alias(f"_{new}") for new in sums)))
    return (fixed.join(F.broadcast(starts), "_part").withColumns({new: F.col(new) + F.col(f"_{new}") for new in sums})
            .drop("_part", *(f"_{new}" for new in sums)))

"""A store with one record per article, split by day of insertion.

Several writers save the same article under one link, each with its own
columns. The store unites them. Every value is kept with the id of the row that
it came from, so batches can be merged in any order with the same result as one
run over all rows.

A merge writes the changed days to a new folder and lists them in an index; no
earlier file is touched, and readers see the merge once its index is written.
One merge may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslean.functions.text import utc_date
from newslean.operators.common import broadcast_if_small, materialize
from newslean.sources.tables import ARTICLE_SCHEMA, conform

# Columns of which the first value counts, and groups of columns that come together from the last row that has the first one named.
FIRST_VALUES = ("category", "keyword", "title", "description", "content")
LAST_VALUES = {"vector": ("vector_verdict", "sim_prog", "sim_cons", "bias_level", "detected_keyword"), "side": ("bias", "bias_score")}
STORED_SCHEMA = T.StructType([*ARTICLE_SCHEMA.fields, T.StructField("copies", T.LongType())])


def records(articles: DataFrame) -> DataFrame:
    """Article rows in the store's form: each value in a struct that starts with the row's id, null where it is missing."""
    def held(*columns: str) -> Column:
        return F.when(F.col(columns[0]).isNotNull(), F.struct("id", *columns))

    return articles.select(F.struct("id", "created_at", "link").alias("first"), F.lit(1).cast("bigint").alias("copies"),
                           *(held(c).alias(c) for c in FIRST_VALUES), *(held(*cs).alias(name) for name, cs in LAST_VALUES.items()))


def united(rows: DataFrame, *more: Column) -> DataFrame:
    """One record per link; a record without a link stays by itself."""
    link = F.when(F.col("first.link") != "", F.col("first.link"))
    alone = F.when(link.isNull(), F.col("first.id"))
    return rows.groupBy(link.alias("_link"), alone.alias("_alone")).agg(
        F.min("first").alias("first"), F.sum("copies").alias("copies"), *(F.min(c).alias(c) for c in FIRST_VALUES),
        *(F.max(name).alias(name) for name in LAST_VALUES), *more).drop("_link", "_alone").withColumn("day", _day(F.col("first.created_at")))


def _day(created_at: Column) -> Column:
    return F.coalesce(utc_date(created_at).cast("string"), F.lit("undated"))


class DayStore:
    """The store kept under ``path``, which must be in a shared file system on a cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def days(self) -> list:
        """Each stored day with its folder and number of articles, newest first. Only calendar days reach the driver."""
        index = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/index")
        if not index.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(index):
            return []
        newest = self.spark.read.parquet(f"{self.path}/index").groupBy("day").agg(F.max(F.struct("merge", "folder", "articles")).alias("at"))
        return newest.select("day", "at.*").orderBy(F.desc("day")).collect()

    def _records(self, days: list) -> DataFrame:
        folders = [f"{self.path}/days/folder={d['folder']}/day={d['day']}" for d in days if d["articles"]]
        stored = self.spark.read.option("basePath", f"{self.path}/days").parquet(*folders)
        return stored.withColumn("day", F.col("day").cast("string")).drop("folder")

    def read(self, days: list | None = None) -> DataFrame:
        """The stored articles, of all days or only of some that :meth:`days` lists."""
        days = self.days() if days is None else days
        if not any(d["articles"] for d in days):
            return conform(self.spark.createDataFrame([], ARTICLE_SCHEMA).withColumn("copies", F.lit(1)), STORED_SCHEMA)
        return self._records(days).select(F.col("first.*"), "copies", *(F.col(f"{c}.{c}").alias(c) for c in FIRST_VALUES),
                                          *(F.col(f"{name}.{c}").alias(c) for name, cs in LAST_VALUES.items() for c in cs)).select(*STORED_SCHEMA.names)

    def newest(self, n: int) -> DataFrame:
        """The ``n`` newest articles, read from no more days than hold them."""
        wanted, found = [], 0
        for day in (d for d in self.days() if d["day"] != "undated"):
            if found >= n:
                break
            wanted.append(day)
            found += day["articles"]
        return self.read(wanted).orderBy(F.desc("created_at"), F.desc("id")).limit(n)

    def merge(self, articles: DataFrame) -> dict[str, int]:
        """Add article rows, each of which must come in one batch only.

        Writes just the days whose records change. Returns the rows read, the
        articles written and the rows united with an earlier one in their
        batch or the store.
        """
        days = self.days()
        batch = united(records(articles))
        before = sum(d["articles"] for d in days)
        seen = Observation()
        if days:
            batch = materialize(batch)
            rows, changed = self._with_changed_days(batch, days)
            read = batch.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
        else:
            rows, changed, read = batch, [], None
        folder = uuid.uuid4().hex
        target = f"{self.path}/days/folder={folder}"
        (rows.observe(seen, F.count(F.lit(1)).alias("articles"), F.sum("copies").alias("copies")).hint("rebalance", "day")
         .write.partitionBy("day").parquet(target))
        counts = {}
        if seen.get["articles"]:
            counts = {str(r["day"]): r["count"] for r in self.spark.read.parquet(target).groupBy("day").count().collect()}
        merge = 1 + max((d["merge"] for d in days), default=0)
        listed = [(merge, day, folder, counts.get(day, 0)) for day in sorted({*counts, *changed})]
        if listed:
            self.spark.createDataFrame(listed, "merge int, day string, folder string, articles long").coalesce(1).write.mode("append").parquet(f"{self.path}/index")
        if read is None:
            read = seen.get["copies"] or 0
        after = before + sum(n for *_, n in listed) - sum(d["articles"] for d in days if d["day"] in set(changed))
        return {"rows_read": read, "articles_written": seen.get["articles"], "rows_united": read - (after - before)}

    def _with_changed_days(self, batch: DataFrame, days: list) -> tuple[DataFrame, list[str]]:
        """The records of all days that the batch changes, and those days."""
        # Only hashes of links travel to where the store is read; a chance match just reads one more day.
        links = batch.where("first.link != ''").select(F.xxhash64("first.link").alias("hash"))
        met = (self._records(days).select("day", F.xxhash64("first.link").alias("hash"))
               .join(broadcast_if_small(links), "hash", "left_semi").select("day"))
        touched = {r["day"] for r in met.union(batch.select("day")).distinct().collect()}
        rows = batch.withColumns({"day": F.lit(None).cast("string"), "new": F.lit(True)})
        if old := [d for d in days if d["day"] in touched and d["articles"]]:
            rows = rows.unionByName(self._records(old).withColumn("new", F.lit(False)))
        merged = materialize(united(rows, F.max("new").alias("new"), F.max("day").alias("was")))
        changed = [r["day"] for r in merged.where("new").select(F.explode(F.array("day", "was")).alias("day")).where("day is not null").distinct().collect()]
        return merged.where(F.col("day").isin(changed)).drop("new", "was"), changed

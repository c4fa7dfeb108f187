"""Writers: the append-only article table, reject tables and corpus CSV files.

The article table is a set of Parquet locations: the stored table (never
rewritten) plus an append folder that new batches go to.  Reading the table
reads all of them, conformed to one schema.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslean.operators.common import with_ordinals
from newslean.sources.tables import ARTICLE_SCHEMA, conform

# Scores written by the lexicon job; the stored table may lack them.
LEXICON_COLUMNS = [
    T.StructField("prog_score", T.LongType()),
    T.StructField("cons_score", T.LongType()),
    T.StructField("lexicon_verdict", T.StringType()),
    T.StructField("matched_terms", T.StringType()),
]
# Where a row came from, for rows built from search responses.
SOURCE_COLUMNS = [
    T.StructField("response_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
]
STORE_SCHEMA = T.StructType(ARTICLE_SCHEMA.fields + LEXICON_COLUMNS + SOURCE_COLUMNS)


class ArticleStore:
    """An append-only article table.

    ``stored`` are Parquet paths of rows written earlier (read-only here);
    ``append_dir`` receives new rows.  Ids of new rows are above every id in
    either place.
    """

    def __init__(self, spark: SparkSession, stored: list[str], append_dir: str):
        self.spark = spark
        self.stored = list(stored)
        self.append_dir = append_dir.rstrip("/")
        self._has_appends = False
        self._stored_max: int | None = None

    def _parts(self, exclude_batch: str | None = None) -> list[DataFrame]:
        parts = [conform(self.spark.read.parquet(p), STORE_SCHEMA) for p in self.stored]
        if self._appended_exists():
            appended = self.spark.read.parquet(self.append_dir)
            if exclude_batch is not None and "batch" in appended.columns:
                appended = appended.filter(F.col("batch").cast("string") != F.lit(f"b{exclude_batch}"))
            parts.append(conform(appended, STORE_SCHEMA))
        return parts

    def _appended_exists(self) -> bool:
        if self._has_appends:
            return True
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.append_dir)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        self._has_appends = fs.exists(path)
        return self._has_appends

    def read(self, exclude_batch: str | None = None) -> DataFrame:
        parts = self._parts(exclude_batch)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def max_id(self, exclude_batch: str | None = None) -> int:
        """The largest id stored, leaving out one appended batch.

        The stored tables are read-only, so their maximum is computed once per
        store (one pass over the id column); later appends read only the ids
        appended since.
        """
        if self._stored_max is None:
            best = 0
            for path in self.stored:
                row = self.spark.read.parquet(path).agg(F.max("id")).first()
                if row and row[0] is not None:
                    best = max(best, int(row[0]))
            self._stored_max = best
        best = self._stored_max
        if self._appended_exists():
            appended = self.spark.read.parquet(self.append_dir)
            if exclude_batch is not None and "batch" in appended.columns:
                appended = appended.filter(F.col("batch").cast("string") != F.lit(f"b{exclude_batch}"))
            row = appended.agg(F.max("id")).first()
            if row and row[0] is not None:
                best = max(best, int(row[0]))
        return best

    def append(self, rows: DataFrame, now: dt.datetime | None = None, batch: str | None = None,
               order: list | None = None, written: bool = False) -> DataFrame:
        """Append rows with new ids and an insertion time; return what was written.

        Ids continue above the stored maximum and are dense and distinct.  With
        ``order`` (a total order over the batch) they follow that order, so a
        rerun gives the same ids; without it they follow the batch's partition
        order.  Numbering runs in parallel on a checkpointed copy of the batch
        (see ``with_ordinals``); with ``written`` the rows are such a copy
        already and get no second one.  With ``batch`` the rows go to their own
        ``batch=`` folder, which a replay of that batch overwrites, so a
        repeated batch leaves the table unchanged.  Empty input adds no rows.
        """
        base = self.max_id(exclude_batch=batch)
        keep = [f for f in STORE_SCHEMA.fields if f.name not in ("id", "created_at")]
        extra = [c for c in (order or []) if isinstance(c, str) and c not in {f.name for f in keep}]
        body = conform(rows, T.StructType(keep)) if not extra else rows.select(
            *[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
              for f in keep], *extra)
        numbered = with_ordinals(body, list(order or []), "_ordinal", start=base + 1, written=written)
        stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
        ordered = numbered.select(F.col("_ordinal").alias("id"), *[f.name for f in keep],
                                  stamp.alias("created_at")).select(*[f.name for f in STORE_SCHEMA.fields])
        name = batch if batch is not None else f"run-{uuid.uuid4().hex[:12]}"
        target = f"{self.append_dir}/batch=b{name}"
        ordered.write.mode("overwrite").parquet(target)
        written = self.spark.read.parquet(target)
        self._has_appends = True
        return written


def write_rejects(rejected: DataFrame, path: str) -> None:
    """Write rows with their rejection reason as a Parquet table."""
    rejected.write.mode("append").parquet(path)


def write_corpus_csv(df: DataFrame, path: str) -> None:
    """Write a corpus as CSV with a header; quotes inside fields are doubled.

    Fields with commas, quotes or newlines are quoted, so the file reads back
    with ``multiLine`` and ``escape='"'``.  Output is plain UTF-8 in parallel
    part files rather than one file with a byte-order mark.  White space at
    either end of a field is kept.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"').option("quote", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))

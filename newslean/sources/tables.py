"""Readers for the stored tables and for the CSV files the jobs exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslean.functions.text import strip_ws
from newslean.sources.split_csv import read_records

LEXICON_SCHEMA = T.StructType([
    T.StructField("row_no", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("tendency", T.StringType()),
    T.StructField("weight", T.LongType()),
    T.StructField("synonyms", T.StringType()),
    T.StructField("antonym", T.StringType()),
])

CORPUS_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("content", T.StringType()),
])

# Columns of the stored article table; each scoring method owns its columns.
ARTICLE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("sim_prog", T.DoubleType()),
    T.StructField("sim_cons", T.DoubleType()),
    T.StructField("bias_level", T.DoubleType()),
    T.StructField("vector_verdict", T.StringType()),
    T.StructField("detected_keyword", T.StringType()),
    T.StructField("bias", T.StringType()),
    T.StructField("bias_score", T.DoubleType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Tables that grow with the data.  Their rows carry per-row text work
# (matching, parsing, tokenizing), so a scan of them must give every core a
# task; the small dimension tables are read as they are.
GROWING_TABLES = frozenset({"news_articles", "search_responses", "result_pages", "article_pages",
                            "labelled_texts", "corpus_rows"})


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of a tables folder (``<dir>/<name>.parquet``).

    A growing table is spread over the cluster's cores when its scan yields
    fewer tasks than that (a file written as one row group is read by one
    task).  A large table's scan already yields many tasks, so there the
    read adds no exchange.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    return spread_rows(df) if name in GROWING_TABLES else df


def spread_rows(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism if it has fewer partitions.

    Filters and column pruning still reach the scan below the exchange.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, adding missing ones as nulls."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


# Code page tried when a file is not valid UTF-8 (Korean Windows text).
KOREAN_CODE_PAGE = "MS949"


# Stands for a missing field while a CSV file is read; no text holds it.
NO_FIELD = "\u0001missing\u0001"


def detect_encoding(spark: SparkSession, path: str, fallback: str = KOREAN_CODE_PAGE) -> str:
    """UTF-8 when every line of the file(s) is valid UTF-8, else ``fallback``.

    One distributed pass over the lines; it stops at the first invalid one.
    """
    bad = spark.read.text(path).filter(~F.is_valid_utf8("value")).limit(1).count()
    return fallback if bad else "UTF-8"


def _resolve_encoding(spark: SparkSession, path: str, encoding: str) -> str:
    if encoding.lower() == "auto":
        encoding = detect_encoding(spark, path)
    if encoding.upper() not in ("UTF-8", "UTF8", "US-ASCII", "ISO-8859-1", "UTF-16", "UTF-16BE", "UTF-16LE",
                                "UTF-32"):
        # Spark's CSV reader accepts other Java charsets only with this setting.
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    return encoding


def read_lexicon_csv(spark: SparkSession, path: str, encoding: str = "auto") -> DataFrame:
    """Read a keyword lexicon CSV with a header, in file order.

    Columns are found by their names in the header, in any order; a missing
    one raises ``ValueError``.

    ``row_no`` is the 0-based line order of the file, which later steps use
    as the lexicon order.  With ``encoding="auto"`` the file is read as UTF-8
    if it is valid UTF-8 and as the Korean code page (``MS949``) otherwise; a
    UTF-8 byte-order mark is accepted.
    """
    encoding = _resolve_encoding(spark, path, encoding)
    raw = (spark.read.option("header", True).option("multiLine", True)
           .option("escape", '"').option("encoding", encoding).csv(path))
    raw = raw.toDF(*[c.lstrip("\ufeff").strip() for c in raw.columns])
    fields = [f for f in LEXICON_SCHEMA.fields if f.name != "row_no"]
    if missing := [f.name for f in fields if f.name not in raw.columns]:
        raise ValueError(f"the lexicon file lacks the columns {', '.join(missing)}")
    raw = raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields])
    # File order: multiLine CSV reads each file in one task, so the id order
    # is the line order; the ordinals only need to be increasing.
    with_no = raw.withColumn("_ord", F.monotonically_increasing_id())
    from pyspark.sql import Window
    ranked = with_no.withColumn("row_no", (F.row_number().over(Window.orderBy("_ord")) - 1).cast("int"))
    return ranked.select(*[f.name for f in LEXICON_SCHEMA.fields])


def read_corpus_csv(spark: SparkSession, path: str, encoding: str = "auto") -> DataFrame:
    """Read an exported corpus CSV: header, quoted fields, embedded newlines.

    The encoding is found as for :func:`read_lexicon_csv`.  A byte-order
    mark at the start of the file is removed from the first column name.  A
    quoted empty field is an empty text, a field with nothing in it is null.
    A large file is read by many tasks (see :mod:`newslean.sources.split_csv`),
    unless its encoding has no single-byte line feeds.
    """
    encoding = _resolve_encoding(spark, path, encoding)
    options = {"multiLine": "true", "escape": '"', "nullValue": NO_FIELD}
    whole = spark.read.options(header=True, encoding=encoding, **options).csv(path)
    names = [c.lstrip("\ufeff") for c in whole.columns]
    if encoding.upper().startswith("UTF-16") or encoding.upper().startswith("UTF-32") or not names:
        return whole.toDF(*names)
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    return read_records(spark, path, encoding).select(F.from_csv("record", schema, options).alias("r")).select("r.*").toDF(*names)


def read_vectors_text(spark: SparkSession, path: str) -> DataFrame:
    """Read word vectors stored in the word2vec text format as ``(word, vector array<float>)``.

    Each line is a word followed by its values, separated by spaces; a
    header line of two integers (word count and dimension) is skipped.  Lines
    are parsed where they are read, so a large file is split across tasks.
    """
    fields = F.split(strip_ws(F.col("value")), r"\s+")
    parsed = spark.read.text(path).select(fields.alias("f")).filter(F.size("f") >= 2)
    header = (F.size("f") == 2) & F.col("f")[0].rlike(r"^\d+$") & F.col("f")[1].rlike(r"^\d+$")
    return parsed.filter(~header).select(
        F.col("f")[0].alias("word"),
        F.transform(F.slice("f", 2, F.size("f") - 1), lambda x: x.cast("float")).alias("vector"))

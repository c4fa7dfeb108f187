"""Streaming jobs over a folder of stored tables.

Each job reads one stored table as a stream (every Parquet file under the
table's folder is a unit of arrival), processes all that is available, stops,
and returns the final table.  A micro-batch takes files up to ``BATCH_BYTES``,
or ``files_per_batch`` of them where that is given: each batch has costs of
its own, so their number must follow the data and not how many files hold it.  Checkpoints and sinks live in a run folder under the shared
work root; passing the same ``run_dir`` again resumes from the checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from newslean.plans.jobs import FEED_COLUMNS, VECTOR_FEED_JOB_SQL, FeedAnchors
from newslean.plans.model_reports import load_model, save_model, train_stance_model
from newslean.session import new_run_dir
from newslean.sources.sinks import ArticleStore
from newslean.sources.tables import read_table, table_path
from newslean.streaming import feeds


# Bytes of files that one batch takes in; a larger file is a batch alone.
BATCH_BYTES = 256 << 20
# Files of the article table whose links one batch takes in.
LINK_FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A stored Parquet table read as a stream of its files.

    A table stored as a single file is streamed from its folder with a file
    name filter, since a file stream source watches folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    reader = reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader.option("maxBytesPerTrigger", BATCH_BYTES)
    p, fs = _fs(spark, path)
    if fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def vector_feed_stream(spark: SparkSession, tables_dir: str, responses_path: str | None = None,
                       run_dir: str | None = None, files_per_batch: int | None = None,
                       now: dt.datetime | None = None) -> DataFrame:
    """Score feed responses as they arrive; the result equals the batch feed job's rows."""
    out = run_dir or new_run_dir(spark, "feed-stream")
    anchors_dir = f"{out}/anchors"
    if _exists(spark, f"{anchors_dir}/_built"):
        anchors = FeedAnchors.load(spark, anchors_dir)
    else:
        anchors = FeedAnchors.build(read_table(spark, tables_dir, "lexicon_terms"),
                                    read_table(spark, tables_dir, "word_vectors"), anchors_dir)
        _touch(spark, f"{anchors_dir}/_built")
    store = ArticleStore(spark, [table_path(tables_dir, "news_articles")], f"{out}/articles")
    source = responses_path or table_path(tables_dir, "search_responses")
    feeds.feed_scores_stream(table_stream(spark, source, files_per_batch), anchors, store,
                             f"{out}/checkpoint", now)
    return _appended(spark, f"{out}/articles", FEED_COLUMNS)


def new_links_stream(spark: SparkSession, tables_dir: str, pages_path: str | None = None,
                     run_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Remember each new article link whose page body passes, once across batches and restarts."""
    out = run_dir or new_run_dir(spark, "links-stream")
    source = pages_path or table_path(tables_dir, "article_pages")
    stored = table_stream(spark, table_path(tables_dir, "news_articles"), LINK_FILES_PER_BATCH).select("link")
    feeds.new_links_stream(table_stream(spark, source, files_per_batch), stored, f"{out}/links",
                           f"{out}/checkpoint")
    if not _exists(spark, f"{out}/links"):
        return spark.createDataFrame([], "url string, page_id bigint")
    return feeds.remembered_links(spark, f"{out}/links")


def classify_stream(spark: SparkSession, tables_dir: str, pages_path: str | None = None,
                    run_dir: str | None = None, files_per_batch: int | None = None,
                    now: dt.datetime | None = None) -> DataFrame:
    """Classify unseen linked articles of result pages as they arrive, storing each link once."""
    out = run_dir or new_run_dir(spark, "classify-stream")
    model_path = f"{out}/model"
    if not _exists(spark, f"{model_path}/_built"):
        save_model(train_stance_model(spark, tables_dir), model_path)
        _touch(spark, f"{model_path}/_built")
    model = load_model(spark, model_path)
    store = ArticleStore(spark, [table_path(tables_dir, "news_articles")], f"{out}/articles")
    source = pages_path or table_path(tables_dir, "result_pages")
    feeds.classify_stream(table_stream(spark, source, files_per_batch),
                          read_table(spark, tables_dir, "article_pages"), store, model, f"{out}/checkpoint", now)
    return _appended(spark, f"{out}/articles", ["id", "keyword", "title", "link", "content", "bias", "bias_score"])


def _appended(spark: SparkSession, path: str, cols: list[str]) -> DataFrame:
    from newslean.sources.sinks import STORE_SCHEMA

    if not _exists(spark, path):
        return spark.createDataFrame([], STORE_SCHEMA).select(*cols)
    return spark.read.parquet(path).select(*cols)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def _touch(spark: SparkSession, path: str) -> None:
    p, fs = _fs(spark, path)
    fs.create(p, True).close()


# The streamed feed ends with exactly the rows of the batch feed job.
VECTOR_FEED_STREAM_SQL = VECTOR_FEED_JOB_SQL

"""Structured Streaming versions of the feed jobs.

Each function takes a streaming DataFrame (new search responses, new result
pages or new article pages landing in a folder) and starts a query whose
``foreachBatch`` runs the batch job's logic on the micro-batch.

Exactly-once output rests on two things:

* the checkpoint records which input files each batch read, so a restarted
  query resumes after the last committed batch and never rereads a file;
* every batch writes to its own ``batch=b<id>`` folder, overwritten when the
  batch is replayed after a failure, and reads of "what is stored already"
  leave that folder out, so a replay sees the same state as the first try.

Static inputs (lexicon, vectors, model) are prepared once before the query
starts and read from the shared folder in every batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from newslean.operators import pages as px
from newslean.operators.classifier import StanceModel
from newslean.sources.sinks import ArticleStore

# Body element of an article page and the shortest body worth keeping.
BODY_ID = "dic_area"
MIN_BODY_CHARS = 50


def run_available(stream: DataFrame, handler, checkpoint: str, name: str | None = None,
                  every: str | None = None, mode: str = "append") -> StreamingQuery | None:
    """Run ``handler`` on each micro-batch of ``stream``.

    Without ``every``, everything available now is processed and the call
    returns when it is done.  With ``every`` (for instance ``"6 hours"``) the
    query keeps running on a processing-time trigger and its handle is
    returned; the checkpoint makes a stopped query resume where it left off.
    """
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if every is not None:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return None


def feed_scores_stream(responses: DataFrame, anchors, store: ArticleStore, checkpoint: str,
                       now: dt.datetime | None = None, every: str | None = None) -> StreamingQuery | None:
    """Score each micro-batch of feed responses and append it to ``store``.

    ``anchors`` is a prepared ``FeedAnchors``.  Ids of a batch follow
    (response_id, pos) above everything stored before that batch.
    """
    from newslean.plans.jobs import score_feed_items

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = score_feed_items(batch, anchors)
        store.append(scored, now, batch=str(batch_id), order=["response_id", "pos"])

    return run_available(responses, handle, checkpoint, every=every)


def passing_bodies(pages: DataFrame, body_id: str = BODY_ID, min_chars: int = MIN_BODY_CHARS) -> DataFrame:
    """(url, page_id) of pages whose body element text has at least ``min_chars`` characters."""
    ex = px.extract_pages(pages, body_ids=(body_id,), keep=("url",))
    body = px.first_existing(F.col("bodies"))["concat"]
    return ex.filter(F.length(body) >= min_chars).select("url", "page_id")


def new_links_stream(pages: DataFrame, stored_links: DataFrame, sink: str, checkpoint: str,
                     every: str | None = None) -> StreamingQuery | None:
    """Remember each passing, not yet stored url once across batches and restarts.

    Pages whose body fails the length check are dropped first, so a failed
    url can still pass in a later page.  ``stored_links`` is a stream too (its
    column ``link``): links reach the query's keyed state once, whichever side
    they come from, so a batch costs as much as what arrives in it, however
    many links are known.  Each batch writes the urls that it changed to its
    own folder; ``remembered_links`` reads the final answer.
    """
    found = passing_bodies(pages).select("url", "page_id", F.lit(False).alias("stored"))
    known = stored_links.where("link is not null").select(F.col("link").alias("url"), F.lit(None).cast("bigint").alias("page_id"), F.lit(True).alias("stored"))
    state = found.union(known).groupBy("url").agg(F.min("page_id").alias("page_id"), F.max("stored").alias("stored"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.where("page_id is not null").write.mode("overwrite").parquet(f"{sink}/batch=b{batch_id}")

    return run_available(state, handle, checkpoint, every=every, mode="update")


def remembered_links(spark: SparkSession, sink: str) -> DataFrame:
    """One row per remembered url with its smallest page id, without urls found to be stored."""
    return (spark.read.parquet(sink).groupBy("url").agg(F.min("page_id").alias("page_id"), F.max("stored").alias("stored"))
            .where("not stored").drop("stored"))


def classify_stream(result_pages: DataFrame, article_pages: DataFrame, store: ArticleStore,
                    model: StanceModel, checkpoint: str, now: dt.datetime | None = None,
                    every: str | None = None) -> StreamingQuery | None:
    """Classify the unseen links of each micro-batch of result pages and append them.

    "Unseen" is checked against the stored table plus every other batch's
    appended rows, so a link is stored once across batches and restarts.
    """
    from newslean.plans.model_reports import classify_pages

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = store.read(exclude_batch=str(batch_id)).select("link")
        rows = classify_pages(batch, article_pages, known, model)
        store.append(rows.select("keyword", "title", "link", "content", "bias", "bias_score"), now,
                     batch=str(batch_id), order=["link"])

    return run_available(result_pages, handle, checkpoint, every=every)

"""Streams: the streamed answer equals the batch answer, whatever the batching and after restarts."""

from __future__ import annotations

import os

import pytest

from newslean.plans import jobs, model_reports, stream_jobs
from tests.conftest import sorted_rows


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def _landing(spark, tables, name, files, folder):
    """Copy a stored table into ``files`` Parquet files, as if it arrived in pieces."""
    key = spark.read.parquet(f"{tables}/{name}.parquet").columns[0]
    df = spark.read.parquet(f"{tables}/{name}.parquet")
    df.repartitionByRange(files, key).write.parquet(folder)
    return folder


def test_feed_stream_equals_batch_job_and_survives_restart_and_replay(spark, tables, scratch_dir):
    landing = _landing(spark, tables, "search_responses", 3, f"{scratch_dir}/landing")
    run = f"{scratch_dir}/run"
    streamed = stream_jobs.vector_feed_stream(spark, tables, responses_path=landing, run_dir=run, files_per_batch=1)
    batch = jobs.vector_feed_job(spark, tables)
    cols = streamed.columns
    assert cols == batch.columns
    want = sorted_rows(batch.collect(), cols)
    assert sorted_rows(streamed.collect(), cols) == want

    # A restart from the checkpoint reads no file twice.
    again = stream_jobs.vector_feed_stream(spark, tables, responses_path=landing, run_dir=run, files_per_batch=1)
    assert sorted_rows(again.collect(), cols) == want

    # Forget the last commit: the restarted query replays that batch, which
    # overwrites its own folder instead of adding rows.
    commits = f"{run}/checkpoint/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    replayed = stream_jobs.vector_feed_stream(spark, tables, responses_path=landing, run_dir=run, files_per_batch=1)
    assert sorted_rows(replayed.collect(), cols) == want


def test_new_links_do_not_depend_on_batching(spark, tables, scratch_dir):
    landing = _landing(spark, tables, "article_pages", 4, f"{scratch_dir}/pages")
    one_by_one = stream_jobs.new_links_stream(spark, tables, pages_path=landing, run_dir=f"{scratch_dir}/a",
                                              files_per_batch=1)
    all_at_once = stream_jobs.new_links_stream(spark, tables, pages_path=landing, run_dir=f"{scratch_dir}/b",
                                               files_per_batch=100)
    cols = ["url", "page_id"]
    got = sorted_rows(one_by_one.collect(), cols)
    assert got == sorted_rows(all_at_once.collect(), cols)
    assert len({r[0] for r in got}) == len(got)
    stored = {r["link"] for r in spark.read.parquet(f"{tables}/news_articles.parquet").select("link").collect()}
    assert not stored & {r[0] for r in got}
    restarted = stream_jobs.new_links_stream(spark, tables, pages_path=landing, run_dir=f"{scratch_dir}/a",
                                             files_per_batch=1)
    assert sorted_rows(restarted.collect(), cols) == got


def test_processing_time_trigger_gives_the_same_links(spark, tables, scratch_dir):
    from newslean.streaming import feeds

    landing = _landing(spark, tables, "article_pages", 3, f"{scratch_dir}/pages")
    stored = stream_jobs.table_stream(spark, f"{tables}/news_articles.parquet")
    source = stream_jobs.table_stream(spark, landing, files_per_batch=1)
    query = feeds.new_links_stream(source, stored, f"{scratch_dir}/links", f"{scratch_dir}/ckpt", every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    once = stream_jobs.new_links_stream(spark, tables, pages_path=landing, run_dir=f"{scratch_dir}/once")
    cols = ["url", "page_id"]
    assert sorted_rows(feeds.remembered_links(spark, f"{scratch_dir}/links").collect(), cols) == \
        sorted_rows(once.collect(), cols)


def test_classify_stream_stores_what_the_batch_job_finds(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.01")
    landing = _landing(spark, tables, "result_pages", 3, f"{scratch_dir}/landing")
    run = f"{scratch_dir}/run"
    cols = ["link", "title", "content", "bias", "bias_score"]
    want = sorted_rows(model_reports.classify_job(spark, tables).collect(), cols)
    assert len(want) > 1
    assert sorted_rows(stream_jobs.classify_stream(spark, tables, pages_path=landing, run_dir=run, files_per_batch=1).collect(), cols) == want
    restarted = stream_jobs.classify_stream(spark, tables, pages_path=landing, run_dir=run, files_per_batch=1)
    assert sorted_rows(restarted.collect(), cols) == want
    ids = [r["id"] for r in restarted.collect()]
    assert len(set(ids)) == len(ids)


def test_a_link_stored_later_is_no_longer_new_and_a_replayed_batch_changes_nothing(spark, scratch_dir):
    from newslean.streaming import feeds

    def arrive(pages, links):
        # Made-up pages: a body of 60 characters passes, one of 3 does not.
        rows = [(page_id, url, f'<div id="dic_area">{"x" * size}</div>') for page_id, url, size in pages]
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/pages")
        spark.createDataFrame([(x,) for x in links], "link string").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/stored")
        return run()

    def run():
        feeds.new_links_stream(stream_jobs.table_stream(spark, f"{scratch_dir}/pages"), stream_jobs.table_stream(spark, f"{scratch_dir}/stored"),
                               f"{scratch_dir}/links", f"{scratch_dir}/checkpoint")
        return {r["url"]: r["page_id"] for r in feeds.remembered_links(spark, f"{scratch_dir}/links").collect()}

    assert arrive([(5, "a", 60), (6, "b", 3), (7, "c", 60), (8, "old", 60)], ["old", None]) == {"a": 5, "c": 7}
    assert arrive([(2, "a", 60), (9, "b", 60), (10, "c", 60)], ["c"]) == {"a": 2, "b": 9}
    commits = f"{scratch_dir}/checkpoint/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    assert run() == {"a": 2, "b": 9}


def _batches(run):
    return sum(name.isdigit() for name in os.listdir(f"{run}/checkpoint/commits"))


@pytest.mark.parametrize("job, table", [("new_links_stream", "article_pages"), ("classify_stream", "result_pages"), ("vector_feed_stream", "search_responses")])
def test_small_files_share_a_batch(spark, tables, scratch_dir, job, table):
    landing = _landing(spark, tables, table, 3, f"{scratch_dir}/landing")
    getattr(stream_jobs, job)(spark, tables, landing, f"{scratch_dir}/run")
    assert _batches(f"{scratch_dir}/run") == 1


def test_large_files_come_in_several_batches(spark, scratch_dir, monkeypatch):
    from newslean.streaming import feeds

    spark.range(300).repartition(3).write.parquet(f"{scratch_dir}/rows")
    monkeypatch.setattr(stream_jobs, "BATCH_BYTES", 1)
    seen = []
    feeds.run_available(stream_jobs.table_stream(spark, f"{scratch_dir}/rows"), lambda batch, _: seen.append(batch.count()), f"{scratch_dir}/checkpoint")
    assert len(seen) == 3 and sum(seen) == 300

"""Physical plans of the article-scale jobs: no Python in vector scoring, no unpartitioned window."""

from __future__ import annotations

import os
import re

import pytest

from newslean.plans import article_reports, jobs, lexicon_reports, vector_reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("report", [vector_reports.article_vector_scores, vector_reports.article_vectors,
                                    lexicon_reports.lexicon_scores, lexicon_reports.term_hit_counts])
def test_scoring_runs_without_python(spark, tables, report):
    plan = _plan(report(spark, tables))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_rescoring_runs_without_python(spark, tables):
    merged = jobs.rescore_articles(spark.read.parquet(f"{tables}/news_articles.parquet"),
                                   spark.read.parquet(f"{tables}/lexicon_terms.parquet"),
                                   spark.read.parquet(f"{tables}/word_vectors.parquet"))
    plan = _plan(merged)
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("report", [article_reports.first_per_link, article_reports.strongest_per_side,
                                    article_reports.latest_feed_json, article_reports.relink_lag,
                                    article_reports.keyword_stance_daily])
def test_article_reports_have_no_unpartitioned_window(spark, tables, report):
    plan = _plan(report(spark, tables))
    for m in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert m.group(1).strip(), plan

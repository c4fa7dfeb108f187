"""newslean: measure the political stance of news articles with Spark.

The package turns stored search responses and web pages into clean article
tables, scores each article with a weighted lexicon, with word-vector
similarity to opposing anchor terms or with a trained classifier, and answers
reporting questions over the stored article table.

Layout:

* ``functions``  column expressions (text cleaning, vector arithmetic)
* ``sources``    readers and writers for tables, CSV corpora and search replies
* ``operators``  DataFrame-in / DataFrame-out building blocks
* ``plans``      end-to-end jobs and reports over a folder of tables
* ``streaming``  Structured Streaming versions of the feed jobs
"""

from newslean.session import build_session, work_root

__all__ = ["build_session", "work_root"]

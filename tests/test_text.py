"""Cleaning and shaping expressions on boundary inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from newslean.functions import text as tx


def _one(spark, expr_fn, *values, schema="a string"):
    df = spark.createDataFrame([values], schema)
    return df.select(expr_fn(df).alias("out")).first()["out"]


def test_strip_markup_deletes_without_decoding(spark):
    f = lambda df: tx.strip_markup(F.col("a"))
    assert _one(spark, f, "&lt;b&gt;x&amp;y") == "bx&amp;y"
    assert _one(spark, f, "1 < 2 and 3 > 2") == "1  2"
    assert _one(spark, f, "&qu<b>ot;") == "&quot;"
    assert _one(spark, f, "a<b\nc>d") == "a<b\nc>d"
    assert _one(spark, f, "a<b\rc>d") == "ad"
    assert _one(spark, f, None) is None
    only_quot = lambda df: tx.strip_markup(F.col("a"), ("&quot;",))
    assert _one(spark, only_quot, "&lt;b&gt;x&amp;y") == "&lt;b&gt;x&amp;y"


def test_choose_link(spark):
    f = lambda df: tx.choose_link(F.col("a"), F.col("b"))
    schema = "a string, b string"
    assert _one(spark, f, "", "portal", schema=schema) == "portal"
    assert _one(spark, f, None, "portal", schema=schema) == "portal"
    assert _one(spark, f, "press", "portal", schema=schema) == "press"


def test_content_text_null_and_filled(spark):
    schema = "a string, b string"
    assert _one(spark, lambda df: tx.content_text(F.col("a"), F.col("b")), "t", None, schema=schema) is None
    assert _one(spark, lambda df: tx.joined_text(F.col("a"), F.col("b")), "t", None, schema=schema) == "t "


def test_strip_ws_removes_tabs_and_unicode_spaces(spark):
    assert _one(spark, lambda df: tx.strip_ws(F.col("a")), "\t　 key word  \n") == "key word"


def test_excerpt_lengths(spark):
    f = lambda df: F.length(tx.excerpt(F.col("a"), F.col("b")))
    schema = "a string, b string"
    assert _one(spark, f, "T", "x" * 300, schema=schema) == 302
    assert _one(spark, f, "T", "x" * 301, schema=schema) == 307


def test_preview_modes(spark):
    t = "가" * 25
    assert _one(spark, lambda df: tx.preview(F.col("a"), 20, "always"), "short") == "short..."
    assert _one(spark, lambda df: tx.preview(F.col("a"), 20, "never"), t) == "가" * 20
    assert _one(spark, lambda df: tx.preview(F.col("a"), 20, "when_cut"), t) == "가" * 20 + "..."
    assert _one(spark, lambda df: tx.preview(F.col("a"), 30, "when_cut"), t) == t


def test_split_list(spark):
    assert _one(spark, lambda df: tx.split_list(F.col("a")), "a,, b ,\t") == ["a", "b"]
    assert _one(spark, lambda df: tx.split_list(F.col("a")), None) == []

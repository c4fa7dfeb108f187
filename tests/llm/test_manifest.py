"""Manifests and their proofs against digests computed in plain Python. All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from newslean.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(digests, fan):
    while len(digests) > 1:
        digests = [sha(*digests[i:i + fan]) for i in range(0, len(digests), fan)]
    return digests[0]


@pytest.mark.parametrize("fan,levels", [(2, 8), (2, 2), (3, 1)])
def test_every_row_is_proved_and_every_change_is_noticed(spark, fan, levels):
    names = [None, "", "de", "en", "z", "é"]
    rows = [(i, names[k], f"text {i}", "tree", i) for k, n in enumerate((1, 2, 13, 40, 9, 5)) for i in range(100 * k, 100 * k + n)]
    rows += [(7000, "z", None, "row", 1), (7000, "z", None, "row", 1), (None, "z", "", "digest", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, place string, rows long")
    leaves = docs.withColumn("leaf", manifest.row_digest("doc_id", "text")).withColumn("claim", F.when(F.col("rows") % 3 == 0, "other").otherwise(F.col("leaf")))
    got = (manifest.build_manifest(leaves, "leaf", group="lang", order="doc_id", shape=manifest.Shape(fan, levels)).proofs()
           .withColumn("folded", manifest.folded(F.col("claim"), F.col("steps"))).collect())
    field = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    digest = lambda r: sha(field(r[0]), field(r[2]))
    roots = {name: plain_root([digest(r) for r in sorted((r for r in rows if r[1] == name), key=lambda r: (r[0] is not None, r[0], digest(r)))], fan) for name in names}
    root = plain_root([roots[name] for name in names], fan)
    assert len(got) == len(rows)
    for r in got:
        assert r.leaf == r.found == digest(r) and (r.subroot, r.root) == (roots[r.lang], root)
        assert (r.folded == root) == (r.claim == r.leaf)
    assert sorted(str(r[:5]) for r in got) == sorted(map(str, rows))


def test_some_rows_and_empty_datasets_can_be_asked_for(spark):
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), manifest.row_digest("id").alias("leaf"))
    got = manifest.build_manifest(docs, "leaf", group="lang", order="doc_id").proofs("doc_id % 250 = 3").collect()
    assert {r.doc_id for r in got} == {3, 253, 503} and all(r.leaf == r.found for r in got)
    assert manifest.build_manifest(docs.where("false"), "leaf", group="lang", order="doc_id").proofs().count() == 0

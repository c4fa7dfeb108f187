"""Prepare a training corpus: remove toxic, repeated and benchmark texts, mix the sources and cut shards.

Each stage takes the documents that the one before it kept and returns
documents with the same columns; the last adds each document's shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslean.llm import decontamination, mixing, sharding, similar_sets, toxicity
from newslean.llm.tables import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the classifier, trained on the labelled documents, finds toxic."""
    network = toxicity.fit_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.toxicity_scores(docs, network).where("not toxic").select(*docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return similar_sets.one_per_group(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as the target weights of their sources ask for."""
    return mixing.mixed(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order the documents along a curve through their properties and cut it into shards."""
    return sharding.sharded(docs)


STAGES = [("toxicity", drop_toxic), ("similar documents", drop_similar), ("benchmark passages", drop_benchmark),
          ("source mix", mix_sources), ("shards", cut_shards)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each result written to the shared folder before the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

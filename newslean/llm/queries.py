"""Jobs over a folder of corpus tables, each from a session and the folder to a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslean.llm import (chat, decontamination, manifest, mixing, periodic_runs, private_data, sharding, similar_sets, token_counts, toxicity,
                          url_filter, vector_search)

#: Tokenizer files; the folder that holds them is named by this environment variable.
TOKENIZERS, VOCABULARY = "TOKENIZER_DIR", "byte_bpe_50k.json"
MOST_TOKENS = 1024


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mixing.mix_counts(_table(spark, tables, "documents"))


def curve_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Eight shards of nearly equal size along a curve through language, length and lines."""
    return sharding.shard_rows(_table(spark, tables, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


def toxic_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from training, so accuracy can be measured on it."""
    held_out = F.pmod(F.crc32(F.encode(F.col("doc_id").cast("string"), "utf-8")), F.lit(3)) == 1
    docs = _table(spark, tables, "documents")
    network = toxicity.fit_toxicity(docs, _table(spark, tables, "labels").where(~held_out))
    return (toxicity.toxicity_scores(docs, network, keep=["doc_id"])
            .select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= toxicity.DECISION).cast("int").alias("predicted"), "toxic"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_sets.similar_groups(_table(spark, tables, "documents"), words=3, percent=90)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    docs = _table(spark, tables, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    return (token_counts.token_counts(docs, os.path.join(os.environ[TOKENIZERS], VOCABULARY), keep=["doc_id", "n_bytes"])
            .withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations into training windows and sum up what can be read back from them."""
    return chat.conversation_digests(chat.chat_windows(turns))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = _table(spark, tables, "embeddings")
    return vector_search.nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors)


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds personal data or words that give it away."""
    def listed(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    kinds = list(private_data.PATTERNS)
    base = F.concat(*map(listed, kinds))
    return private_data.private_spans(_table(spark, tables, "documents")).select(
        "doc_id", *(F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, F.transform("terms", lambda s: F.concat_ws(":", F.lit("term"), s["start"], s["end"]))), ",").alias("spans"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that lie in a ten-word window of a benchmark item, and the items."""
    hits = decontamination.benchmark_hits(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"), keep=["doc_id"])
    spans = F.col("benchmark_spans")
    words = F.aggregate(F.transform(spans, lambda x, i: F.when(i % 4 == 1, x).when(i % 4 == 0, -x).otherwise(0)), F.lit(0).cast("bigint"), lambda a, b: a + b)
    return hits.select("doc_id", F.col("benchmark_words").alias("n_words"), words.alias("n_hit"), F.size("benchmark_items").cast("bigint").alias("n_items"),
                       F.sha2(F.array_join("benchmark_items", ","), 256).alias("items_sha256"), (words > 0).alias("contaminated"))


def manifest_checks(docs: DataFrame, received_chars: str) -> DataFrame:
    """Prove of every document that it belongs to the dataset, and check the copy of it that somebody received.

    The copies differ from the documents at most in the number of characters
    stated with them, which column ``received_chars`` holds.
    """
    digests = docs.select("doc_id", "lang", *(manifest.row_digest("doc_id", "source", "lang", chars, "text").alias(name)
                                              for name, chars in (("leaf", "n_chars"), ("received", received_chars))))
    proofs = manifest.build_manifest(digests, "leaf", group="lang", order="doc_id").proofs()
    others = F.flatten(F.transform("steps", lambda step: step["others"]))
    return (proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(others, ""), 256).alias("proof_sha256"),
                          manifest.folded(F.col("received"), F.col("steps")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def judged_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Whether the address of every page is allowed, and by which rule."""
    return url_filter.judged_urls(pages, rules, keep=["page_id"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of every document that repeat themselves, and a digest of the text without the repeats."""
    best = F.col("strongest_run")
    listed = F.array_join(F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))), "")
    return periodic_runs.periodic_runs(docs, keep=["doc_id"]).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
        F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

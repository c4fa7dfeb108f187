"""Word-vector stance scoring.

An article's vector is the mean of the vectors of its known tokens.  Each
lexicon keyword has two anchors: its own vector (the conservative pole, by
convention, whatever the keyword's side) and the mean vector of its antonyms
(the opposing pole).  The article's bias level is its cosine to the keyword
anchor minus its cosine to the antonym anchor.

Scale notes:

* Tokenization explodes letter runs, and for each run its prefixes up to the
  longest vocabulary word, then joins them with the vocabulary words (a
  size-checked broadcast, else a shuffle join that AQE can split on skew).
* Candidate matches are hash-partitioned once on the article key, so the
  longest-prefix choice, the token counts and the mean vector all reuse that
  partitioning with no further shuffle.
* Means are per-dimension ``sum`` aggregates with map-side partial sums;
  nothing is exploded per dimension and no token list is gathered per group.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslean.functions import vectors as V
from newslean.functions.text import letter_runs, split_list, strip_ws
from newslean.operators.common import (BROADCAST_BYTE_LIMIT, BROADCAST_ROW_LIMIT, broadcast_if_small, materialize,
                                       materialize_small, scalar, with_ordinals)
from newslean.session import new_run_dir

CONS_LABEL = "CONS"
PROG_LABEL = "PROG"
NEUTRAL_LABEL = "NEUTRAL"


# ---------------------------------------------------------------- vocabulary

def vector_table_check(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Each word-vector row with the reason it is unusable (null when usable).

    ``dim`` is the most common vector length.  Reasons, in order of
    precedence: null vector, bad length, nan (NaN or infinite element),
    repeated word (the word is on more than one row).
    """
    lengths = (vectors.filter(F.col("vector").isNotNull())
               .groupBy(F.size("vector").alias("n")).count()
               .orderBy(F.desc("count"), F.desc("n")))
    dim = int(scalar(lengths.select("n"), 0))
    repeats = vectors.groupBy("word").agg(F.count(F.lit(1)).alias("_copies"))
    checked = vectors.join(repeats, "word", "left")
    reason = (F.when(F.col("vector").isNull(), F.lit("null vector"))
              .when(F.size("vector") != dim, F.lit("bad length"))
              .when(V.has_non_finite(F.col("vector")), F.lit("nan"))
              .when(F.col("_copies") > 1, F.lit("repeated word")))
    return checked.select("word", F.lit(dim).alias("dim"), reason.alias("reason"), "vector"), dim


@dataclass
class Vocabulary:
    """Usable word vectors (as doubles), their dimension, longest word and size."""

    vectors: DataFrame   # word string, vector array<double>
    dim: int
    max_len: int
    n_words: int | None = None

    def words(self) -> DataFrame:
        return self.vectors.select("word")

    def shipped(self, df: DataFrame) -> DataFrame:
        """``df`` (the vocabulary or a projection of it) broadcast if the vocabulary is small.

        The size bound counts the vectors' bytes (8 per dimension) plus a
        word, so a wide vocabulary falls back to a shuffle join.
        """
        return broadcast_if_small(df, rows=self.n_words, row_bytes=8 * self.dim + 64)


def vocabulary(vectors: DataFrame, path: str | None = None) -> Vocabulary:
    """The usable rows of a word-vector table, written once to the shared folder.

    Every join of a plan then reads the written vocabulary instead of
    re-running the checks, and its size is known without another job.  With
    ``path`` the rows are written there as a table (to be reused by later
    runs), otherwise to the checkpoint folder.
    """
    checked, dim = vector_table_check(vectors)
    usable = checked.filter(F.col("reason").isNull()).select(
        "word", V.to_double(F.col("vector")).alias("vector"))
    if path is None:
        usable, n_words = materialize_small(usable)
    else:
        usable.write.parquet(path)
        usable = vectors.sparkSession.read.parquet(path)
        n_words = usable.count()
    max_len = int(scalar(usable.agg(F.max(F.length("word"))), 0))
    return Vocabulary(usable, dim, max_len, n_words)


# -------------------------------------------------------------- tokenization

# Bytes of text whose matches one task holds; they take about fifty times as much memory.
TASK_TEXT_BYTES = 4 << 20


def text_parts(df: DataFrame, text: Column) -> int | None:
    """How many tasks should share the matches of large texts; None leaves it to the planner.

    Reads the texts once, so ``df`` should be a stored table or a projection of one.
    """
    parts = scalar(df.agg(F.sum(F.octet_length(text))), 0) // TASK_TEXT_BYTES + 1
    return parts if parts > df.sparkSession.sparkContext.defaultParallelism else None


def tokens(df: DataFrame, keys: list[str], text: Column, vocab: Vocabulary,
           prepartitioned: bool = False, max_runs: int | None = None, parts: int | None = None) -> DataFrame:
    """Known tokens per row: (keys..., token, count).

    Runs of letters or digits are tokens when they are vocabulary words;
    otherwise a run gives its longest vocabulary prefix of at least two
    characters, or nothing.  One-character tokens are dropped.  With
    ``max_runs`` only the first that many runs of each text are read.

    Matches are hash-partitioned on ``keys`` once; pass ``prepartitioned``
    when ``df`` is already partitioned on them (for instance because the
    caller joins the results back to ``df``), and no shuffle is added here.
    ``parts`` (see ``text_parts``) is the number of partitions, so that what a
    task holds does not grow with the table.
    """
    token_schema = [*keys, "token", "count"]
    if vocab.max_len < 2:
        return df.select(*keys, F.lit(None).cast("string").alias("token"),
                         F.lit(0).cast("bigint").alias("count")).limit(0).select(*token_schema)
    runs = (df.select(*keys, F.posexplode(letter_runs(text)).alias("_run_no", "run"))
            .filter(F.length("run") >= 2))
    if max_runs is not None:
        runs = runs.filter(F.col("_run_no") < F.lit(int(max_runs)))
    top = F.least(F.length("run"), F.lit(vocab.max_len))
    cands = runs.select(*keys, "_run_no", F.explode(F.transform(
        F.sequence(top, F.lit(2), F.lit(-1)),
        lambda n: F.struct(n.alias("n"), F.substring(F.col("run"), F.lit(1), n).alias("cand")),
    )).alias("c")).select(*keys, "_run_no", F.col("c.n").alias("n"), F.col("c.cand").alias("word"))
    words = vocab.shipped(vocab.words())
    hits = cands.join(words, "word")
    if not prepartitioned:
        hits = hits.repartition(parts, *keys) if parts else hits.repartition(*keys)
    longest = hits.groupBy(*keys, "_run_no").agg(F.max_by("word", "n").alias("token"))
    return longest.groupBy(*keys, "token").agg(F.count(F.lit(1)).alias("count")).select(*token_schema)


def unknown_runs(df: DataFrame, text: Column, vocab: Vocabulary, shortest: int = 2) -> DataFrame:
    """Runs of letters or digits that ``tokens`` drops: (word, occurrences, articles).

    The runs are counted first, so only the distinct ones meet the
    vocabulary.  Each row's runs are sorted to tell which are its first of
    their kind.
    """
    runs = F.col("_runs")
    marked = F.transform(runs, lambda x, i: F.struct(x.alias("word"), ((i == 0) | (F.get(runs, i - 1) != x)).alias("new")))
    counts = materialize(df.select(F.array_sort(letter_runs(text)).alias("_runs")).select(F.explode(marked).alias("r"))
                         .where(F.length("r.word") >= shortest).groupBy("r.word")
                         .agg(F.count(F.lit(1)).alias("occurrences"), F.count_if("r.new").alias("articles")))
    if vocab.max_len < shortest:
        return counts
    starts = F.transform(F.sequence(F.lit(shortest), F.least(F.length("word"), F.lit(vocab.max_len))), lambda n: F.substring(F.col("word"), F.lit(1), n))
    known = (counts.select(F.col("word").alias("run"), F.explode(starts).alias("word"))
             .join(vocab.shipped(vocab.words()), "word", "left_semi").select(F.col("run").alias("word")).distinct())
    return counts.join(known, "word", "left_anti")


def mean_vectors(rows: DataFrame, keys: list[str], vector: str, dim: int,
                 weight: Column | None = None, n_out: str | None = None) -> DataFrame:
    """Weighted element-wise mean of ``vector`` per group of ``keys``."""
    w = weight if weight is not None else F.lit(1)
    rows = rows.withColumn("_w", w)
    aggs = [F.sum("_w").alias("_n"), *V.weighted_vector_sum(vector, "_w", dim)]
    grouped = rows.groupBy(*keys).agg(*aggs)
    cols = [*keys, V.assemble(dim, "_n").alias("vector")]
    if n_out:
        cols.insert(len(keys), F.col("_n").cast("bigint").alias(n_out))
    return grouped.select(*cols)


def article_vectors(tok: DataFrame, keys: list[str], vocab: Vocabulary) -> DataFrame:
    """(keys..., n_tokens, vector): mean over token occurrences, in doubles."""
    vecs = vocab.shipped(vocab.vectors.withColumnRenamed("word", "token"))
    joined = tok.join(vecs, "token")
    return mean_vectors(joined, keys, "vector", vocab.dim, weight=F.col("count"), n_out="n_tokens")


def _run_means(items: DataFrame, keys: list[str], text: str, vocab: Vocabulary,
               min_len: int = 1) -> DataFrame:
    """Mean vector of the vocabulary runs of a short text (repeats counted)."""
    runs = items.select(*keys, F.explode(letter_runs(F.col(text))).alias("word"))
    runs = runs.filter(F.length("word") >= min_len)
    joined = runs.join(vocab.shipped(vocab.vectors), "word")
    return mean_vectors(joined, keys, "vector", vocab.dim)


# ------------------------------------------------------------------- anchors

def _keywords(lexicon: DataFrame) -> DataFrame:
    kw = strip_ws(F.col("keyword"))
    return lexicon.filter(F.col("keyword").isNotNull() & (kw != "")).select(
        "row_no", kw.alias("keyword"), "antonym")


def keyword_anchors(lexicon: DataFrame, vocab: Vocabulary, fallback: bool = True) -> DataFrame:
    """(keyword, own, anchor) per distinct stripped non-blank keyword.

    The anchor is the keyword's own vector; with ``fallback`` an unknown
    keyword takes the mean of its vocabulary runs (any length, repeats
    counted), else null.
    """
    kws = _keywords(lexicon).select("keyword").distinct()
    own = kws.join(vocab.shipped(vocab.vectors.withColumnRenamed("word", "keyword")), "keyword", "left")
    if fallback:
        runs = _run_means(kws, ["keyword"], "keyword", vocab).withColumnRenamed("vector", "run_mean")
        own = own.join(runs, "keyword", "left")
    else:
        own = own.withColumn("run_mean", F.lit(None).cast("array<double>"))
    return own.select("keyword", F.col("vector").isNotNull().alias("own"),
                      F.coalesce("vector", "run_mean").alias("anchor"))


def antonym_anchors(lexicon: DataFrame, vocab: Vocabulary) -> DataFrame:
    """(keyword, row_no, anchor): the opposing anchor of each keyword.

    Each antonym entry gives its own vector, else the mean of its vocabulary
    runs (one-character runs count), else nothing; a row's anchor is the
    unweighted mean of what its entries give.  A keyword on several rows takes
    the anchor of its highest row that has one.
    """
    rows = _keywords(lexicon).filter(F.col("antonym").isNotNull())
    entries = rows.select("row_no", "keyword",
                          F.posexplode(split_list(F.col("antonym"))).alias("e", "entry"))
    own = entries.join(vocab.shipped(vocab.vectors.withColumnRenamed("word", "entry")), "entry", "left")
    runs = _run_means(entries, ["row_no", "e"], "entry", vocab).withColumnRenamed("vector", "run_mean")
    per_entry = (own.join(runs, ["row_no", "e"], "left")
                 .select("row_no", "keyword", F.coalesce("vector", "run_mean").alias("v"))
                 .filter(F.col("v").isNotNull()))
    per_row = mean_vectors(per_entry, ["row_no", "keyword"], "v", vocab.dim)
    best = per_row.groupBy("keyword").agg(F.max_by(F.struct("row_no", "vector"), "row_no").alias("b"))
    return best.select("keyword", F.col("b.row_no").alias("row_no"), F.col("b.vector").alias("anchor"))


# ------------------------------------------------------------------- scoring

def _dim_of(df: DataFrame, col: str) -> int:
    """Length of the first non-null vector of a (small, materialized) table, 0 if none."""
    return int(scalar(df.filter(F.col(col).isNotNull()).select(F.size(col)).limit(1), 0))


def verdict(level: Column, threshold: float) -> Column:
    return (F.when(level > threshold, F.lit(CONS_LABEL))
            .when(level < -threshold, F.lit(PROG_LABEL))
            .otherwise(F.lit(NEUTRAL_LABEL)))


def dual_similarity(df: DataFrame, keyword: str, vector: str, kw_anchor: DataFrame,
                    ant_anchor: DataFrame, threshold: float,
                    anchor_rows: tuple[int, int] | None = None, dim: int | None = None) -> DataFrame:
    """Add sim_cons, sim_prog, scored, bias_level and vector_verdict.

    ``kw_anchor`` and ``ant_anchor`` are (keyword, anchor) tables, joined by
    keyword after a size check.  When the article vector or an anchor is
    missing or has zero norm, both cosines are 0 and ``scored`` is false.
    """
    ka = kw_anchor.select(F.col("keyword").alias(keyword), F.col("anchor").alias("_ka"))
    aa = ant_anchor.select(F.col("keyword").alias(keyword), F.col("anchor").alias("_aa"))
    if anchor_rows is None:
        (ka, n_ka), (aa, n_aa) = materialize_small(ka), materialize_small(aa)
    else:
        n_ka, n_aa = anchor_rows
    width = 8 * (dim if dim is not None else _dim_of(ka, "_ka")) + 64
    ka, aa = broadcast_if_small(ka, rows=n_ka, row_bytes=width), broadcast_if_small(aa, rows=n_aa, row_bytes=width)
    joined = df.join(ka, keyword, "left").join(aa, keyword, "left")
    cos_k = V.cosine(F.col(vector), F.col("_ka"))
    cos_a = V.cosine(F.col(vector), F.col("_aa"))
    scored = cos_k.isNotNull() & cos_a.isNotNull()
    out = (joined
           .withColumn("scored", scored)
           .withColumn("sim_cons", F.when(scored, cos_k).otherwise(F.lit(0.0)))
           .withColumn("sim_prog", F.when(scored, cos_a).otherwise(F.lit(0.0)))
           .withColumn("bias_level", F.col("sim_cons") - F.col("sim_prog"))
           .withColumn("vector_verdict", verdict(F.col("bias_level"), threshold)))
    return out.drop("_ka", "_aa")


# --------------------------------------------------------- vocabulary checks

def protected_terms(lexicon: DataFrame) -> DataFrame:
    """Words tokenization must keep whole: keywords as stored, stripped antonyms."""
    kw = (lexicon.filter(F.col("keyword").isNotNull() & (strip_ws(F.col("keyword")) != ""))
          .select(F.col("keyword").alias("term"), F.lit(1).alias("k"), F.lit(0).alias("a")))
    ant = lexicon.select(F.explode(split_list(F.col("antonym"))).alias("term"),
                         F.lit(0).alias("k"), F.lit(1).alias("a"))
    both = kw.unionByName(ant).groupBy("term").agg(F.max("k").alias("k"), F.max("a").alias("a"))
    kind = (F.when((F.col("k") == 1) & (F.col("a") == 1), F.lit("both"))
            .when(F.col("k") == 1, F.lit("keyword")).otherwise(F.lit("antonym")))
    return both.select("term", kind.alias("kind"))


def unknown_probes(lexicon: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Stripped keywords and antonym entries that are not vocabulary words."""
    kw = _keywords(lexicon).select(F.col("keyword").alias("probe"), F.lit(1).alias("k"))
    ant = lexicon.select(F.explode(split_list(F.col("antonym"))).alias("probe"), F.lit(0).alias("k"))
    probes = kw.unionByName(ant).groupBy("probe").agg(F.max("k").alias("k"))
    missing = probes.join(vocab.shipped(vocab.words().withColumnRenamed("word", "probe")), "probe", "left_anti")
    return missing.select("probe", F.when(F.col("k") == 1, F.lit("keyword")).otherwise(F.lit("antonym")).alias("kind"))


# ------------------------------------------------------------ nearest words

def similar_words(vocab: Vocabulary, probes: DataFrame, k: int = 5) -> DataFrame:
    """The k nearest vocabulary words to each probe by cosine, probe excluded.

    Probe vectors are shipped to every task in blocks of bounded size, and
    probes of zero norm are skipped;
    each Arrow batch of the vocabulary is scored with one matrix product and
    keeps only its own top k per probe, so no (probe, word) pair table is
    ever materialized.  A final per-probe window picks the global top k from
    those few candidates; ties on cosine go to the smaller word.
    """
    # The probe matrix travels to every task, so a block of probes is bounded by bytes.
    max_probes = max(1, BROADCAST_BYTE_LIMIT // (8 * max(vocab.dim, 1) + 64))
    found = (probes.select("probe").distinct().join(vocab.vectors.withColumnRenamed("word", "probe"), "probe")
             .filter(F.exists("vector", lambda x: x != 0)).select("probe", "vector"))
    blocks = found.count() // max_probes + 1
    out_schema = T.StructType([T.StructField("probe", T.StringType()), T.StructField("word", T.StringType()),
                               T.StructField("cosine", T.DoubleType())])
    cands = vocab.vectors.sparkSession.createDataFrame([], out_schema)
    for block in range(blocks):
        part = found if blocks == 1 else found.filter(F.pmod(F.xxhash64("probe"), F.lit(blocks)) == block)
        if rows := part.collect():
            cands = cands.union(_nearest_in_batches(vocab.vectors, rows, k, out_schema))
    w = Window.partitionBy("probe").orderBy(F.desc(F.round("cosine", 12)), F.col("word"))
    ranked = cands.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("probe", F.col("rank").cast("int").alias("rank"), "word", "cosine")


def _nearest_in_batches(vectors: DataFrame, probes: list, k: int, out_schema: T.StructType) -> DataFrame:
    """The k nearest words to each probe within every Arrow batch of the vocabulary."""
    names = [r["probe"] for r in probes]
    mat = np.array([r["vector"] for r in probes], dtype=np.float64)
    shared = vectors.sparkSession.sparkContext.broadcast((names, mat))

    def top_per_batch(batches):
        pnames, pmat = shared.value
        pnorm = np.sqrt((pmat * pmat).sum(axis=1))
        for pdf in batches:
            if pdf.empty:
                continue
            words = pdf["word"].to_numpy()
            w = np.vstack(pdf["vector"].to_numpy()).astype(np.float64)
            wnorm = np.sqrt((w * w).sum(axis=1))
            keep = wnorm > 0
            words, w, wnorm = words[keep], w[keep], wnorm[keep]
            if len(words) == 0:
                continue
            sims = (w @ pmat.T) / np.outer(wnorm, pnorm)
            parts = []
            for j, name in enumerate(pnames):
                s = sims[:, j]
                ok = words != name
                cand_w, cand_s = words[ok], s[ok]
                order = np.lexsort((cand_w, -np.round(cand_s, 12)))[:k]
                parts.append(pd.DataFrame({"probe": name, "word": cand_w[order], "cosine": cand_s[order]}))
            if parts:
                yield pd.concat(parts, ignore_index=True)

    return vectors.mapInPandas(top_per_batch, out_schema)


def probe_keywords(lexicon: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Distinct stripped keywords that are vocabulary words."""
    kws = _keywords(lexicon).select(F.col("keyword").alias("probe")).distinct()
    return kws.join(vocab.words().withColumnRenamed("word", "probe"), "probe", "left_semi")


# ------------------------------------------------------------------ training

# Words that stand at most so far apart count as neighbours, the nearer the more.
NEIGHBOUR_DISTANCE = 5
# Two words at distance d add 1 / d, counted in whole multiples of 1 / NEAR_UNIT.
NEAR_UNIT = math.lcm(*range(1, NEIGHBOUR_DISTANCE + 1))
# How strongly any two neighbours go together at least, so that no word is left without a vector.
LEAST_LINK = 0.01
# Pairs of neighbours that one task counts.
TASK_PAIRS = 4_000_000


def neighbour_links(texts: DataFrame, text: Column, min_count: int) -> tuple[DataFrame, DataFrame, int]:
    """The words seen at least ``min_count`` times, how strongly each goes with its neighbours, and the number of words.

    Words are numbered (``word``, ``id``), and links (``a``, ``b``,
    ``weight``) hold the numbers, each pair once with ``a`` <= ``b``: there
    are far more pairs than words in the texts.  ``weight`` is the logarithm
    of how much more often the two are neighbours than their frequencies
    alone would make them.
    """
    spark = texts.sparkSession
    runs = (texts.select(F.monotonically_increasing_id().alias("row"), letter_runs(text).alias("runs"))
            .select("row", F.posexplode("runs").alias("at", "word")))
    seen = materialize(runs.groupBy("word").count().where(F.col("count") >= min_count))
    words, n_words = materialize_small(with_ordinals(seen, [], "id", start=0, written=True).withColumn("id", F.col("id").cast("int")))
    parts = max(scalar(words.agg(F.sum("count")), 0) * NEIGHBOUR_DISTANCE // TASK_PAIRS, spark.sparkContext.defaultParallelism)

    # Rarer words are left out, but still keep their neighbours apart.
    numbered = runs.join(broadcast_if_small(words.select("word", "id"), rows=n_words), "word").select("row", "at", "id")
    pairs = numbered.repartition(parts, "row").sortWithinPartitions("row", "at").mapInArrow(_near_pairs, "pair bigint, n bigint")
    # Most pairs are rare, so they are not counted before they are shuffled.
    counts = pairs.repartition(parts, "pair").groupBy("pair").agg(F.sum("n").alias("n"))
    path = f"{new_run_dir(spark, 'neighbours')}/counts"
    counts.select(F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("b"),
                  (F.col("n") / NEAR_UNIT).alias("n")).write.parquet(path)
    counts = spark.read.parquet(path)
    ends = counts.select(F.col("a").alias("word"), "n").union(counts.where("a != b").select("b", "n"))
    sums = materialize(ends.groupBy("word").agg(F.sum("n").alias("own")))
    total = scalar(sums.agg(F.sum("own")), 0.0)
    for end in ("a", "b"):
        counts = counts.join(broadcast_if_small(sums.select(F.col("word").alias(end), F.col("own").alias(f"own_{end}")), rows=n_words), end)
    links = counts.select("a", "b", F.greatest(F.log(F.col("n") * total / F.col("own_a") / F.col("own_b")), F.lit(LEAST_LINK)).alias("weight"))
    if n_words > BROADCAST_ROW_LIMIT:  # else the weights are worked out from the counts whenever they are read
        links.write.parquet(path := f"{new_run_dir(spark, 'neighbours')}/links")
        links = spark.read.parquet(path)
    return words, links, n_words


def _near_pairs(batches):
    """The pairs of words near each other among sorted rows of (text, place, word), with their nearness in units."""
    kept = [np.zeros(0, np.int64)] * 3
    for columns in _long_columns(batches):
        old = len(kept[0])  # the last words come again, beside their new neighbours
        rows, at, ids = columns = [np.concatenate(both) for both in zip(kept, columns)]
        pairs, units = [], []
        for k in range(1, NEIGHBOUR_DISTANCE + 1):
            i = np.arange(max(0, old - k), len(rows) - k)
            i = i[(rows[i] == rows[i + k]) & (at[i + k] - at[i] <= NEIGHBOUR_DISTANCE)]
            pairs.append(np.minimum(ids[i], ids[i + k]) << 32 | np.maximum(ids[i], ids[i + k]))
            units.append(NEAR_UNIT // (at[i + k] - at[i]))
        found, where = np.unique(np.concatenate(pairs), return_inverse=True)
        sums = np.bincount(where, np.concatenate(units), len(found)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sums)], names=["pair", "n"])
        kept = [column[-NEIGHBOUR_DISTANCE:] for column in columns]


def _neighbour_sums(links: DataFrame, vectors: DataFrame, n_words: int, dim: int) -> DataFrame:
    """Each word's weighted sum of its neighbours' vectors.

    The vectors travel to the links in blocks of bounded size, so the links
    are never shuffled and no task holds more than a block of sums.  More
    blocks mean further passes over the links.
    """
    blocks = n_words * 8 * dim // BROADCAST_BYTE_LIMIT + 1
    size = n_words // blocks + 1
    parts = []
    for block in range(blocks):
        rows = vectors.where(F.col("id") % blocks == block).toArrow()
        near = np.zeros((dim, size))
        near[:, rows["id"].to_numpy() // blocks] = rows["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dim).T
        shared = vectors.sparkSession.sparkContext.broadcast(near)
        for own in range(blocks):
            def add(batches, shared=shared, own=own):
                total = np.zeros((dim, size))
                for a, b, weights in _long_columns(batches):
                    back = a != b  # a link holds in both directions
                    words, others, weights = np.append(a, b[back]), np.append(b, a[back]), np.append(weights, weights[back])
                    if blocks > 1:
                        here = (words % blocks == own) & (others % blocks == block)
                        words, others, weights = words[here] // blocks, others[here] // blocks, weights[here]
                    for k, values in enumerate(shared.value):
                        total[k] += np.bincount(words, weights * values[others], size)
                found = np.flatnonzero(total.any(0))
                for at in range(0, len(found), 10_000):
                    some = found[at:at + 10_000]
                    yield pa.RecordBatch.from_arrays([pa.array((some * blocks + own).astype(np.int32)), pa.array(list(total[:, some].T))], names=["id", "vector"])

            parts.append(links.mapInArrow(add, "id int, vector array<double>"))
    summed = reduce(DataFrame.union, parts).withColumn("one", F.lit(1.0)).groupBy("id").agg(*V.weighted_vector_sum("vector", "one", dim))
    return summed.withColumn("one", F.lit(1.0)).select("id", V.assemble(dim, "one").alias("vector"))


def _long_columns(batches, rows: int = 500_000):
    """The columns of record batches as arrays of about ``rows`` values."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield [column.to_numpy() for column in pa.Table.from_batches(held).columns]
            held = []
    if held:
        yield [column.to_numpy() for column in pa.Table.from_batches(held).columns]


def _products(vectors: DataFrame, dim: int) -> np.ndarray:
    """The ``dim`` x ``dim`` matrix of products between the components, summed over all rows."""
    def of_part(batches):
        total = np.zeros((dim, dim))
        for batch in batches:
            if len(batch):
                rows = np.vstack(batch["vector"])
                total += rows.T @ rows
        yield pd.DataFrame({"place": np.arange(dim * dim), "value": total.ravel()})

    sums = vectors.select("vector").mapInPandas(of_part, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    out = np.zeros(dim * dim)
    for row in sums.collect():
        out[row["place"]] = row["value"]
    return out.reshape(dim, dim)


def _turned(vectors: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Every vector times a small matrix."""
    def turn(batches):
        for batch in batches:
            if len(batch):
                yield batch.assign(vector=list(np.vstack(batch["vector"]) @ matrix))

    return vectors.mapInPandas(turn, "id int, vector array<double>")


def train_vectors(texts: DataFrame, text: Column, dim: int = 32, min_count: int = 5, seed: int = 42, rounds: int = 5) -> DataFrame:
    """Learn word vectors from which words stand near each other.

    The matrix of neighbour links is factorised by subspace iteration: each
    round sums every word's neighbours' vectors and straightens the result
    with a ``dim`` x ``dim`` matrix. Besides that matrix only the vectors pass
    the driver, in blocks of bounded size, whatever the number of texts.

    Returns (word, vector array<float>) for every run of letters or digits
    seen at least ``min_count`` times, usable as a word-vector table. A word
    that never has a neighbour gets a zero vector.
    """
    words, links, n_words = neighbour_links(texts, text, min_count)
    start = [(F.pmod(F.xxhash64("word", F.lit(seed), F.lit(k)), F.lit(1 << 20)) / float(1 << 19) - 1.0) for k in range(dim)]
    vectors = words.select("id", F.array(*start).alias("vector"))
    for step in range(rounds):
        summed = materialize(_neighbour_sums(links, vectors, n_words, dim))
        strength, axes = np.linalg.eigh(_products(summed, dim))
        real = strength > 1e-9 * max(strength.max(), 1e-300)  # fewer words than dimensions leave some empty
        scale = np.where(real, np.where(real, strength, 1.0) ** (-0.25 if step == rounds - 1 else -0.5), 0.0)
        vectors = _turned(summed, axes * scale)
    return words.join(vectors, "id", "left").select(
        "word", F.coalesce(F.transform("vector", lambda x: x.cast("float")), F.array_repeat(F.lit(0.0).cast("float"), dim)).alias("vector"))

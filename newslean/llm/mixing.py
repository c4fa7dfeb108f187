"""Mix sources to target weights.

Every source gets a share of the mix by its weight, up to a number of passes
over its texts. A target above the source's size is met by complete passes
first; the rest of it is filled by weighted sampling without replacement:
each document draws an exponential key that its quality makes smaller, and
the documents with the smallest keys are taken until the budget is spent.
Everything is made of DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslean.llm.ordering import with_running_sums
from newslean.operators.common import broadcast_if_small, materialize, with_ordinals

#: The mix holds this many times the words of all documents, and a document comes at most so many times.
MIX_SHARE = 1.5
MOST_PASSES = 2
#: Weights of the sources in order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)


def word_count(text: str = "text") -> Column:
    """Words of a text, cut at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def text_quality(text: str, words: Column) -> Column:
    """How readily a document is sampled: prose 1, very short texts and texts of odd word length less."""
    length = F.length(text) / F.greatest(words, F.lit(1))
    return F.when(words < 20, 0.5).otherwise(1.0) * F.when(F.coalesce(length, F.lit(0.0)).between(3, 15), 1.0).otherwise(0.5)


def sampling_key(id: str, text: str, quality: Column, seed: int) -> Column:
    """An exponential draw divided by the quality; the same in every run."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id), F.col(text)), 11)
    return -F.log((bits + 0.5) / F.lit(float(1 << 53))) / quality


def repeated_weights(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """Give the sources, in the order of their names with null last, the repeating weights."""
    ranked = with_ordinals(sizes, [F.col("source").asc_nulls_last()], "_place", 0)
    pick = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("_place") % len(weights) + 1).cast("int"))
    return ranked.withColumn("weight", pick).drop("_place")


def source_targets(sources: DataFrame, share: float = MIX_SHARE, passes: int = MOST_PASSES) -> DataFrame:
    """Add ``target`` to sources that have ``size`` and ``weight``.

    The targets sum up to ``share`` times all sizes and follow the weights.
    A target stops at ``passes`` times its source's size; what is left over
    is shared by weight among the others until none is above. If all stop,
    the mix is smaller. Sources of weight 0 get nothing.
    """
    sources = materialize(sources)
    level, full = 0.0, -1
    while True:  # target = weight * level; each round lets at least one more source stop
        stops = F.col("weight") * level >= passes * F.col("size")
        row = sources.agg(F.sum("size").alias("all"), F.count_if(stops).alias("full"), F.sum(F.when(stops, passes * F.col("size"))).alias("spent"),
                          F.sum(F.when(~stops, F.col("weight"))).alias("weights")).first()
        if row["full"] == full or not row["weights"]:
            break
        full, level = row["full"], (share * (row["all"] or 0) - (row["spent"] or 0)) / row["weights"]
    return sources.withColumn("target", F.when(stops, (passes * F.col("size")).cast("double")).otherwise(F.col("weight") * level))


def _measured(docs: DataFrame, id: str, text: str, source: str, quality: Column | None, seed: int, *more: Column) -> DataFrame:
    """Each document's id, source, size and sampling key; columns of these names in ``docs`` do no harm."""
    size = word_count(text)
    key = sampling_key(id, text, text_quality(text, size) if quality is None else quality, seed)
    return docs.select(*more, F.col(id).alias("id"), F.col(source).cast("string").alias("source"), size.alias("size"), key.alias("key"))


def mix_plan(measured: DataFrame, weights=repeated_weights, share: float = MIX_SHARE, passes: int = MOST_PASSES) -> DataFrame:
    """Per source: ``size``, ``target``, whole ``passes``, and the last key and id that the rest of the budget takes."""
    sources = source_targets(weights(measured.groupBy("source").agg(F.sum("size").alias("size"))), share, passes)
    sources = materialize(sources.withColumn("passes", F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(1))
                          .withColumn("rest", F.col("target") - F.col("passes") * F.col("size")))
    summed = with_running_sums(measured.where("size > 0"), ["source", "key", "id"], {"before": "size"})
    starts = summed.groupBy("source").agg(F.min("before").alias("start"))
    budget = sources.alias("s").join(starts.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select("s.source", "start", "rest")
    taken = (summed.alias("d").join(broadcast_if_small(materialize(budget)).alias("b"), F.col("d.source").eqNullSafe(F.col("b.source")))
             .where(F.col("before") - F.col("start") + F.col("size") / 2 <= F.col("rest")))
    last = taken.groupBy("d.source").agg(F.max(F.struct("key", "id")).alias("last"))
    return materialize(sources.alias("s").join(last.alias("l"), F.col("s.source").eqNullSafe(F.col("l.source")), "left")
                       .select("s.source", F.col("size").alias("source_size"), "target", "passes", "last"))


def _with_copies(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns and ``copies``, how often the mix takes each document; texts without words come once."""
    again = F.coalesce(F.struct("key", "id") <= F.col("last"), F.lit(False))
    return (measured.alias("m").join(broadcast_if_small(plan).alias("p"), F.col("m.source").eqNullSafe(F.col("p.source"))).drop(F.col("p.source"))
            .withColumn("copies", F.when(F.col("size") > 0, F.col("passes") + again.cast("int")).otherwise(1)))


def mix_counts(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", quality: Column | None = None,
               weights=repeated_weights, share: float = MIX_SHARE, passes: int = MOST_PASSES, seed: int = 17) -> DataFrame:
    """How much of each document the mix takes.

    Returns the id, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``copies`` and ``taken`` (words, copies counted). ``quality`` is a
    positive column expression; ``weights`` turns the table of sources
    (``source``, ``size``) into one that also has ``weight``.

    Null sources form a source of their own. Null and empty texts have size 0
    and come once. Rows that are equal share a key, so they are taken or left
    together. A source's words come within half a document of its target.
    """
    measured = materialize(_measured(docs, id, text, source, quality, seed))
    return (_with_copies(measured, mix_plan(measured, weights, share, passes))
            .select(F.col("id").alias(id), "source", "size", "source_size", "target", F.col("copies").cast("bigint").alias("copies"),
                    (F.col("size") * F.col("copies")).cast("bigint").alias("taken")))


def mixed(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", quality: Column | None = None,
          weights=repeated_weights, share: float = MIX_SHARE, passes: int = MOST_PASSES, seed: int = 17) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its columns unchanged.

    The texts are not shuffled: the plan has one small row per source, and
    each document finds out by its own key how often it comes.
    """
    measured = materialize(_measured(docs, id, text, source, quality, seed))
    plan = mix_plan(measured, weights, share, passes)
    row = F.struct(*docs.columns).alias("row")
    keyed = _measured(docs, id, text, source, quality, seed, row)
    return _with_copies(keyed, plan).select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")

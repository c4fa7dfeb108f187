"""Learn from a corpus where words end and their particles begin.

Korean particles and endings are written onto the word, so one word comes in
many forms. A stem shows by the variety of what follows it, an ending by the
number of such stems that it follows. Nothing but the corpus is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslean.operators.common import broadcast_if_small, materialize

SHORTEST_STEM = 2
LONGEST_ENDING = 3
# A stem that is seen in one form only says next to nothing.
LONE_FORM = 0.9


def word_stems(words: DataFrame) -> DataFrame:
    """The stem of each distinct ``word``: the word or a prefix of it; other columns pass through.

    Every way to part a word is weighed by the forms of its stem and the
    square root of the stems of its ending; ties go to the shorter stem. Words
    no longer than the shortest stem stay whole. Few texts show few forms of a
    word, so stems get better with the size of the corpus.
    """
    size = F.length("word")
    parted = words.where(size > SHORTEST_STEM).select(
        "word", F.explode(F.sequence(F.greatest(size - LONGEST_ENDING, F.lit(SHORTEST_STEM)), size)).alias("n")).select(
        "word", F.substring("word", F.lit(1), F.col("n")).alias("stem"), F.substring("word", F.col("n") + 1, F.lit(LONGEST_ENDING)).alias("ending"))
    # Short words are forms of their stem too, though there is nothing to choose.
    short = words.where(size == SHORTEST_STEM).select(F.col("word").alias("stem"))
    forms = parted.select("stem").union(short).groupBy("stem").agg(F.count(F.lit(1)).alias("forms"))
    weighed = materialize(parted.join(forms, "stem"))
    # An ending of one stem needs no row: it counts as 1 below.
    endings = weighed.where("forms > 1").groupBy("ending").agg(F.count(F.lit(1)).alias("stems")).where("stems > 1")
    weight = (F.col("forms") - F.lit(LONE_FORM)) * F.sqrt(F.coalesce("stems", F.lit(1)))
    best = (weighed.join(broadcast_if_small(endings), "ending", "left").groupBy("word")
            .agg(F.max_by("stem", F.struct(weight, -F.length("stem"))).alias("stem")))
    return words.join(best, "word", "left").withColumn("stem", F.coalesce("stem", "word"))

"""Find and mask personal data, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their
form. Masking them is not enough where other words of the text point to the
same person: how often a word and an entity share a text, compared with how often
either occurs in the whole corpus, tells how much of the entity the word
discloses. Words that disclose too much are generalised or removed. All of
this runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslean.operators.common import broadcast_if_small, materialize

#: What each kind looks like, in the order in which spans are listed. Possessive quantifiers keep the search linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Matches of one text are placed in runs of so many.
RUN_MATCHES = 64
#: An entity and a word must meet in so many different texts before their frequency means anything.
LEAST_TEXTS = 2
#: Share of an entity's information that a word may disclose before it is generalised, and before it is removed.
GENERALISE, REMOVE = 0.5, 0.8
#: Hashes of texts up to this number are broadcast.
BROADCAST_KEYS = 1_000_000

_WORD = r"[\p{L}\p{N}]+"
#: A few hundred characters and the rest of their last word.
_PIECE = r"(?s).{1,400}[\p{L}\p{N}]*+"


def _is_real(kind: str, found: Column) -> Column:
    """The checks that a match must pass besides its form."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return found.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "card":
        values = F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), lambda c, i: (
            F.when(i % 2 == 0, c.cast("int")).otherwise((c.cast("int") * 2 / 10).cast("int") + c.cast("int") * 2 % 10)))
        return F.length(digits).between(13, 19) & F.when(F.length(digits) <= 19, F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0)
    return F.lit(True)


def _matches(text: Column, pattern: str, real=None) -> Column:
    """Start, end and content of every match, in characters; what lies between matches tells their places.

    Appending to an array copies it, so matches are placed a run at a time and
    the runs are put together at the end.
    """
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    nothing = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def place(done: Column, m: Column) -> Column:
        start = done["at"] + F.length(m["gap"])
        end = start + F.length(m["found"])
        return F.struct(end.alias("at"), F.array_append(done["spans"], F.struct(start.alias("start"), end.alias("end"), m["found"].alias("found"))).alias("spans"))

    # The outer transform has one element; it binds the matches to a name, so that they are searched for once.
    matches = F.arrays_zip(gaps.alias("gap"), found.alias("found"))
    cut = F.transform(F.array(matches), lambda all: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(all) - 1, F.lit(1)), F.lit(RUN_MATCHES)),
        lambda i: F.slice(all, i, F.least(F.lit(RUN_MATCHES), F.size(all) - i))))[0]
    placed = F.flatten(F.transform(F.aggregate(
        cut, F.array(F.struct(F.lit(0).alias("at"), nothing.alias("spans"))),
        lambda done, run: F.array_append(done, F.aggregate(run, F.struct(F.element_at(done, -1)["at"].alias("at"), nothing.alias("spans")), place))),
        lambda run: run["spans"]))
    if real is not None:
        placed = F.filter(placed, lambda s: real(s["found"]))
    return F.when(text.rlike(pattern), placed).otherwise(nothing)


def with_private_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a column for each kind (``email``, ``ip``, ``card``, ``phone``): an array of start, end and content.

    Matches are the leftmost ones that do not overlap within their kind. IP
    parts are at most 255, cards have 13 to 19 digits that pass the Luhn
    check, phone numbers 9 to 15 digits; a match that fails is dropped.
    Null and empty texts have empty arrays.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({kind: _matches(whole, pattern, lambda found, kind=kind: _is_real(kind, found)) for kind, pattern in PATTERNS.items()})


def _moved(spans: Column, by: Column, **more: Column) -> Column:
    """Spans further on by so many characters, with more fields."""
    return F.transform(spans, lambda s: F.struct((by + s["start"]).alias("start"), (by + s["end"]).alias("end"), s["found"].alias("found"),
                                                 *(value.alias(name) for name, value in more.items())))


def _all_spans() -> Column:
    """The spans of all kinds in one array, each with its kind."""
    return F.concat(*(_moved(F.col(kind), F.lit(0), kind=F.lit(kind)) for kind in PATTERNS))


def _broadcast_lists(rows: DataFrame, lists: str) -> DataFrame:
    """Broadcast ``rows`` if they are small, by the mean length of their column ``lists``."""
    return broadcast_if_small(rows, row_bytes=64 + int(48 * (rows.agg(F.avg(F.size(lists))).first()[0] or 0)))


def _different_texts(docs: DataFrame, text: str) -> tuple[DataFrame, int]:
    """Every text once, as ``text``, and how many there are; only texts that have copies are shuffled."""
    rows = docs.where(F.col(text).isNotNull()).select(F.xxhash64(text).alias("doc"), F.col(text).alias("text"))
    sizes = materialize(rows.groupBy("doc").agg(F.count("*").alias("rows")))
    copied = broadcast_if_small(sizes.where("rows > 1").select("doc"), BROADCAST_KEYS)
    return rows.join(copied, "doc", "left_anti").union(rows.join(copied, "doc").dropDuplicates(["doc"])).select("text"), sizes.count()


def _words(text: str) -> Column:
    """The distinct words of a text in lower case."""
    return F.array_distinct(F.transform(F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))), F.lower))


def _placed_words(texts: DataFrame) -> DataFrame:
    """Every word of every text: ``doc``, ``start``, ``end`` and ``word`` in lower case; long texts are read in pieces."""
    pieces = texts.select("doc", F.explode(_matches(F.col("text"), _PIECE)).alias("piece"))
    return (pieces.select("doc", F.explode(_moved(_matches(F.col("piece.found"), _WORD), F.col("piece.start"))).alias("w"))
            .select("doc", "w.start", "w.end", F.lower("w.found").alias("word")))


def revealing_words(docs: DataFrame, found: DataFrame, text: str = "text", least: int = LEAST_TEXTS, threshold: float = GENERALISE) -> DataFrame:
    """Words in texts with an entity that disclose it, wherever they stand: ``doc``, ``start``, ``end``, ``disclosure``.

    ``found`` has a row per document with entities: ``doc`` (a hash that tells
    texts apart), ``text`` and ``spans``. A word's disclosure of an entity is
    their pointwise mutual information over the documents of the corpus,
    divided by the entity's own information: 1 for a word that occurs only
    where the entity does. Repeated texts count once. Parts of an address
    are words too, so a name in it is found where it stands alone.

    Entities that occur in the same texts are disclosed by the same words, so
    they are weighed as one.
    """
    held = materialize(found.select("doc", F.explode("spans").alias("e")).select("doc", F.concat("e.kind", F.lit(":"), F.lower("e.found")).alias("entity")).distinct())
    same = F.struct(F.count("*").alias("n"), F.bit_xor("doc").alias("high"), F.bit_xor(F.xxhash64("doc", F.lit(1))).alias("low"))
    entities = materialize(held.groupBy("entity").agg(same.alias("texts")).where(F.col("texts.n") >= least))
    owners = materialize(held.join(broadcast_if_small(entities), "entity").groupBy("doc").agg(F.collect_set("texts").alias("owners")))
    found = materialize(found.select("doc", "text").dropDuplicates(["doc"]).join(_broadcast_lists(owners, "owners"), "doc"))
    beside = found.select("doc", "owners", F.explode(_words("text")).alias("word")).select("doc", "word", F.explode("owners").alias("texts"))
    pairs = materialize(beside.groupBy("texts", "word").agg(F.count("*").alias("both")).where(F.col("both") >= least))
    if pairs.isEmpty():
        return _placed_words(found).select("doc", "start", "end", F.lit(0.0).alias("disclosure")).limit(0)
    texts, total = _different_texts(docs, text)
    spread = texts.select(F.explode(_words("text")).alias("word")).groupBy("word").agg(F.count("*").alias("word_texts")).where(F.col("word_texts") >= least)
    total = F.lit(float(total))
    shared = F.log(total * F.col("both") / (F.col("word_texts") * F.col("texts.n")))
    told = materialize(pairs.join(broadcast_if_small(materialize(spread)), "word")
                       .withColumn("disclosure", shared / F.log(F.greatest(total, F.lit(2.0)) / F.col("texts.n") + 1e-9))
                       .where(F.col("disclosure") >= threshold).select("texts", "word", "disclosure"))
    revealing = materialize(beside.join(broadcast_if_small(told), ["texts", "word"]).groupBy("doc", "word").agg(F.max("disclosure").alias("disclosure")))
    return _placed_words(found).join(broadcast_if_small(revealing), ["doc", "word"]).select("doc", "start", "end", "disclosure")


def private_spans(docs: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """All spans to mask in every document.

    Returns the id, ``doc`` (a hash of id and text), one array per kind and
    ``terms``, the words that disclose an entity of the text, with start, end
    and disclosure, by start. Every row of ``docs`` gives one row. Terms
    inside an entity's own span are left out.
    """
    key = F.xxhash64(text)
    spans = materialize(with_private_spans(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), "text")
                        .select("id", key.alias("doc"), *PATTERNS))
    some = spans.where(" or ".join(f"size({kind}) > 0" for kind in PATTERNS)).select("doc", _all_spans().alias("spans")).dropDuplicates(["doc"])
    some = materialize(some)
    found = docs.select(key.alias("doc"), F.col(text).alias("text")).join(broadcast_if_small(some, row_bytes=256), "doc")
    terms = (revealing_words(docs, found, text, **options).join(broadcast_if_small(some, row_bytes=256), "doc")
             .where(~F.exists("spans", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start"))))
             .groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "end", "disclosure"))).alias("terms")))
    return (spans.join(_broadcast_lists(materialize(terms), "terms"), "doc", "left")
            .withColumn("terms", F.coalesce("terms", F.array().cast("array<struct<start:int,end:int,disclosure:double>>")))
            .withColumnRenamed("id", id))


def sanitised(docs: DataFrame, id: str = "doc_id", text: str = "text", remove: float = REMOVE, **options) -> DataFrame:
    """The documents with personal data masked in their text; other columns stay.

    Entities become their kind in brackets. A word that discloses at least
    ``remove`` of one is removed, a word above the lower threshold becomes
    ``[word]``. Of overlapping spans the first one is masked as far as it
    reaches, and the next from there on.
    """
    spans = private_spans(docs, id, text, **options)
    marks = F.sort_array(F.concat(
        F.transform(_all_spans(), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.concat(F.lit("["), s["kind"], F.lit("]")).alias("mask"))),
        F.transform("terms", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.when(s["disclosure"] >= remove, "").otherwise("[word]").alias("mask")))))
    masks = materialize(spans.where(" or ".join(f"size({kind}) > 0" for kind in (*PATTERNS, "terms"))).select("doc", marks.alias("marks")).dropDuplicates(["doc"]))
    whole = F.col(text)
    done = F.aggregate("marks", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), lambda a, m: F.struct(
        F.greatest(a["at"], m["end"]).alias("at"),
        F.when(m["end"] <= a["at"], a["out"]).otherwise(F.concat(a["out"], F.substring(whole, a["at"] + 1, F.greatest(m["start"] - a["at"], F.lit(0))), m["mask"])).alias("out")))
    clean = F.concat(done["out"], F.substring(whole, done["at"] + 1, F.length(whole)))
    return (docs.withColumn("doc", F.xxhash64(text)).join(_broadcast_lists(masks, "marks"), "doc", "left")
            .withColumn(text, F.when(F.col("marks").isNotNull(), clean).otherwise(whole)).select(*docs.columns))

"""Weighted-lexicon scoring: load, expand, match, score and judge.

The lexicon is a small ordered table of keywords, each with a side
(progressive or conservative), a weight, synonyms and antonyms.  An article
scores, per side, the sum of the weights of the distinct terms its text
contains as case-sensitive substrings.

Matching runs as one projection over the article table, with no shuffle and
no Python worker: each text is read once for places where a term of the
expanded list (bounded in size and checked) can begin, and only those few
terms are searched for.  A longer list is searched for with an automaton in
Arrow batches, again without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslean.functions.text import split_list, sql_string, strip_ws
from newslean.operators.common import TooLargeToInline, gather_bounded
from newslean.operators.terms import INLINE_TERMS, contained_rows

# Sides of the lexicon: progressive and conservative.
PROG = "진보"
CONS = "보수"
TENDENCIES = (PROG, CONS)

# Lexicon verdicts: progressive leads, conservative leads, undecidable (0 to 0),
# neutral (a non-zero tie), and the marker for an empty lexicon.
VERDICT_PROG = "진보 우세"
VERDICT_CONS = "보수 우세"
VERDICT_UNDECIDED = "판단 불가"
VERDICT_NEUTRAL = "중립"
VERDICT_ERROR = "Error"


def load_lexicon(lexicon: DataFrame) -> DataFrame:
    """Validate each lexicon row and split its comma lists.

    ``reason`` is null for a usable row, else the first failed check of:
    null keyword, blank keyword (after stripping), bad tendency.
    """
    kw = strip_ws(F.col("keyword"))
    reason = (F.when(F.col("keyword").isNull(), F.lit("null keyword"))
              .when(kw == "", F.lit("blank keyword"))
              .when(~F.coalesce(F.col("tendency").isin(*TENDENCIES), F.lit(False)), F.lit("bad tendency")))
    return lexicon.select(
        F.col("row_no").cast("int").alias("row_no"),
        "category",
        kw.alias("keyword_clean"),
        "tendency",
        F.col("weight").cast("bigint").alias("weight"),
        split_list(F.col("synonyms")).alias("synonyms_list"),
        split_list(F.col("antonym")).alias("antonyms_list"),
        reason.alias("reason"),
        F.col("keyword").alias("keyword_raw"),
    )


def valid_rows(lexicon: DataFrame) -> DataFrame:
    """Usable lexicon rows, with stripped keyword and list columns."""
    return load_lexicon(lexicon).filter(F.col("reason").isNull())


def expand_lexicon(lexicon: DataFrame) -> DataFrame:
    """One row per distinct term: (term, position, tendency, weight).

    In row order each usable row yields its keyword then its synonyms.  A
    term keeps the position of its first occurrence and the side and weight
    of its last one.  The lexicon is a bounded dimension table, so ranking
    its few hundred distinct terms in one window is cheap.
    """
    rows = valid_rows(lexicon)
    entries = rows.select(
        "row_no", "tendency", "weight",
        F.posexplode(F.concat(F.array(F.col("keyword_clean")), F.col("synonyms_list"))).alias("idx", "term"),
    )
    order = F.struct(F.col("row_no"), F.col("idx"))
    per_term = entries.groupBy("term").agg(
        F.min(order).alias("first"),
        F.max_by(F.struct("tendency", "weight"), order).alias("last"),
    )
    return per_term.select(
        "term",
        F.row_number().over(Window.orderBy("first")).cast("int").alias("position"),
        F.col("last.tendency").alias("tendency"),
        F.col("last.weight").alias("weight"),
    )


_MATCH_TYPE = "array<struct<term:string,position:int,tendency:string,weight:bigint>>"


def gather_terms(terms: DataFrame) -> list | None:
    """The expanded terms in lexicon order, or None when too many to inline."""
    try:
        rows = gather_bounded(terms.select("term", "position", "tendency", "weight"), INLINE_TERMS)
    except TooLargeToInline:
        return None
    return sorted(rows, key=lambda r: r["position"])


def _term_sql(r) -> str:
    weight = "CAST(NULL AS BIGINT)" if r["weight"] is None else f"CAST({int(r['weight'])} AS BIGINT)"
    return (f"named_struct('term', {sql_string(r['term'])}, 'position', {int(r['position'])}, "
            f"'tendency', {sql_string(r['tendency'])}, 'weight', {weight})")


def _found_terms_sql(rows: list, text: str) -> str:
    """SQL for the array of the terms that ``text`` contains, in lexicon order.

    Testing every term on every text costs terms times characters.  Instead,
    each pair of neighbouring characters is looked up among the first pairs
    of the terms, and only the terms found that way are searched for.  Terms
    of one character are looked up by it.
    """
    by_start: dict[str, list[str]] = {}
    for r in rows:
        by_start.setdefault(r["term"][:2], []).append(_term_sql(r))
    sizes = sorted({len(s) for s in by_start})
    places = ", ".join(f"regexp_extract_all({text}, '(?s)(?=(.{{{size}}}))')" for size in sizes)
    starts = f"array_distinct(filter(concat({places}), s -> s IN ({', '.join(map(sql_string, by_start))})))"
    terms = ", ".join(f"{sql_string(s)}, array({', '.join(own)})" for s, own in by_start.items())
    candidates = f"flatten(transform({starts}, s -> element_at(map({terms}), s)))"
    found = f"filter({candidates}, t -> instr({text}, t.term) > 0)"
    return f"array_sort({found}, (a, b) -> a.position - b.position)"


def match_terms(df: DataFrame, terms: DataFrame, text: Column, out: str = "matched",
                rows: list | None = None) -> DataFrame:
    """Add ``out``: the array of term structs whose term occurs in ``text``.

    Terms keep their lexicon position order; each matches once however often
    it occurs, overlapping terms all match.  The text is projected once into
    its own column and searched within its row, so the match needs no
    shuffle.  ``rows`` may pass terms already gathered with
    :func:`gather_terms`.
    """
    if rows is None:
        rows = gather_terms(terms)
    if rows is None:
        found = contained_rows(terms.select("position", "term", "tendency", "weight"), "term", [text])
        return df.withColumn(out, F.transform(found, lambda m: F.struct(
            *(m[c].alias(c) for c in ("term", "position", "tendency", "weight")))))
    if not rows:
        return df.withColumn(out, F.array().cast(_MATCH_TYPE))
    with_text = df.withColumn("_text", F.coalesce(text, F.lit("")))
    # One SQL expression string keeps building the plan to a single call,
    # however many terms there are.
    return with_text.withColumn(out, F.expr(_found_terms_sql(rows, "_text"))).drop("_text")


def side_sum(matched: Column, side: str) -> Column:
    """Sum of the weights of one side's matched terms; a null weight adds nothing."""
    return F.aggregate(F.filter(matched, lambda t: t["tendency"] == side), F.lit(0).cast("bigint"),
                       lambda acc, t: acc + F.coalesce(t["weight"], F.lit(0).cast("bigint")))


def verdict(prog: Column, cons: Column) -> Column:
    """Which side leads: 0 to 0 is undecidable, any other tie neutral."""
    return (F.when(prog > cons, F.lit(VERDICT_PROG))
            .when(cons > prog, F.lit(VERDICT_CONS))
            .when((prog == 0) & (cons == 0), F.lit(VERDICT_UNDECIDED))
            .otherwise(F.lit(VERDICT_NEUTRAL)))


def score_articles(df: DataFrame, lexicon: DataFrame, text: Column) -> DataFrame:
    """Add matched_terms, n_matched, prog_score, cons_score and lexicon_verdict."""
    terms = expand_lexicon(lexicon)
    rows = gather_terms(terms)
    matched = match_terms(df, terms, text, "_matched", rows=rows)
    has_terms = bool(rows) if rows is not None else True
    prog = side_sum(F.col("_matched"), PROG)
    cons = side_sum(F.col("_matched"), CONS)
    out = (matched
           .withColumn("matched_terms", F.array_join(F.transform("_matched", lambda t: t["term"]), ", "))
           .withColumn("n_matched", F.size("_matched").cast("int"))
           .withColumn("prog_score", prog if has_terms else F.lit(0).cast("bigint"))
           .withColumn("cons_score", cons if has_terms else F.lit(0).cast("bigint")))
    judged = out.withColumn(
        "lexicon_verdict",
        verdict(F.col("prog_score"), F.col("cons_score")) if has_terms else F.lit(VERDICT_ERROR))
    return judged.drop("_matched")


def term_hits(df: DataFrame, lexicon: DataFrame, text: Column, by: list[str]) -> DataFrame:
    """Articles per (term, *by) whose text contains the term.

    The per-article match arrays are exploded and counted with a partial
    (map-side) aggregate, so a hot category or term costs one row per task
    before the shuffle.
    """
    terms = expand_lexicon(lexicon)
    matched = match_terms(df, terms, text, "_matched")
    return (matched.select(*by, F.explode(F.transform("_matched", lambda t: t["term"])).alias("term"))
            .groupBy("term", *by).agg(F.count(F.lit(1)).alias("articles")))


def term_impact(df: DataFrame, terms: DataFrame, text: Column) -> DataFrame:
    """Per term: rows whose text has it, and those whose verdict would differ without it.

    Each row judges its own matches, so only (term, changed) pairs are
    counted, with a partial aggregate before the shuffle.
    """
    matched = (match_terms(df, terms, text, "_matched").select("_matched")
               .withColumn("_prog", side_sum(F.col("_matched"), PROG)).withColumn("_cons", side_sum(F.col("_matched"), CONS)))
    # Exploding the plain column would make the planner search every text twice:
    # once to drop rows without matches, once for the matches themselves.
    own = F.transform("_matched", lambda t: F.struct(t["term"], t["tendency"], F.coalesce(t["weight"], F.lit(0)).alias("weight")))
    hit = matched.select("_prog", "_cons", F.explode(own).alias("_hit"))
    without = {side: F.col(total) - F.when(F.col("_hit.tendency") == side, F.col("_hit.weight")).otherwise(0)
               for side, total in ((PROG, "_prog"), (CONS, "_cons"))}
    changed = verdict(F.col("_prog"), F.col("_cons")) != verdict(without[PROG], without[CONS])
    counts = hit.select(F.col("_hit.term").alias("term"), changed.alias("_changed")).groupBy("term").agg(
        F.count(F.lit(1)).alias("articles"), F.count_if("_changed").alias("changed"))
    return terms.select("term", "tendency").join(counts, "term", "left").fillna(0, ["articles", "changed"])


def first_keyword(df: DataFrame, lexicon: DataFrame, title: Column, description: Column,
                  out: str = "keyword") -> DataFrame:
    """The first usable keyword, in lexicon order, in the title or the description.

    Each field is tested on its own, so a keyword spanning the two does not
    count; synonyms are ignored.
    """
    keywords = valid_rows(lexicon).select("row_no", "keyword_clean")
    try:
        rows = gather_bounded(keywords, INLINE_TERMS)
    except TooLargeToInline:
        found = contained_rows(keywords, "keyword_clean", [title, description])
        return df.withColumn(out, F.get(found, F.lit(0))["keyword_clean"])
    ordered = [r["keyword_clean"] for r in sorted(rows, key=lambda r: r["row_no"])]
    if not ordered:
        return df.withColumn(out, F.lit(None).cast("string"))
    # The first keyword found is the first non-null of one test per keyword,
    # in lexicon order; each field is computed once per row.
    fields = df.withColumn("_t", F.coalesce(title, F.lit(""))).withColumn("_d", F.coalesce(description, F.lit("")))
    tests = ", ".join(f"CASE WHEN instr(_t, {sql_string(k)}) > 0 OR instr(_d, {sql_string(k)}) > 0 "
                      f"THEN {sql_string(k)} END" for k in ordered)
    found = F.expr(f"coalesce({tests})") if len(ordered) > 1 else F.expr(tests)
    return fields.withColumn(out, found).drop("_t", "_d")

"""Word-vector reports over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslean.functions import vectors as VF
from newslean.functions.text import joined_text, letter_runs, strip_ws
from newslean.operators import lexicon as lx
from newslean.operators.articles import LABEL_CONS, LABEL_PROG
from newslean.operators.counterparts import counterparts
from newslean.plans import lexicon_reports as lr
from newslean.operators import vectors as vx
from newslean.operators.stems import word_stems
from newslean.operators.common import broadcast_if_small, gather_bounded, materialize, scalar
from newslean.session import new_run_dir
from newslean.sources.tables import read_table

# Verdict thresholds: the live feed and the article scores use 0.02, a
# rescoring run 0.03.
FEED_THRESHOLD = 0.02
RESCORE_THRESHOLD = 0.03


def _vocab(spark, tables_dir) -> vx.Vocabulary:
    return vx.vocabulary(read_table(spark, tables_dir, "word_vectors"))


def vector_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word-vector row with the reason it is unusable (null when usable) and the table's vector
    length.
    """
    checked, _ = vx.vector_table_check(read_table(spark, tables_dir, "word_vectors"))
    return checked.select("word", "dim", "reason")


def protected_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon words tokenization must keep whole: keywords and stripped antonyms."""
    return vx.protected_terms(read_table(spark, tables_dir, "lexicon_terms"))


def unknown_probe_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon keywords and antonyms missing from the vocabulary, to review before scoring."""
    return vx.unknown_probes(read_table(spark, tables_dir, "lexicon_terms"), _vocab(spark, tables_dir))


def _article_text(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "news_articles").select(
        "id", joined_text(F.col("title"), F.col("description")).alias("text"))


def stored_tokens(rows: DataFrame, vocab: vx.Vocabulary) -> DataFrame:
    """Known tokens of stored (id, text) rows, shared by more tasks the more text there is."""
    return vx.tokens(rows, ["id"], F.col("text"), vocab, parts=vx.text_parts(rows, F.col("text")))


def article_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known vocabulary tokens of each stored article with their counts (longest known prefix for words
    with particles).
    """
    return stored_tokens(_article_text(spark, tables_dir), _vocab(spark, tables_dir))


def vocabulary_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the stored articles that vector scoring drops for want of a vector, with their frequency, to
    judge whether a vector table fits the articles.
    """
    return vx.unknown_runs(_article_text(spark, tables_dir).select("text"), F.col("text"), _vocab(spark, tables_dir))


def lexicon_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words outside the lexicon that set the conservative labelled texts apart from the progressive ones.

    ``lean`` is the difference of the word's smoothed log odds in the two
    classes, positive for conservative words.
    """
    texts = materialize(read_table(spark, tables_dir, "labelled_texts").select(
        F.monotonically_increasing_id().alias("row"), "label", "text"))
    tok = vx.tokens(texts, ["row", "label"], F.col("text"), _vocab(spark, tables_dir))
    terms = lx.expand_lexicon(read_table(spark, tables_dir, "lexicon_terms")).select(F.col("term").alias("token"))
    counts = (tok.groupBy("token").agg(F.count_if(F.col("label") == 1).alias("cons_texts"), F.count_if(F.col("label") == 0).alias("prog_texts"))
              .join(broadcast_if_small(terms), "token", "left_anti"))
    cons, prog = texts.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()

    def log_odds(n: str, total: int) -> Column:
        return F.log((F.col(n) + 0.5) / (F.lit(total) - F.col(n) + 0.5))

    return counts.select(F.col("token").alias("word"), "cons_texts", "prog_texts",
                         (log_odds("cons_texts", cons) - log_odds("prog_texts", prog)).alias("lean"))


def article_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored article's mean word vector over its known tokens, repeats counted."""
    vocab = _vocab(spark, tables_dir)
    tok = stored_tokens(_article_text(spark, tables_dir), vocab)
    return vx.article_vectors(tok, ["id"], vocab)


def antonym_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lexicon keyword's opposing anchor: the mean of its antonym entries' vectors."""
    return vx.antonym_anchors(read_table(spark, tables_dir, "lexicon_terms"), _vocab(spark, tables_dir))


def keyword_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lexicon keyword's own vector, or the mean of its known tokens when it is not a vocabulary word."""
    return vx.keyword_anchors(read_table(spark, tables_dir, "lexicon_terms"), _vocab(spark, tables_dir))


def article_vector_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each keyword-tagged article against its keyword's two anchors."""
    vocab = _vocab(spark, tables_dir)
    lexicon = read_table(spark, tables_dir, "lexicon_terms")
    articles = (read_table(spark, tables_dir, "news_articles")
                .filter(F.col("keyword").isNotNull())
                .select("id", strip_ws(F.col("keyword")).alias("kw"),
                        joined_text(F.col("title"), F.col("description")).alias("text")))
    tok = stored_tokens(articles, vocab)
    vecs = vx.article_vectors(tok, ["id"], vocab)
    rows = articles.select("id", "kw").join(vecs, "id", "left")
    scored = vx.dual_similarity(rows, "kw", "vector", vx.keyword_anchors(lexicon, vocab, fallback=True),
                                vx.antonym_anchors(lexicon, vocab), FEED_THRESHOLD, dim=vocab.dim)
    return scored.select("id", "sim_cons", "sim_prog", "bias_level", "vector_verdict", "scored")


def default_probe_keyword(lexicon: DataFrame, vocab: vx.Vocabulary) -> str | None:
    """The first usable keyword, in lexicon order, with both anchors."""
    anchors = vx.antonym_anchors(lexicon, vocab).select("keyword")
    own = vocab.words().withColumnRenamed("word", "keyword")
    cands = (lx.valid_rows(lexicon).select("row_no", F.col("keyword_clean").alias("keyword"))
             .join(own, "keyword", "left_semi").join(anchors, "keyword", "left_semi"))
    return scalar(cands.orderBy("row_no").select("keyword").limit(1))


def keyword_bias_levels(spark: SparkSession, tables_dir: str, keyword: str | None = None) -> DataFrame:
    """Bias level of every article for one caller-given keyword.

    Without a keyword argument the first lexicon keyword that has both
    anchors is used.
    """
    vocab = _vocab(spark, tables_dir)
    lexicon = read_table(spark, tables_dir, "lexicon_terms")
    if keyword is None:
        keyword = default_probe_keyword(lexicon, vocab)
    return bias_levels_for(_article_text(spark, tables_dir), vocab, lexicon, keyword)


def bias_levels_for(articles: DataFrame, vocab: vx.Vocabulary, lexicon: DataFrame, keyword: str | None) -> DataFrame:
    """(id, bias_level, verdict) of each article against one keyword.

    Null for every row when the keyword has no own vector or no antonym
    anchor; 0 for an article with no token or a zero vector.  The verdict is
    CONS above 0 and PROG otherwise.
    """
    tok = stored_tokens(articles, vocab)
    vecs = vx.article_vectors(tok, ["id"], vocab)
    base = articles.select("id").join(vecs, "id", "left")
    own = gather_bounded(vocab.vectors.filter(F.col("word") == F.lit(keyword)).select("vector"), 1)
    ant = gather_bounded(vx.antonym_anchors(lexicon, vocab).filter(F.col("keyword") == F.lit(keyword))
                         .select("anchor"), 1)
    usable = own and ant and any(own[0][0]) and any(ant[0][0])
    if not usable:
        return base.select("id", F.lit(None).cast("double").alias("bias_level"),
                           F.lit(None).cast("string").alias("verdict"))
    joined = base.withColumn("_ka", F.array(*[F.lit(float(x)) for x in own[0][0]])).withColumn(
        "_aa", F.array(*[F.lit(float(x)) for x in ant[0][0]]))
    ck = VF.cosine(F.col("vector"), F.col("_ka"))
    ca = VF.cosine(F.col("vector"), F.col("_aa"))
    level = F.when(ck.isNotNull() & ca.isNotNull(), ck - ca).otherwise(F.lit(0.0))
    out = joined.withColumn("bias_level", level)
    return out.select("id", "bias_level",
                      F.when(F.col("bias_level") > 0, F.lit(vx.CONS_LABEL)).otherwise(F.lit(vx.PROG_LABEL))
                      .alias("verdict"))


def similar_words(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest vocabulary words to each lexicon keyword by cosine, the keyword itself excluded."""
    vocab = _vocab(spark, tables_dir)
    probes = vx.probe_keywords(read_table(spark, tables_dir, "lexicon_terms"), vocab)
    return vx.similar_words(vocab, probes, k)


def counterpart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each classified article the most similar one of the opposing side on the same keyword, saved as a table.

    It lets a reader see how the other side tells the story.
    """
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("content", F.lit("")))
    articles = (read_table(spark, tables_dir, "news_articles").where(F.col("keyword").isNotNull() & F.col("bias").isin(LABEL_CONS, LABEL_PROG))
                .select("id", "keyword", F.col("bias").alias("side"), "link", text.alias("text")))
    vocab = _vocab(spark, tables_dir)
    vectors = vx.article_vectors(stored_tokens(articles, vocab), ["id"], vocab)
    found = counterparts(articles.drop("text").join(vectors, "id"), (LABEL_CONS, LABEL_PROG)).withColumnRenamed("side", "bias")
    out = f"{new_run_dir(spark, 'counterparts')}/counterparts.parquet"
    found.select("id", "keyword", "bias", "counterpart_id", "cosine").write.parquet(out)
    return spark.read.parquet(out)


def _all_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, description and content of every stored article and corpus row, as one ``text``."""
    texts = (read_table(spark, tables_dir, "news_articles").select("title", "description", "content")
             .unionByName(read_table(spark, tables_dir, "corpus_rows").select("title", "description", "content")))
    return texts.select(F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("description", F.lit("")),
                                    F.coalesce("content", F.lit(""))).alias("text"))


def word_vector_training(spark: SparkSession, tables_dir: str, dim: int = 32, min_count: int = 5,
                         seed: int = 42) -> DataFrame:
    """Train word vectors on the stored articles and corpus rows; save them as a table."""
    learned = vx.train_vectors(_all_texts(spark, tables_dir), F.col("text"), dim=dim, min_count=min_count, seed=seed)
    out = f"{new_run_dir(spark, 'word-vectors')}/word_vectors.parquet"
    learned.write.parquet(out)
    return spark.read.parquet(out)


def stem_vocabulary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of the stored texts with its stem, learned from the texts, and how often it occurs.

    Saves the stems with the occurrences of all their forms as a table.
    """
    out = new_run_dir(spark, "stems")
    words = _all_texts(spark, tables_dir).select(F.explode(letter_runs(F.col("text"))).alias("word"))
    counted = materialize(words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))
    word_stems(counted).select("word", "stem", "occurrences").write.parquet(f"{out}/words")
    found = spark.read.parquet(f"{out}/words")
    found.groupBy("stem").agg(F.sum("occurrences").alias("occurrences")).write.parquet(f"{out}/stems")
    return found


# DuckDB statements of the same results, over views named like the tables.
VECTOR_TABLE_LOAD_SQL = """
WITH dims AS (
  SELECT len(vector) AS n, count(*) AS c FROM word_vectors WHERE vector IS NOT NULL
  GROUP BY 1 ORDER BY c DESC, n DESC LIMIT 1),
copies AS (SELECT word, count(*) AS k FROM word_vectors GROUP BY word)
SELECT w.word, CAST(d.n AS INTEGER) AS dim,
       CASE WHEN w.vector IS NULL THEN 'null vector'
            WHEN len(w.vector) <> d.n THEN 'bad length'
            WHEN list_bool_or(list_transform(w.vector, lambda x: isnan(x) OR isinf(x))) THEN 'nan'
            WHEN c.k > 1 THEN 'repeated word' END AS reason
FROM word_vectors w CROSS JOIN dims d JOIN copies c ON c.word IS NOT DISTINCT FROM w.word
"""

PROTECTED_TERMS_SQL = f"""
WITH kw AS (
  SELECT DISTINCT keyword AS term FROM lexicon_terms
  WHERE keyword IS NOT NULL AND {lr.strip_sql('keyword')} <> ''),
ant AS (SELECT DISTINCT unnest({lr.list_sql('antonym')}) AS term FROM lexicon_terms)
SELECT coalesce(k.term, a.term) AS term,
       CASE WHEN k.term IS NOT NULL AND a.term IS NOT NULL THEN 'both'
            WHEN k.term IS NOT NULL THEN 'keyword' ELSE 'antonym' END AS kind
FROM kw k FULL OUTER JOIN ant a ON k.term = a.term
"""


# The usable vocabulary: rows with no NaN or infinite element, the most common
# vector length, and a word that is on one row only.
VOCAB_CTE = r"""
dims AS (
  SELECT len(vector) AS n FROM word_vectors WHERE vector IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, n DESC LIMIT 1),
vocab AS (
  SELECT w.word, list_transform(w.vector, lambda x: CAST(x AS DOUBLE)) AS vector
  FROM word_vectors w, dims d
  WHERE w.vector IS NOT NULL AND len(w.vector) = d.n
    AND NOT list_bool_or(list_transform(w.vector, lambda x: isnan(x) OR isinf(x)))
    AND w.word IN (SELECT word FROM word_vectors GROUP BY word HAVING count(*) = 1))"""

# Known tokens of (id, text) rows: each letter-or-digit run of at least two
# characters gives itself or its longest vocabulary prefix of two or more.
def tokens_cte(texts_sql: str) -> str:
    return rf"""
texts AS ({texts_sql}),
text_runs AS (SELECT id, regexp_extract_all(text, '[\p{{L}}\p{{N}}]+') AS runs FROM texts),
runs AS (
  SELECT id, unnest(runs) AS run, unnest(generate_series(1, len(runs))) AS pos FROM text_runs),
prefixes AS (
  SELECT id, pos, n, left(run, n) AS cand FROM (
    SELECT id, pos, run, unnest(generate_series(2, length(run))) AS n FROM runs WHERE length(run) >= 2)),
picked AS (
  SELECT p.id, p.pos, arg_max(p.cand, p.n) AS token
  FROM prefixes p JOIN vocab v ON v.word = p.cand GROUP BY p.id, p.pos),
tokens AS (SELECT id, token, count(*) AS count FROM picked GROUP BY id, token)"""


ARTICLE_TEXT_SELECT = "SELECT id, coalesce(title, '') || ' ' || coalesce(description, '') AS text FROM news_articles"
ARTICLE_TOKENS_CTE = tokens_cte(ARTICLE_TEXT_SELECT)

# Element-wise mean of (key, weight, vector) rows per key, as a list.
def _mean_sql(source: str, key: str) -> str:
    return f"""(
  SELECT {key}, sum_w, list(s / sum_w ORDER BY i) AS vector FROM (
    SELECT {key}, i, sum(w * x) AS s, max(sum_w) AS sum_w FROM (
      SELECT {key}, w, sum(w) OVER (PARTITION BY {key}, i) AS sum_w, x, i FROM (
        SELECT {key}, CAST(w AS DOUBLE) AS w, unnest(vector) AS x, unnest(generate_series(1, len(vector))) AS i
        FROM {source})) GROUP BY {key}, i) GROUP BY {key}, sum_w)"""


ARTICLE_TOKENS_SQL = "WITH " + VOCAB_CTE + "," + ARTICLE_TOKENS_CTE + """
SELECT id, token, CAST(count AS BIGINT) AS count FROM tokens
"""

VOCABULARY_GAPS_SQL = "WITH " + VOCAB_CTE + r""",
texts AS MATERIALIZED (
  SELECT row_number() OVER () AS n, coalesce(title, '') || ' ' || coalesce(description, '') AS text FROM news_articles),
runs AS (SELECT n, unnest(regexp_extract_all(text, '[\p{L}\p{N}]+')) AS word FROM texts)
SELECT word, count(*) AS occurrences, count(DISTINCT n) AS articles FROM runs
WHERE length(word) >= 2 AND NOT EXISTS (
  SELECT 1 FROM vocab v WHERE length(v.word) >= 2 AND starts_with(runs.word, v.word))
GROUP BY word
"""

LEXICON_CANDIDATES_SQL = "WITH " + VOCAB_CTE + "," + lr.TERMS_CTE + """,
labelled AS MATERIALIZED (SELECT row_number() OVER () AS id, text, label FROM labelled_texts),
""" + tokens_cte("SELECT id, text FROM labelled") + """,
sizes AS (SELECT count(*) FILTER (WHERE label = 1) AS c, count(*) FILTER (WHERE label = 0) AS p FROM labelled),
counts AS (
  SELECT t.token AS word, count(*) FILTER (WHERE l.label = 1) AS cons_texts, count(*) FILTER (WHERE l.label = 0) AS prog_texts
  FROM tokens t JOIN labelled l ON l.id = t.id WHERE t.token NOT IN (SELECT term FROM terms) GROUP BY t.token)
SELECT word, cons_texts, prog_texts,
       ln((cons_texts + 0.5) / (c - cons_texts + 0.5)) - ln((prog_texts + 0.5) / (p - prog_texts + 0.5)) AS lean
FROM counts, sizes
"""


def vectors_cte(texts_sql: str) -> str:
    """Tokens of (id, text) rows and their mean vectors, as ``article_vectors``."""
    return tokens_cte(texts_sql) + """,
weighted AS (SELECT t.id, t.count AS w, v.vector FROM tokens t JOIN vocab v ON v.word = t.token),
article_vectors AS """ + _mean_sql("weighted", "id")


ARTICLE_VECTORS_CTE = vectors_cte(ARTICLE_TEXT_SELECT)

ARTICLE_VECTORS_SQL = "WITH " + VOCAB_CTE + "," + ARTICLE_VECTORS_CTE + """
SELECT id, CAST(sum_w AS BIGINT) AS n_tokens, vector FROM article_vectors
"""

_KW = lr.strip_sql("keyword")

KEYWORD_ANCHORS_CTE = f"""
kws AS (SELECT DISTINCT {_KW} AS keyword FROM lexicon_terms WHERE keyword IS NOT NULL AND {_KW} <> ''),
kw_runs AS (
  SELECT k.keyword, 1 AS w, v.vector
  FROM (SELECT keyword, unnest(regexp_extract_all(keyword, '[\\p{{L}}\\p{{N}}]+')) AS run FROM kws) k
  JOIN vocab v ON v.word = k.run),
kw_run_means AS {_mean_sql("kw_runs", "keyword")},
keyword_anchors AS (
  SELECT k.keyword, v.word IS NOT NULL AS own, coalesce(v.vector, m.vector) AS anchor
  FROM kws k LEFT JOIN vocab v ON v.word = k.keyword LEFT JOIN kw_run_means m ON m.keyword = k.keyword)"""

KEYWORD_ANCHORS_SQL = "WITH " + VOCAB_CTE + "," + KEYWORD_ANCHORS_CTE + """
SELECT keyword, own, anchor FROM keyword_anchors
"""

ANTONYM_ANCHORS_CTE = f"""
ant_rows AS (
  SELECT row_no, {_KW} AS keyword, {lr.list_sql('antonym')} AS entries
  FROM lexicon_terms WHERE keyword IS NOT NULL AND {_KW} <> '' AND antonym IS NOT NULL),
ant_entries AS (
  SELECT row_no, keyword, unnest(entries) AS entry, unnest(generate_series(1, len(entries))) AS e FROM ant_rows),
entry_runs AS (
  SELECT a.row_no * 100000 + a.e AS ek, 1 AS w, v.vector
  FROM (SELECT row_no, e, unnest(regexp_extract_all(entry, '[\\p{{L}}\\p{{N}}]+')) AS run FROM ant_entries) a
  JOIN vocab v ON v.word = a.run),
entry_run_means AS {_mean_sql("entry_runs", "ek")},
entry_vectors AS (
  SELECT a.row_no, a.keyword, 1 AS w, coalesce(v.vector, m.vector) AS vector
  FROM ant_entries a LEFT JOIN vocab v ON v.word = a.entry
  LEFT JOIN entry_run_means m ON m.ek = a.row_no * 100000 + a.e
  WHERE coalesce(v.vector, m.vector) IS NOT NULL),
row_means AS {_mean_sql("entry_vectors", "row_no")},
antonym_anchors AS (
  SELECT r.keyword, arg_max(m.row_no, m.row_no) AS row_no, arg_max(m.vector, m.row_no) AS anchor
  FROM row_means m JOIN ant_rows r ON r.row_no = m.row_no GROUP BY r.keyword)"""

ANTONYM_ANCHORS_SQL = "WITH " + VOCAB_CTE + "," + ANTONYM_ANCHORS_CTE + """
SELECT keyword, CAST(row_no AS INTEGER) AS row_no, anchor FROM antonym_anchors
"""


def cos_sql(a: str, b: str) -> str:
    return (f"CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL AND list_dot_product({a}, {a}) > 0 "
            f"AND list_dot_product({b}, {b}) > 0 THEN list_dot_product({a}, {b}) / "
            f"(sqrt(list_dot_product({a}, {a})) * sqrt(list_dot_product({b}, {b}))) END")


ARTICLE_VECTOR_SCORES_SQL = ("WITH " + VOCAB_CTE + "," + ARTICLE_VECTORS_CTE + "," + KEYWORD_ANCHORS_CTE + ","
                             + ANTONYM_ANCHORS_CTE + f""",
cos AS (
  SELECT n.id, {cos_sql('av.vector', 'ka.anchor')} AS ck, {cos_sql('av.vector', 'aa.anchor')} AS ca
  FROM news_articles n LEFT JOIN article_vectors av ON av.id = n.id
  LEFT JOIN keyword_anchors ka ON ka.keyword = {lr.strip_sql('n.keyword')}
  LEFT JOIN antonym_anchors aa ON aa.keyword = {lr.strip_sql('n.keyword')}
  WHERE n.keyword IS NOT NULL),
s AS (
  SELECT id, ck IS NOT NULL AND ca IS NOT NULL AS scored,
         CASE WHEN ck IS NOT NULL AND ca IS NOT NULL THEN ck ELSE 0.0 END AS sim_cons,
         CASE WHEN ck IS NOT NULL AND ca IS NOT NULL THEN ca ELSE 0.0 END AS sim_prog
  FROM cos)
SELECT id, sim_cons, sim_prog, sim_cons - sim_prog AS bias_level,
       CASE WHEN sim_cons - sim_prog > 0.02 THEN 'CONS' WHEN sim_cons - sim_prog < -0.02 THEN 'PROG'
            ELSE 'NEUTRAL' END AS vector_verdict, scored
FROM s
""")

# With no keyword given, the first usable lexicon keyword (by row) that has
# both its own vector and an antonym anchor.
KEYWORD_BIAS_LEVELS_SQL = ("WITH " + VOCAB_CTE + "," + ARTICLE_VECTORS_CTE + "," + ANTONYM_ANCHORS_CTE + f""",
probe AS (
  SELECT {_KW} AS keyword FROM lexicon_terms l
  WHERE keyword IS NOT NULL AND {_KW} <> '' AND tendency IN ('진보', '보수')
    AND {_KW} IN (SELECT word FROM vocab) AND {_KW} IN (SELECT keyword FROM antonym_anchors)
  ORDER BY row_no LIMIT 1),
anchors AS (
  SELECT v.vector AS ka, a.anchor AS aa FROM probe p JOIN vocab v ON v.word = p.keyword
  JOIN antonym_anchors a ON a.keyword = p.keyword),
lv AS (
  SELECT n.id, CASE WHEN {cos_sql('av.vector', 'x.ka')} IS NOT NULL AND {cos_sql('av.vector', 'x.aa')} IS NOT NULL
                    THEN {cos_sql('av.vector', 'x.ka')} - {cos_sql('av.vector', 'x.aa')} ELSE 0.0 END AS bias_level
  FROM news_articles n CROSS JOIN anchors x LEFT JOIN article_vectors av ON av.id = n.id)
SELECT id, bias_level, CASE WHEN bias_level > 0 THEN 'CONS' ELSE 'PROG' END AS verdict FROM lv
""")

SIMILAR_WORDS_SQL = "WITH " + VOCAB_CTE + f""",
probes AS (
  SELECT DISTINCT {_KW} AS probe FROM lexicon_terms
  WHERE keyword IS NOT NULL AND {_KW} <> '' AND {_KW} IN (SELECT word FROM vocab)),
sims AS (
  SELECT p.probe, w.word, {cos_sql('pv.vector', 'w.vector')} AS cosine
  FROM probes p JOIN vocab pv ON pv.word = p.probe JOIN vocab w ON w.word <> p.probe),
ranked AS (
  SELECT probe, word, cosine, row_number() OVER (PARTITION BY probe ORDER BY cosine DESC, word) AS rank
  FROM sims WHERE cosine IS NOT NULL)
SELECT probe, CAST(rank AS INTEGER) AS rank, word, cosine FROM ranked WHERE rank <= 5
"""

UNKNOWN_PROBE_WORDS_SQL = "WITH " + VOCAB_CTE + f""",
kw AS (SELECT DISTINCT {_KW} AS probe FROM lexicon_terms WHERE keyword IS NOT NULL AND {_KW} <> ''),
ant AS (SELECT DISTINCT unnest({lr.list_sql('antonym')}) AS probe FROM lexicon_terms),
probes AS (
  SELECT probe, max(k) AS k FROM (SELECT probe, 1 AS k FROM kw UNION ALL SELECT probe, 0 AS k FROM ant)
  GROUP BY probe)
SELECT probe, CASE WHEN k = 1 THEN 'keyword' ELSE 'antonym' END AS kind
FROM probes WHERE probe NOT IN (SELECT word FROM vocab)
"""

STEM_VOCABULARY_JOB_SQL = r"""
WITH texts AS (
  SELECT coalesce(title, '') || ' ' || coalesce(description, '') || ' ' || coalesce(content, '') AS text FROM news_articles
  UNION ALL SELECT coalesce(title, '') || ' ' || coalesce(description, '') || ' ' || coalesce(content, '') FROM corpus_rows),
words AS MATERIALIZED (
  SELECT word, count(*) AS occurrences FROM (SELECT unnest(regexp_extract_all(text, '[\p{L}\p{N}]+')) AS word FROM texts) GROUP BY word),
parted AS (
  SELECT word, word[:n] AS stem, word[n + 1:] AS ending
  FROM (SELECT word, unnest(generate_series(greatest(2, length(word) - 3), length(word))) AS n FROM words WHERE length(word) >= 2)),
forms AS (SELECT *, count(*) OVER (PARTITION BY stem) AS forms FROM parted),
endings AS (SELECT ending, count(*) AS stems FROM forms WHERE forms > 1 AND length(word) > 2 GROUP BY ending),
best AS (
  SELECT word, stem FROM forms LEFT JOIN endings USING (ending)
  QUALIFY row_number() OVER (PARTITION BY word ORDER BY (forms - 0.9::DOUBLE) * sqrt(coalesce(stems, 1)) DESC, length(stem)) = 1)
SELECT word, coalesce(stem, word) AS stem, occurrences FROM words LEFT JOIN best USING (word)
"""

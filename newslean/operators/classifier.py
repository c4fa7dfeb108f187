"""Two-class stance classifier on MLlib.

A text's features are the sum of the word vectors of its known tokens (the
same vocabulary-driven tokenization as vector scoring, cut to the first 128
letter runs when training and 512 when scoring).  Words that lean one way
share a direction in the vector space, so a logistic regression on the
summed vector adds up the lean of every word; an unseen text still scores
through the words it shares with the vocabulary.  Class 0 is progressive,
class 1 conservative.

The featurizer (the vocabulary) and the fitted regression are one
:class:`StanceModel`, saved to and loaded from one directory.  Tokenization
and the vector sums are joins and grouped sums on executors; training is a
distributed MLlib fit; only model coefficients and summary rows reach the
driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslean.functions.text import strip_ws
from newslean.operators import vectors as vx
from newslean.session import new_run_dir

# Token cuts of the model input: training and scoring.
TRAIN_TOKENS = 128
SCORE_TOKENS = 512
# Labels and their names: 0 progressive, 1 conservative.
LABEL_NAMES = {0: "진보", 1: "보수"}


def training_rows(labelled: DataFrame, text: str = "text") -> DataFrame:
    """Rows with a text that is not empty after stripping; conflicting repeats all stay."""
    return labelled.filter(F.col(text).isNotNull() & (strip_ws(F.col(text)) != ""))


def featurize(df: DataFrame, keys: list[str], text: Column, vocab: vx.Vocabulary,
              max_tokens: int = TRAIN_TOKENS) -> DataFrame:
    """Add ``n_tokens`` and ``features`` (the summed token vectors) to every row of ``df``.

    ``keys`` must identify a row.  A text with no known token gets a zero
    vector.  The token sums are one grouped aggregate on ``keys`` joined back
    to ``df``.
    """
    tok = vx.tokens(df.select(*keys, text.alias("_text")), keys, F.col("_text"), vocab, max_runs=max_tokens)
    means = vx.article_vectors(tok, keys, vocab)
    sums = means.select(*keys, "n_tokens",
                        F.transform("vector", lambda x: x * F.col("n_tokens").cast("double")).alias("_sum"))
    zero = F.array_repeat(F.lit(0.0), vocab.dim)
    return (df.join(sums, keys, "left")
            .withColumn("n_tokens", F.coalesce(F.col("n_tokens"), F.lit(0).cast("bigint")))
            .withColumn("features", array_to_vector(F.coalesce(F.col("_sum"), zero)))
            .drop("_sum"))


@dataclass
class StanceModel:
    """A vocabulary and the logistic regression fitted on its summed vectors."""

    vocab: vx.Vocabulary
    regression: LogisticRegressionModel

    def transform(self, df: DataFrame, keys: list[str], text: str = "text",
                  max_tokens: int = SCORE_TOKENS) -> DataFrame:
        """Add p_prog, p_cons (softmax of the two outputs) and the predicted label."""
        feats = featurize(df, keys, F.col(text), self.vocab, max_tokens)
        scored = self.regression.transform(feats)
        prob = vector_to_array(F.col("probability"))
        drop = [c for c in ("features", "rawPrediction", "probability", "n_tokens") if c in scored.columns]
        return (scored.withColumn("p_prog", prob[0]).withColumn("p_cons", prob[1])
                .withColumn("prediction", F.col("prediction").cast("int")).drop(*drop))

    def save(self, path: str) -> None:
        """Write the vocabulary and the regression under one directory."""
        self.vocab.vectors.write.mode("overwrite").parquet(f"{path}/vocabulary")
        self.regression.write().overwrite().save(f"{path}/regression")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StanceModel":
        vectors = spark.read.parquet(f"{path}/vocabulary")
        regression = LogisticRegressionModel.load(f"{path}/regression")
        dim = regression.numFeatures
        max_len = int(vectors.agg(F.max(F.length("word"))).first()[0] or 0)
        return cls(vx.Vocabulary(vectors, dim, max_len), regression)


def _fitted(data: DataFrame, label_col: str, max_iter: int, reg: float) -> LogisticRegressionModel:
    """The regression fitted on ``data``, written to the shared folder and read back.

    A freshly fitted model holds its training summary and through it the
    session, which cannot be sent to tasks once any query of the session has
    observed metrics.  A model that was read back holds neither.
    """
    path = f"{new_run_dir(data.sparkSession, 'regression')}/model"
    LogisticRegression(featuresCol="features", labelCol=label_col, maxIter=max_iter, regParam=reg,
                       family="binomial").fit(data).write().save(path)
    return LogisticRegressionModel.load(path)


def train_classifier(rows: DataFrame, keys: list[str], vocab: vx.Vocabulary, text_col: str = "text",
                     label_col: str = "label", max_tokens: int = TRAIN_TOKENS, max_iter: int = 200,
                     reg: float = 0.0) -> StanceModel:
    """Fit the stance model on (keys..., text, label) rows."""
    data = featurize(rows.withColumn(label_col, F.col(label_col).cast("double")), keys, F.col(text_col),
                     vocab, max_tokens)
    return StanceModel(vocab, _fitted(data, label_col, max_iter, reg))


def batch_model_probabilities(df: DataFrame, text_col: str, make_predict_fn, batch_size: int = 64) -> DataFrame:
    """Add p_prog and p_cons from a two-class model the user supplies (for instance an exported transformer).

    ``make_predict_fn`` is called once per Python worker and returns a
    function from a NumPy array of texts to an (n, 2) array of logits (class
    0 progressive, class 1 conservative).  Texts reach it in Arrow batches of
    ``batch_size``; the softmax and everything after it run in the JVM.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql import types as T

    logits = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.DoubleType()), batch_size=batch_size)
    scored = df.withColumn("_logits", logits(F.coalesce(F.col(text_col), F.lit(""))))
    p_prog, p_cons = softmax2(F.col("_logits")[0], F.col("_logits")[1])
    return scored.withColumn("p_prog", p_prog).withColumn("p_cons", p_cons).drop("_logits")


def label_confidence(p_prog: Column, p_cons: Column, digits: int = 2) -> tuple[Column, Column]:
    """(bias, bias_score): conservative only when strictly more likely; the winner's percent."""
    bias = F.when(p_cons > p_prog, F.lit(LABEL_NAMES[1])).otherwise(F.lit(LABEL_NAMES[0]))
    score = F.bround(F.lit(100.0) * F.greatest(p_prog, p_cons), digits)
    return bias, score


def softmax2(l0: Column, l1: Column) -> tuple[Column, Column]:
    """Two-class softmax of logits: (p0, p1)."""
    p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(l0 - l1))
    return F.lit(1.0) - p1, p1


def step_metrics(rows: DataFrame, keys: list[str], vocab: vx.Vocabulary, out_path: str, steps: int = 10,
                 text_col: str = "text", label_col: str = "label", reg: float = 0.0) -> DataFrame:
    """Per candidate step s (a model fitted with s iterations): mean log loss and percent accuracy.

    Both are measured on the training rows themselves.  The features are
    computed once and cached while the candidates are fitted; the small
    metrics table is written to ``out_path`` before the cache is freed.
    """
    data = rows.withColumn(label_col, F.col(label_col).cast("double"))
    features = featurize(data, keys, F.col(text_col), vocab, TRAIN_TOKENS).select(label_col, "features").cache()
    try:
        parts = []
        for s in range(1, steps + 1):
            lr = _fitted(features, label_col, s, reg)
            p1 = vector_to_array(F.col("probability"))[1]
            p_true = F.when(F.col(label_col) == 1.0, p1).otherwise(F.lit(1.0) - p1)
            correct = ((p1 > 0.5).cast("double") == F.col(label_col)).cast("double")
            parts.append(lr.transform(features).agg(
                F.avg(-F.log(F.greatest(p_true, F.lit(1e-300)))).alias("loss"),
                (F.lit(100.0) * F.avg(correct)).alias("accuracy"),
            ).select(F.lit(s).cast("int").alias("step"), "loss", "accuracy"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        out.write.parquet(out_path)
    finally:
        features.unpersist()
    return rows.sparkSession.read.parquet(out_path)


def best_step(metrics: DataFrame) -> DataFrame:
    """The step with the highest accuracy; the later step wins a tie."""
    return metrics.agg(F.max_by(F.struct("step", "accuracy"), F.struct("accuracy", "step")).alias("b")).select(
        F.col("b.step").cast("int").alias("best_step"), F.col("b.accuracy").alias("best_accuracy"))

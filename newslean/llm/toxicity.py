"""Score texts for toxicity with a small convolutional network.

Words are hashed into rows of an embedding table; filters of several widths
slide over the whole text, and each filter's highest answer enters a logistic
output. The network learns from all labelled texts: in each round every task
trains a copy on its share of them, and the copies are averaged. The score
reads the text alone; the threshold that turns it into a decision is
calibrated for each language.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslean.llm.words import LETTER_DIGIT_WORDS, small_batches, word_spans
from newslean.operators.common import broadcast_if_small, materialize, materialize_small

#: Labelled texts are shared out in parts of about this many, each learned by one task; past the greatest number of parts, parts grow.
PART_TEXTS, MOST_PARTS = 5000, 64
ROUNDS, STEP_TEXTS = 5, 32
#: The score at which a text counts as toxic where its language has no threshold of its own.
DECISION = 0.7
#: A language gets its own threshold from this many labelled texts of each class on.
LANGUAGE_TEXTS = 30

BUCKETS, WIDTH, FILTERS, SPANS = 1 << 18, 12, 12, (1, 2, 3)
#: Words found in fewer training texts than this are not learned, which would only memorise those texts.
LEARNED_TEXTS = 3
#: Words start from how strongly they go with toxic texts, in standard deviations beyond this many.
CLEAR_LEAD = 3.0
_DECAY, _DECAY_STEPS = 0.997, 8
#: Averaged weights are summed in whole multiples of this, so that the order of summing does not matter.
_GRAIN = 2.0 ** -30
_CHUNK_WORDS = 1 << 16


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, first, _, _ = word_spans(texts, LETTER_DIGIT_WORDS)
    return (hashes >> np.uint64(46)).astype(np.int32) + 1, first  # 0 is padding


@dataclass
class TextNetwork:
    """Embeddings, filters by span, and the output layer."""

    table: np.ndarray
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    shift: float = 0.0  # added to the output so that the best overall threshold is DECISION
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fresh(cls, seed: int = 7) -> "TextNetwork":
        rng = np.random.default_rng(seed)
        table = rng.normal(0, 0.01, (BUCKETS + 1, WIDTH)).astype(np.float32)
        table[0] = 0
        return cls(table, {s: rng.normal(0, 0.3, (s * WIDTH, FILTERS)).astype(np.float32) for s in SPANS},
                   np.zeros(len(SPANS) * FILTERS, np.float32), np.append(rng.normal(0, 0.3, len(SPANS) * FILTERS), -1).astype(np.float32))

    def _answers(self, words: np.ndarray, span: int) -> np.ndarray:
        """Each filter's answer at each word; ``words`` has ``span - 1`` entries of padding behind it."""
        rows = self.table[words]
        n = len(words) - span + 1
        weights = self.filters[span]
        out = rows[:n] @ weights[:WIDTH]
        for k in range(1, span):
            out += rows[k:k + n] @ weights[k * WIDTH:(k + 1) * WIDTH]
        return out

    def _others(self) -> np.ndarray:
        """All weights outside the table, in rows as wide as the table's."""
        flat = np.concatenate([part.ravel() for part in (*self.filters.values(), self.bias, self.out)])
        return np.append(flat, np.zeros(-len(flat) % WIDTH, np.float32)).reshape(-1, WIDTH)

    def _set_others(self, rows: np.ndarray) -> None:
        flat, at = rows.ravel(), 0
        for part in (*self.filters.values(), self.bias, self.out):
            part[...] = flat[at:at + part.size].reshape(part.shape)
            at += part.size

    def logits(self, texts: pa.Array) -> np.ndarray:
        """The output for each whole text."""
        return self.outputs(*_buckets(texts))

    def outputs(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The output for each text's words, computed over long texts piece by piece."""
        # Three padding words behind each text keep filters from reaching into the next one.
        counts = np.diff(first)
        starts = first[:-1] + 3 * np.arange(len(counts))
        words = np.zeros(len(buckets) + 3 * len(counts) + 3, np.int32)
        words[np.arange(len(buckets)) + 3 * np.repeat(np.arange(len(counts)), counts)] = buckets
        peaks = np.full((len(counts), len(self.bias)), -np.inf, np.float32)
        for at in range(0, len(words) - 3, _CHUNK_WORDS):
            stop = min(len(words) - 3, at + _CHUNK_WORDS)
            low, high = np.searchsorted(starts, at, "right") - 1, np.searchsorted(starts, stop)
            cuts = np.maximum(starts[low:high] - at, 0)
            for k, span in enumerate(SPANS):
                answers = self._answers(words[at:stop + span - 1], span)
                part = slice(k * FILTERS, (k + 1) * FILTERS)
                peaks[low:high, part] = np.maximum(peaks[low:high, part], np.maximum.reduceat(answers, cuts))
        return np.maximum(peaks + self.bias, 0) @ self.out[:-1] + self.out[-1] + self.shift

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits(texts).astype(np.float64))) if len(texts) else np.zeros(0)


def _words_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts of a prepared batch in a row, and where each text's begin."""
    parts = [np.frombuffer(words, np.int32) for words in batch.column("words").to_pylist()]
    return np.concatenate([np.zeros(0, np.int32), *parts]), np.cumsum([0, *map(len, parts)])


def _learn(net: TextNetwork, rare: np.ndarray, weights: tuple[float, float], batches: Iterable[pa.RecordBatch],
           rate: float = 0.003) -> np.ndarray:
    """One pass over prepared texts by Adam on the log loss, through each filter's highest answer.

    ``weights`` are those of a clean and of a toxic text. Changes ``net`` and
    returns the words whose embeddings were learned.
    """
    state: dict = {}
    learned, steps = np.zeros(BUCKETS + 1, bool), 0

    def step(name, value: np.ndarray, slope: np.ndarray, rows=...):
        m, v, t = state.setdefault(name, [np.zeros_like(value), np.zeros_like(value), 0])
        state[name][2] = t = t + 1
        m[rows] = 0.9 * m[rows] + 0.1 * slope
        v[rows] = 0.99 * v[rows] + 0.01 * slope ** 2
        value[rows] -= rate * (m[rows] / (1 - 0.9 ** t)) / (np.sqrt(v[rows] / (1 - 0.99 ** t)) + 1e-6)

    for batch in batches:
        buckets, first = _words_of(batch)
        buckets = np.where(rare[buckets], 0, buckets)
        own = [np.append(buckets[a:b], [0, 0]) for a, b in zip(first[:-1], first[1:])]
        labels = batch.column("mark").to_numpy(zero_copy_only=False)
        for at in range(0, len(own), STEP_TEXTS):
            chosen = [i for i in range(at, min(at + STEP_TEXTS, len(own))) if len(own[i]) > 2]
            if not chosen:
                continue
            words = np.concatenate([own[i] for i in chosen])
            starts = np.cumsum([0, *(len(own[i]) for i in chosen[:-1])])
            padded = np.append(words, [0, 0])
            peaks, places = [], []
            for span in SPANS:
                answers = net._answers(padded[:len(words) + span - 1], span)
                best = np.maximum.reduceat(answers, starts)
                place = np.array([answers[a:b].argmax(0) + a for a, b in zip(starts, [*starts[1:], len(words)])])
                peaks.append(best)
                places.append(place)
            hidden = np.concatenate(peaks, 1) + net.bias
            active = np.maximum(hidden, 0)
            guess = 1 / (1 + np.exp(-(active @ net.out[:-1] + net.out[-1])))
            error = ((guess - labels[chosen]) * np.take(weights, labels[chosen]) / len(chosen)).astype(np.float32)
            back = (error[:, None] * net.out[:-1]) * (hidden > 0)
            step("out", net.out, np.append(error @ active, error.sum()))
            step("bias", net.bias, back.sum(0))
            slopes: dict[int, np.ndarray] = {}
            ids, moves = [], []
            for k, span in enumerate(SPANS):
                own_back, place = back[:, k * FILTERS:(k + 1) * FILTERS], places[k]
                slope = np.zeros_like(net.filters[span])
                for j in range(span):
                    near = padded[place + j]  # texts x filters
                    part = slice(j * WIDTH, (j + 1) * WIDTH)
                    slope[part] = np.einsum("tf,tfw->wf", own_back, net.table[near])
                    ids.append(near.ravel())
                    moves.append((own_back[:, :, None] * net.filters[span][part].T[None]).reshape(-1, WIDTH))
                slopes[span] = slope
            for span, slope in slopes.items():
                step(span, net.filters[span], slope)
            rows, where = np.unique(np.concatenate(ids), return_inverse=True)
            total = np.zeros((len(rows), WIDTH), np.float32)
            np.add.at(total, where, np.concatenate(moves))
            step("table", net.table, total, rows)
            net.table[0] = 0
            learned[rows] = True
            steps += 1
            if steps % _DECAY_STEPS == 0:
                net.table *= _DECAY ** _DECAY_STEPS
    learned[0] = False
    return np.flatnonzero(learned)


def _prepared(docs: DataFrame, labels: DataFrame, id: str, text: str, lang: str, label: str) -> DataFrame:
    """The hashed words of every labelled text (``order``, ``lang``, ``mark``, ``words``), shared out by a hash of the ids."""
    marks, n = materialize_small(labels.where(F.col(label).isNotNull() & F.col(id).isNotNull())
                                 .groupBy(id).agg(F.max(label).cast("int").alias("mark")))
    rows = (docs.select(id, F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).where("text is not null")
            .join(broadcast_if_small(marks, rows=n), id).select(F.xxhash64(id).alias("order"), "lang", "mark", "text"))

    def hashed(batches):
        for batch in small_batches(batches, 3):
            buckets, first = _buckets(batch.column(3))
            words = [buckets[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(words, pa.binary())], names=["order", "lang", "mark", "words"])

    return materialize(rows.mapInArrow(hashed, "order long, lang string, mark int, words binary")
                       .repartition(min(MOST_PARTS, n // PART_TEXTS + 1), "order").sortWithinPartitions("order", "words"))


def _word_counts(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """In how many texts, and in how many toxic ones, each word is found."""
    def of_part(batches):
        found = np.zeros((2, BUCKETS + 1), np.int64)
        for batch in batches:
            buckets, first = _words_of(batch)
            for a, b, mark in zip(first[:-1], first[1:], batch.column("mark").to_pylist()):
                found[:mark + 1, np.unique(buckets[a:b])] += 1
        words = np.flatnonzero(found[0])
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(found[0][words]), pa.array(found[1][words])], names=["word", "texts", "toxic"])

    sums = (rows.mapInArrow(of_part, "word long, texts long, toxic long").groupBy("word")
            .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")).toArrow())
    counts = np.zeros((2, BUCKETS + 1), np.int64)
    counts[:, sums["word"].to_numpy()] = sums["texts"].to_numpy(), sums["toxic"].to_numpy()
    return counts[0], counts[1]


def trained(rows: DataFrame, texts: int, toxic: int, seed: int = 7) -> TextNetwork:
    """Fit a network to all prepared ``rows``, of which ``toxic`` are toxic.

    In each round every partition trains a copy, and a weight becomes the mean
    of the copies that learned it. What reaches the driver is as large as the
    network, whatever the number of texts, and comes as Arrow columns: rows of
    Python objects would take many times the room.
    """
    net = TextNetwork.fresh(seed)
    texts_of, toxic_of = _word_counts(rows)
    rare, share = texts_of < LEARNED_TEXTS, texts_of / texts
    lead = (toxic_of - toxic * share) / np.sqrt(toxic * (1 - toxic / texts) * share * (1 - share) + 0.5)
    net.table[:, 0] += 5 * np.maximum(lead - CLEAR_LEAD, 0) / np.sqrt(max(1, toxic))
    net.table[rare] = 0
    weights = (0.5 * texts / max(1, texts - toxic), 0.5 * texts / max(1, toxic))
    context, names = rows.sparkSession.sparkContext, [f"w{k}" for k in range(WIDTH)]
    parts = rows.rdd.getNumPartitions()
    for _ in range(ROUNDS):
        shared = context.broadcast((net, rare))

        def learn(batches):
            start, skipped = shared.value
            own = TextNetwork(start.table.copy(), {span: part.copy() for span, part in start.filters.items()}, start.bias.copy(), start.out.copy())
            words = _learn(own, skipped, weights, batches)
            if len(words):
                others = own._others()
                values = np.rint(np.concatenate([own.table[words], others]).astype(np.float64) / _GRAIN).astype(np.int64)
                places = np.append(words, BUCKETS + 1 + np.arange(len(others)))
                yield pa.RecordBatch.from_arrays([pa.array(places), *map(pa.array, values.T)], names=["place", *names])

        means = (rows.mapInArrow(learn, ", ".join(f"{name} long" for name in ["place", *names])).groupBy("place")
                 .agg(*((F.sum(name) / F.count(name)).alias(name) for name in names)).toArrow())
        net.table *= _DECAY ** (texts / parts / STEP_TEXTS)
        order = np.argsort(means["place"].to_numpy())
        places = means["place"].to_numpy()[order]
        values = np.stack([(means[name].to_numpy()[order] * _GRAIN).astype(np.float32) for name in names], 1)
        net.table[places[places <= BUCKETS]] = values[places <= BUCKETS]
        if len(places):
            net._set_others(values[places > BUCKETS])
        shared.unpersist()
    return net


def _best_threshold(found: pd.DataFrame) -> float:
    """The output that best parts the classes by balanced accuracy, in the middle of its gap."""
    sums = found.groupby("output")[["toxic", "clean"]].sum().sort_index()
    outputs = sums.index.to_numpy() / 100
    missed = np.concatenate(([0], np.cumsum(sums["toxic"]))) / max(1, sums["toxic"].sum())
    kept = np.concatenate(([0], np.cumsum(sums["clean"]))) / max(1, sums["clean"].sum())
    cut = np.flatnonzero(kept - missed == (kept - missed).max())
    edges = np.concatenate((outputs[:1], outputs, outputs[-1:]))
    return float((edges[cut[0]] + edges[cut[-1] + 1]) / 2)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", label: str = "toxic") -> TextNetwork:
    """Train on the labelled texts and calibrate thresholds.

    A fifth of the texts, chosen by a hash of the ids, is kept from training
    and sets the thresholds: one for all texts, moved to ``DECISION``, and one
    for each language with enough texts. Null labels are left out; of repeated
    ids the higher label counts. Without labelled texts of both classes a
    ``ValueError`` is raised.
    """
    rows = _prepared(docs, labels, id, text, lang, label)
    held = F.col("order") % 5 == 0
    sizes = {r["held"]: (r["texts"], r["toxic"]) for r in
             rows.groupBy(held.alias("held")).agg(F.count("mark").alias("texts"), F.sum("mark").alias("toxic")).collect()}
    texts, toxic = (sum(size[k] for size in sizes.values()) for k in (0, 1))
    if not 0 < toxic < texts:
        raise ValueError("labelled texts of both classes are needed")
    train = check = rows
    if len(sizes) == 2 and all(0 < y < n for n, y in sizes.values()):
        train, check, (texts, toxic) = rows.where(~held), rows.where(held), sizes[False]
    net = trained(train, texts, toxic)
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def outputs(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = np.rint(100 * shared.value.outputs(*_words_of(part)).astype(np.float64)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("lang"), part.column("mark"), pa.array(found)], names=["lang", "mark", "output"])

    found = (check.mapInArrow(outputs, "lang string, mark int, output long").groupBy("lang", "output")
             .agg(F.sum("mark").alias("toxic"), F.sum(1 - F.col("mark")).alias("clean")).toArrow().to_pandas())
    net.shift = float(np.log(DECISION / (1 - DECISION)) - _best_threshold(found))
    for one, own in found.groupby("lang"):
        if one and min(own["toxic"].sum(), own["clean"].sum()) >= LANGUAGE_TEXTS:
            net.thresholds[one] = float(1 / (1 + np.exp(-(_best_threshold(own) + net.shift))))
    return net


def toxicity_scores(docs: DataFrame, network: TextNetwork, text: str = "text", lang: str = "lang", keep: list[str] | None = None) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic``, the decision by the language's threshold.

    The score depends on the text alone, all of it. Null and empty texts are
    scored as a text without words. A null or unknown language is decided at
    ``DECISION``. ``keep`` names the columns to return besides (all if not
    given).
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        # A batch can hold tens of megabytes of text, whose word arrays are several times as large.
        parts = small_batches([pa.RecordBatch.from_arrays([texts], names=["text"])], 0)
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.scores(part.column(0)) for part in parts)]))

    limit = F.lit(DECISION)
    for one, value in network.thresholds.items():
        limit = F.when(F.col(lang) == one, value).otherwise(limit)
    return (docs.select(*(docs.columns if keep is None else keep), score(text).alias("toxicity"), limit.alias("_limit"))
            .withColumn("toxic", F.col("toxicity") >= F.col("_limit")).drop("_limit"))

"""Find passages that repeat the same words over and over, and collapse them.

A run is a stretch of words that repeats with some period at least four
times. Each of its words therefore occurs at least four times in it, so a word
that is rarer within a segment of the text cannot belong to a run and splits
the segment. What is left when no segment can be split any more is scanned for
words that return after the same distance.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslean.llm.words import small_batches

#: A run repeats its period at least so often and has at least so many words.
REPEATS, LEAST_WORDS = 4, 6
#: Splitting ends when a round removes less than this share of the words that are left.
SETTLED = 0.01

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def dense_places(words: np.ndarray) -> np.ndarray:
    """The places of all words, given as numbers, that splitting by frequency leaves.

    A gap between two places is a border between segments. Stopping early
    leaves more words to scan, never fewer.
    """
    places, segment = np.arange(len(words)), np.zeros(len(words), np.int64)
    while len(places):
        _, word, counts = np.unique(segment * (words.max() + 1) + words[places], return_inverse=True, return_counts=True)
        kept = places[counts[word] >= REPEATS]
        segment = np.cumsum(np.diff(kept, prepend=-2) > 1)
        long = np.bincount(segment)[segment] >= LEAST_WORDS
        kept, segment = kept[long], segment[long]
        settled = len(places) - len(kept) <= SETTLED * len(places)
        places = kept
        if settled:
            break
    return places


def runs_of(words: np.ndarray) -> np.ndarray:
    """All runs of a text whose words are given as numbers: rows of start, length and period, in this order.

    Windows of 1, 2, 4, ... words are numbered so that equal ones have the
    same number. Inside a run, a window at least as long as the period returns
    after exactly one period, so neighbouring windows that return after the
    same distance make up a run. Each length of window finds the periods that
    the one before it was too short for.
    """
    places = dense_places(words)
    if not len(places):
        return np.zeros((0, 3), np.int64)
    # Segments are put behind each other, each followed by a number that occurs only once.
    shift = np.cumsum(np.diff(places, prepend=places[0]) > 1)
    line = np.arange(len(places)) + shift
    size = int(line[-1]) + 1
    windows = words.max() + 1 + np.arange(size)
    windows[line] = words[places]
    origin = np.zeros(size, np.int64)
    origin[line] = places
    found, width = [], 1
    while REPEATS * (width // 2 + 1) <= size:
        _, windows = np.unique(windows, return_inverse=True)
        order = np.argsort(windows, kind="stable")
        again = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
        if not len(again):
            break
        distance = np.zeros(len(windows), np.int64)
        distance[order[again]] = order[again + 1] - order[again]
        at = np.flatnonzero((distance > width // 2) & (distance <= width))
        if len(at):
            first = np.flatnonzero((np.diff(at, prepend=-2) > 1) | (np.diff(distance[at], prepend=0) != 0))
            last = np.append(first[1:], len(at)) - 1
            period = distance[at[first]]
            length = at[last] - at[first] + width + period
            own = length >= np.maximum(LEAST_WORDS, REPEATS * period)
            found.append(np.stack([origin[at[first]], length, period], 1)[own])
        if len(windows) <= width:
            break
        windows = windows[:-width] * len(windows) + windows[width:]
        width *= 2
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _strongest(runs: np.ndarray) -> dict | None:
    """The run with the most repeats; of equal ones the first, then the one with the shortest period."""
    if not len(runs):
        return None
    repeats = runs[:, 1] / runs[:, 2]
    near = runs[repeats >= repeats.max() * (1 - 1e-9)].tolist()
    return dict(zip(("start", "length", "period"), max(near, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]))))


def _read(text: str | None) -> tuple[np.ndarray, str]:
    """A text's runs, and the text with only the first period of each."""
    words = (text or "").encode().split()  # cuts at ASCII white space only
    numbers: dict[bytes, int] = {}
    runs = runs_of(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64))
    if len(runs):
        turns = np.zeros(len(words) + 1, np.int64)
        np.add.at(turns, runs[:, 0] + runs[:, 2], 1)
        np.add.at(turns, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(turns[:-1]) == 0)]
    return runs, b" ".join(words).decode()


def periodic_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``runs``, ``strongest_run`` and ``collapsed`` to every document.

    ``runs`` lists every stretch of words that repeats with a smallest period
    of q words over at least ``max(6, 4 * q)`` words and that no neighbouring
    word extends: its first word (from 0), its length and q, in this order.
    ``strongest_run`` is the one that repeats most often, null if there is
    none. ``collapsed`` holds the words that no run repeats, joined by one
    space: of each run only the first q words stay.

    Words are cut at ASCII white space and compared exactly. Null and empty
    texts have no runs and collapse to an empty text. Repeated rows are
    treated alike. ``keep`` names the columns to return besides (all if not
    given); columns of ``docs`` with the names of the added ones are replaced.
    """
    added = {"runs": pa.list_(_RUN), "strongest_run": _RUN, "collapsed": pa.string()}
    keep = [c for c in (docs.columns if keep is None else keep) if c not in added]
    run = "struct<start: bigint, length: bigint, period: bigint>"

    def scan(batches):
        for batch in small_batches(batches, 0):
            found = [_read(x.as_py()) for x in batch.column(0)]
            ends = np.cumsum([0, *(len(r) for r, _ in found)])
            flat = np.concatenate([r for r, _ in found])
            runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], fields=list(_RUN)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], runs, pa.array([_strongest(r) for r, _ in found], _RUN), pa.array([t for _, t in found], pa.string())], names=[*keep, *added])

    kinds = docs.select(*keep, F.lit(None).cast(f"array<{run}>").alias("runs"), F.lit(None).cast(run).alias("strongest_run"), F.lit(None).cast("string").alias("collapsed"))
    return docs.select(F.col(text).alias("_text"), *keep).mapInArrow(scan, kinds.schema)

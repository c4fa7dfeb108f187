"""Periodic runs against a search by every period. All texts are made up for the tests."""

import numpy as np

from newslean.llm import periodic_runs


def plain_runs(words):
    """Each stretch with its smallest period, found by comparing all words at every distance."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(6, 4 * q) and (i, length) not in found:
                found[i, length] = q
            i = j + 1
    return sorted((i, length, q) for (i, length), q in found.items())


def random_texts():
    rng = np.random.default_rng(5)
    for size in (2, 3, 6):
        for _ in range(120):
            parts = []
            while sum(map(len, parts)) < rng.integers(1, 120):
                unit = rng.integers(0, size, rng.integers(1, 9))
                parts.append(np.resize(unit, int(len(unit) * rng.choice([1, 1, 2, 4, 4.5, 7]))))
            yield np.concatenate([np.zeros(0, int), *parts]).astype(np.int64)


def test_runs_equal_a_search_by_every_period():
    for words in random_texts():
        assert [tuple(r) for r in periodic_runs.runs_of(words).tolist()] == plain_runs(words.tolist())


def test_documents_get_their_runs_and_lose_the_repeats(spark):
    texts = ["a b c " * 5 + "end", "A a " * 3, "x " * 6 + "y " * 6, "no repeats here", None, "", " \n ", "é\u00a0ü " * 4000, "w " * 5, "p q p q p q p q r p q p q p q p q"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = periodic_runs.periodic_runs(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        words = (r.text or "").encode().split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, 4000, 1)]
        assert [tuple(x) for x in r.runs] == runs
        kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + length for s, length, q in runs)]
        assert r.collapsed.encode() == b" ".join(kept)
        assert r.strongest_run == (max(runs, key=lambda x: (x[1] / x[2], -x[0])) if runs else None)
    assert periodic_runs.periodic_runs(docs.where("false")).count() == 0

"""Count the tokens of texts under a byte-level byte-pair vocabulary.

Only the number of tokens is wanted, so no identifiers are made: every word
starts as a linked list of byte symbols, a heap yields the adjacent pair of
lowest rank, and each merge takes one from the count.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies cut a text into words before any merge.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Before a space that stands before other text a text can be cut without changing its words.
CUT_PATTERN = r" (?=\S)"
#: Counts of so many different words, and of as many pieces between spaces, are remembered by each Python worker.
REMEMBERED_WORDS = 600_000
#: Words of more characters than this are counted anew each time.
REMEMBERED_LENGTH = 64


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, take the characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class MergeCounter:
    """Token counts under the merges of one vocabulary file (a ``tokenizers`` JSON of kind BPE)."""

    def __init__(self, spec: str):
        whole = json.loads(spec)
        model, before = whole["model"], whole["pre_tokenizer"] or {}
        if model["type"] != "BPE" or before.get("type") != "ByteLevel" or whole["normalizer"]:
            raise ValueError("only byte-level byte-pair vocabularies without normalizer are supported")
        symbols: dict[str, int] = {}
        self.pairs: dict[int, int] = {}  # left symbol and right symbol -> rank and merged symbol
        for text in _byte_symbols():
            symbols[text] = len(symbols)
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            new = symbols.setdefault(left + right, len(symbols))
            self.pairs.setdefault(symbols[left] << 32 | symbols[right], rank << 32 | new)
        self.first = [0] * 256
        for text, byte in _byte_symbols().items():
            self.first[byte] = symbols[text]
        self.words = regex.compile(WORD_PATTERN)
        special = sorted((t["content"] for t in whole["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.cuts = regex.compile(CUT_PATTERN)
        self.known: dict[str, int] = {}
        self.pieces: dict[str, int] = {}  # pieces that follow a space, without it

    def _merged(self, word: str) -> int:
        """The number of symbols left of one word when no pair can be merged."""
        symbols = [self.first[b] for b in word.encode()]
        left = len(symbols)
        after, before = list(range(1, left + 1)), list(range(-1, left - 1))
        pairs, heap = self.pairs, []
        for i in range(left - 1):
            if found := pairs.get(symbols[i] << 32 | symbols[i + 1]):
                heap.append((found, i))
        heapq.heapify(heap)
        n = left
        while heap:
            found, i = heapq.heappop(heap)
            j = after[i]
            if j >= n or symbols[i] < 0 or pairs.get(symbols[i] << 32 | symbols[j]) != found:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = found & 0xFFFFFFFF, -1
            left -= 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if new := pairs.get(symbols[i] << 32 | symbols[k]):
                    heapq.heappush(heap, (new, i))
            h = before[i]
            if h >= 0 and (new := pairs.get(symbols[h] << 32 | symbols[i])):
                heapq.heappush(heap, (new, h))
        return left

    def _words(self, text: str) -> int:
        """Tokens of a piece of text, word by word."""
        total = 0
        for word in self.words.findall(text):
            n = self.known.get(word)
            if n is None:
                n = self._merged(word)
                _remember(self.known, word, n)
            total += n
        return total

    def _count(self, text: str) -> int:
        first, *rest = self.cuts.split(text)
        counts = list(map(self.pieces.get, rest))
        if None in counts:
            for i, n in enumerate(counts):
                if n is None:
                    counts[i] = self._words(" " + rest[i])
                    _remember(self.pieces, rest[i], counts[i])
        return self._words(first) + sum(counts)

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; each special string inside it is one token."""
        if not text:
            return 0
        if self.special is None:
            return self._count(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self._count, parts))


def _remember(known: dict[str, int], text: str, n: int) -> None:
    if len(text) <= REMEMBERED_LENGTH:
        if len(known) >= REMEMBERED_WORDS:
            known.clear()
        known[text] = n


_counters: dict[str, MergeCounter] = {}  # of this Python worker, by the digest of the vocabulary


def token_counts(docs: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens``, the number of tokens of each whole text.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file of a byte-level
    byte-pair vocabulary, readable by the driver; its content (a few MB) is
    broadcast. No begin or end tokens are added and nothing is cut off;
    special strings inside a text count as one token each, as the library does
    by default. Null and empty texts have no tokens; repeated rows are counted
    alike. ``keep`` names the columns to return besides (all if not given).
    """
    with open(os.fspath(vocabulary), encoding="utf-8") as file:
        spec = file.read()
    digest, shared = hashlib.sha256(spec.encode()).hexdigest(), docs.sparkSession.sparkContext.broadcast(spec)
    keep = docs.columns if keep is None else keep

    def count(batches):
        counter = _counters.get(digest) or _counters.setdefault(digest, MergeCounter(shared.value))
        for batch in batches:
            n = pa.array([counter.count(x.as_py()) for x in batch.column(text)], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), n], names=[*keep, "n_tokens"])

    return docs.mapInArrow(count, docs.select(*keep, F.lit(0).cast("bigint").alias("n_tokens")).schema)

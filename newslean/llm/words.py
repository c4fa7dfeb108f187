"""Vectorised word hashing over Arrow string columns.

Words are cut by a table of word bytes, so a batch of texts is split and
hashed with a few array operations instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes are read in windows of about this size, which bounds the memory of one step.
WINDOW_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _bytes(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


#: Everything but ASCII white space.
SPACED_WORDS = ~_bytes((0x20, 0x20), (0x09, 0x0D))
#: Digits, letters and every byte of non-ASCII characters.
LETTER_DIGIT_WORDS = _bytes((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[_LOWER]  # A-Z hash as a-z
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins and ends; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type)
    texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def small_batches(batches: Iterable[pa.RecordBatch], text: int, size: int = WINDOW_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of column ``text``, or one longer text."""
    for batch in batches:
        _, edges = string_bytes(batch.column(text))
        at = 0
        while at < len(batch):
            stop = max(at + 1, int(np.searchsorted(edges, edges[at] + size, "right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop


def word_spans(texts: pa.Array, is_word: np.ndarray):
    """Hash and place every word of the texts.

    Returns ``hashes`` (one 64-bit value per word, equal for words that
    differ only in the case of A-Z), ``first`` (``first[i]:first[i + 1]`` are
    the words of text i), and the byte positions ``begins`` and ``ends`` of
    each word within all texts in a row.
    """
    data, edges = string_bytes(texts)
    hashes, begins, ends = [], [], []
    at = 0
    while at < len(data):
        stop = min(len(data), at + WINDOW_BYTES)
        while stop < len(data):  # a window ends behind a separator or a text, never inside a word
            gaps = np.flatnonzero(~is_word[data[at:stop]])
            edge = edges[np.searchsorted(edges, stop, "right") - 1]
            cut = max(at + gaps[-1] + 1 if len(gaps) else at, edge)
            if cut > at:
                stop = int(cut)
                break
            stop = min(len(data), stop + WINDOW_BYTES)
        part = data[at:stop]
        word = is_word[part]
        starts = edges[np.searchsorted(edges, at):np.searchsorted(edges, stop)] - at
        begin, last = word.copy(), word.copy()
        begin[1:] &= ~word[:-1]
        begin[starts] = word[starts]
        last[:-1] &= ~word[1:]
        inner = starts[starts > 0] - 1
        last[inner] = word[inner]
        b, e = np.flatnonzero(begin), np.flatnonzero(last) + 1
        power, inverse = _power_tables(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[part] * power[:len(part)], out=sums[1:])
        hashes.append(mixed((sums[e] - sums[b]) * inverse[b]))
        begins.append(b + at)
        ends.append(e + at)
        at = stop
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    begins = join(begins, np.int64)
    return join(hashes, np.uint64), np.searchsorted(begins, edges), begins, join(ends, np.int64)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each run of ``length`` neighbouring words; entry i starts at word i."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, length, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + hashes[k:k + n]
    return mixed(total)

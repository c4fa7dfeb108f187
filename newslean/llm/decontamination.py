"""Find and remove benchmark passages in training documents.

The benchmark's word windows are hashed into one sorted array, which is
broadcast to the tasks that scan the documents. A window found by its hash is
verified word by word before it counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslean.llm.words import LETTER_DIGIT_WORDS, runs, small_batches, string_bytes, word_spans

WINDOW_WORDS = 10
#: Benchmark text of at most this many bytes is broadcast at once; a larger benchmark is scanned block by block.
BLOCK_BYTES = 16 << 20


class _Windows:
    """The word windows of a block of benchmark items, searchable by hash."""

    def __init__(self, items: list[str], texts: list[str], window: int):
        self.items, column = items, pa.array(texts, pa.string())
        hashes, first, begins, ends = word_spans(column, LETTER_DIGIT_WORDS)
        data, _ = string_bytes(column)
        self.words = _lowered(data, begins, ends)
        self.tables = {}
        counts = np.diff(first)
        for length in np.unique(np.minimum(counts[counts > 0], window)):
            own = np.flatnonzero(counts >= window if length == window else counts == length)
            at = np.concatenate([np.arange(first[i], first[i + 1] - length + 1) for i in own])
            keys = runs(hashes, int(length))[at]
            order = np.argsort(keys, kind="stable")
            self.tables[int(length)] = keys[order], at[order], np.searchsorted(first, at[order], "right") - 1


def _lowered(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> list[bytes]:
    raw = data.tobytes()
    return [raw[b:e].lower() for b, e in zip(begins.tolist(), ends.tolist())]  # bytes.lower() folds A-Z only


def _scan(windows: _Windows, texts: pa.Array) -> list[tuple[int, list[int], list[str]]]:
    """Per text: its words, the word spans inside benchmark windows (start, end, ...) and the items found."""
    hashes, first, begins, ends = word_spans(texts, LETTER_DIGIT_WORDS)
    data, edges = string_bytes(texts)
    raw = None
    hits: dict[int, tuple[np.ndarray, set]] = {}
    for length, (keys, places, owners) in windows.tables.items():
        found = runs(hashes, length)
        slot = np.searchsorted(keys, found)
        maybe = np.flatnonzero(keys[np.minimum(slot, len(keys) - 1)] == found)
        text_of = np.searchsorted(first, maybe, "right") - 1
        inside = maybe + length <= first[text_of + 1]
        for at, text, k in zip(maybe[inside].tolist(), text_of[inside].tolist(), slot[maybe[inside]].tolist()):
            raw = raw or data.tobytes()
            words = [raw[begins[i]:ends[i]].lower() for i in range(at, at + length)]
            while k < len(keys) and keys[k] == found[at]:
                place = places[k]
                if windows.words[place:place + length] == words:
                    if text not in hits:
                        hits[text] = np.zeros(first[text + 1] - first[text], bool), set()
                    hits[text][0][at - first[text]:at - first[text] + length] = True
                    hits[text][1].add(windows.items[owners[k]])
                k += 1
    out = []
    for text in range(len(texts)):
        spans, items = [], []
        if text in hits:
            hit, items = hits[text][0], sorted(x for x in hits[text][1] if x is not None)
            turns = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
            words = first[text] + turns
            low = edges[text]
            for k in range(0, len(turns), 2):
                spans += [int(turns[k]), int(turns[k + 1]), int(begins[words[k]] - low), int(ends[words[k + 1] - 1] - low)]
        out.append((int(first[text + 1] - first[text]), spans, items))
    return out


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, text: str = "text",
                   item: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES,
                   keep: list[str] | None = None) -> DataFrame:
    """Add ``benchmark_words``, ``benchmark_spans`` and ``benchmark_items`` to every document.

    ``benchmark_words`` is the number of words of the document.
    ``benchmark_spans`` holds four numbers per contaminated span: first word,
    word behind the last, first byte, byte behind the last.
    ``benchmark_items`` lists the items found, as strings in order.

    A window is ``window`` consecutive words of an item; an item with fewer
    words is one window. Words are runs of letters, digits and non-ASCII
    characters, compared without regard to the case of A-Z. Null and empty
    texts have no words and no hits; items without words never hit; an item
    without id hits but is not listed. Repeated rows are treated alike.

    The benchmark is broadcast in blocks of at most ``block_bytes`` of text;
    more blocks mean further passes over the documents, never a larger
    broadcast. ``keep`` names the columns of ``docs`` to return (all if not
    given); leaving the text out spares its way back from Python.
    """
    spark = docs.sparkSession
    sized = (benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))
             .where(F.col("text").isNotNull()))
    total = sized.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, text_at = total // block_bytes + 1, docs.columns.index(text)
    found_columns = {"benchmark_words": ("bigint", pa.int64()), "benchmark_spans": ("array<bigint>", pa.list_(pa.int64())),
                     "benchmark_items": ("array<string>", pa.list_(pa.string()))}
    out = docs.withColumns({name: F.lit(None).cast(kind) for name, (kind, _) in found_columns.items()})
    for block in range(blocks):
        part = sized if blocks == 1 else sized.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        rows = part.collect()
        shared = spark.sparkContext.broadcast(([r["item"] for r in rows], [r["text"] for r in rows]))
        names = [*(docs.columns if keep is None or block < blocks - 1 else keep), *found_columns]

        def scan(batches, shared=shared, names=names):
            windows = _Windows(*shared.value, window)
            # The word arrays of a whole batch would take many times its size.
            for batch in small_batches(batches, text_at):
                found = _scan(windows, batch.column(text_at))
                columns = dict(zip(batch.schema.names, batch.columns))
                if blocks > 1:
                    found = [_merged(a, b, c) for a, b, c in zip(found, columns["benchmark_spans"].to_pylist(),
                                                                 columns["benchmark_items"].to_pylist())]
                for k, (name, (_, kind)) in enumerate(found_columns.items()):
                    columns[name] = pa.array([f[k] for f in found], kind)
                yield pa.RecordBatch.from_arrays([columns[x] for x in names], names=names)

        out = out.mapInArrow(scan, out.select(*names).schema)
    return out


def _merged(found: tuple, spans: list[int] | None, items: list[str] | None) -> tuple[int, list[int], list[str]]:
    """Unite the spans and items of one text found with different benchmark blocks."""
    quads = sorted(tuple(x[i:i + 4]) for x in (found[1], spans or []) for i in range(0, len(x), 4))
    out: list[list[int]] = []
    for quad in quads:
        if out and quad[0] <= out[-1][1]:
            if quad[1] > out[-1][1]:
                out[-1][1], out[-1][3] = quad[1], quad[3]
        else:
            out.append(list(quad))
    return found[0], [x for quad in out for x in quad], sorted({*found[2], *(items or [])})


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark window, with their columns unchanged."""
    return (benchmark_hits(docs, benchmark, **options).where(F.size("benchmark_items") + F.size("benchmark_spans") == 0)
            .select(*docs.columns))


def cut_benchmark_spans(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """All documents, each contaminated span replaced by one space.

    The bytes of a span run from its first word to the end of its last.
    """
    raw = F.encode(text, "utf-8")
    size = F.octet_length(text)
    spans = F.col("benchmark_spans")
    starts = F.concat(F.array(F.lit(0).cast("bigint")), F.transform(F.sequence(F.lit(3), F.size(spans), F.lit(4)), lambda i: spans[i]))
    stops = F.concat(F.transform(F.sequence(F.lit(2), F.size(spans), F.lit(4)), lambda i: spans[i]), F.array(size.cast("bigint")))
    kept = F.transform(F.arrays_zip(starts.alias("a"), stops.alias("b")),
                       lambda s: F.decode(F.substring(raw, s["a"].cast("int") + 1, (s["b"] - s["a"]).cast("int")), "utf-8"))
    return (benchmark_hits(docs, benchmark, text=text, **options)
            .withColumn(text, F.when(F.size(spans) > 0, F.array_join(kept, " ")).otherwise(F.col(text)))
            .select(*docs.columns))

"""The corpus jobs over stored tables, against plain Python; one set of tables holds nulls and repeated rows."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from newslean.llm import queries


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def rows(spark, folder, table):
    return spark.read.parquet(f"{folder}/{table}.parquet").collect()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_text(values):
    return sorted(values, key=repr)


def test_source_mix(spark, folder):
    docs = rows(spark, folder, "documents")
    size = Counter()
    for d in docs:
        size[d.source] += len(spaced(d.text))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(size, key=lambda s: (s is None, s or "")))}
    left, target = 1.5 * sum(size.values()), {}
    while len(target) < len(size):
        unit = left / sum(w for s, w in weight.items() if s not in target)
        full = {s: 2 * size[s] for s in size if s not in target and unit * weight[s] > 2 * size[s]}
        target |= full or {s: unit * weight[s] for s in size if s not in target}
        left -= sum(full.values())
    got, taken = queries.source_mix(spark, folder).collect(), Counter()
    assert by_text((r.doc_id, r["size"], r.source_size) for r in got) == by_text((d.doc_id, len(spaced(d.text)), size[d.source]) for d in docs)
    for r in got:
        taken[r.source] += r.taken
        assert r.target == pytest.approx(target[r.source]) and 0 <= r.taken <= 2 * r["size"]
    assert all(abs(taken[s] - target[s]) <= max(len(spaced(d.text)) for d in docs if d.source == s) for s in size)


def test_curve_shards(spark, folder):
    docs = rows(spark, folder, "documents")
    got = queries.curve_shards(spark, folder).collect()
    assert by_text((r.doc_id, r["size"]) for r in got) == by_text((d.doc_id, len((d.text or "").encode()) + 1) for d in docs)
    slots, sizes = defaultdict(list), Counter()
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert set(slots) <= set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in got) + 0.1 * sum(sizes.values()) / 8


def test_toxic_texts(spark, folder):
    docs = rows(spark, folder, "documents")
    got = queries.toxic_texts(spark, folder).collect()
    assert by_text(r.doc_id for r in got) == by_text(d.doc_id for d in docs)
    for r in got:
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)
        if r.doc_id is not None:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)


def test_document_tokens(spark, folder):
    if not os.environ.get(queries.TOKENIZERS):
        pytest.skip(f"{queries.TOKENIZERS} is not set")
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ[queries.TOKENIZERS], queries.VOCABULARY))
    count = lambda text: len(library.encode(text, add_special_tokens=False))
    want = [(d.doc_id, len((d.text or "").encode()), n := count(d.text or ""), n > 1024) for d in rows(spark, folder, "documents")]
    assert by_text(tuple(r) for r in queries.document_tokens(spark, folder).collect()) == by_text(want)


def test_nearest_embeddings(spark, folder):
    vectors = []
    for v in rows(spark, folder, "embeddings"):
        if v.vec_id is not None and v.embedding is not None and None not in v.embedding and np.isfinite(v.embedding).all():
            vectors.append((v.vec_id, [int(x) for x in np.floor(256 * np.array(v.embedding, float))]))
    want = []
    for i, own in vectors:
        if i % 50 == 0:
            scores = sorted((-sum(x * y for x, y in zip(own, other)), j) for j, other in vectors if j != i)
            want += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:5], 1)]
    assert sorted(tuple(r) for r in queries.nearest_embeddings(spark, folder).collect()) == sorted(want)


def test_personal_data(spark, folder):
    def luhn(digits):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    forms = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    want = []
    for d in rows(spark, folder, "documents"):
        spans = {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(form, d.text or "") if real(m[0])] for kind, (form, real) in forms.items()}
        listed = ",".join(s for kind in forms for s in spans[kind])
        want.append((d.doc_id, *map(len, spans.values()), hashlib.sha256(listed.encode()).hexdigest(), listed))
    got = queries.personal_data(spark, folder).collect()
    assert by_text(tuple(r)[:6] for r in got) == by_text(w[:6] for w in want)
    assert by_text(re.sub(r",?term:\d+:\d+", "", r.spans) for r in got) == by_text(w[6] for w in want)


def test_benchmark_overlap(spark, folder):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = defaultdict(set)
    for item in rows(spark, folder, "benchmark"):
        words = split(item.text)
        for k in range(max(1, len(words) - 9)) if words else ():
            windows[tuple(words[k:k + 10])].add(item.item_id)
    want = []
    for d in rows(spark, folder, "documents"):
        words, hit, items = split(d.text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if found := windows.get(tuple(words[k:k + n])):
                    hit |= set(range(k, k + n))
                    items |= found
        listed = ",".join(sorted(str(i) for i in items if i is not None))
        want.append((d.doc_id, len(words), len(hit), len(items), hashlib.sha256(listed.encode()).hexdigest(), bool(hit)))
    assert by_text(tuple(r) for r in queries.benchmark_overlap(spark, folder).collect()) == by_text(want)


def test_all_stages_of_the_pipeline(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns[:len(docs.columns)] == docs.columns and "shard" in out.columns
    kept = out.select("doc_id", "text").distinct().collect()
    assert kept and {r.doc_id for r in kept} <= {d.doc_id for d in docs.select("doc_id").collect()}
    clean = {r.doc_id for r in queries.benchmark_overlap(spark, folder).where("not contaminated").collect()}
    assert {r.doc_id for r in kept} <= clean
    texts = Counter(" ".join(spaced(lower(r.text))) for r in kept if r.doc_id is not None and spaced(r.text))
    assert max(texts.values()) == 1

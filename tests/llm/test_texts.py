"""Corpus operators on documents, against plain versions on small rows that hold odd cases.

All texts, addresses and numbers here are made up for the tests.
"""

import hashlib
import itertools
import os
import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from newslean.llm import decontamination, mixing, private_data, sharding, similar_sets, token_counts, toxicity, words

BASE = " ".join(f"word{i}" for i in range(60))
ROWS = [(1, BASE, "a"), (2, BASE, "b"), (3, BASE.replace("word59", "other"), "a"), (4, BASE.upper(), None), (5, None, "a"), (6, "", "b"),
        (7, " \n ", "b"), (8, "one", "b"), (9, "ONE", "a"), (10, "é\U0001F600 x", None), (11, "z" * 5000, "a"), (12, BASE + " tail", "c"), (12, BASE + " tail", "c"),
        (None, "no id here at all", "a")]


@pytest.fixture(scope="module")
def docs(spark):
    """Small documents with nulls, empty texts, copies, repeated rows and columns whose names operators use themselves."""
    rows = [(i, t, s, "en", k, "x") for k, (i, t, s) in enumerate(ROWS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, size int, id string")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def test_word_spans_equal_a_regex_split_across_windows(monkeypatch):
    monkeypatch.setattr(words, "WINDOW_BYTES", 7)
    texts = ["", "One two", None, "x" * 40 + " y", "end", "é ü\tß"]
    hashes, first, begins, ends = words.word_spans(pa.array(texts), words.SPACED_WORDS)
    data = words.string_bytes(pa.array(texts))[0].tobytes()
    assert [[data[b:e].decode() for b, e in zip(begins[i:j], ends[i:j])] for i, j in zip(first[:-1], first[1:])] == [(t or "").split() for t in texts]
    assert len(set(hashes.tolist())) == len(hashes)


def groups_by_all_pairs(rows, size, percent):
    """Id, shingles and group of every row, from a comparison of all pairs."""
    sets = defaultdict(list)
    for i, t in rows:
        w = spaced(t)
        sets[i].append({tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    group = {i: i for i in sets}
    links = [(i, j) for i, j in itertools.combinations([i for i in sets if i], 2)
             if any(x and y and 100 * len(x & y) >= percent * len(x | y) for x in sets[i] for y in sets[j])]
    for _ in sets:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    return sorted((str(i), len(s), str(group[i])) for i in sets for s in sets[i])


def test_similar_groups_equal_a_comparison_of_all_pairs(docs):
    for size, percent in ((3, 90), (5, 80)):
        got = sorted((str(r[0]), r[1], str(r[2])) for r in similar_sets.similar_groups(docs, words=size, percent=percent).collect())
        assert got == groups_by_all_pairs([(i, t) for i, t, _ in ROWS], size, percent)
    kept = similar_sets.one_per_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 5, 6, 7, 8, 10, 11, None}


def test_texts_of_any_length_meet_their_copies_with_one_word_changed(spark):
    changes = {"added": lambda w: [*w, "more"], "first": lambda w: ["more", *w], "removed": lambda w: w[1:], "changed": lambda w: [*w[:-1], "other"],
               "inside": lambda w: [*w[:len(w) // 2], "other", *w[len(w) // 2 + 1:]]}
    texts = []
    for name, change in changes.items():
        for length in range(1, 61):
            own = [f"{name}{length}x{k}" for k in range(length)]
            texts += [" ".join(own), " ".join(change(own))]
    rows = list(enumerate(texts, 1))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for size, percent in ((3, 90), (3, 80), (5, 80)):
        got = sorted((str(r[0]), r[1], str(r[2])) for r in similar_sets.similar_groups(table, words=size, percent=percent).collect())
        assert got == groups_by_all_pairs(rows, size, percent)


@pytest.fixture(scope="module")
def versions(spark):
    """Made-up versions of one text, most of them just too different to be linked."""
    draw = random.Random(5)
    rows = [(i, " ".join(f"new{i}x{k}" if draw.random() < 0.004 * (i % 8) else f"word{k}" for k in range(300))) for i in range(1, 61)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string")


def joined_rows(plan):
    """The rows that all joins of an executed plan made."""
    made, name = plan.metrics().get("numOutputRows"), plan.nodeName()
    below = [plan.executedPlan()] if name == "AdaptiveSparkPlan" else [plan.plan()] if "QueryStage" in name else [plan.children().apply(i) for i in range(plan.children().size())]
    return ("Join" in name and made.isDefined() and made.get().value()) + sum(map(joined_rows, below))


def test_versions_of_a_text_do_not_meet_in_each_list_they_share(versions, monkeypatch):
    made, linked = [], similar_sets._linked

    def watched(pairs, *rest):
        pairs.collect()
        made.append(joined_rows(pairs._jdf.queryExecution().executedPlan()))
        return linked(pairs, *rest)

    monkeypatch.setattr(similar_sets, "_linked", watched)
    rows, table = versions
    assert len({r.component_id for r in similar_sets.similar_groups(table).collect()}) > 10
    assert 0 < made[-1] < len(rows) * (len(rows) - 1) / 2


def test_versions_of_a_text_are_grouped_alike_when_compared_in_parts(versions, monkeypatch):
    monkeypatch.setattr(similar_sets, "PART_DOCUMENTS", 7)
    rows, table = versions
    for size, percent in ((3, 90), (5, 80)):
        got = sorted((str(r[0]), r[1], str(r[2])) for r in similar_sets.similar_groups(table, words=size, percent=percent).collect())
        assert got == groups_by_all_pairs(rows, size, percent)


def test_mix_meets_its_targets_and_the_texts_follow_the_counts(docs):
    rows = mixing.mix_counts(docs).collect()
    assert sorted((str(r.doc_id), r["size"]) for r in rows) == sorted((str(i), len(spaced(t))) for i, t, _ in ROWS)
    taken = defaultdict(int)
    for r in rows:
        taken[r.source] += r.taken
        assert r.taken <= 2 * r["size"]
        assert r.target <= 2 * r.source_size
    assert all(abs(taken[r.source] - r.target) <= 70 for r in rows)
    mix = mixing.mixed(docs)
    assert mix.columns == docs.columns
    assert mix.count() == sum(r.copies for r in rows)


def test_texts_without_words_come_once_in_every_mix(spark):
    rows = [(10 * k + i, t, s) for k, s in enumerate("abc") for i, t in enumerate([None, "", " \n ", "some words " * (1, 1, 40)[k]])]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.copies for r in mixing.mix_counts(table).where("size = 0").collect()} == {1}
    assert sorted(r.doc_id for r in mixing.mixed(table).where("trim(both ' \n' from coalesce(text, '')) = ''").collect()) == [10 * k + i for k in range(3) for i in range(3)]


def test_targets_reshare_what_full_sources_leave(spark):
    sources = spark.createDataFrame([("a", 100, 5.0), ("b", 100, 2.0), ("c", 1000, 1.0), ("d", 0, 5.0)], "source string, size long, weight double")
    got = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    assert got == pytest.approx({"a": 200, "b": 200, "c": 1400, "d": 0})


def test_shards_are_nearly_equal_and_keep_small_groups_whole(spark):
    rows = [(i, f"text {i % 300} " + "x" * (i % 300), "de" if i % 3 else "en") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = sharding.shard_rows(docs, properties=sharding.text_properties()[1:]).collect()
    sizes, slots, shards = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        shards[r.text_crc32].add(r.shard)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.1 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    texts = sharding.sharded(docs, properties=sharding.text_properties()[1:])
    assert {(r.doc_id, r.shard) for r in texts.collect()} == {(r.doc_id, r.shard) for r in got}


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    places = sharding.hilbert_index(cells, 3)
    assert sorted(places.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(1) == 1).all()


def test_toxicity_is_learned_and_holds_on_unseen_texts(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(400):
        said = [f"w{k}" for k in rng.integers(0, 300, 40)]
        if i % 2:
            said[rng.integers(0, 40)] = ["nasty", "vile"][i % 4 // 2]  # made-up insults
        rows.append((i, " ".join(said), "en", i % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    network = toxicity.fit_toxicity(table.drop("toxic"), table.where("doc_id < 300").select("doc_id", "toxic"))
    scored = toxicity.toxicity_scores(table, network).where("doc_id >= 300").collect()
    assert sum((r.toxicity >= 0.7) == r[3] for r in scored) > 90
    odd = spark.createDataFrame([(1, None, None), (2, "", "xx")], "doc_id long, text string, lang string")
    assert all(0 <= r.toxicity <= 1 and not r.toxic for r in toxicity.toxicity_scores(odd, network).collect())


def test_words_are_counted_in_little_memory_on_the_driver(spark):
    words = np.arange(1, 200_001, dtype=np.int32)
    rows = spark.createDataFrame([(0, bytearray(words.tobytes())), (1, bytearray(words[::2].tobytes()))], "mark int, words binary")
    tracemalloc.start()
    texts, toxic = toxicity._word_counts(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert texts[:5].tolist() == [0, 2, 1, 2, 1] and toxic[:5].tolist() == [0, 1, 0, 1, 0]
    assert peak < 100 * len(words)  # bytes; a row of Python objects takes several times that


def insulted(spark):
    """9,000 labelled texts, and 60 others; those whose id leaves 2 when divided by 3 hold no insult."""
    # Made-up insults: one in the first half of the ids as training orders them, the other in the rest.
    order = [r.id for r in spark.range(6000).orderBy(F.xxhash64("id")).collect()]
    rng = np.random.default_rng(2)
    plain = lambda: [f"w{k}" for k in rng.integers(0, 300, 12)]
    rows = [(i, " ".join([*plain(), "nasty" if k < 3000 else "vile"]), "en", 1) for k, i in enumerate(order)]
    rows += [(i, " ".join(plain()), "en", 0) for i in range(6000, 9000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    return table, spark.createDataFrame([(i, " ".join([*plain(), word]), "en") for i, word in enumerate(["nasty", "vile", "w7"] * 20)],
                                        "doc_id long, text string, lang string")


def test_toxicity_is_learned_from_all_labelled_texts(spark):
    table, unseen = insulted(spark)
    network = toxicity.fit_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"))
    assert sum(r.toxic == (r.doc_id % 3 < 2) for r in toxicity.toxicity_scores(unseen, network).collect()) >= 57


def test_the_pipeline_drops_what_any_labelled_text_shows_to_be_toxic(spark, tmp_path):
    table, unseen = insulted(spark)
    table.drop("toxic").write.parquet(f"{tmp_path}/documents.parquet")
    table.select("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    kept = [r.doc_id % 3 for r in corpus_pipeline.drop_toxic(spark, unseen, str(tmp_path)).collect()]
    assert kept.count(2) >= 18 and kept.count(0) + kept.count(1) <= 2


def test_token_counts_equal_the_library(docs):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(folder, "byte_bpe_50k.json")
    library, counter = Tokenizer.from_file(path), token_counts.MergeCounter(open(path).read())
    texts = ["", "a  b \n\n c", "x<|endoftext|>y <|endoftext|>", "it's we'll  don't", "　²½ ٣é́ \U0001F600", "\x1c\x85 z", " " * 300 + "q", BASE]
    assert [counter.count(t) for t in texts] == [len(library.encode(t, add_special_tokens=False)) for t in texts]
    got = {r.size: r.n_tokens for r in token_counts.token_counts(docs, path).collect()}
    assert got == {k: len(library.encode(t or "", add_special_tokens=False)) for k, (_, t, _) in enumerate(ROWS)}


PRIVATE = ["a.b@c.d_e@f.g x@y a@b.c.", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.255", "é\U0001F600 +1 (456) 555-2186 4111 1111 1111 1111 41111111111111112",
           "+49 30 12 34 56 78 90 12 34 5", "1" * 5000, "a" * 9000 + "@x.yz", "@@@.a@b.c.d-", None, ""]


def test_private_spans_equal_plain_regular_expressions(spark):
    def luhn(digits):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    forms = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    docs = spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id long, text string")
    for r in private_data.private_spans(docs).collect():
        for kind, (form, real) in forms.items():
            assert [(s.start, s.end) for s in r[kind]] == [m.span() for m in re.finditer(form, PRIVATE[r.doc_id] or "") if real(m[0])]


def test_words_that_only_occur_beside_an_entity_are_removed(spark):
    rows = [(i, f"Reach Quuxley via bob@x.example in room {i}") for i in range(4)] + [(10 + i, f"reach them via room {i}") for i in range(60)]
    got = {r.doc_id: r.text for r in private_data.sanitised(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert "Quuxley" not in got[0] and "[email]" in got[0] and "Reach" in got[0]
    assert got[10] == "reach them via room 0" and len(got) == len(rows)


def test_copies_of_a_text_do_not_hide_what_its_words_disclose(spark):
    texts = [f"Reach Quuxley via bob@x.example in room {i}" for i in (0, *[1] * 300)] + [f"reach them via room {i}" for i in range(60)]
    got = private_data.sanitised(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(got) == len(texts) and not any("Quuxley" in r.text or "[word]" in r.text for r in got)


def test_a_name_far_from_the_entity_is_removed_wherever_it_stands(spark):
    filler = " ".join(f"é\U0001F600w{k}" for k in range(300))
    texts = [f"Quuxley {filler} bob@x.example {filler} (quuxley), {filler} Quuxley" + "." * i for i in range(3)] + [filler + "!" * i for i in range(60)]
    got = {r.doc_id: r.text for r in private_data.sanitised(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {i: re.sub("(?i)quuxley", "", t).replace("bob@x.example", "[email]") for i, t in enumerate(texts)}


def test_benchmark_hits_equal_a_plain_search_with_any_number_of_blocks(spark):
    items = [(1, "a b c d e f g h i j k l"), (2, "k l, m"), (3, ""), (4, None), (5, "A-B-C d e f g h i j")]
    texts = ["x a b c D e f g h i j k y", "k l m and K.L.M", "k l", None, "", "é a b c d e f g h i j k l m"]
    table = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")

    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))

    for block_bytes in (1 << 20, 20):
        for r in decontamination.benchmark_hits(docs, table, block_bytes=block_bytes).collect():
            own, hit, found = split(texts[r.doc_id]), set(), set()
            for i, t in items:
                w = split(t)
                for k in range(max(1, len(w) - 9)) if w else ():
                    part = w[k:k + 10]
                    for at in range(len(own) - len(part) + 1):
                        if own[at:at + len(part)] == part:
                            hit |= set(range(at, at + len(part)))
                            found.add(str(i))
            spans = r.benchmark_spans
            assert (r.benchmark_words, sorted(found), hit) == (len(own), r.benchmark_items, {w for a, b in zip(spans[::4], spans[1::4]) for w in range(a, b)})
    clean = decontamination.without_benchmark(docs, table)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {2, 3, 4}
    cut = {r.doc_id: r.text for r in decontamination.cut_benchmark_spans(docs, table).collect()}
    assert cut[0] == "x   y" and cut[1] == "  and  " and cut[3] is None


def test_empty_tables_give_empty_results(docs, spark):
    none = docs.where("false")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (similar_sets.similar_groups(none), mixing.mix_counts(none), mixing.mixed(none), sharding.shard_rows(none), sharding.sharded(none),
                   private_data.private_spans(none), private_data.sanitised(none), decontamination.benchmark_hits(none, benchmark)):
        assert result.count() == 0
    assert decontamination.without_benchmark(docs, benchmark).count() == docs.count()


def test_benchmark_scan_cuts_large_batches(spark, monkeypatch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, run, schema: run)
    scan = decontamination.benchmark_hits(docs, items)
    empty = pa.nulls(40)
    batch = pa.RecordBatch.from_arrays([pa.array(range(40)), pa.array(["word " * 20_000 + "one two three"] * 40), empty, empty, empty],
                                       names=["doc_id", "text", "benchmark_words", "benchmark_spans", "benchmark_items"])
    parts = list(scan(iter([batch])))
    assert max(map(len, parts)) <= 10 and sum(map(len, parts)) == 40
    assert all(items == ["1"] for part in parts for items in part.column("benchmark_items").to_pylist())

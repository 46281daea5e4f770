"""Operators on whole texts against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import corpus_rows
from tidepool.llm import near_duplicates, packing, phrase_index, quality_classifier, quality_rules, repeated_text, token_counts, token_matrices
from tidepool.llm.suffix_arrays import suffix_array

ROWS = [(r[0], r[1] or "") for r in corpus_rows()]
fold = lambda text: text.translate({c: c + 32 for c in range(65, 91)})
blank_words = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text)


def test_passages_match_a_plain_search(spark, corpus, nothing, without_id):
    long = max((t for _, t in ROWS), key=len).split(" ")
    texts = [(1, " ".join(long[40:55])), (2, "TWO words"), (10, " ".join(long[45:70]).upper()), (3, None), (4, "..."), (None, "absent")]
    items = spark.createDataFrame(texts, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(t or ""))
    wanted = {}
    for doc_id, text in ROWS:
        words, hit, found = split(text), set(), set()
        for item, phrase in texts:
            p = split(phrase)
            for w in {tuple(p[k : k + 10]) for k in range(max(1, len(p) - 9))} if p else ():
                for k in range(len(words) - len(w) + 1):
                    if tuple(words[k : k + len(w)]) == w:
                        hit.update(range(k, k + len(w)))
                        found.add(str(item))
        wanted[doc_id] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    assert sum(w[4] for w in wanted.values()) >= 3
    index = phrase_index.build_index(corpus, shard_bytes=4000)
    for words_at_once in (1 << 20, 10):  # in one turn and in several
        got = phrase_index.contamination(phrase_index.find_items(index, items, query_words=words_at_once)).collect()
        assert {r[0]: tuple(r)[1:] for r in got} == wanted
    assert phrase_index.find_items(phrase_index.build_index(nothing), items).count() == 0
    assert phrase_index.contamination(phrase_index.find_items(phrase_index.build_index(without_id), items.limit(0))).where("not contaminated").count() == 2


def test_words_near_each_other(spark):
    index = phrase_index.build_index(spark.createDataFrame([(1, "a b c d"), (2, "a x x x x d"), (3, None), (4, "d c b a")], "doc_id int, text string"))
    assert sorted(tuple(r) for r in phrase_index.find_near(index, "A d", 3).collect()) == [(1, 3), (4, 0)]


def test_near_duplicates_match_all_pairs(corpus, nothing, without_id):
    sets, root = {}, {}
    for doc_id, text in ROWS:
        words = blank_words(fold(text))
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        root[doc_id] = doc_id
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.near_duplicates(corpus).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {d: (len(sets[d]), root[d], root[d] == d) for d in sets}
    assert any(not r.kept for r in got)
    assert near_duplicates.near_duplicates(nothing).count() == 0
    assert [tuple(r) for r in near_duplicates.near_duplicates(without_id).collect()] == [(None, 3, None, True)] * 2


def test_near_duplicates_of_a_large_family(spark, monkeypatch):
    """More near copies than a block holds end up in one group."""
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 16)
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(words[:i] + ["edited"] + words[i + 1 :])) for i in range(100)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_near_duplicates_that_only_neighbours_connect(spark, monkeypatch):
    """In two long chains every document is similar to the ones next to it alone, wherever the blocks are cut."""
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 4)
    rows = [(2 * i + k, " ".join(f"{chain}{w}" for w in range(10 * i, 10 * i + 100))) for i in range(40) for k, chain in enumerate("ab")]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id % 2, r.component_id) for r in got} == {(0, 0), (1, 1)}


def test_an_id_with_two_texts_connects_the_copies_of_both(spark):
    one, other = "one text of some six words", "and another one that differs"
    docs = spark.createDataFrame([(7, one), (7, other), (3, one), (9, other), (9, other), (8, "unlike them all")], "doc_id int, text string")
    got = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in got) == [(3, 3, True), (7, 3, False), (7, 3, False), (8, 8, True), (9, 3, False), (9, 3, False)]


def test_repeats_match_a_plain_scan(corpus, nothing, without_id, monkeypatch):
    seen, wanted = set(), {}
    for doc_id, text in sorted(ROWS):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        starts = gone & ~np.append(False, gone[:-1])[: len(gone)]
        wanted[doc_id] = (len(data), int(gone.sum()), int(starts.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes())
    for crowded in (repeated_text.CROWDED, 2):  # strings sent with their neighbours, and one by one
        monkeypatch.setattr(repeated_text, "CROWDED", crowded)
        got = repeated_text.remove_repeats(corpus).collect()
        assert {r.document.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == wanted
    assert repeated_text.without_repeats(corpus).columns == corpus.columns
    assert repeated_text.remove_repeats(nothing).count() == 0 and repeated_text.without_repeats(without_id).count() == 2


def test_cut_texts_need_one_python_worker_a_task(corpus, capsys):
    """Python steps that follow each other without a shuffle would hold two workers' memory."""
    repeated_text.without_repeats(corpus).explain()
    last_step = capsys.readouterr().out.split("Join")[0]
    assert last_step.count("MapInArrow") == 1


def test_one_copy_stays_of_rows_that_repeat_an_id(spark, monkeypatch):
    """Of texts in different blocks and shards, whichever blocks a shard receives first."""
    def in_turns(judge):
        def judged(batches):
            rows = [row for batch in batches for row in batch.to_pylist()]
            rows.sort(key=lambda r: (r["shard"], r["block"] * (-1) ** r["shard"]))
            if rows:
                yield from judge(iter([pa.RecordBatch.from_pylist(rows)]))
        return judged

    for name in ("_judge_runs", "_judge_edges"):
        monkeypatch.setattr(repeated_text, name, in_turns(getattr(repeated_text, name)))
    monkeypatch.setattr(repeated_text, "SHARD_BYTES", 1000)
    monkeypatch.setattr(repeated_text, "EDGE_BYTES", 1000)
    chance = np.random.default_rng(3)
    text = lambda: "".join(map(chr, chance.integers(97, 123, 4000)))
    for doc_id in (5, None):
        copy, shared = text(), text()
        texts = [copy, f"{text()}1{shared}2{text()}", copy, f"{text()}3{shared}4{text()}"]
        docs = spark.createDataFrame(spark.sparkContext.parallelize([(doc_id, t) for t in texts], 4), "doc_id long, text string")
        got = repeated_text.remove_repeats(docs).collect()
        assert sorted((r.n_bytes, r.n_removed, r.n_spans) for r in got) == [(4000, 0, 0), (4000, 4000, 1), (12002, 0, 0), (12002, 4000, 1)]


def test_suffix_arrays_are_in_order():
    chance = np.random.default_rng(1)
    for size in range(1, 80):
        text = np.tile(chance.integers(0, 3, size).astype(np.uint8), 1 + size % 3)
        data = text.tobytes()
        assert suffix_array(text, len(data)).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_rule_counts_match_plain_counts(spark, corpus, nothing):
    labels = spark.createDataFrame([(d, i % 2, 0) for i, (d, _) in enumerate(ROWS)], "doc_id long, quality int, toxic int")
    rules = quality_rules.fit_quality_rules(corpus, labels)
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(corpus, rules).collect()}
    for doc_id, text in ROWS:
        words, lines = blank_words(text), [line for line in text.split("\n") if blank_words(line)]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        times, inside = Counter(windows), set()
        for k, w in enumerate(windows):
            inside |= set(range(k, k + 8)) if times[w] > 1 else set()
        failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
        r = got[doc_id]
        assert tuple(r)[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed)
        assert not (r.kept and failed)
    assert {r.doc_id for r in quality_rules.good_documents(corpus, rules).collect()} == {d for d, r in got.items() if r.kept}
    unfitted = quality_rules.fit_quality_rules(nothing, labels.limit(0))
    assert quality_rules.apply_quality_rules(corpus, unfitted).where("kept = base_failed").count() == 0


def test_documents_that_are_odd_only_in_combination(spark):
    """Bad documents have rather many marks, digits, capitals and symbols at once; good ones have as many of each, but not of all."""
    chance = np.random.default_rng(5)
    bad = [i % 50 == 0 for i in range(1000)]

    def text(odd: bool) -> str:
        counts = np.full(4, 30) if odd else chance.normal(20, 4, 4).round().clip(0, 60).astype(int)
        extra = ["".join(c for c, n in zip("!7Q#", counts) if k < n) for k in range(100)]
        return " ".join(chr(97 + k % 26) + chr(97 + k // 26) + "word"[len(e) :] + e for k, e in enumerate(extra))

    rows = [(i, text(odd), int(not odd)) for i, odd in enumerate(bad)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    rules = quality_rules.fit_quality_rules(docs, docs)
    rejected = [bad[r.doc_id] for r in quality_rules.apply_quality_rules(docs, rules).filter("not base_failed and not kept").collect()]
    assert sum(rejected) == sum(bad) and len(rejected) - sum(bad) <= 10


def test_rules_learn_from_every_labelled_document(spark):
    """Few of many documents are bad: the last ones by a hash of their id. All texts are made up."""
    ids = [r.id for r in spark.range(12_000).orderBy(F.xxhash64("id")).collect()]
    words = [chr(97 + k) + "word" for k in range(25)]
    bad = set(ids[-10:])
    rows = [(i, " ".join(words[: 20 + i % 5]) + (" ####" * 9 if i in bad else ""), int(i not in bad)) for i in ids]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    judged = quality_rules.apply_quality_rules(docs, quality_rules.fit_quality_rules(docs, docs))
    assert {r.doc_id for r in judged.filter("not kept").collect()} == bad


def _ids(tokenizer: str) -> dict[int, list[int]]:
    encode = Tokenizer.from_file(tokenizer).encode
    return {d: encode(t, add_special_tokens=False).ids for d, t in ROWS}


def test_token_counts_are_the_tokenizers_own(corpus, nothing, tokenizer):
    got = token_counts.count_tokens(corpus, tokenizer).collect()
    ids = _ids(tokenizer)
    assert {r.doc_id: tuple(r)[1:] for r in got} == {d: (len(t.encode()), len(ids[d]), len(ids[d]) > 1024) for d, t in ROWS}
    assert token_counts.count_tokens(nothing, tokenizer).count() == 0


def test_packed_pieces_join_to_the_documents(corpus, nothing, without_id, tokenizer):
    ids = {d: i + [2] for d, i in _ids(tokenizer).items()}
    for items_per_task in (packing.ITEMS_PER_TASK, 8):
        rows = packing.pack_pieces(packing.token_pieces(corpus, tokenizer), items_per_task=items_per_task).collect()
        pieces, sequences = defaultdict(list), defaultdict(list)
        for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
            part = ids[r.doc_id][r.start : r.start + r.length]
            assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes()) and (r.piece == 0 or r.length == 1024)
            pieces[r.doc_id] += part
            sequences[r.sequence_id].append((r.offset, r.length))
        assert pieces == ids
        for parts in sequences.values():
            ends = np.cumsum([0, *(n for _, n in sorted(parts))])
            assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 1024
        assert len(sequences) <= 1.1 * sum(map(len, ids.values())) / 1024 + 2
    assert packing.pack_pieces(packing.token_pieces(nothing, tokenizer)).count() == 0
    assert packing.pack_pieces(packing.token_pieces(without_id, tokenizer)).count() == 2


def test_matrices_hold_every_id(corpus, nothing, tokenizer):
    found = defaultdict(dict)
    for r in token_matrices.token_matrices(corpus, tokenizer, pack_tokens=3000).collect():
        ids, positions = np.frombuffer(r.ids, "<u4"), np.frombuffer(r.positions, "<u4")
        assert len(ids) == len(positions) == 1024 and r.segments[0] == 0
        for doc_id, start, a, b in zip(r.doc_ids, r.starts, r.segments, r.segments[1:]):
            found[doc_id][start] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    joined = {d: [i for _, part in sorted(parts.items()) for i in part] for d, parts in found.items()}
    assert joined == {d: i + [2] for d, i in _ids(tokenizer).items()}
    assert token_matrices.token_matrices(nothing, tokenizer).count() == 0


def test_classifier_on_documents_it_has_not_seen(spark, nothing):
    # Made-up texts: good ones are plain words, bad ones shout.
    rows = [(i, " ".join(f"{'word' if i % 3 else 'WORD!!'}{(i * k) % 50}" for k in range(40)), int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_classifier.fit_classifier(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    got = quality_classifier.score_quality(table.select("doc_id", "text"), model).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got)
    assert np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in got if r.held_out]) > 0.95
    assert quality_classifier.score_quality(nothing, quality_classifier.fit_classifier(nothing, table.limit(0))).count() == 0
    empty = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality_classifier.score_quality(empty, model).collect())


def test_texts_built_to_have_equal_hashes(spark, tokenizer):
    """Two texts of two letters whose polynomials are equal modulo any power of two up to 2^64."""
    a, b = "a", "b"
    while len(a) < 2048:
        a, b = a + b, b + a
    docs = spark.createDataFrame([(1, a), (2, b), (3, f"{a}\n{b}")], "doc_id long, text string").coalesce(1)
    assert {r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == {1, 2, 3}
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    rules = quality_rules.apply_quality_rules(docs, quality_rules.fit_quality_rules(docs, labels))
    assert {r.n_dup_lines for r in rules.collect()} == {0}
    items = spark.createDataFrame([(1, a)], "item_id long, text string")
    found = phrase_index.contamination(phrase_index.find_items(phrase_index.build_index(docs), items))
    assert {r.doc_id for r in found.collect() if r.contaminated} == {1, 3}
    ids = [Tokenizer.from_file(tokenizer).encode(t, add_special_tokens=False).ids for t in (a, b)]
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, tokenizer).collect() if r.doc_id < 3} == {1: len(ids[0]), 2: len(ids[1])}
    packed = sorted((r.doc_id, r.piece, r.ids) for r in packing.token_pieces(docs, tokenizer, with_ids=True).collect())
    for doc_id, wanted in enumerate(ids, 1):
        assert np.frombuffer(b"".join(i for d, _, i in packed if d == doc_id), "<u4").tolist() == [*wanted, 2]


def test_rules_and_scores_on_labelled_documents(spark):
    """Documents that are odd in one statistic are rejected, and no others."""
    chance = np.random.default_rng(6)
    plain = lambda: " ".join("".join(chance.choice(list("abcdefgh"), chance.integers(2, 9))) for _ in range(120))
    rows = [(i, plain() if i % 5 else plain().replace("a", "#").replace("b", "$"), int(i % 5 > 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    kept = {r.doc_id for r in quality_rules.apply_quality_rules(docs, quality_rules.fit_quality_rules(docs, docs.filter("doc_id < 200"))).collect() if r.kept}
    new = range(200, 400)
    assert sum(i in kept for i in new if i % 5) >= 150 and not any(i in kept for i in new if i % 5 == 0)

"""The digest index, the manifest and whitening against plain versions of the same rules. All rows are made up."""

from __future__ import annotations

import hashlib
import re
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import corpus_rows
from tidepool.llm.digest_index import add_documents, open_index
from tidepool.llm.merkle_manifest import build_manifest, fold_proof, leaf_digest, missing_nodes, prove
from tidepool.llm.spectral import eigenvectors
from tidepool.llm.whitening import fit_whitening, fixed_point, identity_error, whiten

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def index(spark, tmp_path):
    return open_index(spark, f"corpus.test_{uuid.uuid4().hex}", f"{tmp_path}/index")


def test_of_equal_texts_the_longest_stays(corpus, nothing, without_id, index):
    rows = corpus_rows()
    plain = lambda text: re.sub(r"[\x20\x09-\x0D]", "", text or "")
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(plain(text), []).append((-len(text or ""), doc_id))
    wanted = {d: (min(groups[plain(t)])[1], len(groups[plain(t)]), min(groups[plain(t)])[1] == d, sha(plain(t))) for d, t, *_ in rows}
    assert any(len(g) > 2 for g in groups.values())
    got = add_documents(corpus, index, "first").collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.digest.hex()) for r in got} == wanted
    again = add_documents(corpus, index, "first").collect()  # as after a stop
    assert sorted(again) == sorted(got) and index.entries().count() == len(groups)
    assert add_documents(nothing, index, "none").count() == 0


def test_later_deliveries_keep_only_new_texts(spark, without_id, index):
    deliver = lambda name, rows: sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in add_documents(spark.createDataFrame(rows, "doc_id string, text string"), index_of_text, name).collect())
    index_of_text = open_index(spark, f"corpus.test_{uuid.uuid4().hex}", f"{index.spark.conf.get('spark.sql.warehouse.dir')}/{uuid.uuid4().hex}", "string", 3)
    assert deliver("a", [("1", "x y"), ("2", "x  y")]) == [("1", "2", 2, False), ("2", "2", 2, True)]
    assert deliver("b", [("3", "x   y"), ("4", "z"), ("4", "z"), ("5", "Z")]) == [("3", "2", 1, False), ("4", "4", 2, False), ("4", "4", 2, True), ("5", "5", 1, True)]
    assert sorted(r.kept for r in add_documents(without_id, index, "c").collect()) == [False, True]


def test_a_text_that_most_rows_have(spark, index):
    rows = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'the same', concat('text ', id)) as text")
    got = add_documents(rows, index, "only")
    assert got.filter("kept").count() == 2001
    assert got.filter("keep_id = 0 and group_size = 1000").count() == 1000


def _tree(nodes):
    """All levels of a tree."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def _siblings(levels, place):
    return [level[(place >> i) ^ 1] for i, level in enumerate(levels[:-1]) if (place >> i) ^ 1 < len(level)]


@pytest.mark.parametrize("block_levels", [1, 2, 10])
def test_manifest_matches_a_plain_tree(spark, block_levels):
    groups = {None: 1, "": 2, "de": 3, "en": 21, "é": 8}
    rows = [(i * 37 % 101, lang, None if i % 5 == 0 else "té xt", i) for i, lang in enumerate(lang for lang, n in groups.items() for _ in range(n))]
    table = spark.createDataFrame(rows, "doc_id long, lang string, tree string, size long").repartition(3)
    leaves = table.withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("tree")))
    write = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = [_tree([sha(write(r[0]) + write(r[2])) for r in sorted((r for r in rows if r[1] == lang), key=lambda r: r[0])]) for lang in groups]
    top = _tree([t[-1][0] for t in trees])
    wanted = {}
    for number, lang in enumerate(groups):
        for place, row in enumerate(sorted((r for r in rows if r[1] == lang), key=lambda r: r[0])):
            wanted[row[0]] = (trees[number][0][place], trees[number][-1][0], top[-1][0], _siblings(trees[number], place) + _siblings(top, number))
    manifest = build_manifest(leaves, block_levels=block_levels)
    got = prove(manifest.leaves, manifest.nodes, block_levels).withColumn("folded", fold_proof(F.col("leaf"))).withColumn("other", fold_proof(F.sha2(F.lit("other"), 256))).collect()
    assert {r.row.doc_id: (r.leaf, r.subroot, r.root, [s for s in r.siblings if s]) for r in got} == wanted
    assert all(r.folded == r.root != r.other for r in got) and len(got) == len(rows)
    some = prove(manifest.leaves.filter("row.doc_id % 3 = 0"), manifest.nodes, block_levels).collect()
    assert {r.row.doc_id: [s for s in r.siblings if s] for r in some} == {d: w[3] for d, w in wanted.items() if d % 3 == 0}


def test_proofs_share_what_they_need():
    assert missing_nodes(set(range(8)), 8) == []
    assert sorted(missing_nodes({0, 1, 4}, 7)) == [(0, 5), (1, 1), (1, 3)]
    assert missing_nodes({0}, 1) == []


def test_manifest_of_few_rows(spark):
    empty = build_manifest(spark.createDataFrame([], "lang string, doc_id long, leaf string"))
    assert prove(empty.leaves, empty.nodes).count() == 0
    twice = build_manifest(spark.createDataFrame([(None, None, "a")] * 2, "lang string, doc_id long, leaf string"))
    assert [r.siblings for r in prove(twice.leaves, twice.nodes).collect()] == [["a"], ["a"]]
    one = build_manifest(spark.createDataFrame([("x", 1, "a")], "lang string, doc_id long, leaf string"))
    assert [(r.siblings, r.root) for r in prove(one.leaves, one.nodes).collect()] == [([], "a")]


@pytest.mark.parametrize("values", [[3.0], [1.0, 0.0, -1.0], [2.0] * 4, [0.0] * 3, [5, 5, 1, 1e-9, 0], list(10.0 ** -np.arange(20.0))])
def test_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values),) * 2))[0]
    matrix = turn * np.array(values) @ turn.T
    found, vectors = eigenvectors(matrix)
    assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1], atol=1e-13 * max(values[0], 1), rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * max(values[0], 1))


def test_whitening_matches_a_plain_version(spark):
    chance = np.random.default_rng(4)
    good = (chance.standard_normal((60, 5)) @ chance.standard_normal((5, 5))).astype(np.float32)
    good[:, 4] = good[:, 0]  # no variance of its own
    odd = [None, [], [1.0, None, 2.0, 3.0, 4.0], [float("nan")] * 5, [float("inf")] * 5, [1.0], [1e300] * 5]
    rows = [(i, v, "a") for i, v in enumerate([*good.tolist(), *odd])]
    fixed = fixed_point(spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string").repartition(3))
    fitted = fit_whitening(fixed)
    x = np.floor(good.astype(float) * 64) + 1_000_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert fitted.n == 60 and np.allclose(fitted.variances, values[:0:-1]) and np.isclose(fitted.total, values.sum())
    got = whiten(fixed, fitted, 3)
    wanted = (x - x.mean(axis=0)) @ (vectors / np.sqrt(np.maximum(values, 1e-9)))[:, :-4:-1]
    signs = np.sign((fitted.components[:, :3] * vectors[:, :-4:-1]).sum(axis=0))
    found = {r.id: r for r in got.collect()}
    assert np.allclose([found[i].whitened for i in range(60)], wanted * signs, atol=1e-6)
    whole = [[int(v) for v in row] for row in x]
    sums = [sum(column) for column in zip(*whole)]
    assert [found[i].deviation for i in range(60)] == [sum((60 * v - s) ** 2 for v, s in zip(row, sums)) for row in whole]
    assert identity_error(got, 60, 3) < 1e-8


def test_whitening_without_usable_vectors(spark):
    assert fit_whitening(fixed_point(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))) is None
    same = fit_whitening(fixed_point(spark.createDataFrame([(1, [1.0, 2.0])] * 3, "vec_id long, embedding array<float>")))
    assert len(same.variances) == 0

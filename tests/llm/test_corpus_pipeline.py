"""Stages of the corpus pipeline on rows that repeat an id or have none. All texts are made up."""

from __future__ import annotations

import pytest

import corpus_pipeline

words = lambda name, n=60: " ".join(f"{name}{i}" for i in range(n))


@pytest.fixture(params=["files", "memory"])
def stored(request, spark, tmp_path):
    """Gives rows as a table read from several files, or as one that is not."""
    def store(rows):
        docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), "text string, doc_id long").selectExpr("*", "1 as _row", "2 as _file", "3 as _number")  # clashing names
        if request.param == "memory":
            return docs
        docs.write.parquet(f"{tmp_path}/some documents")
        return spark.read.parquet(f"{tmp_path}/some documents")
    return store


def _rows(docs):
    assert docs.columns == ["text", "doc_id", "_row", "_file", "_number"]
    return sorted((tuple(r)[:2] for r in docs.collect()), key=str)


def test_one_document_of_each_group_stays(spark, stored, tmp_path):
    near = words("b") + " more"
    docs = stored([(words("a"), None), (near, 9), (words("b"), 3), (words("c"), 3), (words("a"), None), (words("b"), 3), (words("d"), None), (words("d"), 7), ("", None), ("", None)])
    got = _rows(corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)))
    assert got == sorted([(words("a"), None), (words("b"), 3), (words("c"), 3), (words("d"), 7), ("", None), ("", None)], key=str)


def test_only_rows_with_a_benchmark_passage_go(spark, stored, tmp_path):
    spark.createDataFrame([(1, words("item", 12))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leak = f"before {words('item', 12)} after"
    docs = stored([(leak, None), (words("a"), None), (leak, 4), (words("b"), 4), (None, 4)])
    got = _rows(corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path)))
    assert got == sorted([(words("a"), None), (words("b"), 4), (None, 4)], key=str)


def test_all_stages_in_a_row(spark, tmp_path):
    """A run over a small corpus, and one over an empty table."""
    texts = {1: words("a"), 2: words("a") + " more", 3: f"{words('b')} {words('item', 12)}", 4: words("c"), 5: "too short", 6: None}
    labels = spark.createDataFrame([(d, 1, 0) for d in texts], "doc_id long, quality int, toxic int")
    for name, docs in (("some", texts), ("none", {})):
        spark.createDataFrame(list(docs.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.filter(f"'{name}' = 'some'").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        spark.createDataFrame([(1, words("item", 12))], "item_id long, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    placed = corpus_pipeline.run(spark, f"{tmp_path}/some").collect()
    assert {r.doc_id for r in placed} == {1, 4} and len({r.sequence_id for r in placed}) == 1
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0

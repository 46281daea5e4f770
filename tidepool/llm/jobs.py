"""Corpus jobs over a folder of tables: each reads its tables whole and returns one row per
document, capture or packed piece."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.llm import digest_index, near_duplicates as near, packing, phrase_index, quality_classifier as classifier, quality_rules as rules, repeated_text, token_counts as counts, token_matrices as matrices, whitening
from tidepool.llm.tokens import default_tokenizer
from tidepool.sources.zones import work_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document, and whether rules and isolation forests keep it."""
    docs = _table(spark, folder, "documents")
    return rules.apply_quality_rules(docs, rules.fit_quality_rules(docs, _table(spark, folder, "labels")))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return counts.count_tokens(_table(spark, folder, "documents"), default_tokenizer())


def token_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return matrices.token_matrices(_table(spark, folder, "documents"), default_tokenizer())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The sequence and offset of every piece of every document."""
    return packing.pack_pieces(packing.token_pieces(_table(spark, folder, "documents"), default_tokenizer()))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of ten words that a benchmark item has too."""
    index = phrase_index.build_index(_table(spark, folder, "documents"))
    return phrase_index.contamination(phrase_index.find_items(index, _table(spark, folder, "benchmark")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to, of which the first is kept."""
    return near.near_duplicates(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is a good one, from its text."""
    docs = _table(spark, folder, "documents")
    return classifier.score_quality(docs, classifier.fit_classifier(docs, _table(spark, folder, "labels")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    kept = repeated_text.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which of equal texts stays, for every document: all documents as the first delivery of a new index."""
    run = uuid.uuid4().hex
    index = digest_index.open_index(spark, f"corpus.digests_{run}", work_path(spark, "digests", run))
    judged = digest_index.add_documents(_table(spark, folder, "documents"), index, "documents")
    return judged.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 32) -> DataFrame:
    """The whitened components of every embedding, one row for each."""
    vectors = whitening.fixed_point(_table(spark, folder, "embeddings"))
    fitted = whitening.fit_whitening(vectors)
    if fitted is None or not len(fitted.variances):
        return spark.createDataFrame([], f"vec_id {vectors.schema['id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    used = min(components, len(fitted.variances))
    rows = whitening.whiten(vectors, fitted, used)
    error = whitening.identity_error(rows, fitted.n, used)
    explained = F.array(*(F.lit(float(v / fitted.total)) for v in fitted.variances[:used]))
    each = rows.select(F.col("id").alias("vec_id"), "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(explained, "place").alias("explained"), F.lit(error).alias("identity_error"))

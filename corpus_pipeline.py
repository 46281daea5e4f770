"""Turns a raw corpus into packed training sequences.

In turn: rules drop odd documents, one document of each group of near copies stays, passages
that repeat earlier text are cut out, documents with benchmark passages are dropped, and what
is left is packed. Each stage works on all that the one before kept, which is written to the
cluster's shared folder in between, so that a lost executor or a restart costs one stage.
Every row is judged by its own text, also where rows repeat an id or have none.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.llm import near_duplicates, packing, phrase_index, quality_rules, repeated_text
from tidepool.llm.tokens import default_tokenizer
from tidepool.sources.zones import shared_root, work_path


def _unused(docs: DataFrame, name: str) -> str:
    """`name`, with as many underscores before it as it takes to be no column's name."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name = f"_{name}"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number of each row's own that is the same whenever they are read (its file's
    number and its place in the file), and the name of its column."""
    row, file, place, number = (_unused(docs, name) for name in ("_row", "_file", "_place", "_number"))
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(place))
    except AnalysisException:  # not straight from Parquet files
        shared_root(docs.sparkSession)
        return docs.withColumn(row, F.monotonically_increasing_id()).checkpoint(), row
    files = sorted(r[0] for r in placed.select(file).distinct().collect())
    numbers = docs.sparkSession.createDataFrame(pa.table({number: pa.array(range(len(files)), pa.int64()), file: pa.array(files, pa.string())}))
    return placed.join(F.broadcast(numbers), file).select(*docs.columns, (F.shiftleft(number, 40) + F.col(place)).alias(row)), row


def pass_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality_rules.good_documents(docs, quality_rules.fit_quality_rules(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    rows, row = _numbered(docs)
    groups = near_duplicates.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"))
    copies = groups.filter("not kept").select(F.col("doc_id").alias(row), "component_id").checkpoint()
    members = copies.unionAll(copies.select(F.col("component_id").alias(row), "component_id").distinct())
    by_id = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row)
    first = members.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(F.min(by_id)[row].alias(row))
    return rows.join(members.join(first, row, "left_anti").select(row), row, "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return repeated_text.without_repeats(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    rows, row = _numbered(docs)
    found = phrase_index.find_items(phrase_index.build_index(rows.select(F.col(row).alias("doc_id"), "text")), items)
    contaminated = found.filter("size(matches) > 0").select(F.col("doc_id").alias(row))
    return rows.join(contaminated, row, "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_pieces(packing.token_pieces(docs, default_tokenizer()))


STAGES = [
    ("quality_rules", pass_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of the cleaned corpus in the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = work_path(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{kept}/{name}")
        docs = spark.read.parquet(f"{kept}/{name}")
    return docs

"""Array jobs over a folder with ``embeddings`` and ``lineitem``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.plans import arrays
from tidepool.sources.tables import read_table


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "embeddings")


def lineitem_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return arrays.lineitem_vectors(read_table(spark, folder, "lineitem"))


def embedding_label_sums(spark: SparkSession, folder: str) -> DataFrame:
    return arrays.label_sums(embeddings(spark, folder))


def embedding_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return arrays.shapes(embeddings(spark, folder))


def embedding_matrices(spark: SparkSession, folder: str) -> DataFrame:
    return arrays.matrix(embeddings(spark, folder))


def embedding_matrix_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return arrays.flattened(embeddings(spark, folder))


def embedding_element(spark: SparkSession, folder: str) -> DataFrame:
    return arrays.element(embeddings(spark, folder))


def embedding_slice(spark: SparkSession, folder: str) -> DataFrame:
    return arrays.part(embeddings(spark, folder))


def embedding_matrix_cells(spark: SparkSession, folder: str) -> DataFrame:
    return arrays.matrix_cells(embeddings(spark, folder))

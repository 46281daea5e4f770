"""Array columns: packing numeric columns into vectors, matrices and cubes, and
indexing, slicing, reshaping, flattening and summing embedding vectors.

Every row carries its own small array, so each operation is a per-row built-in
expression; only :func:`label_sums` aggregates, with one partial sum per vector
position combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.arrays import at, flatten, pack, reshape, span
from tidepool.operators.aggregate import vector_sum

# Embedding length and its matrix form.
EMBEDDING_SIZE, MATRIX_ROWS, MATRIX_COLS = 64, 8, 8


def lineitem_vectors(lineitem: DataFrame) -> DataFrame:
    """Quantity, price, discount and tax as a vector, a 2x2 matrix and a 1x2x2 cube."""
    q, p, d, t = [F.col(c).cast("double") for c in ("l_quantity", "l_extendedprice", "l_discount", "l_tax")]
    return lineitem.select("l_orderkey", "l_linenumber",
                           pack(q, p, d, t).alias("vec"),
                           pack([q, p], [d, t]).alias("mat"),
                           pack([[q, p], [d, t]]).alias("cube"))


def matrix(embeddings: DataFrame) -> DataFrame:
    return embeddings.select("vec_id", reshape("embedding", MATRIX_ROWS, MATRIX_COLS).alias("matrix"))


def element(embeddings: DataFrame, i: int = 0) -> DataFrame:
    return embeddings.select("vec_id", at("embedding", i).alias("value"))


def part(embeddings: DataFrame, start: int = 0, stop: int = 3) -> DataFrame:
    return embeddings.select("vec_id", span("embedding", start, stop).alias("part"))


def shapes(embeddings: DataFrame) -> DataFrame:
    e = F.col("embedding")
    n = F.when(e.isNotNull(), F.size(e))
    square = n == EMBEDDING_SIZE
    return embeddings.select("vec_id", n.alias("n"),
                             F.when(square, F.lit(MATRIX_ROWS)).alias("n_rows"),
                             F.when(square, F.lit(MATRIX_COLS)).alias("n_cols"))


def flattened(embeddings: DataFrame) -> DataFrame:
    return matrix(embeddings).select("vec_id", flatten("matrix").alias("flat"))


def matrix_cells(embeddings: DataFrame) -> DataFrame:
    m = F.col("matrix")
    return matrix(embeddings).select("vec_id", at(m, 0).alias("row0"), at(m, 1, 0).alias("cell_1_0"),
                                     span(at(m, 1), 0, 2).alias("row1_head"))


def label_sums(embeddings: DataFrame, size: int = EMBEDDING_SIZE) -> DataFrame:
    """Per label: the number of complete vectors (exactly ``size`` elements, none
    NULL) and their element-wise sum as doubles."""
    e = F.col("embedding")
    complete = embeddings.where((F.size(e) == size) & F.forall(e, lambda x: x.isNotNull()))
    return vector_sum(complete, "embedding", size, "label")


# ------------------------------------------------------------------ DuckDB SQL
# DuckDB statements over the raw tables (DuckDB lists are 1-based with inclusive slices).

LINEITEM_VECTORS_SQL = """
SELECT l_orderkey, l_linenumber,
  [CAST(l_quantity AS DOUBLE), l_extendedprice, l_discount, l_tax] AS vec,
  [[CAST(l_quantity AS DOUBLE), l_extendedprice], [l_discount, l_tax]] AS mat,
  [[[CAST(l_quantity AS DOUBLE), l_extendedprice], [l_discount, l_tax]]] AS cube
FROM lineitem"""
EMBEDDING_ELEMENT_SQL = "SELECT vec_id, embedding[1] AS value FROM embeddings"
EMBEDDING_SLICE_SQL = "SELECT vec_id, embedding[1:3] AS part FROM embeddings"
EMBEDDING_SHAPES_SQL = """
SELECT vec_id, CAST(len(embedding) AS INTEGER) AS n,
  CASE WHEN len(embedding) = 64 THEN 8 END AS n_rows, CASE WHEN len(embedding) = 64 THEN 8 END AS n_cols
FROM embeddings"""
EMBEDDING_MATRICES_SQL = """
SELECT vec_id, CASE WHEN len(embedding) = 64 THEN
  list_transform(range(8), lambda i: embedding[i * 8 + 1 : i * 8 + 8]) END AS matrix
FROM embeddings"""
EMBEDDING_MATRIX_FLATTEN_SQL = """
SELECT vec_id, CASE WHEN len(embedding) = 64 THEN embedding END AS flat FROM embeddings"""
EMBEDDING_MATRIX_CELLS_SQL = """
SELECT vec_id,
  CASE WHEN len(embedding) = 64 THEN embedding[1:8] END AS row0,
  CASE WHEN len(embedding) = 64 THEN embedding[9] END AS cell_1_0,
  CASE WHEN len(embedding) = 64 THEN embedding[9:10] END AS row1_head
FROM embeddings"""

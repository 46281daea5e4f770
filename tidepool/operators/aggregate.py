"""Counts, sums, distinct and repeated rows, and column summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.columns import quoted
from tidepool.operators.missing import nan_to_null

_NUMERIC = ("tinyint", "smallint", "int", "bigint", "float", "double")
_INTEGRAL = ("tinyint", "smallint", "int", "bigint")

# Most copies of one row emitted by a single generator row; larger groups of
# copies are split into chunks spread over tasks.
REPLICATE_CHUNK = 10_000


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Row count per group (NULL is a group); a single total without keys."""
    agg = F.count(F.lit(1)).alias(name)
    return df.groupBy(*[quoted(k) for k in keys]).agg(agg) if keys else df.agg(agg)


def sum_by(df: DataFrame, column: str, *keys: str, name: str | None = None) -> DataFrame:
    """Sum of a column per group (NULL over no rows); a single total without keys."""
    agg = F.sum(quoted(column)).alias(name or f"sum_{column}")
    return df.groupBy(*[quoted(k) for k in keys]).agg(agg) if keys else df.agg(agg)


def numeric_columns(df: DataFrame) -> list[str]:
    return [c for c, t in df.dtypes if t in _NUMERIC or t.startswith("decimal")]


def column_means(df: DataFrame, cols: list[str] | None = None, prefix: str = "mean_") -> DataFrame:
    """One row with the mean of each numeric column (non-numeric ones are skipped);
    NaN counts as missing."""
    df = nan_to_null(df)
    chosen = [c for c in (cols or df.columns) if c in numeric_columns(df)]
    return df.agg(*[F.avg(quoted(c)).alias(prefix + c) for c in chosen])


def column_maxima(df: DataFrame) -> DataFrame:
    """One row with the largest value of every column, text included (by code
    point); names and types are kept and NaN counts as missing."""
    df = nan_to_null(df)
    return df.agg(*[F.max(quoted(c)).alias(c) for c in df.columns])


def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One copy of each distinct row over ``cols`` (all columns by default);
    NULL equals NULL. Copies are merged inside each task before the shuffle."""
    return (df.select(*[quoted(c) for c in cols]) if cols else df).distinct()


def replicate(df: DataFrame, times: str, chunk: int = REPLICATE_CHUNK,
              partitions: int | None = None) -> DataFrame:
    """Emit each row ``times`` times (dropping the ``times`` column).

    A row to be repeated very often is first split into chunks of at most
    ``chunk`` copies and the chunks are spread over tasks, so one hot row never
    makes one task produce most of the output."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [c for c in df.columns if c != times]
    chunks = (df.where(F.col(times) > 0)
                .withColumn("__chunk", F.explode(F.sequence(
                    F.lit(0).cast("long"), ((F.col(times) - 1) / chunk).cast("long"))))
                .withColumn("__copies", F.least(F.lit(chunk).cast("long"),
                                                F.col(times) - F.col("__chunk") * chunk))
                .repartition(n, F.xxhash64(*[quoted(c) for c in cols], F.col("__chunk"))))
    copies = chunks.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("__copies").cast("int"))))
    return copies.select(*[quoted(c) for c in cols])


def duplicate_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """The surplus copies: a row present n times appears n - 1 times (NULL equals
    NULL). Together with :func:`distinct_rows` this accounts for every row."""
    base = df.select(*[quoted(c) for c in cols]) if cols else df
    counted = (base.groupBy(*[quoted(c) for c in base.columns])
                   .agg((F.count(F.lit(1)) - 1).alias("__extra"))
                   .where(F.col("__extra") > 0))
    return replicate(counted, "__extra")


def shape(df: DataFrame, name: str | None = None) -> DataFrame:
    """Row and column counts as one row (``table_name`` first when named)."""
    cols = [F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns")]
    out = df.agg(*cols)
    return out.select(F.lit(name).alias("table_name"), "*") if name is not None else out


def vector_sum(df: DataFrame, column: str, size: int, *keys: str,
               count_name: str = "n_vectors", sum_name: str = "sum_vec") -> DataFrame:
    """Element-wise sum of fixed-size array columns per group, as doubles.

    One sum per position inside a single hash aggregation: partial sums are
    combined in each task before the shuffle, and no row is exploded."""
    sums = [F.sum(F.get(quoted(column), i).cast("double")).alias(f"__s{i}") for i in range(size)]
    grouped = df.groupBy(*[quoted(k) for k in keys]).agg(F.count(F.lit(1)).alias(count_name), *sums)
    return grouped.select(*[quoted(k) for k in keys], count_name,
                          F.array(*[F.col(f"__s{i}") for i in range(size)]).alias(sum_name))

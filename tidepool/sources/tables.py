"""Raw tables kept as one Parquet file (or folder) per table inside a folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """Raised when an input lacks headers a job needs."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the raw table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_text_table(spark: SparkSession, folder: str, name: str,
                    expected: Iterable[str] | None = None) -> DataFrame:
    """Read a raw table with every column as text, failing when an expected
    header is missing. Non-text columns are cast to string so the input looks
    exactly like a delimited file read without type inference."""
    df = read_table(spark, folder, name)
    if expected is not None:
        require_columns(df, expected, name)
    casts = [F.col(f"`{c}`").cast("string").alias(c) if t != "string" else F.col(f"`{c}`")
             for c, t in df.dtypes]
    return df.select(*casts)


def require_columns(df: DataFrame, expected: Iterable[str], what: str = "input") -> DataFrame:
    """Fail clearly when any expected column is absent (names compared exactly)."""
    missing = [c for c in expected if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks expected columns: {missing}")
    return df


def from_columns(spark: SparkSession, columns: dict[str, list], schema: str | None = None) -> DataFrame:
    """Build a small table, such as a lookup, from named lists of equal length."""
    names = list(columns)
    lengths = {len(v) for v in columns.values()}
    if len(lengths) > 1:
        raise ValueError("all columns must have the same length")
    rows = list(zip(*[columns[n] for n in names]))
    return spark.createDataFrame(rows, schema or names)

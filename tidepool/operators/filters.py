"""Row filters. Comparisons keep SQL three-valued logic: a NULL never passes an
equality, inequality or range test."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.columns import quoted


def keep(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals ``value``."""
    return df.filter(quoted(column) == F.lit(value))


def exclude(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column differs from ``value``; NULLs are dropped too."""
    return df.filter(quoted(column) != F.lit(value))


def where(df: DataFrame, cond: Column | str) -> DataFrame:
    """Filter by a Column or by a Spark SQL predicate such as
    ``"height < 150 OR height > 220"``."""
    return df.filter(cond)


def between_dates(df: DataFrame, column: str, start: str, end: str) -> DataFrame:
    """Rows whose date lies in ``[start, end]``, both ends included."""
    return df.filter(quoted(column).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def keep_any(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows whose column equals one of ``values``."""
    return df.filter(quoted(column).isin(list(values)))


def missing_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is missing (NULL, or NaN for floating columns)."""
    c = quoted(column)
    if dict(df.dtypes)[column] in ("double", "float"):
        return df.filter(c.isNull() | F.isnan(c))
    return df.filter(c.isNull())


def present_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is present."""
    c = quoted(column)
    if dict(df.dtypes)[column] in ("double", "float"):
        return df.filter(c.isNotNull() & ~F.isnan(c))
    return df.filter(c.isNotNull())

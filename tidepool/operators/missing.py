"""Missing values. NaN and NULL are one missing value here: apply
:func:`nan_to_null` before aggregating floating columns, since Spark treats NaN
as a value that wins ``max`` and poisons ``avg``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.columns import quoted

_FLOATING = ("double", "float")


def nan_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """NaN becomes NULL in floating columns (all of them by default)."""
    types = dict(df.dtypes)
    chosen = [c for c in (cols or df.columns) if types[c] in _FLOATING]
    return df.withColumns({c: F.nanvl(quoted(c), F.lit(None).cast(types[c])) for c in chosen})


def is_missing(df: DataFrame, column: str):
    c = quoted(column)
    return c.isNull() | F.isnan(c) if dict(df.dtypes)[column] in _FLOATING else c.isNull()


def fill_zero(df: DataFrame, *cols: str) -> DataFrame:
    """NULL becomes 0 of the column's own type (a float stays float)."""
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(quoted(c), F.lit(0).cast(types[c])) for c in cols})


def fill_missing(df: DataFrame, values: dict) -> DataFrame:
    """Fill each column's missing values (NULL, or NaN in floating columns) with
    its own constant, cast to the column's type."""
    types = dict(df.dtypes)
    return df.withColumns({
        c: F.when(is_missing(df, c), F.lit(v).cast(types[c])).otherwise(quoted(c))
        for c, v in values.items()})


def impute_mean(df: DataFrame, *cols: str) -> DataFrame:
    """Fill missing values with the column mean over present values.

    Each mean is a scalar subquery: one global aggregate computed once and
    handed to every task, so the table is scanned twice and never shuffled.
    Integer columns are imputed in double so the mean is not truncated.
    """
    types = dict(df.dtypes)
    clean = nan_to_null(df, list(cols))
    filled = {}
    for c in cols:
        target = types[c] if types[c] in _FLOATING else "double"
        mean = clean.select(F.avg(quoted(c)).cast(target)).scalar()
        filled[c] = F.coalesce(quoted(c).cast(target), mean)
    return clean.withColumns(filled)


def drop_missing(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows with a missing value (NULL, or NaN in floating columns) in any
    of ``cols`` (all by default)."""
    cond = None
    for c in cols or df.columns:
        m = is_missing(df, c)
        cond = m if cond is None else (cond | m)
    return df.filter(~cond) if cond is not None else df

"""Projections and renames."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """A column by its exact name, even when it holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def select_columns(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Pick, reorder and alias columns by name."""
    return df.select(*[quoted(c) if isinstance(c, str) else c for c in cols])


def select_at(df: DataFrame, start: int, stop: int | None = None) -> DataFrame:
    """Columns at 0-based positions ``start`` to ``stop - 1``; one column when
    ``stop`` is omitted."""
    names = df.columns[start:stop] if stop is not None else [df.columns[start]]
    return df.select(*[quoted(c) for c in names])


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove columns by exact name (dotted names need no quoting)."""
    return df.drop(*names)


def _unique(names: list[str]) -> list[str]:
    seen = set()
    for n in names:
        if n.lower() in seen:
            raise ValueError(f"renaming produces a duplicate column name: {n}")
        seen.add(n.lower())
    return names


def rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns from a mapping of old to new names; all in one projection."""
    missing = [k for k in mapping if k not in df.columns]
    if missing:
        raise ValueError(f"cannot rename missing columns: {missing}")
    return df.toDF(*_unique([mapping.get(c, c) for c in df.columns]))


def rename_with(df: DataFrame, fn: Callable[[str], str]) -> DataFrame:
    """Rename every column by a function of its name, such as ``str.upper``."""
    return df.toDF(*_unique([fn(c) for c in df.columns]))


def normalize_names(df: DataFrame, chars: str = ". ") -> DataFrame:
    """Replace each of ``chars`` in every name with ``_``."""
    def fix(name: str) -> str:
        for ch in chars:
            name = name.replace(ch, "_")
        return name
    return rename_with(df, fix)


def plain_name(name: str) -> str:
    """A file header as a lower-case name of letters, digits and underscores.
    Accents, notes in parentheses and punctuation go, and a capital inside a word
    begins a new one: ``fuelType`` becomes ``fuel_type``."""
    text = unicodedata.normalize("NFKD", re.sub(r"\([^)]*\)", " ", name))
    text = "".join(c for c in text if not unicodedata.combining(c))
    text = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", text)
    return re.sub(r"[^a-z0-9]+", "_", text.lower()).strip("_")


def shorten_names(df: DataFrame, n: int, cols: list[str] | None = None) -> DataFrame:
    """Keep only the last ``n`` ``_``-separated tokens of the chosen names."""
    chosen = set(df.columns if cols is None else cols)
    return df.toDF(*_unique(["_".join(c.split("_")[-n:]) if c in chosen else c
                             for c in df.columns]))


def with_constant(df: DataFrame, name: str, value) -> DataFrame:
    """Append a literal column."""
    return df.withColumn(name, F.lit(value))


def with_flag(df: DataFrame, name: str, cond: Column) -> DataFrame:
    """Append a boolean column that is never NULL (a NULL test counts as false)."""
    return df.withColumn(name, F.coalesce(cond, F.lit(False)))


def update_where(df: DataFrame, cond: Column, column: str, value) -> DataFrame:
    """Overwrite ``column`` with ``value`` on rows where ``cond`` is true; other
    rows, and rows where ``cond`` is NULL, keep their value and type."""
    target = quoted(column)
    new = value if isinstance(value, Column) else F.lit(value)
    dtype = dict(df.dtypes)[column]
    return df.withColumn(column, F.when(cond, new.cast(dtype)).otherwise(target))


def derive(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add or replace a column computed from others, such as ``F.col('h') / 100``."""
    return df.withColumn(name, expr)

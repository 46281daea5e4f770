"""Stacking extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.columns import quoted


def combine(*dfs: DataFrame, distinct: bool = False) -> DataFrame:
    """Stack frames by column position (names come from the first); all must
    have the same number of columns. With ``distinct`` one copy of each distinct
    row is kept, within and across inputs (NULL equals NULL)."""
    widths = {len(df.columns) for df in dfs}
    if len(widths) != 1:
        raise ValueError(f"inputs differ in column count: {sorted(widths)}")
    stacked = reduce(DataFrame.union, dfs)
    return stacked.distinct() if distinct else stacked


def replace_by_key(current: DataFrame, later: DataFrame, keys: list[str]) -> DataFrame:
    """``current`` with every key that ``later`` has (NULL equals NULL) holding the
    distinct rows of ``later`` instead of its own. Both must have the same columns."""
    replaced = later.select(*[quoted(k).alias(f"__{i}") for i, k in enumerate(keys)]).distinct()
    same = [quoted(k).eqNullSafe(F.col(f"__{i}")) for i, k in enumerate(keys)]
    return current.join(replaced, same, "left_anti").unionByName(later.distinct())

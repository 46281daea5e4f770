"""Dimension lookups (left joins). Spark broadcasts a dimension whose size is under
its byte threshold, and shuffles and splits the join beyond that."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.columns import quoted


def enrich(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Left equi-join keeping both keys: unmatched fact rows keep NULL dimension
    columns; a key listed k times in the dimension yields k rows."""
    return fact.join(dim, quoted(fact_key) == dim[f"`{dim_key}`"], "left")


def lookup_roles(fact: DataFrame, dim: DataFrame, dim_key: str,
                 roles: dict[str, tuple[str, dict[str, str]]]) -> DataFrame:
    """Join one dimension once per role (role-playing dimension).

    ``roles`` maps a role name to ``(fact_key, {dim_column: output_name})``; for
    each role the fact is left-joined to the projection of ``dim`` holding its
    key and the renamed columns. NULL keys never match; duplicate dimension keys
    multiply rows, independently for each role."""
    out = fact
    for role, (fact_key, columns) in roles.items():
        key = f"__{role}_key"
        side = dim.select(quoted(dim_key).alias(key),
                          *[quoted(src).alias(dst) for src, dst in columns.items()])
        out = out.join(side, quoted(fact_key) == F.col(key), "left").drop(key)
    return out


def anti_lookup(fact: DataFrame, fact_key: str | Column, dim: DataFrame, dim_key: str) -> DataFrame:
    """Fact rows whose key matches no dimension key (NULL keys are kept out)."""
    keys = dim.select(quoted(dim_key).alias("__dim_key")).where(F.col("__dim_key").isNotNull()).distinct()
    fk = quoted(fact_key) if isinstance(fact_key, str) else fact_key
    return fact.where(fk.isNotNull()).join(keys, fk == F.col("__dim_key"), "left_anti")

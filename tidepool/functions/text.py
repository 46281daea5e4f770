"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_label(*parts) -> Column:
    """Concatenate literals (plain ``str``) and columns (``Column``); NULL when any
    column part is NULL. Use ``F.col`` for column names."""
    cols = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    return F.concat(*cols)

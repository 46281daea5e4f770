"""Array-column helpers with 0-based, end-exclusive indexing.

Each row holds its own array, so an array column is a distributed collection of
small dense arrays: all helpers are built-in higher-order expressions that run
inside whole-stage code generation. Out-of-range positions give NULL instead of
raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pack(*parts) -> Column:
    """Pack columns (or nested lists of columns) into an array of rank 1 to 3.

    ``pack("a", "b")`` is a vector; ``pack(["a", "b"], ["c", "d"])`` a 2x2 matrix;
    ``pack([["a", "b"], ["c", "d"]])`` a 1x2x2 cube. NULL values stay in place.
    """
    def build(item):
        if isinstance(item, (list, tuple)):
            return F.array(*[build(x) for x in item])
        return _col(item)
    return F.array(*[build(p) for p in parts])


def add(a: Column | str, b: Column | str) -> Column:
    """Element-wise sum; NULL when the lengths differ or either array is NULL."""
    a, b = _col(a), _col(b)
    return F.when(F.size(a) == F.size(b), F.zip_with(a, b, lambda x, y: x + y))


def dims(a: Column | str, rank: int = 1) -> list[Column]:
    """Length of each dimension of a rectangular array of the given rank
    (taken from the first element at each level); NULL when the array is NULL."""
    a = _col(a)
    out, level = [], a
    for _ in range(rank):
        out.append(F.when(level.isNotNull(), F.size(level)))
        level = F.get(level, 0)
    return out


def reshape(a: Column | str, rows: int, cols: int) -> Column:
    """Row-major reshape of a vector into a ``rows`` x ``cols`` matrix:
    ``m[i][j] = a[i * cols + j]``. NULL unless the vector holds exactly rows*cols
    elements; NULL elements stay in place."""
    a = _col(a)
    matrix = F.transform(F.sequence(F.lit(0), F.lit(rows - 1)),
                         lambda i: F.slice(a, i * cols + 1, F.lit(cols)))
    return F.when(F.size(a) == rows * cols, matrix)


def flatten(m: Column | str) -> Column:
    """Join the rows of a matrix in order into one vector."""
    return F.flatten(_col(m))


def at(a: Column | str, *index: int) -> Column:
    """Element at 0-based position(s): ``at(v, i)`` or ``at(m, i, j)``; NULL when
    out of range or NULL."""
    out = _col(a)
    for i in index:
        out = F.get(out, F.lit(i))
    return out


def span(a: Column | str, start: int, stop: int) -> Column:
    """Half-open range ``[start, stop)`` of 0-based positions: the elements that
    exist, in order; empty when ``start`` is at or past the end."""
    return F.slice(_col(a), start + 1, max(stop - start, 0))

"""Sorting, top-k and positional access that stay distributed.

Positions need a total order. Instead of a window over the whole table (which
sends every row to one task), rows are range-partitioned on the sort keys,
sorted within each partition, and numbered locally; a tiny table of per-partition
counts gives each partition its starting offset. The partitioned rows are
checkpointed, so the counts and the rows agree even if tasks are re-run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.columns import quoted
from tidepool.sources.zones import shared_root


def sort_key(column: str | Column, ascending: bool = True) -> Column:
    """A sort key with missing values last in both directions."""
    c = quoted(column) if isinstance(column, str) else column
    return c.asc_nulls_last() if ascending else c.desc_nulls_last()


def sort_rows(df: DataFrame, by: str | list[str], ascending: bool | list[bool] = True) -> DataFrame:
    """Global sort on one or more columns, missing values last."""
    cols = [by] if isinstance(by, str) else list(by)
    asc = ascending if isinstance(ascending, list) else [ascending] * len(cols)
    return df.orderBy(*[sort_key(c, a) for c, a in zip(cols, asc)])


def top_k(df: DataFrame, by: str, k: int, ties: list[str] | None = None) -> DataFrame:
    """The ``k`` rows with the largest ``by``; ties across the cut go to the
    smaller ``ties`` values. Each task keeps its own top k and only those are
    merged, so no full sort happens."""
    keys = [sort_key(by, False)] + [sort_key(t) for t in ties or []]
    return df.orderBy(*keys).limit(k)


def bottom_k(df: DataFrame, by: str, k: int, ties: list[str] | None = None) -> DataFrame:
    """The ``k`` rows with the smallest ``by`` (missing last); ties to smaller ``ties``."""
    keys = [sort_key(by, True)] + [sort_key(t) for t in ties or []]
    return df.orderBy(*keys).limit(k)


def head(df: DataFrame, order_by: list[Column], n: int = 5) -> DataFrame:
    """First ``n`` rows in the given total order."""
    return df.orderBy(*order_by).limit(n)


def tail(df: DataFrame, columns: list[str], n: int = 5) -> DataFrame:
    """Last ``n`` rows in the order ascending by ``columns`` (missing last),
    returned in ascending order. The reversed order puts missing values first,
    so the last rows of the ascending order come first."""
    reverse = [quoted(c).desc_nulls_first() for c in columns]
    forward = [quoted(c).asc_nulls_last() for c in columns]
    return df.orderBy(*reverse).limit(n).orderBy(*forward)


def _partitions(df: DataFrame, partitions: int | None) -> int:
    """Range partitions for ``df``: as given, else the session's shuffle partitions.
    Adaptive execution can't split range partitions, so set either to suit the data.
    (Asking ``df`` how many it has would run all its shuffles once more.)"""
    return partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def numbered_partitions(df: DataFrame, order_by: list[Column], name: str = "row_index",
                        partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows numbered 0..n-1 in the given order, plus the small table of
    per-partition counts and offsets (``__pid``, ``__n``, ``__offset``).

    Range boundaries are sampled anew each time they are needed, so the rows are
    checkpointed after they have been partitioned, with their partition and their
    place in it. Counts and rows are both read from that checkpoint and agree."""
    shared_root(df.sparkSession)
    keys = list(order_by) + [F.col("__tie").asc()]
    ranged = (df.withColumn("__tie", F.monotonically_increasing_id())
                .repartitionByRange(_partitions(df, partitions), *keys)
                .sortWithinPartitions(*keys)
                .withColumn("__pid", F.spark_partition_id())
                .withColumn("__local", F.monotonically_increasing_id()
                            - F.shiftleft(F.spark_partition_id().cast("long"), 33))
                .checkpoint(eager=True))
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", "__n", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    numbered = (ranged.join(F.broadcast(offsets.select("__pid", "__offset")), "__pid")
                      .withColumn(name, (F.col("__offset") + F.col("__local")).cast("long"))
                      .drop("__pid", "__local", "__offset", "__tie"))
    return numbered, offsets


def with_row_index(df: DataFrame, order_by: list[Column], name: str = "row_index",
                   partitions: int | None = None) -> DataFrame:
    """Number rows 0..n-1 without gaps in the given order (which should be a
    total order; equal rows get distinct, interchangeable numbers).

    Rows are range-partitioned on the sort keys plus a unique tie-breaker, so
    even a value repeated on a third of all rows is numbered by many tasks."""
    return numbered_partitions(df, order_by, name, partitions)[0]


def slice_rows(df: DataFrame, order_by: list[Column], start: int, stop: int,
               position: str | None = "position") -> DataFrame:
    """Rows at positions ``start`` to ``stop - 1`` of the total order, with their
    position."""
    out = with_row_index(df, order_by, position or "position")
    out = out.where((F.col(position or "position") >= start) & (F.col(position or "position") < stop))
    return out if position else out.drop("position")


def slice_within(df: DataFrame, lead: str, order_by: list[Column],
                 bounds: Callable[[Column], tuple[Column, Column]], position: str = "position") -> DataFrame:
    """Rows at positions ``start`` to ``stop - 1`` of the total order, without
    numbering the whole table. ``bounds`` returns both, given the number of rows.

    ``lead`` is the column the order begins with, ascending and missing last. It
    must have few distinct values, as dates do: the rows counted for each tell
    which values hold the positions, and only rows with these are sorted."""
    key = F.col("__lead")
    counts = df.groupBy(quoted(lead).alias("__lead")).agg(F.count(F.lit(1)).alias("__n"))
    upto = Window.orderBy(key.asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start, stop = bounds(F.sum("__n").over(Window.partitionBy()))
    placed = counts.select("__lead", (F.sum("__n").over(upto) - F.col("__n")).alias("__before"), "__n",
                           start.cast("long").alias("__start"), stop.cast("long").alias("__stop"))
    held = placed.where((F.col("__before") + F.col("__n") > F.col("__start")) & (F.col("__before") < F.col("__stop")))
    found = held.agg(F.min("__before").alias("before"), F.min("__start").alias("start"), F.min("__stop").alias("stop"),
                     F.min(key).alias("low"), F.max(key).alias("high"), F.max(key.isNull()).alias("missing")).first()
    if found["before"] is None:
        return df.where(F.lit(False)).withColumn(position, F.lit(0).cast("long"))
    near = quoted(lead).between(F.lit(found["low"]), F.lit(found["high"]))
    rows = df.where(near | quoted(lead).isNull() if found["missing"] else near)
    numbered = with_row_index(rows, order_by, position).withColumn(position, F.col(position) + found["before"])
    return numbered.where((F.col(position) >= found["start"]) & (F.col(position) < found["stop"]))


def row_at(df: DataFrame, order_by: list[Column], i: int, cols: list[str] | None = None,
           position: str = "position") -> DataFrame:
    """The row at 0-based position ``i`` (none when past the end), optionally
    only some of its cells."""
    out = slice_rows(df, order_by, i, i + 1, position)
    return out.select(*[quoted(c) for c in cols]) if cols else out


def running_sum(df: DataFrame, value: str, order_by: list[Column], name: str,
                partition_by: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Running sum of ``value`` in the given order, restarting for each group of
    ``partition_by``. Rows are range-partitioned on (group, order), summed
    locally, and each partition's offset per group comes from a small table of
    partition totals, so a large group is summed by many tasks."""
    shared_root(df.sparkSession)
    groups = list(partition_by or [])
    keys = [sort_key(g) for g in groups] + list(order_by)
    # Range boundaries are sampled anew each time, so the partitioned rows are
    # fixed: totals and rows are both read from this checkpoint and agree.
    ranged = (df.repartitionByRange(_partitions(df, partitions), *keys)
                .withColumn("__pid", F.spark_partition_id())
                .checkpoint(eager=True))
    totals = ranged.groupBy("__pid", *groups).agg(F.sum(value).alias("__total"))
    before = (Window.partitionBy(*[quoted(g) for g in groups]).orderBy("__pid")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("__pid", *groups,
                            F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__offset"))
    local = (Window.partitionBy("__pid", *[quoted(g) for g in groups]).orderBy(*order_by)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = ranged.withColumn("__local", F.sum(value).over(local))
    join_on = [summed["__pid"] == offsets["__pid"]] + [
        summed[f"`{g}`"].eqNullSafe(offsets[f"`{g}`"]) for g in groups]
    joined = summed.join(offsets, join_on, "inner")
    return joined.select(*[summed[f"`{c}`"] for c in df.columns],
                         (F.col("__offset") + F.col("__local")).alias(name))

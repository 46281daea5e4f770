"""Packs tokenized documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut, without loss, into full-length pieces of which only
the first may be shorter. Each task packs its own pieces by best fit, largest first. Nearly
full sequences are final; the others become items of the next round, in which fewer tasks
pack them together, until they fit one task or merging no longer helps. A task never holds
more than `items_per_task` items, whatever the size of the corpus.

A null text counts as empty: it is packed as its end token alone. Rows that repeat an id are
documents of their own.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidepool.llm.best_fit import best_fit_decreasing
from tidepool.llm.text_blocks import text_blocks
from tidepool.llm.tokens import column_type, encoder
from tidepool.sources.zones import shared_root

SEQUENCE_TOKENS = 1024
END_ID = 2
ITEMS_PER_TASK = 1 << 17


def cut_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cuts lengths of at least one into pieces of `capacity`, of which the first takes the rest:
    each piece's owner, number, start and length."""
    pieces = -(-lengths // capacity)
    owner = np.repeat(np.arange(len(lengths)), pieces)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = lengths - (pieces - 1) * capacity
    start = np.where(number > 0, first[owner] + (number - 1) * capacity, 0)
    return owner, number, start, np.where(number > 0, capacity, first[owner])


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Every document's ids, closed by `end_id`, in pieces of at most `capacity`: doc_id, piece,
    start, length, the CRC-32 of its ids as little-endian 32-bit numbers and, on demand, these."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            ids, first = encoder(tokenizer).encode(block)
            closed = np.full(len(ids) + len(block), end_id, "<u4")
            closed[np.arange(len(ids)) + np.repeat(np.arange(len(block)), np.diff(first))] = ids
            begin = first[:-1] + np.arange(len(block))
            owner, number, start, length = cut_lengths(np.diff(first) + 1, capacity)
            data, at = memoryview(closed).cast("B"), 4 * (begin[owner] + start)
            parts = [data[a:b] for a, b in zip(at.tolist(), (at + 4 * length).tolist())]
            columns = [block.rows.column("doc_id").take(pa.array(owner)), pa.array(number, pa.int32()), pa.array(start), pa.array(length), pa.array([zlib.crc32(p) for p in parts], pa.int64())]
            if with_ids:
                columns.append(pa.array([bytes(p) for p in parts], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])

    schema = f"{column_type('doc_id', docs.schema)}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _pack(items: DataFrame, capacity: int) -> DataFrame:
    """Packs the items (used, members) of each task; members of joined items follow one another."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        bins, used = best_fit_decreasing(table["used"].to_numpy(), capacity)
        order = np.argsort(bins, kind="stable")
        members = table["members"].combine_chunks().take(pa.array(order))
        sizes = np.bincount(bins[order], weights=members.value_lengths().to_numpy(), minlength=len(used)).astype(np.int64)
        joined = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), members.flatten())
        yield from pa.table({"used": pa.array(used), "members": joined}).to_batches(max_chunksize=10_000)

    return items.mapInArrow(pack, items.schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, items_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """Adds to every piece (with a `length` from 1 to `capacity`) its `sequence_id` and its
    `offset` in that sequence. Sequences have no gaps and overlap nowhere."""
    shared_root(pieces.sparkSession)
    slack = capacity // 128
    items = pieces.select(F.col("length").cast("long").alias("used"), F.array(F.struct("*")).alias("members")).checkpoint()
    full, left = [items.filter(F.col("used") >= capacity - slack)], items.filter(F.col("used") < capacity - slack)
    count = left.count()
    while count:
        tasks = math.ceil(count / items_per_task)
        packed = _pack(left.repartition(tasks), capacity).checkpoint()
        full.append(packed.filter(F.col("used") >= capacity - slack))
        left = packed.filter(F.col("used") < capacity - slack)
        before, count = count, left.count()
        if tasks == 1 or count > 0.95 * before:
            full.append(left)
            break
    sequences = full[0]
    for more in full[1:]:
        sequences = sequences.unionAll(more)
    return _place(sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "members"), pieces)


def _place(sequences: DataFrame, pieces: DataFrame) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            sizes, rows = members.value_lengths().to_numpy(), members.flatten()
            length = rows.field(names.index("length")).cast(pa.int64()).to_numpy()
            before = np.cumsum(length) - length
            first = np.cumsum(sizes) - sizes
            offset = before - np.repeat(before[first], sizes)
            yield pa.RecordBatch.from_arrays([*rows.flatten(), batch.column("sequence_id").take(pa.array(np.repeat(np.arange(len(sizes)), sizes))), pa.array(offset)], [*names, "sequence_id", "offset"])

    names = pieces.columns
    return sequences.mapInArrow(place, ", ".join(column_type(n, pieces.schema) for n in names) + ", sequence_id long, offset long")

"""Writes a corpus as matrices of token ids, ready for a training loop.

Each task tokenizes its documents, cuts overlong ones without loss and packs the pieces by
best fit, largest first, into rows of `capacity` ids. An output row is one row of the matrix:

* `ids`: `capacity` little-endian unsigned 32-bit ids, padded with `pad_id`;
* `segments`: cumulative lengths of its pieces, from 0 to the number of ids in use, as
  variable-length attention takes them;
* `positions`: `capacity` little-endian unsigned 32-bit positions, which begin at 0 in every
  piece and in the padding;
* `doc_ids` and `starts`: which document each piece comes from, and where in its ids it begins.

A null text counts as empty and is written as its end token. Rows that repeat an id are
documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidepool.llm.best_fit import best_fit_decreasing
from tidepool.llm.packing import END_ID, SEQUENCE_TOKENS, cut_lengths
from tidepool.llm.text_blocks import text_blocks
from tidepool.llm.tokens import encoder

PACK_TOKENS = 4 << 20


def _matrix(ids: np.ndarray, doc_ids: pa.Array, begin: np.ndarray, start: np.ndarray, length: np.ndarray, capacity: int, pad_id: int) -> pa.RecordBatch:
    """Packs pieces, which lie at `begin` in `ids`, into the rows of a matrix."""
    bins, used = best_fit_decreasing(length, capacity)
    order = np.argsort(bins, kind="stable")
    bins, begin, start, length = bins[order], begin[order], start[order], length[order]
    sizes = np.bincount(bins, minlength=len(used))
    first = np.cumsum(sizes) - sizes
    before = np.cumsum(length) - length
    offset = before - np.repeat(before[first], sizes)
    inside = np.arange(length.sum()) - np.repeat(before, length)
    place = np.repeat(bins * capacity + offset, length) + inside
    matrix = np.full(len(used) * capacity, pad_id, "<u4")
    matrix[place] = ids[np.repeat(begin, length) + inside]
    column = np.arange(len(used) * capacity) % capacity
    positions = (column - np.repeat(used, capacity)).clip(0).astype("<u4")
    positions[place] = inside
    rows = pa.array(np.arange(len(used) + 1) * 4 * capacity, pa.int32())
    binary = lambda x: pa.Array.from_buffers(pa.binary(), len(used), [None, rows.buffers()[1], pa.py_buffer(x)])
    lists = pa.array(np.append(first, len(bins)), pa.int32())
    segments = np.insert(offset + length, first, 0)
    return pa.RecordBatch.from_arrays([
        binary(matrix), pa.ListArray.from_arrays(pa.array(np.append(first + np.arange(len(first)), len(segments)), pa.int32()), pa.array(segments, pa.int32())), binary(positions),
        pa.ListArray.from_arrays(lists, doc_ids.take(pa.array(order))), pa.ListArray.from_arrays(lists, pa.array(start, pa.int64())),
    ], ["ids", "segments", "positions", "doc_ids", "starts"])


def token_matrices(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, pad_id: int = 0, pack_tokens: int = PACK_TOKENS) -> DataFrame:
    """The corpus as matrix rows. A task packs about `pack_tokens` tokens at a time."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tokens = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            if held:
                columns = [np.concatenate(c) for c in list(zip(*held))[1:]]
                yield from pa.Table.from_batches([_matrix(columns[0], pa.concat_arrays([h[0] for h in held]), *columns[1:], capacity, pad_id)]).to_batches(max_chunksize=1024)

        for block in text_blocks(batches):
            ids, first = encoder(tokenizer).encode(block)
            closed = np.insert(ids, first[1:], end_id)
            owner, _, start, length = cut_lengths(np.diff(first) + 1, capacity)
            held.append((block.rows.column("doc_id").take(pa.array(owner)), closed, tokens + (first[:-1] + np.arange(len(block)))[owner] + start, start, length))
            tokens += len(closed)
            if tokens >= pack_tokens:
                yield from flush()
                held, tokens = [], 0
        yield from flush()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(pack, f"ids binary, segments array<int>, positions binary, doc_ids array<{kind}>, starts array<long>")

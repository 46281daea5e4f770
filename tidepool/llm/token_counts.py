"""Token counts of whole texts, without shuffling their words.

Words are looked up in two tiers. A small hash table with the lengths of frequent pieces, taken
from a small sample of the texts, is sent to every task once; what it lacks goes through the cache of the
Spark worker, which encodes each new piece once. Both only save work: every count is the
tokenizer's own.

A null text counts as empty. Each row gets its own count, whatever its id.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidepool.llm.text_blocks import TextBlock, span_hashes, text_blocks
from tidepool.llm.tokens import FrequentPieces, column_type, encoder, piece_starts

TABLE_PIECES = 1 << 15
# The frequent pieces are those of so many texts, none of them longer than this.
SAMPLE_TEXTS, SAMPLE_CHARS = 2000, 20_000


def frequent_pieces(docs: DataFrame, tokenizer: str, pieces: int = TABLE_PIECES) -> FrequentPieces:
    """The lengths of the most frequent pieces of a few documents, at most `pieces` of them. Which
    documents these are affects only how often the table helps."""
    sample = docs.select("text").filter(F.char_length("text") <= SAMPLE_CHARS).limit(SAMPLE_TEXTS).collect()
    counts: Counter[bytes] = Counter()
    for block in text_blocks(iter([pa.record_batch([pa.array([row.text for row in sample], pa.string())], ["text"])])):
        starts = piece_starts(block)
        text = block.data.tobytes()
        counts.update(text[a:b] for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(text)]))
    top = [piece for piece, _ in counts.most_common(pieces)]
    data = np.frombuffer(b"".join(top), np.uint8)
    ends = np.cumsum([0, *map(len, top)])
    table = TextBlock(pa.record_batch([pa.array(range(len(top)))], ["piece"]), data, ends)
    return FrequentPieces(span_hashes(table.prefix_hashes(), ends[:-1], ends[1:]), encoder(tokenizer).count(table))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens, and whether it has more than `limit` tokens."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_pieces(docs, tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            tokens = encoder(tokenizer).count(block, frequent.value)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(np.diff(block.offsets)), pa.array(tokens, pa.int64()), pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(count, f"{column_type('doc_id', docs.schema)}, n_bytes long, n_tokens long, over_limit boolean")

"""Removes passages that repeat, byte for byte, anywhere in a corpus.

Every string of `MATCH_BYTES` bytes that also begins earlier, in a document with a smaller id or
before it in the same document, is a repeat, and all bytes that repeats cover are removed.

Suffix arrays find repeats exactly, but only within one shard of text, so equal strings have to
meet in a shard without sending the whole corpus around:

1. Of the short strings in each `MATCH_BYTES` bytes, the one with the least hash is the anchor.
   Equal strings have equal anchors. Neighbouring strings with the same anchor form a run.
2. Anchors and hashes of whole runs are compared across the corpus. Runs with an anchor of their
   own repeat nothing; runs that equal an earlier one repeat it entirely.
3. The texts of the few others, near the edges of repeated passages, go to the shard of their
   anchor, where a suffix array by induced sorting and its common prefixes give the repeats.
   Where an anchor has very many different surroundings, its strings are spread one by one.

Texts stay in blocks on shared storage; only hashes, edges and answers are shuffled, and copies
are merged before that. A null text counts as empty. Rows that repeat an id are documents of
their own, ordered by the block they are stored in and their place there, which all shards agree
on; a document without an id comes last.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidepool.llm.suffix_arrays import equal_to_previous, suffix_array
from tidepool.llm.text_blocks import TextBlock, give_back_memory, span_hashes, text_blocks
from tidepool.sources.zones import shared_root

MATCH_BYTES = 100
ANCHOR_BYTES = 32
#: Compressed text of the corpus for one shard of hashes, and text for one suffix array.
SHARD_BYTES = 2 << 20
EDGE_BYTES = 1 << 20
#: An anchor with more different surroundings than this has its strings spread over all shards.
CROWDED = 4_000

NOTHING, REPEATED, EDGE, CROWDED_EDGE = range(4)
_CODEC = "zstd"


def _text_blocks_table(docs: DataFrame) -> DataFrame:
    """The corpus as compressed blocks of whole texts, with their other columns, kept on shared storage by block."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            documents = pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), block.rows.column("document"))
            yield pa.RecordBatch.from_arrays(
                [documents, pa.array([block.offsets.tobytes()], pa.binary()), pa.array([pa.compress(block.data.tobytes(), _CODEC, asbytes=True)], pa.binary())], ["documents", "offsets", "data"])

    rows = docs.select(F.struct(*(f"`{c}`" for c in docs.columns if c != "text")).alias("document"), "text")
    packed = rows.mapInArrow(pack, f"documents array<{rows.schema['document'].dataType.simpleString()}>, offsets binary, data binary").withColumn("block", F.monotonically_increasing_id())
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return packed.repartition(parts, "block").checkpoint()


def _read_block(row: pa.RecordBatch) -> tuple[TextBlock, np.ndarray]:
    """A stored block, and its ids as numbers to order documents by."""
    offsets = np.frombuffer(row.column("offsets")[0].as_buffer(), np.int64)
    data = np.frombuffer(pa.decompress(row.column("data")[0].as_buffer(), int(offsets[-1]), _CODEC), np.uint8)
    ids = row.column("documents").flatten().field("doc_id")
    return TextBlock(row, data, offsets), ids.cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every `width` neighbours."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


@dataclass
class Runs:
    """Runs of strings with one anchor: string starts `start` to `start + count - 1`, the hashes of the
    anchor and of all bytes they cover, and the id of their document."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    whole: np.ndarray
    doc_id: np.ndarray
    sums: np.ndarray

    def firsts(self) -> np.ndarray:
        """The first of equal runs in the block, in order of document and place."""
        order = np.lexsort((self.start, self.doc_id, self.whole))
        whole = self.whole[order]
        return np.sort(order[np.append(True, whole[1:] != whole[:-1])[: len(order)]])


def find_runs(block: TextBlock, ids: np.ndarray) -> Runs:
    size, sums = len(block.data), block.prefix_hashes()
    if size < MATCH_BYTES:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none.astype(np.uint64), none.astype(np.uint64), none, sums)
    at = np.arange(size - ANCHOR_BYTES + 1)
    anchors = span_hashes(sums, at, at + ANCHOR_BYTES)
    ranked = anchors & np.uint64(0xFFFFFFFF00000000)
    ranked |= at.view(np.uint64)  # the leftmost of equal ones
    del at
    anchor = _least(ranked, MATCH_BYTES - ANCHOR_BYTES + 1).astype(np.uint32)  # its place
    del ranked
    document = np.repeat(np.arange(len(block), dtype=np.int32), np.diff(block.offsets))[: len(anchor)]
    inside = np.flatnonzero(np.arange(MATCH_BYTES, len(anchor) + MATCH_BYTES) <= block.offsets[1:][document])
    anchor, document = anchor[inside], document[inside]
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (document[1:] != document[:-1]))[: len(anchor)])
    start, count = inside[new], np.diff(np.append(new, len(anchor)))
    return Runs(start, count, anchors[anchor[new]], span_hashes(sums, start, start + count + MATCH_BYTES - 1), ids[document[new]], sums)


def _by_shard(shard: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1)) if shards < len(order) else None
    if cuts is not None:
        yield from ((k, order[a:b]) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a)
        return
    numbers, first = np.unique(shard[order], return_index=True)
    yield from zip(numbers.tolist(), np.split(order, first[1:]) if len(numbers) else ())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(k, 1) for k in range(batch.num_rows))
    give_back_memory()


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """All rows of each shard, from batches sorted by shard."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and held[0]["shard"] != row["shard"]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held
    give_back_memory()


def _joined(rows: list[dict], name: str, kind) -> np.ndarray:
    return np.concatenate([np.frombuffer(r[name], kind) for r in rows])


def _judge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tells every block what is known of its runs from their hashes alone."""
    for rows in _shards(batches):
        anchor, whole, doc_id = (_joined(rows, *c) for c in (("anchor", np.uint64), ("whole", np.uint64), ("doc_id", np.int64)))
        block = np.repeat([r["block"] for r in rows], [len(r["anchor"]) // 8 for r in rows])
        order = np.lexsort((block, doc_id, whole, anchor))
        a, w = anchor[order], whole[order]
        new_anchor = np.append(True, a[1:] != a[:-1])
        first = new_anchor | np.append(True, w[1:] != w[:-1])
        surroundings = np.bincount(np.cumsum(new_anchor) - 1, weights=first)[np.cumsum(new_anchor) - 1]
        state = np.empty(len(order), np.uint8)
        state[order] = np.where(~first, REPEATED, np.where(surroundings == 1, NOTHING, np.where(surroundings <= CROWDED, EDGE, CROWDED_EDGE)))
        ends = np.cumsum([0, *(len(r["anchor"]) // 8 for r in rows)]).tolist()
        weight = np.array([0, 0, 1, (MATCH_BYTES - ANCHOR_BYTES) // 2])  # strings of a crowded run go one by one
        yield pa.RecordBatch.from_arrays(
            [*(pa.array([r[c] for r in rows], pa.int64()) for c in ("block", "shard")), pa.array([state[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()), pa.array([int(weight[state[a:b]].sum()) for a, b in zip(ends, ends[1:])])], ["block", "shard", "state", "edges"])


def _judge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finds the repeated strings among the texts of a shard, by a suffix array."""
    for rows in _shards(batches):
        if rows[0]["shard"] < 0:  # repeats that are known already
            blocks, found = [r["block"] for r in rows], [r["start"] for r in rows]
        else:
            start, count, doc_id = (_joined(rows, *c) for c in (("start", np.int64), ("count", np.int64), ("doc_id", np.int64)))
            text = np.frombuffer(b"".join(pa.decompress(r["text"], r["size"], _CODEC, asbytes=True) for r in rows), np.uint8)
            owner = np.repeat(np.arange(len(count)), count)
            begin = np.cumsum(count + MATCH_BYTES - 1) - (count + MATCH_BYTES - 1)
            inner = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            string = np.full(len(text), -1, np.int32)
            string[begin[owner] + inner] = np.arange(len(owner))
            suffixes = suffix_array(text, MATCH_BYTES)
            suffixes = suffixes[string[suffixes] >= 0]
            equal = equal_to_previous(text, suffixes, MATCH_BYTES)
            rank = np.empty(len(count), np.int64)
            block = np.repeat([r["block"] for r in rows], [len(r["start"]) // 8 for r in rows])
            rank[np.lexsort((start, block, doc_id))] = np.arange(len(count))
            rank = (rank[owner] << 8 | inner)[string[suffixes]]
            groups = np.flatnonzero(~equal)
            least = np.repeat(np.minimum.reduceat(rank, groups), np.diff(np.append(groups, len(rank))))
            repeat = np.zeros(len(owner), bool)
            repeat[string[suffixes]] = rank > least
            place = start[owner] + inner
            strings = np.cumsum(np.append(0, count))[np.cumsum([0, *(len(r["start"]) // 8 for r in rows)])].tolist()
            blocks, found = [r["block"] for r in rows], [_ranges(place[a:b][repeat[a:b]]) for a, b in zip(strings, strings[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array(found, pa.binary())], ["block", "repeats"])


def _ranges(places: np.ndarray) -> bytes:
    """Sorted places as ranges (first, last) of neighbours."""
    new = np.append(True, places[1:] != places[:-1] + 1)[: len(places)]
    return np.column_stack([places[new], places[np.append(new[1:], True)[: len(places)]]]).astype(np.int64).tobytes()


def remove_repeats(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """Per document: `document` (its columns but for the text), n_bytes, n_removed, n_spans (maximal
    removed stretches) and `kept`, the remaining bytes, which may have parts of cut characters; or,
    `as_text`, the remaining text without such parts."""
    shared_root(docs.sparkSession)
    blocks = _text_blocks_table(docs)
    text_bytes = blocks.agg(F.sum(F.length("data"))).first()[0] or 0
    shards = max(1, round(text_bytes / SHARD_BYTES))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            runs = find_runs(*_read_block(row))
            first = runs.firsts()
            parts = [(k, first[own]) for k, own in _by_shard((runs.anchor[first] % np.uint64(shards)).astype(np.int64), shards)]
            yield pa.RecordBatch.from_arrays([
                pa.array([k for k, _ in parts], pa.int64()), pa.array(np.full(len(parts), row.column("block")[0].as_py()), pa.int64()),
                *(pa.array([x[own].tobytes() for _, own in parts], pa.binary()) for x in (runs.anchor, runs.whole, runs.doc_id)),
            ], ["shard", "block", "anchor", "whole", "doc_id"])

    asked = blocks.mapInArrow(ask, "shard long, block long, anchor binary, whole binary, doc_id binary")
    states = asked.repartition("shard").sortWithinPartitions("shard").mapInArrow(_judge_runs, "block long, shard long, state binary, edges long").checkpoint()
    edges = states.agg(F.sum("edges")).first()[0] or 0
    edge_shards = max(1, -(-edges * 5 * MATCH_BYTES // (4 * EDGE_BYTES)))  # an edge is a quarter longer than a string
    known = states.groupBy("block").agg(F.collect_list(F.struct("shard", "state")).alias("states"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block, ids = _read_block(row)
            runs = find_runs(block, ids)
            first = runs.firsts()
            state = np.full(len(runs.start), REPEATED, np.uint8)  # as are all but the first of equal runs here
            answers = {s["shard"]: s["state"] for s in row.column("states")[0].as_py() or ()}
            for k, own in _by_shard((runs.anchor[first] % np.uint64(shards)).astype(np.int64), shards):
                state[first[own]] = np.frombuffer(answers[k], np.uint8)
            number = row.column("block")[0].as_py()
            repeated = np.flatnonzero(state == REPEATED)
            places = np.repeat(runs.start[repeated] - np.cumsum(runs.count[repeated]) + runs.count[repeated], runs.count[repeated]) + np.arange(runs.count[repeated].sum())
            out = [(-1 - number, number, _ranges(places), b"", b"", 0, b"")]
            edge, crowded = np.flatnonzero(state == EDGE), np.flatnonzero(state == CROWDED_EDGE)
            single = np.repeat(runs.start[crowded] - np.cumsum(runs.count[crowded]) + runs.count[crowded], runs.count[crowded]) + np.arange(runs.count[crowded].sum())
            start = np.concatenate([runs.start[edge], single])
            count = np.concatenate([runs.count[edge], np.ones(len(single), np.int64)])
            doc_id = np.concatenate([runs.doc_id[edge], np.repeat(runs.doc_id[crowded], runs.count[crowded])])
            key = np.concatenate([runs.anchor[edge], span_hashes(runs.sums, single, single + MATCH_BYTES)])
            for k, own in _by_shard((key % np.uint64(edge_shards)).astype(np.int64), edge_shards):
                length = count[own] + MATCH_BYTES - 1
                text = block.data[np.repeat(start[own] - np.cumsum(length) + length, length) + np.arange(length.sum())]
                out.append((k, number, start[own].tobytes(), count[own].tobytes(), doc_id[own].tobytes(), len(text), pa.compress(text.tobytes(), _CODEC, asbytes=True)))
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], ["shard", "block", "start", "count", "doc_id", "size", "text"])

    sent = blocks.join(known, "block", "left").mapInArrow(send, "shard long, block long, start binary, count binary, doc_id binary, size long, text binary")
    found = sent.repartition("shard").sortWithinPartitions("shard").mapInArrow(_judge_edges, "block long, repeats binary")
    repeats = found.groupBy("block").agg(F.collect_list("repeats").alias("repeats"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block, _ = _read_block(row)
            change = np.zeros(len(block.data) + 1, np.int32)
            for part in row.column("repeats")[0].as_py() or ():
                places = np.frombuffer(part, np.int64).reshape(-1, 2)
                np.add.at(change, places[:, 0], 1)
                np.add.at(change, places[:, 1] + MATCH_BYTES, -1)
            gone = np.cumsum(change[:-1]) > 0
            begins = gone & ~np.append(False, gone[:-1])[: len(gone)]
            begins[block.offsets[:-1][block.offsets[:-1] < len(gone)]] |= gone[block.offsets[:-1][block.offsets[:-1] < len(gone)]]
            removed, spans = (np.diff(np.append(0, np.cumsum(x))[block.offsets]) for x in (gone, begins))
            left = block.data[~gone].tobytes()
            ends = (block.offsets - np.append(0, np.cumsum(gone))[block.offsets]).tolist()
            kept = [left[a:b] for a, b in zip(ends, ends[1:])]
            kept = pa.array([k.decode(errors="ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
            yield pa.RecordBatch.from_arrays([
                row.column("documents").flatten(), pa.array(np.diff(block.offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), kept,
            ], ["document", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = blocks.schema["documents"].dataType.elementType.simpleString()
    return blocks.join(repeats, "block", "left").mapInArrow(cut, f"document {kind}, n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents, all of them, with repeats cut from their texts. Characters that a cut splits are
    dropped. A column `n_chars`, if there is one, follows the text."""
    cut = remove_repeats(docs, as_text=True).select("document", F.col("kept").alias("text"))
    length = F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    return cut.select(*((F.col("text") if c == "text" else length if c == "n_chars" else F.col(f"document.`{c}`")).alias(c) for c in docs.columns))

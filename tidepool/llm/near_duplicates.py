"""Finds groups of near-duplicate documents by their word shingles.

1. Every document's set of five-word shingles is sketched in rounds of hashed bin placement.
   Equal sets are merged first, so thousands of copies cost as much as one text.
2. Bands of sketch values put similar documents into common buckets. Within a bucket, sketches
   tell which documents may be similar enough; those form candidate groups.
3. In each candidate group all pairs are compared on their full shingle sets, and documents
   that share at least `similarity` of their union are linked.

Buckets and groups of any size are split into blocks, and no task holds more than two of them at
once; each returns only enough links to connect what belongs together, never all pairs. Of a
large group, only documents that its blocks leave unconnected are compared with all others. With 40 bands of 5 values, two documents that share 75 % of their
shingles miss each other with a probability of 0.00002, and less if they share more.

A null or empty text has no shingles and is linked with nothing, nor is a row without an id.
Rows that repeat an id count as one document, linked with all that any of them is similar to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.sketches import fast_sketches
from tidepool.llm.text_blocks import NOT_SPACE, TextBlock, give_back_memory, mix, sequence_hash, span_hashes, text_blocks, window_hashes
from tidepool.llm.tokens import column_type
from tidepool.sources.zones import shared_root

SHINGLE_WORDS = 5
SIMILARITY = (75, 100)
BANDS, BAND_VALUES = 40, 5
#: Sketches of documents at the similarity wanted fall this far below it once in a million cases.
SKETCH_MARGIN = 0.15
BLOCK_ROWS = 512
#: Up to so many rows that meet again are sent to the texts, instead of shuffling all texts once more.
SENT_ROWS = 500_000


def shingle_sets(block: TextBlock, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each document in turn, and where each document's begin.
    A text of fewer than n words is one shingle."""
    starts, ends, first = block.words(NOT_SPACE)
    words = span_hashes(block.prefix_hashes(fold_case=True), starts, ends)
    windows, sets = window_hashes(words, n), []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin >= n:
            sets.append(np.unique(windows[begin : end - n + 1]))
        else:
            sets.append(np.array([sequence_hash(words[begin:end])] if end > begin else [], np.uint64))
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def _sketches(docs: DataFrame) -> DataFrame:
    """Per document: its id, set size, two hashes of the whole set, a sketch of a byte a bin, and bands."""
    bins = BANDS * BAND_VALUES

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            items, first = shingle_sets(block)
            values = fast_sketches(items, first, bins)
            bands = window_hashes(values.reshape(-1), BAND_VALUES)[::BAND_VALUES].reshape(len(block), BANDS)
            bands = mix(bands + np.arange(1, BANDS + 1, dtype=np.uint64)).view(np.int64)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (items, mix(items))]
            whole = [pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums]
            code = mix(values).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                block.rows.column("doc_id"), pa.array(np.diff(first)), *whole, pa.array([r.tobytes() for r in code], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1) * BANDS, pa.int32()), pa.array(bands.reshape(-1))),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "sketch", "bands"])

    schema = f"{column_type('doc_id', docs.schema)}, n_shingles long, set_a long, set_b long, sketch binary, bands array<long>"
    return docs.select("doc_id", "text").mapInArrow(sketch, schema)


def _links_within(rows: DataFrame, key: str, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links between similar rows (doc_id, key) of the same key, enough to connect all that belong together.
    `compare` takes rows (doc_id, place) and links the similar ones of each place.

    First, a key's rows are split into blocks, each with the key's first row as well. Rows that are mostly
    alike then form one part around that row, and every other row was sent only once. Rows outside their
    key's largest part then meet all others of the key, in pairs of blocks."""
    block = lambda turn, blocks: F.pmod(F.xxhash64("doc_id", F.lit(turn)), blocks)
    place = lambda *at: F.xxhash64(key, *(F.lit(x) if isinstance(x, int) else x for x in at))
    every = lambda blocks: F.sequence(F.lit(0).cast("long"), blocks - 1)
    placed = lambda met, places: met.select("doc_id", F.explode(places).alias("place"))

    sizes = rows.groupBy(key).agg(F.count("*").alias("_size"), F.min("doc_id").alias("_first")).filter("_size > 1").checkpoint()
    blocks = F.ceil(F.col("_size") / BLOCK_ROWS)
    everywhere = F.transform(every(blocks), lambda k: place(1, k))
    once = F.when(F.col("doc_id") == F.col("_first"), everywhere).otherwise(F.array(place(1, block(1, blocks))))
    links = compare(placed(rows.join(sizes, key), once)).distinct().checkpoint()
    large = sizes.filter(F.col("_size") > BLOCK_ROWS).select(key)
    if large.isEmpty():
        return links

    roots = connected_components(links).select(F.col("id").alias("doc_id"), F.col("root").alias("_root"))
    parted = rows.join(large, key).join(roots, "doc_id", "left").select("doc_id", key, F.coalesce("_root", "doc_id").alias("_part"))
    parts = parted.groupBy(key, "_part").agg(F.count("*").alias("_rows"))
    split = parts.groupBy(key).agg(F.max(F.struct("_rows", "_part")).alias("_most"), F.sum("_rows").alias("_size")).filter("_size > _most._rows")
    inner, outer = F.ceil(F.col("_most._rows") / BLOCK_ROWS), F.ceil((F.col("_size") - F.col("_most._rows")) / BLOCK_ROWS)
    own = block(3, outer)
    with_inner = F.transform(every(inner), lambda k: place(3, k, own))
    with_outer = F.transform(F.array_remove(every(outer), own), lambda k: place(4, F.least(k, own), F.greatest(k, own)))
    places = F.when(F.col("_part") == F.col("_most._part"), F.transform(every(outer), lambda k: place(3, block(3, inner), k)))
    again = placed(parted.join(split, key), places.otherwise(F.concat(with_inner, with_outer))).checkpoint()
    return links.unionAll(compare(F.broadcast(again) if again.count() <= SENT_ROWS else again).distinct())


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each place, from batches sorted by place."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        place = table["place"].to_numpy()
        starts = np.flatnonzero(np.append(True, place[1:] != place[:-1])[: len(place)]).tolist()
        for begin, end in zip(starts, starts[1:]):
            yield table.slice(begin, end - begin)
        held = table.slice(starts[-1]).combine_chunks() if starts else held
    if held is not None and held.num_rows:
        yield held
    give_back_memory()


def _spanning_links(ids: pa.ChunkedArray, similar: np.ndarray) -> pa.RecordBatch:
    """Links each document to the first of those it is connected with in a matrix of similar pairs."""
    label = np.arange(len(similar))
    while True:
        lower = np.where(similar, label[None, :], len(label)).min(axis=1)
        lower = np.minimum(lower, label)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    linked = np.flatnonzero(label != np.arange(len(label)))
    return pa.RecordBatch.from_arrays([ids.take(pa.array(label[linked])).combine_chunks(), ids.take(pa.array(linked)).combine_chunks()], ["a", "b"])


def _links(rows: DataFrame, compare) -> DataFrame:
    """Runs `compare` (a place's rows to a matrix of similar pairs) at every place."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _places(batches):
            if table.num_rows > 1:
                yield _spanning_links(table["doc_id"], compare(table))

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.repartition("place").sortWithinPartitions("place", "doc_id").mapInArrow(link, f"a {kind}, b {kind}")


def _similar_sketches(table: pa.Table) -> np.ndarray:
    codes = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(table.num_rows, -1)
    least = (SIMILARITY[0] / SIMILARITY[1] - SKETCH_MARGIN) * codes.shape[1]
    return np.stack([np.count_nonzero(codes == row, axis=1) >= least for row in codes])


def _similar_sets(table: pa.Table, columns: int = 1 << 11) -> np.ndarray:
    """Which pairs have enough shingles in common, counted in full."""
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    size = np.array(list(map(len, sets)))
    _, item, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), size)
    shared = times[item] > 1
    number = np.cumsum(times > 1) - 1
    item, owner = number[item[shared]], owner[shared]
    order = np.argsort(item, kind="stable")
    item, owner = item[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, int(item[-1]) + 1 if len(item) else 0, columns):
        begin, end = np.searchsorted(item, [low, low + columns])
        has = np.zeros((len(sets), min(columns, int(item[-1]) + 1 - low)), np.float32)
        has[owner[begin:end], item[begin:end] - low] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    return SIMILARITY[1] * common >= SIMILARITY[0] * (size[:, None] + size[None, :] - common)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the smallest id it is linked with, directly
    or through others, or its own) and kept (whether that is its own)."""
    shared_root(docs.sparkSession)
    sketched = _sketches(docs).checkpoint()
    filled = sketched.filter("n_shingles > 0 and doc_id is not null")
    equal = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("_size")).checkpoint()
    first = filled.join(equal.select("set_a", "set_b", F.col("first_id").alias("doc_id")), ["set_a", "set_b", "doc_id"], "left_semi")
    first = first.dropDuplicates(["set_a", "set_b", "doc_id"]).select("doc_id", "sketch", "bands").checkpoint()

    def similar_sketches(met: DataFrame) -> DataFrame:
        return _links(met.join(first.select("doc_id", "sketch"), "doc_id"), _similar_sketches)

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            items, at = shingle_sets(block)
            sets = [items[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), block.rows.column("place"), pa.array(sets, pa.binary())], ["doc_id", "place", "shingles"])

    def similar_sets(met: DataFrame) -> DataFrame:
        texts = met.join(docs.select("doc_id", "text"), "doc_id").select("doc_id", "place", "text")
        return _links(texts.mapInArrow(shingle, f"{column_type('doc_id', docs.schema)}, place long, shingles binary"), _similar_sets)

    # Documents that share a bucket, and of these the ones whose sketches are similar.
    buckets = first.select("doc_id", F.explode("bands").alias("band"))
    groups = connected_components(_links_within(buckets, "band", similar_sketches))
    members = groups.unionAll(groups.select(F.col("root").alias("id"), "root").distinct()).withColumnRenamed("id", "doc_id")
    similar = _links_within(members, "root", similar_sets)

    # Copies follow the first document with their set; an id with several texts connects what they belong to.
    copies = filled.join(equal.filter("_size > 1"), ["set_a", "set_b"], "left").select("doc_id", F.coalesce("first_id", "doc_id").alias("first_id"))
    follows = copies.groupBy("doc_id").agg(F.min("first_id").alias("first_id"), F.max("first_id").alias("_last")).checkpoint()
    several = copies.join(follows.filter("first_id < _last").select("doc_id", F.col("first_id").alias("a")), "doc_id").select("a", F.col("first_id").alias("b"))
    roots = connected_components(similar.unionAll(several)).withColumnRenamed("id", "first_id")
    found = follows.join(roots, "first_id", "left").select("doc_id", F.coalesce("root", "first_id").alias("component_id"))
    out = sketched.select("doc_id", "n_shingles").join(found, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))

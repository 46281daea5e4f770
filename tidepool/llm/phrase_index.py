"""A positional inverted index over a corpus, to find benchmark passages in training texts.

The index is spread over the cluster by document: each shard holds some whole documents and
lists, for every distinct word in them, the positions at which it stands. A phrase is found
by taking the positions of its rarest word in the shard, shifting them by the word's place in
the phrase, and intersecting them with the shifted positions of its other words, from the
rarest on. Shards need nothing from each other, so a word that fills a third of the corpus
costs each task only its own share, and the index can be searched again for other phrases.

Words are runs of ASCII letters, digits and non-ASCII characters, in lower case for A to Z,
and are compared by 64-bit hashes. A null or empty text has no words. Rows that repeat an id
are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidepool.llm.text_blocks import ALPHANUMERIC, span_hashes, text_blocks
from tidepool.sources.zones import shared_root

WINDOW_WORDS = 10
#: Words of the phrases that are sent to all tasks at once; longer lists are searched in turns.
QUERY_WORDS = 4 << 20
SHARD_BYTES = 1 << 20

_ARRAYS = ("first_word", "words", "first_posting", "postings")


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The stored index, one row per shard of about `shard_bytes` of text.

    `doc_ids` and `first_word` name the shard's documents and where each begins in its running
    word count; `words` has the shard's distinct word hashes in order, `first_posting` where the
    list of each begins, and `postings` the lists, as little-endian arrays."""
    shared_root(docs.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, block_bytes=shard_bytes):
            starts, ends, first_word = block.words(ALPHANUMERIC)
            hashes = span_hashes(block.prefix_hashes(fold_case=True), starts, ends)
            postings = np.argsort(hashes, kind="stable")
            hashes = hashes[postings]
            first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
            yield pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), block.rows.column("doc_id")),
                *(pa.array([x.tobytes()], pa.binary()) for x in (first_word, hashes[first], np.append(first, len(hashes)).astype("<i4"), postings.astype("<i4"))),
            ], ["doc_ids", *_ARRAYS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(index, f"doc_ids array<{kind}>, first_word binary, words binary, first_posting binary, postings binary").checkpoint()


@dataclass
class Phrases:
    """Phrases as word hashes: phrase i is words[first[i]:first[i] + length[i]] of item owner[i]."""

    words: np.ndarray
    first: np.ndarray
    length: np.ndarray
    owner: np.ndarray


def item_windows(texts: list[str], window: int = WINDOW_WORDS) -> Phrases:
    """All runs of `window` consecutive words of each text; a shorter text is one phrase."""
    words, first, length, owner, total, row = [], [], [], [], 0, 0
    for block in text_blocks(iter([pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])])):
        starts, ends, first_word = block.words(ALPHANUMERIC)
        words.append(span_hashes(block.prefix_hashes(fold_case=True), starts, ends))
        sizes = np.diff(first_word)
        count = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
        own = np.repeat(np.arange(len(block)), count)
        first.append(total + first_word[own] + np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count))
        length.append(np.minimum(sizes, window)[own])
        owner.append(row + own)
        total, row = total + len(starts), row + len(block)
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return Phrases(join(words).astype(np.uint64), join(first), join(length), join(owner))


class Shard:
    """One row of the index, ready to search."""

    def __init__(self, first_word: bytes, words: bytes, first_posting: bytes, postings: bytes):
        self.first_word = np.frombuffer(first_word, np.int64)
        self.words = np.frombuffer(words, np.uint64)
        self.first = np.frombuffer(first_posting, "<i4").astype(np.int64)
        postings = np.frombuffer(postings, "<i4").astype(np.int64)
        # All lists as one sorted array, so that one search intersects many lists at once.
        self.keys = (np.repeat(np.arange(len(self.words)), np.diff(self.first)) << 32) | postings

    def terms(self, words: np.ndarray) -> np.ndarray:
        """The number of each word in this shard, or -1."""
        if not len(self.words):
            return np.full(len(words), -1)
        at = np.searchsorted(self.words, words).clip(max=len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1)

    def document(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_word, position, "right") - 1

    def phrases(self, query: Phrases, candidates: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
        """All exact occurrences, as (phrase, position of its first word)."""
        term = self.terms(query.words)
        missing = np.concatenate([[0], np.cumsum(term < 0)])
        possible = np.flatnonzero(missing[query.first + query.length] == missing[query.first])
        found = [np.zeros((2, 0), np.int64)]
        size = np.diff(self.first)
        for length in np.unique(query.length[possible]):
            own = possible[query.length[possible] == length]
            terms = term[query.first[own][:, None] + np.arange(length)]
            order = np.argsort(size[terms], axis=1, kind="stable")  # from the rarest word on
            rarest = np.take_along_axis(terms, order[:, :1], 1)[:, 0]
            ends = np.cumsum(size[rarest])
            begin = 0
            while begin < len(own):  # blocks of phrases with a bounded number of candidates
                stop = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + candidates, "right")))
                count = size[rarest[begin:stop]]
                which = np.repeat(np.arange(begin, stop), count)
                listed = self.first[rarest[which]] + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
                position = (self.keys[listed] & 0xFFFFFFFF) - order[which, 0]
                for k in range(1, length):
                    wanted = (terms[which, order[which, k]] << 32) | (position + order[which, k])
                    at = np.searchsorted(self.keys, wanted).clip(max=len(self.keys) - 1)
                    same = (self.keys[at] == wanted) & (position >= 0)
                    which, position = which[same], position[same]
                same = self.document(position) == self.document(position + length - 1)
                found.append(np.stack([own[which[same]], position[same]]))
                begin = stop
        phrase, position = np.concatenate(found, axis=1)
        return phrase, position

    def near(self, words: np.ndarray, distance: int) -> np.ndarray:
        """Positions of the rarest of `words` that have all the others of them within `distance` words
        in the same document."""
        terms = self.terms(np.unique(words))
        if (terms < 0).any() or not len(terms):
            return np.zeros(0, np.int64)
        terms = terms[np.argsort(np.diff(self.first)[terms], kind="stable")]
        position = self.keys[self.first[terms[0]] : self.first[terms[0] + 1]] & 0xFFFFFFFF
        for term in terms[1:]:
            document = self.document(position)
            low = np.maximum(position - distance, self.first_word[document])
            high = np.minimum(position + distance, self.first_word[document + 1] - 1)
            position = position[np.searchsorted(self.keys, (term << 32) | low) < np.searchsorted(self.keys, (term << 32) | high, "right")]
        return position


def _query_blocks(items: DataFrame, window: int, query_words: int) -> Iterator[tuple[Phrases, list[str]]]:
    """The items' phrases in blocks of bounded size, each with the ids of its items; at least one block."""
    texts, ids, size, sent = [], [], 0, False
    for row in items.select("text", F.col("item_id").cast("string")).filter("text is not null").toLocalIterator():
        texts.append(row[0])
        ids.append(row[1])
        size += len(row[0]) // 2 + 1  # no fewer than its words
        if size >= query_words:
            yield item_windows(texts, window), ids
            texts, ids, size, sent = [], [], 0, True
    if texts or not sent:
        yield item_windows(texts, window), ids


def find_items(index: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, query_words: int = QUERY_WORDS) -> DataFrame:
    """Looks for the phrases of all items (item_id, text): `window` consecutive words, or the
    whole of a shorter item. Per document: `shard` and `row` (its place in the index), doc_id,
    n_words and `matches`, the stretches of words (item_id as text, first, last) that an item's
    phrases cover. Items without text or words match nothing."""
    spark, parts = index.sparkSession, []
    located = index.withColumn("shard", F.monotonically_increasing_id())
    schema = f"shard long, row int, doc_id {index.schema['doc_ids'].dataType.elementType.simpleString()}, n_words long, matches array<struct<item_id:string,first:long,last:long>>"
    for query in _query_blocks(items, window, query_words):
        sent = spark.sparkContext.broadcast(query)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            phrases, ids = sent.value
            for batch in batches:
                for row in range(batch.num_rows):
                    shard = Shard(*(batch.column(c)[row].as_buffer() for c in _ARRAYS))
                    phrase, position = shard.phrases(phrases)
                    yield _report(shard, batch.slice(row, 1), phrases.owner[phrase], position, phrases.length[phrase], ids)

        parts.append(located.mapInArrow(search, schema))
    if len(parts) == 1:
        return parts[0]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionAll(part)
    return every.groupBy("shard", "row").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))


def _report(shard: Shard, entry: pa.RecordBatch, item: np.ndarray, position: np.ndarray, length: np.ndarray, ids: list[str]) -> pa.RecordBatch:
    """One row per document of a shard; occurrences of one item that touch or overlap are joined."""
    document, last = shard.document(position), position + length - 1
    order = np.lexsort([position, item, document])
    item, position, last, document = item[order], position[order], last[order], document[order]
    new = np.ones(len(item), bool)
    new[1:] = (item[1:] != item[:-1]) | (document[1:] != document[:-1]) | (position[1:] > last[:-1] + 1)
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(item))[: len(begin)] - 1
    first_word = shard.first_word[document[begin]]
    matches = pa.StructArray.from_arrays(
        [pa.array([ids[i] for i in item[begin].tolist()], pa.string()), pa.array(position[begin] - first_word), pa.array(last[end] - first_word)], ["item_id", "first", "last"])
    documents = len(shard.first_word) - 1
    offsets = np.searchsorted(document[begin], np.arange(documents + 1))
    return pa.RecordBatch.from_arrays([
        pa.array(np.repeat(entry.column("shard").to_numpy(), documents)), pa.array(np.arange(documents), pa.int32()), entry.column("doc_ids").flatten(),
        pa.array(np.diff(shard.first_word)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matches),
    ], ["shard", "row", "doc_id", "n_words", "matches"])


def find_near(index: DataFrame, words: str, distance: int) -> DataFrame:
    """Documents in which all words of a short text stand within `distance` words of its rarest
    one: doc_id and the `position` of that word."""
    wanted = item_windows([words], 1 << 30).words

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = Shard(*(batch.column(c)[row].as_buffer() for c in _ARRAYS))
                position = shard.near(wanted, distance)
                document = shard.document(position)
                yield pa.RecordBatch.from_arrays([batch.column("doc_ids")[row].values.take(pa.array(document)), pa.array(position - shard.first_word[document])], ["doc_id", "position"])

    return index.mapInArrow(search, f"doc_id {index.schema['doc_ids'].dataType.elementType.simpleString()}, position long")


def contamination(matches: DataFrame) -> DataFrame:
    """Sums up the matches of `find_items` per document: doc_id, n_words, n_hit (words inside any
    match), n_items, items_sha256 (of the items' ids in text order, joined by commas) and
    whether the document is contaminated at all."""
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["first"].alias("first"), m["last"].alias("last"))))
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(-1).cast("long").alias("upto"))
    hit = F.aggregate(spans, start, lambda a, s: F.struct(
        (a["hit"] + F.greatest(s["last"] - F.greatest(s["first"] - 1, a["upto"]), F.lit(0))).alias("hit"), F.greatest(a["upto"], s["last"]).alias("upto")), lambda a: a["hit"])
    items = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    return matches.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("matches") > 0).alias("contaminated"))

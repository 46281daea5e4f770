"""Vectorised access to the text of Arrow batches: byte blocks, words and their hashes.

Texts are handled as UTF-8 bytes, whole and untruncated. A block holds complete documents
of a bounded total size (a single longer document makes its own block), so the memory of a
task depends on the block size and the longest text, not on the number of rows.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_SPACES = [0x20, *range(0x09, 0x0E)]
_UPPER = np.arange(0x41, 0x5B)
# Letters, digits and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
# Everything but the space and the ASCII line and tab characters.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[_SPACES] = False

# Texts are hashed as polynomials modulo this prime. Modulo a power of two, there are pairs of different
# texts that get equal hashes whatever the base.
_PRIME = (1 << 61) - 1
# Values hashed at once, so few that they stay in a processor's cache.
_CHUNK = 1 << 15
_BASE = 0x1E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 28, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[_UPPER] = _BYTE_VALUES[_UPPER + 32]
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _times_2_32(x: np.ndarray) -> np.ndarray:
    """x * 2^32, modulo the prime but for less than 2^35."""
    return (x >> np.uint64(29)) + ((x & np.uint64((1 << 29) - 1)) << np.uint64(32))


def _reduced(x: np.ndarray) -> np.ndarray:
    """Any 64-bit values modulo the prime, but for less than 8."""
    return (x & np.uint64(_PRIME)) + (x >> np.uint64(61))


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products modulo the prime of reduced values, from those of their upper and lower halves."""
    low = np.uint64((1 << 32) - 1)
    a1, a0, b1, b0 = a >> np.uint64(32), a & low, b >> np.uint64(32), b & low
    end = a0 * b0
    product = _reduced(((a1 * b1) << np.uint64(3)) + _times_2_32(a1 * b0 + a0 * b1) + _reduced(end))
    return product - (product >= np.uint64(_PRIME)) * np.uint64(_PRIME)


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first n powers of a number, modulo the prime."""
    powers, size = np.ones(n, np.uint64), 1
    while size < n:
        more = min(size, _CHUNK, n - size)
        powers[size : size + more] = _product(powers[:more], np.uint64(pow(base, size, _PRIME)))
        size += more
    return powers


def _grow_powers(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        n = max(n, BLOCK_BYTES + 1, 2 * len(_powers))
        _powers, _inverses = _powers_of(_BASE, n), _powers_of(pow(_BASE, -1, _PRIME), n)


@dataclass
class TextBlock:
    """Whole documents: `data` joins their bytes; document i spans offsets[i]:offsets[i + 1]."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, maximal runs of bytes of `kind` inside one document;
        and where each document's words begin, closed by their total number."""
        inside = kind[self.data]
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.offsets] = True
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | edge[1:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        first = np.flatnonzero(starts)
        return first, np.flatnonzero(ends) + 1, np.searchsorted(first, self.offsets)

    def prefix_hashes(self, fold_case: bool = False) -> np.ndarray:
        """Running sums from which `span_hashes` reads the hash of any span."""
        _grow_powers(len(self.data) + 1)
        table, low = _FOLDED_VALUES if fold_case else _BYTE_VALUES, np.uint64((1 << 32) - 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        for k in range(0, len(self.data), _CHUNK):
            values = table[self.data[k : k + _CHUNK]]
            powers = _powers[k : k + len(values)]
            terms = _times_2_32(values * (powers >> np.uint64(32))) + values * (powers & low)
            sums[k + 1 : k + 1 + len(values)] = _reduced(_times_2_32(np.cumsum(terms >> np.uint64(32))) + np.cumsum(terms & low) + sums[k])
        return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes give equal hashes wherever they stand."""
    hashes = np.empty(len(starts), np.uint64)
    for k in range(0, len(starts), _CHUNK):
        start, end = starts[k : k + _CHUNK], ends[k : k + _CHUNK]
        hashes[k : k + _CHUNK] = mix(_product(_reduced(sums[end] + np.uint64(2 * _PRIME) - sums[start]), _inverses[start]))
    return hashes


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n consecutive word hashes."""
    count = max(0, len(words) - n + 1)
    total = np.full(count, n, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + words[k : k + count]
    return mix(total)


def sequence_hash(words: np.ndarray) -> int:
    """Hash of one whole word sequence, equal to its `window_hashes` of that length."""
    return int(window_hashes(words, len(words))[0])


def windows_inside(first_word: np.ndarray, n: int, total: int) -> np.ndarray:
    """True for each run of n words that stays inside one document."""
    count = max(0, total - n + 1)
    inside = np.ones(count, bool)
    if count:
        document = np.repeat(np.arange(len(first_word) - 1), np.diff(first_word))
        inside = document[:count] == document[n - 1 :]
    return inside


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text begins; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def give_back_memory() -> None:
    """Returns freed memory to the system. Spark keeps Python workers for later tasks, and they would
    otherwise hold on to the most that any task has used."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cuts Arrow batches into blocks of whole documents."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = text_buffers(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1)
            yield TextBlock(batch.slice(start, stop - start), data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start])
            start = stop
    give_back_memory()

"""Token ids of whole texts, encoded once per distinct word in each Spark worker.

Byte-level BPE never merges across the start of a word, so a text's ids are those of its
pieces in turn. `PieceEncoder` cuts texts where a piece is sure to end, looks the pieces up
in a fixed-size cache and lets the `tokenizers` library encode only those it hasn't met.
Tokenizers of another make encode whole texts. Either way the ids are the library's own,
with special strings inside texts handled as its default, and no added tokens.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import pyarrow as pa

from tidepool.llm.text_blocks import TextBlock, span_hashes

CACHE_SLOTS = 1 << 20
STORED_IDS = 8 << 20

# A letter, for the ASCII and Latin-1 letters whose class is certain in UTF-8 bytes.
_LETTERS = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".,!;:?")] = True
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


def _byte_characters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones
    for themselves, the others in turn from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + n for n, b in enumerate(others)}


def piece_starts(block: TextBlock) -> np.ndarray:
    """Where each piece of a block begins: at a document's start, at ASCII space after a visible
    character, and at a stop after a letter. No pre-token crosses such a place."""
    data, offsets = block.data, block.offsets
    starts = np.zeros(len(data) + 1, bool)
    latin = np.zeros(len(data), bool)
    latin[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    starts[1:-1] = (_SPACE[data[1:]] & (_VISIBLE[data[:-1]] | latin[:-1])) | (_STOP[data[1:]] & (_ASCII_LETTER[data[:-1]] | latin[:-1]))
    starts[offsets] = True
    starts[-1] = False
    return np.flatnonzero(starts)


class PieceEncoder:
    """Encodes blocks of texts with a byte-level BPE tokenizer and a cache of bounded size."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.characters = _byte_characters()
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(CACHE_SLOTS, np.uint64)
        self.start = np.zeros(CACHE_SLOTS, np.int64)
        self.length = np.zeros(CACHE_SLOTS, np.int32)
        self.ids = np.zeros(STORED_IDS, np.uint32)
        self.used = 0

    def _encode(self, pieces: list[bytes]) -> list[list[int]]:
        simple = [bool(_LETTERS.fullmatch(p)) for p in pieces]
        rest = iter(self.tokenizer.encode_batch_fast([p.decode() for p, s in zip(pieces, simple) if not s], add_special_tokens=False))
        return [[t.id for t in self.model.tokenize(p.decode("latin-1").translate(self.characters))] if s else next(rest).ids for p, s in zip(pieces, simple)]

    def _pieces(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        starts = piece_starts(block)
        ends = np.append(starts[1:], len(block.data))
        return starts, ends, span_hashes(block.prefix_hashes(), starts, ends), np.searchsorted(starts, block.offsets)

    def _look_up(self, block: TextBlock, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece's ids lie in the store, and their number."""
        if self.used > STORED_IDS // 2:
            self._clear()
        slot = (hashes & np.uint64(CACHE_SLOTS - 1)).astype(np.int64)
        where, length = self.start[slot], self.length[slot]
        missing = np.flatnonzero(self.keys[slot] != hashes)
        if len(missing):
            new, first, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            text = block.data.tobytes()
            encoded = self._encode([text[starts[i] : ends[i]] for i in missing[first]])
            counts = np.fromiter(map(len, encoded), np.int32, len(encoded))
            ids = np.fromiter((i for e in encoded for i in e), np.uint32, int(counts.sum()))
            if self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids[: self.used], np.zeros(len(ids) + STORED_IDS, np.uint32)])
            self.ids[self.used : self.used + len(ids)] = ids
            at = self.used + np.cumsum(counts, dtype=np.int64) - counts
            self.used += len(ids)
            slot = (new & np.uint64(CACHE_SLOTS - 1)).astype(np.int64)
            slot, one = np.unique(slot, return_index=True)
            self.keys[slot], self.start[slot], self.length[slot] = new[one], at[one], counts[one]
            where[missing], length[missing] = at[back], counts[back]
        return where, length

    def count(self, block: TextBlock, frequent: FrequentPieces | None = None) -> np.ndarray:
        """Tokens of each document. Pieces in the table of frequent ones aren't looked up further."""
        starts, ends, hashes, first = self._pieces(block)
        length = frequent.lengths_of(hashes) if frequent else np.full(len(hashes), -1)
        rest = np.flatnonzero(length < 0)
        length[rest] = self._look_up(block, starts[rest], ends[rest], hashes[rest])[1]
        sums = np.zeros(len(length) + 1, np.int64)
        np.cumsum(length, out=sums[1:])
        return np.diff(sums[first])

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents in turn, and where each document's begin."""
        starts, ends, hashes, first = self._pieces(block)
        where, length = self._look_up(block, starts, ends, hashes)
        sums = np.zeros(len(length) + 1, np.int64)
        np.cumsum(length, out=sums[1:])
        ids = self.ids[np.repeat(where - sums[:-1], length) + np.arange(sums[-1])]
        return ids, sums[first]


class WholeTextEncoder:
    """Encodes whole texts, for tokenizers whose pieces depend on their surroundings."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if path.endswith(".model"):
            import sentencepiece

            processor = sentencepiece.SentencePieceProcessor(model_file=path)
            self._ids = lambda texts: processor.encode(texts, num_threads=1)
        else:
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._ids = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        text = block.data.tobytes()
        each = self._ids([text[a:b].decode() for a, b in zip(block.offsets[:-1], block.offsets[1:])])
        return np.fromiter((i for e in each for i in e), np.uint32), np.cumsum([0, *map(len, each)])

    def count(self, block: TextBlock, frequent: FrequentPieces | None = None) -> np.ndarray:
        return np.diff(self.encode(block)[1])


class FrequentPieces:
    """A compact hash table from the hashes of frequent pieces to their numbers of tokens."""

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray):
        slots = 1 << max(4, int(4 * max(1, len(hashes)) - 1).bit_length())
        self.keys, self.lengths = np.zeros(slots, np.uint64), np.full(slots, -1, np.int32)
        at = (hashes & np.uint64(slots - 1)).astype(np.int64)[::-1]  # of two in a slot, the first stays
        self.keys[at], self.lengths[at] = hashes[::-1], lengths[::-1]

    def lengths_of(self, hashes: np.ndarray) -> np.ndarray:
        """Tokens of each piece, or -1 if the table lacks it."""
        at = (hashes & np.uint64(len(self.keys) - 1)).astype(np.int64)
        return np.where(self.keys[at] == hashes, self.lengths[at], -1)


def splits_into_pieces(path: str) -> bool:
    """Whether a tokenizer file is plain byte-level BPE, which encodes pieces independently."""
    if path.endswith(".model"):
        return False
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    split, model = spec.get("pre_tokenizer") or {}, spec["model"]
    added = spec.get("added_tokens") or []
    return (
        spec.get("normalizer") is None and spec.get("truncation") is None and spec.get("padding") is None
        and split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
        and model.get("type") == "BPE" and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
        and not any(t.get("lstrip") or t.get("rstrip") or t.get("single_word") or re.search(r"[\s.,!;:?]", t["content"]) or re.fullmatch(" ?[^\\W\\d_]+", t["content"]) for t in added)
    )


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder | WholeTextEncoder:
    """The worker's encoder for a tokenizer file, kept with its cache from task to task."""
    return PieceEncoder(path) if splits_into_pieces(path) else WholeTextEncoder(path)


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def column_type(name: str, schema) -> str:
    """A column's type for the schema of an Arrow function."""
    return f"`{name}` {schema[name].dataType.simpleString()}"

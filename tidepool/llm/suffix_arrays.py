"""Suffix arrays by induced sorting, and which suffixes share a long prefix.

The text is sorted in the steps of SA-IS, each as a few array operations:

1. Every suffix is classified as smaller (S) or larger (L) than the next one.
2. The leftmost S suffixes of each run are few. The substrings between them are sorted and
   named; the string of these names is sorted in turn, by doubling the number of names that
   are compared.
3. All other suffixes are induced from these in two linear scans over the buckets of first
   characters, L suffixes from the left and S suffixes from the right.

Suffixes that are equal in their first `depth` bytes may stand in any order.
"""

from __future__ import annotations

import numpy as np

_CODES = 7  # codes of 9 bits in a 64-bit key


def _refine(names: np.ndarray, rows: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Sorts rows with equal names by a further key (under 2 ** 63), and returns those that are still
    equal to another. A row's name is the number of rows before the first that is equal to it."""
    order = np.lexsort((key, names[rows])) if key.max(initial=0) >> 31 else np.argsort((names[rows] << 31) | key)
    rows, key, old = rows[order], key[order], names[rows[order]]
    place = np.arange(len(rows))
    new_name = np.append(True, old[1:] != old[:-1])[: len(rows)]
    new = new_name | np.append(True, key[1:] != key[:-1])[: len(rows)]
    names[rows] = old + np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(new_name, place, 0))
    return rows[~new | ~np.append(new[1:], True)[: len(rows)]]


def _sort_leftmost(s: np.ndarray, smaller: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """The leftmost S suffixes, which begin `at`, in order."""
    code = (s.astype(np.int16) << 1) | smaller
    length = np.append(np.diff(at) + 1, 1)
    names, open_, done = np.zeros(len(at), np.int64), np.arange(len(at)), 0
    longer = open_
    while len(longer) and done < depth:
        key, left = np.zeros(len(longer), np.int64), length[longer] - done
        for k in range(_CODES):
            key = (key << 9) | np.where(k < left, code[np.minimum(at[longer] + done + k, len(s) - 1)], 0)
        done += _CODES
        open_ = _refine(names, longer, key)
        longer = open_[length[open_] > done]
    open_ = np.flatnonzero(np.bincount(names, minlength=len(at))[names] > 1)
    step = 1
    while len(open_) and 2 * step <= depth:  # a name covers two bytes or more of its own
        after = open_ + step
        open_ = _refine(names, open_, np.where(after < len(at), names[np.minimum(after, len(at) - 1)] + 1, 0))
        step *= 2
    return at[np.argsort(names, kind="stable")]


class _Buckets:
    """Suffixes waiting for the bucket of their first character, in the order they were found."""

    def __init__(self, s: np.ndarray, wanted: np.ndarray):
        self.s, self.wanted = s, wanted
        self.waiting: list[list[np.ndarray]] = [[] for _ in range(257)]

    def take(self, character: int) -> np.ndarray:
        parts = self.waiting[character]
        return np.concatenate(parts) if parts else np.zeros(0, np.int32)

    def induce(self, suffixes: np.ndarray, character: int) -> np.ndarray:
        """Queues the wanted suffixes one place before these, and returns those for the current bucket."""
        before = suffixes[suffixes > 0] - 1
        before = before[self.wanted[before]]
        first = self.s[before]
        own = first == character
        rest, first = before[~own], first[~own]
        order = np.argsort(first, kind="stable")
        rest, first = rest[order], first[order]
        cuts = np.flatnonzero(np.append(True, first[1:] != first[:-1])[: len(first)])
        for c, part in zip(first[cuts].tolist(), np.split(rest, cuts[1:]) if len(cuts) else ()):
            self.waiting[c].append(part)
        return before[own]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The starts of all suffixes of a byte string in order of their first `depth` bytes."""
    n = len(text)
    s = np.zeros(n + 1, np.uint16)
    s[:n] = text.astype(np.uint16) + 1  # and a least character to end with
    change = np.flatnonzero(s[1:] != s[:-1])
    smaller = np.append(np.repeat(s[change] < s[change + 1], np.diff(change, prepend=-1)), True)
    leftmost = np.append(False, smaller[1:] & ~smaller[:-1])
    sorted_leftmost = _sort_leftmost(s, smaller, np.flatnonzero(leftmost).astype(np.int32), depth)
    seeds = np.split(sorted_leftmost, np.searchsorted(s[sorted_leftmost], np.arange(1, 257)))

    def fill(queue: _Buckets, character: int) -> np.ndarray:
        parts = [queue.take(character)]
        while len(parts[-1]):
            parts.append(queue.induce(parts[-1], character))
        return np.concatenate(parts)

    larger, queue = [], _Buckets(s, ~smaller)
    for character in range(257):
        larger.append(fill(queue, character))
        queue.induce(seeds[character], character)
    out, queue = [], _Buckets(s, smaller)
    for character in range(256, 0, -1):
        out.append(fill(queue, character))
        out.append(larger[character][::-1])
        queue.induce(out[-1], character)
    return np.concatenate(out)[::-1]


def equal_to_previous(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Which of these sorted suffixes, all at least `depth` long, have a common prefix of `depth`
    bytes with the one before. Prefixes are compared in text order, eight bytes at a time."""
    words = np.ndarray((max(len(text) - 7, 0),), "<u8", np.ascontiguousarray(text), strides=(1,))
    equal = np.zeros(len(suffixes), bool)
    rows = np.argsort(suffixes[1:]) + 1
    here, before = suffixes[rows], suffixes[rows - 1]
    for at in [*range(0, depth - 7, 8), depth - 8]:
        same = words[here + at] == words[before + at]
        rows, here, before = rows[same], here[same], before[same]
    equal[rows] = True
    return equal

"""Similarity sketches of sets: bins filled in rounds, so that none stays empty."""

from __future__ import annotations

import numpy as np

from tidepool.llm.text_blocks import mix

_STEP = 0xD6E8FEB86659FD93


def fast_sketches(items: np.ndarray, first: np.ndarray, bins: int) -> np.ndarray:
    """Sketches of many sets of 64-bit hashes, as a matrix of `bins` values a set.

    Set i is items[first[i]:first[i + 1]]. In each of the first `bins` rounds every item falls
    into one bin chosen by its hash; in each of the next `bins` rounds all items fall into that
    round's own bin, which fills every bin of a set with items for certain. A bin keeps its
    smallest value, earlier rounds before later ones, and a set is done once its bins are full.
    Two sets agree in a bin with a probability equal to their similarity, and as one round spreads
    all items over the bins, the share of equal bins is at least as concentrated around it as
    with independent permutations."""
    sets = len(first) - 1
    out = np.full((sets, bins), np.iinfo(np.uint64).max)
    flat = out.reshape(-1)
    size = np.diff(first)
    active = np.flatnonzero(size)
    for turn in range(2 * bins):
        if not len(active):
            break
        count = size[active]
        owner = np.repeat(active, count)
        own = items[np.repeat(first[active] - (np.cumsum(count) - count), count) + np.arange(len(owner))]
        value = mix(own + np.uint64((turn + 1) * _STEP % (1 << 64)))
        place = (value % np.uint64(bins)).astype(np.int64) if turn < bins else np.full(len(own), turn - bins)
        np.minimum.at(flat, owner * bins + place, (np.uint64(turn) << np.uint64(48)) | (value >> np.uint64(16)))
        active = active[(out[active] == np.iinfo(np.uint64).max).any(axis=1)]
    return out

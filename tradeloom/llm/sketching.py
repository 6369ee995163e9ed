"""Shingling and similarity sketches, based on Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017).

A sketch has ``t`` bins. Each of the first ``t`` passes hashes every element into a random bin, and each of the next
``t`` into one fixed bin. A bin keeps the minimum value from the earliest pass that reached it. Every bin is
therefore filled, a large set needs only one pass, and the fraction of matching bins between two sketches is as
tightly concentrated around the sets' Jaccard similarity as with ``t`` independent MinHash functions.
"""

from __future__ import annotations

import math
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tradeloom.llm.batches import DictionaryEncodedWords

NUM_BINS = 192

_MISS_PROBABILITY = 1e-6
_VALUE_BITS = 48
_EMPTY_BIN = np.iinfo(np.uint64).max
_HASHES_PER_STEP = 1 << 16
_COLUMNS_PER_STEP = 4096
# SplitMix64 generator constants.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles.

    A text with fewer than ``shingle_size`` words is hashed as a single shingle. Words are split on ASCII whitespace,
    and only ASCII letters are lowercased.
    """
    words = DictionaryEncodedWords.split(pc.ascii_lower(texts))
    distinct_words = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
        words.codes
    ]
    shingles = _shingle_hashes(word_hashes, shingle_size)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < shingle_size:
            sets.append(_shingle_hashes(word_hashes[start:end], end - start))
        else:
            sorted_shingles = np.sort(shingles[start : end - shingle_size + 1])
            sets.append(
                sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            )
    return sets


def compute_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Return one sketch of ``NUM_BINS`` bytes per set, keeping the low byte of each bin's value."""
    bins = np.full((len(sets), NUM_BINS), _EMPTY_BIN)
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    passes_done = 0
    while len(elements):
        # Extra passes don't change a full sketch, so batch many passes together when few elements remain.
        num_passes = min(
            max(_HASHES_PER_STEP // len(elements), 1), 2 * NUM_BINS - passes_done
        )
        passes = np.arange(passes_done, passes_done + num_passes, dtype=np.uint64)[
            :, None
        ]
        hashes = _mix(elements + (passes + 1) * _GOLDEN)
        bin_ids = np.where(
            passes < NUM_BINS,
            (hashes >> _VALUE_BITS) * NUM_BINS >> (64 - _VALUE_BITS),
            passes - NUM_BINS,
        )
        values = (passes << _VALUE_BITS) | (hashes & (2**_VALUE_BITS - 1))
        np.minimum.at(
            bins.ravel(),
            (set_ids * NUM_BINS + bin_ids.view(np.int64)).ravel(),
            values.ravel(),
        )
        has_empty_bins = (bins == _EMPTY_BIN).any(axis=1)[set_ids]
        elements = elements[has_empty_bins]
        set_ids = set_ids[has_empty_bins]
        passes_done = passes_done + num_passes
    return bins.astype(np.uint8)


def band_width(threshold: float) -> int:
    """Return the largest LSH band width, in bins, that misses a pair at ``threshold`` with probability <= 1e-6."""
    miss_probs = {
        width: (1 - threshold**width) ** (NUM_BINS // width)
        for width in range(1, NUM_BINS + 1)
    }
    return max(
        (
            width
            for width, miss_prob in miss_probs.items()
            if miss_prob <= _MISS_PROBABILITY
        ),
        default=1,
    )


def min_matching_bins(threshold: float) -> int:
    """Return the matching-bin cutoff that a pair at ``threshold`` falls below with probability <= 1e-6."""
    pmf = (
        math.comb(NUM_BINS, k) * threshold**k * (1 - threshold) ** (NUM_BINS - k)
        for k in range(NUM_BINS + 1)
    )
    return sum(
        cumulative_prob <= _MISS_PROBABILITY for cumulative_prob in accumulate(pmf)
    )


def count_matching_bins(sketches: np.ndarray) -> np.ndarray:
    """Count the matching bins for every pair of sketches."""
    return np.stack(
        [(sketches == sketch).sum(axis=1, dtype=np.uint8) for sketch in sketches]
    )


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying membership matrices. Only off-diagonal entries are valid."""
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    order = np.argsort(elements)
    is_duplicate = np.diff(elements[order]) == 0
    is_shared = np.append(is_duplicate, False) | np.append(False, is_duplicate)
    columns = np.cumsum(np.append(True, ~is_duplicate)[is_shared]) - 1
    set_ids = set_ids[order][is_shared]
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    chunk_starts = np.flatnonzero(np.diff(columns // _COLUMNS_PER_STEP, prepend=-1))
    for start, end in pairwise([*chunk_starts, len(columns)]):
        membership = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        membership[set_ids[start:end], columns[start:end] - columns[start]] = 1
        sizes += (membership @ membership.T).astype(np.int64)
    return sizes


def _shingle_hashes(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    num_shingles = max(len(word_hashes) - shingle_size + 1, 0) if shingle_size else 0
    shingles = np.zeros(num_shingles, np.uint64)
    for offset in range(shingle_size):
        shingles = _mix(shingles + word_hashes[offset : offset + num_shingles])
    return shingles


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to ``values`` in place."""
    values ^= values >> 30
    values *= _FIRST_MIXER
    values ^= values >> 27
    values *= _SECOND_MIXER
    values ^= values >> 31
    return values

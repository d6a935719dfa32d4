"""Compute shingle sets, similarity sketches and exact intersection sizes for a batch of texts."""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadledger.llm import spans
from roadledger.llm.arrays import (
    sizes_to_bounds,
    changes,
    mix64,
    owners,
    concat_ranges,
    ranks,
    segment_sums,
)

_EMPTY_BIN = np.iinfo(np.uint64).max
_ROUND_BITS = np.uint64(16)
_CELLS_PER_MATMUL = 1 << 20


class ShingleSets(NamedTuple):
    """One shingle set per text: set ``i`` is ``elements[bounds[i]:bounds[i + 1]]``, in ascending order."""

    elements: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


class Banding(NamedTuple):
    """LSH banding parameters.

    Two sets are a candidate pair if their sketches match on all ``rows`` coordinates in any of the ``bands`` bands.
    """

    bands: int
    rows: int

    @classmethod
    def for_similarity(cls, similarity: float, false_negative_rate: float) -> "Banding":
        """Choose LSH parameters for a similarity threshold.

        Targets a 30% per-band collision probability at the threshold, with enough bands to meet ``false_negative_rate``.
        """
        if similarity == 1:
            return cls(1, 8)
        rows = min(max(int(math.log(0.3, similarity)), 1), 8)
        return cls(math.ceil(math.log(false_negative_rate, 1 - similarity**rows)), rows)


def _shingle_columns(
    words: spans.Spans, values: np.ndarray, width: int
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return one array of word values per position within a shingle, and the bounds of each text's shingles.

    A non-empty text with fewer than ``width`` words yields a single zero-padded shingle.
    """
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    starts = concat_ranges(words.bounds[:-1], counts)
    text_ends = np.repeat(words.bounds[1:], counts)
    columns = (
        values.take(starts + offset, mode="clip") * (starts + offset < text_ends)
        for offset in range(width)
    )
    return columns, sizes_to_bounds(counts)


def _deduplicate_shingles(shingles: np.ndarray, bounds: np.ndarray) -> ShingleSets:
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first = changes(shingles) | changes(owners(bounds))
    return ShingleSets(
        shingles[is_first], sizes_to_bounds(segment_sums(is_first, bounds))
    )


def hashed_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the word shingles of ASCII-lowercased texts as 64-bit hashes that are stable across batches."""
    words = spans.words(pc.ascii_lower(texts))
    columns, bounds = _shingle_columns(words, words.hashes(), width)
    shingles = next(columns)
    for column in columns:
        shingles = mix64(shingles) + column
    return _deduplicate_shingles(shingles, bounds)


def exact_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the same shingles as ``hashed_shingle_sets``, as small collision-free ids valid only within this batch."""
    words = spans.words(pc.ascii_lower(texts))
    columns, bounds = _shingle_columns(words, words.codes() + 1, width)
    shingles = next(columns)
    for column in columns:
        shingles = ranks(shingles * (len(words) + 1) + column)
    return _deduplicate_shingles(shingles, bounds)


def intersection_sizes(sets: ShingleSets) -> np.ndarray:
    """Return pairwise intersection sizes for a small batch of ``exact_shingle_sets``, with set sizes on the diagonal."""
    n_sets = len(sets.sizes)
    is_shared = np.bincount(sets.elements)[sets.elements] > 1
    rows = owners(sets.bounds)[is_shared]
    columns = ranks(sets.elements[is_shared])
    result = np.zeros((n_sets, n_sets), np.int64)
    n_columns = columns.max(initial=-1) + 1
    block_size = max(_CELLS_PER_MATMUL // n_sets, 1)
    for block_start in range(0, n_columns, block_size):
        in_block = (columns >= block_start) & (columns < block_start + block_size)
        incidence = np.zeros(
            (n_sets, min(block_size, n_columns - block_start)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - block_start] = 1
        result += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(result, sets.sizes)
    return result


def fast_sketches(sets: ShingleSets, size: int) -> np.ndarray:
    """Compute a similarity sketch of ``size`` coordinates for each set.

    Implements Dahlgaard, Knudsen and Thorup, "Fast similarity sketching", FOCS 2017.

    In each of the first ``size`` rounds every element is hashed into a bin, and each bin keeps the minimum value
    from the earliest round that hits it. Each later round assigns all elements to one dedicated bin, which guarantees
    that every bin is filled. A set is done once its sketch is full, after ``O(n + size * log(size))`` hashes. The
    fraction of matching coordinates is an unbiased estimate of the Jaccard similarity and satisfies Chernoff bounds.
    """
    sketches = np.full((len(sets.sizes), size), _EMPTY_BIN, np.uint64)
    elements = sets.elements
    set_ids = owners(sets.bounds)
    next_round = 0
    while elements.size:
        rounds = np.arange(next_round, min(next_round + 1 + next_round // 4, 2 * size))
        hashes = mix64(elements[:, None] ^ mix64(rounds))
        bins = (
            (hashes & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)
        ).view(np.int64)
        bins[:, rounds >= size] = rounds[rounds >= size] - size
        values = (
            rounds.astype(np.uint64) << (np.uint64(64) - _ROUND_BITS)
            | hashes >> _ROUND_BITS
        )
        np.minimum.at(
            sketches.ravel(), (set_ids[:, None] * size + bins).ravel(), values.ravel()
        )
        has_empty_bins = (sketches.max(axis=1) == _EMPTY_BIN)[set_ids]
        elements = elements[has_empty_bins]
        set_ids = set_ids[has_empty_bins]
        next_round = next_round + len(rounds)
    return sketches


def band_keys(sets: ShingleSets, banding: Banding) -> np.ndarray:
    """Return a 64-bit LSH bucket key for each set and band."""
    sketches = fast_sketches(sets, banding.bands * banding.rows).reshape(
        -1, banding.rows, banding.bands
    )
    keys = np.arange(banding.bands, dtype=np.uint64)
    for row in range(banding.rows):
        keys = mix64(keys) + sketches[:, row]
    return keys.view(np.int64)

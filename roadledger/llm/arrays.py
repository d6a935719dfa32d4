"""Vectorized NumPy utilities: hashing, ragged array operations and a hash table.

A ragged array is stored as a flat array plus ``bounds``: segment ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes, in about ``log2(width)`` passes."""
    if width == 1:
        return hashes
    half = width // 2
    half_hashes = rolling_hashes(hashes, width - half)
    return mix64(half_hashes[:-half]) + half_hashes[half:]


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    if width == 1:
        return values
    half = width // 2
    half_mins = rolling_min(values, width - half)
    return np.minimum(half_mins[:-half], half_mins[half:])


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to segment bounds."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment. Empty segments sum to 0."""
    totals = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    totals[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=dtype)
    return totals


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first value and for each value that differs from the previous one."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value, in ascending order."""
    return np.unique(values, return_inverse=True)[1]


class HashTable:
    """A linear-probing map from 64-bit hashes to small non-negative integers, using 12 bytes per slot."""

    ABSENT = -1

    def __init__(self) -> None:
        self.size = 0
        self._allocate(1024)

    def _allocate(self, capacity: int) -> None:
        self._mask = capacity - 1
        self._keys = np.zeros(capacity, np.uint64)
        self._values = np.full(capacity, self.ABSENT, np.int32)

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashTable":
        table = cls()
        table.add(keys, values)
        return table

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``ABSENT`` if the key is missing."""
        slots = keys.view(np.int64) & self._mask
        result = self._values[slots]
        probing = np.flatnonzero((self._keys[slots] != keys) & (result != self.ABSENT))
        while probing.size:
            slots[probing] = next_slots = (slots[probing] + 1) & self._mask
            result[probing] = values = self._values[next_slots]
            probing = probing[
                (self._keys[next_slots] != keys[probing]) & (values != self.ABSENT)
            ]
        return result

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert keys, resizing to keep the load factor at most 0.5. Keys must be distinct and not already present."""
        self.size += len(keys)
        if 2 * self.size > len(self._keys):
            used = self._values != self.ABSENT
            keys = np.concatenate([self._keys[used], keys])
            values = np.concatenate([self._values[used], values])
            self._allocate(1 << (2 * self.size - 1).bit_length())
        slots = keys.view(np.int64) & self._mask
        while keys.size:
            free = self._values[slots] == self.ABSENT
            self._keys[slots[free]] = keys[free]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) & self._mask

"""Find word sequences within a small edit distance using CGK embedding, bit-sampling LSH and exact verification.

The embedding is from Chakraborty, Goldenberg and Koucký (STOC 2016). A random walk emits the word at its
pointer, then advances or stays based on a random bit derived from the step and the word. Two walks misaligned by
an edit quickly resynchronize, so a small edit distance becomes a small Hamming distance, which can be detected
by sampling a few coordinates (Zhang and Zhang, KDD 2017).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from roadledger.llm.arrays import (
    HashTable,
    sizes_to_bounds,
    changes,
    mix64,
    concat_ranges,
    rolling_hashes,
)

_COORDINATES_PER_KEY = 3
_KEYS_PER_WALK = 8
_MAX_WALKS = 16
_MOST_WALKS = 1024
_TRIAL_PASSAGES = 512
_CELLS_PER_EMBEDDING = 1 << 19
# Passages in a length bucket share one window size, and their lengths differ by less than this factor.
_SIZE_RATIO = 1.25


class Match(NamedTuple):
    """A match of ``passage`` in text ``row`` at edit ``distance``. ``start`` and ``end`` index the batch's words."""

    row: int
    passage: int
    start: int
    end: int
    distance: int


def cgk_embeddings(windows: np.ndarray, walks: np.ndarray) -> np.ndarray:
    """Embed rows of word hashes into an array indexed by ``[step, walk, window]``. Walks past the end emit 0."""
    num_windows, width = windows.shape
    num_steps = 2 * width
    padded = np.pad(windows, ((0, 0), (0, width))).ravel()
    multipliers = mix64(
        walks[:, None, None] * num_steps + np.arange(num_steps)[:, None]
    ) | np.uint64(1)
    pointers = np.tile(np.arange(num_windows) * num_steps, (len(walks), 1))
    embeddings = np.empty((num_steps, len(walks), num_windows), np.uint64)
    for step in range(num_steps):
        padded.take(pointers, out=embeddings[step], mode="clip")
        pointers += (embeddings[step] * multipliers[:, step]).view(np.int64) < 0
    return embeddings


def compute_lsh_keys(windows: np.ndarray, walks: np.ndarray) -> np.ndarray:
    """Compute each window's LSH keys, one per walk and coordinate sample."""
    table_ids = (walks[:, None] * _KEYS_PER_WALK + np.arange(_KEYS_PER_WALK)).ravel()
    walk_indices = np.repeat(np.arange(len(walks)), _KEYS_PER_WALK)
    chunk_size = max(_CELLS_PER_EMBEDDING // (2 * windows.shape[1] * len(walks)), 1)
    keys = np.empty((len(windows), len(table_ids)), np.uint64)
    for offset in range(0, len(windows), chunk_size):
        embeddings = cgk_embeddings(windows[offset : offset + chunk_size], walks)
        seeds = mix64(table_ids)
        sampled = seeds[:, None]
        for _ in range(_COORDINATES_PER_KEY):
            seeds = mix64(seeds)
            sampled = (
                sampled
                + embeddings[seeds % len(embeddings), walk_indices]
                * (seeds | np.uint64(1))[:, None]
            )
        keys[offset : offset + chunk_size] = mix64(sampled).T
    return keys


def estimate_num_walks(width: int, length: int, num_edits: int, recall: float) -> int:
    """Estimate the walks needed to reach ``recall`` on passages of ``length`` words with ``num_edits`` random edits."""
    rng = np.random.default_rng(width)
    originals = mix64(np.arange(_TRIAL_PASSAGES * (length + num_edits))).reshape(
        _TRIAL_PASSAGES, -1
    )
    edited = np.empty((_TRIAL_PASSAGES, width), np.uint64)
    for trial, original in enumerate(originals.tolist()):
        for position in sorted(
            rng.choice(length, num_edits, replace=False), reverse=True
        ):
            removed, added = ((1, 1), (1, 0), (0, 1))[rng.integers(3)]
            original[position : position + removed] = rng.integers(
                1 << 63, size=added
            ).tolist()
        edited[trial] = original[:width]

    missed = np.arange(_TRIAL_PASSAGES)
    for first_walk in range(0, _MOST_WALKS, _MAX_WALKS):
        walks = np.arange(first_walk, first_walk + _MAX_WALKS)
        missed = missed[
            (
                compute_lsh_keys(originals[missed, :width], walks)
                != compute_lsh_keys(edited[missed], walks)
            ).all(1)
        ]
        if len(missed) <= (1 - recall) * _TRIAL_PASSAGES:
            return first_walk + _MAX_WALKS
    raise ValueError(
        f"a recall of {recall} is out of reach with {num_edits} edits in {length} words"
    )


def find_best_match_end(passage: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from the passage to any span of the text, and the end of the first such span.

    Uses the bit-vector algorithm of Myers (JACM 1999), with one bit per passage word. ``vp``/``vn`` and ``hp``/``hn``
    mark the positive/negative vertical and horizontal deltas, and ``d0`` marks the zero diagonal deltas.
    """
    position_masks = defaultdict(int)
    for position, word in enumerate(passage):
        position_masks[word] |= 1 << position
    full_mask = (1 << len(passage)) - 1
    high_bit = 1 << (len(passage) - 1)
    vp, vn, distance = full_mask, 0, len(passage)
    best = distance, 0
    for end, word in enumerate(text, 1):
        xv = position_masks.get(word, 0) | vn
        d0 = (((xv & vp) + vp) ^ vp) | xv
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = d0 & hp << 1 & full_mask
        if distance < best[0]:
            best = distance, end
    return best


class _LengthBucketIndex:
    """An LSH index over passages of similar length, used to find windows that share a key with a passage."""

    def __init__(
        self,
        passage_ids: np.ndarray,
        passages: list[np.ndarray],
        max_edits: np.ndarray,
        recall: float,
    ):
        lengths = np.array([len(passage) for passage in passages])
        self.width = int(lengths.min())
        self.reach = int((lengths + max_edits).max())
        self.walks = np.arange(
            estimate_num_walks(
                self.width, int(lengths.max()), int(max_edits.max()), recall
            )
        )
        # An edit changes at most three word trigrams, so a match retains at least this many (Ukkonen, TCS 1992).
        self.least_triples = int((lengths - 2 - 3 * max_edits).min())

        keys = compute_lsh_keys(
            np.array([passage[: self.width] for passage in passages]), self.walks
        )
        order = np.argsort(keys, axis=None)
        bucket_starts = np.flatnonzero(changes(keys.ravel()[order]))
        self._buckets = HashTable.of(
            keys.ravel()[order[bucket_starts]], np.arange(len(bucket_starts))
        )
        self._bounds = np.append(bucket_starts, keys.size).astype(np.int32)
        self._passages = passage_ids[order // keys.shape[1]].astype(np.int32)

    def possible_starts(
        self, trigram_positions: np.ndarray, word_count: int
    ) -> np.ndarray:
        """Return candidate window starts, pruning those that contain too few of this bucket's trigrams to match."""
        if self.least_triples < 1:
            return np.arange(word_count)
        last_positions = trigram_positions[self.least_triples - 1 :]
        ends = trigram_positions[: len(last_positions)] + 1
        starts = np.maximum(last_positions + 3 - self.reach, np.append(0, ends)[:-1])
        return concat_ranges(starts, np.maximum(ends - starts, 0))

    def collisions(self, words: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the passage-window pairs that share an LSH key, encoded as ``passage_id * len(words) + start``."""
        chunk_size = max(_CELLS_PER_EMBEDDING // (_KEYS_PER_WALK * len(self.walks)), 1)
        for offset in range(0, len(starts), chunk_size):
            chunk_starts = starts[offset : offset + chunk_size]
            keys = compute_lsh_keys(
                words.take(chunk_starts[:, None] + np.arange(self.width), mode="clip"),
                self.walks,
            )
            buckets = self._buckets.get(keys.ravel())
            hits = np.flatnonzero(buckets != HashTable.ABSENT)
            sizes = self._bounds[buckets[hits] + 1] - self._bounds[buckets[hits]]
            passage_ids = self._passages[
                concat_ranges(self._bounds[buckets[hits]], sizes)
            ].astype(np.int64)
            yield np.unique(
                passage_ids * len(words)
                + np.repeat(chunk_starts[hits // keys.shape[1]], sizes)
            )


class PassageIndex:
    """A fuzzy search index over passages of word hashes, allowing edits to ``max_edit_ratio`` of their words."""

    def __init__(
        self, passages: list[np.ndarray], max_edit_ratio: float, recall: float
    ):
        lengths = np.array([len(passage) for passage in passages], np.int64)
        self._words = np.concatenate([np.zeros(0, np.uint64), *passages])
        self._bounds = sizes_to_bounds(lengths)
        self._edits = np.floor(lengths * max_edit_ratio + 1e-9).astype(np.int64)
        self._classes = []
        # Bitmasks indexed by word trigram hash, with a bit set for each length bucket that contains the trigram.
        self._triples = np.zeros(1 << (16 * len(self._words)).bit_length(), np.uint32)
        length_buckets = np.floor(np.log(lengths) / np.log(_SIZE_RATIO))
        for bit, bucket in enumerate(np.unique(length_buckets)):
            passage_ids = np.flatnonzero(length_buckets == bucket)
            bucket_passages = [passages[passage_id] for passage_id in passage_ids]
            self._classes.append(
                _LengthBucketIndex(
                    passage_ids, bucket_passages, self._edits[passage_ids], recall
                )
            )
            for passage in bucket_passages:
                self._triples[self._triple_slots(passage)] |= np.uint32(1 << bit)

    def _triple_slots(self, words: np.ndarray) -> np.ndarray:
        return rolling_hashes(words, 3).view(np.int64) & (len(self._triples) - 1)

    def search(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[Match]:
        """Yield the closest match in each text region that has LSH collisions with a passage."""
        bucket_masks = self._triples[self._triple_slots(words)]
        trigram_hits = np.flatnonzero(bucket_masks)
        collisions = [np.zeros(0, np.int64)]
        for bit, bucket in enumerate(self._classes):
            starts = bucket.possible_starts(
                trigram_hits[bucket_masks[trigram_hits] & (1 << bit) > 0], len(words)
            )
            collisions.extend(bucket.collisions(words, starts))
        passage_ids, starts = np.divmod(
            np.sort(np.concatenate(collisions)), max(len(words), 1)
        )
        lengths = np.diff(self._bounds)[passage_ids]
        region_starts = np.flatnonzero(
            changes(passage_ids) | (np.diff(starts, prepend=0) > lengths)
        )
        for first, end in pairwise([*region_starts.tolist(), len(starts)]):
            low = max(starts[first] - lengths[first], 0)
            high = min(starts[end - 1] + 2 * lengths[first], len(words))
            for row in range(
                np.searchsorted(bounds, low, side="right") - 1,
                np.searchsorted(bounds, high),
            ):
                yield from self._verify(
                    words,
                    row,
                    passage_ids[first],
                    max(low, bounds[row]),
                    min(high, bounds[row + 1]),
                )

    def _verify(
        self, words: np.ndarray, row: int, passage_id: int, low: int, high: int
    ) -> Iterator[Match]:
        passage = self._words[
            self._bounds[passage_id] : self._bounds[passage_id + 1]
        ].tolist()
        text = words[low:high].tolist()
        # Each passage word missing from the text requires at least one edit.
        if len(set(passage).difference(text)) > self._edits[passage_id]:
            return
        distance, end = find_best_match_end(passage, text)
        if distance <= self._edits[passage_id]:
            _, length = find_best_match_end(passage[::-1], text[:end][::-1])
            yield Match(
                row, int(passage_id), int(low + end - length), int(low + end), distance
            )

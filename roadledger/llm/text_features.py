"""Batch text statistics and feature extraction for the quality rules and the quality model."""

from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadledger.llm import spans
from roadledger.llm.arrays import (
    HashTable,
    sizes_to_bounds,
    changes,
    mix64,
    owners,
    concat_ranges,
    ranks,
    segment_sums,
    rolling_hashes,
)

# Word unigrams, word bigrams and character trigrams each have their own range of feature slots.
_WORD_BITS, _PAIR_BITS, _TRIPLE_BITS = 17, 16, 16
WORD_SLOTS = 1 << _WORD_BITS
FEATURE_SLOTS = WORD_SLOTS + (1 << _PAIR_BITS) + (1 << _TRIPLE_BITS)

# Lengths of the word prefixes used as stems to match inflected forms.
_STEM_BYTES = range(4, 9)
_SYMBOL_TABLE = bytes(chr(code) in "#*$%&|<>" for code in range(256))


class SparseRows(NamedTuple):
    """CSR matrix: text ``i`` has the ``slots`` and ``values`` in ``bounds[i]:bounds[i + 1]``, sorted by slot."""

    slots: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count the words, word characters, symbols, duplicate lines and words in repeated trigrams in each text."""
    words = spans.words(texts)
    data, byte_bounds = spans.to_utf8_buffer(texts, "\n")
    is_char_start = data & 0xC0 != 0x80
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(is_char_start & ~spans.is_space(data), byte_bounds),
        "n_symbols": segment_sums(
            np.frombuffer(data.tobytes().translate(_SYMBOL_TABLE), bool), byte_bounds
        ),
        "n_dup_lines": _count_duplicate_lines(spans.lines(texts), words),
        "n_repeat_words": _count_repeated_trigram_words(words),
    }


def _count_duplicate_lines(lines: spans.Spans, words: spans.Spans) -> np.ndarray:
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    lines = lines.take(np.flatnonzero(has_word))
    return segment_sums(
        ~changes(np.sort(owners(lines.bounds) * len(lines) + lines.codes())),
        lines.bounds,
    )


def _count_repeated_trigram_words(words: spans.Spans) -> np.ndarray:
    starts = concat_ranges(words.bounds[:-1], np.maximum(words.counts - 2, 0))
    trigram_ids = ranks(
        rolling_hashes(words.hashes() + owners(words.bounds).view(np.uint64), 3)[starts]
    )
    in_repeated_trigram = np.zeros(len(words), bool)
    in_repeated_trigram[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return segment_sums(in_repeated_trigram, words.bounds)


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of every word and word stem, ignoring case and punctuation."""
    words = spans.split_alphanumeric_words(pc.ascii_lower(texts))
    rows = [owners(words.bounds)]
    hashes = [words.hashes()]
    for stem_length in _STEM_BYTES:
        words = words.take(np.flatnonzero(words.ends - words.starts >= stem_length))
        rows.append(owners(words.bounds))
        hashes.append(~replace(words, ends=words.starts + stem_length).hashes())
    return np.concatenate(rows), np.concatenate(hashes)


def listed_terms(texts: pa.Array, slots_by_hash: HashTable) -> list[SparseRows]:
    """Encode each text as an L2-normalized binary vector of the terms in ``slots_by_hash``, ignoring all others.

    Terms are matched on their full 64-bit hashes, since a long text would cause collisions in any range of slots.
    """
    rows, hashes = hashed_terms(texts)
    slots = slots_by_hash.get(hashes)
    in_vocabulary = slots != HashTable.ABSENT
    rows, slots = np.divmod(
        np.unique(rows[in_vocabulary] * FEATURE_SLOTS + slots[in_vocabulary]),
        FEATURE_SLOTS,
    )
    sizes = np.bincount(rows, minlength=len(texts))
    return [SparseRows(slots, 1 / np.sqrt(sizes[rows]), sizes_to_bounds(sizes))]


def hashed_ngrams(texts: pa.Array) -> list[SparseRows]:
    """Return square-root term frequencies of each text's hashed words, word bigrams and character trigrams.

    Words are lowercased and stripped of punctuation. Trigrams use the raw UTF-8 bytes, so they capture
    all-caps text and decorative symbols.
    """
    words = spans.split_alphanumeric_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    next_hashes = np.roll(hashes, -1)
    next_hashes[words.bounds[1:][words.counts > 0] - 1] = 0

    data, byte_bounds = spans.to_utf8_buffer(texts, "\n\n")
    padded = np.concatenate([np.frombuffer(b"\n\n", np.uint8), data], dtype=np.uint32)
    trigram_hashes = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]) * np.uint32(
        0x9E3779B1
    )
    return [
        _sqrt_term_frequencies(hashes >> np.uint64(64 - _WORD_BITS), words.bounds, 0),
        _sqrt_term_frequencies(
            mix64(mix64(hashes) + next_hashes) >> np.uint64(64 - _PAIR_BITS),
            words.bounds,
            WORD_SLOTS,
        ),
        _sqrt_term_frequencies(
            trigram_hashes >> np.uint32(32 - _TRIPLE_BITS),
            byte_bounds,
            FEATURE_SLOTS - (1 << _TRIPLE_BITS),
        ),
    ]


def _sqrt_term_frequencies(
    slots: np.ndarray, bounds: np.ndarray, slot_offset: int
) -> SparseRows:
    sizes = np.diff(bounds)
    row_starts = (
        np.arange(len(sizes), dtype=np.min_scalar_type(len(bounds) * FEATURE_SLOTS))
        * FEATURE_SLOTS
    )
    flat_indices = np.repeat(row_starts, sizes) + slots.astype(
        row_starts.dtype, copy=False
    )
    flat_indices.sort()
    run_starts = np.flatnonzero(changes(flat_indices))
    row_bounds = np.searchsorted(run_starts, bounds)
    frequencies = np.diff(run_starts, append=len(flat_indices)) / np.repeat(
        sizes, np.diff(row_bounds)
    )
    return SparseRows(
        (flat_indices[run_starts] % FEATURE_SLOTS + slot_offset).astype(np.int32),
        np.sqrt(frequencies),
        row_bounds,
    )

"""Per-task steps of repeated passage detection: splitting texts into anchor runs and matching within a shard."""

from typing import NamedTuple

import ahocorasick
import numpy as np

from roadledger.llm.arrays import (
    sizes_to_bounds,
    changes,
    mix64,
    owners,
    concat_ranges,
    ranks,
    segment_sums,
    rolling_hashes,
    rolling_min,
)
from roadledger.llm.spans import Spans

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
# Each word is encoded for the automaton as one non-BMP character, plus a second character if that range is too small.
_FIRST_SYMBOL, _SYMBOLS = 0x10000, 0x100000


class AnchorRuns(NamedTuple):
    """Maximal runs of consecutive windows with the same anchor, in text order."""

    row: np.ndarray
    start: np.ndarray
    words: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    periodic: np.ndarray


def _window_starts(words: Spans, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word offset and row index of every window that fits within a single text."""
    window_counts = np.maximum(words.counts - window + 1, 0)
    return concat_ranges(words.bounds[:-1], window_counts), owners(
        sizes_to_bounds(window_counts)
    )


def find_anchor_runs(words: Spans, window: int, anchor_words: int) -> AnchorRuns:
    """Group consecutive windows by anchor: the minimum hash of a window's n-grams of ``anchor_words`` words.

    This is winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003). Equal windows have equal anchors, so a window
    can repeat only if its anchor occurs in another run, or twice in the same run, which is then ``periodic``.
    If the anchor spans the whole window, each window forms its own run.
    """
    hashes = words.hashes()
    starts, rows = _window_starts(words, window)
    ngram_hashes = rolling_hashes(hashes, anchor_words)
    indexed_hashes = ngram_hashes & ~_LOW_32_BITS_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    anchor_offsets = (
        rolling_min(indexed_hashes, window - anchor_words + 1)[starts]
        & _LOW_32_BITS_MASK
    ).view(np.int64)
    anchors = ngram_hashes[anchor_offsets]
    run_starts = np.flatnonzero(
        changes(anchor_offsets if anchor_words == window else anchors) | changes(rows)
    )
    bounds = np.append(run_starts, len(starts))
    positional_hashes = mix64(
        rolling_hashes(hashes, window)[starts]
        + concat_ranges(0, np.diff(bounds)).view(np.uint64)
    )
    return AnchorRuns(
        row=rows[run_starts],
        start=starts[run_starts] - words.bounds[rows[run_starts]],
        words=np.diff(bounds) + window - 1,
        anchor=anchors[run_starts].view(np.int64),
        content=segment_sums(positional_hashes, bounds, np.uint64).view(np.int64),
        periodic=anchor_offsets[run_starts] != anchor_offsets[bounds[1:] - 1],
    )


def find_repeated_passages(
    words: Spans, copies: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word offset and length of one occurrence of each repeated passage, weighting texts by ``copies``.

    Adjacent windows are merged into a passage as long as they always occur together. Every occurrence of a
    repeated window is therefore contained in an occurrence of a whole passage.
    """
    starts, rows = _window_starts(words, window)
    window_ids = ranks(rolling_hashes(words.hashes(), window)[starts])
    window_counts = np.bincount(window_ids)[window_ids]
    successors = np.flatnonzero(~changes(rows))
    pair_ids = ranks(
        window_ids[successors - 1] * len(window_ids) + window_ids[successors]
    )
    pair_counts = np.bincount(pair_ids)[pair_ids]
    is_continuation = np.zeros(len(window_ids), bool)
    is_continuation[successors] = (pair_counts == window_counts[successors]) & (
        pair_counts == window_counts[successors - 1]
    )

    first_windows = np.flatnonzero(~is_continuation)
    lengths = np.diff(first_windows, append=len(window_ids)) + window - 1
    selected = np.unique(window_ids[first_windows], return_index=True)[1]
    selected = selected[
        np.bincount(window_ids, copies[rows])[window_ids[first_windows[selected]]] > 1
    ]
    return starts[first_windows[selected]], lengths[selected]


def locate_repeats(
    words: Spans, copies: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and the start and end word offsets of every occurrence of a repeated passage.

    Hashing finds candidate passages, but only exact Aho-Corasick matches are counted.
    """
    starts, lengths = find_repeated_passages(words, copies, window)
    if not len(starts):
        return starts, starts, starts
    encoded_text, chars_per_word = _encode_word_codes(words.codes())
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_id, (start, length) in enumerate(
        zip((starts * chars_per_word).tolist(), (lengths * chars_per_word).tolist())
    ):
        automaton.add_word(encoded_text[start : start + length], passage_id)
    automaton.make_automaton()

    last_char_offsets, passage_ids = np.fromiter(
        automaton.iter(encoded_text), np.dtype((np.int64, 2))
    ).T
    ends = (last_char_offsets + 1) // chars_per_word
    starts = ends - lengths[passage_ids]
    rows = np.searchsorted(words.bounds, starts, side="right") - 1
    within_text = ends <= words.bounds[rows + 1]
    confirmed = within_text & (
        np.bincount(passage_ids, copies[rows] * within_text)[passage_ids] > 1
    )
    rows = rows[confirmed]
    return (
        rows,
        starts[confirmed] - words.bounds[rows],
        ends[confirmed] - words.bounds[rows],
    )


def _encode_word_codes(codes: np.ndarray) -> tuple[str, int]:
    """Encode word codes as a string and return it with the number of characters per word."""
    digits = [_FIRST_SYMBOL + codes % _SYMBOLS]
    if codes.max() >= _SYMBOLS:
        digits.append(1 + codes // _SYMBOLS)
    return np.column_stack(digits).astype("<u4").tobytes().decode("utf-32-le"), len(
        digits
    )

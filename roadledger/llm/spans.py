"""Word and line spans for a batch of texts, stored as UTF-8 byte ranges to avoid creating Python strings."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadledger.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    mix64,
    concat_ranges,
    segment_sums,
)

# Bytes of span data to buffer before emitting a batch of value counts.
VALUE_COUNTS_BATCH_BYTES = 16 * 1024 * 1024

_EMPTY_STRING = pa.scalar("", pa.large_string())
_BLOCK_BYTES = 8
_BLOCK_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_BLOCK_BYTES + 1)], np.uint64
)


@dataclass(frozen=True)
class Spans:
    """Span ``j`` is ``data[starts[j]:ends[j]]``, and text ``i`` has the spans ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> "Spans":
        """Select the spans at ``indices``, which must be in ascending order."""
        return Spans(
            self.data,
            self.starts[indices],
            self.ends[indices],
            np.searchsorted(indices, self.bounds),
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span's full contents, reading 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(_BLOCK_BYTES, np.uint8)])
        block_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_blocks(starts, remaining):
            return mix64(
                (block_view[starts] & _BLOCK_MASKS[np.minimum(remaining, _BLOCK_BYTES)])
                + remaining.view(np.uint64) * GOLDEN_GAMMA
            )

        sizes = self.ends - self.starts
        hashes = hash_blocks(self.starts, sizes)
        long_indices = np.flatnonzero(sizes > _BLOCK_BYTES)
        extra_blocks = (sizes[long_indices] - 1) // _BLOCK_BYTES
        starts = np.repeat(
            self.starts[long_indices], extra_blocks
        ) + _BLOCK_BYTES * concat_ranges(1, extra_blocks)
        block_hashes = hash_blocks(
            starts, np.repeat(self.ends[long_indices], extra_blocks) - starts
        )
        hashes[long_indices] += segment_sums(
            block_hashes, sizes_to_bounds(extra_blocks), np.uint64
        )
        return hashes

    def strings(self) -> pa.Array:
        """Copy the spans into an Arrow string array. The spans must be sorted and must not overlap."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        with_gaps = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def runs(self, start_indices: np.ndarray, end_indices: np.ndarray) -> list[bytes]:
        """Return the bytes of each half-open range of spans, including the gaps between spans."""
        data = self.data.tobytes()
        return [
            data[start:end]
            for start, end in zip(
                self.starts[start_indices].tolist(), self.ends[end_indices - 1].tolist()
            )
        ]

    def joined(self) -> pa.Array:
        """Concatenate the spans of each text without a separator."""
        return pc.binary_join(
            pa.LargeListArray.from_arrays(self.bounds, self.strings()), _EMPTY_STRING
        )

    def codes(self) -> np.ndarray:
        """Dictionary-encode the spans and return their integer codes."""
        return self.strings().dictionary_encode().indices.to_numpy().astype(np.int64)


def to_utf8_buffer(
    texts: pa.Array | pa.ChunkedArray, terminator: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer and offsets for the texts, each followed by ``terminator``. Nulls are treated as empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_string())
    terminator = pa.scalar(terminator, pa.large_string())
    terminated = pc.binary_join_element_wise(
        texts, terminator, _EMPTY_STRING, null_handling="replace"
    )
    bounds = np.frombuffer(terminated.buffers()[1], np.int64, len(terminated) + 1)
    return np.frombuffer(terminated.buffers()[2], np.uint8, bounds[-1]), bounds


def full_text_spans(texts: pa.Array | pa.ChunkedArray) -> Spans:
    """Return a single span covering each text."""
    data, bounds = to_utf8_buffer(texts)
    return Spans(data, bounds[:-1], bounds[1:], np.arange(len(bounds)))


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive ASCII range ``first`` to ``last``."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | in_range(data, "\t", "\r")


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    return in_range(data | 0x20, "a", "z") | in_range(data, "0", "9")


def _mask_to_spans(data: np.ndarray, bounds: np.ndarray, mask: np.ndarray) -> Spans:
    edges = np.flatnonzero(np.diff(mask, prepend=False))
    starts = edges[0::2].copy()
    ends = edges[1::2].copy()
    return Spans(data, starts, ends, np.searchsorted(starts, bounds))


def words(texts: pa.Array | pa.ChunkedArray) -> Spans:
    """Split texts into words on ASCII whitespace."""
    data, bounds = to_utf8_buffer(texts, "\n")
    return _mask_to_spans(data, bounds, ~is_space(data))


def split_alphanumeric_words(texts: pa.Array | pa.ChunkedArray) -> Spans:
    """Split texts into runs of letters, digits and non-ASCII characters, dropping ASCII punctuation."""
    data, bounds = to_utf8_buffer(texts, "\n")
    return _mask_to_spans(data, bounds, is_alphanumeric(data) | (data >= 0x80))


def lines(texts: pa.Array | pa.ChunkedArray) -> Spans:
    """Split texts into non-empty lines, excluding the line feeds."""
    data, bounds = to_utf8_buffer(texts, "\n")
    return _mask_to_spans(data, bounds, data != ord("\n"))


def iter_value_counts(arrays: Iterable[pa.Array]) -> Iterator[pa.RecordBatch]:
    """Yield partial ``values, counts`` for roughly every ``VALUE_COUNTS_BATCH_BYTES`` of strings.

    The same value can appear in more than one batch.
    """
    buffered, buffered_bytes = [], 0
    for array in arrays:
        buffered.append(array)
        buffered_bytes += array.nbytes
        if buffered_bytes >= VALUE_COUNTS_BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(
                pa.chunked_array(buffered).value_counts()
            )
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.RecordBatch.from_struct_array(
            pa.chunked_array(buffered).value_counts()
        )

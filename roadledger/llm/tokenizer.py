"""Text encoding with a pretrained tokenizer, cached per distinct pre-token.

A subword tokenizer first splits a text into pre-tokens, roughly words, and encodes each independently. Most
pre-tokens repeat, so each worker caches their token ids and calls the tokenizer library only for cache misses.
Texts are split only at boundaries the tokenizer is known to use. The library handles any remaining splits,
so the ids always match its output.
"""

import json
import os
import string
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa

from roadledger.llm.arrays import HashTable, sizes_to_bounds, concat_ranges
from roadledger.llm.spans import Spans, is_alphanumeric, is_space, to_utf8_buffer

# A worker's cache is cleared once it exceeds this many pre-tokens or ids (about 50 MB).
CACHED_PRE_TOKENS = 900_000
MAX_CACHED_IDS = 6_000_000
# The library's encodings are large, so only small batches fit in the CPU cache.
_TEXTS_PER_CALL = 128

# Pre-tokenization regex used by lowercasing word-level BPE tokenizers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, sent to the executors so they do not need a local copy."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Read a tokenizers ``.json`` or SentencePiece ``.model`` file, by default from ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{name} is neither a .json nor a .model file")
        return cls(path.suffix, path.read_bytes())


def _get_component_steps(component: dict | None, sequence_key: str) -> list[dict]:
    return [] if component is None else component.get(sequence_key, [component])


def _get_boundary_punctuation(vocabulary: Vocabulary) -> str | None:
    """Return the punctuation that always ends a preceding word, or None if even whitespace is not a safe boundary."""
    if vocabulary.suffix != ".json":
        return None
    config = json.loads(vocabulary.content)
    pre_tokenizers = _get_component_steps(config["pre_tokenizer"], "pretokenizers")
    byte_level_steps = [
        step
        for step in pre_tokenizers
        if step["type"] == "ByteLevel" and not step["add_prefix_space"]
    ]
    added_token_chars = "".join(token["content"] for token in config["added_tokens"])
    can_split = (
        all(
            step in _LOCAL_NORMALIZERS
            for step in _get_component_steps(config["normalizer"], "normalizers")
        )
        and all(
            step == _WORD_SPLIT or step in byte_level_steps for step in pre_tokenizers
        )
        and any(
            step == _WORD_SPLIT or step.get("use_regex", True)
            for step in pre_tokenizers[:1]
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and not any(char.isspace() for char in added_token_chars)
    )
    return (
        "".join(char for char in string.punctuation if char not in added_token_chars)
        if can_split
        else None
    )


def _load_encoder(vocabulary: Vocabulary) -> Callable[[list[str]], list[list[int]]]:
    if vocabulary.suffix == ".model":
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=vocabulary.content)
        return lambda texts: processor.encode(texts, num_threads=1)

    from tokenizers import Tokenizer

    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts):
        batches = batched(texts, _TEXTS_PER_CALL)
        return [
            encoding.ids
            for batch in batches
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]

    return encode


class CachingEncoder:
    """A tokenizer with a bounded cache of token ids per pre-token. Does not add BOS, EOS or padding tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self._encode = _load_encoder(vocabulary)
        punctuation = _get_boundary_punctuation(vocabulary)
        self._mark_table = (
            None
            if punctuation is None
            else bytes(chr(code) in punctuation for code in range(256))
        )
        self._forget()

    def _forget(self) -> None:
        self._entries = HashTable()
        self._ids = array("I")
        self._bounds = array("i", [0])

    def pre_tokens(self, texts: pa.Array) -> Spans:
        """Split texts into spans that can be encoded independently without changing the token ids."""
        data, bounds = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._mark_table is not None:
            space_mask = is_space(data)
            punct_mask = np.frombuffer(data.tobytes().translate(self._mark_table), bool)
            is_boundary[1:-1] = (space_mask[1:] & ~space_mask[:-1]) | (
                punct_mask[1:] & is_alphanumeric(data[:-1])
            )
            multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
            suffixes = (
                data[multibyte_ends - 1].astype(np.uint16) << 8 | data[multibyte_ends]
            )
            is_boundary[
                multibyte_ends[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)] + 1
            ] = False
        is_boundary[bounds] = True
        offsets = np.flatnonzero(is_boundary)
        return Spans(data, offsets[:-1], offsets[1:], np.searchsorted(offsets, bounds))

    def _locate(
        self, spans: Spans, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's cache offset and token count, encoding and caching any misses."""
        if self._entries.size > CACHED_PRE_TOKENS or len(self._ids) > MAX_CACHED_IDS:
            self._forget()
        entries = self._entries.get(hashes)
        misses = np.flatnonzero(entries == HashTable.ABSENT)
        unique_misses = np.sort(misses[np.unique(hashes[misses], return_index=True)[1]])
        encoded = self._encode(spans.take(unique_misses).strings().to_pylist())
        self._entries.add(
            hashes[unique_misses], self._entries.size + np.arange(len(unique_misses))
        )
        self._bounds.frombytes(
            (
                len(self._ids) + np.cumsum(list(map(len, encoded)), dtype=np.int32)
            ).tobytes()
        )
        self._ids.extend(chain.from_iterable(encoded))
        entries[misses] = self._entries.get(hashes[misses])
        bounds = np.frombuffer(self._bounds, np.int32)
        starts = bounds[entries]
        return starts, bounds[entries + 1] - starts

    def lengths(self, spans: Spans, hashes: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token, given its span and hash."""
        return self._locate(spans, hashes)[1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        spans = self.pre_tokens(texts)
        starts, lengths = self._locate(spans, spans.hashes())
        return (
            np.frombuffer(self._ids, np.uint32)[concat_ranges(starts, lengths)],
            sizes_to_bounds(lengths)[spans.bounds],
        )


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: Vocabulary) -> CachingEncoder:
    """Return the per-process encoder, whose cache is reused across tasks."""
    return CachingEncoder(vocabulary)

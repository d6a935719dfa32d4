"""Pack documents into training sequences with harmonic bin packing (Lee and Lee, JACM 1985).

A piece with more than ``capacity / (k + 1)`` and at most ``capacity / k`` tokens has size class ``k``, and every
sequence of that class holds exactly ``k`` pieces. Placement therefore needs no search or coordination between
workers: each task tokenizes and packs its own partition in one pass, with one open sequence per size class.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.llm.tasks import map_partitions
from roadledger.llm.tokenizer import Vocabulary, worker_encoder

SEQUENCE_SCHEMA = """
    sequence_id long, size_class int, n_tokens long, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""
_SEQUENCES_PER_BATCH = 64
_SEQUENCES_PER_PARTITION = 1 << 32


class Piece(NamedTuple):
    """A contiguous slice of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int = 4096,
    max_slack: int = 64,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and pack the results into sequences of at most ``capacity`` tokens.

    Returns one row per sequence: a unique but non-consecutive ``sequence_id``, ``size_class``, ``n_tokens``, the
    unpadded ``ids`` as little-endian 32-bit integers, and the document ``pieces`` with their offsets.

    A document is split if it exceeds the capacity or would leave more than ``max_slack`` tokens of its slot in a
    sequence unused; setting ``max_slack`` to ``capacity`` keeps documents that fit intact. Pieces left in open
    sequences at the end of a partition are concatenated into sequences with a null size class.

    A null or empty text encodes to just ``eos_id``. Every row is packed, even if its ``doc_id`` is null or
    duplicated. Other columns are ignored, and empty input gives an empty result.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError("capacity must be positive and max_slack must not be negative")
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def iter_pieces(batches) -> Iterator[Piece]:
        for batch in batches:
            ids, bounds = worker_encoder(broadcast_vocabulary.value).encode(
                batch["text"]
            )
            for doc_id, (start, end) in zip(
                batch["doc_id"].to_pylist(), pairwise(bounds.tolist())
            ):
                doc_token_ids = np.append(ids[start:end], np.uint32(eos_id))
                yield from split_by_size_class(
                    Piece(doc_id, len(doc_token_ids), 0, doc_token_ids),
                    capacity,
                    max_slack,
                )

    def pack_partition(batches):
        first_id = TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION
        sequences = enumerate(fill_sequences(iter_pieces(batches), capacity), first_id)
        for rows in batched(
            (
                _build_sequence_row(sequence_id, *sequence)
                for sequence_id, sequence in sequences
            ),
            _SEQUENCES_PER_BATCH,
        ):
            yield {name: [row[name] for row in rows] for name in rows[0]}

    # Sort for determinism, so a task retried after executor loss produces identical sequences.
    sorted_docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    ).sortWithinPartitions("doc_id", "text")
    return map_partitions(sorted_docs, pack_partition, SEQUENCE_SCHEMA)


def explode_sequences(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``ids`` and their checksum ``ids_crc32``."""
    pieces = sequences.selectExpr("sequence_id", "ids", "inline(pieces)")
    pieces = pieces.withColumn(
        "ids", F.expr("substring(ids, int(4 * offset + 1), int(4 * length))")
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def split_by_size_class(piece: Piece, capacity: int, max_slack: int) -> Iterator[Piece]:
    """Split off prefixes that exactly fill a size class slot until the remainder wastes at most ``max_slack`` tokens."""
    while True:
        size_class = capacity // len(piece.ids)
        if size_class and capacity // size_class - len(piece.ids) <= max_slack:
            yield piece
            return
        head, piece = piece.cut(capacity // (size_class + 1))
        yield head


def fill_sequences(
    pieces: Iterable[Piece], capacity: int
) -> Iterator[tuple[int | None, list[Piece]]]:
    """Yield each sequence's size class and pieces as soon as it is full, then flush the remaining pieces."""
    open_sequences = defaultdict(list)
    for piece in pieces:
        size_class = capacity // len(piece.ids)
        open_sequences[size_class].append(piece)
        if len(open_sequences[size_class]) == size_class:
            yield size_class, open_sequences.pop(size_class)

    buffer, remaining_capacity = [], capacity
    for piece in (
        piece
        for size_class in sorted(open_sequences)
        for piece in open_sequences[size_class]
    ):
        if len(piece.ids) >= remaining_capacity:
            head, piece = piece.cut(remaining_capacity)
            yield None, [*buffer, head]
            buffer, remaining_capacity = [], capacity
        if len(piece.ids):
            buffer.append(piece)
            remaining_capacity -= len(piece.ids)
    if buffer:
        yield None, buffer


def _build_sequence_row(
    sequence_id: int, size_class: int | None, pieces: list[Piece]
) -> dict:
    piece_metadata, offset = [], 0
    for piece in pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    ids = np.concatenate([piece.ids for piece in pieces], dtype="<u4").tobytes()
    return {
        "sequence_id": sequence_id,
        "size_class": size_class,
        "n_tokens": offset,
        "ids": ids,
        "pieces": piece_metadata,
    }

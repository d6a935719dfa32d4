"""Exact token counts using a two-tier map-side lookup.

The first tier is a broadcast hash table of token counts for the corpus's most frequent pre-tokens. Misses
fall back to each worker's caching encoder. Pre-token occurrences are never shuffled: the frequent ones are
found by merging one bounded summary per partition.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from roadledger.llm import spans
from roadledger.llm.arrays import HashTable, segment_sums
from roadledger.llm.tasks import annotate_texts, tree_aggregate
from roadledger.llm.tokenizer import CachingEncoder, Vocabulary, worker_encoder

# Longer pre-tokens are left to the worker caches, which bounds the size of a summary.
_MAX_LOOKUP_TOKEN_LENGTH = 64
_EMPTY_COUNTS = pa.table(
    {"values": pa.array([], pa.large_string()), "counts": pa.array([], pa.int64())}
)


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    table_size: int = 65_536,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``carry`` columns plus ``n_bytes`` and ``n_tokens`` for each row's full ``text``.

    Counts match the tokenizer library, excluding BOS and EOS tokens. ``table_size`` is the number of pre-tokens
    to broadcast (24 bytes each) and only affects performance. Null or empty texts have zero bytes and tokens.
    Rows are counted independently regardless of id, and empty input returns an empty result.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_vocabulary = sc.broadcast(vocabulary)
    frequent_spans = spans.full_text_spans(
        _frequent_pre_tokens(docs, broadcast_vocabulary, table_size)
    )
    hashes = frequent_spans.hashes()
    broadcast_lookup = sc.broadcast(
        HashTable.of(hashes, CachingEncoder(vocabulary).lengths(frequent_spans, hashes))
    )

    def count_batch(texts):
        encoder = worker_encoder(broadcast_vocabulary.value)
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": _count_batch_tokens(texts, broadcast_lookup.value, encoder),
        }

    return annotate_texts(docs, count_batch, "n_bytes long, n_tokens long", carry)


def _count_batch_tokens(
    texts: pa.Array, lookup_table: HashTable, encoder: CachingEncoder
) -> np.ndarray:
    pre_tokens = encoder.pre_tokens(texts)
    hashes = pre_tokens.hashes()
    lengths = lookup_table.get(hashes)
    misses = np.flatnonzero(lengths == HashTable.ABSENT)
    lengths[misses] = encoder.lengths(pre_tokens.take(misses), hashes[misses])
    return segment_sums(lengths, pre_tokens.bounds)


def _frequent_pre_tokens(
    docs: DataFrame, vocabulary: Broadcast, size: int
) -> pa.ChunkedArray:
    merge = partial(_merge_top_counts, size=size)

    def summarize_partition(batches):
        pre_tokenized = (
            worker_encoder(vocabulary.value).pre_tokens(batch["text"])
            for batch in batches
        )
        candidates = (
            tokens.take(
                np.flatnonzero(tokens.ends - tokens.starts <= _MAX_LOOKUP_TOKEN_LENGTH)
            )
            for tokens in pre_tokenized
        )
        return reduce(
            merge,
            map(
                pa.table,
                spans.iter_value_counts(tokens.strings() for tokens in candidates),
            ),
            _EMPTY_COUNTS,
        )

    return tree_aggregate(docs.select("text"), summarize_partition, merge)["values"]


def _merge_top_counts(left: pa.Table, right: pa.Table, size: int) -> pa.Table:
    combined = pa.concat_tables([left, right])
    values = combined["values"].combine_chunks().dictionary_encode()
    totals = np.bincount(
        values.indices.to_numpy(), combined["counts"].to_numpy()
    ).astype(np.int64)
    top_indices = np.argsort(-totals, kind="stable")[:size]
    return pa.table(
        {"values": values.dictionary.take(top_indices), "counts": totals[top_indices]}
    )

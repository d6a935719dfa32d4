"""Detect and drop documents that contain exact or fuzzy matches of benchmark items.

The benchmark is indexed and broadcast in blocks of bounded size, and every window of every document is searched
on the map side. Documents are never shuffled for the search.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.llm import spans
from roadledger.llm.edit_search import PassageIndex
from roadledger.llm.frames import (
    carried,
    materialize_and_count,
    text_key,
    unpack_passthrough_columns,
    join_on_text_key,
)
from roadledger.llm.tasks import map_batches
from roadledger.scratch import prepare_lookup_table

# Bytes of benchmark text searched per pass over the corpus. The index for one block takes about 50 MB.
BLOCK_BYTES = 1_000_000
# Longer items are split evenly into passages of at most this many words.
MAX_PASSAGE_WORDS = 128

_MATCH_SCHEMA = "key binary, doc_id long, item_id long, first_word long, n_words long, edit_distance long, passage string"


@dataclass(frozen=True)
class MatchConfig:
    """Fuzzy match settings. A span matches if its word edit distance is at most ``edit_share`` of the item's length.

    Case, whitespace and ASCII punctuation are ignored. Items with fewer than ``least_words`` words are skipped,
    since they occur in clean text by chance. The search is repeated enough times to reach the target ``recall``
    for matches at the maximum edit distance. Exact matches are always found, and every reported match is verified
    by computing its exact distance.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    least_words: int = 8

    def __post_init__(self):
        if (
            not 0 <= self.edit_share < 0.5
            or not 0 < self.recall < 1
            or self.least_words < 1
        ):
            raise ValueError(
                f"{self} needs an edit share below 0.5, a recall below 1 and a word or more"
            )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per match between a document's ``text`` and an item of ``benchmark`` (``item_id, text``).

    Each row has the text's ``key``, ``doc_id``, ``item_id``, the ``first_word`` and ``n_words`` of the match, its
    ``edit_distance`` and the ``passage`` as it appears in the document. Null and empty texts never match on either
    side. IDs may be null or duplicated, and each row is searched independently. If either input is empty, the
    result is empty.
    """
    texts = docs.select(text_key().alias("key"), F.col("doc_id").cast("long"), "text")
    block_matches = (
        _find_matches(texts, block, config)
        for block in _iter_benchmark_blocks(benchmark)
    )
    return reduce(DataFrame.unionByName, block_matches)


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``carry`` columns, ``contaminated`` flag, ``n_items`` matched and minimum ``edit_distance``.

    An output column replaces a passthrough column with the same name.
    """
    matches = find_benchmark_matches(docs, benchmark, config)
    item_distances = matches.groupBy("key", "item_id").agg(
        F.min("edit_distance").alias("least")
    )
    stats = item_distances.groupBy("key").agg(
        F.count("*").alias("n_items"), F.min("least").alias("edit_distance")
    )
    report = docs.select(carried(carry), text_key().alias("key")).join(
        prepare_lookup_table(stats), "key", "left"
    )
    output_exprs = (
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "edit_distance",
    )
    return unpack_passthrough_columns(report.selectExpr("carried", *output_exprs))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that match a benchmark item. Other rows, including those with null or empty text, are unchanged."""
    contaminated_keys = (
        find_benchmark_matches(docs, benchmark, config).select("key").distinct()
    )
    return join_on_text_key(docs, contaminated_keys, "left_anti").select("doc.*")


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Deduplicate the items and hash-partition them into one or more blocks of about ``BLOCK_BYTES``."""
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    num_blocks = max(
        math.ceil(
            (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES
        ),
        1,
    )
    for block_id in range(num_blocks):
        yield items.filter(
            f"pmod(xxhash64(item_id, text), {num_blocks}) = {block_id}"
        ).toArrow()


def _casefold_words(texts: pa.Array | pa.ChunkedArray) -> spans.Spans:
    """Split texts into case-folded alphanumeric words. Sharp s becomes ss so that it matches its uppercase form, SS."""
    return spans.split_alphanumeric_words(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    )


def _find_matches(texts: DataFrame, items: pa.Table, config: MatchConfig) -> DataFrame:
    item_words = _casefold_words(items["text"])
    passages, item_ids = [], []
    for item_id, hashes in zip(
        items["item_id"].to_pylist(),
        np.split(item_words.hashes(), item_words.bounds[1:]),
    ):
        if len(hashes) >= config.least_words:
            chunks = np.array_split(hashes, math.ceil(len(hashes) / MAX_PASSAGE_WORDS))
            passages += chunks
            item_ids += [item_id] * len(chunks)
    index_bc = texts.sparkSession.sparkContext.broadcast(
        PassageIndex(passages, config.edit_share, config.recall)
    )

    def search_batch(batch):
        words = _casefold_words(batch["text"])
        matches = list(
            dict.fromkeys(index_bc.value.search(words.hashes(), words.bounds))
        )
        rows, passage_ids, starts, ends, distances = (
            np.array(matches, np.int64).reshape(-1, 5).T
        )
        word_offsets = starts - words.bounds[rows]
        lengths = ends - starts
        return {
            "key": batch["key"].take(rows),
            "doc_id": batch["doc_id"].take(rows),
            "item_id": [item_ids[passage_id] for passage_id in passage_ids],
            "first_word": word_offsets,
            "n_words": lengths,
            "edit_distance": distances,
            "passage": _extract_passages(batch["text"], rows, word_offsets, lengths),
        }

    matches_df, _ = materialize_and_count(
        map_batches(texts, search_batch, _MATCH_SCHEMA)
    )
    index_bc.unpersist()
    return matches_df


def _extract_passages(
    texts: pa.Array, rows: np.ndarray, word_offsets: np.ndarray, lengths: np.ndarray
) -> list[bytes]:
    """Return the original, unnormalized text of each word span."""
    matched_rows, rows = np.unique(rows, return_inverse=True)
    words = spans.split_alphanumeric_words(texts.take(matched_rows))
    starts = words.bounds[rows] + word_offsets
    return words.runs(starts, starts + lengths)

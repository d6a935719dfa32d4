"""Remove every passage that occurs more than once in a corpus, using sharded Aho-Corasick automata.

Running each document through every shard's automaton would be quadratic in the corpus size. Instead, documents
are split into overlapping excerpts, such that identical windows always fall in excerpts with the same anchor,
and the excerpts are partitioned by anchor. Each shard verifies its repeated passages, compiles them into an
automaton and streams its excerpts through it.

Only hashes are shuffled until an anchor is known to repeat, and excerpts are deduplicated before their text is
shuffled. For a skewed anchor that would overload one shard, such as a licence line, the excerpts are searched
again with full windows as anchors.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.llm import spans
from roadledger.llm.arrays import sizes_to_bounds, changes, owners, segment_sums
from roadledger.llm.frames import (
    carried,
    materialize_and_count,
    text_key,
    unpack_passthrough_columns,
)
from roadledger.llm.phrase_automata import locate_repeats, find_anchor_runs
from roadledger.llm.tasks import Columns, annotate_rows, map_batches, map_partitions
from roadledger.scratch import prepare_lookup_table

# Maximum number of words that one anchor's distinct excerpts may add to a shard before it counts as skewed.
ANCHOR_LOAD_WORDS = 50_000

_TRIMMED_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs at another position in any document.

    For every row, returns the ``carry`` columns, the remaining ``text``, ``n_words`` before removal,
    ``n_removed``, and the ``removed`` ranges of word positions. Words are split on ASCII whitespace and compared
    without normalization. Repeats are detected on the original input, and all occurrences are removed along with
    their trailing whitespace.

    Null text is treated as empty, and text shorter than the window is unchanged. Ids are ignored: they may be null,
    and the passages of a duplicate row count as repeats. An output column replaces a passthrough column of the same
    name, and an empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    repeats = _find_repeated_ranges(
        docs.select(text_key().alias("key"), "text", F.lit(1).alias("copies")),
        window,
        window // 3 + 1,
    )
    repeats_by_key = repeats.groupBy("key").agg(_merge_ranges().alias("repeats"))
    joined = docs.select(carried(carry), "text", text_key().alias("key")).join(
        prepare_lookup_table(repeats_by_key), "key", "left"
    )
    return unpack_passthrough_columns(
        annotate_rows(joined.drop("key"), _remove_ranges, _TRIMMED_SCHEMA)
    )


def _find_repeated_ranges(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return ``key, start, end`` word ranges covering the repeated windows in ``texts`` (``key, text, copies``)."""
    anchor_runs = _compute_anchor_runs(texts, window, anchor_words)
    repeated_anchors = (
        anchor_runs.groupBy("anchor")
        .agg(F.expr("sum(copies + int(periodic)) AS uses"))
        .filter("uses > 1")
    )
    repeated_anchors, _ = materialize_and_count(repeated_anchors.select("anchor"))
    candidate_runs, _ = materialize_and_count(
        anchor_runs.join(repeated_anchors, "anchor", "left_semi")
    )

    distinct_runs = candidate_runs.groupBy("anchor", "content", "words").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "start")).alias("source")
    )
    distinct_runs, _ = materialize_and_count(
        distinct_runs.select("anchor", "content", "words", "copies", "source.*")
    )
    anchor_loads = distinct_runs.groupBy("anchor").agg(
        F.expr("sum(words) - max(words) AS load")
    )
    skewed_anchors, skewed_count = materialize_and_count(
        anchor_loads.filter(f"load > {ANCHOR_LOAD_WORDS}").select("anchor")
    )
    excerpts, _ = materialize_and_count(
        _extract_excerpts(texts, distinct_runs).withColumn(
            "anchor", F.col("key.anchor")
        )
    )
    if skewed_count and anchor_words < window:
        skewed_anchors = prepare_lookup_table(skewed_anchors)
        skewed_excerpts, _ = materialize_and_count(
            excerpts.join(skewed_anchors, "anchor", "left_semi").drop("anchor")
        )
        skewed_repeats, _ = materialize_and_count(
            _find_repeated_ranges(skewed_excerpts, window, anchor_words=window)
        )
        repeats = _search_shards(
            excerpts.join(skewed_anchors, "anchor", "left_anti"), window
        ).unionByName(skewed_repeats)
    else:
        repeats = _search_shards(excerpts, window)

    repeats, _ = materialize_and_count(
        repeats.groupBy("key.anchor", "key.content").agg(
            _merge_ranges().alias("repeats")
        )
    )
    occurrences = candidate_runs.join(repeats, ["anchor", "content"]).select(
        "key", "start", F.explode("repeats").alias("repeat")
    )
    return occurrences.selectExpr(
        "key", "start + repeat.start AS start", "start + repeat.end AS end"
    )


def _merge_ranges() -> Column:
    """Aggregate a text's ``start, end`` ranges into a sorted array, merging overlapping or adjacent ranges."""
    ranges = F.collect_set(F.struct("start", "end"))

    # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    def merge_sorted(endpoints: Column) -> Column:
        starts = F.filter(
            endpoints["start"],
            lambda start, i: (i == 0) | (start > F.get(endpoints["end"], i - 1)),
        )
        ends = F.filter(
            endpoints["end"],
            lambda end, i: F.coalesce(
                F.get(endpoints["start"], i + 1) > end, F.lit(True)
            ),
        )
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    sorted_endpoints = F.struct(
        *(F.sort_array(ranges[field]).alias(field) for field in ("start", "end"))
    )
    return F.transform(F.array(sorted_endpoints), merge_sorted)[0]


def _compute_anchor_runs(texts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    def split_into_runs(batch):
        runs = find_anchor_runs(spans.words(batch["text"]), window, anchor_words)
        return runs._asdict() | {
            "key": batch["key"].take(runs.row),
            "copies": batch["copies"].take(runs.row),
        }

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, copies long, start int, words int, anchor long, content long, periodic boolean"
    return map_batches(texts, split_into_runs, schema)


def _extract_excerpts(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Extract the text of each anchor run in ``runs``, with its anchor and content hash as ``key``."""
    runs_by_key = runs.groupBy("key").agg(
        F.expr("collect_list((anchor, content, copies, start, words)) AS requests")
    )

    def extract_batch(batch):
        words = spans.words(batch["text"])
        requests = batch["requests"].flatten()
        starts = (
            words.bounds[batch["requests"].value_parent_indices().to_numpy()]
            + requests.field("start").to_numpy()
        )
        return {
            "key": pa.StructArray.from_arrays(
                [requests.field("anchor"), requests.field("content")],
                ["anchor", "content"],
            ),
            "copies": requests.field("copies"),
            "text": words.runs(starts, starts + requests.field("words").to_numpy()),
        }

    source_keys = prepare_lookup_table(runs.select("key").distinct())
    sources = (
        texts.select("key", "text")
        .dropDuplicates(["key"])
        .join(source_keys, "key", "left_semi")
        .join(runs_by_key, "key")
    )
    return map_batches(
        sources,
        extract_batch,
        "key struct<anchor: long, content: long>, copies long, text string",
    )


def _search_shards(excerpts: DataFrame, window: int) -> DataFrame:
    """Return ``key, start, end`` for every occurrence of a repeated passage in the excerpts."""

    def search_partition(batches):
        for shard in _rebatch_by_anchor(batches):
            rows, starts, ends = locate_repeats(
                spans.words(shard["text"]), shard["copies"].to_numpy(), window
            )
            yield {"key": shard["key"].take(rows), "start": starts, "end": ends}

    partitioned = excerpts.repartition("anchor").sortWithinPartitions("anchor")
    return map_partitions(
        partitioned,
        search_partition,
        "key struct<anchor: long, content: long>, start int, end int",
    )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by anchor so that no anchor is split across batches."""
    pending = []
    for batch in batches:
        last_anchor_start = np.flatnonzero(changes(batch["anchor"].to_numpy()))[-1]
        if last_anchor_start:
            yield pa.concat_batches([*pending, batch.slice(0, last_anchor_start)])
            pending = []
        pending.append(batch.slice(last_anchor_start))
    if pending:
        yield pa.concat_batches(pending)


def _remove_ranges(batch: pa.RecordBatch) -> Columns:
    """Remove the disjoint word ranges in ``repeats`` from each ``text``."""
    words = spans.words(batch["text"])
    repeats = batch["repeats"].flatten()
    range_counts = batch["repeats"].value_lengths().fill_null(0).to_numpy()
    bounds = sizes_to_bounds(range_counts)
    rows = owners(bounds)
    starts = repeats.field("start").to_numpy()
    ends = repeats.field("end").to_numpy()

    # Each text in ``words.data`` ends with a newline separator, which is removed along with the ranges.
    text_ends = spans.to_utf8_buffer(batch["text"], "\n")[1][1:]
    next_word_starts = np.append(words.starts, len(words.data))[
        words.bounds[rows] + ends
    ]
    removed_starts = words.starts[words.bounds[rows] + starts]
    removed_ends = np.minimum(next_word_starts, text_ends[rows] - 1)
    retained_starts = np.sort(np.concatenate([[0], text_ends[:-1], removed_ends]))
    retained_ends = np.sort(np.concatenate([removed_starts, text_ends - 1]))
    retained_spans = spans.Spans(
        words.data, retained_starts, retained_ends, sizes_to_bounds(range_counts + 1)
    )
    return {
        "text": retained_spans.joined(),
        "n_words": words.counts,
        "n_removed": segment_sums(ends - starts, bounds),
        "removed": pa.ListArray.from_arrays(bounds, repeats),
    }

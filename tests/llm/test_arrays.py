"""Test the array helpers against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadledger.llm import spans, tasks
from roadledger.llm.arrays import HashTable, mix64, rolling_hashes, rolling_min
from roadledger.llm.frames import bounded_sample
from tests.llm.corpus import words_of

text_lists = st.lists(st.none() | st.text("ab \n\té😀\x00", max_size=40), max_size=6)


@settings(deadline=None)
@given(text_lists)
def test_words_and_hashes_match_regex_tokenization(texts):
    words = spans.words(pa.array(["ignored", *texts], pa.string()).slice(1))
    expected = [word for text in texts for word in words_of(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 12))
def test_rolling_hashes_match_iff_windows_are_equal(values, window_size):
    windows = [
        tuple(values[start : start + window_size])
        for start in range(len(values) - window_size + 1)
    ]
    hashes = rolling_hashes(mix64(np.array(values, np.uint64)), window_size).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert rolling_min(np.array(values), window_size).tolist() == list(
        map(min, windows)
    )


def test_hash_table_handles_resizing_and_collisions():
    keys = np.concatenate(
        [mix64(np.arange(5000)), np.arange(50, dtype=np.uint64) << np.uint64(40)]
    )
    table = HashTable()
    for indices in np.array_split(np.arange(len(keys)), 7):
        table.add(keys[indices], indices)
    assert table.get(keys).tolist() == list(range(len(keys)))
    assert set(table.get(keys + np.uint64(1 << 60)).tolist()) == {HashTable.ABSENT}


def test_split_batches_preserves_all_rows_including_oversized_text():
    texts = ["x" * 1000] * 1200 + ["y" * 3 * tasks.BATCH_BYTES] + [None] * 3000
    batches = list(tasks.split_batches([pa.record_batch({"text": texts})]))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert max(map(len, batches)) == tasks.BATCH_ROWS


def test_tree_aggregate_preserves_partition_order(spark):
    def collect_texts(batches):
        return [text for batch in batches for text in batch["text"].to_pylist()]

    df = spark.range(0, 100, 1, 2 * tasks.SUMMARIES_PER_MERGE + 1).select(
        F.col("id").cast("string").alias("text")
    )
    assert tasks.tree_aggregate(df, collect_texts, list.__add__) == list(
        map(str, range(100))
    )


def test_bounded_sample_is_independent_of_partitioning(spark):
    samples = [
        sorted(
            bounded_sample(spark.range(0, 5000, 1, num_partitions), 400, "id").collect()
        )
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 400
    assert bounded_sample(spark.range(30), 400, "id").count() == 30

"""Tests for tables updated from a change feed: out-of-order, replayed and interrupted loads."""

import shutil
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from roadledger.jobs.refresh import MetricRefresher
from roadledger.operators.feed import build_report_history, get_versions_as_of
from roadledger.sources.batch_tables import BatchLog, UpsertTable
from roadledger.sources.metric_store import read_metrics
from roadledger.sources.monthly_table import MonthlyTable
from roadledger.sources.report_table import ReportTable
from tests.builders import clean, feed, make_message, raw, report, rows, sorted_rows

SNAPSHOT = [
    report(id=report_id)
    for report_id in ("kept", "kept", "corrected", "corrected", "withdrawn")
]
OLDER_MESSAGES = [
    make_message(1, "2023-07-01", "correct", id="corrected", severity=1),
    make_message(9, "2023-07-01", "correct", id="withdrawn"),
    make_message(3, "2023-07-01", "withdraw", id="revived"),
]
NEWER_MESSAGES = [
    make_message(4, "2023-07-01", "correct", id="corrected", severity=None),
    make_message(5, "2023-07-02", "withdraw", id="withdrawn"),
    make_message(6, "2023-07-02", "correct", id="revived", severity=4),
]
EXPECTED_MERGED_ROWS = [
    ("corrected", None, 4),
    ("kept", 2, None),
    ("kept", 2, None),
    ("revived", 4, 6),
]


def inject_failure(df, column: str):
    return df.withColumn(
        column, F.raise_error(F.lit("stopped")).cast(df.schema[column].dataType)
    )


@pytest.mark.parametrize(
    "loads",
    [
        [OLDER_MESSAGES + NEWER_MESSAGES],
        [OLDER_MESSAGES, NEWER_MESSAGES],
        [NEWER_MESSAGES, OLDER_MESSAGES, OLDER_MESSAGES],
    ],
    ids=len,
)
def test_merge_is_independent_of_batching_order_and_replays(spark, tmp_path, loads):
    table = ReportTable.create(raw(spark, SNAPSHOT), str(tmp_path))
    for batch in loads:
        table.apply(feed(spark, batch))
    assert (
        sorted_rows(table.read(), "id", "severity", "feed_id") == EXPECTED_MERGED_ROWS
    )


def test_uncommitted_load_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = ReportTable.create(raw(spark, SNAPSHOT), str(tmp_path))
    table.apply(feed(spark, OLDER_MESSAGES))
    committed_rows = sorted_rows(table.read())
    table.apply(feed(spark, NEWER_MESSAGES))
    # Simulate a crash after the data files are written but before the batch is committed.
    (tmp_path / "changes" / "batch=1" / "_SUCCESS").unlink()
    assert sorted_rows(table.read()) == committed_rows
    table.apply(feed(spark, NEWER_MESSAGES))
    assert (
        sorted_rows(table.read(), "id", "severity", "feed_id") == EXPECTED_MERGED_ROWS
    )


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    for _ in range(2):
        log.write(spark.range(2), 0)
    with pytest.raises(PySparkException):
        log.write(inject_failure(spark.range(2), "id"), 1)
    assert sorted_rows(log.read()) == [(0, 0), (1, 0)]


def test_upsert_table_limits_segments_and_fully_compacts_only_for_large_changes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("roadledger.sources.batch_tables.MAX_SEGMENTS", 3)
    table = UpsertTable(spark, str(tmp_path), ["id"])
    expected = {}

    def upsert(batch_id: int, key_count: int) -> list[tuple[int, int]]:
        table.upsert(
            spark.range(0, key_count, 1, 1).selectExpr("id", f"{batch_id} AS value")
        )
        expected.update(dict.fromkeys(range(key_count), batch_id))
        return [segment[:2] for segment in table.batches.segments()]

    layouts = [
        upsert(batch_id, key_count)
        for batch_id, key_count in enumerate([20_000, *range(18, 0, -1)])
    ]
    assert all(len(layout) <= 3 and layout[0] == (0, 0) for layout in layouts)
    assert dict(rows(table.read())) == expected
    layouts = [upsert(19, 15_000), upsert(20, 1), upsert(21, 2)]
    assert layouts[-1][0] >= (0, 19)
    assert dict(rows(table.read())) == expected
    assert dict(rows(table.read(until=5).filter("id IN (0, 17, 18)"))) == {
        0: 5,
        17: 1,
        18: 0,
    }


def read_published_metric(spark, folder, metric: str) -> dict[str, int]:
    return {
        key: count
        for name, key, count in rows(read_metrics(spark, str(folder)))
        if name == metric
    }


def test_refresh_adds_and_removes_keys_idempotently(spark, tmp_path):
    snapshot = raw(spark, [report(id=state, state=state) for state in "AABCDEFGHIJK"])
    refresher = MetricRefresher(
        snapshot, str(tmp_path / "state"), str(tmp_path / "out")
    )
    refresher.publish()
    assert "K" not in read_published_metric(spark, tmp_path / "out", "top_states")

    withdrawal = make_message(2, "2023-07-02", "withdraw", id="A")
    stale_message = make_message(1, "2023-07-01", id="A", state="A")
    for batch in ([withdrawal], [withdrawal, stale_message]):
        refresher.apply(feed(spark, batch))
        assert read_published_metric(
            spark, tmp_path / "out", "top_states"
        ) == dict.fromkeys("BCDEFGHIJK", 1)


def test_refresh_interrupted_before_committing_counts_can_be_retried(spark, tmp_path):
    refresher = MetricRefresher(
        raw(spark, SNAPSHOT), str(tmp_path / "state"), str(tmp_path / "out")
    )
    refresher.apply(feed(spark, NEWER_MESSAGES))
    (tmp_path / "state" / "counts" / "batch=1" / "_SUCCESS").unlink()
    refresher.apply(feed(spark, NEWER_MESSAGES))
    assert read_published_metric(spark, tmp_path / "out", "severity_distribution") == {
        "MODERATE": 2,
        "SEVERE": 1,
    }


def test_backfill_writes_only_affected_partitions_without_duplicates(spark, tmp_path):
    path = tmp_path / "table"
    table = MonthlyTable(spark, str(path))
    table.create(
        clean(
            spark,
            [
                report(id="old", start_time="2021-01-31"),
                report(id="R", start_time="2021-02-01"),
            ],
        )
    )

    def get_january_mtimes() -> dict:
        return {
            file: file.stat().st_mtime_ns
            for file in (path / "month_start=2021-01-01").iterdir()
        }

    original_mtimes = get_january_mtimes()
    late_message = make_message(1, "2023-07-01", id="late", start_time="2021-02-02")
    ignored_messages = [
        make_message(2, "2023-07-01", id="old"),
        make_message(3, "2023-07-01", "correct", id="amended"),
    ]
    # Simulate a backfill that was interrupted after writing only some of its rows.
    table.backfill(feed(spark, [late_message]))
    for _ in range(2):
        table.backfill(
            feed(
                spark,
                [
                    late_message,
                    late_message,
                    *ignored_messages,
                    make_message(4, "2023-07-01", id="late"),
                ],
            )
        )
    assert [
        (str(month), report_id)
        for month, report_id in sorted_rows(table.read(), "month_start", "id")
    ] == [
        ("2021-01-01", "old"),
        ("2021-02-01", "R"),
        ("2021-02-01", "late"),
        ("2023-07-01", "late"),
    ]
    assert get_january_mtimes() == original_mtimes


def test_backfill_ignores_uncommitted_task_output_from_killed_job(spark, tmp_path):
    messages = feed(spark, [make_message(1, "2023-07-01", id="new")])
    completed_table, interrupted_table = (
        MonthlyTable(spark, str(tmp_path / name)) for name in ("finished", "killed")
    )
    for table in (completed_table, interrupted_table):
        table.create(clean(spark, [report()]))
    completed_table.backfill(messages)
    # Task output is staged here until the whole job is committed.
    staging_dir = (
        tmp_path / "killed" / "_temporary" / "0" / "task_20230701_0001_m_000000"
    )
    shutil.copytree(
        tmp_path / "finished" / "month_start=2023-07-01",
        staging_dir / "month_start=2023-07-01",
    )
    interrupted_table.backfill(messages)
    assert sorted_rows(interrupted_table.read(), "id") == [("R-1",), ("new",)]


@pytest.mark.parametrize("day, feed_ids", [(1, [4, 9]), (2, [4, 6])])
def test_history_supports_point_in_time_queries(spark, day, feed_ids):
    history = build_report_history(
        feed(spark, OLDER_MESSAGES + NEWER_MESSAGES + OLDER_MESSAGES), ["severity"]
    )
    assert sorted_rows(
        get_versions_as_of(history, F.lit(datetime(2023, 7, day))), "feed_id"
    ) == [(n,) for n in feed_ids]

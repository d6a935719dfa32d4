"""Streaming job tests: output per micro-batch, state retention, and checkpoint recovery."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roadledger.plans import streams
from roadledger.session import session_settings
from roadledger.streaming import monitoring, reports, timely
from roadledger.streaming.csv_landing import read_landed_reports
from roadledger.streaming.launch import run_stream
from tests.builders import (
    make_message,
    raw,
    report,
    rows,
    sorted_rows,
    write_lines,
    write_rows,
)
from tests.comparison import assert_matches_sql

READERS = {
    "enrich": reports.read_enriched_reports,
    "latest": reports.read_latest_reports,
    "metrics": monitoring.read_live_metrics,
    "health": monitoring.read_feed_health,
    "alerts": monitoring.read_surge_alerts,
    "hourly": timely.read_hourly_counts,
    "episodes": timely.read_city_episodes,
}


def backdate(path: str, days: int) -> None:
    os.utime(path, (time.time() - days * 86_400,) * 2)


class StreamingJobHarness:
    """Test harness that starts a streaming job for each delivered file and stops it after processing."""

    def __init__(self, spark, root: Path, name: str):
        self.spark, self.name = spark, name
        self.landing = root / "landing"
        self.folder = root / "job"

    def run(self) -> None:
        history_df = raw(self.spark, [report(temperature_f=50.0)] * 730)
        with session_settings(self.spark, {"spark.sql.shuffle.partitions": "2"}):
            run_stream(
                self.spark,
                self.name,
                str(self.landing),
                str(self.folder),
                history=history_df,
            )

    def deliver(self, *messages: dict, days_old: int = 0) -> None:
        file_index = len(list(self.landing.glob("*.parquet")))
        backdate(
            write_rows(
                self.landing / f"{file_index}.parquet", "accident_feed", list(messages)
            ),
            days_old,
        )
        self.run()

    def forget_commit(self, batch_id: int) -> None:
        """Delete a batch's commit log entry to simulate a crash between writing output and committing."""
        for name in (f"{batch_id}", f".{batch_id}.crc"):
            (self.folder / "progress" / "commits" / name).unlink()

    def result(self, *columns: str) -> list[tuple]:
        return sorted_rows(READERS[self.name](self.spark, str(self.folder)), *columns)


@pytest.mark.parametrize("name", READERS)
def test_output_is_unchanged_by_redelivery_backdated_file_and_batch_replay(
    spark, tmp_path, name
):
    messages = [
        make_message(i, f"2023-07-01 08:0{i}", id=f"R-{i // 2}") for i in range(8)
    ]
    control = StreamingJobHarness(spark, tmp_path / "calm", name)
    replayed = StreamingJobHarness(spark, tmp_path / "troubled", name)
    control.deliver(*messages[4:], *messages)
    replayed.deliver(*messages[4:])
    replayed.deliver(*messages, days_old=30)
    replayed.forget_commit(1)
    replayed.run()
    assert replayed.result() == control.result() != []


def test_alert_fires_in_batch_that_crosses_threshold(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, "alerts")
    job.deliver(*(make_message(i, "2023-07-01") for i in range(6)))
    assert job.result() == []
    job.deliver(make_message(6, "2024-06-01", start_time="2023-07-01"))
    assert job.result("state", "total_accidents", "baseline") == [("AA", 7, 2.0)]
    job.deliver(make_message(7, "2023-07-01"))
    assert job.result("total_accidents") == [(8,)]


def test_out_of_order_message_does_not_overwrite_withdrawal(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, "latest")
    job.deliver(make_message(1, "2023-07-02", "withdraw"))
    job.deliver(make_message(2, "2023-07-01", severity=3))
    assert job.result(
        "feed_id", "state", "is_withdrawn", "message_count", "max_severity"
    ) == [(1, None, True, 2, 3)]


def test_late_reports_are_quarantined_and_future_event_time_causes_no_data_loss(
    spark, tmp_path
):
    job = StreamingJobHarness(spark, tmp_path, "hourly")
    job.deliver(make_message(1, "2023-07-01 08:00", start_time="2099-01-01"))
    job.deliver(
        make_message(2, "2023-07-02 08:30:00", start_time="2023-07-01 08:30:00"),
        make_message(3, "2023-07-02 08:30:01", start_time="2023-07-01 08:30:00"),
    )
    assert job.result("window_start", "total_accidents") == [
        (datetime(2023, 7, 1, 8), 1),
        (datetime(2099, 1, 1), 1),
    ]
    assert rows(timely.read_late_reports(spark, str(job.folder)), "feed_id") == [(3,)]


def test_message_sent_at_unix_epoch_is_counted(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, "hourly")
    job.deliver(make_message(1, "1970-01-01", start_time="2023-07-01"))
    assert job.result("window_start", "total_accidents") == [(datetime(2023, 7, 1), 1)]


def test_hourly_job_uses_no_state_store_and_compacts_segments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("roadledger.sources.batch_tables.MAX_SEGMENTS", 2)
    job = StreamingJobHarness(spark, tmp_path, "hourly")
    duplicate = make_message(10, "2024-01-01")
    for month in range(1, 5):
        late_message = make_message(month, f"2024-0{month}-01", start_time="2023-01-01")
        job.deliver(
            duplicate,
            late_message,
            *(make_message(10 * month + i, f"2024-0{month}-01") for i in range(10)),
        )
    assert job.result("total_accidents") == [(10,)] * 4
    assert sorted_rows(timely.read_late_reports(spark, str(job.folder)), "feed_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert not (job.folder / "progress" / "state").exists()
    assert (
        len(
            {
                Path(file).parent
                for file in timely.read_hourly_counts(
                    spark, str(job.folder)
                ).inputFiles()
            }
        )
        <= 2
    )


def test_out_of_order_report_merges_episodes_and_closed_episodes_are_retained(
    spark, tmp_path
):
    job = StreamingJobHarness(spark, tmp_path, "episodes")
    times_of_day = ["08:00", "08:30", "10:30", "11:00"]
    job.deliver(
        *(
            make_message(i, f"2023-07-01 {time_of_day}")
            for i, time_of_day in enumerate(times_of_day)
        )
    )
    assert job.result("total_accidents") == [(2,), (2,)]
    job.deliver(
        make_message(8, "2023-07-02 09:00", start_time="2023-07-01 09:30", severity=4),
        make_message(9, "2023-09-01"),
    )
    job.deliver(make_message(10, "2023-09-01 01:00:00.000001"))
    assert job.result() == [
        ("AA", "ATON", datetime(2023, 7, 1, 8), datetime(2023, 7, 1, 11), 5, 1)
    ]


def test_csv_files_are_ingested_exactly_once_with_per_file_headers(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, "csv")
    write_lines(
        job.landing / "first file.csv",
        "ID,Severity,Start_Time,State,City",
        "R-1,2,2021-03-04,aa,Aton",
    )
    job.run()
    lines = "City,State,Start_Time,Severity,ID", "Beton,bb,2021-03-05,3,R-2"
    backdate(write_lines(job.landing / "later" / "100%.csv", *lines), days=30)
    write_lines(job.landing / "100%.csv.bak", *lines)
    write_lines(job.landing / "zero.csv")
    job.run()
    job.forget_commit(1)
    job.run()
    loaded_df = read_landed_reports(spark, str(job.folder))
    assert sorted_rows(loaded_df, "id", "state", "city") == [
        ("R-1", "AA", "ATON"),
        ("R-2", "BB", "BETON"),
    ]


def test_follow_mode_ingests_new_files_without_restart(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job_dir = str(tmp_path / "job")
    landing_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            run_stream,
            spark,
            "csv",
            str(landing_dir),
            job_dir,
            follow=True,
            interval_seconds=1,
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            write_lines(
                tmp_path / "a.csv",
                "ID,Severity,Start_Time,State,City",
                "R-1,2,2021-03-04,aa,Aton",
            )
            (tmp_path / "a.csv").rename(landing_dir / "a.csv")
            # The first call may return based on a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert rows(read_landed_reports(spark, job_dir), "id") == [("R-1",)]


@pytest.mark.parametrize("name", ["hourly", "episodes"])
def test_messages_weeks_out_of_order_are_not_dropped(spark, sample_dir, tmp_path, name):
    expected_sql = {
        "hourly": streams.HOURLY_COUNTS_SQL,
        "episodes": streams.CITY_EPISODES_SQL,
    }[name]
    job = StreamingJobHarness(spark, tmp_path, name)
    feed_table = pq.read_table(f"{sample_dir}/accident_feed.parquet")
    job.landing.mkdir()
    for offset in range(0, len(feed_table), 300):
        pq.write_table(feed_table.slice(offset, 300), job.landing / f"{offset}.parquet")
        job.run()
    assert_matches_sql(READERS[name](spark, str(job.folder)), expected_sql, sample_dir)


def test_failed_write_leaves_published_metrics_readable(spark, tmp_path, monkeypatch):
    job = StreamingJobHarness(spark, tmp_path, "metrics")
    job.deliver(make_message(1, "2023-07-01"))
    published = job.result()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="could not publish"
    ):
        failing_tables = {
            "top_states": spark.sql("SELECT string(raise_error('disk full')) AS State")
        }
        patch.setattr(
            "roadledger.sources.metric_store.metric_tables", lambda *_: failing_tables
        )
        job.deliver(make_message(2, "2023-07-01"))
    assert job.result() == published != []
    job.run()
    assert set(job.result("total_accidents")) == {(2,)}

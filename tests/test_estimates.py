"""Tests comparing sketch-based and sample-based estimates with exact counts."""

import math
from collections import Counter

from roadledger.operators.estimates import find_frequent_streets
from roadledger.plans import breakdowns, sql
from roadledger.session import session_settings
from tests.builders import clean, raw, report, rows, sorted_rows, write_rows
from tests.comparison import run_sql

STREETS_SQL = f"""
WITH {sql.CLEAN_CTE}, streets AS (SELECT * REPLACE (nullif({sql.normalize_label("street")}, '') AS street) FROM clean)"""


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in run_sql(query, data_dir))))


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = fetch_sql_rows(
        f"""{STREETS_SQL}
        SELECT ['state_year', 'state', NULL, 'all'][grouping(state, year) + 1], state, year, count(*),
               count(DISTINCT id), count(DISTINCT (state, city, street)) FILTER (street IS NOT NULL)
        FROM streets GROUP BY ROLLUP (state, year)""",
        data_dir,
    )
    estimates = {
        row[:4]: row[4:]
        for row in rows(breakdowns.approx_distinct_streets(spark, data_dir))
    }
    assert set(estimates) == {row[:4] for row in exact_counts}
    for row in exact_counts:
        for estimate, exact_count in zip(estimates[row[:4]], row[4:]):
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_finds_all_frequent_streets(spark, data_dir):
    counts = fetch_sql_rows(
        f"{STREETS_SQL} SELECT state, city, street, count(*) FROM streets GROUP BY ALL",
        data_dir,
    )
    exact_counts = {row[:3]: row[3] for row in counts if row[2] is not None}
    total = sum(exact_counts.values())
    estimates = {
        row[:3]: row[3]
        for row in rows(breakdowns.approx_frequent_streets(spark, data_dir))
    }
    assert {
        street for street, count in exact_counts.items() if count >= total / 1000
    } <= set(estimates)
    for street, estimate in estimates.items():
        assert (
            exact_counts[street] >= total / 2000 >= abs(estimate - exact_counts[street])
        )


def test_finds_frequent_street_when_cardinality_exceeds_sketch_capacity(spark):
    streets = ["Main" if i < 200 else f"Side {i}" for i in range(2000)]
    reports = clean(
        spark, [report(state="1:2", city="", street=street) for street in streets]
    )
    [(*street, estimate)] = rows(find_frequent_streets(reports, one_in=10))
    assert street == ["1:2", "", "MAIN"]
    assert 200 <= estimate <= 300


def test_sampled_preview_approximates_exact_counts(spark, data_dir):
    exact_counts = fetch_sql_rows(
        f"WITH {sql.CLEAN_CTE} {sql.PUBLISHED_METRICS} AND metric NOT LIKE 'top%'",
        data_dir,
    )
    preview = breakdowns.sampled_metric_preview(spark, data_dir).collect()
    estimates = {row[:2]: row.estimated_accidents for row in preview}
    sample_sizes = Counter()
    for row in preview:
        sample_sizes[row.metric] += row.sample_rows
    assert len(sample_sizes) == 5 and len(set(sample_sizes.values())) == 1
    assert set(estimates) <= {row[:2] for row in exact_counts}
    for metric, key, count in exact_counts:
        assert (
            abs(estimates.get((metric, key), 0) - count) <= 15 * math.sqrt(count) + 40
        )


def test_preview_samples_duplicates_independently_and_ignores_file_splits(
    spark, tmp_path
):
    raw(spark, [report()] * 5000).repartition(5).write.parquet(
        str(tmp_path / "accidents.parquet")
    )
    previews = []
    for min_partitions in ("1", "50"):
        with session_settings(
            spark, {"spark.sql.files.minPartitionNum": min_partitions}
        ):
            previews.append(
                sorted_rows(breakdowns.sampled_metric_preview(spark, str(tmp_path)))
            )
    assert previews[0] == previews[1]
    assert 4000 < previews[0][0][-1] < 6000


def test_preview_samples_partitions_independently_and_ignores_table_location(
    spark, tmp_path
):
    reports = [report(start_time=f"2021-{month}-01") for month in range(1, 13)]
    for batch in range(400):
        write_rows(
            tmp_path
            / "here"
            / "accidents.parquet"
            / f"batch={batch}"
            / "part-0.parquet",
            "accidents",
            reports,
        )
    preview = sorted_rows(
        breakdowns.sampled_metric_preview(spark, str(tmp_path / "here"))
    )
    monthly_estimates = [
        estimate for metric, _, _, estimate in preview if metric == "accidents_by_month"
    ]
    assert len(monthly_estimates) == 12 and all(
        abs(estimate - 400) <= 15 * math.sqrt(400) + 40
        for estimate in monthly_estimates
    )
    moved_dir = (tmp_path / "here").rename(tmp_path / "there")
    assert (
        sorted_rows(breakdowns.sampled_metric_preview(spark, str(moved_dir))) == preview
    )

"""Tests for metric aggregation, publishing, reconciliation and charts."""

from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadledger import METRICS, Metric, count_metrics, metric_table, metric_tables
from roadledger.jobs.charts import build_chart_series, publish_charts
from roadledger.jobs.metrics import publish_report_metrics
from roadledger.jobs.reconciliation import ReconciliationError, reconcile
from roadledger.operators.drawing import render_bar_charts
from roadledger.operators.metrics import (
    BY_MONTH,
    TOP_CITIES,
    TOP_STATES,
    TOP_WEATHER,
    rank_metrics,
)
from roadledger.sources.metric_store import (
    PublishError,
    build_catalog,
    publish_datasets,
    read_metrics,
)
from roadledger.sources.tables import write_table
from tests.builders import clean, raw, report, rows, sorted_rows, values, write_lines

NAMES = [f"N{i:02}" for i in range(20)]
SVG_NAMESPACE = "{http://www.w3.org/2000/svg}"


@pytest.fixture(scope="module")
def tied(spark):
    """Return reports with twenty keys tied at one report each, plus a key that sorts last and has two."""
    return clean(
        spark,
        [
            report(state=name, city=name, weather_condition=name)
            for name in ["Z", *NAMES[::-1], "Z"]
        ],
    )


@pytest.mark.parametrize(
    "metric", [TOP_STATES, TOP_CITIES, TOP_WEATHER], ids=lambda metric: metric.name
)
def test_top_n_breaks_ties_by_ascending_key(tied, metric):
    expected = ["Z", *NAMES][: metric.limit]
    counts = count_metrics(tied)
    ranked_df = (
        rank_metrics(counts).filter(F.col("metric") == metric.name).orderBy("position")
    )
    assert values(metric_table(tied, metric), metric.heading) == expected
    assert values(metric_tables(counts)[metric.name], metric.heading) == expected
    assert values(ranked_df, "metric_key") == expected


def test_limits_are_applied_per_metric(tied):
    metrics = [TOP_CITIES, Metric("all_cities", "city", "City")]
    ranked_df = rank_metrics(count_metrics(tied, metrics), metrics)
    assert sorted_rows(ranked_df.groupBy("metric").max("position")) == [
        ("all_cities", 21),
        ("top_cities", 10),
    ]


def test_negative_weights_decrement_counts(spark):
    reports = clean(spark, [report(lanes_blocked=3), report(lanes_blocked=-1)])
    assert rows(count_metrics(reports, [BY_MONTH], weight="lanes_blocked")) == [
        ("accidents_by_month", "3", 2)
    ]


def test_published_datasets_are_typed_and_sorted(spark, tmp_path):
    reports = [
        report(start_time=f"2021-{month}-01", state=state)
        for month, state in [(10, "B"), (2, "B"), (9, "A")]
    ]
    row_counts = publish_report_metrics(
        raw(spark, [*reports, report(city=None)]), str(tmp_path / "new" / "folder")
    )
    published = {
        path.stem: pq.read_table(path).to_pydict()
        for path in (tmp_path / "new" / "folder").iterdir()
    }
    assert (row_counts.input_rows, row_counts.clean_rows) == (4, 3)
    assert set(published) == {metric.name for metric in METRICS}
    assert published["accidents_by_month"] == {
        "Month": [2, 9, 10],
        "Total_Accidents": [1, 1, 1],
    }
    assert published["top_states"] == {"State": ["B", "A"], "Total_Accidents": [2, 1]}
    assert published["top_weather"] == {"Weather_Condition": [], "Total_Accidents": []}


def test_rerun_recovers_from_failed_publish_and_preserves_unrelated_files(
    spark, tmp_path
):
    root = str(tmp_path / "results")
    baseline_dir = str(tmp_path / "undisturbed")
    write_lines(tmp_path / "results" / "notes" / "keep.txt", "keep")
    publish_report_metrics(
        raw(spark, [report(state="OLD", start_time="2016-01-01")]), root
    )
    with pytest.raises(PublishError) as exc_info:
        publish_datasets(
            spark,
            {"top_states": spark.range(1).selectExpr("string(raise_error('stop'))")},
            root,
        )
    assert exc_info.value.failed == ["top_states"]

    for folder in (root, baseline_dir):
        publish_report_metrics(raw(spark, [report()]), folder)
    assert sorted_rows(read_metrics(spark, root)) == sorted_rows(
        read_metrics(spark, baseline_dir)
    )
    assert (tmp_path / "results" / "notes" / "keep.txt").exists()


def test_reconciliation_reports_dataset_with_count_mismatch(spark, tmp_path):
    row_counts = publish_report_metrics(raw(spark, [report(), report()]), str(tmp_path))
    write_table(
        metric_table(clean(spark, [report()]), TOP_STATES), str(tmp_path), "top_states"
    )
    with pytest.raises(ReconciliationError, match="2 clean rows: top_states$"):
        reconcile(row_counts, str(tmp_path))


@pytest.fixture(scope="module")
def cluttered(spark, tmp_path_factory):
    """Create a results directory with two chartable datasets plus non-numeric, empty, corrupt and unrelated entries."""
    root = tmp_path_factory.mktemp("results") / "a [glob]*"
    queries = {
        "by_speed_limit": "VALUES (100, 1), (30, 2), (NULL, 9) AS t (`speed.limit`, Total_Accidents)",
        "top_roads": "VALUES ('B <&>', 5, 0), ('A', 5, 0), ('C', 10, 0) AS t (RoadName, cars_involved, other)",
        "words": "VALUES ('a', 'b')",
        "empty": "SELECT 'a', 1 WHERE false",
    }
    publish_datasets(
        spark, {name: spark.sql(query) for name, query in queries.items()}, str(root)
    )
    # Simulate corrupt Parquet files with plain text.
    for path in ("broken.parquet/part-0.parquet", "loose.parquet", "notes/readme.txt"):
        write_lines(root / path, "not Parquet")
    return root


def test_catalog_tolerates_corrupt_and_unrelated_entries(spark, cluttered):
    assert sorted_rows(build_catalog(spark, str(cluttered))) == [
        ("broken", "unreadable", None),
        ("by_speed_limit", "ok", 3),
        ("empty", "empty", 0),
        ("top_roads", "ok", 3),
        ("words", "ok", 1),
    ]


def test_dataset_with_valid_footer_and_corrupt_data_is_unreadable(spark, tmp_path):
    write_table(spark.range(0, 1000, numPartitions=1), str(tmp_path), "damaged")
    [file] = (tmp_path / "damaged.parquet").glob("part-*")
    file.with_name(f".{file.name}.crc").unlink()
    content = file.read_bytes()
    # Deliberately corrupt the first Parquet page.
    file.write_bytes(content[:4] + b"\xff" * 100 + content[104:])
    assert rows(build_catalog(spark, str(tmp_path))) == [
        ("damaged", "unreadable", None)
    ]


def test_charts_use_first_two_columns_as_axes(spark, cluttered, caplog):
    series = build_chart_series(spark, str(cluttered)).orderBy("metric", "position")
    assert rows(series, "x", "y") == [
        (None, 9),
        ("30", 2),
        ("100", 1),
        ("C", 10),
        ("A", 5),
        ("B <&>", 5),
    ]
    assert set(rows(series, "title", "x_label", "y_label")) == {
        ("By Speed Limit", "Speed.Limit", "Total Accidents"),
        ("Top Roads", "Roadname", "Cars Involved"),
    }
    assert all(
        f"no chart for {name}" in caplog.text for name in ("broken", "empty", "words")
    )


def test_charts_are_valid_svg_with_proportional_bars(spark, cluttered):
    assert publish_charts(spark, str(cluttered)) == ["by_speed_limit", "top_roads"]
    svg = ElementTree.parse(cluttered / "charts" / "top_roads.svg")
    assert {"Top Roads", "B <&>"} <= {
        text.text for text in svg.iter(f"{SVG_NAMESPACE}text")
    }
    max_width, *other_widths = (
        float(bar.get("width"))
        for bar in svg.iterfind(f"{SVG_NAMESPACE}g/{SVG_NAMESPACE}rect")
    )
    assert other_widths == [max_width / 2] * 2


def test_long_series_is_paginated(spark, tmp_path):
    write_table(
        spark.range(120).selectExpr("id", "id AS amount"), str(tmp_path), "long"
    )
    pages = render_bar_charts(build_chart_series(spark, str(tmp_path)))
    assert sorted_rows(pages, "page", "bar_count") == [(1, 50), (2, 50), (3, 20)]
    assert publish_charts(spark, str(tmp_path)) == ["long"]
    assert sorted(path.name for path in (tmp_path / "charts").glob("*.svg")) == [
        "long.2.svg",
        "long.3.svg",
        "long.svg",
    ]


def test_missing_results_directory_is_logged_and_not_created(spark, tmp_path, caplog):
    missing_dir = tmp_path / "missing"
    assert build_catalog(spark, str(missing_dir)).isEmpty()
    assert publish_charts(spark, str(missing_dir)) == []
    assert "does not exist" in caplog.text
    assert not missing_dir.exists()

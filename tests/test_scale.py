"""Scalability tests: physical plan shape and the code paths that handle data skew."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadledger import count_metrics
from roadledger.operators.running import running_sum, split_hot_groups
from roadledger.plans import (
    breakdowns,
    changes,
    geography,
    medians,
    metrics,
    quality,
    timelines,
    transform,
)
from roadledger.plans.inputs import clean_accidents
from roadledger.scratch import prepare_lookup_table, create_scratch_dir
from tests.builders import rows, sorted_rows
from tests.comparison import assert_matches_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_metrics_use_single_pruned_scan_and_aggregate_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(count_metrics(clean_accidents(spark, sample_dir)))
    plan_nodes = operators(plan)
    assert plan_nodes.count("Scan") == plan_nodes.count("Exchange") == 1
    assert plan_nodes[plan_nodes.index("Exchange") - 1] == "HashAggregate"
    assert (
        "struct<severity:int,start_time:string,state:string,city:string,weather_condition:string>"
        in plan
    )
    assert (
        "PushedFilters: [IsNotNull(severity), IsNotNull(start_time), IsNotNull(state), IsNotNull(city)]"
        in plan
    )


def test_enrichment_uses_no_shuffles_or_python_udfs(spark, sample_dir, plan_of):
    plan_nodes = operators(plan_of(transform.clean_and_enrich(spark, sample_dir)))
    assert set(plan_nodes) == {"Scan", "Filter", "Generate", "Project", "ColumnarToRow"}


def test_top_n_queries_apply_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "TakeOrderedAndProject" in operators(
        plan_of(metrics.top_cities(spark, sample_dir))
    )
    for query in (
        metrics.categorical_metrics,
        metrics.metrics_by_state,
        breakdowns.top_streets_per_city,
    ):
        assert "WindowGroupLimit Exchange" in " ".join(
            operators(plan_of(query(spark, sample_dir)))
        )


@pytest.mark.parametrize(
    "query, expected",
    [
        (changes.report_history, changes.REPORT_HISTORY_SQL),
        (geography.hotspot_regions, geography.HOTSPOT_REGIONS_SQL),
        (medians.impute_by_state_month, medians.STATE_MONTH_FILL_SQL),
        (metrics.chart_series, metrics.CHART_SERIES_SQL),
        (timelines.peak_open_accidents, timelines.PEAK_OPEN_ACCIDENTS_SQL),
        (quality.duplicate_id_audit, quality.DUPLICATE_IDS_SQL),
        (timelines.duration_percentiles, timelines.DURATION_PERCENTILES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_skew_handling_matches_reference_sql(
    spark, odd_dir, tiny_tasks, query, expected
):
    assert_matches_sql(query(spark, odd_dir), expected, odd_dir)


def test_range_partitioned_running_sum_matches_window_sum(spark, tiny_tasks):
    df = spark.range(300).selectExpr(
        "id", "CASE WHEN id > 150 THEN id div 7 END AS key", "100 - id AS amount"
    )
    window = Window.partitionBy("key")
    expected = df.select(
        "*",
        F.sum("amount").over(window.orderBy(F.desc("id"))),
        F.sum("amount").over(window),
    )
    assert sorted_rows(
        running_sum(df, ["key"], [F.desc("id")], "amount")
    ) == sorted_rows(expected)


def test_only_groups_above_size_threshold_are_hot(spark, tiny_tasks):
    regular_df, hot_df = split_hot_groups(
        spark.range(41).selectExpr("id < 20 AS is_small"), ["is_small"]
    )
    assert (rows(regular_df), rows(hot_df)) == ([(True,)] * 20, [(False,)] * 21)


@pytest.mark.parametrize(
    "text_bytes, join", [(10, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, plan_of, monkeypatch, text_bytes, join
):
    monkeypatch.setattr("roadledger.scratch.BROADCAST_LIMIT_BYTES", 1000)
    lookup_df = spark.range(5).withColumn("text", F.lit("x" * text_bytes))
    assert join in operators(
        plan_of(spark.range(100).join(prepare_lookup_table(lookup_df), "id"))
    )


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in create_scratch_dir(spark, "test")


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(fake_spark, "test")

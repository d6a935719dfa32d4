"""Tests for exact and approximate medians, median imputation and outlier clipping."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadledger.operators.clipping import compute_clipped_ranges
from roadledger.operators.imputation import fill_with_group_medians, fill_with_medians
from roadledger.operators.selection import Median, exact_medians
from roadledger.plans import ingestion, medians, sql, transform
from roadledger.sources.sketch_store import YearlySketchStore
from tests.builders import clean, report, rows, sorted_rows, values
from tests.comparison import assert_matches_sql, run_sql


def compute_lower_median(numbers) -> Median:
    valid_values = sorted(
        number for number in numbers if number is not None and not math.isnan(number)
    )
    return Median(
        statistics.median_low(valid_values) if valid_values else None, len(valid_values)
    )


def collect_readings_by_key(
    data_dir: str, key: str, columns=sql.MEASURES
) -> dict[tuple, list[float]]:
    """Return sorted values from the clean reports by (key, column), excluding null and NaN."""
    result = run_sql(
        f"""WITH {sql.CLEAN_CTE} SELECT {key} AS key, measure, list(value ORDER BY value) AS readings
            FROM ({sql.readings(columns)}) WHERE NOT isnan(value) GROUP BY ALL""",
        data_dir,
    )
    return {(row["key"], row["measure"]): row["readings"] for row in result.to_pylist()}


def assert_rank_within_one_percent(
    value: float | None, sorted_values: list[float], quantile: float = 0.5
) -> None:
    if not sorted_values:
        assert value is None
        return
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert min_rank <= max_rank, "not an observed value"
    assert min_rank <= math.ceil(
        (quantile + 0.01) * len(sorted_values)
    ) and max_rank >= math.floor((quantile - 0.01) * len(sorted_values))


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(*[st.none() | st.floats()] * 4), min_size=1, max_size=30))
def test_exact_medians_of_arbitrary_doubles(spark, numbers):
    columns = dict(zip("abcd", zip(*numbers)))
    df = spark.createDataFrame(
        pa.table({name: pa.array(column, "double") for name, column in columns.items()})
    )
    assert exact_medians(df, list(columns)) == {
        name: compute_lower_median(column) for name, column in columns.items()
    }


def test_exact_medians_requiring_multiple_scans(spark):
    rng = random.Random(1)
    columns = {
        "last bits": [
            40 + rng.choice([1e-3, 1e-8, 1e-13]) * rng.uniform(-1, 1)
            for _ in range(2000)
        ],
        "tiny": [rng.uniform(-1, 2) * 1e-300 for _ in range(2000)],
        "huge": [-1.7e308 + rng.random() * 1e300 for _ in range(2000)],
    }
    result = exact_medians(spark.createDataFrame(pa.table(columns)), list(columns))
    assert result == {
        name: compute_lower_median(column) for name, column in columns.items()
    }


@pytest.mark.parametrize("exact", [False, True])
def test_imputation_selects_columns_by_type_and_preserves_nan(spark, exact):
    input_rows = [
        (1, 1.0, 1, Decimal(1), None),
        *[(n, math.nan, n, Decimal(n), None) for n in (2, 3, 4)],
        (None,) * 5,
    ]
    df = spark.createDataFrame(
        input_rows, "`a.int` int, single float, long bigint, fixed decimal, bare double"
    )
    imputed_df = fill_with_medians(df, exact)
    assert [dtype for _, dtype in imputed_df.dtypes] == [
        "double",
        "double",
        "bigint",
        "decimal(10,0)",
        "double",
    ]
    *other_rows, last_row = rows(imputed_df)
    assert last_row == (2.0, 1.0, None, None, None)
    assert [math.isnan(row[1]) for row in other_rows] == [False, True, True, True]


def test_group_imputation_falls_back_to_state_then_global_median(spark):
    observed_rows = [
        ("A", 1, 10.0),
        ("A", 2, 20.0),
        ("A", 2, 30.0),
        ("B", 1, 40.0),
        ("B", 1, 50.0),
    ]
    null_rows = [("A", 1, None), ("A", 3, None), ("C", 1, None)]
    df = spark.createDataFrame(
        observed_rows + null_rows, "state string, month int, reading double"
    )
    imputed_df = fill_with_group_medians(df, ["reading"], ["state", "month"])
    assert sorted_rows(imputed_df) == sorted(
        [*observed_rows, ("A", 1, 10.0), ("A", 3, 20.0), ("C", 1, 30.0)]
    )


def test_approximate_medians(spark, data_dir):
    readings = collect_readings_by_key(data_dir, "'all'", sql.NUMERIC_COLUMNS)
    result = medians.approx_median(spark, data_dir).collect()
    assert tuple(row.column_name for row in result) == sql.NUMERIC_COLUMNS
    for row in result:
        sorted_values = readings.get(("all", row.column_name), [])
        assert row.value_count == len(sorted_values)
        assert_rank_within_one_percent(row.median_value, sorted_values)


@pytest.mark.parametrize(
    "query",
    [transform.clean_and_enrich, medians.impute_median],
    ids=lambda query: query.__name__,
)
def test_nulls_are_imputed_with_one_approximate_median_per_column(
    spark, data_dir, query
):
    imputed_df = query(spark, data_dir)
    readings = collect_readings_by_key(data_dir, "'all'", sql.NUMERIC_COLUMNS)
    numeric_pdf = imputed_df.select(*sql.NUMERIC_COLUMNS).toPandas()
    fill_exprs = []
    for name in sql.NUMERIC_COLUMNS:
        sorted_values = readings.get(("all", name), [])
        fill_values = list(Counter(numeric_pdf[name].dropna()) - Counter(sorted_values))
        assert len(fill_values) <= 1
        for fill_value in fill_values:
            assert_rank_within_one_percent(fill_value, sorted_values)
        fill_exprs.append(
            f"coalesce({name}::DOUBLE, {repr(str(fill_values[0])) if fill_values else 'NULL'}::DOUBLE) AS {name}"
        )
    expected_sql = (
        f"SELECT * REPLACE ({', '.join(fill_exprs)}) FROM ({sql.cleaned('accidents')})"
    )
    assert_matches_sql(
        imputed_df,
        f"SELECT {', '.join(imputed_df.columns)} FROM ({expected_sql})",
        data_dir,
    )


def test_approximate_quantiles_by_state(spark, data_dir):
    readings = collect_readings_by_key(data_dir, "state")
    result = medians.approx_quantiles_by_state(spark, data_dir).collect()
    assert sorted((row.state, row.measure) for row in result) == sorted(readings)
    for row in result:
        assert row.value_count == len(readings[row.state, row.measure])
        for percentile in (5, 25, 50, 75, 95):
            assert_rank_within_one_percent(
                row[f"p{percentile:02}"],
                readings[row.state, row.measure],
                percentile / 100,
            )


def test_running_medians(spark, data_dir):
    readings = collect_readings_by_key(data_dir, "year")
    years = {year for year, _ in readings}
    result = medians.approx_running_median(spark, data_dir).collect()
    assert len(result) == len(years) * len(sql.MEASURES)
    for row in result:
        cumulative_values = sorted(
            value
            for year in years
            if year <= row.year
            for value in readings.get((year, row.measure), [])
        )
        assert row.value_count == len(cumulative_values)
        assert_rank_within_one_percent(row.median_value, cumulative_values)


def test_sketch_store_upserts_years_incrementally(spark, tmp_path):
    sketches = YearlySketchStore(spark, str(tmp_path))
    for year, temperatures in [
        (2020, [1.0, 2.0, 3.0]),
        (2021, [99.0]),
        (2021, [4.0, 5.0]),
    ]:
        reports = clean(
            spark,
            [report(start_time=f"{year}-01-01", temperature_f=t) for t in temperatures],
        )
        sketches.add_years(reports, ["temperature_f"])
    running_medians = sketches.running_medians()
    assert sorted_rows(running_medians, "year", "value_count", "median_value") == [
        (2020, 3, 2.0),
        (2021, 5, 3.0),
    ]


def clip(numbers: list[float]) -> list[float]:
    mean = statistics.mean(numbers)
    stddev = statistics.pstdev(numbers)
    inliers = [number for number in numbers if abs(number - mean) <= 4 * stddev]
    return inliers if inliers == numbers else clip(inliers)


def test_clipping_matches_reference_implementation(spark, data_dir, task_size):
    expected = {}
    for key, readings in collect_readings_by_key(
        data_dir, "state", medians.CLIPPED_MEASURES
    ).items():
        if finite := [value for value in readings if math.isfinite(value)]:
            inliers = clip(finite)
            expected[key] = pytest.approx(
                (
                    len(finite),
                    len(inliers),
                    inliers[0],
                    inliers[-1],
                    statistics.mean(inliers),
                )
            )
    assert {
        row[:2]: row[2:] for row in rows(medians.outlier_clipping(spark, data_dir))
    } == expected


def test_clipping_iterates_until_convergence(spark, task_size):
    groups = {
        "a masked by larger faults": [*map(float, range(100)), 1e3, 1e6, 1e300],
        "b exactly at the limit": [0.1] * 16 + [0.8],
        "c beyond the limit": [0.1] * 17 + [0.8],
        "d all equal": [0.1] * 30,
    }
    df = spark.createDataFrame(
        [(name, x) for name, group in groups.items() for x in group], ["state", "x"]
    )
    assert values(compute_clipped_ranges(df, ["x"]).orderBy("state"), "kept_count") == [
        100,
        17,
        17,
        30,
    ]


def test_clipping_handles_sum_overflow(spark, task_size):
    readings = [float(i % 50) for i in range(398)]
    df = spark.createDataFrame(
        [("AA", x) for x in [*readings, 1e308, 1e308]], ["state", "x"]
    )
    mean = pytest.approx(statistics.mean(readings))
    assert rows(compute_clipped_ranges(df, ["x"])) == [
        ("AA", "x", 400, 398, 0, 49, mean)
    ]


def test_extra_csv_columns_are_imputed_with_medians(spark, sample_dir):
    imputed_table = ingestion.csv_to_enriched_table(spark, sample_dir).toArrow()
    # Empty strings are read from CSV as null.
    exported_sql = sql.cleaned("accidents WHERE state <> '' AND city <> ''")
    for name in (
        "start_lat",
        "distance_mi",
        "lanes_blocked",
        "traffic_volume",
        "zipcode",
    ):
        input_column = run_sql(
            f"SELECT {name}::VARCHAR::DOUBLE AS x FROM ({exported_sql})", sample_dir
        )["x"]
        observed = sorted(
            x for x in input_column.drop_null().to_pylist() if not math.isnan(x)
        )
        [(median, imputed_count)] = (
            Counter(x for x in imputed_table[name].to_pylist() if not math.isnan(x))
            - Counter(observed)
        ).items()
        assert imputed_count == input_column.null_count
        assert_rank_within_one_percent(median, observed)

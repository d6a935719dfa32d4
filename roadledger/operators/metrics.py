"""Published metrics, each a count of clean reports grouped by one key.

Compute a single metric with ``metric_table``, or several in one scan and one shuffle with
``count_metrics``. The latter returns untruncated counts in long format, so they can be stored and updated
incrementally; limits and ordering are applied last.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.functions.quoting import literal, quoted

COUNT_HEADING = "Total_Accidents"


@dataclass(frozen=True)
class Metric:
    """A count of reports by ``key``, published as the dataset ``name`` with ``heading`` as its key column.

    Calendar metrics have integer keys and are sorted by key. Other metrics have string keys and are sorted
    by count descending, then key ascending. Null keys are excluded. ``has_fixed_keys`` means the keys come
    from a small, fixed set of labels, regardless of data volume.
    """

    name: str
    key: str
    heading: str
    is_calendar: bool = False
    limit: int | None = None
    has_fixed_keys: bool = False

    @property
    def key_type(self) -> str:
        return "int" if self.is_calendar else "string"


BY_YEAR = Metric("accidents_by_year", "year", "Year", is_calendar=True)
BY_MONTH = Metric("accidents_by_month", "month", "Month", is_calendar=True)
BY_DAYOFWEEK = Metric(
    "accidents_by_dayofweek", "dayofweek", "DayOfWeek", is_calendar=True
)
TOP_STATES = Metric("top_states", "state", "State", limit=10)
TOP_CITIES = Metric("top_cities", "city", "City", limit=10)
TOP_WEATHER = Metric("top_weather", "weather_condition", "Weather_Condition", limit=15)
BY_SEVERITY = Metric(
    "severity_distribution",
    "severity_category",
    "Severity_Category",
    has_fixed_keys=True,
)
BY_TIME_PERIOD = Metric(
    "time_period_distribution", "time_period", "Time_Period", has_fixed_keys=True
)

TEMPORAL_METRICS = (BY_YEAR, BY_MONTH, BY_DAYOFWEEK)
CATEGORICAL_METRICS = (TOP_STATES, TOP_CITIES, TOP_WEATHER, BY_SEVERITY, BY_TIME_PERIOD)
METRICS = TEMPORAL_METRICS + CATEGORICAL_METRICS


def _format_metric(
    counts: DataFrame, metric: Metric, key_expr: str, count_col: str
) -> DataFrame:
    """Apply the metric's output column names and sort order. With a limit this is a top-k, not a full sort."""
    heading = quoted(metric.heading)
    order_by = [heading] if metric.is_calendar else [F.desc(COUNT_HEADING), heading]
    table = counts.selectExpr(
        f"{key_expr} AS {heading}", f"{count_col} AS {COUNT_HEADING}"
    )
    if metric.limit is not None:
        return table.orderBy(*order_by).limit(metric.limit)
    # Sort small results in one partition: it avoids sampling and a shuffle, and a single file reads back in order.
    is_small = metric.is_calendar or metric.has_fixed_keys
    return (
        table.coalesce(1).sortWithinPartitions(*order_by)
        if is_small
        else table.orderBy(*order_by)
    )


def metric_table(reports: DataFrame, metric: Metric) -> DataFrame:
    """Compute one metric from clean reports as a sorted table of its key and ``Total_Accidents``."""
    key = quoted(metric.key)
    return _format_metric(
        reports.filter(f"{key} IS NOT NULL").groupBy(key).count(), metric, key, "count"
    )


def count_metrics(
    reports: DataFrame,
    metrics: Sequence[Metric] = METRICS,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count all metrics in one aggregation, returning ``*by, metric, metric_key, total_accidents``.

    ``metric_key`` is a string, or null for reports without the key. If ``weight`` is given, that column is
    summed instead of counting rows. Also supports streaming DataFrames.

    Each report is counted once per metric under a compact grouping key: metric index, integer key and string
    key. Spark aggregates these about twice as fast as the wide, mostly null keys of grouping sets.
    """
    stack_args, key_exprs = [], []
    for index, metric in enumerate(metrics, start=1):
        key = quoted(metric.key)
        stack_args.append(
            f"{index}, int({key}), ''"
            if metric.is_calendar
            else f"{index}, 0, string({key})"
        )
        key_exprs.append("string(_number)" if metric.is_calendar else "_text")
    stacked = reports.selectExpr(
        *by,
        f"{weight or 1} AS _weight",
        f"stack({len(metrics)}, {', '.join(stack_args)}) AS (_slot, _number, _text)",
    )
    # Deriving metric_key from an aggregate blocks predicate pushdown, which would run filters on every report.
    return (
        stacked.groupBy(*by, "_slot", "_number", "_text")
        .agg(
            F.expr(
                f"elt(_slot, {', '.join(literal(metric.name) for metric in metrics)}) AS metric"
            ),
            F.expr(f"elt(max(_slot), {', '.join(key_exprs)}) AS metric_key"),
            F.expr("sum(_weight) AS total_accidents"),
        )
        .drop("_slot", "_number", "_text")
    )


def metric_tables(
    counts: DataFrame, metrics: Sequence[Metric] = METRICS
) -> dict[str, DataFrame]:
    """Split the output of ``count_metrics`` into sorted two-column tables, keyed by metric name."""

    def build_table(metric: Metric) -> DataFrame:
        metric_counts = counts.filter(
            f"metric = {literal(metric.name)} AND metric_key IS NOT NULL"
        )
        return _format_metric(
            metric_counts,
            metric,
            f"try_cast(metric_key AS {metric.key_type})",
            "total_accidents",
        )

    return {metric.name: build_table(metric) for metric in metrics}


def _lookup_by_metric(exprs_by_metric: dict[str, str]) -> Column:
    """Map each row's metric to its integer expression, or null if the metric has no entry."""
    cases = " ".join(
        f"WHEN {literal(name)} THEN {expr}" for name, expr in exprs_by_metric.items()
    )
    return F.expr(f"CASE metric {cases} END" if cases else "int(NULL)")


def rank_metrics(
    counts: DataFrame, metrics: Sequence[Metric] = METRICS, by: Sequence[str] = ()
) -> DataFrame:
    """Drop null keys from ``count_metrics`` output, apply each metric's limit and add a 1-based ``position``."""
    limits = {
        metric.name: metric.limit for metric in metrics if metric.limit is not None
    }
    calendar_key = _lookup_by_metric(
        {m.name: "try_cast(metric_key AS int)" for m in metrics if m.is_calendar}
    )
    order_by = [calendar_key, F.desc("total_accidents"), "metric_key"]
    filtered = counts.filter("metric_key IS NOT NULL")
    if limits:
        # Comparing the rank with a constant lets Spark apply the limit before the shuffle. For metrics
        # without a limit, each key gets its own window partition, so all rows pass the filter.
        limit = _lookup_by_metric({name: str(size) for name, size in limits.items()})
        limit_window = Window.partitionBy(
            *by, "metric", F.when(F.isnull(limit), F.expr("metric_key"))
        )
        ranked = filtered.withColumns(
            {
                "position": F.row_number().over(limit_window.orderBy(*order_by)),
                "cut": limit,
            }
        )
        filtered = ranked.filter(
            f"position <= {max(1, *limits.values())} AND position <= coalesce(cut, 1)"
        )
    position = F.row_number().over(Window.partitionBy(*by, "metric").orderBy(*order_by))
    return filtered.select(*counts.columns, position.alias("position"))

"""Reporting job that renders each dataset in a result folder as a titled, sorted bar chart."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from roadledger.functions.quoting import literal, quoted
from roadledger.operators.drawing import render_bar_charts
from roadledger.operators.running import add_row_number
from roadledger.session import create_small_dataframe
from roadledger.sources.files import Files
from roadledger.sources.metric_store import Dataset, discover_datasets
from roadledger.sources.tables import read_table, write_table

logger = logging.getLogger(__name__)

_BAR_SCHEMA = "metric string, title string, x_label string, y_label string, x string, y bigint, x_number double"


def format_title(name: str) -> str:
    """Convert a dataset or column name to title case, e.g. ``top_states`` to ``Top States``."""
    return name.replace("_", " ").title()


def _get_skip_reason(dataset: Dataset) -> str | None:
    if dataset.status != "ok":
        return f"it is {dataset.status}"
    fields = dataset.table.schema.fields
    if len(fields) < 2 or not isinstance(fields[1].dataType, NumericType):
        return "its second column is not a number"
    return None


def _select_bar_rows(dataset: Dataset) -> DataFrame:
    x, y = dataset.table.schema.fields[:2]
    return dataset.table.selectExpr(
        *map(
            literal,
            (
                dataset.name,
                format_title(dataset.name),
                format_title(x.name),
                format_title(y.name),
            ),
        ),
        f"string({quoted(x.name)})",
        quoted(y.name),
        f"double({quoted(x.name) if isinstance(x.dataType, NumericType) else 'NULL'})",
    )


def build_chart_series(spark: SparkSession, result_dir: str) -> DataFrame:
    """Return one row per bar, with columns ``metric, title, x_label, y_label, x, y, position``.

    The axes are a dataset's first two columns. Bars are sorted by key if it is numeric, and otherwise by
    descending ``y``. Datasets that cannot be charted are logged and skipped.
    """
    series = [create_small_dataframe(spark, [], _BAR_SCHEMA)]
    for dataset in discover_datasets(spark, result_dir):
        if skip_reason := _get_skip_reason(dataset):
            logger.warning("no chart for %s: %s", dataset.name, skip_reason)
        else:
            series.append(_select_bar_rows(dataset))
    bars_df = add_row_number(
        reduce(DataFrame.union, series),
        ["metric"],
        ["x_number", F.desc("y"), "x"],
        "position",
    )
    return bars_df.selectExpr(
        "metric", "title", "x_label", "y_label", "x", "y", "int(position) AS position"
    )


def publish_charts(spark: SparkSession, result_dir: str) -> list[str]:
    """Write the charts for a result folder to ``<result_dir>/charts`` and return their names.

    The ``series`` table holds the bar data and ``pages`` holds the rendered SVGs. Each chart is also written as
    ``<metric>.svg``, with additional pages in ``<metric>.2.svg`` and so on.
    """
    series_df = build_chart_series(spark, result_dir)
    charts_dir = f"{result_dir}/charts"
    if series_df.isEmpty():
        logger.warning("nothing to chart in %s", result_dir)
        return []
    write_table(series_df, charts_dir, "series")
    write_table(render_bar_charts(series_df), charts_dir, "pages")
    files, chart_names = Files(spark), set()
    for page in read_table(spark, charts_dir, "pages").toLocalIterator():
        name = page.metric if page.page == 1 else f"{page.metric}.{page.page}"
        files.create(f"{charts_dir}/{name}.svg", page.svg, overwrite=True)
        chart_names.add(page.metric)
    logger.info("charted %d datasets in %s", len(chart_names), charts_dir)
    return sorted(chart_names)

"""SVG bar chart rendering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.quoting import literal

# Longer series are paginated, with the same scale on every page.
BARS_PER_PAGE = 50

_ROW_HEIGHT = 24
_TOP_MARGIN = 76
_MAX_BAR_WIDTH = 500
_BAR_TEMPLATE = (
    '<g transform="translate(260 %d)"><text x="-8" y="13" text-anchor="end">%s</text>'
    '<rect width="%.1f" height="18" fill="#2a78d6"/><text x="%.1f" y="13">%s</text></g>'
)
_PAGE_TEMPLATE = (
    '<svg xmlns="http://www.w3.org/2000/svg" width="900" height="%d" font-family="sans-serif" font-size="12">'
    '<rect width="100%%" height="100%%" fill="white"/>'
    '<text x="450" y="30" text-anchor="middle" font-size="18" font-weight="bold">%s</text>'
    '<g fill="#555"><text x="252" y="64" text-anchor="end">%s</text><text x="260" y="64">%s</text></g>%s</svg>'
)


def _escape_xml(column: str) -> str:
    printable = rf"regexp_replace(coalesce({column}, '(none)'), r'\p{{Cntrl}}', ' ')"
    return f"replace(replace(replace({printable}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"


def render_bar_charts(series: DataFrame) -> DataFrame:
    """Render ``build_chart_series`` output as labelled horizontal bars, returning ``metric, page, bar_count, svg``."""
    scales = series.groupBy("metric").agg(
        F.expr(f"try_divide({_MAX_BAR_WIDTH}, greatest(max(y), 0)) AS scale")
    )
    bars = series.join(scales, "metric").selectExpr(
        "*",
        f"int((position - 1) div {BARS_PER_PAGE} + 1) AS page",
        f"{_TOP_MARGIN} + {_ROW_HEIGHT} * pmod(position - 1, {BARS_PER_PAGE}) AS top",
        "double(greatest(y * scale, 0)) AS length",
    )
    bar_expr = f"""format_string({literal(_BAR_TEMPLATE)}, top, {_escape_xml("x")}, length, length + 6,
                            {_escape_xml("format_number(y, '#,##0.###')")})"""
    page_expr = f"""format_string({literal(_PAGE_TEMPLATE)}, {_TOP_MARGIN} + {_ROW_HEIGHT} * (count(*) + 1),
                             {", ".join(map(_escape_xml, ("title", "x_label", "y_label")))},
                             listagg(bar) WITHIN GROUP (ORDER BY position))"""
    return (
        bars.withColumn("bar", F.expr(bar_expr))
        .groupBy("metric", "page", "title", "x_label", "y_label")
        .agg(F.expr("int(count(*)) AS bar_count"), F.expr(f"{page_expr} AS svg"))
        .select("metric", "page", "bar_count", "svg")
    )

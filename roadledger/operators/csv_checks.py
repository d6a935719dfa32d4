"""Profiling and validation of archived CSV lines before they are loaded.

``files`` has a ``file_id`` and ``header_line`` per file, and ``lines`` has ``line_id, file_id, line_text``.
Lines are checked independently and pre-aggregated before any shuffle, so skewed file sizes are not a problem.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.functions.csv_fields import (
    field_count,
    compatible_types_mask,
    first_fitting_type,
    split_fields,
)
from roadledger.functions.numbers import parse_field
from roadledger.functions.quoting import literal
from roadledger.functions.times import parse_timestamp
from roadledger.schema import (
    COLUMN_TO_HEADER,
    MEASURES,
    METRIC_INPUTS,
    REPORT_COLUMNS,
    REPORT_FIELDS,
    TIME_COLUMNS,
)
from roadledger.scratch import prepare_lookup_table

_NOT_BLANK = "trim(line_text) <> ''"


def _max_column_count(files: DataFrame) -> int:
    return files.select(F.max(field_count("header_line"))).first()[0] or 1


def _split_fields(
    df: DataFrame, input_col: str, output_col: str, max_columns: int
) -> DataFrame:
    """Add the first ``max_columns`` fields of each line as an array column."""
    return df.withColumn(output_col, split_fields(input_col, max_columns)).withColumn(
        output_col, F.expr(f"array({output_col}.*)")
    )


def _parse_headers(files: DataFrame, max_columns: int) -> DataFrame:
    """Parse each file's header into a ``column_count`` and a null-padded array of column ``names``."""
    headers = files.select(
        "file_id",
        "header_line",
        F.zeroifnull(field_count("header_line")).alias("column_count"),
    )
    return _split_fields(headers, "header_line", "names", max_columns)


def profile_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each file's columns, rows, and blank, short and long lines, and list missing required columns."""
    missing = F.array_except(
        F.lit([COLUMN_TO_HEADER[column] for column in METRIC_INPUTS]), "names"
    )
    headers = _parse_headers(files, _max_column_count(files)).select(
        "file_id", "column_count", F.array_join(missing, ",").alias("missing_columns")
    )
    width_counts = lines.groupBy(
        "file_id", F.when(F.expr(_NOT_BLANK), field_count("line_text")).alias("width")
    ).count()
    conditions = {
        "row_count": "width IS NOT NULL",
        "blank_lines": "width IS NULL",
        "short_rows": "width < column_count",
        "long_rows": "width > column_count",
    }
    count_exprs = [
        F.expr(
            f"coalesce(sum(count) FILTER (WHERE column_count > 0 AND {condition}), 0) AS {name}"
        )
        for name, condition in conditions.items()
    ]
    profile = (
        headers.join(width_counts, "file_id", "left")
        .groupBy(*headers.columns)
        .agg(*count_exprs)
    )
    return profile.select("file_id", "column_count", *conditions, "missing_columns")


def infer_column_types(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the non-empty values per file and column position, and infer the narrowest type that fits them all.

    All lines are used and fields are not trimmed, so a single repeated header makes all its columns strings.
    """
    max_columns = _max_column_count(files)
    columns = _parse_headers(files, max_columns).selectExpr(
        "file_id", "posexplode(slice(names, 1, column_count)) AS (index, name)"
    )
    column_stats = (
        _split_fields(lines, "line_text", "fields", max_columns)
        .selectExpr("file_id", "posexplode_outer(fields) AS (index, field)")
        .filter("field IS NOT NULL")
        .groupBy("file_id", "index")
        .agg(
            F.bit_and(compatible_types_mask("field")).alias("fitting"),
            F.expr("count(*) AS value_count"),
        )
    )
    return columns.join(column_stats, ["file_id", "index"], "left").select(
        "file_id",
        F.expr("index + 1 AS position"),
        F.expr("coalesce(name, '') AS column_name"),
        first_fitting_type("fitting").alias("inferred_type"),
        F.expr("coalesce(value_count, 0) AS value_count"),
    )


def validate_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse non-blank lines into typed report columns, with the first failed check, if any, in ``reason``."""
    max_columns = _max_column_count(files)
    index_exprs = [
        f"int(array_position(names, {literal(f.header)})) - 1 AS {f.name}_at"
        for f in REPORT_FIELDS
    ]
    layouts = (
        _parse_headers(files, max_columns)
        .filter("header_line IS NOT NULL")
        .selectExpr("*", *index_exprs)
        .drop("names")
    )
    text_exprs = [f"get(fields, {name}_at) AS {name}_text" for name in REPORT_COLUMNS]
    parsed_df = (
        _split_fields(lines.filter(_NOT_BLANK), "line_text", "fields", max_columns)
        .join(prepare_lookup_table(layouts), "file_id")
        .selectExpr("*", *text_exprs)
        .withColumns(
            {
                field.name: parse_field(f"{field.name}_text", field.type)
                for field in REPORT_FIELDS
            }
        )
    )

    def has_parse_error(*names: str) -> Column:
        return F.expr(
            " OR ".join(f"{name}_text IS NOT NULL AND {name} IS NULL" for name in names)
        )

    invalid_start, invalid_end = (
        F.isnotnull(name) & F.isnull(parse_timestamp(name)) for name in TIME_COLUMNS
    )
    reason = (
        F.when(F.expr("line_text = header_line"), "stray_header")
        .when(field_count("line_text") != F.col("column_count"), "field_count")
        .when(has_parse_error("severity"), "bad_severity")
        .when(has_parse_error(*MEASURES), "bad_measure")
        .when(invalid_start | invalid_end, "bad_time")
    )
    return parsed_df.select(
        "line_id", "file_id", reason.alias("reason"), "line_text", *REPORT_COLUMNS
    )

"""Queries that read, validate and ingest CSV deliveries."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadledger.jobs.csv_input import DEFAULT_INPUT_FILE, CsvInput
from roadledger.jobs.enrichment import run_enrichment
from roadledger.jobs.metrics import run_multi_source_metrics, run_metrics
from roadledger.operators.csv_checks import (
    infer_column_types,
    validate_lines,
    profile_files,
)
from roadledger.operators.layout import (
    materialize_with_stats,
    get_default_num_partitions,
    maybe_repartition,
)
from roadledger.plans import sql
from roadledger.plans.inputs import archived_deliveries, raw_accidents
from roadledger.schema import REPORT_COLUMNS
from roadledger.scratch import create_scratch_dir
from roadledger.session import create_small_dataframe
from roadledger.sources.csv_archive import RestoredArchive, restore_archive
from roadledger.sources.csv_reports import (
    CsvFile,
    classify_files_by_header,
    choose_source,
    describe_files,
    list_files,
    read_with_inferred_schema,
    write_reports,
)
from roadledger.sources.files import Files
from roadledger.sources.metric_store import read_metrics
from roadledger.sources.quarantine import write_validated_lines
from roadledger.streaming.csv_landing import ingest_landed_reports, read_landed_reports
from roadledger.streaming.replay import MIN_WAVES, land_in_waves

logger = logging.getLogger(__name__)

_EXTRA_NUMERIC_COLUMNS = (
    "start_lat",
    "start_lng",
    "distance_mi",
    "lanes_blocked",
    "traffic_volume",
    "zipcode",
)
_HEADERS = (
    "ID,Severity,Start_Time,End_Time,State,City,County,Weather_Condition,Temperature(F),Humidity(%),Pressure(in),"
    "Visibility(mi),Wind_Speed(mph),Precipitation(in),Sunrise_Sunset,Civil_Twilight,Nautical_Twilight"
).split(",")
_IS_INTEGER = r"regexp_full_match(@, '[+-]?\d+')"
_IS_DECIMAL = r"regexp_full_match(@, ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN) *')"
_SEVERITY_EXPR = sql.expand_template(
    f"CASE WHEN {_IS_INTEGER} THEN try_cast(@ AS INT) END", ("severity",)
)
_FIELDS_EXPR = r"""[nullif(CASE WHEN field LIKE '"%' THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                           ELSE field END, '')
               FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1)]"""
ARCHIVED_RECORDS_CTES = f"""
files AS (SELECT *, string_split(header_line, ',') AS names FROM csv_files),
lines AS (SELECT *, {_FIELDS_EXPR} AS fields FROM csv_lines JOIN files USING (file_id) WHERE header_line IS NOT NULL),
records AS (SELECT * FROM lines WHERE trim(line_text, ' ') <> ''),
texts AS (
    SELECT *, {", ".join(f"fields[list_position(names, '{h}')] AS {c}" for h, c in zip(_HEADERS, sql.REPORT))}
    FROM records),
typed AS (
    SELECT * REPLACE ({_SEVERITY_EXPR} AS severity,
                      {sql.expand_template(f"CASE WHEN {_IS_DECIMAL} THEN try_cast(@ AS DOUBLE) END AS @", sql.MEASURES)})
    FROM (SELECT file_id, {sql.expand_template("@", sql.REPORT)} FROM texts)),
chosen AS (
    SELECT * FROM csv_files WHERE header_line IS NOT NULL
    QUALIFY is_primary = max(is_primary) OVER (PARTITION BY delivery))"""


def _restore_deliveries(spark: SparkSession, data_dir: str) -> RestoredArchive:
    return restore_archive(
        archived_deliveries(spark, data_dir),
        f"{create_scratch_dir(spark, 'deliveries')}/files",
    )


def _count_rows_per_file(archive: RestoredArchive, files: list[CsvFile]) -> DataFrame:
    return archive.read(files).groupBy("file_id").agg(F.expr("count(*) AS row_count"))


def csv_to_metric_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the snapshot as CSV, run the metrics job on it, and read back the eight metric datasets."""
    scratch_dir = create_scratch_dir(spark, "csv-metrics")
    write_reports(
        raw_accidents(spark, data_dir), f"{scratch_dir}/input/{DEFAULT_INPUT_FILE}"
    )
    run_metrics(
        spark,
        CsvInput(f"{scratch_dir}/input", multi_line=True),
        f"{scratch_dir}/output",
    )
    return read_metrics(spark, f"{scratch_dir}/output")


_EMPTY_AS_NULL_SUBQUERY = f"""(SELECT * REPLACE ({sql.expand_template("nullif(@, '') AS @", ("id", *sql.LABELS))}) FROM accidents)"""
CSV_METRICS_SQL = (
    f"WITH clean AS ({sql.cleaned(_EMPTY_AS_NULL_SUBQUERY)}) {sql.PUBLISHED_METRICS}"
)


def csv_to_enriched_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the snapshot as CSV, run the enrichment job on it, and return the typed and imputed extra columns.

    Extra columns not inferred as numeric are returned as all nulls.
    """
    scratch_dir = create_scratch_dir(spark, "csv-enrichment")
    write_reports(
        raw_accidents(spark, data_dir), f"{scratch_dir}/input/{DEFAULT_INPUT_FILE}"
    )
    enriched = run_enrichment(
        spark,
        CsvInput(f"{scratch_dir}/input", multi_line=True),
        f"{scratch_dir}/tables",
    ).reports
    numeric_cols = {
        name for name, dtype in enriched.dtypes if dtype in ("bigint", "double")
    }
    extra_exprs = [
        f"double({name if name in numeric_cols else 'NULL'}) AS {name}"
        for name in _EXTRA_NUMERIC_COLUMNS
    ]
    return enriched.selectExpr(
        "id", "start_time", "state", "city", *extra_exprs, "description"
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report columns as CSV and read them back with an inferred schema."""
    path = f"{create_scratch_dir(spark, 'csv-export')}/{DEFAULT_INPUT_FILE}"
    write_reports(raw_accidents(spark, data_dir).select(*REPORT_COLUMNS), path)
    return read_with_inferred_schema(spark, [path], multiLine="true")


CSV_ROUND_TRIP_SQL = f"""
SELECT * REPLACE (nullif(start_time, '') AS start_time, nullif(end_time, '') AS end_time)
FROM (SELECT {sql.expand_template("@", sql.REPORT)} FROM {_EMPTY_AS_NULL_SUBQUERY})"""


def csv_deliveries_to_metric_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore all archived deliveries, run the metrics job on them, and read back the eight metric datasets."""
    output_dir = create_scratch_dir(spark, "metrics")
    run_multi_source_metrics(
        spark, _restore_deliveries(spark, data_dir).deliveries(), output_dir
    )
    return read_metrics(spark, output_dir)


DELIVERY_METRICS_SQL = f"""
WITH {ARCHIVED_RECORDS_CTES}, clean AS ({sql.cleaned("typed SEMI JOIN chosen USING (file_id)")}) {sql.PUBLISHED_METRICS}"""


def csv_ingest(
    spark: SparkSession, data_dir: str, partitions: int | None = None
) -> DataFrame:
    """Restore all archived files, read them into a typed DataFrame in one pass, and log its size statistics."""
    archive = _restore_deliveries(spark, data_dir)
    files = describe_files(spark, map(archive.path, archive.files))
    reports, stats = materialize_with_stats(
        maybe_repartition(archive.read(files), partitions)
    )
    logger.info("%d rows, %d columns, %d partitions", *stats)
    return reports


def evenly_spread_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``csv_ingest`` with at least 16 evenly sized partitions, regardless of input file sizes."""
    return csv_ingest(spark, data_dir, get_default_num_partitions(spark))


CSV_REPORTS_SQL = f"WITH {ARCHIVED_RECORDS_CTES} SELECT * FROM typed"


def source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's selected source (primary file or fallback directory) with file and row counts."""
    archive = _restore_deliveries(spark, data_dir)
    sources = {
        delivery.name: choose_source(spark, delivery)
        for delivery in archive.deliveries()
    }
    selected_sources = create_small_dataframe(
        spark,
        [
            (name, source.kind, list({*map(archive.file_id, source.files)}))
            for name, source in sources.items()
        ],
        "delivery string, source string, file_ids array<bigint>",
    )
    row_counts = _count_rows_per_file(
        archive, [file for source in sources.values() for file in source.files]
    )
    return (
        selected_sources.withColumn("file_id", F.explode_outer("file_ids"))
        .join(row_counts, "file_id", "left")
        .groupBy("delivery", "source")
        .agg(
            F.expr("count(file_id) AS file_count"),
            F.expr("coalesce(sum(row_count), 0) AS row_count"),
        )
    )


SOURCE_CHOICE_SQL = f"""
WITH {ARCHIVED_RECORDS_CTES}
SELECT deliveries.delivery,
       CASE bool_or(chosen.is_primary) WHEN true THEN 'primary' WHEN false THEN 'fallback' ELSE 'none' END AS source,
       count(DISTINCT chosen.file_id) AS file_count, count(line_id) AS row_count
FROM (SELECT DISTINCT delivery FROM csv_files) AS deliveries
LEFT JOIN chosen USING (delivery) LEFT JOIN records ON records.file_id = chosen.file_id
GROUP BY ALL"""


def csv_directory_scan(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Read each fallback directory as one table and return the status and number of rows read for each file."""
    archive = _restore_deliveries(spark, data_dir)
    status_rows, accepted_files = [], []
    for delivery in archive.deliveries():
        files = sorted(list_files(spark, delivery.fallback_folder), key=archive.file_id)
        statuses = classify_files_by_header(files, strict)
        status_rows += {
            (delivery.name, archive.file_id(file), status)
            for file, status in statuses.items()
        }
        accepted_files += [
            file for file, status in statuses.items() if status == "read"
        ]
    return (
        create_small_dataframe(
            spark, status_rows, "delivery string, file_id bigint, status string"
        )
        .join(_count_rows_per_file(archive, accepted_files), "file_id", "left")
        .selectExpr(
            "delivery", "file_id", "status", "coalesce(row_count, 0) AS row_count"
        )
        .withColumn(
            "folder_rows", F.sum("row_count").over(Window.partitionBy("delivery"))
        )
    )


FOLDER_SCAN_SQL = f"""
WITH {ARCHIVED_RECORDS_CTES},
verdicts AS (
    SELECT delivery, file_id,
           CASE WHEN header_line IS NULL THEN 'empty'
                WHEN header_line = arg_min(header_line, file_id) OVER (PARTITION BY delivery) THEN 'read'
                ELSE 'refused' END AS status
    FROM csv_files WHERE NOT is_primary),
counted AS (
    SELECT *, (SELECT count(*) FROM records WHERE file_id = verdicts.file_id AND status = 'read') AS row_count
    FROM verdicts)
SELECT *, (sum(row_count) OVER (PARTITION BY delivery))::BIGINT AS folder_rows FROM counted"""


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each archived file: row and column counts, ragged rows and missing required columns."""
    return profile_files(*archived_deliveries(spark, data_dir))


FILE_PROFILE_SQL = f"""
WITH {ARCHIVED_RECORDS_CTES}
SELECT file_id, coalesce(len(names), 0)::INT AS column_count,
       (SELECT count(*) FROM records WHERE file_id = files.file_id) AS row_count,
       (SELECT count(*) FROM csv_lines
        WHERE file_id = files.file_id AND names IS NOT NULL AND trim(line_text, ' ') = '') AS blank_lines,
       (SELECT count(*) FROM records WHERE file_id = files.file_id AND len(fields) < len(names)) AS short_rows,
       (SELECT count(*) FROM records WHERE file_id = files.file_id AND len(fields) > len(names)) AS long_rows,
       concat_ws(',', {sql.expand_template("CASE WHEN list_contains(names, '@') IS NOT TRUE THEN '@' END",
                                (*_HEADERS[1:6], "Weather_Condition"))}) AS missing_columns
FROM files"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in each archived file."""
    return infer_column_types(*archived_deliveries(spark, data_dir))


INFERRED_TYPES_SQL = rf"""
WITH {ARCHIVED_RECORDS_CTES},
columns AS (SELECT file_id, generate_subscripts(names, 1)::INT AS position, unnest(names) AS column_name FROM files),
cells AS (SELECT file_id, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS cell FROM lines),
fits AS (
    SELECT *, {_IS_INTEGER.replace("@", "cell")} AS is_integer, {sql.parse_timestamp("cell")} IS NOT NULL AS is_time
    FROM cells WHERE cell IS NOT NULL)
SELECT file_id, position, column_name,
       CASE WHEN bool_and(is_integer AND try_cast(cell AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(is_integer AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and({_IS_DECIMAL.replace("@", "cell")}) THEN 'double'
            WHEN bool_and(is_time AND regexp_full_match(cell, '\d{{4}}-\d\d-\d\d')) THEN 'date'
            WHEN bool_and(is_time) THEN 'timestamp'
            WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(cell) AS value_count
FROM columns LEFT JOIN fits USING (file_id, position) GROUP BY ALL"""


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid archived lines into a typed table, and quarantine and return the invalid ones."""
    validated_lines = validate_lines(*archived_deliveries(spark, data_dir))
    return write_validated_lines(
        validated_lines, f"{create_scratch_dir(spark, 'quarantine')}/lines"
    ).quarantined


QUARANTINED_LINES_SQL = f"""
WITH {ARCHIVED_RECORDS_CTES}
SELECT line_id, file_id,
       CASE WHEN line_text = header_line THEN 'stray_header'
            WHEN len(fields) <> len(names) THEN 'field_count'
            WHEN severity IS NOT NULL AND {_SEVERITY_EXPR} IS NULL THEN 'bad_severity'
            WHEN {sql.expand_template(f"NOT {_IS_DECIMAL}", sql.MEASURES, " OR ")} THEN 'bad_measure'
            WHEN start_time IS NOT NULL AND {sql.parse_timestamp("start_time")} IS NULL
              OR end_time IS NOT NULL AND {sql.parse_timestamp("end_time")} IS NULL THEN 'bad_time' END AS reason,
       line_text
FROM texts WHERE reason IS NOT NULL"""


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived deliveries into a landing directory in batches and return the table ingested by the stream."""
    output_dir = create_scratch_dir(spark, "csv-stream")
    landing_dir = create_scratch_dir(spark, "landing")
    schema = """file_id bigint, id string, severity int, start_time timestamp,
                state string, city string, weather_condition string"""
    deliveries = Files(spark).matching(
        _restore_deliveries(spark, data_dir).root, "delivery_no=*"
    )
    batches = [deliveries[i::MIN_WAVES] for i in range(MIN_WAVES)]
    land_in_waves(
        spark,
        batches,
        landing_dir,
        ingest_landed_reports(spark, landing_dir, output_dir, schema),
    )
    return read_landed_reports(spark, output_dir, schema)


LANDED_REPORTS_SQL = f"""
WITH {ARCHIVED_RECORDS_CTES}
SELECT file_id, id, severity, start_time, state, city, weather_condition FROM ({sql.cleaned("typed")})"""

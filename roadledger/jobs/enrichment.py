"""Enrichment job that loads CSV accident reports into the enriched reports table."""

from pyspark.sql import SparkSession

from roadledger.jobs.csv_input import CsvInput, log_run_summary
from roadledger.operators.enrichment import EnrichmentResult, enrich_reports
from roadledger.schema import CLEANING_INPUTS
from roadledger.scratch import write_scratch_table
from roadledger.sources.csv_reports import infer_extra_column_types
from roadledger.sources.enriched_table import publish_enriched


def run_enrichment(
    spark: SparkSession,
    source: CsvInput,
    output_dir: str,
    strict: bool = False,
    exact: bool = False,
) -> EnrichmentResult:
    """Clean, impute and enrich one delivery, then overwrite the enriched table in ``output_dir``.

    The CSV is parsed once into a scratch table, so type inference and median computation read only the
    columns they need.
    """
    files = source.choose_files(spark, CLEANING_INPUTS)
    raw_df, input_rows = write_scratch_table(source.read(spark, files))
    result = enrich_reports(
        infer_extra_column_types(raw_df) if source.infer_types else raw_df,
        strict,
        exact,
    )
    log_run_summary(files, input_rows, result.clean_rows)
    return result._replace(reports=publish_enriched(result.reports, output_dir))

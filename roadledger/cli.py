"""The command line: ``python -m roadledger <command>``. Paths may be URIs of any file system Spark can reach."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from roadledger.jobs.charts import publish_charts
from roadledger.jobs.csv_input import DEFAULT_INPUT_FILE, CsvInput
from roadledger.jobs.enrichment import run_enrichment
from roadledger.jobs.inspection import validate_input_files
from roadledger.jobs.metrics import run_metrics
from roadledger.jobs.refresh import MetricRefresher
from roadledger.jobs.scoring import MODELS, apply_model, train_model
from roadledger.models.features import FIRST_HELD_OUT_YEAR
from roadledger.operators.cleaning import clean_reports
from roadledger.operators.revisions import diff_releases
from roadledger.plans import discover_queries
from roadledger.session import job_session
from roadledger.sources.files import Files
from roadledger.sources.monthly_table import MonthlyTable
from roadledger.sources.report_table import ReportTable
from roadledger.sources.tables import read_parquet, write_table
from roadledger.streaming.launch import SECONDS_BETWEEN_BATCHES, STREAM_JOBS, run_stream

logger = logging.getLogger("roadledger")


def _build_csv_input(args: Namespace) -> CsvInput:
    return CsvInput(
        args.input_dir,
        args.input_file,
        args.fallback_dir,
        args.infer_types,
        args.multi_line,
    )


def metrics(spark: SparkSession, args: Namespace) -> None:
    """Publish the eight metric datasets of a CSV delivery."""
    run_metrics(spark, _build_csv_input(args), args.output_dir, args.strict)


def charts(spark: SparkSession, args: Namespace) -> None:
    """Chart every dataset of a result folder."""
    publish_charts(spark, args.result_dir)


def check(spark: SparkSession, args: Namespace) -> None:
    """Profile CSV files, infer their types and quarantine their bad lines."""
    validate_input_files(spark, args.input_dir, args.report_dir)


def enrich(spark: SparkSession, args: Namespace) -> None:
    """Store the cleaned, filled and enriched reports of a CSV delivery."""
    run_enrichment(
        spark, _build_csv_input(args), args.output_dir, args.strict, args.exact_medians
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge new reports, corrections and withdrawals into a report table."""
    if args.create_from is not None and not Files(spark).exists(args.table):
        ReportTable.create(read_parquet(spark, args.create_from), args.table)
    ReportTable.open(spark, args.table).apply(read_parquet(spark, args.messages))


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Add new and late reports to a table that is stored by month."""
    table = MonthlyTable(spark, args.table)
    if args.create_from is not None and not Files(spark).exists(args.table):
        table.create(clean_reports(read_parquet(spark, args.create_from)))
    table.backfill(read_parquet(spark, args.messages))


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Bring the metrics of a snapshot up to date with messages, without a recount."""
    refresher = MetricRefresher(
        read_parquet(spark, args.snapshot), args.state_dir, args.output_dir
    )
    refresher.apply(read_parquet(spark, args.messages))


def diff(spark: SparkSession, args: Namespace) -> None:
    """List the reports that were added, removed or changed between two releases."""
    old = read_parquet(spark, args.old)
    new = read_parquet(spark, args.new)
    write_table(diff_releases(old, new), args.output_dir, "differences")


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    run_stream(
        spark,
        args.job,
        args.landing_dir,
        args.job_dir,
        history=None if args.history is None else read_parquet(spark, args.history),
        follow=args.follow,
        interval_seconds=args.interval_seconds,
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a model and save it."""
    train_model(
        args.model,
        read_parquet(spark, args.reports),
        args.model_dir,
        args.held_out_from,
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Apply a saved model to reports."""
    write_table(
        apply_model(args.model, read_parquet(spark, args.reports), args.model_dir),
        args.output_dir,
        args.model,
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of Parquet tables."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output_dir is None:
        result.show(truncate=40)
    else:
        write_table(result, args.output_dir, args.name)


def _add_csv_options(parser: argparse.ArgumentParser, output_dir: str) -> None:
    parser.add_argument(
        "--input-dir",
        default="input/",
        help="folder of the delivery (default: %(default)s)",
    )
    parser.add_argument(
        "--output-dir",
        default=output_dir,
        help="folder to write to (default: %(default)s)",
    )
    parser.add_argument(
        "--input-file",
        default=DEFAULT_INPUT_FILE,
        help="expected file (default: %(default)s)",
    )
    parser.add_argument(
        "--fallback-dir",
        help="folder to read without that file (default: the input folder)",
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed time"
    )
    parser.add_argument(
        "--infer-types",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="infer the types of the extra columns that the job keeps (default: yes)",
    )
    parser.add_argument(
        "--multi-line", action="store_true", help="allow line breaks in quoted fields"
    )


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("table", help="folder of the table")
    parser.add_argument("messages", help="Parquet file or folder of messages")
    parser.add_argument(
        "--create-from",
        metavar="SNAPSHOT",
        help="raw reports to create a missing table from",
    )


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("model", choices=MODELS)
    parser.add_argument("reports", help="Parquet file or folder of raw reports")
    parser.add_argument("model_dir", help="folder of the model")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roadledger", description="Metrics and analyses of accident reports."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable[[SparkSession, Namespace], None], **settings
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__, **settings
        )
        options.set_defaults(run=run)
        return options

    _add_csv_options(command(metrics), "output/")

    options = command(charts)
    options.add_argument(
        "result_dir",
        nargs="?",
        default="output",
        help="result folder (default: %(default)s)",
    )

    options = command(check)
    options.add_argument("input_dir", help="a CSV file, or a folder of them")
    options.add_argument("report_dir", help="a new folder for the findings")

    options = command(enrich)
    _add_csv_options(options, "tables/")
    options.add_argument(
        "--exact-medians", action="store_true", help="fill with exact medians"
    )

    _add_load_options(command(merge))
    _add_load_options(command(backfill))

    options = command(refresh)
    options.add_argument(
        "snapshot", help="Parquet file or folder of raw reports, the same in every run"
    )
    options.add_argument("messages", help="Parquet file or folder of messages")
    options.add_argument(
        "state_dir", help="folder in which the counts are kept between runs"
    )
    options.add_argument(
        "--output-dir", default="output/", help="result folder (default: %(default)s)"
    )

    options = command(diff)
    options.add_argument("old", help="Parquet file or folder of the earlier release")
    options.add_argument(
        "new", help="Parquet file or folder of the later release, with the same columns"
    )
    options.add_argument(
        "output_dir",
        help="folder in which the result is written as differences.parquet",
    )

    options = command(stream)
    options.add_argument("job", choices=STREAM_JOBS)
    options.add_argument(
        "landing_dir", help="folder of arriving CSV files, or Parquet files of messages"
    )
    options.add_argument("job_dir", help="folder of the job's progress and results")
    options.add_argument(
        "--history", help="Parquet file or folder of raw reports, for enrich and alerts"
    )
    options.add_argument(
        "--follow", action="store_true", help="keep waiting for new files"
    )
    options.add_argument(
        "--interval-seconds",
        type=int,
        default=SECONDS_BETWEEN_BATCHES,
        help="how often to look for new files when following (default: %(default)s)",
    )

    options = command(train)
    _add_model_options(options)
    options.add_argument(
        "--held-out-from",
        type=int,
        default=FIRST_HELD_OUT_YEAR,
        help="first year to test on (default: %(default)s)",
    )

    options = command(score)
    _add_model_options(options)
    options.add_argument(
        "output_dir", help="folder in which the result is written as <model>.parquet"
    )

    queries = discover_queries()
    listing = "\n".join(
        f"  {name}: {inspect.getdoc(queries[name]).splitlines()[0]}"
        for name in sorted(queries)
    )
    options = command(
        query,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    options.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries listed below"
    )
    options.add_argument(
        "data_dir", help="folder that holds accidents.parquet and the other tables"
    )
    options.add_argument(
        "--output-dir",
        help="write the result there as <name>.parquet instead of showing its top",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Returns 0, or 1 after logging the error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        with job_session(f"roadledger {args.command}") as spark:
            args.run(spark, args)
    except Exception:
        logger.exception("%s failed", args.command)
        return 1
    return 0

"""Command-line interface. Run with ``python -m tidesift COMMAND`` or through ``spark-submit``."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import fields
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tidesift import storage
from tidesift.monitoring import charts
from tidesift.operators.chunks import CHUNK_SIZE
from tidesift.plans import replay, upsert
from tidesift.plans.destination import Destination
from tidesift.plans.export import export_bulk_load_files
from tidesift.plans.ingest import LoadSettings, ingest
from tidesift.plans.reconcile import repair_load
from tidesift.scratch import checkpoint
from tidesift.session import build_session
from tidesift.sinks.jdbc import JdbcTarget
from tidesift.sinks.quarantine import Quarantine
from tidesift.sinks.targets import CatalogTarget
from tidesift.sources.lines import read_lines
from tidesift.sources.metrics_log import scan_metrics_log
from tidesift.sources.parquet import scan_parquet
from tidesift.streaming.arrivals import Arrivals
from tidesift.streaming.ingest import stream_ingest

DATABASE_URL_ENV_VAR = "TIDESIFT_JDBC_URL"


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    packages = ("sources", "operators", "plans", "audits", "monitoring")
    return {
        name: function
        for module in (
            import_module(f"tidesift.{package}.queries") for package in packages
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _destination(spark: SparkSession, options: argparse.Namespace) -> Destination:
    target = options.target_folder
    if options.catalog_table:
        target = CatalogTarget(spark, options.catalog_table)
    elif options.database_table:
        target = JdbcTarget(
            spark, os.environ.get(DATABASE_URL_ENV_VAR), options.database_table
        )
    return Destination.at(spark, target, options.quarantine, options.metrics_log)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a folder of Parquet files into a table."""
    setting_names = {field.name for field in fields(LoadSettings)} & vars(
        options
    ).keys()
    settings = LoadSettings(**{name: getattr(options, name) for name in setting_names})
    destination = _destination(spark, options)
    report = ingest(
        spark,
        options.source,
        destination,
        settings,
        options.progress,
        options.max_batches,
        options.pause,
    )
    status = "complete" if report.complete else "stopped early"
    print(
        f"Run {report.run_id} {status}: {report.rows_loaded} rows loaded, {report.rows_quarantined} quarantined."
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load Parquet files as they land in a folder."""
    schema = scan_parquet(spark, options.schema_like or options.source).schema
    trigger_options = {
        "max_files": options.max_files,
        "pause_seconds": options.pause,
        "keep_running": options.keep_running,
    }
    stream_source = Arrivals(
        options.source, schema, options.checkpoint, **trigger_options
    )
    stream_ingest(
        spark, stream_source, _destination(spark, options), options.quarantine_refused
    ).awaitTermination()


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a delivery into a table of each record's newest version."""
    table = upsert.record_table(spark, options.output)
    quarantine = Quarantine(spark, options.quarantine)
    source_df = scan_parquet(spark, options.source)
    result = upsert.upsert_delivery(
        source_df, table, quarantine, options.name, options.delivery_no
    )
    print(
        f"{result.rows_loaded} records added or replaced, {result.rows_quarantined} rows quarantined."
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the loadable rows of a delivery as files for a bulk loader."""
    export_bulk_load_files(
        scan_parquet(spark, options.source), options.output, options.columns
    )


def _replay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recover the records in a quarantine folder."""
    lines_df = read_lines(spark, options.source)
    required_columns = [*(options.columns or []), *replay.ESSENTIAL_COLUMNS]
    optional_columns = [] if options.columns else replay.header_columns(lines_df)
    parsed_df = checkpoint(
        replay.parse_quarantined_lines(lines_df, required_columns, optional_columns)
    )
    recovered_table = replay.recovered_table(spark, f"{options.output}/recovered")
    rejected_table = replay.rejected_line_table(spark, f"{options.output}/unusable")
    result = replay.replay_quarantine(parsed_df, recovered_table, rejected_table)
    print(
        f"{result.rows_loaded} records recovered, {result.rows_quarantined} lines unusable."
    )


def _inventory(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the files in a quarantine folder with their chunks, times and usable lines."""
    inventory_df = replay.quarantine_inventory(read_lines(spark, options.source))
    storage.write_table(inventory_df, options.output).drop("file_name").show()


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write mended copies of a damaged target and quarantine."""
    tables = (
        scan_parquet(spark, path)
        for path in (options.source, options.target, options.quarantine)
    )
    repair_load(*tables, options.output).problems.groupBy("verdict").count().show()


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the data of all six performance charts from a metrics log."""
    if charts.write_performance_reports(
        spark, options.source, options.output
    ).isEmpty():
        print("The log has no line to plot.")
        return
    metrics_df = scan_metrics_log(spark, options.source)
    for build_report in (charts.throughput_strict_report, charts.cpu_outlier_report):
        storage.write_table(
            build_report(metrics_df), f"{options.output}/{build_report.__name__}"
        )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables."""
    result_df = discover_queries()[options.name](spark, options.source)
    (
        storage.write_table(result_df, options.output) if options.output else result_df
    ).show(truncate=40)


def _add_destination_args(subparser: argparse.ArgumentParser) -> None:
    target_group = subparser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--target-folder", help="a folder of Parquet files")
    target_group.add_argument("--catalog-table", help="a table in Spark's catalog")
    target_group.add_argument(
        "--database-table",
        help=f"a table in the database that ${DATABASE_URL_ENV_VAR} names",
    )
    subparser.add_argument(
        "--quarantine", required=True, help="the folder for rejected rows"
    )
    subparser.add_argument(
        "--metrics-log", required=True, help="the folder of the metrics log"
    )
    subparser.add_argument(
        "--pause", type=float, default=0.0, help="seconds of rest between batches"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidesift", description="Clean, load and audit occurrence records."
    )
    parser.add_argument("--quiet", action="store_true", help="log only warnings")
    parser.add_argument("--log-file", help="append the log to this local file too")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, source_help: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("source", help=source_help)
        subparser.set_defaults(run=handler)
        return subparser

    load_parser = add_command("load", _load, "a Parquet file, or a folder of them")
    _add_destination_args(load_parser)
    load_parser.add_argument(
        "--reject",
        choices=["chunk", "row"],
        default="chunk",
        help="what a bad row sends to quarantine",
    )
    load_parser.add_argument("--chunk-size", type=int, default=CHUNK_SIZE)
    load_parser.add_argument(
        "--order-by",
        help="a unique integer column that orders the rows; by default, file order",
    )
    load_parser.add_argument(
        "--prune-sparse",
        action="store_true",
        help="leave out columns that are over 95%% missing",
    )
    load_parser.add_argument(
        "--record-origin",
        action="store_true",
        help="store each row's file and its place there",
    )
    load_parser.add_argument(
        "--max-refused-chunks",
        type=lambda text: None if text == "any" else int(text),
        default=0,
        help="go on if the target refuses this many chunks of a batch, or 'any'",
    )
    load_parser.add_argument(
        "--batches",
        type=int,
        default=1,
        help="commit the load in this many parts, or more",
    )
    load_parser.add_argument(
        "--batch-bytes",
        type=int,
        help="the most source bytes in a batch; by default, 128 MiB a core",
    )
    load_parser.add_argument(
        "--progress", help="a folder from which a stopped run resumes"
    )
    load_parser.add_argument(
        "--max-batches", type=int, help="stop after this many more batches"
    )

    stream_parser = add_command("stream", _stream, "the landing folder")
    _add_destination_args(stream_parser)
    stream_parser.add_argument(
        "--checkpoint", required=True, help="the folder from which the stream resumes"
    )
    stream_parser.add_argument(
        "--schema-like",
        help="a Parquet file with the declared columns; by default, a landed file",
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="the most files in one batch"
    )
    stream_parser.add_argument(
        "--keep-running", action="store_true", help="wait for further files"
    )
    stream_parser.add_argument(
        "--quarantine-refused",
        action="store_true",
        help="go on if the target refuses a batch",
    )

    merge_parser = add_command("merge", _merge, "a Parquet file, or a folder of them")
    merge_parser.add_argument("output", help="the folder of the table")
    merge_parser.add_argument("--name", required=True, help="the name of the delivery")
    merge_parser.add_argument(
        "--delivery-no", type=int, required=True, help="its place among the deliveries"
    )
    merge_parser.add_argument(
        "--quarantine", required=True, help="the folder for rejected rows"
    )

    export_parser = add_command(
        "export", _export, "a Parquet file, or a folder of them"
    )
    export_parser.add_argument("output", help="a new folder")
    export_parser.add_argument(
        "--columns", nargs="+", help="the fields of a line, in order; by default, all"
    )

    replay_parser = add_command("replay", _replay, "the quarantine folder")
    replay_parser.add_argument(
        "output",
        help="the folder for the tables of recovered records and unusable lines",
    )
    replay_parser.add_argument(
        "--columns", nargs="+", help="the columns to recover; by default, all"
    )

    add_command("inventory", _inventory, "the quarantine folder").add_argument(
        "output", help="a new folder"
    )

    repair_parser = add_command(
        "repair", _repair, "the delivery: a Parquet file, or a folder of them"
    )
    repair_parser.add_argument("target", help="the rows of the target, as Parquet")
    repair_parser.add_argument(
        "quarantine", help="the rows of the quarantine, as Parquet"
    )
    repair_parser.add_argument(
        "output", help="a new folder for the mended tables and the list of problems"
    )

    add_command(
        "report", _report, "a CSV metrics log, or a folder of them"
    ).add_argument("output", help="a new folder")

    query_parser = add_command(
        "query", _query, "a folder that holds each table as NAME.parquet"
    )
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    query_parser.add_argument("--output", help="a new folder for the whole result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command. Any failure exits with a non-zero status."""
    options = _build_parser().parse_args(argv)
    handlers = [
        logging.StreamHandler(),
        *([logging.FileHandler(options.log_file)] if options.log_file else []),
    ]
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", handlers=handlers
    )
    logging.getLogger("tidesift").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    options.run(build_session(), options)

"""Entry points that run the load jobs on a directory of tables.

Each job writes to a new directory under ``spark.checkpoint.dir``, then reads back and returns the stored output.
"""

import uuid
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split
from pyspark.sql.types import StructField, StructType

from tidesift import storage
from tidesift.concurrency import run_concurrently
from tidesift.functions.expressions import base_type_name, text_literal
from tidesift.functions.missing import count_present_sql
from tidesift.monitoring.charts import write_chart_series
from tidesift.monitoring.records import load_progress
from tidesift.operators.alignment import conform_to_schema
from tidesift.operators.chunks import CHUNK_ID, ROW_SEQ, ChunkIndex
from tidesift.operators.cleaning import drop_missing_coordinates, has_coordinates
from tidesift.operators.profiling import compute_column_statistics
from tidesift.operators.routing import LoadRules
from tidesift.operators.versions import get_latest_versions
from tidesift.plans import bootstrap, export, reconcile, replay, rescue, upsert
from tidesift.plans.batch_writer import TARGET_REJECTED
from tidesift.plans.destination import Destination, count_by_destination
from tidesift.scratch import checkpoint, new_scratch_path
from tidesift.session import is_local
from tidesift.sinks.quarantine import Quarantine
from tidesift.sinks.targets import ParquetTarget, Target
from tidesift.sources.catalog import table_schema, table_schemas
from tidesift.sources.tables import Tables, read_table
from tidesift.vocabulary import COORDINATES, LATITUDE, LONGITUDE

DATABASE_URL_SETTING = "spark.tidesift.database.url"


def _new_destination(spark: SparkSession, target: Target | None = None) -> Destination:
    return Destination.under(spark, new_scratch_path(spark, "load"), target)


def _read_archive_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, f"archive_{name}")
        for name in ("delivery", "target", "quarantine")
    ]


def load_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archived target and quarantine with their delivery; return one row per mismatched ``row_seq``."""
    return reconcile.find_problems(*_read_archive_tables(spark, data_dir))


def repair_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair copies of the archived target and quarantine; return every stored row with a ``repaired`` flag."""
    result = reconcile.repair_load(
        *_read_archive_tables(spark, data_dir), new_scratch_path(spark, "repair")
    )
    sink_dfs = (
        getattr(result, name).withColumn("destination", lit(name))
        for name in ("target", "quarantine")
    )
    stored_df = DataFrame.unionByName(*sink_dfs).join(
        result.problems.select(ROW_SEQ, "verdict"), ROW_SEQ, "left"
    )
    is_repaired = col("verdict").isNotNull().alias("repaired")
    return stored_df.select(
        ROW_SEQ, "destination", is_repaired, *result.target.drop(ROW_SEQ).columns
    )


def bootstrap_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the empty target for ``occurrences`` twice to exercise idempotency; return one row per column."""
    occurrences_df = read_table(spark, data_dir, "occurrences")
    target = ParquetTarget(spark, new_scratch_path(spark, "target"))
    for _ in range(2):
        bootstrap.bootstrap_table(occurrences_df, target)
    target_df = target.read()

    def build_stat_exprs(field: StructField) -> dict[str, str]:
        position = target_df.columns.index(field.name) + 1
        return {
            "position": str(position),
            "data_type": text_literal(base_type_name(field)),
            "n_rows": "count(*)",
        }

    return compute_column_statistics(
        target_df, target_df.schema.fields, build_stat_exprs
    )


def bulk_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid rows of both deliveries, in order, to one table with columns common to both."""
    target = ParquetTarget(spark, new_scratch_path(spark, "target"))
    columns = [
        "record_id",
        "modified",
        *COORDINATES,
        "aphiaid",
        "year",
        "individualCount",
        "geometry",
    ]
    for name, delivery_df in Tables(spark, data_dir).deliveries().items():
        bootstrap.create_if_absent(delivery_df, target, columns)
        target.append(
            LoadRules(target.schema(), check_unloaded_text=True)
            .route_rows(delivery_df)
            .accepted,
            name,
        )
    return target.read()


def quarantine_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid ``occurrences`` rows as CSV, then read back their reject reasons and sanitized values."""
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    quarantine.append(
        LoadRules().route_rows(read_table(spark, data_dir, "occurrences")).rejected,
        "dump",
    )
    values_ddl = "locality string, occurrenceRemarks string, depth double"
    return quarantine.read(f"row_seq bigint, reject_reason string, {values_ddl}")


def export_bulk_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid ``occurrences`` rows as TSV; return one row per output line, with its leading fields parsed."""
    columns = [
        "row_seq",
        *COORDINATES,
        "record_id",
        "scientificName",
        "aphiaid",
        "year",
        "individualCount",
    ]
    columns += ["locality", "occurrenceRemarks", "geometry"]
    output_dir = new_scratch_path(spark, "export")
    export.export_bulk_load_files(
        read_table(spark, data_dir, "occurrences"), output_dir, columns
    )
    fields = split("value", "\t", 4)
    return spark.read.text(output_dir, lineSep="\n").select(
        fields[0].cast("bigint").alias("row_seq"),
        fields[1].cast("double").alias(LATITUDE),
        fields[2].cast("double").alias(LONGITUDE),
        fields[3].alias("rest_of_line"),
    )


def dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest version of each ``occurrences`` record; return one row per record with its version count."""
    latest_df = get_latest_versions(
        read_table(spark, data_dir, "occurrences"), count_as="n_copies"
    )
    stored_df = storage.write_table(latest_df, new_scratch_path(spark, "records"))
    return stored_df.select(
        "record_id", "row_seq", "dataset_id", "modified", "individualCount", "n_copies"
    )


def upsert_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial dump, upsert the later delivery, and return the latest version of each record."""
    output_dir = new_scratch_path(spark, "upsert")
    table = upsert.record_table(spark, f"{output_dir}/target")
    quarantine = Quarantine(spark, f"{output_dir}/quarantine")
    for delivery_no, (source, delivery_df) in enumerate(
        Tables(spark, data_dir).deliveries().items()
    ):
        upsert.upsert_delivery(delivery_df, table, quarantine, source, delivery_no)
    value_columns = [*COORDINATES, "aphiaid", "individualCount", "geometry"]
    return table.read().select(
        "record_id", "source", "row_seq", "modified", *value_columns
    )


def bisect_failed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover valid rows from the failed ``occurrences`` chunks; return one row per final bisection segment."""
    return rescue.recover_failed_chunks(
        read_table(spark, data_dir, "occurrences"), _new_destination(spark), "rescue"
    )


def quarantine_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quarantined files with their chunk IDs, timestamps and line counts."""
    return replay.quarantine_inventory(
        read_table(spark, data_dir, "failed_chunk_lines")
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quarantined files into a new table twice to exercise idempotency; return the recovered records."""
    output_dir = new_scratch_path(spark, "replay")
    target_table = replay.recovered_table(spark, f"{output_dir}/target")
    rejected_table = replay.rejected_line_table(spark, f"{output_dir}/quarantine")
    parsed_df = checkpoint(
        replay.parse_quarantined_lines(
            read_table(spark, data_dir, "failed_chunk_lines")
        )
    )
    for _ in range(2):
        replay.replay_quarantine(parsed_df, target_table, rejected_table)
    return target_table.read().select(*replay.RECOVERED_COLUMNS)

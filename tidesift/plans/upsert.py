"""Upsert deliveries that may contain duplicates and corrections, keeping the latest version of each record."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidesift.concurrency import run_concurrently
from tidesift.operators.alignment import check_reserved_columns
from tidesift.operators.routing import LoadRules
from tidesift.operators.versions import RECORD_KEY
from tidesift.plans.batch_writer import WriteCounts
from tidesift.plans.bootstrap import check_source_columns
from tidesift.sinks.keyed_table import KeyedTable
from tidesift.sinks.quarantine import Quarantine


def record_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table keyed by ``record_id`` that keeps the latest ``modified``, then delivery, then ``row_seq``."""
    return KeyedTable(spark, path, RECORD_KEY, ["modified", "delivery_no", "row_seq"])


def upsert_delivery(
    raw_df: DataFrame,
    table: KeyedTable,
    quarantine: Quarantine,
    source: str,
    delivery_no: int,
    load_id: str | None = None,
) -> WriteCounts:
    """Upsert a delivery's valid rows into a :func:`record_table` and quarantine invalid rows that have coordinates.

    A newer version replaces the entire stored row, even with null values. The upsert is idempotent.

    Args:
        source: The delivery's name, stored with each of its rows.
        delivery_no: The delivery's sequence number, used as a tiebreaker.
        load_id: Identifies this part in quarantine when a delivery arrives in multiple parts.
    """
    accepted_df, rejected_df = LoadRules().route_rows(
        check_reserved_columns(check_source_columns(raw_df), ["source", "delivery_no"])
    )
    merge_accepted = partial(
        table.merge,
        accepted_df.withColumns(
            {"source": lit(source), "delivery_no": lit(delivery_no)}
        ),
    )
    quarantine_rejected = partial(
        quarantine.append, rejected_df, load_id or f"{delivery_no}-{source}"
    )
    return WriteCounts(
        *run_concurrently(raw_df.sparkSession, merge_accepted, quarantine_rejected)
    )

"""Streaming jobs that clean and load occurrence files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidesift.operators.routing import LoadRules
from tidesift.plans.batch_writer import Batch, make_load_id
from tidesift.plans.bootstrap import check_source_columns, create_if_absent
from tidesift.plans.destination import Destination
from tidesift.plans.row_writer import RowWriter
from tidesift.plans.upsert import upsert_delivery
from tidesift.session import split_code
from tidesift.sinks.keyed_table import KeyedTable
from tidesift.sinks.quarantine import Quarantine
from tidesift.streaming.arrivals import Arrivals


def stream_ingest(
    spark: SparkSession,
    file_source: Arrivals,
    destination: Destination,
    quarantine_refused: bool = False,
) -> StreamingQuery:
    """Start loading ``file_source`` at its configured rate, writing rows with coordinates exactly once across restarts.

    Invalid rows are quarantined individually, and metrics are logged for each batch that has a row with coordinates.
    If the target rejects a batch, the query fails unless ``quarantine_refused`` is set, in which case the batch is
    quarantined and processing continues.
    """
    raw_df = check_source_columns(file_source.read(spark))
    create_if_absent(raw_df, destination.target)
    rules = LoadRules(destination.target.schema())
    writer = RowWriter(
        destination, rules, file_source.run_id(spark), quarantine_refused
    )
    with split_code(spark):
        return file_source.start(
            raw_df, lambda batch_df, batch_id: writer.store(Batch(batch_id, batch_df))
        )


def stream_upsert(
    spark: SparkSession,
    file_source: Arrivals,
    table: KeyedTable,
    quarantine: Quarantine,
    source_name: str,
    delivery_no: int = 0,
) -> StreamingQuery:
    """Start upserting ``file_source`` into a table of latest record versions, treating all batches as one delivery.

    The table is the only state, so arbitrarily late versions are still processed and batch replays are idempotent.
    """
    raw_df = check_source_columns(file_source.read(spark))
    run_id = file_source.run_id(spark)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_delivery(
            batch_df,
            table,
            quarantine,
            source_name,
            delivery_no,
            make_load_id(run_id, batch_id),
        )

    return file_source.start(raw_df, upsert_batch)

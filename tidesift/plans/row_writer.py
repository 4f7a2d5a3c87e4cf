"""Write batches with row-level validation and rejection."""

from functools import partial

from pyspark.sql.functions import lit

from tidesift.concurrency import run_concurrently
from tidesift.monitoring.records import FAILED, LOADED
from tidesift.operators.faults import REJECT_REASON
from tidesift.plans.batch_writer import (
    TARGET_REJECTED,
    Batch,
    BatchWriter,
    WriteCounts,
    make_load_id,
)
from tidesift.session import split_code


class RowWriter(BatchWriter):
    """Loads valid rows and quarantines invalid ones. If the target rejects a write, the whole batch is quarantined."""

    def store(self, batch: Batch) -> WriteCounts:
        """Write a batch. One metrics row is logged, unless the batch is empty or lacks a target column."""
        self._meter.start()
        raw_df = batch.raw
        load_id = make_load_id(self._run_id, batch.number)
        quarantine = self._destination.quarantine
        accepted_df, rejected_df = self._rules.route_parts(batch.parts or [raw_df])
        if self._rules.missing_columns(raw_df):
            return WriteCounts(0, quarantine.append(rejected_df, load_id, gather=False))

        def load_unless_previously_rejected() -> int | None:
            return (
                None
                if quarantine.has(f"{load_id}-refused")
                else self._offer(accepted_df, load_id)
            )

        quarantine_rejected = partial(quarantine.append, rejected_df, load_id)
        with split_code(raw_df.sparkSession):
            n_loaded, n_quarantined = run_concurrently(
                raw_df.sparkSession,
                load_unless_previously_rejected,
                quarantine_rejected,
            )
        if n_loaded is None:
            target_rejected_df = accepted_df.withColumn(
                REJECT_REASON, lit(TARGET_REJECTED)
            )
            n_quarantined += quarantine.append(
                target_rejected_df, f"{load_id}-refused", gather=False
            )

        counts = WriteCounts(n_loaded or 0, n_quarantined)
        self._log(batch, counts, FAILED if n_loaded is None else LOADED)
        return counts

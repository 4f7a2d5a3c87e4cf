"""Write one batch of a run: first to the target and quarantine, then to the metrics log.

Writes are idempotent: each has a load ID derived from the run and batch, and sinks skip IDs they have already
committed. A batch interrupted at any point can therefore be retried safely.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tidesift.monitoring.meter import ResourceMeter
from tidesift.operators.literals import single_row_df
from tidesift.operators.routing import LoadRules
from tidesift.plans.destination import Destination
from tidesift.sources.ordered import KeyRange

logger = logging.getLogger(__name__)

TARGET_REJECTED = "target_refused"

_CANCELLATION_MARKERS = (
    "SPARK_JOB_CANCELLED",
    "InterruptedException",
    "SparkContext was shut down",
)


class Batch(NamedTuple):
    """A unit of work that a run commits and measures. Streaming batches leave ``keys`` and ``loaded_before`` unset.

    If column types differ across files, ``parts`` may hold ``raw`` split by schema, which is cheaper to clean.
    """

    number: int
    raw: DataFrame
    keys: KeyRange = KeyRange()
    loaded_before: int | None = None
    parts: Sequence[DataFrame] = ()


class WriteCounts(NamedTuple):
    """The number of rows written to the target and to quarantine."""

    rows_loaded: int
    rows_quarantined: int


def make_load_id(run_id: int, batch_number: int) -> str:
    """Return the load ID that identifies a batch in the sinks. IDs sort by run, then by batch."""
    return f"{run_id}-{batch_number:08d}"


class BatchWriter:
    """Base class for the row-level and chunk-level batch writers.

    With ``continue_on_rejection``, the run continues if the target rejects a write that passed validation.
    """

    def __init__(
        self,
        destination: Destination,
        rules: LoadRules,
        run_id: int,
        continue_on_rejection: bool = False,
    ):
        self._destination = destination
        self._rules = rules
        self._run_id = run_id
        self._survive_refusals = continue_on_rejection
        self._meter = ResourceMeter(destination.metrics_log.spark)

    def _offer(self, accepted_df: DataFrame, load_id: str) -> int | None:
        """Append to the target and return the loaded row count, or ``None`` after a non-fatal rejection."""
        target = self._destination.target
        try:
            return target.append(accepted_df, load_id)
        except Exception as error:
            is_cancelled = any(marker in str(error) for marker in _CANCELLATION_MARKERS)
            if is_cancelled or not self._survive_refusals or target.has(load_id):
                raise
            logger.warning(
                "The target refused load %s: %s",
                load_id,
                str(error).partition("\n\tat ")[0],
            )
            return None

    def _log(
        self,
        batch: Batch,
        counts: WriteCounts,
        status: str,
        chunks_df: DataFrame | None = None,
        chunk_size: int | None = None,
    ) -> None:
        """Stop the meter and append one batch summary row to the metrics log, plus any rows in ``chunks_df``."""
        if not sum(counts):
            logger.info("Batch %d has no located row.", batch.number)
            return
        usage = self._meter.stop()
        metrics = usage._asdict() | {
            "rows_processed": sum(counts),
            "rows_per_second": sum(counts) / usage.processing_time,
            "rows_loaded": counts.rows_loaded,
            "total_loaded": (
                None
                if batch.loaded_before is None
                else batch.loaded_before + counts.rows_loaded
            ),
        }
        metrics_df = _with_constants(
            single_row_df(batch.raw.sparkSession), status=status, **metrics
        )
        if chunks_df is not None:
            metrics_df = chunks_df.unionByName(
                metrics_df, allowMissingColumns=True
            ).coalesce(1)
        metrics_df = _with_constants(
            metrics_df,
            run_id=self._run_id,
            batch_id=batch.number,
            batch_size=chunk_size,
        )
        self._destination.metrics_log.append(
            metrics_df, make_load_id(self._run_id, batch.number)
        )
        logger.info(
            "Batch %d: %s",
            batch.number,
            ", ".join(f"{name} {value}" for name, value in metrics.items()),
        )


def _with_constants(df: DataFrame, **constants: object) -> DataFrame:
    return df.withColumns({name: lit(value) for name, value in constants.items()})

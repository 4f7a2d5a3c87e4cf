"""Per-chunk resource usage parsed from the Spark event log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    from_json,
    lit,
    regexp_extract,
    sha2,
    struct,
    unhex,
    when,
)

from tidesift.functions.expressions import evaluate_once
from tidesift.functions.units import bytes_to_mib

_NANOS_PER_MILLI = 1_000_000

_JOB_FIELDS = "`Job ID` bigint, `Stage IDs` array<bigint>, Properties struct<`spark.jobGroup.id`: string>"
_TASK_FIELDS = """`Stage ID` bigint, `Task Metrics` struct<
    `Executor Run Time`: double, `Executor CPU Time`: double, `Peak Execution Memory`: double>"""


def _parse_events(lines: DataFrame, event_type: str, fields: str) -> DataFrame:
    """Parse ``fields`` from well-formed events of ``event_type``. Lines are prefiltered to avoid needless parsing."""
    # Spark ignores trailing text after a top-level JSON object. Wrap each line so that it is flagged as malformed.
    wrapped = concat(lit('{"event":'), col("line"), lit("}"))
    schema = f"event struct<Event string, {fields}>, malformed string"
    event = from_json(wrapped, schema, {"columnNameOfCorruptRecord": "malformed"})
    return (
        lines.where(col("line").contains(event_type))
        .withColumn("parsed", evaluate_once(event))
        .where(
            (col("parsed.event.Event") == event_type) & col("parsed.malformed").isNull()
        )
        .select("run_id", "line", "parsed.event.*")
    )


def chunk_resource_usage(lines: DataFrame) -> DataFrame:
    """Compute task count, CPU percent and peak memory per run and chunk from ``run_id`` and ``line`` rows.

    Each stage is attributed to the first job that lists it, and a job to chunk N if its job group is ``chunk-N``.
    Identical lines are deduplicated. Tasks are aggregated before the join, so both sides have one row per stage.
    """
    chunk_id = regexp_extract("Properties.`spark.jobGroup.id`", r"^chunk-([0-9]+)\z", 1)
    stage_to_chunk = (
        _parse_events(lines, "SparkListenerJobStart", _JOB_FIELDS)
        .where(col("Job ID").isNotNull())
        .withColumn("chunk_id", when(chunk_id != "", chunk_id.try_cast("bigint")))
        .withColumn("Stage ID", explode("Stage IDs"))
        .groupBy("run_id", "Stage ID")
        .agg(F.min(struct("Job ID", "chunk_id"))["chunk_id"].alias("chunk_id"))
        .where(col("chunk_id").isNotNull())
    )
    stage_metrics = (
        _parse_events(lines, "SparkListenerTaskEnd", _TASK_FIELDS)
        .select(
            "run_id",
            "Stage ID",
            "`Task Metrics`.*",
            unhex(sha2("line", 256)).alias("line_digest"),
        )
        .distinct()
        .groupBy("run_id", "Stage ID")
        .agg(
            count("*").alias("n_tasks"),
            F.sum("Executor Run Time").alias("run_millis"),
            F.sum("Executor CPU Time").alias("cpu_nanos"),
            F.max("Peak Execution Memory").alias("peak_bytes"),
        )
    )
    run_nanos = F.sum("run_millis") * _NANOS_PER_MILLI
    return (
        stage_metrics.join(stage_to_chunk, ["run_id", "Stage ID"])
        .groupBy("run_id", "chunk_id")
        .agg(
            F.sum("n_tasks").alias("n_tasks"),
            when(run_nanos > 0, 100 * F.sum("cpu_nanos") / run_nanos).alias(
                "cpu_usage"
            ),
            bytes_to_mib(F.max("peak_bytes")).alias("memory_mb"),
        )
    )

"""A profile of missing values, updated incrementally as files arrive."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidesift.operators.profiling import null_profile
from tidesift.sinks.snapshots import SnapshotStore
from tidesift.streaming.arrivals import Arrivals


def stream_null_profile(
    spark: SparkSession, file_source: Arrivals, store: SnapshotStore
) -> StreamingQuery:
    """Start publishing the cumulative null profile after each micro-batch. The state is one counter per column."""
    return file_source.start(
        null_profile(file_source.read(spark)), store.publish, mode="complete"
    )

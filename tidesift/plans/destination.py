"""The sinks that a load writes to: target, quarantine and metrics log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from tidesift.operators.alignment import conform_to_schema
from tidesift.sinks.metrics_log import MetricsLog
from tidesift.sinks.quarantine import Quarantine
from tidesift.sinks.targets import ParquetTarget, Target


@dataclass(frozen=True)
class Destination:
    """The target table for accepted rows, the quarantine for rejected rows and the metrics log."""

    target: Target
    quarantine: Quarantine
    metrics_log: MetricsLog

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        target: Target | str,
        quarantine_path: str,
        metrics_path: str,
    ) -> "Destination":
        """Create a destination from sink locations. A string ``target`` is treated as a Parquet directory."""
        table = ParquetTarget(spark, target) if isinstance(target, str) else target
        return cls(
            table, Quarantine(spark, quarantine_path), MetricsLog(spark, metrics_path)
        )

    @classmethod
    def under(
        cls, spark: SparkSession, base_dir: str, target: Target | None = None
    ) -> "Destination":
        """Create a destination in the ``target``, ``quarantine`` and ``metrics`` subdirectories of ``base_dir``."""
        return cls.at(
            spark,
            target or f"{base_dir}/target",
            f"{base_dir}/quarantine",
            f"{base_dir}/metrics",
        )

    def stored_rows(self, schema_ddl: str) -> DataFrame:
        """Read the target and quarantine with ``schema_ddl``, adding a ``destination`` column that names the sink."""
        schema = StructType.fromDDL(schema_ddl)
        loaded_df = conform_to_schema(self.target.read(), schema).withColumn(
            "destination", lit("target")
        )
        return loaded_df.union(
            self.quarantine.read(schema).withColumn("destination", lit("quarantine"))
        )


def count_by_destination(stored_df: DataFrame, *group_columns: str) -> DataFrame:
    """Count :meth:`Destination.stored_rows` per group, as ``rows_loaded`` and ``rows_quarantined``."""
    is_loaded = col("destination") == "target"
    return stored_df.groupBy(*group_columns).agg(
        count_if(is_loaded).alias("rows_loaded"),
        count_if(~is_loaded).alias("rows_quarantined"),
    )

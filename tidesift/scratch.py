"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tidesift import storage
from tidesift.session import is_local, temporary_setting

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Small row groups and frequent size checks keep writer and reader memory low, even with multi-megabyte rows.
_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
            )
        scratch_dir = tempfile.mkdtemp(prefix="tidesift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to reliable storage and return the checkpointed DataFrame."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_total(
    df: DataFrame, weight: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and compute its row count, or the sum of ``weight``, in the same pass."""
    observation = Observation()
    total = count("*") if weight is None else coalesce(F.sum(weight), lit(0))
    checkpointed_df = checkpoint(df.observe(observation, total.alias("total")))
    return checkpointed_df, observation.get["total"]


def materialize_to_parquet(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet, by default in the scratch directory, and read it back.

    Unlike a checkpoint, the output is compressed and supports column pruning. The upstream shuffles are no longer
    needed, so the executors delete their shuffle files immediately.
    """
    spark = df.sparkSession
    folder = folder or new_scratch_path(spark, "table")
    with eager_shuffle_cleanup(spark):
        df.write.options(**_TABLE_OPTIONS).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def eager_shuffle_cleanup(spark: SparkSession):
    """Return a context manager that deletes shuffle files after each action instead of at garbage collection."""
    return temporary_setting(spark, _SHUFFLE_CLEANUP_SETTING, True)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize_to_parquet` whose temporary tables are deleted on exit."""
    with storage.draft_in(spark, get_scratch_root(spark)) as temp_dir:
        yield lambda df: materialize_to_parquet(df, f"{temp_dir}/{uuid.uuid4().hex}")

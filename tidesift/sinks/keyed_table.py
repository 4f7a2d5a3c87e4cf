"""A Parquet table with one row per key and support for upserts."""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tidesift import storage
from tidesift.functions.expressions import column
from tidesift.operators.alignment import conform_to_schema, missing_columns
from tidesift.operators.joins import broadcast_if_small
from tidesift.operators.key_filter import KeyBloomFilter, key_hashes
from tidesift.operators.versions import as_struct, get_latest_versions
from tidesift.scratch import checkpoint
from tidesift.sinks.loads import publish_rows

logger = logging.getLogger(__name__)

MERGES_BEFORE_COMPACTION = 16


class KeyedTable:
    """A merge-on-read table that keeps the version with the highest ``precedence`` per ``key``. Nulls rank lowest.

    Instead of rewriting the table, a merge appends rows that supersede their stored version to the *changes*, which
    override rows in the *base* at read time. Merges are therefore atomic and idempotent. Concurrent writers are not
    supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        precedence: Sequence[str],
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.key = list(key)
        self.precedence = list(precedence)
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether the table has been created by a merge."""
        return bool(self._generations())

    def merge(self, df: DataFrame) -> int:
        """Upsert ``df``, ignoring stale versions, and return the number of rows inserted or updated.

        The first merge sets the schema. Later merges drop extra columns with a warning and fill missing ones with null.
        """
        if not self.exists():
            self._schema = df.schema.toNullable()
            latest_df = get_latest_versions(df, self.key, self.precedence)
            return publish_rows(
                latest_df, f"{self._generation(0)}/base", keep_empty=True
            )

        base_df, changes_df = self._parts()
        if extra_columns := missing_columns(base_df, df.columns):
            logger.warning(
                "The table in %s does not keep the columns %s.",
                self.folder,
                ", ".join(extra_columns),
            )
        incoming_df = checkpoint(
            get_latest_versions(
                conform_to_schema(df, base_df.schema), self.key, self.precedence
            )
        )
        candidates_df = self._key_filter(incoming_df).matching(
            base_df if changes_df is None else base_df.unionByName(changes_df)
        )
        existing_df = candidates_df.join(
            broadcast_if_small(incoming_df.select(*map(column, self.key))),
            self.key,
            "left_semi",
        ).select(
            as_struct(self.key).alias("_key"),
            as_struct(self.precedence).alias("_precedence"),
        )
        is_stale = (as_struct(self.key) == col("_key")) & (
            as_struct(self.precedence) <= col("_precedence")
        )
        generation_dir = self._generations()[-1]
        n_upserted = publish_rows(
            incoming_df.join(existing_df, is_stale, "left_anti"),
            f"{generation_dir}/changes/{uuid.uuid4().hex}",
        )
        if self._is_due_for_compaction(generation_dir):
            self.compact()
        return n_upserted

    def read(self) -> DataFrame:
        """Return the latest row per key, shuffling at most the changes and the base rows they may replace."""
        base_df, changes_df = self._parts()
        if changes_df is None:
            return base_df
        changed_keys_df = broadcast_if_small(changes_df.select(*map(column, self.key)))
        bloom_filter = self._key_filter(changes_df)
        unchanged_df = bloom_filter.others(base_df).unionByName(
            bloom_filter.matching(base_df).join(changed_keys_df, self.key, "left_anti")
        )
        return get_latest_versions(changes_df, self.key, self.precedence).unionByName(
            unchanged_df
        )

    def compact(self) -> None:
        """Compact the base and changes into a new generation. Older generations are not deleted automatically."""
        latest_generation = int(self._generations()[-1].rpartition("-")[2])
        publish_rows(
            self.read(),
            f"{self._generation(latest_generation + 1)}/base",
            keep_empty=True,
        )

    def _key_filter(self, df: DataFrame) -> KeyBloomFilter:
        return KeyBloomFilter(key_hashes(df, self.key), self.key)

    def _is_due_for_compaction(self, generation_dir: str) -> bool:
        """Return whether to compact. Waiting for the changes to reach half the base size bounds write amplification."""
        if (
            len(storage.list_directories(self.spark, f"{generation_dir}/changes/[^_]*"))
            < MERGES_BEFORE_COMPACTION
        ):
            return False
        return 2 * storage.size(
            self.spark, f"{generation_dir}/changes"
        ) >= storage.size(self.spark, f"{generation_dir}/base")

    def _generation(self, number: int) -> str:
        return f"{self.folder}/generation-{number:06d}"

    def _generations(self) -> list[str]:
        return [
            base_dir.removesuffix("/base")
            for base_dir in storage.list_directories(
                self.spark, f"{self.folder}/generation-*/base"
            )
        ]

    def _parts(self) -> tuple[DataFrame, DataFrame | None]:
        if not (generation_dirs := self._generations()):
            raise ValueError(f"Nothing has been merged into {self.folder} yet.")
        base_dir = f"{generation_dirs[-1]}/base"
        changes_dir = f"{generation_dirs[-1]}/changes"
        self._schema = self._schema or self.spark.read.parquet(base_dir).schema
        reader = self.spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        has_changes = storage.path_exists(self.spark, f"{changes_dir}/[^_]*")
        return reader.parquet(base_dir), (
            reader.parquet(changes_dir) if has_changes else None
        )

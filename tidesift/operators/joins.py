"""Size-aware joins against a derived table that is usually small but grows with the data.

Adaptive query execution only learns the table's size after it has started shuffling the large side. Measuring the table
up front avoids that shuffle when it is small, and prevents a broadcast when it is not.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import BooleanType, NumericType

from tidesift.functions.expressions import quoted
from tidesift.scratch import checkpoint, checkpoint_with_total

BROADCAST_LIMIT_BYTES = 128 << 20
ROWS_PER_SALT = 500_000

_ROW_OVERHEAD_BYTES = 32
_SAMPLES_PER_SALT = 100
_MAX_HOT_KEYS = 10_000
_SALT = "_salt"
_N_SALTS = "_n_salts"


def _checkpoint_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return a checkpoint of ``df`` and whether its estimated in-memory size is within the broadcast limit."""
    var_width_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, (NumericType, BooleanType))
    ]
    row_size_terms = [
        str(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)),
        *(
            f"coalesce(octet_length(CAST({quoted(name)} AS STRING)), 0)"
            for name in var_width_cols
        ),
    ]
    checkpointed, n_bytes = checkpoint_with_total(df, expr(" + ".join(row_size_terms)))
    return checkpointed, n_bytes <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and hint a broadcast join if it is small enough, otherwise a sort-merge join."""
    checkpointed, is_small = _checkpoint_and_check_size(df)
    return checkpointed.hint("broadcast" if is_small else "merge")


class LookupTable:
    """A lookup table with one row per join key, for joining to data that may be heavily skewed.

    A small table is broadcast. For a large one, each hot key is salted across tasks in proportion to its row count,
    and only the lookup rows for those keys are replicated.
    """

    def __init__(self, table: DataFrame, join_keys: Sequence[str]):
        self.table, self.is_small = _checkpoint_and_check_size(table)
        self._keys = list(join_keys)

    def join(
        self, df: DataFrame, how: Literal["inner", "left"], spread_by: str
    ) -> DataFrame:
        """Join the lookup table to ``df``. The ``spread_by`` column determines the salt and must vary within a key."""
        if self.is_small:
            return df.join(broadcast(self.table), self._keys, how)
        hot_keys = broadcast(self._hot_keys(df))
        n_salts = coalesce(col(_N_SALTS), lit(1))

        def with_n_salts(side: DataFrame) -> DataFrame:
            return side.withColumn("_key_hash", xxhash64(*self._keys)).join(
                hot_keys, "_key_hash", "left"
            )

        salted_df = with_n_salts(df).withColumn(
            _SALT, pmod(xxhash64(spread_by), n_salts)
        )
        salted_lookup = with_n_salts(self.table).withColumn(
            _SALT, explode(sequence(lit(0), n_salts - 1))
        )
        left, right = (
            side.drop("_key_hash", _N_SALTS) for side in (salted_df, salted_lookup)
        )
        return left.join(right.hint("merge"), [*self._keys, _SALT], how).drop(_SALT)

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        """Sample ``df`` and return the hashes and salt counts of its most frequent keys, including null.

        Missing a hot key affects performance but not correctness.
        """
        fraction = min(1.0, _SAMPLES_PER_SALT / ROWS_PER_SALT)
        sampled = df.select(xxhash64(*self._keys).alias("_key_hash")).sample(
            fraction, seed=0
        )
        salts = sampled.groupBy("_key_hash").agg(
            ceil(count("*") / (fraction * ROWS_PER_SALT)).alias(_N_SALTS)
        )
        return checkpoint(
            salts.where(col(_N_SALTS) > 1).orderBy(desc(_N_SALTS)).limit(_MAX_HOT_KEYS)
        )

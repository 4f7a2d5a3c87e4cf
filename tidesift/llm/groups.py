"""Add group aggregates to each row, using a salted join to handle skewed keys.

A window function would send all rows of a hot key to one task. Instead, each group is summarised by partial
aggregation, and the summary is joined back on the key and a salt. The summary carries a bitmask of the salts in use,
so it is never replicated more times than the group has rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

_N_SALTS = 64


@dataclass(frozen=True)
class SaltedGroups:
    """Salted grouping of ``rows`` by ``key``. The salt is hashed from ``spread_by``, which should vary within a group."""

    rows: DataFrame
    key: str
    spread_by: str

    def summarise(self, **aggregates: Column) -> DataFrame:
        """Return one row per group with its key, ``salts`` bitmask and ``aggregates``."""
        salt_bitmask = F.expr("bit_or(shiftleft(1L, salt)) AS salts")
        return (
            self._salted()
            .groupBy(self.key)
            .agg(salt_bitmask, *(expr.alias(name) for name, expr in aggregates.items()))
        )

    def attach(self, summaries: DataFrame) -> DataFrame:
        """Inner join each row to its group's summary on the key and salt."""
        salts = F.expr(
            f"explode(filter(sequence(0, {_N_SALTS - 1}), bit -> bit_get(salts, bit) = 1))"
        )
        salted_summaries = summaries.withColumn("salt", salts).drop("salts")
        return (
            self._salted()
            .join(salted_summaries.hint("merge"), [self.key, "salt"])
            .drop("salt")
        )

    def with_aggregates(self, **aggregates: Column) -> DataFrame:
        """Compute ``aggregates`` per group and add them to every row."""
        return self.attach(self.summarise(**aggregates))

    def _salted(self) -> DataFrame:
        return self.rows.withColumn(
            "salt", pmod(xxhash64(self.spread_by), lit(_N_SALTS)).cast("int")
        )

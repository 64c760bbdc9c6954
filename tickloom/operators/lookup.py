"""Skew-resistant joins between a large DataFrame and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
NUM_SALT_BUCKETS = 32

_UNHASHABLE_TYPES = (MapType, VariantType)


class LookupTable:
    """A lookup table that uses a broadcast or salted join depending on its size.

    The size is estimated once. A small table is broadcast to avoid shuffling the large side.
    Otherwise each join key is salted across ``NUM_SALT_BUCKETS`` buckets. Pass a stored or
    materialized table, because estimating the size evaluates it.
    """

    def __init__(
        self, table: DataFrame, on: Sequence[str], limit: int = BROADCAST_LIMIT_BYTES
    ):
        self._table = table
        self._on = list(on)
        size_bytes = table.select(
            F.sum(F.octet_length(F.to_json(F.struct("*"))))
        ).collect()[0][0]
        self._fits = (size_bytes or 0) <= limit

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table. Supports inner, left, left_semi and left_anti joins."""
        if self._fits:
            return df.join(F.broadcast(self._table), self._on, how)
        # Derive the salt from the row's content so a retried task sends it to the same partition.
        hash_cols = [
            field.name
            for field in df.schema
            if not isinstance(field.dataType, _UNHASHABLE_TYPES)
        ]
        salted = df.withColumn(
            "_salt", F.pmod(F.hash(*hash_cols), F.lit(NUM_SALT_BUCKETS))
        )
        replicated = self._table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
        )
        return salted.join(replicated.hint("merge"), [*self._on, "_salt"], how).drop(
            "_salt"
        )


def join_lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table that is needed only once."""
    return LookupTable(table, on).join(df, how)

"""Helpers for column references, sort keys and aggregate expressions."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: Column) -> Column:
    """Force an expensive expression in ``select`` or ``withColumn`` to be evaluated once per row.

    Catalyst inlines a projected expression into every filter that references it, so a JSON
    document would be reparsed for each predicate. Wrapping it in a generator prevents inlining.
    """
    return F.explode(F.array(value))


def time_id_sort_key(ts: ColumnOrName, id_col: ColumnOrName) -> Column:
    """Build a numeric sort key that orders rows by timestamp, then by signed 64-bit ID.

    This lets ``min_by`` and ``max_by`` use hash aggregation; a struct key would force a sort.
    """
    return F.unix_micros(ts).cast("decimal(18,0)") * F.lit(
        Decimal(2**64)
    ) + as_column(id_col)


def first_by(order_cols: Iterable[ColumnOrName], *value_cols: ColumnOrName) -> Column:
    """Aggregate each group to its first row, as a struct of ``order_cols`` and ``value_cols``."""
    return F.min(F.struct(*order_cols, *value_cols))


def last_by(order_cols: Iterable[ColumnOrName], *value_cols: ColumnOrName) -> Column:
    """Aggregate each group to its last row, as a struct of ``order_cols`` and ``value_cols``."""
    return F.max(F.struct(*order_cols, *value_cols))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Compute each group's weighted mean as a double, or null if the weights sum to zero."""
    weights = as_column(weight).cast("double")
    return F.try_divide(
        F.sum(as_column(value).cast("double") * weights), F.sum(weights)
    )

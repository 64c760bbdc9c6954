"""Distributed prefix sums over arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.execution import store


def with_exclusive_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **value_cols: Column
) -> DataFrame:
    """Add a column per keyword argument with its integer sum over the group's preceding rows.

    Rows are range-partitioned, so one group can span many tasks. Each partition computes local
    sums and adds the totals of the preceding partitions. ``keys`` must not be null, and ``df``
    should be materialized or cheap to recompute, because sampling range bounds adds an extra scan.
    """
    partitioned = store(
        df.repartitionByRange(*keys, *order_by)
        .withColumns(value_cols)
        .withColumn("_range", F.spark_partition_id())
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_partitions = preceding.partitionBy(*keys).orderBy("_range")
    preceding_rows = preceding.partitionBy(*keys, "_range").orderBy(*order_by)
    offsets = partitioned.groupBy(*keys, "_range").agg(
        F.struct(
            *(
                F.sum(F.sum(name)).over(preceding_partitions).alias(name)
                for name in value_cols
            )
        ).alias("_sum")
    )
    totals = {
        name: F.zeroifnull(F.sum(name).over(preceding_rows))
        + F.zeroifnull(F.col("_sum")[name])
        for name in value_cols
    }
    return (
        partitioned.join(offsets, [*keys, "_range"])
        .withColumns(totals)
        .drop("_range", "_sum")
    )

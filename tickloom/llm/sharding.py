"""Partition documents into size-balanced shards, using a k-d tree to co-locate similar ones.

Each document is a point in metadata space, weighted by its size, and each leaf is a shard. All
nodes of a level are split at once along their widest dimension, at the weighted median. Medians
are exact and come from range-partitioned prefix sums, so no node has to fit in a single task,
even if a third of all documents share a source or a text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tickloom.llm.execution import store, utf8
from tickloom.llm.ordering import with_exclusive_prefix_sums
from tickloom.operators.lookup import join_lookup

# Duplicate texts are co-located as long as their total size is at most this fraction of a shard.
GROUP_SHARE = 0.02


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[Column | str],
    shards: int | None = None,
    target_bytes: int = 1 << 30,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each input row.

    ``size`` is the text's UTF-8 byte length plus 1. Nodes are split until leaves hold about
    ``target_bytes``, or until there are ``shards`` leaves if that is given. A node with an odd
    number of leaves is split proportionally. Slots start at 0 in each shard and are ordered by id.

    Numeric ``dimensions`` are min-max scaled over the corpus, and other types are hashed first.
    Ties in width go to the earlier dimension, and ties in coordinate are broken by text hash.
    Duplicate texts share a point, and also a shard unless their total size exceeds both the
    largest document and ``GROUP_SHARE`` of a shard.

    Null text is treated as empty, and null or non-finite coordinates as the minimum. Duplicate
    rows and rows with a null id each get a slot. Documents are never split, so a very long one can
    overfill its shard and leave others empty. Empty input returns no rows.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "need a dimension, and a positive number of shards or of bytes"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    df = store(_with_coordinates(documents, dimensions, axes))
    extents = [F.struct(F.min(axis), F.max(axis)) for axis in axes]
    total_size, max_size, *extents = df.agg(
        F.sum("size"), F.max("size"), *extents
    ).first()
    num_leaves = shards or -(-(total_size or 1) // target_bytes)
    skew_threshold = max(GROUP_SHARE * (total_size or 0) / num_leaves, max_size or 0)

    point = F.array(
        *(_min_max_scale(F.min(axis), *extent) for axis, extent in zip(axes, extents))
    )
    groups = store(
        df.groupBy("group").agg(F.sum("size").alias("weight"), point.alias("point"))
    )
    salt = F.when(F.col("weight") > skew_threshold, F.xxhash64("doc_id")).otherwise(0)
    df = store(df.drop(*axes).join(groups, "group").withColumn("part", salt))
    salted_groups = df.groupBy("group", "part", "point").agg(
        F.sum("size").alias("weight")
    )
    salted_groups = salted_groups.withColumns(
        {"shard": F.lit(0), "leaves": F.lit(num_leaves)}
    )
    for _ in range((num_leaves - 1).bit_length()):
        salted_groups = _split_nodes(store(salted_groups), len(axes))

    assigned = df.join(
        salted_groups.select("group", "part", "shard"), ["group", "part"]
    )
    assigned = store(assigned.select("doc_id", "size", "text_crc32", "shard"))
    with_slots = with_exclusive_prefix_sums(
        assigned, ["shard"], ["doc_id", "size", "text_crc32"], slot=F.lit(1)
    )
    return with_slots.select(*assigned.columns, "slot")


def write_shards(documents: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write each shard as Parquet to ``path/shard=N``, sorted by slot. ``path`` must not exist.

    The files contain ``slot`` and ``document``, a struct of all input columns. Rows with the same
    id and text share a join key and are deduplicated, so one of them fills all their slots.
    """
    join_key = F.struct("doc_id", "size", "text_crc32").alias("key")
    with_checksums = documents.select(
        "doc_id", *_size_and_checksum(), F.struct("*").alias("document")
    )
    deduplicated = with_checksums.select(join_key, "document").dropDuplicates(["key"])
    (
        store(
            assignment.select(join_key, "shard", "slot")
            .join(deduplicated, "key")
            .drop("key")
        )
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def _size_and_checksum() -> tuple[Column, Column]:
    size = F.octet_length(utf8()).cast("bigint") + 1
    return size.alias("size"), F.crc32(utf8()).alias("text_crc32")


def _with_coordinates(
    documents: DataFrame, dimensions: Sequence[Column | str], axes: list[str]
) -> DataFrame:
    df = documents.select(
        "doc_id", *_size_and_checksum(), F.xxhash64(utf8()), *dimensions
    )
    df = df.toDF("doc_id", "size", "text_crc32", "group", *axes)

    def to_coordinate(axis: str) -> Column:
        if not isinstance(df.schema[axis].dataType, NumericType):
            return F.when(F.col(axis).isNotNull(), F.xxhash64(axis).cast("double"))
        value = F.col(axis).cast("double")
        # Halve the values so the difference between two finite values cannot overflow.
        return F.when(F.abs(value) < float("inf"), value / 2)

    return df.withColumns({axis: to_coordinate(axis) for axis in axes})


def _min_max_scale(value: Column, low: float | None, high: float | None) -> Column:
    return (
        F.lit(0.0)
        if low == high
        else F.coalesce((value - low) / (high - low), F.lit(0.0))
    )


def _split_nodes(groups: DataFrame, num_dimensions: int) -> DataFrame:
    """Split each node in two. A node is identified by its first ``shard`` and ``leaves`` count."""
    point = F.col("point")
    weight = F.col("weight")
    num_leaves = F.col("leaves")
    widths = F.array(
        *(F.max(point[axis]) - F.min(point[axis]) for axis in range(num_dimensions))
    )
    node_stats = groups.groupBy("shard").agg(
        F.sum(weight).alias("node_weight"),
        F.array_position(widths, F.array_max(widths)).cast("int").alias("widest"),
    )
    joined = join_lookup(groups, store(node_stats), ["shard"])
    joined = joined.withColumn("coordinate", F.element_at(point, F.col("widest")))
    cumulative = with_exclusive_prefix_sums(
        joined, ["shard"], ["coordinate", "group", "part"], before=weight
    )
    upper_leaves = F.shiftright(num_leaves, 1)
    lower_leaves = num_leaves - upper_leaves
    is_upper = (F.col("before") + weight / 2) / F.col(
        "node_weight"
    ) > lower_leaves / num_leaves
    return cumulative.withColumns(
        {
            "shard": F.col("shard") + F.when(is_upper, lower_leaves).otherwise(0),
            "leaves": F.when(is_upper, upper_leaves).otherwise(lower_leaves),
        }
    ).select(*groups.columns)

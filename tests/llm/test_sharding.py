"""Tests that sharding splits the metadata space into balanced ranges, even with skewed data."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.support import make_documents, with_conflicting_columns
from tests.support import records, collect_sorted_tuples
from tickloom.llm import queries
from tickloom.llm.ordering import with_exclusive_prefix_sums
from tickloom.llm.sharding import assign_shards, write_shards
from tickloom.session import session_setting


def _bytes_per_shard(rows: list[dict]) -> list[int]:
    """Return the byte size of each shard in shard order, asserting that its slots are contiguous."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row["shard"]].append(row)
    for shard_rows in rows_by_shard.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    return [
        sum(row["size"] for row in rows_by_shard[shard])
        for shard in range(max(rows_by_shard) + 1)
    ]


@pytest.mark.side_by_side
def test_square_grid_is_sharded_into_quadrants(spark):
    grid_df = make_documents(spark, [(doc_id, f"{doc_id:03}") for doc_id in range(256)])
    dimensions = [F.col("doc_id") % 16, F.floor(F.col("doc_id") / 16) * 1000]
    assignments_df = assign_shards(grid_df, dimensions, target_bytes=256)
    assert collect_sorted_tuples(assignments_df, "doc_id", "shard") == [
        (doc_id, 2 * (doc_id % 16 // 8) + doc_id // 128) for doc_id in range(256)
    ]


@pytest.mark.side_by_side
def test_splits_hot_key_and_colocates_small_duplicate_groups(spark):
    rng = random.Random(0)
    texts = ["hot" * 10] * 300 + [f"{i}" * rng.randrange(20) for i in range(300)] * 2
    rows = [
        (doc_id, text, "en", rng.choice(["a", "a", "b", None]))
        for doc_id, text in enumerate(texts)
    ]
    assignments = records(
        assign_shards(
            make_documents(spark, rows), ["lang", "source", "n_chars"], shards=5
        )
    )
    sizes = _bytes_per_shard(assignments)
    assert len(sizes) == 5 and max(sizes) < 1.05 * min(sizes)
    shards_per_text = Counter(
        text
        for text, _ in {(texts[row["doc_id"]], row["shard"]) for row in assignments}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [
        "hot" * 10
    ]


@pytest.mark.side_by_side
def test_edge_case_rows_get_slots_and_round_trip_through_parquet(spark, tmp_path):
    rows = [
        (1, "é"),
        (1, "é"),
        (1, "other"),
        (None, "x"),
        (2, None),
        (3, ""),
        (4, "y" * 10**6),
    ]
    documents_df = with_conflicting_columns(make_documents(spark, rows))
    non_finite_col = F.when(F.col("doc_id") == 1, float("nan")).when(
        F.col("doc_id") == 2, float("inf")
    )
    assignments_df = assign_shards(documents_df, ["lang", non_finite_col], shards=2)
    assert sum(_bytes_per_shard(records(assignments_df))) == 10**6 + 17
    assert (1, 3, zlib.crc32("é".encode())) in collect_sorted_tuples(
        assignments_df, "doc_id", "size", "text_crc32"
    )
    write_shards(documents_df, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(
        written_df.select("document.*")
    ) == collect_sorted_tuples(documents_df)
    assert collect_sorted_tuples(written_df, "shard", "slot") == collect_sorted_tuples(
        assignments_df, "shard", "slot"
    )


@pytest.mark.side_by_side
def test_sample_data_yields_eight_balanced_shards(spark, sample_dir):
    assignments = records(queries.metadata_shards(spark, sample_dir))
    sizes = _bytes_per_shard(assignments)
    assert (
        len(assignments) == queries.read_table(spark, sample_dir, "documents").count()
    )
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 2 * max(
        row["size"] for row in assignments
    )


def test_prefix_sums_carry_across_range_partitions(spark):
    df = spark.range(1000).withColumn("group", F.col("id") < 900)
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        prefix_sums = records(
            with_exclusive_prefix_sums(df, ["group"], ["id"], before=F.col("id")), "id"
        )
    expected = [
        *accumulate(range(899), initial=0),
        *accumulate(range(900, 999), initial=0),
    ]
    assert [row["before"] for row in prefix_sums] == expected

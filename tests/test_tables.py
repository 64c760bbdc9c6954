"""Table writes apply correctly and never lose or duplicate rows when interrupted."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from tests.support import (
    Crash,
    at,
    inject_failure,
    data_files,
    physical_plan,
    table,
    collect_sorted_tuples,
)
from tickloom.sources import leases, partitions
from tickloom.sources.tables import Database, Table, TableSpec

SCHEMA = "id int, ts timestamp, label string"
PARTITIONED_SPEC = TableSpec("events", SCHEMA, key=["id", "ts"], time="ts")
UNPARTITIONED_SPEC = TableSpec("labels", SCHEMA, key=["id"])
DAY_SECONDS = 86_400

both_layouts = pytest.mark.parametrize(
    "spec", [PARTITIONED_SPEC, UNPARTITIONED_SPEC], ids=["by_day", "flat"]
)


def _make_rows(spark, label: str, *ids: int):
    """Build a DataFrame with consecutive ids twelve hours apart, so ids 0 and 1 share a day."""
    rows = [
        {"id": row_id, "ts": at(row_id * DAY_SECONDS / 2), "label": label}
        for row_id in ids
    ]
    return table(spark, SCHEMA, rows)


def _read_rows(target: Table) -> list[tuple]:
    return collect_sorted_tuples(target.read(), "id", "label")


def _make_hourly_rows(spark, label: str, *hours: int):
    rows = [{"id": hour, "ts": at(hour * 3600), "label": label} for hour in hours]
    return table(spark, SCHEMA, rows)


def _partition_values(files: set[Path]) -> set[str]:
    return {file.parent.name.partition("=")[2] for file in files}


@pytest.mark.side_by_side
@both_layouts
def test_insert_absent_preserves_existing_rows(spark, tmp_path, spec):
    target = Database(spark, tmp_path).table(spec)
    target.insert_absent(_make_rows(spark, "old", 0, 2))
    target.insert_absent(_make_rows(spark, "new", 2, 3, 9))
    assert _read_rows(target) == [(0, "old"), (2, "old"), (3, "new"), (9, "new")]


@pytest.mark.side_by_side
@both_layouts
def test_upsert_writes_only_new_and_changed_rows(spark, tmp_path, spec):
    target = Database(spark, tmp_path).table(spec)
    target.upsert(_make_rows(spark, "old", 0, 2, 3))
    updates_df = _make_rows(spark, "new", 2, 8).union(_make_rows(spark, "old", 0))
    assert collect_sorted_tuples(target.upsert(updates_df), "id", "outcome") == [
        (2, "updated"),
        (8, "inserted"),
    ]
    assert _read_rows(target) == [(0, "old"), (2, "new"), (3, "old"), (8, "new")]
    files_before = data_files(target)
    assert target.upsert(updates_df).isEmpty()
    assert data_files(target) == files_before


@pytest.mark.side_by_side
def test_replace_from_appends_unless_range_overlaps_existing_rows(spark, tmp_path):
    target = Database(spark, tmp_path).table(PARTITIONED_SPEC)
    target.replace_from(None, _make_rows(spark, "a", 0, 1, 2))
    files_before = data_files(target)
    target.replace_from(at(1.5 * DAY_SECONDS), _make_rows(spark, "b", 3, 6))
    assert files_before < data_files(target)
    target.replace_from(at(DAY_SECONDS / 2), _make_rows(spark, "c", 4))
    assert _read_rows(target) == [(0, "a"), (4, "c")]


@pytest.mark.side_by_side
def test_delete_before_removes_rows_from_data_files(spark, tmp_path):
    target = Database(spark, tmp_path).table(PARTITIONED_SPEC)
    target.append(_make_rows(spark, "a", *range(6)))
    target.delete_before(at(1.5 * DAY_SECONDS))
    on_disk_df = spark.read.parquet(*map(str, tmp_path.rglob("part-*.parquet")))
    assert collect_sorted_tuples(on_disk_df, "id") == [(3,), (4,), (5,)]
    assert target.days() == [date(2025, 3, 5), date(2025, 3, 6)]
    files_before = data_files(target)
    target.delete_before(at(1.5 * DAY_SECONDS))
    assert data_files(target) == files_before


@pytest.mark.side_by_side
def test_compaction_rewrites_only_fragmented_days(spark, tmp_path):
    target = Database(spark, tmp_path).table(PARTITIONED_SPEC)
    target.append(_make_rows(spark, "tidy", 4))
    for second in range(3):
        target.append(
            table(spark, SCHEMA, [{"id": 0, "ts": at(second), "label": str(second)}])
        )
    rows_before = _read_rows(target)
    assert target.compact() == [date(2025, 3, 4)]
    assert (_read_rows(target), len(data_files(target))) == (rows_before, 2)
    assert target.compact() == []


@both_layouts
def test_overwrite_crash_after_deleting_old_files_loses_no_rows(spark, tmp_path, spec):
    target = Database(spark, tmp_path).table(spec)
    same_partition_df = table(
        spark, SCHEMA, [{"id": 7, "ts": at(DAY_SECONDS / 2), "label": "old"}]
    )
    target.append(_make_rows(spark, "old", 1).union(same_partition_df))
    with inject_failure(Table, "_overwrite"), pytest.raises(Crash):
        target.upsert(_make_rows(spark, "new", 1))
    # Simulate the worst-case failure: old files are deleted before the new ones are in place.
    for file in data_files(target):
        file.unlink()
    reopened = Database(spark, tmp_path).table(spec)
    assert _read_rows(reopened) == [(1, "new"), (7, "old")]
    reopened.insert_absent(_make_rows(spark, "later", 1, 5))
    assert _read_rows(reopened) == [(1, "new"), (5, "later"), (7, "old")]


@pytest.mark.side_by_side
@both_layouts
def test_uncommitted_files_from_failed_append_are_never_visible(spark, tmp_path, spec):
    target = Database(spark, tmp_path).table(spec)
    target.append(_make_rows(spark, "a", 0))
    (file,) = data_files(target)
    table_dir = Path(urlparse(target.location).path)
    # Hadoop stages a finished task's output here until the whole job commits.
    staging_dir = (
        table_dir
        / "_temporary/0/task_1_0001_m_000000"
        / file.parent.relative_to(table_dir)
    )
    staging_dir.mkdir(parents=True)
    (staging_dir / "part-killed.parquet").write_bytes(file.read_bytes())
    target.insert_absent(_make_rows(spark, "a", 0, 1))
    assert _read_rows(target) == [(0, "a"), (1, "a")]


@pytest.mark.side_by_side
def test_database_missing_from_catalog_is_reopened_from_its_location(spark, tmp_path):
    Database(spark, tmp_path).table(PARTITIONED_SPEC).append(
        _make_rows(spark, "a", 0, 2)
    )
    Database(spark, tmp_path, name="reopened").table(PARTITIONED_SPEC)
    assert collect_sorted_tuples(spark.sql("SELECT id FROM reopened.events")) == [
        (0,),
        (2,),
    ]
    with pytest.raises(ValueError, match="already exists"):
        Database(spark, name="reopened")


@pytest.mark.side_by_side
def test_database_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="neither empty nor"):
        Database(spark, tmp_path)


@pytest.mark.side_by_side
def test_time_range_read_prunes_day_partitions(spark, tmp_path):
    target = Database(spark, tmp_path / "with space & 'quote'").table(PARTITIONED_SPEC)
    target.append(_make_rows(spark, "a", *range(6)))
    result_df = target.between(at(DAY_SECONDS), at(1.5 * DAY_SECONDS))
    assert collect_sorted_tuples(result_df, "id") == [(2,)]
    plan = physical_plan(result_df)
    assert "2025-03-05" in plan.partition("PartitionFilters")[2].partition("\n")[0]
    assert "GreaterThanOrEqual(ts" in plan


@pytest.mark.side_by_side
def test_upsert_and_delete_rewrite_only_affected_partitions(spark, tmp_path):
    target = Database(spark, tmp_path).table(PARTITIONED_SPEC)
    target.append(_make_hourly_rows(spark, "old", 1, 2, 3, 4))
    files_before = data_files(target)
    target.upsert(_make_hourly_rows(spark, "new", 3, 9))
    assert _partition_values(files_before - data_files(target)) == {"0300-0359"}
    target.delete(_make_hourly_rows(spark, "any", 4, 5))
    target.delete_before(at(3601))
    assert _partition_values(files_before & data_files(target)) == {"0200-0259"}
    assert _read_rows(target) == [(2, "old"), (3, "new"), (9, "new")]
    assert collect_sorted_tuples(spark.table(target.name), "id", "label") == _read_rows(
        target
    )


def test_partition_granularity_adapts_to_row_density(spark, tmp_path):
    target = Database(spark, tmp_path).table(PARTITIONED_SPEC)
    target.append(_make_hourly_rows(spark, "scattered", *range(20)))
    with mock.patch.object(partitions, "ROWS_WORTH_A_FILE", 1):
        target.append(_make_hourly_rows(spark, "dense", 21))
    target.upsert(_make_hourly_rows(spark, "new", 5, 21, 22))
    assert _partition_values(data_files(target)) == {
        "0000-2359",
        "2100-2100",
        "2200-2259",
    }
    assert collect_sorted_tuples(
        target.between(at(5 * 3600)).filter("label = 'new'"), "id"
    ) == [(5,), (21,), (22,)]
    assert target.read().count() == 22


@pytest.mark.parametrize("step", ["_overwrite", "_empty", "_insert"])
@pytest.mark.parametrize("done", [False, True], ids=["before", "after"])
def test_replace_from_is_atomic_at_every_failure_point(spark, tmp_path, step, done):
    target = Database(spark, tmp_path).table(PARTITIONED_SPEC)
    original_step = getattr(Table, step)
    target.append(_make_hourly_rows(spark, "old", 0, 1, 2))

    def crash_at_step(*args):
        if done:
            original_step(*args)
        raise Crash

    with mock.patch.object(Table, step, crash_at_step), pytest.raises(Crash):
        target.replace_from(at(3600), _make_hourly_rows(spark, "new", 1, 30))
    assert _read_rows(target) == [(0, "old"), (1, "new"), (30, "new")]
    assert collect_sorted_tuples(target.between(at(3601)), "id") == [(30,)]
    target.append(_make_hourly_rows(spark, "later", 4))
    assert _read_rows(target) == [(0, "old"), (1, "new"), (4, "later"), (30, "new")]


@pytest.mark.parametrize(
    ("upkeep", "left"),
    [
        (Table.compact, [0, 1, 2, 99]),
        (lambda target: target.delete_before(at(1)), [1, 2, 99]),
    ],
    ids=["compaction", "sweep"],
)
def test_append_during_maintenance_blocks_and_is_not_lost(
    spark, tmp_path, upkeep, left
):
    target, concurrent_writer = (
        Database(spark, tmp_path).table(PARTITIONED_SPEC) for _ in range(2)
    )
    dfs_by_id = {
        i: table(spark, SCHEMA, [{"id": i, "ts": at(i)}]) for i in (0, 1, 2, 99)
    }
    for row_id in range(3):
        target.append(dfs_by_id[row_id])
    original_overwrite = Table._overwrite
    append_futures = []

    def append_during_overwrite(*args):
        with pytest.raises(leases.LeaseError, match="under way"):
            concurrent_writer.append(dfs_by_id[99])
        append_futures.append(pool.submit(concurrent_writer.append, dfs_by_id[99]))
        time.sleep(1)
        assert not append_futures[0].done()
        original_overwrite(*args)

    with ThreadPoolExecutor() as pool, mock.patch.object(
        Table, "_overwrite", append_during_overwrite
    ):
        upkeep(target)
    append_futures[0].result()
    assert [row_id for row_id, _ in _read_rows(target)] == left


def test_lease_is_taken_over_from_crashed_writer_but_not_slow_writer(spark, tmp_path):
    target = Database(spark, tmp_path).table(UNPARTITIONED_SPEC)
    with mock.patch.object(leases, "TERM_SECONDS", 1.0), ThreadPoolExecutor() as pool:
        with target.writing():
            append_future = pool.submit(target.append, _make_rows(spark, "a", 0))
            time.sleep(3)
            assert not append_future.done()
        append_future.result()
        # Simulate a stale lease file left by a crashed writer.
        (tmp_path / "_leases" / UNPARTITIONED_SPEC.name / "0").touch()
        target.append(_make_rows(spark, "a", 1))
    with target.writing():
        (tmp_path / "_leases" / UNPARTITIONED_SPEC.name / "1.abandoned").touch()
        with pytest.raises(leases.LeaseError, match="taken over"):
            target.append(_make_rows(spark, "a", 2))
    assert _read_rows(target) == [(0, "a"), (1, "a")]

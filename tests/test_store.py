"""Loads store or quarantine every row, and store jobs are idempotent and resumable."""

import json
from decimal import Decimal

import pytest

from tests.support import (
    Crash,
    assert_matches_sql,
    at,
    inject_failure,
    data_files,
    append_input_file,
    physical_plan,
    quote,
    records,
    table,
    trade,
    collect_sorted_tuples,
)
from tickloom.channels import BOOK, TRADE
from tickloom.functions.clock import HOUR
from tickloom.operators import constraints
from tickloom.plans import quotes as quote_plans
from tickloom.plans import store as store_plans
from tickloom.plans import store_sql
from tickloom.sources.tables import Table
from tickloom.store import loading, rollups, upkeep
from tickloom.store.market import MarketStore
from tickloom.store.repair import audit_rollups

WEEK = 168 * HOUR


def _new_store(spark, tmp_path) -> MarketStore:
    market = MarketStore(spark, tmp_path)
    market.import_tables(
        vendors=table(spark, "feed_vendors", [{"vendor": "v"}]),
        symbols=table(spark, "symbols", [{"symbol": "AUSDT"}]),
    )
    return market


def _load(store, channel, *ticks):
    return loading.load_arrivals(
        store, table(store.spark, channel.arrivals, ticks), channel
    )


@pytest.mark.side_by_side
def test_create_is_idempotent(spark, tmp_path):
    market = MarketStore(spark, tmp_path)
    market.create("first")
    market.create("first")
    assert {
        table_info.name for table_info in spark.catalog.listTables(market.name)
    } == {
        "vendors",
        "symbols",
        "trades_raw",
        "book_ticker_raw",
        "book_ticker_latest",
        "trades_1m_bar",
    }
    assert collect_sorted_tuples(market.vendors.read()) == [("first",)]


@pytest.mark.side_by_side
def test_repeated_loads_store_or_quarantine_each_row_exactly_once(spark, tmp_path):
    store = _new_store(spark, tmp_path)
    trades_by_reason = {
        "check": trade(1, 0, price="0", arrival_id=1),
        None: trade(1, 0, price="5", arrival_id=2),
        "duplicate_key": trade(1, 0, price="6", arrival_id=3),
        "not_null": trade(4, 0, event_time_ms=10**18, vendor="unknown"),
        "fk_vendor": trade(5, 0, vendor="V", symbol="unknown"),
        "fk_symbol": trade(6, 0, symbol="ausdt"),
    }
    for _ in range(2):
        outcomes_df = _load(store, TRADE, *trades_by_reason.values())
        assert [row["reason"] for row in records(outcomes_df, "origin")] == list(
            trades_by_reason
        )
        assert collect_sorted_tuples(store.trades.read(), "price") == [(5,)]
        quarantined_rows = records(store.quarantine(TRADE).read(), "origin")
        assert [row["reason"] for row in quarantined_rows] == list(
            filter(None, trades_by_reason)
        )
        assert quarantined_rows[-1]["symbol"] == "ausdt"


@pytest.mark.side_by_side
def test_quarantined_frame_keeps_raw_text_and_loads_after_symbol_is_registered(
    spark, tmp_path
):
    store = _new_store(spark, tmp_path)
    # Synthetic frame payload.
    text = '{"s":"NEW","E":1741046400000,"t":1,"p":"2","q":"3"}'
    frame_row = {
        "frame_id": 1,
        "vendor": "v",
        "channel": "trade",
        "recv_ts": at(0),
        "frame": text,
    }
    loading.load_frames(store, table(spark, "feed_frames", [frame_row]), TRADE)
    assert collect_sorted_tuples(store.quarantine(TRADE).read(), "reason", "text") == [
        ("fk_symbol", text)
    ]
    store.symbols.insert_absent(table(spark, "symbols", [{"symbol": "NEW"}]))
    for _ in range(2):
        assert collect_sorted_tuples(loading.retry_orphans(store, TRADE), "reason") == [
            (None,)
        ]
        assert collect_sorted_tuples(
            store.trades.read(), "symbol", "event_ts", "price"
        ) == [("NEW", at(0), 2)]


@pytest.mark.side_by_side
def test_deduplication_keeps_lowest_offset_across_batches(spark, tmp_path):
    store = _new_store(spark, tmp_path)

    def make_record(offset: int) -> dict:
        value = {
            "vendor": "v",
            "symbol": "AUSDT",
            "event_time": 5,
            "trade_id": 1,
            "price": offset,
        }
        text = json.dumps(value | {"qty": 1, "is_buyer_maker": True})
        position = {"topic": "t", "partition_no": 0, "record_offset": offset}
        return position | {"record_ts": at(offset * 90_000), "record_value": text}

    for offsets in ([3], [1], [1, 2, 3]):
        loading.load_records(
            store, table(spark, "topic_log", map(make_record, offsets)), TRADE, "t"
        )
    assert collect_sorted_tuples(store.trades.read(), "price") == [(1,)]
    assert collect_sorted_tuples(store.quarantine(TRADE).read(), "price") == [
        (2,),
        (3,),
    ]


@pytest.mark.side_by_side
def test_late_trade_updates_only_its_own_bar(spark, tmp_path):
    store = _new_store(spark, tmp_path)
    initial_trades = [
        trade(2, 0, "11"),
        trade(3, 59.999, "12", "3"),
        trade(4, 60, "13", "4"),
    ]
    rollups.refresh_bars(store, loading.accepted(_load(store, TRADE, *initial_trades)))
    late_df = loading.accepted(_load(store, TRADE, trade(1, 0, "10", "2")))
    assert collect_sorted_tuples(
        rollups.refresh_bars(store, late_df), "bucket_minute", "outcome"
    ) == [(at(0), "updated")]
    assert rollups.refresh_bars(store, late_df).isEmpty()
    assert collect_sorted_tuples(store.minute_bars.read().drop("vendor", "symbol")) == [
        (at(0), 10, 12, 10, 12, 6),
        (at(60), 13, 13, 13, 13, 4),
    ]


@pytest.mark.side_by_side
def test_only_strictly_newer_quote_replaces_snapshot(spark, tmp_path):
    store = _new_store(spark, tmp_path)
    for incoming_quote in (
        quote(8, 1, "8"),
        quote(7, 1),
        quote(9, 0.5),
        quote(8, 1, "1"),
    ):
        rollups.merge_latest(
            store.latest_quotes, table(spark, BOOK.table, [incoming_quote])
        )
    assert collect_sorted_tuples(
        store.latest_quotes.read(), "update_id", "bid_price"
    ) == [(8, 8)]


@pytest.mark.side_by_side
def test_retention_keeps_rows_at_cutoff_and_freezes_bars_with_expired_trades(
    spark, tmp_path
):
    store = _new_store(spark, tmp_path)
    _load(store, TRADE, trade(1, 29.999), trade(2, 30), trade(3, -90_000))
    _load(store, BOOK, quote(1, 0))
    upkeep.maintain(store, as_of=at(30) + WEEK)
    assert collect_sorted_tuples(store.trades.read(), "trade_id") == [(2,)]
    assert store.quotes.read().isEmpty()
    _load(store, TRADE, trade(4, 31), trade(5, 60))
    upkeep.maintain(store, as_of=at(30) + WEEK)
    assert collect_sorted_tuples(
        store.minute_bars.read(), "bucket_minute", "volume"
    ) == [
        (at(-90_000), 1),
        (at(0), 2),
        (at(60), 1),
    ]
    assert collect_sorted_tuples(store.latest_quotes.read(), "event_ts") == [(at(0),)]


def test_maintenance_recovers_from_failure_at_each_step(spark, awkward_dir, tmp_path):
    for step in ((Table, "append"), (rollups, "merge_latest"), (Table, "_empty")):
        with inject_failure(*step), pytest.raises(Crash):
            store_plans.maintain_market_store(spark, awkward_dir, tmp_path)
    for _ in range(2):
        result_df = store_plans.maintain_market_store(spark, awkward_dir, tmp_path)
        assert_matches_sql(
            result_df, awkward_dir, store_sql.INVENTORY_AFTER_MAINTENANCE
        )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("channel", "backfill", "statement"),
    [
        (TRADE, store_plans.frames_to_minute_bars, store_sql.BARS_FROM_FRAMES),
        (
            BOOK,
            store_plans.frames_to_latest_quotes,
            store_sql.LATEST_QUOTES_FROM_FRAMES,
        ),
    ],
    ids=["trades", "quotes"],
)
def test_repeated_backfill_stores_or_quarantines_each_frame_exactly_once(
    spark, awkward_dir, awkward_tables, tmp_path, channel, backfill, statement
):
    backfill(spark, awkward_dir, tmp_path)
    assert_matches_sql(backfill(spark, awkward_dir, tmp_path), awkward_dir, statement)
    market = MarketStore(spark, tmp_path)
    stored_df = market.ticks(channel).read()
    quarantined_df = market.quarantine(channel).read()
    positions_df = stored_df.select("origin.position").union(
        quarantined_df.select("origin.position")
    )
    input_frames = awkward_tables["feed_frames"]
    assert collect_sorted_tuples(positions_df) == sorted(
        (row["frame_id"],) for row in input_frames if row["channel"] == channel.name
    )


@pytest.mark.side_by_side
def test_audit_counts_constraint_violations_in_unvalidated_table(spark, tmp_path):
    store = _new_store(spark, tmp_path)
    ticks = [trade(1, 0)] * 2 + [
        trade(2, 0, event_ts=at(1)),
        trade(3, 0, is_buyer_maker=None),
    ]
    ticks += [trade(4, 0, vendor="x", symbol="X"), trade(5, 0, vendor=None, symbol="X")]
    dim_dfs = store.vendors.read(), store.symbols.read()
    counts_df = constraints.count_rule_violations(
        table(spark, TRADE.table, ticks), TRADE, *dim_dfs
    )
    assert collect_sorted_tuples(counts_df.filter("rows > 0"), "rule_name", "rows") == [
        ("duplicate_key", 1),
        ("event_ts_computed", 1),
        ("fk_symbol", 2),
        ("fk_vendor", 1),
        ("not_null_is_buyer_maker", 1),
        ("not_null_vendor", 1),
    ]


@pytest.mark.side_by_side
def test_replay_from_store_prunes_partitions_and_pushes_down_filters(spark, tmp_path):
    store = _new_store(spark, tmp_path)
    _load(store, TRADE, trade(1, 5, "0.000000000000000001"), trade(2, 200_000))
    _load(store, BOOK, quote(9, 5))
    replay_df = quote_plans.tick_range_replay(
        spark, tmp_path, "v", "AUSDT", at(0), at(10)
    )
    assert collect_sorted_tuples(replay_df, "tick_no", "channel", "price") == [
        (1, "book", None),
        (2, "trade", Decimal("1e-18")),
    ]
    plan = physical_plan(replay_df)
    assert "PartitionFilters: [isnotnull(utc_day" in plan
    assert "EqualTo(symbol,AUSDT)" in plan


@pytest.mark.side_by_side
def test_replaced_and_late_ticks_rewrite_only_their_partition_despite_clock_skew(
    spark, tmp_path
):
    store = _new_store(spark, tmp_path)
    _load(store, TRADE, *(trade(10 + hour, 3600 * hour) for hour in range(3)))
    _load(store, BOOK, quote(10, 0, bid="1"))
    rollups.refresh_rollups(store)
    files_before = data_files(store.trades) | data_files(store.minute_bars)
    backdated_store = MarketStore(spark, tmp_path, load_time=at(-(10**8)))
    _load(
        backdated_store, TRADE, trade(11, 3600, qty="5", arrival_id=1), trade(20, 3601)
    )
    _load(backdated_store, BOOK, quote(10, 0, bid="1.5", arrival_id=1))
    rollups.refresh_rollups(store)
    changed_files = files_before ^ (
        data_files(store.trades) | data_files(store.minute_bars)
    )
    assert {file.parent.name for file in changed_files} == {"utc_span=0100-0159"}
    assert collect_sorted_tuples(store.minute_bars.read(), "bucket_minute", "volume")[
        1
    ] == (at(3600), 6)
    assert collect_sorted_tuples(store.latest_quotes.read(), "bid_price") == [(1.5,)]
    assert min(collect_sorted_tuples(store.trades.read(), "ingest_ts")) == (
        at(-(10**8)),
    )
    assert store.touched_minutes(TRADE).read().isEmpty()


@pytest.mark.side_by_side
def test_expire_raw_ticks_is_idempotent(spark, tmp_path):
    append_input_file(tmp_path, TRADE.table, [trade(1, -1), trade(2, -2), trade(3, 0)])
    append_input_file(tmp_path, BOOK.table, [])
    for expected in ([(0, 2), (1, 0)], [(1, 0)]):
        counts_df = store_plans.expire_raw_ticks(
            spark, tmp_path, tmp_path / "store", at(0) + WEEK
        )
        assert collect_sorted_tuples(counts_df, "kept_rows", "removed_rows") == expected


@pytest.mark.side_by_side
def test_quote_archive_applies_late_quotes_and_retains_expired_quotes(spark, tmp_path):
    initial = [quote(1, -3600, bid="7"), quote(2, 0), quote(3, 1.1, bid="5")]
    late = quote(4, 1.9)
    for name, quotes in (("before", initial), ("after", [*initial[1:], late])):
        append_input_file(tmp_path / name, BOOK.table, quotes)
        archive_df = quote_plans.conflate_quotes(
            spark, tmp_path / name, tmp_path / "archive"
        )
    assert collect_sorted_tuples(archive_df, "second_start", "bid_price") == [
        (at(-3600), 7),
        (at(0), 1),
    ]


@pytest.mark.side_by_side
def test_dimension_keys_referenced_only_by_bars_or_snapshot_are_not_removed(
    spark, tmp_path
):
    append_input_file(
        tmp_path,
        "feed_vendors",
        [{"vendor": name} for name in ("v", "idle", "unasked")],
    )
    append_input_file(
        tmp_path, "symbols", [{"symbol": name} for name in ("BARS", "LATEST", "FREE")]
    )
    append_input_file(
        tmp_path, TRADE.table, [trade(1, 0, symbol="BARS"), trade(2, 0, symbol="free")]
    )
    append_input_file(tmp_path, BOOK.table, [quote(1, 0, symbol="LATEST")])
    to_remove = ["v", "idle", "unknown"], ["BARS", "LATEST", "FREE"]
    refused = [("BARS", 0, 1, 0, "refused"), ("LATEST", 0, 0, 1, "refused")]
    refused += [("v", 0, 2, 1, "refused")]
    for removed in ([("FREE", 0, 0, 0, "removed"), ("idle", 0, 0, 0, "removed")], []):
        result_df = store_plans.remove_unused_names(
            spark, tmp_path, tmp_path / "store", *to_remove
        )
        columns = ("key_value", "trade_rows", "bar_rows", "snapshot_rows", "outcome")
        assert collect_sorted_tuples(result_df, *columns) == sorted(refused + removed)
    market = MarketStore(spark, tmp_path / "store")
    assert collect_sorted_tuples(market.vendors.read()) == [("unasked",), ("v",)]
    assert collect_sorted_tuples(market.symbols.read(), "symbol") == [
        ("BARS",),
        ("LATEST",),
    ]


def test_audit_detects_rollup_drift_and_resumes_interrupted_repair(spark, tmp_path):
    store = _new_store(spark, tmp_path)
    _load(store, TRADE, *(trade(minute, 60 * minute) for minute in range(5)))
    _load(store, BOOK, quote(1, 0))
    rollups.refresh_rollups(store)
    _load(store, TRADE, trade(10, 59), trade(11, 61), trade(15, 300))
    _load(store, BOOK, quote(2, 5))
    store.trades.delete(table(spark, TRADE.table, [trade(3, 180)]))
    as_of = at(30) + WEEK
    assert collect_sorted_tuples(
        audit_rollups(store, as_of), "row_ts", "finding", "stored_volume"
    ) == [
        (at(5), "differing", None),
        (at(60), "differing", 1),
        (at(180), "surplus", 1),
        (at(300), "missing", None),
    ]
    with inject_failure(Table, "delete"), pytest.raises(Crash):
        audit_rollups(store, as_of, repair=True)
    assert collect_sorted_tuples(
        audit_rollups(store, as_of, repair=True), "finding"
    ) == [("surplus",)]
    expected_volumes = {0: 1, 60: 2, 120: 1, 240: 1, 300: 1}
    assert collect_sorted_tuples(
        store.minute_bars.read(), "bucket_minute", "volume"
    ) == [(at(second), volume) for second, volume in expected_volumes.items()]

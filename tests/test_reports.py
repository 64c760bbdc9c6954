"""Tests for report results on small, hand-checkable inputs and for their physical plans."""

import random
import re

import numpy as np
import pytest

from tests.support import (
    at,
    append_input_file,
    physical_plan,
    quote,
    table,
    collect_sorted_tuples,
)
from tickloom.channels import BOOK
from tickloom.operators import correlation, log_reports, subscriptions
from tickloom.plans import listings, quotes, trades


@pytest.mark.side_by_side
def test_symbols_are_assigned_to_shards_in_first_occurrence_order(spark):
    settings = {
        "vendor": "v",
        "symbol_list": " AUSDT,busdt,,ausdt,\tCUSDT ",
        "shard_size": 2,
    }
    subscriptions_df = subscriptions.build_subscriptions(
        table(spark, "worker_settings", [settings])
    )
    assert collect_sorted_tuples(subscriptions_df, "subscribed", "shard") == [
        ("ausdt", "trade-1"),
        ("busdt", "trade-1"),
        ("cusdt", "trade-2"),
    ]


@pytest.mark.side_by_side
def test_key_seen_once_appears_in_every_later_report(spark):
    common_fields = {"topic": "t", "partition_no": 0, "record_ts": at(0)}
    log_rows = [
        common_fields | {"record_offset": 7 * n, "record_key": "B" if n else None}
        for n in range(1201)
    ]
    reports_df = log_reports.compute_running_key_counts(
        table(spark, "topic_log", log_rows), "t", every=2
    )
    assert collect_sorted_tuples(
        reports_df, "records_seen", "record_key", "messages"
    ) == [
        row
        for seen in range(2, 1201, 2)
        for row in ((seen, "B", seen - 1), (seen, "null", 1))
    ]


@pytest.mark.side_by_side
def test_leveraged_tokens_can_be_identified_by_base_asset(spark, tmp_path):
    entries = [
        {
            "symbol": f"{base}USDT",
            "base_asset": base,
            "quote_asset": "USDT",
            "status": "TRADING",
        }
        for base in ("C", "AUP", "B")
    ]
    listing = {"listing_id": 1, "vendor": "v", "fetched_ts": at(0), "entries": entries}
    append_input_file(tmp_path, "exchange_listings", [listing])
    for field, expected in (
        ("symbol", ["AUPUSDT", "BUSDT"]),
        ("base_asset", ["BUSDT", "CUSDT"]),
    ):
        universe_df = listings.symbol_universe(
            spark, tmp_path, size=2, leveraged_by=field
        )
        assert collect_sorted_tuples(universe_df, "sort_no", "symbol") == list(
            enumerate(expected, 1)
        )


@pytest.mark.side_by_side
def test_quote_duration_is_split_at_hour_boundary(spark, tmp_path):
    append_input_file(
        tmp_path,
        BOOK.table,
        [quote(1, 3590, "99", "101"), quote(2, 3620, "100", "100")],
    )
    spreads_df = quotes.time_weighted_spread(spark, tmp_path)
    assert collect_sorted_tuples(
        spreads_df, "hour_start", "quoted_seconds", "spread_bps"
    ) == [
        (at(0), 10, 200),
        (at(3600), 20, 200),
    ]


@pytest.mark.side_by_side
def test_each_symbol_pair_is_correlated_once_across_tiles(spark):
    rng = random.Random(8)
    symbol_count = 2 * correlation.SYMBOLS_PER_TILE + 3
    returns = [[rng.gauss(0, 1) for _ in range(25)] for _ in range(symbol_count)]
    rows = [
        {
            "vendor": "v",
            "symbol": f"{index:03}",
            "hours": list(range(25)),
            "returns": series,
        }
        for index, series in enumerate([*returns, [0.1] * 25])
    ]
    schema = "vendor string, symbol string, hours array<int>, returns array<double>"
    pairs_df = correlation.compute_correlations(table(spark, schema, rows))
    expected = np.corrcoef(np.array(returns)[:, 1:])[np.triu_indices(symbol_count, 1)]
    actual = collect_sorted_tuples(pairs_df, "symbol_a", "symbol_b", "correlation")
    assert [value for *_, value in actual] == pytest.approx(expected.tolist())


@pytest.mark.side_by_side
def test_recent_ticks_are_limited_before_the_shuffle(spark, sample_dir):
    assert "row_number(), 20, Partial" in physical_plan(
        trades.recent_trades(spark, sample_dir)
    )


@pytest.mark.side_by_side
def test_symbol_filter_is_pushed_down_to_scan(spark, awkward_dir):
    recent_df = quotes.recent_quotes(spark, awkward_dir, count=2, symbol="KELUSDT")
    assert "EqualTo(symbol,KELUSDT)" in physical_plan(recent_df)
    assert collect_sorted_tuples(recent_df, "symbol", "recency") == [
        ("KELUSDT", 1),
        ("KELUSDT", 2),
    ]


@pytest.mark.side_by_side
def test_minute_bars_shuffle_once_and_prune_unused_columns(spark, sample_dir):
    plan = physical_plan(trades.minute_bars(spark, sample_dir))
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert "ingest_ts" not in plan and "is_buyer_maker" not in plan

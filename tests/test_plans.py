"""Tests that every job expressible in SQL matches its reference query."""

import re
from unittest import mock

import pytest

from tests.support import assert_matches_sql, physical_plan
from tickloom.plans import (
    cross_market,
    cross_market_sql,
    estimates,
    estimates_sql,
    ingest,
    ingest_sql,
    listings,
    listings_sql,
    live,
    live_sql,
    monitoring,
    monitoring_sql,
    quality,
    quality_sql,
    quotes,
    quotes_sql,
    store,
    store_sql,
    topics,
    topics_sql,
    trades,
    trades_sql,
)

REFERENCE_SQL = {
    ingest.frames_scan: ingest_sql.LANDED_FRAMES,
    ingest.normalize_trades: ingest_sql.NORMALIZED_TRADES,
    ingest.normalize_book: ingest_sql.NORMALIZED_QUOTES,
    ingest.rejected_frames: ingest_sql.REJECTED_FRAMES,
    ingest.frame_schema_drift: ingest_sql.PAYLOAD_FIELD_PROFILE,
    ingest.ingest_trade_feed: ingest_sql.PUBLISHED_TRADES,
    ingest.ingest_book_feed: ingest_sql.PUBLISHED_QUOTES,
    ingest.run_ingest_worker: ingest_sql.SUBSCRIBED_RECORDS,
    topics.replay_trade_topic: topics_sql.DECODED_TRADE_RECORDS,
    topics.replay_book_topic: topics_sql.DECODED_QUOTE_RECORDS,
    topics.trades_raw_rows: topics_sql.TRADE_RECORDS_AS_ROWS,
    topics.book_raw_rows: topics_sql.QUOTE_RECORDS_AS_ROWS,
    topics.tail_book_topic: topics_sql.TAILED_QUOTE_RECORDS,
    topics.symbol_counts: topics_sql.KEY_COUNTS,
    topics.stream_symbol_counts: topics_sql.KEY_COUNTS,
    topics.running_symbol_counts: topics_sql.RUNNING_KEY_COUNTS,
    topics.topic_partition_audit: topics_sql.PARTITION_AUDIT,
    topics.topic_table_reconciliation: topics_sql.TRADE_RECONCILIATION,
    store.create_market_store: store_sql.TICK_INVENTORY,
    store.vendor_seed: store_sql.SEEDED_VENDORS,
    store.load_symbol_dimension: store_sql.SYMBOLS_AFTER_LISTING_LOAD,
    store.load_trade_batch: store_sql.TRADE_LOAD_OUTCOMES,
    store.load_quote_batch: store_sql.QUOTE_LOAD_OUTCOMES,
    store.retry_orphan_trades: store_sql.RETRIED_ORPHAN_OUTCOMES,
    store.load_trade_topic: store_sql.TRADES_AFTER_TOPIC_LOAD,
    store.load_book_topic: store_sql.QUOTES_AFTER_TOPIC_LOAD,
    store.frames_to_minute_bars: store_sql.BARS_FROM_FRAMES,
    store.frames_to_latest_quotes: store_sql.LATEST_QUOTES_FROM_FRAMES,
    store.build_minute_bars: trades_sql.MINUTE_BARS,
    store.build_latest_quotes: store_sql.LATEST_QUOTES,
    store.merge_latest_quotes: store_sql.MERGED_LATEST_QUOTES,
    store.refresh_minute_bars: store_sql.REFRESHED_BARS,
    store.expire_raw_ticks: store_sql.SWEEP_COUNTS,
    store.maintain_market_store: store_sql.INVENTORY_AFTER_MAINTENANCE,
    store.expire_while_loading: store_sql.UNEXPIRED_TICKS,
    store.stream_feed_to_store: store_sql.PUBLISHED_TICKS_BY_MINUTE,
    store.remove_unused_names: store_sql.NAME_REMOVAL_OUTCOMES,
    topics.stream_activity_reports: topics_sql.KEY_COUNTS_SINCE_ATTACHING,
    live.stream_worker_metrics: live_sql.WORKER_READINGS,
    quotes.backtest_bar_crossover: quotes_sql.CROSSOVER_ROUND_TRIPS,
    quality.trade_rule_violations: quality_sql.TRADE_VIOLATIONS,
    quality.quote_rule_violations: quality_sql.QUOTE_VIOLATIONS,
    quality.fk_check: quality_sql.ORPHAN_TICKS,
    quality.orphan_tick_keys: quality_sql.ORPHAN_NAMES,
    quality.referenced_keys: quality_sql.NAMES_IN_USE,
    quality.stored_rule_audit: quality_sql.STORED_VIOLATION_COUNTS,
    quality.dedup_trades: quality_sql.DEDUPLICATED_TRADE_ARRIVALS,
    quality.dedup_quotes: quality_sql.DEDUPLICATED_QUOTE_ARRIVALS,
    quality.trade_id_gaps: quality_sql.TRADE_ID_GAPS,
    quality.increment_violations: quality_sql.OFF_INCREMENT_TRADES,
    quality.bad_price_prints: quality_sql.PRICE_OUTLIERS,
    quality.arrival_disorder: quality_sql.OUT_OF_ORDER_QUOTE_STATS,
    monitoring.ingest_counters: monitoring_sql.CONNECTION_COUNTERS,
    monitoring.wait_histogram: monitoring_sql.WAIT_HISTOGRAM,
    monitoring.shard_rates: monitoring_sql.CONNECTION_RATES,
    monitoring.feed_health: monitoring_sql.SHARD_HEALTH,
    monitoring.feed_outages: monitoring_sql.OUTAGES,
    monitoring.scraped_counter_rates: monitoring_sql.COUNTER_RATES,
    monitoring.scraped_wait_quantiles: monitoring_sql.WAIT_QUANTILES,
    monitoring.subscription_filter: monitoring_sql.SUBSCRIBED_TICKS,
    monitoring.shard_tags: monitoring_sql.TAGGED_TICKS,
    monitoring.shard_tick_load: monitoring_sql.DAILY_SHARD_LOAD,
    monitoring.silent_symbols: monitoring_sql.SILENT_SUBSCRIPTIONS,
    listings.symbol_universe: listings_sql.SUBSCRIPTION_UNIVERSE,
    listings.listing_status_history: listings_sql.STATUS_PERIODS,
    listings.trades_while_halted: listings_sql.HALTED_TRADING,
    trades.minute_bars: trades_sql.MINUTE_BARS,
    trades.recent_trades: trades_sql.RECENT_TRADES,
    trades.bar_rollups: trades_sql.ROLLED_UP_BARS,
    trades.gap_filled_minute_bars: trades_sql.GAP_FILLED_BARS,
    trades.volume_bars: trades_sql.EQUAL_VOLUME_BARS,
    trades.rolling_day_ticker: trades_sql.ROLLING_24H_TICKER,
    trades.hourly_vwap_flow: trades_sql.HOURLY_FLOW,
    trades.taker_sweeps: trades_sql.SWEEPS,
    trades.realized_volatility: trades_sql.DAILY_VOLATILITY,
    trades.max_drawdown: trades_sql.MAX_DRAWDOWNS,
    trades.price_impact_fit: trades_sql.PRICE_IMPACT_REGRESSIONS,
    quotes.recent_quotes: quotes_sql.RECENT_QUOTES,
    quotes.tick_range_replay: quotes_sql.REPLAYED_TAPE,
    quotes.conflate_quotes: quotes_sql.CONFLATED_QUOTES,
    quotes.time_weighted_spread: quotes_sql.TIME_WEIGHTED_SPREADS,
    quotes.crossed_book_episodes: quotes_sql.CROSSED_EPISODES,
    quotes.order_flow_imbalance: quotes_sql.FLOW_IMBALANCES,
    quotes.trades_with_quotes: quotes_sql.TRADES_WITH_ASOF_QUOTE,
    quotes.execution_costs: quotes_sql.TAKER_COSTS,
    cross_market.consolidated_best_quotes: cross_market_sql.BEST_BID_ASK,
    cross_market.vendor_lead_lag: cross_market_sql.VENDOR_LEAD_LAG,
    cross_market.triangular_arbitrage: cross_market_sql.CROSS_PAIR_RETURNS,
    cross_market.usdt_turnover_ranking: cross_market_sql.TURNOVER_RANKING,
    cross_market.return_correlations: cross_market_sql.RETURN_CORRELATIONS,
    cross_market.comoving_symbol_groups: cross_market_sql.CORRELATED_GROUPS,
    live.stream_minute_bars: live_sql.LIVE_BARS,
    live.stream_ohlcv: trades_sql.MINUTE_BARS,
    live.stream_latest_quotes: live_sql.LIVE_SNAPSHOT,
    live.stream_ingest_metrics: live_sql.SLIDING_FRAME_COUNTS,
    live.stream_trade_quote_match: live_sql.MATCHED_TRADES,
    live.stream_stale_quote_alerts: live_sql.SILENCES,
    live.stream_trading_bursts: live_sql.BURSTS,
    estimates.approx_busy_price_levels: estimates_sql.FREQUENT_PRICES,
}

# Plan nodes that indicate a cross join, a single-partition bottleneck or a row-at-a-time Python UDF.
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython"
)


@pytest.fixture(scope="module", autouse=True)
def guarded_steps(spark):
    """Apply the unscalable-operator check to intermediate checkpoints and writes too."""
    dataframe_cls = type(spark.range(0))

    def with_plan_check(method):
        def wrapper(df):
            assert not UNSCALABLE_OPERATORS.findall(physical_plan(df))
            return method(df)

        return wrapper

    patches = {
        "checkpoint": with_plan_check(dataframe_cls.checkpoint),
        "write": property(with_plan_check(dataframe_cls.write.fget)),
    }
    with mock.patch.multiple(dataframe_cls, **patches):
        yield


@pytest.mark.side_by_side
@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, sample_dir, awkward_dir, job, data):
    data_dir = {"sample": sample_dir, "awkward": awkward_dir}[data]
    result_df = job(spark, data_dir)
    assert not UNSCALABLE_OPERATORS.findall(physical_plan(result_df))
    assert_matches_sql(result_df, data_dir, REFERENCE_SQL[job])


@pytest.mark.side_by_side
@pytest.mark.parametrize("job", [trades.minute_bars, quality.dedup_trades])
def test_ticks_are_aggregated_without_a_sort(spark, sample_dir, job):
    plan = physical_plan(job(spark, sample_dir))
    assert "HashAggregate" in plan and "Sort" not in plan


@pytest.mark.side_by_side
@pytest.mark.parametrize("job", [quotes.trades_with_quotes, quotes.execution_costs])
def test_asof_join_scans_each_table_once_after_computing_partition_boundaries(
    spark, sample_dir, job
):
    result_df = job(spark, sample_dir)
    result_df.collect()
    executed_plan = physical_plan(result_df).partition("Initial Plan")[0]
    assert (
        executed_plan.count("Scan parquet") == 2 and "ReusedExchange" in executed_plan
    )

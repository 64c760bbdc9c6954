"""Explicit schemas for the input tables. Schemas are never inferred from the files."""

from tickloom.functions.amounts import AMOUNT_TYPE

# Partition columns for the tables this package writes.
DAY_COLUMN = "utc_day"
SPAN_COLUMN = "utc_span"
BATCH_COLUMN = "batch_id"

QUOTE_AMOUNTS = f"bid_price {AMOUNT_TYPE}, bid_qty {AMOUNT_TYPE}, ask_price {AMOUNT_TYPE}, ask_qty {AMOUNT_TYPE}"
TRADE_VALUES = f"price {AMOUNT_TYPE}, qty {AMOUNT_TYPE}, is_buyer_maker boolean"

INPUT_SCHEMAS = {
    "feed_frames": (
        "frame_id bigint, vendor string, channel string, shard string, recv_ts timestamp, "
        "wait_seconds decimal(18,6), frame string"
    ),
    "feed_drops": "vendor string, shard string, drop_ts timestamp, error_text string",
    "topic_log": (
        "topic string, partition_no int, record_offset bigint, record_ts timestamp, "
        "record_key string, record_value string"
    ),
    "trade_arrivals": (
        "arrival_id bigint, vendor string, symbol string, trade_id bigint, "
        f"event_time_ms bigint, {TRADE_VALUES}, recv_ts timestamp"
    ),
    "quote_arrivals": (
        "arrival_id bigint, vendor string, symbol string, update_id bigint, "
        f"event_time_ms bigint, {QUOTE_AMOUNTS}, recv_ts timestamp"
    ),
    "trades_raw": (
        "vendor string, symbol string, trade_id bigint, event_time_ms bigint, "
        f"event_ts timestamp, {TRADE_VALUES}, ingest_ts timestamp"
    ),
    "book_ticker_raw": (
        "vendor string, symbol string, update_id bigint, event_time_ms bigint, "
        f"event_ts timestamp, {QUOTE_AMOUNTS}, ingest_ts timestamp"
    ),
    "metric_samples": (
        "worker string, metric string, vendor string, shard string, le string, "
        "scrape_ts timestamp, reading double"
    ),
    "exchange_listings": (
        "listing_id bigint, vendor string, fetched_ts timestamp, "
        "entries array<struct<symbol:string, status:string, base_asset:string, "
        "quote_asset:string, tick_size:string, lot_size:string>>"
    ),
    "symbols": (
        "symbol string, base_asset string, quote_asset string, "
        f"tick_size {AMOUNT_TYPE}, lot_size {AMOUNT_TYPE}"
    ),
    "feed_vendors": "vendor string",
    "worker_settings": "vendor string, symbol_list string, shard_size int, book_enabled boolean",
}

"""DuckDB SQL reference queries for the store jobs."""

from tickloom.channels import BOOK, TRADE, Channel
from tickloom.plans import shared_sql as sql
from tickloom.plans.listings_sql import ENTRIES
from tickloom.plans.topics_sql import QUOTE_RECORDS_AS_ROWS, TRADE_RECORDS_AS_ROWS

_RETENTION_CUTOFF = "'2025-03-05 00:00:00+00'"
_QUOTE_COLUMNS = (
    "vendor, symbol, event_ts, update_id, bid_price, bid_qty, ask_price, ask_qty"
)


def _newest(tie_breaker: str = "") -> str:
    order_by = f"event_ts DESC, update_id DESC{tie_breaker and ', ' + tie_breaker}"
    return f"QUALIFY row_number() OVER (PARTITION BY vendor, symbol ORDER BY {order_by}) = 1"


def _valid_rows(channel: Channel, source: str) -> str:
    return f"(SELECT * FROM {source} WHERE {sql.is_well_formed(channel)} AND {sql.IS_REGISTERED})"


def _accepted_rows(channel: Channel, source: str, order_by: str) -> str:
    return f"""(
        SELECT * FROM {_valid_rows(channel, source)}
        ANTI JOIN {channel.table} USING ({", ".join(channel.key)})
        {sql.deduplicate_clause(channel, order_by)}
    )"""


def _table_after_load(channel: Channel, source: str, order_by: str) -> str:
    columns = ", ".join([*channel.key, *channel.values])
    return f"""
    SELECT {columns}, false AS added FROM {channel.table}
    UNION ALL
    SELECT {columns}, true FROM {_accepted_rows(channel, source, order_by)}
    """


def _load_outcomes(channel: Channel) -> str:
    accepted_sql = _accepted_rows(channel, sql.arrivals(channel), "arrival_id")
    return f"""
    SELECT arrival_id, event_ts,
        CASE WHEN NOT ({sql.is_complete(channel)}) THEN 'not_null'
            WHEN NOT ({sql.is_well_formed(channel)}) THEN 'check'
            WHEN vendor NOT IN (FROM feed_vendors) THEN 'fk_vendor'
            WHEN symbol NOT IN (SELECT symbol FROM symbols) THEN 'fk_symbol'
            WHEN arrival_id IN (SELECT arrival_id FROM {accepted_sql}) THEN 'accepted'
            ELSE 'duplicate_key' END AS outcome
    FROM {sql.arrivals(channel)}
    """


def _frame_ticks(channel: Channel, event_time_expr: str, extra_columns: str) -> str:
    amount_exprs = (
        f"{sql.amount(f'(payload ->> {key!r})')} AS {name}"
        for name, key in channel.amounts.items()
    )
    tick_id_expr = sql.integer(f"(payload ->> {channel.id_key!r})")
    return f"""(
        SELECT *, {sql.timestamp("event_time_ms")} AS event_ts FROM (
            SELECT frame_id, vendor, symbol, {tick_id_expr} AS {channel.id_column},
                {event_time_expr} AS event_time_ms, {", ".join(amount_exprs)}, {extra_columns}
            FROM {sql.VALIDATED_FRAMES} WHERE is_published AND channel = '{channel.name}'
        )
    )"""


_PAYLOAD_EVENT_TIME = sql.integer("(payload ->> 'E')")
_FRAME_TRADES = _frame_ticks(TRADE, _PAYLOAD_EVENT_TIME, "false AS is_buyer_maker")
_FRAME_QUOTES = _frame_ticks(
    BOOK,
    f"CASE WHEN (payload ->> 'E') IS NULL THEN epoch_us(recv_ts) // 1000 ELSE {_PAYLOAD_EVENT_TIME} END",
    "(payload ->> 'E') IS NULL AS time_assumed",
)
_ALL_TRADES = _table_after_load(TRADE, sql.arrivals(TRADE), "arrival_id")
_ALL_QUOTES = _table_after_load(BOOK, sql.arrivals(BOOK), "arrival_id")

TRADE_LOAD_OUTCOMES = _load_outcomes(TRADE)
QUOTE_LOAD_OUTCOMES = _load_outcomes(BOOK)
TRADES_AFTER_TOPIC_LOAD = _table_after_load(
    TRADE, f"({TRADE_RECORDS_AS_ROWS})", "record_offset, partition_no"
)
QUOTES_AFTER_TOPIC_LOAD = _table_after_load(
    BOOK, f"({QUOTE_RECORDS_AS_ROWS})", "record_offset, partition_no"
)

TICK_INVENTORY = f"""
SELECT table_name, event_ts::DATE AS event_date, vendor, symbol, count(*) AS row_count,
    min(event_ts) AS first_ts, max(event_ts) AS last_ts, sum(qty) AS qty_sum
FROM {sql.STORED_TICKS} GROUP BY ALL
"""

SEEDED_VENDORS = f"""
SELECT vendor FROM feed_vendors UNION SELECT 'vexmoor' UNION SELECT vendor FROM {sql.STORED_TICKS}
"""

SYMBOLS_AFTER_LISTING_LOAD = f"""
SELECT *, false AS added FROM symbols
UNION ALL
SELECT symbol, base_asset, quote_asset, {sql.amount("tick_size")}, {sql.amount("lot_size")}, true
FROM {ENTRIES} WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM symbols)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_ts DESC, listing_id DESC, place) = 1
"""

RETRIED_ORPHAN_OUTCOMES = f"""
WITH orphans AS MATERIALIZED (
    SELECT arrival_id FROM ({TRADE_LOAD_OUTCOMES}) WHERE outcome IN ('fk_vendor', 'fk_symbol')
), all_symbols AS MATERIALIZED ({SYMBOLS_AFTER_LISTING_LOAD})
SELECT * FROM (WITH symbols AS (FROM all_symbols) {TRADE_LOAD_OUTCOMES})
WHERE arrival_id IN (FROM orphans)
"""

BARS_FROM_FRAMES = sql.minute_bars(
    f"(SELECT * FROM {_valid_rows(TRADE, _FRAME_TRADES)} {sql.deduplicate_clause(TRADE, 'frame_id')})"
)

LATEST_QUOTES_FROM_FRAMES = f"""
SELECT {_QUOTE_COLUMNS}, time_assumed FROM {_valid_rows(BOOK, _FRAME_QUOTES)} {_newest("frame_id")}
"""

LATEST_QUOTES = f"""
SELECT * EXCLUDE (update_id) FROM (SELECT {_QUOTE_COLUMNS} FROM book_ticker_raw {_newest()})
"""

MERGED_LATEST_QUOTES = f"""
SELECT {_QUOTE_COLUMNS},
    CASE WHEN arrival_id IS NULL THEN 'unchanged'
        WHEN bool_or(arrival_id IS NULL) OVER (PARTITION BY vendor, symbol) THEN 'updated'
        ELSE 'inserted' END AS outcome
FROM (
    SELECT {_QUOTE_COLUMNS}, NULL AS arrival_id FROM book_ticker_raw
    UNION ALL
    SELECT {_QUOTE_COLUMNS}, arrival_id FROM {_valid_rows(BOOK, sql.arrivals(BOOK))}
)
{_newest("arrival_id NULLS FIRST")}
"""

REFRESHED_BARS = f"""
SELECT vendor, symbol, date_trunc('minute', event_ts) AS bucket_minute, {sql.OHLCV},
    CASE WHEN bool_and(added) THEN 'inserted' WHEN bool_or(added) THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM ({_ALL_TRADES}) WHERE NOT added OR event_ts >= {_RETENTION_CUTOFF} GROUP BY 1, 2, 3
"""

SWEEP_COUNTS = f"""
SELECT table_name, vendor, event_ts::DATE AS event_date,
    count(*) FILTER (stays) AS kept_rows, count(*) FILTER (NOT stays) AS removed_rows,
    min(event_ts) FILTER (stays) AS oldest_kept_ts
FROM (
    SELECT *, event_ts + INTERVAL 168 HOUR >= '2025-03-10 06:30:00+00' AS stays
    FROM {sql.STORED_TICKS}
)
GROUP BY ALL
"""

INVENTORY_AFTER_MAINTENANCE = f"""
SELECT vendor, symbol,
    count(trade_id) FILTER (event_ts >= {_RETENTION_CUTOFF}) AS trades_kept,
    count(update_id) FILTER (event_ts >= {_RETENTION_CUTOFF}) AS quotes_kept,
    count(DISTINCT date_trunc('minute', event_ts)) FILTER (trade_id IS NOT NULL) AS bars,
    coalesce(sum(qty), 0) AS bar_volume,
    max(event_ts) FILTER (update_id IS NOT NULL) AS latest_quote_ts
FROM (({_ALL_TRADES}) UNION ALL BY NAME ({_ALL_QUOTES})) GROUP BY 1, 2
"""

UNEXPIRED_TICKS = f"""
SELECT 'trade' AS channel, vendor, symbol, event_ts, trade_id AS tick_id, price, qty, added
FROM ({_ALL_TRADES}) WHERE event_ts >= {_RETENTION_CUTOFF}
UNION ALL
SELECT 'book', vendor, symbol, event_ts, update_id, bid_price, bid_qty, added
FROM ({_ALL_QUOTES}) WHERE event_ts >= {_RETENTION_CUTOFF}
"""

PUBLISHED_TICKS_BY_MINUTE = f"""
WITH trades AS (
    FROM {_valid_rows(TRADE, _FRAME_TRADES)} {sql.deduplicate_clause(TRADE, "frame_id")}
), quotes AS (
    FROM {_valid_rows(BOOK, _FRAME_QUOTES)} WHERE NOT time_assumed {sql.deduplicate_clause(BOOK, "frame_id")}
)
SELECT topic, vendor, symbol, date_trunc('minute', event_ts) AS bucket_minute, count(*) AS ticks,
    sum(qty::DOUBLE) AS qty_sum, last(price ORDER BY event_ts, tick_id)::DOUBLE AS last_price
FROM (
    SELECT 'desk.trades' AS topic, vendor, symbol, event_ts, trade_id AS tick_id, price, qty
    FROM trades
    UNION ALL
    SELECT 'desk.quotes', vendor, symbol, event_ts, update_id, bid_price, bid_qty FROM quotes
)
GROUP BY 1, 2, 3, 4
"""

NAME_REMOVAL_OUTCOMES = f"""
WITH uses AS (
    SELECT vendor, symbol,
        count(*) FILTER (channel = 'trade' AND stays) AS trades,
        count(*) FILTER (channel = 'book' AND stays) AS quotes,
        count(DISTINCT date_trunc('minute', event_ts)) FILTER (channel = 'trade') AS bars,
        bool_or(channel = 'book')::INTEGER AS latest
    FROM (SELECT *, event_ts >= '2025-03-09 22:00:00+00' AS stays FROM {sql.STORED_TICKS})
    GROUP BY 1, 2
), names AS (
    SELECT 'vendor' AS key_kind, vendor AS key_value, trades, quotes, bars, latest
    FROM feed_vendors LEFT JOIN uses USING (vendor)
    UNION ALL
    SELECT 'symbol', symbol, trades, quotes, bars, latest FROM symbols LEFT JOIN uses USING (symbol)
)
SELECT key_kind, key_value,
    coalesce(sum(trades), 0)::BIGINT AS trade_rows, coalesce(sum(quotes), 0)::BIGINT AS quote_rows,
    coalesce(sum(bars), 0)::BIGINT AS bar_rows, coalesce(sum(latest), 0)::BIGINT AS snapshot_rows,
    if(trade_rows + quote_rows + bar_rows + snapshot_rows = 0, 'removed', 'refused') AS outcome
FROM names GROUP BY 1, 2
"""

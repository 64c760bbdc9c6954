"""DuckDB reference queries for the data quality jobs."""

from tickloom.channels import BOOK, TRADE, Channel
from tickloom.plans import shared_sql as sql

_UNKNOWN_VENDOR = "vendor IS NOT NULL AND vendor NOT IN (FROM feed_vendors)"
_UNKNOWN_SYMBOL = "symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM symbols)"


def _violations(channel: Channel, **checks: str) -> str:
    rules = {f"not_null_{name}": f"{name} IS NULL" for name in channel.required}
    rules |= checks | {"event_ts_range": "event_time_ms > 253402300799999"}
    return " UNION ALL ".join(
        f"SELECT arrival_id, '{name}' AS rule_name FROM {channel.arrivals} WHERE {is_violated}"
        for name, is_violated in rules.items()
    )


def _deduplicated_arrivals(channel: Channel) -> str:
    key = ", ".join(channel.key)
    values = ", ".join(channel.values)
    return f"""
    SELECT {key}, arrival_id, {values}, count(*) OVER (PARTITION BY {key}) AS copies,
        count(DISTINCT ({values})) OVER (PARTITION BY {key}) > 1 AS conflicting
    FROM {sql.arrivals(channel)} WHERE {sql.is_well_formed(channel)}
    {sql.deduplicate_clause(channel, "arrival_id")}
    """


def _violation_counts(channel: Channel) -> str:
    rules = {f"not_null_{name}": f"{name} IS NULL" for name in channel.required}
    rules |= {name: f"NOT ({condition})" for name, condition in channel.checks.items()}
    rules |= {
        "event_ts_range": "event_time_ms > 253402300799999",
        "event_ts_computed": f"event_ts IS DISTINCT FROM {sql.timestamp('event_time_ms')}",
        "fk_vendor": _UNKNOWN_VENDOR,
        "fk_symbol": _UNKNOWN_SYMBOL,
    }
    counts = {
        name: f"count(*) FILTER ({is_violated})" for name, is_violated in rules.items()
    }
    counts["duplicate_key"] = f"count(*) - count(DISTINCT ({', '.join(channel.key)}))"
    return " UNION ALL ".join(
        f"SELECT '{channel.table}' AS table_name, '{name}' AS rule_name, {count} AS rows "
        f"FROM {channel.table} HAVING count(*) > 0"
        for name, count in counts.items()
    )


_PENDING_ARRIVALS = """(
    SELECT 'trade' AS channel, arrival_id, vendor, symbol, recv_ts FROM trade_arrivals
    UNION ALL
    SELECT 'book', arrival_id, vendor, symbol, recv_ts FROM quote_arrivals
)"""
_REGISTERED_NAMES = """(
    SELECT 'vendor' AS key_kind, vendor AS key_value FROM feed_vendors
    UNION ALL
    SELECT 'symbol', symbol FROM symbols
)"""


def _name_references(ticks: str) -> str:
    return f"""(
        SELECT 'vendor' AS key_kind, vendor AS key_value, * FROM {ticks}
        UNION ALL
        SELECT 'symbol', symbol, * FROM {ticks}
    )"""


TRADE_VIOLATIONS = _violations(
    TRADE,
    chk_trades_price_positive="price <= 0",
    chk_trades_qty_positive="qty <= 0",
    chk_trades_event_time_ms="event_time_ms <= 0",
)
QUOTE_VIOLATIONS = _violations(
    BOOK,
    chk_book_bid_positive="bid_price <= 0 OR bid_qty < 0",
    chk_book_ask_positive="ask_price <= 0 OR ask_qty < 0",
    chk_book_event_ms="event_time_ms <= 0",
)
STORED_VIOLATION_COUNTS = (
    f"{_violation_counts(TRADE)} UNION ALL {_violation_counts(BOOK)}"
)
DEDUPLICATED_TRADE_ARRIVALS = _deduplicated_arrivals(TRADE)
DEDUPLICATED_QUOTE_ARRIVALS = _deduplicated_arrivals(BOOK)

ORPHAN_TICKS = f"""
SELECT channel, arrival_id, vendor, symbol,
    CASE WHEN {_UNKNOWN_VENDOR} THEN 'fk_vendor' ELSE 'fk_symbol' END AS missing_parent
FROM {_PENDING_ARRIVALS} WHERE {_UNKNOWN_VENDOR} OR {_UNKNOWN_SYMBOL}
"""

ORPHAN_NAMES = f"""
SELECT key_kind, key_value,
    count(*) FILTER (channel = 'trade') AS trade_rows,
    count(*) FILTER (channel = 'book') AS quote_rows,
    min(recv_ts) AS first_recv_ts, max(recv_ts) AS last_recv_ts
FROM {_name_references(_PENDING_ARRIVALS)} ANTI JOIN {_REGISTERED_NAMES} USING (key_kind, key_value)
WHERE key_value IS NOT NULL GROUP BY 1, 2
"""

NAMES_IN_USE = f"""
SELECT key_kind, key_value,
    count(*) FILTER (channel = 'trade') AS trade_rows,
    count(*) FILTER (channel = 'book') AS quote_rows,
    count(channel) > 0 AS blocked, max(event_ts) + INTERVAL 168 HOUR AS free_after_ts
FROM {_REGISTERED_NAMES} LEFT JOIN {_name_references(sql.STORED_TICKS)} USING (key_kind, key_value) GROUP BY 1, 2
"""

TRADE_ID_GAPS = """
WITH ids AS (
    SELECT vendor, symbol, trade_id, lag(trade_id) OVER by_id AS lower_id,
        lag(max(event_ts)) OVER by_id AS before_ts, min(event_ts) AS after_ts
    FROM trades_raw GROUP BY 1, 2, 3
    WINDOW by_id AS (PARTITION BY vendor, symbol ORDER BY trade_id)
)
SELECT vendor, symbol, lower_id + 1 AS first_missing_id, trade_id - 1 AS last_missing_id,
    trade_id - 1 - lower_id AS missing_ids, before_ts, after_ts,
    (
        SELECT count(DISTINCT a.trade_id) FROM trade_arrivals a
        WHERE a.vendor = ids.vendor AND a.symbol = ids.symbol
            AND a.trade_id > ids.lower_id AND a.trade_id < ids.trade_id
    ) AS waiting_ids
FROM ids WHERE trade_id::HUGEINT - lower_id > 1
"""

OFF_INCREMENT_TRADES = """
SELECT vendor, symbol, event_ts, trade_id, price, qty,
    CASE WHEN tick_size > 0 THEN price % tick_size <> 0 ELSE false END AS off_tick,
    CASE WHEN lot_size > 0 THEN qty % lot_size <> 0 ELSE false END AS off_lot
FROM trades_raw JOIN symbols USING (symbol) WHERE off_tick OR off_lot
"""

PRICE_OUTLIERS = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY vendor, symbol ORDER BY event_ts, trade_id) AS n
    FROM trades_raw
), judged AS (
    SELECT t.vendor, t.symbol, t.event_ts, t.trade_id, t.price,
        list(o.price ORDER BY o.price)[(count(*) + 1) // 2] AS reference_price,
        count(*)::INTEGER AS neighbours
    FROM (SELECT *, unnest(range(n - 5, n + 6)) AS nearby FROM numbered) t
    JOIN numbered o ON o.vendor = t.vendor AND o.symbol = t.symbol AND o.n = t.nearby
    WHERE o.n <> t.n AND abs(epoch_us(o.event_ts) - epoch_us(t.event_ts)) <= 600000000
    GROUP BY 1, 2, 3, 4, 5
)
SELECT * FROM judged
WHERE neighbours >= 3 AND reference_price > 0
    AND abs(price - reference_price) * 20 > reference_price
"""

OUT_OF_ORDER_QUOTE_STATS = """
WITH fronts AS (
    SELECT vendor, ingest_ts,
        max(max(event_ts)) OVER (
            PARTITION BY vendor ORDER BY ingest_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS front
    FROM book_ticker_raw GROUP BY 1, 2
), measured AS (
    SELECT vendor, ingest_ts, greatest((epoch_us(front) - epoch_us(event_ts)) / 1e6, 0) AS behind
    FROM book_ticker_raw JOIN fronts USING (vendor, ingest_ts)
)
SELECT vendor, date_trunc('hour', ingest_ts) AS hour_start, count(*) AS quotes,
    count(*) FILTER (behind > 0) AS behind_any, count(*) FILTER (behind > 1) AS behind_1s,
    count(*) FILTER (behind > 120) AS behind_2m, max(behind) AS max_behind_seconds
FROM measured GROUP BY 1, 2
"""

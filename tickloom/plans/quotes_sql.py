"""DuckDB reference queries for the quote reports."""

from tickloom.plans.shared_sql import CLOSES_PER_SECOND

_EVENT_ORDER_WINDOW = (
    "WINDOW in_order AS (PARTITION BY vendor, symbol ORDER BY event_ts, update_id)"
)
_LATEST_PER_TIMESTAMP = """
    QUALIFY row_number() OVER (PARTITION BY vendor, symbol, event_ts ORDER BY update_id DESC) = 1
"""
PRICED_QUOTES = f"(FROM book_ticker_raw WHERE bid_price > 0 AND ask_price > 0 {_LATEST_PER_TIMESTAMP})"

RECENT_QUOTES = """
SELECT symbol,
    (row_number() OVER (PARTITION BY symbol ORDER BY event_ts DESC, update_id DESC, vendor))
        ::INTEGER AS recency,
    vendor, event_ts, update_id, bid_price, bid_qty, ask_price, ask_qty
FROM book_ticker_raw QUALIFY recency <= 20
"""

REPLAYED_TAPE = """
SELECT row_number() OVER (ORDER BY event_ts, channel, tick_id) AS tick_no, channel, event_ts,
    tick_id, price, qty, is_buyer_maker, bid_price, bid_qty, ask_price, ask_qty
FROM (
    SELECT *, 'trade' AS channel, trade_id AS tick_id FROM trades_raw
    UNION ALL BY NAME
    SELECT *, 'book' AS channel, update_id AS tick_id FROM book_ticker_raw
)
WHERE vendor = 'vexmoor' AND symbol = 'ZORVAUSDT'
    AND event_ts >= '2025-03-04 12:00:00+00' AND event_ts < '2025-03-07 12:00:00+00'
"""

CONFLATED_QUOTES = f"""
SELECT vendor, symbol, second_start, update_id, bid_price, bid_qty, ask_price, ask_qty
FROM {CLOSES_PER_SECOND} {_EVENT_ORDER_WINDOW}
QUALIFY bid_price IS DISTINCT FROM lag(bid_price) OVER in_order
    OR ask_price IS DISTINCT FROM lag(ask_price) OVER in_order
"""

TIME_WEIGHTED_SPREADS = f"""
WITH standing AS (
    SELECT *, least(lead(event_ts) OVER in_order, event_ts + INTERVAL 60 SECOND) AS until
    FROM book_ticker_raw {_EVENT_ORDER_WINDOW}
), split AS (
    SELECT *, unnest(list_distinct([date_trunc('hour', event_ts), date_trunc('hour', until)]))
        AS hour_start
    FROM standing WHERE bid_price > 0 AND bid_price < ask_price
), weighted AS (
    SELECT *, (epoch_us(least(until, hour_start + INTERVAL 1 HOUR))
        - epoch_us(greatest(event_ts, hour_start))) / 1e6 AS stood
    FROM split
)
SELECT vendor, symbol, hour_start, sum(stood) AS quoted_seconds,
    sum(stood * 20000 * (ask_price - bid_price)::DOUBLE / (ask_price + bid_price)::DOUBLE)
        / sum(stood) AS spread_bps,
    sum(stood * bid_qty::DOUBLE) / sum(stood) AS mean_bid_qty,
    sum(stood * ask_qty::DOUBLE) / sum(stood) AS mean_ask_qty
FROM weighted WHERE stood > 0 GROUP BY 1, 2, 3
"""

CROSSED_EPISODES = f"""
WITH runs AS (
    SELECT *, lead(event_ts) OVER in_order AS next_ts,
        row_number() OVER in_order - row_number() OVER (
            PARTITION BY vendor, symbol, bid_price >= ask_price ORDER BY event_ts, update_id
        ) AS run
    FROM book_ticker_raw {_EVENT_ORDER_WINDOW}
)
SELECT vendor, symbol, min(event_ts) AS start_ts,
    first(update_id ORDER BY event_ts, update_id) AS first_update_id,
    last(next_ts ORDER BY event_ts, update_id) AS end_ts,
    count(*) AS quotes, max(bid_price - ask_price) AS max_overlap
FROM runs WHERE bid_price >= ask_price GROUP BY vendor, symbol, run
"""

FLOW_IMBALANCES = f"""
WITH paired AS (
    SELECT *, lag(bid_price) OVER in_order AS old_bid, lag(bid_qty) OVER in_order AS old_bid_qty,
        lag(ask_price) OVER in_order AS old_ask, lag(ask_qty) OVER in_order AS old_ask_qty
    FROM book_ticker_raw {_EVENT_ORDER_WINDOW}
)
SELECT vendor, symbol, date_trunc('minute', event_ts) AS bucket_minute, count(*) AS updates,
    sum(CASE WHEN bid_price > old_bid THEN bid_qty WHEN bid_price < old_bid THEN -old_bid_qty
        ELSE bid_qty - old_bid_qty END)
    - sum(CASE WHEN ask_price < old_ask THEN ask_qty WHEN ask_price > old_ask THEN -old_ask_qty
        ELSE ask_qty - old_ask_qty END) AS imbalance
FROM paired WHERE old_bid IS NOT NULL GROUP BY 1, 2, 3
"""

TRADES_WITH_ASOF_QUOTE = f"""
SELECT t.vendor, t.symbol, t.event_ts, trade_id, price, q.event_ts AS quote_ts, update_id,
    bid_price, ask_price, price < bid_price OR price > ask_price AS outside_quote
FROM trades_raw t ASOF LEFT JOIN (FROM book_ticker_raw {_LATEST_PER_TIMESTAMP}) q
    ON q.vendor = t.vendor AND q.symbol = t.symbol AND t.event_ts >= q.event_ts
"""

TAKER_COSTS = f"""
WITH mids AS (
    SELECT vendor, symbol, event_ts, (bid_price + ask_price)::DOUBLE / 2 AS mid FROM {PRICED_QUOTES}
), trades AS (
    SELECT *, event_ts + INTERVAL 30 SECOND AS later_ts, qty::DOUBLE AS weight,
        CASE WHEN is_buyer_maker THEN -20000 ELSE 20000 END AS scale
    FROM trades_raw WHERE price > 0 AND qty > 0
)
SELECT t.vendor, t.symbol, t.event_ts::DATE AS event_date, count(*) AS trades,
    sum(weight * scale * (price::DOUBLE - m0.mid) / m0.mid) / sum(weight) AS effective_bps,
    sum(weight * scale * (m1.mid - m0.mid) / m0.mid) / sum(weight) AS impact_bps
FROM trades t
ASOF JOIN mids m0 ON m0.vendor = t.vendor AND m0.symbol = t.symbol AND t.event_ts >= m0.event_ts
ASOF JOIN mids m1 ON m1.vendor = t.vendor AND m1.symbol = t.symbol AND t.later_ts >= m1.event_ts
WHERE epoch_us(t.event_ts) - epoch_us(m0.event_ts) <= 60000000
    AND epoch_us(t.later_ts) - epoch_us(m1.event_ts) <= 60000000
GROUP BY 1, 2, 3
"""

CROSSOVER_ROUND_TRIPS = """
WITH closes AS (
    SELECT vendor, symbol, date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS signal_ts,
        last(price ORDER BY event_ts, trade_id) AS price
    FROM trades_raw GROUP BY 1, 2, 3
), stances AS (
    SELECT *, row_number() OVER w >= 20
        AND 4 * sum(price) OVER (w ROWS 4 PRECEDING) > sum(price) OVER (w ROWS 19 PRECEDING) AS long
    FROM closes WINDOW w AS (PARTITION BY vendor, symbol ORDER BY signal_ts)
), signals AS (
    FROM stances
    QUALIFY long <> lag(long, 1, false) OVER (PARTITION BY vendor, symbol ORDER BY signal_ts)
), stretches AS (
    SELECT vendor, symbol, signal_ts AS entry_signal_ts, long,
        lead(signal_ts) OVER (PARTITION BY vendor, symbol ORDER BY signal_ts) AS exit_signal_ts
    FROM signals
), filled AS (
    SELECT * EXCLUDE (long),
        (
            SELECT first(ask_price ORDER BY event_ts, update_id) FROM book_ticker_raw q
            WHERE q.vendor = s.vendor AND q.symbol = s.symbol AND event_ts >= entry_signal_ts
                AND ask_price > 0 AND ask_qty > 0
        ) AS entry_price,
        (
            SELECT first(bid_price ORDER BY event_ts, update_id) FROM book_ticker_raw q
            WHERE q.vendor = s.vendor AND q.symbol = s.symbol AND event_ts >= exit_signal_ts
                AND bid_price > 0 AND bid_qty > 0
        ) AS exit_price
    FROM stretches s WHERE long
)
SELECT *, (exit_price - entry_price)::DOUBLE / entry_price::DOUBLE AS trade_return FROM filled
"""

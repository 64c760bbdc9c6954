"""DuckDB reference queries for the cross-market reports."""

from tickloom.plans.quotes_sql import PRICED_QUOTES
from tickloom.plans.shared_sql import CLOSES_PER_SECOND

_DAILY_PAIRS = """(
    SELECT event_ts::DATE AS event_date, symbol, base_asset, quote_asset,
        sum(price::DOUBLE * qty::DOUBLE) AS turnover, sum(qty::DOUBLE) AS volume
    FROM trades_raw JOIN symbols USING (symbol) WHERE price > 0 AND qty > 0 GROUP BY ALL
)"""

BEST_BID_ASK = f"""
WITH closes AS MATERIALIZED {CLOSES_PER_SECOND}, live AS (
    SELECT s.symbol, s.second_start, q.vendor, bid_price, bid_qty, ask_price, ask_qty
    FROM (SELECT DISTINCT symbol, second_start FROM closes) s
    JOIN closes q ON q.symbol = s.symbol
        AND epoch(q.second_start) BETWEEN epoch(s.second_start) - 59 AND epoch(s.second_start)
    QUALIFY row_number() OVER (
        PARTITION BY s.symbol, s.second_start, q.vendor ORDER BY q.second_start DESC
    ) = 1
)
SELECT symbol, second_start, count(*) AS live_vendors,
    max(bid_price) FILTER (bid_qty > 0) AS best_bid,
    first(vendor ORDER BY bid_price DESC, vendor) FILTER (bid_qty > 0) AS bid_vendor,
    min(ask_price) FILTER (ask_qty > 0) AS best_ask,
    first(vendor ORDER BY ask_price, vendor) FILTER (ask_qty > 0) AS ask_vendor
FROM live GROUP BY 1, 2
"""

VENDOR_LEAD_LAG = f"""
WITH moves AS (
    SELECT vendor, symbol, second_start,
        sign(bid_price + ask_price - lag(bid_price + ask_price) OVER in_order) AS way
    FROM {CLOSES_PER_SECOND} WINDOW in_order AS (PARTITION BY vendor, symbol ORDER BY second_start)
    QUALIFY way <> 0 AND second_start <= lag(second_start) OVER in_order + INTERVAL 10 SECOND
)
SELECT a.symbol, a.vendor AS leader, b.vendor AS follower, lag_seconds,
    count(*) FILTER (a.way = b.way) AS same_way, count(*) FILTER (a.way <> b.way) AS opposite_way
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS lag_seconds FROM moves) a
JOIN moves b ON b.symbol = a.symbol AND b.vendor <> a.vendor
    AND b.second_start = a.second_start + to_seconds(lag_seconds)
GROUP BY 1, 2, 3, 4
"""

CROSS_PAIR_RETURNS = f"""
WITH legs AS (
    SELECT base_asset AS asset, min(symbol) AS leg FROM symbols
    WHERE quote_asset = 'USDT' AND base_asset <> 'USDT' GROUP BY 1
), crosses AS (
    SELECT x.*, date_trunc('minute', event_ts) AS bucket_minute,
        b.leg AS base_leg, q.leg AS quote_leg
    FROM {PRICED_QUOTES} x JOIN symbols USING (symbol)
    JOIN legs b ON b.asset = base_asset JOIN legs q ON q.asset = quote_asset
    QUALIFY row_number() OVER (
        PARTITION BY vendor, x.symbol, bucket_minute ORDER BY event_ts DESC
    ) = 1
)
SELECT x.vendor, x.symbol, bucket_minute,
    x.bid_price::DOUBLE * q.bid_price::DOUBLE / b.ask_price::DOUBLE AS forward_ratio,
    b.bid_price::DOUBLE / (x.ask_price::DOUBLE * q.ask_price::DOUBLE) AS backward_ratio,
    least(b.event_ts, q.event_ts) AS oldest_leg_ts
FROM crosses x
ASOF JOIN {PRICED_QUOTES} b
    ON b.vendor = x.vendor AND b.symbol = base_leg AND x.event_ts >= b.event_ts
ASOF JOIN {PRICED_QUOTES} q
    ON q.vendor = x.vendor AND q.symbol = quote_leg AND x.event_ts >= q.event_ts
"""

TURNOVER_RANKING = f"""
WITH converted AS (
    SELECT event_date, symbol, turnover * CASE WHEN quote_asset = 'USDT' THEN 1 ELSE (
        SELECT sum(r.turnover) / sum(r.volume) FROM {_DAILY_PAIRS} r
        WHERE r.event_date = p.event_date AND r.base_asset = p.quote_asset
            AND r.quote_asset = 'USDT'
    ) END AS usdt_turnover
    FROM {_DAILY_PAIRS} p
)
SELECT event_date, symbol,
    (row_number() OVER (PARTITION BY event_date ORDER BY usdt_turnover DESC, symbol))::INTEGER
        AS turnover_rank,
    usdt_turnover, usdt_turnover / sum(usdt_turnover) OVER (PARTITION BY event_date) AS day_share
FROM converted WHERE usdt_turnover IS NOT NULL QUALIFY turnover_rank <= 20
"""

RETURN_CORRELATIONS = """
WITH closes AS (
    SELECT vendor, symbol, date_trunc('hour', event_ts) AS hour_start,
        last(price ORDER BY event_ts, trade_id)::DOUBLE AS close_price
    FROM trades_raw WHERE price > 0 GROUP BY 1, 2, 3
), grid AS (
    SELECT vendor, symbol, hour_start
    FROM (SELECT DISTINCT vendor, hour_start FROM closes)
    JOIN (
        SELECT vendor, symbol, min(hour_start) AS opens, max(hour_start) AS ends
        FROM closes GROUP BY 1, 2
    ) USING (vendor)
    WHERE hour_start BETWEEN opens AND ends
), filled AS (
    SELECT vendor, symbol, hour_start,
        last_value(close_price IGNORE NULLS)
            OVER (PARTITION BY vendor, symbol ORDER BY hour_start) AS price
    FROM grid LEFT JOIN closes USING (vendor, symbol, hour_start)
), moves AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY vendor, symbol ORDER BY hour_start)) AS r
    FROM filled QUALIFY r IS NOT NULL
)
SELECT vendor, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_hours,
    corr(a.r, b.r) AS correlation
FROM moves a JOIN moves b USING (vendor, hour_start) WHERE a.symbol < b.symbol
GROUP BY 1, 2, 3 HAVING count(*) >= 24 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
"""

CORRELATED_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT vendor, unnest([symbol_a, symbol_b]) AS near, unnest([symbol_b, symbol_a]) AS far
    FROM ({RETURN_CORRELATIONS}) WHERE correlation >= 0.45
), reach AS (
    SELECT vendor, symbol, symbol AS near FROM trades_raw WHERE price > 0
    UNION
    SELECT vendor, symbol, far FROM reach JOIN links USING (vendor, near)
)
SELECT vendor, symbol, min(near) AS group_symbol, count(*) AS group_size FROM reach GROUP BY 1, 2
"""

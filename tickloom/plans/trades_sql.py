"""DuckDB SQL reference queries for the trade reports."""

from tickloom.plans.shared_sql import OHLCV, minute_bars

_EVENT_ORDER_WINDOW = "PARTITION BY vendor, symbol ORDER BY event_ts, trade_id"

MINUTE_BARS = minute_bars("trades_raw")

RECENT_TRADES = """
SELECT symbol,
    (row_number() OVER (PARTITION BY symbol ORDER BY event_ts DESC, trade_id DESC, vendor))::INTEGER
        AS recency,
    vendor, event_ts, trade_id, price, qty, is_buyer_maker
FROM trades_raw QUALIFY recency <= 20
"""

ROLLED_UP_BARS = f"""
SELECT bar_minutes, vendor, symbol, time_bucket(to_minutes(bar_minutes), event_ts) AS bucket_start,
    {OHLCV}, count(*) AS trades, count(DISTINCT date_trunc('minute', event_ts)) AS traded_minutes
FROM (SELECT *, unnest([5, 60, 1440]) AS bar_minutes FROM trades_raw) GROUP BY 1, 2, 3, 4
"""

GAP_FILLED_BARS = f"""
WITH bars AS ({MINUTE_BARS}), gaps AS (
    SELECT *, lead(bucket_minute) OVER (PARTITION BY vendor, symbol ORDER BY bucket_minute) AS until
    FROM bars QUALIFY until <= bucket_minute + INTERVAL 16 MINUTE
)
SELECT *, false AS filled FROM bars
UNION ALL
SELECT vendor, symbol, unnest(range(bucket_minute + INTERVAL 1 MINUTE, until, INTERVAL 1 MINUTE)),
    close_price, close_price, close_price, close_price, 0, true
FROM gaps
"""

EQUAL_VOLUME_BARS = f"""
WITH in_units AS (
    SELECT *, replace(qty::VARCHAR, '.', '')::HUGEINT AS units FROM trades_raw WHERE qty > 0
), placed AS (
    SELECT *, 1 + 50 * (sum(units) OVER ({_EVENT_ORDER_WINDOW}) - units)
        // sum(units) OVER (PARTITION BY vendor, symbol) AS bar_no
    FROM in_units
)
SELECT vendor, symbol, bar_no::INTEGER AS bar_no,
    min(event_ts) AS start_ts, max(event_ts) AS end_ts,
    {OHLCV},
    coalesce(sum(qty) FILTER (NOT is_buyer_maker), 0)::DOUBLE / sum(qty)::DOUBLE AS buy_share
FROM placed GROUP BY 1, 2, 3
"""

ROLLING_24H_TICKER = f"""
WITH hours AS (
    SELECT DISTINCT vendor, symbol, date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS as_of_ts
    FROM trades_raw WHERE price > 0
), days AS (
    SELECT vendor, symbol, as_of_ts, {OHLCV}, count(*) AS trades
    FROM hours JOIN trades_raw USING (vendor, symbol)
    WHERE price > 0 AND event_ts >= as_of_ts - INTERVAL 24 HOUR AND event_ts < as_of_ts
    GROUP BY 1, 2, 3
)
SELECT * RENAME (close_price AS last_price),
    100 * (close_price - open_price)::DOUBLE / open_price::DOUBLE AS change_percent
FROM days
"""

HOURLY_FLOW = """
WITH hours AS (
    SELECT vendor, symbol, date_trunc('hour', event_ts) AS hour_start, count(*) AS trades,
        sum(price::DOUBLE * qty::DOUBLE) AS turnover, turnover / sum(qty)::DOUBLE AS vwap,
        coalesce(sum(qty) FILTER (NOT is_buyer_maker), 0) AS buy_volume,
        coalesce(sum(qty) FILTER (is_buyer_maker), 0) AS sell_volume
    FROM trades_raw WHERE price > 0 AND qty > 0 GROUP BY 1, 2, 3
)
SELECT *, sum(buy_volume - sell_volume) OVER (PARTITION BY vendor, symbol ORDER BY hour_start)
    AS cumulative_delta
FROM hours
"""

SWEEPS = """
SELECT vendor, symbol, event_ts, min(trade_id) AS first_trade_id, max(trade_id) AS last_trade_id,
    is_buyer_maker, arg_min(price, trade_id) AS first_price, arg_max(price, trade_id) AS last_price,
    sum(qty) AS volume, count(DISTINCT price) AS price_levels
FROM (
    SELECT *, trade_id::HUGEINT - row_number() OVER (
        PARTITION BY vendor, symbol, event_ts, is_buyer_maker ORDER BY trade_id
    ) AS run
    FROM trades_raw
)
GROUP BY vendor, symbol, event_ts, is_buyer_maker, run HAVING count(*) >= 2
"""

DAILY_VOLATILITY = """
WITH closes AS (
    SELECT vendor, symbol, event_ts::DATE AS event_date,
        time_bucket(INTERVAL 5 MINUTE, event_ts) AS span,
        last(price ORDER BY event_ts, trade_id)::DOUBLE AS close_price
    FROM trades_raw WHERE price > 0 GROUP BY 1, 2, 3, 4
), moves AS (
    SELECT *, ln(close_price / lag(close_price) OVER (
        PARTITION BY vendor, symbol, event_date ORDER BY span
    )) AS change
    FROM closes
)
SELECT vendor, symbol, event_date, count(*) AS return_count,
    sqrt(sum(change * change)) AS volatility, max(abs(change)) AS largest_move
FROM moves WHERE change IS NOT NULL GROUP BY 1, 2, 3
"""

MAX_DRAWDOWNS = f"""
WITH falls AS (
    SELECT *, max(price) OVER ({_EVENT_ORDER_WINDOW}) AS peak, (peak - price)::DOUBLE / peak::DOUBLE AS fall
    FROM trades_raw WHERE price > 0
), worst AS (
    SELECT * FROM falls WHERE fall > 0
    QUALIFY row_number() OVER (
        PARTITION BY vendor, symbol ORDER BY fall DESC, event_ts, trade_id
    ) = 1
)
SELECT vendor, symbol, w.fall AS drawdown,
    min(t.event_ts) FILTER (t.price = w.peak) AS peak_ts, w.peak AS peak_price,
    w.event_ts AS trough_ts, w.price AS trough_price,
    min(t.event_ts) FILTER (
        t.price >= w.peak AND (t.event_ts, t.trade_id) > (w.event_ts, w.trade_id)
    ) AS recovered_ts
FROM worst w JOIN trades_raw t USING (vendor, symbol) GROUP BY ALL
"""

PRICE_IMPACT_REGRESSIONS = """
WITH minutes AS (
    SELECT vendor, symbol, sum(CASE WHEN is_buyer_maker THEN -qty ELSE qty END)::DOUBLE AS x,
        10000 * ln(last(price ORDER BY event_ts, trade_id)::DOUBLE
            / first(price ORDER BY event_ts, trade_id)::DOUBLE) AS y
    FROM trades_raw WHERE price > 0
    GROUP BY vendor, symbol, date_trunc('minute', event_ts) HAVING count(*) >= 2
)
SELECT vendor, symbol, count(*) AS observations, regr_slope(y, x) AS slope,
    regr_intercept(y, x) AS intercept, corr(y, x) ^ 2 AS r_squared
FROM minutes GROUP BY 1, 2 HAVING count(*) >= 5 AND min(x) < max(x) AND min(y) < max(y)
"""

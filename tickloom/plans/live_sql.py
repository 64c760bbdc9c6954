"""DuckDB reference queries for the final output of the streaming jobs."""

from tickloom.channels import BOOK, TRADE
from tickloom.plans import shared_sql as sql
from tickloom.plans.monitoring_sql import CONNECTION_COUNTERS

_IS_ON_TIME = "abs(epoch_us(event_ts) - epoch_us(recv_ts)) <= 120000000"


def _deduplicated_trades(on_time_predicate: str) -> str:
    return f"""(
        SELECT * FROM {sql.arrivals(TRADE)} WHERE {sql.is_well_formed(TRADE)} AND {on_time_predicate}
        {sql.deduplicate_clause(TRADE, "recv_ts, arrival_id")}
    )"""


LIVE_BARS = sql.minute_bars(
    _deduplicated_trades(
        "recv_ts <= date_trunc('minute', event_ts) + INTERVAL 3 MINUTE"
    )
)

LIVE_SNAPSHOT = f"""
SELECT vendor, symbol, event_ts, update_id, bid_price, bid_qty, ask_price, ask_qty
FROM {sql.arrivals(BOOK)} WHERE {sql.is_well_formed(BOOK)}
QUALIFY row_number() OVER (
    PARTITION BY vendor, symbol ORDER BY event_ts DESC, update_id DESC, arrival_id
) = 1
"""

SLIDING_FRAME_COUNTS = f"""
SELECT vendor, channel, span_start, count(*) AS received,
    count(*) FILTER (is_published) AS published, count(*) FILTER (NOT is_published) AS failed
FROM (
    SELECT *, date_trunc('minute', recv_ts) - to_minutes(unnest(range(5))) AS span_start
    FROM {sql.VALIDATED_FRAMES}
)
GROUP BY 1, 2, 3
"""

WORKER_READINGS = f"""
WITH counters AS ({CONNECTION_COUNTERS}), waits AS (
    SELECT vendor, shard, wait_seconds FROM counters LEFT JOIN feed_frames USING (vendor, shard)
)
SELECT vendor, shard,
    unnest(['vendor_fetch_success_total', 'vendor_fetch_failure_total',
        'kafka_publish_success_total', 'kafka_publish_failure_total']) AS metric,
    '' AS le, unnest([received, connection_failures, published, failed])::DOUBLE AS reading
FROM counters
UNION ALL
SELECT vendor, shard, 'vendor_fetch_latency_seconds_count', '', count(wait_seconds)
FROM waits GROUP BY 1, 2
UNION ALL
SELECT vendor, shard, 'vendor_fetch_latency_seconds_sum', '', coalesce(sum(wait_seconds), 0)
FROM waits GROUP BY 1, 2
UNION ALL
SELECT vendor, shard, 'vendor_fetch_latency_seconds_bucket', le,
    count(*) FILTER (wait_seconds::DOUBLE <= le::DOUBLE)
FROM waits, unnest(['0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75',
    '1.0', '2.5', '5.0', '7.5', '10.0', '+Inf']) AS bounds(le)
GROUP BY vendor, shard, le
"""

MATCHED_TRADES = f"""
WITH trades AS (
    FROM {sql.arrivals(TRADE)} WHERE {sql.is_complete(TRADE)} AND price > 0 AND {_IS_ON_TIME}
), quotes AS (
    FROM {sql.arrivals(BOOK)}
    WHERE {sql.is_complete(BOOK)} AND bid_price > 0 AND ask_price > 0 AND {_IS_ON_TIME}
)
SELECT t.arrival_id, t.vendor, t.symbol, t.event_ts, price, update_id, bid_price, ask_price
FROM trades t LEFT JOIN quotes q ON q.vendor = t.vendor AND q.symbol = t.symbol
    AND q.event_time_ms BETWEEN t.event_time_ms - 10000 AND t.event_time_ms
QUALIFY row_number() OVER (
    PARTITION BY t.arrival_id ORDER BY q.event_ts DESC, update_id DESC, q.arrival_id
) = 1
"""

SILENCES = """
WITH signs AS (
    SELECT vendor, symbol, recv_ts AS last_seen_ts, recv_ts + INTERVAL 300 SECOND AS alert_ts,
        lead(recv_ts) OVER (PARTITION BY vendor, symbol ORDER BY recv_ts) AS resumed_ts
    FROM quote_arrivals WHERE vendor IS NOT NULL AND symbol IS NOT NULL
)
SELECT * FROM signs WHERE coalesce(resumed_ts, (SELECT max(recv_ts) FROM quote_arrivals)) > alert_ts
"""

BURSTS = f"""
WITH marked AS (
    SELECT *, coalesce(event_time_ms - lag(event_time_ms) OVER (
        PARTITION BY vendor, symbol ORDER BY event_ts, trade_id
    ) > 30000, true)::INTEGER AS begins
    FROM {_deduplicated_trades(_IS_ON_TIME)}
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY vendor, symbol ORDER BY event_ts, trade_id) AS burst
    FROM marked
)
SELECT vendor, symbol, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS trades,
    sum(qty) AS volume, max(price) AS high_price, min(price) AS low_price
FROM numbered GROUP BY vendor, symbol, burst
"""

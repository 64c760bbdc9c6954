"""DuckDB reference queries for the monitoring jobs."""

from tickloom.plans.shared_sql import (
    VALIDATED_FRAMES,
    STORED_TICKS,
    SUBSCRIPTIONS,
    is_number,
)

_EVENTS = f"""(
    SELECT vendor, shard, recv_ts AS ts,
        CASE WHEN is_published THEN 'published' ELSE 'failed' END AS kind
    FROM {VALIDATED_FRAMES}
    UNION ALL
    SELECT DISTINCT vendor, shard, drop_ts, 'drop' FROM feed_drops
)"""

_COUNTER_INCREASES = """(
    SELECT *, reading < prior AS restarted,
        CASE WHEN reading < prior THEN reading ELSE reading - prior END AS rise
    FROM (
        SELECT *, lag(reading) OVER (
            PARTITION BY worker, metric, vendor, shard, le ORDER BY scrape_ts
        ) AS prior
        FROM (SELECT DISTINCT * FROM metric_samples WHERE isfinite(reading) AND reading >= 0)
    )
    WHERE prior IS NOT NULL
)"""

CONNECTION_COUNTERS = f"""
SELECT vendor, shard, count(*) FILTER (kind <> 'drop') AS received,
    count(*) FILTER (kind = 'published') AS published, count(*) FILTER (kind = 'failed') AS failed,
    count(*) FILTER (kind = 'drop') AS connection_failures
FROM {_EVENTS} GROUP BY 1, 2
"""

WAIT_HISTOGRAM = """
SELECT vendor, shard, le, count(*) FILTER (wait_seconds::DOUBLE <= le::DOUBLE) AS bucket_count,
    count(*) AS wait_count, sum(wait_seconds) AS wait_sum
FROM (
    SELECT *, unnest(['0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75',
        '1.0', '2.5', '5.0', '7.5', '10.0', '+Inf']) AS le
    FROM feed_frames WHERE wait_seconds IS NOT NULL
)
GROUP BY 1, 2, 3
"""

CONNECTION_RATES = f"""
SELECT vendor, shard, time_bucket(INTERVAL 15 SECOND, ts) AS step_start,
    count(*) FILTER (kind <> 'drop') / 15 AS receive_rate,
    count(*) FILTER (kind = 'published') / 15 AS publish_rate,
    (sum(count(*) FILTER (kind = 'drop')) OVER (PARTITION BY vendor, shard ORDER BY step_start))
        ::BIGINT AS failures_total
FROM {_EVENTS} GROUP BY 1, 2, 3
"""

SHARD_HEALTH = f"""
SELECT vendor, shard, count(frame_id) AS received, count(*) FILTER (is_published) AS published,
    CASE WHEN received = 0 THEN 'no_frames' WHEN published = 0 THEN 'not_publishing'
        ELSE 'ok' END AS health
FROM (SELECT DISTINCT vendor, shard FROM {SUBSCRIPTIONS})
LEFT JOIN (FROM {VALIDATED_FRAMES} WHERE recv_ts >= '2025-03-14 12:00:00+00') USING (vendor, shard)
GROUP BY 1, 2
"""

OUTAGES = """
WITH recovered AS (
    SELECT d.vendor, d.shard, drop_ts, min(recv_ts) AS recovered_ts
    FROM feed_drops d LEFT JOIN feed_frames f
        ON f.vendor = d.vendor AND f.shard = d.shard AND recv_ts > drop_ts
    GROUP BY 1, 2, 3
)
SELECT vendor, shard, min(drop_ts) AS start_ts, max(drop_ts) AS last_drop_ts, count(*) AS drops,
    recovered_ts, (epoch_us(recovered_ts) - epoch_us(min(drop_ts))) / 1e6 AS outage_seconds
FROM recovered GROUP BY vendor, shard, recovered_ts
"""

COUNTER_RATES = f"""
SELECT metric, vendor, shard, date_trunc('minute', scrape_ts) AS minute_start,
    sum(rise) AS increase, sum(rise) / 60 AS per_second, count(*) FILTER (restarted) AS restarts
FROM {_COUNTER_INCREASES} WHERE ends_with(metric, '_total') AND le IS NULL GROUP BY 1, 2, 3, 4
"""


def _bucket_quantile(quantile: float) -> str:
    rank = f"observations * {quantile}"
    interpolated = (
        f"low + (bound - low) * ({rank} - low_waits) / nullif(waits - low_waits, 0)"
    )
    estimate = f"CASE WHEN isinf(bound) THEN low ELSE {interpolated} END"
    return f"first({estimate} ORDER BY bound) FILTER (waits >= {rank})"


WAIT_QUANTILES = f"""
WITH lifted AS (
    SELECT vendor, shard, date_trunc('hour', scrape_ts) AS hour_start,
        try_cast(le AS DOUBLE) AS bound,
        max(sum(rise)) OVER (PARTITION BY vendor, shard, hour_start ORDER BY bound) AS waits
    FROM {_COUNTER_INCREASES}
    WHERE metric = 'vendor_fetch_latency_seconds_bucket'
        AND (le = '+Inf' OR {is_number("le")} AND try_cast(le AS DOUBLE) > 0)
    GROUP BY 1, 2, 3, 4
), buckets AS (
    SELECT *, lag(bound, 1, 0) OVER upwards AS low, lag(waits, 1, 0) OVER upwards AS low_waits,
        max(CASE WHEN isinf(bound) THEN waits END)
            OVER (PARTITION BY vendor, shard, hour_start) AS observations
    FROM lifted WINDOW upwards AS (PARTITION BY vendor, shard, hour_start ORDER BY bound)
)
SELECT vendor, shard, hour_start, observations,
    {_bucket_quantile(0.5)} AS p50_seconds, {_bucket_quantile(0.95)} AS p95_seconds
FROM buckets WHERE observations > 0 GROUP BY 1, 2, 3, 4
"""

TAGGED_TICKS = f"""
SELECT vendor, channel, symbol, event_ts, tick_id, shard
FROM {STORED_TICKS} LEFT JOIN {SUBSCRIPTIONS} USING (vendor, channel, subscribed)
"""

SUBSCRIBED_TICKS = (
    f"SELECT * EXCLUDE (shard) FROM ({TAGGED_TICKS}) WHERE shard IS NOT NULL"
)

DAILY_SHARD_LOAD = f"""
SELECT vendor, shard, event_ts::DATE AS event_date, count(*) AS ticks,
    count(DISTINCT lower(symbol)) AS active_symbols, max(in_second) AS peak_per_second
FROM (
    SELECT *,
        count(*) OVER (PARTITION BY vendor, shard, date_trunc('second', event_ts)) AS in_second
    FROM ({TAGGED_TICKS}) WHERE shard IS NOT NULL
)
GROUP BY 1, 2, 3
"""

SILENT_SUBSCRIPTIONS = f"""
SELECT vendor, channel, subscribed AS symbol, max(event_ts) AS last_event_ts
FROM {SUBSCRIPTIONS} LEFT JOIN {STORED_TICKS} USING (vendor, channel, subscribed)
GROUP BY 1, 2, 3 HAVING coalesce(max(event_ts) < '2025-03-09 00:00:00+00', true)
"""

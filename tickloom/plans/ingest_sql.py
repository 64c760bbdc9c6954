"""DuckDB reference queries for the ingest jobs."""

from tickloom.plans.shared_sql import VALIDATED_FRAMES, SUBSCRIPTIONS, integer

NORMALIZED_TRADES = f"""
SELECT frame_id, vendor, symbol,
    {integer("(payload ->> 'E')")} AS event_time,
    {integer("(payload ->> 't')")} AS trade_id,
    (payload ->> 'p')::DOUBLE AS price,
    (payload ->> 'q')::DOUBLE AS qty,
    coalesce(
        (payload -> 'm')::VARCHAR NOT IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{{}}'),
        false
    ) AS is_buyer_maker
FROM {VALIDATED_FRAMES} WHERE is_published AND channel = 'trade'
"""

NORMALIZED_QUOTES = f"""
SELECT frame_id, vendor, symbol,
    {integer("(payload ->> 'E')")} AS event_time,
    {integer("(payload ->> 'u')")} AS update_id,
    (payload ->> 'b')::DOUBLE AS bid_price,
    (payload ->> 'B')::DOUBLE AS bid_qty,
    (payload ->> 'a')::DOUBLE AS ask_price,
    (payload ->> 'A')::DOUBLE AS ask_qty
FROM {VALIDATED_FRAMES} WHERE is_published AND channel = 'book'
"""

PUBLISHED_TRADES = f"""
SELECT frame_id, nullif(symbol, '') AS record_key, * EXCLUDE (frame_id) FROM ({NORMALIZED_TRADES})
"""

PUBLISHED_QUOTES = f"""
SELECT frame_id, nullif(symbol, '') AS record_key, * EXCLUDE (frame_id) FROM ({NORMALIZED_QUOTES})
"""

LANDED_FRAMES = "SELECT * FROM feed_frames WHERE channel IN ('trade', 'book')"

SUBSCRIBED_RECORDS = f"""
SELECT frame_id, f.vendor, s.shard,
    CASE f.channel WHEN 'trade' THEN 'market.trades.raw' ELSE 'market.book_ticker.raw' END AS topic,
    symbol AS record_key
FROM {VALIDATED_FRAMES} f JOIN {SUBSCRIPTIONS} s
    ON s.vendor = f.vendor AND s.channel = f.channel AND s.subscribed = lower(f.symbol)
WHERE is_published
"""

REJECTED_FRAMES = f"""
SELECT frame_id, vendor, shard,
    CASE WHEN has_payload THEN 'bad_number' ELSE 'bad_json' END AS reason,
    CASE WHEN has_payload THEN bad_key END AS bad_key,
    frame
FROM {VALIDATED_FRAMES} WHERE channel IN ('trade', 'book') AND NOT is_published
"""

PAYLOAD_FIELD_PROFILE = f"""
WITH members AS (
    SELECT vendor, channel, wrapped, recv_ts,
        unnest(json_keys(payload)) AS member_name, unnest(json_type(payload, '$.*')) AS kind
    FROM {VALIDATED_FRAMES} WHERE has_payload
)
SELECT vendor, channel, wrapped, member_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS frames, min(recv_ts) AS first_recv_ts, max(recv_ts) AS last_recv_ts
FROM members GROUP BY ALL
"""

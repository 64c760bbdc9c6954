"""DuckDB reference queries for the listing jobs."""

ENTRIES = """(
    SELECT vendor, listing_id, fetched_ts, place, entry.* FROM (
        SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
        FROM exchange_listings
    )
)"""

_OBSERVATIONS = f"""(
    SELECT vendor, symbol, fetched_ts, status FROM {ENTRIES}
    WHERE symbol IS NOT NULL AND status IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vendor, symbol, fetched_ts ORDER BY listing_id DESC, place
    ) = 1
)"""

SUBSCRIPTION_UNIVERSE = f"""
WITH current_listings AS (
    SELECT listing_id FROM exchange_listings WHERE len(entries) > 0
    QUALIFY row_number() OVER (PARTITION BY vendor ORDER BY fetched_ts DESC, listing_id DESC) = 1
)
SELECT vendor, symbol,
    (row_number() OVER (PARTITION BY vendor ORDER BY symbol))::INTEGER AS sort_no,
    listing_id
FROM {ENTRIES} SEMI JOIN current_listings USING (listing_id)
WHERE status = 'TRADING' AND quote_asset = 'USDT'
    AND NOT ends_with(symbol, 'UP') AND NOT ends_with(symbol, 'DOWN')
GROUP BY vendor, symbol, listing_id QUALIFY sort_no <= 100
"""

STATUS_PERIODS = f"""
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY vendor, symbol ORDER BY fetched_ts)
        - row_number() OVER (PARTITION BY vendor, symbol, status ORDER BY fetched_ts) AS run
    FROM {_OBSERVATIONS}
)
SELECT vendor, symbol, min(fetched_ts) AS valid_from,
    lead(min(fetched_ts)) OVER (PARTITION BY vendor, symbol ORDER BY min(fetched_ts)) AS valid_to,
    status, count(*) AS observations
FROM runs GROUP BY vendor, symbol, status, run
"""

HALTED_TRADING = f"""
SELECT t.vendor, t.symbol, event_ts::DATE AS event_date, status, count(*) AS trades,
    sum(qty) AS volume, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM trades_raw t ASOF JOIN {_OBSERVATIONS} o
    ON o.vendor = t.vendor AND o.symbol = t.symbol AND t.event_ts >= o.fetched_ts
GROUP BY 1, 2, 3, 4 HAVING min(status) <> 'TRADING'
"""

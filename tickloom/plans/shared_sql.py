"""Shared SQL fragments for the DuckDB reference queries that the tests compare the jobs with.

Each ``*_sql`` module reproduces the results of its job module in simple SQL, not optimized for
scale. The queries expect the input tables as views and the time zone set to UTC.
"""

from tickloom.channels import BOOK, TRADE, Channel
from tickloom.functions.clock import MAX_EPOCH_MS, MIN_EPOCH_MS

NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
NUMBER_PATTERN = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
IS_REGISTERED = (
    "vendor IN (FROM feed_vendors) AND symbol IN (SELECT symbol FROM symbols)"
)
OHLCV = """
    first(price ORDER BY event_ts, trade_id) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY event_ts, trade_id) AS close_price,
    sum(qty) AS volume
"""


def is_number(expr: str) -> str:
    """Return a predicate that checks whether a string expression is a finite decimal number."""
    is_finite = f"isfinite(try_cast({expr} AS DOUBLE))"
    return f"coalesce(regexp_full_match({expr}, '{NUMBER_PATTERN}') AND {is_finite}, false)"


def amount(expr: str) -> str:
    """Return SQL that casts a string expression to DECIMAL(38, 18), or null if invalid."""
    return f"CASE WHEN {is_number(expr)} THEN try_cast({expr} AS DECIMAL(38, 18)) END"


def integer(expr: str) -> str:
    """Return SQL that casts an integer string expression to BIGINT, or null if invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN try_cast({expr} AS BIGINT) END"


def timestamp(epoch_ms: str) -> str:
    """Return SQL that converts epoch milliseconds to a timestamp, or null if out of range."""
    in_range = f"{epoch_ms} BETWEEN {MIN_EPOCH_MS} AND {MAX_EPOCH_MS}"
    return f"CASE WHEN {in_range} THEN make_timestamptz({epoch_ms} * 1000) END"


def minute_bars(trades: str) -> str:
    """Return a query that aggregates a relation of trades into one-minute OHLCV bars."""
    minute = "date_trunc('minute', event_ts) AS bucket_minute"
    return f"SELECT vendor, symbol, {minute}, {OHLCV} FROM {trades} GROUP BY 1, 2, 3"


def is_complete(channel: Channel) -> str:
    """Return a predicate that checks whether all required columns of a tick are non-null."""
    return " AND ".join(
        f"{name} IS NOT NULL" for name in (*channel.required, "event_ts")
    )


def is_well_formed(channel: Channel) -> str:
    """Return a predicate that checks a tick against its table's NOT NULL and CHECK constraints."""
    return " AND ".join([is_complete(channel), *channel.checks.values()])


def arrivals(channel: Channel) -> str:
    """Return a subquery for a channel's pending ticks with a derived ``event_ts`` column."""
    return (
        f"(SELECT *, {timestamp('event_time_ms')} AS event_ts FROM {channel.arrivals})"
    )


def deduplicate_clause(channel: Channel, order_by: str) -> str:
    """Return a QUALIFY clause that keeps the first row per primary key in ``order_by`` order."""
    key = ", ".join(channel.key)
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


def _first_bad_key(channel: Channel) -> str:
    keys = channel.amounts.values()
    when_clauses = (
        f"WHEN NOT {is_number(f'(payload ->> {key!r})')} THEN {key!r}" for key in keys
    )
    return f"CASE {' '.join(when_clauses)} END"


VALIDATED_FRAMES = f"""(
    WITH parsed AS (
        SELECT *, CASE WHEN json_valid(frame) THEN frame::JSON END AS document FROM feed_frames
    ), opened AS (
        SELECT *, json_exists(document, '$.data') AS wrapped,
            CASE WHEN json_exists(document, '$.data') THEN document -> 'data' ELSE document END
                AS payload
        FROM parsed
    ), checked AS (
        SELECT *, coalesce(json_type(payload) = 'OBJECT', false) AS has_payload,
            CASE channel WHEN 'trade' THEN {_first_bad_key(TRADE)} ELSE {_first_bad_key(BOOK)} END AS bad_key,
            CASE WHEN json_type(payload, '$.s') = 'VARCHAR' THEN payload ->> 's' END AS symbol
        FROM opened
    )
    SELECT *, channel IN ('trade', 'book') AND has_payload AND bad_key IS NULL AS is_published
    FROM checked
)"""

SUBSCRIPTIONS = r"""(
    WITH split AS (
        SELECT *, string_split(coalesce(symbol_list, 'btcusdt'), ',') AS names FROM worker_settings
    ), listed AS (
        SELECT vendor, shard_size, book_enabled, generate_subscripts(names, 1) AS place,
            lower(regexp_replace(unnest(names), '^\s+|\s+$', '', 'g')) AS subscribed
        FROM split
    ), numbered AS (
        SELECT vendor, book_enabled, subscribed,
            (row_number() OVER (PARTITION BY vendor ORDER BY min(place)) - 1)
                // CASE WHEN shard_size >= 1 THEN shard_size ELSE 100 END + 1 AS shard_no
        FROM listed WHERE subscribed <> '' GROUP BY vendor, shard_size, book_enabled, subscribed
    )
    SELECT vendor, 'trade' AS channel, subscribed, 'trade-' || shard_no AS shard FROM numbered
    UNION ALL
    SELECT vendor, 'book', subscribed, 'book-' || shard_no FROM numbered WHERE book_enabled
)"""

STORED_TICKS = """(
    SELECT 'trades_raw' AS table_name, 'trade' AS channel, vendor, symbol,
        lower(symbol) AS subscribed, event_ts, trade_id AS tick_id, qty
    FROM trades_raw
    UNION ALL
    SELECT 'book_ticker_raw', 'book', vendor, symbol, lower(symbol), event_ts, update_id, bid_qty
    FROM book_ticker_raw
)"""

CLOSES_PER_SECOND = """(
    SELECT *, date_trunc('second', event_ts) AS second_start FROM book_ticker_raw
    QUALIFY row_number() OVER (
        PARTITION BY vendor, symbol, second_start ORDER BY event_ts DESC, update_id DESC
    ) = 1
)"""

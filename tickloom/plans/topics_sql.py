"""DuckDB SQL reference queries for the topic jobs."""

from tickloom.channels import BOOK, TRADE, Channel
from tickloom.plans.shared_sql import (
    NUMBER_TYPES,
    amount,
    integer,
    is_number,
    timestamp,
)


def _json_field(name: str, json_types: str, cast_template: str = "{}") -> str:
    value_expr = cast_template.replace("{}", f"(document ->> '{name}')")
    return f"CASE WHEN json_type(document, '$.{name}') IN {json_types} THEN {value_expr} END AS {name}"


def _decoded_records(channel: Channel, amount_template: str) -> str:
    fields = [
        *(_json_field(name, "('VARCHAR')") for name in ("vendor", "symbol")),
        *(
            _json_field(name, NUMBER_TYPES, integer("{}"))
            for name in ("event_time", channel.id_column)
        ),
        *(_json_field(name, NUMBER_TYPES, amount_template) for name in channel.amounts),
        *(_json_field(name, "('BOOLEAN')", "{} = 'true'") for name in channel.flags),
    ]
    return f"""
    SELECT partition_no, record_offset, record_ts, record_key,
        coalesce(json_type(document) = 'OBJECT', false) AS decoded, {", ".join(fields)}
    FROM (
        SELECT DISTINCT *,
            CASE WHEN json_valid(record_value) THEN record_value::JSON END AS document
        FROM topic_log WHERE topic = '{channel.topic}'
    )
    """


def _table_rows(channel: Channel) -> str:
    return f"""
    SELECT partition_no, record_offset, vendor, symbol, {channel.id_column},
        event_time AS event_time_ms, {", ".join(channel.values)},
        {timestamp("event_time")} AS event_ts
    FROM ({_decoded_records(channel, amount("{}"))}) WHERE decoded
    """


_FINITE_DOUBLE = f"CASE WHEN {is_number('{}')} THEN try_cast({{}} AS DOUBLE) END"

DECODED_TRADE_RECORDS = _decoded_records(TRADE, _FINITE_DOUBLE)
DECODED_QUOTE_RECORDS = _decoded_records(BOOK, _FINITE_DOUBLE)
TRADE_RECORDS_AS_ROWS = _table_rows(TRADE)
QUOTE_RECORDS_AS_ROWS = _table_rows(BOOK)

TAILED_QUOTE_RECORDS = """
SELECT DISTINCT partition_no, record_offset, record_ts, record_key, record_value
FROM topic_log WHERE topic = 'market.book_ticker.raw'
QUALIFY record_offset >= min(CASE WHEN record_ts >= '2025-03-12 18:00:00+00' THEN record_offset END)
    OVER (PARTITION BY partition_no)
"""

KEY_COUNTS = """
SELECT topic, coalesce(record_key, 'null') AS record_key,
    count(*) AS messages, max(record_ts) AS last_record_ts
FROM (SELECT DISTINCT * FROM topic_log) GROUP BY 1, 2
"""

_KEY_REPORTS = """
WITH counted AS (
    FROM (SELECT DISTINCT * FROM topic_log WHERE topic = 'market.trades.raw')
    QUALIFY bool_or({starts}) OVER (PARTITION BY partition_no ORDER BY record_offset)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY partition_no ORDER BY record_offset) AS n
    FROM counted
)
SELECT report.partition_no, report.n AS records_seen,
    coalesce(seen.record_key, 'null') AS record_key,
    report.record_ts AS reported_ts, count(*) AS messages
FROM numbered report
JOIN numbered seen ON seen.partition_no = report.partition_no AND seen.n <= report.n
WHERE report.n % 50 = 0 GROUP BY 1, 2, 3, 4
"""

RUNNING_KEY_COUNTS = _KEY_REPORTS.format(starts="true")
KEY_COUNTS_SINCE_ATTACHING = _KEY_REPORTS.format(
    starts="record_ts >= '2025-03-12 03:00:00+00'"
)

PARTITION_AUDIT = """
WITH records AS (
    SELECT *, lag(record_ts) OVER (PARTITION BY topic, partition_no ORDER BY record_offset) AS prior
    FROM (SELECT *, count(*) AS copies FROM topic_log GROUP BY ALL)
), totals AS (
    SELECT topic, partition_no, count(*) AS records, sum(copies - 1)::BIGINT AS repeated_rows,
        min(record_offset) AS first_offset, max(record_offset) AS last_offset,
        max(record_offset) - min(record_offset) + 1 - count(*) AS missing_offsets,
        count(*) FILTER (record_ts < prior) AS clock_reversals
    FROM records GROUP BY 1, 2
), busiest AS (
    SELECT topic, partition_no, record_key, count(*) AS n
    FROM records WHERE record_key IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no ORDER BY n DESC, record_key) = 1
)
SELECT totals.*, record_key AS top_key, coalesce(n, 0) AS top_key_records
FROM totals LEFT JOIN busiest USING (topic, partition_no)
"""

TRADE_RECONCILIATION = f"""
WITH compared AS (
    SELECT vendor, symbol, event_ts, t.price IS NOT NULL AS is_stored,
        coalesce(t.price = r.price AND t.qty = r.qty AND t.is_buyer_maker = r.is_buyer_maker, false)
            AS is_equal
    FROM ({TRADE_RECORDS_AS_ROWS}) r
    LEFT JOIN trades_raw t USING (vendor, symbol, event_ts, trade_id)
    WHERE r.vendor IS NOT NULL AND r.symbol IS NOT NULL AND r.trade_id IS NOT NULL
        AND r.event_ts IS NOT NULL AND r.event_time_ms > 0
)
SELECT vendor, symbol, event_ts::DATE AS event_date,
    count(*) FILTER (is_equal) AS matching,
    count(*) FILTER (is_stored AND NOT is_equal) AS differing,
    count(*) FILTER (NOT is_stored) AS missing
FROM compared GROUP BY 1, 2, 3
"""

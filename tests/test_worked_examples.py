"""Test jobs on null, tie and boundary cases against hand-computed expected results."""

import json
import math
from decimal import Decimal
from functools import partial

import pytest

from tests.support import (
    START,
    assert_same_rows,
    at,
    append_input_file,
    to_epoch_millis,
    quote,
    records,
    trade,
)
from tickloom.channels import TRADE
from tickloom.functions.clock import MAX_EPOCH_MS
from tickloom.operators.feed_metrics import WAIT_BUCKET_BOUNDS
from tickloom.plans import (
    cross_market,
    listings,
    monitoring,
    quality,
    quotes,
    store,
    topics,
    trades,
)
from tickloom.sources.schemas import INPUT_SCHEMAS

DAY = START.date()
INSTRUMENT_KEY = ("v", "AUSDT")
WEEK_SECONDS = 168 * 3600
DIMENSION_TABLES = {
    "feed_vendors": [{"vendor": "v"}],
    "symbols": [{"symbol": "AUSDT"}, {"symbol": "IDLE"}],
}


def _make_frame(
    frame_id: int, seconds: float, payload: str | None, wait_seconds=None, **overrides
) -> dict:
    labels = {
        "vendor": "v",
        "channel": "trade",
        "shard": "trade-1",
        "recv_ts": at(seconds),
    }
    content = {
        "frame_id": frame_id,
        "frame": payload,
        "wait_seconds": wait_seconds and Decimal(wait_seconds),
    }
    return labels | content | overrides


def _make_disconnect(seconds: float, shard: str = "trade-1") -> dict:
    return {"vendor": "v", "shard": shard, "drop_ts": at(seconds)}


def _make_pair(base_asset: str, quote_asset: str) -> dict:
    return {
        "symbol": base_asset + quote_asset,
        "base_asset": base_asset,
        "quote_asset": quote_asset,
    }


def _make_record(offset: int, seconds: float, key: str | None) -> dict:
    position = {"topic": "t", "partition_no": 0, "record_offset": offset}
    return position | {"record_ts": at(seconds), "record_key": key}


def _make_trade_record(offset: int, trade_id: int, price) -> dict:
    tick = {
        "vendor": "v",
        "symbol": "AUSDT",
        "event_time": to_epoch_millis(START),
        "trade_id": trade_id,
    }
    value = json.dumps(tick | {"price": price, "qty": 1, "is_buyer_maker": False})
    return _make_record(offset, 0, None) | {"topic": TRADE.topic, "record_value": value}


def _make_scrape(
    seconds: float, reading: float | None, metric="m_total", le=None
) -> dict:
    series = {"worker": "w", "metric": metric, "vendor": "v", "shard": "s", "le": le}
    return series | {"scrape_ts": at(seconds), "reading": reading}


def _make_listing(
    listing_id: int, seconds: float, *statuses: str | None, **entry_overrides
) -> dict:
    entries = [
        {"symbol": "AUSDT", "status": status} | entry_overrides for status in statuses
    ]
    return {
        "listing_id": listing_id,
        "vendor": "v",
        "fetched_ts": at(seconds),
        "entries": entries,
    }


LISTINGS = [
    _make_listing(1, 0, "TRADING"),
    _make_listing(2, 0, None, "HALT", "BREAK"),
    _make_listing(3, 10),
    _make_listing(4, 20, "HALT"),
    _make_listing(5, 30, "TRADING"),
]

# Synthetic feed data.
FEED = {
    "feed_frames": [
        _make_frame(1, -0.001, '{"p":1,"q":1}', "-1"),
        _make_frame(2, 0, '{"data":{"p":" -1e2 ","q":0}}', "0.005"),
        _make_frame(3, 14.999, None, "0.005001"),
        _make_frame(4, 15, '{"p":1,"q":1}', "10.000001", channel="depth"),
        _make_frame(5, 0, '{"P":1,"q":1}', shard="trade-2"),
    ],
    "feed_drops": [
        _make_disconnect(1),
        _make_disconnect(1),
        _make_disconnect(30),
        _make_disconnect(0, "gone"),
    ],
    "worker_settings": [{"vendor": "v", "symbol_list": "a, B,b,,c", "shard_size": 1}],
}

# Test case name -> (job, input tables, complete expected output).
EXAMPLES = {
    "trade_rule_violations": (
        quality.trade_rule_violations,
        {
            "trade_arrivals": [
                trade(1, 0, vendor="", event_time_ms=MAX_EPOCH_MS),
                trade(2, 0, "0", event_time_ms=0) | {"qty": None},
                trade(3, 0, qty="-1", event_time_ms=MAX_EPOCH_MS + 1),
            ]
        },
        [
            (2, "chk_trades_event_time_ms"),
            (2, "chk_trades_price_positive"),
            (2, "not_null_qty"),
            (3, "chk_trades_qty_positive"),
            (3, "event_ts_range"),
        ],
    ),
    "quote_rule_violations": (
        quality.quote_rule_violations,
        {
            "quote_arrivals": [
                quote(1, 0, bid="3", sizes=("0", "0")),
                quote(2, 0, sizes=("-1", "1"), bid_price=None, ask_price=None),
            ]
        },
        [
            (2, "chk_book_bid_positive"),
            (2, "not_null_ask_price"),
            (2, "not_null_bid_price"),
        ],
    ),
    "dedup_trades": (
        quality.dedup_trades,
        {
            "trade_arrivals": [
                trade(1, 0, "0", arrival_id=-9),
                trade(1, 0, "5", arrival_id=-2),
                trade(1, 0, "5", arrival_id=3, is_buyer_maker=True),
                trade(1, 1, "6", arrival_id=4),
            ]
        },
        [
            (*INSTRUMENT_KEY, at(0), 1, -2, 5, 1, False, 2, True),
            (*INSTRUMENT_KEY, at(1), 1, 4, 6, 1, False, 1, False),
        ],
    ),
    "dedup_quotes": (
        quality.dedup_quotes,
        {
            "quote_arrivals": [
                quote(1, 0, arrival_id=8),
                quote(1, 0, arrival_id=7, recv_ts=at(9)),
            ]
        },
        [(*INSTRUMENT_KEY, at(0), 1, 7, 1, 1, 2, 1, 2, False)],
    ),
    "fk_check": (
        quality.fk_check,
        DIMENSION_TABLES
        | {
            "trade_arrivals": [
                trade(1, 0, vendor=None),
                trade(2, 0, vendor=None, symbol="ausdt"),
            ],
            "quote_arrivals": [quote(3, 0, vendor="V", symbol=None), quote(4, 0)],
        },
        [("book", 3, "V", None, "fk_vendor"), ("trade", 2, None, "ausdt", "fk_symbol")],
    ),
    "referenced_keys": (
        quality.referenced_keys,
        DIMENSION_TABLES
        | {"trades_raw": [trade(1, 5, vendor="V")], "book_ticker_raw": [quote(1, 0)]},
        [
            ("symbol", "AUSDT", 1, 1, True, at(5 + WEEK_SECONDS)),
            ("symbol", "IDLE", 0, 0, False, None),
            ("vendor", "v", 0, 1, True, at(WEEK_SECONDS)),
        ],
    ),
    "silent_symbols": (
        partial(monitoring.silent_symbols, since=at(0)),
        {
            "worker_settings": [
                {"vendor": "v", "symbol_list": " Ausdt ", "book_enabled": True},
                {"vendor": "w"},
            ],
            "trades_raw": [trade(1, 0), trade(2, 0, vendor="w", symbol="BTCUSDT ")],
            "book_ticker_raw": [quote(1, -0.001)],
        },
        [("v", "book", "ausdt", at(-0.001)), ("w", "trade", "btcusdt", None)],
    ),
    "ingest_counters": (
        monitoring.ingest_counters,
        FEED,
        [
            ("v", "gone", 0, 0, 0, 1),
            ("v", "trade-1", 4, 2, 2, 2),
            ("v", "trade-2", 1, 0, 1, 0),
        ],
    ),
    "wait_histogram": (
        monitoring.wait_histogram,
        FEED,
        [
            (
                "v",
                "trade-1",
                bound,
                {"0.005": 2, "+Inf": 4}.get(bound, 3),
                4,
                Decimal("9.010002"),
            )
            for bound in (*WAIT_BUCKET_BOUNDS, "+Inf")
        ],
    ),
    "feed_health": (
        partial(monitoring.feed_health, since=at(0)),
        FEED,
        [
            ("v", "trade-1", 3, 1, "ok"),
            ("v", "trade-2", 1, 0, "not_publishing"),
            ("v", "trade-3", 0, 0, "no_frames"),
        ],
    ),
    "shard_rates": (
        monitoring.shard_rates,
        FEED,
        [
            ("v", "gone", at(0), 0.0, 0.0, 1),
            ("v", "trade-1", at(-15), 1 / 15, 1 / 15, 0),
            ("v", "trade-1", at(0), 2 / 15, 1 / 15, 1),
            ("v", "trade-1", at(15), 1 / 15, 0.0, 1),
            ("v", "trade-1", at(30), 0.0, 0.0, 2),
            ("v", "trade-2", at(0), 1 / 15, 0.0, 0),
        ],
    ),
    "minute_bars": (
        trades.minute_bars,
        {
            "trades_raw": [
                trade(2**63 - 1, 0, "3"),
                trade(-(2**63), 0, "2"),
                trade(-(2**63), 0.000001, "1"),
                trade(0, 60, "9"),
            ]
        },
        [
            (*INSTRUMENT_KEY, at(0), 2, 3, 1, 1, 3),
            (*INSTRUMENT_KEY, at(60), 9, 9, 9, 9, 1),
        ],
    ),
    "build_latest_quotes": (
        store.build_latest_quotes,
        {
            "book_ticker_raw": [
                quote(2**63 - 1, 0),
                quote(-5, 0.001, bid="7"),
                quote(-6, 0.001),
            ]
        },
        [(*INSTRUMENT_KEY, at(0.001), 7, 1, 2, 1)],
    ),
    "symbol_counts": (
        topics.symbol_counts,
        {
            "topic_log": [
                _make_record(1, 9, None),
                _make_record(1, 9, None),
                _make_record(5, 0, "null"),
            ]
        },
        [("t", "null", 2, at(9))],
    ),
    "topic_partition_audit": (
        topics.topic_partition_audit,
        {
            "topic_log": [_make_record(1, 9, "B")] * 2
            + [_make_record(5, 0, "A"), _make_record(6, 0, None)]
        },
        [("t", 0, 3, 1, 1, 6, 3, 1, "A", 1)],
    ),
    "trades_with_quotes": (
        quotes.trades_with_quotes,
        {
            "trades_raw": [trade(1, -0.001), trade(2, 0, "4"), trade(3, 9, "5")],
            "book_ticker_raw": [quote(7, 0), quote(8, 0, "3", "4")],
        },
        [
            (*INSTRUMENT_KEY, at(-0.001), 1, 1, None, None, None, None, None),
            (*INSTRUMENT_KEY, at(0), 2, 4, at(0), 8, 3, 4, False),
            (*INSTRUMENT_KEY, at(9), 3, 5, at(0), 8, 3, 4, True),
        ],
    ),
    "execution_costs": (
        quotes.execution_costs,
        {
            "trades_raw": [
                trade(1, 30, "101"),
                trade(2, 30.001, "500"),
                trade(3, 60, "98", "3", is_buyer_maker=True),
                trade(4, 60.001, "500"),
            ],
            "book_ticker_raw": [
                quote(1, 0, "99", "101"),
                quote(2, 1, "0"),
                quote(3, 90, "100", "102"),
            ],
        },
        [(*INSTRUMENT_KEY, DAY, 2, (200 + 3 * 400) / 4, (0 - 3 * 200) / 4)],
    ),
    "triangular_arbitrage": (
        cross_market.triangular_arbitrage,
        {
            "symbols": [
                _make_pair("A", "USDT"),
                _make_pair("B", "USDT"),
                _make_pair("A", "B"),
            ],
            "book_ticker_raw": [
                quote(1, -9000, "8", "10"),
                quote(2, 5, "2", "4", symbol="BUSDT"),
                quote(3, 5.001, "7", "9", symbol="BUSDT"),
                quote(4, -60, symbol="AB"),
                quote(5, 5, symbol="AB"),
                quote(6, 5, "3", "5", symbol="AB"),
            ],
        },
        [("v", "AB", at(0), 3 * 2 / 10, 8 / (5 * 4), at(-9000))],
    ),
    "orphan_tick_keys": (
        quality.orphan_tick_keys,
        DIMENSION_TABLES
        | {
            "trade_arrivals": [
                trade(1, 0, vendor="", symbol="X"),
                trade(2, 9, symbol=None),
            ],
            "quote_arrivals": [quote(1, 5, vendor=None, symbol="X")],
        },
        [("symbol", "X", 1, 1, at(0), at(5)), ("vendor", "", 1, 0, at(0), at(0))],
    ),
    "trade_id_gaps": (
        quality.trade_id_gaps,
        {
            "trades_raw": [
                trade(1, 0),
                trade(2, 1),
                trade(2, 8),
                trade(6, 3),
                trade(6, 9),
            ],
            "trade_arrivals": [
                trade(2, 0),
                trade(3, 0),
                trade(3, 1, arrival_id=9),
                trade(7, 0),
            ],
        },
        [(*INSTRUMENT_KEY, 3, 5, 3, at(8), at(3), 1)],
    ),
    "increment_violations": (
        quality.increment_violations,
        {
            "symbols": [
                {"symbol": "AUSDT", "tick_size": Decimal("0.1"), "lot_size": Decimal(0)}
            ],
            "trades_raw": [trade(1, 0, "0.3"), trade(2, 0, "0.300000000000000001")],
        },
        [(*INSTRUMENT_KEY, at(0), 2, Decimal("0.300000000000000001"), 1, True, False)],
    ),
    "bad_price_prints": (
        quality.bad_price_prints,
        {
            "trades_raw": [
                *(trade(trade_id, 0, "100") for trade_id in (1, 2, 3)),
                trade(4, 0, "105"),
                trade(5, 600, "105.01"),
                trade(6, 1200.001, "900"),
            ]
        },
        [(*INSTRUMENT_KEY, at(600), 5, Decimal("105.01"), 100, 4)],
    ),
    "arrival_disorder": (
        quality.arrival_disorder,
        {
            "book_ticker_raw": [
                quote(1, 200),
                quote(2, 0, ingest_ts=at(200)),
                quote(3, 199, ingest_ts=at(201), symbol="OTHER"),
                quote(4, 80, ingest_ts=at(202)),
            ]
        },
        [("v", at(0), 4, 2, 1, 0, 120.0)],
    ),
    "feed_outages": (
        monitoring.feed_outages,
        FEED
        | {
            "feed_drops": [
                _make_disconnect(0),
                _make_disconnect(1),
                _make_disconnect(1),
                _make_disconnect(15),
            ]
        },
        [
            ("v", "trade-1", at(0), at(1), 2, at(14.999), 14.999),
            ("v", "trade-1", at(15), at(15), 1, None, None),
        ],
    ),
    "scraped_counter_rates": (
        monitoring.scraped_counter_rates,
        {
            "metric_samples": list(
                map(_make_scrape, (0, 60, 60, 70, 80, 900), (5, 35, 35, None, 30, 30))
            )
        },
        [
            ("m_total", "v", "s", at(60), 60.0, 1.0, 1),
            ("m_total", "v", "s", at(900), 0.0, 0.0, 0),
        ],
    ),
    "scraped_wait_quantiles": (
        monitoring.scraped_wait_quantiles,
        {
            "metric_samples": [
                _make_scrape(
                    seconds,
                    seconds * count,
                    "vendor_fetch_latency_seconds_bucket",
                    bound,
                )
                for bound, count in (("1.0", 2), ("2.0", 1), ("4.0", 8), ("+Inf", 10))
                for seconds in (0, 1)
            ]
        },
        [("v", "s", at(0), 10.0, 3.0, 4.0)],
    ),
    "shard_tick_load": (
        monitoring.shard_tick_load,
        {
            "worker_settings": [
                {"vendor": "v", "symbol_list": "x,ausdt", "shard_size": 0}
            ],
            "trades_raw": [trade(1, 0), trade(2, 0.999, symbol="ausdt"), trade(3, 1)],
            "book_ticker_raw": [quote(1, 0)],
        },
        [("v", "trade-1", DAY, 3, 1, 2)],
    ),
    "listing_status_history": (
        listings.listing_status_history,
        {"exchange_listings": LISTINGS},
        [
            (*INSTRUMENT_KEY, at(0), at(30), "HALT", 2),
            (*INSTRUMENT_KEY, at(30), None, "TRADING", 1),
        ],
    ),
    "trades_while_halted": (
        listings.trades_while_halted,
        {
            "exchange_listings": LISTINGS,
            "trades_raw": [
                trade(1, -0.001),
                trade(2, 0),
                trade(3, 15, qty="2"),
                trade(4, 30),
            ],
        },
        [(*INSTRUMENT_KEY, DAY, "HALT", 2, 3, at(0), at(15))],
    ),
    "load_symbol_dimension": (
        store.load_symbol_dimension,
        {
            "symbols": [{"symbol": "AUSDT"}],
            "exchange_listings": [
                _make_listing(1, 9, "HALT", tick_size="1"),
                _make_listing(2, 0, "HALT", symbol="NEW", tick_size="2"),
                _make_listing(
                    3, 0, "HALT", symbol="NEW", tick_size=" 5e-19 ", lot_size="1e20"
                ),
            ],
        },
        [
            ("AUSDT", *[None] * 4, False),
            ("NEW", None, None, Decimal("1e-18"), None, True),
        ],
    ),
    "recent_trades": (
        partial(trades.recent_trades, count=2),
        {
            "trades_raw": [
                trade(9, 0),
                trade(1, 1),
                trade(1, 1, vendor="V"),
                trade(2, 1),
            ]
        },
        [
            ("AUSDT", 1, "v", at(1), 2, 1, 1, False),
            ("AUSDT", 2, "V", at(1), 1, 1, 1, False),
        ],
    ),
    "recent_quotes": (
        partial(quotes.recent_quotes, count=1),
        {
            "book_ticker_raw": [
                quote(9, 0, ingest_ts=at(9)),
                quote(1, 1),
                quote(2, 1, bid="3"),
            ]
        },
        [("AUSDT", 1, "v", at(1), 2, 3, 1, 2, 1)],
    ),
    "bar_rollups": (
        partial(trades.bar_rollups, widths=(5, 60)),
        {
            "trades_raw": [
                trade(2, 0, "4"),
                trade(1, 0, "3"),
                trade(3, 299.999),
                trade(4, 300, "2"),
            ]
        },
        [
            (5, *INSTRUMENT_KEY, at(0), 3, 4, 1, 1, 3, 3, 2),
            (5, *INSTRUMENT_KEY, at(300), 2, 2, 2, 2, 1, 1, 1),
            (60, *INSTRUMENT_KEY, at(0), 3, 4, 1, 2, 4, 4, 3),
        ],
    ),
    "gap_filled_minute_bars": (
        partial(trades.gap_filled_minute_bars, longest_gap=1),
        {
            "trades_raw": [
                trade(1, -60, "2"),
                trade(2, -1, "3"),
                trade(3, 60),
                trade(4, 240),
            ]
        },
        [
            (*INSTRUMENT_KEY, at(-60), 2, 3, 2, 3, 2, False),
            (*INSTRUMENT_KEY, at(0), 3, 3, 3, 3, 0, True),
            (*INSTRUMENT_KEY, at(60), 1, 1, 1, 1, 1, False),
            (*INSTRUMENT_KEY, at(240), 1, 1, 1, 1, 1, False),
        ],
    ),
    "volume_bars": (
        partial(trades.volume_bars, count=4),
        {
            "trades_raw": [
                trade(1, 0, "2", "0.1", is_buyer_maker=True),
                trade(2, 1, "3", "2.9"),
                trade(3, 2, "9", "0"),
                trade(4, 3, "4"),
            ]
        },
        [
            (*INSTRUMENT_KEY, 1, at(0), at(1), 2, 3, 2, 3, 3, 2.9 / 3),
            (*INSTRUMENT_KEY, 4, at(3), at(3), 4, 4, 4, 4, 1, 1.0),
        ],
    ),
    "rolling_day_ticker": (
        trades.rolling_day_ticker,
        {
            "trades_raw": [
                trade(1, -0.001, "8"),
                trade(2, 0, "2"),
                trade(3, 86_399, "3"),
            ]
        },
        [
            (*INSTRUMENT_KEY, at(0), 8, 8, 8, 8, 1, 1, 0.0),
            (*INSTRUMENT_KEY, at(3600), 8, 8, 2, 2, 2, 2, -75.0),
            (*INSTRUMENT_KEY, at(86_400), 2, 3, 2, 3, 2, 2, 50.0),
        ],
    ),
    "hourly_vwap_flow": (
        trades.hourly_vwap_flow,
        {
            "trades_raw": [
                trade(1, -1, "2", "3", is_buyer_maker=True),
                trade(2, -1, "6"),
                trade(3, 0, "0"),
                trade(4, 0, "5"),
            ]
        },
        [
            (*INSTRUMENT_KEY, at(-3600), 2, 12.0, 3.0, 1, 3, -2),
            (*INSTRUMENT_KEY, at(0), 1, 5.0, 5.0, 1, 0, -1),
        ],
    ),
    "taker_sweeps": (
        trades.taker_sweeps,
        {
            "trades_raw": [
                *(
                    trade(trade_id, 0, price)
                    for trade_id, price in ((1, "2"), (2, "2"), (3, "3"))
                ),
                trade(5, 0),
                trade(6, 0, is_buyer_maker=True),
                trade(7, 0.001, is_buyer_maker=True),
            ]
        },
        [(*INSTRUMENT_KEY, at(0), 1, 3, False, 2, 3, 3, 2)],
    ),
    "realized_volatility": (
        trades.realized_volatility,
        {
            "trades_raw": list(
                map(trade, range(5), (-1, 0, 299.999, 300, 9000), "79214")
            )
        },
        [(*INSTRUMENT_KEY, DAY, 2, math.sqrt(5) * math.log(2), math.log(4))],
    ),
    "price_impact_fit": (
        trades.price_impact_fit,
        {
            "trades_raw": [
                trade(2 * size + is_last, 60 * size, 2 ** (size * is_last), size)
                for size in range(1, 6)
                for is_last in (0, 1)
            ]
            + [trade(99, 0, qty="50")]
        },
        [(*INSTRUMENT_KEY, 5, 5000 * math.log(2), 0.0, 1.0)],
    ),
    "crossed_book_episodes": (
        quotes.crossed_book_episodes,
        {"book_ticker_raw": list(map(quote, range(4), (0, 0, 1, 90_000), "2135"))},
        [
            (*INSTRUMENT_KEY, at(0), 0, at(0), 1, 0),
            (*INSTRUMENT_KEY, at(1), 2, None, 2, 3),
        ],
    ),
    "order_flow_imbalance": (
        quotes.order_flow_imbalance,
        {
            "book_ticker_raw": [
                quote(1, -9000, "2", "5", ("10", "20")),
                quote(2, 0, "3", "5", ("1", "24")),
                quote(3, 60, "2", "6", ("7", "9")),
            ]
        },
        [(*INSTRUMENT_KEY, at(0), 1, 1 - 4), (*INSTRUMENT_KEY, at(60), 1, -1 + 24)],
    ),
    "consolidated_best_quotes": (
        cross_market.consolidated_best_quotes,
        {
            "book_ticker_raw": [
                quote(1, 0.999, vendor="V"),
                quote(2, 59, "1", "1.5", ("1", "0")),
                quote(3, 60, "1", "1.5", ("1", "0")),
            ]
        },
        [
            ("AUSDT", at(0), 1, 1, "V", 2, "V"),
            ("AUSDT", at(59), 2, 1, "V", 2, "V"),
            ("AUSDT", at(60), 1, 1, "v", None, None),
        ],
    ),
    "vendor_lead_lag": (
        cross_market.vendor_lead_lag,
        {
            "book_ticker_raw": [
                *map(quote, (1, 2), (-10, 0), "12"),
                *map(partial(quote, vendor="w"), (1, 2, 3, 4), (-11, 0, 5, 6), "1324"),
            ]
        },
        [("AUSDT", "v", "w", 5, 0, 1)],
    ),
    "usdt_turnover_ranking": (
        cross_market.usdt_turnover_ranking,
        {
            "symbols": [
                _make_pair("A", "USDT"),
                _make_pair("B", "A"),
                _make_pair("B", "Z"),
            ],
            "trades_raw": [
                trade(1, 0, "1", "3"),
                trade(2, 0, "5", vendor="w"),
                trade(3, 0, "4", symbol="BA"),
                trade(4, 0, "99", symbol="BZ"),
            ],
        },
        [(DAY, "AUSDT", 1, 8.0, 0.5), (DAY, "BA", 2, 8.0, 0.5)],
    ),
    "topic_table_reconciliation": (
        topics.topic_table_reconciliation,
        {
            "trades_raw": [trade(1, 0, "0.1")],
            "topic_log": [
                *(_make_trade_record(offset, 1, 0.1) for offset in (0, 0, 1)),
                _make_trade_record(2, 1, "0.1"),
                _make_trade_record(3, 2, 0.1),
            ],
        },
        [(*INSTRUMENT_KEY, DAY, 2, 1, 1)],
    ),
    "backtest_bar_crossover": (
        partial(quotes.backtest_bar_crossover, fast=1, slow=3),
        {
            "trades_raw": [
                trade(day, 86_400 * day, price)
                for day, price in enumerate(
                    ["1", "2", "3", "2.5", "2.750000000000000001"]
                )
            ],
            "book_ticker_raw": [
                quote(1, 2 * 86_400 + 59.999),
                quote(2, 2 * 86_400 + 60, sizes=("1", "0")),
                quote(3, 2 * 86_400 + 60, ask="4"),
                quote(4, 4 * 86_400, bid="5"),
            ],
        },
        [
            (*INSTRUMENT_KEY, at(2 * 86_400 + 60), at(3 * 86_400 + 60), 4, 5, 0.25),
            (*INSTRUMENT_KEY, at(4 * 86_400 + 60), None, None, None, None),
        ],
    ),
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(spark, tmp_path, name):
    job, tables, expected = EXAMPLES[name]
    for table_name in INPUT_SCHEMAS:
        append_input_file(tmp_path / name, table_name, tables.get(table_name, []))
    actual = records(job(spark, tmp_path / name))
    assert_same_rows(actual, [dict(enumerate(row)) for row in expected])

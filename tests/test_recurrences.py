"""Tests that row-by-row recurrences match sequential reference implementations."""

import random
from decimal import Decimal
from fractions import Fraction
from itertools import groupby

import pytest

from tests.support import (
    assert_same_rows,
    append_input_file,
    records,
    trade,
    collect_sorted_tuples,
)
from tickloom.channels import TRADE
from tickloom.plans import trades
from tickloom.sources.inputs import read_table


@pytest.fixture(scope="module")
def walks_dir(tmp_path_factory) -> str:
    """Write slow random walks, a steady uptrend, and price moves at and just below the threshold."""
    rng = random.Random(5)
    rows = []
    for symbol, max_step in (("CALM", 2), ("LIVELY", 30)):
        cents = 10_000
        for trade_id in range(4000):
            cents += rng.randint(-max_step, max_step)
            rows.append(
                trade(
                    trade_id, trade_id // 3 * 200, Decimal(cents) / 100, symbol=symbol
                )
            )
    rows += [trade(n, 0, 1000 + Decimal(n) / 50, symbol="CLIMB") for n in range(2000)]
    boundary_prices = (
        "200",
        "200.999999999999999999",
        "201",
        "199.995000000000000001",
        "199.995",
    )
    rows += [
        trade(trade_id, 60 * trade_id, price, symbol="EDGE")
        for trade_id, price in enumerate(boundary_prices)
    ]
    input_dir = tmp_path_factory.mktemp("walks")
    append_input_file(input_dir, TRADE.table, rows)
    return str(input_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir", "walks_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _iter_instrument_histories(spark, data_dir):
    sorted_trades = records(read_table(spark, data_dir, TRADE.table), *TRADE.key)
    for (vendor, symbol), history in groupby(
        sorted_trades, lambda row: (row["vendor"], row["symbol"])
    ):
        yield {"vendor": vendor, "symbol": symbol}, list(history)


def test_price_move_events(spark, data_dir):
    expected = []
    for instrument, history in _iter_instrument_histories(spark, data_dir):
        anchor_price = None
        event_count = 0
        trades_since = 0
        for row in (row for row in history if row["price"] > 0):
            price = Fraction(row["price"])
            trades_since = trades_since + 1
            if anchor_price is None or abs(price - anchor_price) * 200 >= anchor_price:
                event_count += 1
                direction = (
                    0 if anchor_price is None else 1 if price > anchor_price else -1
                )
                expected.append(
                    instrument
                    | {"event_no": event_count}
                    | {
                        column: row[column]
                        for column in ("event_ts", "trade_id", "price")
                    }
                    | {"direction": direction, "trades_since": trades_since}
                )
                anchor_price, trades_since = price, 0
    assert_same_rows(records(trades.price_move_events(spark, data_dir)), expected)


def _update_ema(prev_ema: float | None, value: float, alpha: float) -> float:
    return value if prev_ema is None else alpha * value + (1 - alpha) * prev_ema


def test_trend_averages(spark, data_dir):
    expected = []
    for instrument, history in _iter_instrument_histories(spark, data_dir):
        closes = {
            row["event_ts"].replace(second=0, microsecond=0): row["price"]
            for row in history
        }
        prev_close = fast_ema = slow_ema = avg_gain = avg_loss = None
        for minute, close in closes.items():
            fast_ema = _update_ema(fast_ema, float(close), 2 / 13)
            slow_ema = _update_ema(slow_ema, float(close), 2 / 27)
            if prev_close is not None:
                avg_gain = _update_ema(
                    avg_gain, max(float(close - prev_close), 0), 1 / 14
                )
                avg_loss = _update_ema(
                    avg_loss, max(float(prev_close - close), 0), 1 / 14
                )
            rsi = (
                100 * avg_gain / (avg_gain + avg_loss) if avg_gain or avg_loss else None
            )
            expected.append(
                instrument
                | {"bucket_minute": minute, "close_price": close}
                | {"ema_12": fast_ema, "ema_26": slow_ema, "rsi_14": rsi}
            )
            prev_close = close
    assert_same_rows(records(trades.bar_trend_averages(spark, data_dir)), expected)


def test_rsi_stays_constant_over_weeks_of_flat_prices(spark, tmp_path):
    prices = [10, 11, *[10] * 20_000]
    append_input_file(
        tmp_path,
        TRADE.table,
        [trade(n, 60 * n, price) for n, price in enumerate(prices)],
    )
    rsi_rows = collect_sorted_tuples(
        trades.bar_trend_averages(spark, tmp_path), "bucket_minute", "rsi_14"
    )
    assert [value for _, value in rsi_rows] == pytest.approx(
        [None, 100, *[1300 / 14] * 20_000]
    )


def test_max_drawdown_picks_earliest_on_tie(spark, tmp_path):
    # Floating-point rounding makes the second drawdown slightly larger than the first.
    prices = ("0.1", "0.01", "0.1", "0.3", "0.03")
    assert 0.27 / 0.3 > 0.09 / 0.1
    append_input_file(
        tmp_path, TRADE.table, [trade(n, n, price) for n, price in enumerate(prices)]
    )
    (row,) = records(trades.max_drawdown(spark, tmp_path))
    assert (row["trough_price"], row["recovered_ts"].second) == (Decimal("0.01"), 2)

"""Detect events where the price has moved by a relative threshold since the previous event.

Each event depends on the previous event's price (the anchor), which looks strictly sequential.
However, for any initial anchor, the first event in a slice of trades is a new running high or low
of that slice, and it determines all later events. The computation therefore has three steps:

1. Summarize each slice in parallel into one row with its end state for each possible first event.
2. Resolve each slice's actual initial state sequentially, with one binary search per slice.
3. Emit each slice's events in parallel.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.channels import INSTRUMENT_KEYS, TRADE
from tickloom.functions.amounts import AMOUNT_TYPE
from tickloom.operators.series import SLICE_COLUMN, Series
from tickloom.operators.trades import filter_priced
from tickloom.session import ship_package

_SLICE_KEY = [*INSTRUMENT_KEYS, SLICE_COLUMN]
_SLICE_KEY_SCHEMA = f"vendor string, symbol string, {SLICE_COLUMN} int"
_SUMMARY_SCHEMA = (
    f"{_SLICE_KEY_SCHEMA}, trades bigint, endings array<struct<low: {AMOUNT_TYPE}, high: {AMOUNT_TYPE}, "
    f"anchor: {AMOUNT_TYPE}, events: bigint, trailing: bigint>>"
)
_INITIAL_STATE_SCHEMA = (
    f"{_SLICE_KEY_SCHEMA}, anchor {AMOUNT_TYPE}, events bigint, trailing bigint"
)
_EVENT_SCHEMA = (
    "vendor string, symbol string, event_no bigint, event_ts bigint, trade_id bigint, "
    f"price {AMOUNT_TYPE}, direction int, trades_since bigint"
)
_SORT_KEYS = [(name, "ascending") for name in TRADE.order]


def detect_move_events(trades: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each instrument's first trade and every later price move event.

    A trade is an event if its relative price change from the previous event reaches ``threshold``.
    """
    ship_package(trades.sparkSession)
    ticks = filter_priced(trades).select(*TRADE.key, "price")
    # Pass timestamps to Python as epoch microseconds so time zone settings cannot affect them.
    sliced = Series.balanced(ticks, INSTRUMENT_KEYS, TRADE.order).rows.withColumn(
        "event_ts", F.unix_micros("event_ts")
    )
    initial_states = (
        sliced.groupBy(*_SLICE_KEY)
        .applyInArrow(lambda rows: _summarize(rows, threshold), _SUMMARY_SCHEMA)
        .repartition(*INSTRUMENT_KEYS)
        .sortWithinPartitions(*_SLICE_KEY)
        .mapInArrow(
            lambda summaries: _propagate_slice_state(summaries, threshold),
            _INITIAL_STATE_SCHEMA,
        )
    )
    return (
        sliced.groupBy(*_SLICE_KEY)
        .cogroup(initial_states.groupBy(*map(F.col, _SLICE_KEY)))
        .applyInArrow(
            lambda rows, state: _emit_events(rows, state, threshold), _EVENT_SCHEMA
        )
        .withColumn("event_ts", F.timestamp_micros("event_ts"))
    )


@dataclass(frozen=True)
class _Path:
    """A slice's prices encoded as ``ranks`` into sorted distinct ``levels`` (units of 10**-18)."""

    ranks: np.ndarray
    levels: np.ndarray
    share: Fraction

    @classmethod
    def of(cls, prices: pa.ChunkedArray, threshold: Fraction) -> "_Path":
        encoded = prices.combine_chunks().dictionary_encode()
        levels, ranks = np.unique(
            _to_unscaled_integers(encoded.dictionary), return_inverse=True
        )
        return cls(ranks[encoded.indices], levels, threshold)

    def bands(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range of ranks that trigger no event for each anchor price."""
        numerator, denominator = self.share.as_integer_ratio()
        scaled_levels = self.levels * denominator
        return (
            np.searchsorted(
                scaled_levels, anchors * (denominator - numerator), "right"
            ),
            np.searchsorted(scaled_levels, anchors * (denominator + numerator)),
        )

    def successors(self) -> np.ndarray:
        """Return the next event's index with each trade as the anchor, or its own index if none.

        The search is vectorized over a min/max segment tree, skipping progressively larger and
        then smaller blocks whose prices stay within the trade's band.
        """
        count = len(self.ranks)
        padded = np.full(1 << count.bit_length(), -1)
        padded[:count] = self.ranks
        tree = [(padded, padded)]
        while len(tree[-1][0]) > 2:
            lows, highs = tree[-1]
            tree.append(
                (np.minimum(lows[::2], lows[1::2]), np.maximum(highs[::2], highs[1::2]))
            )
        lower, upper = (bound[self.ranks] for bound in self.bands(self.levels))
        cursors = np.arange(1, count + 1)
        for height, (lows, highs) in [*enumerate(tree), *reversed([*enumerate(tree)])]:
            # After two passes, each cursor has either stopped or is aligned to a larger block.
            for offset in (0, 1 << height):
                aligned = np.flatnonzero(cursors & ((2 << height) - 1) == offset)
                block = cursors[aligned] >> height
                cursors[aligned] += (
                    (lows[block] >= lower[aligned]) & (highs[block] < upper[aligned])
                ) << height
        return np.where(cursors < count, cursors, np.arange(count))


def _to_unscaled_integers(amounts: pa.Decimal128Array) -> np.ndarray:
    """Convert positive Arrow decimals to unscaled Python integers from their two 64-bit words."""
    words = np.frombuffer(
        amounts.buffers()[1], "<u8", 2 * len(amounts), 16 * amounts.offset
    )
    return words[::2].astype(object) + (words[1::2].astype(object) << 64)


def _summarize(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Compute a slice's possible end states (step 1).

    Each state includes the widest running price range among the first events that lead to it.
    """
    prices = rows.sort_by(_SORT_KEYS)["price"]
    path = _Path.of(prices, threshold)
    index = np.arange(len(prices))
    last_event = path.successors()
    hops = (last_event != index).astype(np.int64)
    while hops[last_event].any():
        last_event, hops = last_event[last_event], hops + hops[last_event]
    low_indices, high_indices = (
        np.maximum.accumulate(
            np.where(path.ranks == ufunc.accumulate(path.ranks), index, 0)
        )
        for ufunc in (np.minimum, np.maximum)
    )
    low_ranks = path.ranks[low_indices]
    high_ranks = path.ranks[high_indices]
    candidates = np.flatnonzero(np.diff(high_ranks - low_ranks, prepend=-1))
    # Once the price range is wider than any band, an event has occurred for every initial anchor.
    cutoff = bisect_left(
        candidates,
        True,
        key=lambda i: path.levels[high_ranks[i]] * (1 - threshold)
        >= path.levels[low_ranks[i]] * (1 + threshold),
    )
    candidates = candidates[: cutoff + 1]
    is_run_end = (np.diff(last_event[candidates], append=-1) != 0) | (
        np.diff(hops[candidates], append=-1) != 0
    )
    candidates = candidates[is_run_end]
    amounts = (
        prices.take(idx[candidates]).combine_chunks()
        for idx in (low_indices, high_indices, last_event)
    )
    end_states = pa.StructArray.from_arrays(
        [*amounts, hops[candidates] + 1, index[-1] - last_event[candidates]],
        ["low", "high", "anchor", "events", "trailing"],
    )
    summary = rows.select(_SLICE_KEY)[:1].append_column("trades", [[len(rows)]])
    return summary.append_column(
        "endings", pa.ListArray.from_arrays([0, len(candidates)], end_states)
    )


def _propagate_slice_state(
    summaries: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield each slice's initial anchor, event count and trades since the last event (step 2)."""

    def breaches_band(end_state: pa.StructScalar) -> bool:
        prices = (Fraction(end_state[name].as_py()) for name in ("low", "high"))
        return anchor is None or any(
            abs(price / Fraction(anchor) - 1) >= threshold for price in prices
        )

    current_instrument = None
    for batch in summaries:
        states = []
        instruments = zip(*(batch[name].to_pylist() for name in INSTRUMENT_KEYS))
        for instrument, trade_count, end_states in zip(
            instruments, batch["trades"], batch["endings"]
        ):
            if instrument != current_instrument:
                current_instrument, anchor, event_count, trailing_trades = (
                    instrument,
                    None,
                    0,
                    0,
                )
            states.append(
                {"anchor": anchor, "events": event_count, "trailing": trailing_trades}
            )
            trailing_trades += trade_count.as_py()
            if (match_index := bisect_left(end_states, True, key=breaches_band)) < len(
                end_states
            ):
                _, _, anchor, new_events, trailing_trades = (
                    end_states[match_index].as_py().values()
                )
                event_count += new_events
        initial_states = pa.array(states, batch["endings"].type.value_type)
        state_fields = ["anchor", "events", "trailing"]
        columns = [
            *batch.select(_SLICE_KEY).columns,
            *map(initial_states.field, state_fields),
        ]
        yield pa.record_batch(columns, [*_SLICE_KEY, *state_fields])


def _emit_events(
    rows: pa.Table, initial_state: pa.Table, threshold: Fraction
) -> pa.Table:
    """Emit a slice's events, starting from its initial state (step 3)."""
    rows = rows.sort_by(_SORT_KEYS)
    path = _Path.of(rows["price"], threshold)
    anchor = initial_state["anchor"].combine_chunks()
    event_indices = np.zeros(1, np.int64)
    directions = np.zeros(1)
    if not anchor.null_count:
        lower, upper = path.bands(_to_unscaled_integers(anchor))
        event_indices = np.flatnonzero((path.ranks < lower) | (path.ranks >= upper))[:1]
        directions = np.where(path.ranks[event_indices] < lower, -1, 1)
    jump_table = path.successors()
    while len(reachable := np.union1d(event_indices, jump_table[event_indices])) > len(
        event_indices
    ):
        event_indices = reachable
        jump_table = jump_table[jump_table]
    directions = np.append(
        directions, np.sign(np.diff(path.ranks[event_indices]))
    ).astype(np.int32)
    prior_events, trailing_trades = (
        initial_state[name][0].as_py() for name in ("events", "trailing")
    )
    return (
        rows.take(event_indices)
        .drop_columns(SLICE_COLUMN)
        .append_column("event_no", [prior_events + 1 + np.arange(len(event_indices))])
        .append_column("direction", [directions])
        .append_column(
            "trades_since", [np.diff(event_indices, prepend=-1 - trailing_trades)]
        )
    )

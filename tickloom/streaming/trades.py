"""Streaming trade jobs: minute bars, burst sessionization, and trade-to-quote as-of joins."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.channels import BOOK, CHANNELS, INSTRUMENT_KEYS, TRADE
from tickloom.functions.amounts import AMOUNT_TYPE
from tickloom.functions.clock import (
    MAX_TIMESTAMP,
    MINUTE,
    SECOND,
    collect_timestamps,
    floor_datetime,
    floor_time,
    to_micros,
    micros_between,
    shift_time,
    utc,
)
from tickloom.functions.columns import time_id_sort_key
from tickloom.operators import bars, spells
from tickloom.operators.asof import asof_join
from tickloom.operators.constraints import (
    deduplicate_ticks,
    is_complete,
    filter_well_formed,
    with_event_ts,
)
from tickloom.operators.lookup import join_lookup
from tickloom.operators.tape import build_quote_timeline
from tickloom.session import materialize
from tickloom.sources.schemas import INPUT_SCHEMAS
from tickloom.sources.tables import Database, TableSpec
from tickloom.store.market import MINUTE_BARS
from tickloom.streaming.base import StreamJob
from tickloom.streaming.settling import DEFAULT_LATENESS, SettlingJob

_BURST_COLUMNS = (
    "vendor string, symbol string, start_ts timestamp, end_ts timestamp, trades bigint, "
    f"volume {AMOUNT_TYPE}, high_price {AMOUNT_TYPE}, low_price {AMOUNT_TYPE}"
)


def _trade_table_spec(name: str, time: str = "event_ts") -> TableSpec:
    schema = f"{INPUT_SCHEMAS[TRADE.arrivals]}, event_ts timestamp"
    return TableSpec(
        name, schema, key=["arrival_id"], time=time, sort=[time, "arrival_id"]
    )


def _deduplicate_trades(trades: DataFrame) -> DataFrame:
    return deduplicate_ticks(
        trades, TRADE, precedence=time_id_sort_key("recv_ts", "arrival_id")
    )


class LiveMinuteBars(SettlingJob):
    """Appends each minute's bars once ``lateness`` has passed since the minute's end.

    Resent trades are deduplicated. Trades that miss the deadline go to ``late_trades`` for backfill.
    """

    name = "minute_bars"
    grain = MINUTE

    def __init__(self, database: Database, lateness: timedelta = DEFAULT_LATENESS):
        super().__init__(database, _trade_table_spec("bar_journal"), lateness)
        self.bars = self.open_table(replace(MINUTE_BARS, name="live_minute_bars"))
        self.late_trades = self.open_table(
            _trade_table_spec("late_trades", time="recv_ts")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_well_formed(stream, TRADE)

    def admit(self, ticks: DataFrame) -> DataFrame:
        deadline = shift_time(floor_time("event_ts", MINUTE), MINUTE + self.lateness)
        self.late_trades.insert_absent(ticks.filter(F.col("recv_ts") > deadline))
        return ticks.filter(F.col("recv_ts") <= deadline)

    def settle(self, start: datetime | None, end: datetime | None) -> None:
        trades = _deduplicate_trades(self.journal.between(start, end))
        self.bars.replace_from(start, bars.minute_bars(trades))


class WatermarkedMinuteBars(StreamJob):
    """Builds minute bars from validated, mostly ordered trades with Spark's windowed aggregation.

    It keeps no journal, so it is cheaper than ``LiveMinuteBars``. The aggregation drops trades
    behind the watermark, so they are stored in ``late_trades`` until ``finish`` backfills them.
    """

    name = "watermarked_minute_bars"

    def __init__(
        self,
        database: Database,
        lateness: timedelta = DEFAULT_LATENESS,
        state_partitions: int | None = None,
    ):
        super().__init__(database, state_partitions)
        self._lateness = lateness
        self._newest = database.note(f"{self.name}.newest")
        self.bars = self.open_table(MINUTE_BARS)
        self.late_trades = self.open_table(
            TableSpec(
                "trades_behind_watermark",
                INPUT_SCHEMAS[TRADE.table],
                TRADE.key,
                "event_ts",
            )
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        closed_bars = (
            stream.withWatermark(
                "event_ts", f"{to_micros(self._lateness)} microseconds"
            )
            .dropDuplicates(list(TRADE.key))
            .groupBy(*INSTRUMENT_KEYS, F.window("event_ts", "1 minute"))
            .agg(*bars.ohlcv_aggs())
            .withColumn("bucket_minute", F.col("window.start"))
            .drop("window")
        )
        return closed_bars.unionByName(stream, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        is_bar = F.col("bucket_minute").isNotNull()
        trades = batch_df.filter(~is_bar)
        watermark = self._watermark()
        if batch_id:
            late_df = (
                trades.filter(F.col("event_ts") <= watermark) if watermark else trades
            )
            self.late_trades.insert_absent(
                materialize(late_df.dropDuplicates(list(TRADE.key)))
            )
        self.bars.upsert(batch_df.filter(is_bar))
        (max_event_ts,) = collect_timestamps(trades, F.max("event_ts"))
        if max_event_ts and not (
            watermark and max_event_ts - self._lateness <= watermark
        ):
            self._newest.write(max_event_ts.isoformat())

    def finish(self, history: DataFrame) -> None:
        """Upsert bars for open minutes and minutes with late trades, using the static input table.

        Call this between runs. The job can resume afterwards.
        """
        watermark = self._watermark()
        if watermark is None:
            return
        open_from = floor_datetime(watermark, MINUTE) - MINUTE
        minute = floor_time("event_ts", MINUTE).alias("minute")
        late_keys = materialize(
            self.late_trades.read().select(*INSTRUMENT_KEYS, minute).distinct()
        )
        trades = history.filter(F.col("event_ts") >= open_from)
        if backfill_start := collect_timestamps(late_keys, F.min("minute"))[0]:
            recent = history.filter(F.col("event_ts") >= backfill_start).select(
                "*", minute
            )
            trades = trades.unionByName(
                join_lookup(recent, late_keys, late_keys.columns).drop("minute")
            )
        self.bars.upsert(bars.minute_bars(trades.dropDuplicates(list(TRADE.key))))
        self.late_trades.delete_before(open_from)

    def _watermark(self) -> datetime | None:
        max_event_ts = self._newest.read()
        return max_event_ts and utc(max_event_ts) - self._lateness


class TradingBursts(SettlingJob):
    """Sessionizes trades per instrument, appending each burst after ``session_gap`` of inactivity.

    An open burst is stored as one row and updated incrementally, so its trades are not reread.
    Open rows use ``MAX_TIMESTAMP`` as ``filed_ts``, so updating them does not rewrite closed bursts.
    """

    name = "trading_bursts"

    def __init__(
        self,
        database: Database,
        session_gap: timedelta = 30 * SECOND,
        lateness: timedelta = DEFAULT_LATENESS,
    ):
        super().__init__(database, _trade_table_spec("burst_journal"), lateness)
        self._pause = session_gap
        key = (*INSTRUMENT_KEYS, "start_ts")
        state_schema = f"{_BURST_COLUMNS}, filed_ts timestamp"
        self._so_far = self.open_table(
            TableSpec("bursts_so_far", state_schema, key, "filed_ts")
        )
        self.bursts = self.open_table(
            TableSpec("trading_bursts", _BURST_COLUMNS, key, "end_ts")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_well_formed(stream, TRADE).filter(self.is_timely())

    def settle(self, start: datetime | None, end: datetime | None) -> None:
        since = start and start - self._pause
        partial_bursts = spells.preaggregate_spans(
            _deduplicate_trades(self._unsettled(start, end)),
            "event_ts",
            self._pause,
            F.count("*").alias("trades"),
            F.sum("qty").alias("volume"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
        )
        if start:
            partial_bursts = partial_bursts.unionByName(
                self._reaching(since).filter(F.col("end_ts") < start)
            )
        bursts = materialize(
            spells.merge(
                partial_bursts,
                self._pause,
                F.sum("trades").alias("trades"),
                F.sum("volume").alias("volume"),
                F.max("high_price").alias("high_price"),
                F.min("low_price").alias("low_price"),
            )
        )
        has_ended = F.col("end_ts") < end - self._pause if end else F.lit(True)
        filed_ts = F.when(has_ended, F.col("end_ts")).otherwise(MAX_TIMESTAMP)
        self.database.run_together(
            lambda: self._so_far.replace_from(
                since, bursts.withColumn("filed_ts", filed_ts)
            ),
            lambda: self.bursts.replace_from(since, bursts.filter(has_ended)),
        )

    def journal_needed_from(self, start: datetime) -> datetime:
        return self._earliest_burst_reaching(start - self._pause)

    def _reaching(self, cutoff: datetime) -> DataFrame:
        return (
            self._so_far.between(cutoff)
            .filter(F.col("end_ts") >= cutoff)
            .drop("filed_ts")
        )

    def _earliest_burst_reaching(self, cutoff: datetime) -> datetime:
        (min_start_ts,) = collect_timestamps(self._reaching(cutoff), F.min("start_ts"))
        return min(min_start_ts or cutoff, cutoff)

    def _unsettled(self, start: datetime | None, end: datetime | None) -> DataFrame:
        """Return trades from ``start`` to ``end``, plus earlier ones in bursts spanning ``start``."""
        earliest = start and self._earliest_burst_reaching(start)
        if earliest == start:
            return self.journal.between(start, end)
        stale_bursts = self._reaching(start)
        rebuild_starts = stale_bursts.groupBy(*INSTRUMENT_KEYS).agg(
            F.min("start_ts").alias("rebuilt_from")
        )
        trades = join_lookup(
            self.journal.between(earliest, end), rebuild_starts, INSTRUMENT_KEYS, "left"
        )
        return trades.filter(F.col("event_ts") >= F.least("rebuilt_from", F.lit(start)))


class TradeQuoteMatch(SettlingJob):
    """Appends each trade enriched with the latest quote within the preceding ``max_age``, if any.

    It takes two streams, trades and then quotes, and the watermark follows the slower one. Closed
    time ranges use an as-of join, because a stream-stream join would pair every trade with every
    recent quote for its symbol.
    """

    name = "trade_quote_match"

    def __init__(
        self,
        database: Database,
        max_age: timedelta = 10 * SECOND,
        lateness: timedelta = DEFAULT_LATENESS,
    ):
        schema = (
            f"arrival_id bigint, vendor string, symbol string, event_ts timestamp, price {AMOUNT_TYPE}, "
            f"update_id bigint, bid_price {AMOUNT_TYPE}, ask_price {AMOUNT_TYPE}"
        )
        table_opts = {"time": "event_ts", "sort": ["event_ts", "arrival_id"]}
        journal_spec = TableSpec(
            "match_journal",
            f"channel string, {schema}",
            ["channel", "arrival_id"],
            **table_opts,
        )
        super().__init__(database, journal_spec, lateness)
        self._max_age = max_age
        self._heard = database.note(f"{self.name}.heard")
        self.matches = self.open_table(
            TableSpec("quoted_trades", schema, ["arrival_id"], **table_opts)
        )

    def prepare(self, trades: DataFrame, quotes: DataFrame) -> DataFrame:
        valid_trades, valid_quotes = (
            with_event_ts(ticks)
            .filter(is_complete(channel) & (price > 0) & self.is_timely())
            .withColumn("channel", F.lit(channel.name))
            for ticks, channel, price in (
                (trades, TRADE, F.col("price")),
                (quotes, BOOK, F.least("bid_price", "ask_price")),
            )
        )
        valid_ticks = valid_trades.unionByName(valid_quotes, allowMissingColumns=True)
        return valid_ticks.select(*self.journal.columns, "recv_ts")

    def clock(self, ticks: DataFrame) -> datetime | None:
        latest_recv_ts = {
            name: utc(ts) for name, ts in (self._heard.read() or {}).items()
        }
        max_recv_exprs = (
            F.max(F.when(F.col("channel") == ch.name, F.col("recv_ts")))
            for ch in CHANNELS
        )
        for channel, ts in zip(CHANNELS, collect_timestamps(ticks, *max_recv_exprs)):
            if ts:
                latest_recv_ts[channel.name] = max(
                    ts, latest_recv_ts.get(channel.name, ts)
                )
        self._heard.write({name: ts.isoformat() for name, ts in latest_recv_ts.items()})
        return (
            min(latest_recv_ts.values())
            if len(latest_recv_ts) == len(CHANNELS)
            else None
        )

    def journal_needed_from(self, start: datetime) -> datetime:
        return start - self._max_age

    def settle(self, start: datetime | None, end: datetime | None) -> None:
        is_trade = F.col("channel") == TRADE.name
        trades = self.journal.between(start, end).filter(is_trade)
        trade_columns = ["arrival_id", *INSTRUMENT_KEYS, "event_ts", "price"]
        ticks = self.journal.between(start and self.journal_needed_from(start), end)
        quote_timeline = build_quote_timeline(
            ticks.filter(~is_trade), tie_break="arrival_id"
        )
        is_fresh = micros_between("quote.event_ts", "event_ts") <= to_micros(
            self._max_age
        )
        matched = (
            asof_join(
                trades,
                INSTRUMENT_KEYS,
                "event_ts",
                ["arrival_id"],
                quote=quote_timeline,
            )
            .withColumn("quote", F.when(is_fresh, F.col("quote")))
            .select(
                *trade_columns, "quote.update_id", "quote.bid_price", "quote.ask_price"
            )
        )
        self.matches.replace_from(start, matched)

"""Streaming jobs emit on time, with results independent of batching, arrival order and restarts."""

import logging
import os
import random
from collections.abc import Iterator
from functools import partial
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    Crash,
    assert_matches_sql,
    at,
    data_files,
    append_input_file,
    quote,
    records,
    trade,
    collect_sorted_tuples,
)
from tickloom.channels import BOOK, TRADE
from tickloom.plans import (
    ingest,
    ingest_sql,
    live,
    live_sql,
    store,
    store_sql,
    topics,
    topics_sql,
)
from tickloom.session import session_setting
from tickloom.sources.inputs import stream_table
from tickloom.sources.tables import Database
from tickloom.store.market import MarketStore
from tickloom.store.repair import audit_rollups
from tickloom.streaming.base import StreamJob
from tickloom.streaming.consumers import (
    ArrivalLoader,
    KeyCounts,
    TopicLoader,
    TopicTailSince,
)
from tickloom.streaming.ingest import IngestMetrics, IngestWorker
from tickloom.streaming.monitors import ActivityReports, WorkerMetrics
from tickloom.streaming.quotes import LatestQuotes, StaleQuoteAlerts
from tickloom.streaming.trades import LiveMinuteBars, TradeQuoteMatch, TradingBursts

TRADES, QUOTES = TRADE.arrivals, BOOK.arrivals

# Job -> (job class, streaming source tables, SQL for the expected final result).
JOBS = {
    ingest.run_ingest_worker: (
        IngestWorker,
        ["feed_frames"],
        ingest_sql.SUBSCRIBED_RECORDS,
    ),
    live.stream_ingest_metrics: (
        IngestMetrics,
        ["feed_frames"],
        live_sql.SLIDING_FRAME_COUNTS,
    ),
    store.load_trade_topic: (
        TopicLoader,
        ["topic_log"],
        store_sql.TRADES_AFTER_TOPIC_LOAD,
    ),
    topics.tail_book_topic: (
        TopicTailSince,
        ["topic_log"],
        topics_sql.TAILED_QUOTE_RECORDS,
    ),
    topics.stream_symbol_counts: (KeyCounts, ["topic_log"], topics_sql.KEY_COUNTS),
    live.stream_latest_quotes: (LatestQuotes, [QUOTES], live_sql.LIVE_SNAPSHOT),
    live.stream_stale_quote_alerts: (StaleQuoteAlerts, [QUOTES], live_sql.SILENCES),
    live.stream_minute_bars: (LiveMinuteBars, [TRADES], live_sql.LIVE_BARS),
    live.stream_trading_bursts: (TradingBursts, [TRADES], live_sql.BURSTS),
    live.stream_trade_quote_match: (
        TradeQuoteMatch,
        [TRADES, QUOTES],
        live_sql.MATCHED_TRADES,
    ),
    store.expire_while_loading: (
        ArrivalLoader,
        [TRADES, QUOTES],
        store_sql.UNEXPIRED_TICKS,
    ),
    store.stream_feed_to_store: (
        TopicLoader,
        ["feed_frames"],
        store_sql.PUBLISHED_TICKS_BY_MINUTE,
    ),
    live.stream_worker_metrics: (
        WorkerMetrics,
        ["feed_frames", "feed_drops"],
        live_sql.WORKER_READINGS,
    ),
    topics.stream_activity_reports: (
        ActivityReports,
        ["topic_log"],
        topics_sql.KEY_COUNTS_SINCE_ATTACHING,
    ),
}


def _split_into_batches(rows: list[dict]) -> list[list[dict]]:
    """Split rows into two time-ordered batches and a final batch of randomly sampled late rows."""
    shuffled = random.Random(3).sample(rows, len(rows))
    late = shuffled[: len(rows) // 4]
    on_time = shuffled[len(rows) // 4 :]
    on_time.sort(
        key=lambda row: row.get("recv_ts") or row.get("drop_ts") or row["record_ts"]
    )
    return [on_time[: len(on_time) // 2], on_time[len(on_time) // 2 :], late]


@pytest.fixture(scope="module")
def doomed() -> Iterator[set[tuple[type, str]]]:
    """Yield a set of (job class, database path) pairs to crash between batch write and commit."""
    run_batch = StreamJob._run_batch
    failure_targets = set()

    def run_batch_then_crash(self, batch, batch_id):
        run_batch(self, batch, batch_id)
        if (type(self), urlparse(self.database.location).path) in failure_targets:
            raise Crash

    with mock.patch.object(StreamJob, "_run_batch", run_batch_then_crash):
        yield failure_targets


@pytest.mark.side_by_side
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_result_is_unaffected_by_batching_late_data_and_retries(
    spark, awkward_tables, tmp_path, doomed, job
):
    job_class, source_tables, expected_sql = JOBS[job]
    input_dir = tmp_path / "in"
    out_dir = str(tmp_path / "out")
    for name in awkward_tables.keys() - source_tables:
        append_input_file(input_dir, name, awkward_tables[name])
    for batch_index in range(3):
        for name in source_tables:
            append_input_file(
                input_dir, name, _split_into_batches(awkward_tables[name])[batch_index]
            )
        if batch_index:
            doomed.add((job_class, out_dir))
            with pytest.raises(StreamingQueryException, match="Crash"):
                job(spark, input_dir, out_dir)
            doomed.remove((job_class, out_dir))
        result_df = job(spark, input_dir, out_dir)
    assert_matches_sql(result_df, input_dir, expected_sql)


class StreamHarness:
    """Writes input batches and runs a streaming job until they are processed."""

    def __init__(self, spark, folder, job_class, *tables: str):
        self._spark = spark
        self._inputs = folder / "in"
        self._tables = tables
        self.job = job_class(Database(spark, folder / "out"))

    def deliver(self, *batches: list[dict]) -> None:
        for name, rows in zip(self._tables, batches):
            append_input_file(self._inputs, name, rows)
        self.job.drain(
            *(stream_table(self._spark, self._inputs, name) for name in self._tables)
        )


@pytest.mark.side_by_side
def test_bar_is_emitted_on_window_close_and_late_trades_are_stored_separately(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, LiveMinuteBars, TRADES)
    future_dated_trade = trade(9, 10**9, recv_ts=at(2))
    harness.deliver([trade(1, 1), future_dated_trade, trade(2, 2, recv_ts=at(180))])
    assert harness.job.bars.read().isEmpty()
    harness.deliver([trade(3, 3, recv_ts=at(180.001)), trade(4, 181)])
    assert collect_sorted_tuples(
        harness.job.bars.read(), "bucket_minute", "volume"
    ) == [(at(0), 2)]
    assert collect_sorted_tuples(harness.job.late_trades.read(), "trade_id") == [(3,)]
    harness.job.finish()
    assert harness.job.bars.read().count() == 3


@pytest.mark.side_by_side
def test_burst_is_emitted_only_after_it_ends(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, TradingBursts, TRADES)
    harness.deliver([trade(second, second) for second in range(0, 181, 30)])
    harness.deliver([trade(210, 210)])
    assert harness.job.bursts.read().isEmpty()
    harness.deliver([trade(999, 361)])
    assert collect_sorted_tuples(
        harness.job.bursts.read(), "start_ts", "end_ts", "trades"
    ) == [(at(0), at(210), 8)]


@pytest.mark.side_by_side
def test_seal_prunes_journal_but_retains_trades_in_open_bursts(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, TradingBursts, TRADES)
    harness.deliver([trade(second, second) for second in (0, *range(100, 401, 30))])
    harness.job.seal(at(200))
    assert min(collect_sorted_tuples(harness.job.journal.read(), "event_ts")) == (
        at(100),
    )
    harness.deliver([trade(1, 1), trade(205, 205)])
    harness.job.finish()
    assert collect_sorted_tuples(harness.job.bursts.read(), "start_ts", "trades") == [
        (at(0), 1),
        (at(100), 12),
    ]
    assert collect_sorted_tuples(harness.job.beyond_repair.read(), "trade_id") == [(1,)]


@pytest.mark.side_by_side
def test_asof_join_waits_for_delayed_quotes(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, TradeQuoteMatch, TRADES, QUOTES)
    harness.deliver([trade(1, 10), trade(2, 10.001), trade(3, 900)], [quote(6, -60)])
    assert harness.job.matches.read().isEmpty()
    harness.deliver([], [quote(7, 0, recv_ts=at(120)), quote(8, 200)])
    assert collect_sorted_tuples(
        harness.job.matches.read(), "arrival_id", "update_id"
    ) == [(1, 7), (2, None)]


@pytest.mark.side_by_side
def test_stale_quote_alert_opens_during_gap_and_closes_when_quotes_resume(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, StaleQuoteAlerts, QUOTES)
    harness.deliver([quote(1, 0), quote(2, 300, symbol="OTHER")])
    assert harness.job.alerts.read().isEmpty()
    harness.deliver([quote(3, 301, symbol=None)])
    assert collect_sorted_tuples(
        harness.job.alerts.read(), "alert_ts", "resumed_ts"
    ) == [(at(300), None)]
    harness.deliver([quote(4, 400)])
    assert collect_sorted_tuples(
        harness.job.alerts.read(), "alert_ts", "resumed_ts"
    ) == [(at(300), at(400))]


@pytest.mark.side_by_side
def test_watermarked_bars_drop_duplicates_and_include_late_and_final_trades(
    spark, tmp_path
):
    late_batch = [trade(3, 2), trade(1, 1), trade(5, 70), trade(4, 500)]
    for batch in (
        [trade(1, 1)],
        [trade(1, 1), trade(6, 90), trade(2, 200)],
        late_batch,
    ):
        append_input_file(tmp_path / "in", TRADE.table, batch)
        bars_df = live.stream_ohlcv(spark, tmp_path / "in", tmp_path / "out")
    expected_volumes = {at(0): 2, at(60): 2, at(180): 1, at(480): 1}
    assert collect_sorted_tuples(bars_df, "bucket_minute", "volume") == list(
        expected_volumes.items()
    )


@pytest.mark.side_by_side
def test_state_partition_count_is_configurable(spark, awkward_dir, tmp_path):
    job = LatestQuotes(Database(spark, tmp_path), state_partitions=3)
    query = job.start(stream_table(spark, awkward_dir, QUOTES))
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3


def _make_record(offset: int, seconds: float, key: str | None) -> dict:
    position = {"topic": TRADE.topic, "partition_no": 0, "record_offset": offset}
    return position | {"record_ts": at(seconds), "record_key": key}


# Case name -> (job factory, {source table: function that builds the nth ten-minute batch}).
IN_ORDER_CASES = {
    "bursts": (
        TradingBursts,
        {TRADES: lambda n: [trade(n * 99 + i, n * 600 + i * 20) for i in range(27)]},
    ),
    "alerts": (
        StaleQuoteAlerts,
        {QUOTES: lambda n: [quote(n, n * 600, symbol=f"S{n % 2}")]},
    ),
    "matches": (
        TradeQuoteMatch,
        {
            TRADES: lambda n: [trade(n, n * 600)],
            QUOTES: lambda n: [quote(n, (n - 1) * 600)],
        },
    ),
    "reports": (
        partial(ActivityReports, topic=TRADE.topic, since=at(0), every=2),
        {
            "topic_log": lambda n: [
                _make_record(3 * n + i, n * 600, "AB"[i % 2]) for i in range(3)
            ]
        },
    ),
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", IN_ORDER_CASES)
def test_in_order_batches_do_not_rewrite_finalized_output(spark, tmp_path, name):
    (make_job, sources), folder = IN_ORDER_CASES[name], tmp_path / name
    for batch_index in range(20):
        for source, make_batch in sources.items():
            append_input_file(folder / "in", source, make_batch(batch_index))
            latest_file = max((folder / "in" / f"{source}.parquet").iterdir())
            os.utime(latest_file, (10**9 + batch_index,) * 2)
    job = make_job(Database(spark, folder / "out"))
    file_counts = []
    original_process = job.process

    def list_finalized_files() -> set:
        return set((folder / "out").glob("*.parquet/utc_day=2025-*/*/part-*.parquet"))

    def process_and_check_files(batch, batch_id):
        files_before = list_finalized_files()
        original_process(batch, batch_id)
        assert files_before <= list_finalized_files()
        file_counts.append(len(files_before))

    job.process = process_and_check_files
    job.drain(
        *(
            stream_table(spark, folder / "in", source, files_per_batch=1)
            for source in sources
        )
    )
    assert len(file_counts) == 20
    assert file_counts[job.compact_every] < file_counts[job.compact_every - 1]


@pytest.mark.side_by_side
def test_late_lower_offset_moves_starting_offset_and_corrects_reports(spark, tmp_path):
    make_job = partial(ActivityReports, topic=TRADE.topic, since=at(10), every=2)
    harness = StreamHarness(spark, tmp_path, make_job, "topic_log")

    def read_reports() -> list[tuple]:
        return collect_sorted_tuples(
            harness.job.reports.read(), "records_seen", "record_key", "messages"
        )

    harness.deliver(
        [_make_record(3, 9, "old"), _make_record(5, 10, "A"), _make_record(6, 0, None)]
    )
    harness.deliver([_make_record(8, 7200, "A")])
    harness.deliver(
        [
            _make_record(9, 9000, "B"),
            _make_record(9, 9000, "B"),
            _make_record(5, 10, "A"),
        ]
    )
    assert read_reports() == [
        (2, "A", 1),
        (2, "null", 1),
        (4, "A", 2),
        (4, "B", 1),
        (4, "null", 1),
    ]
    harness.deliver([_make_record(1, 11, "A")])
    assert read_reports()[:5] == [
        (2, "A", 1),
        (2, "old", 1),
        (4, "A", 2),
        (4, "null", 1),
        (4, "old", 1),
    ]
    assert len(read_reports()) == 9


@pytest.mark.side_by_side
def test_new_frame_rewrites_only_its_hourly_partition(spark, tmp_path):
    def make_frame(frame_id: int, seconds: int) -> dict:
        return {
            "frame_id": frame_id,
            "vendor": "v",
            "channel": "trade",
            "recv_ts": at(seconds),
        }

    harness = StreamHarness(spark, tmp_path, IngestMetrics, "feed_frames")
    harness.deliver([make_frame(hour, 3600 * hour + 1800) for hour in range(3)])
    files_before = data_files(harness.job.spans)
    harness.deliver([make_frame(9, 9001)])
    assert {
        file.parent.name for file in files_before ^ data_files(harness.job.spans)
    } == {"utc_span=0200-0259"}


@pytest.mark.side_by_side
def test_stream_feed_to_store_maintains_rollups_and_stores_failed_frames(
    spark, awkward_dir, tmp_path
):
    store.stream_feed_to_store(spark, awkward_dir, tmp_path)
    market = MarketStore(spark, tmp_path)
    assert (
        not market.minute_bars.read().isEmpty()
        and not market.latest_quotes.read().isEmpty()
    )
    assert audit_rollups(market, at(0), retention_hours=10**6).isEmpty()
    failed_df = IngestWorker(market, keep_failed=True).failed_frames.read()
    rejected_df = ingest.rejected_frames(spark, awkward_dir)
    assert collect_sorted_tuples(failed_df, "frame", "reason") == collect_sorted_tuples(
        rejected_df, "frame", "reason"
    )


def test_capture_line_ids_are_stable_across_splits_batches_and_restarts(
    spark, tmp_path
):
    folder = tmp_path / "in" / "connection=%C3%9Cnter,trade,trade-1".replace("%", "%25")
    folder.mkdir(parents=True)
    # Synthetic capture lines.
    valid_lines = [
        f'{{"s":"A","t":{trade_id},"p":"2","q":3}}' for trade_id in range(1, 200)
    ]
    (folder / "a.jsonl").write_text(
        "\n".join([*valid_lines, "", "junk", valid_lines[0]])
    )
    ingest.ingest_captures(spark, tmp_path / "in", tmp_path / "out")
    (folder / "b.jsonl").write_text(valid_lines[0])
    streamed_rows = collect_sorted_tuples(
        ingest.ingest_captures(spark, tmp_path / "in", tmp_path / "out")
    )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        assert (
            collect_sorted_tuples(
                ingest.ingest_captures(spark, tmp_path / "in", streaming=False)
            )
            == streamed_rows
        )
    lines = {line_id.partition("/")[2]: fields for line_id, *fields in streamed_rows}
    assert len(lines) == len(streamed_rows) == 202
    assert lines["a.jsonl/150"] == [
        "Ünter",
        "trade",
        "trade-1",
        True,
        "A",
        150,
        2.0,
        3.0,
    ]
    assert lines["a.jsonl/201"] == [
        "Ünter",
        "trade",
        "trade-1",
        False,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.side_by_side
def test_tail_from_earliest_offset_delivers_each_record_once(
    spark, awkward_dir, awkward_tables
):
    delivered_df = topics.tail_book_topic(
        spark, awkward_dir, topic=TRADE.topic, since=None
    )
    topic_rows = [
        row for row in awkward_tables["topic_log"] if row["topic"] == TRADE.topic
    ]
    assert collect_sorted_tuples(
        delivered_df, "partition_no", "record_offset"
    ) == sorted({(row["partition_no"], row["record_offset"]) for row in topic_rows})


@pytest.mark.side_by_side
def test_each_batch_reports_observed_metrics(
    spark, awkward_dir, awkward_tables, tmp_path
):
    job = IngestMetrics(Database(spark, tmp_path))
    query = job.start(
        stream_table(spark, awkward_dir, "feed_frames", files_per_batch=1)
    )
    query.awaitTermination()
    reports = [progress.observedMetrics["frames"] for progress in query.recentProgress]
    assert [report.received for report in reports] == [
        len(awkward_tables["feed_frames"]) / 2
    ] * 2
    assert all(
        report.received == report.published + report.failed for report in reports
    )


def test_ingest_worker_logs_warnings_counts_frames_and_publishes_loadable_records(
    spark, awkward_dir, awkward_tables, tmp_path, caplog
):
    with caplog.at_level(logging.WARNING, "tickloom"):
        published_df = ingest.run_ingest_worker(spark, awkward_dir, tmp_path / "log")
    assert "idle subscribes to no symbol" in caplog.text
    assert "frames failed on vexmoor" in caplog.text

    counts = records(IngestWorker(Database(spark, tmp_path / "log")).counts())
    assert sum(row["received"] for row in counts) == sum(
        row["channel"] != "depth" for row in awkward_tables["feed_frames"]
    )
    assert sum(row["published"] for row in counts) == published_df.count()
    for row in counts:
        assert row["received"] == row["published"] + row["failed"] + row["unsubscribed"]

    market = MarketStore(spark, tmp_path / "store")
    store.load_symbol_dimension(spark, awkward_dir, tmp_path / "store")
    market.create()
    TopicLoader(market, BOOK).drain(stream_table(spark, tmp_path / "log", "topic_log"))
    stored_count = market.quotes.read().count()
    quarantined_count = market.quarantine(BOOK).read().count()
    assert stored_count > 0
    assert (
        stored_count + quarantined_count
        == published_df.filter(published_df.topic == BOOK.topic).count()
    )


@pytest.mark.side_by_side
def test_validate_only_writes_no_output(spark, awkward_dir, tmp_path):
    validation_df = ingest.run_ingest_worker(
        spark, awkward_dir, tmp_path, validate_only=True
    )
    assert collect_sorted_tuples(validation_df, "vendor", "symbols", "passed") == [
        ("alder", 3, False),
        ("idle", 0, False),
        ("vexmoor", 4, True),
        ("Ünter", 1, True),
    ]
    assert not any(tmp_path.iterdir())

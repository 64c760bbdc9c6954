"""Tests for the command-line interface."""

import os
import signal
from unittest import mock

import pytest

from tests.support import (
    assert_matches_sql,
    at,
    append_input_file,
    table,
    collect_sorted_tuples,
)
from tickloom.cli import main
from tickloom.functions.clock import utc
from tickloom.plans.live_sql import LIVE_BARS
from tickloom.store.market import MarketStore
from tickloom.streaming.ingest import IngestWorker
from tickloom.streaming.trades import LiveMinuteBars


def test_list_prints_jobs_with_descriptions(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["recent_trades"].startswith("The newest stored trades")


def test_run_accepts_typed_settings_and_writes_output(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    command = [
        "run",
        "recent_trades",
        awkward_dir,
        "--set",
        "count=2",
        "--output",
        output_path,
    ]
    assert main(command, spark) == 0
    assert set(collect_sorted_tuples(spark.read.parquet(output_path), "recency")) == {
        (1,),
        (2,),
    }
    with pytest.raises(SystemExit, match="no setting 'colour'"):
        main(["run", "recent_trades", awkward_dir, "--set", "colour=red"], spark)


def test_validate_only_sets_exit_code_without_writing(spark, awkward_dir, tmp_path):
    assert main(["ingest", awkward_dir, str(tmp_path), "--validate-only"], spark) == 1
    assert not any(tmp_path.iterdir())


def test_worker_commits_current_batch_on_sigterm(spark, awkward_dir, tmp_path):
    original_process = IngestWorker.process

    def send_sigterm_then_process(self, batch_df, batch_id):
        os.kill(os.getpid(), signal.SIGTERM)
        original_process(self, batch_df, batch_id)

    with mock.patch.object(IngestWorker, "process", send_sigterm_then_process):
        assert main(["ingest", awkward_dir, str(tmp_path), "--every", "1"], spark) == 0
    assert not spark.streams.active
    assert (tmp_path / "_checkpoints" / "ingest" / "commits" / "0").exists()


def test_loads_store_from_topic_and_runs_maintenance(spark, awkward_dir, tmp_path):
    store_dir = str(tmp_path)
    main(["run", "vendor_seed", awkward_dir, "--set", f"out_dir={store_dir}"], spark)
    main(
        ["run", "load_symbol_dimension", awkward_dir, "--set", f"out_dir={store_dir}"],
        spark,
    )
    main(["stream", "load-trades", awkward_dir, store_dir], spark)
    store = MarketStore(spark, store_dir)
    (volume,) = store.trades.read().groupBy().sum("qty").collect()
    loaded_count = store.trades.read().count()
    main(
        [
            "maintain",
            store_dir,
            "--as-of",
            "2025-03-12",
            "--compact",
            "--retry-orphans",
        ],
        spark,
    )
    assert 0 < store.trades.read().count() < loaded_count
    assert store.minute_bars.read().groupBy().sum("volume").collect() == [volume]


def test_stream_finalizes_live_job_and_seals_journal(spark, awkward_dir, tmp_path):
    finalize_args = [
        awkward_dir,
        str(tmp_path),
        "--finish",
        "--seal-before",
        "2025-03-08",
    ]
    main(["stream", "minute-bars", *finalize_args], spark)
    job = LiveMinuteBars(MarketStore(spark, tmp_path))
    assert_matches_sql(job.bars.read(), awkward_dir, LIVE_BARS)
    assert min(collect_sorted_tuples(job.journal.read(), "event_ts")) == (
        utc("2025-03-08"),
    )
    with pytest.raises(SystemExit, match="keeps no journal"):
        main(["stream", "latest-quotes", *finalize_args], spark)


def test_publishes_to_custom_topic_and_loads_only_new_records(spark, tmp_path, capsys):
    input_dir = tmp_path / "in"
    log_dir = str(tmp_path / "log")
    store = MarketStore(spark, tmp_path / "db")
    store.create("v")
    store.import_tables(symbols=table(spark, "symbols", [{"symbol": "A"}]))
    append_input_file(
        input_dir, "worker_settings", [{"vendor": "v", "symbol_list": "a"}]
    )
    base_record = {"vendor": "v", "channel": "trade", "recv_ts": at(0)}
    append_input_file(
        input_dir,
        "feed_frames",
        [base_record | {"frame_id": -n, "shard": f"s{n}"} for n in range(60)],
    )
    for trade_id in (1, 2):
        # Synthetic trade frame.
        frame = f'{{"s":"A","E":5,"t":{trade_id},"p":"2","q":"3"}}'
        append_input_file(
            input_dir,
            "feed_frames",
            [base_record | {"frame_id": trade_id, "frame": frame}],
        )
        main(["ingest", str(input_dir), log_dir, "--trade-topic", "mine"], spark)
        options = ["--trade-topic", "mine", "--new-only", "--roll-up"]
        main(["stream", "load-trades", log_dir, store.location, *options], spark)
    assert collect_sorted_tuples(store.trades.read(), "trade_id", "origin.source") == [
        (2, "mine")
    ]
    assert collect_sorted_tuples(store.minute_bars.read(), "volume") == [(3,)]
    assert capsys.readouterr().out.count("failed=1") == 2 * 60

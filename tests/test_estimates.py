"""Tests for sketch error bounds and model performance on held-out data."""

import math
import random
from decimal import Decimal

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    at,
    append_input_file,
    quote,
    records,
    run_sql,
    table,
    trade,
    collect_sorted_tuples,
)
from tickloom.channels import BOOK, TRADE
from tickloom.models import taker_side
from tickloom.operators import sketches
from tickloom.plans import estimates
from tickloom.plans.quotes_sql import TRADES_WITH_ASOF_QUOTE
from tickloom.sources.tables import Database


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _assert_rank(
    values: list[float], estimate: float, quantile: float, rank_error: float
) -> None:
    tolerance = abs(estimate) * 1e-12
    assert sum(value < estimate - tolerance for value in values) <= (
        quantile + rank_error
    ) * len(values)
    assert sum(value <= estimate + tolerance for value in values) >= (
        quantile - rank_error
    ) * len(values)


def test_trade_size_quantiles(spark, data_dir):
    exact = run_sql(
        data_dir,
        "SELECT list(qty::DOUBLE) FROM trades_raw GROUP BY symbol ORDER BY symbol",
    )
    actual = records(estimates.approx_trade_size_quantiles(spark, data_dir), "symbol")
    for row, sizes in zip(actual, exact[0].to_pylist(), strict=True):
        assert row["trades"] == len(sizes)
        for percentile in (50, 90, 99):
            _assert_rank(sizes, row[f"p{percentile}_qty"], percentile / 100, 0.002)


@pytest.mark.side_by_side
def test_quantiles_stay_accurate_when_merged_across_partitions(spark):
    count = 400_000
    shuffled_df = spark.range(count, numPartitions=32).selectExpr(
        "'A' AS symbol", f"id * 7919 % {count} AS qty"
    )
    (row,) = records(sketches.estimate_size_quantiles(shuffled_df))
    for percentile in (50, 90, 99):
        assert row[f"p{percentile}_qty"] / count == pytest.approx(
            percentile / 100, abs=0.002
        )


def test_ingest_lag_quantiles(spark, data_dir):
    exact = run_sql(
        data_dir,
        """
        SELECT list((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000)
        FROM (SELECT 'trade' AS channel, * FROM trades_raw
            UNION ALL BY NAME SELECT 'book' AS channel, * FROM book_ticker_raw)
        GROUP BY vendor, channel, date_trunc('hour', ingest_ts)
        ORDER BY vendor, channel, date_trunc('hour', ingest_ts)
        """,
    )
    quantiles_df = estimates.approx_ingest_lag_quantiles(spark, data_dir)
    sorted_rows = records(quantiles_df, "vendor", "channel", "hour_start")
    for row, lags in zip(sorted_rows, exact[0].to_pylist(), strict=True):
        assert (row["ticks"], row["max_lag_ms"]) == (len(lags), max(lags))
        for percentile in (50, 99):
            _assert_rank(lags, row[f"p{percentile}_lag_ms"], percentile / 100, 0.005)


def test_approx_distinct_quotes_hourly_and_from_stored_sketches(
    spark, data_dir, tmp_path
):
    exact = run_sql(
        data_dir,
        """
        SELECT vendor, list(concat_ws('|', event_time_ms, update_id, symbol)) AS quotes
        FROM quote_arrivals WHERE COLUMNS('vendor|symbol|event_time_ms|update_id') IS NOT NULL
        GROUP BY vendor, date_trunc('hour', recv_ts) ORDER BY vendor, date_trunc('hour', recv_ts)
        """,
    )
    estimates_df = estimates.approx_distinct_quotes(spark, data_dir, tmp_path)
    actual = records(estimates_df, "vendor", "hour_start")
    quotes_by_vendor: dict[str, set] = {}
    for row, hour in zip(actual, exact.to_pylist(), strict=True):
        quotes_by_vendor.setdefault(hour["vendor"], set()).update(hour["quotes"])
        assert row["arrivals"] == len(hour["quotes"])
        assert (row["distinct_in_hour"], row["distinct_so_far"]) == pytest.approx(
            (len(set(hour["quotes"])), len(quotes_by_vendor[hour["vendor"]])),
            rel=0.05,
            abs=2,
        )
    sketches_df = Database(spark, tmp_path).table(estimates.QUOTE_SKETCHES).read()
    assert dict(
        collect_sorted_tuples(sketches.estimate_distinct_quotes(sketches_df))
    ) == pytest.approx(
        {vendor: len(quotes) for vendor, quotes in quotes_by_vendor.items()},
        rel=0.05,
        abs=2,
    )


def test_taker_side_model_is_no_worse_than_quote_rule_on_holdout(spark, data_dir):
    ground_truth = run_sql(
        data_dir,
        f"""
        SELECT is_buyer_maker, coalesce(q.price + q.price < bid_price + ask_price, false) AS by_rule
        FROM ({TRADES_WITH_ASOF_QUOTE}) q JOIN trades_raw USING (vendor, symbol, event_ts, trade_id)
        WHERE event_ts >= '2025-03-08 00:00:00+00' ORDER BY vendor, symbol, event_ts, trade_id
        """,
    ).to_pandas()
    predictions = records(estimates.taker_side_model(spark, data_dir), *TRADE.key)
    probabilities = np.array([row["p_buyer_maker"] for row in predictions])
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    accuracy = ((probabilities > 0.5) == ground_truth.is_buyer_maker).mean()
    assert (
        accuracy
        >= (ground_truth.by_rule == ground_truth.is_buyer_maker).mean()
        - 0.02
        - len(ground_truth) ** -0.5
    )


@pytest.mark.side_by_side
def test_saved_taker_side_model_predicts_on_another_feed(spark, tmp_path):
    # The training labels are the opposite of what the quote rule predicts.
    inverted_trades = [
        trade(n, 1, "1" if n % 2 else "2", is_buyer_maker=n % 2 == 0)
        for n in range(200)
    ]
    append_input_file(tmp_path / "in", TRADE.table, inverted_trades)
    append_input_file(tmp_path / "in", BOOK.table, [quote(1, 0)])
    estimates.taker_side_model(spark, tmp_path / "in", tmp_path / "model")
    unseen_trades = [
        trade(1, 1, "10", symbol="B"),
        trade(2, 1, "20", symbol="B"),
        trade(3, 1, symbol="C"),
    ]
    features_df = taker_side.extract_features(
        table(spark, TRADE.table, unseen_trades).drop("is_buyer_maker"),
        table(spark, BOOK.table, [quote(1, 0, "10", "20", symbol="B")]),
    )
    model = taker_side.TakerSideModel.load(Database(spark, tmp_path / "model"))
    probabilities = [
        row["p_buyer_maker"] for row in records(model.predict(features_df), "trade_id")
    ]
    assert probabilities == pytest.approx([0.17, 0.83, 0.5], abs=0.01)


def test_mid_move_model_converges_to_minimum_loss(spark, data_dir):
    examples = run_sql(
        data_dir,
        """
        SELECT vendor, symbol, event_ts, update_id,
            (bid_qty - ask_qty)::DOUBLE / (bid_qty + ask_qty)::DOUBLE AS imbalance,
            lead(bid_price + ask_price) OVER w > bid_price + ask_price AS moved_up,
            lead(event_ts) OVER w AS known_ts
        FROM book_ticker_raw WINDOW w AS (PARTITION BY vendor, symbol ORDER BY event_ts, update_id)
        QUALIFY bid_qty > 0 AND ask_qty > 0 AND known_ts <= event_ts + INTERVAL 60 SECOND
            AND lead(bid_price + ask_price) OVER w <> bid_price + ask_price
        """,
    ).to_pylist()
    training_rows = [
        row for row in examples if row.pop("known_ts") < estimates.DEFAULT_TRAINING_END
    ]
    x = np.array([(1.0, row["imbalance"]) for row in training_rows])
    y = np.array([row["moved_up"] for row in training_rows])
    weights, ridge = np.zeros(2), np.diag([0, 0.001])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * p * (1 - p)) @ x / len(y) + ridge
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + ridge @ weights)

    predictions = records(estimates.next_mid_move_model(spark, data_dir))
    for row in predictions:
        expected_p_up = 1 / (1 + math.exp(-weights @ (1, row["imbalance"])))
        assert row.pop("p_up") == pytest.approx(expected_p_up, abs=1e-4)
    holdout_rows = [
        row for row in examples if row["event_ts"] >= estimates.DEFAULT_TRAINING_END
    ]
    assert_same_rows(predictions, holdout_rows)


@pytest.mark.side_by_side
def test_mid_move_model_predicts_one_half_for_single_class_training_data(
    spark, tmp_path
):
    append_input_file(
        tmp_path,
        BOOK.table,
        [quote(n, n, ask=str(2 + n), sizes=(n + 1, 1)) for n in range(6)],
    )
    predictions_df = estimates.next_mid_move_model(spark, tmp_path, training_end=at(3))
    assert collect_sorted_tuples(predictions_df, "update_id", "p_up") == [
        (3, 0.5),
        (4, 0.5),
    ]


def test_load_forecast_is_no_worse_than_weekly_mean(spark, data_dir):
    hourly_counts = run_sql(
        data_dir,
        """
        SELECT vendor, symbol, hour(event_ts) AS hour,
            count(*) FILTER (event_ts::DATE BETWEEN '2025-03-02' AND '2025-03-08') / 7 AS baseline,
            count(*) FILTER (event_ts::DATE = '2025-03-09') AS actual,
            min(event_ts)::DATE < '2025-03-09' AS known
        FROM book_ticker_raw GROUP BY 1, 2, 3
        """,
    ).to_pylist()
    ground_truth = {
        (row["vendor"], row["symbol"], row["hour"]): row for row in hourly_counts
    }
    forecasts = records(estimates.hourly_load_forecast(spark, data_dir))
    assert len(forecasts) == 24 * len(
        {key[:2] for key, row in ground_truth.items() if row["known"]}
    )
    model_error = baseline_error = 0.0
    for row in forecasts:
        key = (row["vendor"], row["symbol"], row["hour_start"].hour)
        counts = ground_truth.get(key, {"baseline": 0, "actual": 0})
        assert row["actual_quotes"] == counts["actual"] and row["forecast_quotes"] >= 0
        model_error += (row["forecast_quotes"] - counts["actual"]) ** 2
        baseline_error += (counts["baseline"] - counts["actual"]) ** 2
    assert model_error <= 1.1 * baseline_error


@pytest.mark.side_by_side
def test_load_forecast_has_no_leakage_from_forecast_day(spark, tmp_path):
    forecasts = []
    for rows in (
        [quote(n, -3600 * n) for n in range(1, 40)],
        [quote(n, n) for n in range(500)],
    ):
        append_input_file(tmp_path, BOOK.table, rows)
        forecast_df = estimates.hourly_load_forecast(spark, tmp_path, midnight=at(0))
        forecasts.append(
            collect_sorted_tuples(forecast_df, "hour_start", "forecast_quotes")
        )
    assert forecasts[0] == forecasts[1]


def test_liquidity_clusters_are_compact_converged_and_ordered_by_spread(
    spark, data_dir
):
    daily_stats = estimates.liquidity_clusters(spark, data_dir).toArrow().to_pandas()
    points = daily_stats[["log_quotes", "log_spread"]].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    tiers = daily_stats.tier.to_numpy() - 1
    assert set(tiers) == {0, 1, 2, 3}
    centroids = np.array([points[tiers == tier].mean(axis=0) for tier in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (np.diff(centroids[:, 1]) > 0).all()
    assert (distances.argmin(axis=1) == tiers).mean() >= 0.98
    assert distances[np.arange(len(tiers)), tiers].sum() <= (points**2).sum() / 2


@pytest.mark.side_by_side
def test_few_distinct_points_produce_fewer_liquidity_tiers(spark, tmp_path):
    asks = {"A": "3", "B": "2", "C": "2", "CROSSED": "1"}
    append_input_file(
        tmp_path,
        BOOK.table,
        [quote(1, 0, ask=ask, symbol=symbol) for symbol, ask in asks.items()],
    )
    tiers_df = estimates.liquidity_clusters(spark, tmp_path)
    assert collect_sorted_tuples(tiers_df, "symbol", "tier") == [
        ("A", 2),
        ("B", 1),
        ("C", 1),
    ]


@pytest.mark.side_by_side
def test_regimes_detect_injected_turbulence_regardless_of_baseline_volatility(
    spark, tmp_path
):
    rng = random.Random(4)
    turbulent_hours = set(rng.sample(range(48), 12))
    trades, quotes = [], []
    for symbol, baseline_volatility in (("STEADY", 0.0002), ("WILD", 0.004)):
        price = 100.0
        for minute in range(0, 48 * 60, 2):
            volatility = baseline_volatility * (
                5 if minute // 60 in turbulent_hours else 1
            )
            price *= math.exp(rng.gauss(0, volatility))
            trades.append(trade(minute, 60 * minute, f"{price:.6f}", symbol=symbol))
            ask = f"{price * (1 + volatility):.6f}"
            quotes.append(
                quote(minute, 60 * minute, f"{price:.6f}", ask, symbol=symbol)
            )
    append_input_file(tmp_path, TRADE.table, [*trades, trade(1, 0, symbol="ONCE")])
    append_input_file(tmp_path, BOOK.table, quotes)
    actual = collect_sorted_tuples(
        estimates.volatility_regimes(spark, tmp_path), "symbol", "hour_start", "regime"
    )
    assert actual == [("ONCE", at(0), "calm")] + [
        (symbol, at(3600 * hour), "turbulent" if hour in turbulent_hours else "calm")
        for symbol in ("STEADY", "WILD")
        for hour in range(48)
    ]


@pytest.mark.side_by_side
def test_feed_anomaly_model_flags_only_injected_faults(spark, tmp_path):
    rng = random.Random(6)
    connection = {"vendor": "v", "shard": "trade-1"}
    silent_period = 10
    malformed_period = 20
    flapping_period = 30
    stalled_period = 40
    frames = [
        connection
        | {
            "frame_id": period * 100 + n,
            "channel": "trade",
            "recv_ts": at(900 * period + n),
        }
        | {"wait_seconds": Decimal(rng.randint(5, 15))}
        | {
            "frame": (
                "<garbled for the test>"
                if period == malformed_period
                else '{"p":1,"q":1}'
            )
        }
        for period in range(48)
        for n in range(0 if period == silent_period else rng.randint(40, 60))
    ]
    samples, total = [], 0.0
    for minute in range(48 * 15):
        total += 0 if minute // 15 == stalled_period else rng.randint(2, 5)
        scrape = {
            "worker": "w",
            "metric": "kafka_publish_success_total",
            "reading": total,
        }
        samples.append(connection | scrape | {"scrape_ts": at(60 * minute)})
    drop_times = [5, *range(900 * flapping_period, 900 * flapping_period + 40, 2)]
    append_input_file(tmp_path, "feed_frames", frames)
    append_input_file(tmp_path, "metric_samples", samples)
    append_input_file(
        tmp_path,
        "feed_drops",
        [connection | {"drop_ts": at(second)} for second in drop_times],
    )
    anomalies_df = estimates.feed_anomaly_model(spark, tmp_path).where("anomalous")
    assert collect_sorted_tuples(anomalies_df, "period_start", "signal") == [
        (at(900 * silent_period), "received"),
        (at(900 * malformed_period), "failed"),
        (at(900 * flapping_period), "connection_failures"),
        (at(900 * stalled_period), "scraped_published"),
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize("feed_periods", [48, 40_000])
def test_failed_shard_is_flagged_for_entire_outage(spark, tmp_path, feed_periods):
    active_periods = [("dying", period) for period in range(36)] + [
        ("living", feed_periods - 1)
    ]
    frames = [
        {
            "frame_id": frame_id,
            "vendor": "v",
            "shard": shard,
            "recv_ts": at(900 * period),
        }
        for frame_id, (shard, period) in enumerate(active_periods * 20)
    ]
    for table_name, rows in (
        ("feed_frames", frames),
        ("feed_drops", []),
        ("metric_samples", []),
    ):
        append_input_file(tmp_path, table_name, rows)
    anomalies_df = estimates.feed_anomaly_model(spark, tmp_path).where("anomalous")
    assert collect_sorted_tuples(anomalies_df, "shard", "period_start", "periods") == [
        ("dying", at(900 * 36), feed_periods - 36)
    ]


@pytest.mark.side_by_side
def test_unsupervised_models_label_every_row_of_edge_case_data(spark, awkward_dir):
    regimes = collect_sorted_tuples(
        estimates.volatility_regimes(spark, awkward_dir), "regime"
    )
    assert set(regimes) == {("calm",), ("turbulent",)}
    scores = collect_sorted_tuples(
        estimates.feed_anomaly_model(spark, awkward_dir), "score"
    )
    assert scores and all(math.isfinite(score) and score >= 0 for (score,) in scores)

"""Tests for parsing frames into records according to the wire format. All frames are synthetic."""

import json
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    START,
    assert_same_rows,
    to_epoch_millis,
    physical_plan,
    records,
    table,
)
from tickloom.channels import BOOK, TRADE
from tickloom.functions.json_simplify import simplify
from tickloom.functions.json_values import VARIANT_DEPTH
from tickloom.operators import frames, topics
from tickloom.plans import ingest
from tickloom.sources import kafka


def _make_trade_frame(**overrides: str | None) -> str:
    """Build a trade frame, overriding fields with raw JSON text or omitting those set to None."""
    fields = {
        "s": '"AUSDT"',
        "E": "1704067200123",
        "t": "1",
        "p": '"42000.10"',
        "q": '"0.5"',
    }
    fields |= {"m": "true", "e": '"trade"', "T": "9", "M": "false"} | overrides
    return (
        "{" + ",".join(f'"{key}":{text}' for key, text in fields.items() if text) + "}"
    )


def _make_feed_frames(spark, texts, channel=TRADE):
    common_fields = {
        "vendor": "v",
        "channel": channel.name,
        "shard": "s",
        "recv_ts": START,
    }
    rows = [
        common_fields | {"frame_id": frame_id, "frame": text}
        for frame_id, text in enumerate(texts)
    ]
    return table(spark, "feed_frames", rows)


def _collect_column(df, column: str) -> list:
    return [row[column] for row in records(df.select("frame_id", column), "frame_id")]


@pytest.mark.side_by_side
def test_unwrapped_wrapped_and_binary_frames_produce_same_record(spark):
    frames_df = _make_feed_frames(
        spark,
        [_make_trade_frame(), f'{{"stream":"x","data":\n{_make_trade_frame()}\n}} '],
    )
    expected = {
        "vendor": "v",
        "symbol": "AUSDT",
        "event_time": 1704067200123,
        "trade_id": 1,
    }
    expected |= {"price": 42000.1, "qty": 0.5, "is_buyer_maker": True}
    for source_df in (
        frames_df,
        frames_df.withColumn("frame", F.col("frame").cast("binary")),
    ):
        assert (
            records(frames.normalize(source_df, TRADE).drop("frame_id"))
            == [expected] * 2
        )


@pytest.mark.side_by_side
def test_json_keys_are_case_sensitive(spark):
    frame = '{"s":"AUSDT","u":7,"b":1.5e0,"B":2e0,"a":3e0,"A":4e0}'
    for convert in (frames.normalize, frames.to_ticks):
        (row,) = records(convert(_make_feed_frames(spark, [frame], BOOK), BOOK))
        assert [row[column] for column in BOOK.amounts] == [1.5, 2, 3, 4]


@pytest.mark.side_by_side
def test_rejection_reasons(spark):
    bad_json = [
        None,
        "",
        _make_trade_frame()[:-1],
        f"[{_make_trade_frame()}]",
        '{"data":null}',
        '{"data":"x"}',
        "7",
    ]
    bad_json += [
        f"{_make_trade_frame()} x",
        f"{_make_trade_frame()},{_make_trade_frame()}",
        f"{_make_trade_frame()}]",
        _make_trade_frame(p="NaN"),
    ]
    bad_price = [
        _make_trade_frame(p=text)
        for text in (None, "null", '""', "true", '"inf"', "1e999", "[1]")
    ]
    bad_price += [
        "{}",
        f'{{"data":{{"data":{_make_trade_frame()}}}}}',
        _make_trade_frame(p='"x"', q='"x"'),
    ]
    valid = [
        _make_trade_frame(p='" 1.5 "'),
        _make_trade_frame(p="-1", q="0"),
        _make_trade_frame(s=None, E=None, t=None),
    ]
    rejected_df = frames.get_rejected_frames(
        _make_feed_frames(
            spark, [*bad_json, *bad_price, _make_trade_frame(q='"1.5d"'), *valid]
        )
    )
    actual = records(rejected_df, "frame_id")
    assert [(row["frame"], row["reason"], row["bad_key"]) for row in actual] == [
        *((text, "bad_json", None) for text in bad_json),
        *((text, "bad_number", "p") for text in bad_price),
        (_make_trade_frame(q='"1.5d"'), "bad_number", "q"),
    ]


@pytest.mark.side_by_side
def test_maker_flag_is_false_only_for_falsy_values(spark):
    falsy = [None, "null", "false", "0", "-0", "0.00", "0e5", "-0e0", '""', "[ ]", "{}"]
    truthy = ["true", '"false"', '"0"', "1", "1e-9", "[0]", '{"a":0}']
    normalized_df = frames.normalize(
        _make_feed_frames(
            spark, [_make_trade_frame(m=text) for text in falsy + truthy]
        ),
        TRADE,
    )
    assert _collect_column(normalized_df, "is_buyer_maker") == [False] * len(falsy) + [
        True
    ] * len(truthy)


@pytest.mark.side_by_side
def test_ids_parse_only_from_quoted_or_unquoted_integers(spark):
    cases = {"9007199254740993": 9007199254740993, '"-12"': -12}
    cases |= dict.fromkeys(["7.9", "7.0", "1e3", "true", '"x"', str(2**63), None])
    normalized_df = frames.normalize(
        _make_feed_frames(spark, [_make_trade_frame(t=text) for text in cases]), TRADE
    )
    assert _collect_column(normalized_df, "trade_id") == list(cases.values())


@pytest.mark.side_by_side
def test_tick_amounts_preserve_decimal_precision(spark):
    cases = {
        "1.2345678901234567891e3": Decimal("1234.5678901234567891"),
        '"1.2345678901234567891e3"': Decimal("1234.5678901234567891"),
        "0.1000000000000000014999999999999999999999999": Decimal(
            "0.100000000000000001"
        ),
        "60000.000000000000000001": Decimal("60000.000000000000000001"),
        "1e-999999999": 0,
        "1e20": None,
    }
    unwrapped = [_make_trade_frame(p=text) for text in cases]
    frames_df = _make_feed_frames(
        spark, unwrapped + [f'{{"p":5e0,"data":{frame}}}' for frame in unwrapped]
    )
    assert (
        _collect_column(frames.to_ticks(frames_df, TRADE), "price")
        == list(cases.values()) * 2
    )


@pytest.mark.side_by_side
def test_pathological_values_do_not_fail_jobs(spark):
    depths = (VARIANT_DEPTH - 1, 900, 5000)
    values = ["[" * depth + "]" * depth for depth in depths]
    values += ['{"a":' * depth + "1" + "}" * depth for depth in depths]
    values += ['[1,"a",{"b":[2.5,null]},1e400]', '"\\ud800\\u0000"']
    values += ["1" + "0" * digits for digits in (19, 37, 38, 400, 2000)]
    values += [
        "1e2147483648",
        "-1e-2147483649",
        '"1e2147483648"',
        f'"0.{"3" * 50_000}"',
    ]
    pathological_frames = [
        _make_trade_frame(s=text, E=text, t=text, p=text, m=text, any=text)
        for text in values
    ]
    frames_df = _make_feed_frames(spark, pathological_frames)
    assert len(records(topics.encode(frames_df))) == len(values)
    assert len(records(frames.to_ticks(frames_df, TRADE, assume_time=True))) == len(
        values
    )
    assert records(frames.profile_payload_fields(frames_df))

    field_names = ("vendor", "symbol", "event_time", "trade_id", *TRADE.values)
    texts = [
        "{" + ",".join(f'"{name}":{text}' for name in field_names) + "}"
        for text in values
    ]
    log_df = table(spark, "topic_log", [{"record_value": text} for text in texts])
    for convert in (topics.decode, topics.to_ticks):
        assert len(records(convert(log_df, TRADE))) == len(values)


UNUSUAL_VALUES = [
    *("[" * depth + "]" * depth for depth in (VARIANT_DEPTH - 1, VARIANT_DEPTH, 5000)),
    '{"a":' * 5000 + "1" + "}" * 5000,
    json.dumps([{"a": [1]}] * 20_000),
    json.dumps('[{"\\' * 20_000),
    "9" * 2000,
    '{"k":1,"k":2}',
    f'{{"{"n" * 60_000}":1}}',
]


@pytest.mark.side_by_side
def test_valid_tick_is_published_regardless_of_extra_fields(spark):
    unwrapped = [
        _make_trade_frame(extra=value, p="1.2345678901234567891e3")
        for value in UNUSUAL_VALUES
    ]
    frames_df = _make_feed_frames(
        spark, unwrapped + [f'{{"data":{frame}}}' for frame in unwrapped]
    )
    assert set(_collect_column(frames.validate_frames(frames_df), "reason")) == {None}
    prices = _collect_column(frames.to_ticks(frames_df, TRADE), "price")
    assert prices == [Decimal("1234.5678901234567891")] * 2 * len(unwrapped)
    payloads = _collect_column(
        frames.unwrap(frames_df).withColumn("text", frames.payload_text()), "text"
    )
    assert payloads[2] == payloads[len(unwrapped) + 2] == unwrapped[2]


@pytest.mark.side_by_side
def test_valid_record_is_decoded_regardless_of_extra_fields(spark):
    rows = [
        {"record_value": f'{{"extra":{value},"trade_id":7}}'}
        for value in UNUSUAL_VALUES
    ]
    decoded = records(topics.decode(table(spark, "topic_log", rows), TRADE))
    assert [(row["decoded"], row["trade_id"]) for row in decoded] == [(True, 7)] * len(
        rows
    )


@pytest.mark.side_by_side
def test_duplicate_keys_use_last_value_and_long_numbers_parse_correctly(spark):
    prices = ['1,"p":2', '1,"\\u0070":3', "0." + "0" * 1500 + "45e1501"]
    prices += ["1." + "0" * 18 + "9" * 2000]
    ticks_df = frames.to_ticks(
        _make_feed_frames(spark, [_make_trade_frame(p=text) for text in prices]), TRADE
    )
    assert _collect_column(ticks_df, "price") == [
        2,
        3,
        Decimal("4.5"),
        Decimal("1.000000000000000001"),
    ]


@pytest.mark.side_by_side
def test_rejects_trailing_content_and_deeply_nested_invalid_json(spark):
    nested_json = "[" * 5000 + "{}" + "]" * 5000
    texts = [
        f'{_make_trade_frame()},"end of document"] <html>',
        _make_trade_frame(x=nested_json) + "{}",
        _make_trade_frame(x=nested_json[1:]),
    ]
    texts += [
        _make_trade_frame(x=nested_json.format(inner))
        for inner in ("1,", "01", "NaN", '{"a"}', '"\t"')
    ]
    assert _collect_column(
        frames.validate_frames(_make_feed_frames(spark, texts)), "reason"
    ) == ["bad_json"] * len(texts)


@settings(max_examples=2000, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"{}[],: ", '{"a":', ',"a":', '"b"', "-1.5e3", "0", "null"])
    )
)
def test_simplify_matches_stdlib_json_parser(tokens):
    text = "".join(tokens)
    try:
        expected = [json.loads(text)]
    except json.JSONDecodeError:
        expected = None
    full_depth = simplify(text, depth=99)
    shallow = simplify(text, depth=1)
    assert (full_depth and [json.loads(full_depth)]) == expected
    assert (shallow is None) == (expected is None)


@pytest.mark.side_by_side
def test_event_time_defaults_to_receive_time_only_when_missing(spark):
    frames_df = _make_feed_frames(
        spark, [_make_trade_frame(E=text) for text in (None, "null", "5", '"soon"')]
    )
    ticks_df = frames.to_ticks(frames_df, TRADE, assume_time=True)
    assert _collect_column(ticks_df, "event_time_ms") == [
        to_epoch_millis(START),
        to_epoch_millis(START),
        5,
        None,
    ]
    assert _collect_column(ticks_df, "time_assumed") == [True, True, False, False]


@pytest.mark.side_by_side
def test_encode_keeps_null_fields_and_converts_empty_key_to_null(spark):
    (record,) = records(
        topics.encode(
            _make_feed_frames(spark, [_make_trade_frame(s='""', E=None)]),
            {"trade": "t1"},
        )
    )
    assert (record["topic"], record["record_key"]) == ("t1", None)
    assert record["record_value"] == (
        '{"vendor":"v","symbol":"","event_time":null,"trade_id":1,'
        '"price":42000.1,"qty":0.5,"is_buyer_maker":true}'
    )


@pytest.mark.side_by_side
def test_topic_records_round_trip(spark, awkward_dir):
    merged_df = ingest.merge_feeds(spark, awkward_dir)
    for channel, encode, normalize in (
        (TRADE, ingest.trade_topic_records, ingest.normalize_trades),
        (BOOK, ingest.book_topic_records, ingest.normalize_book),
    ):
        encoded_df = encode(spark, awkward_dir)
        decoded_df = topics.decode(encoded_df, channel)
        payload_df = decoded_df.drop(
            "partition_no", "record_ts", "record_key", "decoded"
        )
        assert_same_rows(records(payload_df), records(normalize(spark, awkward_dir)))
        assert_same_rows(
            records(topics.records(merged_df, channel.topic)), records(encoded_df)
        )


@pytest.mark.side_by_side
def test_payloads_match_stdlib_json_parser(spark, awkward_dir, awkward_tables):
    expected = {}
    for row in awkward_tables["feed_frames"]:
        try:
            document = json.loads(row["frame"] or "")
        except json.JSONDecodeError:
            continue
        if isinstance(document, dict) and isinstance(document.get("data", {}), dict):
            expected[row["frame_id"]] = (
                "data" in document,
                document.get("data", document),
            )
    actual = records(ingest.unwrap_envelope(spark, awkward_dir))
    parsed = {
        row["frame_id"]: (row["wrapped"], json.loads(row["payload"])) for row in actual
    }
    assert parsed == expected


@pytest.mark.side_by_side
def test_merge_feeds_scans_once_and_reparses_only_simplified_json(spark, sample_dir):
    plan = physical_plan(ingest.merge_feeds(spark, sample_dir))
    assert plan.count("Location:") == 1
    assert plan.count("parseJson") - plan.count("parseJson(concat([, simplified") == 1


@pytest.mark.side_by_side
def test_records_round_trip_through_kafka_columns(spark):
    encoded_df = topics.encode(
        _make_feed_frames(
            spark, [_make_trade_frame(s='"币"'), _make_trade_frame(s=None)]
        )
    )
    sent_df = kafka.to_kafka(encoded_df)
    assert sent_df.dtypes == [
        ("topic", "string"),
        ("key", "binary"),
        ("value", "binary"),
    ]
    kafka_metadata = {
        "partition": F.lit(0),
        "offset": F.lit(0).cast("bigint"),
        "timestamp": F.lit(START),
    }
    received_df = kafka.from_kafka(sent_df.withColumns(kafka_metadata))
    assert tuple(received_df.columns) == topics.RECORD_COLUMNS
    content_columns = ["topic", "record_key", "record_value"]
    assert_same_rows(
        records(received_df.select(*content_columns)),
        records(encoded_df.select(*content_columns)),
    )

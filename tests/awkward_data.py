"""Small, dense synthetic market data for edge-case tests. Names and corrupt payloads are fictional.

Timestamps fall on and around the boundaries the jobs depend on, one instrument accounts for a
third of all ticks, and cardinality is low, so ties and duplicate keys are common.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import append_input_file, to_epoch_millis
from tickloom.channels import BOOK, TRADE, Channel
from tickloom.functions.clock import EPOCH, MAX_EPOCH_MS, utc

VENDORS = ["vexmoor", "alder", "Ünter"]
PAIRS = {
    "ZORVAUSDT": ("ZORVA", "USDT"),
    "KELUSDT": ("KEL", "USDT"),
    "KELUSDT2": ("KEL", "USDT"),
    "KELZORVA": ("KEL", "ZORVA"),
    "USDTOLU": ("USDT", "OLU"),
    "FARKEL": ("FAR", "KEL"),
    "kelusdt": (None, "USDT"),
    "币𝒳": ("X", "Y"),
}
BASE_TIMESTAMPS = [
    utc(f"2025-03-{text}")
    for text in (
        "03 06:30",
        "04 12:00",
        "05 00:00",
        "07 12:00",
        "08 00:00",
        "09 00:00",
        "09 06:00",
    )
]
OFFSETS_MS = [
    0,
    0,
    0,
    1,
    999,
    1000,
    5000,
    10_000,
    30_000,
    59_999,
    60_000,
    600_000,
    960_000,
]
MIN_DECIMAL_STEP = Decimal("1e-18")


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    gen = _MarketDataGenerator(random.Random(seed))
    stored = {channel.name: gen.stored(channel) for channel in (TRADE, BOOK)}
    return {
        "feed_vendors": [{"vendor": name} for name in [*VENDORS, "idle"]],
        "symbols": gen.symbols(),
        "worker_settings": _SETTINGS,
        TRADE.table: stored[TRADE.name],
        BOOK.table: stored[BOOK.name],
        TRADE.arrivals: gen.arrivals(TRADE, stored[TRADE.name]),
        BOOK.arrivals: gen.arrivals(BOOK, stored[BOOK.name]),
        "topic_log": [
            row for ch in (TRADE, BOOK) for row in gen.records(ch, stored[ch.name])
        ],
        "feed_frames": gen.frames(),
        "feed_drops": gen.drops(),
        "metric_samples": gen.samples(),
        "exchange_listings": gen.listings(),
    }


def write(data_dir: Path, tables: dict[str, list[dict]]) -> None:
    """Write each table as two files."""
    for name, rows in tables.items():
        append_input_file(data_dir, name, rows[::2])
        append_input_file(data_dir, name, rows[1::2])


_SETTINGS = [
    dict(zip(("vendor", "symbol_list", "shard_size", "book_enabled"), row))
    for row in (
        ("vexmoor", " ZORVAUSDT,kelusdt,,\tzorvausdt ,KelZorva,ghost", 2, True),
        ("alder", "farkel,币𝒳,KELUSDT", 0, None),
        ("Ünter", None, None, True),
        ("idle", " , ", 2000, False),
    )
]


class _MarketDataGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.pick = rng.choice

    def mostly(self, default, *alternatives, share: float = 0.05):
        return self.pick(alternatives) if self.chance.random() < share else default

    def moment(self, base_timestamps: list[datetime] = BASE_TIMESTAMPS) -> datetime:
        offset_ms = self.pick((-1, 1)) * self.pick(OFFSETS_MS) + self.pick(
            (0, 0, 1000, 30_000)
        )
        hours = self.mostly(0, *range(-40, 0), share=0.35)
        return self.pick(base_timestamps) + timedelta(
            hours=hours, milliseconds=offset_ms
        )

    def amount(self, base: int) -> Decimal:
        value = base + Decimal(self.chance.randrange(-4, 5)) / 4
        return self.mostly(
            value, value + MIN_DECIMAL_STEP, value * 3, MIN_DECIMAL_STEP, share=0.1
        )

    def tick(self, channel: Channel) -> dict:
        is_hot_key = self.chance.random() < 1 / 3
        event_ts = self.moment()
        amounts = {
            name: self.mostly(
                self.amount(2 if "qty" in name else 100), Decimal(0), Decimal(-1)
            )
            for name in channel.amounts
        }
        return {
            "vendor": (
                VENDORS[0]
                if is_hot_key
                else self.mostly(self.pick(VENDORS), "unlisted")
            ),
            "symbol": (
                "ZORVAUSDT"
                if is_hot_key
                else self.mostly(self.pick([*PAIRS]), "", "KELUSDT ")
            ),
            channel.id_column: self.mostly(0, -50, 2**62) + self.chance.randrange(40),
            "event_time_ms": to_epoch_millis(event_ts),
            "event_ts": event_ts,
            "is_buyer_maker": self.chance.random() < 0.4,
            **amounts,
        }

    def stored(self, channel: Channel) -> list[dict]:
        ticks = [self.tick(channel) for _ in range(2500)]
        deduped = {tuple(tick[name] for name in channel.key): tick for tick in ticks}
        delays = [
            timedelta(seconds=value) for value in (0, 0, 0.0015, 1, 120, -2, 9000)
        ]
        return [
            tick | {"ingest_ts": tick["event_ts"] + self.pick(delays)}
            for tick in deduped.values()
        ]

    def arrivals(self, channel: Channel, stored_ticks: list[dict]) -> list[dict]:
        rows: list[dict] = []
        for arrival_id in self.chance.sample(range(-5, 5000), 900):
            tick = self.tick(channel)
            duplicate = self.mostly(
                None, self.pick(stored_ticks or [tick]), *rows[-2:], share=0.3
            )
            if duplicate:
                tick = duplicate | self.pick(
                    ({}, {name: tick[name] for name in channel.values})
                )
            delay = self.pick((0, 0, 1, 5, 120, 120.001, 180, -120, -121, 300, 90_000))
            bad_time_ms = self.pick(
                (0, -1, 1, MAX_EPOCH_MS, MAX_EPOCH_MS + 1, 2**62, -(2**62))
            )
            null_field = {self.pick(channel.required): None}
            overrides = self.mostly({}, null_field, {"event_time_ms": bad_time_ms})
            recv_ts = tick["event_ts"] + timedelta(seconds=delay)
            rows.append(
                tick | overrides | {"arrival_id": arrival_id, "recv_ts": recv_ts}
            )
        return rows

    def json_object(self, fields: dict, quoted: bool) -> str:
        def serialize(value) -> str:
            text = (
                json.dumps(value)
                if not isinstance(value, Decimal)
                else f"{round(value, 6):f}"
            )
            if isinstance(value, Decimal | int) and not isinstance(value, bool):
                scientific = f"{value:.4e}" if isinstance(value, Decimal) else text
                text = self.mostly(text, scientific, share=0.2)
                text = self.mostly(text, f'"{text}"', share=0.5 if quoted else 0.01)
            invalid = (
                "null",
                "true",
                '"NaN"',
                '"1,5"',
                '"1.5d"',
                '" 2 "',
                "1e21",
                "[]",
                "{}",
                "2.5",
            )
            return self.mostly(text, *invalid, share=0.02)

        keys = [name for name in fields if self.chance.random() > 0.01]
        return (
            "{"
            + ", ".join(f'"{name}": {serialize(fields[name])}' for name in keys)
            + "}"
        )

    def damaged(self, text: str) -> str | None:
        return self.mostly(
            text, None, "", text[:-3], f"[{text}]", f"{text}\n{text}", "7", "<b>"
        )

    def records(self, channel: Channel, stored_ticks: list[dict]) -> list[dict]:
        rows = []
        for index, tick in enumerate(self.arrivals(channel, stored_ticks)):
            fields = {
                name: tick[name] for name in channel.required if name != "event_time_ms"
            }
            fields |= {"event_time": tick["event_time_ms"], "Price": 1}
            rows.append(
                {
                    "topic": self.mostly(channel.topic, channel.topic.upper()),
                    "partition_no": self.mostly(index % 2, 2 + index % 2, share=0.02),
                    "record_offset": 1000 + index // 2 * 3,
                    "record_ts": utc("2025-03-12 17:00")
                    + timedelta(seconds=index * 10 - self.mostly(0, 4000)),
                    "record_key": self.mostly(tick["symbol"], None, "null"),
                    "record_value": self.damaged(
                        self.json_object(fields, quoted=False)
                    ),
                }
            )
        return rows + self.chance.choices(rows, k=60)

    def connection(self) -> dict:
        shard = f"{self.pick((TRADE.name, BOOK.name))}-{self.pick((1, 1, 3))}"
        return {"vendor": self.mostly(self.pick(VENDORS), "unlisted"), "shard": shard}

    def frames(self) -> list[dict]:
        rows = []
        for channel in (TRADE, BOOK):
            json_keys = {
                "symbol": "s",
                "event_time_ms": "E",
                channel.id_column: channel.id_key,
            }
            json_keys |= channel.amounts | channel.flags
            for tick in self.arrivals(channel, []):
                fields = {key: tick[name] for name, key in json_keys.items()} | {
                    "e": "x",
                    "T": 1,
                }
                text = self.json_object(fields, quoted=True)
                for _ in range(self.mostly(self.pick((0, 1)), 2)):
                    text = (
                        f'{{"stream": "x", "data": {self.mostly(text, "null", "[]")}}}'
                    )
                rows.append(
                    self.connection()
                    | {
                        "frame_id": tick["arrival_id"] * 2 + (channel is BOOK),
                        "channel": self.mostly(channel.name, "depth"),
                        "recv_ts": self.moment([utc("2025-03-14 12:00")]),
                        "wait_seconds": self.mostly(
                            Decimal(
                                self.pick(
                                    ("0.005", "0.005001", "-1", "10", "11", "0.3")
                                )
                            ),
                            None,
                        ),
                        "frame": self.damaged(text),
                    }
                )
        return rows

    def drops(self) -> list[dict]:
        timestamps = [
            utc("2025-03-14 12:00"),
            utc("2025-03-14 12:00"),
            utc("2025-03-15 12:00"),
        ]
        return [
            self.connection() | {"drop_ts": self.moment(timestamps)} for _ in range(300)
        ]

    def samples(self) -> list[dict]:
        bucket_metric = "vendor_fetch_latency_seconds_bucket"
        series = [
            (bucket_metric, le)
            for le in ("0.1", "0.5", "1", "1.0", "+Inf", "-1", "x", None)
        ]
        series += [("vendor_fetch_success_total", le) for le in (None, "1", "")]
        rows = []
        for worker in ("w1", "w2", "w3"):
            connection = {
                "vendor": VENDORS[0],
                "shard": "trade-1" if worker < "w3" else "book-1",
            }
            for metric, le in series:
                counter = 0.0
                for scrape in range(60):
                    counter = self.mostly(counter, 0.0) + self.chance.randrange(9)
                    rows.append(
                        connection
                        | {"worker": worker, "metric": metric, "le": le}
                        | {
                            "scrape_ts": EPOCH
                            + timedelta(seconds=scrape * scrape * 5 - 600)
                        }
                        | {
                            "reading": self.mostly(
                                counter, None, -1.0, float("nan"), float("inf")
                            )
                        }
                    )
        return rows + self.chance.choices(rows, k=100)

    def symbols(self) -> list[dict]:
        steps = [
            Decimal("0.25"),
            Decimal("0.5"),
            Decimal("0.03"),
            MIN_DECIMAL_STEP * 2,
            Decimal(0),
            None,
        ]
        return [
            {"symbol": symbol, "base_asset": base, "quote_asset": quote}
            | {"tick_size": self.pick(steps), "lot_size": self.pick(steps)}
            for symbol, (base, quote) in (
                PAIRS | {"IDLEUSDT": ("IDLE", "USDT")}
            ).items()
        ]

    def listings(self) -> list[dict]:
        def make_entry() -> dict | None:
            steps = ("0.01", " 1e-3 ", "5e-19", "1e20", "n/a", None)
            fields = {
                "symbol": self.pick(
                    [*PAIRS, "NEWUSDT", "KELUP", "KELDOWN", "kelup", " ", None]
                ),
                "status": self.mostly(
                    "TRADING", "HALT", "BREAK", "trading", None, share=0.4
                ),
                "base_asset": self.pick(("KEL", None)),
                "quote_asset": self.mostly("USDT", "KEL", None, share=0.3),
            }
            return self.mostly(
                fields | {"tick_size": self.pick(steps), "lot_size": self.pick(steps)},
                None,
            )

        return [
            {
                "listing_id": listing_id,
                "vendor": self.pick(VENDORS),
                "fetched_ts": self.mostly(
                    self.pick(BASE_TIMESTAMPS), self.moment(), share=0.6
                ),
                "entries": self.mostly(
                    [make_entry() for _ in range(14)], None, [], share=0.2
                ),
            }
            for listing_id in range(150)
        ]

"""Trade and book channel definitions shared by all pipeline stages."""

from dataclasses import dataclass, field

INSTRUMENT_KEYS = ("vendor", "symbol")
CONNECTION_KEYS = ("vendor", "shard")


@dataclass(frozen=True)
class Channel:
    """Wire format, topic and table metadata for one tick type.

    ``amounts`` and ``flags`` map column names to the case-sensitive keys of a socket frame.
    ``checks`` maps constraint names to SQL predicates that every stored row must satisfy.
    """

    name: str
    topic: str
    table: str
    arrivals: str
    id_column: str
    id_key: str
    amounts: dict[str, str]
    checks: dict[str, str]
    flags: dict[str, str] = field(default_factory=dict)

    @property
    def order(self) -> tuple[str, ...]:
        """Sort columns for an instrument's ticks."""
        return ("event_ts", self.id_column)

    @property
    def key(self) -> tuple[str, ...]:
        """Primary key columns. Ticks with the same ID but different event times are distinct."""
        return (*INSTRUMENT_KEYS, *self.order)

    @property
    def values(self) -> tuple[str, ...]:
        """Non-key payload columns: amounts and flags."""
        return (*self.amounts, *self.flags)

    @property
    def required(self) -> tuple[str, ...]:
        """Columns that must be non-null in an incoming tick."""
        return (*INSTRUMENT_KEYS, self.id_column, "event_time_ms", *self.values)


# Topic, table and constraint names, and the one-letter keys of the exchange's wire format.
TRADE = Channel(
    name="trade",
    topic="market.trades.raw",
    table="trades_raw",
    arrivals="trade_arrivals",
    id_column="trade_id",
    id_key="t",
    amounts={"price": "p", "qty": "q"},
    flags={"is_buyer_maker": "m"},
    checks={
        "chk_trades_price_positive": "price > 0",
        "chk_trades_qty_positive": "qty > 0",
        "chk_trades_event_time_ms": "event_time_ms > 0",
    },
)
BOOK = Channel(
    name="book",
    topic="market.book_ticker.raw",
    table="book_ticker_raw",
    arrivals="quote_arrivals",
    id_column="update_id",
    id_key="u",
    amounts={"bid_price": "b", "bid_qty": "B", "ask_price": "a", "ask_qty": "A"},
    checks={
        "chk_book_bid_positive": "bid_price > 0 AND bid_qty >= 0",
        "chk_book_ask_positive": "ask_price > 0 AND ask_qty >= 0",
        "chk_book_event_ms": "event_time_ms > 0",
    },
)
SYMBOL_KEY = "s"
EVENT_TIME_KEY = "E"
ENVELOPE_KEY = "data"

CHANNELS = (TRADE, BOOK)

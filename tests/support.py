"""Helpers for building small tables and comparing results."""

import contextlib
import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.clock import EPOCH, utc
from tickloom.sources.schemas import INPUT_SCHEMAS
from tickloom.sources.tables import Table

START = utc("2025-03-04 00:00")


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def _make_tick(seconds: float, others: dict) -> dict:
    timestamp = at(seconds)
    timestamp_fields = dict.fromkeys(("event_ts", "ingest_ts", "recv_ts"), timestamp)
    return {
        "vendor": "v",
        "symbol": "AUSDT",
        "event_time_ms": to_epoch_millis(timestamp),
        **timestamp_fields,
        **others,
    }


def trade(trade_id: int, seconds: float, price="1", qty="1", **others) -> dict:
    """Build a trade record with the columns of both the stored and pending schemas."""
    values = {"price": Decimal(price), "qty": Decimal(qty), "is_buyer_maker": False}
    return _make_tick(
        seconds, {"trade_id": trade_id, "arrival_id": trade_id, **values, **others}
    )


def quote(
    update_id: int, seconds: float, bid="1", ask="2", sizes=("1", "1"), **others
) -> dict:
    """Build a quote record with the columns of both the stored and pending schemas."""
    columns = ("bid_price", "ask_price", "bid_qty", "ask_qty")
    values = dict(zip(columns, map(Decimal, (bid, ask, *sizes))))
    return _make_tick(
        seconds, {"update_id": update_id, "arrival_id": update_id, **values, **others}
    )


def arrow_table(name_or_ddl: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table using the named input table's schema or a DDL schema string."""
    schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(name_or_ddl, name_or_ddl))
    )
    return pa.Table.from_pylist(list(rows), schema)


def table(spark: SparkSession, name_or_ddl: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name_or_ddl, rows))


def append_input_file(input_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append the rows to an input table as a new Parquet file."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):04}.parquet",
    )


def records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect the rows as dicts, with timestamps in UTC."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, selecting only ``columns`` if given."""
    return _sort_rows(records(df.select(*columns) if columns else df))


class Crash(Exception):
    """An injected failure that simulates a killed process."""


def inject_failure(
    target: object, method_name: str
) -> contextlib.AbstractContextManager:
    """Return a context manager that patches the method to raise ``Crash``."""
    return mock.patch.object(target, method_name, side_effect=Crash)


def data_files(stored_table: Table) -> set[Path]:
    """Return the paths of a table's Parquet data files."""
    return set(Path(urlparse(stored_table.location).path).rglob("part-*.parquet"))


def physical_plan(df: DataFrame) -> str:
    """Return the ``explain`` output. Capturing stdout would interleave plans from parallel tests."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def run_sql(input_dir: Path | str, query: str) -> pa.Table:
    """Run a DuckDB query against a directory of input tables."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(input_dir).glob("*.parquet"):
            if path.stem in query:
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, input_dir: Path | str, query: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(input_dir, query)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: Sequence[dict], expected: Sequence[dict]) -> None:
    """Assert that the rows are equal in any order, allowing rounding error only for doubles."""
    for got, wanted in zip(_sort_rows(actual), _sort_rows(expected)):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _column_types(pa_table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition(", tz=")[0]) for field in pa_table.schema
    ]


def _sort_rows(rows: Iterable[dict]) -> list[tuple]:
    def non_float_key(row: tuple) -> list:
        return [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]

    def sort_key(row: tuple) -> tuple:
        return non_float_key(row), [value for value in row if isinstance(value, float)]

    return sorted((tuple(row.values()) for row in rows), key=sort_key)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted

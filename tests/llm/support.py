"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows, records, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BLANK_TEXTS = [None, "", " \t\r\n\x0b\x0c"]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count size score toxic key row spans outcome repeater joined_id pack shard slot bucket piece "
    "n_tokens group weight rank vector place host path rule features probability item_id leaks "
    "pooled total Shingle _range _salt"
).split()


def random_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    """Generate random words by sampling word ids and mapping each digit to a letter."""
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return [
        "".join("bakedtimor"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    ]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    columns = ("doc_id", "text", "lang", "source")
    doc_rows = [
        dict(zip(columns, row), n_chars=row[1] and len(row[1]) or None) for row in rows
    ]
    return table(spark, DOCUMENTS_SCHEMA, doc_rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        *(F.lit("extra").alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"]), "*"
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = records(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def assert_matches_duckdb(result: DataFrame, data_dir: str, query: str) -> None:
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = connection.sql(query).to_arrow_table()
    assert result.columns == expected.column_names
    assert_same_rows(records(result), expected.to_pylist())

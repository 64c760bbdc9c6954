"""Detect benchmark contamination in a corpus using approximate text matching.

Benchmark items are indexed in blocks of bounded size, and a passage may start at any offset.
Each block is broadcast and matched in a single scan of the documents, without a shuffle. The
search itself (q-gram counting in diagonal bands and banded alignment) is in ``qgram_filter``.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import to_list_array
from tickloom.llm.execution import store, apply_text_udf, utf8
from tickloom.llm.qgram_filter import EditBudget, PassageIndex

BLOCK_BYTES = 2_000_000

_LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, edits: int, char_start: bigint, char_end: bigint>>"
)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    budget: EditBudget = EditBudget(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return a row per ``doc_id`` and ``item_id`` where the document contains an item's passage.

    ``benchmark`` has ``item_id`` and ``text`` columns. Case, punctuation and whitespace are
    ignored, and ``budget`` defines a passage and its allowed edit distance. ``edits`` is the edit
    distance of the best match. Each document is searched in full, and all matches fall between
    character offsets ``char_start`` (zero-based) and ``char_end`` (exclusive).

    Null and empty texts never match, nor do items shorter than the budget's ``min_length``.
    IDs are passed through, even if null. Document rows are processed independently, so duplicate
    rows produce duplicate results. Items are deduplicated, but different texts with the same ID
    count as separate items. No other columns are read. The result is empty if either input is.
    """
    block_matches = (
        documents.select("doc_id", leaks.alias("leaks")).select(
            "doc_id", F.inline_outer("leaks")
        )
        for leaks in _iter_leak_columns(benchmark, budget, block_bytes)
    )
    # With a non-outer generator, Spark would infer a non-empty filter and run the search twice.
    return reduce(DataFrame.union, block_matches).filter(F.col("edits").isNotNull())


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    budget: EditBudget = EditBudget(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows with no ``find_leaks`` match, with all columns unchanged."""
    for block_index, leaks in enumerate(
        _iter_leak_columns(benchmark, budget, block_bytes)
    ):
        # Checkpoint the remaining rows so that a task never loads several blocks at once.
        documents = (store(documents) if block_index else documents).filter(
            F.size(leaks) == 0
        )
    return documents


def _iter_leak_columns(
    benchmark: DataFrame, budget: EditBudget, block_bytes: int
) -> Iterator[Column]:
    """Yield one column per benchmark block, listing the block's items found in ``text``."""
    spark = benchmark.sparkSession

    def build_leak_column(block: list[tuple[int | None, bytes]]) -> Column:
        item_ids = pa.array([item_id for item_id, _ in block], pa.int64())
        index = PassageIndex([text for _, text in block], budget)
        broadcast_index = spark.sparkContext.broadcast((index, item_ids))
        return apply_text_udf(
            spark,
            lambda texts: _match_benchmark_items(texts, *broadcast_index.value),
            _LEAKS_SCHEMA,
        )

    items = benchmark.select(F.col("item_id").cast("bigint"), utf8().alias("text"))
    block, size_bytes = [], 0
    for item_id, text in items.distinct().toLocalIterator(prefetchPartitions=True):
        if block and size_bytes + len(text) > block_bytes:
            yield build_leak_column(block)
            block, size_bytes = [], 0
        block.append((item_id, bytes(text)))
        size_bytes += len(text) + 8
    yield build_leak_column(block)


def _match_benchmark_items(
    texts: list[bytes], index: PassageIndex, item_ids: pa.Array
) -> pa.ListArray:
    """Return the list of matching benchmark items for each text."""
    text_indices, item_indices, *match_fields = index.search(texts)
    columns = [item_ids.take(item_indices), *match_fields]
    leaks = pa.StructArray.from_arrays(
        columns, ["item_id", "edits", "char_start", "char_end"]
    )
    return to_list_array(leaks, np.bincount(text_indices, minlength=len(texts)))

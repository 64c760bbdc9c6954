"""Corpus operator helpers for running NumPy on executors, checkpointing and joining on IDs."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tickloom.llm.arrays import slice_by_weight
from tickloom.session import materialize, session_setting, ship_package

Columns = Sequence[np.ndarray | pa.Array]

CHUNK_BYTES = 1 << 19
BROADCAST_IDS = 2_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def store(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and clean up the upstream shuffle files."""
    with session_setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        # Spark reads this setting when a DataFrame is created, not when it is executed.
        with_cleanup = rows.select("*")
    # Each text batch is copied several times in off-heap memory, which Spark cannot spill.
    with session_setting(rows.sparkSession, _ARROW_BATCH_BYTES_CONF, "4m"):
        return materialize(with_cleanup)


def utf8(name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with empty bytes."""
    return F.coalesce(F.col(name).cast("binary"), F.lit(b""))


def map_batches(
    rows: DataFrame, work: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``work`` to each non-empty Arrow batch, emitting a batch per yielded column group."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for columns in work(batch):
                yield pa.record_batch(list(columns), names=arrow_schema.names).cast(
                    arrow_schema
                )

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    rows: DataFrame, work: Callable[..., Columns], schema: str, *extra_columns: str
) -> DataFrame:
    """Apply ``work(texts, *extra_columns)`` to each chunk of texts and return its output columns.

    ``texts`` is a list of UTF-8 byte strings, and extra columns are passed as Arrow arrays. Texts
    are never split. To bound task memory, a chunk holds at most ``CHUNK_BYTES`` or one larger text.
    """
    return map_batches(
        rows.select(utf8().alias("text"), *extra_columns),
        lambda batch: (
            work(*chunk) for chunk in _iter_chunks(CHUNK_BYTES, *batch.columns)
        ),
        schema,
    )


def apply_text_udf(
    spark: SparkSession,
    work: Callable[..., np.ndarray | pa.Array],
    return_type: str,
    *extra_columns: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``work`` as an Arrow UDF returning one value per text, chunked as in ``map_texts``."""
    ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(work(*chunk)).cast(arrow_type)
            for chunk in _iter_chunks(chunk_bytes, *columns)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, return_type)(utf8(), *extra_columns)


def _iter_chunks(
    max_bytes: int, texts: pa.Array, *extra_columns: pa.Array
) -> Iterator[tuple]:
    for row_slice in slice_by_weight(
        pc.binary_length(texts).to_numpy() + 64, max_bytes
    ):
        yield texts[row_slice].to_pylist(), *(
            column[row_slice] for column in extra_columns
        )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. Null IDs are all kept."""
    with_id = documents.where(F.col("doc_id").isNotNull())
    if with_id.groupBy("doc_id").count().where(F.col("count") > 1).isEmpty():
        return documents
    sort_key = F.struct("text", F.md5(F.to_json(F.struct("*"))))
    deduplicated = with_id.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), sort_key).alias("row")
    )
    return deduplicated.select("row.*").union(documents.where(F.col("doc_id").isNull()))


def join_on_id(documents: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join documents to a narrow, checkpointed lookup table on ``doc_id``.

    The table is counted and, if it has at most ``BROADCAST_IDS`` rows, broadcast to avoid
    shuffling the texts. Larger tables use a sort-merge join. Column order is preserved.
    """
    join_key = unique_column_name(documents, "joined_id")
    lookup = lookup.withColumnRenamed("doc_id", join_key)
    lookup = lookup.hint("broadcast" if lookup.count() <= BROADCAST_IDS else "merge")
    return documents.join(lookup, F.col("doc_id") == F.col(join_key), how).drop(
        join_key
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name

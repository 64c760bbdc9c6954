"""Read a directory of input tables, each a Parquet file or directory named ``<table>.parquet``.

Store and ingest job directories use the same layout, so jobs can be chained.
"""

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import utc_date
from tickloom.sources.files import is_file
from tickloom.sources.schemas import (
    BATCH_COLUMN,
    DAY_COLUMN,
    INPUT_SCHEMAS,
    SPAN_COLUMN,
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table within ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    span: tuple[datetime, datetime] | None = None,
) -> DataFrame:
    """Read an input table. If it is partitioned by day, prune partitions outside ``span``."""
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))
    if span and DAY_COLUMN in df.columns:
        df = df.filter(
            F.col(DAY_COLUMN).between(*(utc_date(F.lit(bound)) for bound in span))
        )
    return df.drop(DAY_COLUMN, SPAN_COLUMN, BATCH_COLUMN)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, name)
    if is_file(spark, path):
        # The file source only accepts directories and globs, so match a single file with a glob.
        path = re.sub(r"parquet$", "{parquet}", path)
    return reader.parquet(path)


def read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw frames, repartitioning if needed to parse them in parallel."""
    frames_df = read_table(spark, data_dir, "feed_frames")
    return _repartition_for_parallelism(frames_df, "frame_id", like=frames_df)


def stream_frames(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the raw frames, repartitioning if needed to parse them in parallel."""
    frames_df = stream_table(spark, data_dir, "feed_frames", files_per_batch)
    return _repartition_for_parallelism(
        frames_df, "frame_id", like=read_table(spark, data_dir, "feed_frames")
    )


def stream_records(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the topic log, repartitioning if needed to decode it in parallel."""
    log_df = stream_table(spark, data_dir, "topic_log", files_per_batch)
    return _repartition_for_parallelism(
        log_df, "record_offset", like=read_table(spark, data_dir, "topic_log")
    )


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exchange listings, repartitioning if needed to explode their entries in parallel."""
    listings_df = read_table(spark, data_dir, "exchange_listings")
    return _repartition_for_parallelism(listings_df, "listing_id", like=listings_df)


def _repartition_for_parallelism(
    df: DataFrame, key_column: str, like: DataFrame
) -> DataFrame:
    """Repartition ``df`` by a high-cardinality key if ``like`` has at most one partition per core.

    Intended for rows that cost more to process than to shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    # Spark divides even a single row group into one split per core, but only one split has rows.
    return (
        df.repartition(num_cores, key_column)
        if like.rdd.getNumPartitions() <= num_cores
        else df
    )

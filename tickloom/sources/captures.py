"""Read raw socket captures: text files with one frame per line and no embedded IDs or labels.

Files are partitioned into ``connection=<vendor>,<channel>,<shard>`` directories, with each value
percent-encoded. Files must appear atomically and must not be modified afterwards.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.operators.lookup import join_lookup
from tickloom.session import materialize

FOLDER_COLUMN = "connection"

_LABELS = ("vendor", "channel", "shard")
_SCHEMA = f"value string, {FOLDER_COLUMN} string"
_FILE_KEY = [FOLDER_COLUMN, "file_name"]


def connection_folder_column() -> Column:
    """Build the ``FOLDER_COLUMN`` partition value from the vendor, channel and shard columns."""
    return F.concat_ws(",", *map(F.url_encode, _LABELS)).alias(FOLDER_COLUMN)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all capture files as input for ``lines_to_frames``."""
    return _with_file_metadata(spark.read.schema(_SCHEMA).text(str(path)))


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines as capture files arrive. Pass each micro-batch to ``lines_to_frames``."""
    reader = spark.readStream.schema(_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(reader.text(str(path)))


def lines_to_frames(lines_df: DataFrame) -> DataFrame:
    """Convert non-empty lines to raw frames. The input must be a direct scan of whole files.

    ``line_id`` combines the connection, file name and line number, so it is independent of
    batching and file splits. ``frame_id`` is a hash of the file key plus the line number, and
    ``recv_ts`` is the file's modification time. Lines are numbered without shuffling them: each
    split is numbered locally, then offset by the line counts of the preceding splits.
    """
    indexed_df = materialize(
        lines_df.withColumn("scanned", F.monotonically_increasing_id())
    )
    split_key = [*_FILE_KEY, "file_block_start"]
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy(*_FILE_KEY).orderBy("file_block_start")
    )
    offsets_df = indexed_df.groupBy(*split_key).agg(
        (running_count - F.max("scanned")).alias("shift")
    )
    line_number = F.col("scanned") + F.col("shift")
    label_values = F.split(FOLDER_COLUMN, ",")
    return (
        join_lookup(indexed_df, materialize(offsets_df), split_key)
        .filter(F.col("value") != "")
        .select(
            (F.shiftrightunsigned(F.xxhash64(*_FILE_KEY), 2) + line_number).alias(
                "frame_id"
            ),
            *(
                F.url_decode(label_values[i]).alias(label)
                for i, label in enumerate(_LABELS)
            ),
            F.col("file_modification_time").alias("recv_ts"),
            F.lit(None).cast("decimal(18,6)").alias("wait_seconds"),
            F.col("value").alias("frame"),
            F.concat_ws("/", *_FILE_KEY, line_number).alias("line_id"),
        )
    )


def _with_file_metadata(lines_df: DataFrame) -> DataFrame:
    fields = ("file_name", "file_block_start", "file_modification_time")
    return lines_df.select(
        "*", *(F.col(f"_metadata.{name}").alias(name) for name in fields)
    )

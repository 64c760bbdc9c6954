"""Kafka source and sink for the topic log. Requires ``spark-sql-kafka-0-10`` on the cluster."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Producer defaults: small compressed batches, acknowledged by all in-sync replicas.
PRODUCER_OPTIONS = {
    "kafka.linger.ms": "10",
    "kafka.batch.size": "65536",
    "kafka.compression.type": "lz4",
    "kafka.acks": "all",
    "kafka.max.in.flight.requests.per.connection": "5",
    "kafka.retries": "10",
}


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the topic log schema."""
    return kafka_df.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("record_ts"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("record_value"),
    )


def to_kafka(records_df: DataFrame) -> DataFrame:
    """Convert topic records to the Kafka sink schema. Kafka assigns partitions and offsets."""
    return records_df.select(
        "topic",
        F.col("record_key").cast("binary").alias("key"),
        F.col("record_value").cast("binary").alias("value"),
    )


def stream_topic(
    spark: SparkSession, brokers: str, topic: str, *, from_beginning: bool = True
) -> DataFrame:
    """Stream a topic in the topic log schema, starting from the earliest or latest offsets."""
    return from_kafka(
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest" if from_beginning else "latest")
        .load()
    )


@dataclass(frozen=True)
class KafkaSink:
    """Publishes record batches with at-least-once delivery; downstream loaders deduplicate them."""

    brokers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch to Kafka, routing each record by its ``topic`` column."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            **PRODUCER_OPTIONS,
            **self.options,
        }
        to_kafka(df).write.format("kafka").options(**options).save()

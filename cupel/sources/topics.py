"""Message topics backed by Kafka or by a folder of Parquet files.

Both expose ``partition_id``, ``message_offset``, ``sent_at`` and the binary payload in ``value``,
so a job can run on either.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from cupel.sources import folders, schemas
from cupel.sources.file_streams import stream_folder
from cupel.sources.tables import to_struct_type


class Topic(Protocol):
    """Interface for publishing and subscribing to a message topic."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream records, starting from the earliest available."""

    def publish(self, records: DataFrame) -> None:
        """Publish records to the topic."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, for archives, replays and deployments without a broker."""

    path: str
    files_per_batch: int | None = None

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return stream_folder(
            spark,
            self.path,
            schemas.TOPIC_RECORDS,
            files_per_batch=self.files_per_batch,
        )

    def publish(self, records: DataFrame) -> None:
        """Append only records with a new (partition, offset) key, so reruns are idempotent."""
        spark = records.sparkSession
        join_keys = ["partition_id", "message_offset"]
        new_df = records.to(to_struct_type(schemas.TOPIC_RECORDS))
        if folders.list_names(spark, self.path):
            existing_df = spark.read.schema(schemas.TOPIC_RECORDS).parquet(self.path)
            new_df = new_df.join(existing_df.select(join_keys), join_keys, "anti")
        new_df.write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's ``spark-sql-kafka-0-10`` package must be on the classpath."""

    servers: str
    name: str
    records_per_batch: int = 100_000_000

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return from_kafka_columns(
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .option("subscribe", self.name)
            .option("startingOffsets", "earliest")
            .option("maxOffsetsPerTrigger", self.records_per_batch)
            .load()
        )

    def publish(self, records: DataFrame) -> None:
        """Publish values without a key, so a high-volume producer doesn't create a hot partition.

        Delivery is at-least-once: a retried task may send duplicates.
        """
        (
            records.select("value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .option("topic", self.name)
            .save()
        )


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the topic record schema."""
    utc_timestamp_expr = "timestampadd(MICROSECOND, unix_micros(`timestamp`), TIMESTAMP_NTZ '1970-01-01')"
    return kafka_df.selectExpr(
        "CAST(`partition` AS bigint) AS partition_id",
        "`offset` AS message_offset",
        f"{utc_timestamp_expr} AS sent_at",
        "value",
    )

"""Message topics backed by Kafka, a folder, or a stored table.

Each is streamed from its earliest record, with the columns of ``schemas.RECORD``.
"""

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
)

from crowdtone.schemas import RECORD
from crowdtone.sources.replay import Replay
from crowdtone.storage import files
from crowdtone.storage.tables import AppendTable

MAX_BATCH_RECORDS = 100_000


class Source(Protocol):
    """A readable topic."""

    def stream(self, max_records: int = MAX_BATCH_RECORDS) -> DataFrame:
        """Stream the records, at most ``max_records`` per micro-batch."""


class Topic(Source, Protocol):
    """A readable and writable topic."""

    def publish(self, messages_df: DataFrame, batch_id: str) -> None:
        """Append one keyless record per ``value``. ``batch_id`` identifies a write across retries."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector.

    Delivery is at-least-once: a retried write can produce duplicate messages.
    """

    spark: SparkSession
    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def stream(self, max_records: int = MAX_BATCH_RECORDS) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            subscribe=self.name,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=max_records,
        )
        return (
            reader.options(**self._connection())
            .load()
            .select(
                col("partition").cast("string").alias("record_partition"),
                col("offset").alias("record_offset"),
                "value",
                "timestamp",
            )
        )

    def publish(self, messages_df: DataFrame, batch_id: str) -> None:
        writer = (
            messages_df.select("value").write.format("kafka").option("topic", self.name)
        )
        writer.options(**self._connection()).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Each write adds one partition, atomically and exactly once."""

    spark: SparkSession
    path: str
    records_per_file: int = 10_000

    def stream(self, max_records: int = MAX_BATCH_RECORDS) -> DataFrame:
        if max_records < self.records_per_file:
            raise ValueError(
                f"a batch takes whole files, of up to {self.records_per_file} records"
            )
        files.make_folder(self.spark, self.path)
        reader = self.spark.readStream.schema(RECORD).options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=max_records // self.records_per_file,
        )
        return reader.options(**files.ANY_FILE_AGE).parquet(self.path)

    def publish(self, messages_df: DataFrame, batch_id: str) -> None:
        records_df = messages_df.select(
            lit(batch_id).alias("record_partition"),
            monotonically_increasing_id().alias("record_offset"),
            "value",
            current_timestamp().alias("timestamp"),
        )
        table = AppendTable(self.spark, self.path)
        table.append(records_df, batch_id, maxRecordsPerFile=self.records_per_file)

    def read(self) -> DataFrame:
        """Read all records published so far."""
        return AppendTable(self.spark, self.path).read(RECORD)


@dataclass(frozen=True)
class StoredTopic:
    """A single-partition topic stored as a table and replayed through ``folder`` in offset order."""

    records: DataFrame
    folder: str
    batches: int = 1

    def stream(self, max_records: int = MAX_BATCH_RECORDS) -> DataFrame:
        replay = Replay(
            self.records, "record_offset", self.folder, max_records, self.batches
        )
        return (
            replay.stream()
            .withColumn("record_partition", lit("0"))
            .select(RECORD.names)
        )

"""Start streaming queries that pass each micro-batch to a handler via ``foreachBatch``."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crowdtone.operators.partitioning import persisted
from crowdtone.session import is_local, unless_set
from crowdtone.storage import files

log = logging.getLogger(__name__)

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_START_LOCK = Lock()


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger interval for a streaming job.

    If ``every`` is set, e.g. to "30 seconds", the job runs until stopped. Otherwise it processes
    the available input and terminates.
    """

    folder: str
    every: str | None = None

    def pinned(
        self, spark: SparkSession, name: str, default_factory: Callable[[], str]
    ) -> str:
        """Return a string that is generated at the job's first start and reused on every restart."""
        return files.read_or_write_text(spark, f"{self.folder}/{name}", default_factory)

    def pinned_table(self, name: str, df: DataFrame) -> str:
        """Return the path to a snapshot of ``df`` taken at the job's first start."""
        path = f"{self.folder}/{name}"
        if not files.exists(df.sparkSession, path):
            with files.appearing_whole(df.sparkSession, path) as staging_path:
                df.write.parquet(staging_path)
        return path

    def identity(self, spark: SparkSession) -> str:
        """Return this checkpoint's unique ID, needed because batch IDs always start from 0."""
        return self.pinned(spark, "identity", lambda: uuid4().hex)

    def claim(self, spark: SparkSession, totals_path: str) -> None:
        """Bind running totals to this checkpoint, since a different one would double-count input."""
        checkpoint_id = self.identity(spark)
        if (
            files.read_or_write_text(
                spark, f"{totals_path}/_progress", lambda: checkpoint_id
            )
            != checkpoint_id
        ):
            raise ValueError(
                f"{totals_path} was counted with other progress than {self.folder}"
            )


@dataclass(frozen=True)
class Batch:
    """A micro-batch. Its ``name`` is stable across replays and unique across jobs."""

    rows: DataFrame
    size: int
    number: int
    name: str


BatchHandler = Callable[[Batch], None]


def start(
    stream_df: DataFrame,
    config: Progress,
    handler: BatchHandler,
    output_mode: str = "append",
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Apply ``prepare`` to each micro-batch, cache it and pass it to ``handler`` if non-empty.

    Job-level ``settings`` apply only where the session has not already set them.
    """
    spark = stream_df.sparkSession
    checkpoint_id = config.identity(spark)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(prepare(batch_df)) as prepared_df:
            # The count also commits the batch's state when a replay has nothing left to write.
            if row_count := prepared_df.count():
                handler(
                    Batch(
                        prepared_df,
                        row_count,
                        batch_id,
                        f"{checkpoint_id}-{batch_id:09d}",
                    )
                )
        log.info("%s: batch %d had %d rows", config.folder, batch_id, row_count)

    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _START_LOCK, unless_set(spark, {**_state_defaults(spark), **(settings or {})}):
        return writer.start(checkpointLocation=config.folder)


def await_any_and_stop_others(queries: Sequence[StreamingQuery]) -> None:
    """Wait for any query to terminate, raise if it failed, and stop the others."""
    try:
        while not any(query.awaitTermination(1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()


def state_partitions(spark: SparkSession) -> int:
    """Return a new job's state partition count. Spark's default of 200 would overload one machine."""
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def _state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return default settings for on-disk RocksDB state stores with a shared memory limit."""
    return {
        f"{_STATE_STORE}.providerClass": _ROCKSDB,
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
        # Otherwise each state store preallocates several megabytes of disk, even if nearly empty.
        f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
        _SHUFFLE_PARTITIONS: str(state_partitions(spark)),
    }

"""Utilities for limiting the disk and memory usage of corpus jobs."""

import gc

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crowdtone.session import unless_set
from crowdtone.storage.workspace import materialize

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_VECTORED_READS_KEY = "parquet.hadoop.vectored.io.enabled"
_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stage(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files immediately."""
    with unless_set(df.sparkSession, _STAGING_CONF):
        return materialize(df, folder)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 512 KB for the rest of the session, unless a size is already set.

    Python workers need many times the batch size in memory to process its texts. The JVM also
    buffers their output off-heap, and that can be several times the batch size too.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, "512k")


def use_sequential_reads(spark: SparkSession) -> None:
    """Disable Parquet vectored I/O for the rest of the session, unless explicitly configured.

    A vectored read of a mounted file uses one thread per column. Each thread retains an off-heap
    buffer as large as the largest column chunk it has ever read.
    """
    if spark.conf.get(_VECTORED_READS_KEY, None) is None:
        spark.conf.set(_VECTORED_READS_KEY, "false")


def release_memory() -> None:
    """Release this Python process's unused memory to the OS, as it shares the host with a JVM."""
    gc.collect()
    for backend in pa.supported_memory_backends():
        getattr(pa, f"{backend}_memory_pool")().release_unused()


def use_system_allocator() -> None:
    """Switch Arrow in this worker to the system allocator used by NumPy and the tokenizers.

    Arrow's default allocator retains several times the memory that a batch needs.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    release_memory()


class BroadcastTable:
    """An Arrow table of bounded size, broadcast to the Python workers in compressed form."""

    def __init__(self, spark: SparkSession, table: pa.Table):
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        columns = [column.combine_chunks() for column in table.columns]
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write_batch(pa.record_batch(columns, table.schema))
        self._broadcast = spark.sparkContext.broadcast(sink.getvalue().to_pybytes())
        self._table = None

    def __getitem__(self, column: str) -> pa.Array:
        if self._table is None:
            use_system_allocator()
            self._table = pa.ipc.open_stream(self._broadcast.value).read_next_batch()
        return self._table[column]

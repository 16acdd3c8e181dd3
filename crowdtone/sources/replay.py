"""Replay stored rows as an ordered stream with bounded micro-batch sizes."""

import math
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from crowdtone.storage import files

_MIN_FILE_ROWS = 10_000
_MAX_FILE_ROWS = 1_000_000
# Range partition boundaries are sampled, so leave headroom when sizing files.
_TARGET_FILL_RATIO = 0.8
_PARALLEL_FILE_CALLS = 32


class Replay:
    """Splits a table into ordered files and streams a fixed number of them per micro-batch.

    The split takes one range shuffle and runs once per ``folder``, so a stopped replay can resume.
    Large batches span several files to preserve parallelism. No batch exceeds ``max_batch_rows``
    rows, and there are approximately ``batches`` of them if that limit allows.
    """

    def __init__(
        self,
        df: DataFrame,
        order_col: str,
        folder: str,
        max_batch_rows: int | None = None,
        batches: int = 1,
    ):
        if batches < 1 or (max_batch_rows is not None and max_batch_rows < 1):
            raise ValueError("batches and max_batch_rows must be positive")
        self._spark = df.sparkSession
        self._schema = df.schema
        self._folder = folder
        if not files.exists(self._spark, folder):
            with files.appearing_whole(self._spark, folder) as staging_path:
                _write_ordered_files(
                    df, order_col, staging_path, max_batch_rows, batches
                )
        self._files_per_batch = int(
            files.read_text(self._spark, f"{folder}/files-per-batch")
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of all rows."""
        return self._release(1)

    def in_parts(self, num_parts: int) -> Iterator[DataFrame]:
        """Yield the stream ``num_parts`` times, releasing more rows until all are available.

        Draining each stream before requesting the next simulates a job stopping and restarting.
        """
        for remaining_parts in range(num_parts, 0, -1):
            yield self._release(1 / remaining_parts)

    def _release(self, fraction: float) -> DataFrame:
        spark = self._spark
        held_path = f"{self._folder}/held"
        released_path = f"{self._folder}/released"
        pending_files = sorted(files.list_names(spark, held_path), key=_file_sort_key)
        num_files = (
            math.ceil(fraction * len(pending_files) / self._files_per_batch)
            * self._files_per_batch
        )
        if num_files >= len(pending_files) and not files.exists(spark, released_path):
            files.move(spark, held_path, released_path)
        else:
            files.make_folder(spark, released_path)
            for name in pending_files[:num_files]:
                files.move(spark, f"{held_path}/{name}", f"{released_path}/{name}")
        options = {"maxFilesPerTrigger": self._files_per_batch, **files.ANY_FILE_AGE}
        return (
            spark.readStream.schema(self._schema)
            .options(**options)
            .parquet(released_path)
        )


def _write_ordered_files(
    df: DataFrame, order_col: str, folder: str, max_batch_rows: int | None, batches: int
) -> None:
    spark = df.sparkSession
    total_rows = max(df.count(), 1)
    if max_batch_rows:
        batches = max(
            batches, math.ceil(total_rows / (_TARGET_FILL_RATIO * max_batch_rows))
        )
    rows_per_batch = total_rows / batches
    files_per_batch = max(
        min(
            spark.sparkContext.defaultParallelism,
            math.ceil(rows_per_batch / _MIN_FILE_ROWS),
        ),
        math.ceil(rows_per_batch / _MAX_FILE_ROWS),
    )
    # Use the input partition ID as a tiebreaker to spread a skewed value over several ranges.
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(batches * files_per_batch, order_col, "_origin")
        .sortWithinPartitions(order_col)
        .drop("_origin")
    )
    max_records_per_file = max_batch_rows // files_per_batch if max_batch_rows else 0
    sorted_df.write.option("maxRecordsPerFile", max_records_per_file).parquet(
        f"{folder}/held"
    )
    _set_sequential_mtimes(spark, f"{folder}/held")
    files.write_text(spark, f"{folder}/files-per-batch", str(files_per_batch))


def _set_sequential_mtimes(spark: SparkSession, folder: str) -> None:
    """Set modification times one second apart, since file streams read the oldest files first."""

    def set_mtime(name: str, epoch_seconds: int) -> None:
        files.set_modification_time(spark, f"{folder}/{name}", epoch_seconds * 1000)

    names = sorted(files.list_names(spark, folder), key=_file_sort_key)
    with ThreadPoolExecutor(_PARALLEL_FILE_CALLS) as pool:
        list(pool.map(set_mtime, names, range(1, len(names) + 1)))


def _file_sort_key(name: str) -> tuple[int, ...]:
    """Parse the task and file numbers from a name like ``part-00012-<job>-c003.snappy.parquet``."""
    return tuple(map(int, re.match(r"part-(\d+)-.*[-.]c(\d+)\.", name).groups()))

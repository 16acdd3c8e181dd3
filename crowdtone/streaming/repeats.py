"""Streaming deduplication that pre-aggregates to handle skewed keys."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    min_by,
    struct,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from crowdtone.streaming.runner import BatchHandler, Progress, start


def start_deduplicated(
    stream_df: DataFrame,
    order_col: str,
    config: Progress,
    handler: BatchHandler,
    key_col: str = "id",
    known_keys_df: DataFrame | None = None,
    remember_hours: int | None = None,
    partition: str | None = None,
) -> StreamingQuery:
    """Like ``start``, but emit each non-null key once, using its row with the lowest ``order_col``.

    ``dropDuplicates`` would keep an arbitrary row within a batch and shuffle every duplicate of a
    hot key to one task. Instead, the state holds a running row count per key. A key is new if all
    of its rows are in the current batch, and a batch aggregation then selects the first one. The
    work per batch doesn't grow with the number of previously seen keys.

    By default, keys never expire and no row is dropped as late. Keys in the stored table
    ``known_keys_df`` are treated as seen from the job's first start. If ``remember_hours`` is set
    instead, ``order_col`` must be the arrival time, and a key may be emitted again after being
    inactive for that long.

    If ``partition`` is set, ``order_col`` only orders rows within a partition, and ``timestamp``
    orders them across partitions.
    """
    if known_keys_df is not None and remember_hours:
        raise ValueError("known keys have no arrival time by which to forget them")
    keyed_df = stream_df.filter(isnotnull(key_col))
    if remember_hours:
        # Two arrivals within the TTL share a sliding window, and each arrival falls in two windows.
        window_duration = f"{2 * remember_hours} hours"
        slide_duration = f"{remember_hours} hours"
        grouped = keyed_df.withWatermark(order_col, slide_duration).groupBy(
            key_col, window(order_col, window_duration, slide_duration)
        )
    elif known_keys_df is not None:
        grouped = (
            keyed_df.select(key_col)
            .union(_as_initial_batch_stream(known_keys_df.select(key_col), config))
            .groupBy(key_col)
        )
    else:
        grouped = keyed_df.groupBy(key_col)
    running_counts_df = grouped.agg(count("*").alias("_so_far")).select(
        key_col, "_so_far"
    )
    counts_per_row = 2 if remember_hours else 1

    def select_first_occurrences(df: DataFrame) -> DataFrame:
        count_exprs = F.sum("_so_far").alias("_so_far"), F.sum("_rows").alias("_rows")
        first_row = min_by(struct(*stream_df.columns), order_col).alias("first")
        df = df.withColumn("_rows", isnotnull(order_col).cast("int"))
        if partition:
            df = df.groupBy(key_col, partition).agg(first_row, *count_exprs)
            sort_key = when(isnotnull("first"), struct("first.timestamp", partition))
            first_row = min_by("first", sort_key).alias("first")
        is_new = zeroifnull("_so_far") <= counts_per_row * col("_rows")
        return (
            df.groupBy(key_col)
            .agg(first_row, *count_exprs)
            .filter(is_new)
            .select("first.*")
        )

    combined_df = keyed_df.unionByName(running_counts_df, allowMissingColumns=True)
    return start(
        combined_df,
        config,
        handler,
        output_mode="update",
        prepare=select_first_occurrences,
    )


def _as_initial_batch_stream(df: DataFrame, config: Progress) -> DataFrame:
    """Stream a snapshot of ``df``, taken at the job's first start, as a single batch."""
    reader = df.sparkSession.readStream.schema(df.schema)
    return reader.parquet(config.pinned_table("known", df))


def deduplicate_within_arrow_batches(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without state or a shuffle.

    Streaming ``dropDuplicates`` doesn't pre-aggregate, so running this first prevents skew from
    heavily duplicated rows.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_table = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct_table.to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)

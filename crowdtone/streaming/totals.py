"""Tables of running totals, updated incrementally by each micro-batch."""

from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, try_divide, unix_micros

from crowdtone.functions.times import DAY, MICROS_PER_SECOND, time_bucket
from crowdtone.operators.joins import build_key_filter
from crowdtone.storage.tables import KeyedTable
from crowdtone.storage.workspace import staged

_TIME_RANGES = 8


def add_to_totals(
    table: KeyedTable,
    increments_df: DataFrame,
    batch_name: str,
    time_col: str | None = None,
) -> None:
    """Idempotently add a batch's sums to the stored totals, upserting only the affected keys.

    Any key can be updated at any time, so late data is never dropped. If ``time_col`` is set,
    stored row groups far from the batch's timestamps are skipped.
    """
    if table.has(batch_name):
        return
    if not table.exists():
        table.upsert(increments_df, batch_name)
        return
    with staged(increments_df) as increments_df:
        existing_df = table.read(
            increments_df.schema, build_key_filter(increments_df, table.keys)
        )
        if time_col:
            existing_df = existing_df.filter(
                build_time_range_filter(increments_df, time_col, time_col)
            )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in increments_df.columns
            if name not in table.keys
        ]
        table.upsert(
            existing_df.unionByName(increments_df).groupBy(*table.keys).agg(*sum_exprs),
            batch_name,
        )


def build_time_range_filter(
    batch_df: DataFrame, start_col: str, end_col: str, margin_seconds: int = 0
) -> Column:
    """Build a filter that keeps all rows whose interval is within the margin of one in ``batch_df``.

    The predicate compares against a few literals so it can be pushed down for data skipping. It
    uses multiple ranges because otherwise one backfilled comment would force a scan of every week
    since its timestamp.
    """
    grouped_by_day = batch_df.groupBy(time_bucket(start_col, DAY))
    daily_bounds = grouped_by_day.agg(
        unix_micros(F.min(start_col)), unix_micros(F.max(end_col))
    ).collect()
    intervals = sorted((start, end) for _, start, end in daily_bounds)
    gaps = {i: intervals[i][0] - intervals[i - 1][1] for i in range(1, len(intervals))}
    split_indices = nlargest(_TIME_RANGES - 1, gaps, key=gaps.get)
    margin_micros = margin_seconds * MICROS_PER_SECOND
    predicate = lit(False)
    for low, high in pairwise(sorted({0, *split_indices, len(intervals)})):
        range_start = timestamp_micros(lit(intervals[low][0] - margin_micros))
        range_end = timestamp_micros(
            lit(max(end for _, end in intervals[low:high]) + margin_micros)
        )
        predicate |= (col(end_col) >= range_start) & (col(start_col) <= range_end)
    return predicate


def with_mean_score(totals_df: DataFrame) -> DataFrame:
    """Replace ``score_sum`` with ``mean_score`` (``score_sum / scored``), null if nothing is scored."""
    return totals_df.withColumn("mean_score", try_divide("score_sum", "scored")).drop(
        "score_sum"
    )

"""Sentiment change point detection using binary segmentation."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    inline,
    pandas_udf,
    sort_array,
    struct,
)

from crowdtone.reports import PER_VIDEO
from crowdtone.reports.sentiment import daily_totals


def sentiment_change_points(
    comments: DataFrame, by: Sequence[str] = PER_VIDEO, min_gain: float = 2.0
) -> DataFrame:
    """Return one row per period, with its first and last day, scored count and mean score.

    Periods are repeatedly split at the day boundary that most reduces the squared error of their
    scores, while the reduction exceeds ``min_gain``. Spark first aggregates the comments to daily
    totals, so the array searched for a video scales with its days rather than its comments.
    """

    def assign_periods(counts: pd.Series, sums: pd.Series) -> pd.Series:
        return pd.Series(
            [_segment_periods(*totals, min_gain) for totals in zip(counts, sums)]
        )

    days = sort_array(collect_list(struct("day", "scored", "score_sum")))
    daily_series = daily_totals(comments, by).groupBy(*by).agg(days.alias("days"))
    periods = pandas_udf(assign_periods, "array<long>")("days.scored", "days.score_sum")
    return (
        daily_series.withColumn("period", periods)
        .select(*by, inline(arrays_zip("days", "period")))
        .groupBy(*by, "period")
        .agg(
            F.min("days.day").alias("first_day"),
            F.max("days.day").alias("last_day"),
            F.sum("days.scored").alias("scored"),
            (F.sum("days.score_sum") / F.sum("days.scored")).alias("mean_score"),
        )
        .drop("period")
    )


def _segment_periods(
    counts: np.ndarray, sums: np.ndarray, min_gain: float
) -> np.ndarray:
    """Return the period index of each day."""
    is_change_point = np.zeros(len(counts), dtype=np.int64)
    pending_segments = [(0, len(counts))]
    while pending_segments:
        start, end = pending_segments.pop()
        if end - start < 2:
            continue
        cum_count = counts[start:end].cumsum(dtype=float)
        cum_sum = sums[start:end].cumsum()
        n_left = cum_count[:-1]
        n_right = cum_count[-1] - cum_count[:-1]
        mean_diff = cum_sum[:-1] / n_left - (cum_sum[-1] - cum_sum[:-1]) / n_right
        # Round to six decimals so floating-point summation order does not decide tied splits.
        gains = np.round(mean_diff**2 * n_left * n_right / cum_count[-1], 6)
        if gains.max() > min_gain:
            split = start + gains.argmax() + 1
            is_change_point[split] = 1
            pending_segments += [(start, split), (split, end)]
    return is_change_point.cumsum()

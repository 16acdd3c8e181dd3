"""Pairwise correlations between emotion scores.

A missing score excludes a comment from that emotion's pairs only (pairwise deletion), which MLlib's
correlation matrix does not support. Instead, each task computes partial moments per emotion pair
with a few matrix products, and Spark merges them (Chan, Golub and LeVeque, 1979).
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide, when

from crowdtone.schemas import DOUBLE, EMOTIONS, LONG, STRING, struct

_EMOTION_NAMES = sorted(EMOTIONS)
_PER_SIDE_STATS = ("mean", "squares", "low", "high")
_PARTIAL_MOMENTS_SCHEMA = struct(
    emotion_a=STRING,
    emotion_b=STRING,
    comments=LONG,
    products=DOUBLE,
    **{f"{name}_{side}": DOUBLE for name in _PER_SIDE_STATS for side in "ab"},
)


def emotion_correlations(comments: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each emotion pair; null if either score is constant."""
    partials = comments.select(*_EMOTION_NAMES).mapInPandas(
        _compute_partition_moments, _PARTIAL_MOMENTS_SCHEMA
    )
    # An input with no partitions runs no tasks, so add empty moments to give every pair a row.
    empty_partials = comments.sparkSession.range(1, numPartitions=1).mapInPandas(
        lambda _: _compute_partition_moments(iter(())), _PARTIAL_MOMENTS_SCHEMA
    )
    pair_window = Window.partitionBy("emotion_a", "emotion_b")
    weight = col("comments")

    def mean_offset(side: str) -> Column:
        mean = col(f"mean_{side}")
        return mean - try_divide(
            F.sum(weight * mean).over(pair_window), F.sum(weight).over(pair_window)
        )

    def pool_moment(moment_col: str, one: str, other: str) -> Column:
        return F.sum(
            col(moment_col) + weight * col(f"offset_{one}") * col(f"offset_{other}")
        )

    both_vary = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    denominator = sqrt(
        pool_moment("squares_a", "a", "a") * pool_moment("squares_b", "b", "b")
    )
    correlation = try_divide(pool_moment("products", "a", "b"), denominator)
    return (
        partials.unionByName(empty_partials)
        .withColumns({"offset_a": mean_offset("a"), "offset_b": mean_offset("b")})
        .groupBy("emotion_a", "emotion_b")
        .agg(
            F.sum(weight).alias("comments"),
            when(both_vary, correlation).alias("correlation"),
        )
    )


class _Moments(NamedTuple):
    """Pairwise statistics: cell (a, b) describes emotion a over comments scored for both a and b."""

    comments: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _compute_moments(scores: np.ndarray) -> _Moments:
    present = ~np.isnan(scores)
    mask = present.astype(float)
    column_means = np.nansum(scores, axis=0) / np.maximum(mask.sum(axis=0), 1)
    centred = np.where(present, scores - column_means, 0.0)
    counts, sums = mask.T @ mask, centred.T @ mask
    mean_offsets = sums / np.maximum(counts, 1)

    def compute_extrema(reducer: np.ufunc, initial: float) -> np.ndarray:
        is_complete = present.all(axis=1)
        incomplete_rows = scores[~is_complete]
        incomplete_extrema = [
            reducer.reduce(incomplete_rows[has_score], initial=initial)
            for has_score in present[~is_complete].T
        ]
        return reducer(
            incomplete_extrema, reducer.reduce(scores[is_complete], initial=initial)
        ).T

    return _Moments(
        comments=counts,
        mean=column_means[:, None] + mean_offsets,
        squares=(centred**2).T @ mask - sums * mean_offsets,
        products=centred.T @ centred - sums * mean_offsets.T,
        low=compute_extrema(np.fmin, np.inf),
        high=compute_extrema(np.fmax, -np.inf),
    )


def _merge_moments(one: _Moments, other: _Moments) -> _Moments:
    counts = one.comments + other.comments
    delta = other.mean - one.mean
    weight = other.comments / np.maximum(counts, 1)
    return _Moments(
        comments=counts,
        mean=one.mean + delta * weight,
        squares=one.squares + other.squares + delta * delta * one.comments * weight,
        products=one.products
        + other.products
        + delta * delta.T * one.comments * weight,
        low=np.fmin(one.low, other.low),
        high=np.fmax(one.high, other.high),
    )


def _compute_partition_moments(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    batch_moments = (_compute_moments(batch.to_numpy(dtype=float)) for batch in batches)
    moments = reduce(
        _merge_moments,
        batch_moments,
        _compute_moments(np.empty((0, len(_EMOTION_NAMES)))),
    )
    a, b = np.triu_indices(len(_EMOTION_NAMES), 1)
    columns = {
        "emotion_a": np.take(_EMOTION_NAMES, a),
        "emotion_b": np.take(_EMOTION_NAMES, b),
        "comments": moments.comments[a, b].astype(np.int64),
        "products": moments.products[a, b],
    }
    for name in _PER_SIDE_STATS:
        matrix = getattr(moments, name)
        columns |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
    yield pd.DataFrame(columns)

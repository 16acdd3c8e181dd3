"""Audience sentiment reports, overall and over time.

Each report takes one row per comment with the comment table's schema, and groups by ``by``.
Window functions run only on pre-aggregated rows, so large videos do not cause partition skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    unix_date,
    when,
)

from crowdtone.functions.sentiment import is_negative, is_positive
from crowdtone.functions.times import utc_day
from crowdtone.operators.comments import filter_with_timestamp, scored
from crowdtone.operators.ranking import share_within
from crowdtone.reports import PER_VIDEO


def _sentiment_mean_columns() -> list[Column]:
    return [
        avg("sentiment_score").alias("mean_score"),
        avg("sentiment_magnitude").alias("mean_magnitude"),
    ]


def sentiment_summary(comments: DataFrame, by: Sequence[str] = PER_VIDEO) -> DataFrame:
    """Return the count, share and means per label; unscored comments have a null label."""
    label_stats = comments.groupBy(*by, "sentiment_label").agg(
        count("*").alias("comments"), *_sentiment_mean_columns()
    )
    share = share_within("comments", by).alias("share")
    return label_stats.select(
        *by, "sentiment_label", "comments", share, "mean_score", "mean_magnitude"
    )


def sentiment_over_time(
    comments: DataFrame, by: Sequence[str] = PER_VIDEO, period: Column | None = None
) -> DataFrame:
    """Aggregate volume and sentiment by UTC publication ``day`` or a named ``period`` column."""
    if period is None:
        period = utc_day("published_at").alias("day")
    return comments.groupBy(*by, period).agg(
        count("*").alias("comments"),
        count("sentiment_score").alias("scored"),
        count_if(is_positive()).alias("positive"),
        count_if(is_negative()).alias("negative"),
        *_sentiment_mean_columns(),
    )


def like_weighted_sentiment(
    comments: DataFrame, by: Sequence[str] = PER_VIDEO
) -> DataFrame:
    """Return the unweighted mean score and the mean weighted by like count plus one."""
    weight = greatest(col("like_count").cast("long"), lit(0)) + 1
    return (
        scored(comments)
        .groupBy(*by)
        .agg(
            count("*").alias("scored"),
            F.sum(weight).alias("total_weight"),
            avg("sentiment_score").alias("mean_score"),
            (F.sum(weight * col("sentiment_score")) / F.sum(weight)).alias(
                "weighted_score"
            ),
        )
    )


def daily_totals(comments: DataFrame, by: Sequence[str] = PER_VIDEO) -> DataFrame:
    """Return the scored count, negative count and score sum for each day with scored comments."""
    return (
        filter_with_timestamp(scored(comments))
        .groupBy(*by, utc_day("published_at").alias("day"))
        .agg(
            count("*").alias("scored"),
            count_if(is_negative()).alias("negative"),
            F.sum("sentiment_score").alias("score_sum"),
        )
    )


def rolling_sentiment(
    comments: DataFrame, by: Sequence[str] = PER_VIDEO, days: int = 7
) -> DataFrame:
    """Compute rolling and cumulative mean comment scores for each day with a non-empty window."""
    exploded_totals = daily_totals(comments, by).withColumn(
        "age", explode(lit(list(range(days))))
    )
    rolling_totals = exploded_totals.groupBy(
        *by, date_add("day", "age").alias("day")
    ).agg(
        F.sum("scored").alias("scored"),
        F.sum("score_sum").alias("score_sum"),
        F.sum(when(col("age") == 0, col("scored"))).alias("own_scored"),
        F.sum(when(col("age") == 0, col("score_sum"))).alias("own_sum"),
    )
    cumulative_window = Window.partitionBy(*by).orderBy("day")
    scored_to_date = F.sum("own_scored").over(cumulative_window)
    return rolling_totals.select(
        *by,
        "day",
        col("scored").alias(f"scored_{days}d"),
        (col("score_sum") / col("scored")).alias(f"mean_score_{days}d"),
        scored_to_date.alias("scored_to_date"),
        (F.sum("own_sum").over(cumulative_window) / scored_to_date).alias(
            "mean_score_to_date"
        ),
    )


def sentiment_spikes(
    comments: DataFrame,
    by: Sequence[str] = PER_VIDEO,
    days: int = 7,
    factor: float = 2,
    min_negative: int = 3,
    min_prior: int = 5,
) -> DataFrame:
    """Flag days whose negative share is at least ``factor`` times that of the preceding ``days``.

    ``min_negative`` and ``min_prior`` prevent small samples from being flagged as spikes.
    """
    prior_window = (
        Window.partitionBy(*by).orderBy(unix_date("day")).rangeBetween(-days, -1)
    )
    totals = daily_totals(comments, by).select(
        *by,
        "day",
        "scored",
        "negative",
        coalesce(F.sum("scored").over(prior_window), lit(0)).alias("prior_scored"),
        coalesce(F.sum("negative").over(prior_window), lit(0)).alias("prior_negative"),
    )
    # Cross-multiply as decimals so the comparison is exact and cannot overflow.
    current_scaled = col("negative").cast("decimal(19)") * col("prior_scored")
    baseline_scaled = col("prior_negative").cast("decimal(19)") * col("scored")
    meets_min_counts = (col("negative") >= min_negative) & (
        col("prior_scored") >= min_prior
    )
    return totals.withColumn(
        "spike", meets_min_counts & (current_scaled >= baseline_scaled * factor)
    )


def score_magnitude_grid(
    comments: DataFrame,
    by: Sequence[str] = PER_VIDEO,
    score_step: float = 0.25,
    magnitude_step: float = 0.5,
) -> DataFrame:
    """Count comments in a 2D histogram of score and magnitude.

    For scores near 0, magnitude distinguishes mixed sentiment from weak sentiment.
    """

    def floor_to_bin(column: str, step: float) -> Column:
        scaled = col(column) / step
        # Doubles >= 2**53 have no fractional part, and ``floor`` saturates at the maximum long.
        return when(scaled < 2.0**53, floor(scaled) * step).otherwise(col(column))

    score_from = least(
        floor_to_bin("sentiment_score", score_step), lit(1.0 - score_step)
    )
    magnitude_from = floor_to_bin("sentiment_magnitude", magnitude_step)
    return (
        scored(comments)
        .groupBy(
            *by, score_from.alias("score_from"), magnitude_from.alias("magnitude_from")
        )
        .agg(count("*").alias("comments"))
    )


def score_quantiles(
    comments: DataFrame,
    by: Sequence[str] = PER_VIDEO,
    percents: Sequence[int] = (10, 50, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Compute approximate quantiles of score, magnitude and likes, with rank error 1/accuracy."""
    measures = ("sentiment_score", "sentiment_magnitude", "like_count")
    values = scored(comments).select(
        *by, *(col(name).cast("double") for name in measures)
    )
    quantiles = percentile_approx(
        "value", [percent / 100 for percent in percents], accuracy
    )
    return (
        values.unpivot(list(by), list(measures), "measure", "value")
        .filter(isnotnull("value"))
        .groupBy(*by, "measure")
        .agg(
            count("*").alias("observations"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ),
        )
    )

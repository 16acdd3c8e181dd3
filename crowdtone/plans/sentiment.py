"""Reports on sentiment scores from the language service."""

from pyspark.sql import DataFrame, SparkSession

from crowdtone.operators.comments import filter_with_timestamp
from crowdtone.reports import change_points, events, sentiment
from crowdtone.sources.dataset import Dataset


def sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share, mean score and mean magnitude per video and sentiment label."""
    return sentiment.sentiment_summary(Dataset(spark, data_dir).with_sentiment())


def sentiment_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily comment volume and mean sentiment per video."""
    return sentiment.sentiment_over_time(
        filter_with_timestamp(Dataset(spark, data_dir).with_sentiment())
    )


def sentiment_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sentiment in the two days before and after each timeline event."""
    data = Dataset(spark, data_dir)
    return events.sentiment_shift(data.with_sentiment(), data.table("timeline_marks"))


def like_weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's mean score, both unweighted and weighted by one plus the like count."""
    return sentiment.like_weighted_sentiment(Dataset(spark, data_dir).with_sentiment())


def rolling_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seven-day rolling and cumulative sentiment per video."""
    return sentiment.rolling_sentiment(Dataset(spark, data_dir).with_sentiment())


def sentiment_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a video's negative share is twice that of the previous week."""
    return sentiment.sentiment_spikes(Dataset(spark, data_dir).with_sentiment())


def score_magnitude_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map of score against magnitude for each video."""
    return sentiment.score_magnitude_grid(Dataset(spark, data_dir).with_sentiment())


def sentiment_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each video's history into periods at sentiment change points."""
    return change_points.sentiment_change_points(
        Dataset(spark, data_dir).with_sentiment()
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of score, magnitude and likes per video."""
    return sentiment.score_quantiles(Dataset(spark, data_dir).with_sentiment())

"""Reports on the emotion model's predictions."""

from pyspark.sql import DataFrame, SparkSession

from crowdtone.reports import correlations, emotions, events
from crowdtone.sources.dataset import Dataset


def emotion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each emotion's mean score per video, and how often it is the top emotion."""
    return emotions.emotion_summary(Dataset(spark, data_dir).with_emotions())


def emotion_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each emotion's scores by day across all videos."""
    return emotions.emotion_over_time(Dataset(spark, data_dir).with_emotions())


def emotion_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each emotion in the two days before and after each dated event."""
    dataset = Dataset(spark, data_dir)
    return events.emotion_shift(
        dataset.with_emotions(), dataset.table("timeline_marks")
    )


def sentiment_emotion_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate sentiment labels and top emotions across all videos."""
    return emotions.sentiment_emotion_crosstab(Dataset(spark, data_dir).enriched())


def emotion_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between emotions across comments."""
    return correlations.emotion_correlations(Dataset(spark, data_dir).with_emotions())

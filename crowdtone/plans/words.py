"""Token frequency and keyword reports on comment text."""

from pyspark.sql import DataFrame, SparkSession

from crowdtone.reports import words
from crowdtone.sources.dataset import Dataset


def top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent tokens per video."""
    return words.top_tokens(Dataset(spark, data_dir).comments())


def label_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most characteristic keywords per sentiment label."""
    return words.label_keywords(Dataset(spark, data_dir).with_sentiment())


def video_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 keywords that best distinguish each video's comments from other videos'."""
    return words.video_keywords(Dataset(spark, data_dir).comments())


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tokens that make up about 0.2% or more of all tokens, with approximate counts."""
    return words.frequent_tokens(Dataset(spark, data_dir).comments())

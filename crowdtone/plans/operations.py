"""Operational health reports for comment collection and scoring."""

from pyspark.sql import DataFrame, SparkSession

from crowdtone.operators.messages import parse_comments
from crowdtone.reports import operations
from crowdtone.scoring.lexicon import LexiconBackend
from crowdtone.sources.dataset import Dataset


def watch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify videos that were requested but never polled, or polled but never requested."""
    data = Dataset(spark, data_dir)
    return operations.watch_coverage(
        data.table("watch_urls"), data.table("thread_pages")
    )


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of topic records that are corrupt or missing an id, timestamp or text."""
    return operations.topic_health(
        parse_comments(Dataset(spark, data_dir).table("topic_records"))
    )


def service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the language service's call count, failures and most common error per day."""
    return operations.service_health(Dataset(spark, data_dir).table("text_analyses"))


def comment_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comments edited after their first delivery, with the change in sentiment."""
    data = Dataset(spark, data_dir)
    backend = LexiconBackend(data.table("lexicon"))
    return operations.comment_revisions(data.table("video_comments"), backend)


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag from publication to ingestion, to distinguish live traffic from backfill."""
    return operations.ingest_lag(Dataset(spark, data_dir).comments())


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report model scoring coverage per video, with the reasons for missing scores."""
    data = Dataset(spark, data_dir)
    return operations.model_coverage(data.with_emotions(), data.table("text_analyses"))


def backend_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the free lexicon backend's labels with those of the paid language service."""
    data = Dataset(spark, data_dir)
    backend = LexiconBackend(data.table("lexicon"))
    return operations.backend_agreement(data.with_sentiment(), backend)

"""Reports on authors and replies, and queries for example comments."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from crowdtone.operators.comments import keep_first_deliveries, parse_timestamps
from crowdtone.reports import audience, examples
from crowdtone.scoring.lexicon import LexiconBackend
from crowdtone.sources.dataset import Dataset


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's activity and typical sentiment."""
    return audience.author_profiles(Dataset(spark, data_dir).with_sentiment())


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per video and week, with subtotals for each and a grand total."""
    return audience.distinct_authors(Dataset(spark, data_dir).comments())


def reply_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reply with the lexicon and flag sentiment opposite to its parent comment's."""
    dataset = Dataset(spark, data_dir)
    backend = LexiconBackend(dataset.table("lexicon"))
    return audience.reply_sentiment(dataset.table("thread_pages"), backend)


def latest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's 30 latest comments in chronological order."""
    return examples.latest_comments(Dataset(spark, data_dir).comments())


def top_liked_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most-liked comments for each video and sentiment label."""
    return examples.top_liked_comments(Dataset(spark, data_dir).with_sentiment())


def sample_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a representative, weighted sample of up to 50 scored comments per video."""
    return examples.sample_comments(Dataset(spark, data_dir).with_sentiment())


def search_comments(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = ("audio", "editing", "music"),
    filters: Mapping[str, object] = MappingProxyType({"type": "comment"}),
    since: datetime | None = datetime(2024, 1, 10, tzinfo=UTC),
    until: datetime | None = datetime(2024, 2, 20, tzinfo=UTC),
) -> DataFrame:
    """Search comments by terms, field values and time; defaults to audio and editing feedback."""
    deliveries = Dataset(spark, data_dir).table("video_comments")
    matches = examples.search_comments(
        parse_timestamps(deliveries), terms, filters, since, until
    )
    return keep_first_deliveries(matches, deliveries).select(
        "id",
        "video_id",
        "published_at",
        "author",
        "text",
        "like_count",
        "matched_terms",
    )

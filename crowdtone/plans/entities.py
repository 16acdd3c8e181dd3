"""Reports on the entities extracted by the language service."""

from pyspark.sql import DataFrame, SparkSession

from crowdtone.operators.enriched import mentions
from crowdtone.reports import entities, events, network
from crowdtone.sources.dataset import Dataset


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most discussed entities for each video."""
    return entities.top_entities(Dataset(spark, data_dir).mentions())


def entity_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sentiment by video and entity type, such as person or product."""
    return entities.entity_type_summary(Dataset(spark, data_dir).mentions())


def entity_sentiment_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly mention volume and sentiment for each entity."""
    return entities.entity_sentiment_over_time(Dataset(spark, data_dir).mentions())


def entity_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sentiment towards each entity in the two days before and after each dated event."""
    dataset = Dataset(spark, data_dir)
    return events.entity_shift(dataset.mentions(), dataset.table("timeline_marks"))


def trending_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty entities with the largest increase in mentions each week."""
    return entities.trending_entities(Dataset(spark, data_dir).mentions())


def polarizing_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entities whose mentions are split between positive and negative sentiment."""
    return entities.polarizing_entities(Dataset(spark, data_dir).mentions())


def entity_comment_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mentions whose sentiment is opposite to that of their comment."""
    return entities.entity_comment_disagreement(Dataset(spark, data_dir).mentions())


def entity_emotion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top emotions of the comments that mention each entity."""
    return entities.entity_emotion_profile(
        mentions(Dataset(spark, data_dir).enriched())
    )


def entity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring entity pairs with their association strength and sentiment."""
    return network.entity_pairs(Dataset(spark, data_dir).with_sentiment())


def entity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's PageRank in the co-mention graph."""
    return network.entity_pagerank(Dataset(spark, data_dir).with_sentiment())


def entity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently co-mentioned entities into topics."""
    return network.entity_groups(Dataset(spark, data_dir).with_sentiment())

"""Reports on entity mentions and entity-level sentiment.

Each report takes mentions: rows with the entity table's schema that contain an entity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    least,
    lit,
    stddev_pop,
    try_divide,
    unix_date,
    when,
)

from crowdtone.functions.sentiment import (
    has_opposite_polarity,
    is_negative,
    is_positive,
)
from crowdtone.functions.times import utc_week
from crowdtone.operators.comments import filter_with_timestamp
from crowdtone.operators.ranking import share_within, top_per_group
from crowdtone.reports import PER_VIDEO
from crowdtone.schemas import ENTITY_KEY


def _distinct_comment_count() -> Column:
    """Count distinct comments, so repeated mentions in one comment count once."""
    return count_distinct("id").alias("comments")


def _group_by_entity_week(mentions: DataFrame) -> GroupedData:
    return filter_with_timestamp(mentions).groupBy(
        *ENTITY_KEY, utc_week("published_at").alias("week")
    )


def top_entities(
    mentions: DataFrame, by: Sequence[str] = PER_VIDEO, k: int = 10
) -> DataFrame:
    """Return each group's top ``k`` entities by comment count, with mean salience and sentiment."""
    totals = mentions.groupBy(*by, *ENTITY_KEY).agg(
        _distinct_comment_count(),
        count("*").alias("mentions"),
        avg("entity_salience").alias("mean_salience"),
        avg("entity_sentiment_score").alias("mean_score"),
    )
    return top_per_group(totals, by, [desc("comments"), *ENTITY_KEY], k)


def entity_type_summary(
    mentions: DataFrame, by: Sequence[str] = PER_VIDEO
) -> DataFrame:
    """Return the distribution of mentions across sentiment labels for each entity type."""
    totals = mentions.groupBy(*by, "entity_type", "entity_sentiment_label").agg(
        count("*").alias("mentions"), _distinct_comment_count()
    )
    return totals.withColumn("share", share_within("mentions", [*by, "entity_type"]))


def entity_sentiment_over_time(mentions: DataFrame) -> DataFrame:
    """Return each entity's weekly comment count, mean score and salience-weighted mean score."""
    score = col("entity_sentiment_score")
    salience = col("entity_salience")
    weighted_mean = try_divide(
        F.sum(salience * score), F.sum(when(score.isNotNull(), salience))
    )
    return _group_by_entity_week(mentions).agg(
        _distinct_comment_count(),
        avg(score).alias("mean_score"),
        weighted_mean.alias("weighted_score"),
    )


def trending_entities(mentions: DataFrame, k: int = 20) -> DataFrame:
    """Return each week's top ``k`` entities by week-over-week increase in comment count."""
    previous_week = (
        Window.partitionBy(*ENTITY_KEY).orderBy(unix_date("week")).rangeBetween(-7, -7)
    )
    trending = (
        _group_by_entity_week(mentions)
        .agg(_distinct_comment_count())
        .withColumn(
            "previous_comments", coalesce(F.sum("comments").over(previous_week), lit(0))
        )
        .withColumn("rise", col("comments") - col("previous_comments"))
        .filter(col("rise") > 0)
    )
    return top_per_group(trending, ["week"], [desc("rise"), *ENTITY_KEY], k)


def polarizing_entities(mentions: DataFrame) -> DataFrame:
    """Return entities with both positive and negative mentions; a 50/50 split has polarization 1."""
    positive_count = count_if(is_positive("entity_sentiment_label"))
    negative_count = count_if(is_negative("entity_sentiment_label"))
    return (
        mentions.filter(isnotnull("entity_sentiment_score"))
        .groupBy(*ENTITY_KEY)
        .agg(
            count("*").alias("mentions"),
            positive_count.alias("positive"),
            negative_count.alias("negative"),
            (2 * least(positive_count, negative_count) / count("*")).alias(
                "polarization"
            ),
            stddev_pop("entity_sentiment_score").alias("score_stddev"),
        )
        .filter(col("polarization") > 0)
    )


def entity_comment_disagreement(mentions: DataFrame) -> DataFrame:
    """Return mentions whose sentiment polarity is opposite to that of their comment."""
    return mentions.filter(
        has_opposite_polarity("sentiment_label", "entity_sentiment_label")
    ).select(
        "id",
        "entity_position",
        "video_id",
        *ENTITY_KEY,
        "sentiment_score",
        "entity_sentiment_score",
    )


def entity_emotion_profile(mentions: DataFrame) -> DataFrame:
    """Return the distribution of top emotions among the comments that mention each entity."""
    return (
        mentions.filter(isnotnull("most_relevant_emotion"))
        .groupBy(*ENTITY_KEY, col("most_relevant_emotion").alias("emotion"))
        .agg(_distinct_comment_count())
        .withColumn("share", share_within("comments", ENTITY_KEY))
    )

"""Audience emotion reports. Each expects one row per comment with 28 emotion scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if

from crowdtone.functions.times import utc_day
from crowdtone.operators.comments import filter_with_timestamp
from crowdtone.operators.ranking import share_within
from crowdtone.reports import PER_VIDEO
from crowdtone.schemas import EMOTIONS


def _emotion_totals(comments: DataFrame, by: Sequence[str]) -> DataFrame:
    scores = comments.unpivot(
        [*by, "most_relevant_emotion"], list(EMOTIONS), "emotion", "score"
    )
    return scores.groupBy(*by, "emotion").agg(
        count("score").alias("scored"),
        avg("score").alias("mean_score"),
        count_if(col("emotion") == col("most_relevant_emotion")).alias("top_comments"),
    )


def emotion_summary(comments: DataFrame, by: Sequence[str] = PER_VIDEO) -> DataFrame:
    """Return the mean score of each of the 28 emotions and how often it is the top emotion."""
    return _emotion_totals(comments, by).withColumn(
        "top_share", share_within("top_comments", by)
    )


def emotion_over_time(comments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate emotion scores by UTC publication day, omitting emotions with no score that day."""
    dated_comments = filter_with_timestamp(comments).withColumn(
        "day", utc_day("published_at")
    )
    return _emotion_totals(dated_comments, [*by, "day"]).filter(col("scored") > 0)


def sentiment_emotion_crosstab(
    comments: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the distribution of top emotions within each sentiment label, including nulls."""
    return (
        comments.groupBy(*by, "sentiment_label", "most_relevant_emotion")
        .agg(count("*").alias("comments"))
        .withColumn("share", share_within("comments", [*by, "sentiment_label"]))
    )

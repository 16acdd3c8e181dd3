"""Before-and-after comparisons around timeline events.

A mark (``mark_id, name, marked_at, video_id``) applies to one video, or to all videos if its
``video_id`` is null. Each report compares the ``span_hours`` before a mark with a window of the
same length starting at the mark.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from crowdtone.functions.emotions import emotion_names
from crowdtone.functions.times import HOUR, add_seconds, time_bucket
from crowdtone.operators.joins import SkewAwareLookup
from crowdtone.schemas import EMOTIONS, ENTITY_KEY

SPAN_HOURS = 48


def sentiment_shift(
    comments: DataFrame, marks: DataFrame, span_hours: int = SPAN_HOURS
) -> DataFrame:
    """Compare the mean score before and after each mark, including marks with no comments."""
    matched = _range_join_marks(
        comments.withColumnRenamed("sentiment_score", "score"), marks, span_hours
    )
    comparison = _compare_before_after(matched, [], "scored")
    shifts = marks.select("mark_id", "name").join(comparison, "mark_id", "left")
    return shifts.fillna(0, ["scored_before", "scored_after"])


def entity_shift(
    mentions: DataFrame, marks: DataFrame, span_hours: int = SPAN_HOURS
) -> DataFrame:
    """Compare mean scores for each entity with a scored mention before or after a mark."""
    scored_mentions = mentions.withColumnRenamed(
        "entity_sentiment_score", "score"
    ).dropna(subset="score")
    return _compare_before_after(
        _range_join_marks(scored_mentions, marks, span_hours), ENTITY_KEY, "mentions"
    )


def emotion_shift(
    comments: DataFrame, marks: DataFrame, span_hours: int = SPAN_HOURS
) -> DataFrame:
    """Compare all 28 emotion means before and after each mark, including marks with no comments."""
    matched = _range_join_marks(comments, marks, span_hours)
    scores = matched.unpivot(["mark_id", "after"], list(EMOTIONS), "emotion", "score")
    return (
        marks.select("mark_id", explode(emotion_names()).alias("emotion"))
        .join(
            _compare_before_after(scores, ["emotion"], "scored"),
            ["mark_id", "emotion"],
            "left",
        )
        .fillna(0, ["scored_before", "scored_after"])
    )


def _range_join_marks(df: DataFrame, marks: DataFrame, span_hours: int) -> DataFrame:
    """Join each row to every applicable mark in range, adding ``mark_id`` and an ``after`` flag.

    The range join is rewritten as an equi-join on scope and time bucket. Each row has one bucket
    and two scopes (its own video and all videos); each mark has one scope and spans three buckets.
    """
    span_seconds = span_hours * HOUR
    mark_bucket = time_bucket("marked_at", span_seconds)
    # Wrap the key in a struct for a null-safe join, since a null video_id means all videos.
    scope = struct("video_id").alias("_scope")
    buckets = explode(sequence(mark_bucket - 1, mark_bucket + 1)).alias("_slot")
    bucketed_marks = marks.select("mark_id", "marked_at", scope, buckets)
    published_at = col("published_at")
    scopes = array_distinct(array("video_id", lit(None)))
    bucketed_rows = df.withColumn("_video", explode(scopes)).withColumns(
        {
            "_scope": struct(col("_video").alias("video_id")),
            "_slot": time_bucket(published_at, span_seconds),
        }
    )
    return (
        SkewAwareLookup(bucketed_marks)
        .join(bucketed_rows, bucketed_marks, ["_scope", "_slot"], split_by=["id"])
        .filter(published_at >= add_seconds("marked_at", -span_seconds))
        .filter(published_at < add_seconds("marked_at", span_seconds))
        .withColumn("after", published_at >= col("marked_at"))
    )


def _compare_before_after(
    matched: DataFrame, by: Sequence[str], count_prefix: str
) -> DataFrame:
    score_before = when(~col("after"), col("score"))
    score_after = when(col("after"), col("score"))
    return matched.groupBy("mark_id", *by).agg(
        count(score_before).alias(f"{count_prefix}_before"),
        count(score_after).alias(f"{count_prefix}_after"),
        avg(score_before).alias("mean_before"),
        avg(score_after).alias("mean_after"),
        (avg(score_after) - avg(score_before)).alias("shift"),
    )

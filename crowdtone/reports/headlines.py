"""Summary metrics for videos, days and stored tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
)

from crowdtone.functions.times import utc_day
from crowdtone.operators.joins import full_outer_join_all
from crowdtone.reports.audience import total_likes
from crowdtone.reports.sentiment import sentiment_over_time


def video_headlines(comments: DataFrame, entities: DataFrame) -> DataFrame:
    """Return each video's totals, mean score, most frequent top emotion and top entity name."""
    totals = comments.groupBy("video_id").agg(
        count("*").alias("comments"),
        count("sentiment_score").alias("scored"),
        count_distinct("author").alias("authors"),
        total_likes(),
        avg("sentiment_score").alias("mean_score"),
    )
    distinct_mentions = entities.select("video_id", "id", "entity_name").distinct()
    summaries = [
        totals,
        _most_frequent_per_video(comments, "most_relevant_emotion", "top_emotion"),
        _most_frequent_per_video(distinct_mentions, "entity_name", "top_entity"),
    ]
    return full_outer_join_all(summaries, ["video_id"])


def _most_frequent_per_video(
    df: DataFrame, column: str, output_column: str
) -> DataFrame:
    counts = df.filter(isnotnull(column)).groupBy("video_id", column).count()
    most_frequent = min_by(column, struct(-col("count"), column))
    return counts.groupBy("video_id").agg(most_frequent.alias(output_column))


def daily_overview(comments: DataFrame, entities: DataFrame) -> DataFrame:
    """Aggregate sentiment and entity row counts per video and UTC day (null if undated)."""
    day = utc_day("published_at").alias("day")
    sentiment = sentiment_over_time(comments, period=day).drop("mean_magnitude")
    entity_counts = entities.groupBy("video_id", day).agg(
        count("*").alias("entity_rows")
    )
    return full_outer_join_all([sentiment, entity_counts], ["video_id", "day"]).fillna(
        {"entity_rows": 0}
    )


def daily_volume(comments: DataFrame) -> DataFrame:
    """Return comment, video and like counts and last arrival per ``day`` of a compacted table."""
    return comments.groupBy("day").agg(
        count("*").alias("comments"),
        count_distinct("video_id").alias("videos"),
        total_likes(),
        F.max("timestamp").alias("last_arrival"),
    )


def column_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type, table row count and non-null count for each column in ``tables``."""

    def profile_table(table_name: str, table: DataFrame) -> DataFrame:
        counts = table.agg(
            count("*").alias("table_rows"),
            array(*(count(column) for column in table.columns)).alias("filled_rows"),
        )
        names, types = (lit(list(values)) for values in zip(*table.dtypes))
        column_stats = arrays_zip(
            names.alias("column_name"), types.alias("data_type"), "filled_rows"
        )
        profile = counts.select(
            lit(table_name).alias("table_name"), "table_rows", inline(column_stats)
        )
        return profile.select(
            "table_name", "column_name", "data_type", "table_rows", "filled_rows"
        )

    return reduce(
        DataFrame.union, (profile_table(name, table) for name, table in tables.items())
    )

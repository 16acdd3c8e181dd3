"""Reports on comment authors and reply sentiment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from crowdtone.functions.markup import plain_text
from crowdtone.functions.sentiment import has_opposite_polarity
from crowdtone.functions.times import utc_week
from crowdtone.operators.comments import filter_with_timestamp
from crowdtone.operators.threads import (
    THREAD_POSITION_COLUMNS,
    extract_unique_replies,
    flatten_threads,
)
from crowdtone.scoring import Backend
from crowdtone.storage.workspace import materialize, staged


def total_likes() -> Column:
    """Sum like counts as ``likes``, treating nulls as 0."""
    return coalesce(F.sum("like_count"), lit(0)).alias("likes")


def author_profiles(comments: DataFrame) -> DataFrame:
    """Aggregate activity and mean sentiment per author, to identify fans, critics and bots."""
    return (
        comments.filter(isnotnull("author"))
        .groupBy("author")
        .agg(
            count("*").alias("comments"),
            count_distinct("video_id").alias("videos"),
            count("sentiment_score").alias("scored"),
            total_likes(),
            avg("sentiment_score").alias("mean_score"),
            F.min("published_at").alias("first_published"),
            F.max("published_at").alias("last_published"),
        )
    )


def distinct_authors(comments: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct authors per video and week; a null in either column marks a subtotal.

    A single pass builds a HyperLogLog sketch of ``2**precision`` registers per video and week.
    Totals are unions of those sketches, so a returning author is not counted twice.
    """
    # Hash the names first because HLL sketches ignore empty strings.
    author_hash = when(isnotnull("author"), xxhash64("author"))
    return (
        filter_with_timestamp(comments)
        .groupBy("video_id", utc_week("published_at").alias("week"))
        .agg(
            count("*").alias("comments"),
            hll_sketch_agg(author_hash, precision).alias("sketch"),
        )
        .cube("video_id", "week")
        .agg(
            F.sum("comments").alias("comments"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("authors"),
        )
    )


def reply_sentiment(pages: DataFrame, backend: Backend) -> DataFrame:
    """Score each reply and its parent comment, and flag pairs with opposite polarity.

    The parent is scored on its text as of the reply's first fetch, once for all replies that
    share that fetch.
    """

    def score_html(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        texts = df.withColumn("text", plain_text(col("html"))).drop("html")
        return backend.score(texts, keys).select(
            *texts.drop("text").columns,
            col("sentiment_score").alias(f"{prefix}_score"),
            col("sentiment_label").alias(f"{prefix}_label"),
        )

    threads = (
        flatten_threads(pages)
        .select(*THREAD_POSITION_COLUMNS, "html")
        .dropDuplicates(THREAD_POSITION_COLUMNS)
    )
    is_opposed = has_opposite_polarity("reply_label", "thread_label").alias("opposed")
    reply_keys = ["thread_id", "reply_id"]
    with staged(extract_unique_replies(pages)) as replies:
        parent_scores = score_html(
            threads.join(replies, THREAD_POSITION_COLUMNS, "semi"),
            THREAD_POSITION_COLUMNS,
            "thread",
        )
        joined = score_html(replies, reply_keys, "reply").join(
            parent_scores, THREAD_POSITION_COLUMNS
        )
        return materialize(
            joined.select(*reply_keys, "reply_score", "thread_score", is_opposed)
        )

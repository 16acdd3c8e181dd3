"""Operational health and data quality reports for ingestion and scoring."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from crowdtone.functions.sentiment import sentiment_label
from crowdtone.functions.text import is_scorable
from crowdtone.functions.times import DAY, HOUR, seconds_between, utc_day
from crowdtone.operators.answers import has_score, with_call_status
from crowdtone.operators.dedupe import first_per_key
from crowdtone.operators.joins import full_outer_join_all
from crowdtone.operators.threads import extract_video_ids
from crowdtone.reports import PER_VIDEO
from crowdtone.scoring import Backend


def watch_coverage(watch_urls: DataFrame, pages: DataFrame) -> DataFrame:
    """Reconcile requested videos against polled videos and assign each a coverage status.

    URLs with no video id are grouped under a null ``video_id``.
    """
    requested = (
        extract_video_ids(watch_urls)
        .groupBy("video_id")
        .agg(count("*").alias("links"), F.min("added_at").alias("first_requested"))
    )
    polled = pages.groupBy("video_id").agg(
        count_distinct("fetch_id").alias("pages"),
        F.max("fetched_at").alias("last_polled"),
    )
    status = (
        when(isnull("video_id"), "unusable link")
        .when(isnull("pages"), "never polled")
        .when(isnull("links"), "not requested")
        .otherwise("watched")
    )
    videos = full_outer_join_all([requested, polled], ["video_id"]).withColumn(
        "status", status
    )
    return videos.fillna(0, ["links", "pages"])


def topic_health(parsed_records: DataFrame) -> DataFrame:
    """Count total, corrupt and incomplete records per UTC day of the record timestamp.

    An invalid record is counted only under the first check it fails.
    """
    has_id = isnotnull("id")
    has_id_and_time = has_id & isnotnull("published_at")
    return parsed_records.groupBy(utc_day("timestamp").alias("day")).agg(
        count("*").alias("records"),
        count_if("corrupt").alias("corrupt"),
        count_if(~col("corrupt") & ~has_id).alias("without_id"),
        count_if(has_id & ~has_id_and_time).alias("without_time"),
        count_if(has_id_and_time & ~is_scorable("text")).alias("without_text"),
    )


def comment_revisions(deliveries: DataFrame, backend: Backend) -> DataFrame:
    """Compare sentiment between the first and last versions of comments whose text changed.

    Other reports use only a comment's first version; this shows the changes they miss.
    """
    versions = deliveries.filter(isnotnull("id"))
    first_versions = first_per_key(versions, ["id"], "delivery_id").select(
        "id", "video_id", "text"
    )
    last_versions = first_per_key(versions, ["id"], desc("delivery_id"))
    edited = (
        first_versions.join(
            last_versions.select("id", col("text").alias("last_text")).hint("merge"),
            "id",
        )
        .filter(~col("text").eqNullSafe(col("last_text")))
        .select(
            "id",
            "video_id",
            posexplode(array("text", "last_text")).alias("later", "text"),
        )
    )

    def get_version_value(version_index: int, column: str) -> Column:
        return F.max(when(col("later") == version_index, col(column)))

    return (
        backend.score(edited, ["id", "later"])
        .groupBy("id", "video_id")
        .agg(
            get_version_value(0, "sentiment_label").alias("first_label"),
            get_version_value(1, "sentiment_label").alias("last_label"),
            (
                get_version_value(1, "sentiment_score")
                - get_version_value(0, "sentiment_score")
            ).alias("shift"),
        )
    )


def ingest_lag(comments: DataFrame) -> DataFrame:
    """Summarize the lag from publication to ingestion, per arrival day and lag bucket."""
    lag = col("lag")
    lag_bucket = (
        when(lag.isNull(), "unknown")
        .when(lag < 0, "early")
        .when(lag < 60, "minute")
        .when(lag < HOUR, "hour")
        .when(lag < DAY, "day")
        .otherwise("older")
    )
    return (
        comments.withColumn("lag", seconds_between("published_at", "timestamp"))
        .groupBy(utc_day("timestamp").alias("day"), lag_bucket.alias("band"))
        .agg(
            count("*").alias("comments"),
            avg(lag).alias("mean_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def model_coverage(
    comments: DataFrame, analyses: DataFrame, by: Sequence[str] = PER_VIDEO
) -> DataFrame:
    """Count comments, and those with emotion predictions, by service call status and error."""
    return (
        with_call_status(comments, analyses)
        .groupBy(*by, "status", "error")
        .agg(
            count("*").alias("comments"),
            count("most_relevant_emotion").alias("with_emotions"),
        )
    )


def service_health(analyses: DataFrame) -> DataFrame:
    """Return language service call counts, failures (no score) and the top error per UTC day."""
    is_failed = ~coalesce(has_score(), lit(False))
    error = when(is_failed, col("error")).alias("error")
    counts_by_error = analyses.groupBy(utc_day("analyzed_at").alias("day"), error).agg(
        count("*").alias("calls"), count_if(is_failed).alias("failed")
    )
    error_sort_key = when(isnotnull("error"), struct(-col("failed"), "error"))
    return counts_by_error.groupBy("day").agg(
        F.sum("calls").alias("calls"),
        F.sum("failed").alias("failed"),
        min_by("error", error_sort_key).alias("top_error"),
    )


def backend_agreement(comments: DataFrame, lexicon: Backend) -> DataFrame:
    """Cross-tabulate service and lexicon labels, with the mean absolute score difference."""
    service_scores = comments.select(
        "id", "text", col("sentiment_score").alias("service_score")
    )
    abs_diff = F.abs(col("service_score") - col("sentiment_score"))
    return (
        lexicon.score(service_scores, ["id"])
        .groupBy(
            sentiment_label(col("service_score")).alias("service_label"),
            col("sentiment_label").alias("lexicon_label"),
        )
        .agg(count("*").alias("comments"), avg(abs_diff).alias("mean_gap"))
    )

"""Ingestion queries that turn raw pages, records and deliveries into clean comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from crowdtone.operators import comments, messages, threads
from crowdtone.schemas import COMMENT
from crowdtone.sources.dataset import Dataset
from crowdtone.storage.tables import Snapshot
from crowdtone.storage.workspace import unique_folder_path, write_and_read


def extract_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video id from each submitted URL, or null if it has none."""
    urls = Dataset(spark, data_dir).table("watch_urls")
    return threads.extract_video_ids(urls.select("watch_id", "url"))


def validate_threads(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate each fetched thread, quarantining rejected threads with the reason."""
    fetched = threads.flatten_threads(Dataset(spark, data_dir).table("thread_pages"))
    _, rejected = threads.split_incomplete(fetched)
    Snapshot(spark, folder or unique_folder_path(spark, "validation")).replace_with(
        "quarantine", rejected
    )
    return threads.validate_threads(fetched)


def clean_comment_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unescaped HTML and plain text of each fetched comment."""
    pages = Dataset(spark, data_dir).table("thread_pages")
    return threads.clean_texts(threads.flatten_threads(pages))


def parse_comments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse topic records into typed comment fields, saving corrupt payloads for inspection."""
    records = Dataset(spark, data_dir).table("topic_records")
    output = Snapshot(spark, folder or unique_folder_path(spark, "parsed-records"))
    with output.replacing() as version_dir:
        parsed = write_and_read(
            messages.parse_comments(records), f"{version_dir}/records"
        )
        parsed.filter("corrupt").select(records.columns).write.parquet(
            f"{version_dir}/corrupt_records"
        )
    return output.read("records").select(
        "record_offset", "video_id", *COMMENT.names, "corrupt"
    )


def dedupe_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first version of each comment with its delivery count."""
    dataset = Dataset(spark, data_dir)
    delivery_counts = comments.count_deliveries(dataset.table("video_comments"))
    with_counts = dataset.comments().join(delivery_counts.hint("merge"), "id")
    return with_counts.select("delivery_id", "video_id", *COMMENT.names, "deliveries")


def tokenize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's tokens with and without stop words, and its ``scorable`` flag."""
    flagged = comments.flag_scorable(Dataset(spark, data_dir).comments())
    token_cols = (
        array_join(name, " ").alias(name) for name in ("tokens", "filtered_tokens")
    )
    return comments.remove_stop_words(comments.tokenize(flagged)).select(
        "id", "scorable", *token_cols
    )

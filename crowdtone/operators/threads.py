"""Parse watch URLs and flatten comment API pages into comments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from crowdtone.functions import markup, urls
from crowdtone.operators.dedupe import first_per_key
from crowdtone.operators.joins import filter_by_batch_keys

# Key of one fetched copy of a thread. A page ingested twice yields identical rows and keys.
THREAD_POSITION_COLUMNS = ["fetch_id", "position"]

# Required API fields of a thread, in validation order, mapped to their column names.
REQUIRED_FIELDS = {
    "id": "id",
    "authorDisplayName": "author",
    "textDisplay": "html",
    "publishedAt": "published_at",
    "likeCount": "like_count",
}


def extract_video_ids(watch_urls: DataFrame) -> DataFrame:
    """Add the ``video_id`` extracted from each ``url``, or null if it has none."""
    return watch_urls.withColumn("video_id", urls.video_id("url"))


def flatten_threads(pages: DataFrame) -> DataFrame:
    """Flatten pages to one row per thread, recording its first missing required field, if any."""
    top_level = pages.select(
        "fetch_id",
        "video_id",
        col("items.id").alias("id"),
        col("items.snippet.topLevelComment.snippet").alias("snippet"),
    )
    threads = top_level.select(
        "fetch_id",
        "video_id",
        posexplode(arrays_zip("id", "snippet")).alias("position", "item"),
    ).select(*THREAD_POSITION_COLUMNS, "video_id", "item.id", "item.snippet.*")
    missing_field = coalesce(*(when(isnull(field), field) for field in REQUIRED_FIELDS))
    return threads.withColumn("missing_field", missing_field).withColumnsRenamed(
        REQUIRED_FIELDS
    )


def split_incomplete(threads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split threads into complete and rejected, deduplicating the latter by fetch and position."""
    is_complete = isnull("missing_field")
    rejected = threads.filter(~is_complete).dropDuplicates(THREAD_POSITION_COLUMNS)
    return threads.filter(is_complete).drop("missing_field"), rejected


def validate_threads(threads: DataFrame) -> DataFrame:
    """Return each thread's ``accepted`` flag and, if rejected, its ``missing_field``."""
    is_accepted = isnull("missing_field").alias("accepted")
    results = threads.select(
        *THREAD_POSITION_COLUMNS, "video_id", "id", is_accepted, "missing_field"
    )
    return results.distinct()


def clean_texts(threads: DataFrame) -> DataFrame:
    """Return each thread's unescaped HTML (``decoded``) and its plain ``text``."""
    texts = (
        threads.filter(isnotnull("html"))
        .select(*THREAD_POSITION_COLUMNS, "html")
        .distinct()
    )
    decoded = texts.select(
        *THREAD_POSITION_COLUMNS, markup.unescape_html(col("html")).alias("decoded")
    )
    return decoded.withColumn("text", markup.strip_tags(col("decoded")))


def received_order() -> Column:
    """Return a sort key for thread arrival order. Pages list their newest thread first."""
    return struct("fetch_id", (-col("position")).alias("from_end"))


def dedupe_threads(complete_threads: DataFrame) -> DataFrame:
    """Deduplicate threads by id, keeping the first copy received."""
    return first_per_key(complete_threads, ["id"], received_order())


def filter_new_comments(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming rows whose id is not in ``existing``, which may be much larger."""
    return incoming.join(
        filter_by_batch_keys(existing.select("id"), incoming, ["id"]), "id", "left_anti"
    )


def as_comments(threads: DataFrame) -> DataFrame:
    """Select the comment message fields, converting the HTML to plain text."""
    return threads.select(
        "video_id",
        lit("comment").alias("type"),
        "id",
        "published_at",
        "author",
        markup.plain_text(col("html")).alias("text"),
        "like_count",
    )


def extract_unique_replies(pages: DataFrame) -> DataFrame:
    """Return the first copy of each reply, with the fetch id and position of its parent thread."""
    threads = pages.select("fetch_id", posexplode("items").alias("position", "item"))
    replies = threads.select(
        *THREAD_POSITION_COLUMNS,
        col("item.id").alias("thread_id"),
        posexplode("item.replies.comments").alias("reply_position", "reply"),
    ).select(
        *THREAD_POSITION_COLUMNS,
        "reply_position",
        "thread_id",
        col("reply.id").alias("reply_id"),
        col("reply.snippet.textDisplay").alias("html"),
    )
    arrival_order = "fetch_id", desc("position"), desc("reply_position")
    return first_per_key(replies.dropna(), ["thread_id", "reply_id"], *arrival_order)

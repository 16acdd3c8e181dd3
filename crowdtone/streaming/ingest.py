"""Streaming jobs that publish comments to the topic and track ingestion counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    lit,
    sha2,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from crowdtone.jobs.collector import Collector
from crowdtone.operators import messages
from crowdtone.operators.joins import broadcast_if_small
from crowdtone.operators.threads import (
    THREAD_POSITION_COLUMNS,
    as_comments,
    extract_video_ids,
    flatten_threads,
    received_order,
)
from crowdtone.schemas import LONG, STRING, struct
from crowdtone.sources.landed import split_malformed
from crowdtone.sources.topics import Topic
from crowdtone.storage.tables import KeyedTable
from crowdtone.streaming.repeats import (
    start_deduplicated,
    deduplicate_within_arrow_batches,
)
from crowdtone.streaming.runner import Batch, Progress, start

_TOTALS_SCHEMA = struct(
    video_id=STRING, pages=LONG, threads=LONG, rejected=LONG, comments=LONG
)


def start_collector(
    pages: DataFrame,
    collector: Collector,
    config: Progress,
    watch_urls: DataFrame | None = None,
) -> StreamingQuery:
    """Publish the unseen comments in each batch of pages, regardless of their age.

    The collector's seen ids seed the deduplication state on first start, so later batches need not
    read them. Rejected threads and malformed pages share that state under their own key prefixes,
    so each is quarantined only once.

    If ``watch_urls`` is given, only pages for the videos in its ``url`` column are collected.
    """
    valid_pages, malformed = split_malformed(pages)
    if watch_urls is not None:
        videos = extract_video_ids(watch_urls).select("video_id")
        valid_pages = valid_pages.join(broadcast_if_small(videos), "video_id", "semi")
    threads = flatten_threads(valid_pages)
    is_malformed = isnotnull("line")
    is_rejected = isnotnull("missing_field")
    comment_key = concat(lit("comment "), "id")
    dedupe_key = (
        when(is_malformed, concat(lit("line "), sha2("line", 256)))
        .when(is_rejected, concat_ws(" ", lit("rejected"), *THREAD_POSITION_COLUMNS))
        .otherwise(comment_key)
    )

    def process_batch(batch: Batch) -> None:
        collector.malformed_pages.append(
            batch.rows.filter(is_malformed).select("line"), batch.name
        )
        collector.quarantine.append(
            batch.rows.filter(is_rejected)[threads.columns], batch.name
        )
        collector.publish(
            as_comments(batch.rows.filter(~is_malformed & ~is_rejected)), batch.name
        )

    combined = threads.unionByName(malformed, allowMissingColumns=True)
    keyed = combined.withColumns({"key": dedupe_key, "received": received_order()})
    seen_keys = collector.seen_ids().select(comment_key.alias("key"))
    return start_deduplicated(
        keyed, "received", config, process_batch, "key", seen_keys
    )


def start_relay(
    requests: DataFrame, topic: Topic, config: Progress, echo_rows: int = 0
) -> StreamingQuery:
    """Publish each POST request body unchanged, printing ``echo_rows`` rows per batch."""

    def publish_batch(batch: Batch) -> None:
        topic.publish(batch.rows, batch.name)
        if echo_rows:
            batch.rows.select(col("value").cast("string")).show(
                echo_rows, truncate=False
            )

    bodies = messages.drop_envelope(messages.filter_post_requests(requests))
    return start(messages.encode_messages(bodies), config, publish_batch)


class IngestTotals:
    """Running totals of pages, threads, rejected threads and distinct comments per video."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["video_id"])

    def start(self, pages: DataFrame, config: Progress) -> StreamingQuery:
        """Upsert the changed totals after each batch. Pages may arrive in any order."""
        totals = (
            deduplicate_within_arrow_batches(_extract_ingest_events(pages))
            .dropDuplicates()
            .groupBy("video_id")
            .agg(
                count("page").alias("pages"),
                coalesce(F.sum("threads"), lit(0)).alias("threads"),
                count("position").alias("rejected"),
                count("id").alias("comments"),
            )
        )

        def upsert_totals(batch: Batch) -> None:
            self._table.upsert(batch.rows, batch.name)

        config.claim(pages.sparkSession, self._table.path)
        return start(totals, config, upsert_totals, output_mode="update")

    def read(self) -> DataFrame:
        return self._table.read(_TOTALS_SCHEMA)


def _extract_ingest_events(pages: DataFrame) -> DataFrame:
    """Return a row per page, rejected thread and accepted comment; duplicates yield equal rows."""
    is_rejected = isnotnull("missing_field")
    page_events = pages.select(
        "video_id", col("fetch_id").alias("page"), array_size("items").alias("threads")
    )
    thread_events = flatten_threads(pages).select(
        "video_id",
        *(when(is_rejected, col(name)).alias(name) for name in THREAD_POSITION_COLUMNS),
        when(~is_rejected, col("id")).alias("id"),
    )
    return page_events.unionByName(thread_events, allowMissingColumns=True)

"""Ingest pages of comment threads and publish one message per new comment."""

import logging
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, isnull, xxhash64

from crowdtone.operators import threads
from crowdtone.operators.joins import SkewAwareLookup
from crowdtone.operators.messages import encode_messages
from crowdtone.operators.partitioning import persisted
from crowdtone.schemas import COMMENT_MESSAGE, INPUT_TABLES
from crowdtone.sources.landed import read_thread_pages, split_malformed
from crowdtone.sources.topics import FolderTopic, Topic
from crowdtone.storage.tables import AppendTable, Snapshot
from crowdtone.storage.workspace import staged

log = logging.getLogger(__name__)


class Collector:
    """Publishes previously unseen comments and tracks their ids under ``folder``.

    ``external_ids`` holds the ids of comments already processed elsewhere.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: Topic,
        external_ids: DataFrame | None = None,
    ):
        self.quarantine = AppendTable(spark, f"{folder}/quarantine")
        self.malformed_pages = AppendTable(spark, f"{folder}/malformed_pages")
        self._outbox = AppendTable(spark, f"{folder}/outbox")
        self._published = AppendTable(spark, f"{folder}/seen")
        self._topic = topic
        self._seen_before = external_ids

    def seen_ids(self) -> DataFrame:
        ids = self._published.read(INPUT_TABLES["seen_ids"])
        return (
            ids
            if self._seen_before is None
            else ids.union(self._seen_before.select("id"))
        )

    def publish(self, comments: DataFrame, batch_id: str) -> None:
        """Publish comments before marking their ids as seen, so a failure cannot lose any."""
        self._topic.publish(encode_messages(comments), batch_id)
        self._published.append(comments.select("id"), batch_id)

    def run(self, pages: DataFrame, videos: DataFrame) -> None:
        """Publish the first complete record of each new thread for the given ``videos``.

        New comments are written to an outbox first, so the next run can replay any batch that a
        failed run left unpublished.
        """
        for pending_id in sorted(
            set(self._outbox.batches()) - set(self._published.batches())
        ):
            self.publish(self._outbox.read(COMMENT_MESSAGE, pending_id), pending_id)

        valid_pages, malformed_pages = split_malformed(pages)
        self.malformed_pages.append_new(malformed_pages.distinct(), ["line"])
        ids = videos.select("video_id").distinct()
        matched = SkewAwareLookup(ids).join(
            valid_pages, ids, ["video_id"], ["fetch_id"], "semi"
        )
        complete, rejected = threads.split_incomplete(threads.flatten_threads(matched))
        self.quarantine.append_new(rejected, threads.THREAD_POSITION_COLUMNS)

        batch_id = uuid4().hex
        with persisted(threads.dedupe_threads(complete)) as deduped_threads:
            new_threads = threads.filter_new_comments(deduped_threads, self.seen_ids())
            self._outbox.append(threads.as_comments(new_threads), batch_id)
        self.publish(self._outbox.read(COMMENT_MESSAGE, batch_id), batch_id)


@dataclass(frozen=True)
class CollectorTotals:
    """Cumulative counts across runs, except ``unusable_urls``, which covers only the latest run."""

    accepted_comments: int
    rejected_threads: int
    unusable_urls: int


def collect_comments(
    watch_urls: DataFrame,
    pages_path: str,
    folder: str,
    topic: Topic | None = None,
    page_format: str = "json",
) -> CollectorTotals:
    """Publish the comments from the landed pages of the videos in the ``url`` column.

    Messages go to ``topic``, which defaults to ``<folder>/topic``. URLs without a video id are
    reported in ``<folder>/report`` and don't fail the job. Reruns are incremental: they publish
    only new comments and read only files that landed since the last run for the same videos.
    """
    spark = watch_urls.sparkSession
    urls = threads.extract_video_ids(watch_urls)
    invalid_urls = urls.filter(isnull("video_id")).drop("video_id")
    Snapshot(spark, f"{folder}/report").replace_with("unusable_urls", invalid_urls)

    collector = Collector(spark, folder, topic or FolderTopic(spark, f"{folder}/topic"))

    def process_batch(pages: DataFrame, _: int) -> None:
        # The collector scans its input more than once, so materialize the parsed pages first.
        with staged(pages) as parsed_pages:
            collector.run(parsed_pages, urls)

    video_ids = urls.select("video_id").dropna().distinct()
    [[video_ids_hash]] = video_ids.select(
        F.hex(bit_xor(xxhash64("video_id")))
    ).collect()
    # Process all new files in one batch, since a thread's first record may be in any of them.
    new_pages = read_thread_pages(
        spark, pages_path, True, page_format, files_per_batch=None
    )
    writer = new_pages.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    writer.start(
        checkpointLocation=f"{folder}/progress/videos-{video_ids_hash}"
    ).awaitTermination()

    rejected_count = collector.quarantine.read(INPUT_TABLES["seen_ids"]).count()
    totals = CollectorTotals(
        collector.seen_ids().count(), rejected_count, invalid_urls.count()
    )
    log.log(logging.WARNING if totals.unusable_urls else logging.INFO, "%s", totals)
    return totals

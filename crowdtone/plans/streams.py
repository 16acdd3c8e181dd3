"""Streaming jobs, run to completion over replays of the landed tables.

Each folder holds one replay. Rerunning a job in the same ``folder`` resumes that replay if it was
interrupted, and ignores rows that have landed since. Jobs that do not need ordered input read
their table directly instead, and do pick up new files.
"""

from pyspark.sql import DataFrame, SparkSession

from crowdtone.jobs.collector import Collector
from crowdtone.operators.enriched import with_joined_tokens
from crowdtone.operators.messages import decode_records
from crowdtone.schemas import COMMENT_MESSAGE
from crowdtone.scoring.lexicon import LexiconBackend
from crowdtone.sinks.targets import COMMENTS, ENTITIES, FolderTarget
from crowdtone.sources.dataset import Dataset
from crowdtone.sources.landed import read_relay_requests, read_thread_pages
from crowdtone.sources.replay import Replay
from crowdtone.sources.topics import FolderTopic, StoredTopic
from crowdtone.storage.tables import AppendTable
from crowdtone.storage.workspace import unique_folder_path
from crowdtone.streaming import dedupe, enrichment, ingest, recovery
from crowdtone.streaming.answers import DeliveryAnalysisJoin, find_hot_ids
from crowdtone.streaming.bursts import CommentBursts
from crowdtone.streaming.live_reports import (
    EntityLeaderboard,
    HourlySentiment,
    SlidingEmotions,
)
from crowdtone.streaming.runner import Progress

# Default number of batches per replay. More are used if a batch would exceed the row limit.
REPLAY_BATCHES = 3
MAX_REPLAY_BATCH_ROWS = 1_000_000_000


class _RunContext:
    """The landed tables and the replay, checkpoint and output locations for one job run."""

    def __init__(self, spark: SparkSession, data_dir: str, folder: str):
        self.data = Dataset(spark, data_dir)
        self.folder = folder
        self.output = f"{self.folder}/output"
        self.progress = Progress(f"{self.folder}/progress")

    def replay(
        self, table: str, order_col: str, *only: str, batches: int = REPLAY_BATCHES
    ) -> Replay:
        """Replay a table ordered by ``order_col``; ``only`` optionally limits the other columns."""
        df = self.data.table(table).select([order_col, *only] if only else "*")
        return Replay(
            df, order_col, f"{self.folder}/{table}", MAX_REPLAY_BATCH_ROWS, batches
        )

    def topic(self, batches: int = 1) -> StoredTopic:
        return StoredTopic(
            self.data.table("topic_records"), f"{self.folder}/topic", batches
        )

    def word_lists(self) -> LexiconBackend:
        return LexiconBackend(self.data.table("lexicon"), self.data.table("gazetteer"))


def collect_new_comments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the collector with a restart midway, skipping seen ids, and return its messages."""
    ctx = _RunContext(spark, data_dir, folder or unique_folder_path(spark, "collector"))
    topic = FolderTopic(spark, ctx.output)
    for pages in ctx.replay("thread_pages", "fetch_id", batches=2).in_parts(2):
        collector = Collector(
            spark, f"{ctx.folder}/state", topic, ctx.data.table("seen_ids")
        )
        ingest.start_collector(pages, collector, ctx.progress).awaitTermination()
    return decode_records(topic.read()).select(COMMENT_MESSAGE.names)


def relay_comments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Relay POST request bodies to a topic and return the decoded messages."""
    ctx = _RunContext(spark, data_dir, folder or unique_folder_path(spark, "relay"))
    topic = FolderTopic(spark, ctx.output)
    requests = read_relay_requests(
        spark, ctx.data.path("relay_requests"), True, "parquet"
    )
    ingest.start_relay(requests, topic, ctx.progress).awaitTermination()
    return decode_records(topic.read()).select(COMMENT_MESSAGE.names)


def enrich_comment_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run streaming enrichment and return the comment table, one row per topic record."""
    ctx = _RunContext(
        spark, data_dir, folder or unique_folder_path(spark, "enrichment")
    )
    return _enrich(ctx, LexiconBackend(ctx.data.table("lexicon")), COMMENTS)


def enrich_entity_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run streaming enrichment and return the entity table, one row per record and entity."""
    ctx = _RunContext(
        spark, data_dir, folder or unique_folder_path(spark, "enrichment")
    )
    return _enrich(ctx, ctx.word_lists(), ENTITIES).drop("entity_position")


def resume_enrichment(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Inject a failure between the two table writes, restart, and count rows per record in each."""
    ctx = _RunContext(
        spark, data_dir, folder or unique_folder_path(spark, "recovery-drill")
    )
    target = FolderTarget(spark, ctx.output)
    recovery.run_recovery_drill(
        ctx.topic(REPLAY_BATCHES), target, ctx.word_lists(), ctx.progress.folder
    )
    return recovery.count_rows_per_record(target).drop("record_partition")


def replay_backlog(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Drain the topic in order and return each record with its batch number."""
    ctx = _RunContext(spark, data_dir, folder or unique_folder_path(spark, "backlog"))
    table = AppendTable(spark, ctx.output)
    enrichment.replay_backlog(ctx.topic(), table, ctx.progress.folder)
    return table.read().select("record_offset", "timestamp", "id", "batch_number")


def stream_dedupe_comments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate the stream with a restart midway, keeping each comment's first delivery."""
    ctx = _RunContext(spark, data_dir, folder or unique_folder_path(spark, "dedupe"))
    table = AppendTable(spark, ctx.output)
    for deliveries in ctx.replay("video_comments", "delivery_id").in_parts(2):
        dedupe.start_dedupe(deliveries, table, ctx.progress).awaitTermination()
    return table.read()


def stream_dedupe_bounded_state(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate deliveries, retaining ids in state for only one day of arrival time."""
    ctx = _RunContext(
        spark, data_dir, folder or unique_folder_path(spark, "bounded-dedupe")
    )
    table = AppendTable(spark, ctx.output)
    deliveries = ctx.replay("video_comments", "timestamp").stream()
    dedupe.start_bounded_dedupe(deliveries, table, ctx.progress).awaitTermination()
    return table.read()


def stream_ingested_count(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return running totals of pages, threads, rejected threads and distinct comments per video."""
    ctx = _RunContext(
        spark, data_dir, folder or unique_folder_path(spark, "ingest-totals")
    )
    report = ingest.IngestTotals(spark, ctx.output)
    pages = read_thread_pages(spark, ctx.data.path("thread_pages"), True, "parquet")
    report.start(pages, ctx.progress).awaitTermination()
    return report.read()


def stream_hourly_sentiment(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the whole topic and return hourly sentiment per video."""
    ctx = _RunContext(
        spark, data_dir, folder or unique_folder_path(spark, "hourly-sentiment")
    )
    report = HourlySentiment(spark, ctx.output)
    backend = LexiconBackend(ctx.data.table("lexicon"))
    records = ctx.replay("topic_records", "record_offset").stream()
    report.start(records, backend, ctx.progress).awaitTermination()
    return report.read()


def stream_sliding_emotions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the top-emotion distribution in 24-hour arrival-time windows sliding by six hours."""
    ctx = _RunContext(
        spark, data_dir, folder or unique_folder_path(spark, "sliding-emotions")
    )
    report = SlidingEmotions(spark, ctx.output)
    predictions = ctx.data.table("emotion_predictions")
    deliveries = ctx.replay("video_comments", "delivery_id", "id", "timestamp").stream()
    report.start(deliveries, predictions, ctx.progress).awaitTermination()
    return report.read()


def stream_entity_leaderboard(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream all service responses and return the top ten entity names per entity type."""
    ctx = _RunContext(
        spark, data_dir, folder or unique_folder_path(spark, "leaderboard")
    )
    report = EntityLeaderboard(spark, ctx.output)
    analyses = ctx.replay("text_analyses", "analysis_id").stream()
    report.start(analyses, ctx.progress).awaitTermination()
    return report.read()


def stream_comment_bursts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Detect comment bursts per video and return each with its sentiment."""
    ctx = _RunContext(spark, data_dir, folder or unique_folder_path(spark, "bursts"))
    report = CommentBursts(spark, ctx.output)
    analyses = ctx.data.table("text_analyses")
    replay = ctx.replay(
        "video_comments", "delivery_id", "id", "video_id", "published_at"
    )
    report.start(replay.stream(), analyses, ctx.progress).awaitTermination()
    return report.read()


def stream_join_analyses(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Left join each delivery to the service responses that followed it within an hour."""
    ctx = _RunContext(
        spark, data_dir, folder or unique_folder_path(spark, "answer-matching")
    )
    stream_join = DeliveryAnalysisJoin(spark, ctx.output)
    deliveries = ctx.replay("video_comments", "timestamp", "delivery_id", "id").stream()
    analyses = ctx.replay(
        "text_analyses",
        "analyzed_at",
        "analysis_id",
        "id",
        "document_sentiment_score",
        "error",
    ).stream()
    static_tables = ctx.data.table("video_comments"), ctx.data.table("text_analyses")
    query = stream_join.start(
        deliveries, analyses, ctx.progress, crowded=find_hot_ids(*static_tables)
    )
    query.awaitTermination()
    stream_join.close(*static_tables)
    return stream_join.read()


def _enrich(ctx: _RunContext, backend: LexiconBackend, table: str) -> DataFrame:
    target = FolderTarget(ctx.data.spark, ctx.output)
    query = enrichment.start_enrichment(
        ctx.topic(), target, backend, ctx.progress, [table]
    )
    query.awaitTermination()
    return with_joined_tokens(target.table(table).read()).drop("record_partition")

"""End-to-end pipeline that builds enriched tables and a report from URLs and landed pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crowdtone.jobs.collector import Collector, collect_comments
from crowdtone.reports.headlines import daily_overview
from crowdtone.scoring import Backend
from crowdtone.sinks.targets import COMMENTS, ENTITIES, FolderTarget
from crowdtone.sources.landed import read_thread_pages
from crowdtone.sources.topics import MAX_BATCH_RECORDS, FolderTopic
from crowdtone.storage import files
from crowdtone.streaming.enrichment import start_enrichment
from crowdtone.streaming.ingest import start_collector
from crowdtone.streaming.live_reports import HourlySentiment
from crowdtone.streaming.runner import Progress


def run_end_to_end(
    watch_urls: DataFrame,
    pages_path: str,
    backend: Backend,
    folder: str,
    page_format: str = "json",
    max_records: int = MAX_BATCH_RECORDS,
) -> DataFrame:
    """Collect, publish and enrich comments under ``folder``, and return daily sentiment per video.

    Every stage checkpoints its progress, so a rerun processes only new comments.
    """
    topic, target = _open_topic_and_target(
        watch_urls.sparkSession, folder, "single runs"
    )
    collect_comments(watch_urls, pages_path, f"{folder}/collector", topic, page_format)
    config = Progress(f"{folder}/progress")
    start_enrichment(
        topic, target, backend, config, max_records=max_records
    ).awaitTermination()
    return daily_overview(target.table(COMMENTS).read(), target.table(ENTITIES).read())


def start_end_to_end(
    watch_urls: DataFrame,
    pages_path: str,
    backend: Backend,
    folder: str,
    interval: str,
    page_format: str = "json",
) -> list[StreamingQuery]:
    """Start the collection, enrichment and report streams under ``folder``; they run until stopped.

    ``HourlySentiment`` reads the live report from ``<folder>/hourly``. The report is built from
    the comment table, so no comment is scored twice.
    """
    spark = watch_urls.sparkSession
    topic, target = _open_topic_and_target(spark, folder, "continuous runs")
    collect_config, enrich_config, report_config = (
        Progress(f"{folder}/progress/{job}", interval)
        for job in ("collect", "enrich", "report")
    )
    pages = read_thread_pages(spark, pages_path, True, page_format)
    collector = Collector(spark, f"{folder}/collector", topic)
    report = HourlySentiment(spark, f"{folder}/hourly")
    return [
        start_collector(pages, collector, collect_config, watch_urls),
        start_enrichment(topic, target, backend, enrich_config),
        report.start_on_scores(target.table(COMMENTS).stream(), report_config),
    ]


def _open_topic_and_target(
    spark: SparkSession, folder: str, mode: str
) -> tuple[FolderTopic, FolderTarget]:
    """Open the topic and target. A folder allows only one run mode, as their checkpoints differ."""
    if (
        stored_mode := files.read_or_write_text(spark, f"{folder}/_use", lambda: mode)
    ) != mode:
        raise ValueError(f"{folder} is in use for {stored_mode}")
    return FolderTopic(spark, f"{folder}/topic"), FolderTarget(
        spark, f"{folder}/tables"
    )

"""Build the dashboard's report tables."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from crowdtone.operators.comments import filter_with_timestamp
from crowdtone.operators.dedupe import first_per_key
from crowdtone.operators.enriched import named
from crowdtone.reports import emotions, sentiment, words
from crowdtone.reports.entities import entity_type_summary, top_entities
from crowdtone.reports.headlines import video_headlines
from crowdtone.schemas import RECORD_POSITION
from crowdtone.sinks.targets import COMMENTS, ENTITIES, FolderTarget
from crowdtone.storage.tables import Snapshot
from crowdtone.storage.workspace import staged

HEADLINES = "headlines"


def refresh_dashboard(
    comments: DataFrame, entities: DataFrame, dashboard: Snapshot
) -> None:
    """Rebuild all report tables from the two enriched tables and replace them atomically.

    Reports are submitted concurrently, so one report's small final stages don't idle the cluster.
    """
    reports = {
        "sentiment_summary": sentiment.sentiment_summary(comments),
        "sentiment_over_time": sentiment.sentiment_over_time(
            filter_with_timestamp(comments)
        ),
        "top_entities": top_entities(named(entities)),
        "entity_type_summary": entity_type_summary(named(entities)),
        "emotion_summary": emotions.emotion_summary(comments),
        "top_tokens": words.top_tokens(comments),
        HEADLINES: video_headlines(comments, entities),
    }
    with dashboard.replacing() as folder, ThreadPoolExecutor(len(reports)) as pool:
        futures = []
        for name, report in reports.items():
            write_report = inheritable_thread_target(dashboard.spark)(
                report.write.parquet
            )
            futures.append(pool.submit(write_report, f"{folder}/{name}"))
        for future in futures:
            future.result()


def refresh_from_stream(target: FolderTarget, dashboard: Snapshot) -> None:
    """Refresh from the streaming job's tables, deduplicating to the first record per comment."""
    position_cols = RECORD_POSITION.names
    valid_comments = target.table(COMMENTS).read().dropna(subset="id")
    with staged(
        first_per_key(valid_comments, ["id"], "timestamp", *position_cols)
    ) as comments:
        entities = target.table(ENTITIES).read().join(comments, position_cols, "semi")
        refresh_dashboard(comments, entities, dashboard)

"""Building, updating and exporting stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from crowdtone.jobs import dashboard, tables
from crowdtone.jobs.end_to_end import run_end_to_end
from crowdtone.jobs.store import CommentStore, ScoreStore
from crowdtone.operators.enriched import explode_entities, with_joined_tokens
from crowdtone.scoring.lexicon import LexiconBackend
from crowdtone.sinks.search_index import read_documents
from crowdtone.sinks.targets import COMMENTS, ENTITIES
from crowdtone.sources.dataset import Dataset
from crowdtone.storage.tables import Snapshot
from crowdtone.storage.workspace import unique_folder_path, staged


def comment_table_from_models(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the comment table from the landed comments and both models' stored outputs."""
    data = Dataset(spark, data_dir)
    output = Snapshot(spark, folder or unique_folder_path(spark, "comment-table"))
    tables.build_comment_table(data.enriched(), data.table("text_analyses"), output)
    return with_joined_tokens(output.read(COMMENTS))


def entity_table_from_models(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the entity table from the landed comments and both models' stored outputs."""
    output = Snapshot(spark, folder or unique_folder_path(spark, "entity-table"))
    tables.build_entity_table(Dataset(spark, data_dir).enriched(), output)
    return with_joined_tokens(output.read(ENTITIES))


def export_index_documents(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export both enriched tables as gzipped JSON with stable ids and read back the main fields."""
    export = Snapshot(spark, folder or unique_folder_path(spark, "index-documents"))
    tables.export_tables(Dataset(spark, data_dir).enriched(), export, compressed=True)
    return read_documents(export).select(
        "index_name",
        "doc_id",
        "id",
        "published_at",
        "text",
        "like_count",
        "sentiment_label",
        "most_relevant_emotion",
        "entity_name",
    )


def merge_new_comments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Insert the topic's new comments into the store and return all comments with their origin."""
    data = Dataset(spark, data_dir)
    store = _open_store(data, folder)
    store.merge_new(data.table("topic_records"))
    origin = when(col("action") == "inserted", "inserted").otherwise("stored")
    return store.read().withColumn("origin", origin).drop("action")


def upsert_comment_versions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the topic's later edits, like counts and new comments, and return the stored rows."""
    data = Dataset(spark, data_dir)
    store = _open_store(data, folder)
    store.upsert_versions(data.table("topic_records"))
    return store.read()


def fill_missing_scores(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each comment's sentiment from the service, falling back to the lexicon if missing."""
    data = Dataset(spark, data_dir)
    store = ScoreStore(spark, folder or unique_folder_path(spark, "scores"))
    store.initialize(data.with_sentiment())
    store.fill_missing(LexiconBackend(data.table("lexicon")))
    return store.read()


def refresh_dashboard(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Refresh all dashboard tables and return the headline metrics per video."""
    output = Snapshot(spark, folder or unique_folder_path(spark, "dashboard"))
    with staged(Dataset(spark, data_dir).enriched()) as comments:
        dashboard.refresh_dashboard(comments, explode_entities(comments), output)
    return output.read(dashboard.HEADLINES)


def urls_to_daily_sentiment(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the full pipeline from URLs and raw pages to daily sentiment per watched video."""
    data = Dataset(spark, data_dir)
    return run_end_to_end(
        data.table("watch_urls"),
        data.path("thread_pages"),
        LexiconBackend(data.table("lexicon"), data.table("gazetteer")),
        folder or unique_folder_path(spark, "end-to-end"),
        page_format="parquet",
    )


def _open_store(data: Dataset, folder: str | None) -> CommentStore:
    store = CommentStore(
        data.spark, folder or unique_folder_path(data.spark, "comment-store")
    )
    store.initialize(data.comments())
    return store

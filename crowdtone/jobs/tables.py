"""Batch jobs that build the comment and entity tables from comments and stored model results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from crowdtone.operators.answers import has_score, with_call_status
from crowdtone.operators.enriched import comment_table, entity_table
from crowdtone.sinks.search_index import export_documents
from crowdtone.sinks.targets import COMMENTS, ENTITIES
from crowdtone.storage.tables import Snapshot
from crowdtone.storage.workspace import staged, write_and_read

UNSCORED = "unscored"

_COMMENT_LINEAGE_COLUMNS = ["video_id"]
_ENTITY_LINEAGE_COLUMNS = ["video_id", "entity_position"]


def build_comment_table(
    enriched: DataFrame, analyses: DataFrame, output: Snapshot
) -> None:
    """Overwrite ``comments`` and ``unscored``, which records why a comment has no sentiment."""
    with output.replacing() as folder:
        comments = write_and_read(
            comment_table(enriched, _COMMENT_LINEAGE_COLUMNS), f"{folder}/{COMMENTS}"
        )
        unscored = comments.filter(isnull("sentiment_score")).select("id", "video_id")
        failed_calls = analyses.filter(~has_score().eqNullSafe(True))
        with_call_status(unscored, failed_calls).write.parquet(f"{folder}/{UNSCORED}")


def build_entity_table(enriched: DataFrame, output: Snapshot) -> None:
    """Overwrite the ``entities`` table."""
    output.replace_with(ENTITIES, entity_table(enriched, _ENTITY_LINEAGE_COLUMNS))


def export_tables(
    enriched: DataFrame, output: Snapshot, compressed: bool = False
) -> None:
    """Overwrite ``output`` with both tables as search index documents, optionally gzipped."""
    with staged(enriched) as enriched:
        comments = comment_table(enriched, _COMMENT_LINEAGE_COLUMNS)
        export_documents(
            comments,
            entity_table(enriched, _ENTITY_LINEAGE_COLUMNS),
            output,
            compressed,
        )

"""A fault-injection drill that checks a source and target recover from an enrichment failure."""

import logging
from collections.abc import Mapping

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from crowdtone.schemas import RECORD_POSITION
from crowdtone.scoring import Backend
from crowdtone.sinks.targets import (
    COMMENTS,
    ENTITIES,
    OUTPUT_TABLES,
    FolderTarget,
    Target,
)
from crowdtone.sources.topics import Source
from crowdtone.streaming.enrichment import start_enrichment
from crowdtone.streaming.runner import Progress

log = logging.getLogger(__name__)


def run_recovery_drill(
    source: Source,
    target: Target,
    backend: Backend,
    checkpoint_folder: str,
    fail_after_batches: int = 1,
) -> None:
    """Run enrichment until an injected write failure, then resume from the checkpoint.

    After ``fail_after_batches`` batches, the next writes its comments but fails on its entities.
    """
    config = Progress(checkpoint_folder)
    failing_target = _FailingTarget(target, fail_after_batches)
    try:
        start_enrichment(source, failing_target, backend, config).awaitTermination()
    except StreamingQueryException:
        if not failing_target.has_failed:
            raise
        log.warning("the drill stopped the job between its two writes; restarting it")
    start_enrichment(source, target, backend, config).awaitTermination()


def count_rows_per_record(target: FolderTarget) -> DataFrame:
    """Count each record's rows in both tables. The comment table should have exactly one."""
    keys = RECORD_POSITION.names
    comments = target.table(COMMENTS).read().groupBy(*keys)
    entities = target.table(ENTITIES).read().groupBy(*keys)
    comment_counts = comments.agg(
        F.max("id").alias("id"),
        F.max("sentiment_label").alias("sentiment_label"),
        count("*").alias("comment_rows"),
    )
    counts = comment_counts.join(
        entities.agg(count("*").alias("entity_rows")), keys, "full"
    )
    return counts.fillna(0, ["comment_rows", "entity_rows"])


class _FailingTarget:
    def __init__(self, target: Target, fail_after_batches: int):
        self._target = target
        self._good_batches = fail_after_batches
        self.has_failed = False

    def ensure_tables(self, schemas: Mapping[str, StructType] = OUTPUT_TABLES) -> None:
        self._target.ensure_tables(schemas)

    def append(self, table: str, df: DataFrame, batch_name: str) -> None:
        if table == ENTITIES:
            if not self._good_batches:
                self.has_failed = True
                raise OSError(
                    "recovery drill: this write of the entity table fails on purpose"
                )
            self._good_batches -= 1
        self._target.append(table, df, batch_name)

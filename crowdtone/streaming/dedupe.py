"""Streaming deduplication of deliveries.

Backfill delivers old comments late and newest first, so neither job uses ``published_at``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crowdtone.storage.tables import AppendTable
from crowdtone.streaming.repeats import start_deduplicated
from crowdtone.streaming.runner import BatchHandler, Progress


def start_dedupe(
    deliveries: DataFrame, table: AppendTable, config: Progress
) -> StreamingQuery:
    """Append the first delivery of each comment. Ids are kept in state indefinitely."""
    table.ensure(deliveries.schema)
    return start_deduplicated(
        deliveries, "delivery_id", config, _make_append_handler(table)
    )


def start_bounded_dedupe(
    deliveries: DataFrame, table: AppendTable, config: Progress, ttl_hours: int = 24
) -> StreamingQuery:
    """Append the earliest delivery of each comment from a stream ordered by arrival time.

    Ids expire from state, so a duplicate arriving more than ``ttl_hours`` later may not be dropped.
    """
    table.ensure(deliveries.schema)
    return start_deduplicated(
        deliveries,
        "timestamp",
        config,
        _make_append_handler(table),
        remember_hours=ttl_hours,
    )


def _make_append_handler(table: AppendTable) -> BatchHandler:
    return lambda batch: table.append(batch.rows, batch.name)

"""The main streaming job, which enriches topic messages into the comment and entity tables."""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from crowdtone.operators.enriched import comment_table, entity_table
from crowdtone.operators.messages import parse_comments
from crowdtone.operators.partitioning import persisted, spread
from crowdtone.schemas import INT, LONG, RECORD, RECORD_POSITION, STRING, struct
from crowdtone.scoring import Backend
from crowdtone.sinks.targets import COMMENTS, ENTITIES, OUTPUT_TABLES, Target
from crowdtone.sources.topics import MAX_BATCH_RECORDS, Source
from crowdtone.storage.tables import AppendTable
from crowdtone.streaming.runner import Batch, Progress, start

CORRUPT_RECORDS = "corrupt_records"
MODEL_ERRORS = "model_errors"

# Lineage columns prepended to each table to identify a streamed row's source.
_LINEAGE_SCHEMA = struct(RECORD_POSITION, video_id=STRING)
_LINEAGE_SCHEMAS_BY_TABLE = {
    COMMENTS: _LINEAGE_SCHEMA,
    ENTITIES: struct(_LINEAGE_SCHEMA, entity_position=INT),
}
_TABLE_BUILDERS = {COMMENTS: comment_table, ENTITIES: entity_table}


def start_enrichment(
    source: Source,
    target: Target,
    backend: Backend,
    config: Progress,
    tables: Sequence[str] = (COMMENTS, ENTITIES),
    max_records: int = MAX_BATCH_RECORDS,
    echo_rows: int = 0,
) -> StreamingQuery:
    """Score every record once and append it to each of the ``tables``.

    No records are dropped: redelivered, old, blank and corrupt records all produce a comment row.
    Corrupt payloads and model error messages are also written to separate tables. A failed write
    stops the job, and a restart completes that batch without duplicating rows.
    Prints ``echo_rows`` entity rows per batch. Batches run sequentially, so increase
    ``max_records`` to process a backlog on a large cluster.
    """
    target.ensure_tables(
        {
            name: struct(_LINEAGE_SCHEMAS_BY_TABLE[name], OUTPUT_TABLES[name])
            for name in tables
        }
    )

    def write_batch(batch: Batch) -> None:
        keys = RECORD_POSITION.names
        if not (corrupt := batch.rows.filter("corrupt")).isEmpty():
            target.append(CORRUPT_RECORDS, corrupt.select(RECORD.names), batch.name)
        num_tasks = batch.size / backend.texts_per_task
        comments = spread(batch.rows.drop("value", "corrupt"), *keys, tasks=num_tasks)
        scored = backend.score(comments, keys)
        error_cols = [name for name in scored.columns if name.endswith("_error")]
        should_persist = len(tables) > 1 or error_cols or echo_rows
        with persisted(scored) if should_persist else nullcontext():
            for name in tables:
                target.append(
                    name,
                    _TABLE_BUILDERS[name](
                        scored, _LINEAGE_SCHEMAS_BY_TABLE[name].names
                    ),
                    batch.name,
                )
            if error_cols:
                failed = scored.select(*keys, "id", *error_cols).dropna(
                    "all", subset=error_cols
                )
                target.append(MODEL_ERRORS, failed, batch.name)
            if echo_rows:
                entity_table(scored).show(echo_rows, truncate=False)

    return start(parse_comments(source.stream(max_records)), config, write_batch)


def replay_backlog(
    source: Source,
    table: AppendTable,
    checkpoint_folder: str,
    max_records: int = MAX_BATCH_RECORDS,
) -> None:
    """Parse all unprocessed records into ``table`` in micro-batches, blocking until done.

    Each row is tagged with its ``batch_number``, and corrupt rows keep their raw value.
    """
    parsed = parse_comments(source.stream(max_records))
    table.ensure(struct(parsed.schema, batch_number=LONG))

    def write_batch(batch: Batch) -> None:
        batch_df = batch.rows.withColumn("batch_number", lit(batch.number).cast("long"))
        table.append(batch_df, batch.name)

    start(parsed, Progress(checkpoint_folder), write_batch).awaitTermination()

"""Tests for sources and sinks. Kafka and search index connector calls are mocked."""

import io
import json
from unittest.mock import Mock
from urllib.error import HTTPError

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamReader

from crowdtone.schemas import RECORD
from crowdtone.sinks import search_index
from crowdtone.sinks.targets import ENTITIES
from crowdtone.sources.replay import Replay
from crowdtone.sources.topics import FolderTopic, KafkaTopic, StoredTopic
from crowdtone.storage import files
from crowdtone.storage.tables import AppendTable, SchemaConflictError
from crowdtone.streaming.enrichment import replay_backlog
from crowdtone.streaming.runner import Progress, start
from tests.samples import make_df, make_record
from tests.support import group_rows_by, records, values


def collect_micro_batches(stream, folder, column: str) -> list[list]:
    """Run the stream and return the sorted values of ``column`` for each pending micro-batch."""
    batches = []
    query = start(
        stream, Progress(str(folder)), lambda b: batches.append(values(b.rows, column))
    )
    query.awaitTermination()
    return batches


def capture_settings(monkeypatch, builder: type) -> dict:
    """Patch a reader or writer class to capture its format and options without applying them."""
    captured = {}

    def capture(self, **settings):
        captured.update(settings)
        return self

    monkeypatch.setattr(builder, "options", capture)
    monkeypatch.setattr(
        builder, "option", lambda self, key, value: capture(self, **{key: value})
    )
    monkeypatch.setattr(
        builder, "format", lambda self, name: capture(self, format=name)
    )
    return captured


def test_replay_preserves_order_and_batch_limit_with_skewed_keys(spark, tmp_path):
    skewed_key = when(col("id") % 2 == 0, 50).otherwise(col("id"))
    df = spark.range(100, 0, -1, 3).select(skewed_key.alias("n"))
    replay = Replay(df, "n", str(tmp_path / "replay"), max_batch_rows=20)
    first_run, second_run = (
        collect_micro_batches(stream, tmp_path / "progress", "n")
        for stream in replay.in_parts(2)
    )
    assert (
        first_run
        and second_run
        and all(len(batch) <= 20 for batch in first_run + second_run)
    )
    assert [n for batch in first_run + second_run for n in batch] == values(df, "n")


def test_full_replay_is_published_in_order_with_single_rename(
    spark, tmp_path, monkeypatch
):
    df = spark.range(60, 0, -1, 3).toDF("n")
    replay = Replay(df, "n", str(tmp_path / "replay"), batches=4)
    monkeypatch.setattr(files, "move", Mock(wraps=files.move))
    first_run, second_run = (
        collect_micro_batches(replay.stream(), tmp_path / "progress", "n")
        for _ in range(2)
    )
    assert len(first_run) == 4 and [n for batch in first_run for n in batch] == values(
        df, "n"
    )
    moved_paths = [call.args[1] for call in files.move.call_args_list]
    assert [path for path in moved_paths if "/replay/" in path] == [
        f"{tmp_path}/replay/held"
    ]
    assert second_run == []


def test_backlog_is_processed_exactly_once_in_bounded_batches(spark, tmp_path):
    backlog_df = make_df(
        spark,
        "topic_records",
        [make_record(n * n, id="same") for n in range(25, 0, -1)],
    )
    table = AppendTable(spark, str(tmp_path / "parsed"))
    for _ in range(2):
        topic = StoredTopic(backlog_df, str(tmp_path / "replay"))
        replay_backlog(topic, table, str(tmp_path / "progress"), max_records=10)
    rows = records(table.read().orderBy("batch_number", "record_offset"))
    assert [row["record_offset"] for row in rows] == [n * n for n in range(1, 26)]
    assert max(map(len, group_rows_by(rows, "batch_number").values())) <= 10


def test_folder_topic_assigns_unique_offsets_and_limits_batch_size(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"), records_per_file=3)
    messages = spark.range(10, numPartitions=1).select(lit(b"{}").alias("value"))
    for batch_id in ("relay-0", "collector-0", "relay-0"):
        topic.publish(messages, batch_id)
    assert len(set(values(topic.read(), "record_partition", "record_offset"))) == 20
    sizes = [
        len(batch)
        for batch in collect_micro_batches(
            topic.stream(7), tmp_path / "progress", "value"
        )
    ]
    assert sum(sizes) == 20 and max(sizes) <= 7


def test_kafka_reads_from_earliest_offset_in_bounded_batches(spark, monkeypatch):
    captured = capture_settings(monkeypatch, DataStreamReader)
    kafka_schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    monkeypatch.setattr(
        DataStreamReader, "load", lambda self: spark.createDataFrame([], kafka_schema)
    )
    stream = KafkaTopic(spark, "kafka.example:9092", "comments").stream()
    assert stream.schema.simpleString() == RECORD.simpleString()
    assert captured == {
        "format": "kafka",
        "kafka.bootstrap.servers": "kafka.example:9092",
        "subscribe": "comments",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 100_000,
    }


def test_kafka_publishes_to_configured_topic(spark, monkeypatch):
    captured = capture_settings(monkeypatch, DataFrameWriter)
    monkeypatch.setattr(DataFrameWriter, "save", Mock())
    messages = spark.range(1).select(lit(b"{}").alias("value"))
    topic = KafkaTopic(spark, "kafka.example:9092", "comments", {"kafka.acks": "all"})
    topic.publish(messages, "batch")
    assert (captured["format"], captured["topic"], captured["kafka.acks"]) == (
        "kafka",
        "comments",
        "all",
    )


def test_index_document_id_is_derived_from_record_key(spark, monkeypatch):
    captured = capture_settings(monkeypatch, DataFrameWriter)
    saved = {}
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda self, name: saved.update({name: self._df})
    )
    df = spark.sql("SELECT '3' record_partition, 7 record_offset, 1 entity_position")
    target = search_index.SearchIndexTarget("https://index.example:9200", "live_")
    target.append(ENTITIES, df, "batch")
    assert values(saved["live_entities"], captured["es.mapping.id"]) == ["3:7:1"]
    assert (captured["format"], captured["es.net.ssl"]) == ("es", "true")


def test_indices_are_created_or_extended_unless_any_schema_conflicts(monkeypatch):
    sent_requests = []
    error_codes = {"entities/_mapping": 404}
    conflicting_mapping = {"properties": {"id": {"type": "long"}}}
    existing_mappings = {
        "comments/_mapping": {},
        "entities/_mapping": conflicting_mapping,
    }

    def fake_urlopen(request, timeout):
        resource = request.full_url.removeprefix("http://index.example/")
        if resource in error_codes:
            raise HTTPError(
                request.full_url, error_codes[resource], "refused", None, None
            )
        if request.method == "GET":
            return io.StringIO(
                json.dumps({"index": {"mappings": existing_mappings[resource]}})
            )
        sent_requests.append((resource, json.loads(request.data)))
        return io.StringIO("{}")

    monkeypatch.setattr(search_index, "urlopen", fake_urlopen)
    target = search_index.SearchIndexTarget("http://index.example/")
    target.ensure_tables()
    error_codes.clear()
    with pytest.raises(SchemaConflictError, match="entities: id is long, not keyword"):
        target.ensure_tables()
    assert sent_requests == [
        ("comments/_mapping", search_index.MAPPING),
        ("entities", {"mappings": search_index.MAPPING}),
    ]
    error_codes["comments/_mapping"] = 400
    with pytest.raises(HTTPError):
        target.ensure_tables()

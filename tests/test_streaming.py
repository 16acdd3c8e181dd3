"""Tests for streaming jobs across batches, restarts and failures. Corrupt records are synthetic."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from crowdtone.jobs.collector import Collector
from crowdtone.jobs.end_to_end import start_end_to_end
from crowdtone.jobs.store import CommentStore
from crowdtone.operators.messages import decode_records, encode_messages
from crowdtone.plans import sql, streams
from crowdtone.scoring.models import ModelBackend
from crowdtone.sinks.targets import COMMENTS, ENTITIES, FolderTarget
from crowdtone.sources import landed
from crowdtone.sources.topics import FolderTopic, StoredTopic
from crowdtone.storage.tables import AppendTable, KeyedTable
from crowdtone.streaming import dedupe, enrichment, ingest, recovery
from crowdtone.streaming.answers import DeliveryAnalysisJoin, find_hot_ids
from crowdtone.streaming.bursts import CommentBursts
from crowdtone.streaming.live_reports import (
    EntityLeaderboard,
    HourlySentiment,
    SlidingEmotions,
)
from crowdtone.streaming.repeats import start_deduplicated
from crowdtone.streaming.runner import Progress
from tests.samples import (
    MicroBatchFeed,
    make_analysis,
    timestamp_at,
    make_delivery,
    make_df,
    make_page,
    make_record,
    make_thread,
    iso_timestamp_at,
)
from tests.support import (
    assert_same_rows,
    read_logged_calls,
    crash_after_write,
    make_logging_model_loader,
    run_named_sql,
    values,
)


@pytest.fixture
def progress(tmp_path) -> Progress:
    return Progress(str(tmp_path / "progress"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def crash_and_restart(start_query, crash_path: str) -> None:
    """Crash the query right after its next write under `crash_path`, then restart it."""
    with crash_after_write(crash_path), pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_dedupe_keeps_first_version_within_and_across_batches(
    spark, tmp_path, progress, output
):
    feed = MicroBatchFeed(spark, "video_comments", tmp_path)
    table = AppendTable(spark, output)
    feed.add(
        make_delivery(5, "a"),
        make_delivery(3, "a"),
        make_delivery(4, "a"),
        make_delivery(6, None),
    )
    crash_and_restart(lambda: dedupe.start_dedupe(feed.stream, table, progress), output)
    feed.add(
        make_delivery(7, "a", timestamp=timestamp_at(days=90)),
        make_delivery(8, "b", timestamp=timestamp_at(days=90)),
    )
    feed.add(
        make_delivery(9, "old", timestamp=timestamp_at(days=-90)),
        make_delivery(10, "A"),
    )
    dedupe.start_dedupe(feed.stream, table, progress).awaitTermination()
    assert values(table.read(), "delivery_id") == [3, 8, 9, 10]


def test_bounded_dedupe_evicts_expired_ids(spark, tmp_path, progress, output):
    feed = MicroBatchFeed(spark, "video_comments", tmp_path)
    table = AppendTable(spark, output)
    feed.add(make_delivery(2, "a"), make_delivery(1, "a"))
    feed.add(
        make_delivery(3, "a", timestamp=timestamp_at(hours=23)),
        make_delivery(4, "b", timestamp=timestamp_at(days=5)),
    )
    dedupe.start_bounded_dedupe(feed.stream, table, progress).awaitTermination()
    state_df = spark.read.format("statestore").load(progress.folder)
    assert set(values(state_df.select("key.id"), "id")) == {"b"}
    feed.add(
        make_delivery(5, "a", timestamp=timestamp_at(days=5)),
        make_delivery(6, "b", timestamp=timestamp_at(days=5.5)),
    )
    dedupe.start_bounded_dedupe(feed.stream, table, progress).awaitTermination()
    assert values(table.read(), "delivery_id") == [1, 4, 5]


@pytest.mark.parametrize("step", ["state/quarantine", "topic", "state/seen"])
def test_collector_recovers_from_crash_after_each_step(spark, tmp_path, progress, step):
    feed = MicroBatchFeed(spark, "thread_pages", tmp_path)
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    seen_ids_df = make_df(spark, "seen_ids", [{"id": "old"}])
    collector = Collector(spark, str(tmp_path / "state"), topic, seen_ids_df)
    feed.add(
        make_page(
            1,
            make_thread("a", "first"),
            make_thread("b", likeCount=None),
            make_thread("old"),
        )
    )
    feed.add(
        make_page(
            2, make_thread("b", "whole"), make_thread("a", "edited"), make_thread("old")
        ),
        make_page(None),
    )
    crash_and_restart(
        lambda: ingest.start_collector(feed.stream, collector, progress),
        str(tmp_path / step),
    )
    assert values(decode_records(topic.read()), "id", "text") == [
        ("a", "first"),
        ("b", "whole"),
    ]
    assert values(collector.quarantine.read(), "id", "missing_field") == [
        ("b", "likeCount")
    ]
    assert values(collector.seen_ids(), "id") == ["a", "b", "old"]
    assert collector.malformed_pages.read().count() == 1


def test_relay_publishes_request_bodies_without_envelope(
    spark, tmp_path, progress, output, capsys
):
    feed = MicroBatchFeed(spark, "relay_requests", tmp_path)
    topic = FolderTopic(spark, output)
    request = {
        "http": {"method": "POST"},
        "host": "relay.example",
        "id": "a",
        "text": "é\n",
    }
    feed.add(
        request | {"request_id": 1},
        request | {"request_id": 2, "http": {"method": "GET"}},
    )
    crash_and_restart(
        lambda: ingest.start_relay(feed.stream, topic, progress, echo_rows=5), output
    )
    assert values(topic.read(), "value") == ['{"id":"a","text":"é\\n"}'.encode()]
    assert '{"id":"a"' in capsys.readouterr().out


def test_new_checkpoint_does_not_collide_with_previous_batches(spark, tmp_path, output):
    feed = MicroBatchFeed(spark, "relay_requests", tmp_path)
    topic = FolderTopic(spark, output)
    feed.add({"request_id": 1, "http": {"method": "POST"}})
    for checkpoint_dir in ("one", "other"):
        ingest.start_relay(
            feed.stream, topic, Progress(str(tmp_path / checkpoint_dir))
        ).awaitTermination()
    assert topic.read().count() == 2


def test_query_stays_active_with_processing_time_trigger(
    spark, tmp_path, progress, output
):
    feed = MicroBatchFeed(spark, "video_comments", tmp_path)
    table = AppendTable(spark, output)
    feed.add(make_delivery(1, "a"))
    query = dedupe.start_dedupe(
        feed.stream, table, Progress(progress.folder, every="1 second")
    )
    try:
        query.processAllAvailable()
        assert query.isActive and table.read().count() == 1
    finally:
        query.stop()


def test_enrichment_calls_each_model_once_per_record(
    spark, tmp_path, progress, output, capsys
):
    def analyze_sentiment(text):
        return {
            "document_sentiment_score": float(text[:3]),
            "entities": [{"name": "Ada"}] * 2,
        }

    long_text = "0.5" + " and so on" * 9
    topic_records = [
        make_record(1, id="a", text=long_text),
        make_record(2, id="a", text="hard"),
    ]
    topic_records.append(make_record(3, b"{oops"))
    source = StoredTopic(
        make_df(spark, "topic_records", topic_records), str(tmp_path / "topic")
    )
    backend = ModelBackend(
        make_logging_model_loader(tmp_path, analyze_sentiment),
        make_logging_model_loader(tmp_path, lambda text: {}),
    )
    target = FolderTarget(spark, output)
    for _ in range(2):
        query = enrichment.start_enrichment(
            source, target, backend, progress, echo_rows=5
        )
        query.awaitTermination()

    assert read_logged_calls(tmp_path) == [long_text, long_text, "hard"]
    assert values(target.table(COMMENTS).read(), "record_offset") == [1, 2, 3]
    assert values(target.table(ENTITIES).read(), "record_offset") == [1, 1]
    assert values(target.table(enrichment.CORRUPT_RECORDS).read(), "value") == [
        b"{oops"
    ]
    assert values(target.table(enrichment.MODEL_ERRORS).read(), "record_offset") == [
        2,
        3,
    ]
    assert len(target.table(COMMENTS).batches()) == 1
    assert long_text in capsys.readouterr().out


def test_micro_batch_survives_executor_loss(spark, tmp_path, progress, output):
    def simulate_executor_loss_and_write(batch):
        spark_env = spark._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        table.append(batch.rows, batch.name)

    feed = MicroBatchFeed(spark, "video_comments", tmp_path)
    table = AppendTable(spark, output)
    feed.add(make_delivery(2, "a"), make_delivery(1, "a"))
    feed.add(make_delivery(3, "a"), make_delivery(4, "b"))
    query = start_deduplicated(
        feed.stream, "delivery_id", progress, simulate_executor_loss_and_write
    )
    query.awaitTermination()
    assert values(table.read(), "delivery_id") == [1, 4]


def test_recovery_drill_recovers_from_failure_between_writes(
    spark, tmp_path, output, word_lists, caplog
):
    records_df = make_df(
        spark, "topic_records", [make_record(n, text="Ada and Acme") for n in range(6)]
    )
    source = StoredTopic(records_df, str(tmp_path / "topic"), 2)
    target = FolderTarget(spark, output)
    recovery.run_recovery_drill(source, target, word_lists, str(tmp_path / "progress"))
    assert "between its two writes" in caplog.text
    assert (
        values(recovery.count_rows_per_record(target), "comment_rows", "entity_rows")
        == [(1, 2)] * 6
    )


def test_ingest_totals_deduplicate_pages_and_threads(spark, tmp_path, progress, output):
    feed = MicroBatchFeed(spark, "thread_pages", tmp_path)
    report = ingest.IngestTotals(spark, output)
    duplicate_page = make_page(7, make_thread("a"), make_thread(None), None)
    feed.add(duplicate_page)
    feed.add(
        duplicate_page,
        make_page(2, make_thread("a"), make_thread("b")),
        make_page(3, video="quiet"),
    )
    crash_and_restart(lambda: report.start(feed.stream, progress), output)
    totals_df = report.read()
    assert values(totals_df, *totals_df.columns) == [
        ("quiet", 1, 0, 0, 0),
        ("v", 2, 5, 2, 2),
    ]


def test_backfill_updates_past_hourly_window_exactly_once(
    spark, tmp_path, progress, output, word_lists
):
    feed = MicroBatchFeed(spark, "topic_records", tmp_path)
    report = HourlySentiment(spark, output)
    feed.add(
        make_record(1, id="a", text="love", published_at=iso_timestamp_at()),
        make_record(2, id="b", text="love", published_at=iso_timestamp_at(weeks=9)),
        make_record(3, id="undated", text="love"),
    )
    report.start(feed.stream, word_lists, progress).awaitTermination()
    feed.add(
        make_record(
            4, id="late", text="hate", published_at=iso_timestamp_at(minutes=59)
        ),
        make_record(5, id="undated", text="love", published_at=iso_timestamp_at()),
    )
    crash_and_restart(lambda: report.start(feed.stream, word_lists, progress), output)
    assert values(report.read(), "window_start", "comments", "mean_score") == [
        (datetime(2024, 1, 10), 2, 0.0),
        (datetime(2024, 3, 13), 1, 0.9),
    ]
    with pytest.raises(ValueError, match="other progress"):
        report.start(feed.stream, word_lists, Progress(str(tmp_path / "fresh")))


def test_comment_is_counted_in_four_sliding_windows(spark, tmp_path, progress, output):
    feed = MicroBatchFeed(spark, "video_comments", tmp_path)
    report = SlidingEmotions(spark, output)
    joy_prediction = {
        "prediction_id": 1,
        "predictions": [{"label": "joy", "score": 1.0}],
    }
    predictions_df = make_df(
        spark, "emotion_predictions", [joy_prediction | {"id": key} for key in "ab"]
    )
    feed.add(
        make_delivery(1, "a", timestamp=timestamp_at(hours=6)),
        make_delivery(2, "unscored"),
    )
    feed.add(make_delivery(3, "a"), make_delivery(4, "b"))
    crash_and_restart(
        lambda: report.start(feed.stream, predictions_df, progress), output
    )
    assert [n for _, n in values(report.read(), "window_start", "comments")] == [
        1,
        2,
        2,
        2,
        1,
    ]


def test_leaderboard_counts_mentions_from_before_entity_entered_top_k(
    spark, tmp_path, progress, output
):
    def make_entities(*names: str) -> list[dict]:
        return [{"name": name, "type": "PERSON"} for name in names]

    feed = MicroBatchFeed(spark, "text_analyses", tmp_path)
    report = EntityLeaderboard(spark, output, k=1)
    feed.add(
        make_analysis(1, "a", 0.0, entities=make_entities("Ada", "Ada", "Bo")),
        make_analysis(2, "b", None),
    )
    report.start(feed.stream, progress).awaitTermination()
    assert values(report.read(), "entity_name", "mentions") == [("Ada", 2)]
    feed.add(
        *(
            make_analysis(n, key, 0.0, entities=make_entities("Bo", "Bo"))
            for n, key in enumerate("ab", 3)
        )
    )
    crash_and_restart(lambda: report.start(feed.stream, progress), f"{output}/totals")
    assert values(report.read(), "entity_name", "mentions") == [("Bo", 3)]


def test_late_comment_merges_two_bursts(spark, tmp_path, progress, output):
    def make_comments(*minutes: int) -> list[dict]:
        return [
            make_delivery(m, f"c{m}", published_at=iso_timestamp_at(minutes=m))
            for m in minutes
        ]

    feed = MicroBatchFeed(spark, "video_comments", tmp_path)
    report = CommentBursts(spark, output)
    analyses_df = make_df(
        spark,
        "text_analyses",
        [make_analysis(1, "c0", 1.0), make_analysis(2, "c60", 0.0)],
    )
    feed.add(*make_comments(0, 60, 91))
    report.start(feed.stream, analyses_df, progress).awaitTermination()
    assert report.read().count() == 3
    feed.add(*make_comments(30, -30))
    crash_and_restart(lambda: report.start(feed.stream, analyses_df, progress), output)
    assert values(report.read(), "first_published", "comments", "mean_score") == [
        (datetime(2024, 1, 9, 23, 30), 4, 0.5),
        (datetime(2024, 1, 10, 1, 31), 1, None),
    ]


def test_join_matches_analyses_within_one_hour_across_restart(
    spark, tmp_path, progress, output
):
    delivery_feed, analysis_feed = (
        MicroBatchFeed(spark, name, tmp_path)
        for name in ("video_comments", "text_analyses")
    )
    stream_join = DeliveryAnalysisJoin(spark, output, parts=2)
    early_deliveries = [
        make_delivery(1, "a", timestamp=timestamp_at(minutes=5)),
        make_delivery(2, "b", timestamp=timestamp_at(minutes=5)),
    ]
    last_delivery = make_delivery(3, "c", timestamp=timestamp_at(days=1))

    def start_query():
        return stream_join.start(delivery_feed.stream, analysis_feed.stream, progress)

    delivery_feed.add(*early_deliveries, *early_deliveries)
    analysis_feed.add(make_analysis(1, "a", 0.1, analyzed_at=timestamp_at(minutes=5)))
    start_query().awaitTermination()
    delivery_feed.add(last_delivery)
    analysis_feed.add(
        make_analysis(2, "a", 0.2, analyzed_at=timestamp_at(minutes=65)),
        make_analysis(
            3, "b", 0.3, analyzed_at=timestamp_at(minutes=65, microseconds=1)
        ),
        make_analysis(4, "other", 0.4, analyzed_at=timestamp_at(days=1)),
    )
    crash_and_restart(start_query, output)
    assert values(stream_join.read(), "delivery_id", "wait_seconds") == [
        (1, 0),
        (1, 3600),
        (2, None),
    ]
    for side in ("left", "right"):
        assert (
            spark.read.load(progress.folder, "statestore", joinSide=side).count()
            <= 2 * 2
        )
    for _ in range(2):
        stream_join.close(delivery_feed.stored(), analysis_feed.stored())
    assert values(stream_join.read(), "delivery_id") == [1, 1, 2, 3]


def test_late_rows_are_reported_and_not_treated_as_timeouts(
    spark, tmp_path, progress, output
):
    delivery_feed, analysis_feed = (
        MicroBatchFeed(spark, name, tmp_path)
        for name in ("video_comments", "text_analyses")
    )
    stream_join = DeliveryAnalysisJoin(spark, output)
    delivery_feed.add(make_delivery(1, "slow answer"))
    analysis_feed.add(make_analysis(22, "slow delivery", 0.1))
    for minute in (200, 210, 220):
        delivery_feed.add(make_delivery(minute, f"c{minute}"))
        analysis_feed.add(make_analysis(minute, "other", 0.2))
    delivery_feed.add(make_delivery(0, "slow delivery"))
    analysis_feed.add(make_analysis(30, "slow answer", 0.3))
    stream_join.start(
        delivery_feed.stream, analysis_feed.stream, progress
    ).awaitTermination()
    assert values(stream_join.late_rows.read(), "delivery_id", "analysis_id") == [
        (None, 30),
        (0, None),
    ]
    stream_join.close(delivery_feed.stored(), analysis_feed.stored())
    actual = values(stream_join.read(), "delivery_id", "analysis_id")
    assert actual == [(0, 22), (1, 30), (200, None), (210, None), (220, None)]


def test_new_hot_id_is_salted_on_both_join_sides(spark, tmp_path, progress, output):
    delivery_feed, analysis_feed = (
        MicroBatchFeed(spark, name, tmp_path)
        for name in ("video_comments", "text_analyses")
    )
    stream_join = DeliveryAnalysisJoin(spark, output)
    delivery_feed.add(
        *(
            make_delivery(n, "hot", timestamp=timestamp_at(minutes=70))
            for n in range(60)
        )
    )
    analysis_feed.add(
        *(
            make_analysis(n, "hot", 0.0, analyzed_at=timestamp_at(minutes=71))
            for n in range(60)
        )
    )
    stream_join.start(
        delivery_feed.stream, analysis_feed.stream, progress
    ).awaitTermination()
    assert (
        stream_join.read().count() == stream_join.read().distinct().count() == 60 * 60
    )
    for side in ("left", "right"):
        state_df = spark.read.load(progress.folder, "statestore", joinSide=side)
        assert max(values(state_df.groupBy("key").count(), "count")) < 30


def test_only_hot_ids_are_replicated_in_join_state(spark, tmp_path, progress, output):
    delivery_feed, analysis_feed = (
        MicroBatchFeed(spark, name, tmp_path)
        for name in ("video_comments", "text_analyses")
    )
    stream_join = DeliveryAnalysisJoin(spark, output)
    ids = ["hot"] * 20 + ["quiet", "unanswered"]

    def run_join() -> None:
        hot_ids = find_hot_ids(delivery_feed.stored(), analysis_feed.stored())
        stream_join.start(
            delivery_feed.stream, analysis_feed.stream, progress, crowded=hot_ids
        ).awaitTermination()

    early_delivery = make_delivery(50, "hot", timestamp=timestamp_at(minutes=5))
    delivery_feed.add(
        early_delivery,
        *(
            make_delivery(n, key, timestamp=timestamp_at(minutes=70))
            for n, key in enumerate(ids)
        ),
    )
    analysis_feed.add(
        make_analysis(0, "hot", 0.0, analyzed_at=timestamp_at(minutes=71))
    )
    run_join()
    state_df = spark.read.load(progress.folder, "statestore", joinSide="left").select(
        "value.id"
    )
    assert values(state_df, "id") == ["hot"] * 21 * 3 + ["quiet", "unanswered"]

    # An id that becomes hot after the first start keeps its join key to match its existing state.
    retries = (
        make_analysis(n, "quiet", 0.0, analyzed_at=timestamp_at(minutes=80))
        for n in range(1, 21)
    )
    analysis_feed.add(
        *retries, make_analysis(99, "other", 0.0, analyzed_at=timestamp_at(days=1))
    )
    delivery_feed.add(make_delivery(99, "last", timestamp=timestamp_at(days=1)))
    run_join()
    expected_matches = [(n, 0) for n in range(20)] + [(20, n) for n in range(1, 21)]
    assert values(stream_join.read(), "delivery_id", "analysis_id") == [
        *expected_matches,
        (21, None),
        (50, None),
    ]


@pytest.mark.parametrize("job", ["collector", "relay"])
def test_new_file_with_old_mtime_is_ingested(spark, tmp_path, progress, output, job):
    landing_dir = tmp_path / "landed"
    topic = FolderTopic(spark, output)
    landing_dir.mkdir()

    def write_input_file(file_id: int, days_old: int = 0) -> None:
        row = make_page(file_id, make_thread(str(file_id))) | {
            "http": {"method": "POST"},
            "id": str(file_id),
        }
        (landing_dir / f"{file_id}.json").write_text(
            json.dumps(row | {"fetched_at": iso_timestamp_at()})
        )
        os.utime(
            landing_dir / f"{file_id}.json", (time.time() - days_old * 86_400,) * 2
        )

    def run_job() -> None:
        if job == "relay":
            requests_df = landed.read_relay_requests(
                spark, str(landing_dir), streaming=True
            )
            ingest.start_relay(requests_df, topic, progress).awaitTermination()
        else:
            pages_df = landed.read_thread_pages(spark, str(landing_dir), streaming=True)
            collector = Collector(spark, str(tmp_path / "state"), topic)
            ingest.start_collector(pages_df, collector, progress).awaitTermination()

    write_input_file(1)
    run_job()
    write_input_file(2, days_old=8)
    write_input_file(3)
    run_job()
    assert values(decode_records(topic.read()), "id") == ["1", "2", "3"]


def test_dedupe_keeps_earliest_record_across_partitions(
    spark, tmp_path, progress, output, word_lists
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for batch_name, rows in (
        ("z", [("other", ""), ("a", "love")]),
        ("y", [("a", "hate")]),
    ):
        timestamped_rows = [(*row, iso_timestamp_at()) for row in rows]
        messages_df = spark.createDataFrame(
            timestamped_rows, ["id", "text", "published_at"]
        ).coalesce(1)
        topic.publish(encode_messages(messages_df), batch_name)
    store = CommentStore(spark, str(tmp_path / "store"))
    report = HourlySentiment(spark, output)
    store.merge_new(topic.read())
    assert values(store.read(), "id", "text") == [("a", "love"), ("other", "")]
    report.start(topic.stream(), word_lists, progress).awaitTermination()
    assert values(report.read(), "comments", "mean_score") == [(2, 0.9)]


def test_running_pipeline_propagates_new_pages_to_report(spark, tmp_path, word_lists):
    def ingest_and_read_report(*pages: dict) -> list[tuple]:
        make_df(spark, "thread_pages", pages).write.mode("append").json(
            str(tmp_path / "pages")
        )
        for query in queries:
            # The first call may return after a source poll that started before the input arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        report_df = HourlySentiment(spark, f"{pipeline_dir}/hourly").read()
        return values(report_df, "video_id", "comments", "mean_score")

    (tmp_path / "pages").mkdir()
    pipeline_dir = str(tmp_path / "system")
    urls_df = make_df(spark, "watch_urls", [{"url": "http://x/?v=v"}])
    queries = start_end_to_end(
        urls_df, str(tmp_path / "pages"), word_lists, pipeline_dir, "200 milliseconds"
    )
    try:
        first_result = ingest_and_read_report(
            make_page(1, make_thread("a", "okay")),
            make_page(2, make_thread("x"), video="other"),
        )
        second_result = ingest_and_read_report(
            make_page(3, make_thread("a", "edited"), make_thread("b", "love"))
        )
    finally:
        for query in queries:
            query.stop()
    assert (first_result, second_result) == (
        [("v", 1, 0.0)],
        [("v", 2, pytest.approx(0.45))],
    )


def test_results_do_not_depend_on_batching_or_compaction(spark, folders, monkeypatch):
    def assert_matches_sql(name: str) -> None:
        data_dir = folders["awkward"]
        assert_same_rows(
            getattr(streams, name)(spark, data_dir), run_named_sql(name, data_dir)
        )

    monkeypatch.setattr(streams, "MAX_REPLAY_BATCH_ROWS", 130)
    for module in ("bursts", "ingest", "live_reports"):
        make_compacting_table = partial(KeyedTable, compact_after=2)
        monkeypatch.setattr(
            f"crowdtone.streaming.{module}.KeyedTable", make_compacting_table
        )
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                assert_matches_sql,
                [name for name in sql.names() if name.startswith("stream_")],
            )
        )

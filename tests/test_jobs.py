"""Tests for batch job side outputs and idempotency."""

import gzip
import json
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from inspect import signature
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from crowdtone.jobs import dashboard, store, tables
from crowdtone.jobs.collector import CollectorTotals, collect_comments
from crowdtone.operators.enriched import comment_table, entity_table
from crowdtone.operators.messages import decode_records
from crowdtone.plans.catalog import QUERIES
from crowdtone.plans.tables import export_index_documents
from crowdtone.sources.dataset import Dataset
from crowdtone.sources.topics import FolderTopic
from crowdtone.storage.tables import Snapshot
from tests.samples import (
    timestamp_at,
    make_delivery,
    make_df,
    make_page,
    make_thread,
    iso_timestamp_at,
)
from tests.support import (
    assert_same_rows,
    crash_after_write,
    records,
    run_named_sql,
    values,
)


@pytest.fixture
def awkward(spark, folders) -> Dataset:
    return Dataset(spark, folders["awkward"])


def test_collector_reports_totals_and_publishes_only_new_comments(spark, tmp_path):
    def append_pages(*pages: dict) -> None:
        make_df(spark, "thread_pages", pages).write.mode("append").json(
            str(tmp_path / "pages")
        )

    def run_collector() -> CollectorTotals:
        return collect_comments(urls_df, str(tmp_path / "pages"), str(tmp_path))

    urls = ["https://video.example/watch?v=v"] * 2 + ["https://video.example/v"]
    urls_df = make_df(spark, "watch_urls", [{"url": url} for url in urls])
    append_pages(
        make_page(
            1,
            make_thread("a", "later"),
            make_thread("a", "<b>R&amp;B</b>"),
            make_thread("b", None),
        ),
        make_page(2, make_thread("x"), video="unwatched"),
    )
    expected_failure = pytest.raises(StreamingQueryException, match="power cut")
    with crash_after_write(str(tmp_path / "topic")), expected_failure:
        run_collector()
    append_pages(make_page(3, make_thread("a", "edited"), make_thread("b", "whole")))
    # Simulate a page that was truncated while being written to the landing directory.
    truncated_json = '{"fetch_id": 4, "video_id": "v", "items": [{"id": "c'
    (tmp_path / "pages" / "cut.json").write_text(truncated_json)
    assert (
        run_collector()
        == run_collector()
        == CollectorTotals(2, rejected_threads=1, unusable_urls=1)
    )
    published_df = decode_records(FolderTopic(spark, str(tmp_path / "topic")).read())
    assert values(published_df, "id", "text") == [("a", "R&B"), ("b", "whole")]
    report = Snapshot(spark, str(tmp_path / "report"))
    assert values(report.read("unusable_urls"), "url") == urls[2:]
    assert values(spark.read.parquet(str(tmp_path / "malformed_pages")), "line") == [
        truncated_json
    ]

    # Files are only reprocessed when the set of watched videos changes.
    (tmp_path / "pages" / "cut.json").write_text(
        json.dumps(make_page(5, make_thread("d")), default=str)
    )
    assert run_collector().accepted_comments == 2
    urls_df = urls_df.union(
        make_df(spark, "watch_urls", [{"url": "https://video.example/?v=unwatched"}])
    )
    assert run_collector().accepted_comments == 4


@pytest.mark.parametrize(
    "apply", [store.CommentStore.merge_new, store.CommentStore.upsert_versions]
)
def test_merge_and_upsert_are_idempotent(spark, tmp_path, awkward, apply):
    comment_store = store.CommentStore(spark, str(tmp_path))
    comment_store.initialize(awkward.comments())
    with crash_after_write(comment_store.quarantine.path), pytest.raises(
        OSError, match="power cut"
    ):
        apply(comment_store, awkward.table("topic_records"))
    apply(comment_store, awkward.table("topic_records"))
    first_run_rows = records(comment_store.read())
    comment_store.initialize(awkward.comments())
    apply(comment_store, awkward.table("topic_records"))
    assert_same_rows(comment_store.read(), first_run_rows)
    invalid_rows = [
        row
        for row in run_named_sql("parse_comments", awkward.folder)
        if row["id"] is None
    ]
    offsets = sorted(row["record_offset"] for row in invalid_rows)
    assert values(comment_store.quarantine.read(), "record_offset") == offsets


def test_score_backfill_is_idempotent(spark, tmp_path, awkward, word_lists):
    score_store = store.ScoreStore(spark, str(tmp_path))
    for _ in range(2):
        score_store.initialize(awkward.with_sentiment())
        score_store.fill_missing(word_lists)
    assert_same_rows(
        score_store.read(), run_named_sql("fill_missing_scores", awkward.folder)
    )


def test_compaction_partitions_by_day(spark, tmp_path):
    deliveries = [
        make_delivery(1, "a"),
        make_delivery(2, "a", published_at=iso_timestamp_at(days=1)),
        make_delivery(3, "b", published_at=iso_timestamp_at(days=1)),
        make_delivery(4, "c", published_at="n/a"),
        make_delivery(5, None),
    ]
    compacted = Snapshot(spark, str(tmp_path))
    for _ in range(2):
        store.compact_comments(make_df(spark, "video_comments", deliveries), compacted)
    days = values(store.read_compacted(compacted), "id", "day")
    assert days == [
        ("a", timestamp_at().date()),
        ("b", timestamp_at(days=1).date()),
        ("c", None),
    ]
    assert values(compacted.read("comments/day=2024-01-11"), "id") == ["b"]
    assert values(compacted.read("without_id"), "delivery_id") == [5]


def test_unscored_comments_keep_their_error(spark, tmp_path, awkward):
    output = Snapshot(spark, str(tmp_path))
    tables.build_comment_table(
        awkward.enriched(), awkward.table("text_analyses"), output
    )
    group_cols = "video_id", "status", "error"
    expected = [
        {name: row[name] for name in group_cols} | {"count": row["comments"]}
        for row in run_named_sql("model_coverage", awkward.folder)
        if row["status"] != "scored"
    ]
    assert_same_rows(
        output.read(tables.UNSCORED).groupBy(*group_cols).count(), expected
    )


def test_compressed_export_matches_uncompressed(spark, tmp_path, awkward):
    uncompressed, compressed = (
        Snapshot(spark, str(tmp_path / name)) for name in ("plain", "packed")
    )
    tables.export_tables(awkward.enriched(), uncompressed)
    export_index_documents(spark, awkward.folder, str(tmp_path / "packed"))
    for index in ("comments", "entities"):
        json_bytes = b"".join(
            map(Path.read_bytes, Path(uncompressed.current(), index).glob("*.json"))
        )
        gzip_bytes = b"".join(
            map(Path.read_bytes, Path(compressed.current(), index).glob("*.json.gz"))
        )
        assert sorted(gzip.decompress(gzip_bytes).splitlines()) == sorted(
            json_bytes.splitlines()
        )
        assert len(gzip_bytes) < len(json_bytes) / 3


def test_dashboard_from_stored_float_tables_matches_sql(spark, tmp_path, awkward):
    def drop_mean_columns(rows: list[dict]) -> list[dict]:
        return [
            {k: v for k, v in row.items() if not k.startswith("mean_")} for row in rows
        ]

    output = Snapshot(spark, str(tmp_path))
    enriched_df = awkward.enriched()
    stored_dfs = (
        build_table(enriched_df, ["video_id"])
        for build_table in (comment_table, entity_table)
    )
    dashboard.refresh_dashboard(*stored_dfs, output)
    written_tables = [path.name for path in Path(output.current()).iterdir()]
    assert len(written_tables) == 7
    for name in written_tables:
        expected = run_named_sql(
            name.replace(dashboard.HEADLINES, "refresh_dashboard"), awkward.folder
        )
        assert_same_rows(
            drop_mean_columns(records(output.read(name))), drop_mean_columns(expected)
        )


def test_queries_that_write_output_are_idempotent(spark, tmp_path, awkward):
    def assert_idempotent(name: str) -> None:
        run_query = partial(
            QUERIES[name], spark, awkward.folder, folder=str(tmp_path / name)
        )
        first_run_rows = records(run_query())
        assert first_run_rows and any((tmp_path / name).iterdir())
        assert_same_rows(run_query(), first_run_rows)

    write_queries = [
        name
        for name, query in QUERIES.items()
        if "folder" in signature(query).parameters
    ]
    with ThreadPoolExecutor(5) as pool:
        list(pool.map(assert_idempotent, write_queries))

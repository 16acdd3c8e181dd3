"""Tests that tables stay consistent and readable after failed and repeated writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from crowdtone.schemas import COMMENT, COMMENT_TABLE, ENTITY_TABLE, LONG, STRING, struct
from crowdtone.sinks.targets import COMMENTS, ENTITIES, FolderTarget
from crowdtone.storage import workspace
from crowdtone.storage.tables import (
    AppendTable,
    KeyedTable,
    SchemaConflictError,
    Snapshot,
)
from tests.samples import make_df
from tests.support import values

PAIRS_SCHEMA = struct(key=STRING, n=LONG)


def pairs(spark, *rows: tuple):
    return make_df(
        spark, PAIRS_SCHEMA, [dict(zip(PAIRS_SCHEMA.names, row)) for row in rows]
    )


def get_file_mtimes(folder: Path) -> dict:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append(spark.range(2), "first")
    failing_df = spark.range(2, 6, numPartitions=4).filter(
        assert_true(col("id") < 5).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        table.append(failing_df, "second")
    assert values(table.read(), "id") == [0, 1]
    table.append(spark.range(2, 4), "second")
    table.append(spark.range(2, 4), "second")
    assert values(table.read(), "id") == [0, 1, 2, 3]
    assert values(spark.read.parquet(table.path), "id") == [0, 1, 2, 3]


def test_snapshot_replacement_is_atomic(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path))
    with snapshot.replacing() as folder:
        spark.range(1).write.parquet(f"{folder}/numbers")
    first_version = snapshot.current()
    with pytest.raises(InterruptedError), snapshot.replacing() as folder:
        spark.range(2).write.parquet(f"{folder}/numbers")
        raise InterruptedError
    assert snapshot.read("numbers").count() == 1
    with snapshot.replacing() as folder:
        spark.range(3).write.parquet(f"{folder}/numbers")
    assert snapshot.read("numbers").count() == 3
    assert snapshot.superseded() == [first_version]


@pytest.mark.parametrize("compact_after", [2, 64])
def test_keyed_table_upserts_and_deletes_rows(spark, tmp_path, compact_after):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after)
    assert table.read(PAIRS_SCHEMA).isEmpty()
    table.upsert(pairs(spark, (None, 1), ("a", 1), ("b", 1), ("c", 1)), "job-0")
    table.upsert(
        pairs(spark, (None, 2), ("a", 2)), "job-1", removed=pairs(spark, ("a",), ("b",))
    )
    table.upsert(pairs(spark, ("d", 3)), "job-2")
    table.upsert(pairs(spark, ("d", 99)), "job-2")
    assert dict(values(table.read(), "key", "n")) == {None: 2, "a": 2, "c": 1, "d": 3}
    table.upsert(pairs(spark, ("b", 4)), "job-3", removed=pairs(spark, (None,)))
    assert dict(values(table.read(), "key", "n")) == {"a": 2, "b": 4, "c": 1, "d": 3}
    assert len(table.superseded()) == (2 if compact_after == 2 else 0)
    assert not any(
        old_path in input_file
        for old_path in table.superseded()
        for input_file in table.read().inputFiles()
    )


def test_small_upserts_do_not_rewrite_large_base_and_keep_directory_count_bounded(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=3)
    table.upsert(spark.range(20_000).selectExpr("md5(string(id)) AS key", "0L AS n"))
    [base_dir] = tmp_path.iterdir()
    for batch_id in range(1, 12):
        updates_df = pairs(spark, ("a", batch_id), (f"k{batch_id}", batch_id))
        table.upsert(
            updates_df, f"job-{batch_id}", removed=pairs(spark, (f"k{batch_id - 1}",))
        )
        assert table.has(f"job-{batch_id}") and len(list(tmp_path.iterdir())) <= 8
    assert values(table.read().filter("n > 0"), "key", "n") == [("a", 11), ("k11", 11)]
    assert table.read().count() == 20_002
    assert base_dir.exists() and str(base_dir) not in table.superseded()


def test_ensure_tables_evolves_schema_without_rewriting_files(spark, tmp_path):
    target = FolderTarget(spark, str(tmp_path))
    make_df(spark, COMMENT, [{"id": "a", "like_count": 3}]).write.parquet(
        target.table(COMMENTS).path
    )
    original_mtimes = get_file_mtimes(tmp_path / COMMENTS)
    target.ensure_tables()
    first_run_mtimes = get_file_mtimes(tmp_path)
    target.ensure_tables()
    assert (
        get_file_mtimes(tmp_path) == first_run_mtimes
        and original_mtimes.items() <= first_run_mtimes.items()
    )
    comments_df = target.table(COMMENTS).read()
    entities_df = target.table(ENTITIES).read()
    assert (comments_df.schema, entities_df.schema) == (COMMENT_TABLE, ENTITY_TABLE)
    assert values(comments_df, "id", "like_count", "joy") == [("a", 3, None)]
    assert entities_df.isEmpty()


def test_type_conflict_leaves_both_tables_unchanged(spark, tmp_path):
    target = FolderTarget(spark, str(tmp_path))
    target.append(
        ENTITIES,
        make_df(spark, struct(like_count=STRING), [{"like_count": "3"}]),
        "old",
    )
    original_mtimes = get_file_mtimes(tmp_path)
    with pytest.raises(SchemaConflictError, match="like_count is string, not int"):
        target.ensure_tables()
    assert get_file_mtimes(tmp_path) == original_mtimes


def test_partitioned_table_is_rejected_instead_of_losing_partition_column(
    spark, tmp_path
):
    pairs(spark, ("a", 1)).write.partitionBy("key").parquet(str(tmp_path / "old"))
    with pytest.raises(SchemaConflictError, match="folder names"):
        AppendTable(spark, str(tmp_path / "old")).ensure(PAIRS_SCHEMA)


def test_staging_cleanup_removes_only_staged_files(spark):
    materialized_df = workspace.materialize(spark.range(3))
    with workspace.staged(spark.range(2)) as staged_df:
        [staged_file, *_] = staged_df.inputFiles()
        assert (
            workspace.get_checkpoint_folder(spark).removeprefix("file:") in staged_file
        )
    assert not Path(staged_file.removeprefix("file://")).exists()
    assert materialized_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.get_checkpoint_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))

"""Test the physical plan properties that jobs need to scale to large, skewed tables."""

import re

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from crowdtone.functions.times import DAY
from crowdtone.operators import joins
from crowdtone.plans.catalog import QUERIES
from crowdtone.schemas import TIME, struct
from crowdtone.storage.tables import KeyedTable
from crowdtone.storage.workspace import write_and_read
from crowdtone.streaming.totals import build_time_range_filter
from tests.samples import timestamp_at, make_df
from tests.support import assert_same_rows, run_named_sql, setting, values


@pytest.fixture
def plan_of(spark, folders, capsys):
    def get_physical_plan(name: str) -> str:
        with (
            setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
            setting(spark, "spark.sql.maxMetadataStringLength", 2000),
        ):
            QUERIES[name](spark, folders["awkward"]).explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("extract_video_ids", 0),
        ("parse_analysis", 0),
        ("score_sentiment", 1),
        ("score_entities", 1),
        ("score_emotions", 1),
        ("widen_emotions", 1),
        ("latest_comments", 2),
        ("sentiment_over_time", 3),
        ("emotion_over_time", 3),
        ("backend_agreement", 3),
        ("top_tokens", 3),
        ("top_entities", 4),
        ("entity_shift", 3),
    ],
)
def test_plan_has_no_extra_shuffles_python_udfs_or_nested_loop_joins(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|NestedLoop|Cartesian|SinglePartition", plan)


@pytest.mark.parametrize(
    "name",
    [
        "latest_comments",
        "top_liked_comments",
        "top_tokens",
        "top_entities",
        "widen_emotions",
    ],
)
def test_map_side_reduction_precedes_every_shuffle(plan_of, name):
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan_of(name))
    assert shuffle_inputs
    assert all(
        re.search(r"WindowGroupLimit.*Partial|partial_", line)
        for line in shuffle_inputs
    )


@pytest.mark.parametrize(
    "name, unread",
    [
        ("sentiment_summary", "text|author|entities|published_at"),
        ("emotion_summary", "text|author"),
        ("clean_comment_text", "replies"),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, unread):
    schemas = re.findall("ReadSchema: (.*)", plan_of(name))
    assert schemas and not any(
        re.search(rf"\b({unread}):", schema) for schema in schemas
    )


@pytest.mark.parametrize(
    "name",
    [
        "score_entities",
        "sentiment_shift",
        "upsert_comment_versions",
        "video_keywords",
        "expand_lexicon",
        "entity_groups",
    ],
)
def test_results_match_sql_without_broadcast_joins(spark, folders, monkeypatch, name):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "_ROWS_PER_SALT", 2)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        result_df = QUERIES[name](spark, folders["awkward"])
        assert_same_rows(result_df, run_named_sql(name, folders["awkward"]))


def test_lookup_salts_hot_key_when_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    skewed_df = spark.range(300_000).withColumn("key", expr("if(id % 2 = 0, 0, id)"))
    lookup_df = spark.range(300_000).toDF("key")
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.enabled", False),
    ):
        joined_df = joins.SkewAwareLookup(lookup_df).join(
            skewed_df, lookup_df, ["key"], split_by=["id"]
        )
        partition_sizes = values(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert len(partition_sizes) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 1.5 * min(
        partition_sizes
    )


def test_time_range_filter_pushes_down_disjoint_ranges_for_late_data(
    spark, tmp_path, capsys
):
    def make_time_df(*days: int):
        return make_df(
            spark, struct(time=TIME), [{"time": timestamp_at(days=day)} for day in days]
        )

    stored_df = write_and_read(make_time_df(*range(60)), str(tmp_path / "totals"))
    filtered_df = stored_df.filter(
        build_time_range_filter(make_time_df(3, 59), "time", "time", margin_seconds=DAY)
    )
    assert values(filtered_df, "time") == values(make_time_df(2, 3, 4, 58, 59), "time")
    filtered_df.explain()
    assert "PushedFilters: [Or(" in capsys.readouterr().out
    assert stored_df.filter(
        build_time_range_filter(make_time_df(), "time", "time")
    ).isEmpty()


def test_stored_totals_are_filtered_by_batch_keys_before_shuffle(
    spark, tmp_path, capsys
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for size in (100, 10):
        table.upsert(spark.range(size).withColumn("n", lit(size)))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        filtered_df = table.read(
            only=joins.build_key_filter(spark.range(9, 11), ["id"])
        )
        filtered_df.explain()
    plan_nodes = re.findall(r"Exchange hash|LeftSemi|FileScan", capsys.readouterr().out)
    scan_parents = [
        plan_nodes[i - 1] for i, node in enumerate(plan_nodes) if node == "FileScan"
    ]
    assert set(scan_parents) == {"LeftSemi"}
    assert values(filtered_df, "id", "n") == [(9, 10), (10, 100)]

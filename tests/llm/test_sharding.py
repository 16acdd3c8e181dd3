import zlib
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from crowdtone.llm import queries
from crowdtone.llm.ordering import with_total_before
from crowdtone.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.llm import corpus
from tests.llm.corpus import make_document
from tests.support import assert_same_rows, group_rows_by, records, values


def assert_balanced_contiguous_shards(rows: list[dict], num_shards: int) -> None:
    by_shard = group_rows_by(rows, "shard")
    slots = [
        sorted(row["slot"] for row in by_shard.get(shard, []))
        for shard in range(num_shards)
    ]
    assert sum(map(len, slots)) == len(rows)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    curve_indices = [
        row["curve_index"]
        for row in sorted(rows, key=lambda r: (r["shard"], r["slot"]))
    ]
    assert curve_indices == sorted(curve_indices)


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    grid = spark.createDataFrame(product(range(2**bits), repeat=dimensions))
    index = hilbert_index([col(name) for name in grid.columns], bits)
    path = values(grid.withColumn("index", index), "index", *grid.columns)
    assert [point[0] for point in path] == list(range(2 ** (bits * dimensions)))
    assert all(
        sum(abs(a - b) for a, b in zip(p[1:], q[1:])) == 1 for p, q in pairwise(path)
    )


def test_running_totals_span_partitions_with_one_shuffle(spark):
    df = spark.range(3_000).selectExpr("nullif(id % 3, 0) AS kind", "id", "id % 5 AS w")
    totals_df = with_total_before(df, ["kind", "id"], col("w"))
    total = 0
    for _, _, weight, prefix_sum in values(totals_df, "kind", "id", "w", "before"):
        assert prefix_sum == total
        total += weight
    assert (
        totals_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert totals_df.select(spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("folder", ["corpus_dir", "empty_dir"])
def test_assigns_each_document_to_exactly_one_shard(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = records(queries.shard_assignments(spark, data_dir))
    assert_balanced_contiguous_shards(rows, 8)
    expected = [
        {
            "doc_id": row["doc_id"],
            "size": len(text_bytes) + 1,
            "text_crc32": zlib.crc32(text_bytes),
        }
        for row in corpus.stored(data_dir)
        for text_bytes in [(row["text"] or "").encode()]
    ]
    columns = "doc_id", "size", "text_crc32"
    assert_same_rows([{name: row[name] for name in columns} for row in rows], expected)


def test_skewed_cell_is_split_across_shards(spark):
    rows = corpus.make_edge_case_documents() + [
        make_document(n, "the same") for n in range(100, 1_000)
    ]
    documents = corpus.add_conflicting_columns(corpus.make_df(spark, rows)).withColumn(
        "shard", lit("old")
    )
    assigned = corpus.check_and_drop_conflicting_columns(
        assign_shards(documents, ["source", "n_chars"], 7)
    )
    assert_balanced_contiguous_shards(assigned, 7)
    assert_same_rows([{name: row[name] for name in rows[0]} for row in assigned], rows)


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    column_exprs = (
        "id as doc_id",
        "'' as text",
        "pow(2, id % 32) as x",
        "id div 32 as y",
    )
    write_shards(
        spark.range(1_024).selectExpr(*column_exprs),
        str(tmp_path / "out"),
        ["x", "y"],
        16,
    )
    files = [pq.read_table(path).to_pydict() for path in tmp_path.rglob("*.parquet")]
    for name, value in (("x", 8.0), ("y", 20)):
        assert sum(
            min(file[name]) <= value <= max(file[name]) for file in files
        ) < 0.4 * len(files)

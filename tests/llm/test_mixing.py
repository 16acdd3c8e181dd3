import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from crowdtone.llm import queries
from crowdtone.llm.mixing import mix_sources, plan_mix
from tests.llm import corpus
from tests.llm.corpus import make_document
from tests.support import assert_same_rows, group_rows_by, records, setting

WEIGHTS_SCHEMA = "source string, weight double"


def redistribute_targets(sizes: list[int], weights: list[int]) -> list[float]:
    targets = [1.5 * sum(sizes) * weight / sum(weights) for weight in weights]
    while excess := sum(
        max(0, target - 2 * size) for target, size in zip(targets, sizes)
    ):
        uncapped_weights = [
            weight * (t < 2 * size) for t, size, weight in zip(targets, sizes, weights)
        ]
        targets = [
            min(t, 2 * s) + excess * w / sum(uncapped_weights)
            for t, s, w in zip(targets, sizes, uncapped_weights)
        ]
    return targets


def test_sampled_sizes_approximate_redistributed_targets(spark, corpus_dir):
    rows = records(queries.source_mix(spark, corpus_dir))
    expected_sizes = [
        {"doc_id": row["doc_id"], "size": len((row["text"] or "").encode().split())}
        for row in corpus.stored(corpus_dir)
    ]
    assert_same_rows(
        [{"doc_id": row["doc_id"], "size": row["size"]} for row in rows], expected_sizes
    )
    rows_by_source = group_rows_by(rows, "source")
    sources = [
        rows_by_source[name]
        for name in sorted(rows_by_source, key=lambda name: (name is None, name))
    ]
    sizes = [sum(row["size"] for row in source) for source in sources]
    targets = redistribute_targets(sizes, [(3, 1, 2)[n % 3] for n in range(len(sizes))])
    assert (
        0 < sum(target == 2 * size for target, size in zip(targets, sizes)) < len(sizes)
    )
    for source, size, target in zip(sources, sizes, targets):
        assert all(
            (r["source_size"], r["target"]) == (size, pytest.approx(target))
            for r in source
        )
        deviation = abs(sum(row["taken"] for row in source) - target)
        assert deviation <= max(row["size"] for row in source) / 2
        assert {row["copies"] for row in source} <= {
            target // size,
            min(target // size + 1, 2),
        }


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    documents = corpus.make_df(spark, [make_document(n, "word") for n in range(6_000)])
    weights = spark.createDataFrame([("a", 1.0)], WEIGHTS_SCHEMA)
    quality = lit([1.0, 4.0, None])[(col("doc_id") % 3).cast("int")]

    def get_upsampled_ids(df) -> list[int]:
        plan = plan_mix(df, weights, volume=1.1, quality=quality)
        return sorted(row.doc_id for row in plan.filter("copies = 2").collect())

    upsampled_ids = get_upsampled_ids(documents)
    low_count, high_count, null_count = np.bincount(
        np.array(upsampled_ids) % 3, minlength=3
    )
    assert (low_count + high_count, null_count) == (
        600,
        0,
    ) and 2.8 < high_count / low_count < 4.6
    with setting(spark, "spark.sql.adaptive.enabled", False):
        assert get_upsampled_ids(documents.repartition(5)) == upsampled_ids


def test_upsampling_repeats_rows_unchanged(spark, no_broadcasts):
    rows = corpus.make_edge_case_documents()
    documents = corpus.add_conflicting_columns(corpus.make_df(spark, rows)).withColumn(
        "copies", lit(9)
    )
    weights = spark.createDataFrame(
        [("a", 1.0), (None, 1.0), ("b", None)], WEIGHTS_SCHEMA
    )
    mixed = corpus.check_and_drop_conflicting_columns(
        mix_sources(documents, weights, volume=5)
    )
    assert_same_rows(
        mixed, [row | {"copies": 9} for row in rows * 2 if row["source"] != "b"]
    )


def test_duplicate_rows_are_sampled_individually(spark):
    documents = corpus.make_df(spark, [make_document(1, "two words")] * 10)
    assert (
        mix_sources(
            documents, spark.createDataFrame([("a", 1.0)], WEIGHTS_SCHEMA), 1.5
        ).count()
        == 15
    )


def test_handles_empty_corpus_and_blank_text(spark, empty_dir, tmp_path):
    assert queries.source_mix(spark, empty_dir).isEmpty()
    [row] = queries.source_mix(
        spark, corpus.write_documents(tmp_path, [make_document(1, " ")])
    ).collect()
    assert (row.source_size, row.target, row.taken) == (0, 0.0, 0)

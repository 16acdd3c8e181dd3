import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from crowdtone.llm import queries
from crowdtone.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates
from tests.llm import corpus
from tests.llm.corpus import make_document
from tests.support import assert_same_rows, crash_after_write, values


@pytest.mark.parametrize("folder", ["corpus_dir", "empty_dir"])
def test_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = corpus.run_sql(queries.EXACT_COPIES_SQL, data_dir)
    assert_same_rows(queries.exact_copies(spark, data_dir), expected)


def test_hash_collisions_do_not_merge_texts_across_crash_and_restart(spark, tmp_path):
    source_dir = tmp_path / "landed files"
    job_dir = str(tmp_path / "job")
    corpus.write_documents(
        source_dir,
        [make_document(5, "ab"), make_document(6, "cd"), make_document(7, "cd")],
        "first",
    )
    job = ExactDeduplicator(
        spark,
        str(source_dir),
        job_dir,
        digest=lambda text: length(text).cast("string").cast("binary"),
    )
    with crash_after_write(f"{job_dir}/ledger"), pytest.raises(StreamingQueryException):
        job.start().awaitTermination()
    corpus.write_documents(
        source_dir,
        [make_document(1, "ab"), make_document(8, "cd"), make_document(9, "ef")],
        "backfill",
    )
    os.utime(source_dir / "backfill.parquet", (1e9, 1e9))
    job.start().awaitTermination()
    assert values(job.decisions(), "doc_id", "keep_id", "group_size", "kept") == [
        (1, 1, 2, True),
        (5, 1, 2, False),
        (6, 6, 3, True),
        (7, 6, 3, False),
        (8, 6, 3, False),
        (9, 9, 1, True),
    ]


def test_keeps_one_row_per_duplicate_group_of_any_size(spark, no_broadcasts):
    rows = corpus.make_edge_case_documents() + [
        make_document(n, "a  crowd") for n in range(100, 600)
    ]
    deduplicated = drop_exact_duplicates(
        corpus.add_conflicting_columns(corpus.make_df(spark, rows))
    )
    deduplicated = corpus.check_and_drop_conflicting_columns(deduplicated)
    assert all(row in rows for row in deduplicated)
    assert corpus.ids(deduplicated) == dict.fromkeys(
        [-8, 1, 3, 4, 6, 9, 10, 11, 100, None], 1
    ) | {7: 2}

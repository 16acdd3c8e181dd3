import pytest
from pyspark.sql.functions import col

from crowdtone.llm import queries
from crowdtone.llm.boilerplate import remove_boilerplate
from tests.llm import corpus
from tests.llm.corpus import make_document
from tests.support import assert_same_rows, records


def test_matches_sql(spark, corpus_dir, empty_dir):
    for data_dir in (empty_dir, corpus_dir, corpus.get_test_data_dir("sf0.01")):
        expected = corpus.run_sql(queries.WITHOUT_BOILERPLATE_SQL, data_dir)
        assert_same_rows(queries.without_boilerplate(spark, data_dir), expected)
    assert any(row["removed_lines"] for row in expected)


def test_removes_license_lines_and_keeps_infrequent_lines(spark, tmp_path):
    # Synthetic pages for 20 sites. Each line maps to the number of sites that contain it.
    site_counts = {
        "A saying that a few sites quote.": 3,
        "Licensed under CC BY-NC 4.0.": 4,
        "All rights reserved.": 6,
        "Released under the MIT License.": 8,
    }

    def make_page_text(site: int, lines: list[str]) -> str:
        return "\n".join(
            [
                corpus.generate_text(site),
                *(line for line in lines if site < site_counts[line]),
            ]
        )

    rows = [
        make_document(site, make_page_text(site, list(site_counts)), f"s{site}")
        for site in range(20)
    ]
    cleaned_df = queries.without_boilerplate(
        spark, corpus.write_documents(tmp_path, rows)
    )
    expected = {
        site: make_page_text(site, ["A saying that a few sites quote."])
        for site in range(20)
    }
    assert {row["doc_id"]: row["text"] for row in records(cleaned_df)} == expected


def test_counts_distinct_sites_not_occurrences(spark, no_broadcasts):
    cases = [
        (make_document(1, "shared\nlocal\n\nshared ", "a"), "local\n", 4, 2),
        (make_document(1, "local\n\tshared\r", "a"), "local", 2, 1),
        *[(make_document(2, "shared", "b"), "", 1, 1)] * 2,
        (make_document(None, "\nshared\nlocal", None), "\nlocal", 3, 1),
        (make_document(4, "local", None), "local", 1, 0),
        (make_document(5, "", "c"), "", 1, 0),
        (make_document(6, None, "c"), None, 0, 0),
    ]
    docs_df = corpus.add_conflicting_columns(
        corpus.make_df(spark, [row for row, *_ in cases])
    )
    expected = [
        row | {"text": text, "n_lines": num_lines, "removed_lines": num_removed}
        for row, text, num_lines, num_removed in cases
    ]
    cleaned_df = remove_boilerplate(docs_df, col("source"), min_sites=3)
    assert_same_rows(corpus.check_and_drop_conflicting_columns(cleaned_df), expected)


@pytest.mark.parametrize("precision", [4, 12])
def test_threshold_is_exact_with_low_precision_sketches(spark, precision):
    site_counts = [5, *range(190, 210), 900]
    rows = [
        make_document(
            site,
            "\n".join(str(count) for count in site_counts if site < count),
            f"s{site}",
        )
        for site in range(900)
    ]
    cleaned_df = remove_boilerplate(
        corpus.make_df(spark, rows), col("source"), 200, precision
    )
    remaining_counts = {
        int(line) for row in records(cleaned_df) for line in row["text"].split()
    }
    assert remaining_counts == {count for count in site_counts if count < 200}

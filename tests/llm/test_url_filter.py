import numpy as np
import pytest

from crowdtone.llm import queries
from crowdtone.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls, propagate_trust
from tests.llm import corpus
from tests.support import assert_same_rows, records, values

# All hosts and pages in these tests are synthetic.
PAGES_SCHEMA = "url string, html string"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.NET/en/X?q=/#top",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
        ("x://org/fr/a://b\nc", "org", "/fr/a://b\nc", "org/fr/", ALLOW),
        *[("http://example.com/de/1", "example.com", "/de/1", "example.com/de/", BLOCK)]
        * 2,
        ("http://É.example.com/de", "É.example.com", "/de", None, ALLOW),
        ("http://quiet.net?/", "quiet.net", "", None, ALLOW),
        ("http://a.net:80/", "a.net:80", "/", None, ALLOW),
        ("example.net/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages = corpus.add_conflicting_columns(
        spark.createDataFrame([(url, None) for url, *_ in cases], PAGES_SCHEMA)
    )
    verdicts_df = filter_urls(pages, queries.URL_RULES).drop(
        "html", "trust", "distrust"
    )
    columns = "url", "host", "path", "rule", "verdict"
    assert_same_rows(
        corpus.check_and_drop_conflicting_columns(verdicts_df),
        [dict(zip(columns, case)) for case in cases],
    )


def test_hosts_are_classified_by_outbound_links(spark):
    html_by_host = {
        "good.test": '<a href="https://FRIEND.test/x">',
        "friend.test": "<A class=x HREF=//bad.test>",
        "feeder.test": "x" * 200_000 + "<a href='http://bad.test/'><a href='/own'>",
        "farm.test": '<a href="http://feeder.test"><a href="http://good.test">',
        "bad.test": '<a href="http://victim.test">',
        "victim.test": '<img src="http://bad.test">',
    }
    pages = spark.createDataFrame(
        [(f"http://{h}/", html) for h, html in html_by_host.items()], PAGES_SCHEMA
    )
    seeds = spark.createDataFrame([("good.test", ALLOW)], "host string, verdict string")
    verdicts_df = filter_urls(pages, [Rule(BLOCK, "bad.test")], seeds)
    blocked_hosts = values(verdicts_df.filter(f"verdict = '{BLOCK}'"), "host")
    assert blocked_hosts == ["bad.test", "farm.test", "feeder.test"]


def test_unrelated_seeds_do_not_affect_distrust_propagation(spark):
    html_by_host = {"b.test": '<a href="//a.test">', "c.test": '<a href="//b.test">'}
    pages = spark.createDataFrame(
        [(f"http://{h}/", html) for h, html in html_by_host.items()], PAGES_SCHEMA
    )
    hosts = ["a.test", *(f"{n}.test" for n in range(9_999))]
    seeds = spark.createDataFrame(
        [(host, BLOCK) for host in hosts], ["host", "verdict"]
    )
    assert values(filter_urls(pages, [], seeds), "host", "verdict", "distrust") == [
        ("b.test", BLOCK, pytest.approx(0.15 * 0.85)),
        ("c.test", BLOCK, pytest.approx(0.15 * 0.85**2)),
    ]


def test_scores_match_exact_pagerank_solution(spark, no_broadcasts):
    edges = [(0, 1), (1, 2), (2, 0), (2, 3), (3, 1), (4, 3), (0, 3)]
    adjacency = np.zeros((5, 5))
    adjacency[tuple(zip(*edges))] = 1
    links = spark.createDataFrame(
        [(str(a), str(b)) for a, b in edges * 2], ["origin", "target"]
    )
    seeds = spark.createDataFrame([("0", ALLOW), ("3", BLOCK)], ["host", "verdict"])
    scores = propagate_trust(links, seeds, damping=0.2, tolerance=1e-3)
    actual = values(scores, "host", "trust", "distrust")
    for column, matrix, seed in ((1, adjacency, 0), (2, adjacency.T, 3)):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(5) - 0.2 * transition_matrix.T, 0.8 * np.eye(5)[seed]
        )
        assert [row[column] for row in actual] == pytest.approx(expected, abs=1e-3)


def test_every_page_gets_a_verdict(spark):
    data_dir = corpus.get_test_data_dir("sf0.01")
    rows = records(queries.url_verdicts(spark, data_dir))
    pages = corpus.stored(data_dir, "pages")
    assert sorted(row["page_id"] for row in rows) == sorted(
        page["page_id"] for page in pages
    )
    assert {row["verdict"] for row in rows} == {ALLOW, BLOCK}


def test_handles_empty_pages_and_rules(spark):
    assert filter_urls(spark.createDataFrame([], PAGES_SCHEMA), []).isEmpty()

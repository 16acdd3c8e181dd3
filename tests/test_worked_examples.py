"""Tests that compare query results on a small synthetic dataset with hand-calculated values."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from crowdtone.plans.catalog import QUERIES
from crowdtone.schemas import EMOTIONS
from crowdtone.storage.tables import Snapshot
from tests.samples import (
    LEXICON,
    make_analysis,
    timestamp_at,
    make_delivery,
    write_input_tables,
    make_page,
    make_record,
    make_thread,
    iso_timestamp_at,
)
from tests.support import assert_same_rows, records

# Each case is (query name, row filter, selected columns, expected rows).
CASES = [
    # "a" is published exactly 48 hours before the timeline mark, "b" at it, "d" exactly 48 after.
    (
        "sentiment_shift",
        "true",
        "scored_before scored_after shift",
        [(1, 2, -0.25 - 0.75)],
    ),
    (
        "entity_shift",
        "entity_name = 'Ada'",
        "mentions_before mentions_after shift",
        [(2, 1, -1.0)],
    ),
    ("emotion_shift", "emotion = 'joy'", "mean_before mean_after", [(0.75, 0.25)]),
    (
        "top_entities",
        "true",
        "rank entity_name comments mentions mean_salience",
        [(1, "Ada", 2, 3, 0.5), (2, "Acme", 1, 1, 0.5)],
    ),
    (
        "entity_type_summary",
        "entity_type = 'PERSON'",
        "entity_sentiment_label share",
        [("very positive", 1 / 3), ("positive", 1 / 3), ("negative", 1 / 3)],
    ),
    (
        "entity_sentiment_over_time",
        "entity_name = 'Ada'",
        "week comments mean_score weighted_score",
        [(date(2024, 1, 8), 2, 0.5 / 3, (0.5625 + 0.0625 - 0.25) / 1.5)],
    ),
    (
        "trending_entities",
        "true",
        "rank entity_name rise",
        [(1, "Ada", 2), (2, "Acme", 1)],
    ),
    (
        "polarizing_entities",
        "true",
        "entity_name positive polarization",
        [("Ada", 2, 2 / 3)],
    ),
    ("entity_comment_disagreement", "true", "id entity_name", [("b", "Acme")]),
    (
        "entity_emotion_profile",
        "entity_name = 'Ada'",
        "emotion share",
        [("joy", 0.5), ("fear", 0.5)],
    ),
    (
        "emotion_over_time",
        "emotion = 'joy'",
        "day mean_score top_comments",
        [(date(2024, 1, 8), 0.75, 1), (date(2024, 1, 10), 0.25, 0)],
    ),
    (
        "sentiment_emotion_crosstab",
        "sentiment_label = 'very positive'",
        "most_relevant_emotion share",
        [("joy", 0.5), (None, 0.5)],
    ),
    (
        "like_weighted_sentiment",
        "true",
        "total_weight weighted_score",
        [(8, (3 - 0.5 + 2) / 8)],
    ),
    (
        "score_magnitude_grid",
        "score_from = 0.75",
        "magnitude_from comments",
        [(1.0, 2)],
    ),
    (
        "top_liked_comments",
        "sentiment_label = 'very positive'",
        "rank id",
        [(1, "a"), (2, "d")],
    ),
    (
        "author_profiles",
        "true",
        "author comments mean_score",
        [("ann", 2, 0.125), ("bo", 1, 0.0)],
    ),
    (
        "ingest_lag",
        "band != 'early'",
        "band max_lag_seconds",
        [("hour", 120.0), ("older", 48 * 3600 + 60.0)],
    ),
    (
        "backend_agreement",
        "service_label = 'negative'",
        "lexicon_label mean_gap",
        [("very negative", 0.4)],
    ),
    (
        "label_keywords",
        "sentiment_label = 'negative'",
        "rank word weight",
        [(1, "hate", 1 / 10), (2, "song", 1 / 11)],
    ),
    ("video_keywords", "video_id = 'w'", "word weight", [("drums", 2 * math.log(2))]),
    # "tune" co-occurs only with "good", so its distance from 0.6 halves in each of five iterations.
    ("expand_lexicon", "word = 'tune'", "estimate", [(0.6 * 31 / 32,)]),
    (
        "parse_analysis",
        "true",
        "status sentiment_label",
        [("ok", "positive"), ("error", None), ("corrupt", None)],
    ),
    (
        "upsert_comment_versions",
        "action != 'kept'",
        "id text like_count action",
        [("a", "love song", 9, "updated"), ("new", None, None, "inserted")],
    ),
    (
        "watch_coverage",
        "true",
        "video_id links pages status",
        [
            ("v", 2, 1, "watched"),
            ("w", 0, 1, "not requested"),
            ("x", 1, 0, "never polled"),
            (None, 1, 0, "unusable link"),
        ],
    ),
    (
        "topic_health",
        "records = 4",
        "corrupt without_id without_time without_text",
        [(1, 1, 1, 1)],
    ),
    ("service_health", "true", "calls failed top_error", [(7, 3, "timeout")]),
    ("comment_revisions", "true", "id last_label shift", [("b", "very positive", 1.6)]),
]
# Each case is (query name, side output table, selected columns, expected rows).
SIDE_OUTPUTS = [
    ("validate_threads", "quarantine", "id missing_field", [("b", "likeCount")]),
    ("parse_comments", "corrupt_records", "record_offset value", [(12, b"{oops")]),
    (
        "emotion_clusters",
        "clusters",
        "comments joy fear",
        [(1, 0.75, 0.25), (1, 0.25, 0.75)],
    ),
]


def make_entity(name: str, salience: float, score: float) -> dict:
    entity_type = "PERSON" if name == "Ada" else "ORGANIZATION"
    return {
        "name": name,
        "type": entity_type,
        "salience": salience,
        "sentiment_score": score,
    }


def make_prediction(prediction_id: int, comment_id: str, **scores: float) -> dict:
    label_scores = [
        {"label": name, "score": scores.get(name, 0.0)} for name in EMOTIONS
    ]
    return {
        "prediction_id": prediction_id,
        "id": comment_id,
        "predictions": label_scores,
    }


@pytest.fixture(scope="module")
def landed(tmp_path_factory) -> str:
    high_magnitude = {"document_sentiment_magnitude": 1.25}
    payloads = [
        json.dumps({"document_sentiment_score": 0.6}),
        json.dumps({"error": "quota"}),
        "{",
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("worked"),
        lexicon=LEXICON,
        video_comments=[
            make_delivery(1, "a", text="love song", author="ann", like_count=3)
            | {"published_at": iso_timestamp_at(hours=-48)},
            make_delivery(2, "b", text="hate song", author="ann"),
            make_delivery(
                3,
                "c",
                text="okay",
                author="bo",
                published_at=iso_timestamp_at(hours=48, seconds=-1),
            ),
            make_delivery(
                4,
                "d",
                text="good tune",
                like_count=1,
                published_at=iso_timestamp_at(hours=48),
            ),
            make_delivery(
                5,
                "e",
                text="drums drums song",
                video_id="w",
                published_at=iso_timestamp_at(days=9),
            ),
            make_delivery(6, "b", text="glad"),
        ],
        text_analyses=[
            make_analysis(
                1,
                "a",
                0.75,
                entities=[
                    make_entity("Ada", 0.75, 0.75),
                    make_entity("Ada", 0.25, 0.25),
                ],
            )
            | high_magnitude,
            make_analysis(
                2,
                "b",
                -0.5,
                entities=[make_entity("Ada", 0.5, -0.5), make_entity("Acme", 0.5, 0.5)],
            ),
            make_analysis(3, "c", 0.0),
            make_analysis(4, "d", 1.0) | high_magnitude,
            *(
                make_analysis(5 + n, "e", None, error="timeout" if n else "quota")
                for n in range(3)
            ),
        ],
        emotion_predictions=[
            make_prediction(1, "a", joy=0.75, fear=0.25),
            make_prediction(2, "b", joy=0.25, fear=0.75),
        ],
        analysis_payloads=[
            {"payload_id": n, "id": "a", "payload": payload}
            for n, payload in enumerate(payloads)
        ],
        topic_records=[
            make_record(10, id="a", like_count=9),
            make_record(11, id="new", published_at=iso_timestamp_at()),
            make_record(12, b"{oops"),
            make_record(13, text="whose?"),
        ],
        timeline_marks=[{"mark_id": 1, "name": "release", "marked_at": timestamp_at()}],
        watch_urls=[
            {"url": f"https://video.example/?v={video_id}"}
            for video_id in ("v", "v", "x", "")
        ],
        thread_pages=[
            make_page(1, make_thread("a"), make_thread("b", likeCount=None)),
            make_page(2, video="w"),
        ],
    )


@pytest.fixture(scope="module")
def found(spark, landed) -> dict:
    def run_query(query_name: str, condition: str, columns: str) -> list[dict]:
        return records(
            QUERIES[query_name](spark, landed).filter(condition).select(columns.split())
        )

    with ThreadPoolExecutor(5) as pool:
        return {case[0]: pool.submit(run_query, *case[:3]) for case in CASES}


def named(columns: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.mark.parametrize("case", CASES, ids=lambda case: case[0])
def test_query_returns_expected_rows(found, case):
    name, _, columns, expected_rows = case
    assert_same_rows(found[name].result(), named(columns, expected_rows))


@pytest.mark.parametrize("name, table, columns, rows", SIDE_OUTPUTS)
def test_side_outputs(spark, landed, tmp_path, name, table, columns, rows):
    QUERIES[name](spark, landed, str(tmp_path))
    side_output_df = Snapshot(spark, str(tmp_path)).read(table)
    assert_same_rows(side_output_df.select(columns.split()), named(columns, rows))


def test_saved_topics_match_topic_assignments(spark, landed, tmp_path):
    assignments_df = QUERIES["comment_topics"](spark, landed, str(tmp_path))
    topic_counts_df = (
        assignments_df.groupBy("topic", "topic_words")
        .count()
        .withColumnRenamed("count", "comments")
    )
    assert_same_rows(
        Snapshot(spark, str(tmp_path)).read("topics"), records(topic_counts_df)
    )

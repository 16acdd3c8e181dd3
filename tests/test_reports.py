"""Test reports with edge case inputs and with parameters the catalog queries do not use."""

import json
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from crowdtone.learning import text_models
from crowdtone.operators.answers import label_sentiment
from crowdtone.operators.components import connected_components
from crowdtone.operators.ranking import top_per_group
from crowdtone.reports import emotions, examples, network, sentiment, words
from crowdtone.reports.change_points import sentiment_change_points
from crowdtone.reports.correlations import emotion_correlations
from crowdtone.schemas import ANALYSIS, DOUBLE, EMOTIONS, LONG, STRING, TIME, struct
from crowdtone.sources.dataset import Dataset
from crowdtone.storage.tables import Snapshot
from crowdtone.storage.workspace import materialize
from tests.samples import timestamp_at, make_df, make_text_df
from tests.support import assert_same_rows, records, setting, values


@pytest.fixture(scope="module")
def enriched(spark, folders):
    return materialize(Dataset(spark, folders["awkward"]).enriched())


def make_daily_comments(spark, *daily_scores: list[float]):
    """Build comments for one video from lists of scores, one list per consecutive day."""
    rows = [
        {
            "video_id": "v",
            "published_at": timestamp_at(days=day),
            "sentiment_score": score,
        }
        for day, scores in enumerate(daily_scores)
        for score in scores
    ]
    schema = struct(video_id=STRING, published_at=TIME, sentiment_score=DOUBLE)
    return label_sentiment(make_df(spark, schema, rows))


@pytest.mark.parametrize(
    "report",
    [
        sentiment.sentiment_summary,
        sentiment.rolling_sentiment,
        sentiment.score_quantiles,
        sentiment_change_points,
        emotions.emotion_summary,
        words.top_tokens,
        examples.latest_comments,
        examples.sample_comments,
    ],
)
def test_ungrouped_report_matches_grouped_report_for_single_video(enriched, report):
    ungrouped_df = report(
        enriched.filter("video_id = 'calm'").drop("video_id").repartition(5), by=[]
    )
    assert_same_rows(
        ungrouped_df,
        records(report(enriched).filter("video_id = 'calm'").drop("video_id")),
    )


def test_spike_requires_double_the_negative_share_of_previous_seven_days(spark):
    baseline = [-1.0] * 3 + [0.0] * 9
    doubled = [-1.0] * 3 + [-0.2] * 3
    in_window_df = sentiment.sentiment_spikes(
        make_daily_comments(spark, baseline, *[[]] * 6, doubled)
    )
    out_of_window_df = sentiment.sentiment_spikes(
        make_daily_comments(spark, baseline, *[[]] * 7, doubled)
    )
    assert (values(in_window_df, "spike"), values(out_of_window_df, "spike")) == (
        [False, True],
        [False, False],
    )


def test_change_points_detect_sentiment_dip(spark):
    comments_df = make_daily_comments(
        spark, *([score] * 9 for score in (1.0, 1.0, -1.0, 0.5, 0.5))
    )
    periods_df = sentiment_change_points(comments_df)
    assert [n for _, n in values(periods_df, "first_day", "scored")] == [18, 9, 18]


def test_search_parameters_are_optional(spark):
    comments_df = make_text_df(spark, "The AUDIO!", "audio_intro", None)
    matches_df = examples.search_comments(comments_df, ["the", "Audio"])
    assert values(matches_df, "id", "matched_terms") == [(0, "audio the")]
    assert values(examples.search_comments(comments_df, filters={"id": 2}), "id") == [2]


def test_correlations_are_numerically_stable_for_low_variance_scores(spark):
    rng = np.random.default_rng(0)
    scores = 0.9 + 1e-6 * (rng.random((200, 28)) + rng.random((200, 1)))
    rows = [dict(zip(EMOTIONS, row)) for row in scores]
    for row in rows[:60]:
        row["joy"] = None
    comments_df = make_df(
        spark, struct(**dict.fromkeys(EMOTIONS, DOUBLE)), rows
    ).repartition(3)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        correlations_df = emotion_correlations(comments_df)
        pair = correlations_df.filter(
            "emotion_a = 'joy' AND emotion_b = 'love'"
        ).first()
    expected = np.corrcoef(
        *(scores[60:, EMOTIONS.index(name)] for name in ("joy", "love"))
    )[0, 1]
    assert (pair.comments, pair.correlation) == (140, pytest.approx(expected, abs=1e-9))


def test_frequent_tokens_when_vocabulary_exceeds_sketch_capacity(spark):
    text = expr("if(id % 450 = 0, 'often', if(id % 1100 = 1, 'seldom', string(id)))")
    comments_df = spark.range(200_000, numPartitions=5).select(text.alias("text"))
    [row] = records(words.frequent_tokens(comments_df))
    assert (row["word"], row["total_words"]) == ("often", 200_000)
    assert row["occurrences"] == pytest.approx(445, abs=100)


def test_frequent_tokens_with_empty_partitions(spark):
    with setting(spark, "spark.sql.adaptive.enabled", False):
        result_df = words.frequent_tokens(make_text_df(spark, "echo echo").coalesce(1))
        assert values(result_df, *result_df.columns) == [("echo", 2, 2)]


def test_top_per_group_above_window_group_limit_threshold(spark):
    df = spark.range(5000).withColumn("side", col("id") % 2)
    top_df = top_per_group(df, ["side"], ["id"], 1200)
    assert values(top_df, "id", "rank") == [(i, i // 2 + 1) for i in range(2400)]


def test_connected_components_converges_quickly_on_long_chains(spark, tmp_path):
    nodes = Random(0).sample(range(1000), 1000)
    chains = nodes[:700], sorted(nodes[700:])
    edges = [{"a": a, "b": b} for chain in chains for a, b in zip(chain, chain[1:])]
    components_df = connected_components(
        make_df(spark, struct(a=LONG, b=LONG), edges), str(tmp_path)
    )
    assert Counter(values(components_df, "root")) == {
        min(chain): len(chain) - 1 for chain in chains
    }
    assert len(list(tmp_path.iterdir())) <= 15


@pytest.mark.parametrize("copies", [1, 2])
def test_large_entity_list_is_not_exploded_into_pairs(spark, copies):
    all_entities = [{"name": f"e{i}", "type": "OTHER"} for i in range(20_000)]
    entity_lists = [
        *[all_entities] * copies,
        all_entities[:2],
        *([entity] for entity in all_entities),
    ]
    rows = [{"entities": entities, "sentiment_score": 0.0} for entities in entity_lists]
    comments_df = materialize(
        make_df(spark, struct(ANALYSIS, sentiment_score=DOUBLE), rows)
    )
    assert values(
        network.entity_pairs(comments_df, copies + 1), "name_a", "name_b"
    ) == [("e0", "e1")]
    ranks = records(network.entity_pagerank(comments_df, iterations=2))
    assert {row["neighbours"] for row in ranks} == {19_999}
    assert sum(row["centrality"] for row in ranks) == pytest.approx(1)
    sizes = Counter(values(network.entity_groups(comments_df), "group_size"))
    assert sizes == ({20_000: 20_000} if copies == 2 else {1: 19_998, 2: 2})


@pytest.mark.parametrize(
    "kind, answer, right, wrong",
    [
        ("sentiment", "sentiment_score", 1.0, -1.0),
        ("emotion", "most_relevant_emotion", "joy", "fear"),
    ],
)
def test_saved_model_reproduces_predictions_without_label_leakage(
    spark, tmp_path, kind, answer, right, wrong
):
    train, predict, evaluate = (
        getattr(text_models, name)
        for name in (f"train_{kind}_model", f"predict_{kind}", f"{kind}_error")
    )
    rows = [("good", right, False), ("not good", wrong, False)] * 20 + [
        ("good", wrong, True)
    ] * 99
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    comments_df = spark.createDataFrame(
        rows_with_ids, ["id", "text", answer, "held_out"]
    )
    model = train(comments_df)
    model_store = Snapshot(spark, str(tmp_path))
    text_models.save_model(model, evaluate(predict(model, comments_df)), model_store)

    expected = records(predict(train(comments_df.filter("NOT held_out")), comments_df))
    assert_same_rows(
        predict(text_models.load_model(model_store), comments_df), expected
    )
    metrics = json.loads(Path(model_store.current(), "held_out_error.json").read_text())
    assert metrics["comments"] == 99 and metrics["model"] >= 1

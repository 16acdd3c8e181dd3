"""Check that approximate and ML queries stay within their documented error bounds."""

import math
from collections import Counter
from datetime import timedelta
from itertools import pairwise
from random import Random
from statistics import fmean, pstdev

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from crowdtone.learning import ConvergenceError, clusters, text_models, topics
from crowdtone.learning.ridge import fit_ridge
from crowdtone.operators import joins
from crowdtone.plans import learning
from crowdtone.schemas import EMOTIONS
from crowdtone.sources.dataset import Dataset
from tests.samples import make_text_df
from tests.support import (
    assert_same_rows,
    group_rows_by,
    parametrize_queries,
    records,
    run_named_sql,
    run_sql,
    values,
)


def scored_comments(data_dir: str) -> list[dict]:
    return [
        row
        for row in run_named_sql("analysed", data_dir)
        if row["sentiment_score"] is not None
    ]


def words_by_comment(data_dir: str) -> dict[str, list[str]]:
    occurrences = group_rows_by(run_named_sql("comment_words", data_dir), "id")
    return {
        comment_id: [row["word"] for row in rows]
        for comment_id, rows in occurrences.items()
    }


@parametrize_queries("approx_distinct_authors")
def test_distinct_authors(result, data_dir):
    authors = {}
    for row in run_named_sql("analysed", data_dir):
        for video_id in (row["video_id"], None) if row["week"] else ():
            for week in (row["week"], None):
                authors.setdefault((video_id, week), []).append(row["author"])
    assert Counter((row["video_id"], row["week"]) for row in result) == Counter(
        authors.keys()
    )
    for row in result:
        names = authors[row["video_id"], row["week"]]
        assert row["comments"] == len(names)
        assert row["authors"] == pytest.approx(len(set(names) - {None}), rel=0.03)


@parametrize_queries("approx_score_quantiles")
def test_score_quantiles(result, data_dir):
    observations_by_group = {}
    for row in scored_comments(data_dir):
        for measure in ("sentiment_score", "sentiment_magnitude", "like_count"):
            if row[measure] is not None:
                observations_by_group.setdefault((row["video_id"], measure), []).append(
                    row[measure]
                )
    assert len(result) == len(observations_by_group)
    for row in result:
        observations = np.array(observations_by_group[row["video_id"], row["measure"]])
        assert row["observations"] == len(observations)
        for percentile in (10, 50, 90, 99):
            estimate = row[f"p{percentile}"]
            assert estimate in observations
            assert 100 * (observations < estimate).sum() <= (percentile + 1) * len(
                observations
            )
            assert 100 * (observations <= estimate).sum() >= (percentile - 1) * len(
                observations
            )


@parametrize_queries("approx_frequent_tokens")
def test_frequent_tokens(result, data_dir):
    counts = Counter(row["word"] for row in run_named_sql("comment_words", data_dir))
    total = counts.total()
    frequent_words = {word for word, count in counts.items() if count >= 0.002 * total}
    assert frequent_words <= {row["word"] for row in result}
    for row in result:
        assert row["total_words"] == total
        assert counts[row["word"]] >= 0.001 * total
        assert abs(row["occurrences"] - counts[row["word"]]) <= 0.0005 * total


@parametrize_queries("sample_comments")
def test_stratified_sample(result, data_dir):
    rows_by_video = group_rows_by(scored_comments(data_dir), "video_id")
    samples = group_rows_by(result, "video_id")
    assert samples.keys() == rows_by_video.keys()
    for video_id, rows in rows_by_video.items():
        sampled_ids, sample_size = {row["id"] for row in samples[video_id]}, min(
            len(rows), 50
        )
        assert len(sampled_ids) == sample_size
        columns = "id", "video_id", "text", "sentiment_score"
        expected = [
            {name: row[name] for name in columns}
            for row in rows
            if row["id"] in sampled_ids
        ]
        assert_same_rows(
            samples[video_id],
            [row | {"weight": len(rows) / sample_size} for row in expected],
        )
        scores = [row["sentiment_score"] for row in rows]
        sampling_error = fmean(row["sentiment_score"] for row in expected) - fmean(
            scores
        )
        assert abs(sampling_error) <= 4 * pstdev(scores) / math.sqrt(sample_size) + 1e-9


@parametrize_queries("stream_dedupe_bounded_state")
def test_bounded_dedupe(result, data_dir):
    deliveries_by_id = group_rows_by(
        run_sql("FROM video_comments WHERE id IS NOT NULL", data_dir), "id"
    )
    emitted_by_id = group_rows_by(result, "id")
    assert emitted_by_id.keys() == deliveries_by_id.keys()
    for comment_id, rows in emitted_by_id.items():
        assert all(row in deliveries_by_id[comment_id] for row in rows)
        timestamps = sorted(row["timestamp"] for row in rows)
        assert timestamps[0] == min(
            row["timestamp"] for row in deliveries_by_id[comment_id]
        )
        assert all(
            later - earlier >= timedelta(hours=24)
            for earlier, later in pairwise(timestamps)
        )


def check_and_split_predictions(
    result: list[dict], data_dir: str, label_col: str, prediction_col: str
):
    """Check invariants shared by both models and return the labeled training and held-out rows."""
    comments = {row["id"]: row for row in run_named_sql("comments", data_dir)}
    predictions_by_text = {}
    assert sorted(row["id"] for row in result) == sorted(comments)
    for row in result:
        comment = comments[row["id"]]
        assert row["held_out"] == (comment["delivery_id"] % 5 == 0)
        assert (row[prediction_col] is None) == (not (comment["text"] or "").strip())
        assert (
            predictions_by_text.setdefault(comment["text"], row[prediction_col])
            == row[prediction_col]
        )
    splits = group_rows_by(
        (r for r in result if None not in (r[label_col], r[prediction_col])), "held_out"
    )
    return splits[False], splits[True]


@parametrize_queries("train_sentiment_model")
def test_sentiment_model(result, tables, data_dir):
    training, held_out = check_and_split_predictions(
        result, data_dir, "service_score", "predicted_score"
    )
    assert all(-1 <= row["predicted_score"] <= 1 for row in training + held_out)
    if tables == "realistic":
        training_mean = fmean(row["service_score"] for row in training)
        mae = fmean(
            abs(row["service_score"] - row["predicted_score"]) for row in held_out
        )
        assert mae <= 0.75 * fmean(
            abs(row["service_score"] - training_mean) for row in held_out
        )


@parametrize_queries("train_emotion_model")
def test_emotion_model(result, tables, data_dir):
    training, held_out = check_and_split_predictions(
        result, data_dir, "model_emotion", "predicted_emotion"
    )
    assert {row["predicted_emotion"] for row in result} <= {*EMOTIONS, None}
    if tables == "realistic":
        [(majority_class, _)] = Counter(
            row["model_emotion"] for row in training
        ).most_common(1)
        errors = sum(
            row["model_emotion"] != row["predicted_emotion"] for row in held_out
        )
        assert errors <= 0.6 * sum(
            row["model_emotion"] != majority_class for row in held_out
        )


def assert_near_best_ridge_fit(result: list[dict], data_dir: str) -> None:
    comments = scored_comments(data_dir)
    words = words_by_comment(data_dir)
    word_sets = [set(words.get(row["id"], ())) for row in comments]
    doc_freqs = {
        w: n
        for w, n in Counter(w for word_set in word_sets for w in word_set).items()
        if n >= 5
    }
    assert sorted((row["word"], row["comments"]) for row in result) == sorted(
        doc_freqs.items()
    )
    features = np.array(
        [[row["word"] in word_set for row in result] for word_set in word_sets],
        dtype=float,
    )
    scores = np.array([row["sentiment_score"] for row in comments])

    def ridge_loss(weights: np.ndarray) -> float:
        return ((scores - features @ weights) ** 2).sum() + 10 * weights @ weights

    optimal_weights = np.linalg.solve(
        features.T @ features + 10 * np.eye(len(result)), features.T @ scores
    )
    assert ridge_loss(
        np.array([row["weight"] for row in result])
    ) <= 1.001 * ridge_loss(optimal_weights)


@parametrize_queries("learn_lexicon")
def test_learned_lexicon(result, data_dir):
    assert_near_best_ridge_fit(result, data_dir)


def test_learned_lexicon_without_broadcast(spark, folders, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    data_dir = folders["realistic"]
    assert_near_best_ridge_fit(
        records(learning.learn_lexicon(spark, data_dir)), data_dir
    )


def test_emotion_model_keeps_rare_terms_in_large_vocabulary(spark):
    comments_df = spark.range(3_000).selectExpr(
        "id",
        "array_join(transform(sequence(1, 100), n -> concat(id, '_', n)), ' ') AS text",
        "if(id % 2 = 0, 'joy', 'fear') AS most_relevant_emotion",
        "false AS held_out",
    )
    assert (
        text_models.train_emotion_model(comments_df).filter("term != '*'").count()
        == 300_000
    )


def test_raises_convergence_error_at_max_iterations(spark, folders, tmp_path):
    comments_df = Dataset(spark, folders["realistic"]).with_emotions()
    rows = [(1, ["a", "b"], 1.0), (2, ["a"], 0.0)]
    training_df = spark.createDataFrame(rows, ["id", "words", "answer"])
    with pytest.raises(ConvergenceError):
        fit_ridge(training_df, 0.1, str(tmp_path), max_iterations=1)
    with pytest.raises(ConvergenceError):
        topics.comment_topics(comments_df, max_iterations=3)
    with pytest.raises(ConvergenceError):
        clusters.emotion_clusters(comments_df, unsettled_share=0, max_iterations=1)


@parametrize_queries("emotion_clusters")
def test_emotion_clusters(result, data_dir):
    comment_ids = {row["id"] for row in run_named_sql("comments", data_dir)}
    complete_rows = [
        r for r in run_named_sql("widen_emotions", data_dir) if None not in r.values()
    ]
    profiles = {row["id"]: row for row in complete_rows if row["id"] in comment_ids}
    assert sorted(row["id"] for row in result) == sorted(profiles)
    points = np.array(
        [[profiles[row["id"]][name] for name in EMOTIONS] for row in result]
    )
    top_emotions = [profiles[row["id"]]["most_relevant_emotion"] for row in result]
    assert top_emotions == [row["most_relevant_emotion"] for row in result]

    def compute_centroid_distances(assignments: list) -> tuple[np.ndarray, np.ndarray]:
        labels, cluster_indices = np.unique(assignments, return_inverse=True)
        centroids = np.array(
            [points[cluster_indices == k].mean(axis=0) for k in range(len(labels))]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return squared_distances[
            np.arange(len(points)), cluster_indices
        ], squared_distances.min(axis=1)

    assert {row["cluster"] for row in result} <= set(range(8))
    assigned_dist, nearest_dist = compute_centroid_distances(
        [row["cluster"] for row in result]
    )
    most_common = sorted(
        set(top_emotions), key=lambda name: (-top_emotions.count(name), name)
    )[:7]
    baseline_dist, _ = compute_centroid_distances(
        [name if name in most_common else "rest" for name in top_emotions]
    )
    assert assigned_dist.sum() <= baseline_dist.sum() + 1e-9
    assert (assigned_dist <= nearest_dist + 1e-12).mean() >= 0.99


def information_gain(word_lists: list[list[str]], assignments: list[int]) -> float:
    """Return the word-topic mutual information minus a baseline with randomly permuted topics."""

    def entropy(outcomes) -> float:
        counts = np.array(list(Counter(outcomes).values()))
        return -(counts / counts.sum() * np.log(counts / counts.sum())).sum()

    def mutual_information(topic_ids: list[int]) -> float:
        pairs = [
            (word, topic)
            for words, topic in zip(word_lists, topic_ids)
            for word in words
        ]
        return sum(map(entropy, zip(*pairs))) - entropy(pairs)

    return mutual_information(assignments) - mutual_information(
        Random(0).sample(assignments, len(assignments))
    )


@parametrize_queries("comment_topics")
def test_topics(result, tables, data_dir):
    words = words_by_comment(data_dir)
    assert sorted(row["id"] for row in result) == sorted(words)
    for topic, rows in group_rows_by(result, "topic").items():
        counts = Counter(word for row in rows for word in words[row["id"]])
        top_words = sorted(counts, key=lambda word: (-counts[word], word))[:5]
        assert {row["topic_words"] for row in rows} == {" ".join(top_words)}
        assert topic in range(12) and len(rows) <= len(result) / 2
    if tables == "realistic":
        assignments = [row["topic"] for row in result]
        assert (
            information_gain([words[row["id"]] for row in result], assignments) >= 0.25
        )


def test_topics_are_informative_on_small_dataset(spark, folders):
    sample_df = (
        Dataset(spark, folders["realistic"]).comments().orderBy("id").limit(2000)
    )
    actual = topics.comment_topics(sample_df).toArrow().to_pydict()
    assert information_gain(actual["words"], actual["topic"]) >= 0.25


def test_topics_are_independent_of_block_count(spark, folders, monkeypatch):
    sample_df = Dataset(spark, folders["realistic"]).comments().orderBy("id").limit(300)
    single_block_df = topics.comment_topics(sample_df, tolerance=0.01)
    assert topics._block_count(single_block_df) == 1
    monkeypatch.setattr(topics, "_MIN_BLOCK_WORDS", 500)
    monkeypatch.setattr(topics, "_MAX_BLOCK_WORDS", 500)
    assert topics._block_count(single_block_df) > 3
    multi_block_df = topics.comment_topics(sample_df, tolerance=0.01)
    assert values(multi_block_df, "id", "topic") == values(
        single_block_df, "id", "topic"
    )


def test_duplicate_text_does_not_create_majority_topic(spark, folders):
    comments_df = Dataset(spark, folders["realistic"]).comments()
    skewed_text = expr("if(pmod(xxhash64(id), 100) < 55, 'first comment', text)")
    actual = (
        topics.comment_topics(comments_df.withColumn("text", skewed_text))
        .toArrow()
        .to_pydict()
    )
    assert len(actual["id"]) >= 2_000
    assert max(Counter(actual["topic"]).values()) <= len(actual["id"]) / 2
    assert information_gain(actual["words"], actual["topic"]) >= 0.2


def test_comments_without_a_shared_word_still_get_topics(spark):
    comments_df = make_text_df(spark, "one", "two", "the").withColumn(
        "video_id", lit("v")
    )
    assert values(topics.comment_topics(comments_df), "id") == [0, 1]

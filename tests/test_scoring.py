"""Tests for lexicon scoring rules and model inference. Models and their errors are mocked."""

import json
import sys
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException

from crowdtone.jobs.model_answers import request_analyses, request_emotions
from crowdtone.operators import answers
from crowdtone.operators.enriched import comment_table, entity_table
from crowdtone.schemas import COMMENT, COMMENT_TABLE, ENTITY_TABLE
from crowdtone.scoring.hosted import language_service
from crowdtone.scoring.lexicon import LexiconBackend
from crowdtone.scoring.models import ModelBackend, score_with_model
from crowdtone.scoring.pretrained import pretrained_emotions
from crowdtone.storage.tables import AppendTable
from tests.samples import LEXICON, make_df, make_text_df
from tests.support import read_logged_calls, make_logging_model_loader, records, values


def scores(spark, backend, *texts: str | None) -> list[dict]:
    return records(backend.score(make_text_df(spark, *texts)).orderBy("id"))


def test_lexicon_sentiment(spark, word_lists):
    cases = {
        "GOOD": (0.6, 0.6, "positive"),
        "isn't good": (-0.6, 0.6, "negative"),
        "not\ngood": (-0.6, 0.6, "negative"),
        "not. good": (0.6, 0.6, "positive"),
        "not so good": (0.6, 0.6, "positive"),
        "love, hate": (0.0, 1.8, "neutral"),
        "good okay okay": (0.2, 0.6, "neutral"),
        "...": (0.0, 0.0, "neutral"),
        " ": (None, None, None),
        None: (None, None, None),
    }
    actual = [
        (row["sentiment_score"], row["sentiment_magnitude"], row["sentiment_label"])
        for row in scores(spark, word_lists, *cases)
    ]
    assert dict(zip(cases, actual)) == cases


def test_entity_sentiment_uses_only_sentences_mentioning_the_entity(spark, word_lists):
    [row] = scores(
        spark, word_lists, "Acme is sad. Ada, the countess, is good! I hate rain"
    )
    fields = "name", "mentions", "salience", "sentiment_score"
    actual = [tuple(entity[name] for name in fields) for entity in row["entities"]]
    assert actual == [("Ada", 2, 2 / 3, 0.6), ("Acme", 1, 1 / 3, -0.6)]


def test_emotions_skip_negated_and_unknown_and_break_ties_in_column_order(
    spark, word_lists
):
    rows = scores(spark, word_lists, "love glad", "not glad, odd", "sad sad hate")
    assert [row["most_relevant_emotion"] for row in rows] == [
        "joy",
        "neutral",
        "sadness",
    ]
    assert (rows[0]["love"], rows[1]["neutral"], rows[2]["anger"]) == (0.5, 1.0, 1 / 3)


def test_token_limit_applies_only_to_emotions_and_can_be_disabled(spark, word_lists):
    long_text = "so. " * 511 + "glad " + "so " * 50_000 + "hate Acme"
    [truncated] = scores(spark, word_lists, long_text)
    assert (
        truncated["joy"],
        truncated["sentiment_magnitude"],
        len(truncated["entities"]),
    ) == (1.0, 1.6, 1)
    unlimited_backend = LexiconBackend(
        make_df(spark, "lexicon", LEXICON), emotion_tokens=None
    )
    assert scores(spark, unlimited_backend, long_text)[0]["anger"] == 0.5


def test_failed_or_malformed_response_affects_only_its_row(spark):
    def model(batch):
        if "boom" in batch:
            raise RuntimeError("cannot read this")
        scored_texts = [text for text in batch if text != "lost"]
        return [
            {"sentiment_score": "high" if text == "odd" else 0.5}
            for text in scored_texts
        ]

    texts_df = make_text_df(spark, "a", "boom", "odd", "lost", " ", None, "b").coalesce(
        1
    )
    actual = records(score_with_model(texts_df, lambda: model).orderBy("id"))
    assert [row["sentiment_score"] for row in actual] == [
        0.5,
        None,
        None,
        None,
        None,
        None,
        0.5,
    ]
    assert all(row["error"] for row in actual[1:-1])
    assert [actual[i]["error"] for i in (0, 1, 4)] == [
        None,
        "cannot read this",
        "Empty text",
    ]


def test_model_load_error_fails_the_job(spark):
    def load_model():
        raise OSError("no weights")

    with pytest.raises(PythonException, match="no weights"):
        score_with_model(make_text_df(spark, "a"), load_model).collect()


def test_filters_duplicates_blanks_and_malformed_responses_add_no_model_calls(
    spark, tmp_path
):
    loader = make_logging_model_loader(
        tmp_path, lambda text: {"sentiment_score": [] if text == "odd" else 1.0}
    )
    scored_df = score_with_model(
        make_text_df(spark, "a", "b", "a", "\t", "odd").coalesce(1), loader
    )
    assert len(scored_df.filter("sentiment_score > 0").collect()) == 3
    assert read_logged_calls(tmp_path) == ["a", "b", "odd"]


def test_sentiment_model_failure_preserves_emotion_columns(spark):
    def analyze_sentiment(batch):
        entities = [{"name": "Ada", "type": "PERSON", "sentiment_score": -0.2}]
        return [
            {"document_sentiment_score": float(text), "entities": entities}
            for text in batch
        ]

    def predict_emotions(batch):
        return [{"predictions": [{"label": "joy", "score": 0.5}]} for _ in batch]

    comments_df = make_df(
        spark, COMMENT, [{"id": "a", "text": "0.6"}, {"id": "b", "text": "words"}]
    )
    scored_df = ModelBackend(lambda: analyze_sentiment, lambda: predict_emotions).score(
        comments_df
    )
    per_comment_df = comment_table(scored_df)
    per_entity_df = entity_table(scored_df)
    assert values(per_comment_df, "id", "sentiment_label", "joy") == [
        ("a", "positive", 0.5),
        ("b", None, 0.5),
    ]
    assert values(per_entity_df, "id", "entity_sentiment_label") == [("a", "neutral")]
    assert per_comment_df.schema.simpleString() == COMMENT_TABLE.simpleString()
    assert per_entity_df.schema.simpleString() == ENTITY_TABLE.simpleString()
    assert (len(COMMENT_TABLE), len(ENTITY_TABLE)) == (40, 46)


def test_service_calls_are_retried_only_on_transient_errors():
    calls = []

    def client(text):
        calls.append(text)
        if text == "refused":
            raise ValueError("language not supported")
        if text == "down" or (text == "slow" and calls.count(text) == 1):
            raise TimeoutError
        return json.dumps({"document_sentiment_score": 0.1})

    model = language_service(lambda: client, pauses=(0, 0))()
    assert model(["fine", "slow", "refused", "down"]) == [
        {"document_sentiment_score": 0.1},
        {"document_sentiment_score": 0.1},
        {"error": "language not supported"},
        {"error": "TimeoutError"},
    ]
    assert sorted(calls) == ["down"] * 3 + ["fine", "refused"] + ["slow"] * 2


def test_pretrained_model_requests_all_labels_and_truncates_input(monkeypatch):
    captured_kwargs = {}

    def fake_pipeline(task, **pipeline_kwargs):
        def classify(batch, **call_kwargs):
            captured_kwargs.update(pipeline_kwargs | call_kwargs)
            return [[{"label": "joy", "score": 0.9}] for _ in batch]

        return classify

    monkeypatch.setitem(
        sys.modules, "transformers", SimpleNamespace(pipeline=fake_pipeline)
    )
    model = pretrained_emotions("/models/emotions")()
    assert model(["a"]) == [{"predictions": [{"label": "joy", "score": 0.9}]}]
    assert (
        captured_kwargs["top_k"],
        captured_kwargs["truncation"],
        captured_kwargs["max_length"],
    ) == (None, True, 512)


def test_stored_responses_are_reused_and_failures_are_retried(spark, tmp_path):
    texts_by_id = {"a": "0.5", "copy": "0.5", "b": "hard", "blank": " "}
    comments_df = make_df(
        spark, COMMENT, [{"id": key, "text": text} for key, text in texts_by_id.items()]
    )
    table = AppendTable(spark, str(tmp_path / "analyses"))
    numeric_only_loader = make_logging_model_loader(
        tmp_path, lambda text: {"document_sentiment_score": float(text)}
    )
    request_analyses(comments_df, numeric_only_loader, table)
    status_df = answers.with_call_status(comments_df, table.read())
    assert dict(values(status_df, "id", "status")) == {
        "a": "scored",
        "copy": "scored",
        "b": "failed",
        "blank": "missing",
    }

    constant_score_loader = make_logging_model_loader(
        tmp_path, lambda text: {"document_sentiment_score": -1.0}
    )
    request_analyses(comments_df, constant_score_loader, table)
    assert read_logged_calls(tmp_path) == ["0.5", "hard"]
    assert values(answers.first_analyses(table.read()), "sentiment_score") == [
        -1.0,
        0.5,
        0.5,
    ]
    assert len(set(values(table.read(), "analysis_id"))) == 4


def test_stored_emotions_are_reused_and_readable_by_reports(spark, tmp_path):
    comments_df = make_df(spark, COMMENT, [{"id": "a", "text": "grief"}])
    table = AppendTable(spark, str(tmp_path / "emotions"))
    loader = make_logging_model_loader(
        tmp_path, lambda text: {"predictions": [{"label": text, "score": 1.0}]}
    )
    request_emotions(comments_df, loader, table)
    request_emotions(comments_df, loader, table)
    assert read_logged_calls(tmp_path) == ["grief"]
    assert values(answers.widen_emotions(table.read()), "most_relevant_emotion") == [
        "grief"
    ]

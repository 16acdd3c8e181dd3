"""Stored answers of the language service and the emotion model, and the comments they are for.

Comments and answers are each reduced to one row per id. That leaves them partitioned and sorted
alike, so the merge joins between them need no further shuffle and meet no hot key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, isnull, max_by, sort_array, when

from crowdtone.functions import emotions
from crowdtone.functions.payloads import is_valid_json_object, parse_object
from crowdtone.functions.sentiment import sentiment_label
from crowdtone.operators.dedupe import first_per_key
from crowdtone.schemas import ANALYSIS, STRING, struct


def has_score() -> Column:
    """Whether an answer of the language service is usable."""
    return col("document_sentiment_score").between(-1, 1)


def label_sentiment(rows: DataFrame, prefix: str = "") -> DataFrame:
    """Add ``<prefix>sentiment_label`` for ``<prefix>sentiment_score``."""
    label = sentiment_label(col(f"{prefix}sentiment_score"))
    return rows.withColumn(f"{prefix}sentiment_label", label)


def flatten_sentiment(answers: DataFrame) -> DataFrame:
    """Give the service's document values the names of the comment table, and label them."""
    names = {
        f"document_{name}": name for name in ("sentiment_score", "sentiment_magnitude")
    }
    return label_sentiment(answers.withColumnsRenamed(names))


def first_analyses(analyses: DataFrame) -> DataFrame:
    """Sentiment and ``entities`` for each id, from its first usable answer."""
    usable = analyses.filter(has_score()).select("id", "analysis_id", *ANALYSIS.names)
    return flatten_sentiment(
        first_per_key(usable, ["id"], "analysis_id").drop("analysis_id")
    )


def with_analyses(comments: DataFrame, analyses: DataFrame) -> DataFrame:
    """Add each comment's sentiment and ``entities``, null if it has no usable answer."""
    return comments.join(first_analyses(analyses).hint("merge"), "id", "left")


def with_call_status(comments: DataFrame, analyses: DataFrame) -> DataFrame:
    """Add ``status`` (scored, failed or missing) and, if it failed, the last call's ``error``."""
    failed = count_if(has_score()) == 0
    calls = analyses.groupBy("id").agg(
        when(failed, "failed").otherwise("scored").alias("status"),
        when(failed, max_by("error", "analysis_id")).alias("error"),
    )
    return comments.join(calls.hint("merge"), "id", "left").fillna(
        {"status": "missing"}
    )


def vectorize_predictions(runs: DataFrame) -> DataFrame:
    """Replace ``predictions`` by ``emotion_vector``, ignoring unknown labels and bad scores."""
    in_order = runs.withColumn("predictions", sort_array("predictions"))
    vector = emotions.emotion_vector("predictions")
    return in_order.withColumn("emotion_vector", vector).drop("predictions")


def expand_emotion_vector(rows: DataFrame) -> DataFrame:
    """Replace ``emotion_vector`` by ``most_relevant_emotion`` and one column per emotion."""
    top = {"most_relevant_emotion": emotions.top_emotion("emotion_vector")}
    return rows.withColumns(top | emotions.emotion_columns("emotion_vector")).drop(
        "emotion_vector"
    )


def widen_emotions(predictions: DataFrame) -> DataFrame:
    """Top emotion and 28 scores for each id, from its first run with a usable score."""
    runs = vectorize_predictions(
        predictions.select("id", "prediction_id", "predictions")
    )
    # Spread before the shuffle, so that it carries only the emotions that are used.
    usable_first = isnull("most_relevant_emotion"), "prediction_id"
    return first_per_key(expand_emotion_vector(runs), ["id"], *usable_first).drop(
        "prediction_id"
    )


def with_emotions(comments: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add each comment's top emotion and 28 scores, null if the model gave it none."""
    return comments.join(widen_emotions(predictions).hint("merge"), "id", "left")


def parse_analysis(payloads: DataFrame, column: str = "payload") -> DataFrame:
    """Replace a column of JSON answers by ``status``, ``error``, sentiment and ``entities``.

    The status is ok, error or corrupt, and only the first of these gives values.
    """
    payload = col(column)
    answer = col("_answer")
    status = col("status")
    parsed = payloads.withColumn(
        "_answer", parse_object(payload, struct(ANALYSIS, error=STRING))
    )
    judged = parsed.withColumn(
        "status",
        when(~is_valid_json_object(answer, payload), "corrupt")
        .when(answer["error"].isNotNull(), "error")
        .otherwise("ok"),
    )
    values = {name: when(status == "ok", answer[name]) for name in ANALYSIS.names}
    values["error"] = when(status == "error", answer["error"])
    return flatten_sentiment(judged.withColumns(values).drop("_answer", column))

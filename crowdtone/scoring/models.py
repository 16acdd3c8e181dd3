"""Batch inference with user-supplied models.

A model maps a list of texts to a list of prediction dicts. Jobs take a loader function rather than
the model itself, so that clients and weights are initialized on the executors.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from crowdtone.functions.text import is_scorable
from crowdtone.operators import answers
from crowdtone.schemas import ANALYSIS, DOUBLE, PREDICTIONS, STRING, struct

Model = Callable[[list[str]], Sequence[Mapping]]
ModelLoader = Callable[[], Model]

SENTIMENT_SCHEMA = struct(sentiment_score=DOUBLE, sentiment_magnitude=DOUBLE)

# Error message for null and blank texts, which are never sent to a model.
EMPTY_TEXT = "Empty text"

# Inference is slow enough that this many texts justify a separate task.
TEXTS_PER_TASK = 256


def score_with_model(
    df: DataFrame,
    load_model: ModelLoader,
    schema: StructType = SENTIMENT_SCHEMA,
    batch_size: int = 64,
) -> DataFrame:
    """Run the model on ``text`` and add the fields of ``schema`` plus an ``error`` column.

    The model is loaded once per task, and a load failure fails the job. If the model raises on a
    text or its prediction doesn't match the schema, the fields are null and ``error`` holds the
    message. Texts are deduplicated within each Arrow batch before scoring.
    """
    result_schema = struct(schema, error=STRING)
    arrow_type = to_arrow_type(result_schema)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        empty_text_result = pa.array([{"error": EMPTY_TEXT}], arrow_type)
        for batch in batches:
            encoded = batch.dictionary_encode()
            texts = encoded.dictionary.to_pylist()
            chunks = [
                _to_arrow(
                    _predict_with_bisection(model, texts[start : start + batch_size]),
                    arrow_type,
                )
                for start in range(0, len(texts), batch_size)
            ]
            yield pa.concat_arrays([*chunks, empty_text_result]).take(
                encoded.indices.fill_null(len(texts))
            )

    # Spark inlines deterministic UDFs into filters, which would run the model twice.
    score_udf = arrow_udf(score, result_schema).asNondeterministic()
    scored_df = df.withColumn(
        "_answer", score_udf(when(is_scorable("text"), col("text")))
    )
    return scored_df.select(*df.columns, "_answer.*")


def _predict_with_bisection(model: Model, texts: list[str]) -> list[Mapping]:
    """Return predictions, recursively bisecting a failed batch to isolate the failing texts."""
    try:
        predictions = list(model(texts))
        if len(predictions) != len(texts):
            raise ValueError("the model did not give one answer for each text")
        return [
            {"error": "no answer"} if prediction is None else prediction
            for prediction in predictions
        ]
    except Exception as error:
        if len(texts) == 1:
            return [{"error": error_message(error)}]
    middle = len(texts) // 2
    return _predict_with_bisection(model, texts[:middle]) + _predict_with_bisection(
        model, texts[middle:]
    )


def _to_arrow(predictions: list[Mapping], arrow_type: pa.DataType) -> pa.Array:
    """Convert predictions to an Arrow array, replacing type mismatches with error records."""
    try:
        return pa.array(predictions, arrow_type)
    except (TypeError, ValueError, OverflowError) as error:
        if len(predictions) == 1:
            return pa.array([{"error": error_message(error)}], arrow_type)
    return pa.concat_arrays(
        [_to_arrow([prediction], arrow_type) for prediction in predictions]
    )


def error_message(error: Exception) -> str:
    """Return the exception's message, or its type name if the message is empty."""
    return str(error) or type(error).__name__


@dataclass(frozen=True)
class ModelBackend:
    """Scores texts with one model for sentiment and entities, and one for emotions.

    Their outputs follow ``schemas.ANALYSIS`` and ``schemas.PREDICTIONS``. A model failure is
    recorded in ``analysis_error`` or ``emotion_error`` and never nulls the other model's columns.
    """

    load_analyzer: ModelLoader
    load_emotion_model: ModelLoader
    batch_size: int = 64
    texts_per_task: int = TEXTS_PER_TASK

    def score(self, df: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
        """Add sentiment, ``entities`` and emotion columns row by row; ``keys`` is unused."""
        df = score_with_model(df, self.load_analyzer, ANALYSIS, self.batch_size)
        df = answers.flatten_sentiment(df.withColumnRenamed("error", "analysis_error"))
        df = score_with_model(df, self.load_emotion_model, PREDICTIONS, self.batch_size)
        df = answers.vectorize_predictions(
            df.withColumnRenamed("error", "emotion_error")
        )
        return answers.expand_emotion_vector(df)

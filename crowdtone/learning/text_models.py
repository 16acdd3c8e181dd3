"""Lightweight surrogate models trained on past outputs of the language service and emotion model.

A model is a DataFrame with one row per ``term`` in the training texts and one weight column per
output. Inputs must have one row per comment ``id``; rows with ``held_out`` set are used only for
evaluation.
"""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    element_at,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    ln,
    when,
)

from crowdtone.functions import text
from crowdtone.learning.ridge import fit_ridge
from crowdtone.operators.joins import SkewAwareLookup
from crowdtone.schemas import EMOTIONS
from crowdtone.storage import files
from crowdtone.storage.tables import Snapshot
from crowdtone.storage.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
)

log = logging.getLogger(__name__)

# Negated words are separate terms. Every text also gets the bias term "*", so it always has a term.
_NEGATION = "(?<![{word}])(?:{negations})[^{word}.!?]+".format(
    word=text.WORD_CHARACTERS, negations="|".join(text.NEGATIONS)
)
_MARKED_TOKENS = text.tokens_sql(f"regexp_replace(lower(text), '{_NEGATION}', 'not_')")
_TERMS = f"array_distinct(array_append({_MARKED_TOKENS}, '*'))"
# Sum weights as fixed-point integers so the result does not depend on summation order.
_WEIGHT_SCALE = 2**32


@dataclass(frozen=True)
class HeldOutError:
    """Error of a model and of a constant baseline on the held-out comments."""

    measure: str
    comments: int
    model: float | None
    constant: float | None


def train_sentiment_model(
    comments: DataFrame,
    folder: str | None = None,
    penalty: float = 3.0,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Fit a ridge regression of ``sentiment_score`` on text terms and store it under ``folder``."""
    with scratch_folder(comments.sparkSession) as scratch:
        examples = _build_training_examples(comments, col("sentiment_score"), scratch)
        weights = fit_ridge(examples, penalty, scratch, tolerance=tolerance)
        return materialize(
            weights.selectExpr("word AS term", "weight AS score"), folder
        )


def predict_sentiment(model: DataFrame, comments: DataFrame) -> DataFrame:
    """Add ``predicted_score`` in [-1, 1], null for null or blank text."""
    score = greatest(least("score", lit(1.0)), lit(-1.0))
    return _predict(model, comments, score, "predicted_score")


def sentiment_error(predicted: DataFrame) -> HeldOutError:
    """Compute the held-out mean absolute error, using the mean training score as the baseline."""
    score = col("sentiment_score")
    labelled = predicted.filter(score.isNotNull())
    mean = labelled.filter("NOT held_out").agg(avg(score)).scalar()
    errors = F.abs(score - col("predicted_score")), F.abs(score - mean)
    return _evaluate_model("mean absolute error", labelled, *errors)


def train_emotion_model(comments: DataFrame, folder: str | None = None) -> DataFrame:
    """Complement naive Bayes (Rennie et al., 2003) for ``most_relevant_emotion``, in one pass.

    A term speaks for an emotion as far as it is rare among the comments with any other.
    """
    emotion = col("most_relevant_emotion")
    with scratch_folder(comments.sparkSession) as scratch:
        examples = _build_training_examples(
            comments, when(emotion.isin(*EMOTIONS), emotion), scratch
        )
        by_term = examples.select(explode("words").alias("term"), "answer").groupBy(
            "term"
        )
        emotion_counts = (
            count_if(col("answer") == name).alias(name) for name in EMOTIONS
        )
        counts, (vocabulary_size, *totals) = materialize_with_metrics(
            by_term.agg(count("*").alias("comments"), *emotion_counts),
            scratch,
            count("*"),
            *map(F.sum, EMOTIONS),
        )
        smoothed_total = sum(totals) + vocabulary_size
        weights = [
            ln((smoothed_total - total) / (col("comments") - col(name) + 1)).alias(name)
            for name, total in zip(EMOTIONS, totals)
            if total
        ]
        return materialize(counts.select("term", *weights), folder)


def predict_emotion(model: DataFrame, comments: DataFrame) -> DataFrame:
    """Add ``predicted_emotion``, null for null or blank text."""
    emotions = model.drop("term").columns
    argmax = array_position(array(*emotions), array_max(array(*emotions))).cast("int")
    return _predict(
        model, comments, element_at(lit(emotions), argmax), "predicted_emotion"
    )


def emotion_error(predicted: DataFrame) -> HeldOutError:
    """Compute the held-out error rate, using the most frequent training emotion as the baseline."""
    emotion = col("most_relevant_emotion")
    labelled = predicted.filter(emotion.isNotNull())
    mode = (
        labelled.filter("NOT held_out")
        .agg(F.mode(emotion, deterministic=True))
        .scalar()
    )
    errors = emotion != col("predicted_emotion"), emotion != mode
    return _evaluate_model("error rate", labelled, *errors)


def save_model(model: DataFrame, error: HeldOutError, store: Snapshot) -> None:
    """Replace the current snapshot with the model weights and a JSON file of the held-out error."""
    with store.replacing() as folder:
        model.write.parquet(f"{folder}/weights")
        files.write_text(
            store.spark, f"{folder}/held_out_error.json", json.dumps(asdict(error))
        )
    log.info("saved a model to %s: %s", store.current(), error)


def load_model(store: Snapshot) -> DataFrame:
    """Load the model weights from the current snapshot."""
    return store.read("weights")


def _build_training_examples(
    comments: DataFrame, label: Column, scratch: str
) -> DataFrame:
    training_rows = comments.filter(~col("held_out") & label.isNotNull())
    columns = "id", expr(_TERMS).alias("words"), label.alias("answer")
    examples = materialize(training_rows.select(*columns), scratch)
    if examples.isEmpty():
        raise ValueError(
            "no comment outside the held-out ones has an answer to learn from"
        )
    return examples


def _predict(
    model: DataFrame, comments: DataFrame, value: Column, name: str
) -> DataFrame:
    """Add column ``name`` by evaluating ``value`` on each comment's per-output weight sums."""
    scorable = comments.filter(text.is_scorable("text"))
    terms = scorable.select("id", explode(expr(_TERMS)).alias("term"))
    weight_sums = [
        (F.sum((col(output) * _WEIGHT_SCALE).cast("long")) / _WEIGHT_SCALE).alias(
            output
        )
        for output in model.drop("term").columns
    ]
    scores = (
        SkewAwareLookup(model)
        .join(terms, model, ["term"], split_by=["id"])
        .groupBy("id")
        .agg(*weight_sums)
    )
    predicted = comments.join(scores.select("id", value.alias(name)), "id", "left")
    return predicted.select(*comments.columns, name)


def _evaluate_model(
    metric: str, df: DataFrame, model: Column, baseline: Column
) -> HeldOutError:
    errors = df.filter("held_out").select(model.cast("double"), baseline.cast("double"))
    errors = errors.toDF("model", "constant").filter(isnotnull("model"))
    stats = errors.agg(count("*"), avg("model"), avg("constant")).first()
    return HeldOutError(metric, *stats)

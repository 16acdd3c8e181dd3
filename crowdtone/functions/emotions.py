"""Emotion vectors: arrays of 28 scores in the order of ``EMOTIONS``."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    col,
    expr,
    get,
    lit,
    sort_array,
    transform,
    when,
)

from crowdtone.schemas import EMOTIONS


@cache
def emotion_names() -> Column:
    return lit(list(EMOTIONS))


@cache
def emotion_vector(sorted_pairs: str) -> Column:
    """Return each emotion's highest score in [0, 1] from a column of sorted (label, score) arrays.

    A well-formed array has exactly one valid score per emotion, so sorting puts each score at a
    known index. Other arrays fall back to a per-label search, which is many times slower.
    """
    pairs = col(sorted_pairs)
    is_well_formed = (
        (pairs["label"] == sort_array(emotion_names()))
        & (array_min(pairs["score"]) >= 0)
        & (array_max(pairs["score"]) <= 1)
    )
    scores = ", ".join(
        f"{sorted_pairs}[{sorted(EMOTIONS).index(name)}].score" for name in EMOTIONS
    )

    def find_max_score(name: Column) -> Column:
        valid = F.filter(
            pairs, lambda pair: (pair["label"] == name) & pair["score"].between(0, 1)
        )
        return array_max(valid["score"])

    fallback_scores = transform(emotion_names(), find_max_score)
    return when(is_well_formed, expr(f"array({scores})")).otherwise(fallback_scores)


def top_emotion(vector_col: str) -> Column:
    """Return the highest-scoring emotion (the first on ties), or null if there are no scores."""
    position = array_position(col(vector_col), array_max(vector_col))
    return get(emotion_names(), position.cast("int") - 1)


def emotion_columns(vector_col: str) -> dict[str, Column]:
    """Expand the vector column into one column per emotion."""
    return {name: expr(f"{vector_col}[{index}]") for index, name in enumerate(EMOTIONS)}

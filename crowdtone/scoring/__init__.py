"""Ways to give texts a sentiment, entities and emotions: word lists or your own models."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame


class Backend(Protocol):
    """What the jobs need of a way to score; see ``LexiconBackend`` and ``ModelBackend``."""

    # How many texts are worth a task of their own.
    texts_per_task: int

    def score(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Score the ``text`` of rows whose ``keys`` are unique, and keep every row.

        Adds ``sentiment_score``, ``sentiment_magnitude``, ``sentiment_label``, ``entities``,
        ``most_relevant_emotion`` and the 28 emotions, and may add columns named ``*_error``.
        """

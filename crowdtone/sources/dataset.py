"""Read input tables from a folder, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crowdtone.operators import answers, enriched
from crowdtone.operators.comments import dedupe_comments
from crowdtone.schemas import INPUT_TABLES


@dataclass(frozen=True)
class Dataset:
    """Provides the input tables and the derived views that most jobs start from.

    The views are lazy, so each job reads and shuffles only the columns that it uses.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self.path(name))

    def comments(self) -> DataFrame:
        """Return deduplicated comments with typed columns."""
        return dedupe_comments(self.table("video_comments"))

    def with_sentiment(self) -> DataFrame:
        """Return comments joined with the language service's sentiment and entities."""
        return answers.with_analyses(self.comments(), self.table("text_analyses"))

    def with_emotions(self) -> DataFrame:
        """Return comments joined with the emotion model's scores."""
        return answers.with_emotions(self.comments(), self.table("emotion_predictions"))

    def enriched(self) -> DataFrame:
        """Return comments joined with the outputs of both models."""
        return answers.with_emotions(
            self.with_sentiment(), self.table("emotion_predictions")
        )

    def mentions(self) -> DataFrame:
        """Return one row per entity that the language service found in a comment."""
        return enriched.mentions(self.with_sentiment())

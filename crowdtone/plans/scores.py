"""Per-comment sentiment, entity and emotion scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crowdtone.operators import answers
from crowdtone.operators.enriched import conform_to_schema, explode_entities
from crowdtone.schemas import (
    EMOTIONS,
    ENTITY_COLUMNS,
    ENTITY_KEY,
    INT,
    SENTIMENT_COLUMNS,
    struct,
)
from crowdtone.scoring import models
from crowdtone.scoring.lexicon import LexiconBackend
from crowdtone.scoring.punctuation import load_punctuation_model
from crowdtone.sources.dataset import Dataset


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each comment's sentiment score, magnitude and label using the lexicon."""
    data = Dataset(spark, data_dir)
    scores = LexiconBackend(data.table("lexicon")).score(
        data.comments().select("id", "text")
    )
    return scores.select("id", *SENTIMENT_COLUMNS.names)


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each comment's entities and their salience using the gazetteer."""
    data = Dataset(spark, data_dir)
    backend = LexiconBackend(gazetteer=data.table("gazetteer"))
    entities = explode_entities(backend.score(data.comments().select("id", "text")))
    mentions = col("entity_mentions").alias("mentions")
    return entities.select("id", *ENTITY_KEY, mentions, "entity_salience")


def score_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of each entity in a comment from the sentences that mention it."""
    data = Dataset(spark, data_dir)
    backend = LexiconBackend(data.table("lexicon"), data.table("gazetteer"))
    entities = explode_entities(backend.score(data.comments().select("id", "text")))
    sentiment_cols = (f"entity_{name}" for name in SENTIMENT_COLUMNS.names)
    return entities.select("id", *ENTITY_KEY, *sentiment_cols)


def score_emotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each comment's 28 emotion scores and top emotion using the lexicon."""
    data = Dataset(spark, data_dir)
    scores = LexiconBackend(data.table("lexicon")).score(
        data.comments().select("id", "text")
    )
    return scores.select("id", "most_relevant_emotion", *EMOTIONS)


def score_with_model(
    spark: SparkSession,
    data_dir: str,
    load_model: models.ModelLoader = load_punctuation_model,
) -> DataFrame:
    """Return each comment's sentiment from a custom model, or the error if scoring it failed."""
    texts = Dataset(spark, data_dir).comments().select("id", "text")
    scores = answers.label_sentiment(models.score_with_model(texts, load_model))
    return scores.select("id", *SENTIMENT_COLUMNS.names, "error")


def parse_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the service's stored JSON into labelled rows: one per entity, at least one per payload."""
    parsed = answers.parse_analysis(Dataset(spark, data_dir).table("analysis_payloads"))
    schema = struct(SENTIMENT_COLUMNS, struct(entity_position=INT), ENTITY_COLUMNS)
    entities = explode_entities(parsed, keep_empty=True)
    return conform_to_schema(
        entities, schema, keep=["payload_id", "id", "status", "error"]
    )


def widen_emotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the stored emotion predictions into 28 columns and a top emotion per comment."""
    return answers.widen_emotions(Dataset(spark, data_dir).table("emotion_predictions"))

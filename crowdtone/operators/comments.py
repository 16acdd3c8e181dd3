"""Deduplicate, parse, filter and tokenize delivered comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_distinct,
    explode,
    isnotnull,
)

from crowdtone.functions import text
from crowdtone.functions.times import parse_instant
from crowdtone.operators.dedupe import first_per_key


def parse_timestamps(comments: DataFrame) -> DataFrame:
    """Parse ``published_at`` as a timestamp. Invalid values become null; no rows are dropped."""
    return comments.withColumn("published_at", parse_instant("published_at"))


def dedupe_comments(deliveries: DataFrame) -> DataFrame:
    """Return the first delivery of each comment id, with its timestamp parsed.

    Later edits and like counts are ignored.
    """
    with_id = deliveries.filter(isnotnull("id"))
    return parse_timestamps(first_per_key(with_id, ["id"], "delivery_id"))


def count_deliveries(deliveries: DataFrame) -> DataFrame:
    """Count the distinct deliveries of each comment; a row ingested twice counts once."""
    return deliveries.groupBy("id").agg(
        count_distinct("delivery_id").alias("deliveries")
    )


def filter_with_timestamp(comments: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``published_at``."""
    return comments.filter(isnotnull("published_at"))


def scored(comments: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``sentiment_score``."""
    return comments.filter(isnotnull("sentiment_score"))


def flag_scorable(comments: DataFrame) -> DataFrame:
    """Add ``scorable``, which is false for the null and blank texts that models skip."""
    return comments.withColumn("scorable", text.is_scorable("text"))


def tokenize(comments: DataFrame) -> DataFrame:
    """Add a ``tokens`` column; null text produces no tokens."""
    return comments.withColumn("tokens", text.tokens("text"))


def remove_stop_words(tokenized: DataFrame) -> DataFrame:
    """Add ``filtered_tokens``: the ``tokens`` with stop words removed."""
    return tokenized.withColumn("filtered_tokens", text.filter_stop_words("tokens"))


def explode_keywords(
    comments: DataFrame, *keep: str, distinct: bool = False
) -> DataFrame:
    """Explode each text into one row per keyword (``word``), retaining the ``keep`` columns."""
    tokens = array_distinct(text.tokens("text")) if distinct else text.tokens("text")
    words = comments.select(*keep, explode(tokens).alias("word"))
    return words.filter(text.is_keyword("word"))


def keep_first_deliveries(filtered: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the rows of ``filtered`` that are the first delivery of their comment.

    Filtering before deduplicating this way shuffles only the ids of the other deliveries.
    """
    first_ids = deliveries.groupBy(col("id").alias("_id")).agg(
        F.min("delivery_id").alias("_first")
    )
    is_first = (col("id") == col("_id")) & (col("delivery_id") <= col("_first"))
    candidates = first_per_key(filtered, ["id"], "delivery_id")
    return candidates.join(first_ids.hint("merge"), is_first, "semi")

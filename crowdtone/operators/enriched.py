"""Build the two enriched tables: one row per comment, and one row per comment and entity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, isnotnull, posexplode_outer
from pyspark.sql.types import StructType

from crowdtone.functions.text import keywords
from crowdtone.operators.answers import label_sentiment
from crowdtone.schemas import COMMENT_TABLE, ENTITY_TABLE


def explode_entities(comments: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``entities`` into rows of ``entity_*`` columns, with position and sentiment label."""
    # An inner explode makes Spark add a size filter, which evaluates the array a second time.
    exploded = comments.select(
        "*", posexplode_outer("entities").alias("entity_position", "_item")
    )
    if not keep_empty:
        exploded = exploded.filter(isnotnull("entity_position"))
    field_names = exploded.schema["_item"].dataType.names
    fields = {f"entity_{name}": col(f"_item.{name}") for name in field_names}
    return label_sentiment(exploded.withColumns(fields), "entity_").drop(
        "entities", "_item"
    )


def named(entity_rows: DataFrame) -> DataFrame:
    """Return the entity rows that count as mentions: those with a non-null name and type."""
    return entity_rows.dropna(subset=["entity_name", "entity_type"])


def mentions(comments: DataFrame) -> DataFrame:
    """Return one row per entity mention, including the columns of its comment."""
    return named(explode_entities(comments))


def conform_to_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then the ``schema`` columns in order, cast to their types."""
    casts = (
        f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
    )
    return df.selectExpr(*keep, *casts)


def comment_table(enriched: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the ``keep`` columns followed by the 40 columns of the comment table."""
    return conform_to_schema(
        enriched.withColumn("filtered_tokens", keywords("text")), COMMENT_TABLE, keep
    )


def entity_table(enriched: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the ``keep`` columns followed by the 46 columns of the entity table.

    A comment appears once per entity and is dropped if it has none, so comment-level metrics must
    be computed from the comment table.
    """
    entity_rows = explode_entities(
        enriched.withColumn("filtered_tokens", keywords("text"))
    )
    return conform_to_schema(entity_rows, ENTITY_TABLE, keep)


def with_joined_tokens(df: DataFrame) -> DataFrame:
    """Convert ``filtered_tokens`` to a space-separated string for readers without array support."""
    return df.withColumn("filtered_tokens", array_join("filtered_tokens", " "))

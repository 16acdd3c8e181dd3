"""Helpers for document keys and for passing input columns through an operator unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from crowdtone.llm.execution import stage
from crowdtone.operators.joins import broadcast_if_small


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Build a composite key of id and text hash that sorts by id with nulls last."""
    return struct(
        isnull("doc_id").alias("lacks_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def pack_rows(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``temp_cols``."""
    aliased_cols = (column.alias(name) for name, column in temp_cols.items())
    return df.select(struct("*").alias("row"), *aliased_cols)


def unpack_rows(df: DataFrame, *col_names: str, **derived_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct, adding or overwriting ``col_names`` and ``derived_cols``."""
    row = col("row")
    for name, column in (
        {name: col(name) for name in col_names} | derived_cols
    ).items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def keep_representatives(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Keep one document per group, given each row's ``key`` and its representative, ``keeper``.

    Only dropped or duplicated keys are joined to the documents, so the documents are not shuffled
    as long as those keys are small enough to broadcast.
    """
    key_stats = members.groupBy("key").agg(
        bool_or(col("key") == col("keeper")).alias("stays"), count("*").alias("rows")
    )
    dup_keys = stage(key_stats.filter(~col("stays") | (col("rows") > 1)))
    packed = pack_rows(documents, key=document_key())
    unique_rows = packed.join(broadcast_if_small(dup_keys.select("key")), "key", "anti")
    dup_rows = packed.join(
        broadcast_if_small(dup_keys.filter("stays").select("key")), "key", "semi"
    )
    deduplicated = dup_rows.groupBy("key").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unpack_rows(unique_rows.unionByName(deduplicated))

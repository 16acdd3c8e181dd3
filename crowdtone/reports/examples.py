"""Example comments: the latest, the most liked, a uniform sample, and search results."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    arrays_overlap,
    col,
    count,
    desc,
    desc_nulls_last,
    least,
    lit,
    lower,
    row_number,
    struct,
    xxhash64,
)

from crowdtone.functions.text import tokens
from crowdtone.operators.comments import filter_with_timestamp, scored
from crowdtone.operators.ranking import top_per_group
from crowdtone.reports import PER_VIDEO


def latest_comments(
    comments: DataFrame, by: Sequence[str] = PER_VIDEO, n: int = 30
) -> DataFrame:
    """Return the ``n`` latest comments per group, with ``position`` numbered oldest first."""
    output_columns = ["id", "published_at", "author", "text", "like_count"]
    candidates = filter_with_timestamp(comments).select(
        *dict.fromkeys([*by, *output_columns])
    )
    latest = top_per_group(candidates, by, [desc("published_at"), "id"], n)
    position = row_number().over(Window.partitionBy(*by).orderBy(desc("rank")))
    return latest.select(*by, position.alias("position"), *candidates.drop(*by).columns)


def top_liked_comments(
    comments: DataFrame, by: Sequence[str] = PER_VIDEO, k: int = 3
) -> DataFrame:
    """Return the ``k`` most-liked comments per group and sentiment label."""
    group_keys = [*by, "sentiment_label"]
    columns = dict.fromkeys(
        [*group_keys, "id", "author", "text", "like_count", "sentiment_score"]
    )
    candidates = scored(comments).select(*columns)
    return top_per_group(
        candidates, group_keys, [desc_nulls_last("like_count"), "id"], k
    )


def sample_comments(
    comments: DataFrame, by: Sequence[str] = PER_VIDEO, size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample scored comments uniformly within each group and add a sampling ``weight``.

    The weight is the number of comments each sampled row represents. Selecting the lowest id
    hashes keeps the sample deterministic regardless of row order or task retries.
    """
    output_columns = ["text", "sentiment_score"]
    candidates = scored(comments).select(
        struct(*by).alias("_group"), "id", *output_columns
    )
    sampled = top_per_group(
        candidates, ["_group"], [xxhash64(lit(seed), "id"), "id"], size
    )
    weight = count("*") / least(count("*"), lit(size))
    weights = candidates.groupBy("_group").agg(weight.alias("weight"))
    return sampled.join(weights, "_group").select(
        "id", "_group.*", *output_columns, "weight"
    )


def search_comments(
    comments: DataFrame,
    terms: Sequence[str] = (),
    filters: Mapping[str, object] | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return matching comments with their ``matched_terms`` in alphabetical order.

    A comment must contain one of the ``terms`` as a whole token (case-insensitive), equal every
    field value in ``filters``, and be published in ``[since, until)``. Omitted criteria are
    ignored. Naive datetimes are treated as UTC.
    """
    terms = sorted({term.lower() for term in terms})
    terms_array = lit(terms).cast("array<string>")
    for field, value in (filters or {}).items():
        comments = comments.filter(col(field) == value)
    if terms:
        # A substring prefilter rules out most texts at a fraction of the cost of tokenizing them.
        comments = comments.filter(
            reduce(or_, (lower("text").contains(term) for term in terms))
        )
        comments = comments.filter(arrays_overlap(terms_array, tokens("text")))
    if since:
        comments = comments.filter(col("published_at") >= _ensure_timezone(since))
    if until:
        comments = comments.filter(col("published_at") < _ensure_timezone(until))
    matched_terms = array_join(array_intersect(terms_array, tokens("text")), " ")
    return comments.withColumn("matched_terms", matched_terms)


def _ensure_timezone(timestamp: datetime) -> datetime:
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)

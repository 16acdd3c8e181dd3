"""Deduplicate rows by key.

Spark plans a filter on ``row_number() = 1`` as a window group limit on both sides of the shuffle.
Each task deduplicates locally first, so heavily duplicated keys do not cause skew. Unlike
``min_by`` over a struct, this form also lets Spark prune unused columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each key according to ``order_by``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")

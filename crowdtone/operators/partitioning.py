"""Repartitioning and caching helpers."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame


def spread(rows: DataFrame, *keys: Column | str, tasks: float = math.inf) -> DataFrame:
    """Hash-partition ``rows`` using the session's shuffle partition count, capped at ``tasks``.

    Use this for expensive per-row work on small inputs, which Spark would coalesce into few tasks.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(1, math.ceil(min(tasks, shuffle_partitions))), *keys)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

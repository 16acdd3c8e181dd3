"""Joins that hold up under skew, and that broadcast a table only after measuring it."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

BROADCAST_LIMIT_BYTES = 64 * 2**20
_FIELD_OVERHEAD_BYTES = 16

_HOT_KEYS = 1_000
_ROWS_PER_SALT = 1_000
_MAX_SALTS = 4_096


def fits_in_broadcast(rows: DataFrame, share: float = 1.0) -> bool:
    """Measure, with one job, whether the rows fit into that ``share`` of a broadcast."""
    lengths = " + ".join(
        f"coalesce(octet_length(string(`{name}`)), 0L)" for name in rows.columns
    )
    overhead = _FIELD_OVERHEAD_BYTES * len(rows.columns)
    [[size]] = rows.selectExpr(f"sum({lengths} + {overhead})").collect()
    return (size or 0) < share * BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Mark the rows for broadcast if they fit; if they don't, a join with them shuffles."""
    return broadcast(rows) if fits_in_broadcast(rows) else rows


class SkewAwareLookup:
    """Joins tables with about one row per key onto rows in which any key may be hot.

    ``sized_like`` is measured once, and stands for all the tables. If it fits into that ``share``
    of a broadcast, they are broadcast. If not, the commonest keys are salted over many tasks, and
    each of the others, which holds less than a thousandth of the rows, is joined in one.
    """

    def __init__(self, sized_like: DataFrame, share: float = 1.0):
        self._fits = fits_in_broadcast(sized_like, share)

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        keys: Sequence[str],
        split_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """An inner, left or semi join. ``split_by`` are columns that vary among a key's rows."""
        if self._fits:
            return rows.join(broadcast(table), list(keys), how)
        key_hash = xxhash64(*keys)
        counts = rows.groupBy(key_hash.alias("_hash")).count()
        parts = least(ceil(col("count") / _ROWS_PER_SALT), lit(_MAX_SALTS))
        hot = counts.orderBy(desc("count"), "_hash").limit(_HOT_KEYS)
        # Two numbers for each of a fixed number of keys, whatever the data.
        hot = broadcast(hot.select("_hash", parts.alias("_salts")))
        salts = coalesce("_salts", lit(1))

        def salted(side: DataFrame, salt: Column) -> DataFrame:
            known = side.join(hot, key_hash == col("_hash"), "left")
            return known.select(*side.columns, salt.alias("_salt"))

        split = salted(rows, pmod(xxhash64(*split_by), salts))
        repeated = salted(table, explode(sequence(lit(0), salts - 1)))
        return split.join(repeated, [*keys, "_salt"], how).drop("_salt")


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """A join condition under which null equals null."""
    return [left[key].eqNullSafe(right[key]) for key in keys]


def build_key_filter(
    batch: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """A filter for the stored rows whose keys occur in ``batch``.

    While the batch's keys fit into a broadcast, the large stored side is filtered where it is read
    and never shuffled.
    """
    wanted = broadcast_if_small(
        batch.select(*(col(key).alias(f"_{key}") for key in keys))
    )
    is_wanted = [col(key).eqNullSafe(col(f"_{key}")) for key in keys]
    return lambda stored: stored.join(wanted, is_wanted, "semi")


def filter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The stored rows that pass ``keys_of`` the batch."""
    return build_key_filter(batch, keys)(stored)


def full_outer_join_all(parts: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """A full outer join, in one shuffle, of tables with one row per key; null is a key too."""
    stacked = reduce(
        lambda one, other: one.unionByName(other, allowMissingColumns=True), parts
    )
    values = [F.max(name).alias(name) for name in stacked.columns if name not in keys]
    return stacked.groupBy(*keys).agg(*values)

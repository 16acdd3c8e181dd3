"""Sharding with Hilbert curve clustering on multiple metadata columns.

Rows that are close on the curve are close in every dimension, so each file has narrow min/max
ranges, and a filter on any of the columns can skip most files using their Parquet statistics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    getbit,
    lit,
    struct,
    xxhash64,
)

from crowdtone.llm.execution import stage
from crowdtone.llm.ordering import SortedBounds, RangePartitioner, with_total_before
from crowdtone.llm.rows import pack_rows, unpack_rows
from crowdtone.storage.workspace import scratch_folder

_MAX_DIMENSIONS = 5
_MAX_BITS = 12


def quantile_bucket(df: DataFrame, dimension: str, bits: int) -> Column:
    """Assign each value of ``dimension`` to one of 2 ** ``bits`` exact quantile buckets.

    This spreads skewed numeric and categorical values evenly along the axis. Nulls sort first.
    """
    value = struct(col(dimension).alias("value"))
    with scratch_folder(df.sparkSession) as scratch:
        counts = stage(df.groupBy(value.alias("value")).count(), scratch)
        [[total]] = counts.select(coalesce(F.sum("count"), lit(1))).collect()
        ranked = with_total_before(counts, ["value"], col("count"))
        span_sql = (
            f"(before + count) * {2**bits} div {total} - before * {2**bits} div {total}"
        )
        quantiles = explode(array_repeat("value", expr(span_sql).cast("int")))
        return SortedBounds(ranked.select(quantiles.alias("value"))).below(value)


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Compute a grid point's Hilbert index, consuming one bit of each coordinate per level."""
    num_dims = len(coords)
    if not (1 <= num_dims <= _MAX_DIMENSIONS and 1 <= bits <= _MAX_BITS):
        raise ValueError(
            f"a curve has 1 to {_MAX_DIMENSIONS} dimensions of 1 to {_MAX_BITS} bits"
        )
    num_corners = 2**num_dims
    transitions = from_json(
        lit(str(_hilbert_transitions(num_dims))), "array<array<int>>"
    )

    def encode_level(acc: Column, level: Column) -> Column:
        corner = sum(
            getbit(coord, level) * 2**axis for axis, coord in enumerate(coords)
        )
        transition = transitions[acc["state"] * num_corners + corner]
        index = acc["index"] * num_corners + transition[0]
        return struct(index.alias("index"), transition[1].alias("state"))

    initial = struct(lit(0).cast("long").alias("index"), lit(0).alias("state"))
    return aggregate(lit(list(reversed(range(bits)))), initial, encode_level)["index"]


def assign_shards(
    documents: DataFrame, dimensions: Sequence[str], num_shards: int, bits: int = 8
) -> DataFrame:
    """Add 0-based ``curve_index``, ``shard`` and ``slot`` (position within the shard) columns.

    Shards are contiguous curve ranges whose row counts differ by at most one. Rows in the same cell
    are ordered by id (nulls first) and text hash, so a hot cell is split across tasks and shards
    like any other range. Duplicate rows get consecutive slots. The texts are shuffled once.

    Nulls sort first in each dimension, texts may be null or of any length, and empty input gives
    empty output. Other columns pass through unless their names collide with the output columns.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    coords = {
        f"cell{i}": quantile_bucket(documents, dim, bits)
        for i, dim in enumerate(dimensions)
    }
    packed = pack_rows(documents, doc_id=col("doc_id"), **coords)
    packed = packed.withColumn(
        "curve_index", hilbert_index([col(name) for name in coords], bits)
    )
    sort_cols = ["curve_index", "doc_id"]
    with scratch_folder(documents.sparkSession) as scratch:
        partitioner = RangePartitioner(
            stage(packed.select(*sort_cols), scratch), sort_cols
        )
        ranked = partitioner.with_total_before(
            packed, lit(1), ties=[xxhash64("row.text")]
        )
    total = max(partitioner.row_count, 1)
    ranked = ranked.withColumn("shard", expr(f"int(before * {num_shards} div {total})"))
    shard_offset = expr(f"(shard * {total}L + {num_shards - 1}) div {num_shards}")
    return unpack_rows(
        ranked, "curve_index", "shard", slot=col("before") - shard_offset
    )


def write_shards(
    documents: DataFrame,
    path: str,
    dimensions: Sequence[str],
    num_shards: int,
    bits: int = 8,
) -> DataFrame:
    """Write and return a new table partitioned by shard, with a contiguous curve range per file."""
    sharded = assign_shards(documents, dimensions, num_shards, bits)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return documents.sparkSession.read.schema(sharded.schema).parquet(path)


def _hilbert_transitions(num_dims: int) -> list[list[int]]:
    """Build the transition table from (state, hypercube corner) to [rank on the curve, next state].

    A state encodes the corner where the curve enters a hypercube and the axis along which it exits
    (Hamilton, Compact Hilbert Indices, 2006).
    """
    num_corners = 2**num_dims
    gray_codes = [rank ^ (rank >> 1) for rank in range(num_corners)]

    def rotate_left(corner: int, shift: int) -> int:
        shift %= num_dims
        return (corner << shift | corner >> (num_dims - shift)) % num_corners

    def get_transition(entry: int, axis: int, corner: int) -> list[int]:
        rank = gray_codes.index(rotate_left(corner ^ entry, -(axis + 1)))
        inner_entry = gray_codes[(rank - 1) & ~1] if rank else 0
        odd_rank = (rank - 1) | 1
        inner_axis = (odd_rank ^ (odd_rank + 1)).bit_length() - 1 if rank else 0
        entry ^= rotate_left(inner_entry, axis + 1)
        return [rank, entry * num_dims + (axis + inner_axis + 1) % num_dims]

    states = [(entry, axis) for entry in range(num_corners) for axis in range(num_dims)]
    return [
        get_transition(entry, axis, c)
        for entry, axis in states
        for c in range(num_corners)
    ]

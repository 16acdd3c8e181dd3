"""Global ranks and running totals, computed without a single-partition window."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    from_json,
    get,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from crowdtone.streaming.runner import state_partitions

_SAMPLES_PER_RANGE = 32
_MIN_ROWS_PER_RANGE = 200


class SortedBounds:
    """Sorted struct boundaries embedded in the plan as a literal, so callers must limit the count.

    The bounds are every ``step``-th sorted value of the single-column DataFrame ``df``.
    """

    def __init__(self, df: DataFrame, step: int = 1):
        [field] = df.schema
        sorted_values = sort_array(collect_list(field.name))
        bounds = F.filter(sorted_values, lambda _, index: index % step == step - 1)
        [[bounds_json, self.count]] = df.select(to_json(bounds), size(bounds)).collect()
        self._values = sort_array(
            from_json(lit(bounds_json), ArrayType(field.dataType))
        )

    def below(self, value: Column, inclusive: bool = False) -> Column:
        """Count the bounds below ``value`` (or equal to it, if ``inclusive``) by binary search."""

        def advance(pos: Column, step: Column) -> Column:
            bound = get(self._values, pos + step - 1)
            return pos + when(
                bound <= value if inclusive else bound < value, step
            ).otherwise(0)

        steps = [1 << power for power in range(self.count.bit_length(), -1, -1)]
        return aggregate(lit(steps), lit(0), advance)


class RangePartitioner:
    """Partitions rows by ``sort_cols`` into contiguous ranges of similar size, one per task.

    Boundaries come from a hash-based sample and affect only load balancing, never results. They
    are literals, so a retried task sees the same rows. The input is scanned several times, so it
    should be materialized or cheap to recompute.
    """

    def __init__(self, df: DataFrame, sort_cols: Sequence[str]):
        self._rows, self._order = df, sort_cols
        self.row_count = df.count()
        num_ranges = min(
            state_partitions(df.sparkSession), self.row_count // _MIN_ROWS_PER_RANGE
        )
        sample_size = num_ranges * _SAMPLES_PER_RANGE
        stride = max(1, math.ceil(self.row_count / max(sample_size, 1)))
        sampled = df.filter(pmod(xxhash64(*sort_cols), lit(stride)) == 0)
        keys = (
            sampled.select(struct(*sort_cols).alias("key"))
            .distinct()
            .limit(2 * sample_size)
        )
        self._bounds = SortedBounds(keys, _SAMPLES_PER_RANGE)
        self.count = self._bounds.count + 1

    def index(self, lower_inclusive: bool = False) -> Column:
        """Return each row's range index. Ranges are upper-inclusive unless ``lower_inclusive``."""
        return self._bounds.below(struct(*self._order), lower_inclusive)

    def with_total_before(
        self, df: DataFrame, weight: Column, ties: Sequence[Column] = ()
    ) -> DataFrame:
        """Add ``before``, the exclusive running total of the integer ``weight``, in one shuffle.

        ``df`` must hold the rows the partitioner was built from, and may have extra columns.
        """
        totals = dict(self._rows.groupBy(self.index()).agg(F.sum(weight)).collect())
        offsets = list(
            accumulate((totals.get(i, 0) for i in range(self.count)), initial=0)
        )
        offset = from_json(lit(str(offsets)), "array<long>")[col("range")]
        window = Window.partitionBy("range").orderBy(*self._order, *ties)
        local_total = (
            F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - weight
        )
        partitioned = df.withColumn("range", self.index()).repartitionById(
            self.count, "range"
        )
        return partitioned.withColumn("before", offset + local_total).drop("range")


def with_total_before(
    df: DataFrame, sort_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Add the running total ``before`` to materialized rows. A weight of 1 gives a 0-based rank."""
    return RangePartitioner(df, sort_cols).with_total_before(df, weight)

"""Propagate values between members through shared groups, such as words in the same comment.

Each pass is linear in the number of memberships. Linking the members of each group directly would
be quadratic in the group size.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from crowdtone.operators.joins import SkewAwareLookup
from crowdtone.operators.partitioning import persisted

GroupSums = Callable[[DataFrame], DataFrame]

# Number of passes to chain into one plan before materializing the result to truncate the lineage.
PASSES_PER_WRITE = 5


@contextmanager
def group_sums(
    memberships: DataFrame, members: DataFrame, keys: Sequence[str]
) -> Iterator[GroupSums]:
    """Cache ``memberships`` for repeated passes, and yield a function that runs one pass.

    Each membership has a ``group``, no larger than one comment, and the ``keys`` of a row in
    ``members``. The function takes a ``value`` per member and returns the memberships with that
    value and the group's ``total``.

    The cached memberships are partitioned by group, so they are not shuffled again if the values
    can be broadcast. Otherwise each pass uses a shuffle join with the hot keys salted.
    """
    lookup = SkewAwareLookup(members.select(*keys, lit(0.0).alias("value")))
    partitioned = memberships.repartition("group").sortWithinPartitions("group")

    def add_group_totals(values: DataFrame) -> DataFrame:
        joined = lookup.join(
            partitioned, values.select(*keys, "value"), keys, split_by=["group"]
        )
        return joined.withColumn(
            "total", F.sum("value").over(Window.partitionBy("group"))
        )

    with persisted(partitioned):
        partitioned.count()
        yield add_group_totals

"""Top-k rows and proportions within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, try_divide, xxhash64

_SALTS = 256


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    This avoids sending an entire group to one task. Up to the window group limit threshold, Spark
    keeps only ``k`` rows per group and task before the shuffle; for a larger ``k``, salted
    subgroups are ranked first.
    """

    def filter_top_k(candidates: DataFrame, *partition_by: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        return candidates.withColumn("rank", rank).filter(col("rank") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = filter_top_k(df, *group_by, pmod(xxhash64(*df.columns), lit(_SALTS)))
    return filter_top_k(df, *group_by).select(
        *dict.fromkeys([*group_by, "rank", *df.columns])
    )


def share_within(count_col: str, group_by: Sequence[str]) -> Column:
    """Divide a count by its group total. Intended for aggregated data with few rows per group."""
    return try_divide(count_col, F.sum(count_col).over(Window.partitionBy(*group_by)))

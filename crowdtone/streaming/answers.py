"""Stream-stream interval join of deliveries with the language service's analyses."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    timestamp_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from crowdtone.functions.times import add_seconds, seconds_between, time_bucket
from crowdtone.operators.joins import broadcast_if_small, filter_by_batch_keys
from crowdtone.schemas import LONG, STRING, TIME, struct
from crowdtone.storage import files
from crowdtone.storage.tables import AppendTable
from crowdtone.storage.workspace import staged
from crowdtone.streaming.repeats import deduplicate_within_arrow_batches
from crowdtone.streaming.runner import Batch, Progress, start

_WAIT_INTERVALS_PER_BUCKET = 3
_HOT_KEY_ROW_THRESHOLD = 16
# Sentinel grid row and column for ids that are not salted.
_UNBUCKETED = -1
_STATE_SETTINGS = {
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Tracking the state row count costs a read before every write and delete.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_LATE_ROWS_SCHEMA = struct(delivery_id=LONG, analysis_id=LONG, id=STRING, time=TIME)


class DeliveryAnalysisJoin:
    """Join each delivery to all analyses of its id within ``wait_minutes``, including failed ones.

    Any id can become a hot key at any time, on either side, so every id is salted across a
    ``parts`` by ``parts`` grid. A delivery is replicated across one grid row and an analysis across
    one column, so each pair matches exactly once. This multiplies the state size by ``parts``.
    Callers that know the hot ids in advance, as with a backlog, can limit salting to those ids.
    """

    def __init__(
        self, spark: SparkSession, path: str, wait_minutes: int = 60, parts: int = 3
    ):
        self.late_rows = AppendTable(spark, f"{path}/late_rows")
        self._streamed = AppendTable(spark, f"{path}/streamed")
        self._settled = AppendTable(spark, f"{path}/settled")
        self._spark = spark
        self._wait = wait_minutes * 60
        self._parts = parts

    def start(
        self,
        deliveries: DataFrame,
        analyses: DataFrame,
        config: Progress,
        watermark_delay: str = "10 minutes",
        crowded: DataFrame | None = None,
    ) -> StreamingQuery:
        """Append matches immediately, and unmatched deliveries once the watermark expires them.

        Each stream may be out of order by up to ``watermark_delay``, and state is retained only for
        that delay plus the wait. Late rows are recorded in ``late_rows`` and matched by ``close``.

        If ``crowded`` is given (see ``find_hot_ids``), only the ids it contains at the first start
        are salted. This affects performance but never the result.
        """
        layout = f"{self._wait} seconds, {self._parts} parts"
        if crowded is not None:
            layout += " for crowded ids"
        if (
            saved_layout := config.pinned(self._spark, "grid", lambda: layout)
        ) != layout:
            raise ValueError(
                f"the state in {config.folder} is laid out for {saved_layout}"
            )
        if crowded is not None:
            hot_ids_path = config.pinned_table(
                "crowded", crowded.select("id").distinct()
            )
            crowded = broadcast_if_small(self._spark.read.parquet(hot_ids_path))
        valid_deliveries = deduplicate_within_arrow_batches(
            _select_deliveries_with_id(deliveries)
        )
        watermarked = valid_deliveries.withWatermark("timestamp", watermark_delay)
        matches = self._join(
            watermarked.dropDuplicates(["delivery_id", "timestamp"]),
            analyses.withWatermark("analyzed_at", watermark_delay),
            crowded,
        )
        event_times = valid_deliveries.withColumnRenamed("timestamp", "time").to(
            _LATE_ROWS_SCHEMA
        )
        event_times = event_times.union(
            analyses.withColumnRenamed("analyzed_at", "time").to(_LATE_ROWS_SCHEMA)
        )
        self._streamed.ensure(matches.drop("column").schema)
        self.late_rows.ensure(_LATE_ROWS_SCHEMA)

        def write_batch(batch: Batch) -> None:
            late_rows = batch.rows.filter(col("time") <= self._watermark(config, batch))
            if not late_rows.isEmpty():
                self.late_rows.append(
                    late_rows.select(_LATE_ROWS_SCHEMA.names), batch.name
                )
            joined = batch.rows.filter(isnull("time")).drop("time")
            self._streamed.append(self._merge_parts(joined), batch.name)

        combined = matches.unionByName(event_times, allowMissingColumns=True)
        return start(combined, config, write_batch, settings=_STATE_SETTINGS)

    def close(self, deliveries: DataFrame, analyses: DataFrame) -> None:
        """Reconcile late rows and deliveries still pending after both streams have ended.

        The arguments are static tables of all streamed input. This method is idempotent.
        """
        streamed = self._streamed.read()
        deliveries = _select_deliveries_with_id(deliveries).distinct()
        pending = deliveries.join(streamed, "delivery_id", "anti")
        candidates = pending.union(
            filter_by_batch_keys(deliveries, self.late_rows.read(), ["id"])
        ).distinct()
        with staged(candidates) as candidates:
            recomputed = self._merge_parts(
                self._join(
                    candidates, filter_by_batch_keys(analyses, candidates, ["id"])
                )
            )
            existing = streamed.union(self._settled.read(streamed.schema))
            self._settled.append(
                recomputed.subtract(
                    filter_by_batch_keys(existing, candidates, ["delivery_id"])
                )
            )

    def read(self) -> DataFrame:
        """Return the matches, plus a row with null analysis columns per unmatched delivery."""
        streamed = self._streamed.read()
        reconciled = self._settled.read(streamed.schema)
        corrected_ids = broadcast_if_small(
            reconciled.select(col("delivery_id").alias("corrected"))
        )
        is_superseded = (col("delivery_id") == col("corrected")) & isnull("analysis_id")
        return streamed.join(corrected_ids, is_superseded, "anti").union(reconciled)

    def _join(
        self,
        deliveries: DataFrame,
        analyses: DataFrame,
        crowded: DataFrame | None = None,
    ) -> DataFrame:
        """Left join on salted keys. A delivery gets a null-padded row for each unmatched salt."""
        wait_seconds = self._wait
        is_salted = col("crowded")

        def compute_bucket(timestamp: Column | str) -> Column:
            return when(
                is_salted,
                time_bucket(timestamp, _WAIT_INTERVALS_PER_BUCKET * wait_seconds),
            ).otherwise(0)

        def compute_salt(key: str) -> Column:
            return when(is_salted, pmod(F.hash(key), lit(self._parts))).otherwise(
                _UNBUCKETED
            )

        # A time bucket in the join key limits the state scanned per row. An analysis early in
        # its bucket may also match deliveries from the previous bucket.
        bucket_range = compute_bucket(
            add_seconds("analyzed_at", -wait_seconds)
        ), compute_bucket("analyzed_at")
        salts = when(is_salted, lit(list(range(self._parts)))).otherwise(
            lit([_UNBUCKETED])
        )
        exploded_salts = explode(salts)
        salted_deliveries = _flag_hot_ids(deliveries, crowded).select(
            *deliveries.columns,
            compute_bucket("timestamp").alias("slot"),
            compute_salt("delivery_id").alias("row"),
            exploded_salts.alias("column"),
        )
        salted_analyses = _flag_hot_ids(analyses, crowded).select(
            "analysis_id",
            col("id").alias("answered_id"),
            "analyzed_at",
            col("document_sentiment_score").alias("sentiment_score"),
            "error",
            explode(sequence(*bucket_range)).alias("answered_slot"),
            exploded_salts.alias("answered_row"),
            compute_salt("analysis_id").alias("answered_column"),
        )
        join_conditions = [
            *(
                col(key) == col(f"answered_{key}")
                for key in ("id", "slot", "row", "column")
            ),
            col("analyzed_at") >= col("timestamp"),
            col("analyzed_at")
            <= col("timestamp") + expr(f"INTERVAL {wait_seconds:d} SECONDS"),
        ]
        latency = seconds_between("timestamp", "analyzed_at").alias("wait_seconds")
        return salted_deliveries.join(salted_analyses, join_conditions, "left").select(
            "delivery_id",
            "id",
            "analysis_id",
            latency,
            "sentiment_score",
            "error",
            "column",
        )

    def _merge_parts(self, joined: DataFrame) -> DataFrame:
        """Treat a delivery as unmatched only if all its salts are; they expire in one batch."""
        is_final = isnotnull("analysis_id") | (col("column") == _UNBUCKETED)
        final_rows = joined.filter(is_final).drop("column")
        unmatched_counts = joined.filter(~is_final).groupBy(*final_rows.columns).count()
        return final_rows.union(
            unmatched_counts.filter(col("count") == self._parts).drop("count")
        )

    def _watermark(self, config: Progress, batch: Batch) -> Column:
        """Read the watermark from the offset log, which Spark writes before running the batch."""
        offset_log = files.read_text(
            self._spark, f"{config.folder}/offsets/{batch.number}"
        )
        return timestamp_millis(
            lit(int(re.search(r'"batchWatermarkMs":(\d+)', offset_log)[1]))
        )


def find_hot_ids(deliveries: DataFrame, analyses: DataFrame) -> DataFrame:
    """Return the ids whose total row count in both static tables exceeds the hot key threshold."""
    counts = (
        deliveries.select("id")
        .union(analyses.select("id"))
        .dropna()
        .groupBy("id")
        .count()
    )
    return counts.filter(col("count") > _HOT_KEY_ROW_THRESHOLD).select("id")


def _flag_hot_ids(df: DataFrame, crowded: DataFrame | None) -> DataFrame:
    if crowded is None:
        return df.withColumn("crowded", lit(True))
    return df.join(crowded.withColumn("crowded", lit(True)), "id", "left")


def _select_deliveries_with_id(deliveries: DataFrame) -> DataFrame:
    return deliveries.select("delivery_id", "id", "timestamp").filter(isnotnull("id"))

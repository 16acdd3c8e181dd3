"""Sessionization of each video's comments into bursts separated by an inactivity gap.

Spark's session windows either drop late rows or rewrite every session after each batch. Backfill
arrives weeks late and may bridge two old bursts, so each batch is merged into the stored bursts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from crowdtone.functions.times import add_seconds, time_bucket
from crowdtone.operators.answers import first_analyses
from crowdtone.operators.comments import filter_with_timestamp, parse_timestamps
from crowdtone.operators.joins import build_key_filter, filter_by_batch_keys
from crowdtone.operators.partitioning import persisted
from crowdtone.schemas import DOUBLE, LONG, STRING, TIME, struct
from crowdtone.storage.tables import KeyedTable
from crowdtone.streaming.repeats import start_deduplicated
from crowdtone.streaming.runner import Batch, Progress
from crowdtone.streaming.totals import build_time_range_filter, with_mean_score

_FIRST = "first_published"
_LAST = "last_published"
_SUMS_SCHEMA = struct(comments=LONG, scored=LONG, score_sum=DOUBLE)
_BURSTS_SCHEMA = struct(
    struct(video_id=STRING, first_published=TIME, last_published=TIME), _SUMS_SCHEMA
)


class CommentBursts:
    """Time span, comment count and mean score per burst. A gap over ``gap_minutes`` ends one."""

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 30):
        self._table = KeyedTable(spark, path, [_FIRST, "video_id"])
        self._gap = gap_minutes * 60

    def start(
        self, deliveries: DataFrame, analyses: DataFrame, config: Progress
    ) -> StreamingQuery:
        """Start the query. Static ``analyses`` are reduced to one score per id on first start."""
        config.claim(deliveries.sparkSession, self._table.path)
        first_scores = first_analyses(analyses).select("id", "sentiment_score")
        path = config.pinned_table("scores", first_scores)
        scores = deliveries.sparkSession.read.schema(first_scores.schema).parquet(path)

        def update_bursts(batch: Batch) -> None:
            if self._table.has(batch.name):
                return
            comments = filter_with_timestamp(parse_timestamps(batch.rows))
            comments = comments.join(
                filter_by_batch_keys(scores, batch.rows, ["id"]), "id", "left"
            )
            with persisted(self._pieces(comments)) as partial_bursts:
                self._merge(partial_bursts, batch.name)

        projected = deliveries.select("delivery_id", "id", "video_id", "published_at")
        return start_deduplicated(projected, "delivery_id", config, update_bursts)

    def read(self) -> DataFrame:
        return with_mean_score(self._table.read(_BURSTS_SCHEMA)).drop("scored")

    def _pieces(self, comments: DataFrame) -> DataFrame:
        """Pre-aggregate comments into time buckets one gap wide, which never span two bursts.

        This leaves at most one row per video and bucket to sort and merge, even for hot videos.
        """
        partial_bursts = comments.groupBy(
            "video_id", time_bucket("published_at", self._gap)
        ).agg(
            F.min("published_at").alias(_FIRST),
            F.max("published_at").alias(_LAST),
            count("*").alias("comments"),
            count("sentiment_score").alias("scored"),
            F.sum("sentiment_score").alias("score_sum"),
        )
        return partial_bursts.select(_BURSTS_SCHEMA.names)

    def _merge(self, partial_bursts: DataFrame, batch_name: str) -> None:
        """Upsert the bursts that contain new data and delete the stored ones merged into them."""
        video_bursts = self._table.read(
            _BURSTS_SCHEMA, build_key_filter(partial_bursts, ["video_id"])
        )
        candidates = video_bursts.filter(
            build_time_range_filter(partial_bursts, _FIRST, _LAST, self._gap)
        )
        stored = candidates.withColumn("new", lit(False))

        video_window = Window.partitionBy("video_id").orderBy(_FIRST, "new")
        previous_end = F.max(_LAST).over(
            video_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        changed = (
            stored.unionByName(partial_bursts.withColumn("new", lit(True)))
            .withColumn("after_gap", col(_FIRST) > add_seconds(previous_end, self._gap))
            .withColumn("burst", count_if("after_gap").over(video_window))
            .withColumn(
                "changed", F.max("new").over(Window.partitionBy("video_id", "burst"))
            )
            .filter("changed")
        )
        with persisted(changed):
            bursts = changed.groupBy("video_id", "burst").agg(
                F.min(_FIRST).alias(_FIRST),
                F.max(_LAST).alias(_LAST),
                *(F.sum(name).alias(name) for name in _SUMS_SCHEMA.names),
            )
            self._table.upsert(
                bursts.drop("burst"), batch_name, removed=changed.filter(~col("new"))
            )

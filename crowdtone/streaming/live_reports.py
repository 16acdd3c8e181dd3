"""Reports that are updated incrementally after every micro-batch.

Each counts only the first version of a comment and updates past aggregates when backfill arrives.
``start`` runs the job, and ``read`` returns the report as of the last completed batch.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, window
from pyspark.sql.streaming import StreamingQuery

from crowdtone.functions.times import utc_hour
from crowdtone.operators import answers
from crowdtone.operators.comments import filter_with_timestamp
from crowdtone.operators.enriched import mentions
from crowdtone.operators.joins import broadcast_if_small, build_key_filter
from crowdtone.operators.messages import parse_comments, with_partition
from crowdtone.operators.ranking import top_per_group
from crowdtone.schemas import (
    DOUBLE,
    ENTITY_KEY,
    INT,
    LONG,
    RECORD_POSITION,
    STRING,
    TIME,
    struct,
)
from crowdtone.scoring import Backend
from crowdtone.storage.tables import KeyedTable
from crowdtone.streaming.repeats import start_deduplicated
from crowdtone.streaming.runner import Batch, Progress
from crowdtone.streaming.totals import add_to_totals, with_mean_score

_HOURLY_TOTALS_SCHEMA = struct(
    video_id=STRING, window_start=TIME, comments=LONG, scored=LONG, score_sum=DOUBLE
)
_EMOTION_WINDOWS_SCHEMA = struct(
    window_start=TIME, window_end=TIME, most_relevant_emotion=STRING, comments=LONG
)
_ENTITY_TOTALS_SCHEMA = struct(
    entity_name=STRING, entity_type=STRING, mentions=LONG, scored=LONG, score_sum=DOUBLE
)
_LEADERBOARD_SCHEMA = struct(
    entity_type=STRING, rank=INT, entity_name=STRING, mentions=LONG, mean_score=DOUBLE
)


class HourlySentiment:
    """Comment count and mean score per video and UTC hour of publication."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["window_start", "video_id"])

    def start(
        self, records: DataFrame, backend: Backend, config: Progress
    ) -> StreamingQuery:
        """Consume the topic and score the first version of each comment."""
        return self._start(parse_comments(records), "text", backend.score, config)

    def start_on_scores(self, comments: DataFrame, config: Progress) -> StreamingQuery:
        """Consume the scored comment table written by the enrichment job."""
        return self._start(comments, "sentiment_score", lambda df, _: df, config)

    def read(self) -> DataFrame:
        return with_mean_score(self._table.read(_HOURLY_TOTALS_SCHEMA))

    def _start(
        self,
        comments: DataFrame,
        input_col: str,
        score_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
        config: Progress,
    ) -> StreamingQuery:
        def update_totals(batch: Batch) -> None:
            hour = utc_hour("published_at").alias("window_start")
            scored = score_fn(
                filter_with_timestamp(batch.rows).select(
                    "id", "video_id", hour, input_col
                ),
                ["id"],
            )
            hourly_totals = scored.groupBy(*self._table.keys).agg(
                count("*").alias("comments"),
                count("sentiment_score").alias("scored"),
                F.sum("sentiment_score").alias("score_sum"),
            )
            add_to_totals(self._table, hourly_totals, batch.name, "window_start")

        config.claim(comments.sparkSession, self._table.path)
        versions = with_partition(comments).select(
            *RECORD_POSITION.names,
            "timestamp",
            "id",
            "video_id",
            "published_at",
            input_col,
        )
        return start_deduplicated(
            versions,
            "record_offset",
            config,
            update_totals,
            partition="record_partition",
        )


class SlidingEmotions:
    """Comment counts per top emotion in sliding arrival-time windows, including open windows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_duration: str = "24 hours",
        slide_duration: str = "6 hours",
    ):
        self._table = KeyedTable(spark, path, _EMOTION_WINDOWS_SCHEMA.names[:-1])
        self._width = window_duration
        self._step = slide_duration

    def start(
        self, deliveries: DataFrame, predictions: DataFrame, config: Progress
    ) -> StreamingQuery:
        """Start the query. Static ``predictions`` are reduced to top emotions on first start."""
        config.claim(deliveries.sparkSession, self._table.path)
        emotion_lookup = answers.widen_emotions(predictions).select(
            "id", "most_relevant_emotion"
        )
        path = config.pinned_table("top-emotions", emotion_lookup)
        top_emotions = (
            deliveries.sparkSession.read.schema(emotion_lookup.schema)
            .parquet(path)
            .dropna()
        )

        def update_totals(batch: Batch) -> None:
            window_counts = (
                top_emotions.join(broadcast_if_small(batch.rows), "id")
                .groupBy(
                    window("timestamp", self._width, self._step),
                    "most_relevant_emotion",
                )
                .count()
                .select("window.start", "window.end", "most_relevant_emotion", "count")
                .toDF(*_EMOTION_WINDOWS_SCHEMA.names)
            )
            add_to_totals(self._table, window_counts, batch.name, "window_start")

        projected = deliveries.select("delivery_id", "id", "timestamp")
        return start_deduplicated(projected, "delivery_id", config, update_totals)

    def read(self) -> DataFrame:
        return self._table.read(_EMOTION_WINDOWS_SCHEMA)


class EntityLeaderboard:
    """The ``k`` most mentioned entities of each type.

    Totals are kept for all entities, so counts are exact even for those that enter the top k late.
    Counts never decrease, so each batch ranks only the previous top k and the entities it mentions.
    """

    def __init__(self, spark: SparkSession, path: str, k: int = 10):
        self._totals = KeyedTable(spark, f"{path}/totals", ENTITY_KEY)
        self._board = KeyedTable(spark, f"{path}/leaders", ["entity_type", "rank"])
        self._k = k

    def start(self, analyses: DataFrame, config: Progress) -> StreamingQuery:
        def update_leaderboard(batch: Batch) -> None:
            entities = mentions(batch.rows).groupBy(*ENTITY_KEY)
            increments = entities.agg(
                count("*").alias("mentions"),
                count("entity_sentiment_score").alias("scored"),
                F.sum("entity_sentiment_score").alias("score_sum"),
            )
            add_to_totals(self._totals, increments, batch.name)
            candidates = increments.select(*ENTITY_KEY).union(
                self.read().select(*ENTITY_KEY)
            )
            self._board.upsert(self._leaders(candidates), batch.name)

        config.claim(analyses.sparkSession, self._totals.path)
        scored_analyses = analyses.filter(answers.has_score()).select(
            "analysis_id", "id", "entities"
        )
        return start_deduplicated(
            scored_analyses, "analysis_id", config, update_leaderboard
        )

    def read(self) -> DataFrame:
        return self._board.read(_LEADERBOARD_SCHEMA)

    def _leaders(self, candidates: DataFrame) -> DataFrame:
        totals = self._totals.read(
            _ENTITY_TOTALS_SCHEMA, build_key_filter(candidates, ENTITY_KEY)
        )
        totals = with_mean_score(totals).drop("scored")
        return top_per_group(
            totals, ["entity_type"], [desc("mentions"), "entity_name"], self._k
        )

"""Maintenance jobs for stored comments. Every job is idempotent and safe to interrupt."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnotnull, isnull, lit, when
from pyspark.sql.types import DateType

from crowdtone.functions.text import is_scorable
from crowdtone.functions.times import utc_day
from crowdtone.operators.comments import dedupe_comments
from crowdtone.operators.dedupe import first_per_key
from crowdtone.operators.joins import build_key_filter
from crowdtone.operators.messages import first_records, parse_comments
from crowdtone.schemas import COMMENT, LONG, RECORD_POSITION, STRING, struct
from crowdtone.scoring import Backend
from crowdtone.storage.tables import AppendTable, KeyedTable, Snapshot
from crowdtone.storage.workspace import staged

_COMMENT_SCHEMA = struct(struct(video_id=STRING), COMMENT)
_STORED_SCHEMA = struct(_COMMENT_SCHEMA, action=STRING)
_SENTIMENT_COLUMNS = ("sentiment_score", "sentiment_magnitude", "sentiment_label")


class CommentStore:
    """A table with one row per comment, updated incrementally from topic records.

    ``action`` records the last operation on a row: kept (initial load), inserted or updated. Only
    changed rows are written, and detecting changes does not shuffle the stored table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.quarantine = AppendTable(spark, f"{path}/quarantine")
        self._table = KeyedTable(spark, f"{path}/comments", ["id"])

    def read(self) -> DataFrame:
        return self._table.read(_STORED_SCHEMA)

    def initialize(self, comments: DataFrame) -> None:
        """Load the initial comments, which must have unique ids, unless the store exists."""
        if not self._table.exists():
            self._table.upsert(
                comments.select(*_COMMENT_SCHEMA.names, lit("kept").alias("action"))
            )

    def merge_new(self, records: DataFrame) -> None:
        """Insert the first record for each new id, leaving existing comments unchanged."""
        with staged(parse_comments(records)) as parsed:
            inserts = first_records(self._usable(parsed)).join(
                self._stored(parsed), "id", "anti"
            )
            self._table.upsert(
                inserts.select(*_COMMENT_SCHEMA.names, lit("inserted").alias("action"))
            )

    def upsert_versions(self, records: DataFrame) -> None:
        """Upsert the latest record per id if the id is new or the stored row is older.

        An update advances the arrival timestamp, and overwrites text and like count where the new
        values are non-null.
        """
        with staged(parse_comments(records)) as parsed:
            newest_first = desc("timestamp"), desc("record_offset")
            latest_records = first_per_key(self._usable(parsed), ["id"], *newest_first)
            existing_comments = self._stored(parsed).select(
                "id", F.struct("*").alias("old")
            )
            old_row = col("old")
            updated_row = (
                old_row.withField("timestamp", col("timestamp"))
                .withField("text", coalesce("text", old_row["text"]))
                .withField("like_count", coalesce("like_count", old_row["like_count"]))
                .withField("action", lit("updated"))
            )
            inserted_row = F.struct(
                *_COMMENT_SCHEMA.names, lit("inserted").alias("action")
            )
            changes = (
                latest_records.join(existing_comments, "id", "left")
                .filter(old_row.isNull() | (col("timestamp") > old_row["timestamp"]))
                .select(coalesce(updated_row, inserted_row).alias("new"))
            )
            self._table.upsert(changes.select("new.*"))

    def _stored(self, parsed: DataFrame) -> DataFrame:
        return self._table.read(_STORED_SCHEMA, build_key_filter(parsed, ["id"]))

    def _usable(self, parsed: DataFrame) -> DataFrame:
        """Return records with an id and quarantine the rest, which include all corrupt records."""
        position_cols = [
            name for name in RECORD_POSITION.names if name in parsed.columns
        ]
        self.quarantine.append_new(parsed.filter(isnull("id")), position_cols)
        return parsed.filter(isnotnull("id"))


class ScoreStore:
    """A table of each comment's sentiment and its ``source``: service, lexicon or none."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["id"])

    def read(self) -> DataFrame:
        return self._table.read().drop("text")

    def initialize(self, comments: DataFrame) -> None:
        """Load the service's scores unless the store exists. Only unscored rows retain text."""
        if not self._table.exists():
            is_unscored = isnull("sentiment_score")
            source = when(is_unscored, "none").otherwise("service").alias("source")
            text = when(is_unscored, col("text")).alias("text")
            self._table.upsert(comments.select("id", source, *_SENTIMENT_COLUMNS, text))

    def fill_missing(self, lexicon: Backend) -> None:
        """Backfill lexicon scores for comments that have text but no score."""
        unscored = self._table.read().filter(
            (col("source") == "none") & is_scorable("text")
        )
        scored = lexicon.score(unscored.select("id", "text"), ["id"])
        self._table.upsert(
            scored.select("id", lit("lexicon").alias("source"), *_SENTIMENT_COLUMNS)
        )


def compact_comments(deliveries: DataFrame, snapshot: Snapshot) -> None:
    """Deduplicate appended deliveries by id and write them to ``comments``, partitioned by ``day``.

    Rows with a null id are written to ``without_id``. The source table is not modified, and the
    previous snapshot stays current until the new one is complete.
    """
    comments = dedupe_comments(deliveries).withColumn("day", utc_day("published_at"))
    with snapshot.replacing() as folder:
        # Range partition by day and id, so small days produce few files and large days span tasks.
        partitioned = comments.repartitionByRange("day", "id")
        partitioned.write.partitionBy("day").parquet(f"{folder}/comments")
        deliveries.filter(isnull("id")).hint("rebalance").write.parquet(
            f"{folder}/without_id"
        )


def read_compacted(snapshot: Snapshot) -> DataFrame:
    """Read the compacted comments; filtering on ``day`` prunes partitions."""
    schema = struct(_COMMENT_SCHEMA, delivery_id=LONG, day=DateType())
    return snapshot.spark.read.schema(schema).parquet(f"{snapshot.current()}/comments")

"""Builders for small test inputs. All comments, names and IDs in the tests are synthetic."""

import json
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crowdtone.schemas import INPUT_TABLES

START = datetime(2024, 1, 10, tzinfo=UTC)

LEXICON = [
    {"word": word, "polarity": polarity, "emotion": emotion}
    for word, polarity, emotion in [
        ("love", 900, "love"),
        ("glad", 700, "joy"),
        ("good", 600, "approval"),
        ("curious", 200, "curiosity"),
        ("okay", 0, "neutral"),
        ("awkward", -200, "embarrassment"),
        ("never", -100, None),
        ("odd", -300, "Surprise"),
        ("sad", -600, "sadness"),
        ("hate", -900, "anger"),
    ]
]
GAZETTEER = [
    {"word": word, "name": name, "type": entity_type}
    for word, name, entity_type in [
        ("ada", "Ada", "PERSON"),
        ("countess", "Ada", "PERSON"),
        ("adalang", "Ada", "OTHER"),
        ("acme", "Acme", "ORGANIZATION"),
        ("love", "Love", "WORK_OF_ART"),
    ]
]


def timestamp_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def iso_timestamp_at(**offset: float) -> str:
    return timestamp_at(**offset).isoformat().replace("+00:00", "Z")


def make_arrow_table(schema: str | StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table for a schema or an input table name. Omitted fields are null."""
    schema = INPUT_TABLES[schema] if isinstance(schema, str) else schema
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_text_df(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Build a DataFrame with one row per text, using its index as the ID."""
    return spark.createDataFrame(
        pa.table({"id": range(len(texts)), "text": pa.array(texts, pa.string())})
    )


def write_input_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


class MicroBatchFeed:
    """File streaming source for an input table. Tests add one micro-batch at a time."""

    def __init__(self, spark: SparkSession, table: str, folder: Path):
        self._table = table
        self._folder = folder / f"feed-{table}"
        self._added = 0
        self._folder.mkdir()
        reader = spark.readStream.schema(INPUT_TABLES[table]).option(
            "maxFilesPerTrigger", 1
        )
        self.stream = reader.parquet(str(self._folder))

    def stored(self) -> DataFrame:
        return self.stream.sparkSession.read.schema(self.stream.schema).parquet(
            str(self._folder)
        )

    def add(self, *rows: Mapping) -> None:
        self._added += 1
        path = self._folder / f"{self._added}.parquet"
        pq.write_table(make_arrow_table(self._table, rows), path)
        os.utime(path, (self._added, self._added))


def make_delivery(
    sequence_number: int, comment_id: str | None, **fields: object
) -> dict:
    return {
        "delivery_id": sequence_number,
        "video_id": "v",
        "type": "comment",
        "id": comment_id,
        "published_at": iso_timestamp_at(),
        "timestamp": timestamp_at(minutes=sequence_number),
    } | fields


def make_analysis(
    sequence_number: int, comment_id: str, score: float | None, **fields: object
) -> dict:
    return {
        "analysis_id": sequence_number,
        "id": comment_id,
        "analyzed_at": timestamp_at(minutes=sequence_number),
        "document_sentiment_score": score,
    } | fields


def make_thread(
    thread_id: str | None,
    html: str | None = "fine",
    replies: Mapping | None = None,
    **fields: object,
) -> dict:
    snippet = {
        "authorDisplayName": "ann",
        "textDisplay": html,
        "publishedAt": iso_timestamp_at(),
    }
    reply_items = [
        {"id": reply_id, "snippet": {"textDisplay": replies[reply_id]}}
        for reply_id in replies or ()
    ]
    return {
        "id": thread_id,
        "snippet": {
            "topLevelComment": {"snippet": snippet | {"likeCount": 0} | fields}
        },
        "replies": {"comments": reply_items} if replies else None,
    }


def make_page(fetch_id: int, *threads: Mapping | None, video: str = "v") -> dict:
    return {
        "fetch_id": fetch_id,
        "video_id": video,
        "fetched_at": START,
        "items": list(threads),
    }


def make_record(offset: int, value: bytes | None = None, **fields: object) -> dict:
    """Build a topic record from a raw ``value``, or from ``fields`` serialized as JSON."""
    value = json.dumps(fields).encode() if fields else value
    return {
        "record_offset": offset,
        "value": value,
        "timestamp": timestamp_at(minutes=offset),
    }

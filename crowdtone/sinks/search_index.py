"""Write the enriched tables to a search index, or export them as JSON documents."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import StructType

from crowdtone.schemas import ENTITY_TABLE, INT, RECORD_POSITION, STRING, struct
from crowdtone.sinks.targets import COMMENTS, ENTITIES, OUTPUT_TABLES
from crowdtone.storage import files
from crowdtone.storage.tables import SchemaConflictError, Snapshot

# Explicit index types for the base comment fields. Score fields use dynamic mapping.
FIELD_TYPES = {
    "id": "keyword",
    "type": "keyword",
    "published_at": "date",
    "author": "keyword",
    "text": "text",
    "like_count": "integer",
    "timestamp": "date",
}
MAPPING = {
    "properties": {
        name: {"type": field_type} for name, field_type in FIELD_TYPES.items()
    }
}

_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Gzip files are not splittable, so cap the number of records per file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": 200_000,
}
_DOCUMENT_SCHEMA = struct(
    ENTITY_TABLE, index_name=STRING, doc_id=STRING, video_id=STRING, entity_position=INT
)


def export_documents(
    comments: DataFrame,
    entities: DataFrame,
    snapshot: Snapshot,
    compressed: bool = False,
) -> None:
    """Replace the snapshot with both tables as JSON Lines documents, plus the index mapping.

    ``doc_id`` is derived from the row, so loading the export is idempotent. Every document repeats
    about forty field names, so set ``compressed`` to gzip large exports.
    """
    options = _JSON_TIMESTAMP_OPTIONS | (_GZIP_OPTIONS if compressed else {})
    indices = {
        COMMENTS: (comments, col("id")),
        ENTITIES: (entities, concat_ws(":", "id", "entity_position")),
    }
    with snapshot.replacing() as folder:
        for index, (df, doc_id) in indices.items():
            documents_df = df.select(
                lit(index).alias("index_name"), doc_id.alias("doc_id"), "*"
            )
            documents_df.write.options(**options).json(f"{folder}/{index}")
        files.write_text(
            snapshot.spark, f"{folder}/mapping.json", json.dumps({"mappings": MAPPING})
        )


def read_documents(snapshot: Snapshot) -> DataFrame:
    """Read the documents of the current export. Entity fields are null for comment documents."""
    paths = [f"{snapshot.current()}/{index}" for index in OUTPUT_TABLES]
    return (
        snapshot.spark.read.schema(_DOCUMENT_SCHEMA)
        .options(**_JSON_TIMESTAMP_OPTIONS)
        .json(paths)
    )


@dataclass(frozen=True)
class SearchIndexTarget:
    """Writes each table to an Elasticsearch index named ``<prefix><table>``.

    Requires the Elasticsearch Spark connector. ``options`` are passed to the connector and
    ``headers`` are sent with index setup requests, for example for authentication.
    """

    url: str
    prefix: str = ""
    options: dict[str, str] = field(default_factory=dict, repr=False)
    headers: dict[str, str] = field(default_factory=dict, repr=False)

    def ensure_tables(self, schemas: Mapping[str, StructType] = OUTPUT_TABLES) -> None:
        """Create each index or update its mapping. A type conflict raises before any change."""
        indices = [f"{self.prefix}{table}" for table in schemas]
        existing = [index for index in indices if self._exists_compatibly(index)]
        for index in indices:
            if index in existing:
                self._request("PUT", f"{index}/_mapping", MAPPING)
            else:
                self._request("PUT", index, {"mappings": MAPPING})

    def append(self, table: str, df: DataFrame, batch_id: str) -> None:
        """Upsert documents keyed by source record position, so replaying a batch is idempotent."""
        id_cols = [
            *RECORD_POSITION.names,
            *(["entity_position"] if table == ENTITIES else []),
        ]
        write_options = {
            "es.nodes": self.url,
            "es.net.ssl": str(urlsplit(self.url).scheme == "https").lower(),
            "es.mapping.id": "doc_id",
            **self.options,
        }
        documents_df = df.withColumn("doc_id", concat_ws(":", *id_cols))
        documents_df.write.format("es").options(**write_options).mode("append").save(
            self.prefix + table
        )

    def _exists_compatibly(self, index: str) -> bool:
        try:
            response = self._request("GET", f"{index}/_mapping")
        except HTTPError as error:
            if error.code != HTTPStatus.NOT_FOUND:
                raise
            return False
        for index_metadata in response.values():
            fields = index_metadata["mappings"].get("properties", {})
            for name in sorted(fields.keys() & FIELD_TYPES.keys()):
                if (actual_type := fields[name].get("type", "object")) != FIELD_TYPES[
                    name
                ]:
                    raise SchemaConflictError(
                        f"{index}: {name} is {actual_type}, not {FIELD_TYPES[name]}"
                    )
        return True

    def _request(self, method: str, resource: str, body: dict | None = None) -> dict:
        headers = {"Content-Type": "application/json", **self.headers}
        url = f"{self.url.rstrip('/')}/{resource}"
        data = body and json.dumps(body).encode()
        with urlopen(
            Request(url, data, headers, method=method), timeout=60
        ) as response:
            return json.load(response)

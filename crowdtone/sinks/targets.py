"""Output targets for the comment and entity tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crowdtone.schemas import COMMENT_TABLE, ENTITY_TABLE
from crowdtone.storage.tables import AppendTable

COMMENTS, ENTITIES = "comments", "entities"
OUTPUT_TABLES = {COMMENTS: COMMENT_TABLE, ENTITIES: ENTITY_TABLE}


class Target(Protocol):
    """Sink interface for the enrichment job; see ``FolderTarget`` and ``SearchIndexTarget``."""

    def ensure_tables(self, schemas: Mapping[str, StructType] = OUTPUT_TABLES) -> None:
        """Create missing tables and evolve existing ones to the given schemas."""

    def append(self, table: str, df: DataFrame, batch_id: str) -> None:
        """Append rows idempotently: writing the same ``batch_id`` again adds nothing."""


@dataclass(frozen=True)
class FolderTarget:
    """Writes each table as Parquet in its own folder under ``path``."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/{name}")

    def ensure_tables(self, schemas: Mapping[str, StructType] = OUTPUT_TABLES) -> None:
        """Create or evolve the tables (metadata only). A type conflict raises before any change."""
        merged_schemas = {
            name: self.table(name).widened(schema) for name, schema in schemas.items()
        }
        for name, schema in merged_schemas.items():
            self.table(name).ensure(schema)

    def append(self, table: str, df: DataFrame, batch_id: str) -> None:
        self.table(table).append(df, batch_id)

"""Append-only, snapshot and keyed Parquet tables that let a failed job be rerun safely.

Writes are atomic: each is staged in a hidden folder and then renamed into place. Nothing is
overwritten. A write may have a batch name, and is skipped if that batch is already committed,
which makes micro-batch replays idempotent.
"""

import json
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import BooleanType, StructType

from crowdtone.operators.dedupe import first_per_key
from crowdtone.operators.joins import null_safe_join_condition
from crowdtone.schemas import INT, struct
from crowdtone.storage import files


class SchemaConflictError(ValueError):
    """A stored table cannot be read with the declared schema."""


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one ``batch=<name>`` folder per write."""

    spark: SparkSession
    path: str

    def has(self, batch_name: str) -> bool:
        return files.exists(self.spark, self._folder(batch_name))

    def batches(self) -> list[str]:
        return [
            name.removeprefix("batch=")
            for name in files.list_names(self.spark, self.path)
        ]

    def append(
        self, df: DataFrame, batch_name: str | None = None, **options: str | int
    ) -> None:
        batch_name = batch_name or uuid4().hex
        if not self.has(batch_name):
            with files.appearing_whole(
                self.spark, self._folder(batch_name)
            ) as staging_path:
                df.write.options(**options).parquet(staging_path)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose keys are not already in the table."""
        if self.batches():
            df = df.join(self.read(df.schema), list(keys), "left_anti").select(
                df.columns
            )
        self.append(df)

    def read(
        self, schema: StructType | None = None, batch_name: str | None = None
    ) -> DataFrame:
        """Read the whole table or one batch. Columns missing from older files are null."""
        schema = schema or self.schema()
        if not schema:
            raise FileNotFoundError(f"there is no table at {self.path}")
        if not files.exists(self.spark, self.path):
            return self.spark.range(0).to(schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(self._folder(batch_name) if batch_name else self.path)

    def stream(self) -> DataFrame:
        """Stream the existing rows, followed by those of every later write."""
        reader = self.spark.readStream.schema(self.schema())
        return reader.options(recursiveFileLookup=True, **files.ANY_FILE_AGE).parquet(
            self.path
        )

    def schema(self) -> StructType:
        """Return the latest declared schema, else the inferred one; empty if there is no table."""
        if schema_files := self._declarations():
            schema_json = files.read_text(
                self.spark, f"{self.path}/_schema/{schema_files[-1]}"
            )
            return StructType.fromJson(json.loads(schema_json))
        if not (batches := self.batches()):
            return StructType()
        if any("=" in name for name in batches):
            raise SchemaConflictError(f"{self.path} keeps a column in its folder names")
        reader = self.spark.read.options(recursiveFileLookup=True, mergeSchema=True)
        return reader.parquet(self.path).schema

    def widened(self, required_schema: StructType) -> StructType:
        """Return the table's schema merged with ``required_schema``; raise on a type conflict."""
        stored_schema = self.schema()
        stored_types = {
            field.name.lower(): field.dataType.simpleString() for field in stored_schema
        }
        for field in required_schema:
            expected = field.dataType.simpleString()
            if (actual := stored_types.get(field.name.lower(), expected)) != expected:
                raise SchemaConflictError(
                    f"{self.path}: {field.name} is {actual}, not {expected}"
                )
        new_fields = {
            field.name: field.dataType
            for field in required_schema
            if field.name.lower() not in stored_types
        }
        return struct(stored_schema, **new_fields)

    def ensure(self, required_schema: StructType) -> None:
        """Create the table or add missing columns to its schema, without modifying data files."""
        schema = self.widened(required_schema)
        schema_files = self._declarations()
        if not schema_files or schema != self.schema():
            path = f"{self.path}/_schema/{len(schema_files):06d}.json"
            files.write_text(self.spark, path, schema.json())

    def _declarations(self) -> list[str]:
        return files.list_names(self.spark, f"{self.path}/_schema")

    def _folder(self, batch_name: str) -> str:
        return f"{self.path}/batch={batch_name}"


@dataclass(frozen=True)
class Snapshot:
    """A set of tables replaced atomically. The highest ``version=<n>`` folder is current."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        return bool(self._versions())

    def replacing(self) -> AbstractContextManager[str]:
        """Provide a staging folder that becomes the current version if the block succeeds."""
        versions = self._versions()
        next_version = int(versions[-1].partition("=")[2]) + 1 if versions else 0
        return files.appearing_whole(
            self.spark, f"{self.path}/version={next_version:09d}"
        )

    def replace_with(self, table: str, df: DataFrame) -> None:
        """Commit a new version containing only this table."""
        with self.replacing() as folder:
            df.write.parquet(f"{folder}/{table}")

    def current(self) -> str:
        if not (versions := self._versions()):
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return f"{self.path}/{versions[-1]}"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.current()}/{table}")

    def superseded(self) -> list[str]:
        """List the old version folders that a retention job may remove."""
        return [f"{self.path}/{name}" for name in self._versions()[:-1]]

    def _versions(self) -> list[str]:
        names = files.list_names(self.spark, self.path)
        return [name for name in names if name.startswith("version=")]


class _Part(NamedTuple):
    """A keyed table folder covering the write sequence numbers ``first`` through ``number``."""

    number: int
    first: int
    batch: str
    name: str

    @classmethod
    def named(cls, name: str) -> "_Part":
        seq_num, kind, suffix = name.split("-", 2)
        first_seq_num = {"base": 0, "change": seq_num, "since": suffix}[kind]
        return cls(int(seq_num), int(first_seq_num), suffix, name)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Folders are numbered sequentially. A ``base`` folder holds a full snapshot, and later folders
    hold upserts and tombstones that override earlier rows with the same key.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    compact_after: int = 32

    def exists(self) -> bool:
        return bool(self._parts())

    def has(self, batch_name: str) -> bool:
        """Return whether a recent write had this batch name. The latest is always checked."""
        return any(part.batch == batch_name for part in self._parts())

    def upsert(
        self,
        df: DataFrame,
        batch_name: str | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Atomically upsert ``df`` and delete the keys in ``removed`` that are not in ``df``."""
        batch_name, parts = batch_name or uuid4().hex, self._parts()
        if not parts:
            self._write(df, 0, f"base-{batch_name}")
        elif all(part.batch != batch_name for part in parts):
            seq_num = parts[-1].number + 1
            changes = df.withColumn("_present", lit(True))
            if removed is not None:
                tombstones = removed.select(*self.keys, lit(False).alias("_present"))
                changes = changes.unionByName(tombstones, allowMissingColumns=True)
            self._write(
                changes.withColumn("_number", lit(seq_num)),
                seq_num,
                f"change-{batch_name}",
            )
            if len(_active_parts(parts)) >= self.compact_after:
                self.compact()

    def read(
        self,
        schema: StructType | None = None,
        only: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current rows. If a schema is given, a missing table reads as empty.

        ``only`` is a filter applied before any join or shuffle. It must use only key columns.
        """
        if not (parts := self._parts()):
            if schema is None:
                raise FileNotFoundError(f"there is no table at {self.path}")
            return self.spark.range(0).to(schema)
        base_part, *change_parts = _active_parts(parts)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        base = only(reader.parquet(self._folder(base_part)))
        if not change_parts:
            return base
        changes = only(self._changes(base.schema, change_parts))
        unchanged = base.join(
            changes, null_safe_join_condition(base, changes, self.keys), "left_anti"
        )
        return unchanged.unionByName(
            self._latest(changes).filter("_present").select(base.columns)
        )

    def compact(self) -> None:
        """Compact the newest parts, stopping at one more than twice their combined size.

        A large base is therefore rewritten only once the changes have grown in proportion to it.
        """
        parts = self._parts()
        active_parts = _active_parts(parts)
        # Readers are done with the parts the last compaction replaced, so archive them.
        files.make_folder(self.spark, self._attic)
        for part in _superseded_parts(parts):
            files.move(self.spark, self._folder(part), f"{self._attic}/{part.name}")
        sizes = [files.size(self.spark, self._folder(part)) for part in active_parts]
        merge_start = len(active_parts) // 2
        seq_num = parts[-1].number + 1
        while merge_start and sizes[merge_start - 1] <= 2 * sum(sizes[merge_start:]):
            merge_start -= 1
        if merge_start:
            schema = self.spark.read.parquet(self._folder(active_parts[0])).schema
            merged = self._latest(self._changes(schema, active_parts[merge_start:]))
            self._write(merged, seq_num, f"since-{active_parts[merge_start].first}")
        else:
            self._write(
                self.read().sortWithinPartitions(*self.keys),
                seq_num,
                f"base-{uuid4().hex}",
            )

    def superseded(self) -> list[str]:
        """List folders a retention job may remove. The last change is kept to detect replays."""
        archived = [
            f"{self._attic}/{name}"
            for name in files.list_names(self.spark, self._attic)
        ]
        return archived + [
            self._folder(part) for part in _superseded_parts(self._parts())
        ]

    @property
    def _attic(self) -> str:
        return f"{self.path}/_superseded"

    def _changes(self, schema: StructType, parts: Sequence[_Part]) -> DataFrame:
        changelog_schema = struct(schema, _present=BooleanType(), _number=INT)
        return self.spark.read.schema(changelog_schema).parquet(
            *map(self._folder, parts)
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        return first_per_key(changes, self.keys, desc("_number"), desc("_present"))

    def _write(self, df: DataFrame, seq_num: int, label: str) -> None:
        with files.appearing_whole(
            self.spark, f"{self.path}/{seq_num:09d}-{label}"
        ) as staging_path:
            df.write.parquet(staging_path)

    def _folder(self, part: _Part) -> str:
        return f"{self.path}/{part.name}"

    def _parts(self) -> list[_Part]:
        return [_Part.named(name) for name in files.list_names(self.spark, self.path)]


def _active_parts(parts: Sequence[_Part]) -> list[_Part]:
    """Return the parts not superseded by a later one, oldest first."""
    active = []
    for part in parts:
        active = [*(earlier for earlier in active if earlier.number < part.first), part]
    return active


def _superseded_parts(parts: Sequence[_Part]) -> list[_Part]:
    """Return all superseded parts except the newest."""
    return sorted(set(parts) - set(_active_parts(parts)))[:-1]

"""Exact deduplication of an append-only Parquet table using stateful streaming.

The RocksDB state store has no TTL and maps each text digest to its first occurrence (the
``holder``): that document's id and locator (file and row). Texts are never stored in the state.
When a document matches a known digest, both it and the holder are re-read and compared byte for
byte, so even a weak digest never merges different texts. Only texts with matching digests are
shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    current_timestamp,
    expr,
    first,
    isnotnull,
    least,
    lit,
    pmod,
    regexp_replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from crowdtone.llm.execution import stage
from crowdtone.llm.rows import document_key, keep_representatives, text_or_empty
from crowdtone.operators.joins import SkewAwareLookup, broadcast_if_small
from crowdtone.session import unless_set
from crowdtone.storage import files
from crowdtone.storage.workspace import scratch_folder
from crowdtone.streaming import runner

_LOCATOR_TYPE = "struct<file string, row long>"
_KEY_TYPE = "struct<lacks_id boolean, doc_id long, text_hash long>"
_SOURCE_SCHEMA = "doc_id long, text string"
_LEDGER_SCHEMA = f"key {_KEY_TYPE}, digest binary, locator {_LOCATOR_TYPE}, holder {_LOCATOR_TYPE}, other_text string"
_HITS_PER_PART = 32
_MAX_PARTS = 4_096


def normalized_text() -> Column:
    """Collapse each run of ASCII whitespace to one space. The regex skips single spaces."""
    return regexp_replace(text_or_empty(), r"\s(?:\s++|(?<! ))", " ")


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


@dataclass(frozen=True)
class ExactDeduplicator:
    """Streams the Parquet files under ``source``, storing its state and ledger in ``folder``.

    Texts are compared by ``normalized_text``, with null treated as empty. Source files must not be
    moved or deleted, since later digest matches are verified against them. Identical rows count as
    duplicates, and one of them is kept.
    """

    spark: SparkSession
    source: str
    folder: str
    digest: Callable[[Column], Column] = sha256

    def start(
        self, trigger_interval: str | None = None, batch_bytes: int = 2**40
    ) -> StreamingQuery:
        """Process all new files and stop, or keep polling if ``trigger_interval`` is set."""
        reader = self.spark.readStream.schema(_SOURCE_SCHEMA).option(
            "maxBytesPerTrigger", batch_bytes
        )
        documents = reader.options(**files.ANY_FILE_AGE).parquet(
            files.to_stream_path(self.spark, self.source)
        )
        document_ref = struct(document_key().alias("key"), _locator().alias("locator"))
        # Both branches below reuse this shuffle, so each text is read and hashed only once.
        hashed_df = documents.select(
            self.digest(normalized_text()).alias("digest"),
            document_ref.alias("arrival"),
        ).repartition("arrival")
        first_seen = F.min(struct("batch_time", "arrival"))
        state_df = (
            hashed_df.withColumn("batch_time", current_timestamp())
            .groupBy("digest")
            .agg(
                first_seen["arrival"]["locator"].alias("holder"),
                count("*").alias("copies"),
            )
        )
        files.make_folder(self.spark, f"{self.folder}/ledger")
        combined_df = hashed_df.unionByName(state_df, allowMissingColumns=True)
        stream_config = runner.Progress(f"{self.folder}/progress", trigger_interval)
        return runner.start(
            combined_df, stream_config, self._record, output_mode="update"
        )

    def members(self) -> DataFrame:
        """Return the duplicate group membership of every document processed so far.

        Columns: ``key``, ``digest``, ``group_size``, ``keeper`` (the retained key) and ``kept``.
        """
        reader = self.spark.read.schema(_LEDGER_SCHEMA)
        ledger = reader.option("recursiveFileLookup", True).parquet(
            f"{self.folder}/ledger"
        )
        rows = ledger.withColumn("group", struct("holder", "other_text"))
        document_ref = struct("key", "locator")
        groups = rows.groupBy("group").agg(
            F.min(document_ref).alias("least"), count("*").alias("size")
        )
        groups = stage(groups.filter(col("size") > 1), f"{self.folder}/groups")
        representative = coalesce("least", document_ref)
        return (
            SkewAwareLookup(groups)
            .join(rows, groups, ["group"], ["locator"], "left")
            .select(
                "key",
                "digest",
                coalesce("size", lit(1)).alias("group_size"),
                representative["key"].alias("keeper"),
                (representative == document_ref).alias("kept"),
            )
        )

    def decisions(self) -> DataFrame:
        """Return each processed document with its group's smallest id and whether it is kept."""
        keep_id = col("keeper.doc_id").alias("keep_id")
        return self.members().select(
            "key.doc_id", keep_id, "group_size", "kept", "digest"
        )

    def _record(self, batch: runner.Batch) -> None:
        """Append each new document to the ledger with its holder, plus its text on a collision."""
        path = f"{self.folder}/ledger/{batch.name}"
        if files.exists(self.spark, path):
            return
        incoming_df = batch.rows.filter(isnotnull("arrival")).select(
            "digest", "arrival.*"
        )
        repeated_digests = batch.rows.filter(col("copies") > 1).drop("arrival")
        joined_df = SkewAwareLookup(repeated_digests).join(
            incoming_df, repeated_digests, ["digest"], ["locator"], "left"
        )
        joined_df = joined_df.withColumn("holder", coalesce("holder", "locator"))
        with scratch_folder(self.spark) as scratch_dir:
            candidates = stage(
                joined_df.filter(col("holder") != col("locator")), scratch_dir
            )
            collisions = broadcast_if_small(
                stage(self._collisions(candidates), scratch_dir)
            )
            with files.appearing_whole(self.spark, path) as staging_path:
                joined_df.join(collisions, "locator", "left").drop(
                    "copies"
                ).write.parquet(staging_path)

    def _collisions(self, candidates: DataFrame) -> DataFrame:
        """Return candidates whose text differs from their holder's. Large groups are salted."""
        num_salts = least(ceil(col("copies") / _HITS_PER_PART), lit(_MAX_PARTS))
        salt = pmod(xxhash64("locator"), num_salts).alias("part")
        locators = candidates.select("holder", salt, "locator")
        locators = locators.union(
            locators.withColumn("locator", col("holder")).distinct()
        )
        holder_first_window = Window.partitionBy("holder", "part").orderBy(
            expr("locator != holder")
        )
        compared_df = self._fetch(locators).withColumn(
            "held", first("text").over(holder_first_window)
        )
        mismatched_df = compared_df.filter(col("text") != col("held"))
        return mismatched_df.select("locator", col("text").alias("other_text"))

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Add the normalized text at each ``locator``, pruning source files by path hash."""
        [[path_hashes]] = locators.select(
            collect_set(xxhash64("locator.file"))
        ).collect()
        in_list = ", ".join(map(str, path_hashes)) or "null"
        source_df = self.spark.read.schema(_SOURCE_SCHEMA).parquet(self.source)
        pruned_df = source_df.filter(f"xxhash64(_metadata.file_path) in ({in_list})")
        texts = pruned_df.select(_locator().alias("locator"), "text")
        matched_df = texts.join(broadcast_if_small(locators), "locator")
        return matched_df.withColumn("text", normalized_text())


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return the ``decisions`` for a Parquet table's current contents, using a temporary stream.

    Texts are never truncated, and empty input gives empty output. Null ids sort last, and other
    columns are ignored.
    """
    with scratch_folder(spark) as scratch_dir:
        job = ExactDeduplicator(spark, source, scratch_dir)
        job.start().awaitTermination()
        return stage(job.decisions())


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by text, including null and empty texts, keeping the smallest id.

    Locators refer to rows in files, so the stream reads a temporary copy of the ids and texts.

    Texts are never truncated, and empty input gives empty output. Null ids sort last, and identical
    rows are kept once. Other columns pass through regardless of their names.
    """
    with scratch_folder(documents.sparkSession) as scratch_dir:
        job = ExactDeduplicator(
            documents.sparkSession, f"{scratch_dir}/texts", scratch_dir
        )
        documents.select(col("doc_id").cast("long"), "text").write.parquet(job.source)
        # Unload the state stores so that they do not hold executor memory during later jobs.
        with unless_set(
            job.spark, {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}
        ):
            job.start().awaitTermination()
        return keep_representatives(documents, job.members())


def _locator() -> Column:
    file = col("_metadata.file_path")
    row = col("_metadata.row_index")
    return struct(file.alias("file"), row.alias("row"))

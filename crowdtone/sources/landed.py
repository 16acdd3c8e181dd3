"""Readers for landing zone files from upstream systems: comment API pages and relay requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, to_json, when
from pyspark.sql.types import StructType

from crowdtone.schemas import RELAY_REQUEST, STRING, THREAD_PAGE, struct
from crowdtone.storage import files

FILES_PER_BATCH = 1_000

# Extra column for JSON input that holds the raw lines that don't match the schema.
_CORRUPT_RECORD_COLUMN = "unparsed"


def read_thread_pages(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    file_format: str = "json",
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Read comment thread pages, one per row."""
    schema = (
        struct(THREAD_PAGE, **{_CORRUPT_RECORD_COLUMN: STRING})
        if file_format == "json"
        else THREAD_PAGE
    )
    return _read(spark, path, schema, streaming, file_format, files_per_batch)


def split_malformed(pages_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into usable pages and malformed records (a single ``line`` column).

    A page with a type mismatch in one field appears in both outputs; only that value is lost.
    """
    has_required_ids = isnotnull("fetch_id") & isnotnull("video_id")
    malformed_line = when(~has_required_ids, to_json(F.struct(*THREAD_PAGE.names)))
    if _CORRUPT_RECORD_COLUMN in pages_df.columns:
        malformed_line = coalesce(_CORRUPT_RECORD_COLUMN, malformed_line)
    return (
        pages_df.filter(has_required_ids),
        pages_df.select(malformed_line.alias("line")).dropna(),
    )


def read_relay_requests(
    spark: SparkSession, path: str, streaming: bool = False, file_format: str = "json"
) -> DataFrame:
    """Read HTTP requests with their bodies and envelopes, one per row."""
    return _read(spark, path, RELAY_REQUEST, streaming, file_format, FILES_PER_BATCH)


def _read(
    spark: SparkSession,
    path: str,
    schema: StructType,
    streaming: bool,
    file_format: str,
    files_per_batch: int | None,
) -> DataFrame:
    reader = spark.read
    if streaming:
        rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        reader = spark.readStream.options(**rate_limit, **files.ANY_FILE_AGE)
        path = files.to_stream_path(spark, path)
    return reader.load(
        path, file_format, schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )

"""Transform relay requests and topic messages. All steps also work on streams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json, try_validate_utf8, when

from crowdtone.functions.payloads import is_valid_json_object, parse_object
from crowdtone.operators.comments import parse_timestamps
from crowdtone.operators.dedupe import first_per_key
from crowdtone.schemas import COMMENT_MESSAGE, RELAY_REQUEST


def filter_post_requests(requests: DataFrame) -> DataFrame:
    """Keep requests whose method is exactly POST, which excludes health checks."""
    return requests.filter(col("http.method") == "POST")


def drop_envelope(requests: DataFrame) -> DataFrame:
    """Drop the HTTP and relay metadata columns, leaving the message body."""
    return requests.drop(*set(RELAY_REQUEST.names) - set(COMMENT_MESSAGE.names))


def encode_messages(comments: DataFrame) -> DataFrame:
    """Serialize each row as a UTF-8 JSON object in a ``value`` column."""
    return comments.select(to_json(struct("*")).cast("binary").alias("value"))


def decode_records(records: DataFrame) -> DataFrame:
    """Deserialize each record's ``value`` into its raw message fields and a ``corrupt`` flag.

    A value that is not a UTF-8 JSON object is corrupt and yields null fields. Only corrupt rows
    keep their raw value, so a malformed message neither fails the job nor is silently lost.
    """
    value = col("value")
    message = col("_message")
    is_corrupt = col("corrupt")
    payload = try_validate_utf8(value.cast("string"))
    return (
        records.withColumn("_message", parse_object(payload, COMMENT_MESSAGE))
        .withColumn("corrupt", ~is_valid_json_object(message, payload))
        .withColumns(
            {name: when(~is_corrupt, message[name]) for name in COMMENT_MESSAGE.names}
        )
        .withColumn("value", when(is_corrupt, value))
        .drop("_message")
    )


def parse_comments(records: DataFrame) -> DataFrame:
    """Apply ``decode_records`` and parse ``published_at`` as a timestamp."""
    return parse_timestamps(decode_records(records))


def with_partition(records: DataFrame) -> DataFrame:
    """Add ``record_partition`` if the column is missing, assigning all records to partition 0."""
    if "record_partition" in records.columns:
        return records
    return records.withColumn("record_partition", lit("0"))


def first_records(parsed: DataFrame) -> DataFrame:
    """Return each id's first record: by offset within a partition, by time across partitions."""
    if "record_partition" not in parsed.columns:
        return first_per_key(parsed, ["id"], "record_offset")
    first_per_partition = first_per_key(
        parsed, ["id", "record_partition"], "record_offset"
    )
    return first_per_key(first_per_partition, ["id"], "timestamp", "record_partition")

"""Schemas for the inputs, the messages and the two enriched tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
TIME = TimestampType()

# The 27 GoEmotions categories (Demszky et al., 2020) plus neutral. This order determines both the
# table column order and the tie-break for a comment's top emotion.
EMOTIONS = (
    "neutral",
    "approval",
    "realization",
    "disapproval",
    "annoyance",
    "disappointment",
    "admiration",
    "anger",
    "optimism",
    "disgust",
    "sadness",
    "surprise",
    "amusement",
    "excitement",
    "embarrassment",
    "confusion",
    "fear",
    "desire",
    "caring",
    "joy",
    "curiosity",
    "nervousness",
    "pride",
    "relief",
    "remorse",
    "grief",
    "gratitude",
    "love",
)


def struct(*parts: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by ``fields`` as nullable columns."""
    inherited = [field for part in parts for field in part]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in fields.items()]
    )


COMMENT_MESSAGE = struct(
    video_id=STRING,
    type=STRING,
    id=STRING,
    published_at=STRING,
    author=STRING,
    text=STRING,
    like_count=INT,
)

# Partition and offset together uniquely identify a message within its topic.
RECORD_POSITION = struct(record_partition=STRING, record_offset=LONG)
RECORD = struct(RECORD_POSITION, value=BinaryType(), timestamp=TIME)

ENTITY = struct(
    name=STRING,
    type=STRING,
    salience=DOUBLE,
    sentiment_score=DOUBLE,
    sentiment_magnitude=DOUBLE,
)
ANALYSIS = struct(
    document_sentiment_score=DOUBLE,
    document_sentiment_magnitude=DOUBLE,
    entities=ArrayType(ENTITY),
)
PREDICTIONS = struct(predictions=ArrayType(struct(label=STRING, score=DOUBLE)))

_SNIPPET = struct(
    authorDisplayName=STRING, textDisplay=STRING, publishedAt=STRING, likeCount=INT
)
_THREAD = struct(
    id=STRING,
    snippet=struct(topLevelComment=struct(snippet=_SNIPPET)),
    replies=struct(comments=ArrayType(struct(id=STRING, snippet=_SNIPPET))),
)
THREAD_PAGE = struct(
    fetch_id=LONG,
    video_id=STRING,
    fetched_at=TIME,
    nextPageToken=STRING,
    items=ArrayType(_THREAD),
)

RELAY_REQUEST = struct(
    struct(request_id=LONG),
    COMMENT_MESSAGE,
    http=struct(method=STRING),
    user_agent=STRING,
    event=STRING,
    url=STRING,
    host=STRING,
    relay_timestamp=STRING,
    relay_version=STRING,
)

INPUT_TABLES = {
    "watch_urls": struct(watch_id=LONG, url=STRING, added_at=TIME),
    "thread_pages": THREAD_PAGE,
    "seen_ids": struct(id=STRING),
    "relay_requests": RELAY_REQUEST,
    "topic_records": struct(record_offset=LONG, value=BinaryType(), timestamp=TIME),
    "video_comments": struct(struct(delivery_id=LONG), COMMENT_MESSAGE, timestamp=TIME),
    "text_analyses": struct(
        struct(analysis_id=LONG, id=STRING, analyzed_at=TIME), ANALYSIS, error=STRING
    ),
    "analysis_payloads": struct(payload_id=LONG, id=STRING, payload=STRING),
    "emotion_predictions": struct(struct(prediction_id=LONG, id=STRING), PREDICTIONS),
    "lexicon": struct(word=STRING, polarity=INT, emotion=STRING),
    "gazetteer": struct(word=STRING, name=STRING, type=STRING),
    "timeline_marks": struct(
        mark_id=LONG, name=STRING, marked_at=TIME, video_id=STRING
    ),
}

COMMENT = struct(
    id=STRING,
    type=STRING,
    published_at=TIME,
    author=STRING,
    text=STRING,
    like_count=INT,
    timestamp=TIME,
)
SENTIMENT_COLUMNS = struct(
    sentiment_score=FLOAT, sentiment_magnitude=FLOAT, sentiment_label=STRING
)
ENTITY_COLUMNS = struct(
    entity_name=STRING,
    entity_type=STRING,
    entity_salience=FLOAT,
    entity_sentiment_label=STRING,
    entity_sentiment_score=FLOAT,
    entity_sentiment_magnitude=FLOAT,
)
_EMOTION_COLUMNS = struct(
    most_relevant_emotion=STRING, **dict.fromkeys(EMOTIONS, FLOAT)
)
_SCORED_COMMENT = struct(COMMENT, SENTIMENT_COLUMNS, filtered_tokens=ArrayType(STRING))

COMMENT_TABLE = struct(_SCORED_COMMENT, _EMOTION_COLUMNS)
ENTITY_TABLE = struct(_SCORED_COMMENT, ENTITY_COLUMNS, _EMOTION_COLUMNS)

# Composite key of an entity; both name and type must match exactly.
ENTITY_KEY = ("entity_name", "entity_type")

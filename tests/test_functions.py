"""Edge case tests for column expressions. The malformed URLs, markup and JSON are synthetic."""

import html
import math
import re
import sys
from datetime import date, datetime

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql.functions import array, col

from crowdtone.functions import markup, text, times, urls
from crowdtone.functions.sentiment import sentiment_label
from tests.samples import make_text_df
from tests.support import records, values


def assert_expression_results(spark, expression, cases: dict) -> None:
    """Assert that the expression over column ``x`` maps each key in ``cases`` to its value."""
    result_df = spark.createDataFrame(pa.table({"x": list(cases)})).select(
        expression.alias("y")
    )
    assert dict(zip(cases, (row["y"] for row in records(result_df)))) == cases


def test_extract_video_id(spark):
    cases = {
        "https://video.example/watch?v=a&v=b": "a",
        "https://video.example/watch?v=&v=b": "b",
        "https://video.example/watch?rev=x&v=a%2Db+c#t=1": "a-b c",
        "https://video.example/watch?v=%2541": "%41",
        "no scheme?v=%C3%A9": "é",
        "https://video.example/watch?v=a%2": None,
        "https://video.example/watch?V=a": None,
        "https://video.example/watch#top?v=a": None,
        "https://video.example/watch&v=a": None,
        "https://video.example/a": None,
        "": None,
        None: None,
    }
    assert_expression_results(spark, urls.video_id(col("x")), cases)


def test_plain_text(spark):
    cases = {
        "a<br>b": "ab",
        "&amp;lt;": "&lt;",
        "I &lt;3 it": "I <3 it",
        "<<b>>": ">",
        "&lt;b&gt;x": "x",
        "&copy &#150; &#x1F600; &nope;": "© – 😀 &nope;",
        "a<b\n>c<b\r>d<b >": "a<b\n>cd",
        "&#" + "0" * 5000 + "65;": "A",
        "&#" + "9" * 5000 + ";": "�",
        "<" * 200_000 + "$1\\": "<" * 200_000 + "$1\\",
        None: None,
    }
    assert_expression_results(spark, markup.plain_text(col("x")), cases)


HTML_FRAGMENTS = [
    "<",
    ">",
    "\n",
    "\r",
    "&",
    "#",
    "lt",
    "gt;",
    "amp",
    "000",
    "60",
    "x3c",
    ";",
    "b",
    "é",
]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.sets(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=10).map("".join), min_size=30
    )
)
def test_plain_text_matches_standard_library(spark, samples):
    expected = {
        sample: re.sub("<[^\n]*?>", "", html.unescape(sample)) for sample in samples
    }
    assert_expression_results(spark, markup.plain_text(col("x")), expected)


def test_blank_characters_match_unicode_whitespace(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode // 16) if not 0xD800 <= code < 0xE000
    ]
    blank_df = make_text_df(spark, *characters).filter(~text.is_scorable("text"))
    assert values(blank_df, "text") == [
        character for character in characters if character.isspace()
    ]


def test_keywords(spark):
    cases = {
        "I don't LOVE it, isn't bad!": ["love", "isn", "bad"],
        "not good good": ["good", "good"],
        "café naïve a_b 12:30 😀": ["caf", "na", "ve", "a_b", "12", "30"],
        None: [],
    }
    assert_expression_results(spark, text.keywords("x"), cases)


def test_keywords_match_mllib(spark, folders):
    comments_df = spark.read.parquet(
        f"{folders['realistic']}/video_comments.parquet"
    ).dropna()
    tokenized_df = RegexTokenizer(
        inputCol="text", outputCol="split", pattern=r"\W"
    ).transform(comments_df)
    filtered_df = StopWordsRemover(inputCol="split", outputCol="kept").transform(
        tokenized_df
    )
    assert filtered_df.filter(col("kept") != text.keywords("text")).isEmpty()


def test_sentiment_label_boundaries(spark):
    cases = {
        0.61: "very positive",
        0.6: "positive",
        0.2: "neutral",
        -0.2: "neutral",
        -0.6: "negative",
        -0.61: "very negative",
        math.nan: None,
        None: None,
    }
    assert_expression_results(spark, sentiment_label(col("x")), cases)


def test_parse_instant(spark):
    valid = {
        "2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59),
        "2024-01-01T00:00:00.1234569Z": datetime(2024, 1, 1, 0, 0, 0, 123456),
        "2024-01-01T00:00:00.5-00:30": datetime(2024, 1, 1, 0, 30, 0, 500000),
        "2024-01-02T00:00:00+23:59": datetime(2024, 1, 1, 0, 1),
    }
    invalid = [
        "2023-02-29T00:00:00Z",
        "2023-02-29T00:00:00+01:00",
        "2024-01-01T24:00:00Z",
        "2024-01-01T23:59:60Z",
        "2024-01-01T00:00:00+24:00",
        "2024-01-01T00:00:00+0100",
        "2024-01-01T00:00:00.Z",
        "2024-01-01T00:00:00Z\n",
        "2024-01-01T00:00:00z",
        "2024-01-01T00:00:00",
        "2024-01-01",
        "",
        None,
    ]
    assert_expression_results(
        spark, times.parse_instant("x"), valid | dict.fromkeys(invalid)
    )


def test_day_and_week_boundaries_use_utc(spark):
    timestamp = times.parse_instant("x")
    cases = {
        "2024-01-08T00:00:00Z": [date(2024, 1, 8), date(2024, 1, 8)],
        "2024-01-07T23:59:59.999999Z": [date(2024, 1, 7), date(2024, 1, 1)],
        "1969-12-31T23:59:59.5Z": [date(1969, 12, 31), date(1969, 12, 29)],
    }
    assert_expression_results(
        spark, array(times.utc_day(timestamp), times.utc_week(timestamp)), cases
    )

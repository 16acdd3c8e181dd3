"""Tokenization and stop word filtering for comment text."""

import re
from functools import cache

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, rlike

WORD_CHARACTERS = "a-z0-9_"
TOKEN = f"[{WORD_CHARACTERS}]+"
SENTENCE_END = "[.!?]+"

# Tokens that negate the following word; "t" is what remains of "n't" after tokenization.
NEGATIONS = ("not", "no", "never", "t")


def is_scorable(text: Column | str) -> Column:
    """Check that text is non-null and contains more than Unicode whitespace and separators."""
    return coalesce(rlike(text, lit(r"(?U)[^\s\x1c-\x1f]")), lit(False))


def tokens_sql(text_expr: str) -> str:
    """Return the SQL equivalent of ``tokens``, for use inside larger expressions."""
    return f"regexp_extract_all(lower(coalesce({text_expr}, '')), '{TOKEN}', 0)"


def tokens(text_col: str) -> Column:
    """Tokenize the column into lowercase runs of ASCII letters, digits and underscores."""
    return expr(tokens_sql(text_col))


@cache
def _stop_words_sql() -> str:
    """Return Spark's default English stop words that match ``TOKEN``, as SQL literals."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return ", ".join(f"'{word}'" for word in stop_words if re.fullmatch(TOKEN, word))


def is_keyword(token_col: str) -> Column:
    """Check that the token in ``token_col`` is not a stop word."""
    return expr(f"{token_col} NOT IN ({_stop_words_sql()})")


def filter_stop_words(tokens_expr: str) -> Column:
    """Remove stop words from an array column or SQL expression, preserving order and duplicates."""
    return expr(f"filter({tokens_expr}, token -> token NOT IN ({_stop_words_sql()}))")


def keywords(text_col: str) -> Column:
    """Tokenize the text column and remove stop words."""
    return filter_stop_words(tokens_sql(text_col))

"""Convert the HTML returned by the comment API to plain text."""

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, pandas_udf, regexp_replace, when

from crowdtone.schemas import STRING

# Python's int() rejects strings with thousands of digits. Eight significant digits already exceed
# the maximum code point, so truncating a numeric reference to eight does not change how it decodes.
_LONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# The second alternative consumes an unclosed "<" span, which keeps matching linear in time.
_TAG = r"<[^>\n]*+>|(<[^>\n]*+)"


def _unescape(texts: pd.Series) -> pd.Series:
    return texts.map(
        lambda text: html.unescape(_LONG_NUMBER.sub(r"&#\1", text)), "ignore"
    )


def unescape_html(text: Column) -> Column:
    """Decode named and numeric HTML5 entities once. Only text containing "&" is sent to the UDF."""
    decoded = pandas_udf(_unescape, STRING)(when(text.contains("&"), text))
    return coalesce(decoded, text)


def strip_tags(text: Column) -> Column:
    """Remove every span from "<" to the next ">" on the same line, without adding a separator."""
    return when(text.contains("<"), regexp_replace(text, _TAG, "$1")).otherwise(text)


def plain_text(text: Column) -> Column:
    """Decode HTML entities and then strip tags, so escaped tags are removed too."""
    return strip_tags(unescape_html(text))

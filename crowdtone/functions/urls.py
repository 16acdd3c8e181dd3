"""Extract video ids from watch URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, try_url_decode


def video_id(url: Column | str) -> Column:
    """Return the decoded value of the URL's first non-empty ``v`` query parameter, or null.

    ``parse_url`` would stop at an empty ``v`` and reject URLs whose other components are malformed.
    """
    query_string = regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)
    encoded_id = regexp_extract(query_string, r"(?:\A|&)v=([^&]+)", 1)
    return try_url_decode(nullif(encoded_id, lit("")))

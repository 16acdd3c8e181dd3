"""Parse and validate JSON payloads that may be malformed."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, from_json, lit, try_parse_json
from pyspark.sql.types import StructType

from crowdtone.schemas import STRING, struct

_OPTIONS = {"columnNameOfCorruptRecord": "_unparsed", "allowSingleQuotes": "false"}


def parse_object(payload: Column, schema: StructType) -> Column:
    """Parse a JSON object with ``schema``; a type mismatch nulls only the affected field."""
    return from_json(payload, struct(schema, _unparsed=STRING), _OPTIONS)


def is_valid_json_object(parsed: Column, payload: Column) -> Column:
    """Check whether ``payload`` is a well-formed JSON object, given its ``parse_object`` result.

    Spark marks both syntax errors and type mismatches as corrupt records. Only those payloads are
    parsed a second time to distinguish the two cases.
    """
    trimmed = btrim(payload, lit(" \t\r\n"))
    is_well_formed = parsed["_unparsed"].isNull() | try_parse_json(payload).isNotNull()
    return (
        parsed.isNotNull()
        & trimmed.startswith("{")
        & trimmed.endswith("}")
        & is_well_formed
    )

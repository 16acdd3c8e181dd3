"""Remove boilerplate lines shared by many sites, such as licences and cookie notices.

Lines are classified by their distinct site count, ignoring repeats within a site. HyperLogLog
sketches estimate this count in fixed memory per line and support partial aggregation, so a line
that appears in every document does not cause skew. Lines whose estimate is within the error margin
of the threshold are counted exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    md5,
    posexplode,
    split,
    transform,
    unhex,
    xxhash64,
)

from crowdtone.llm.execution import stage
from crowdtone.llm.rows import document_key, pack_rows, unpack_rows
from crowdtone.operators.joins import SkewAwareLookup, broadcast_if_small
from crowdtone.storage.workspace import scratch_folder

_WHITESPACE = " \t\x0b\x0c\r"
_STANDARD_ERRORS = 6


def line_occurrences(documents: DataFrame, site: Column) -> DataFrame:
    """Return the document ``key``, ``site``, ``position`` and hash of each non-blank line."""
    lines = documents.select(
        document_key().alias("key"),
        site.alias("site"),
        posexplode(split("text", "\n")).alias("position", "line"),
    )
    trimmed = btrim("line", lit(_WHITESPACE))
    line_hash = unhex(md5(trimmed)).alias("line_hash")
    return lines.filter(trimmed != "").select("key", "site", "position", line_hash)


def site_sketches(occurrences: DataFrame, precision: int = 12) -> DataFrame:
    """Build an HLL ``sketch`` of the sites per ``line_hash``, with 2 ** ``precision`` registers."""
    sketch = hll_sketch_agg(xxhash64("site"), precision)
    return occurrences.groupBy("line_hash").agg(sketch.alias("sketch"))


def find_boilerplate_lines(
    occurrences: DataFrame,
    sketches: DataFrame,
    min_sites: int,
    precision: int,
    scratch: str,
) -> DataFrame:
    """Return the hashes of lines that appear on at least ``min_sites`` sites.

    ``sketches`` may come from multiple crawls.
    """
    margin = max(1.0, min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**precision))
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    approx_counts = sketches.groupBy("line_hash").agg(estimate.alias("sites"))
    candidates = stage(
        approx_counts.filter(col("sites") >= min_sites - margin), scratch
    )
    above_margin = col("sites") > min_sites + margin
    borderline = candidates.filter(~above_margin).select("line_hash")
    to_recount = SkewAwareLookup(borderline).join(
        occurrences, borderline, ["line_hash"], ["key", "position"], "semi"
    )
    exact_counts = (
        to_recount.select("line_hash", "site").distinct().groupBy("line_hash").count()
    )
    confirmed = exact_counts.filter(col("count") >= min_sites).select("line_hash")
    return stage(
        candidates.filter(above_margin).select("line_hash").union(confirmed), scratch
    )


def remove_boilerplate(
    documents: DataFrame, site: Column, min_sites: int = 10, precision: int = 12
) -> DataFrame:
    """Remove boilerplate lines from each document and add ``n_lines`` and ``removed_lines``.

    Text is split on line feeds, and lines are compared after trimming ASCII whitespace. Blank lines
    are kept. All rows with a null site count as one site. Null text stays null and has zero lines;
    text with all lines removed becomes empty. Duplicate rows are preserved.

    Text is never truncated, and empty input produces an empty result. Other columns pass through
    unless they share a name with an output column.
    """
    with scratch_folder(documents.sparkSession) as scratch:
        occurrences = stage(line_occurrences(documents, site), scratch)
        sketches = site_sketches(occurrences, precision)
        boilerplate = find_boilerplate_lines(
            occurrences, sketches, min_sites, precision, scratch
        )
        matches = SkewAwareLookup(boilerplate).join(
            occurrences, boilerplate, ["line_hash"], ["key", "position"], "semi"
        )
        removals = stage(
            matches.groupBy("key").agg(collect_set("position").alias("removed"))
        )
    rows = pack_rows(documents, key=document_key()).join(
        broadcast_if_small(removals), "key", "left"
    )
    rows = rows.withColumns(
        {"lines": split("row.text", "\n"), "removed": coalesce("removed", array())}
    )
    retained_positions = array_except(transform("lines", lambda _, pos: pos), "removed")
    return unpack_rows(
        rows,
        text=array_join(
            transform(retained_positions, lambda pos: get("lines", pos)), "\n"
        ),
        n_lines=coalesce(array_size("lines"), lit(0)),
        removed_lines=array_size("removed"),
    )

"""Page filtering by URL rules, falling back to link-based host reputation when no rule matches.

Trust propagates from trusted hosts along outgoing links, as personalised PageRank (Gyongyi et al.,
VLDB 2004). Distrust propagates backwards from blocked hosts to the hosts that link to them
(Krishnan and Raj, AIRWeb 2006), so a host cannot be penalized for its inbound links.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from crowdtone.llm.execution import stage
from crowdtone.llm.rows import pack_rows, unpack_rows
from crowdtone.operators.joins import SkewAwareLookup
from crowdtone.storage.workspace import scratch_folder

ALLOW, BLOCK = "allow", "block"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#\s"'<>]+)"""
)


@dataclass(frozen=True)
class Rule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    min_distrust: float = 0.01,
    damping: float = 0.85,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``trust``, ``distrust`` and ``verdict`` to (url, html).

    The longest matching rule applies, and block rules win ties. A host is a seed if the rules give
    most of its pages the same verdict, or if it is listed in ``seeds`` (host, verdict). An unmatched
    page is blocked if its host's distrust is at least ``min_distrust`` and exceeds its trust.

    A URL that is null or lacks ``://`` has an empty host and path, is excluded from the graph and
    is allowed. Null HTML has no links. Duplicate rows are preserved, but their links count once.

    Pages are never truncated, and empty input gives empty output. Other columns pass through
    unless their names collide with the output columns.
    """
    url = coalesce("url", lit(""))
    host = _ascii_lower(regexp_extract(url, _URL_PATTERN, 1))
    path = regexp_extract(url, _URL_PATTERN, 2)
    packed = pack_rows(pages, host=host, path=path).withColumn("fit", _best_rule(rules))
    valid_pages = packed.filter(col("host") != "")
    seed_hosts = _host_rule_verdicts(valid_pages)
    if seeds is not None:
        seed_hosts = seed_hosts.union(
            seeds.select(_ascii_lower(col("host")), "verdict").dropna()
        )
    scores = propagate_trust(
        _extract_host_links(valid_pages), seed_hosts, damping, tolerance
    )
    scored = SkewAwareLookup(scores).join(packed, scores, ["host"], ["row.url"], "left")
    scored = scored.fillna(0.0, ["trust", "distrust"])
    is_distrusted = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    verdict = coalesce("fit.verdict", when(is_distrusted, BLOCK).otherwise(ALLOW))
    scored = scored.withColumns(
        {"rule": concat("fit.host", "fit.path"), "verdict": verdict}
    )
    return unpack_rows(scored, "host", "path", "rule", "verdict", "trust", "distrust")


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable via links (origin, target).

    Each seed (host, verdict) starts with a mass of 1. In each iteration a host splits the
    ``damping`` fraction of its incoming mass evenly among its neighbours and adds the rest to its
    score. Outgoing mass at dangling nodes is dropped. Iteration stops once the residual mass is at
    most ``tolerance``, which bounds the underestimate of any score regardless of the seed count.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be at least 0 and below 1, and the tolerance positive"
        )
    with scratch_folder(links.sparkSession) as scratch:
        edges = _build_propagation_edges(stage(links.distinct(), scratch), scratch)
        deltas = [stage(seeds.distinct().withColumn("mass", lit(1.0)), scratch)]
        residual = deltas[0].count()
        while residual > tolerance:
            contribs = SkewAwareLookup(deltas[-1]).join(
                edges, deltas[-1], ["verdict", "host"], ["neighbour"]
            )
            mass = F.sum(damping * col("mass") / col("degree")).alias("mass")
            delta = contribs.groupBy("verdict", col("neighbour").alias("host")).agg(
                mass
            )
            deltas.append(stage(delta, scratch))
            [[residual]] = deltas[-1].select(coalesce(F.sum("mass"), lit(0))).collect()

        def score(verdict: str) -> Column:
            mass = when(col("verdict") == verdict, col("mass")).otherwise(0.0)
            return (1 - damping) * F.sum(mass)

        by_host = reduce(DataFrame.unionByName, deltas).groupBy("host")
        return stage(
            by_host.agg(score(ALLOW).alias("trust"), score(BLOCK).alias("distrust"))
        )


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _best_rule(rules: Sequence[Rule]) -> Column:
    def matches_url(rule: Column) -> Column:
        dotted_host, dotted_rule = (
            concat(lit("."), h) for h in (col("host"), rule["host"])
        )
        return dotted_host.endswith(dotted_rule) & col("path").startswith(rule["path"])

    ranked = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict == ALLOW, r.host)
    )
    rule_array = array(
        *(struct(*map(lit, (r.verdict, r.host, r.path))) for r in ranked)
    )
    typed_rules = rule_array.cast(
        "array<struct<verdict string, host string, path string>>"
    )
    return get(F.filter(typed_rules, matches_url), 0)


def _host_rule_verdicts(pages: DataFrame) -> DataFrame:
    def has_majority(verdict: str) -> Column:
        return 2 * count_if(col("fit.verdict") == verdict) > count("*")

    verdict = when(has_majority(ALLOW), ALLOW).when(has_majority(BLOCK), BLOCK)
    return pages.groupBy("host").agg(verdict.alias("verdict")).dropna()


def _extract_host_links(pages: DataFrame) -> DataFrame:
    target_hosts = array_distinct(
        regexp_extract_all("row.html", lit(_LINKED_HOST_PATTERN))
    )
    links = pages.select(
        col("host").alias("origin"), explode(target_hosts).alias("target")
    )
    return links.withColumn("target", _ascii_lower(col("target"))).filter(
        "origin != target"
    )


def _build_propagation_edges(links: DataFrame, scratch: str) -> DataFrame:
    """Build forward (trust) and reverse (distrust) edges, each with its ``host``'s ``degree``."""
    forward_edges = links.select(lit(ALLOW), "origin", "target")
    reverse_edges = links.select(lit(BLOCK), "target", "origin")
    edges = forward_edges.union(reverse_edges).toDF("verdict", "host", "neighbour")
    degrees = stage(
        edges.groupBy("verdict", "host").agg(count("*").alias("degree")), scratch
    )
    return stage(
        SkewAwareLookup(degrees).join(
            edges, degrees, ["verdict", "host"], ["neighbour"]
        ),
        scratch,
    )

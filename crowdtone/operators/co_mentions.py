"""Compute entity co-occurrence without enumerating every pair in every comment.

Comments that mention the same set of entities, especially copy-pasted ones, are aggregated into one
weighted *group*. Small groups are expanded into entity pairs at a bounded cost per mention. Large
groups only pair *kinds*: equivalence classes of entities with the same large groups and the same
comment count. One pair of kinds represents all pairs of their members, so the counts are exact.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from crowdtone.operators.joins import SkewAwareLookup
from crowdtone.operators.partitioning import spread
from crowdtone.schemas import ENTITY_KEY
from crowdtone.storage.workspace import materialize

# Maximum number of entities in a small group; also the tile size used to split large groups.
_MAX_SMALL_GROUP_SIZE = 32
_SUM_COLUMNS = ("comments", "score_sum")


@dataclass(frozen=True)
class CoMentions:
    """Co-occurrence tables for comments grouped by entity set.

    ``entities`` has each entity's name, type, id (``entity``), ``kind`` and ``link_weight``.
    ``memberships`` repeats these for each ``group`` of the entity, with that group's ``size``,
    ``comments`` and ``score_sum``. ``kind_pairs`` sums the last two over the large groups shared by
    ``kind_a`` and ``kind_b``, including both directions and self-pairs.
    """

    memberships: DataFrame
    entities: DataFrame
    kind_pairs: DataFrame

    @classmethod
    def of(cls, comments: DataFrame, folder: str) -> "CoMentions":
        """Build the tables from comments with ``entities`` and a ``sentiment_score``.

        Group and entity ids are materialized under ``folder``, so task retries cannot change them.
        """
        row_id = monotonically_increasing_id()
        is_large = col("size") > _MAX_SMALL_GROUP_SIZE
        groups = materialize(
            _group_by_entity_set(comments).withColumn("group", row_id), folder
        )
        members = groups.select("*", inline("members")).drop("members")
        # A 128-bit hash identifies each entity's set of large groups without collecting the set.
        signature = [
            bit_xor(when(is_large, xxhash64(lit(half), "group"))).alias(half)
            for half in ("high", "low")
        ]
        totals = members.groupBy(*ENTITY_KEY).agg(
            struct(F.sum("comments").alias("comments"), *signature).alias("kind"),
            F.sum(col("comments") * (col("size") - 1)).alias("link_weight"),
        )
        entities = materialize(totals.withColumn("entity", row_id), folder)
        memberships = SkewAwareLookup(entities).join(
            members, entities, ENTITY_KEY, ["group"]
        )
        ordered_pairs = _sum_by_pair(
            _generate_member_pairs(memberships.filter(is_large), col("kind")).filter(
                "a <= b"
            )
        )
        both_directions = array_distinct(array(array("a", "b"), array("b", "a")))
        kind_pairs = ordered_pairs.withColumn(
            "ends", explode(both_directions)
        ).selectExpr("ends[0] AS kind_a", "ends[1] AS kind_b", *_SUM_COLUMNS)
        return cls(memberships, entities, materialize(kind_pairs, folder))

    def pairs(
        self, min_comments: int = 2, min_overlap: Fraction = Fraction(0)
    ) -> DataFrame:
        """Return entity pairs ``a`` < ``b`` that meet the co-occurrence and Jaccard thresholds.

        ``comments`` and ``score_sum`` cover the comments that mention both, and ``either`` counts
        those that mention at least one.
        """
        meets_thresholds = _meets_overlap_thresholds(min_comments, min_overlap)
        members = self._members_of_kinds()
        matches = self.kind_pairs.filter(meets_thresholds)
        expanded_a = SkewAwareLookup(matches).join(
            members.toDF("kind_a", "a"), matches, ["kind_a"], ["a"]
        )
        large_group_pairs = SkewAwareLookup(members).join(
            spread(expanded_a, "a", "kind_b"),
            members.toDF("kind_b", "b"),
            ["kind_b"],
            ["a"],
        )
        small_group_pairs = self._short_pairs(min_comments, min_overlap).filter(
            meets_thresholds
        )
        # If a pair appears in both inputs, its small-group row holds the complete totals.
        all_pairs = large_group_pairs.filter("a < b").union(
            small_group_pairs.select(large_group_pairs.columns)
        )
        max_totals = F.max(struct(*_SUM_COLUMNS, _union_count().alias("either"))).alias(
            "fullest"
        )
        return all_pairs.groupBy("a", "b").agg(max_totals).select("a", "b", "fullest.*")

    def links(self, min_comments: int, min_overlap: Fraction) -> DataFrame:
        """Return edges (``a``, ``b``) with the same connectivity as ``pairs`` in far fewer rows."""
        meets_thresholds = _meets_overlap_thresholds(min_comments, min_overlap)
        members = self._members_of_kinds()
        representatives = members.groupBy("kind").agg(F.min("member"))
        matches = self.kind_pairs.filter(meets_thresholds)
        lookup = SkewAwareLookup(members)
        matches = lookup.join(
            matches, representatives.toDF("kind_a", "a"), ["kind_a"], ["kind_b"]
        )
        inter_kind = lookup.join(
            matches, representatives.toDF("kind_b", "b"), ["kind_b"], ["kind_a"]
        )
        linked_kinds = matches.select("kind_a", "a").distinct()
        intra_kind = lookup.join(
            members.toDF("kind_a", "b"), linked_kinds, ["kind_a"], ["b"]
        )
        small_group_pairs = self._short_pairs(min_comments, min_overlap).filter(
            meets_thresholds
        )
        return (
            small_group_pairs["a", "b"]
            .union(inter_kind["a", "b"])
            .union(intra_kind["a", "b"])
        )

    def neighbours(self) -> DataFrame:
        """Return the degree of each entity that co-occurs with at least one other."""
        members = self._members_of_kinds()
        lookup = SkewAwareLookup(members)
        sizes = members.groupBy(col("kind").alias("kind_b")).count()
        joined = lookup.join(self.kind_pairs, sizes, ["kind_b"], ["kind_a"])
        kind_degrees = joined.groupBy(col("kind_a").alias("kind")).agg(
            (F.sum("count") - 1).alias("links")
        )
        large_group_degrees = lookup.join(
            members, kind_degrees, ["kind"], ["member"]
        ).drop("kind")
        small_only_pairs = self._short_pairs(1, Fraction(0)).filter(
            isnull("long_comments")
        )
        partial_degrees = large_group_degrees.union(
            small_only_pairs.select(explode(array("a", "b")), lit(1))
        )
        degrees = partial_degrees.groupBy("member").agg(
            F.sum("links").alias("neighbours")
        )
        return degrees.select("member.*", "neighbours")

    def _members_of_kinds(self) -> DataFrame:
        large_group_entities = self.entities.filter(isnotnull("kind.high"))
        return large_group_entities.select("kind", struct(*ENTITY_KEY).alias("member"))

    def _short_pairs(self, min_comments: int, min_overlap: Fraction) -> DataFrame:
        """Return small-group pairs that may meet the thresholds, with totals over all groups."""
        eligible = self.memberships.filter(
            col("size").between(2, _MAX_SMALL_GROUP_SIZE)
            & (col("kind.comments") >= min_comments)
        )
        counts = col("a.kind.comments"), col("b.kind.comments")
        can_meet_overlap = _ratio_at_least(
            least(*counts), min_overlap, greatest(*counts)
        )
        candidates = _generate_member_pairs(
            eligible, struct(struct(*ENTITY_KEY).alias("key"), "kind")
        )
        pairs = _sum_by_pair(
            candidates.filter("a < b").filter(can_meet_overlap)
        ).selectExpr(
            "a.key AS a",
            "b.key AS b",
            "a.kind AS kind_a",
            "b.kind AS kind_b",
            *_SUM_COLUMNS,
        )
        large_group_sums = self.kind_pairs.withColumnsRenamed(
            {name: f"long_{name}" for name in _SUM_COLUMNS}
        )
        joined = SkewAwareLookup(large_group_sums).join(
            pairs, large_group_sums, ["kind_a", "kind_b"], ["a", "b"], "left"
        )
        return joined.withColumns(
            {name: col(name) + zeroifnull(f"long_{name}") for name in _SUM_COLUMNS}
        )


def _union_count() -> Column:
    return col("kind_a.comments") + col("kind_b.comments") - col("comments")


def _meets_overlap_thresholds(min_comments: int, min_overlap: Fraction) -> Column:
    shared = col("comments")
    return (shared >= min_comments) & _ratio_at_least(
        shared, min_overlap, _union_count()
    )


def _sum_by_pair(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def _ratio_at_least(
    numerator: Column, min_ratio: Fraction, denominator: Column
) -> Column:
    return numerator * min_ratio.denominator >= denominator * min_ratio.numerator


def _group_by_entity_set(comments: DataFrame) -> DataFrame:
    names = col("entities.name").alias("entity_name")
    entities = arrays_zip(names, col("entities.type").alias("entity_type"))
    valid = F.filter(
        entities, lambda e: e.entity_name.isNotNull() & e.entity_type.isNotNull()
    )
    # ``array_distinct`` is quadratic on structs, so sort and drop adjacent duplicates instead.
    distinct = F.filter(
        "named", lambda entity, i: ~entity.eqNullSafe(get("named", i - 1))
    )
    return (
        comments.filter(F.size("entities") > 0)
        .withColumn("named", sort_array(valid))
        .groupBy(distinct.alias("members"))
        .agg(count("*").alias("comments"), F.sum("sentiment_score").alias("score_sum"))
        .withColumn("size", F.size("members"))
    )


def _generate_member_pairs(memberships: DataFrame, member: Column) -> DataFrame:
    """Generate member pairs within each group, including every pair with ``a`` <= ``b``.

    Large groups are split into tiles that are distributed across tasks.
    """
    size = F.size("members")
    tile_size = lit(_MAX_SMALL_GROUP_SIZE)
    tiles = (
        memberships.groupBy("group", "comments", "score_sum")
        .agg(sort_array(collect_set(member)).alias("members"))
        .withColumn("row", explode(sequence(lit(1), size, tile_size)))
        .withColumn("column", explode(sequence("row", size, tile_size)))
        .withColumn("lower", F.slice("members", "row", tile_size))
        .withColumn("upper", F.slice("members", "column", tile_size))
        .drop("members")
    )
    return (
        spread(tiles, "group", "row", "column")
        .withColumn("a", explode("lower"))
        .withColumn("b", explode("upper"))
    )

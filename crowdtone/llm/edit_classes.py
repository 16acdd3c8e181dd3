"""Near-duplicate clustering: LSH banding generates candidates, and edit distance verifies them.

Verification takes up to three passes. The first compares each text with only the smallest node
across all of its buckets. The second compares it with one pivot per bucket that still spans
multiple clusters. A large group of near duplicates therefore costs about one comparison per text.
The third splits the unresolved buckets into blocks and compares two blocks at a time within a task,
so their candidate pairs are never materialized, shuffled or joined to their texts.

The clusters are the same as those from verifying all pairs in every bucket. The worst case is a
bucket of texts that have similar lengths and share a long passage but are not near duplicates,
which requires an all-pairs comparison.
"""

from itertools import combinations, compress, count
from operator import ne

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    collect_list,
    concat,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    min_by,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from crowdtone.llm.edit_fingerprints import EditEmbedding
from crowdtone.llm.execution import stage, use_small_batches
from crowdtone.llm.rows import document_key, text_or_empty
from crowdtone.llm.snippet_bands import SnippetBands
from crowdtone.operators.components import connected_components
from crowdtone.operators.joins import SkewAwareLookup, broadcast_if_small
from crowdtone.operators.partitioning import spread
from crowdtone.operators.ranking import top_per_group
from crowdtone.storage.workspace import scratch_folder

_PAIRS_PER_TASK = 500
_TEXTS_PER_BLOCK = 64
_CHARACTERS_PER_BLOCK = 2**20
_TEXT_BROADCAST_SHARE = 0.1
_COLUMNS_PER_BLOCK = 128
_ANCHOR_LENGTH = 12
_ANCHOR_SEARCH_RANGE = 4


def fingerprint_documents(documents: DataFrame, embedding: EditEmbedding) -> DataFrame:
    """Return each row's ``key``, ``text``, ``length``, ``digest`` and ``fingerprint``."""
    use_small_batches(documents.sparkSession)
    keyed_df = documents.select(
        document_key().alias("key"), text_or_empty().alias("text")
    )
    return keyed_df.withColumns(
        {
            "length": length("text"),
            "digest": unhex(sha2("text", 256)),
            "fingerprint": embedding.fingerprint(F.col("text")),
        }
    )


def cluster_by_edit_distance(
    documents: DataFrame,
    embedding: EditEmbedding = EditEmbedding(),
    max_edits: int | None = None,
    min_similarity: float = 0.8,
    fingerprints: DataFrame | None = None,
    snippets: SnippetBands = SnippetBands(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``class_id`` (its cluster's smallest id).

    Two texts are linked if they share a band of ``embedding`` or ``snippets`` and their Levenshtein
    distance is at most (1 - ``min_similarity``) times the longer length, capped at ``max_edits`` if
    given. Identical texts, including null and empty ones, always share a cluster. Duplicate rows
    are preserved.

    ``fingerprints`` accepts precomputed ``fingerprint_documents`` output, whose extra columns are
    passed through.

    Texts are never truncated, and empty input gives empty output. Null ids sort last, and other
    columns of ``documents`` are ignored.
    """
    if fingerprints is None:
        fingerprints = fingerprint_documents(documents, embedding)
    with scratch_folder(documents.sparkSession) as scratch_dir:
        rows = stage(fingerprints.drop("text"), scratch_dir)
        first_aggs = (first(name).alias(name) for name in ("fingerprint", "length"))
        dedup_aggs = F.min("key").alias("node"), F.count("*").alias("rows")
        texts = stage(rows.groupBy("digest").agg(*first_aggs, *dedup_aggs), scratch_dir)
        members = _bucket_members(documents, texts, embedding, snippets, scratch_dir)
        verifier = _CandidateVerifier(
            documents, members, max_edits, min_similarity, scratch_dir
        )
        components = connected_components(verifier.leader_links(members), scratch_dir)
        for find_edges in (verifier.pivot_links, verifier.remaining_links):
            members = _unresolved_bucket_members(
                members.drop("root", "largest"), components, scratch_dir
            )
            if members.isEmpty():
                break
            components = connected_components(
                find_edges(members).union(components), scratch_dir
            )
        clusters = texts.join(components, "node", "left").filter(
            "rows > 1 or root is not null"
        )
        clusters = stage(
            clusters.select("digest", coalesce("root", "node").alias("root")),
            scratch_dir,
        )
        clustered_df = SkewAwareLookup(clusters).join(
            rows, clusters, ["digest"], ["key"], "left"
        )
        id_cols = {
            "doc_id": F.col("key.doc_id"),
            "class_id": coalesce("root", "key")["doc_id"],
        }
        return stage(
            clustered_df.withColumns(id_cols).drop("length", "digest", "key", "root")
        )


def within_edits(one: str, other: str, limit: int) -> bool:
    """Return whether the Levenshtein distance is at most ``limit``.

    Any alignment within the limit is sufficient, and a single greedy pass finds one for most near
    duplicates. The remaining pairs fall back to dynamic programming, which is O(length * limit).
    """
    one, other = _strip_common_affixes(one, other)
    return _greedy_alignment_within_limit(
        one, other, limit
    ) or _myers_distance_within_limit(one, other, limit)


def _strip_common_affixes(one: str, other: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, which does not change the edit distance."""
    prefix_len = _common_prefix_length(one, other)
    one, other = one[prefix_len:], other[prefix_len:]
    suffix_len = _common_prefix_length(one[::-1], other[::-1])
    return one[: len(one) - suffix_len], other[: len(other) - suffix_len]


def _common_prefix_length(one: str, other: str) -> int:
    return next(compress(count(), map(ne, one, other)), min(len(one), len(other)))


def _greedy_alignment_within_limit(one: str, other: str, limit: int) -> bool:
    """Match anchor substrings in order and check that the gaps cost at most ``limit`` edits."""
    gaps, offset, other_offset = [], 0, 0
    for pos in range(0, len(one) - _ANCHOR_LENGTH + 1, _ANCHOR_LENGTH):
        if pos - offset > limit + _ANCHOR_LENGTH:
            break
        search_end = other_offset + _ANCHOR_SEARCH_RANGE * (
            pos - offset + 2 * _ANCHOR_LENGTH
        )
        if (
            match_pos := other.find(
                one[pos : pos + _ANCHOR_LENGTH], other_offset, search_end
            )
        ) >= 0:
            if pos > offset or match_pos > other_offset:
                gaps.append((one[offset:pos], other[other_offset:match_pos]))
            offset = pos + _ANCHOR_LENGTH
            other_offset = match_pos + _ANCHOR_LENGTH
    gaps.append((one[offset:], other[other_offset:]))
    widths = [max(len(left), len(right)) for left, right in gaps]
    edits = sum(widths)
    for gap, width in zip(gaps, widths):
        if edits <= limit:
            break
        edits -= width - max(map(len, _strip_common_affixes(*gap)))
    return edits <= limit


def _myers_distance_within_limit(one: str, other: str, limit: int) -> bool:
    """Check the edit distance with banded bit-parallel DP (Myers, 1999; Ukkonen, 1985).

    Each column of the DP matrix is stored as the distance in its ``top`` row plus two bit vectors,
    ``vp`` and ``vn``, which mark the positive and negative vertical deltas. Only the rows that an
    alignment within the limit can reach are kept.
    """
    shorter, longer = sorted((one, other), key=len)
    length_diff = len(longer) - len(shorter)
    slack = (limit - length_diff) // 2
    top = top_distance = vn = col = 0
    bottom, vp = length_diff, (1 << length_diff) - 1

    def distance_at(row: int) -> int:
        prefix_mask = (1 << (row - top)) - 1
        return (
            top_distance
            + (vp & prefix_mask).bit_count()
            - (vn & prefix_mask).bit_count()
        )

    # Along the diagonal ending in the final cell, each column increases the distance by 0 or 1.
    while (
        (distance := distance_at(col + length_diff))
        <= limit
        < distance + len(shorter) - col
    ):
        block = shorter[col : col + _COLUMNS_PER_BLOCK]
        new_top = max(0, col - slack)
        new_bottom = min(len(longer), col + len(block) + length_diff + slack)
        top_distance = distance_at(new_top) + len(block)
        vp |= ((1 << (new_bottom - bottom)) - 1) << (bottom - top)
        vp, vn = vp >> (new_top - top), vn >> (new_top - top)
        top, bottom, col = new_top, new_bottom, col + len(block)
        band_mask = (1 << (bottom - top)) - 1
        char_masks = _places(set(block), longer[top:bottom])
        for char in block:
            matches = char_masks[char]
            d0 = (((matches & vp) + vp) ^ vp) | matches | vn
            hp = ((vn | (band_mask ^ (d0 | vp))) << 1) | 1
            vp, vn = ((d0 & vp) << 1) | (band_mask ^ (d0 | hp)), d0 & hp
        vp, vn = vp & band_mask, vn & band_mask
    return distance <= limit


def _places(chars: set[str], text: str) -> dict[str, int]:
    """Map each character to a bitmask of its positions in ``text``."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    is_match = np.fromiter(map(ord, chars), np.uint32)[:, None] == code_points
    bits = np.packbits(is_match, axis=1, bitorder="little")
    return {char: int.from_bytes(row, "little") for char, row in zip(chars, bits)}


def _bucket_members(
    documents: DataFrame,
    texts: DataFrame,
    embedding: EditEmbedding,
    snippets: SnippetBands,
    scratch_dir: str,
) -> DataFrame:
    """Return ``bucket``, ``node`` and ``length`` for each member of a bucket with multiple texts.

    Near duplicates share many bands, so buckets with identical membership are deduplicated.
    """
    bands = snippets.band_keys(F.col("text")).alias("bands")
    banded_df = documents.select(document_key().alias("node"), bands).dropDuplicates(
        ["node"]
    )
    with scratch_folder(documents.sparkSession) as temp_dir:
        banded_df = stage(texts.join(stage(banded_df, temp_dir), "node"), temp_dir)
        bucket_col = explode(concat(embedding.band_keys(F.col("fingerprint")), "bands"))
        members = banded_df.select(bucket_col.alias("bucket"), "node", "length")
        signature_aggs = F.count("*").alias("size"), bit_xor(xxhash64("node")).alias(
            "members"
        )
        buckets = members.groupBy("bucket").agg(*signature_aggs).filter("size > 1")
        buckets = buckets.groupBy("size", "members").agg(
            F.min("bucket").alias("bucket")
        )
        buckets = stage(buckets.select("bucket"), temp_dir)
        return stage(
            SkewAwareLookup(buckets).join(
                members, buckets, ["bucket"], ["node"], "semi"
            ),
            scratch_dir,
        )


def _unresolved_bucket_members(
    members: DataFrame, components: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return the members of buckets that span multiple clusters.

    Adds each member's cluster ``root`` and ``largest``, the root of its bucket's largest cluster.
    """
    labeled_df = members.join(broadcast_if_small(components), "node", "left")
    labeled_df = labeled_df.withColumn("root", coalesce("root", "node"))
    clusters_by_bucket = labeled_df.groupBy("bucket", "root").count().groupBy("bucket")
    largest_root = F.max(struct("count", "root"))["root"].alias("largest")
    unresolved_df = clusters_by_bucket.agg(
        largest_root, F.count("*").alias("classes")
    ).filter("classes > 1")
    unresolved_df = stage(unresolved_df.drop("classes"), scratch_dir)
    return stage(
        SkewAwareLookup(unresolved_df).join(
            labeled_df, unresolved_df, ["bucket"], ["node"]
        ),
        scratch_dir,
    )


def _assign_blocks(members: DataFrame, scratch_dir: str) -> DataFrame:
    """Add each member's ``block`` and ``partners``, the number of blocks to compare it with.

    Members outside a bucket's largest cluster go in its leading blocks, and only those blocks are
    compared with all the others. This avoids comparing a large cluster with itself.
    """
    block_fraction = least(F.col("length") / _CHARACTERS_PER_BLOCK, lit(1))
    block_fraction = greatest(block_fraction, lit(1 / _TEXTS_PER_BLOCK))
    is_minority = expr("root != largest")
    block_counts = members.groupBy("bucket").agg(
        ceil(F.sum(block_fraction)).alias("blocks"),
        ceil(F.sum(when(is_minority, block_fraction))).alias("first_blocks"),
    )
    block_counts = stage(block_counts, scratch_dir)
    num_blocks = F.col("blocks")
    num_leading = F.col("first_blocks")
    block = pmod(xxhash64("node"), when(is_minority, num_leading).otherwise(num_blocks))
    num_partners = when(block < num_leading, num_blocks).otherwise(num_leading)
    joined_df = SkewAwareLookup(block_counts).join(
        members, block_counts, ["bucket"], ["node"]
    )
    return joined_df.withColumns({"block": block, "partners": num_partners})


def _links_between_blocks(texts: pa.Table) -> pa.Table:
    """Return near-duplicate edges (a, b) between a ``block`` and its ``partner``.

    Skips pairs that are already connected, and pairs that share an ``earlier`` bucket, since they
    are compared there.
    """
    texts = texts.sort_by("length")
    columns = "text", "limit", "block", "partner", "root"
    text, limit, block, partner, root = (texts[name].to_pylist() for name in columns)
    earlier_buckets = list(map(set, texts["earlier"].to_pylist()))
    edges = []
    for shorter, longer in combinations(range(len(texts)), 2):
        if (
            block[shorter] == partner[longer]
            and len(text[longer]) - len(text[shorter]) <= limit[longer]
            and root[shorter] != root[longer]
            and earlier_buckets[shorter].isdisjoint(earlier_buckets[longer])
            and within_edits(text[shorter], text[longer], limit[longer])
        ):
            edges.append((shorter, longer))
            root = [root[shorter] if label == root[longer] else label for label in root]
    endpoints = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table([texts["node"].take(indices) for indices in endpoints], ["a", "b"])


class _CandidateVerifier:
    """Verifies candidate pairs by edit distance, reading their source texts only once."""

    def __init__(
        self,
        documents: DataFrame,
        candidates: DataFrame,
        max_edits: int | None,
        min_similarity: float,
        scratch_dir: str,
    ):
        candidate_nodes = broadcast_if_small(candidates.select("node"))
        texts = documents.select(
            document_key().alias("node"), text_or_empty().alias("text")
        )
        self._texts = stage(
            texts.join(candidate_nodes, "node", "semi").distinct(), scratch_dir
        )
        self._lookup = SkewAwareLookup(self._texts, _TEXT_BROADCAST_SHARE)
        self._max_edits = max_edits
        self._min_similarity = min_similarity
        self._limit = self._limit_at(greatest("length", "pivot_length"))
        self._scratch, self._tried = scratch_dir, []

    def leader_links(self, members: DataFrame) -> DataFrame:
        """Return at most one verified edge (a, b) per b, where a is a bucket's smallest node."""
        leader_aggs = F.min("node").alias("pivot"), min_by("length", "node").alias(
            "pivot_length"
        )
        leaders = stage(members.groupBy("bucket").agg(*leader_aggs), self._scratch)
        candidates = self._meet(members, leaders).filter("node > pivot")
        min_pivot_aggs = F.min("pivot").alias("a"), min_by(self._limit, "pivot").alias(
            "limit"
        )
        return self._near(
            candidates.groupBy(F.col("node").alias("b")).agg(*min_pivot_aggs)
        )

    def pivot_links(self, members: DataFrame) -> DataFrame:
        """Return verified edges (a, b) between a bucket's pivot and its members in other clusters.

        The pivot is chosen by hash from outside the largest cluster, so it is likely to belong to
        any large group of near duplicates that the leader pass missed.
        """
        minority_df = members.filter("root != largest")
        pivots = top_per_group(
            minority_df, ["bucket"], [xxhash64("node"), "node"], 1
        ).selectExpr(
            "bucket", "node AS pivot", "root AS pivot_root", "length AS pivot_length"
        )
        candidates = self._meet(members, stage(pivots, self._scratch)).filter(
            "root != pivot_root"
        )
        endpoints = least("node", "pivot").alias("a"), greatest("node", "pivot").alias(
            "b"
        )
        return self._near(
            candidates.select(*endpoints, self._limit.alias("limit")).distinct()
        )

    def remaining_links(self, members: DataFrame) -> DataFrame:
        """Return edges (a, b) connecting all clusters with a near-duplicate pair in any bucket."""
        assignments = collect_list(struct("bucket", "block", "partners")).alias("seats")
        assigned_df = (
            _assign_blocks(members, self._scratch)
            .groupBy("node", "root", "length")
            .agg(assignments)
        )
        texts = assigned_df.join(self._texts, "node").select("*", inline("seats"))
        replicated_df = texts.select(
            *("node", "root", "text", "length", "bucket", "block"),
            self._limit_at(F.col("length")).alias("limit"),
            F.filter("seats.bucket", lambda other: other < F.col("bucket")).alias(
                "earlier"
            ),
            explode(sequence(lit(0), F.col("partners") - 1)).alias("partner"),
        )
        replicated_df = replicated_df.withColumn(
            "blocks", sort_array(array("block", "partner"))
        )
        replicated_df = spread(
            replicated_df, "bucket", "blocks", tasks=members.count() / _TEXTS_PER_BLOCK
        )
        edge_schema = members.select("node", "node").toDF("a", "b").schema
        return replicated_df.groupBy("bucket", "blocks").applyInArrow(
            _links_between_blocks, edge_schema
        )

    def _limit_at(self, max_length: Column) -> Column:
        limit = floor((1 - self._min_similarity) * max_length + 1e-9)
        return limit if self._max_edits is None else least(limit, lit(self._max_edits))

    def _meet(self, members: DataFrame, pivots: DataFrame) -> DataFrame:
        joined_df = SkewAwareLookup(pivots).join(members, pivots, ["bucket"], ["node"])
        return joined_df.filter(
            F.abs(F.col("length") - F.col("pivot_length")) <= self._limit
        )

    def _near(self, pairs: DataFrame) -> DataFrame:
        """Return the previously unchecked pairs whose edit distance is within their ``limit``."""

        @arrow_udf("boolean")
        def is_near_duplicate(
            left: pa.Array, right: pa.Array, limits: pa.Array
        ) -> pa.Array:
            columns = (column.to_pylist() for column in (left, right, limits))
            return pa.array(map(within_edits, *columns), pa.bool_())

        for checked_pairs in self._tried:
            pairs = pairs.join(checked_pairs, pairs.columns, "anti")
        pairs = stage(pairs, self._scratch)
        self._tried.append(pairs)
        pairs = spread(pairs, "a", "b", tasks=pairs.count() / _PAIRS_PER_TASK)
        pairs = self._lookup.join(pairs, self._texts.toDF("a", "a_text"), ["a"], ["b"])
        pairs = self._lookup.join(pairs, self._texts.toDF("b", "b_text"), ["b"], ["a"])
        return pairs.filter(is_near_duplicate("a_text", "b_text", "limit")).select(
            "a", "b"
        )

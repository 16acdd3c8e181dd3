"""Near-duplicate detection with SimHash (Charikar, 2002) and a meet-in-the-middle search.

Two fingerprints are within Hamming distance r only if some variant is within r / 2 bit flips of
both. Each distinct fingerprint emits all such variants, and shuffling by variant co-locates
neighbours. A variant can come from only as many fingerprints as a fingerprint has variants (2,081
for distance 4), so there are no hot keys, regardless of the number of near-duplicates.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bit_count, coalesce, col, count
from xxhash import xxh64_intdigest

from crowdtone.llm.execution import stage, use_small_batches
from crowdtone.llm.rows import document_key, keep_representatives, text_or_empty
from crowdtone.operators.components import connected_components
from crowdtone.operators.joins import SkewAwareLookup
from crowdtone.operators.partitioning import spread
from crowdtone.storage.workspace import scratch_folder

_SEED = 42
_MAX_DISTANCE = 6
_HASHES_PER_COUNT = 2**16 - 1
_VARIANTS_PER_BLOCK = 2**21
_VARIANTS_PER_BUCKET = 2**18


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash by strict per-bit majority over the XXH64 of each word shingle.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words``
    words is a single shingle, and a text with no words has fingerprint 0.
    """

    def hash_text(data: bytes) -> int:
        words = data.lower().split()
        shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASHES_PER_COUNT):
            bits = np.unpackbits(
                hashes[start : start + _HASHES_PER_COUNT].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array((hash_text(data.as_py() or b"") for data in texts), pa.int64())

    return fingerprint(text.cast("binary"))


def find_near_duplicate_pairs(
    fingerprints: DataFrame, scratch: str, max_distance: int = 4, passes: int = 4
) -> DataFrame:
    """Find pairs (a, b) of materialized, distinct fingerprints at most ``max_distance`` bits apart.

    Some pairs may be omitted, but the connected components are the same as with all pairs. Variants
    are shuffled in ``passes`` sequential passes, limiting disk use to 10 bytes per variant in one
    pass.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {_MAX_DISTANCE} bits")
    flip_masks = _hamming_ball_masks(math.ceil(max_distance / 2))
    num_variants = fingerprints.count() * len(flip_masks)
    num_buckets = max(1, math.ceil(num_variants / passes / _VARIANTS_PER_BUCKET))
    partitioned = spread(
        fingerprints.select("fingerprint"),
        "fingerprint",
        tasks=num_variants / _VARIANTS_PER_BLOCK,
    )

    def run_pass(pass_id: int) -> DataFrame:
        def emit_variants(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_size = _VARIANTS_PER_BLOCK // len(flip_masks)
            for batch in batches:
                for start in range(0, len(batch), block_size):
                    block = batch[0].slice(start, block_size).to_numpy().view(np.uint64)
                    yield _packed_variants(
                        block, flip_masks, pass_id, passes, num_buckets
                    )

        def find_collisions(bucket: pa.Table) -> pa.Table:
            return _collisions(bucket, flip_masks)

        packed = partitioned.mapInArrow(
            emit_variants, "bucket long, variants binary, flips binary"
        )
        pairs = (
            packed.groupBy("bucket")
            .applyInArrow(find_collisions, "a long, b long")
            .distinct()
        )
        distance = bit_count(col("a").bitwiseXOR(col("b")))
        return stage(pairs.filter(distance <= max_distance), scratch)

    return reduce(DataFrame.union, map(run_pass, range(passes)))


def simhash_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and the smallest id in its connected component.

    That ``component_id`` is null only if all ids in the component are null. Null, empty and blank
    texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved.

    Texts are never truncated, and empty input gives empty output. Other columns are ignored.
    """
    with scratch_folder(documents.sparkSession) as scratch:
        members = _assign_groups(documents, shingle_words, max_distance, scratch)
        component_id = col("keeper.doc_id").alias("component_id")
        return stage(members.select("key.doc_id", "fingerprint", component_id))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each ``simhash_groups`` group.

    Null ids sort last, and identical rows are kept once. Other columns of any name pass through.
    """
    with scratch_folder(documents.sparkSession) as scratch:
        members = _assign_groups(documents, shingle_words, max_distance, scratch)
        return keep_representatives(documents, members)


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, scratch: str
) -> DataFrame:
    use_small_batches(documents.sparkSession)
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    hashed = stage(documents.select(document_key().alias("key"), fingerprint), scratch)
    agg_exprs = F.min("key").alias("least"), count("*").alias("rows")
    unique = stage(hashed.groupBy("fingerprint").agg(*agg_exprs), scratch)
    labels = connected_components(
        find_near_duplicate_pairs(unique, scratch, max_distance), scratch
    )
    roots = labels.union(labels.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    dups = unique.join(roots, "fingerprint", "left").filter(
        "rows > 1 or root is not null"
    )
    dups = stage(dups.withColumn("root", coalesce("root", "fingerprint")), scratch)
    lookup = SkewAwareLookup(dups)
    min_keys = dups.groupBy("root").agg(F.min("least").alias("keeper"))
    mapping = lookup.join(dups, min_keys, ["root"], ["fingerprint"]).select(
        "fingerprint", "keeper"
    )
    members = lookup.join(hashed, mapping, ["fingerprint"], ["key"], "left")
    return members.withColumn("keeper", coalesce("keeper", "key"))


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return all 64-bit masks with at most ``radius`` bits set, in ascending popcount order."""
    bit_sets = (
        bits for size in range(radius + 1) for bits in combinations(range(64), size)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64)


def _packed_variants(
    fingerprints: np.ndarray,
    flip_masks: np.ndarray,
    pass_id: int,
    passes: int,
    num_buckets: int,
) -> pa.RecordBatch:
    """Pack the variants for one pass, with their mask indices, into one row per hash bucket."""
    variants = (fingerprints[:, None] ^ flip_masks).ravel()
    slots = variants * np.uint64(0x9E3779B97F4A7C15)
    slots >>= np.uint64(32)
    slots *= np.uint64(passes * num_buckets)
    slots >>= np.uint64(32)
    idx = np.flatnonzero(
        (slots >= pass_id * num_buckets) & (slots < (pass_id + 1) * num_buckets)
    )
    # Sorting the hash slot and index packed into one integer is much faster than an argsort.
    sorted_keys = np.sort(slots[idx] << np.uint64(32) | idx.view(np.uint64))
    slots = (sorted_keys >> np.uint64(32)).view(np.int64)
    idx = sorted_keys.astype(np.uint32)
    bounds = np.flatnonzero(np.diff(slots, prepend=-1, append=-1))

    def pack(arr: np.ndarray) -> pa.Array:
        offsets = (
            (bounds * arr.itemsize).astype(np.int32)
            if len(bounds)
            else np.zeros(1, np.int32)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(arr)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    mask_ids = (idx % len(flip_masks)).astype(np.uint16)
    return pa.record_batch(
        {
            "bucket": slots[bounds[:-1]],
            "variants": pack(variants[idx]),
            "flips": pack(mask_ids),
        }
    )


def _collisions(bucket: pa.Table, flip_masks: np.ndarray) -> pa.Table:
    """Pair each fingerprint sharing a variant with the one nearest that variant, not all-to-all.

    Two fingerprints share many variants, but a pair is emitted only at the midpoint where the
    nearer one flipped the lower bits. If a third is nearer still, each of the two forms a closer
    pair with it, or an equally close pair of smaller values, so by induction they stay connected.
    """
    variants = np.frombuffer(b"".join(bucket["variants"].to_pylist()), np.uint64)
    mask_ids = np.frombuffer(b"".join(bucket["flips"].to_pylist()), np.uint16)
    order = np.argsort(variants)
    dup_positions = np.flatnonzero(np.diff(variants[order]) == 0)
    collision_idx = order[np.union1d(dup_positions, dup_positions + 1)]
    variants = variants[collision_idx]
    masks = flip_masks[mask_ids[collision_idx]]
    order = np.lexsort((variants ^ masks, np.bitwise_count(masks), variants))
    variants, masks = variants[order], masks[order]
    nearest_masks = masks[np.searchsorted(variants, variants)]
    is_midpoint = np.bitwise_count(masks) <= np.bitwise_count(nearest_masks) + 1
    should_emit = is_midpoint & (nearest_masks < (masks & -masks))
    pairs = np.sort(
        (variants ^ [masks, nearest_masks]).view(np.int64)[:, should_emit], axis=0
    )
    return pa.table({"a": pairs[0], "b": pairs[1]})

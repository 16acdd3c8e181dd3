import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from crowdtone.llm import queries
from crowdtone.llm.simhash import drop_near_duplicates, find_near_duplicate_pairs
from tests.llm import corpus
from tests.llm.corpus import make_document, generate_text
from tests.support import assert_same_rows


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_distance(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("folder", ["corpus_dir", "empty_dir"])
def test_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = corpus.stored(data_dir)
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    component_ids = corpus.connected_component_ids(
        rows, find_pairs_within_distance(fingerprints, 4)
    )
    expected = [
        {
            "doc_id": row["doc_id"],
            "fingerprint": f"{fingerprint:016x}",
            "component_id": component_id,
        }
        for row, fingerprint, component_id in zip(rows, fingerprints, component_ids)
    ]
    assert_same_rows(queries.near_copies(spark, data_dir), expected)


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_pairs_form_same_connected_components_as_brute_force(spark, tmp_path, distance):
    rng = random.Random(distance)
    unsigned_hashes = [0, 2**64 - 1]
    for _ in range(300):
        flipped_bits = rng.sample(range(48, 64), rng.randint(1, distance + 2))
        unsigned_hashes.append(
            rng.choice(unsigned_hashes)
            ^ sum(1 << bit for bit in flipped_bits)
            ^ 1 << rng.randrange(64)
        )
    fingerprints = sorted({h - 2**63 for h in [*unsigned_hashes, 1]})
    fingerprints_df = spark.createDataFrame(
        [(h,) for h in fingerprints], "fingerprint long"
    )
    actual_pairs = find_near_duplicate_pairs(
        fingerprints_df, str(tmp_path), distance, passes=2
    ).collect()
    edges = {(fingerprints.index(a), fingerprints.index(b)) for a, b in actual_pairs}
    reference_edges = find_pairs_within_distance(fingerprints, distance)
    rows = [{"doc_id": h} for h in fingerprints]
    assert edges <= set(reference_edges)
    assert corpus.connected_component_ids(
        rows, edges
    ) == corpus.connected_component_ids(rows, reference_edges)


def test_deduplication_keeps_one_row_per_component(spark, no_broadcasts):
    near_duplicates = [
        make_document(100 + n, f"{generate_text(10, 30_000)} ending {n}")
        for n in range(3)
    ]
    documents = corpus.make_df(
        spark, corpus.make_edge_case_documents() + near_duplicates
    )
    deduplicated = corpus.check_and_drop_conflicting_columns(
        drop_near_duplicates(corpus.add_conflicting_columns(documents))
    )
    assert corpus.ids(deduplicated) == dict.fromkeys(
        [-8, 1, 4, 6, 9, 10, 11, None], 1
    ) | {7: 2}

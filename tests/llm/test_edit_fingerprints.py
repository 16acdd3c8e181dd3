import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crowdtone.llm import edit_classes as classing
from crowdtone.llm import edit_fingerprints, snippet_bands
from crowdtone.llm.edit_classes import cluster_by_edit_distance, within_edits
from crowdtone.llm.edit_fingerprints import EditEmbedding
from crowdtone.llm.snippet_bands import SnippetBands
from tests.llm import corpus
from tests.llm.corpus import make_document, generate_text
from tests.support import assert_same_rows, values


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng = random.Random(seed)
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


def perturb_words(text: str, fraction: float, seed: int) -> str:
    """Build a near-duplicate by deleting, replacing or inserting after a fraction of the words."""
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), max(1, round(fraction * len(words)))):
        new_word = generate_text(rng.getrandbits(32), 1)
        words[pos] = rng.choice(["", new_word, f"{words[pos]} {new_word}"])
    return " ".join(filter(None, words))


def letters(seed: int, length: int = 90) -> str:
    """Generate random text over "abc", so that all outputs share their one-character shingles."""
    return "".join(random.Random(seed).choices("abc", k=length))


def share_a_band(embedding: EditEmbedding, left: np.ndarray, right: np.ndarray) -> bool:
    return (left == right).reshape(-1, embedding.band_size).all(axis=1).any()


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("abé", max_size=9), st.text("abé", max_size=9), st.integers(0, 10))
def test_bounded_distance_matches_reference_levenshtein(left, right, max_edits):
    assert within_edits(left, right, max_edits) == (
        levenshtein(left, right) <= max_edits
    )


def test_threshold_is_exact_for_small_and_large_distances():
    for num_edits in (1, 3, 10, 40, 80, 120):
        for text in (generate_text(num_edits, 40), "ab😀" * 50):
            edited_text = apply_random_edits(text, num_edits, num_edits)
            distance = levenshtein(text, edited_text)
            assert within_edits(text, edited_text, distance)
            assert not within_edits(edited_text, text, distance - 1)


def test_threshold_is_exact_for_inserted_and_deleted_passages():
    text = generate_text(1, 80)
    passage = generate_text(2, 25)
    variants = (
        passage + text,
        text + passage,
        passage + text[:300],
        text[200:] + text[:200],
        passage,
    )
    for variant in variants:
        distance = levenshtein(text, variant)
        assert within_edits(text, variant, distance)
        assert not within_edits(text, variant, distance - 1)


def test_verifies_long_near_duplicate_without_full_dp_table(monkeypatch):
    monkeypatch.setattr(
        classing, "_places", lambda *_: pytest.fail("the table was filled")
    )
    text = generate_text(1, 5_000)
    assert within_edits(text, perturb_words(text, 0.05, 1), len(text) // 5)


def test_fingerprints_and_bands_are_independent_of_block_size(monkeypatch):
    texts = [
        generate_text(1),
        "",
        "😀",
        *(generate_text(seed, 7 * seed) for seed in range(2, 9)),
    ]
    fingerprints = EditEmbedding().embed(texts)
    band_keys = SnippetBands().keys(texts)
    monkeypatch.setattr(edit_fingerprints, "_TEXTS_IN_CACHE", 3)
    monkeypatch.setattr(snippet_bands, "_SNIPPETS_PER_BLOCK", 17)
    assert (EditEmbedding().embed(texts) == fingerprints).all()
    assert (SnippetBands().keys(texts) == band_keys).all()


def test_large_cluster_needs_about_one_comparison_per_document(spark, monkeypatch):
    pair_counts, original_spread = [], classing.spread

    def spread_spy(pairs_df, *keys, tasks):
        pair_counts.append(pairs_df.count())
        return original_spread(pairs_df, *keys, tasks=tasks)

    monkeypatch.setattr(classing, "spread", spread_spy)
    rows = [
        make_document(n, perturb_words(generate_text(1, 200), 0.04, n))
        for n in range(200)
    ]
    assert set(
        values(cluster_by_edit_distance(corpus.make_df(spark, rows)), "class_id")
    ) == {0}
    assert sum(pair_counts) < 1.2 * len(rows)


def test_does_not_shuffle_all_pairs_in_bucket_of_dissimilar_texts(spark, monkeypatch):
    shuffled_counts = []
    original_spread = classing.spread

    def spread_spy(df, *keys, tasks):
        shuffled_counts.append(df.count())
        return original_spread(df, *keys, tasks=tasks)

    monkeypatch.setattr(classing, "spread", spread_spy)
    texts = [
        *map(letters, range(180)),
        *(apply_random_edits(letters(n), 12, n) for n in range(100, 120)),
    ]
    docs_df = corpus.make_df(spark, [make_document(*row) for row in enumerate(texts)])
    clusters_df = cluster_by_edit_distance(
        docs_df, snippets=SnippetBands(bands=1, snippet_size=1)
    )
    assert values(clusters_df, "doc_id", "class_id") == list(
        enumerate([*range(180), *range(100, 120)])
    )
    assert sum(shuffled_counts) < 8 * len(texts)


def test_preserves_edges_across_blocks_and_overlapping_buckets(spark, monkeypatch):
    monkeypatch.setattr(classing, "_TEXTS_PER_BLOCK", 7)
    embedding = EditEmbedding(2, 2, 1)
    snippets = SnippetBands(bands=1)
    texts = [apply_random_edits(letters(n % 2, 30), n % 9, n) for n in range(120)]
    rows = [make_document(*row) for row in enumerate(texts)]
    fingerprints = embedding.embed(texts)
    band_keys = snippets.keys(texts)
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (
            share_a_band(embedding, fingerprints[a], fingerprints[b])
            or any(band_keys[a] == band_keys[b])
        )
        and levenshtein(texts[a], texts[b]) <= max(len(texts[a]), len(texts[b])) // 10
    ]
    expected = corpus.connected_component_ids(rows, edges)
    assert 20 < len(set(expected)) < 80
    clusters_df = cluster_by_edit_distance(
        corpus.make_df(spark, rows), embedding, None, 0.9, snippets=snippets
    )
    assert values(clusters_df, "doc_id", "class_id") == list(enumerate(expected))


def test_fingerprint_is_independent_of_other_texts_in_batch():
    texts = [generate_text(1), "", generate_text(2, 900), "😀", generate_text(1)]
    embedding = EditEmbedding()
    batch_fingerprints = embedding.embed(texts)
    assert all(
        (embedding.embed([text])[0] == row).all()
        for text, row in zip(texts, batch_fingerprints)
    )
    assert not batch_fingerprints[1].any()


def test_random_walks_realign_after_edits_and_cover_full_text():
    texts = [generate_text(seed, 500) for seed in range(100)]
    embedding = EditEmbedding()
    fingerprints = embedding.embed(texts)
    edited_fingerprints = embedding.embed(
        [apply_random_edits("x" + text, 2, seed) for seed, text in enumerate(texts)]
    )
    half_masked_fingerprints = embedding.embed(
        [text[: len(text) // 2] + "#" * (len(text) // 2) for text in texts]
    )
    assert (fingerprints == edited_fingerprints).mean() > 0.85
    assert (
        np.mean(
            [
                share_a_band(embedding, *pair)
                for pair in zip(fingerprints, edited_fingerprints)
            ]
        )
        >= 0.95
    )
    assert 0.4 < (fingerprints == half_masked_fingerprints).mean() < 0.6
    assert (fingerprints == np.roll(fingerprints, 1, axis=0)).mean() < 0.15


def test_clusters_match_brute_force_verification_per_bucket(spark):
    # Small bands and a strict threshold fill the buckets with candidates that fail verification.
    embedding = EditEmbedding(walks=2, bands=1, band_size=2)
    rows = [
        make_document(n, apply_random_edits(generate_text(n % 3, 6), n % 5, n))
        for n in range(45)
    ]
    fingerprints = embedding.embed([row["text"] for row in rows])
    band_keys = SnippetBands().keys([row["text"] for row in rows])
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (
            share_a_band(embedding, fingerprints[a], fingerprints[b])
            or any(band_keys[a] == band_keys[b])
        )
        and levenshtein(rows[a]["text"], rows[b]["text"]) <= 2
    ]
    expected = [
        {
            "doc_id": row["doc_id"],
            "fingerprint": bytes(fingerprint),
            "class_id": component_id,
        }
        for row, fingerprint, component_id in zip(
            rows, fingerprints, corpus.connected_component_ids(rows, edges)
        )
    ]
    assert 3 < len({row["class_id"] for row in expected}) < 30
    assert_same_rows(
        cluster_by_edit_distance(corpus.make_df(spark, rows), embedding, max_edits=2),
        expected,
    )


def test_long_texts_match_up_to_20_percent_edit_distance(spark):
    # Synthetic suffix edits cover exactly 20% of the longer text, and one character beyond that.
    texts = [generate_text(seed, 1_000)[:4_000] for seed in range(5)]
    variants = [
        texts[0] + "#" * 101,
        texts[1] + "#" * 1_000,
        texts[2][:3_200] + "#" * 800,
        texts[3] + "#" * 1_001,
        texts[4][:3_199] + "#" * 801,
    ]
    docs_df = corpus.make_df(
        spark, [make_document(*row) for row in enumerate(texts + variants)]
    )
    # Small bands make every variant a candidate, so the result depends only on verification.
    clusters_df = cluster_by_edit_distance(docs_df, EditEmbedding(band_size=2))
    assert values(clusters_df, "doc_id", "class_id")[5:] == [
        (5, 0),
        (6, 1),
        (7, 2),
        (8, 8),
        (9, 9),
    ]


@pytest.mark.parametrize("words", [30, 300, 2_000])
def test_detects_near_duplicates_with_word_edits(spark, words):
    texts = [generate_text(seed, words) for seed in range(60)]
    variants = [
        perturb_words(text, (0.03, 0.08, 0.15)[n % 3], n)
        for n, text in enumerate(texts)
    ]
    docs_df = corpus.make_df(
        spark, [make_document(*row) for row in enumerate(texts + variants)]
    )
    cluster_ids = dict(values(cluster_by_edit_distance(docs_df), "doc_id", "class_id"))
    pairs = enumerate(zip(texts, variants))
    true_matches = {
        n for n, pair in pairs if within_edits(*pair, max(map(len, pair)) // 5)
    }
    detected_matches = {n for n in range(60) if cluster_ids[60 + n] == n}
    assert len(true_matches) > 50 and detected_matches <= true_matches
    assert len(detected_matches) >= 0.9 * len(true_matches)
    assert len(set(cluster_ids.values())) == 120 - len(detected_matches)


def test_snippet_bands_are_batch_independent_and_cover_full_text():
    texts = [generate_text(1), "", "😀", generate_text(2, 3_000)]
    snippets = SnippetBands()
    batch_keys = snippets.keys(texts)
    assert all(
        (snippets.keys([text])[0] == row).all() for text, row in zip(texts, batch_keys)
    )
    [edited_suffix_keys] = snippets.keys(
        [texts[-1][:-1_000] + generate_text(3, 500)[:1_000].upper()]
    )
    assert 0.5 < (edited_suffix_keys == batch_keys[-1]).mean() < 1


def test_edge_case_documents(spark, no_broadcasts):
    rows = [
        *corpus.make_edge_case_documents(),
        make_document(12, apply_random_edits(generate_text(10, 30_000), 5, 0)),
    ]
    cluster_by_id = {2: 1, 12: 9}
    cluster_by_text = {None: 1, generate_text(6): 6}
    expected = [
        {
            "doc_id": doc_id,
            "class_id": cluster_by_text.get(
                row["text"], cluster_by_id.get(doc_id, doc_id)
            ),
        }
        for row in rows
        for doc_id in [row["doc_id"]]
    ]
    clusters_df = cluster_by_edit_distance(
        corpus.add_conflicting_columns(corpus.make_df(spark, rows)), max_edits=20
    )
    assert_same_rows(clusters_df.drop("fingerprint"), expected)


def test_empty_input(spark):
    assert cluster_by_edit_distance(corpus.make_df(spark, [])).isEmpty()

import hashlib
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from crowdtone.llm import bpe, queries
from crowdtone.llm.token_counts import count_tokens, single_token_words
from crowdtone.llm.vocabulary import Vocabulary
from tests.llm import corpus
from tests.support import assert_same_rows, setting

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
REFERENCE_TOKENIZERS = {
    name: Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")
    for name in TOKENIZER_FILES
}
EDGE_CASE_FRAGMENTS = [*" \t\n\r.,'aZs1é\u0301\u00a0\x85\x1cΣ", "<|endoftext|>", "'ll"]


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return REFERENCE_TOKENIZERS[name].encode(text or "", add_special_tokens=False).ids


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("folder", ["corpus_dir", "empty_dir"])
def test_queries_match_reference_tokenizer(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    digests = []
    counts = []
    for row in corpus.stored(data_dir):
        ids = reference_token_ids(queries.TOKENIZER, row["text"])
        decoded = REFERENCE_TOKENIZERS[queries.TOKENIZER].decode(
            ids, skip_special_tokens=False
        )
        common_fields = {"doc_id": row["doc_id"], "n_tokens": len(ids)}
        serialized_ids = " ".join(map(str, ids))
        n_bytes = len((row["text"] or "").encode())
        digests.append(
            common_fields
            | {"ids_sha256": sha256(serialized_ids), "decoded_sha256": sha256(decoded)}
        )
        counts.append(
            common_fields | {"n_bytes": n_bytes, "over_limit": len(ids) > 2048}
        )
    assert_same_rows(queries.token_digests(spark, data_dir), digests)
    assert_same_rows(queries.token_counts(spark, data_dir), counts)


@pytest.mark.parametrize(
    "name, common_bytes", [(TOKENIZER_FILES[0], 20_000), (TOKENIZER_FILES[1], 0)]
)
def test_handles_rare_words_and_documents_spanning_arrow_batches(
    spark, no_broadcasts, name, common_bytes
):
    rows = corpus.make_edge_case_documents()
    vocabulary = Vocabulary(name)
    counts_df = count_tokens(
        corpus.add_conflicting_columns(corpus.make_df(spark, rows)), vocabulary
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 97):
        actual = bpe.decode(bpe.encode(counts_df, vocabulary, common_bytes), vocabulary)
        actual = corpus.check_and_drop_conflicting_columns(actual)
    expected = [
        row
        | {
            "token_ids": ids,
            "n_tokens": len(ids),
            "text": REFERENCE_TOKENIZERS[name].decode(ids, False),
        }
        for row in rows
        for ids in [reference_token_ids(name, row["text"])]
    ]
    assert_same_rows(actual, expected)


def test_decoding_skips_null_and_unknown_ids(spark):
    rows = [(1, None), (2, []), (3, [320, None, 10**6, 321])]
    encoded = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    decoded = (
        bpe.decode(encoded, Vocabulary(TOKENIZER_FILES[0])).orderBy("doc_id").collect()
    )
    assert [row.text for row in decoded] == ["", "", "a</w> b</w>"]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_word_splitting_preserves_token_boundaries(name):
    vocabulary = Vocabulary(name)

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        )
    )
    def assert_same_token_ids(texts):
        sliced = pa.array(["skipped", *texts], pa.string())[1:]
        for text, words in zip(
            texts, vocabulary.words(sliced).to_pylist(), strict=True
        ):
            assert [
                n for w in words for n in reference_token_ids(name, w)
            ] == reference_token_ids(name, text)

    assert_same_token_ids()


def test_splits_words_as_finely_as_tokenizer_allows():
    [words] = (
        Vocabulary(TOKENIZER_FILES[0])
        .words(pa.array(["été où,\n\nstop. 1.5"]))
        .to_pylist()
    )
    assert words == ["été", "où,", "stop", ".", "1.5"]


def test_single_token_words_excludes_entries_unreachable_by_merges():
    vocab = {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4, "abc": 5}
    tokenizer = Tokenizer(models.BPE(vocab, [("b", "c"), ("a", "b"), ("ab", "c")]))
    assert single_token_words(tokenizer) == vocab.keys() - {"abc"}


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    tokenizer = Tokenizer(models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Digits()
    tokenizer.save(str(tmp_path / "spanning.json"))
    with pytest.raises(ValueError, match="word by word"):
        Vocabulary("spanning.json", str(tmp_path))

"""Token counting without materializing token ids.

Many pre-tokens are vocabulary entries, but that doesn't guarantee they encode to one token: the BPE
merges may never produce that entry. Each entry is therefore tokenized once up front. Pre-tokens
known to be a single token count as 1 via a set lookup, and only the rest go through the merges.
"""

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from crowdtone.llm.execution import use_small_batches
from crowdtone.llm.lists import offsets
from crowdtone.llm.vocabulary import Vocabulary

_WORD_CACHE_SIZE = 2**18


def single_token_words(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that BPE encodes as exactly one token."""
    suffix = tokenizer.model.end_of_word_suffix or ""
    entries = tokenizer.get_vocab(with_added_tokens=False)
    candidates = (
        entry.removesuffix(suffix) for entry in entries if entry.endswith(suffix)
    )
    return frozenset(
        text for text in candidates if len(tokenizer.model.tokenize(text)) == 1
    )


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens`` to every row, without a shuffle.

    No special tokens are added, but one that appears in the text counts as that token. A null or
    empty text has 0 tokens.

    Texts are never truncated, and empty input gives empty output. Duplicate rows are preserved.
    Other columns pass through, but an existing ``n_tokens`` column is overwritten.
    """
    use_small_batches(documents.sparkSession)
    single_tokens = single_token_words(vocabulary.tokenizer())

    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_word_tokens = _word_counter(vocabulary.tokenizer(), single_tokens)
        for word_lists in map(vocabulary.words, batches):
            words = word_lists.flatten().dictionary_encode()
            counts = np.fromiter(
                map(count_word_tokens, words.dictionary.to_pylist()), np.int64
            )
            prefix_sums = np.concatenate(
                [[0], counts[words.indices.to_numpy()].cumsum()]
            )
            yield pa.array(np.diff(prefix_sums[offsets(word_lists)]))

    return documents.withColumn("n_tokens", token_count("text"))


def _word_counter(
    tokenizer: Tokenizer, single_tokens: frozenset[str]
) -> Callable[[str], int]:
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    tokenize = tokenizer.model.tokenize
    patterns = [
        re.escape(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    has_added_token = re.compile("|".join(patterns) or "(?!)").search

    @lru_cache(_WORD_CACHE_SIZE)
    def count_word_tokens(word: str) -> int:
        normalized = normalize(word)
        if has_added_token(word) or has_added_token(normalized):
            return len(tokenizer.encode(word, add_special_tokens=False))
        return sum(
            1 if p in single_tokens else len(tokenize(p)) for p, _ in split(normalized)
        )

    return count_word_tokens

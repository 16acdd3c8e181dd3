"""Join-based BPE encoding and decoding.

A corpus has far fewer distinct words than word occurrences, so each distinct word is tokenized once
and its token ids are joined back to its occurrences. The most frequent words, up to a fixed byte
limit, use a broadcast join, which covers most occurrences and all hot keys. The remaining words use
a shuffle join.

The broadcast joins (words to ids and ids to pieces) operate directly on Arrow list arrays in each
task. Exploding to one row per token and re-aggregating would be several times more expensive.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    floor,
    lit,
    log2,
    octet_length,
    posexplode_outer,
    size,
    sort_array,
    struct,
)
from tokenizers.decoders import Decoder

from crowdtone.llm.execution import (
    BroadcastTable,
    release_memory,
    stage,
    use_system_allocator,
    use_small_batches,
)
from crowdtone.llm.lists import offsets, replace_list_values
from crowdtone.llm.rows import document_key, pack_rows, unpack_rows
from crowdtone.llm.vocabulary import Vocabulary
from crowdtone.storage.workspace import scratch_folder

COMMON_WORD_BYTES = 32 * 2**20
# Words in the last few percent of occurrences are too infrequent to be worth broadcasting.
_COMMON_WORD_COVERAGE = 0.97
_WORDS_PER_CALL = 500


def build_word_table(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` with its ``count`` and token ``ids``."""

    @arrow_udf("array<int>")
    def tokenize_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = vocabulary.tokenizer()
        for batch in batches:
            ids, word_indices = [], []
            for start in range(0, len(batch), _WORDS_PER_CALL):
                words = batch.slice(start, _WORDS_PER_CALL).to_pylist()
                encoded = tokenizer.encode(
                    words, is_pretokenized=True, add_special_tokens=False
                )
                ids += encoded.ids
                word_indices += [start + word_id for word_id in encoded.word_ids]
            list_offsets = np.searchsorted(word_indices, np.arange(len(batch) + 1))
            yield pa.ListArray.from_arrays(list_offsets, pa.array(ids, pa.int32()))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use_system_allocator()
        for batch in batches:
            counts = vocabulary.words(batch["text"]).flatten().value_counts()
            yield pa.record_batch(counts.flatten(), ["word", "count"])

    partial_counts = documents.select("text").mapInArrow(
        count_words, "word string, count long"
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    return word_counts.withColumn("ids", tokenize_words("word"))


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    max_broadcast_bytes: int = COMMON_WORD_BYTES,
) -> DataFrame:
    """Replace ``text`` with ``token_ids`` that exactly match the tokenizer's output.

    No special tokens are added, but special token strings in the text are encoded as those tokens.
    Null or empty text produces no ids. Duplicate rows are preserved. ``max_broadcast_bytes`` limits
    the broadcast size and does not affect the result.

    Text is never truncated, and empty input produces an empty result. Other columns pass through
    unless named ``token_ids``.
    """
    spark = documents.sparkSession
    use_small_batches(spark)
    with scratch_folder(spark) as scratch:
        word_table = stage(build_word_table(documents, vocabulary), scratch)
        is_common = _is_common(word_table, max_broadcast_bytes)
        common_words, common_ids = _broadcast_word_tables(word_table.filter(is_common))
        release_memory()
        rows = pack_rows(
            documents,
            key=document_key(),
            words=_lookup_common_words(vocabulary, common_words),
        )
        # An inner explode would make Spark run the lookup twice, once to filter out empty lists.
        rare_words = rows.select(
            "key", posexplode_outer("words.rare").alias("position", "word")
        )
        by_document = rare_words.join(word_table.filter(~is_common), "word").groupBy(
            "key"
        )
        ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
        rare_ids = stage(by_document.agg(ordered_ids.alias("rare_ids")))
    rows = rows.select(
        col("row").dropFields("text").alias("row"), "key", "words.numbers"
    )
    token_ids = _concat_token_ids(col("numbers"), col("rare_ids"), common_ids)
    # Force a sort-merge join: a broadcast join would run both UDFs in one task, doubling the number
    # of Python workers per executor.
    return unpack_rows(
        rows.join(rare_ids.hint("merge"), "key", "left"), token_ids=token_ids
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``text`` column without a shuffle.

    Special tokens are included, and null or unknown ids are skipped. A null or empty list decodes
    to an empty string. The size of the piece lookup table depends only on the vocabulary.
    """
    use_small_batches(encoded.sparkSession)
    piece_table, decoder = _pieces(vocabulary)
    lookup = BroadcastTable(encoded.sparkSession, piece_table)
    release_memory()

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        pieces = replace_list_values(
            lookup["piece"].take(pc.index_in(ids.flatten(), lookup["id"])), ids
        )
        if decoder is None:
            return pc.binary_join(pieces, " ")
        return pa.array((decoder.decode(row.as_py()) for row in pieces), pa.string())

    return encoded.withColumn("text", decode_ids("token_ids"))


def _is_common(word_table: DataFrame, byte_budget: int) -> Column:
    """Build a predicate for the most frequent words within ``byte_budget``, using a histogram."""
    bucket = floor(8 * log2("count"))
    row_bytes = octet_length("word") + 4 * size("ids") + 8
    histogram = (
        word_table.groupBy(bucket).agg(F.sum(row_bytes), F.sum("count")).collect()
    )
    occurrence_budget = _COMMON_WORD_COVERAGE * sum(count for _, _, count in histogram)
    for bucket_id, bucket_bytes, count in sorted(histogram, reverse=True):
        byte_budget = byte_budget - bucket_bytes
        occurrence_budget = occurrence_budget - count
        if byte_budget < 0 or occurrence_budget < 0:
            return bucket > bucket_id
    return lit(True)


def _broadcast_word_tables(words: DataFrame) -> list[BroadcastTable]:
    """Broadcast words and token ids as two row-aligned tables, since no task needs both.

    Rows are sorted by descending frequency so that most lookup indices are small and compress well.
    """
    ordered = words.toArrow().sort_by([("count", "descending")])
    return [
        BroadcastTable(words.sparkSession, ordered.select([name]))
        for name in ("word", "ids")
    ]


def _pieces(vocabulary: Vocabulary) -> tuple[pa.Table, Decoder | None]:
    """Return the tokenizer's ``id``-to-``piece`` lookup table and its decoder."""
    tokenizer = vocabulary.tokenizer()
    piece_to_id = tokenizer.get_vocab()
    columns = {
        "id": pa.array(piece_to_id.values(), pa.int32()),
        "piece": list(piece_to_id),
    }
    return pa.table(columns), tokenizer.decoder


def _lookup_common_words(
    vocabulary: Vocabulary, common_words: BroadcastTable
) -> Column:
    """Look up each word of ``text`` in the broadcast table.

    Returns a struct of ``numbers`` (each word's row index, or -1 if unmatched) and ``rare`` (the
    unmatched words in order).
    """

    @arrow_udf("numbers array<int>, rare array<string>")
    def lookup_words(texts: pa.Array) -> pa.Array:
        lists = vocabulary.words(texts)
        words = lists.flatten().dictionary_encode()
        # Use the batch's distinct words as the build side, as they are smaller than the table.
        matches = pc.index_in(common_words["word"], words.dictionary)
        row_map = np.full(len(words.dictionary), -1, np.int32)
        row_map[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        row_indices = row_map[words.indices.to_numpy()]
        misses = np.flatnonzero(row_indices < 0)
        rare = pa.ListArray.from_arrays(
            misses.searchsorted(offsets(lists)), lists.values.take(misses)
        )
        return pc.make_struct(
            replace_list_values(pa.array(row_indices), lists),
            rare,
            field_names=["numbers", "rare"],
        )

    return lookup_words("text")


def _concat_token_ids(
    row_indices: Column, rare_ids: Column, lookup: BroadcastTable
) -> Column:
    """Concatenate each text's token ids, filling each -1 index from the next ``rare_ids`` entry."""

    @arrow_udf("array<int>")
    def concat_ids(batch: pa.Array, misses: pa.Array) -> pa.Array:
        common = lookup["ids"]
        rare = misses.flatten()
        indices = batch.flatten().to_numpy().copy()
        indices[indices < 0] = len(common) + np.arange(len(rare))
        id_lists = pa.concat_arrays([common, rare.cast(common.type)]).take(indices)
        return pa.ListArray.from_arrays(
            id_lists.offsets.take(offsets(batch)), id_lists.values
        )

    return concat_ids(row_indices, rare_ids)

"""A toxicity classifier trained on labelled documents, using only text features.

The model is a factorization machine over hashed terms, so it captures feature interactions: an
insult that co-occurs with a group mention can score higher than the two would separately.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    flatten,
    length,
    lit,
    lower,
    regexp_extract_all,
    substring,
    transform,
    when,
    xxhash64,
)

from crowdtone.llm.execution import (
    release_memory,
    use_system_allocator,
    use_small_batches,
)
from crowdtone.llm.factorization import FactorizationMachine
from crowdtone.llm.rows import text_or_empty

MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.5
_STEM_LETTERS = 5


def hashed_terms(text: Column) -> Column:
    """Return the distinct hashes of a text's words and their prefixes, which act as stems."""
    words = array_distinct(regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]++"), 0))

    def hash_word(word: Column) -> Column:
        stem_hash = F.hash(lit("stem"), substring(word, 1, _STEM_LETTERS))
        return array(F.hash(word), when(length(word) > _STEM_LETTERS, stem_hash))

    return array_compact(array_distinct(flatten(transform(words, hash_word))))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit a model on a hash-based sample of at most ``max_rows`` untruncated, labelled documents.

    The limit also bounds the model size. ``labels`` has ``doc_id`` and ``toxic`` columns. Null ids
    and labels are ignored, an id is toxic if any of its labels is 1, and duplicates count once.
    Unless both classes are present the score is constant, and with no examples nothing is rejected.
    """

    def sample(df: DataFrame) -> DataFrame:
        return df.orderBy(xxhash64(lit(seed), *df.columns)).limit(max_rows)

    labels_by_id = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    sampled_labels = sample(
        labels_by_id.agg(F.max(col("toxic") == 1).cast("int").alias("toxic"))
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = labelled.select(text_or_empty().alias("text"), "toxic").distinct()
    examples = deduplicated.select(hashed_terms(col("text")).alias("terms"), "toxic")
    terms, targets = (
        column.combine_chunks() for column in sample(examples).toArrow().columns
    )
    release_memory()
    model = FactorizationMachine.fit(terms, targets.to_numpy(), seed=seed)
    release_memory()
    return model


def score_toxicity(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1 to every row, without a shuffle.

    Identical texts get identical scores. Null and empty texts score as if they had no known terms.

    Texts are never truncated, and empty input gives empty output. Other columns pass through, but
    an existing ``score`` column is overwritten.
    """
    return documents.withColumn("score", _score(documents, model))


def drop_toxic(
    documents: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Return, unchanged, the rows whose ``score_toxicity`` score is below ``threshold``."""
    return documents.filter(_score(documents, model) < threshold)


def _score(documents: DataFrame, model: FactorizationMachine) -> Column:
    use_small_batches(documents.sparkSession)

    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        use_system_allocator()
        return (pa.array(model.predict(terms)) for terms in batches)

    return toxicity(hashed_terms(text_or_empty()))

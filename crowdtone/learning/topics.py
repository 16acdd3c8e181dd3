"""Topic modelling for short texts, using a multinomial mixture fitted by classification EM.

Comments are too short to mix topics as LDA assumes, so each is assigned exactly one. Starting from
a random assignment, each iteration fits naive Bayes to the current topics and reassigns every
comment to its most likely topic (Nigam et al., 2000). The model is a table of word-topic counts.

Comments are hash-partitioned once into blocks of bounded size, and words are dictionary-encoded per
block. Iterations do not shuffle the comments: each block receives the model rows for its own
vocabulary and returns updated counts.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from crowdtone.functions.text import keywords
from crowdtone.learning import ConvergenceError
from crowdtone.operators.partitioning import persisted
from crowdtone.operators.ranking import top_per_group
from crowdtone.schemas import INT, struct
from crowdtone.storage.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
)

# Pseudocount added to each word in a topic of average size. Without smoothing, a rare word would
# lock its comment into its initial topic.
_SMOOTHING = 4
_MIN_BLOCK_WORDS = 100_000
_MAX_BLOCK_WORDS = 3_000_000


def comment_topics(
    comments: DataFrame,
    num_topics: int = 12,
    tolerance: float = 1e-4,
    max_iterations: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Return ``id``, ``video_id``, ``words`` and the fitted ``topic`` for comments with keywords.

    Converges when the log-likelihood improves by less than ``tolerance`` nats per word. A topic
    with more than half of the comments, for example due to many duplicates, is split.
    """
    with scratch_folder(comments.sparkSession) as scratch:
        tokenized = comments.select("id", "video_id", keywords("text").alias("words"))
        tokenized = materialize(tokenized, scratch).filter(F.size("words") > 0)
        # Hash the words so duplicates start and stay in one topic rather than seed all equally.
        random_topic = pmod(xxhash64(lit(seed), "words"), lit(num_topics)).cast("int")
        initial = tokenized.withColumn("topic", random_topic)
        if initial.isEmpty():
            return materialize(initial)
        assignments = _fit_topics(
            initial, num_topics, tolerance, max_iterations, scratch
        )
        balanced_topic = _split_majority_topic(assignments, num_topics)
        return materialize(
            tokenized.join(assignments, "id").withColumn("topic", balanced_topic)
        )


def describe_topics(assignments: DataFrame, words: int = 5) -> DataFrame:
    """Return each topic's ``comments`` count and most frequent words, joined as ``topic_words``."""
    occurrences = assignments.select("topic", explode("words").alias("word"))
    counts = occurrences.groupBy("topic", "word").count()
    top_words = top_per_group(counts, ["topic"], [desc("count"), "word"], words)
    ranked_words = sort_array(collect_list(F.struct("rank", "word")))["word"]
    labels = top_words.groupBy("topic").agg(
        array_join(ranked_words, " ").alias("topic_words")
    )
    return (
        assignments.groupBy("topic")
        .agg(count("*").alias("comments"))
        .join(labels, "topic")
    )


def _fit_topics(
    initial: DataFrame,
    num_topics: int,
    tolerance: float,
    max_iterations: int,
    scratch: str,
) -> DataFrame:
    """Run classification EM and return each comment's final ``topic``.

    Assignments use word likelihoods only, since a topic-size prior would let one topic dominate.
    """
    topic_cols = [f"topic{topic}" for topic in range(num_topics)]
    count_exprs = [
        expr(f"count_if(topic = {i}) AS {name}") for i, name in enumerate(topic_cols)
    ]
    metrics = [F.sum(name) for name in ("fit", *topic_cols)]
    num_blocks = _block_count(initial)

    def repartition(df: DataFrame) -> DataFrame:
        return df.repartitionById(num_blocks, "block")

    def update_counts(comments: pa.Table, model: pa.Table) -> pa.Table:
        codes, lengths, topics, loglik = _assign_most_likely_topics(
            comments, model.select(topic_cols)
        )
        indices = np.repeat(topics * len(model), lengths) + codes
        counts = np.bincount(indices, minlength=num_topics * len(model)).reshape(
            num_topics, -1
        )
        word_columns = {name: model[name] for name in ("block", "word", "code")}
        loglik_per_row = np.full(len(model), loglik / len(model))
        return pa.table(
            word_columns | {"fit": loglik_per_row} | dict(zip(topic_cols, counts))
        )

    def assign_topics(comments: pa.Table, model: pa.Table) -> pa.Table:
        _, _, topics, _ = _assign_most_likely_topics(comments, model.select(topic_cols))
        return pa.table({"id": comments["id"], "topic": topics.astype(np.int32)})

    initial = initial.withColumn(
        "block", pmod(xxhash64("id"), lit(num_blocks)).cast("int")
    )
    occurrences = initial.select("block", "topic", explode("words").alias("word"))
    code = row_number().over(Window.partitionBy("block").orderBy("word")) - 1
    new_counts = occurrences.groupBy("block", "word").agg(*count_exprs)
    new_counts = new_counts.withColumns({"code": code, "fit": lit(-math.inf)})
    counts, (previous_loglik, *sizes) = materialize_with_metrics(
        new_counts, scratch, *metrics
    )
    tokenized = initial.select("block", "id", "words")
    vocabulary = counts.drop("fit", *topic_cols)
    schema = struct(tokenized.drop("words").schema, codes=ArrayType(INT))
    encoded = _apply_per_block(
        repartition(tokenized), repartition(vocabulary), _encode, schema
    )
    with persisted(repartition(encoded).sortWithinPartitions("block")) as encoded:
        for _ in range(1, max_iterations):
            smoothing = _SMOOTHING * num_topics / sum(sizes)
            log_probs = [
                f"ln(sum({name}) OVER (PARTITION BY word) / {size or 1} + {smoothing}D) AS {name}"
                for name, size in zip(topic_cols, sizes)
            ]
            model = repartition(counts.selectExpr("block", "word", "code", *log_probs))
            new_counts = _apply_per_block(
                encoded.drop("id"), model, update_counts, counts.schema
            )
            counts, (loglik, *sizes) = materialize_with_metrics(
                new_counts, scratch, *metrics
            )
            if loglik - previous_loglik < tolerance * sum(sizes):
                schema = initial.select("id", "topic").schema
                return materialize(
                    _apply_per_block(encoded, model, assign_topics, schema), scratch
                )
            previous_loglik = loglik
    raise ConvergenceError(
        f"the topics were still changing after {max_iterations} iterations"
    )


def _block_count(comments: DataFrame) -> int:
    """Choose a block count so that blocks fit in task memory and spread evenly across cores."""
    [[num_words]] = comments.select(F.sum(F.size("words"))).collect()
    parallelism = comments.sparkSession.sparkContext.defaultParallelism
    balanced_count = math.ceil(num_words / _MAX_BLOCK_WORDS / parallelism) * parallelism
    return min(balanced_count, math.ceil(num_words / _MIN_BLOCK_WORDS))


def _apply_per_block(
    comments: DataFrame,
    vocabulary: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each block's comments and vocabulary, with the latter sorted by code."""
    cogrouped = comments.groupBy("block").cogroup(vocabulary.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda rows, words: func(rows, words.sort_by("code")), schema
    )


def _encode(comments: pa.Table, vocabulary: pa.Table) -> pa.Table:
    """Dictionary-encode words as ``codes``, returning one row per comment id."""
    ids = comments["id"].combine_chunks().dictionary_encode(null_encoding="encode")
    row_idx = np.repeat(
        ids.indices.to_numpy(), pc.list_value_length(comments["words"]).to_numpy()
    )
    codes = pc.index_in(
        pc.list_flatten(comments["words"]), vocabulary["word"]
    ).to_numpy()
    offsets = np.r_[0, np.bincount(row_idx).cumsum()]
    code_lists = pa.ListArray.from_arrays(
        offsets, codes[row_idx.argsort(kind="stable")]
    )
    block = comments["block"][: len(code_lists)]
    return pa.table({"block": block, "id": ids.dictionary, "codes": code_lists})


def _assign_most_likely_topics(
    comments: pa.Table, log_probs: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Return a block's flattened codes, comment lengths, best topics and total log-likelihood."""
    codes = pc.list_flatten(comments["codes"]).to_numpy().astype(np.intp)
    lengths = pc.list_value_length(comments["codes"]).to_numpy()
    row_idx = np.repeat(np.arange(len(lengths)), lengths)
    best_topics = np.zeros(len(lengths), np.intp)
    best_logliks = np.full(len(lengths), -np.inf)
    for topic, column in enumerate(log_probs.columns):
        logliks = np.bincount(row_idx, column.to_numpy().take(codes))
        best_topics[logliks > best_logliks] = topic
        best_logliks = np.maximum(best_logliks, logliks)
    return codes, lengths, best_topics, best_logliks.sum()


def _split_majority_topic(df: DataFrame, num_topics: int) -> Column:
    """Return a topic column that spreads any majority topic across itself and the two smallest."""
    sizes = dict.fromkeys(range(num_topics), 0) | dict(
        df.groupBy("topic").count().collect()
    )
    *smaller, largest = sorted(sizes, key=sizes.get)
    if 2 * sizes[largest] <= sum(sizes.values()):
        return col("topic")
    target_topics = [largest, *smaller[:2]]
    new_topic = lit(target_topics)[pmod(F.hash("id"), lit(len(target_topics)))]
    return when(col("topic") == largest, new_topic).otherwise(col("topic"))

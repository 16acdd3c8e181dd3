"""Word frequency and keyword reports. Words are the tokens left after removing stop words."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    inline,
    lit,
    ln,
    posexplode_outer,
    sort_array,
    spark_partition_id,
)

from crowdtone.functions import text
from crowdtone.operators.comments import explode_keywords, scored
from crowdtone.operators.joins import SkewAwareLookup
from crowdtone.operators.ranking import top_per_group
from crowdtone.reports import PER_VIDEO
from crowdtone.storage.workspace import materialize, scratch_folder

_SKETCH_MERGE_PARTITIONS = 64


def top_tokens(
    comments: DataFrame, by: Sequence[str] = PER_VIDEO, k: int = 20
) -> DataFrame:
    """Return the ``k`` most frequent words per group, with occurrence and comment counts."""
    # Sorting makes duplicate tokens adjacent, so comments can be counted without a distinct.
    words = (
        comments.select(*by, sort_array(text.tokens("text")).alias("tokens"))
        .select("*", posexplode_outer("tokens").alias("place", "word"))
        .filter(text.is_keyword("word"))
    )
    is_first_occurrence = ~col("word").eqNullSafe(get("tokens", col("place") - 1))
    counts = words.groupBy(*by, "word").agg(
        count("*").alias("occurrences"), count_if(is_first_occurrence).alias("comments")
    )
    return top_per_group(counts, by, [desc("occurrences"), "word"], k)


def label_keywords(comments: DataFrame, k: int = 25, smoothing: int = 10) -> DataFrame:
    """Return the ``k`` most distinctive words for each sentiment label.

    A word's weight is ``inside / (outside + smoothing)``, where ``inside`` and ``outside`` count
    the comments containing it with this label and with other labels. Smoothing keeps rare words
    from ranking highly.
    """
    total_across_labels = F.sum("inside").over(Window.partitionBy("word"))
    weights = (
        explode_keywords(scored(comments), "sentiment_label", distinct=True)
        .groupBy("sentiment_label", "word")
        .agg(count("*").alias("inside"))
        .withColumn("outside", total_across_labels - col("inside"))
        .withColumn("weight", col("inside") / (col("outside") + smoothing))
    )
    return top_per_group(weights, ["sentiment_label"], [desc("weight"), "word"], k)


def video_keywords(comments: DataFrame, k: int = 10) -> DataFrame:
    """Return each video's top ``k`` words by TF-IDF, treating its comments as one document."""
    grouped_words = explode_keywords(comments, "video_id").groupBy("video_id", "word")
    with scratch_folder(comments.sparkSession) as scratch:
        term_freqs = materialize(
            grouped_words.agg(count("*").alias("occurrences")), scratch
        )
        video_count = term_freqs.select("video_id").distinct().count()
        doc_freqs = term_freqs.groupBy("word").agg(count("*").alias("videos"))
        informative_words = materialize(
            doc_freqs.filter(col("videos") < video_count), scratch
        )
        weights = (
            SkewAwareLookup(informative_words)
            .join(term_freqs, informative_words, ["word"], split_by=["video_id"])
            .withColumn("weight", col("occurrences") * ln(video_count / col("videos")))
        )
        order = [F.round("weight", 6).desc(), "word"]
        return materialize(top_per_group(weights, ["video_id"], order, k))


def frequent_tokens(comments: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy-hitter words using frequent-item sketches sized independently of the vocabulary.

    Every word with at least ``share`` of all occurrences is reported, and none with less than half
    that share. The sketches are sized so that the count error is at most a quarter of that share.
    """
    max_tracked = math.ceil(16 / share)
    max_reported = math.ceil(2 / share)
    partial_sketches = (
        explode_keywords(comments)
        .groupBy(spark_partition_id() % _SKETCH_MERGE_PARTITIONS)
        .agg(
            expr(f"approx_top_k_accumulate(word, {max_tracked})").alias("sketch"),
            count("*").alias("words"),
        )
    )
    # Group by a constant because a global aggregate fails on a task with no sketch to combine.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("words").alias("total_words"),
    )
    top_words = inline(expr(f"approx_top_k_estimate(sketch, {max_reported})"))
    estimates = merged_sketch.select(
        top_words.alias("word", "occurrences"), "total_words"
    )
    return estimates.filter(col("occurrences") >= 0.75 * share * col("total_words"))

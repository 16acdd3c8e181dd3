"""Audience-specific sentiment lexicons.

Both functions expect one row per comment with ``id`` and ``text`` columns.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, avg, coalesce, col, count, isnull, lit

from crowdtone.functions.text import keywords
from crowdtone.learning.ridge import fit_ridge
from crowdtone.operators.comments import explode_keywords, scored
from crowdtone.operators.joins import SkewAwareLookup
from crowdtone.operators.memberships import PASSES_PER_WRITE, group_sums
from crowdtone.storage.workspace import materialize, scratch_folder


def expand_lexicon(
    comments: DataFrame, lexicon: DataFrame, iterations: int = 5
) -> DataFrame:
    """Compute a polarity ``estimate`` in [-1, 1] for each word missing from the lexicon.

    Uses label propagation: lexicon words have a fixed polarity and unknown words start at 0. Each
    iteration scores a comment as the mean polarity of its distinct words, then updates each unknown
    word to the mean score of the comments containing it.
    """
    if iterations < 1:
        raise ValueError("iterations must be positive")
    window = Window.partitionBy("id")
    comment_words = explode_keywords(comments, "id", distinct=True)
    polarities = lexicon.select("word", "polarity")
    unknown = (
        SkewAwareLookup(polarities)
        .join(comment_words, polarities, ["word"], split_by=["id"], how="left")
        .select(
            col("id").alias("group"),
            "word",
            "polarity",
            (coalesce(F.sum("polarity").over(window), lit(0)) / 1000).alias(
                "known_total"
            ),
            count("*").over(window).alias("words"),
        )
        .filter(isnull("polarity"))
        .drop("polarity")
    )

    def estimate_polarity(memberships: DataFrame) -> DataFrame:
        comment_score = (col("known_total") + col("total")) / col("words")
        by_word = memberships.groupBy("word")
        return by_word.agg(
            count("*").alias("comments"), avg(comment_score).alias("value")
        )

    with scratch_folder(comments.sparkSession) as scratch:
        unknown = materialize(unknown, scratch)
        estimates = materialize(
            estimate_polarity(unknown.withColumn("total", lit(0.0))), scratch
        )
        with group_sums(unknown, estimates, ["word"]) as sum_by_comment:
            for iteration in range(1, iterations):
                estimates = estimate_polarity(sum_by_comment(estimates))
                if iteration % PASSES_PER_WRITE == 0:
                    estimates = materialize(estimates, scratch)
            return materialize(estimates.withColumnRenamed("value", "estimate"))


def learn_lexicon(
    comments: DataFrame, min_comments: int = 5, penalty: float = 10.0
) -> DataFrame:
    """Fit a ``weight`` for each word that appears in at least ``min_comments`` scored comments.

    Uses ridge regression to model a comment's score as the sum of its distinct words' weights. The
    loss is the sum of squared errors plus ``penalty`` times the sum of squared weights.
    """
    words = array_distinct(keywords("text")).alias("words")
    label = col("sentiment_score").alias("answer")
    with scratch_folder(comments.sparkSession) as scratch:
        examples = materialize(scored(comments).select("id", words, label), scratch)
        return materialize(fit_ridge(examples, penalty, scratch, min_comments))

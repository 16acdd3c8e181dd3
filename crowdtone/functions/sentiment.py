"""Column expressions for the five sentiment labels."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnan, lit, when

# Exclusive thresholds on the absolute score for the positive/negative labels and their "very" forms.
MILD_THRESHOLD = 0.2
STRONG_THRESHOLD = 0.6


def sentiment_label(score: Column) -> Column:
    """Map a double score to its sentiment label; null and NaN map to null.

    Apply before casting to float: rounding pushes all four boundary values into the next label.
    """
    return (
        when(isnan(score), None)
        .when(score > STRONG_THRESHOLD, "very positive")
        .when(score > MILD_THRESHOLD, "positive")
        .when(score < -STRONG_THRESHOLD, "very negative")
        .when(score < -MILD_THRESHOLD, "negative")
        .when(score.isNotNull(), "neutral")
    )


def is_positive(label: str = "sentiment_label") -> Column:
    """Check for positive sentiment by label, so float rounding of stored scores has no effect."""
    return col(label).isin("positive", "very positive")


def is_negative(label: str = "sentiment_label") -> Column:
    """Check for negative sentiment by label, so float rounding of stored scores has no effect."""
    return col(label).isin("negative", "very negative")


def has_opposite_polarity(left: str, right: str) -> Column:
    """Check whether one label column is positive and the other negative; never returns null."""
    opposite = (is_positive(left) & is_negative(right)) | (
        is_negative(left) & is_positive(right)
    )
    return coalesce(opposite, lit(False))

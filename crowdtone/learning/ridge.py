"""Ridge regression on binary bag-of-words features.

Solved by the preconditioned conjugate gradient method, with vectors stored as DataFrame columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, lit

from crowdtone.learning import ConvergenceError
from crowdtone.operators.joins import full_outer_join_all
from crowdtone.operators.memberships import group_sums
from crowdtone.storage.workspace import materialize, materialize_with_metrics


def fit_ridge(
    examples: DataFrame,
    penalty: float,
    scratch: str,
    min_comments: int = 1,
    tolerance: float = 1e-5,
    max_iterations: int = 1_000,
) -> DataFrame:
    """Fit a ``weight`` for each ``word`` whose ``comments`` count is at least ``min_comments``.

    ``examples`` must be materialized, with a unique ``id``, distinct ``words`` and a label in
    ``answer``. Each prediction is the sum of an example's word weights, and the loss is the sum of
    squared errors plus ``penalty`` times the sum of squared weights. Converges when the relative
    decrease in loss is at most ``tolerance``.
    """
    # ``value`` is the search direction p, and ``pushed`` is Ap, where A is the normal matrix.
    residual = col("residual")
    direction = col("value")
    matvec = col("pushed")
    diagonal = col("comments") + penalty
    occurrences = examples.selectExpr("id AS group", "explode(words) AS word", "answer")
    words = occurrences.groupBy("word").agg(
        count("*").alias("comments"), F.sum("answer").alias("residual")
    )
    init = {"weight": lit(0.0), "value": residual / diagonal}
    state = materialize(
        words.filter(col("comments") >= min_comments).withColumns(init), scratch
    )
    if state.isEmpty():
        return state.select("word", "comments", "weight")
    [[loss]] = examples.select(F.sum(col("answer") ** 2)).collect()
    with group_sums(occurrences.drop("answer"), state, ["word"]) as sum_by_example:
        for _ in range(max_iterations):
            product = F.sum("total") + penalty * first(direction)
            products = (
                sum_by_example(state).groupBy("word").agg(product.alias("pushed"))
            )
            state, (rho, curvature, cross_term, quadratic_term) = (
                materialize_with_metrics(
                    full_outer_join_all([state.drop("pushed"), products], ["word"]),
                    scratch,
                    F.sum(residual * residual / diagonal),
                    F.sum(direction * matvec),
                    F.sum(residual * matvec / diagonal),
                    F.sum(matvec * matvec / diagonal),
                )
            )
            step = rho / curvature if curvature else 0.0
            state = state.withColumns(
                {
                    "weight": col("weight") + step * direction,
                    "residual": residual - step * matvec,
                }
            )
            loss -= step * rho
            if step * rho <= tolerance * abs(loss):
                return state.select("word", "comments", "weight")
            beta = (rho - 2 * step * cross_term + step**2 * quadratic_term) / rho
            state = state.withColumn("value", residual / diagonal + beta * direction)
    raise ConvergenceError(
        f"the loss was still falling after {max_iterations} iterations"
    )

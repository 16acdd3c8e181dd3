"""Incremental inference: run expensive models only on comments that have no result yet.

Results are stored with the schemas of the landed ``text_analyses`` and ``emotion_predictions``
tables, so every report can be built on them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    monotonically_increasing_id,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from crowdtone.functions.text import is_scorable
from crowdtone.operators.answers import has_score
from crowdtone.operators.joins import SkewAwareLookup
from crowdtone.operators.partitioning import spread
from crowdtone.schemas import ANALYSIS, INPUT_TABLES, PREDICTIONS, STRING, struct
from crowdtone.scoring.models import TEXTS_PER_TASK, ModelLoader, score_with_model
from crowdtone.storage.tables import AppendTable
from crowdtone.storage.workspace import materialize, scratch_folder


def request_analyses(
    comments: DataFrame, load_service: ModelLoader, table: AppendTable
) -> None:
    """Append sentiment and entities, or an error, for each non-blank comment without a score."""
    table.ensure(INPUT_TABLES["text_analyses"])
    _request(comments, load_service, ANALYSIS, table, "analysis_id", has_score())


def request_emotions(
    comments: DataFrame, load_model: ModelLoader, table: AppendTable
) -> None:
    """Append emotion predictions, or an error, for each non-blank comment without predictions."""
    table.ensure(struct(INPUT_TABLES["emotion_predictions"], error=STRING))
    _request(
        comments,
        load_model,
        PREDICTIONS,
        table,
        "prediction_id",
        size("predictions") > 0,
    )


def _request(
    comments: DataFrame,
    load_model: ModelLoader,
    result_schema: StructType,
    table: AppendTable,
    result_id_col: str,
    has_result: Column,
) -> None:
    """Score each distinct pending text once and append the results; reruns retry only failures."""
    existing_results = table.read()
    next_result_id = (existing_results.agg(F.max(result_id_col)).first()[0] or 0) + 1
    scorable_comments = comments.filter(is_scorable("text")).select("id", "text")
    with scratch_folder(table.spark) as scratch_dir:
        scored_ids = existing_results.filter(has_result).select("id").distinct()
        pending = materialize(
            scorable_comments.join(scored_ids, "id", "left_anti"), scratch_dir
        )
        num_tasks = pending.count() / TEXTS_PER_TASK
        texts = spread(
            pending.select("text").distinct(), xxhash64("text"), tasks=num_tasks
        )
        # Materialize now, so losing an executor during the join does not repeat the model calls.
        results = materialize(
            score_with_model(texts, load_model, result_schema), scratch_dir
        )
        metadata_cols = {
            result_id_col: monotonically_increasing_id() + next_result_id,
            "analyzed_at": current_timestamp(),
        }
        comment_results = SkewAwareLookup(results).join(
            pending, results, ["text"], split_by=["id"]
        )
        table.append(comment_results.withColumns(metadata_cols).to(table.schema()))

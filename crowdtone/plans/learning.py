"""Models, lexicons, clusters and topics trained on the landed comments."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crowdtone.learning import clusters, lexicons, text_models, topics
from crowdtone.operators.joins import broadcast_if_small
from crowdtone.sources.dataset import Dataset
from crowdtone.storage.tables import Snapshot
from crowdtone.storage.workspace import materialize, unique_folder_path, scratch_folder


def train_sentiment_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a local model on the language service's scores, save it, and score each comment."""
    return _train_and_apply(
        Dataset(spark, data_dir).with_sentiment(),
        "sentiment_score",
        text_models.train_sentiment_model,
        text_models.predict_sentiment,
        text_models.sentiment_error,
        Snapshot(spark, folder or unique_folder_path(spark, "sentiment-model")),
    ).withColumnRenamed("sentiment_score", "service_score")


def train_emotion_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a small classifier on the emotion model's labels, save it, and label each comment."""
    return _train_and_apply(
        Dataset(spark, data_dir).with_emotions(),
        "most_relevant_emotion",
        text_models.train_emotion_model,
        text_models.predict_emotion,
        text_models.emotion_error,
        Snapshot(spark, folder or unique_folder_path(spark, "emotion-model")),
    ).withColumnRenamed("most_relevant_emotion", "model_emotion")


def learn_lexicon(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit word weights to the language service's scores, then save and return them."""
    output = Snapshot(spark, folder or unique_folder_path(spark, "learned-lexicon"))
    output.replace_with(
        "words", lexicons.learn_lexicon(Dataset(spark, data_dir).with_sentiment())
    )
    return output.read("words")


def expand_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the polarity of slang and other words missing from the lexicon."""
    data = Dataset(spark, data_dir)
    return lexicons.expand_lexicon(data.comments(), data.table("lexicon"))


def emotion_clusters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Assign each comment to one of eight emotion clusters, and write their sizes and means."""
    assignments, summary = clusters.emotion_clusters(
        Dataset(spark, data_dir).with_emotions()
    )
    Snapshot(spark, folder or unique_folder_path(spark, "clusters")).replace_with(
        "clusters", summary
    )
    return assignments


def comment_topics(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Assign each comment to one of twelve topics, and write their sizes and keywords."""
    assignments = topics.comment_topics(Dataset(spark, data_dir).comments())
    output = Snapshot(spark, folder or unique_folder_path(spark, "topics"))
    output.replace_with("topics", topics.describe_topics(assignments))
    with_topic_words = assignments.join(
        broadcast_if_small(output.read("topics")), "topic"
    )
    return with_topic_words.select("id", "video_id", "topic", "topic_words")


def _train_and_apply(
    comments: DataFrame,
    label_col: str,
    train: Callable[[DataFrame, str], DataFrame],
    predict: Callable[[DataFrame, DataFrame], DataFrame],
    evaluate: Callable[[DataFrame], text_models.HeldOutError],
    model_store: Snapshot,
) -> DataFrame:
    """Train with every fifth delivery held out, predict on all rows, and save the model."""
    held_out = (col("delivery_id") % 5 == 0).alias("held_out")
    with scratch_folder(comments.sparkSession) as scratch_dir:
        examples = materialize(
            comments.select("id", held_out, label_col, "text"), scratch_dir
        )
        model = train(examples, scratch_dir)
        predictions = materialize(predict(model, examples).drop("text"))
        text_models.save_model(model, evaluate(predictions), model_store)
    return predictions

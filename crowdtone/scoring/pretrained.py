"""Emotion model backed by a pretrained text classifier. Requires the ``pretrained`` extra."""

from crowdtone.scoring.lexicon import EMOTION_TOKENS
from crowdtone.scoring.models import Model, ModelLoader


def pretrained_emotions(
    name_or_path: str, max_tokens: int = EMOTION_TOKENS, **options: object
) -> ModelLoader:
    """Return a loader for a ``transformers`` classifier trained on the 28 GoEmotions labels.

    The pipeline is loaded on the executors with ``options`` such as ``device``. Each text is
    truncated to ``max_tokens`` tokens, as counted by the model's tokenizer.
    """

    def load_model() -> Model:
        try:
            from transformers import pipeline
        except ImportError as error:
            raise ImportError(
                "install crowdtone[pretrained] on every executor"
            ) from error
        classifier = pipeline(
            "text-classification", model=name_or_path, top_k=None, **options
        )

        def predict(texts: list[str]) -> list[dict]:
            outputs = classifier(
                texts, batch_size=len(texts), truncation=True, max_length=max_tokens
            )
            return [{"predictions": label_scores} for label_scores in outputs]

        return predict

    return load_model

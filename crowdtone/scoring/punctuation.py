"""A minimal example model for ``score_with_model`` that uses only punctuation."""

from crowdtone.scoring.models import Model

MAX_CHARACTERS = 2_000


def load_punctuation_model() -> Model:
    """Return a model that scores ``!`` as positive and ``?`` as negative, and rejects long texts."""
    return lambda texts: [_score_text(text) for text in texts]


def _score_text(text: str) -> dict[str, float]:
    if len(text) > MAX_CHARACTERS:
        raise ValueError("text too long")
    exclamations = text.count("!")
    questions = text.count("?")
    total_marks = exclamations + questions
    score = (exclamations - questions) / total_marks if total_marks else 0.0
    return {"sentiment_score": score, "sentiment_magnitude": float(total_marks)}

"""Adapter that wraps a hosted language service as a sentiment and entity model.

The caller supplies the client, so this works with any provider. The client takes one text and
returns a dict or JSON string with the fields of ``schemas.ANALYSIS``.
"""

import json
import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from crowdtone.scoring.models import Model, ModelLoader, error_message

Client = Callable[[str], Mapping | str]


def language_service(
    client_factory: Callable[[], Client],
    parallel_calls: int = 8,
    transient_errors: tuple[type[Exception], ...] = (ConnectionError, TimeoutError),
    pauses: tuple[float, ...] = (1, 4, 16),
) -> ModelLoader:
    """Return a loader for a model that calls the service once per text, with one client per task.

    Each task makes up to ``parallel_calls`` concurrent requests. Calls that raise one of the
    ``transient_errors`` are retried after each backoff delay in ``pauses`` (seconds). Any other
    failure, or exhausting the retries, is recorded as that text's error, which avoids paying for
    the rest of the batch again.
    """

    def load_model() -> Model:
        client = client_factory()

        def call_with_retries(text: str) -> Mapping:
            for delay in (*pauses, None):
                try:
                    response = client(text)
                    return (
                        json.loads(response) if isinstance(response, str) else response
                    )
                except Exception as error:
                    if delay is None or not isinstance(error, transient_errors):
                        return {"error": error_message(error)}
                time.sleep(delay)

        def predict_batch(texts: list[str]) -> list[Mapping]:
            with ThreadPoolExecutor(parallel_calls) as pool:
                return list(pool.map(call_with_retries, texts))

        return predict_batch

    return load_model

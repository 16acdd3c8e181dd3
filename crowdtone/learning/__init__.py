"""Models and lexicons trained on audience comments.

Per-word parameters are stored as tables, so the vocabulary can grow to any size without truncation.
"""


class ConvergenceError(RuntimeError):
    """Raised when training does not converge within the maximum number of iterations."""

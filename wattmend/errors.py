"""Exceptions that abort a job."""

from collections.abc import Iterable


class InvalidInput(ValueError):
    """Raised when input data cannot be processed. ``issues`` lists every validation failure."""

    def __init__(self, issues: Iterable[str]) -> None:
        self.issues = list(issues)
        super().__init__("; ".join(self.issues))


class InsufficientHistoryError(InvalidInput):
    """Raised when no site has enough readings to train a model."""

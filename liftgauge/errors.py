"""Exceptions raised when a job rejects its input or times out."""

from collections.abc import Sequence


class InputError(ValueError):
    """The input is invalid. The message explains what to fix."""


class MissingColumnsError(InputError):
    """A table is missing required columns. ``missing`` lists all of them."""

    def __init__(self, missing: Sequence[str]):
        super().__init__(f"required columns are absent: {', '.join(missing)}")
        self.missing = list(missing)


class TimeLimitError(TimeoutError):
    """A step was cancelled because it exceeded the caller's timeout."""

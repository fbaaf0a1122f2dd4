"""Publish a set of results, each labelled with the business question it answers."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from liftgauge.runtime import describe_error, run_concurrently
from liftgauge.sources.outputs import OutputFolder
from liftgauge.sources.tables import create_small_df

log = logging.getLogger(__name__)

_CONTENTS_SCHEMA = (
    "position int, name string, question string, status string, error_message string"
)


@dataclass(frozen=True)
class Question:
    """An output table name, its business question, and a callable that computes the result."""

    name: str
    text: str
    answer: Callable[[], DataFrame]


@dataclass(frozen=True)
class Report:
    """The headline metrics of a completed run and the error message for each failed result."""

    headline: DataFrame
    failures: dict[str, str]

    @property
    def exit_code(self) -> int:
        """0 if every result was published, else 1."""
        return 1 if self.failures else 0


def publish(
    output: OutputFolder,
    questions: Sequence[Question],
    check: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> dict[str, str]:
    """Write each result as a table and return any error messages, keyed by table name.

    ``check`` validates each result before it is written and raises to reject it. A failure does not
    stop the other results, but removes any version of that table from an earlier run. The
    ``contents`` table is written last and lists every question with its status.
    """

    def try_publish(question: Question) -> str | None:
        try:
            output.write_table(question.name, check(question.answer()))
        except Exception as error:
            message = describe_error(error)
            log.error("%s was not published: %s", question.name, message)
            output.withdraw(question.name)
            return message
        return None

    errors = run_concurrently(
        output.spark, [partial(try_publish, q) for q in questions]
    )
    outcomes = list(zip(questions, errors, strict=True))
    contents = [
        (position, question.name, question.text, "error" if error else "ok", error)
        for position, (question, error) in enumerate(outcomes, start=1)
    ]
    output.write_table(
        "contents", create_small_df(output.spark, contents, _CONTENTS_SCHEMA)
    )
    return {question.name: error for question, error in outcomes if error}

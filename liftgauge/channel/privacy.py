"""The rates-only rule: published results may show how the channel did, not how large it is."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftgauge.errors import InputError
from liftgauge.plans.answers import QuestionSet, leaked_columns, publish_answers
from liftgauge.plans.saved_sql import SavedQuery, SqlDesk
from liftgauge.sources.outputs import OutputFolder

# Column names that give away a raw audience count.
RAW_COUNT_COLUMNS = ("views", "impressions", "subscribers_gained", "subscribers")


def require_rates_only(result: DataFrame) -> DataFrame:
    """Return the result, or raise if it exposes a raw count. No job runs."""
    leaked = leaked_columns(result, RAW_COUNT_COLUMNS)
    if leaked:
        raise InputError(f"the result exposes raw counts: {', '.join(leaked)}")
    return result


def publish_rates_only(
    desk: SqlDesk, queries: Sequence[SavedQuery], output: OutputFolder
) -> DataFrame:
    """Write the result of each saved query that exposes no raw count, and return the decisions."""
    return publish_answers([QuestionSet(desk, queries, RAW_COUNT_COLUMNS)], output)

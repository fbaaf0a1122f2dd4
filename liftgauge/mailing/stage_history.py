"""Sunset stage history for each subscriber, as SCD Type 2 validity intervals.

A stage changes only on the day of an open, or a fixed number of days after one. Intervals are
therefore derived directly from open dates, without generating a row per subscriber per day.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    stack,
    struct,
    to_date,
    transform,
    when,
    zeroifnull,
)

from liftgauge.functions.binding import let
from liftgauge.functions.dates import start_of_day
from liftgauge.mailing.activity import (
    DEFAULT_POLICY,
    KEEP,
    SUPPRESS,
    WIN_BACK,
    SunsetPolicy,
    opens_since,
)

STAGES = (KEEP, WIN_BACK, SUPPRESS)


def stage_history(
    subscribers: DataFrame, engagement: DataFrame, policy: SunsetPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per subscriber and contiguous date interval in the same ``stage``.

    Intervals cover signup through the analysis date without gaps, and ``valid_from`` and
    ``valid_to`` are inclusive. Each day's stage is based on the latest open on or before that day,
    even if it predates signup. Subscribers who sign up after the analysis date are excluded.
    """
    is_before_cutoff = col("open_datetime") < start_of_day(policy.as_of + timedelta(1))
    # Sets are partially aggregated before the shuffle, and the date range bounds their size even
    # for a hot key.
    open_days = sort_array(collect_set(to_date("open_datetime"))).alias("open_days")
    opens = (
        opens_since(engagement, None)
        .filter(is_before_cutoff)
        .groupBy("subscriber_id")
        .agg(open_days)
    )
    eligible_subscribers = subscribers.filter(col("signup_date") <= policy.as_of)
    transitions = _changes(coalesce("open_days", array()), policy)
    intervals = let(
        transitions,
        lambda arr: _build_stage_intervals(arr, col("signup_date"), policy.as_of),
    )
    return eligible_subscribers.join(opens, "subscriber_id", "left").select(
        "subscriber_id", inline(intervals)
    )


def stages_on(history: DataFrame, as_of: date) -> DataFrame:
    """Return each subscriber's stage interval in effect on ``as_of``."""
    return history.filter(lit(as_of).between(col("valid_from"), col("valid_to")))


def daily_stage_counts(history: DataFrame) -> DataFrame:
    """Count the subscribers in each stage, and those won back, for every ``day`` in the history.

    Deltas are aggregated at interval boundaries first, so the running-total window processes at
    most one row per day.
    """
    is_won_back = (col("stage") == KEEP) & (col("previous_stage") == WIN_BACK)
    start = ("valid_from", lit(1), is_won_back)
    end = (date_add("valid_to", 1), lit(-1), lit(False))
    boundaries = history.select(
        "stage", stack(lit(2), *start, *end).alias("edge", "step", "back")
    )
    deltas = boundaries.groupBy("edge").agg(
        *(
            F.sum(when(col("stage") == stage, col("step"))).alias(stage)
            for stage in STAGES
        ),
        count_if("back").alias("won_back"),
    )
    date_window = Window.orderBy("edge")
    totals = {stage: zeroifnull(F.sum(stage).over(date_window)) for stage in STAGES}
    return (
        deltas.withColumns(
            totals | {"until": date_sub(lead("edge").over(date_window), 1)}
        )
        .withColumn("day", explode(sequence("edge", "until")))
        .withColumn("won_back", when(col("day") == col("edge"), col("won_back")))
        .select("day", *STAGES, zeroifnull("won_back").alias("won_back"))
    )


def _changes(open_days: Column, policy: SunsetPolicy) -> Column:
    """Build the ordered ``(day, stage)`` transitions, starting with a null-dated ``suppress``."""

    def make_transition(day: Column, stage: str) -> Column:
        return struct(day.alias("day"), lit(stage).alias("stage"))

    def transitions_for_open(day: Column, index: Column) -> Column:
        def inactivity_transition(days: int, stage: str) -> Column:
            opened_again = datediff(get(open_days, index + 1), day) <= days + 1
            return when(opened_again, None).otherwise(
                make_transition(date_add(day, days + 1), stage)
            )

        already_in_keep = (
            datediff(day, get(open_days, index - 1)) <= policy.win_back_days + 1
        )
        transitions = [
            when(already_in_keep, None).otherwise(make_transition(day, KEEP))
        ]
        if policy.win_back_days < policy.suppress_days:
            transitions.append(inactivity_transition(policy.win_back_days, WIN_BACK))
        return array(
            *transitions, inactivity_transition(policy.suppress_days, SUPPRESS)
        )

    all_transitions = array_compact(flatten(transform(open_days, transitions_for_open)))
    return array_prepend(
        all_transitions, make_transition(lit(None).cast("date"), SUPPRESS)
    )


def _build_stage_intervals(
    transitions: Column, signup_date: Column, as_of: date
) -> Column:
    def to_interval(transition: Column, index: Column) -> Column:
        end_date = date_sub(get(transitions, index + 1)["day"], 1)
        prev_stage = when(
            transition["day"] > signup_date, get(transitions, index - 1)["stage"]
        )
        return struct(
            greatest(transition["day"], signup_date).alias("valid_from"),
            least(end_date, lit(as_of)).alias("valid_to"),
            transition["stage"].alias("stage"),
            prev_stage.alias("previous_stage"),
        )

    return F.filter(
        transform(transitions, to_interval), lambda x: x["valid_from"] <= x["valid_to"]
    )

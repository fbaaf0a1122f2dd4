"""Open propensity model trained on historical engagement.

An email's open probability is its recipient's open rate times a tenure factor. The recipient's
rate uses their acquisition source's rate as a prior and moves toward their observed rate as their
history grows. The final score averages this with the baseline, the subscriber's historical open
rate without tenure adjustment, in case the tenure curve does not generalize to later sends.

Every parameter is a smoothed ratio of sums, so training aggregates engagement once and is
independent of row order.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    rint,
)

from liftgauge.functions.rates import safe_divide
from liftgauge.mailing.tenure import with_tenure
from liftgauge.operators.joins import broadcast_if_small
from liftgauge.runtime import checkpoint

# Prior weights, as email pseudo-counts, for smoothing each estimate toward its parent level.
TENURE_PRIOR_EMAILS = 100
SOURCE_PRIOR_EMAILS = 200
PERSON_PRIOR_EMAILS = 3
BASELINE_PRIOR_EMAILS = 2

# Factors are quantized to multiples of 1 / _FACTOR_STEPS so that floating-point sums are exact.
_FACTOR_STEPS = 1024
_SCORE_PLACES = 6


@dataclass(frozen=True)
class OpenModel:
    """Fitted model: overall open rate, tenure factors, source rates and subscriber histories."""

    open_rate: float
    tenure_factors: dict[int, float]
    sources: DataFrame
    histories: DataFrame

    @classmethod
    def train(cls, emails: DataFrame) -> "OpenModel":
        """Fit the model on the output of ``tenure.with_tenure``."""
        counts = [F.sum("emails").alias("emails"), F.sum("opens").alias("opens")]
        totals = checkpoint(
            emails.groupBy("subscriber_id", "source", _tenure_band().alias("band")).agg(
                count("*").alias("emails"), count_if(col("opened") == 1).alias("opens")
            )
        )
        bands = totals.groupBy("band").agg(*counts).collect()
        open_rate = sum(band.opens for band in bands) / max(
            sum(band.emails for band in bands), 1
        )
        factors = {
            band.band: _tenure_factor(band.opens, band.emails, open_rate)
            for band in bands
        }

        exposure = F.sum(
            col("emails") * _lookup_tenure_factor(factors, col("band"))
        ).alias("exposure")
        source_rate = _smooth_open_rate(
            F.sum("opens"), exposure, open_rate, SOURCE_PRIOR_EMAILS
        )
        return cls(
            open_rate,
            factors,
            sources=checkpoint(
                totals.groupBy("source").agg(source_rate.alias("source_rate"))
            ),
            histories=totals.groupBy("subscriber_id").agg(*counts, exposure),
        )

    def score(
        self, engagement: DataFrame, subscribers: DataFrame, sends: DataFrame
    ) -> DataFrame:
        """Return the emails for ``sends`` with ``open_probability`` and ``baseline`` scores.

        Scoring uses only the recipient and send date, never the email's own flags or timestamps.
        """
        opens = col("opens")
        subscriber_rate = _smooth_open_rate(
            opens, col("exposure"), col("source_rate"), PERSON_PRIOR_EMAILS
        )
        baseline = _smooth_open_rate(
            opens, col("emails"), self.open_rate, BASELINE_PRIOR_EMAILS
        )
        source_rates = broadcast_if_small(self.sources, self.sources.count())
        features = checkpoint(
            subscribers.join(source_rates, "source", "left")
            .join(self.histories, "subscriber_id", "left")
            .fillna(
                {
                    "emails": 0,
                    "opens": 0,
                    "exposure": 0.0,
                    "source_rate": self.open_rate,
                }
            )
            .withColumns({"own_rate": subscriber_rate, "baseline": baseline})
            .select("subscriber_id", "signup_date", "own_rate", "baseline")
        )
        adjusted_rate = col("own_rate") * _lookup_tenure_factor(
            self.tenure_factors, _tenure_band()
        )
        probability = (least(adjusted_rate, lit(1.0)) + col("baseline")) / 2
        return with_tenure(engagement, features, sends).withColumn(
            "open_probability", probability
        )


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC and mean squared error for the model and the baseline.

    Scores are rounded to six decimal places, limiting each ROC curve to about a million points.
    """
    opened = col("opened") == 1
    score = col("score")
    positives = col("hits")
    negatives = col("misses")
    scorers = create_map(lit("model"), "open_probability", lit("baseline"), "baseline")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("scorer").orderBy(score))
        - negatives / 2
    )
    squared_error = positives * F.pow(1 - score, 2) + negatives * F.pow(score, 2)
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        scored.select("opened", explode(scorers).alias("scorer", "score"))
        .groupBy(
            "scorer",
            (rint(score * 10**_SCORE_PLACES) / 10**_SCORE_PLACES).alias("score"),
        )
        .agg(count_if(opened).alias("hits"), count_if(~opened).alias("misses"))
        .withColumn("outranked", negatives_below)
        .groupBy("scorer")
        .agg(
            F.sum(positives + negatives).alias("emails"),
            safe_divide(F.sum(positives * col("outranked")), pair_count).alias("auc"),
            (F.sum(squared_error) / F.sum(positives + negatives)).alias(
                "mean_squared_error"
            ),
        )
    )


def _tenure_band() -> Column:
    """Bucket tenure into bands that double in width: 0 for the first month, and always below 30."""
    return floor(log2(1 + greatest("tenure_days", lit(0)) / 30)).cast("int")


def _tenure_factor(opens: int, emails: int, open_rate: float) -> float:
    if not open_rate:
        return 1.0
    factor = (
        _smooth_open_rate(opens, emails, open_rate, TENURE_PRIOR_EMAILS) / open_rate
    )
    return round(factor * _FACTOR_STEPS) / _FACTOR_STEPS


def _lookup_tenure_factor(factors: dict[int, float], band: Column) -> Column:
    """Look up the factor for ``band``, clamping to the highest band seen in training."""
    max_band = max(factors, default=0)
    factor_array = lit([factors.get(i, 1.0) for i in range(max_band + 1)])
    return get(factor_array, least(band, lit(max_band)))


def _smooth_open_rate(opens, emails, prior_rate, prior_emails: int):
    """Smooth the open rate by adding pseudo-counts at ``prior_rate``. Accepts numbers or columns."""
    return (opens + prior_rate * prior_emails) / (emails + prior_emails)

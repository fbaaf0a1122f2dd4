"""Per-group minimum covariance determinant (MCD) estimation using only DataFrame functions.

The estimate is the mean and covariance of the most concentrated 75% of a group, initialized from
medians and quartiles. Each concentration step (C-step) refits on the rows closest to the current
estimate, which cannot increase the determinant (Rousseeuw and Van Driessen, 1999). A final
reweighting step includes all inliers to improve statistical efficiency.

Each group is regularized with pseudo-observations based on the medians and quartiles of its parent
``family``. This prior dominates very small groups, while in large groups it only keeps the
covariance from being singular (Boudt et al., 2020).

Rows are pre-aggregated into distance bins before each shuffle, so groups can be arbitrarily large.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile,
    sequence,
    struct,
    transform,
    when,
)

from liftgauge.operators.joins import join_counted
from liftgauge.runtime import checkpoint

SUPPORT = 0.75
# Pseudo-observations per group: a fixed count plus a fraction of the group's row count.
PRIOR_ROWS = 20
PRIOR_SHARE = 0.01

# The initial estimate ignores correlation, so the first step uses only the closest half of rows.
_INITIAL_SUPPORT = 0.5
_REWEIGHTED_SUPPORT = 0.975
# Stop once no group's log determinant improves on its previous minimum by more than this. The prior
# bounds the determinant from below, which guarantees termination.
_CONVERGENCE_TOLERANCE = 0.05
_BINS_PER_LOG_UNIT = 16
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class Estimates:
    """One row per ``group`` with its ``centre``, row-major ``precision`` matrix and ``log_det``.

    ``lowest`` is the minimum ``log_det`` so far, and ``gain`` is the latest step's improvement on
    the previous minimum.
    """

    table: DataFrame
    groups: int
    dimensions: int

    def with_distance(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the group's ``lowest`` and the squared Mahalanobis ``distance`` of ``vector``."""
        deltas = [f"(vector[{i}] - centre[{i}])" for i in range(self.dimensions)]
        terms = (
            f"{1 if i == j else 2} * precision[{i * self.dimensions + j}] * {deltas[i]} * {deltas[j]}"
            for i, j in combinations_with_replacement(range(self.dimensions), 2)
        )
        # For join sizing, each estimate row counts as roughly one narrow row per dimension.
        effective_rows = self.groups * (self.dimensions + 2)
        joined = join_counted(
            df, self.table, effective_rows, ["group"], spread_by="spread", how=how
        )
        distance = F.abs(expr(" + ".join(terms))).alias("distance")
        return joined.select(*df.columns, "lowest", distance)


def minimum_covariance_determinant(
    df: DataFrame, prior_stddevs: Sequence[float], min_stddevs: Sequence[float]
) -> Estimates:
    """Fit an MCD estimate of ``vector`` for each ``group``.

    The ``spread`` column distinguishes otherwise identical rows. Each group must belong to one
    ``family``, whose own prior has the standard deviations in ``prior_stddevs``. ``min_stddevs``
    sets a per-dimension floor, below which variation is treated as insignificant.
    """
    n_dims = len(min_stddevs)
    priors = checkpoint(_build_priors(df, prior_stddevs))
    initial_df = checkpoint(
        _fit_estimates(priors.withColumn("weight", lit(1.0)), 1.0, min_stddevs)
    )

    def refit(estimates: Estimates, weight: Column, support: float) -> Estimates:
        # Truncating a normal distribution underestimates its covariance by this factor.
        consistency_factor = support / _chi_square(
            chi_square_quantile(support, n_dims), n_dims + 2
        )
        bins = (
            _aggregate_by_distance_bin(df, estimates)
            .unionByName(priors)
            .withColumn("weight", weight)
        )
        return replace(
            estimates,
            table=checkpoint(_fit_estimates(bins, consistency_factor, min_stddevs)),
        )

    estimates = Estimates(initial_df, initial_df.count(), n_dims)
    estimates = refit(estimates, _support_weight(_INITIAL_SUPPORT), _INITIAL_SUPPORT)
    # Reset the minimum because determinants are not comparable across support fractions.
    estimates = replace(
        estimates, table=estimates.table.withColumn("lowest", lit(math.inf))
    )
    while True:
        estimates = refit(estimates, _support_weight(SUPPORT), SUPPORT)
        if estimates.table.filter(col("gain") > _CONVERGENCE_TOLERANCE).isEmpty():
            break
    cutoff = lit(chi_square_quantile(_REWEIGHTED_SUPPORT, n_dims))
    inlier_weight = greatest(
        _support_weight(SUPPORT), (col("bin") <= _distance_bin(cutoff)).cast("double")
    )
    return refit(estimates, inlier_weight, _REWEIGHTED_SUPPORT)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile for ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 10.0 * dof + 200
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if _chi_square(middle, dof) < probability else (low, middle)
        )
    return high


def _chi_square(value: float, dof: int) -> float:
    powers = (dof / 2 + term for term in range(int(value) + 100))
    return math.fsum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def _distance_bin(distance: Column) -> Column:
    return floor(log1p(distance) * _BINS_PER_LOG_UNIT)


def _support_weight(support: float) -> Column:
    """Return the proportion of each bin within the closest ``support`` fraction of its group."""
    preceding_count = F.sum("count").over(
        Window.partitionBy("group").orderBy("bin")
    ) - col("count")
    remaining_count = (
        support * F.sum("count").over(Window.partitionBy("group")) - preceding_count
    )
    return greatest(lit(0.0), least(lit(1.0), remaining_count / col("count")))


def _moments(n_dims: int) -> dict[str, str]:
    """Map moment column names to SQL for each ``vector`` element and each pairwise product."""
    return {f"m{i}": f"vector[{i}]" for i in range(n_dims)} | {
        f"m{i}_{j}": f"vector[{i}] * vector[{j}]"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    }


def _build_priors(df: DataFrame, prior_stddevs: Sequence[float]) -> DataFrame:
    """Aggregate each group's pseudo-observations into a bin that sorts before all others.

    The output has the same columns as ``_aggregate_by_distance_bin``.
    """
    # Exact percentiles store every distinct value, so round to bound the cardinality.
    rounded = [F.round(col("vector")[i], 3) for i in range(len(prior_stddevs))]
    quartiles = array(*(percentile(value, [0.25, 0.5, 0.75]) for value in rounded))
    family_stats = df.groupBy("family").agg(
        quartiles.alias("quartiles"), count("*").alias("known")
    )
    prior_counts = df.groupBy("family", "group").agg(
        (PRIOR_ROWS + PRIOR_SHARE * count("*")).alias("count")
    )
    moments = _moments(len(prior_stddevs))
    for i, prior_stddev in enumerate(prior_stddevs):
        observed_variance = (
            f"pow((quartiles[{i}][2] - quartiles[{i}][0]) / {_NORMAL_IQR}, 2)"
        )
        variance = f"(known * {observed_variance} + {PRIOR_ROWS * prior_stddev**2}D) / (known + {PRIOR_ROWS})"
        moments[f"m{i}_{i}"] += f" + {variance}"
    sums = (expr(f"count * ({value}) AS {name}") for name, value in moments.items())
    return (
        prior_counts.join(family_stats, "family")
        .withColumn(
            "vector", transform("quartiles", lambda dim_quartiles: dim_quartiles[1])
        )
        .select(
            "group", lit(-1).alias("bin"), "count", lit(math.inf).alias("before"), *sums
        )
    )


def _aggregate_by_distance_bin(df: DataFrame, estimates: Estimates) -> DataFrame:
    """Count rows and sum their ``_moments`` by ``group`` and distance ``bin``."""
    moments = _moments(estimates.dimensions)
    sums = (expr(f"sum({value}) AS {name}") for name, value in moments.items())
    return (
        estimates.with_distance(df)
        .groupBy("group", _distance_bin(col("distance")).alias("bin"))
        .agg(count("*").alias("count"), F.min("lowest").alias("before"), *sums)
    )


def _fit_estimates(
    bins: DataFrame, consistency_factor: float, min_stddevs: Sequence[float]
) -> DataFrame:
    """Compute each group's mean and precision matrix from its bins, weighted by ``weight``."""
    n_dims = len(min_stddevs)
    means = (
        expr(f"sum(weight * {name}) / sum(weight * count) AS {name}")
        for name in _moments(n_dims)
    )
    group_moments = bins.groupBy("group").agg(F.min("before").alias("before"), *means)

    def covariance_sql(i: int, j: int) -> str:
        return f"(m{min(i, j)}_{max(i, j)} - m{i} * m{j}) * {consistency_factor}D"

    centre = array(*(f"m{i}" for i in range(n_dims)))
    return _invert_covariance(group_moments, centre, covariance_sql, min_stddevs)


def _invert_covariance(
    group_moments: DataFrame,
    centre: Column,
    covariance_sql: Callable[[int, int], str],
    min_stddevs: Sequence[float],
) -> DataFrame:
    """Invert each group's regularized covariance matrix using the sweep operator.

    Sweeping on every diagonal entry in turn yields the negated inverse.
    """
    n_dims = len(min_stddevs)
    entries = (
        f"{covariance_sql(i, j)} + {min_stddevs[i] ** 2 if i == j else 0.0}D"
        for i, j in product(range(n_dims), repeat=2)
    )

    def sweep(state: Column, k: Column) -> Column:
        matrix = state["matrix"]
        pivot = matrix[k * n_dims + k]

        def update_entry(value: Column, index: Column) -> Column:
            i, j = floor(index / n_dims), index % n_dims
            return (
                when((i == k) & (j == k), -1 / pivot)
                .when((i == k) | (j == k), value / pivot)
                .otherwise(
                    value - matrix[i * n_dims + k] * matrix[k * n_dims + j] / pivot
                )
            )

        log_det = state["log_det"] + log(pivot)
        return struct(
            transform(matrix, update_entry).alias("matrix"), log_det.alias("log_det")
        )

    initial_state = expr(f"struct(array({', '.join(entries)}), 0D)")
    initial_state = initial_state.cast("struct<matrix: array<double>, log_det: double>")
    swept = aggregate(sequence(lit(0), lit(n_dims - 1)), initial_state, sweep)
    return group_moments.withColumn("swept", swept).select(
        "group",
        centre.alias("centre"),
        transform("swept.matrix", lambda value: -value).alias("precision"),
        col("swept.log_det").alias("log_det"),
        least("before", "swept.log_det").alias("lowest"),
        (col("before") - col("swept.log_det")).alias("gain"),
    )

"""Mahalanobis distances from minimum covariance determinant (MCD) estimates, using DataFrames.

A group's estimate is the mean and covariance of its most tightly clustered rows. It is initialised
from medians and quartiles and refined by concentration steps (Rousseeuw and Van Driessen, 1999):
select the rows nearest to the current estimate, refit, and stop when the determinant no longer
decreases. Each step is a single aggregation over all rows of all groups. Moments are summed per
narrow distance bucket (`shell`), which avoids sorting or collecting a group's rows. Matrices are
stored as flat arrays in row-major order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    least,
    lit,
    log,
    log2,
    posexplode,
    rint,
    sequence,
    struct,
    transform,
    when,
)

from seqframe.llm.frames import SaveFn
from seqframe.operators.lookup import LookupTable

_BINS_PER_FLOOR = 8
_SHELLS_PER_DOUBLING = 16
_CONVERGENCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class RobustCovarianceConfig:
    """MCD estimator settings. `support` is the fraction of a group's rows used for its estimate.

    `floors` holds the minimum standard deviation per dimension. This keeps the covariance
    invertible when most rows have the same value; for example, most texts contain no symbols.
    """

    floors: Sequence[float]
    support: float = 0.75
    max_steps: int = 20

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.support < 1 and self.max_steps > 0 and min(self.floors) > 0
        ):
            raise ValueError(f"impossible settings: {self}")


def fit_robust_covariance(
    points: DataFrame, config: RobustCovarianceConfig, save: SaveFn
) -> DataFrame:
    """Fit an MCD estimate to the vectors `x` in each `group`.

    Returns `n_rows`, `center`, `precision` and the covariance's `log_det` per group.
    """
    estimates = save(_initialize_from_quartiles(points, config.floors))
    for step in range(config.max_steps):
        estimates = save(
            _run_concentration_step(
                LookupTable(estimates, "group").join(points), config
            )
        )
        if step and estimates.filter(col("fall") > _CONVERGENCE_TOLERANCE).count() == 0:
            break
    return estimates.drop("fall")


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of `x` from `center`."""
    deviations = [f"(x[{i}] - center[{i}])" for i in range(n_dims)]
    return F.expr(
        " + ".join(
            f"{1 if i == j else 2} * precision[{i * n_dims + j}] * {deviations[i]} * {deviations[j]}"
            for i in range(n_dims)
            for j in range(i + 1)
        )
    )


def chi_square_quantile(level: float, n_dims: int) -> float:
    """Return the squared distance that encloses a fraction `level` of a normal distribution."""
    low, high = 0.0, 100.0 + 10 * n_dims
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if _chi_square_cdf(middle, n_dims) < level else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, n_dims: int) -> float:
    half = value / 2
    powers = (n_dims / 2 + n for n in range(100 + int(value)))
    return sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )


def _initialize_from_quartiles(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Compute initial estimates from a fine-grained histogram of each dimension.

    Bin counts do not depend on partitioning or row order, so the result is the same on any cluster.
    """
    dims = range(len(floors))
    bin_width = lit([floor / _BINS_PER_FLOOR for floor in floors])[col("dim")]
    dim_window = Window.partitionBy("group", "dim")
    quartiles = (
        F.expr(
            f"min(bin) FILTER (WHERE dim = {i} AND 4 * n_up_to >= {k} * n_rows) AS q{k}_{i}"
        )
        for i in dims
        for k in (1, 2, 3)
    )
    summary = (
        points.select("group", posexplode("x").alias("dim", "value"))
        .groupBy(
            "group", "dim", (rint(col("value") / bin_width) * bin_width).alias("bin")
        )
        .count()
        .withColumn("n_up_to", F.sum("count").over(dim_window.orderBy("bin")))
        .withColumn("n_rows", F.sum("count").over(dim_window))
        .groupBy("group", "n_rows")
        .agg(*quartiles)
    )
    # The interquartile range of a normal distribution is 1.349 standard deviations.
    std_devs = [f"(q3_{i} - q1_{i}) / 1.349" for i in dims]
    covariance = [
        f"pow({std_devs[i]}, 2)" if i == j else "0D" for i in dims for j in dims
    ]
    return _build_estimates(
        summary, [f"q2_{i}" for i in dims], covariance, floors, lit(0.0)
    )


def _run_concentration_step(
    points: DataFrame, config: RobustCovarianceConfig
) -> DataFrame:
    """Refit on the nearest rows, giving the distance bucket at the cutoff a fractional weight."""
    n_dims = len(config.floors)
    support = config.support
    dims = range(n_dims)
    moments = {f"m{i}": f"x[{i}]" for i in dims}
    moments |= {f"m{i}_{j}": f"x[{i}] * x[{j}]" for i in dims for j in range(i + 1)}

    distance_bucket = F.floor(
        _SHELLS_PER_DOUBLING * log2(squared_mahalanobis_distance(n_dims) + 1e-6)
    )
    distance_window = Window.partitionBy("group").orderBy("shell")
    rows_needed = support * col("n_rows") - F.sum("n").over(distance_window) + col("n")
    means = (
        points.groupBy("group", "n_rows", "log_det", distance_bucket.alias("shell"))
        .agg(
            count("*").alias("n"),
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in moments.items()),
        )
        .withColumn("part", least(rows_needed / col("n"), lit(1.0)))
        .filter("part > 0")
        .groupBy("group", "n_rows", "log_det")
        .agg(
            *(
                F.expr(f"sum(part * {name}) / sum(part * n) AS {name}")
                for name in moments
            )
        )
    )
    # Using only the nearest rows underestimates a normal distribution's covariance by this factor.
    consistency_factor = support / _chi_square_cdf(
        chi_square_quantile(support, n_dims), n_dims + 2
    )
    covariance = [
        f"{consistency_factor}D * (m{max(i, j)}_{min(i, j)} - m{i} * m{j})"
        for i in dims
        for j in dims
    ]
    return _build_estimates(
        means, [f"m{i}" for i in dims], covariance, config.floors, col("log_det")
    )


def _build_estimates(
    group_stats: DataFrame,
    center: list[str],
    covariance: list[str],
    floors: Sequence[float],
    previous_log_det: Column,
) -> DataFrame:
    matrix = [F.expr(cell) for cell in covariance]
    for i, floor in enumerate(floors):
        matrix[i * (len(floors) + 1)] += floor**2
    return group_stats.withColumn("swept", _sweep(array(*matrix), len(floors))).select(
        "group",
        "n_rows",
        array(*map(F.expr, center)).alias("center"),
        transform("swept.cells", lambda cell: -cell).alias("precision"),
        "swept.log_det",
        (previous_log_det - col("swept.log_det")).alias("fall"),
    )


def _sweep(matrix: Column, n_dims: int) -> Column:
    """Return the negated inverse and `log_det` of a positive definite matrix via Gauss-Jordan."""

    def sweep_pivot(state: Column, k: Column) -> Column:
        cells = state["cells"]
        pivot = cells[k * (n_dims + 1)]

        def update_cell(cell: Column, index: Column) -> Column:
            i = F.floor(index / n_dims).cast("int")
            j = index % n_dims
            return (
                when((i == k) & (j == k), -1 / pivot)
                .when((i == k) | (j == k), cell / pivot)
                .otherwise(cell - cells[i * n_dims + k] * cells[k * n_dims + j] / pivot)
            )

        log_det = state["log_det"] + log(pivot)
        return struct(
            transform(cells, update_cell).alias("cells"), log_det.alias("log_det")
        )

    initial_state = struct(matrix.alias("cells"), lit(0.0).alias("log_det"))
    return aggregate(sequence(lit(0), lit(n_dims - 1)), initial_state, sweep_pivot)

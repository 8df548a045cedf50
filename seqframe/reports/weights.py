"""Parameter averaging diagnostics: worker drift from the mean and update norms between rounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    count_if,
    lit,
    size,
    sqrt,
    try_divide,
    zip_with,
)

from seqframe.cluster import checkpoint
from seqframe.operators.averaging import (
    TENSOR_KEY,
    average_slices,
    slice_tensors,
    get_valid_tensors,
)

_SLICE_KEY = [*TENSOR_KEY, "offset"]


def worker_drift(worker_weights: DataFrame) -> DataFrame:
    """Return each worker's RMS and maximum absolute deviation from the mean weights, per round."""
    slices = slice_tensors(
        get_valid_tensors(worker_weights).select(*TENSOR_KEY, "worker", "weights")
    )
    means = average_slices(slices).select(*_SLICE_KEY, col("weights").alias("mean"))
    return (
        slices.join(means, _SLICE_KEY)
        .withColumn("gaps", _abs_differences("weights", "mean"))
        .groupBy("run_id", "round_no", "worker")
        .agg(
            count_if(col("offset") == 0).alias("n_tensors"),
            F.sum(size("gaps")).alias("n_values"),
            sqrt(try_divide(_sum_of_squares("gaps"), F.sum(size("gaps")))).alias(
                "drift"
            ),
            F.max(array_max("gaps")).alias("max_gap"),
        )
    )


def update_norms(worker_weights: DataFrame) -> DataFrame:
    """Return the L2 norms of each averaged tensor and of its change from the previous round."""
    means = checkpoint(average_slices(slice_tensors(get_valid_tensors(worker_weights))))
    previous_means = means.selectExpr(
        "run_id",
        "try_add(round_no, 1) AS round_no",
        "name",
        "offset",
        "weights AS earlier",
    )
    return (
        means.join(previous_means, _SLICE_KEY, "left")
        .groupBy(*TENSOR_KEY)
        .agg(
            F.max("n_workers").alias("n_workers"),
            sqrt(_sum_of_squares("weights")).alias("weight_norm"),
            sqrt(_sum_of_squares(_abs_differences("weights", "earlier"))).alias(
                "update_norm"
            ),
        )
    )


def _abs_differences(left: str, right: str) -> Column:
    return zip_with(left, right, lambda a, b: F.abs(a - b))


def _sum_of_squares(values: Column | str) -> Column:
    return F.sum(aggregate(values, lit(0.0), lambda acc, x: acc + x * x))

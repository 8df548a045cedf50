"""Element-wise averaging of the weight tensors submitted by training workers.

Tensors are split into narrow slices whose elements become the columns of a regular aggregation.
This allows partial aggregation before the shuffle and distributes each tensor across many tasks,
with far fewer rows than exploding to one row per element.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    count_distinct,
    equal_null,
    explode,
    expr,
    flatten,
    posexplode,
    sort_array,
    struct,
)

from seqframe.functions.numbers import all_finite, n_elements
from seqframe.functions.windows import take
from seqframe.operators.lookup import LookupTable

TENSOR_KEY = ("run_id", "round_no", "name")
SLICE_WIDTH = 16


def is_valid_tensor() -> Column:
    """Check that `weights` is non-null, all finite and of the size implied by `shape`."""
    return all_finite("weights") & equal_null(
        array_size("weights"), n_elements("shape")
    )


def get_valid_tensors(updates: DataFrame) -> DataFrame:
    """Return the valid rows, deduplicated by tensor key and worker."""
    return updates.filter(is_valid_tensor()).dropDuplicates([*TENSOR_KEY, "worker"])


def filter_expected_workers(updates: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep rows from each run's workers 0 to n_workers - 1 and add the run's `n_workers`."""
    worker_counts = LookupTable(
        runs.filter("n_workers > 0").select("run_id", "n_workers"), "run_id"
    )
    return worker_counts.join(updates, "inner").filter(
        "worker >= 0 AND worker < n_workers"
    )


def slice_tensors(tensors: DataFrame) -> DataFrame:
    """Split `weights` into slices starting at `offset`. An empty tensor yields one empty slice."""
    offsets = expr(f"sequence(0L, greatest(size(weights) - 1, 0), {SLICE_WIDTH})")
    return tensors.withColumn("offset", explode(offsets)).withColumn(
        "weights", take("weights", col("offset"), SLICE_WIDTH)
    )


def aggregate_elementwise(function: str) -> Column:
    """Apply the SQL aggregate `function`, such as avg or sum, element-wise to `weights`."""
    elements = ", ".join(f"{function}(get(weights, {i}))" for i in range(SLICE_WIDTH))
    return expr(f"slice(array({elements}), 1, max(size(weights)))")


def average_slices(
    slices: DataFrame, group_by: Sequence[str] = TENSOR_KEY
) -> DataFrame:
    """Compute `n_workers` and the mean `weights` per group and `offset`."""
    grouped = slices.groupBy(*group_by, "offset")
    return grouped.agg(
        count("*").alias("n_workers"), aggregate_elementwise("avg").alias("weights")
    )


def explode_weights(slices: DataFrame) -> DataFrame:
    """Explode slices to one row per element: the other columns, tensor `pos` and `weight`."""
    other_columns = [
        column for column in slices.columns if column not in ("offset", "weights")
    ]
    exploded = slices.select(
        *other_columns, "offset", posexplode("weights").alias("pos", "weight")
    )
    return exploded.select(*other_columns, expr("offset + pos AS pos"), "weight")


def average_parameters(
    tensors: DataFrame, group_by: Sequence[str] = TENSOR_KEY
) -> DataFrame:
    """Average each group's `weights` element-wise, as rows of `pos`, `n_workers` and `weight`."""
    means = explode_weights(average_slices(slice_tensors(tensors), group_by))
    return means.select(*group_by, "pos", "n_workers", "weight")


def average_tensors(
    tensors: DataFrame, group_by: Sequence[str] = TENSOR_KEY
) -> DataFrame:
    """Average each group's `weights` element-wise, returning one array per group."""
    sorted_slices = sort_array(collect_list(struct("offset", "weights")))
    means = average_slices(slice_tensors(tensors), group_by)
    return means.groupBy(*group_by).agg(
        flatten(sorted_slices["weights"]).alias("weights")
    )


def get_latest_complete_models(updates: DataFrame, runs: DataFrame) -> DataFrame:
    """Average each run's latest complete round: `run_id`, `round_no`, `name`, `shape`, `weights`.

    A round is complete if each of the run's workers has a valid row for every tensor that any of
    them submitted in any round. Only the selected round's weights are shuffled.
    """
    expected_updates = filter_expected_workers(updates, runs)
    valid_updates = expected_updates.filter(is_valid_tensor())
    name_counts = expected_updates.groupBy("run_id").agg(
        count_distinct("name").alias("n_names")
    )
    latest_rounds = (
        valid_updates.groupBy("run_id", "round_no", "n_workers")
        .agg(count_distinct("worker", "name").alias("n_tensors"))
        .groupBy("run_id", "n_workers", "n_tensors")
        .agg(F.max("round_no").alias("newest_round"))
        .join(name_counts, "run_id")
        .filter("n_tensors = n_workers * n_names")
        .select("run_id", "newest_round")
    )
    latest_updates = (
        LookupTable.of_result(latest_rounds, "run_id")
        .join(valid_updates, "inner")
        .filter("round_no = newest_round")
        .dropDuplicates([*TENSOR_KEY, "worker"])
    )
    return average_tensors(latest_updates, [*TENSOR_KEY, "shape"])

"""Distributed running aggregates (prefix scans) over data too large for one task.

A regular window processes each group, or the whole table, in a single task. These functions
range-partition the rows instead. Each partition is scanned independently and only one value per
partition is carried forward, so groups can be arbitrarily skewed.

The partitions are checkpointed because Spark resamples the range boundaries each time it runs a
plan. Pass only the required columns and join the result back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    least,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from seqframe.cluster import checkpoint

Order = Sequence[Column | str]


def with_prefix_sum(
    df: DataFrame,
    value: Column | str,
    output_col: str,
    order_by: Order,
    group_by: Sequence[str] = (),
    save: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Add the sum of `value` over all preceding rows in the group. The ordering must have no ties.

    Jobs with their own scratch tables can pass `save` to materialize the partitions there instead.
    """

    def add(carry: Column, local_prefix: Column) -> Column:
        return zeroifnull(carry) + zeroifnull(local_prefix)

    return _scan(df, value, output_col, order_by, group_by, F.sum, add, save)


def with_prefix_min(
    df: DataFrame,
    value: Column | str,
    output_col: str,
    order_by: Order,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the minimum `value` over all preceding rows in the group, or null for its first row."""
    return _scan(df, value, output_col, order_by, group_by, F.min, least)


def number_rows(
    df: DataFrame, output_col: str, order_by: Order, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive, zero-based row numbers within each group."""
    return with_prefix_sum(df, lit(1), output_col, order_by, group_by)


def _scan(
    df: DataFrame,
    value: Column | str,
    output_col: str,
    order_by: Order,
    group_by: Sequence[str],
    aggregate: Callable[[Column | str], Column],
    merge: Callable[[Column, Column], Column],
    save: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    group_key = struct(*group_by) if group_by else lit(0)
    partitioned = save(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            {"_group": group_key, "_range": spark_partition_id()}
        )
    )
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    local_prefix = aggregate(value).over(
        preceding_rows.partitionBy("_group", "_range").orderBy(*order_by)
    )
    if save is checkpoint and partitioned.rdd.getNumPartitions() == 1:
        return partitioned.select(
            *df.columns, merge(lit(None), local_prefix).alias(output_col)
        )

    # Only a partition's first group can start in an earlier one, so at most one row per partition.
    preceding_partitions = preceding_rows.partitionBy("_group").orderBy("_range")
    carries = (
        partitioned.groupBy("_group", "_range")
        .agg(aggregate(value).alias("_part"))
        .select(
            "_group",
            "_range",
            aggregate("_part").over(preceding_partitions).alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    return partitioned.join(broadcast(carries), ["_group", "_range"], "left").select(
        *df.columns, merge(col("_carried"), local_prefix).alias(output_col)
    )

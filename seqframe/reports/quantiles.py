"""Approximate percentiles from quantile sketches that are pre-aggregated before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
)

# The relative rank error is at most 1 / ACCURACY.
ACCURACY = 2000


def percentiles_by(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percentiles: Sequence[int],
    count_col: str,
) -> DataFrame:
    """Return each group's exact row count and approximate percentiles, without interpolation."""
    estimates = percentile_approx(value_col, [p / 100 for p in percentiles], ACCURACY)
    percentile_map = map_from_arrays(
        lit(list(percentiles)).cast("array<bigint>"), "estimates"
    )
    return (
        df.groupBy(group_col)
        .agg(count("*").alias(count_col), estimates.alias("estimates"))
        .select(
            group_col, count_col, explode(percentile_map).alias("percentile", value_col)
        )
        .select(group_col, "percentile", count_col, value_col)
    )

"""Overlapping windows over an array column of any element type. These operators do not shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    greatest,
    lit,
    posexplode,
    size,
    zeroifnull,
)

from seqframe.functions.numbers import length
from seqframe.functions.windows import (
    anchored_start,
    count_covering_windows,
    strided_starts,
    take,
    window_indices,
)
from seqframe.settings import Windowing


def pad_sequences(
    df: DataFrame, column: str, min_len: int, pad_value: Column
) -> DataFrame:
    """Right-pad `column` to `min_len` items and add `n_pad`. Longer arrays are not truncated."""
    array_type = df.schema[column].dataType
    padding = array_repeat(
        pad_value.cast(array_type.elementType), col("n_pad").cast("int")
    )
    return df.withColumn(
        "n_pad", greatest(min_len - length(column), lit(0))
    ).withColumn(column, concat(coalesce(column, array().cast(array_type)), padding))


def sliding_windows(df: DataFrame, column: str, windowing: Windowing) -> DataFrame:
    """Explode `column` into full windows at a fixed stride, dropping any incomplete tail.

    Each window is a row with `window_idx`, `start_pos` and `items`.
    """
    starts = posexplode(strided_starts(length(column), windowing))
    return _slice_windows(
        df.select("*", starts.alias("window_idx", "start_pos")), column, windowing
    )


def anchored_windows(
    df: DataFrame, column: str, windowing: Windowing, pad_value: Column | None = None
) -> DataFrame:
    """Like `sliding_windows`, but shift the last window back to align with the sequence end.

    Short sequences are handled according to `windowing.short`. Padding uses `pad_value` (null by
    default) and is counted in `n_pad`. Null and empty sequences produce no windows.
    """
    if windowing.short == "pad":
        df = pad_sequences(
            df, column, windowing.span, lit(None) if pad_value is None else pad_value
        )
    seq_len = (
        length(column) - col("n_pad") if windowing.short == "pad" else length(column)
    )
    indexed = df.select(
        "*", explode(window_indices(seq_len, windowing)).alias("window_idx")
    )
    return windows_at(indexed, column, windowing)


def windows_at(df: DataFrame, column: str, windowing: Windowing) -> DataFrame:
    """Replace `column` with the anchored window at each row's `window_idx`."""
    start = anchored_start(col("window_idx"), length(column), windowing)
    return _slice_windows(df.withColumn("start_pos", start), column, windowing)


def split_context_target(windows: DataFrame, windowing: Windowing) -> DataFrame:
    """Replace `items` with `context` and `target` columns.

    `leaks_target` flags windows from short sequences, where the target is part of the context.
    """
    return windows.withColumns(
        {
            "context": F.slice("items", 1, windowing.context),
            "target": element_at("items", -1),
            "leaks_target": size("items") < windowing.span,
        }
    ).drop("items")


def count_windows(df: DataFrame, length_column: str, windowing: Windowing) -> DataFrame:
    """Add the number of windows covering each sequence, or null if it is too short for one.

    `n_windows` counts context-only windows. `n_with_target` counts windows that include a target,
    which is the number of examples. `total_windows` is the sum of `n_windows` over all rows.
    """
    seq_len = col(length_column)
    window_counts = df.withColumns(
        {
            "n_windows": count_covering_windows(
                seq_len, windowing.context, windowing.stride
            ),
            "n_with_target": count_covering_windows(
                seq_len, windowing.span, windowing.stride
            ),
        }
    )
    total = window_counts.agg(zeroifnull(F.sum("n_windows"))).scalar()
    return window_counts.withColumn("total_windows", total)


def _slice_windows(df: DataFrame, column: str, windowing: Windowing) -> DataFrame:
    other_columns = [
        name for name in df.columns if name not in (column, "window_idx", "start_pos")
    ]
    return df.select(
        *other_columns,
        col("window_idx").cast("long"),
        "start_pos",
        take(column, col("start_pos"), windowing.span).alias("items"),
    )

"""Sliding window counts and positions within a sequence. Offsets are zero-based."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, sequence, when

from seqframe.functions.numbers import ceil_div, div
from seqframe.settings import Windowing


def count_covering_windows(
    seq_len: Column, width: Column | int, stride: Column | int
) -> Column:
    """Count the strided windows needed to cover a sequence; null if `seq_len < width`."""
    return when(seq_len >= width, ceil_div(seq_len - width, stride) + 1)


def n_examples(seq_len: Column, windowing: Windowing) -> Column:
    """Count the examples produced by a sequence of length `seq_len`."""
    short_seq_count = (seq_len >= windowing.min_length).cast("long")
    return coalesce(
        count_covering_windows(seq_len, windowing.span, windowing.stride),
        short_seq_count,
    )


def strided_starts(seq_len: Column, windowing: Windowing) -> Column:
    """Return the start offsets of full windows at a fixed stride, or null if none fits."""
    starts = sequence(lit(0), seq_len - windowing.span, lit(windowing.stride))
    return when(seq_len >= windowing.span, starts)


def window_indices(seq_len: Column, windowing: Windowing) -> Column:
    """Return the zero-based indices of a sequence's examples, or null if there are none."""
    return when(
        seq_len >= windowing.min_length,
        sequence(lit(0), n_examples(seq_len, windowing) - 1),
    )


def anchored_start(window_idx: Column, seq_len: Column, windowing: Windowing) -> Column:
    """Return a window's start offset, shifting the last window back to end at the last item."""
    return greatest(
        least(window_idx * windowing.stride, seq_len - windowing.span), lit(0)
    )


def count_starts_up_to(offset: Column, seq_len: Column, windowing: Windowing) -> Column:
    """Count the full anchored windows that start at or before `offset`."""
    return (
        when((offset < 0) | (seq_len < windowing.span), 0)
        .when(
            offset >= seq_len - windowing.span,
            count_covering_windows(seq_len, windowing.span, windowing.stride),
        )
        .otherwise(div(offset, windowing.stride) + 1)
    )


def is_target(offset: Column, seq_len: Column, windowing: Windowing) -> Column:
    """Check whether the item at `offset` is the last item of a full anchored window."""
    start = offset - windowing.context
    return (start >= 0) & ((start % windowing.stride == 0) | (offset == seq_len - 1))


def take(items: Column | str, start: Column, count: Column | int) -> Column:
    """Return up to `count` items beginning at offset `start`."""
    return F.slice(items, (start + 1).cast("int"), lit(count).cast("int"))

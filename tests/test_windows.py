import pytest
from pyspark.sql.functions import array, lit

from seqframe import Windowing
from seqframe.operators import windows
from seqframe.sources.tables import create_small_dataframe
from tests import brute_force
from tests.samples import collect_rows

SEQUENCES = [None, *(list(range(n)) for n in range(16))]
CONTEXT_OVERLAP_CASES = [(1, 0), (3, 0), (3, 1), (3, 2), (6, 2)]


def make_sequences_df(spark, sequences=SEQUENCES, element_type="int"):
    return create_small_dataframe(
        spark, enumerate(sequences), f"id int, seq array<{element_type}>"
    )


@pytest.mark.parametrize("short", ["drop", "pad", "keep"])
@pytest.mark.parametrize(("context", "overlap"), CONTEXT_OVERLAP_CASES)
def test_anchored_windows(spark, context, overlap, short):
    actual_df = windows.anchored_windows(
        make_sequences_df(spark), "seq", Windowing(context, overlap, short)
    )
    assert collect_rows(actual_df.drop("n_pad"), "id", "window_idx") == [
        (i, window_idx, *window)
        for i, sequence in enumerate(SEQUENCES)
        for window_idx, window in enumerate(
            brute_force.sliding_windows(sequence, context, overlap, short)
        )
    ]


@pytest.mark.parametrize(("context", "overlap"), CONTEXT_OVERLAP_CASES)
def test_sliding_windows_drop_trailing_partial_window(spark, context, overlap):
    actual_df = windows.sliding_windows(
        make_sequences_df(spark), "seq", Windowing(context, overlap)
    )
    assert collect_rows(actual_df, "id", "window_idx") == [
        (i, window_idx, start, sequence[start : start + context + 1])
        for i, sequence in enumerate(SEQUENCES)
        for window_idx, start in enumerate(
            range(0, len(sequence or []) - context, context - overlap)
        )
    ]


def test_standard_block_of_identical_tokens_keeps_all_six_windows(spark):
    actual_df = windows.anchored_windows(
        make_sequences_df(spark, [["a"] * 1000], "string"), "seq", Windowing()
    )
    assert sorted(row.start_pos for row in actual_df.collect()) == [
        0,
        150,
        300,
        450,
        600,
        699,
    ]


@pytest.mark.parametrize(
    ("short", "expected"),
    [
        ("drop", [(["a", "b", "c"], "d", False)]),
        ("keep", [(["x", "y"], "y", True), (["a", "b", "c"], "d", False)]),
        ("pad", [(["x", "y", "_"], "_", False), (["a", "b", "c"], "d", False)]),
    ],
)
def test_split_context_target(spark, short, expected):
    windowing = Windowing(3, 1, short)
    sequences_df = make_sequences_df(spark, [list("xy"), list("abcd"), []], "string")
    windows_df = windows.anchored_windows(sequences_df, "seq", windowing, lit("_"))
    actual_df = windows.split_context_target(windows_df, windowing)
    assert [row[-3:] for row in collect_rows(actual_df, "id")] == expected


def test_padding_does_not_truncate(spark):
    sequences_df = make_sequences_df(
        spark, [None, [[1.0]], [[1.0], [2.0], [3.0]]], "array<double>"
    )
    assert collect_rows(
        windows.pad_sequences(sequences_df, "seq", 2, array(lit(0))), "id"
    ) == [
        (0, [[0.0], [0.0]], 2),
        (1, [[1.0], [0.0]], 1),
        (2, [[1.0], [2.0], [3.0]], 0),
    ]


def test_window_counts(spark):
    lengths_df = create_small_dataframe(
        spark, [(0,), (2,), (3,), (4,), (10,), (11,)], "n bigint"
    )
    assert collect_rows(
        windows.count_windows(lengths_df, "n", Windowing(3, 1)), "n"
    ) == [
        (0, None, None, 13),
        (2, None, None, 13),
        (3, 1, None, 13),
        (4, 2, 1, 13),
        (10, 5, 4, 13),
        (11, 5, 5, 13),
    ]
    assert (
        windows.count_windows(lengths_df, "n", Windowing()).first().total_windows == 0
    )

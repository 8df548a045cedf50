"""Test queries on small synthetic datasets against hand-calculated expected values."""

from math import inf, nan

import pytest
from pytest import approx

from seqframe.queries.catalog import all_queries
from tests import odd_tables
from tests.samples import timestamp_at, collect_rows

VECTORS = [("the", [1.0] * 10), ("nil", [0.0] * 10), ("Cat", [2.0] * 10)]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, *order_by, **tables):
        data_dir = odd_tables.write(spark, tmp_path, {"word_vectors": VECTORS} | tables)
        return collect_rows(all_queries()[query_name](spark, data_dir), *order_by)

    return run_query


def make_line_row(path, line_no, text="x", arrival=0):
    return (path, line_no, text, None, timestamp_at(arrival))


def make_step_row(
    run_id, worker, iteration, attempt=0, epoch=1, round_no=0, n=1, loss=1.0, ms=1000
):
    return (
        run_id,
        worker,
        iteration,
        attempt,
        epoch,
        round_no,
        n,
        loss,
        0.1,
        timestamp_at(0),
        ms,
    )


def test_corpus_audit_reports_delivery_errors(run):
    lines = [
        *[make_line_row("a", 1, None, 9)] * 2,
        make_line_row("a", 2, "", 5),
        make_line_row("a", 4, "x", 5),
    ]
    lines += [
        make_line_row("A", 0),
        make_line_row("far", 0, arrival=2),
        make_line_row("far", 999, arrival=1),
    ]
    assert run("audit_corpus_delivery", "path", corpus_lines=lines) == [
        ("A", 1, 0, 0, 0, 0),
        ("a", 3, 1, 2, 1, 1),
        ("far", 2, 0, 998, 0, 1),
    ]


def test_counts_words_split_or_dropped_by_ascii_tokenizer(run):
    documents = [(1, "Naïve à a_1", "fr"), (2, "Naïve à a_1", "fr")]
    documents += [(3, None, None), (4, "мир", "FR")]
    assert run("tokenizer_loss_by_language", "lang", documents=documents) == [
        ("FR", 1, 0, 1, 0, 0),
        ("fr", 2, 2, 2, 2, 6),
        (None, 1, 0, 0, 0, 0),
    ]


def test_coverage_counts_zero_vectors_but_not_cased_entries(run):
    lines = [make_line_row("a", 0, "THE cat, nil cat")] * 2 + [
        make_line_row("a", 1, "dog")
    ]
    lines += [make_line_row("b", 0, None), make_line_row("b", 1, "?")]
    assert run("vector_coverage_by_file", "path", corpus_lines=lines) == [
        ("a", 5, 3, 2, 0.4),
        ("b", 0, 0, 0, None),
    ]


def test_top_unknown_words_breaks_ties_bytewise_and_limits_to_100(run):
    unique_words = " ".join(f"z{i:03d}" for i in range(120))
    lines = [make_line_row("a", 0, "dog Cat the dog _")] * 2 + [
        make_line_row("b", 0, f"cat 9 {unique_words}")
    ]
    actual = run("top_unknown_words", "word_rank", corpus_lines=lines)
    assert actual[:4] == [
        ("cat", 1, 2, 2, True),
        ("dog", 2, 2, 1, False),
        ("9", 3, 1, 1, False),
        ("_", 4, 1, 1, False),
    ]
    assert actual[-1] == ("z095", 100, 1, 1, False)


def test_frequent_word_threshold_is_inclusive(run):
    lines = [
        make_line_row("a", 0, "the " * 2996),
        *[make_line_row("a", 1, "Cat cat CAT rare")] * 3,
    ]
    assert run("approx_frequent_words", "word", corpus_lines=lines) == [
        ("cat", 3, 3000, True),
        ("the", 2996, 3000, False),
    ]


def test_example_signal_counts_leaked_oov_and_blank_examples(run):
    blocks = [
        (1, None, ["the", "cat"]),
        (2, None, ["cat"]),
        (3, "empty", []),
        (4, "null", None),
    ]
    blocks.append((5, "long", ["cat"] * 300 + ["the", "cat"]))
    assert run("example_signal_by_source", "source", token_blocks=blocks) == [
        ("long", 2, 0, 1, 1, 599 / 600),
        (None, 2, 2, 2, 1, 2 / 3),
    ]


def test_target_word_shares(run):
    blocks = [(1, None, ["the"] * 300 + ["", "Cat"]), (2, None, ["cat"] * 98)]
    assert run("target_word_shares", "token", token_blocks=blocks) == [
        ("", 1, 1, 0.0025, 0.5, True),
        ("Cat", 1, 1, 0.0025, 0.5, False),
        ("cat", 98, 0, 0.245, 0.0, True),
        ("the", 300, 0, 0.75, 0.0, False),
    ]
    assert run("target_word_shares", token_blocks=blocks[1:]) == [
        ("cat", 98, 0, 1.0, None, True)
    ]


def test_window_reuse_by_overlap(run):
    # Contexts start at 0 and 100, and with a stride of 75 also at 75.
    blocks = [(1, None, ["w"] * 401), (2, None, ["w"] * 7), (3, None, None)]
    two_contexts = [(0, 8, 1), (1, 200, 1), (2, 200, 0)]
    three_contexts = [(0, 8, 1), (1, 100, 1), (2, 100, 1), (3, 200, 0)]
    assert run(
        "window_reuse_profile", "overlap", "n_contexts", token_blocks=blocks
    ) == [
        (overlap, *row)
        for overlap, rows in [
            (0, two_contexts),
            (150, two_contexts),
            (225, three_contexts),
        ]
        for row in rows
    ]


def test_plan_run_sizes_with_23_tokens(run):
    lines = [make_line_row("a", 0, "w " * 20)] * 2
    lines += [
        make_line_row("a", 1, ""),
        make_line_row("a", 2, " x"),
        make_line_row("a", 3, "!"),
    ]
    configs = [
        (10, 3, 1, 2),
        (3, 3, 0, 1),
        (None, 3, 3, 0),
        (2, 3, 3, 0),
        (2, 3, 0, 0),
        (3, 3, 0, 0),
    ]
    runs = [
        (run_id, *config, None, timestamp_at(0), None)
        for run_id, config in enumerate(configs)
    ]
    error_statuses = ["missing", "bad_overlap", "short_block", "bad_dims"]
    assert run("plan_run_sizes", "run_id", corpus_lines=lines, train_runs=runs) == [
        (0, "ok", 5, 3, 9, 72),
        (1, "ok", 1, 8, 8, 31),
        *(
            (run_id, status, None, None, None, None)
            for run_id, status in enumerate(error_statuses, 2)
        ),
    ]


def test_metrics_handle_retries_non_finite_losses_and_missing_durations(run):
    steps = [
        make_step_row(1, 0, 0, loss=99.0),
        *[make_step_row(1, 0, 0, attempt=1, n=3, loss=2.0, ms=500)] * 2,
    ]
    steps += [
        make_step_row(1, 1, 9, loss=6.0, ms=1500),
        make_step_row(1, 1, 8, n=5, loss=nan, ms=0),
    ]
    steps += [
        make_step_row(1, 0, 10, loss=None, ms=None),
        make_step_row(1, 0, 11, epoch=2, loss=-inf),
    ]
    assert run("training_metrics", "epoch", "first_iteration", worker_steps=steps) == [
        (1, 1, 0, 3, 9, 3.0, 1, 2.0, 1.0),
        (1, 1, 10, 1, 1, None, 0, None, None),
        (1, 2, 10, 1, 1, None, 1, 1.0, 1.0),
    ]


def test_rank_runs_compares_loss_to_nine_decimals_and_groups_null_sizes(run):
    runs = [(n, None, 3, 1, 3, 1, timestamp_at(0), timestamp_at(1)) for n in range(6)]
    runs += [
        (6, None, 3, 1, 3, 1, timestamp_at(0), None),
        (7, 10, 3, 1, 3, 1, timestamp_at(0), timestamp_at(1)),
    ]
    steps = [
        make_step_row(1, 0, 0, loss=0.5 + 1e-12),
        make_step_row(2, 0, 0, loss=0.5),
        make_step_row(6, 0, 0),
        make_step_row(7, 0, 0),
    ]
    steps += [
        make_step_row(3, 0, 0, loss=nan),
        make_step_row(3, 0, 1, epoch=2, n=3, loss=0.0),
    ]
    steps += [
        make_step_row(3, 1, 1, epoch=2),
        make_step_row(4, 0, 0),
        make_step_row(4, 0, 1, loss=inf),
    ]
    steps += [make_step_row(5, 0, 0), make_step_row(5, 0, 1, epoch=2, loss=None)]
    assert run("rank_runs", "run_id", train_runs=runs, worker_steps=steps) == [
        (1, None, 3, 1, 3, 1, approx(0.5), 2),
        (2, None, 3, 1, 3, 1, 0.5, 3),
        (3, None, 3, 1, 3, 2, 0.25, 1),
        (7, 10, 3, 1, 3, 1, 1.0, 1),
    ]


def test_round_stragglers_breaks_ties_by_lowest_worker_id(run):
    steps = [
        make_step_row(1, 0, 0, ms=4),
        make_step_row(1, 0, 1, ms=6),
        make_step_row(1, 1, 0, ms=10),
        make_step_row(1, 2, 0, ms=None),
    ]
    steps += [
        make_step_row(1, 1, 5, round_no=1, ms=99),
        *[make_step_row(1, 1, 5, attempt=1, round_no=1, ms=0)] * 2,
    ]
    assert run("round_stragglers", "worker", worker_steps=steps) == [
        (1, 0, 1, 1, 10, 0),
        (1, 1, 2, 1, 10, 0),
        (1, 2, 1, 0, 0, 10),
    ]


def test_all_tokens_are_oov_when_vector_file_has_no_valid_lines(run):
    blocks = [(1, None, ["a", "b"]), (2, None, None)]
    invalid_lines = [(0, "a 1 2"), (1, None)]
    actual = run(
        "embed_blocks_from_vector_file",
        "block_id",
        token_blocks=blocks,
        vector_lines=invalid_lines,
    )
    assert actual == [(1, 2, 2, [[0.0] * 10] * 2), (2, 0, 0, [])]


def test_small_profile_produces_four_examples_per_full_block(run):
    lines = [
        make_line_row("b", 0, "t6 t7 t8 t9 t1 unknown"),
        make_line_row("a", 7, "T0 t1 t2 t3 t4 t5"),
    ]
    vector_lines = [
        "t1" + " 9" * 10,
        *(f"t{n} {n} -{n} .5" for n in range(10)),
        "t2 7 7 7",
    ]
    tables = {
        "corpus_lines": lines,
        "small_vector_lines": list(enumerate(vector_lines)),
    }
    full_block, partial_block = run("small_profile_training_set", "block_id", **tables)
    assert full_block == (
        0,
        10,
        [
            [[0, 1, 2], [0, -1, -2], [0.5, 0.5, 0.5]],
            [[2, 3, 4], [-2, -3, -4], [0.5, 0.5, 0.5]],
            [[4, 5, 6], [-4, -5, -6], [0.5, 0.5, 0.5]],
            [[6, 7, 8], [-6, -7, -8], [0.5, 0.5, 0.5]],
        ],
        [[3, -3, 0.5], [5, -5, 0.5], [7, -7, 0.5], [9, -9, 0.5]],
    )
    assert partial_block == (1, 2, [[[1, 0], [-1, 0], [0.5, 0]]], [[0, 0, 0]])

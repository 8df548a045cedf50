import pytest

from seqframe.operators.averaging import average_parameters
from seqframe.plans import run_records
from seqframe.reports import weights
from seqframe.sources.tables import create_small_dataframe
from tests import samples
from tests.samples import timestamp_at, collect_rows


@pytest.fixture
def runs(spark):
    return samples.table(spark, "train_runs", samples.make_run_rows())


def make_worker_weights_df(spark, *rows):
    """Build a `worker_weights` DataFrame from (run, round, worker, name, weights) tuples."""
    rows = [(*key, [len(values)], values, timestamp_at(0)) for *key, values in rows]
    return samples.table(spark, "worker_weights", rows)


def test_run_stats_round_trip_through_reports(spark, runs, store, tmp_path):
    step_log = samples.table(spark, "worker_steps", samples.make_step_rows())
    stats = run_records.write_run_stats(
        step_log, runs, store, str(tmp_path / "reports")
    )
    report_rows = [
        (int(file.stem[4:]), file.read_text())
        for file in (tmp_path / "reports").iterdir()
    ]
    parsed = run_records.load_run_reports(
        samples.table(spark, "run_reports", report_rows), store
    )
    expected = collect_rows(stats.drop("n_steps", "n_examples"), "run_id", "epoch")
    assert collect_rows(parsed, "report_id", "epoch") == expected


def test_rerun_overwrites_only_its_own_stats(spark, runs, store, tmp_path):
    step_log = samples.table(spark, "worker_steps", samples.make_step_rows())
    reports_dir = tmp_path / "reports"
    before = collect_rows(
        run_records.write_run_stats(step_log, runs, store, str(reports_dir))
    )
    rerun_log = samples.table(
        spark, "worker_steps", [(1, 0, 0, 0, 8, 0, 4, 0.5, 0.0005, timestamp_at(0), 30)]
    )
    after = collect_rows(
        run_records.write_run_stats(rerun_log, runs, store, str(reports_dir))
    )
    other_run_stats = [row for row in before if row[0] != 1]
    assert sorted(after) == sorted(
        [(1, 8, 1, 4, 30, 0.0005, 1, 900_000), *other_run_stats]
    )
    assert (reports_dir / "run-1.txt").read_text() == (
        "Number of partitions: 1\n"
        "Epoch 8 time: 30ms\n"
        "Epoch 8 learning rate: 5.0E-4\n"
        "Program completed in: 900000 ms\n"
    )


def test_recovery_uses_one_complete_round_and_replaces_entire_model(
    spark, runs, store, any_budget
):
    complete_round = [
        (1, 0, worker, name, [worker]) for worker in (0, 1) for name in "ab"
    ]
    round_missing_b = [(1, 1, worker, "a", [9]) for worker in (0, 1)]
    other_run = [(4, 0, 0, "a", [4]), (4, 0, 1, "from a stranger", [0])]
    all_weights_df = make_worker_weights_df(
        spark, *complete_round, *round_missing_b, *other_run
    )
    first = run_records.recover_latest_models(all_weights_df, runs, store)
    unchanged_row = (4, 0, "a", [1], [4])
    assert sorted(collect_rows(first)) == [
        (1, 0, "a", [1], [0.5]),
        (1, 0, "b", [1], [0.5]),
        unchanged_row,
    ]
    second = run_records.recover_latest_models(
        make_worker_weights_df(spark, *round_missing_b), runs, store
    )
    assert sorted(collect_rows(second)) == [(1, 1, "a", [1], [9]), unchanged_row]


def test_averages_vectors_by_arbitrary_grouping_key(spark):
    rows = [("x", list(range(40))), ("x", [1] * 40), (None, [0.1])]
    means = average_parameters(
        create_small_dataframe(spark, rows, "k string, weights array<double>"), ["k"]
    )
    expected = [*(("x", i, 2, (i + 1) / 2) for i in range(40)), (None, 0, 1, 0.1)]
    assert collect_rows(means, "k", "pos") == expected


def test_weight_reports_include_empty_tensors(spark):
    tensors = make_worker_weights_df(
        spark, (1, 0, 0, "none", []), (1, 1, 0, "none", []), (1, 1, 0, "one", [-2])
    )
    assert collect_rows(weights.worker_drift(tensors), "round_no")[1] == (
        1,
        1,
        0,
        2,
        1,
        0,
        0,
    )
    assert collect_rows(weights.update_norms(tensors), "round_no", "name") == [
        (1, 0, "none", 1, 0, None),
        (1, 1, "none", 1, 0, 0),
        (1, 1, "one", 1, 2, None),
    ]

"""Test streaming jobs with incremental input and failures injected before and after commit."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from seqframe.cluster import get_shared_dir
from seqframe.queries.common import word_vectors
from seqframe.sources.paths import HadoopPath
from seqframe.sources.tables import read_stream
from seqframe.streaming import blocks, file_examples, monitors
from tests import brute_force, samples
from tests.samples import timestamp_at, collect_rows


@pytest.fixture
def feed(spark, store, tmp_path, monkeypatch):
    """Append input rows and drain the job, optionally failing before or after commit and restarting."""
    input_dir = str(tmp_path / "inbox")
    create_text = HadoopPath.create_text

    def append_and_drain(build_job, table, rows, failure_point=None):
        def inject_failure(*args):
            if failure_point == "after":
                create_text(*args)
            raise InterruptedError

        samples.table(spark, table, rows).coalesce(2).write.mode("append").parquet(
            input_dir
        )
        if failure_point:
            with monkeypatch.context() as patch:
                patch.setattr(HadoopPath, "create_text", inject_failure)
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    build_job(read_stream(spark, input_dir, table), store).drain()
        build_job(read_stream(spark, input_dir, table), store).drain()

    return append_and_drain


def test_late_steps_split_shorten_and_remove_a_stall(feed, store):
    def ingest_and_read_stalls(*seconds):
        rows = [
            (1, 0, s, 0, 1, 0, 1, None, 0.1, timestamp_at(s), None) for s in seconds
        ]
        feed(monitors.worker_stalls, "worker_steps", rows)
        return [
            row[2:4] for row in collect_rows(monitors.read_stalls(store), "silent_from")
        ]

    assert ingest_and_read_stalls(0, 200) == [(timestamp_at(0), timestamp_at(200))]
    assert ingest_and_read_stalls(80, 190) == [
        (timestamp_at(0), timestamp_at(80)),
        (timestamp_at(80), timestamp_at(190)),
    ]
    store.compact()
    assert ingest_and_read_stalls(20, 140) == []


def expected_file_examples(rows):
    tokens_by_path = {}
    for path, _, text in sorted({row[:3] for row in rows}):
        tokens_by_path.setdefault(path, []).extend(brute_force.split_tokens(text))
    return [
        (path, window_idx, start, window[:-1], window[-1])
        for path, tokens in tokens_by_path.items()
        for window_idx, (start, window) in enumerate(
            brute_force.sliding_windows(tokens, 5, 2)
        )
    ]


@pytest.mark.usefixtures("many_tasks")
def test_file_examples_match_reference_after_each_batch(feed, store):
    rows = samples.make_line_rows()
    build_job = partial(file_examples.file_examples, context=5, overlap=2)
    for start, end, failure_point in [
        (0, 4, None),
        (4, 60, "after"),
        (60, 64, "before"),
        (64, None, None),
    ]:
        feed(build_job, "corpus_lines", rows[start:end], failure_point)
        stored = collect_rows(
            store.read(file_examples.EXAMPLES_TABLE), "path", "window_idx"
        )
        assert stored == expected_file_examples(rows[:end])


def test_appending_to_file_recomputes_only_trailing_windows(spark, feed, store):
    rows = [("f", 100 * i, f"a{i} b{i}", None, timestamp_at(i)) for i in range(101)]
    build_job = partial(file_examples.file_examples, context=5, overlap=2)
    feed(build_job, "corpus_lines", rows[:-1])
    initial_files = set(store.read(file_examples.EXAMPLES_TABLE).inputFiles())
    feed(build_job, "corpus_lines", rows[-1:])
    stored_df = store.read(file_examples.EXAMPLES_TABLE)
    assert collect_rows(stored_df, "window_idx") == expected_file_examples(rows)
    assert spark.read.parquet(*set(stored_df.inputFiles()) - initial_files).count() <= 3


@pytest.mark.parametrize("job", ["blocks", "examples"])
def test_long_run_bounds_directory_count_and_cleans_up_scratch_data(
    spark, store, tmp_path, monkeypatch, job
):
    monkeypatch.setattr("seqframe.sources.store._FOLDERS_PER_TIER", 3)
    rows = [
        (f"f{i % 2}", i * 700 % 1100, f"a{i} b{i} c{i}", None, timestamp_at(i))
        for i in range(11)
    ]
    input_dir = str(tmp_path / "inbox")
    for row in rows:
        samples.table(spark, "corpus_lines", [row]).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
    lines_df = read_stream(spark, input_dir, "corpus_lines", max_bytes_per_batch=1)
    scratch_dir = HadoopPath(spark, get_shared_dir(spark))
    initial_entries = scratch_dir.names()

    if job == "blocks":
        blocks.pack_blocks(lines_df, store, block_len=4).drain()
        packed = collect_rows(blocks.read_packed_blocks(store), "block_id")
        assert [token for row in packed for token in row[1]] == " ".join(
            r[2] for r in rows
        ).split()
    else:
        file_examples.file_examples(lines_df, store, context=5, overlap=2).drain(
            state_partitions=3
        )
        stored = collect_rows(
            store.read(file_examples.EXAMPLES_TABLE), "path", "window_idx"
        )
        assert stored == expected_file_examples(rows)
        assert len(list((tmp_path / "store/_stream/state/0").glob("[0-9]*"))) == 3
    assert (
        scratch_dir.names() == initial_entries
        and store.notes()["batch_id"] == len(rows) - 1
    )
    for name in store.tables():
        assert (
            len({file.rpartition("/")[0] for file in store.read(name).inputFiles()})
            <= 3
        )

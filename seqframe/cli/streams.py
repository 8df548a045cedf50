"""Commands that run one streaming job, from wherever it last stopped."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable

from seqframe.cli.options import Commands, add_command, session
from seqframe.operators.embedding import WordVectors
from seqframe.sources.models import read_model
from seqframe.sources.store import Store
from seqframe.sources.tables import read_stream, read_table
from seqframe.sources.vector_files import read_word_vectors
from seqframe.streaming import averaging, blocks, file_examples, monitors, training
from seqframe.streaming.runner import StreamJob


def register(commands: Commands) -> None:
    further_paths = {
        stream_blocks: [],
        stream_examples: [],
        stream_tensors: ["vector_file"],
        stream_coverage: ["vector_file"],
        stream_train: ["vector_file", "model_path"],
        stream_metrics: [],
        stream_stalls: [],
        stream_averages: ["data_dir"],
    }
    for run, paths in further_paths.items():
        has_sizes = run not in (stream_metrics, stream_stalls, stream_averages)
        command = add_command(
            commands, run, "inbox", "store", *paths, settings=has_sizes
        )
        command.add_argument(
            "--every", help="such as '1 minute'; without it, stop when caught up"
        )
        command.add_argument(
            "--state-partitions", type=int, help="fixed by the first start"
        )
        command.set_defaults(batch_bytes=None)
        # Packing takes each delivery whole, since its files are in no particular order.
        if run is not stream_blocks:
            command.add_argument(
                "--batch-bytes", type=int, help="most input per micro-batch"
            )


def stream_blocks(args: Namespace) -> None:
    """Packs arriving lines into blocks."""
    _run(args, "corpus_lines", blocks.pack_blocks, args.layout.block_len)


def stream_examples(args: Namespace) -> None:
    """Keeps each file's examples up to date as its lines arrive."""
    sizes = args.layout.context, args.layout.overlap
    _run(args, "corpus_lines", file_examples.file_examples, *sizes)


def stream_tensors(args: Namespace) -> None:
    """Appends the tensors of arriving blocks to a training set."""
    _run(
        args,
        "token_blocks",
        blocks.block_tensors,
        _vectors(args),
        args.layout.windowing,
    )


def stream_coverage(args: Namespace) -> None:
    """Keeps hourly figures on how much of the arriving text has vectors."""
    _run(args, "corpus_lines", monitors.vector_coverage, _vectors(args))


def stream_train(args: Namespace) -> None:
    """Trains a copy of a saved model on arriving blocks."""
    start = read_model(session(), args.model_path).model
    options = _vectors(args), args.layout.windowing, args.training, start
    _run(args, "token_blocks", training.train_model, *options)


def stream_metrics(args: Namespace) -> None:
    """Keeps figures per run and minute as the step log arrives."""
    _run(args, "worker_steps", monitors.training_metrics)


def stream_stalls(args: Namespace) -> None:
    """Keeps the workers' silences as the step log arrives."""
    _run(args, "worker_steps", monitors.worker_stalls)


def stream_averages(args: Namespace) -> None:
    """Averages arriving tensors, for the runs in train_runs."""
    runs = read_table(session(), args.data_dir, "train_runs")
    _run(args, "worker_weights", averaging.average_parameters, runs)


def _vectors(args: Namespace) -> WordVectors:
    return read_word_vectors(session(), args.vector_file, args.layout.dims)


def _run(
    args: Namespace, table: str, build: Callable[..., StreamJob], *options: object
) -> None:
    stream = read_stream(session(), args.inbox, table, args.batch_bytes)
    job = build(stream, Store(session(), args.store), *options)
    if args.every:
        job.start(args.state_partitions, processingTime=args.every).awaitTermination()
    else:
        job.drain(args.state_partitions)

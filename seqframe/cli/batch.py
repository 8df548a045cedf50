"""CLI commands for batch jobs."""

from __future__ import annotations

from argparse import Namespace

from seqframe.cli.options import Commands, add_command, get_spark_session
from seqframe.cluster import checkpoint
from seqframe.operators.packing import pack_sequences
from seqframe.plans import block_tables, run_records, vector_tables
from seqframe.plans.train import step_log, train_sequence_model
from seqframe.plans.training_set import write_training_set_from_files
from seqframe.queries.catalog import all_queries
from seqframe.sources.models import read_model
from seqframe.sources.store import Store
from seqframe.sources.tables import read_table
from seqframe.sources.text_files import read_corpus, read_parts
from seqframe.sources.vector_files import read_word_vectors
from seqframe.training.scoring import predict_next_words
from seqframe.training.state import Model, TrainingState


def register(subparsers: Commands) -> None:
    text_inputs = "vector_file", "input_folder"
    parser = add_command(subparsers, train, *text_inputs, "model_path", "report_path")
    parser.add_argument(
        "--resume", action="store_true", help="go on from the saved model"
    )
    parser.add_argument(
        "--step-log", help="Parquet folder to which every worker step is appended"
    )
    parser.add_argument(
        "--run-id", type=int, default=0, help="this run's id in the step log"
    )

    add_command(subparsers, training_set, *text_inputs, "store")
    parser = add_command(subparsers, predict, *text_inputs, "model_path", "store")
    parser.add_argument("--top", type=int, default=5, help="words per example")

    add_command(subparsers, update_vectors, "vector_file", "store")
    add_command(subparsers, append_blocks, "data_dir", "store")
    add_command(
        subparsers, run_stats, "data_dir", "store", "report_folder", settings=False
    )
    add_command(subparsers, recover_models, "data_dir", "store", settings=False)
    add_command(subparsers, compact, "store", settings=False)

    add_command(subparsers, queries, settings=False)
    parser = add_command(subparsers, query, "data_dir", settings=False)
    parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see `queries`"
    )
    parser.add_argument(
        "--output", help="new Parquet folder; without it the first rows are shown"
    )


def train(args: Namespace) -> None:
    """Train a model on a text corpus and save it with a report."""
    spark = get_spark_session()
    if args.resume:
        initial_state = read_model(spark, args.model_path)
    else:
        initial_state = TrainingState(Model.untrained(args.network, args.training.seed))
    train_sequence_model(
        spark,
        args.vector_file,
        args.input_folder,
        args.model_path,
        args.report_path,
        args.layout,
        args.training,
        start=initial_state,
        on_steps=step_log(spark, args.step_log, args.run_id) if args.step_log else None,
        decompress=args.decompress,
    )


def training_set(args: Namespace) -> None:
    """Write the training tensors for a text corpus."""
    write_training_set_from_files(
        get_spark_session(),
        args.vector_file,
        args.input_folder,
        args.store,
        args.layout,
        args.decompress,
    )


def predict(args: Namespace) -> None:
    """Write a saved model's top next-word predictions for every example in a text corpus."""
    spark, layout = get_spark_session(), args.layout
    model = read_model(spark, args.model_path).model
    vectors = read_word_vectors(spark, args.vector_file, model.network.dims)
    lines_df = read_corpus(spark, args.input_folder, args.decompress)
    blocks_df = checkpoint(pack_sequences(lines_df, layout.block_len))
    predictions_df = predict_next_words(
        blocks_df, vectors, model, layout.windowing, args.top
    )
    Store(spark, args.store).replace("next_words", predictions_df)


def update_vectors(args: Namespace) -> None:
    """Load or upsert a vector file into a stored table, quarantining invalid lines."""
    spark = get_spark_session()
    store = Store(spark, args.store)
    lines_df = read_parts(spark, args.vector_file)
    if vector_tables.VECTORS in store.tables():
        vector_tables.upsert_vector_lines(lines_df, args.layout.dims, store)
    else:
        vector_tables.load_vector_lines(lines_df, args.layout.dims, store)


def append_blocks(args: Namespace) -> None:
    """Append blocks from unprocessed corpus_files rows to a stored block table."""
    files_df = read_table(get_spark_session(), args.data_dir, "corpus_files")
    block_tables.append_files(
        files_df, args.layout.block_len, Store(get_spark_session(), args.store)
    )


def run_stats(args: Namespace) -> None:
    """Write statistics and reports for the runs in worker_steps."""
    spark = get_spark_session()
    steps_df, runs_df = (
        read_table(spark, args.data_dir, name)
        for name in ("worker_steps", "train_runs")
    )
    run_records.write_run_stats(
        steps_df, runs_df, Store(spark, args.store), args.report_folder
    )


def recover_models(args: Namespace) -> None:
    """Recover and save the latest complete model for each run in worker_weights."""
    spark = get_spark_session()
    weights_df = read_table(spark, args.data_dir, "worker_weights")
    runs_df = read_table(spark, args.data_dir, "train_runs")
    run_records.recover_latest_models(weights_df, runs_df, Store(spark, args.store))


def compact(args: Namespace) -> None:
    """Compact a store and list its unused directories."""
    store = Store(get_spark_session(), args.store)
    store.compact()
    for folder in store.unused_folders():
        print(folder)


def queries(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query_fn in all_queries().items():
        print(f"{name}: {query_fn.__doc__.splitlines()[0]}")


def query(args: Namespace) -> None:
    """Run a built-in query on a directory of tables."""
    result_df = all_queries()[args.name](get_spark_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()

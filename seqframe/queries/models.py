"""Queries that train, save and apply the network and its linear baselines."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, posexplode

from seqframe.cluster import new_scratch_path
from seqframe.operators.embedding import WordVectors
from seqframe.plans import train
from seqframe.queries import clauses
from seqframe.queries.common import (
    FULL_WINDOWS,
    SMALL_FULL_WINDOWS,
    STANDARD,
    new_store,
    load_saved_model,
    unpack_corpus_folder,
    unpack_vector_file,
    word_vectors,
)
from seqframe.reports.runs import training_metrics
from seqframe.settings import Training
from seqframe.sources import models
from seqframe.sources.tables import read_table, create_small_dataframe
from seqframe.training import linear, scoring
from seqframe.training.network import Network
from seqframe.training.state import TrainingState

# These settings make training reproducible on any cluster.
EXACT_TRAINING = Training(batches_per_worker=10, precision="float64")

LINEAR_MODEL = "linear_model"
PREDICTIONS = "predictions"


def train_sequence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train end to end from text files, save the model and report, and return epoch metrics."""
    output_dir = new_scratch_path(spark, "run")
    state = train.train_sequence_model(
        spark,
        vector_file=unpack_vector_file(spark, data_dir),
        input_folder=unpack_corpus_folder(spark, data_dir),
        model_path=f"{output_dir}/model",
        report_path=f"{output_dir}/report.txt",
        layout=STANDARD,
    )
    return train.epoch_table(spark, state).select(
        "epoch",
        "n_examples",
        "n_parameters",
        "learning_rate",
        "loss",
        "epoch_ms",
        "n_partitions",
    )


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a saved network for one epoch, then resume from its checkpoint for a second.

    Return each tensor's L2 distance from its initial values after each epoch.
    """
    initial_model = load_saved_model(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    blocks, vectors = _load_blocks_and_vectors(spark, data_dir)
    first_epoch_state = train.train_blocks(
        blocks,
        vectors,
        FULL_WINDOWS,
        replace(EXACT_TRAINING, epochs=1),
        TrainingState(initial_model),
        model_path,
    )
    resumed_state = train.resume_training(blocks, vectors, model_path, epochs=2)
    rows = [
        (epoch, name, np.linalg.norm(tensor - initial_model.tensors[name]))
        for epoch, state in enumerate([first_epoch_state, resumed_state], start=1)
        for name, tensor in state.model.tensors.items()
    ]
    return create_small_dataframe(
        spark, rows, "epoch int, name string, distance double"
    )


def train_with_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on small windows with early stopping on validation loss, and keep the best model."""
    result = train.train_with_validation(
        *_load_blocks_and_vectors(spark, data_dir),
        SMALL_FULL_WINDOWS,
        Training(),
        Network(STANDARD.dims),
        new_scratch_path(spark, "model"),
    )
    epoch_stats = len(result.losses) - 1, result.best_epoch
    row = (
        result.n_train,
        result.n_held_out,
        *epoch_stats,
        result.losses[0],
        result.losses[result.best_epoch],
    )
    schema = (
        "n_train bigint, n_held_out bigint, n_epochs int, best_epoch int, "
        "start_loss double, best_loss double"
    )
    return create_small_dataframe(spark, [row], schema)


def train_with_step_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on small windows, log every worker step, and report metrics per ten iterations."""
    output_dir = new_scratch_path(spark, "run")
    train.train_blocks(
        *_load_blocks_and_vectors(spark, data_dir),
        SMALL_FULL_WINDOWS,
        Training(epochs=2),
        TrainingState(load_saved_model(spark, data_dir)),
        model_path=f"{output_dir}/model",
        on_steps=train.step_log(spark, f"{output_dir}/worker_steps.parquet", run_id=0),
    )
    return training_metrics(
        read_table(spark, output_dir, "worker_steps"), every=10
    ).drop("run_id")


def write_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a network to shared storage and return all saved parameters."""
    store = new_store(spark)
    models.write_model(
        spark, TrainingState(load_saved_model(spark, data_dir)), store.path
    )
    return models.list_parameters(store.read(models.TENSORS))


def predict_next_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved network's predictions and return one row per example and dimension."""
    blocks, vectors = _load_blocks_and_vectors(spark, data_dir)
    model = load_saved_model(spark, data_dir)
    predictions = scoring.predict_next_vectors(blocks, vectors, model, FULL_WINDOWS)
    exploded_pairs = posexplode(arrays_zip("predicted", "actual")).alias("dim", "pair")
    return (
        new_store(spark)
        .replace(PREDICTIONS, predictions)
        .select(*scoring.EXAMPLE_KEY, exploded_pairs)
        .select(*scoring.EXAMPLE_KEY, col("dim").cast("long"), "pair.*")
    )


def predict_next_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five words nearest to the saved network's prediction for each example."""
    blocks, vectors = _load_blocks_and_vectors(spark, data_dir)
    model = load_saved_model(spark, data_dir)
    return scoring.predict_next_words(blocks, vectors, model, FULL_WINDOWS, k=5)


def generate_continuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autoregressively generate the next three words of each block with the saved network."""
    blocks, vectors = _load_blocks_and_vectors(spark, data_dir)
    model = load_saved_model(spark, data_dir)
    return scoring.generate_continuations(
        blocks, vectors, model, STANDARD.context, n_words=3
    )


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved network's loss per source, with and without out-of-vocabulary targets."""
    blocks, vectors = _load_blocks_and_vectors(spark, data_dir)
    return scoring.evaluate_by_source(
        blocks, vectors, load_saved_model(spark, data_dir), FULL_WINDOWS
    )


def approx_model_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the saved network's loss from a random sample of 2,000 examples."""
    blocks, vectors = _load_blocks_and_vectors(spark, data_dir)
    model = load_saved_model(spark, data_dir)
    return scoring.sample_loss(blocks, vectors, model, FULL_WINDOWS, sample_size=2000)


def tensor_gradient_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full-batch gradient norms per tensor to detect vanishing or exploding gradients."""
    blocks, vectors = _load_blocks_and_vectors(spark, data_dir)
    return scoring.gradient_norms(
        blocks, vectors, load_saved_model(spark, data_dir), FULL_WINDOWS
    )


def baseline_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the losses of four naive baselines that a trained model should outperform."""
    return linear.compute_baseline_losses(
        *_load_blocks_and_vectors(spark, data_dir), FULL_WINDOWS
    )


BASELINE_LOSSES_SQL = f"""
WITH {clauses.windows_cte("token_blocks")}, {clauses.examples_cte()},
numbers AS (
    SELECT generate_subscripts(label, 1) AS d, unnest(label) AS y, unnest(features) AS series
    FROM examples),
guesses AS (
    SELECT y, [0, series[300], list_avg(series), avg(y) OVER (PARTITION BY d)] AS guesses
    FROM numbers),
errors AS (
    SELECT unnest(['zero', 'last_token', 'context_mean', 'target_mean']) AS baseline,
           unnest(guesses) - y AS error
    FROM guesses)
SELECT baseline, count(*) // 10 AS n_examples, avg(error * error) AS loss FROM errors GROUP BY 1"""


def fit_linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a ridge regression from the mean context vector to the next token's vector."""
    weights = linear.fit_ridge(*_load_blocks_and_vectors(spark, data_dir), FULL_WINDOWS)
    return new_store(spark).replace(
        LINEAR_MODEL, linear.matrix_to_dataframe(spark, weights)
    )


def compare_context_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a linear model's performance on held-out blocks across context lengths."""
    blocks, vectors = _load_blocks_and_vectors(spark, data_dir)
    return linear.compare_context_lengths(blocks, vectors, FULL_WINDOWS, [3, 30, 300])


def train_linear_averaged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a linear model, averaging parameters every five steps as for the network."""
    blocks, vectors = _load_blocks_and_vectors(spark, data_dir)
    [(weights, _)] = linear.train_with_parameter_averaging(
        blocks, vectors, FULL_WINDOWS, [EXACT_TRAINING]
    )
    return new_store(spark).replace(
        LINEAR_MODEL, linear.matrix_to_dataframe(spark, weights)
    )


def sweep_training_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep learning rate and averaging frequency on the linear model, which is cheap to train."""
    param_grid = [
        replace(
            EXACT_TRAINING, epochs=2, learning_rate=learning_rate, frequency=frequency
        )
        for learning_rate in (0.001, 0.1, 1.0)
        for frequency in (1, 5, 10)
    ]
    results = linear.train_with_parameter_averaging(
        *_load_blocks_and_vectors(spark, data_dir), FULL_WINDOWS, param_grid
    )
    rows = [
        (params.learning_rate, params.frequency, loss)
        for params, (_, loss) in zip(param_grid, results)
    ]
    return create_small_dataframe(
        spark, rows, "learning_rate double, frequency bigint, loss double"
    )


def _load_blocks_and_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, WordVectors]:
    return read_table(spark, data_dir, "token_blocks"), word_vectors(spark, data_dir)

"""Test full-size model queries against reference implementations on the sample tables."""

import numpy as np
import pytest
from pytest import approx

from seqframe.queries import clauses, examples, models
from tests import brute_force
from tests.brute_force import build_linear_features, pooled, fit_ridge
from tests.compare import fetch_rows
from tests.samples import collect_rows


@pytest.fixture(scope="module")
def tiny(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def weights(tiny):
    rows = fetch_rows("FROM model_weights", tiny)
    return {name: np.reshape(values, shape) for name, shape, values in rows}


@pytest.fixture(scope="module")
def entries(tiny):
    return dict(fetch_rows("FROM word_vectors", tiny))


def load_minibatches(data_dir):
    blocks = fetch_rows("FROM token_blocks", data_dir)
    vector_rows = fetch_rows("FROM word_vectors", data_dir)
    return list(
        brute_force.build_minibatches(blocks, dict(vector_rows), 300, 150).values()
    )


def test_saved_model_round_trips_exactly(spark, tiny, weights):
    actual = collect_rows(models.write_model(spark, tiny), "name", "row_idx", "col_idx")
    expected = [weight for name in sorted(weights) for weight in weights[name].flat]
    assert [weight for *_, weight in actual] == expected


def test_predictions_and_losses_match_brute_force(spark, tiny, weights, entries):
    contexts, targets = pooled(load_minibatches(tiny))
    outputs = np.array(
        [brute_force.predict(weights, 4, context) for context in contexts]
    )
    loss = np.mean((outputs - targets) ** 2)

    vector_rows = collect_rows(
        models.predict_next_vectors(spark, tiny), "block_id", "window_idx", "dim"
    )
    np.testing.assert_allclose(
        [row[3:] for row in vector_rows], np.c_[outputs.flat, targets.flat]
    )
    word_rows = collect_rows(
        models.predict_next_words(spark, tiny), "block_id", "window_idx", "word_rank"
    )
    assert [row[3] for row in word_rows] == [
        word
        for output in outputs
        for word, _ in brute_force.nearest(output, entries, 5)
    ]
    source_metrics = models.evaluate_model(spark, tiny).collect()
    assert sum(row.n_examples * row.loss for row in source_metrics) == approx(
        len(targets) * loss
    )
    assert models.approx_model_loss(spark, tiny).first() == approx(
        (*[len(targets)] * 2, loss)
    )


def test_continuations_match_brute_force(spark, tiny, weights, entries):
    expected = []
    for block_id, _, tokens in fetch_rows(
        "FROM token_blocks WHERE len(tokens) > 0 ORDER BY 1", tiny
    ):
        for step_no in (1, 2, 3):
            output = brute_force.predict(
                weights, 4, brute_force.embed(tokens[-300:], entries)
            )
            [(word, similarity)] = brute_force.nearest(output, entries, 1)
            expected.append((block_id, step_no, word, approx(similarity)))
            tokens.append(word)
    assert (
        collect_rows(models.generate_continuations(spark, tiny), "block_id", "step_no")
        == expected
    )


def test_linear_models_match_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    batches = load_minibatches(data_dir)
    contexts, y = pooled(batches)

    def compute_gradient(matrix, contexts, targets):
        x = build_linear_features(contexts)
        return 2 * x.T @ (x @ matrix - targets) / targets.size

    def train_reference(n_epochs, lr, averaging_interval):
        matrix = np.zeros((11, 10))
        for _ in range(n_epochs):
            matrix = brute_force.run_averaged_epoch(
                matrix, batches, compute_gradient, 10, averaging_interval, lr
            )
        return matrix

    def collect_weights(query):
        rows = collect_rows(query(spark, data_dir), "row_idx", "col_idx")
        return np.reshape([weight for *_, weight in rows], (11, 10))

    np.testing.assert_allclose(
        collect_weights(models.fit_linear_baseline),
        fit_ridge(build_linear_features(contexts), y),
    )
    np.testing.assert_allclose(
        collect_weights(models.train_linear_averaged), train_reference(10, 0.001, 5)
    )
    assert collect_rows(models.sweep_training_settings(spark, data_dir)) == [
        (
            lr,
            interval,
            approx(
                np.mean(
                    (
                        build_linear_features(contexts)
                        @ train_reference(2, lr, interval)
                        - y
                    )
                    ** 2
                ),
                1e-10,
            ),
        )
        for lr in (0.001, 0.1, 1)
        for interval in (1, 5, 10)
    ]
    (train_x, train_y), (val_x, val_y) = map(
        pooled, brute_force.train_validation_split(batches)
    )
    comparison_df = models.compare_context_lengths(spark, data_dir)
    assert collect_rows(comparison_df.select("context_len", "held_out_loss")) == [
        (
            c,
            approx(
                np.mean(
                    (
                        build_linear_features(val_x, c)
                        @ fit_ridge(build_linear_features(train_x, c), train_y)
                        - val_y
                    )
                    ** 2
                )
            ),
        )
        for c in (3, 30, 300)
    ]


def test_ten_epochs_on_text_folder_reduce_loss(spark, tiny):
    epochs = models.train_sequence_model(spark, tiny).collect()
    training_set_sql = examples.TRAINING_SET_FROM_TEXT_FOLDER_SQL
    [(n_examples,)] = fetch_rows(
        f"SELECT sum(len(labels)) FROM ({training_set_sql})", tiny
    )
    assert [row[:4] for row in epochs] == [
        (i, n_examples, 145_610, 0.001) for i in range(1, 11)
    ]
    assert 0 < epochs[-1].loss < epochs[0].loss


@pytest.fixture(scope="module")
def small_counts(tiny):
    """Return the minibatch and example counts for the small profile."""
    windows_cte = clauses.windows_cte("token_blocks", min_length=4, span=4, stride=2)
    return fetch_rows(
        f"WITH {windows_cte} SELECT count(DISTINCT block_id), count(*) FROM windows",
        tiny,
    )[0]


def test_training_with_validation_reduces_held_out_loss(spark, tiny, small_counts):
    run = models.train_with_validation(spark, tiny).first()
    assert run.n_train + run.n_held_out == small_counts[1]
    assert 0 < run.best_loss < run.start_loss


def test_step_log_covers_every_block_in_each_epoch(spark, tiny, small_counts):
    epochs = (
        models.train_with_step_log(spark, tiny)
        .groupBy("epoch")
        .sum("n_steps", "n_examples")
    )
    assert collect_rows(epochs, "epoch") == [(1, *small_counts), (2, *small_counts)]

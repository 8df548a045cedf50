"""Linear next-token models that serve as baselines for the neural network.

A model predicts xA, where x is a mean of context vectors followed by a bias term of 1. Its loss,
gradient and optimal fit depend on the examples only through their moments, a small Gram matrix.
Every job here therefore embeds the blocks once, regardless of the number of models or epochs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from seqframe.cluster import repartition_small_input
from seqframe.functions.numbers import div
from seqframe.operators import arrow
from seqframe.operators.embedding import EmbeddedBatch, WordVectors
from seqframe.operators.tensors import iter_block_examples, filter_blocks_with_examples
from seqframe.settings import Training, Windowing
from seqframe.sources.tables import create_small_dataframe
from seqframe.training.minibatches import is_held_out, rank_minibatches
from seqframe.training.totals import SUBTOTAL_SCHEMA, grand_total, subtotal

_MOMENTS_PER_PASS = 1 << 21


@dataclass(frozen=True)
class Moments:
    """The sum of z'z over all examples, where z = [x, y] = [context mean, 1, target vector]."""

    sums: np.ndarray

    @classmethod
    def of_mean(cls, sums: np.ndarray, mean_index: int, dims: int) -> Moments:
        """Extract the moments of one context mean from a matrix that covers several."""
        indices = np.r_[
            mean_index * dims : (mean_index + 1) * dims,
            len(sums) - dims - 1 : len(sums),
        ]
        return cls(sums[np.ix_(indices, indices)])

    @property
    def dims(self) -> int:
        return len(self.sums) // 2

    @property
    def n_examples(self) -> int:
        return round(self.sums[self.dims, self.dims])

    @property
    def mean_target(self) -> np.ndarray:
        return self.sums[self.dims, self.dims + 1 :] / max(self.n_examples, 1)

    def ridge_fit(self, penalty: float = 1.0) -> np.ndarray:
        """Return the A that minimises the summed squared error plus `penalty` * ||A||^2."""
        xx, xy = np.hsplit(self.sums[: self.dims + 1], [self.dims + 1])
        return np.linalg.solve(xx + penalty * np.eye(len(xx)), xy)

    def loss(self, weights: np.ndarray) -> float | None:
        """Return the mean squared error over examples and dimensions, or None without examples."""
        if not self.n_examples:
            return None
        residual_map = np.vstack([weights, -np.eye(self.dims)])
        squared_error = float(np.vdot(residual_map, self.sums @ residual_map))
        return max(squared_error, 0.0) / (self.n_examples * self.dims)


def build_linear_examples(
    blocks: DataFrame,
    vectors: WordVectors,
    windowing: Windowing,
    context_lens: Sequence[int],
) -> DataFrame:
    """Return each `block_id` with its `examples` array.

    An example concatenates the mean of the last c context vectors for each c in `context_lens`,
    a bias term of 1, and the target vector.
    """
    if not all(1 <= c <= windowing.context for c in context_lens):
        raise ValueError(
            f"context lengths must lie in 1..{windowing.context}: {context_lens}"
        )

    def build_example_matrix(contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        means = [contexts[:, -c:].mean(axis=1) for c in context_lens]
        return np.hstack([*means, np.ones((len(targets), 1)), targets])

    def add_examples_column(
        batches: Iterator[EmbeddedBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            minibatches = [
                build_example_matrix(*examples)
                for examples in iter_block_examples(batch, windowing)
            ]
            examples = arrow.from_matrix(np.concatenate(minibatches))
            yield arrow.extend(
                batch.rows,
                examples=arrow.to_list_array(examples, [*map(len, minibatches)]),
            )

    blocks = repartition_small_input(
        filter_blocks_with_examples(blocks.select("block_id", "tokens"), windowing)
    )
    embedded = vectors.attach(blocks, ["block_id"])
    return embedded.map(
        add_examples_column, embedded.schema_with("examples array<array<double>>")
    )


def fit_ridge(
    blocks: DataFrame, vectors: WordVectors, windowing: Windowing
) -> np.ndarray:
    """Fit a ridge regression from the mean context vector to the next token's vector."""
    examples = build_linear_examples(blocks, vectors, windowing, [windowing.context])
    return Moments(_sum_moments(examples, 1, vectors.dims)[0]).ridge_fit()


def compute_baseline_losses(
    blocks: DataFrame, vectors: WordVectors, windowing: Windowing
) -> DataFrame:
    """Compute the losses of four trivial predictors that a trained model should outperform."""
    dims = vectors.dims
    examples = build_linear_examples(blocks, vectors, windowing, [1, windowing.context])
    sums, _ = _sum_moments(examples, 2, dims)
    last_moments = Moments.of_mean(sums, 0, dims)
    mean_moments = Moments.of_mean(sums, 1, dims)
    losses = {
        "zero": mean_moments.loss(np.zeros((dims + 1, dims))),
        "last_token": last_moments.loss(np.eye(dims + 1, dims)),
        "context_mean": mean_moments.loss(np.eye(dims + 1, dims)),
        "target_mean": mean_moments.loss(
            np.vstack([np.zeros((dims, dims)), mean_moments.mean_target])
        ),
    }
    rows = [(name, mean_moments.n_examples, loss) for name, loss in losses.items()]
    return create_small_dataframe(
        blocks.sparkSession, rows, "baseline string, n_examples bigint, loss double"
    )


def compare_context_lengths(
    blocks: DataFrame,
    vectors: WordVectors,
    windowing: Windowing,
    context_lens: Sequence[int],
) -> DataFrame:
    """Fit one model per context length on the same targets and evaluate it on held-out blocks."""
    examples = (
        build_linear_examples(blocks, vectors, windowing, context_lens)
        .join(rank_minibatches(blocks, windowing), "block_id")
        .withColumn("held_out", is_held_out())
    )
    sums_by_split = _sum_moments(examples, len(context_lens), vectors.dims)
    rows = []
    for mean_index, context_len in enumerate(context_lens):
        train, held_out = (
            Moments.of_mean(sums, mean_index, vectors.dims) for sums in sums_by_split
        )
        weights = train.ridge_fit()
        counts = train.n_examples, held_out.n_examples
        rows.append((context_len, *counts, train.loss(weights), held_out.loss(weights)))
    schema = (
        "context_len bigint, n_train bigint, n_held_out bigint, "
        "train_loss double, held_out_loss double"
    )
    return create_small_dataframe(blocks.sparkSession, rows, schema)


def train_with_parameter_averaging(
    blocks: DataFrame,
    vectors: WordVectors,
    windowing: Windowing,
    configs: Sequence[Training],
) -> list[tuple[np.ndarray, float | None]]:
    """Train a zero-initialised A by parameter averaging and return (A, loss) for each config.

    A gradient step on squared error is an affine function of A. So is a worker's sequence of local
    steps, and so is the mean over workers. The cluster therefore aggregates each round's update
    once, and the epochs of all configs are replayed from those small matrices without further
    passes over the data.
    """
    batches_per_worker = configs[0].batches_per_worker
    if batches_per_worker is None or any(
        config.batches_per_worker != batches_per_worker for config in configs
    ):
        raise ValueError("all settings must name the same batches_per_worker")
    workers = (
        build_linear_examples(blocks, vectors, windowing, [windowing.context])
        .join(rank_minibatches(blocks, windowing), "block_id")
        .groupBy(div("rank", batches_per_worker).alias("worker"))
        .agg(
            expr(
                "sort_array(collect_list(struct(rank, examples))).examples AS minibatches"
            )
        )
    )
    dims = vectors.dims
    moments, updates_by_config = _compute_mean_updates(
        workers, configs, batches_per_worker, dims
    )

    results = []
    for config, round_updates in zip(configs, updates_by_config):
        weights = np.zeros((dims + 1, dims))
        for _ in range(config.epochs):
            for update in round_updates:
                weights += update @ np.vstack([weights, -np.eye(dims)])
        results.append((weights, moments.loss(weights)))
    return results


def matrix_to_dataframe(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Convert a weight matrix to a DataFrame with one row per entry."""
    rows = [(row, column, weight) for (row, column), weight in np.ndenumerate(matrix)]
    return create_small_dataframe(
        spark, rows, "row_idx bigint, col_idx bigint, weight double"
    )


def _sum_moments(examples: DataFrame, n_means: int, dims: int) -> np.ndarray:
    """Sum the moments separately for the training rows and the rows marked `held_out`."""
    width = (n_means + 1) * dims + 1

    def sum_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, width, width))
        for batch in batches:
            held_out = batch["held_out"].to_numpy(zero_copy_only=False)
            for split, mask in enumerate([~held_out, held_out]):
                z = arrow.to_matrix(batch["examples"].filter(mask).flatten(), width)
                sums[split] += z.T @ z
        yield subtotal(sums)

    if "held_out" not in examples.columns:
        examples = examples.withColumn("held_out", lit(False))
    subtotals = examples.select("held_out", "examples").mapInArrow(
        sum_partition_moments, SUBTOTAL_SCHEMA
    )
    return grand_total(subtotals, (2, width, width))[0]


def _compute_mean_updates(
    workers: DataFrame, configs: Sequence[Training], batches_per_worker: int, dims: int
) -> tuple[Moments, list[np.ndarray]]:
    """Return the overall moments and, per config and round, the active workers' mean update C."""
    width = 2 * dims + 1
    round_starts = [
        range(0, batches_per_worker, config.frequency) for config in configs
    ]
    shapes = [(width, width), (batches_per_worker,)]
    shapes += [(len(starts), dims + 1, width) for starts in round_starts]

    def sum_partition_updates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums, workers_per_step, *update_sums = (np.zeros(shape) for shape in shapes)
        for moments in _iter_worker_moments(batches, batches_per_worker, width):
            sums += moments.sum(axis=(0, 1))
            workers_per_step += (moments[:, :, dims, dims] > 0).sum(axis=0)
            for config, starts, update_sum in zip(configs, round_starts, update_sums):
                rounds = np.split(moments, starts[1:], axis=1)
                update_sum += [
                    _sum_worker_updates(round_moments, config.learning_rate)
                    for round_moments in rounds
                ]
        yield subtotal(sums, workers_per_step, *update_sums)

    subtotals = workers.mapInArrow(sum_partition_updates, SUBTOTAL_SCHEMA)
    sums, workers_per_step, *update_sums = grand_total(subtotals, *shapes)
    n_workers = np.maximum(workers_per_step, 1).reshape(-1, 1, 1)
    return Moments(sums), [
        update_sum / n_workers[starts]
        for update_sum, starts in zip(update_sums, round_starts)
    ]


def _iter_worker_moments(
    batches: Iterator[pa.RecordBatch], batches_per_worker: int, width: int
) -> Iterator[np.ndarray]:
    """Yield moments [worker, step, :, :] in chunks of workers, zero-padding missing steps."""
    chunk_size = _MOMENTS_PER_PASS // (batches_per_worker * width * width) + 1
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            workers = batch["minibatches"].slice(start, chunk_size)
            minibatches = workers.flatten()
            examples = arrow.to_matrix(minibatches.flatten(), width)
            end_offsets = np.cumsum(minibatches.value_lengths())
            step_mask = (
                np.arange(batches_per_worker)
                < workers.value_lengths().to_numpy()[:, None]
            )
            moments = np.zeros((len(workers), batches_per_worker, width, width))
            moments[step_mask] = [z.T @ z for z in np.split(examples, end_offsets[:-1])]
            yield moments


def _sum_worker_updates(round_moments: np.ndarray, learning_rate: float) -> np.ndarray:
    """Sum the workers' updates C for one round, where local steps map A to A + C [A; -I].

    A minibatch's gradient at A is S [A; -I], where S is the scaled top rows of its moments. With
    S' the left columns of S, a step therefore updates C to C - learning_rate * (S + S' C).
    """
    n_workers, _, width, _ = round_moments.shape
    dims = width // 2
    updates = np.zeros((n_workers, dims + 1, width))
    for moments in round_moments.swapaxes(0, 1):
        n_values = np.maximum(moments[:, dims, dims], 1)[:, None, None] * dims
        grad_coeffs = moments[:, : dims + 1] * (2 / n_values)
        updates -= learning_rate * (
            grad_coeffs + grad_coeffs[:, :, : dims + 1] @ updates
        )
    return updates.sum(axis=0)

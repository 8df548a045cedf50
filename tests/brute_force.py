"""Brute-force reference implementations that share no code with the library."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence

import numpy as np


def split_tokens(line: str | None) -> list[str]:
    if not line:
        return [] if line is None else [""]
    tokens = re.split("[^a-z0-9_]+", line.lower())
    while tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def tokenize(text: str | None) -> list[str]:
    return re.findall("[a-z0-9_]+", (text or "").lower())


def split_into_chunks(items: Sequence, size: int) -> list:
    return [items[start : start + size] for start in range(0, len(items), size)]


def sliding_windows(
    items: Sequence | None, context: int, overlap: int, short_policy: str = "drop"
) -> list[tuple]:
    """Return (start, window) pairs, sliding forward until a window reaches the end."""
    if not items:
        return []
    if len(items) <= context:
        padded = [*items, *[None] * (context + 1 - len(items))]
        return {"drop": [], "keep": [(0, items)], "pad": [(0, padded)]}[short_policy]
    windows, start = [], 0
    while start + context + 1 < len(items):
        windows.append((start, items[start : start + context + 1]))
        start += context - overlap
    return [*windows, (len(items) - context - 1, items[-context - 1 :])]


def embed(tokens: Sequence, vectors: dict) -> np.ndarray:
    dims = len(next(iter(vectors.values())))
    return np.array([vectors.get(token, [0.0] * dims) for token in tokens]).reshape(
        -1, dims
    )


def build_minibatches(
    blocks: Sequence[tuple],
    vectors: dict,
    context: int,
    overlap: int,
    short_policy: str = "drop",
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return contexts [example, time, dimension] and targets per block with examples, in id order."""
    minibatches = {}
    for block_id, *_, tokens in sorted(blocks, key=lambda block: block[0]):
        windows = np.array(
            [
                embed(w, vectors)
                for _, w in sliding_windows(tokens, context, overlap, short_policy)
            ]
        )
        if len(windows):
            minibatches[block_id] = windows[:, :context], windows[:, -1]
    return minibatches


def predict(
    params: dict[str, np.ndarray], n_heads: int, context: np.ndarray
) -> np.ndarray:
    """Run the forward pass for one context. Accepts complex weights for `complex_step_gradient`."""

    def sigmoid(z):
        return 1 / (1 + np.exp(-z))

    state = cell = np.zeros(len(params["lstm_u"]))
    states = []
    for x in context:
        i, f, g, o = np.split(
            x @ params["lstm_w"] + state @ params["lstm_u"] + params["lstm_b"], 4
        )
        cell = sigmoid(f) * cell + sigmoid(i) * np.tanh(g)
        state = sigmoid(o) * np.tanh(cell)
        states.append(state)
    head_outputs = []
    for q, k, v in zip(
        *(
            np.hsplit(states @ params[f"attn_{projection}"], n_heads)
            for projection in "qkv"
        )
    ):
        scores = np.exp(q @ k.T / np.sqrt(q.shape[1]))
        head_outputs.append(scores / scores.sum(axis=1, keepdims=True) @ v)
    dense = (
        np.hstack(head_outputs) @ params["attn_o"] @ params["dense_w"]
        + params["dense_b"]
    )
    return (dense * (dense.real > 0)).mean(axis=0) @ params["out_w"] + params["out_b"]


def network_loss(network, weights: np.ndarray, contexts, targets) -> float:
    params = network.tensors(weights)
    return np.mean(
        [
            (predict(params, network.heads, x) - y) ** 2
            for x, y in zip(contexts, targets)
        ]
    )


def complex_step_gradient(
    loss_fn: Callable[[np.ndarray], float], weights: np.ndarray
) -> np.ndarray:
    """Compute the complex-step gradient, exact up to rounding (Squire and Trapp 1998)."""
    perturbations = 1e-30j * np.eye(weights.size).reshape(-1, *weights.shape)
    return np.reshape(
        [loss_fn(weights + delta).imag * 1e30 for delta in perturbations], weights.shape
    )


def run_averaged_epoch(
    weights: np.ndarray,
    batches: Sequence,
    gradient_fn: Callable,
    batches_per_worker: int,
    frequency: int,
    learning_rate: float,
) -> np.ndarray:
    """Sequentially simulate one epoch of local gradient descent with parameter averaging."""
    workers = split_into_chunks(batches, batches_per_worker)
    for start in range(0, batches_per_worker, frequency):
        worker_weights = []
        for round_batches in filter(
            None, (worker[start : start + frequency] for worker in workers)
        ):
            local_weights = weights
            for batch in round_batches:
                local_weights = local_weights - learning_rate * gradient_fn(
                    local_weights, *batch
                )
            worker_weights.append(local_weights)
        weights = np.mean(worker_weights, axis=0) if worker_weights else weights
    return weights


def nearest(query: np.ndarray, vectors: dict, k: int) -> list[tuple[str, float]]:
    def cosine_similarity(vector):
        return (
            query @ vector / np.linalg.norm(query) / np.linalg.norm(vector)
            if query.any()
            else 0
        )

    similarities = [
        (word, cosine_similarity(vector))
        for word, vector in vectors.items()
        if any(vector)
    ]
    return sorted(similarities, key=lambda pair: (-pair[1], pair[0].encode()))[:k]


def train_validation_split(batches: Sequence) -> tuple[list, list]:
    """Return (training, validation) minibatches, holding out every fifth starting at index 0."""
    return [batch for i, batch in enumerate(batches) if i % 5], list(batches[::5])


def pooled(batches: Iterable[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate all minibatches into a single (contexts, targets) pair."""
    contexts, targets = zip(*batches)
    return np.concatenate(contexts), np.concatenate(targets)


def build_linear_features(
    contexts: np.ndarray, context_len: int | None = None
) -> np.ndarray:
    """Average the last `context_len` vectors of each context (default: all) and append a bias of 1."""
    means = contexts[:, -(context_len or contexts.shape[1]) :].mean(axis=1)
    return np.hstack([means, np.ones((len(contexts), 1))])


def fit_ridge(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit ridge regression by least squares, adding one example per weight row as the L2 penalty."""
    n_features = x.shape[1]
    return np.linalg.lstsq(
        np.vstack([x, np.eye(n_features)]), np.pad(y, ((0, n_features), (0, 0)))
    )[0]

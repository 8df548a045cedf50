"""Builders for small test datasets. All text is synthetic."""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from seqframe.operators.embedding import WordVectors
from seqframe.sources.tables import SCHEMAS, create_small_dataframe

DIMS = 3

VECTORS = {
    f"w{i}": np.random.default_rng(i).normal(size=DIMS).round(3).tolist()
    for i in range(14)
}
VECTORS |= {
    "nil": [0.0] * DIMS,
    "Twin": VECTORS["w3"],
    "twin": VECTORS["w3"],
    "été": VECTORS["w3"],
}
OOV_TOKENS = ["", "W1", "rare", "rarer"]


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, SCHEMAS[name])


def word_vectors(spark: SparkSession) -> WordVectors:
    return WordVectors(table(spark, "word_vectors", VECTORS.items()), DIMS)


def timestamp_at(seconds: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def tokens(n: int, seed: int) -> list[str]:
    """Return `n` random tokens, skewed so that one word accounts for over half of them."""
    return random.Random(seed).choices([*VECTORS, *OOV_TOKENS, *["w0"] * 30], k=n)


def make_block_rows() -> list[tuple]:
    """Return shuffled `token_blocks` rows with non-contiguous IDs and edge-case lengths."""
    lengths = [11, 0, 1, 4, 5, 6, 9, 30, 3, 12, 7, 8, 13, 5, 10, 6, 17]
    sources = ["books", None, "news"]
    rows = [(3 * i - 6, sources[i % 3], tokens(n, i)) for i, n in enumerate(lengths)]
    rows += [
        (100, "books", None),
        (101, "blank", ["rare"] * 7),
        (5_000_000_000, None, rows[0][2]),
    ]
    random.Random(0).shuffle(rows)
    return rows


def make_line_rows() -> list[tuple]:
    """Return shuffled `corpus_lines` rows, skewed to one file, with duplicates, gaps and edge-case texts."""
    rng = random.Random(1)
    edge_case_texts = [
        "",
        "...",
        " lead",
        None,
        "Don't STOP",
        "Été ça",
        "a_b 3.5",
        " ".join(tokens(40, 0)),
    ]
    line_nos_by_path = {
        "b/big.txt": sorted(rng.sample(range(9000), 60)),
        "B/upper.txt": [0, 1, 2, 5],
        "é/accent name.txt": [255, 256, 257],
        "loose": [3],
    }
    rows = []
    for path, line_nos in line_nos_by_path.items():
        for line_no in line_nos:
            text = (
                edge_case_texts.pop()
                if edge_case_texts and rng.random() < 0.3
                else " ".join(tokens(3, line_no))
            )
            written_at = (
                timestamp_at(rng.randrange(9000)) if rng.random() < 0.8 else None
            )
            rows.append(
                (path, line_no, text, written_at, timestamp_at(600 * rng.randrange(12)))
            )
    rows += [
        ("c/no words.txt", 0, "?!", None, timestamp_at(0)),
        *rng.sample(rows, 8),
        *[rows[4]] * 30,
    ]
    rng.shuffle(rows)
    return rows


def make_run_rows() -> list[tuple]:
    """Return `train_runs` rows for valid, interrupted, tied and invalid runs. Run 9 is omitted."""
    sizes = [(10, 3, 1, 3)] * 3 + [(None, 3, 1, 3)] * 2
    sizes += [(10, 3, 3, 3), (2, 3, 0, 3), (3, 3, 2, 0)]
    worker_counts = [2, 3, None, 1, 2, 0, 2, 2]
    return [
        (
            run_id,
            *size,
            n_workers,
            timestamp_at(0),
            None if run_id == 2 else timestamp_at(900.0007),
        )
        for run_id, (size, n_workers) in enumerate(zip(sizes, worker_counts), start=1)
    ] + [
        (20, 3, 3, 0, 1, 1, timestamp_at(0), None),
        (21, 2**31 - 1, 7, 6, 2**31 - 1, 1, timestamp_at(0), None),
    ]


def make_step_rows() -> list[tuple]:
    """Return shuffled `worker_steps` rows with duplicates, retries, missing epochs and invalid losses."""
    rng, rows = random.Random(2), []
    for run_id, worker in itertools.product([1, 2, 3, 4, 5, 9], range(2)):
        elapsed_seconds = 0
        for iteration in rng.sample(range(40), 14):
            for attempt in range(rng.choice([1, 1, 3])):
                elapsed_seconds += rng.choice([0, 1.5, 59, 60, 60.000001, 200])
                invalid_losses = (
                    [None, math.nan, -math.inf] if run_id in (2, 3) else [None]
                )
                loss = (
                    0.25
                    if run_id in (4, 5)
                    else rng.choice([*invalid_losses, *[rng.random()] * 9])
                )
                step_indices = (
                    iteration,
                    attempt,
                    2 * (iteration // 15) + 1,
                    iteration // 5,
                )
                metrics = (
                    rng.randint(1, 6),
                    loss,
                    rng.choice([0.001, 0.0005]),
                    timestamp_at(elapsed_seconds),
                )
                rows.append(
                    (
                        run_id,
                        worker,
                        *step_indices,
                        *metrics,
                        rng.choice([None, 0, 7, 7, 1200]),
                    )
                )
    rows += [*rng.sample(rows, 20), *[rows[0]] * 100]
    rng.shuffle(rows)
    return rows


def make_worker_weight_rows() -> list[tuple]:
    """Return shuffled `worker_weights` rows with duplicates, unknown workers and invalid arrays."""
    rng, rows = random.Random(4), []
    shapes = {"matrix": [5, 7], "bias": [16], "scalar": []}
    for run_id, round_no, worker in itertools.product(
        [1, 2, 3, 6, 9], [0, 1, 3, 4], range(-1, 3)
    ):
        for name, shape in shapes.items():
            weights = [rng.uniform(-1, 1) for _ in range(math.prod(shape))]
            if round_no in (1, 4) and rng.random() < 0.3:
                truncated = weights[1:]
                weights = rng.choice(
                    [None, truncated, [math.nan, *truncated], [*truncated, -math.inf]]
                )
            rows.append(
                (
                    run_id,
                    round_no,
                    worker,
                    name,
                    shape,
                    weights,
                    timestamp_at(rng.randrange(999)),
                )
            )
    rows += [*rng.sample(rows, 20), *[rows[3]] * 100]
    rng.shuffle(rows)
    return rows


def collect_rows(df: DataFrame, *order_by: str) -> list[tuple]:
    """Collect the DataFrame's rows as plain tuples, with timestamps in UTC."""
    arrow_table = df.toArrow()
    if order_by:
        arrow_table = arrow_table.sort_by([(name, "ascending") for name in order_by])
    return [tuple(row.values()) for row in arrow_table.to_pylist()]

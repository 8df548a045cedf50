"""Conversion of token blocks to training tensors, with one minibatch per block."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, arrays_zip, col, posexplode

from seqframe.operators import arrow
from seqframe.operators.embedding import EmbeddedBatch, WordVectors
from seqframe.settings import Windowing

_TENSOR_COLUMNS = "n_examples bigint, features array<array<array<double>>>, labels array<array<double>>"


def filter_blocks_with_examples(blocks: DataFrame, windowing: Windowing) -> DataFrame:
    """Keep the blocks with enough `tokens` for at least one example."""
    return blocks.filter(array_size("tokens") >= windowing.min_length)


def extract_examples(
    vectors: np.ndarray, windowing: Windowing
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's contexts [example, time, dimension] and targets [example, dimension].

    The windows match `anchored_windows`, but are extracted after the embedding lookup so that a
    token in several contexts is transferred and looked up only once.
    """
    if windowing.short == "pad" and len(vectors) < windowing.span:
        vectors = np.pad(vectors, ((0, windowing.span - len(vectors)), (0, 0)))
    last_start = len(vectors) - windowing.span
    if last_start < 0:
        return vectors[None], vectors[-1:]
    starts = np.append(np.arange(0, last_start, windowing.stride), last_start)
    contexts = vectors.take(starts[:, None] + np.arange(windowing.context), axis=0)
    return contexts, vectors[starts + windowing.context]


def iter_block_examples(
    batch: EmbeddedBatch, windowing: Windowing
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the result of `extract_examples` for each row of the batch."""
    for vectors in np.split(batch.vectors, batch.starts[1:]):
        yield extract_examples(vectors, windowing)


def to_tensors(
    blocks: DataFrame,
    vectors: WordVectors,
    windowing: Windowing,
    **extra_columns: Column,
) -> DataFrame:
    """Replace each block's `tokens` with its minibatch, dropping blocks without examples.

    A minibatch consists of `n_examples`, `features` [example, dimension, time] and `labels`
    [example, dimension]. `extra_columns` are computed after the lookup, so they are not shuffled.
    """

    def build_minibatches(batches: Iterator[EmbeddedBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contexts, targets = zip(*iter_block_examples(batch, windowing))
            counts, steps, dims = np.array([context.shape for context in contexts]).T
            values = np.concatenate(
                [context.swapaxes(1, 2).ravel() for context in contexts]
            )
            series = arrow.to_list_array(values, np.repeat(steps, counts * dims))
            yield arrow.extend(
                batch.rows,
                n_examples=counts,
                features=arrow.to_list_array(
                    arrow.to_list_array(series, np.repeat(dims, counts)), counts
                ),
                labels=arrow.to_list_array(
                    arrow.from_matrix(np.concatenate(targets)), counts
                ),
            )

    embeddable = vectors.attach(
        filter_blocks_with_examples(blocks, windowing), ["block_id"]
    )
    embeddable = replace(embeddable, rows=embeddable.rows.withColumns(extra_columns))
    return embeddable.map(
        build_minibatches,
        embeddable.schema_with(_TENSOR_COLUMNS),
        windowing.context // windowing.stride,
    )


def unstack_examples(minibatches: DataFrame) -> DataFrame:
    """Return one row per example: `block_id`, `window_idx`, `features` [dimension, time], `label`."""
    examples = posexplode(arrays_zip("features", "labels")).alias(
        "window_idx", "example"
    )
    return minibatches.select("block_id", examples).select(
        "block_id",
        col("window_idx").cast("long"),
        "example.features",
        col("example.labels").alias("label"),
    )

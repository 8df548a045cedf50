import numpy as np
import pytest

from seqframe import Windowing
from seqframe.operators import neighbours
from seqframe.sources.tables import create_small_dataframe
from tests import brute_force, samples
from tests.samples import VECTORS, collect_rows

WINDOWING = Windowing(4, 1)
EXAMPLES = [
    (block_id, k, source, window)
    for block_id, source, tokens in sorted(samples.make_block_rows())
    for k, (_, window) in enumerate(brute_force.sliding_windows(tokens, 4, 1))
]


@pytest.fixture
def blocks(spark):
    return samples.table(spark, "token_blocks", samples.make_block_rows())


@pytest.mark.parametrize("k", [1, 3, 99])
def test_ties_and_zero_vector_queries_rank_words_lexicographically(
    spark, any_vectors, k, monkeypatch
):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_TILE", 2)
    monkeypatch.setattr(neighbours, "_SCORES_PER_PASS", 1)
    queries = [VECTORS["w3"], [0.0, 0.0, 0.0], [-x for x in VECTORS["w3"]]]
    queries_df = create_small_dataframe(
        spark, enumerate(queries), "i int, predicted array<double>"
    ).coalesce(1)
    actual = collect_rows(
        neighbours.WordSearch(any_vectors).nearest(queries_df, ["i"], k), "i"
    )
    assert [[match["word"] for match in matches] for _, matches in actual] == [
        [word for word, _ in brute_force.nearest(np.array(query), VECTORS, k)]
        for query in queries
    ]

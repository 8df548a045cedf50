import numpy as np
import pytest
from pyspark.errors import PySparkException

from seqframe import Windowing
from seqframe.operators import embedding
from seqframe.operators.embedding import WordVectors, embed_blocks, embed_tokens
from seqframe.operators.tensors import to_tensors
from seqframe.settings import PROFILES
from seqframe.sources.tables import create_small_dataframe
from tests import brute_force, samples
from tests.samples import VECTORS, collect_rows

BLOCKS = sorted(samples.make_block_rows())


@pytest.fixture
def blocks(spark):
    return samples.table(spark, "token_blocks", samples.make_block_rows()).drop(
        "source"
    )


def test_oov_tokens_get_zero_vectors_and_known_zero_vectors_are_not_oov(
    spark, any_vectors
):
    tokens = [*samples.tokens(80, 0), "nil", "W1", ""]
    tokens_df = create_small_dataframe(spark, enumerate(tokens), "i int, token string")
    assert collect_rows(embed_tokens(tokens_df, any_vectors), "i") == [
        (i, token, token not in VECTORS, VECTORS.get(token, [0, 0, 0]))
        for i, token in enumerate(tokens)
    ]


@pytest.mark.parametrize("values_per_batch", [1 << 19, 20])
def test_embed_blocks_preserves_token_order(
    blocks, any_vectors, values_per_batch, monkeypatch
):
    monkeypatch.setattr(embedding, "_VALUES_PER_BATCH", values_per_batch)
    expected = []
    for block_id, _, tokens in BLOCKS:
        tokens = tokens or []
        n_oov = sum(token not in VECTORS for token in tokens)
        expected.append(
            (block_id, len(tokens), n_oov, brute_force.embed(tokens, VECTORS).tolist())
        )
    assert (
        collect_rows(embed_blocks(blocks.coalesce(2), any_vectors), "block_id")
        == expected
    )


def test_frequent_word_is_broadcast_and_rare_words_are_joined(spark, any_vectors):
    rows = [(i, None, ["w0", "w0"]) for i in range(9)] + [
        (9, None, ["w1", "w0", "rare"])
    ]
    embedded_df = embed_blocks(samples.table(spark, "token_blocks", rows), any_vectors)
    expected = [brute_force.embed(tokens, VECTORS).tolist() for *_, tokens in rows]
    assert [row[-1] for row in collect_rows(embedded_df, "block_id")] == expected


def test_all_tokens_are_oov_with_empty_vocabulary(spark, blocks):
    empty_vectors = WordVectors(samples.table(spark, "word_vectors", []), 3)
    assert embed_blocks(blocks, empty_vectors).filter("n_oov <> n_tokens").count() == 0


def test_rejects_vectors_with_wrong_dimension(spark, blocks):
    invalid_vectors = WordVectors(
        samples.table(spark, "word_vectors", [("w0", [1.0, 2.0])]), 3
    )
    with pytest.raises(PySparkException, match="'w0' does not hold 3 numbers"):
        embed_blocks(blocks, invalid_vectors).collect()


@pytest.mark.parametrize("short", ["drop", "pad", "keep"])
def test_feature_axes_are_example_dimension_time(blocks, any_vectors, short):
    minibatches = brute_force.build_minibatches(BLOCKS, VECTORS, 4, 1, short)
    expected = [
        (block_id, len(targets), contexts.swapaxes(1, 2).tolist(), targets.tolist())
        for block_id, (contexts, targets) in minibatches.items()
    ]
    assert (
        collect_rows(
            to_tensors(blocks, any_vectors, Windowing(4, 1, short)), "block_id"
        )
        == expected
    )


def test_small_profile_yields_four_examples_from_ten_tokens(spark, vectors):
    block = samples.table(spark, "token_blocks", [(0, None, samples.tokens(10, 0))])
    minibatch = to_tensors(block, vectors, PROFILES["small"].windowing).first()
    assert (np.shape(minibatch.features), np.shape(minibatch.labels)) == (
        (4, 3, 3),
        (4, 3),
    )

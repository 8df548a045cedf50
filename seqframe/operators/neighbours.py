"""Exact nearest-neighbour search over word vectors, using cosine similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    flatten,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, StructType

from seqframe.cluster import checkpoint
from seqframe.operators import arrow
from seqframe.operators.embedding import WordVectors

_QUERIES_PER_TILE = 200_000
_SCORES_PER_PASS = 1 << 20
# Well above a matrix product's rounding error, so that all tied words remain candidates.
_ROUNDING_MARGIN = 1e-9


class WordSearch:
    """Top-k word similarity search. Ties are broken by word, in ascending byte order.

    Words with a zero vector are excluded, and a zero query has similarity 0 to every word.
    A vocabulary within the broadcast limit is broadcast to the query partitions. A larger one is
    sharded: each task searches one shard for one bounded group of queries, and only the top k
    words per query and shard are shuffled to the final merge.
    """

    MATCHES = ArrayType(StructType().add("similarity", "double").add("word", "string"))

    def __init__(self, vectors: WordVectors):
        self.vectors = vectors
        self.candidates = vectors.table.filter(
            "array_max(vector) <> 0 OR array_min(vector) <> 0"
        )

    def nearest(self, queries: DataFrame, key: Sequence[str], k: int) -> DataFrame:
        """Replace `predicted` with `nearest`, an array of (`similarity`, `word`), best first."""
        if k < 1:
            raise ValueError(f"k must be positive, got {k}")
        schema = StructType([*queries.drop("predicted").schema]).add(
            "nearest", self.MATCHES
        )
        if not self.vectors.entries.fits:
            return self._nearest_in_shards(queries, key, k, schema)
        vocabulary = self._whole_vocabulary

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (_search_batch(batch, *vocabulary.value, k) for batch in batches)

        return queries.mapInArrow(search_partition, schema)

    def _nearest_in_shards(
        self, queries: DataFrame, key: Sequence[str], k: int, schema: StructType
    ) -> DataFrame:
        dims = self.vectors.dims
        entries = self.vectors.entries
        queries = checkpoint(queries)
        n_groups = queries.count() // _QUERIES_PER_TILE + 1
        n_shards = math.ceil(entries.n_bytes / entries.budget)

        def search_shard(group: pa.Table, shard: pa.Table) -> pa.Table:
            group = group.drop_columns(["_group", "_shard"])
            vocabulary = _prepare_vocabulary(shard, dims)
            return pa.Table.from_batches(
                [_search_batch(arrow.as_batch(group), *vocabulary, k)]
            )

        query_groups = _assign_tiles(
            queries, key, "_group", n_groups, "_shard", n_shards
        )
        shards = _assign_tiles(
            self.candidates, ["word"], "_shard", n_shards, "_group", n_groups
        )
        shard_matches = (
            query_groups.groupBy("_group", "_shard")
            .cogroup(shards.groupBy("_group", "_shard"))
            .applyInArrow(search_shard, schema)
        )
        sortable_matches = transform(
            flatten(collect_list("nearest")),
            lambda match: struct(-match["similarity"], match.alias("match")),
        )
        top_k = F.slice(sort_array(sortable_matches), 1, k)["match"]
        return shard_matches.groupBy(*schema.names[:-1]).agg(top_k.alias("nearest"))

    @cached_property
    def _whole_vocabulary(self) -> Broadcast:
        vocabulary = _prepare_vocabulary(self.candidates.toArrow(), self.vectors.dims)
        return self.candidates.sparkSession.sparkContext.broadcast(vocabulary)


def _assign_tiles(
    rows: DataFrame,
    key: Sequence[str],
    bucket_col: str,
    n_buckets: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Hash each row into a bucket and replicate it for every bucket on the other cogroup side."""
    return rows.withColumn(bucket_col, pmod(F.hash(*key), lit(n_buckets))).withColumn(
        replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize rows, scaling by the max norm first to avoid overflow and underflow."""
    for order in (np.inf, 2):
        norms = np.linalg.norm(matrix, order, axis=1, keepdims=True)
        matrix = matrix / np.where(norms == 0, 1, norms)
    return matrix


def _prepare_vocabulary(entries: pa.Table, dims: int) -> tuple[pa.Array, np.ndarray]:
    """Return the words sorted in byte order and their unit vectors."""
    sorted_entries = arrow.as_batch(entries.sort_by("word"))
    return sorted_entries["word"], _normalize_rows(
        arrow.to_matrix(sorted_entries["vector"], dims)
    )


def _search_batch(
    batch: pa.RecordBatch, words: pa.Array, unit_vectors: np.ndarray, k: int
) -> pa.RecordBatch:
    queries = _normalize_rows(
        arrow.to_matrix(batch["predicted"], unit_vectors.shape[1])
    )
    k = min(k, len(words))
    word_indices = np.zeros((len(queries), k), np.int64)
    similarity = np.zeros((len(queries), k))
    if k:
        chunk_size = _SCORES_PER_PASS // len(words) + 1
        for start in range(0, len(queries), chunk_size):
            chunk = slice(start, start + chunk_size)
            word_indices[chunk], similarity[chunk] = _find_top_k(
                queries[chunk], unit_vectors, k
            )
    matches = pa.StructArray.from_arrays(
        [pa.array(similarity.ravel()), words.take(word_indices.ravel())],
        ["similarity", "word"],
    )
    nearest = arrow.to_list_array(matches, np.full(len(queries), k))
    return arrow.extend(batch.drop_columns("predicted"), nearest=nearest)


def _find_top_k(
    queries: np.ndarray, unit_vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and similarities of the top k words for each query.

    A matrix product can round identical vectors differently depending on their position, so it
    only selects candidates. These are then rescored pairwise so that identical vectors tie exactly.
    """
    scores = queries @ unit_vectors.T
    cutoff = np.partition(scores, -k, axis=1)[:, -k, None] - _ROUNDING_MARGIN
    query_indices, word_indices = np.nonzero(scores >= cutoff)
    exact_scores = (queries[query_indices] * unit_vectors[word_indices]).sum(axis=1)
    order = np.lexsort((word_indices, -exact_scores, query_indices))
    top_k = order[
        np.searchsorted(query_indices, np.arange(len(queries)))[:, None] + np.arange(k)
    ]
    return word_indices[top_k], exact_scores[top_k]

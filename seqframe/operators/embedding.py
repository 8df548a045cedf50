"""Word vector lookup. Out-of-vocabulary (OOV) tokens keep their position and get a zero vector.

Vectors are more than ten times the size of their tokens, so they are materialized last, in the task
that consumes them. Exploding, joining and regrouping blocks would shuffle every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    format_string,
    isnull,
    lit,
    raise_error,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from seqframe.functions.numbers import zeros
from seqframe.operators import arrow
from seqframe.operators.lookup import LookupTable

# Column holding a row's vocabulary entries that are not included in the broadcast.
_RARE_ENTRIES = "_rare_entries"
# Approximate number of vector elements per embedded batch, regardless of Spark's Arrow batch size.
_VALUES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class EmbeddedBatch:
    """A batch of rows within a task, with the concatenated vectors of all their tokens."""

    rows: pa.RecordBatch
    lengths: np.ndarray
    vectors: np.ndarray
    known: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The offset of each row's first token in `vectors` and `known`."""
        return np.cumsum(self.lengths) - self.lengths


Kernel = Callable[[Iterator[EmbeddedBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class EmbeddableRows:
    """Rows with a `tokens` column that tasks can embed without any further shuffle."""

    rows: DataFrame
    entries: Broadcast

    def map(
        self, kernel: Kernel, schema: StructType | str, expansion_factor: int = 1
    ) -> DataFrame:
        """Apply `kernel` to the embedded batches of each partition.

        If the kernel makes `expansion_factor` copies of each vector, batches shrink by that factor.
        """
        entries = self.entries

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            word_to_index, matrix = entries.value
            max_tokens = max(
                1, _VALUES_PER_BATCH // (matrix.shape[1] * expansion_factor)
            )
            return kernel(
                _embed_batch(batch, word_to_index, matrix)
                for batch in _split_batches(batches, max_tokens)
            )

        return self.rows.mapInArrow(process_partition, schema)

    def schema_with(self, extra_ddl: str) -> StructType:
        """Return the schema of `EmbeddedBatch.rows` with the columns in `extra_ddl` appended."""
        base_fields = [
            field
            for field in self.rows.schema
            if field.name not in ("tokens", _RARE_ENTRIES)
        ]
        return StructType([*base_fields, *StructType.fromDDL(extra_ddl)])


class WordVectors:
    """An embedding table of any size, with `word` and `vector` columns and one row per word.

    Lookups are exact and case-sensitive. A vector whose length is not `dims` fails the job.
    """

    def __init__(self, table: DataFrame, dims: int):
        error_message = format_string(
            f"the vector of '%s' does not hold {dims} numbers", "word"
        )
        validated_vector = when(size("vector") == dims, col("vector")).otherwise(
            raise_error(error_message)
        )
        self.dims = dims
        self.table = table.select(
            "word", validated_vector.cast("array<double>").alias("vector")
        )
        self.entries = LookupTable(self.table, "word")
        self._words = LookupTable(
            table.select("word", lit(True).alias("_known")), "word"
        )

    def flag_unknown(self, rows: DataFrame) -> DataFrame:
        """Add `is_oov` to rows with a `word` column, without reading the vectors."""
        return self._words.join(rows).select(
            *rows.columns, isnull("_known").alias("is_oov")
        )

    def attach(self, rows: DataFrame, key: Sequence[str]) -> EmbeddableRows:
        """Make the vectors available to rows with `tokens` and a unique, non-null `key`.

        A table within the broadcast limit is broadcast in full, which avoids a shuffle. Otherwise
        only the frequent words are broadcast, and each row is joined with the entries for its
        rare words.
        """
        if self.entries.fits:
            return EmbeddableRows(rows, self._whole_table)
        row_words = rows.select(*key, explode(array_distinct("tokens")).alias("word"))
        hot_keys = self.entries.frequent_keys(row_words)
        rare_entries = (
            self.entries.outside(row_words, hot_keys)
            .join(self.table, "word")
            .groupBy(*key)
            .agg(collect_list(struct("word", "vector")).alias(_RARE_ENTRIES))
        )
        hot_entries = self._broadcast(self.entries.among(self.table, hot_keys))
        return EmbeddableRows(rows.join(rare_entries, list(key), "left"), hot_entries)

    @cached_property
    def _whole_table(self) -> Broadcast:
        return self._broadcast(self.table)

    def _broadcast(self, entries: DataFrame) -> Broadcast:
        """Broadcast the word index and embedding matrix, with a final zero row for OOV words."""
        batch = arrow.as_batch(entries.toArrow())
        word_to_index = {word: i for i, word in enumerate(batch["word"].to_pylist())}
        matrix = np.vstack(
            [arrow.to_matrix(batch["vector"], self.dims), np.zeros(self.dims)]
        )
        return entries.sparkSession.sparkContext.broadcast((word_to_index, matrix))


def embed_tokens(tokens: DataFrame, vectors: WordVectors) -> DataFrame:
    """Add `is_oov` and `vector` to rows with a `token` column."""
    return vectors.entries.join(tokens.withColumn("word", col("token"))).select(
        *tokens.columns,
        isnull("vector").alias("is_oov"),
        coalesce("vector", zeros(vectors.dims)).alias("vector"),
    )


def embed_blocks(blocks: DataFrame, vectors: WordVectors) -> DataFrame:
    """Replace each block's `tokens` with `n_tokens`, `n_oov` and `vectors`; treat null as empty."""

    def append_embeddings(batches: Iterator[EmbeddedBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_rows = len(batch.lengths)
            row_indices = np.repeat(np.arange(n_rows), batch.lengths)
            yield arrow.extend(
                batch.rows,
                n_tokens=batch.lengths,
                n_oov=np.bincount(row_indices[~batch.known], minlength=n_rows),
                vectors=arrow.to_list_array(
                    arrow.from_matrix(batch.vectors), batch.lengths
                ),
            )

    embeddable = vectors.attach(blocks, ["block_id"])
    extra_ddl = "n_tokens bigint, n_oov bigint, vectors array<array<double>>"
    return embeddable.map(append_embeddings, embeddable.schema_with(extra_ddl))


def _token_counts(batch: pa.RecordBatch) -> np.ndarray:
    return batch["tokens"].value_lengths().fill_null(0).to_numpy().astype(np.int64)


def _split_batches(
    batches: Iterator[pa.RecordBatch], max_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices that exceed `max_tokens` by at most one row."""
    for batch in batches:
        counts = _token_counts(batch)
        _, offsets, sizes = np.unique(
            (np.cumsum(counts) - counts) // max_tokens,
            return_index=True,
            return_counts=True,
        )
        yield from map(batch.slice, offsets, sizes)


def _embed_batch(
    batch: pa.RecordBatch, word_to_index: dict[str, int], matrix: np.ndarray
) -> EmbeddedBatch:
    """Embed the batch's tokens, looking up each distinct word once."""
    encoded = batch["tokens"].flatten().dictionary_encode(null_encoding="encode")
    word_indices = np.array(
        [word_to_index.get(word, -1) for word in encoded.dictionary.to_pylist()],
        np.int64,
    )
    vectors = matrix[word_indices]
    is_known = word_indices >= 0
    rows = batch.drop_columns("tokens")
    if _RARE_ENTRIES in rows.schema.names:
        rare_entries = rows[_RARE_ENTRIES].flatten()
        rare_codes = pc.index_in(
            rare_entries.field("word"), encoded.dictionary
        ).to_numpy()
        vectors[rare_codes], is_known[rare_codes] = (
            arrow.to_matrix(rare_entries.field("vector"), matrix.shape[1]),
            True,
        )
        rows = rows.drop_columns(_RARE_ENTRIES)
    codes = encoded.indices.to_numpy()
    return EmbeddedBatch(
        rows, _token_counts(batch), vectors.take(codes, axis=0), is_known[codes]
    )

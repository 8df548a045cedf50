"""Jobs that maintain a validated word vector table and the embedded blocks derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, count_if, explode, lit

from seqframe.cluster import checkpoint, repartition_small_input
from seqframe.operators.embedding import WordVectors, embed_blocks
from seqframe.operators.lookup import LookupTable
from seqframe.operators.vector_lines import (
    accepted_lines,
    fields,
    merge_vectors,
    refused_lines,
)
from seqframe.reports.vocabulary import word_counts
from seqframe.sources.store import Store, wide_row_write_options
from seqframe.sources.vector_files import write_vector_lines

VECTORS = "vectors"
QUARANTINE = "quarantine"
EMBEDDED_BLOCKS = "embedded_blocks"
KEPT_LINES = "kept_lines"
TRIMMED_FILE = "trimmed_file"


def quarantine_vector_lines(lines: DataFrame, dims: int, store: Store) -> DataFrame:
    """Quarantine rejected lines with their text and rejection reason, and return them."""
    accepted = checkpoint(accepted_lines(lines, dims).drop("vector"))
    return store.replace(QUARANTINE, refused_lines(lines, accepted, dims))


def load_vector_lines(lines: DataFrame, dims: int, store: Store) -> DataFrame:
    """Load a vector file into the vector and quarantine tables, and return the vectors."""
    accepted = checkpoint(accepted_lines(lines, dims))
    with store.commit() as commit:
        commit.replace(QUARANTINE, refused_lines(lines, accepted, dims))
        return commit.replace(VECTORS, accepted.drop("line_no"))


def store_embedded_blocks(
    blocks: DataFrame, vectors: WordVectors, store: Store
) -> None:
    """Embed all non-empty blocks and write them in the same commit as the vector table."""
    blocks = repartition_small_input(
        blocks.filter("size(tokens) > 0").select("block_id", "tokens")
    )
    with store.commit() as commit:
        commit.replace(VECTORS, vectors.table)
        unchanged = blocks.withColumn("n_changed", lit(0).cast("long"))
        commit.replace(
            EMBEDDED_BLOCKS,
            _embed_keeping_tokens(unchanged, vectors),
            **wide_row_write_options(),
        )


def upsert_vector_lines(lines: DataFrame, dims: int, store: Store) -> DataFrame:
    """Upsert a newer vector file into the store and return each word's `vector` and `status`.

    Any stored embedded blocks that contain an added or changed word are re-embedded in the same
    commit, so blocks and vectors stay consistent.
    """
    accepted = checkpoint(accepted_lines(lines, dims))
    merged_vectors = merge_vectors(store.read(VECTORS), accepted)
    with store.commit() as commit:
        commit.replace(QUARANTINE, refused_lines(lines, accepted, dims))
        stored_vectors = commit.replace(VECTORS, merged_vectors)
        if EMBEDDED_BLOCKS in commit.tables:
            stale_blocks = checkpoint(
                _find_stale_blocks(store.read(EMBEDDED_BLOCKS), stored_vectors)
            )
            if not stale_blocks.isEmpty():
                refreshed_blocks = _embed_keeping_tokens(
                    stale_blocks, WordVectors(stored_vectors, dims)
                )
                commit.upsert(
                    EMBEDDED_BLOCKS,
                    refreshed_blocks,
                    ["block_id"],
                    **wide_row_write_options(),
                )
    return stored_vectors


def trim_vector_lines(
    lines: DataFrame, corpus: DataFrame, dims: int, store: Store
) -> DataFrame:
    """Store only the entries for words that occur in the corpus, overwriting any previous result.

    Returns them as a table and also writes them as a vector file at `store.location(TRIMMED_FILE)`.
    """
    matched_words = (
        accepted_lines(lines, dims).drop("vector").join(word_counts(corpus), "word")
    )
    matched_lines = matched_words.join(lines, "line_no").select(
        "word",
        "line_no",
        array_join(fields("text"), " ").alias("text"),
        "n_occurrences",
    )
    with store.commit() as commit:
        matched_lines = commit.replace(KEPT_LINES, matched_lines)
        write_vector_lines(matched_lines, commit.new_location(TRIMMED_FILE))
    return matched_lines


def _embed_keeping_tokens(blocks: DataFrame, vectors: WordVectors) -> DataFrame:
    """Apply `embed_blocks` but retain `tokens`, which is all a later refresh needs to read."""
    embedded = embed_blocks(blocks.withColumn("kept_tokens", col("tokens")), vectors)
    return embedded.withColumnRenamed("kept_tokens", "tokens")


def _find_stale_blocks(
    embedded_blocks: DataFrame, merged_vectors: DataFrame
) -> DataFrame:
    """Return the blocks that contain an added or changed word.

    `n_changed` counts the tokens whose vector values changed. A word added with an all-zero vector
    is not counted, as it affects only the block's `n_oov`.
    """
    values_changed_expr = "status = 'changed' OR array_min(vector) <> 0 OR array_max(vector) <> 0 AS moved"
    changes = merged_vectors.filter("status IN ('added', 'changed')").selectExpr(
        "word", values_changed_expr
    )
    blocks = embedded_blocks.select("block_id", "tokens")
    change_counts = (
        LookupTable(changes, "word")
        .join(blocks.select("block_id", explode("tokens").alias("word")), "inner")
        .groupBy("block_id")
        .agg(count_if("moved").alias("n_changed"))
    )
    return blocks.join(change_counts, "block_id")

"""Incremental loading of a corpus into a block table.

Full blocks are append-only. The trailing partial block is stored in a separate table, which each
load overwrites in the same commit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from seqframe.cluster import checkpoint, temporary_checkpoints
from seqframe.operators.packing import pack_chunks
from seqframe.operators.tokens import split_files_into_lines, token_chunks
from seqframe.sources.store import Commit, Store

FULL_BLOCKS = "full_blocks"
OPEN_BLOCK = "open_block"
LOADED_FILES = "loaded_files"


def read_blocks(store: Store) -> DataFrame:
    """Read all stored blocks, including the trailing partial block."""
    return store.read(FULL_BLOCKS).unionByName(store.read(OPEN_BLOCK))


def append_files(files: DataFrame, block_len: int, store: Store) -> int:
    """Append the files (`path`, `content`, `modified_at`) not yet loaded, oldest first.

    Blocks and file paths are committed atomically, so an interrupted or repeated load never
    duplicates tokens. Returns the total number of stored tokens.
    """
    with temporary_checkpoints(), store.commit() as commit:
        if LOADED_FILES in commit.tables:
            files = _filter_new_files(files, commit.read(LOADED_FILES))
        chunks = token_chunks(
            split_files_into_lines(files), ["modified_at", "path", "line_no"]
        )
        commit.append(LOADED_FILES, files.select("path", "modified_at"))
        extend_blocks(commit, chunks, block_len)
        commit.merge_tiers()
    return commit.notes["n_tokens"]


def extend_blocks(
    commit: Commit, chunks: DataFrame, block_len: int, highest: Sequence[str] = ()
) -> None:
    """Pack new token chunks, with offsets starting at 0, onto the end of the stored blocks.

    For each column in `highest`, a block takes the maximum value across its chunks.
    """
    metadata = commit.notes
    if metadata.setdefault("block_len", block_len) != block_len:
        raise ValueError(
            f"the stored blocks hold {metadata['block_len']} tokens, not {block_len}"
        )
    n_stored = metadata.get("n_tokens", 0)
    open_block_start = n_stored - n_stored % block_len

    chunks = chunks.select((col("start") + n_stored).alias("start"), "tokens", *highest)
    if n_stored > open_block_start:
        open_block = commit.read(OPEN_BLOCK).withColumn("start", lit(open_block_start))
        chunks = chunks.unionByName(open_block.select(*chunks.columns))
    blocks = checkpoint(pack_chunks(chunks, block_len, highest))
    commit.append(FULL_BLOCKS, blocks.filter(col("n_tokens") == block_len))
    commit.replace(OPEN_BLOCK, blocks.filter(col("n_tokens") < block_len))
    metadata["n_tokens"] = (
        open_block_start + blocks.agg(zeroifnull(F.sum("n_tokens"))).first()[0]
    )


def _filter_new_files(files: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Return files not yet loaded, matching on path first so the content scan skips older files."""
    new_files = checkpoint(
        files.select("path", "modified_at").join(loaded_files, "path", "left_anti")
    )
    recent_files = files.filter(
        col("modified_at") >= new_files.agg(F.min("modified_at")).scalar()
    )
    return checkpoint(recent_files.join(new_files, "path", "left_semi"))

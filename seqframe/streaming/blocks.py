"""Streaming jobs that pack lines into blocks and convert blocks to tensors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, unix_micros

from seqframe.cluster import repartition_small_input
from seqframe.operators.embedding import WordVectors
from seqframe.operators.tensors import to_tensors, unstack_examples
from seqframe.operators.tokens import token_chunks
from seqframe.plans.block_tables import FULL_BLOCKS, OPEN_BLOCK, extend_blocks
from seqframe.settings import Windowing
from seqframe.sources.store import Commit, Store, wide_row_write_options
from seqframe.streaming.runner import StreamJob

EXAMPLE_TENSORS_TABLE = "example_tensors"
QUARANTINE_TABLE = "set_aside"

_ARRIVAL_KEY_TYPE = "struct<arrived_us: bigint, path: string, line_no: bigint>"


def pack_blocks(lines: DataFrame, store: Store, block_len: int) -> StreamJob:
    """Append each full block once and carry the partial block over to the next micro-batch.

    Micro-batches must be ordered by `arrived_at`, `path` and `line_no`; order within a batch does
    not matter. A row at or below the high-water mark is then a duplicate, however late it arrives,
    so that key is the only deduplication state. Such rows are written to a quarantine table, where
    out-of-order producers can be detected.
    """

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        arrival_key = struct(unix_micros("arrived_at"), "path", "line_no").cast(
            _ARRIVAL_KEY_TYPE
        )
        if high_water_mark := commit.notes.get("last_line"):
            is_new = arrival_key > struct(*map(lit, high_water_mark)).cast(
                _ARRIVAL_KEY_TYPE
            )
            commit.append(QUARANTINE_TABLE, batch.filter(~is_new))
            batch = batch.filter(is_new)
        chunks = token_chunks(batch, ["arrived_at", "path", "line_no"])
        extend_blocks(commit, chunks, block_len, highest=["arrived_at"])
        commit.notes["last_line"] = (
            batch.agg(F.max(arrival_key)).first()[0] or high_water_mark
        )

    return StreamJob(lines, store, process_batch)


def read_packed_blocks(store: Store) -> DataFrame:
    """Read all blocks. `closed_at` is the last token's arrival time; null for a partial block."""
    full_blocks = store.read(FULL_BLOCKS).withColumnRenamed("arrived_at", "closed_at")
    return full_blocks.unionByName(
        store.read(OPEN_BLOCK).drop("arrived_at"), allowMissingColumns=True
    )


def block_tensors(
    blocks: DataFrame, store: Store, vectors: WordVectors, windowing: Windowing
) -> StreamJob:
    """Convert incoming blocks to example tensors and append them to the stored training set."""
    write_options = wide_row_write_options(windowing.span * vectors.dims)

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        minibatches = to_tensors(repartition_small_input(batch), vectors, windowing)
        commit.append(
            EXAMPLE_TENSORS_TABLE, unstack_examples(minibatches), **write_options
        )

    return StreamJob(blocks.select("block_id", "tokens"), store, process_batch)

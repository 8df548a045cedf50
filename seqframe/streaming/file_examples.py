"""Incrementally maintain per-file examples as lines arrive late, duplicated or out of order.

A late line shifts every later token in its file, so lines are stored in a table, along with a much
smaller index of token counts per chunk of lines. The index alone determines which windows a
micro-batch affects and which stored lines they need. Appending to a file recomputes only its
trailing windows, and no task has to hold a whole file. Stored lines are sorted by path hash bucket
and commit version, so a late line triggers a rescan of only its own bucket's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from seqframe.cluster import checkpoint
from seqframe.functions.numbers import ceil_div, div
from seqframe.functions.text import split_tokens
from seqframe.functions.windows import anchored_start, count_starts_up_to
from seqframe.operators.lookup import LookupTable
from seqframe.operators.ordering import with_prefix_sum
from seqframe.operators.packing import assemble
from seqframe.operators.tokens import (
    LINE_ORDER,
    LINES_PER_CHUNK,
    chunk_tokens,
    group_into_chunks,
)
from seqframe.operators.windows import split_context_target
from seqframe.settings import Windowing
from seqframe.sources.store import Commit, Store
from seqframe.streaming.copies import deduplicate_stream
from seqframe.streaming.runner import StreamJob

EXAMPLES_TABLE = "examples"
_LINES_TABLE = "lines"
_LINE_INDEX_TABLE = "line_index"
_CHUNK_KEY = ["path", "chunk"]
_SORT_COLUMNS = ["bucket", "version"]
_N_BUCKETS = 256


def file_examples(
    lines: DataFrame, store: Store, context: int, overlap: int
) -> StreamJob:
    """Upsert examples (`path`, `window_idx`, `start_pos`, `context`, `target`) as files change.

    Files only gain tokens, so windows are updated or inserted but never need to be deleted.
    """
    windowing = Windowing(context, overlap)

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        batch = batch.withColumns(
            {"bucket": _bucket_id(), "version": lit(commit.version)}
        )
        new_lines = commit.append(
            _LINES_TABLE, batch.sortWithinPartitions(*_SORT_COLUMNS)
        )
        commit.cluster(_LINES_TABLE, _SORT_COLUMNS)
        by_chunk = new_lines.groupBy("path", _chunk_id().alias("chunk"), "version")
        commit.append(
            _LINE_INDEX_TABLE,
            by_chunk.agg(F.sum(size(split_tokens("text"))).alias("size")),
        )

        affected_chunks = checkpoint(
            _find_affected_chunks(
                commit.read(_LINE_INDEX_TABLE), commit.version, windowing
            )
        )
        chunks = _fetch_chunks(commit.read(_LINES_TABLE), affected_chunks)
        commit.upsert(
            EXAMPLES_TABLE,
            _build_window_examples(chunks, windowing),
            ["path", "window_idx"],
        )

    unique_lines = deduplicate_stream(lines.select(*LINE_ORDER, "text"), LINE_ORDER)
    return StreamJob(unique_lines, store, process_batch)


def _find_affected_chunks(
    index: DataFrame, version: int, windowing: Windowing
) -> DataFrame:
    """Return chunks in changed windows, with `start` and their file's `n` and `first_window`."""
    changed_files = (
        index.filter((col("version") == version) & (col("size") > 0))
        .groupBy("path")
        .agg(F.min("chunk").alias("first_changed"))
    )
    chunks = (
        LookupTable(changed_files, "path")
        .join(index, "inner")
        .groupBy(*_CHUNK_KEY, "first_changed")
        .agg(F.sum("size").alias("size"), F.min("version").alias("oldest_version"))
    )
    chunk_offsets = with_prefix_sum(chunks, "size", "start", ["chunk"], ["path"])
    n_unchanged = expr("sum(if(chunk < first_changed, size, 0))")
    file_stats = (
        chunks.groupBy("path")
        .agg(
            F.sum("size").alias("n"),
            _first_window_containing(n_unchanged, windowing).alias("first_window"),
        )
        .filter(col("n") >= windowing.span)
    )
    recompute_from = anchored_start(col("first_window"), col("n"), windowing)
    return (
        LookupTable.of_result(file_stats, "path")
        .join(chunk_offsets, "inner")
        .filter((col("size") > 0) & (col("start") + col("size") > recompute_from))
    )


def _fetch_chunks(lines: DataFrame, chunks: DataFrame) -> DataFrame:
    """Join chunks to their stored lines, scanning each bucket from its oldest required version."""
    min_versions = chunks.groupBy(_bucket_id()).agg(F.min("oldest_version")).collect()
    candidates = lines.filter(_build_version_predicate(dict(min_versions))).withColumn(
        "tag", xxhash64("path", _chunk_id())
    )
    chunk_hashes = LookupTable(chunks.select(xxhash64(*_CHUNK_KEY).alias("tag")), "tag")
    matched = chunk_hashes.join(candidates, "left_semi")
    return group_into_chunks(matched, LINE_ORDER, "text", LINES_PER_CHUNK).join(
        chunks, _CHUNK_KEY
    )


def _build_version_predicate(min_versions: dict[int, int]) -> str:
    """Build a SQL filter on each bucket's minimum version, with one clause per distinct version."""
    buckets_by_version: dict[int, list[str]] = {}
    for bucket, version in sorted(min_versions.items()):
        buckets_by_version.setdefault(version, []).append(str(bucket))
    clauses = (
        f"version >= {v} AND bucket IN ({', '.join(buckets)})"
        for v, buckets in buckets_by_version.items()
    )
    return " OR ".join(clauses) or "false"


def _build_window_examples(chunks: DataFrame, windowing: Windowing) -> DataFrame:
    start, n_tokens = col("start"), col("n")
    first_window = greatest(_first_window_containing(start, windowing), "first_window")
    last_window = (
        count_starts_up_to(start + size("tokens") - 1, n_tokens, windowing) - 1
    )
    window_chunks = (
        chunks.withColumn("tokens", chunk_tokens(split_tokens))
        .withColumn("window_idx", explode(sequence(first_window, last_window)))
        .withColumn("start_pos", anchored_start(col("window_idx"), n_tokens, windowing))
    )
    window_key = ["path", "window_idx", "start_pos"]
    windows = assemble(window_chunks, window_key, col("start_pos"), windowing.span)
    examples = split_context_target(
        windows.withColumnRenamed("tokens", "items"), windowing
    )
    return examples.drop("leaks_target")


def _bucket_id() -> Column:
    return pmod(F.hash("path"), _N_BUCKETS)


def _chunk_id() -> Column:
    return div("line_no", LINES_PER_CHUNK)


def _first_window_containing(position: Column, windowing: Windowing) -> Column:
    """Return the index of the first window that contains the token at `position`."""
    return ceil_div(greatest(position - windowing.context, lit(0)), windowing.stride)

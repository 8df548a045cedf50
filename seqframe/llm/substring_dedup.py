"""Remove long repeated word spans by compacting a De Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1 words. Edges that
occur in multiple documents are merged into non-branching paths, so a repeated passage of any
length becomes one row. A path records the position of its first occurrence, and a later occurrence
is removed only after its words have been verified against that source.

Three optimizations keep the graph small without changing the result. First, exact duplicate
documents are excluded, since each is a single known path. Second, a window is excluded if its
minimizer (the minimum hash of its half-length windows) appears in no other document, since the
window cannot be repeated there. Third, consecutive windows with the same minimizer form a run, as
in Chikhi et al. (2016). Runs are deduplicated, and are expanded into edges only if a different run
shares their minimizer, since the graph can only branch there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from seqframe.llm.frames import (
    SaveFn,
    join_documents,
    deduplicate_by_id,
    pack_rows,
    salted_join,
    save_result,
    scratch_tables,
    unpack_rows,
)
from seqframe.llm.texts import (
    Words,
    unflatten_bytes,
    enumerate_runs,
    hash_windows,
    lengths_to_offsets,
    apply_text_kernel,
    make_struct_array,
    splitmix64,
    get_batch_slices,
    enumerate_windows,
)
from seqframe.operators.arrow import to_list_array

_SKETCH = "n_words int, digest binary, runs array<struct<seed long, run long, start int, n_windows int>>"
_OCCURRENCE = "seed long, edge long, run long, offset int, recurs boolean, doc_id long, first_start int"
_RUN_KEY = ["seed", "run"]
_EDGE_KEY = ["seed", "edge"]
_SOURCE = ["source_id", "source_start", "n_words"]
_SPAN_FIELDS = ("start", "n_words", "source_id", "source_start")
_CLEANED = (
    "text string, n_words long, n_removed long, "
    "spans array<struct<start int, n_words int, source_id long, source_start int>>"
)


def remove_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Returns `docs` with the deduplicated `text`, the original `n_words`, `n_removed`, and the
    removed `spans`. Each span has its `start` and `n_words` in this document, and the `source_id`
    and `source_start` of its first occurrence. Spans may overlap. Matches are computed on the
    original input, and repeats within a single document are kept. Each word is removed together
    with its trailing whitespace; the rest of the text is unchanged.

    Null and empty texts have no words and are unchanged; long texts are processed in full. Rows
    with a null id are dropped, and the rest are deduplicated by id. Other columns pass through
    unless an output column has the same name. Empty input produces an empty result.
    """
    if window < 2:
        raise ValueError(f"a window needs at least two words, got {window}")
    packed = pack_rows(deduplicate_by_id(docs))
    spans = _find_spans(packed.select(col("doc_id").cast("long"), "text"), window)
    cleaned = join_documents(packed, spans, "left").withColumn(
        "cleaned", apply_text_kernel(_verify_and_remove, _CLEANED, "text", "spans")
    )
    output_cols = {
        name: col("cleaned")[name] for name in ("text", "n_words", "n_removed", "spans")
    }
    return unpack_rows(cleaned, docs.columns, **output_cols)


def _find_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's repeated `spans`, each with the `digest` of its source words."""
    with scratch_tables(texts.sparkSession, "de-bruijn") as save:
        sketch = apply_text_kernel(
            partial(_build_sketches, window=window), _SKETCH, "text"
        ).alias("sketch")
        sketches = save(
            texts.select("doc_id", sketch).select("doc_id", "sketch.*"), heavy=True
        )
        duplicates = save(
            _find_exact_duplicates(sketches.filter(col("n_words") >= window), save)
        )

        runs = save(
            _runs_with_shared_seeds(
                sketches.join(duplicates, "doc_id", "left_anti"), save
            )
        )
        distinct_runs = save(_deduplicate_runs(runs))
        branching_run = when(
            col("branches"), struct("start", "n_windows", "recurs", *_RUN_KEY)
        )
        runs_by_doc = distinct_runs.groupBy("doc_id").agg(
            sort_array(collect_list(branching_run)).alias("runs")
        )
        candidate_docs = save(join_documents(texts, runs_by_doc), heavy=True)
        paths = save(
            _find_repeated_paths(distinct_runs, candidate_docs, window, save),
            heavy=True,
        )
        digests = save(_source_digests(paths, candidate_docs), heavy=True)

        paths = salted_join(paths, digests, _SOURCE, _RUN_KEY).drop("n_rows")
        passages = salted_join(
            runs, paths, _RUN_KEY, ["doc_id", "start"], counts=distinct_runs
        )
        passages = passages.withColumn("start", col("start") + col("offset"))
        spans = duplicates.unionByName(
            passages.filter("doc_id > source_id").select(*duplicates.columns)
        )
        sorted_spans = sort_array(collect_list(struct(*_SPAN_FIELDS, "digest")))
        return save_result(
            spans.groupBy("doc_id").agg(sorted_spans.alias("spans")), "repeated-spans"
        )


def _find_exact_duplicates(sketches: DataFrame, save: SaveFn) -> DataFrame:
    originals = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("source_id"), count("*").alias("n_rows")
    )
    doc_digests = sketches.select("doc_id", "n_words", "digest")
    return (
        salted_join(
            doc_digests, save(originals.filter("n_rows > 1")), ["digest"], ["doc_id"]
        )
        .filter("doc_id > source_id")
        .withColumns({"start": lit(0), "source_start": lit(0)})
        .drop("n_rows")
    )


def _runs_with_shared_seeds(sketches: DataFrame, save: SaveFn) -> DataFrame:
    """Return runs whose minimizer occurs in multiple documents.

    `branches` is true if different runs share the minimizer.
    """
    runs = sketches.select("doc_id", inline("runs"))
    shared_seeds = save(
        runs.groupBy("seed")
        .agg(
            count("*").alias("n_rows"),
            (F.min("doc_id") < F.max("doc_id")).alias("shared"),
            (F.min("run") < F.max("run")).alias("branches"),
        )
        .filter("shared")
    )
    return salted_join(runs, shared_seeds, ["seed"], ["doc_id", "start"]).drop(
        "n_rows", "shared"
    )


def _deduplicate_runs(runs: DataFrame) -> DataFrame:
    """Keep each run's first occurrence, setting `recurs` if it also occurs in a later document."""
    return (
        runs.groupBy(*_RUN_KEY, "n_windows", "branches")
        .agg(
            count("*").alias("n_rows"),
            F.min(struct("doc_id", "start")).alias("first"),
            F.max("doc_id").alias("last_id"),
        )
        .selectExpr("*", "first.*", "first.doc_id < last_id AS recurs")
        .drop("first", "last_id")
    )


def _find_repeated_paths(
    distinct_runs: DataFrame, texts: DataFrame, window: int, save: SaveFn
) -> DataFrame:
    """Return each run's repeated paths, with their `offset` in the run, `n_words` and source."""
    extract_edges = partial(_edge_occurrences, window=window)
    occurrences = texts.filter(size("runs") > 0).mapInArrow(extract_edges, _OCCURRENCE)
    compacted = _compact_edges(
        occurrences, save(_repeated_edges(occurrences), heavy=True)
    )
    non_branching = distinct_runs.filter("NOT branches").selectExpr(
        *_RUN_KEY,
        "0 AS offset",
        "n_windows",
        "doc_id AS source_id",
        "start AS source_start",
    )
    n_words = col("n_windows") + window - 1
    return (
        non_branching.unionByName(compacted)
        .withColumn("n_words", n_words)
        .drop("n_windows")
    )


def _repeated_edges(occurrences: DataFrame) -> DataFrame:
    """Return edges found in multiple documents, with the position of their first occurrence."""
    return (
        occurrences.groupBy(*_EDGE_KEY)
        .agg(
            count("*").alias("n_rows"),
            F.min("doc_id").alias("source_id"),
            min_by("first_start", "doc_id").alias("source_start"),
            F.max("doc_id").alias("last_id"),
        )
        .filter("source_id < last_id")
        .drop("last_id")
    )


def _compact_edges(occurrences: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge edges into paths where they are consecutive in both their run and their source.

    An edge unique to one run is repeated only if that run recurs, and is then its own source.
    """
    source_cols = {
        "source_id": coalesce("source_id", "doc_id"),
        "source_start": coalesce("source_start", "first_start"),
    }
    run_window = Window.partitionBy(*_RUN_KEY).orderBy("source_id", "shift", "offset")
    return (
        salted_join(occurrences, edges, _EDGE_KEY, ["run", "offset"], "left")
        .filter("recurs OR source_id < doc_id")
        .withColumns(source_cols)
        .withColumn("shift", col("source_start") - col("offset"))
        .withColumn("path", col("offset") - row_number().over(run_window))
        .groupBy(*_RUN_KEY, "source_id", "shift", "path")
        .agg(F.min("offset").alias("offset"), count("*").cast("int").alias("n_windows"))
        .selectExpr(
            *_RUN_KEY,
            "offset",
            "n_windows",
            "source_id",
            "offset + shift AS source_start",
        )
    )


def _source_digests(paths: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each source span's `digest` and the number of paths that reference it (`n_rows`)."""

    def compute_digests(texts: pa.Array, spans: pa.ListArray) -> pa.ListArray:
        words = Words.of(texts)
        return to_list_array(
            _compute_span_digests(words, *_locate_spans(words, spans)),
            spans.value_lengths(),
        )

    span = struct(col("source_start").alias("start"), "n_words", "n_rows")
    sources = (
        paths.groupBy(*_SOURCE)
        .agg(count("*").alias("n_rows"))
        .groupBy(col("source_id").alias("doc_id"))
        .agg(collect_list(span).alias("paths"))
    )
    return (
        join_documents(texts, sources)
        .withColumn(
            "digest",
            apply_text_kernel(compute_digests, "array<binary>", "text", "paths"),
        )
        .select("doc_id", inline(arrays_zip("paths", "digest")))
        .select("doc_id", "digest", "paths.*")
        .withColumnsRenamed({"doc_id": "source_id", "start": "source_start"})
    )


def _build_sketches(texts: pa.Array, window: int) -> pa.StructArray:
    """Compute each text's digest and its runs of windows, with their minimizer (`seed`) and hash."""
    words = Words.of(texts)
    words_covered = window // 2
    minimizers = half_window_hashes = hash_windows(words.hashes(), words_covered)
    seeds_covered = 1
    while words_covered < window:
        step = min(seeds_covered, window - words_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        words_covered = words_covered + step
        seeds_covered = seeds_covered + step

    text_idx, start, flat_starts = enumerate_windows(words.counts, window)
    minimizers = minimizers[flat_starts]
    run_starts = np.flatnonzero((start == 0) | (minimizers != np.roll(minimizers, 1)))
    n_windows = np.diff(run_starts, append=len(flat_starts))
    runs = make_struct_array(
        seed=minimizers[run_starts].view(np.int64),
        run=_hash_spans(
            half_window_hashes,
            window // 2,
            flat_starts[run_starts],
            n_windows + window - 1,
        ).view(np.int64),
        start=start[run_starts].astype(np.int32),
        n_windows=n_windows.astype(np.int32),
    )
    return make_struct_array(
        n_words=words.counts.astype(np.int32),
        digest=_compute_span_digests(words, words.bounds[:-1], words.bounds[1:]),
        runs=to_list_array(
            runs, np.bincount(text_idx[run_starts], minlength=len(texts))
        ),
    )


def _hash_spans(
    window_hashes: np.ndarray, width: int, starts: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Hash each word span by combining the hashes of the `width`-word windows that cover it."""
    span_idx, window_idx = enumerate_runs(-(-n_words // width))
    offset = np.minimum(window_idx * width, n_words[span_idx] - width)
    sums = np.zeros(len(starts), np.uint64)
    np.add.at(
        sums,
        span_idx,
        splitmix64(window_hashes[starts[span_idx] + offset] + offset.astype(np.uint64)),
    )
    return sums


def _edge_occurrences(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per window in `runs`.

    `first_start` is the position of the edge's first occurrence in its document.
    """
    for batch in (
        full_batch[rows]
        for full_batch in batches
        for rows in get_batch_slices(full_batch["text"])
    ):
        words = Words.of(batch["text"])
        runs = batch["runs"].flatten()
        run_idx, offset = enumerate_runs(runs.field("n_windows").to_numpy())
        text_idx = pc.list_parent_indices(batch["runs"]).to_numpy()[run_idx]
        start = (runs.field("start").to_numpy()[run_idx] + offset).astype(np.int32)
        edges = hash_windows(words.hashes(), window)[words.bounds[text_idx] + start]
        doc_edge_keys = edges + text_idx.astype(np.uint64)
        _, first_idx, edge_idx = np.unique(
            doc_edge_keys, return_index=True, return_inverse=True
        )
        yield pa.record_batch(
            {
                "seed": runs.field("seed").take(run_idx),
                "edge": edges.view(np.int64),
                "run": runs.field("run").take(run_idx),
                "offset": offset.astype(np.int32),
                "recurs": runs.field("recurs").take(run_idx),
                "doc_id": batch["doc_id"].take(text_idx),
                "first_start": start[first_idx[edge_idx]],
            }
        )


def _verify_and_remove(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = Words.of(texts)
    candidate_spans = spans.flatten()
    first, end = _locate_spans(words, spans)
    verified = np.asarray(
        pc.equal(
            _compute_span_digests(words, first, end), candidate_spans.field("digest")
        )
    )
    n_bins = len(words.starts) + 1
    coverage_deltas = np.bincount(first[verified], None, n_bins) - np.bincount(
        end[verified], None, n_bins
    )
    removed_idx = np.flatnonzero(np.cumsum(coverage_deltas))

    text_idx = words.owners[removed_idx]
    text_ends = words.offsets[1:] - 1
    next_starts = np.append(words.starts, len(words.data))[removed_idx + 1]
    n_bytes = np.minimum(next_starts, text_ends[text_idx]) - words.starts[removed_idx]
    word_idx, byte_offset = enumerate_runs(n_bytes)
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[words.starts[removed_idx][word_idx] + byte_offset] = keep_mask[
        text_ends
    ] = False
    lengths = np.diff(words.offsets) - 1 - np.bincount(text_idx, n_bytes, len(texts))
    cleaned_texts = unflatten_bytes(
        words.data[keep_mask], lengths_to_offsets(lengths)
    ).cast(pa.string())

    span_text_idx = pc.list_parent_indices(spans).to_numpy()[verified]
    verified_spans = make_struct_array(
        **{name: candidate_spans.field(name) for name in _SPAN_FIELDS}
    ).filter(verified)
    return make_struct_array(
        text=pc.if_else(texts.is_valid(), cleaned_texts, None),
        n_words=words.counts,
        n_removed=np.bincount(text_idx, minlength=len(texts)),
        spans=_merge_adjacent_spans(verified_spans, span_text_idx, len(texts)),
    )


def _merge_adjacent_spans(
    spans: pa.StructArray, text_idx: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Group spans by text, merging those that are contiguous in both the text and the source."""
    start, n_words, source_id, source_start = (
        field.to_numpy() for field in spans.flatten()
    )
    end = start + n_words
    merge_keys = np.stack([text_idx, source_id, source_start - start])
    is_group_start = np.ones(len(spans), bool)
    is_group_start[1:] = (merge_keys[:, 1:] != merge_keys[:, :-1]).any(axis=0) | (
        start[1:] > end[:-1]
    )
    merged = make_struct_array(
        start=start[is_group_start],
        n_words=end[np.roll(is_group_start, -1)] - start[is_group_start],
        source_id=source_id[is_group_start],
        source_start=source_start[is_group_start],
    )
    return to_list_array(
        merged, np.bincount(text_idx[is_group_start], minlength=n_texts)
    )


def _locate_spans(words: Words, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each span as word indices into the whole batch."""
    text_idx = pc.list_parent_indices(spans).to_numpy()
    flat_spans = spans.flatten()
    first = words.bounds[text_idx] + flat_spans.field("start").to_numpy()
    end = first + flat_spans.field("n_words").to_numpy()
    return first, np.minimum(end, words.bounds[text_idx + 1])


def _compute_span_digests(words: Words, first: np.ndarray, end: np.ndarray) -> pa.Array:
    """Compute a 128-bit digest of each word span after normalizing whitespace."""
    keep_mask = (words.data != 32) & (words.data - np.uint8(9) > 4)
    normalized = words.data.copy()
    keep_mask[words.ends], normalized[words.ends] = True, 32
    data = normalized[keep_mask].tobytes()
    offsets = lengths_to_offsets(words.ends - words.starts + 1)
    byte_ranges = zip(offsets[np.minimum(first, end)].tolist(), offsets[end].tolist())
    return pa.array(
        [hashlib.sha256(data[a:b]).digest()[:16] for a, b in byte_ranges], pa.binary()
    )

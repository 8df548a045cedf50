"""Line-level deduplication of repeated runs of lines, using only DataFrame operations.

Every line that occurs more than once is assigned an id, so each document becomes a set of id
sequences split at its unique lines. In the suffix array of these sequences, all occurrences of a
repeated run are adjacent and form an LCP (longest common prefix) interval. The minimum LCP in the
interval gives the longest run they all share, and every occurrence but the first is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from seqframe.llm.frames import (
    SaveFn,
    join_documents,
    let,
    deduplicate_by_id,
    pack_rows,
    salted_join,
    save_result,
    scratch_tables,
    unpack_rows,
)
from seqframe.llm.suffix_array import SuffixArray, build_suffix_array
from seqframe.operators.ordering import with_prefix_sum

_TRIM_CHARS = " \t\x0b\x0c\r"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 2, min_chars: int = 50, shared_lines: bool = True
) -> DataFrame:
    """Remove duplicate runs of lines, keeping the first occurrence by `doc_id` and line number.

    A run is at least `min_lines` consecutive lines, one line of at least `min_chars` characters,
    or one line of any length that appears in multiple documents. Disable `shared_lines` to keep
    the last kind, such as closing braces in source code. Lines are split on LF and compared without
    surrounding whitespace. Blank lines are kept and do not interrupt a run. The first occurrence
    of a line is never removed.

    Returns `docs` with the deduplicated `text`, the line count `n_removed`, and the removed `runs`.
    Each run has its zero-based starting `line`, its `n_lines`, and the `source_id` and
    `source_line` of its first occurrence.

    Null and empty texts are unchanged, and long texts are not truncated. Rows with a null id are
    dropped, and one row is kept per id. Other columns pass through unless an output column has
    the same name. Empty input produces empty output.
    """
    if min_lines < 1:
        raise ValueError(f"min_lines must be positive, got {min_lines}")
    packed = pack_rows(deduplicate_by_id(docs))
    with scratch_tables(docs.sparkSession, "line-runs") as save:
        suffix_array = build_suffix_array(
            _find_repeated_lines(packed, min_chars, shared_lines, save), save
        )
        marked_lines = _mark_duplicate_runs(suffix_array, min_lines, save)
        deletions = save_result(_aggregate_deletions(marked_lines), "deleted-lines")

    def join_kept_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), "deleted")
        return array_join(transform(kept_indices, lambda index: lines[index]), "\n")

    deduplicated_text = let(split("text", "\n"), join_kept_lines)
    return unpack_rows(
        join_documents(packed, deletions, "left"),
        docs.columns,
        text=when(isnull("deleted"), col("text")).otherwise(deduplicated_text),
        n_removed=zeroifnull(array_size("deleted")).cast("long"),
        runs=coalesce("runs", array()),
    )


def _find_repeated_lines(
    docs: DataFrame, min_chars: int, shared_lines: bool, save: SaveFn
) -> DataFrame:
    """Return the lines that occur more than once.

    `pos` is the index among non-blank lines, and `line` the index among all lines. For a line that
    qualifies as a run on its own, `line_source` points to its first occurrence.
    """

    def fingerprint_line(content: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("line"),
            length(content).alias("n_chars"),
            xxhash64(content).alias("hash"),
            xxhash64(lit(1), content).alias("second_hash"),
        )

    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_TRIM_CHARS))
    )
    non_blank = F.filter(
        transform(trimmed_lines, fingerprint_line), lambda line: line["n_chars"] > 0
    )
    exploded = docs.select("doc_id", posexplode(non_blank))
    lines = save(exploded.select("doc_id", "pos", "col.*"), heavy=True)
    hash_columns = ("hash", "second_hash")
    line_ids = save(
        lines.groupBy(*hash_columns)
        .agg(
            count("*").alias("n_rows"),
            F.min(struct("doc_id", "line")).alias("first"),
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        )
        .filter("n_rows > 1")
        .withColumn("symbol", monotonically_increasing_id())
    )
    is_run = (col("n_chars") >= min_chars) | (col("is_shared") & shared_lines)
    line_source = when(is_run, col("first")).alias("line_source")
    repeated_lines = salted_join(lines, line_ids, hash_columns, ["doc_id", "pos"])
    return repeated_lines.select("doc_id", "pos", "symbol", "line", line_source)


def _mark_duplicate_runs(
    suffix_array: SuffixArray, min_lines: int, save: SaveFn
) -> DataFrame:
    """Return all suffixes. Those that start a duplicate run carry its `n_lines` and `source`."""
    extends_interval = col("lcp") >= min_lines
    start_flag = (~extends_interval).cast("long")
    candidates = suffix_array.entries.filter(col("first.length") >= min_lines).select(
        "rank",
        "lcp",
        when(extends_interval, col("lcp"))
        .otherwise(col("first.length"))
        .alias("n_lines"),
        struct("first.doc_id", "first.line").alias("source"),
    )
    numbered = with_prefix_sum(candidates, start_flag, "interval", ["rank"], save=save)
    entries = save(numbered.withColumn("interval", col("interval") + start_flag))
    intervals = save(
        entries.groupBy("interval").agg(
            count("*").alias("n_rows"),
            F.min("n_lines").alias("n_lines"),
            F.min("source").alias("source"),
        )
    )
    runs = salted_join(
        entries.select("rank", "interval"), intervals, ["interval"], ["rank"]
    )
    suffixes = salted_join(
        suffix_array.suffixes,
        runs,
        ["rank"],
        ["doc_id", "pos"],
        "left",
        suffix_array.entries,
    )

    def is_after(source_column: str) -> Column:
        return struct("doc_id", "line") > col(source_column)

    n_lines = when(is_after("source"), col("n_lines")).when(is_after("line_source"), 1)
    source = when(is_after("source"), col("source")).otherwise(col("line_source"))
    return suffixes.select(
        "doc_id", "pos", "line", n_lines.alias("n_lines"), source.alias("source")
    )


def _aggregate_deletions(marked_lines: DataFrame) -> DataFrame:
    """Collect each document's `deleted` line numbers and the `runs` not nested in an earlier run."""
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    run_end = col("pos") + zeroifnull("n_lines")
    run = struct(
        "line",
        "n_lines",
        col("source.doc_id").alias("source_id"),
        col("source.line").alias("source_line"),
    )
    return (
        marked_lines.withColumn(
            "reached", zeroifnull(F.max(run_end).over(preceding_rows))
        )
        .filter(greatest(run_end, "reached") > col("pos"))
        .groupBy("doc_id")
        .agg(
            collect_list("line").alias("deleted"),
            sort_array(collect_list(when(run_end > col("reached"), run))).alias("runs"),
        )
    )

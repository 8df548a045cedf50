"""Reports on the number and quality of training examples a layout produces from a corpus."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    isnull,
    least,
    lit,
    posexplode,
    sort_array,
    transform,
    when,
)

from seqframe.cluster import checkpoint, repartition_small_input
from seqframe.functions.numbers import ceil_div, div, length
from seqframe.functions.windows import (
    is_target,
    count_covering_windows,
    count_starts_up_to,
    strided_starts,
)
from seqframe.operators.embedding import WordVectors
from seqframe.operators.tokens import total_tokens
from seqframe.operators.windows import anchored_windows
from seqframe.settings import Windowing


def example_quality_by_source(
    blocks: DataFrame, vectors: WordVectors, windowing: Windowing
) -> DataFrame:
    """Count examples with target leakage, an OOV target or an all-OOV context, per `source`."""
    example_cols = ["source", "block_id", "window_idx", "n_items"]
    tokens = (
        anchored_windows(repartition_small_input(blocks), "tokens", windowing)
        .withColumn("n_items", F.size("items"))
        .select(*example_cols, posexplode("items").alias("offset", "word"))
    )
    context_len = least("n_items", lit(windowing.context))
    return (
        vectors.flag_unknown(tokens)
        .groupBy(*example_cols)
        .agg(
            count_if(col("is_oov") & (col("offset") < windowing.context)).alias(
                "n_unknown"
            ),
            expr("bool_or(is_oov AND offset = n_items - 1)").alias("unknown_target"),
        )
        .groupBy("source")
        .agg(
            count("*").alias("n_examples"),
            count_if(col("n_items") < windowing.span).alias("n_leaked"),
            count_if("unknown_target").alias("n_unknown_targets"),
            count_if(col("n_unknown") == context_len).alias("n_blank_contexts"),
            (F.sum("n_unknown") / F.sum(context_len)).alias("unknown_share"),
        )
    )


def target_shares(
    blocks: DataFrame, vectors: WordVectors, windowing: Windowing
) -> DataFrame:
    """Return each token's count and relative frequency, both overall and as a target."""
    counts = (
        blocks.withColumn("n", F.size("tokens"))
        .select("n", posexplode("tokens").alias("offset", "word"))
        .groupBy("word")
        .agg(
            count("*").alias("n_occurrences"),
            count_if(is_target(col("offset"), col("n"), windowing)).alias(
                "n_as_target"
            ),
        )
    )
    totals = counts.selectExpr("array(sum(n_occurrences), sum(n_as_target))").scalar()
    return vectors.flag_unknown(counts.withColumn("totals", totals)).selectExpr(
        "word AS token",
        "n_occurrences",
        "n_as_target",
        "n_occurrences / totals[0] AS token_share",
        "try_divide(n_as_target, totals[1]) AS target_share",
        "is_oov",
    )


def window_reuse(blocks: DataFrame, context: int, overlaps: Sequence[int]) -> DataFrame:
    """Count the tokens and targets that appear in exactly `n_contexts` contexts, per overlap.

    Context coverage depends only on block length and changes only at context boundaries, so the
    cost scales with the number of distinct lengths and boundaries rather than the token count.
    """
    by_length = blocks.groupBy(length("tokens").alias("n"))
    length_counts = checkpoint(by_length.agg(count("*").alias("n_blocks")))
    segments = [
        _split_into_segments(length_counts, Windowing(context, overlap))
        for overlap in overlaps
    ]
    return (
        reduce(DataFrame.unionByName, segments)
        .groupBy("overlap", "n_contexts")
        .agg(F.sum("n_tokens").alias("n_tokens"), F.sum("n_targets").alias("n_targets"))
    )


def plan_run_sizes(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Validate each run's settings and compute the resulting training set size for the corpus."""
    n_corpus_tokens = total_tokens(lines)
    block_len, context, overlap, dims = (
        col(name).cast("long")
        for name in ("block_len", "window_size", "overlap_size", "dims")
    )
    status = (
        when(isnull(block_len + context + overlap + dims), "missing")
        .when((overlap < 0) | (overlap >= context), "bad_overlap")
        .when(block_len < context, "short_block")
        .when(dims < 1, "bad_dims")
        .otherwise("ok")
    )
    stride = context - overlap
    n_tokens = col("n_corpus")

    def count_examples(n: Column) -> Column:
        return coalesce(
            count_covering_windows(n, context + 1, stride), (n > 0).cast("long")
        )

    def count_values(n: Column) -> Column:
        return count_examples(n) * dims * (least(n, context) + 1)

    n_full_blocks = div(n_tokens, block_len)
    full_block_len = least(block_len, n_tokens)
    remainder = n_tokens % block_len
    sizes = {
        "batch_size": count_covering_windows(block_len, context, stride),
        "n_blocks": ceil_div(n_tokens, block_len),
        "n_examples": n_full_blocks * count_examples(full_block_len)
        + count_examples(remainder),
        "n_values": n_full_blocks * count_values(full_block_len)
        + count_values(remainder),
    }
    is_valid = col("status") == "ok"
    return runs.withColumns({"status": status, "n_corpus": n_corpus_tokens}).select(
        "run_id",
        "status",
        *(when(is_valid, size).alias(name) for name, size in sizes.items()),
    )


def _split_into_segments(length_counts: DataFrame, windowing: Windowing) -> DataFrame:
    """Return one row per segment between context boundaries. Only its first token can be a target."""
    n, context = col("n"), windowing.context
    starts = array_append(strided_starts(n, windowing), n - windowing.span)
    boundaries = array_union(starts, transform(starts, lambda start: start + context))
    # Treat a block with no examples as a single segment.
    boundaries = coalesce(sort_array(boundaries), array(lit(0)))
    segment_start = col("first")
    segment_end = coalesce(get("edges", col("edge_idx") + 1), n)
    n_contexts = count_starts_up_to(segment_start, n, windowing) - count_starts_up_to(
        segment_start - context, n, windowing
    )
    return (
        length_counts.filter(n > 0)
        .withColumn("edges", boundaries)
        .select("*", posexplode("edges").alias("edge_idx", "first"))
        .select(
            lit(windowing.overlap).cast("long").alias("overlap"),
            n_contexts.alias("n_contexts"),
            ((segment_end - segment_start) * col("n_blocks")).alias("n_tokens"),
            (
                is_target(segment_start, n, windowing).cast("long") * col("n_blocks")
            ).alias("n_targets"),
        )
    )

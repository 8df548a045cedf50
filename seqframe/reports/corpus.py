"""Corpus profiling before packing, and block lineage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    posexplode_outer,
    regexp_count,
    when,
    zeroifnull,
)

from seqframe.cluster import repartition_small_input
from seqframe.functions.numbers import div, length
from seqframe.functions.text import unicode_words, words
from seqframe.operators.ordering import with_prefix_min
from seqframe.operators.packing import blocks_reached
from seqframe.operators.tokens import token_extents
from seqframe.reports.quantiles import percentiles_by

_LINES_PER_SECTION = 4096


def audit_ingestion(lines: DataFrame) -> DataFrame:
    """Count total, duplicate, missing, unreadable and late-arriving lines per file.

    A line is late if a higher-numbered line of the same file arrived before it. Files are
    partitioned into sections, each of which needs only the earliest arrival time across all
    subsequent sections.
    """
    section_key = ["path", "section"]
    arrivals = lines.select(
        "path",
        div("line_no", _LINES_PER_SECTION).alias("section"),
        "line_no",
        "arrived_at",
        isnull("text").alias("unreadable"),
    )
    section_minimums = arrivals.groupBy(*section_key).agg(
        F.min("arrived_at").alias("earliest")
    )
    suffix_minimums = with_prefix_min(
        section_minimums, "earliest", "earliest_below", [desc("section")], ["path"]
    )
    reverse_line_window = Window.partitionBy(*section_key).orderBy(desc("line_no"))
    late_cutoff = least("earliest_below", F.min("arrived_at").over(reverse_line_window))
    return (
        arrivals.groupBy(*arrivals.columns)
        .count()
        .join(suffix_minimums, section_key)
        .withColumn("late", col("arrived_at") > late_cutoff)
        .groupBy("path")
        .agg(
            count("*").alias("n_lines"),
            F.sum(col("count") - 1).alias("n_repeats"),
            expr("greatest(max(line_no), -1) - count_if(line_no >= 0) + 1").alias(
                "n_missing"
            ),
            count_if("unreadable").alias("n_unreadable"),
            count_if("late").alias("n_late"),
        )
    )


def block_sources(lines: DataFrame, block_len: int) -> DataFrame:
    """Return the token range within the block and the source line range, per block and file."""
    start = col("start")
    n_tokens = col("n_tokens")
    offset = start - col("block_id") * block_len
    start_pos = greatest(offset, lit(0))
    end_pos = least(offset + n_tokens, lit(block_len))
    return (
        token_extents(lines)
        .withColumn("block_id", explode(blocks_reached(start, n_tokens, block_len)))
        .groupBy("block_id", "path")
        .agg(
            F.min(start_pos).alias("start_pos"),
            F.sum(end_pos - start_pos).alias("n_tokens"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
    )


def tokenizer_loss(documents: DataFrame) -> DataFrame:
    """Count the Unicode words the ASCII tokenizer preserves, drops or fragments, per `lang`."""
    is_ascii = octet_length("word") == char_length("word")
    n_ascii_tokens = when(is_ascii, 1).otherwise(regexp_count("word", lit(r"\w+")))
    return (
        repartition_small_input(documents.select("lang", "text"))
        .select(
            "lang", posexplode_outer(unicode_words("text")).alias("word_idx", "word")
        )
        .select(
            "lang",
            "word_idx",
            is_ascii.alias("intact"),
            n_ascii_tokens.alias("n_pieces"),
        )
        .groupBy("lang")
        .agg(
            expr("count_if(zeroifnull(word_idx) = 0)").alias("n_documents"),
            count_if("intact").alias("n_intact"),
            expr("count_if(n_pieces = 0)").alias("n_lost"),
            expr("count_if(n_pieces > 0 AND NOT intact)").alias("n_cut"),
            zeroifnull(F.sum("n_pieces")).alias("n_ascii_tokens"),
        )
    )


def length_quantiles(documents: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return approximate percentiles of document length in words, per `lang`."""
    texts = repartition_small_input(documents.select("lang", "text"))
    lengths = texts.select("lang", length(words("text")).alias("n_words"))
    return percentiles_by(lengths, "lang", "n_words", percentiles, "n_documents")

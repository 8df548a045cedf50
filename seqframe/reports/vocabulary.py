"""Vocabulary and out-of-vocabulary (OOV) statistics over deduplicated corpus lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nvl2,
    posexplode,
    sort_array,
    struct,
    substring_index,
    zeroifnull,
)

from seqframe.functions.text import words
from seqframe.operators.embedding import WordVectors
from seqframe.operators.tokens import deduplicate_texts

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def word_counts(lines: DataFrame) -> DataFrame:
    """Count the occurrences of each word, returning `word` and `n_occurrences`."""
    occurrences = deduplicate_texts(lines).select(explode(words("text")).alias("word"))
    return occurrences.groupBy("word").agg(count("*").alias("n_occurrences"))


def coverage_by_file(lines: DataFrame, vectors: WordVectors) -> DataFrame:
    """Return each file's word count, OOV counts and the fraction of words that have a vector."""
    return (
        _explode_words(lines, vectors)
        .groupBy("path", "unknown_word")
        .agg(count("word").alias("n"))
        .groupBy("path")
        .agg(
            F.sum("n").alias("n_words"),
            F.sum(nvl2("unknown_word", "n", lit(0))).alias("n_unknown"),
            count("unknown_word").alias("n_distinct_unknown"),
        )
        .withColumn("coverage", expr("try_divide(n_words - n_unknown, n_words)"))
    )


def top_unknown_words(
    lines: DataFrame, vectors: WordVectors, k: int = 100
) -> DataFrame:
    """Return the `k` most frequent OOV words, flagging those caused by a case mismatch."""
    cased_entries = (
        vectors.table.filter("word <> lower(word)")
        .selectExpr("lower(word) AS word", "true AS has_cased_entry")
        .distinct()
    )
    top_words = (
        _explode_words(lines, vectors)
        .filter("unknown_word IS NOT NULL")
        .groupBy("word")
        .agg(count("*").alias("n_occurrences"), count_distinct("path").alias("n_files"))
        .join(cased_entries, "word", "left")
        .orderBy(desc("n_occurrences"), "word")
        .limit(k)
    )
    ranking = sort_array(
        collect_list(struct(-col("n_occurrences"), *top_words.columns))
    )
    return (
        top_words.agg(ranking.alias("ranking"))
        .select(posexplode("ranking").alias("place", "entry"))
        .selectExpr(
            "entry.word",
            "place + 1L AS word_rank",
            "entry.n_occurrences",
            "entry.n_files",
            "entry.has_cased_entry IS NOT NULL AS has_cased_entry",
        )
    )


def vocabulary_size(lines: DataFrame, vectors: WordVectors) -> DataFrame:
    """Estimate the number of distinct words and distinct OOV words per top-level folder.

    The row with a null `folder` holds the corpus-wide totals.
    """
    folder_sketches = (
        _explode_words(lines, vectors, substring_index("path", "/", 1).alias("folder"))
        .groupBy("folder")
        .agg(
            count("word").alias("n_words"),
            hll_sketch_agg("word", _SKETCH_BITS).alias("seen"),
            hll_sketch_agg("unknown_word", _SKETCH_BITS).alias("unknown"),
        )
    )
    corpus_sketches = folder_sketches.agg(
        zeroifnull(F.sum("n_words")).alias("n_words"),
        hll_union_agg("seen").alias("seen"),
        hll_union_agg("unknown").alias("unknown"),
    )
    return folder_sketches.unionByName(
        corpus_sketches, allowMissingColumns=True
    ).select(
        "folder",
        "n_words",
        hll_sketch_estimate("seen").alias("n_distinct"),
        hll_sketch_estimate("unknown").alias("n_distinct_unknown"),
    )


def frequent_words(
    lines: DataFrame, vectors: WordVectors, one_in: int = 1000
) -> DataFrame:
    """Return the words with a relative frequency of at least `1 / one_in`.

    Counts are exact. Map-side aggregation makes their shuffle far smaller than the line
    deduplication shuffle, so a sketch would save little.
    """
    counts = word_counts(lines)
    frequent = counts.select(
        "word",
        col("n_occurrences").alias("n_estimated"),
        counts.agg(F.sum("n_occurrences")).scalar().alias("n_total"),
    ).filter(col("n_estimated") * one_in >= col("n_total"))
    return vectors.flag_unknown(frequent)


def _explode_words(
    lines: DataFrame, vectors: WordVectors, group_col: Column | str = "path"
) -> DataFrame:
    """Explode lines into rows of `group_col`, `word` and `unknown_word` (null unless OOV).

    A line with no words produces one row with nulls in both word columns.
    """
    df = deduplicate_texts(lines).select(group_col, "text")
    df = df.withColumn("word", explode_outer(words("text"))).drop("text")
    return vectors.flag_unknown(df).withColumn(
        "unknown_word", expr("if(is_oov, word, null)")
    )

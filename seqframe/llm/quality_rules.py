"""Unsupervised, rule-based quality filtering using only DataFrame operations.

Two fixed rules reject short or repetitive texts. The remaining texts are summarised by a few
statistics and rejected if they are outliers for their language and source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from seqframe.llm.frames import let, save_result, scratch_tables
from seqframe.llm.robust_distance import (
    RobustCovarianceConfig,
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from seqframe.llm.texts import WORD_PATTERN
from seqframe.operators.lookup import LookupTable

_REPEAT_WINDOW = 5
# Features, transformed to be closer to normally distributed, and their minimum standard deviations.
_FEATURE_STD_FLOORS = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.12,
}
_GLOBAL_GROUP = "*"


def apply_quality_rules(
    docs: DataFrame,
    group_by: Sequence[str] = ("lang", "source"),
    min_words: int = 10,
    max_repeat_percent: int = 20,
    level: float = 0.999,
    min_group_rows: int = 30,
) -> DataFrame:
    """Return `doc_id`, the `text_statistics` fields, `base_failed`, `distance` and `kept` per row.

    `base_failed` flags texts with fewer than `min_words` words, or with more than
    `max_repeat_percent` of their words in repeated windows. Every other text gets its Mahalanobis
    `distance` from its group's robust estimate, and is kept if that is within the `level` quantile
    for normally distributed data. Groups with fewer than `min_group_rows` such texts fall back to
    the corpus-wide estimate. If the corpus is also too small, the distance is null and the text
    is kept.

    Null and empty texts have no words and fail; long texts are not truncated. A null language or
    source is grouped like any other value. Duplicate rows each count and get the same result. Ids
    do not affect the result, and other columns are ignored. Empty input produces empty output.
    """
    group_key = to_json(
        array(lit(""), *(docs[name].cast("string") for name in group_by))
    )
    is_too_short = col("n_words") < max(min_words, 1)
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    n_dims = len(_FEATURE_STD_FLOORS)
    with scratch_tables(docs.sparkSession, "quality-rules") as save:
        statistics = text_statistics("text").alias("statistics")
        doc_stats = save(
            docs.select("doc_id", group_key.alias("group"), statistics), heavy=True
        )
        flagged = doc_stats.selectExpr("doc_id", "group", "statistics.*").withColumn(
            "base_failed", is_too_short | is_repetitive
        )
        features = when(
            ~col("base_failed"), array(*map(expr, _FEATURE_STD_FLOORS))
        ).alias("x")
        points = flagged.filter("NOT base_failed").select(
            features, explode(array("group", lit(_GLOBAL_GROUP))).alias("group")
        )
        estimates = fit_robust_covariance(
            points, RobustCovarianceConfig([*_FEATURE_STD_FLOORS.values()]), save
        )
        estimates = estimates.filter(col("n_rows") >= min_group_rows)

        reference_group = when(isnull("n_rows"), _GLOBAL_GROUP).otherwise(col("group"))
        with_group_size = LookupTable(
            estimates.select("group", "n_rows"), "group"
        ).join(flagged.select("*", features))
        with_estimates = LookupTable(estimates, "group").join(
            with_group_size.withColumn("group", reference_group)
        )
        is_inlier = coalesce(
            col("distance") ** 2 <= chi_square_quantile(level, n_dims), lit(True)
        )
        results = with_estimates.select(
            *flagged.drop("group").columns,
            sqrt(F.abs(squared_mahalanobis_distance(n_dims))).alias("distance"),
        ).withColumn("kept", ~col("base_failed") & is_inlier)
        return save_result(results, "quality-verdicts")


def text_statistics(text: Column | str) -> Column:
    """Return a struct of word, character and line counts, treating null text as empty.

    `word_chars`: code points in words. `n_symbols`: characters among #*$%&|<>. `n_lines`: lines
    containing a word. `n_dup_lines`: such lines that duplicate an earlier one. `n_repeat_words`:
    words in five-word windows that occur at least twice.
    """
    text = coalesce(text, lit(""))

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(_window_hashes(words), _count_words_in_repeats),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    return let(
        words, lambda words: let(lines, lambda lines: compute_counts(words, lines))
    )


def _window_hashes(words: Column) -> Column:
    first_words = F.slice(words, 1, greatest(size(words) - _REPEAT_WINDOW + 1, lit(0)))
    offsets = range(1, _REPEAT_WINDOW)
    return transform(
        first_words, lambda word, i: xxhash64(word, *(words[i + n] for n in offsets))
    )


def _count_words_in_repeats(hashes: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Sorting by hash makes duplicate windows adjacent. To avoid counting overlaps twice, each one
    contributes only its words before the start of the next repeated window.
    """

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                *(get(sorted_windows, i + offset)["hash"] for offset in (-1, 1))
            )

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_until_next(start: Column, i: Column) -> Column:
            return least(get(starts, i + 1) - start, lit(_REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_until_next), lit(0), lambda acc, n: acc + n
        )

    windows = transform(
        hashes,
        lambda window_hash, i: struct(window_hash.alias("hash"), i.alias("start")),
    )
    n_repeat_words = let(
        let(sort_array(windows), find_repeated_starts), count_covered_words
    )
    return when(size(array_distinct(hashes)) < size(hashes), n_repeat_words).otherwise(
        0
    )

"""Build a suffix array and its longest common prefix (LCP) array by prefix doubling on DataFrames.

The input has one `symbol` per `doc_id` and `pos`. A gap in `pos` ends a sequence, and suffixes do
not cross gaps. A suffix's `rank` is the number of smaller suffixes, so equal suffixes share a rank
and occupy consecutive array slots starting at that rank. Large buckets of suffixes are aggregated
before sorting and use salted joins, so the input may be arbitrarily skewed towards one symbol or
sequence.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    bit_xor,
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    min_by,
    rank,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from seqframe.llm.frames import SaveFn, salted_join
from seqframe.operators.ordering import with_prefix_sum

# The first sort compares this many symbols directly, which saves three rounds of doubling.
_HEAD_LENGTH = 8
_POSITION_KEY = ("doc_id", "pos")


class SuffixArray(NamedTuple):
    """A suffix array with LCP lengths.

    `suffixes`: the input rows, with the `length` and `rank` of the suffix starting at each row.

    `entries`: one row per `rank`, with its suffix count (`n_rows`), its `first` suffix by position,
    and `lcp`, the length of the common prefix with the previous entry.
    """

    suffixes: DataFrame
    entries: DataFrame


def build_suffix_array(
    symbols: DataFrame, save: SaveFn, small_bucket: int = 10_000
) -> SuffixArray:
    """Build the suffix array, doubling the prefix length until only equal suffixes share a rank.

    Buckets of up to `small_bucket` suffixes are sorted in a single task; larger ones use a
    distributed sort. A document is processed only while it has a suffix in an open bucket, meaning
    a bucket that still contains different suffixes.
    """
    suffixes = _rank_by_head(save(_with_suffix_metadata(symbols)), save)
    prefix_length = _HEAD_LENGTH
    finished = []
    while max_bucket_size := suffixes.filter("is_open").agg(F.max("n_rows")).first()[0]:
        paired = _pair_ranks(suffixes, prefix_length)
        if max_bucket_size <= small_bucket:
            split = _split_small_buckets(paired)
        else:
            paired = save(paired)
            is_large = col("is_open") & (col("n_rows") > small_bucket)
            large_split = _split_large_buckets(paired.filter(is_large), save)
            split = _split_small_buckets(paired.filter(~is_large)).unionByName(
                large_split
            )
        reranked = save(
            split.withColumn("rank", expr("rank + shift")).drop("second", "shift")
        )
        finished.append(reranked.filter("NOT takes_part").drop("takes_part"))
        suffixes = reranked.filter("takes_part").drop("takes_part")
        prefix_length = 2 * prefix_length

    suffixes = reduce(DataFrame.unionByName, finished, suffixes)
    suffix_struct = struct(*symbols.columns, "length", "head", "past_ranks")
    entries = suffixes.groupBy("rank").agg(
        count("*").alias("n_rows"),
        min_by(suffix_struct, struct(*_POSITION_KEY)).alias("first"),
    )
    return SuffixArray(suffixes, _with_lcp(save(entries), suffixes, save))


def _with_suffix_metadata(symbols: DataFrame) -> DataFrame:
    """Add each suffix's `length`, leading symbols (`head`), and a `fingerprint` of all its symbols."""
    doc_window = Window.partitionBy("doc_id").orderBy("pos")
    reverse_window = Window.partitionBy("doc_id", "sequence").orderBy(desc("pos"))
    head = array(
        "symbol",
        *(lag("symbol", n).over(reverse_window) for n in range(1, _HEAD_LENGTH)),
    )
    return (
        symbols.withColumn("sequence", col("pos") - row_number().over(doc_window))
        .withColumns(
            {"length": row_number().over(reverse_window), "head": array_compact(head)}
        )
        .withColumn(
            "fingerprint", bit_xor(xxhash64("symbol", "length")).over(reverse_window)
        )
        .drop("sequence")
    )


def _summarize_buckets(suffixes: DataFrame, *key_cols: str) -> DataFrame:
    """Count the suffixes in each bucket, setting `is_open` if they are not all equal."""
    is_open = F.min("fingerprint") < F.max("fingerprint")
    return suffixes.groupBy(*key_cols).agg(
        count("*").alias("n_rows"), is_open.alias("is_open")
    )


def _rank_by_head(suffixes: DataFrame, save: SaveFn) -> DataFrame:
    buckets = with_prefix_sum(
        _summarize_buckets(suffixes, "head"), "n_rows", "rank", ["head"], save=save
    )
    ranked = salted_join(suffixes, save(buckets), ["head"], _POSITION_KEY)
    return save(ranked.withColumn("past_ranks", array().cast("array<long>")))


def _pair_ranks(suffixes: DataFrame, prefix_length: int) -> DataFrame:
    """Add `second`, the rank of the suffix starting `prefix_length` symbols later."""
    doc_window = Window.partitionBy("doc_id")
    lead_rank = lead("rank", prefix_length).over(doc_window.orderBy("pos"))
    return suffixes.withColumns(
        {
            "second": when(col("length") > prefix_length, lead_rank).otherwise(-1),
            "past_ranks": array_append("past_ranks", col("rank")),
            "takes_part": F.max("is_open").over(doc_window),
        }
    )


def _split_small_buckets(paired: DataFrame) -> DataFrame:
    """Split open buckets by `second`. `shift` is the resulting increase in each suffix's rank."""
    closed_bucket_salt = when(~col("is_open"), struct(*_POSITION_KEY))
    bucket_window = Window.partitionBy("rank", closed_bucket_salt).orderBy("second")
    peer_window = bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    return paired.withColumns(
        {
            "shift": rank().over(bucket_window).cast("long") - 1,
            "n_rows": count("*").over(peer_window),
            "is_open": F.min("fingerprint").over(peer_window)
            < F.max("fingerprint").over(peer_window),
        }
    )


def _split_large_buckets(paired: DataFrame, save: SaveFn) -> DataFrame:
    key_cols = ["rank", "second"]
    sub_buckets = with_prefix_sum(
        _summarize_buckets(paired, *key_cols),
        "n_rows",
        "shift",
        ["second"],
        ["rank"],
        save,
    )
    return salted_join(
        paired.drop("n_rows", "is_open"), save(sub_buckets), key_cols, _POSITION_KEY
    )


def _with_lcp(entries: DataFrame, suffixes: DataFrame, save: SaveFn) -> DataFrame:
    """Add `lcp` by comparing adjacent entries.

    Most pairs differ within `head`, so only the remainder need further symbol comparisons.
    """
    previous = entries.selectExpr("rank + n_rows AS rank", "first AS before")
    pairs = save(
        entries.join(previous, "rank", "left").withColumn(
            "lcp", _common_prefix_length("first.head", "before.head")
        )
    )
    extended = save(_extend_lcp(pairs.filter(col("lcp") == _HEAD_LENGTH), suffixes))
    return pairs.filter(col("lcp") < _HEAD_LENGTH).drop("before").unionByName(extended)


def _extend_lcp(pairs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Extend `lcp` past `head`, comparing symbols only for the first pair in each chain.

    Pairs form a chain when both suffixes advance by one position, so they all end at the same
    mismatch (Kärkkäinen et al., 2009). The doubling round that separated a pair bounds its LCP,
    so at most n log n symbols are compared.
    """
    doc_window = Window.partitionBy("first.doc_id").orderBy("first.pos")

    def shift_positions(step: int) -> Column:
        return array("before.doc_id", col("before.pos") + step, col("first.pos") + step)

    is_chain_start = (
        ~lag(shift_positions(1)).over(doc_window).eqNullSafe(shift_positions(0))
    )
    chained = pairs.withColumn(
        "start", when(is_chain_start, col("first.pos"))
    ).withColumn(
        "chain", struct("first.doc_id", F.max("start").over(doc_window).alias("pos"))
    )

    lcp_upper_bound = _HEAD_LENGTH * 2 ** _common_prefix_length(
        "first.past_ranks", "before.past_ranks"
    )
    comparisons = chained.filter("first.pos = chain.pos").select(
        "chain",
        struct("before.doc_id", "before.pos").alias("other"),
        explode(sequence(lit(_HEAD_LENGTH), lcp_upper_bound.cast("int") - 1)).alias(
            "offset"
        ),
    )
    for side in ("chain", "other"):
        position_cols = {
            "doc_id": col(f"{side}.doc_id"),
            "pos": expr(f"{side}.pos + offset"),
        }
        symbols = suffixes.select(*_POSITION_KEY, col("symbol").alias(f"{side}_symbol"))
        comparisons = comparisons.withColumns(position_cols).join(
            symbols, [*_POSITION_KEY], "left"
        )
    first_mismatches = (
        comparisons.filter("(chain_symbol = other_symbol) IS NOT TRUE")
        .groupBy("chain")
        .agg(expr("min(chain.pos + offset)").alias("end"))
    )
    return chained.join(first_mismatches, "chain").selectExpr(
        "rank", "n_rows", "first", "end - first.pos AS lcp"
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the common prefix length of two array columns, or 0 if either is null."""
    matches = zip_with(left_col, right_col, lambda x, y: x.eqNullSafe(y))
    return zeroifnull(array_position(array_append(matches, False), False) - 1).cast(
        "int"
    )

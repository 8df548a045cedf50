"""Tokenization of text rows and assignment of consecutive token positions in the corpus.

Text rows have a `text` column and are ordered by `order_by`, a list of non-null columns ending in
an integer column, such as ("path", "line_no") or ("doc_id",). Rows with equal values in these
columns are treated as duplicates and counted once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    flatten,
    inline,
    posexplode,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from seqframe.cluster import repartition_small_input
from seqframe.functions.numbers import div
from seqframe.functions.text import Tokenizer, is_hidden, lines, split_tokens
from seqframe.operators.ordering import with_prefix_sum

LINE_ORDER = ("path", "line_no")
LINES_PER_CHUNK = 256


def split_files_into_lines(files: DataFrame) -> DataFrame:
    """Split whole-file rows (`path`, `content`) into lines, as when reading a directory."""
    other_columns = [column for column in files.columns if column != "content"]
    return (
        files.filter(~is_hidden("path"))
        .select(*other_columns, posexplode(lines("content")).alias("line_no", "text"))
        .withColumn("line_no", col("line_no").cast("long"))
    )


def deduplicate_texts(texts: DataFrame, key: Sequence[str] = LINE_ORDER) -> DataFrame:
    """Return distinct `key` and `text` rows, keeping adjacent texts together as they were read."""
    chunks = group_into_chunks(texts, key, "text", LINES_PER_CHUNK)
    return chunks.select(*key[:-1], inline("members"))


def tokenize(texts: DataFrame, tokenizer: Tokenizer = split_tokens) -> DataFrame:
    """Return one row per token: the other columns, `token_idx` within the text, and `token`.

    Input rows are not deduplicated; call `deduplicate_texts` first to remove duplicates.
    """
    other_columns = [column for column in texts.columns if column != "text"]
    tokens = texts.select(
        *other_columns, posexplode(tokenizer("text")).alias("token_idx", "token")
    )
    return tokens.withColumn("token_idx", col("token_idx").cast("long"))


def total_tokens(
    texts: DataFrame,
    key: Sequence[str] = LINE_ORDER,
    tokenizer: Tokenizer = split_tokens,
) -> Column:
    """Return the number of tokens in the corpus as a scalar subquery."""
    chunk_sizes = _chunks_with_sizes(texts, key, tokenizer, LINES_PER_CHUNK)
    return chunk_sizes.agg(zeroifnull(F.sum("size"))).scalar()


def index_tokens(
    texts: DataFrame,
    order_by: Sequence[str] = LINE_ORDER,
    tokenizer: Tokenizer = split_tokens,
) -> DataFrame:
    """Return one row per token with its zero-based corpus position `pos` and source location."""
    *group_cols, index_col = order_by
    tokenized = (
        _chunks_with_offsets(texts, order_by, tokenizer, LINES_PER_CHUNK)
        .select(*group_cols, "chunk", "start", inline("members"))
        .select(
            *group_cols, "chunk", "start", index_col, tokenizer("text").alias("tokens")
        )
    )
    return (
        tokenized.withColumn("start", _start_within_chunk(order_by, F.size("tokens")))
        .select("start", *order_by, posexplode("tokens").alias("token_idx", "token"))
        .withColumn("token_idx", col("token_idx").cast("long"))
        .select(expr("start + token_idx AS pos"), *order_by, "token_idx", "token")
    )


def token_extents(
    texts: DataFrame,
    order_by: Sequence[str] = LINE_ORDER,
    tokenizer: Tokenizer = split_tokens,
) -> DataFrame:
    """Return `start` (the first token's position) and `n_tokens` for each text that has tokens.

    Only counts are shuffled, never text.
    """
    chunk_key = [*order_by[:-1], "chunk"]
    chunk_sizes = _chunks_with_sizes(texts, order_by, tokenizer, LINES_PER_CHUNK)
    chunks = with_prefix_sum(chunk_sizes, "size", "start", chunk_key)
    return (
        chunks.select(*chunk_key, "start", inline("members"))
        .filter("n_tokens > 0")
        .select(
            *order_by,
            _start_within_chunk(order_by, "n_tokens").alias("start"),
            "n_tokens",
        )
    )


def token_chunks(
    texts: DataFrame,
    order_by: Sequence[str] = LINE_ORDER,
    tokenizer: Tokenizer = split_tokens,
    texts_per_chunk: int = LINES_PER_CHUNK,
) -> DataFrame:
    """Split the corpus into consecutive chunks, each with a `start` position and `tokens`.

    A chunk holds the tokens of at most `texts_per_chunk` texts; lower this for very long texts. All
    texts in a chunk share every `order_by` column except the last, and these columns are preserved.
    """
    chunks = _chunks_with_offsets(texts, order_by, tokenizer, texts_per_chunk)
    return chunks.select(
        *order_by[:-1], "start", chunk_tokens(tokenizer).alias("tokens")
    )


def group_into_chunks(
    df: DataFrame, order_by: Sequence[str], value_col: str, chunk_size: int
) -> DataFrame:
    """Group up to `chunk_size` adjacent rows into one `chunk` with a sorted `members` array.

    Group size is bounded regardless of file size, and duplicates are removed before the shuffle.
    """
    *group_cols, index_col = order_by
    return df.groupBy(*group_cols, div(index_col, chunk_size).alias("chunk")).agg(
        sort_array(collect_set(struct(index_col, value_col))).alias("members")
    )


def chunk_tokens(tokenizer: Tokenizer) -> Column:
    """Tokenize the texts in a chunk and concatenate the results."""
    return flatten(transform("members.text", lambda text: tokenizer(text)))


def _chunks_with_sizes(
    texts: DataFrame,
    order_by: Sequence[str],
    tokenizer: Tokenizer,
    texts_per_chunk: int,
) -> DataFrame:
    """Return chunks whose `members` hold `n_tokens` instead of text, with the total as `size`."""
    n_tokens = F.size(tokenizer("text")).alias("n_tokens")
    token_counts = repartition_small_input(texts.select(*order_by, "text")).select(
        *order_by, n_tokens
    )
    size = expr("aggregate(members.n_tokens, 0L, (total, n) -> total + n)")
    return group_into_chunks(
        token_counts, order_by, "n_tokens", texts_per_chunk
    ).withColumn("size", size)


def _chunks_with_offsets(
    texts: DataFrame,
    order_by: Sequence[str],
    tokenizer: Tokenizer,
    texts_per_chunk: int,
) -> DataFrame:
    """Return text chunks with the corpus position of their first token.

    The first pass counts tokens and sorts only one count per chunk. The text is never globally
    sorted: the second pass shuffles it once, by chunk key, and joins it with the offsets.
    """
    chunk_key = [*order_by[:-1], "chunk"]
    chunk_sizes = _chunks_with_sizes(texts, order_by, tokenizer, texts_per_chunk).drop(
        "members"
    )
    offsets = with_prefix_sum(chunk_sizes, "size", "start", chunk_key).drop("size")
    return group_into_chunks(texts, order_by, "text", texts_per_chunk).join(
        offsets, chunk_key
    )


def _start_within_chunk(order_by: Sequence[str], n_tokens: Column | str) -> Column:
    *group_cols, index_col = order_by
    chunk_window = Window.partitionBy(*group_cols, "chunk").orderBy(index_col)
    local_offset = F.sum(n_tokens).over(
        chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return col("start") + zeroifnull(local_offset)

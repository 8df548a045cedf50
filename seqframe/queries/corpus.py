"""Queries that read a corpus, tokenize it and pack it into blocks."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from seqframe.cluster import repartition_small_input
from seqframe.functions.numbers import length
from seqframe.functions.text import unicode_words
from seqframe.operators import packing, tokens
from seqframe.plans.block_tables import append_files, read_blocks
from seqframe.queries import clauses
from seqframe.queries.common import STANDARD, new_store, unpack_corpus_folder
from seqframe.reports import corpus as reports
from seqframe.sources import text_files
from seqframe.sources.tables import read_table

FIRST_LOAD_ENDS = datetime(2025, 3, 22, tzinfo=UTC)


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a directory of text files as one row per line, with its file path and line number."""
    return text_files.read_corpus(spark, unpack_corpus_folder(spark, data_dir))


READ_CORPUS_SQL = f"WITH {clauses.FILE_LINES} SELECT path, line_no, text FROM lines"


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line into the lowercase tokens used for training, including empty tokens."""
    return tokens.tokenize(
        tokens.deduplicate_texts(read_table(spark, data_dir, "corpus_lines"))
    )


TOKENIZE_SQL = f"""
WITH {clauses.DISTINCT_LINES}, {clauses.LINE_TOKENS}
SELECT path, line_no, token_idx, token FROM tokens"""


def tokenize_unicode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize documents in any Unicode script without splitting words at accented letters."""
    documents = repartition_small_input(read_table(spark, data_dir, "documents"))
    tokenized = documents.select("doc_id", unicode_words("text").alias("tokens"))
    return tokenized.withColumn("n_tokens", length("tokens"))


TOKENIZE_UNICODE_WORDS_SQL = f"""
SELECT doc_id, {clauses.UNICODE_WORDS} AS tokens, len(tokens) AS n_tokens FROM documents"""


def index_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each token a contiguous global index across all lines and files."""
    return tokens.index_tokens(read_table(spark, data_dir, "corpus_lines"))


INDEX_TOKENS_SQL = f"""
WITH {clauses.DISTINCT_LINES}, {clauses.LINE_TOKENS}, {clauses.packed_blocks_cte("path, line_no")}
SELECT pos, path, line_no, token_idx, token FROM indexed"""


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack corpus tokens into blocks of 1,000, across line and file boundaries."""
    return packing.pack_sequences(
        read_table(spark, data_dir, "corpus_lines"), STANDARD.block_len
    )


PACK_SEQUENCES_SQL = f"""
WITH {clauses.DISTINCT_LINES}, {clauses.LINE_TOKENS}, {clauses.packed_blocks_cte("path, line_no")}
SELECT * FROM blocks"""


def block_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each block's lineage: the source files and lines of its tokens."""
    return reports.block_sources(
        read_table(spark, data_dir, "corpus_lines"), STANDARD.block_len
    )


BLOCK_SOURCES_SQL = f"""
WITH {clauses.DISTINCT_LINES}, {clauses.LINE_TOKENS}, {clauses.packed_blocks_cte("path, line_no")}
SELECT pos // 1000 AS block_id, path, min(pos) % 1000 AS start_pos, count(*) AS n_tokens,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM indexed GROUP BY 1, 2"""


def append_corpus_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load, then an incremental load, and return each block with its load status."""
    files = read_table(spark, data_dir, "corpus_files")
    store = new_store(spark)
    initial_files = files.filter(col("modified_at") < FIRST_LOAD_ENDS)
    n_initial_tokens = append_files(initial_files, STANDARD.block_len, store)
    append_files(files, STANDARD.block_len, store)
    start = col("block_id") * STANDARD.block_len
    status = when(start + col("n_tokens") <= n_initial_tokens, "kept").when(
        start >= n_initial_tokens, "new"
    )
    return read_blocks(store).withColumn("status", status.otherwise("filled"))


_LOAD_STATUS = """,
    CASE WHEN max(modified_at) < TIMESTAMPTZ '2025-03-22 00:00:00+00' THEN 'kept'
         WHEN min(modified_at) >= TIMESTAMPTZ '2025-03-22 00:00:00+00' THEN 'new'
         ELSE 'filled' END AS status"""
APPEND_CORPUS_BLOCKS_SQL = f"""
WITH {clauses.FILE_LINES}, {clauses.LINE_TOKENS},
{clauses.packed_blocks_cte("modified_at, path, line_no", _LOAD_STATUS)}
SELECT * FROM blocks"""


def audit_corpus_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, duplicate, unreadable and late lines per file, which would shift blocks."""
    return reports.audit_ingestion(read_table(spark, data_dir, "corpus_lines"))


AUDIT_CORPUS_DELIVERY_SQL = """
WITH lines AS (
    SELECT path, line_no, text, arrived_at, count(*) AS n_rows FROM corpus_lines GROUP BY ALL),
judged AS (
    SELECT *, arrived_at > min(arrived_at) OVER (PARTITION BY path ORDER BY line_no DESC) AS late
    FROM lines)
SELECT path, count(*) AS n_lines, (sum(n_rows) - count(*))::BIGINT AS n_repeats,
       max(line_no) + 1 - count(*) AS n_missing, count(*) - count(text) AS n_unreadable,
       count(*) FILTER (late) AS n_late
FROM judged GROUP BY path"""


def tokenizer_loss_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that the ASCII tokenizer preserves, drops or fragments, per language."""
    return reports.tokenizer_loss(read_table(spark, data_dir, "documents"))


TOKENIZER_LOSS_BY_LANGUAGE_SQL = f"""
WITH tokenized AS (
    SELECT lang, {clauses.UNICODE_WORDS} AS words, len({clauses.WORDS}) AS n_ascii FROM documents),
counted AS (
    SELECT *, len(list_filter(words, lambda w: regexp_full_match(w, '[a-z0-9_]+'))) AS intact,
           len(list_filter(words, lambda w: NOT regexp_matches(w, '[a-z0-9_]'))) AS lost
    FROM tokenized)
SELECT lang, count(*) AS n_documents, sum(intact)::BIGINT AS n_intact, sum(lost)::BIGINT AS n_lost,
       sum(len(words) - intact - lost)::BIGINT AS n_cut, sum(n_ascii)::BIGINT AS n_ascii_tokens
FROM counted GROUP BY lang"""


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate document length quantiles per language to help choose block and context sizes."""
    return reports.length_quantiles(
        read_table(spark, data_dir, "documents"), [10, 50, 90, 99]
    )

"""Queries that split sequences into next-token examples and convert them to tensors."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, lit

from seqframe.cluster import checkpoint, new_scratch_path, repartition_small_input
from seqframe.functions.numbers import length, zeros
from seqframe.functions.text import words
from seqframe.operators import tensors, windows
from seqframe.operators.embedding import embed_blocks
from seqframe.operators.packing import pack_sequences
from seqframe.plans import training_set
from seqframe.queries import clauses
from seqframe.queries.common import (
    FULL_WINDOWS,
    SMALL,
    STANDARD,
    unpack_corpus_folder,
    unpack_vector_file,
    word_vectors,
)
from seqframe.reports import examples as reports
from seqframe.sources.tables import read_table
from seqframe.sources.vector_files import read_word_vectors

PAD_TOKEN = "<pad>"
_DOCUMENTS_PER_CHUNK = 8


def document_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the words of all documents into blocks and return their examples as readable text."""
    documents = read_table(spark, data_dir, "documents")
    blocks = pack_sequences(
        documents, STANDARD.block_len, ["doc_id"], words, _DOCUMENTS_PER_CHUNK
    )
    return _format_examples(
        windows.anchored_windows(blocks, "tokens", FULL_WINDOWS), "block_id"
    )


DOCUMENT_EXAMPLES_SQL = f"""
WITH tokenized AS (SELECT doc_id, {clauses.WORDS} AS words FROM documents),
tokens AS (
    SELECT doc_id, generate_subscripts(words, 1) AS token_idx, unnest(words) AS token
    FROM tokenized),
{clauses.packed_blocks_cte("doc_id")}, {clauses.windows_cte("blocks")}
SELECT block_id, window_idx, start_pos, array_to_string(items[:300], ' ') AS context,
       items[301] AS target
FROM windows"""


def padded_document_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fixed-length examples within each document, padding short documents."""
    documents = repartition_small_input(read_table(spark, data_dir, "documents"))
    sequences = documents.select("doc_id", words("text").alias("tokens"))
    padded_windowing = replace(FULL_WINDOWS, short="pad")
    windows_df = windows.anchored_windows(
        sequences, "tokens", padded_windowing, lit(PAD_TOKEN)
    )
    return _format_examples(windows_df, "doc_id", "n_pad")


PADDED_DOCUMENT_EXAMPLES_SQL = f"""
WITH tokenized AS (SELECT doc_id, {clauses.WORDS} AS words FROM documents),
padded AS (
    SELECT doc_id, greatest(301 - len(words), 0) AS n_pad,
           list_resize(words, len(words) + n_pad, '<pad>') AS tokens
    FROM tokenized WHERE len(words) > 0),
{clauses.windows_cte("padded")}
SELECT doc_id, window_idx, start_pos, array_to_string(items[:300], ' ') AS context,
       items[301] AS target, n_pad
FROM windows"""


def pad_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad embedded blocks with zero vectors to fit at least one context and its target."""
    embedded = embed_blocks(
        repartition_small_input(_read_sequences(spark, data_dir)),
        word_vectors(spark, data_dir),
    )
    padded = windows.pad_sequences(
        embedded, "vectors", FULL_WINDOWS.span, zeros(STANDARD.dims)
    )
    return padded.select("block_id", "n_tokens", "n_pad", "vectors")


PAD_SEQUENCES_SQL = f"""
WITH {clauses.embedded_tokens_cte()},
gathered AS (
    SELECT block_id, count(token) AS n_tokens,
           coalesce(list(vector ORDER BY token_idx) FILTER (token IS NOT NULL), []) AS found
    FROM (SELECT block_id FROM token_blocks) LEFT JOIN embedded USING (block_id) GROUP BY block_id)
SELECT block_id, n_tokens, greatest(301 - n_tokens, 0) AS n_pad,
       found || list_transform(range(n_pad), lambda i: {clauses.ZEROS}) AS vectors
FROM gathered"""


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split blocks into full windows at a fixed stride, dropping any incomplete tail."""
    return windows.sliding_windows(
        _read_sequences(spark, data_dir), "tokens", FULL_WINDOWS
    )


SLIDING_WINDOWS_SQL = """
SELECT block_id, start_pos // 150 AS window_idx, start_pos,
       tokens[start_pos + 1 : start_pos + 301] AS items
FROM (SELECT *, unnest(range(0, len(tokens) - 300, 150)) AS start_pos FROM token_blocks)"""


def anchored_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split blocks into windows, shifting the last one back so that every token is covered."""
    return windows.anchored_windows(
        _read_sequences(spark, data_dir), "tokens", STANDARD.windowing
    )


ANCHORED_WINDOWS_SQL = f"""
WITH {clauses.windows_cte("token_blocks", min_length=1)}
SELECT block_id, window_idx, start_pos, items FROM windows"""


def split_context_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build context-target pairs using the small profile, which yields many pairs per block."""
    windows_df = windows.anchored_windows(
        _read_sequences(spark, data_dir), "tokens", SMALL.windowing
    )
    return windows.split_context_target(windows_df, SMALL.windowing)


SPLIT_CONTEXT_TARGET_SQL = f"""
WITH {clauses.windows_cte("token_blocks", min_length=1, span=4, stride=2)}
SELECT block_id, window_idx, start_pos, items[:3] AS context, items[-1] AS target,
       n <= 3 AS leaks_target
FROM windows"""


def count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows covering each block, with and without a target, and the overall total."""
    blocks = read_table(spark, data_dir, "token_blocks")
    lengths = checkpoint(blocks.select("block_id", length("tokens").alias("n_tokens")))
    return windows.count_windows(lengths, "n_tokens", FULL_WINDOWS)


COUNT_WINDOWS_SQL = """
WITH counted AS (
    SELECT block_id, coalesce(len(tokens), 0) AS n_tokens,
           CASE WHEN n_tokens >= 300 THEN ceil((n_tokens - 300) / 150) + 1 END::BIGINT AS n_windows,
           CASE WHEN n_tokens >= 301 THEN ceil((n_tokens - 301) / 150) + 1 END::BIGINT
               AS n_with_target
    FROM token_blocks)
SELECT *, coalesce(sum(n_windows) OVER (), 0)::BIGINT AS total_windows FROM counted"""


def to_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each block to one minibatch of features and labels."""
    vectors = word_vectors(spark, data_dir)
    return tensors.to_tensors(
        repartition_small_input(_read_sequences(spark, data_dir)),
        vectors,
        STANDARD.windowing,
    )


TO_TENSORS_SQL = f"""
WITH {clauses.windows_cte("token_blocks", min_length=1)}, {clauses.examples_cte()}
SELECT block_id, count(*) AS n_examples, list(features ORDER BY window_idx) AS features,
       list(label ORDER BY window_idx) AS labels
FROM examples GROUP BY block_id"""


def make_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus's training tensors and return each stored example with a checksum."""
    lines = read_table(spark, data_dir, "corpus_lines")
    vectors = word_vectors(spark, data_dir)
    minibatches = training_set.write_training_set(
        lines, vectors, STANDARD, new_scratch_path(spark, "store")
    )
    return training_set.list_examples(minibatches)


MAKE_TRAINING_SET_SQL = f"""
WITH {clauses.DISTINCT_LINES}, {clauses.LINE_TOKENS}, {clauses.packed_blocks_cte("path, line_no")},
{clauses.windows_cte("blocks", min_length=1)}, {clauses.examples_cte()}
SELECT block_id, window_idx, start_pos, len(context) AS n_context, target, label,
       list_sum(list_transform(context, lambda v, t: t * list_sum(
           list_transform(v, lambda x, d: d * x)))) AS feature_sum
FROM examples"""


def training_set_from_text_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write minibatches from a directory of text files and a raw vector file."""
    minibatches = training_set.write_training_set_from_files(
        spark,
        unpack_vector_file(spark, data_dir),
        unpack_corpus_folder(spark, data_dir),
        new_scratch_path(spark, "store"),
        STANDARD,
    )
    return minibatches.select("block_id", "n_tokens", "features", "labels")


_MINIBATCHES_SQL = """
SELECT block_id, n AS n_tokens, list(features ORDER BY window_idx) AS features,
       list(label ORDER BY window_idx) AS labels
FROM examples GROUP BY block_id, n"""
TRAINING_SET_FROM_TEXT_FOLDER_SQL = f"""
WITH {clauses.FILE_LINES}, {clauses.LINE_TOKENS}, {clauses.packed_blocks_cte("path, line_no")},
{clauses.PARSED_VECTOR_LINES}, {clauses.windows_cte("blocks", min_length=1)},
{clauses.examples_cte("accepted")} {_MINIBATCHES_SQL}"""


def small_profile_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write corpus tensors using the small profile: block length 10, context 3, 3 dimensions."""
    vector_file = unpack_vector_file(spark, data_dir, "small_vector_lines")
    vectors = read_word_vectors(spark, vector_file, SMALL.dims)
    lines = read_table(spark, data_dir, "corpus_lines")
    minibatches = training_set.write_training_set(
        lines, vectors, SMALL, new_scratch_path(spark, "store")
    )
    return minibatches.select("block_id", "n_tokens", "features", "labels")


SMALL_PROFILE_TRAINING_SET_SQL = f"""
WITH {clauses.DISTINCT_LINES}, {clauses.LINE_TOKENS},
{clauses.packed_blocks_cte("path, line_no", block_len=10)}, {clauses.parsed_vectors_cte("small_vector_lines", 3)},
{clauses.windows_cte("blocks", min_length=1, span=4, stride=2)},
{clauses.examples_cte("accepted", context=3, dims=3)} {_MINIBATCHES_SQL}"""


def example_signal_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count examples per source with an OOV target, an all-OOV context or target leakage."""
    blocks = read_table(spark, data_dir, "token_blocks")
    vectors = word_vectors(spark, data_dir)
    return reports.example_quality_by_source(blocks, vectors, STANDARD.windowing)


EXAMPLE_SIGNAL_BY_SOURCE_SQL = f"""
WITH {clauses.windows_cte("token_blocks", min_length=1)}, {clauses.examples_cte()},
judged AS (
    SELECT block_id, n, least(n, 300) AS n_context, arg_max(is_oov, t) AS unknown_target,
           count(*) FILTER (is_oov AND t < 300) AS n_unknown
    FROM looked_up GROUP BY block_id, window_idx, n)
SELECT source, count(*) AS n_examples, count(*) FILTER (n <= 300) AS n_leaked,
       count(*) FILTER (unknown_target) AS n_unknown_targets,
       count(*) FILTER (n_unknown = n_context) AS n_blank_contexts,
       sum(n_unknown) / sum(n_context) AS unknown_share
FROM judged JOIN token_blocks USING (block_id) GROUP BY source"""


def target_word_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each token's overall frequency with its frequency as a prediction target."""
    blocks = read_table(spark, data_dir, "token_blocks")
    vectors = word_vectors(spark, data_dir)
    return reports.target_shares(blocks, vectors, FULL_WINDOWS)


TARGET_WORD_SHARES_SQL = f"""
WITH {clauses.windows_cte("token_blocks")}, {clauses.embedded_tokens_cte()},
targets AS (SELECT items[301] AS token, count(*) AS n FROM windows GROUP BY 1),
counts AS (SELECT token, is_oov, count(*) AS n_occurrences FROM embedded GROUP BY ALL)
SELECT token, n_occurrences, coalesce(n, 0) AS n_as_target,
       n_occurrences / sum(n_occurrences) OVER () AS token_share,
       n_as_target / sum(n) OVER () AS target_share, is_oov
FROM counts LEFT JOIN targets USING (token)"""


def window_reuse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare overlap sizes by how often tokens appear in a context and how many become targets."""
    blocks = read_table(spark, data_dir, "token_blocks")
    return reports.window_reuse(blocks, STANDARD.context, overlaps=[0, 150, 225])


WINDOW_REUSE_PROFILE_SQL = """
WITH sized AS (
    SELECT block_id, len(tokens) AS n, unnest([0, 150, 225]) AS overlap FROM token_blocks),
numbered AS (
    SELECT *, unnest(range(ceil((n - 301) / (300 - overlap))::BIGINT + 1)) AS k
    FROM sized WHERE n > 300),
reads AS (
    SELECT block_id, overlap, least((300 - overlap) * k, n - 301) + t AS pos,
           count(*) FILTER (t < 300) AS n_reads, bool_or(t = 300) AS is_target
    FROM (SELECT *, unnest(range(301)) AS t FROM numbered) GROUP BY ALL)
SELECT overlap::BIGINT AS overlap, coalesce(n_reads, 0) AS n_contexts, count(*) AS n_tokens,
       count(*) FILTER (is_target) AS n_targets
FROM (SELECT *, unnest(range(n)) AS pos FROM sized) LEFT JOIN reads USING (block_id, overlap, pos)
GROUP BY 1, 2"""


def plan_run_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's settings and compute the resulting training set size for the corpus."""
    runs = read_table(spark, data_dir, "train_runs")
    return reports.plan_run_sizes(runs, read_table(spark, data_dir, "corpus_lines"))


PLAN_RUN_SIZES_SQL = f"""
WITH {clauses.DISTINCT_LINES}, {clauses.LINE_TOKENS},
checked AS (
    SELECT run_id, block_len AS b, window_size AS w, overlap_size AS o, dims,
           (SELECT count(*) FROM tokens) AS total,
           CASE WHEN b IS NULL OR w IS NULL OR o IS NULL OR dims IS NULL THEN 'missing'
                WHEN o < 0 OR o >= w THEN 'bad_overlap' WHEN b < w THEN 'short_block'
                WHEN dims < 1 THEN 'bad_dims' ELSE 'ok' END AS status
    FROM train_runs),
blocks AS (
    SELECT *, least(b, total - start) AS n,
           CASE WHEN n > w THEN ceil((n - w - 1) / (w - o))::BIGINT + 1 ELSE 1 END AS k
    FROM (SELECT *, unnest(range(0, total, b)) AS start FROM checked WHERE status = 'ok')),
sizes AS (
    SELECT run_id, ceil((b - w) / (w - o))::BIGINT + 1 AS batch_size, count(*) AS n_blocks,
           sum(k)::BIGINT AS n_examples, sum(k * dims * (least(n, w) + 1))::BIGINT AS n_values
    FROM blocks GROUP BY 1, 2)
SELECT run_id, status, batch_size, n_blocks, n_examples, n_values
FROM checked LEFT JOIN sizes USING (run_id)"""


def _read_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "token_blocks").select("block_id", "tokens")


def _format_examples(windows_df: DataFrame, key: str, *extra_columns: str) -> DataFrame:
    examples = windows.split_context_target(windows_df, FULL_WINDOWS)
    context = array_join("context", " ").alias("context")
    return examples.select(
        key, "window_idx", "start_pos", context, "target", *extra_columns
    )

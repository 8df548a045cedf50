"""Queries that load, validate and apply word vectors, and measure their corpus coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from seqframe.cluster import repartition_small_input
from seqframe.operators import embedding
from seqframe.plans import vector_tables
from seqframe.queries import clauses
from seqframe.queries.common import (
    STANDARD,
    new_store,
    unpack_vector_file,
    word_vectors,
)
from seqframe.reports import vocabulary
from seqframe.sources.tables import read_table
from seqframe.sources.text_files import read_parts
from seqframe.sources.vector_files import vectors_from_lines


def read_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a raw vector file into a validated table with one vector per word."""
    lines = read_parts(spark, unpack_vector_file(spark, data_dir))
    return vector_tables.load_vector_lines(lines, STANDARD.dims, new_store(spark))


READ_WORD_VECTORS_SQL = (
    f"WITH {clauses.PARSED_VECTOR_LINES} SELECT word, vector FROM accepted"
)


def validate_vector_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid lines of a vector file and return each with its rejection reason."""
    lines = read_table(spark, data_dir, "vector_lines")
    rejected_lines = vector_tables.quarantine_vector_lines(
        lines, STANDARD.dims, new_store(spark)
    )
    return rejected_lines.drop("text")


VALIDATE_VECTOR_FILE_SQL = f"""
WITH {clauses.PARSED_VECTOR_LINES}
SELECT p.line_no, word, len(p.vector) AS n_values,
       CASE WHEN word IS NULL THEN 'blank' WHEN n_values <> 10 THEN 'wrong_dimension'
            WHEN list_count(p.vector) < 10 THEN 'bad_number' ELSE 'repeated_word' END AS reason,
       CASE WHEN reason = 'repeated_word' THEN a.line_no END AS kept_line_no
FROM parsed AS p LEFT JOIN accepted AS a USING (word)
WHERE p.line_no IS DISTINCT FROM a.line_no"""


def upsert_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a newer vector file into the stored table and return each word's merge status."""
    store = new_store(spark)
    store.replace(vector_tables.VECTORS, read_table(spark, data_dir, "word_vectors"))
    lines = read_table(spark, data_dir, "vector_lines")
    return vector_tables.upsert_vector_lines(lines, STANDARD.dims, store)


UPSERT_WORD_VECTORS_SQL = f"""
WITH {clauses.PARSED_VECTOR_LINES}
SELECT word, coalesce(a.vector, w.vector) AS vector,
       CASE WHEN w.vector IS NULL THEN 'added' WHEN a.vector IS NULL THEN 'kept'
            WHEN a.vector = w.vector THEN 'same' ELSE 'changed' END AS status
FROM word_vectors AS w FULL JOIN accepted AS a USING (word)"""


def trim_vector_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a vector file filtered to the words that occur in the corpus."""
    vector_lines = read_table(spark, data_dir, "vector_lines")
    corpus_lines = read_table(spark, data_dir, "corpus_lines")
    return vector_tables.trim_vector_lines(
        vector_lines, corpus_lines, STANDARD.dims, new_store(spark)
    )


TRIM_VECTOR_FILE_SQL = f"""
WITH {clauses.PARSED_VECTOR_LINES}, {clauses.LINE_WORDS}
SELECT word, accepted.line_no, array_to_string(fields, ' ') AS text, count(*) AS n_occurrences
FROM accepted JOIN occurrences USING (word) GROUP BY ALL"""


def embed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the tokens of every block, using zero vectors for out-of-vocabulary (OOV) tokens."""
    tokens = (
        repartition_small_input(read_table(spark, data_dir, "token_blocks"))
        .select("block_id", posexplode("tokens").alias("token_idx", "token"))
        .withColumn("token_idx", col("token_idx").cast("long"))
    )
    return embedding.embed_tokens(tokens, word_vectors(spark, data_dir))


EMBED_TOKENS_SQL = f"WITH {clauses.embedded_tokens_cte()} SELECT * FROM embedded"


def embed_blocks_from_vector_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed whole blocks from a raw vector file, which does not need to fit on one machine."""
    vectors = vectors_from_lines(
        read_table(spark, data_dir, "vector_lines"), STANDARD.dims
    )
    blocks = read_table(spark, data_dir, "token_blocks").select("block_id", "tokens")
    return embedding.embed_blocks(repartition_small_input(blocks), vectors)


EMBED_BLOCKS_FROM_VECTOR_FILE_SQL = f"""
WITH {clauses.PARSED_VECTOR_LINES}, {clauses.embedded_tokens_cte("accepted")}
SELECT block_id, count(token) AS n_tokens, count(*) FILTER (is_oov) AS n_oov,
       coalesce(list(vector ORDER BY token_idx) FILTER (token IS NOT NULL), []) AS vectors
FROM (SELECT block_id FROM token_blocks) LEFT JOIN embedded USING (block_id) GROUP BY block_id"""


def refresh_embedded_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store embedded blocks, upsert a newer vector file and report which blocks changed.

    `vector_sum` is a checksum of the stored vectors that weights the token at index t by t + 1.
    """
    store = new_store(spark)
    blocks = read_table(spark, data_dir, "token_blocks")
    vector_tables.store_embedded_blocks(blocks, word_vectors(spark, data_dir), store)
    vector_updates = read_table(spark, data_dir, "vector_lines")
    vector_tables.upsert_vector_lines(vector_updates, STANDARD.dims, store)
    checksum = """
        aggregate(
            transform(vectors, (v, t) -> (t + 1) * aggregate(v, 0D, (total, x) -> total + abs(x))),
            0D, (total, term) -> total + term)"""
    return store.read(vector_tables.EMBEDDED_BLOCKS).selectExpr(
        "block_id",
        "n_changed",
        "n_changed > 0 AS replaced",
        "n_oov",
        f"{checksum} AS vector_sum",
    )


REFRESH_EMBEDDED_BLOCKS_SQL = f"""
WITH {clauses.PARSED_VECTOR_LINES}, {clauses.embedded_tokens_cte()},
refreshed AS (
    SELECT e.*, coalesce(a.vector, e.vector) AS current, is_oov AND a.word IS NULL AS still_oov
    FROM embedded AS e LEFT JOIN accepted AS a ON token = word)
SELECT block_id, count(*) FILTER (current <> vector) AS n_changed, n_changed > 0 AS replaced,
       count(*) FILTER (still_oov) AS n_oov,
       sum((token_idx + 1) * list_sum(list_transform(current, lambda x: abs(x)))) AS vector_sum
FROM refreshed GROUP BY block_id"""


def vector_coverage_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure vector coverage per file, since OOV words become zero vectors in training."""
    lines = read_table(spark, data_dir, "corpus_lines")
    return vocabulary.coverage_by_file(lines, word_vectors(spark, data_dir))


VECTOR_COVERAGE_BY_FILE_SQL = f"""
WITH {clauses.LINE_WORDS}
SELECT path, count(word) AS n_words, count(*) FILTER (is_oov) AS n_unknown,
       count(DISTINCT word) FILTER (is_oov) AS n_distinct_unknown,
       (n_words - n_unknown) / nullif(n_words, 0) AS coverage
FROM (SELECT DISTINCT path FROM lines) LEFT JOIN occurrences USING (path) GROUP BY path"""


def top_unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent OOV words, flagging those caused by a case mismatch."""
    lines = read_table(spark, data_dir, "corpus_lines")
    return vocabulary.top_unknown_words(lines, word_vectors(spark, data_dir), k=100)


TOP_UNKNOWN_WORDS_SQL = f"""
WITH {clauses.LINE_WORDS}
SELECT word, row_number() OVER (ORDER BY count(*) DESC, word) AS word_rank,
       count(*) AS n_occurrences, count(DISTINCT path) AS n_files,
       word IN (SELECT lower(word) FROM word_vectors) AS has_cased_entry
FROM occurrences WHERE is_oov GROUP BY word QUALIFY word_rank <= 100"""


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words and distinct OOV words per folder."""
    lines = read_table(spark, data_dir, "corpus_lines")
    return vocabulary.vocabulary_size(lines, word_vectors(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words with a corpus frequency of at least 0.1%, which any vector file must cover."""
    lines = read_table(spark, data_dir, "corpus_lines")
    return vocabulary.frequent_words(lines, word_vectors(spark, data_dir), one_in=1000)


APPROX_FREQUENT_WORDS_SQL = f"""
WITH {clauses.LINE_WORDS}
SELECT word, count(*) AS n_estimated, (sum(count(*)) OVER ())::BIGINT AS n_total, is_oov
FROM occurrences GROUP BY word, is_oov QUALIFY 1000 * n_estimated >= n_total"""

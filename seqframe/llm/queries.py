"""Queries that run the corpus operators with standard settings, given `(spark, data_dir)`.

Each query reads full tables from `<data_dir>/<table>.parquet`. Where the result can be expressed
in SQL, an equivalent DuckDB statement follows the query, and the tests compare the two.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    get,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from seqframe.llm.bpe import Vocabulary, decode_tokens, encode_documents
from seqframe.llm.curriculum import compute_document_sizes, plan_curriculum
from seqframe.llm.jaccard import cluster_near_duplicates
from seqframe.llm.language import train_language_model
from seqframe.llm.line_dedup import remove_repeated_lines
from seqframe.llm.quality_model import train_quality_model
from seqframe.llm.quality_rules import apply_quality_rules
from seqframe.llm.substring_dedup import remove_repeated_spans
from seqframe.llm.top_k import top_k_join
from seqframe.llm.toxicity import train_chain
from seqframe.operators.ordering import number_rows

RANK_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)

_WORDS_SQL = r"coalesce(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), [])"


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-word span found in an earlier document and hash the remaining text."""
    normalised_text = trim(regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    return remove_repeated_spans(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce(normalised_text, lit("")), 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM texts),
windows AS (
    SELECT doc_id, i, word, count(*) OVER run = 50 AS is_full, string_agg(word, ' ') OVER run AS run
    FROM places
    WINDOW run AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN 0 PRECEDING AND 49 FOLLOWING)
),
judged AS (
    SELECT doc_id, i, word, is_full AND doc_id > min(doc_id) OVER (PARTITION BY run) AS is_copy
    FROM windows
),
marked AS (
    SELECT *, bool_or(is_copy) OVER (PARTITION BY doc_id ORDER BY i ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text with the 50k byte-level vocabulary, and hash both results."""
    return encode_and_verify(read(spark, data_dir, "documents")).drop("token_ids")


def encode_and_verify(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Return each document's `token_ids`, token count, and hashes of the ids and decoded text.

    The rank file defaults to the 50k vocabulary in the TOKENIZER_DIR directory.
    """
    vocabulary = Vocabulary.read(
        rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    )

    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        packed = (ids.values.to_numpy().astype("<u4") for ids in id_lists)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()
        )

    ids = col("tokens.ids")
    return encode_documents(docs, vocabulary).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        arrow_udf(hash_token_ids, "string")(ids).alias("ids_sha256"),
        sha2(decode_tokens(ids, vocabulary), 256).alias("decoded_sha256"),
        ids.alias("token_ids"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return cluster_near_duplicates(read(spark, data_dir, "documents"))


JACCARD_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_WORDS_SQL} AS words
    FROM (SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
          AS text FROM documents)
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM texts WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y USING (shingle)
    GROUP BY a, b, x.n, y.n HAVING 100 * count(*) >= 75 * (x.n + y.n - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reach.doc_id) AS n_shingles,
       min(other) AS component_id
FROM reach GROUP BY doc_id
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for spam, then toxicity, and flag likely toxic ones as rejected."""
    return screen_toxicity(read(spark, data_dir, "documents"), data_dir).select(
        "doc_id",
        col("probabilities.spam").alias("spam_score"),
        col("probabilities.toxic").alias("toxic_score"),
        "rejected",
    )


def screen_toxicity(
    docs: DataFrame, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Add per-category `probabilities` and a `rejected` flag to `docs`.

    The classifier chain is trained on the documents and labels in `data_dir`. Documents labelled
    low quality are treated as spam.
    """
    labels = read(docs.sparkSession, data_dir, "labels").withColumn(
        "spam", col("quality") == 0
    )
    chain = train_chain(
        read(docs.sparkSession, data_dir, "documents"), labels, ["spam", "toxic"]
    )
    return chain.score(docs).withColumn(
        "rejected", col("probabilities.toxic") >= threshold
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on three quarters of the labels and score every document."""
    docs = read(spark, data_dir, "documents")
    model = train_quality_model(
        docs, read(spark, data_dir, "labels").filter(~_is_held_out())
    )
    predicted = (col("score") >= 0.7).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized data mix and sort documents by their first position in training order."""
    first_position = get("positions", 0).alias("first_position")
    return (
        plan_mix(read(spark, data_dir, "documents"))
        .select("doc_id", "size", "source_size", "target", "taken", first_position)
        .sort(asc_nulls_last("first_position"), "doc_id")
    )


def plan_mix(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS) -> DataFrame:
    """Plan a curriculum, assigning `weights` round-robin to sources sorted by name, nulls last.

    Each source starts at the minimum weight and ramps up linearly to average its assigned weight.
    """
    sizes = compute_document_sizes(docs)
    sources = number_rows(
        sizes.select("source").distinct(), "n", [asc_nulls_last("source")]
    )
    mean_weight = lit([*weights])[(col("n") % len(weights)).cast("int")]
    ramp = array(lit(min(weights)), 2 * mean_weight - min(weights))
    return plan_curriculum(sizes, sources.select("source", ramp.alias("weights")))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of 2+ lines, lines of 50+ characters and lines shared across documents."""
    deduplicated = remove_repeated_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "n_removed", "text")


LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS i
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
filled AS (
    SELECT doc_id, i, content, lead(content) OVER (PARTITION BY doc_id ORDER BY i) AS successor
    FROM (SELECT *, trim(line, concat(' ', chr(9), chr(11), chr(12), chr(13))) AS content
          FROM lines)
    WHERE content != ''
),
judged AS (
    SELECT doc_id, i,
           (length(content) >= 50 OR count(DISTINCT doc_id) OVER (PARTITION BY content) > 1)
               AND row_number() OVER (PARTITION BY content ORDER BY doc_id, i) > 1 AS repeats_line,
           successor IS NOT NULL
               AND row_number() OVER (PARTITION BY content, successor ORDER BY doc_id, i) > 1
               AS repeats_pair
    FROM filled
),
deleted AS (
    SELECT doc_id, i, true AS is_deleted FROM judged
    QUALIFY repeats_line OR repeats_pair OR lag(repeats_pair) OVER (PARTITION BY doc_id ORDER BY i)
)
SELECT doc_id, count(is_deleted) AS n_removed,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (is_deleted IS NULL), '')
       END AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN deleted USING (doc_id, i) GROUP BY doc_id
"""


def top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth embedding by quantised inner product."""
    vectors = (
        read(spark, data_dir, "embeddings")
        .filter("forall(embedding, x -> abs(x) < double('inf'))")
        .selectExpr(
            "vec_id AS id", "transform(embedding, x -> floor(64 * double(x))) AS vector"
        )
    )
    neighbours = top_k_join(vectors.filter("id % 20 = 0"), vectors, k=20)
    return neighbours.withColumnRenamed("candidate_id", "vec_id")


TOP_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_dot_product(q.v[:len(c.v)], c.v[:len(q.v)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on three quarters of the documents and apply it to all."""
    docs = read(spark, data_dir, "documents")
    return (
        train_language_model(docs.filter(~_is_held_out()))
        .identify(docs)
        .select(
            "doc_id",
            _is_held_out().alias("held_out"),
            col("language.code").alias("lang_pred"),
            "language.score",
        )
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag short or repetitive documents, and outliers within each language and source."""
    return apply_quality_rules(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _is_held_out() -> Column:
    """Flag a deterministic 25% holdout of documents that is excluded from classifier training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2

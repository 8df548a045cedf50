"""Filter, deduplicate, mix and encode raw documents into token ids in training order.

Every stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory.
All stages but the last preserve the input columns, regardless of their names. Texts are never
truncated, a null `lang` or `source` is treated as a regular value, and empty input produces empty
output. The first and last stages process each row independently; the others drop rows with a null
id and deduplicate by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from seqframe.llm.curriculum import apply_curriculum
from seqframe.llm.frames import (
    join_documents,
    deduplicate_by_id,
    pack_rows,
    save_result,
    scratch_tables,
    unpack_rows,
)
from seqframe.llm.jaccard import cluster_near_duplicates
from seqframe.llm.line_dedup import remove_repeated_lines
from seqframe.llm.queries import encode_and_verify, plan_mix, read, screen_toxicity
from seqframe.llm.texts import WORD_PATTERN


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by classifiers trained on `sf_dir` labels. Keep null and empty texts."""
    screened_df = screen_toxicity(pack_rows(docs), sf_dir)
    return unpack_rows(screened_df.filter("NOT rejected"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line runs, and any documents this leaves without words.

    Updates `n_chars` for shortened texts and deduplicates by id. Null and empty texts are kept.
    """
    is_shortened = col("n_removed") > 0
    cleaned_df = remove_repeated_lines(pack_rows(docs)).filter(
        ~is_shortened | col("text").rlike(WORD_PATTERN)
    )
    if "n_chars" not in docs.columns:
        return unpack_rows(cleaned_df, docs.columns)
    n_chars = when(is_shortened, length("text")).otherwise(col("row.n_chars"))
    return unpack_rows(cleaned_df, docs.columns, n_chars=n_chars)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts with no words are all kept."""
    duplicates_df = cluster_near_duplicates(docs).filter("doc_id > component_id")
    deduplicated_df = join_documents(
        pack_rows(deduplicate_by_id(docs)), duplicates_df, "left_anti"
    )
    return unpack_rows(deduplicated_df, docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Arrange documents in training order, each up to three times. Drop texts with no words."""
    return unpack_rows(apply_curriculum(pack_rows(docs), plan_mix(docs)), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with digests of the ids and of the decoded text."""
    return encode_and_verify(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read(spark, sf_dir, "documents")
    *cleaning_stages, (final_name, final_stage) = STAGES
    with scratch_tables(spark, "pipeline") as save:
        for _, stage in cleaning_stages:
            docs = save(stage(spark, docs, sf_dir), heavy=True)
        return save_result(final_stage(spark, docs, sf_dir), final_name, heavy=True)

"""Size profiles and input helpers shared by the built-in queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from seqframe.cluster import new_scratch_path, repartition_small_input
from seqframe.operators.embedding import WordVectors
from seqframe.settings import PROFILES, Windowing
from seqframe.sources.models import model_from_table
from seqframe.sources.store import Store
from seqframe.sources.tables import read_table
from seqframe.sources.text_files import write_text_files
from seqframe.sources.vector_files import write_vector_lines
from seqframe.training.network import Network
from seqframe.training.state import Model

STANDARD = PROFILES["standard"]
SMALL = PROFILES["small"]

# Drop examples from short blocks, where the target leaks into the context.
FULL_WINDOWS = Windowing(STANDARD.context, STANDARD.overlap, "drop")
SMALL_FULL_WINDOWS = Windowing(SMALL.context, SMALL.overlap, "drop")


def word_vectors(spark: SparkSession, data_dir: str) -> WordVectors:
    return WordVectors(read_table(spark, data_dir, "word_vectors"), STANDARD.dims)


def load_saved_model(spark: SparkSession, data_dir: str) -> Model:
    return model_from_table(
        read_table(spark, data_dir, "model_weights"), Network(STANDARD.dims)
    )


def new_store(spark: SparkSession) -> Store:
    return Store(spark, new_scratch_path(spark, "store"))


def unpack_corpus_folder(spark: SparkSession, data_dir: str) -> str:
    """Export `corpus_files` as text files in a scratch directory and return its path."""
    corpus_dir = new_scratch_path(spark, "corpus")
    write_text_files(
        repartition_small_input(read_table(spark, data_dir, "corpus_files")), corpus_dir
    )
    return corpus_dir


def unpack_vector_file(
    spark: SparkSession, data_dir: str, table: str = "vector_lines"
) -> str:
    """Export `table` as a vector file in a scratch location and return its path."""
    path = new_scratch_path(spark, "vectors")
    write_vector_lines(read_table(spark, data_dir, table), path)
    return path

"""Schemas and readers for the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "corpus_lines": (
        "path string, line_no bigint, text string, written_at timestamp, arrived_at timestamp"
    ),
    "corpus_files": "path string, content string, modified_at timestamp",
    "documents": "doc_id bigint, text string, lang string",
    "vector_lines": "line_no bigint, text string",
    "small_vector_lines": "line_no bigint, text string",
    "word_vectors": "word string, vector array<double>",
    "token_blocks": "block_id bigint, source string, tokens array<string>",
    "model_weights": "name string, shape array<int>, weights array<double>",
    "train_runs": (
        "run_id bigint, block_len int, window_size int, overlap_size int, dims int, "
        "n_workers int, started_at timestamp, ended_at timestamp"
    ),
    "worker_steps": (
        "run_id bigint, worker int, iteration bigint, attempt int, epoch int, round_no int, "
        "n_examples int, loss double, learning_rate double, started_at timestamp, step_ms bigint"
    ),
    "worker_weights": (
        "run_id bigint, round_no int, worker int, name string, shape array<int>, "
        "weights array<double>, sent_at timestamp"
    ),
    "run_reports": "report_id bigint, content string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_stream(
    spark: SparkSession,
    input_dir: str,
    name: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `input_dir` using the schema of table `name`."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(input_dir)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid a Python task."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

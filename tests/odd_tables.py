"""Build a directory of small synthetic tables with schema-valid edge cases."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from seqframe.sources.tables import SCHEMAS
from tests import samples
from tests.samples import timestamp_at

# Synthetic reports, intentionally truncated and malformed.
REPORTS = [
    None,
    "",
    "Number of partitions: 3\r\nEpoch 1 time: 5ms\r\nEpoch 1 learning rate: 5.0E-4\r\n"
    "Epoch 2 time: 6m",
    "Epoch 01 time: 1ms\nEpoch 1 time: 2ms\nNumber of partitions: 1\nNumber of partitions: 2",
    "Epoch 7 learning rate: 0.1\nProgram completed in: 9 ms\nProgram completed in: 8 ms\n",
    "Epoch 1 time: 4ms\n Epoch 2 time: 1ms\nepoch 3 time: 1ms\nEpoch 4 learning rate: 1\n"
    "Epoch 1234567890 time: 1ms\nEpoch 5 time: 1234567890123456789ms\nEpoch 6 time: 1ms\r",
]


def write(
    spark: SparkSession, folder: Path, rows_by_table: dict[str, list[tuple]]
) -> str:
    """Write every table as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name in SCHEMAS:
        df = samples.table(spark, name, rows_by_table.get(name, []))
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)

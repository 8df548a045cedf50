"""Cluster utilities for shared scratch storage, checkpoints, partitioning and memory sizing."""

from __future__ import annotations

import gc
import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from seqframe.sources.paths import HadoopPath

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES_CONF = "spark.seqframe.maxBroadcastBytes"

_DEFAULT_BROADCAST_BYTES = 64 << 20
_BYTES_PER_SPLIT = 128 << 20
_ARROW_BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"

_temporary_checkpoint_paths: ContextVar[list[HadoopPath] | None] = ContextVar(
    "temporary_checkpoints", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which all executors can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir and not current_dir.startswith(
        HadoopPath(spark, configured_dir).uri
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="seqframe-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary directory path on shared storage and delete it on exit."""
    scratch_dir = HadoopPath(spark, new_scratch_path(spark, label))
    try:
        yield scratch_dir.uri
    finally:
        scratch_dir.filesystem.delete(scratch_dir.path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (checkpoint_dirs := _temporary_checkpoint_paths.get()) is not None:
        checkpoint_dir = (
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        checkpoint_dirs.append(HadoopPath(rows.sparkSession, checkpoint_dir))
    return checkpointed_df


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """Track checkpoints created by this thread within the context and delete them on exit."""
    checkpoint_dirs: list[HadoopPath] = []
    reset_token = _temporary_checkpoint_paths.set(checkpoint_dirs)
    try:
        yield
    finally:
        _temporary_checkpoint_paths.reset(reset_token)
        for checkpoint_dir in checkpoint_dirs:
            checkpoint_dir.filesystem.delete(checkpoint_dir.path, True)


@contextmanager
def short_batches(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Limit Arrow batches to at most `n_rows` rows for jobs run within the context."""
    original_conf = spark.conf.get(_ARROW_BATCH_ROWS_CONF, None)
    current_limit = spark.conf.get(_ARROW_BATCH_ROWS_CONF)
    spark.conf.set(
        _ARROW_BATCH_ROWS_CONF,
        current_limit if 0 < int(current_limit) < n_rows else n_rows,
    )
    try:
        yield
    finally:
        if original_conf is None:
            spark.conf.unset(_ARROW_BATCH_ROWS_CONF)
        else:
            spark.conf.set(_ARROW_BATCH_ROWS_CONF, original_conf)


@contextmanager
def resident(spark: SparkSession, function: Callable) -> Iterator[Callable]:
    """Yield a lightweight proxy for `function`, for reuse by many short jobs within the context.

    The function is broadcast once and cached in each Python worker. Any broadcast variables it
    reads must be passed as arguments.
    """
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(function)})

    def proxy(*args: object) -> object:
        cache = broadcast.value
        if "function" not in cache:
            cache["function"] = pickle.loads(cache["packed"])
            # Workers run garbage collection after every task; freezing avoids scanning all loaded
            # modules. Unfreeze first to free objects left over from an earlier context.
            gc.unfreeze()
            gc.collect()
            gc.freeze()
        return cache["function"](*args)

    try:
        yield proxy
    finally:
        broadcast.destroy()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def n_cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def estimate_num_splits(rows: DataFrame) -> int:
    """Estimate the number of full file splits from optimizer stats. Only affects task counts."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) // _BYTES_PER_SPLIT


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition across all cores only if the input may fit in a single file split."""
    return (
        rows
        if estimate_num_splits(rows)
        else rows.repartition(n_cores(rows.sparkSession))
    )


def repartition_by_workload(
    rows: DataFrame, work_per_row: Column, work_per_task: int
) -> DataFrame:
    """Repartition evenly into short tasks, with a task count that is a multiple of the core count.

    This costs a scan and a shuffle, so use it only when the downstream work far outweighs both.
    """
    cores = n_cores(rows.sparkSession)
    n_waves = (rows.agg(F.sum(work_per_row)).first()[0] or 0) // (
        cores * work_per_task
    ) + 1
    return rows.repartition(cores * n_waves)


class TableSize(NamedTuple):
    """Upper bounds on the total table size and the largest row size, in bytes."""

    total: int
    widest_row: int


def measure_table_size(df: DataFrame) -> TableSize:
    """Scan a table of numbers, strings and numeric arrays to estimate its in-memory size."""
    row_bytes_sql = " + ".join(_field_size_sql(field) for field in df.schema)
    sizes_df = df.selectExpr(
        f"zeroifnull(sum({row_bytes_sql}))", f"zeroifnull(max({row_bytes_sql}))"
    )
    return TableSize(*sizes_df.first())


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured table size, in bytes, that may be broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES)))


def _field_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return f"24L + zeroifnull(octet_length(`{field.name}`))"
    if isinstance(field.dataType, ArrayType):
        return f"32L + 9L * zeroifnull(array_size(`{field.name}`))"
    return "16L"

"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    transform,
    xxhash64,
)

from seqframe.cluster import new_scratch_path, n_cores, scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARTITIONS_PER_NARROW_TASK = 8
_MAX_HOT_KEYS = 10_000
_ROWS_PER_SALT = 256


class SaveFn(Protocol):
    def __call__(self, rows: DataFrame, heavy: bool = False) -> DataFrame:
        """Materialize `rows` like `save_result`, in a preconfigured directory."""


def save_result(rows: DataFrame, label: str, heavy: bool = False) -> DataFrame:
    """Materialize `rows` as a table in shared storage, where it survives executor loss.

    Set `heavy` if the final stage processes texts, words or vectors. Otherwise the output is
    coalesced with `reduce_partitions`.
    """
    return _materialize(rows, heavy, folder=new_scratch_path(rows.sparkSession, label))


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[SaveFn]:
    """Yield a function like `save_result` whose tables are deleted when the context exits."""
    with scratch_folder(spark, label) as folder:
        yield partial(_materialize, folder=folder)


def reduce_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce narrow rows to avoid small files, since shuffle partitions are sized for text."""
    spark = rows.sparkSession
    return rows.coalesce(
        max(
            _get_shuffle_partitions(spark) // _PARTITIONS_PER_NARROW_TASK,
            n_cores(spark),
        )
    )


def deduplicate_by_id(rows: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and deterministically keep one row per id.

    In the expected case where ids are already unique, only the ids are shuffled.
    """
    rows = rows.filter(col(id_col).isNotNull())
    if rows.groupBy(id_col).count().filter("count > 1").count() == 0:
        return rows
    packed = rows.select(id_col, struct("*").alias("row"))
    min_hash_row = min_by("row", xxhash64(to_json("row")))
    return packed.groupBy(id_col).agg(min_hash_row.alias("row")).select("row.*")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and a `row` struct of non-text columns, avoiding name collisions."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))


def unpack_rows(
    packed: DataFrame, columns: Sequence[str], **overrides: Column
) -> DataFrame:
    """Restore the `columns` packed by `pack_rows`. `overrides` replace or add columns by name."""
    overrides = {"text": col("text"), **overrides}
    restored_cols = [
        overrides.pop(name.lower(), col("row")[name]).alias(name) for name in columns
    ]
    return packed.select(
        *restored_cols, *(value.alias(name) for name, value in overrides.items())
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and reuse the result throughout `body`.

    An intermediate column is not enough: the optimizer may inline it into a higher-order
    function, where it would be evaluated once per array element.
    """
    return transform(array(value), body)[0]


def join_documents(
    docs: DataFrame, annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `annotations`, one row per `doc_id`, to `docs` using a shuffle hash join at any scale.

    This avoids sorting the texts. Annotations are never broadcast, because they grow with the
    corpus and their compressed file size is a poor estimate of their size in memory.
    """
    return docs.join(annotations.hint("shuffle_hash"), "doc_id", how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a salted inner or left join of skewed `rows` to a `lookup` with few rows per key.

    `counts`, which defaults to `lookup`, gives each key's row count in `n_rows`. Rows of the top
    10,000 hot keys are salted by a hash of `salt_cols`, and their lookup rows are replicated for
    each salt. Only the hot key list is broadcast; any other key has under 1/10,000 of the rows.
    """
    max_salts = 4 * _get_shuffle_partitions(rows.sparkSession)
    salts_per_key = least(ceil(col("n_rows") / _ROWS_PER_SALT), lit(max_salts))
    hot_keys = broadcast(
        (lookup if counts is None else counts)
        .filter(col("n_rows") > _ROWS_PER_SALT)
        .orderBy(desc("n_rows"), *join_keys)
        .limit(_MAX_HOT_KEYS)
        .select(*join_keys, salts_per_key.alias("_salts"))
    )
    n_salts = coalesce("_salts", lit(1))
    salted_rows = rows.join(hot_keys, [*join_keys], "left").select(
        *rows.columns, pmod(xxhash64(*salt_cols), n_salts).alias("_salt")
    )
    replicated_lookup = lookup.join(hot_keys, [*join_keys], "left").select(
        *lookup.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt")
    )
    return salted_rows.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled documents by id hash and return their labels and `text`."""
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    sampled_labels = (
        deduplicate_by_id(labels)
        .join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return texts.join(broadcast(sampled_labels), "doc_id")


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _materialize(rows: DataFrame, heavy: bool = False, *, folder: str) -> DataFrame:
    """Write `rows` to Parquet and read them back, cleaning up the now redundant shuffle files."""
    spark = rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        (rows if heavy else reduce_partitions(rows)).write.parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)

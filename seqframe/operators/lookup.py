"""Skew-aware joins against lookup tables of any size, for keys such as words and run ids."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    equal_null,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    zeroifnull,
)

from seqframe.cluster import (
    TableSize,
    get_max_broadcast_bytes,
    checkpoint,
    measure_table_size,
)

_MAX_HOT_KEY_BYTES = 256
_STREAM_SALTS = 16


class LookupTable:
    """A table with unique join keys and numeric, string or numeric array columns.

    The table's size is measured once. If it is within `spark.seqframe.maxBroadcastBytes`, the whole
    table is broadcast. Otherwise only the entries for hot keys are broadcast, and the remaining
    rows, which have no hot keys, use a shuffle join.
    """

    def __init__(self, table: DataFrame, key: str):
        self.table, self.key = table, key
        self.budget = get_max_broadcast_bytes(table.sparkSession)

    @classmethod
    def of_result(cls, table: DataFrame, key: str) -> LookupTable:
        """Create a checkpointed lookup, so an expensive table is not recomputed after sizing."""
        return cls(checkpoint(table), key)

    @property
    def n_bytes(self) -> int:
        return self._size.total

    @property
    def fits(self) -> bool:
        return self.n_bytes <= self.budget

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Compute `df.join(table, key, how)` for "left", "inner", "left_semi" or "left_anti"."""
        if self.fits:
            return df.join(broadcast(self.table), self.key, how)
        if df.isStreaming:
            return self._salted_join(df, how)
        hot_keys = self.frequent_keys(df)
        hot_entries = broadcast(self.among(self.table, hot_keys))
        return (
            self.among(df, hot_keys)
            .join(hot_entries, self.key, how)
            .unionByName(self.outside(df, hot_keys).join(self.table, self.key, how))
        )

    def frequent_keys(self, df: DataFrame) -> DataFrame:
        """Return the hot keys: those that each account for at least 1/max_keys of the rows.

        `max_keys` is the number of entries that fit within the broadcast limit. There can be at
        most that many hot keys, so the keys and their entries are safe to broadcast.
        """
        max_keys = self.budget // max(self._size.widest_row, _MAX_HOT_KEY_BYTES)
        key_counts = df.groupBy(col(self.key).alias("_frequent")).count()
        total_rows = key_counts.agg(F.sum("count")).scalar()
        key_bytes = zeroifnull(octet_length(col("_frequent").cast("string")))
        is_hot_key = (col("count") / total_rows * max_keys >= 1) & (
            key_bytes <= _MAX_HOT_KEY_BYTES
        )
        return checkpoint(key_counts.filter(is_hot_key).select("_frequent"))

    def among(self, df: DataFrame, hot_keys: DataFrame) -> DataFrame:
        """Return the rows whose key is in `hot_keys`, the output of `frequent_keys`."""
        return df.join(
            broadcast(hot_keys), equal_null(self.key, "_frequent"), "left_semi"
        )

    def outside(self, df: DataFrame, hot_keys: DataFrame) -> DataFrame:
        """Return the rows whose key is not in `hot_keys`, the output of `frequent_keys`."""
        return df.join(
            broadcast(hot_keys), equal_null(self.key, "_frequent"), "left_anti"
        )

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        """Join with every key salted, since a stream's hot keys are not known in advance."""
        salts = explode(sequence(lit(0), lit(_STREAM_SALTS - 1)))
        return (
            df.withColumn("_salt", pmod(F.hash(*df.columns), lit(_STREAM_SALTS)))
            .join(self.table.withColumn("_salt", salts), [self.key, "_salt"], how)
            .drop("_salt")
        )

    @cached_property
    def _size(self) -> TableSize:
        return measure_table_size(self.table)

"""Run streaming jobs with exactly-once output, and replay stored tables through them."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from seqframe.cluster import new_scratch_path, is_local, n_cores, temporary_checkpoints
from seqframe.sources.store import Commit, Store

# Late rows are always counted, so state is never evicted and must be able to exceed memory.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SESSION_CONF_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that calls `apply` to write each micro-batch as one store commit.

    The batch ID is committed with the rows. Spark replays the last batch after a restart, and a
    batch that is already committed is skipped. The stream's checkpoint is kept inside the store
    so that the two cannot be mismatched. Temporary data is cleaned up after each batch and table
    directories are compacted as they accumulate, so a job can run indefinitely.
    """

    stream: DataFrame
    store: Store
    apply: Callable[[DataFrame, Commit], None]
    output_mode: str = "append"

    def start(
        self, state_partitions: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start or restart the job, for example with `processingTime="1 minute"`.

        Spark fixes `state_partitions` on the first start, so size it for the job's lifetime.
        It defaults to `spark.sql.shuffle.partitions`, or one per core in a local session where
        that is unset. State is stored in RocksDB unless the session configures another provider.
        """
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.path}/_stream")
            .foreachBatch(self._commit)
        )
        spark = self.stream.sparkSession
        defaults = _ROCKSDB_STATE_STORE_CONF | (
            {_SHUFFLE_PARTITIONS_KEY: n_cores(spark)} if is_local(spark) else {}
        )
        overrides = (
            {_SHUFFLE_PARTITIONS_KEY: state_partitions} if state_partitions else {}
        )
        with _temporary_session_conf(spark, defaults, overrides):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, state_partitions: int | None = None) -> None:
        """Process all available input, then stop."""
        self.start(state_partitions, availableNow=True).awaitTermination()

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, self.store.path)
        if batch_id <= store.notes().get("batch_id", -1):
            # Stateful operators commit their state only once their output is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with temporary_checkpoints(), store.commit() as commit:
            self.apply(batch, commit)
            commit.merge_tiers()
            commit.notes["batch_id"] = batch_id


JobBuilder = Callable[[DataFrame, Store], StreamJob]


def replay(
    table: DataFrame, arrival_order: Column, build_job: JobBuilder, n_batches: int = 2
) -> Store:
    """Backfill a new store by replaying a stored table through a job in arrival order.

    The table is split into roughly equal batches by the numeric column `arrival_order`. The job
    stops after each batch and restarts from its checkpoint for the next.
    """
    spark = table.sparkSession
    input_dir = new_scratch_path(spark, "inbox")
    store = Store(spark, new_scratch_path(spark, "store"))
    probabilities = [i / n_batches for i in range(1, n_batches)]
    boundaries = table.select(arrival_order.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    batch_idx = sum(
        ((arrival_order > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    for i in range(n_batches):
        table.filter(batch_idx == i).write.mode("append").parquet(input_dir)
        build_job(
            spark.readStream.schema(table.schema).parquet(input_dir), store
        ).drain()
    return store


@contextmanager
def _temporary_session_conf(
    spark: SparkSession, defaults: dict, overrides: dict
) -> Iterator[None]:
    """Temporarily set session configuration so that a query can copy it at startup."""
    with _SESSION_CONF_LOCK:
        original = {name: spark.conf.get(name, None) for name in defaults | overrides}
        changes = {
            name: defaults[name] for name in defaults if original[name] is None
        } | overrides
        try:
            for name, value in changes.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name in changes:
                if original[name] is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original[name])

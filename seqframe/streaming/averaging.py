"""Streaming parameter averaging: average each tensor once all workers in a round have sent it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from seqframe.cluster import checkpoint
from seqframe.operators.averaging import (
    TENSOR_KEY,
    aggregate_elementwise,
    filter_expected_workers,
    is_valid_tensor,
    slice_tensors,
)
from seqframe.sources.store import Commit, Store
from seqframe.streaming.copies import deduplicate_stream
from seqframe.streaming.runner import StreamJob

AVERAGES_TABLE = "averages"
PENDING_TABLE = "waiting"


def average_parameters(sent: DataFrame, store: Store, runs: DataFrame) -> StreamJob:
    """Append each complete tensor's mean once, as slices (`offset`, `weights`, `completed_at`).

    Pending tensors are stored as running sums rather than per-worker rows. The input is
    deduplicated first, so a tensor receives no more rows after its last worker reports. Its sums
    are then replaced by a single tombstone row.
    """

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        sums = checkpoint(
            _sum_slices(slice_tensors(batch).withColumn("n_sent", lit(1)))
        )
        if PENDING_TABLE in commit.tables:
            stored_sums = commit.read(PENDING_TABLE).join(
                sums, [*TENSOR_KEY, "offset"], "left_semi"
            )
            sums = checkpoint(_sum_slices(sums.unionByName(stored_sums)))
        completed = sums.filter("n_sent = n_workers")
        mean_expr = "transform(weights, total -> total / n_workers) AS weights"
        commit.append(
            AVERAGES_TABLE,
            completed.selectExpr(
                *TENSOR_KEY, "offset", mean_expr, "sent_at AS completed_at"
            ),
        )
        tombstones = completed.filter("offset = 0").select(*TENSOR_KEY)
        pending = sums.filter("n_sent < n_workers").unionByName(
            tombstones, allowMissingColumns=True
        )
        commit.upsert(PENDING_TABLE, pending, TENSOR_KEY)

    valid_tensors = filter_expected_workers(
        sent.filter(is_valid_tensor()).drop("shape"), runs
    )
    return StreamJob(
        deduplicate_stream(valid_tensors, [*TENSOR_KEY, "worker"]), store, process_batch
    )


def _sum_slices(slices: DataFrame) -> DataFrame:
    return slices.groupBy(*TENSOR_KEY, "offset").agg(
        aggregate_elementwise("sum").alias("weights"),
        F.sum("n_sent").alias("n_sent"),
        *(F.max(name).alias(name) for name in ("n_workers", "sent_at")),
    )

"""Streaming metrics for incoming text and running training jobs.

None of these jobs sets a watermark, because late rows must always be counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lead,
    posexplode_outer,
    try_divide,
    unix_micros,
)

from seqframe.functions.numbers import finite_mean
from seqframe.functions.text import words
from seqframe.functions.times import MICROS_PER_SECOND, millis_between, period_start
from seqframe.operators.embedding import WordVectors
from seqframe.operators.tokens import LINE_ORDER
from seqframe.reports.runs import STEP_KEY, n_nonfinite
from seqframe.sources.store import Commit, Store
from seqframe.streaming.copies import deduplicate_stream
from seqframe.streaming.runner import StreamJob

HOURLY_COVERAGE_TABLE = "hourly_coverage"
MINUTE_METRICS_TABLE = "minute_metrics"
ACTIVITY_GAPS_TABLE = "silences"

_WORKER_KEY = ["run_id", "worker"]


def vector_coverage(lines: DataFrame, store: Store, vectors: WordVectors) -> StreamJob:
    """Count total and out-of-vocabulary words by the UTC hour in which lines were written."""
    hour = period_start(coalesce("written_at", "arrived_at"), 3600).alias("hour_start")
    unique_lines = deduplicate_stream(
        lines.select(*LINE_ORDER, "text", hour), LINE_ORDER
    )
    line_words = unique_lines.select(
        "hour_start", posexplode_outer(words("text")).alias("word_idx", "word")
    )
    hourly_coverage = (
        vectors.flag_unknown(line_words)
        .groupBy("hour_start")
        .agg(
            expr("count_if(zeroifnull(word_idx) = 0)").alias("n_lines"),
            count("word").alias("n_words"),
            expr("count_if(is_oov AND word IS NOT NULL)").alias("n_unknown"),
        )
        .withColumn("unknown_share", try_divide("n_unknown", "n_words"))
    )
    return _build_upsert_job(
        hourly_coverage, store, HOURLY_COVERAGE_TABLE, ["hour_start"]
    )


def training_metrics(log: DataFrame, store: Store) -> StreamJob:
    """Aggregate deduplicated attempts, retries, examples and loss per run and minute."""
    minute_metrics = (
        deduplicate_stream(
            log.drop("epoch", "round_no", "learning_rate"), [*STEP_KEY, "attempt"]
        )
        .groupBy("run_id", period_start("started_at", 60).alias("minute_start"))
        .agg(
            count("*").alias("n_attempts"),
            count_if(col("attempt") > 0).alias("n_retries"),
            F.sum("n_examples").alias("n_examples"),
            finite_mean("loss", "n_examples").alias("loss"),
            n_nonfinite(),
            F.max("step_ms").alias("max_step_ms"),
        )
    )
    return _build_upsert_job(
        minute_metrics, store, MINUTE_METRICS_TABLE, ["run_id", "minute_start"]
    )


def worker_stalls(log: DataFrame, store: Store, max_silence_s: int = 60) -> StreamJob:
    """Track gaps longer than `max_silence_s` between each worker's consecutive steps.

    Each stored row is one activity session and the gap after it, which is open-ended for the last
    session. That is enough for a late row to shorten, split or close a gap, so the raw log is not
    stored. Each micro-batch is pre-aggregated to the first and last step per worker and
    `max_silence_s` interval, since a stall cannot fit inside one interval.
    """

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        sessions = (
            batch.groupBy(*_WORKER_KEY, period_start("started_at", max_silence_s))
            .agg(
                F.min("started_at").alias("active_from"),
                F.max("started_at").alias("silent_from"),
            )
            .select(*_WORKER_KEY, "active_from", "silent_from")
        )
        if ACTIVITY_GAPS_TABLE in commit.tables:
            stored_sessions = commit.read(ACTIVITY_GAPS_TABLE).join(
                sessions, _WORKER_KEY, "left_semi"
            )
            sessions = sessions.unionByName(stored_sessions.drop("silent_until"))
        commit.upsert(
            ACTIVITY_GAPS_TABLE, _merge_sessions(sessions, max_silence_s), _WORKER_KEY
        )

    return StreamJob(log.select(*_WORKER_KEY, "started_at"), store, process_batch)


def read_stalls(store: Store) -> DataFrame:
    """Return the gaps closed by a later step, with their duration in `silent_ms`."""
    closed_gaps = (
        store.read(ACTIVITY_GAPS_TABLE)
        .filter("silent_until IS NOT NULL")
        .drop("active_from")
    )
    return closed_gaps.withColumn(
        "silent_ms", millis_between("silent_from", "silent_until")
    )


def _merge_sessions(sessions: DataFrame, max_silence_s: int) -> DataFrame:
    worker_window = Window.partitionBy(*_WORKER_KEY).orderBy("active_from")
    last_seen = F.max("silent_from").over(
        worker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_us = unix_micros("active_from") - unix_micros(last_seen)
    return (
        sessions.withColumn("after_silence", gap_us > max_silence_s * MICROS_PER_SECOND)
        .withColumn("spell", count_if("after_silence").over(worker_window))
        .groupBy(*_WORKER_KEY, "spell")
        .agg(
            F.min("active_from").alias("active_from"),
            F.max("silent_from").alias("silent_from"),
        )
        .withColumn("silent_until", lead("active_from").over(worker_window))
        .drop("spell")
    )


def _build_upsert_job(
    metrics: DataFrame, store: Store, table: str, key: Sequence[str]
) -> StreamJob:
    """Build a job that upserts the streaming aggregate rows updated by each micro-batch."""

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        commit.upsert(table, batch, key)

    return StreamJob(metrics, store, process_batch, output_mode="update")

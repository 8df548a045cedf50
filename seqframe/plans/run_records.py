"""Jobs that persist statistics, reports and recovered models for training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string

from seqframe.operators.averaging import get_latest_complete_models
from seqframe.reports.runs import run_stats
from seqframe.sources.run_reports import format_reports, parse_reports
from seqframe.sources.store import Store, wide_row_write_options
from seqframe.sources.text_files import write_text_files

RUN_STATS = "run_stats"
REPORTED_EPOCHS = "reported_epochs"
RUN_MODELS = "run_models"


def write_run_stats(
    log: DataFrame, runs: DataFrame, store: Store, report_dir: str
) -> DataFrame:
    """Upsert epoch statistics for the runs in `log` and write a `run-<id>.txt` report for each.

    Existing statistics and reports for these runs are overwritten; other runs are unaffected.
    Returns the full stored table.
    """
    with store.commit() as commit:
        stats = commit.upsert(RUN_STATS, run_stats(log, runs), ["run_id"])
    stats_with_path = stats.withColumn("path", format_string("run-%d.txt", "run_id"))
    write_text_files(format_reports(stats_with_path, "path"), report_dir)
    return store.read(RUN_STATS)


def load_run_reports(reports: DataFrame, store: Store) -> DataFrame:
    """Parse text reports and upsert them into the store by `report_id`."""
    with store.commit() as commit:
        commit.upsert(REPORTED_EPOCHS, parse_reports(reports), ["report_id"])
    return store.read(REPORTED_EPOCHS)


def recover_latest_models(
    worker_weights: DataFrame, runs: DataFrame, store: Store
) -> DataFrame:
    """Upsert the latest complete model for each run and return all stored models."""
    with store.commit() as commit:
        commit.upsert(
            RUN_MODELS,
            get_latest_complete_models(worker_weights, runs),
            ["run_id"],
            **wide_row_write_options(),
        )
    return store.read(RUN_MODELS)

"""Queries over training run artifacts: step logs, worker weights and text reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from seqframe.cluster import repartition_small_input
from seqframe.operators import averaging
from seqframe.plans import run_records
from seqframe.queries import clauses
from seqframe.queries.common import new_store
from seqframe.reports import runs, weights
from seqframe.sources.tables import read_table


def training_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's loss and throughput in buckets of ten iterations."""
    return runs.training_metrics(read_table(spark, data_dir, "worker_steps"), every=10)


TRAINING_METRICS_SQL = f"""
WITH {clauses.FINAL_STEPS}
SELECT run_id, epoch, iteration // 10 * 10 AS first_iteration, count(*) AS n_steps,
       sum(n_examples)::BIGINT AS n_examples, {clauses.FINITE_LOSS} AS loss,
       count(*) FILTER (NOT isfinite(loss)) AS n_nonfinite,
       1000 * sum(n_examples) FILTER (step_ms > 0) / sum(step_ms) FILTER (step_ms > 0)
           AS examples_per_s,
       1000 * count(*) FILTER (step_ms > 0) / sum(step_ms) FILTER (step_ms > 0) AS batches_per_s
FROM steps GROUP BY 1, 2, 3"""


def epoch_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's loss per epoch and flag the runs that diverged."""
    return runs.epoch_loss_curve(read_table(spark, data_dir, "worker_steps"))


EPOCH_LOSS_CURVE_SQL = f"""
WITH {clauses.FINAL_STEPS},
epochs AS (
    SELECT run_id, epoch, count(*) AS n_steps, {clauses.FINITE_LOSS} AS loss,
           count(*) FILTER (NOT isfinite(loss)) AS n_bad
    FROM steps GROUP BY 1, 2)
SELECT * EXCLUDE (n_bad), lag(loss) OVER run AS previous_loss, min(loss) OVER run AS best_loss,
       sum(n_bad) OVER run > 0 AS diverged
FROM epochs WINDOW run AS (PARTITION BY run_id ORDER BY epoch)"""


def rank_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank completed runs with the same layout by final-epoch loss, for model selection."""
    worker_steps = read_table(spark, data_dir, "worker_steps")
    return runs.rank_runs(worker_steps, read_table(spark, data_dir, "train_runs"))


RANK_RUNS_SQL = f"""
WITH {clauses.FINAL_STEPS},
finals AS (
    SELECT run_id, epoch AS last_epoch,
           sum(loss * n_examples) / sum(n_examples) FILTER (loss IS NOT NULL) AS final_loss
    FROM steps GROUP BY 1, 2 QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id))
SELECT run_id, block_len, window_size, overlap_size, dims, last_epoch, final_loss,
       row_number() OVER (PARTITION BY block_len, window_size, overlap_size, dims
                          ORDER BY round(final_loss, 9), run_id) AS run_rank
FROM finals JOIN train_runs USING (run_id) WHERE ended_at IS NOT NULL AND isfinite(final_loss)"""


def round_stragglers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify stragglers that delay parameter averaging and report each worker's wait time."""
    return runs.round_stragglers(read_table(spark, data_dir, "worker_steps"))


ROUND_STRAGGLERS_SQL = f"""
WITH {clauses.FINAL_STEPS},
turns AS (
    SELECT run_id, round_no, worker, sum(coalesce(step_ms, 0)) AS busy FROM steps GROUP BY ALL),
slowest AS (
    SELECT run_id, round_no, max(busy) AS longest, first(worker ORDER BY busy DESC, worker) AS who
    FROM turns GROUP BY ALL)
SELECT run_id, worker, count(*) AS n_rounds, count(*) FILTER (worker = who) AS n_slowest,
       sum(busy)::BIGINT AS busy_ms, sum(longest - busy)::BIGINT AS wait_ms
FROM turns JOIN slowest USING (run_id, round_no) GROUP BY ALL"""


def write_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-run partition counts, epoch times and learning rates to a table and text reports."""
    worker_steps = read_table(spark, data_dir, "worker_steps")
    store = new_store(spark)
    train_runs = read_table(spark, data_dir, "train_runs")
    return run_records.write_run_stats(
        worker_steps, train_runs, store, f"{store.path}/reports"
    )


WRITE_RUN_STATS_SQL = f"""
WITH {clauses.FINAL_STEPS},
epochs AS (
    SELECT run_id, epoch, count(*) AS n_steps, sum(n_examples)::BIGINT AS n_examples,
           (max(epoch_us(started_at) + 1000 * coalesce(step_ms, 0)) - min(epoch_us(started_at)))
               // 1000 AS epoch_ms,
           first(learning_rate ORDER BY iteration DESC, worker) AS learning_rate
    FROM steps GROUP BY 1, 2),
workers AS (SELECT run_id, count(DISTINCT worker) AS n_partitions FROM steps GROUP BY 1)
SELECT epochs.*, n_partitions,
       floor((epoch_us(ended_at) - epoch_us(started_at)) / 1000)::BIGINT AS total_ms
FROM epochs JOIN workers USING (run_id) LEFT JOIN train_runs USING (run_id)"""


def approx_step_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 minibatch durations per context length, for cost planning."""
    worker_steps = read_table(spark, data_dir, "worker_steps")
    return runs.step_time_quantiles(
        worker_steps, read_table(spark, data_dir, "train_runs"), [50, 90, 99]
    )


def load_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text reports of previous runs and write their epoch statistics to a table."""
    reports = repartition_small_input(read_table(spark, data_dir, "run_reports"))
    return run_records.load_run_reports(reports, new_store(spark))


LOAD_RUN_REPORTS_SQL = r"""
WITH lines AS (
    SELECT report_id, generate_subscripts(texts, 1) AS line_no, unnest(texts) AS line
    FROM (SELECT report_id, regexp_split_to_array(content, '\r?\n') AS texts FROM run_reports)),
stated AS (
    SELECT report_id, line_no,
           regexp_extract(line, '^Number of partitions: (\d{1,18})$', 1) AS n_partitions,
           regexp_extract(line, '^Epoch (\d{1,9}) ', 1) AS epoch,
           regexp_extract(line, '^Epoch \d{1,9} time: (\d{1,18})ms$', 1) AS epoch_ms,
           regexp_extract(line, '^Epoch \d{1,9} learning rate: (\d+\.\d+([eE][+-]?\d+)?)$', 1)
               AS rate,
           regexp_extract(line, '^Program completed in: (\d{1,18}) ms$', 1) AS total_ms
    FROM lines),
epochs AS (
    SELECT report_id, try_cast(epoch AS INTEGER) AS epoch,
           arg_max(try_cast(epoch_ms AS BIGINT), line_no) AS epoch_ms,
           arg_max(try_cast(rate AS DOUBLE), line_no) AS learning_rate
    FROM stated WHERE epoch_ms <> '' OR rate <> '' GROUP BY 1, 2),
totals AS (
    SELECT report_id, arg_max(try_cast(n_partitions AS BIGINT), line_no) AS n_partitions,
           arg_max(try_cast(total_ms AS BIGINT), line_no) AS total_ms
    FROM stated GROUP BY 1)
SELECT * FROM epochs JOIN totals USING (report_id)"""


def average_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise mean of the worker weights for each averaging round."""
    worker_weights = read_table(spark, data_dir, "worker_weights")
    return averaging.average_parameters(averaging.get_valid_tensors(worker_weights))


AVERAGE_PARAMETERS_SQL = f"""
WITH {clauses.VALID_WEIGHTS}
SELECT run_id, round_no, name, pos, count(*) AS n_workers, avg(weight) AS weight
FROM numbers GROUP BY ALL"""


def worker_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each worker's deviation from the mean weights, to tune the averaging frequency."""
    return weights.worker_drift(read_table(spark, data_dir, "worker_weights"))


WORKER_DRIFT_SQL = f"""
WITH {clauses.VALID_WEIGHTS},
gaps AS (
    SELECT *, weight - avg(weight) OVER (PARTITION BY run_id, round_no, name, pos) AS gap
    FROM numbers)
SELECT run_id, round_no, worker, count(DISTINCT name) AS n_tensors, count(*) AS n_values,
       sqrt(avg(gap * gap)) AS drift, max(abs(gap)) AS max_gap
FROM gaps GROUP BY ALL"""


def round_update_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each averaged tensor's update norm per round, to show which layers are learning."""
    return weights.update_norms(read_table(spark, data_dir, "worker_weights"))


ROUND_UPDATE_NORMS_SQL = f"""
WITH means AS ({AVERAGE_PARAMETERS_SQL}),
earlier AS (SELECT run_id, round_no + 1 AS round_no, name, pos, weight AS before FROM means)
SELECT run_id, round_no, name, max(n_workers) AS n_workers,
       sqrt(sum(weight ** 2)) AS weight_norm, sqrt(sum((weight - before) ** 2)) AS update_norm
FROM means LEFT JOIN earlier USING (run_id, round_no, name, pos) GROUP BY ALL"""


def recover_latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and save each run's latest complete model from its worker weights."""
    worker_weights = read_table(spark, data_dir, "worker_weights")
    train_runs = read_table(spark, data_dir, "train_runs")
    return (
        run_records.recover_latest_models(worker_weights, train_runs, new_store(spark))
        .select(
            "run_id", "name", "round_no", posexplode("weights").alias("pos", "weight")
        )
        .select("run_id", "name", col("pos").cast("long"), "round_no", "weight")
    )


RECOVER_LATEST_MODELS_SQL = f"""
WITH {clauses.VALID_WEIGHTS},
staff AS (SELECT run_id, unnest(range(n_workers)) AS worker FROM train_runs),
names AS (SELECT DISTINCT run_id, name FROM worker_weights JOIN staff USING (run_id, worker)),
needed AS (SELECT run_id, count(*) AS n FROM staff JOIN names USING (run_id) GROUP BY 1),
delivered AS (
    SELECT run_id, round_no, count(*) AS n FROM usable JOIN staff USING (run_id, worker)
    GROUP BY ALL),
newest AS (
    SELECT run_id, max(round_no) AS round_no
    FROM delivered JOIN needed USING (run_id, n) GROUP BY 1)
SELECT run_id, name, pos, round_no, avg(weight) AS weight
FROM numbers JOIN staff USING (run_id, worker) JOIN newest USING (run_id, round_no) GROUP BY ALL"""

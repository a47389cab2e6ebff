"""Run-log jobs: load, compare runs, curves, early stopping, speed, and writing logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from domainsift.operators import runs
from domainsift.session import new_output_path
from domainsift.sources.runlogs import PATH_PATTERN, append_run_log, load_run_logs as load_logs, read_run_logs, rounded_log_rows
from domainsift.tables import read_table


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_logs(read_table(spark, data_dir, "run_logs"))


def load_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All log lines as one table with run identity and parsed epoch time."""
    return _logs(spark, data_dir)


def read_log_folder(spark: SparkSession, root: str) -> DataFrame:
    """All log files below a folder as one table with run identity and parsed epoch time."""
    return load_logs(read_run_logs(spark, root))


def compare_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of runs by best validation F1, with the F1-versus-time Pareto front per modality and task."""
    return runs.pareto_front(runs.run_leaderboard(_logs(spark, data_dir)))


def metric_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's best value of each validation metric, taken independently."""
    return runs.metric_maxima(_logs(spark, data_dir))


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch losses and metrics of every run, training loss min-max scaled within the run."""
    return runs.learning_curves(_logs(spark, data_dir))


def early_stop_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early-stopping replay (validation loss, patience 3) for every run."""
    return runs.early_stop_trace(_logs(spark, data_dir), patience=3)


def compare_stopping_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which epoch early stopping keeps in every run when it watches loss, and when it watches F1."""
    return runs.compare_monitors(_logs(spark, data_dir))


def seconds_per_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training speed per run in seconds per epoch."""
    return runs.seconds_per_epoch(_logs(spark, data_dir))


def write_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the logged epoch results to per-run CSV files in the shared folder.

    Returns the rounded rows, one per input row.
    """
    rows = read_table(spark, data_dir, "run_logs")
    append_run_log(rows, new_output_path(spark, "run_log_files"))
    return rounded_log_rows(rows)


# ------------------------------------------ the same results as DuckDB SQL, for tests

_TASK_SQL = (
    f"CASE WHEN regexp_extract(file_path, '{PATH_PATTERN}', 2) = 'phish' THEN 'phishing' "
    f"ELSE regexp_extract(file_path, '{PATH_PATTERN}', 2) END"
)
_IDENTITY_SQL = (
    f"regexp_extract(file_path, '{PATH_PATTERN}', 1) AS modality, {_TASK_SQL} AS task, "
    f"regexp_extract(file_path, '{PATH_PATTERN}', 3) AS model"
)
_LOGS_SQL = f"SELECT *, {_IDENTITY_SQL}, strptime(timestamp, '%Y-%m-%d %H:%M:%S') AS ts FROM run_logs"
_EPOCHS_SQL = f"SELECT DISTINCT ON (file_path, epoch) * FROM ({_LOGS_SQL})"

# All log lines with run identity and parsed time.
LOAD_RUN_LOGS_SQL = f"""
SELECT file_path, modality, task, model, run_id, epoch, train_loss, val_loss, val_acc, val_precision,
       val_recall, val_f1, ts FROM ({_LOGS_SQL})
"""

# Leaderboard of runs with the Pareto front, by a pairwise anti-join (small tables only).
COMPARE_TRAINING_RUNS_SQL = f"""
WITH logs AS ({_LOGS_SQL}),
best AS (
  SELECT file_path, modality, task, model,
         arg_max(epoch, (val_f1, -epoch)) AS best_epoch,
         max(val_f1) AS best_f1,
         arg_max(val_acc, (val_f1, -epoch)) AS best_acc,
         arg_max(val_precision, (val_f1, -epoch)) AS best_precision,
         arg_max(val_recall, (val_f1, -epoch)) AS best_recall,
         date_diff('second', min(ts), max(ts)) / 60.0 AS minutes
  FROM logs GROUP BY ALL
)
SELECT b.file_path, b.modality, b.task, b.model, CAST(b.best_epoch AS INTEGER) AS best_epoch, b.best_f1, b.best_acc,
       b.best_precision, b.best_recall, b.minutes,
       NOT EXISTS (SELECT 1 FROM best o WHERE o.modality = b.modality AND o.task = b.task
                   AND o.file_path <> b.file_path AND o.best_f1 >= b.best_f1 AND o.minutes <= b.minutes) AS on_front
FROM best b
"""

# Per-run maxima of each validation metric.
METRIC_MAXIMA_SQL = f"""
SELECT file_path, modality, task, model, max(val_acc) AS max_acc, max(val_precision) AS max_precision,
       max(val_recall) AS max_recall, max(val_f1) AS max_f1
FROM ({_LOGS_SQL}) GROUP BY ALL
"""

# Per-epoch curves with the min-max scaled training loss.
LEARNING_CURVES_SQL = f"""
SELECT file_path, epoch, modality, task, model, train_loss, val_loss, val_acc, val_f1,
       CASE WHEN max(train_loss) OVER w = min(train_loss) OVER w THEN NULL
            ELSE (train_loss - min(train_loss) OVER w) / (max(train_loss) OVER w - min(train_loss) OVER w) END
         AS train_loss_scaled
FROM ({_EPOCHS_SQL}) WINDOW w AS (PARTITION BY file_path)
"""

# Early-stopping replay with patience 3 on validation loss.
EARLY_STOP_TRACE_SQL = f"""
WITH e AS ({_EPOCHS_SQL}),
i AS (
  SELECT file_path, epoch, val_loss,
         coalesce(val_loss < min(val_loss) OVER (PARTITION BY file_path ORDER BY epoch
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TRUE) AS improved
  FROM e
),
b AS (
  SELECT *, CAST(max(CASE WHEN improved THEN epoch END) OVER (PARTITION BY file_path ORDER BY epoch
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS best_epoch FROM i
),
s AS (SELECT *, CAST(epoch - best_epoch AS INTEGER) AS since_best, epoch - best_epoch >= 3 AS stop FROM b)
SELECT file_path, epoch, val_loss, improved, best_epoch, since_best, stop FROM (
  SELECT *, min(CASE WHEN stop THEN epoch END) OVER (PARTITION BY file_path) AS first_stop FROM s
) WHERE first_stop IS NULL OR epoch <= first_stop
"""

# Early stopping by loss and by F1, patience 3.
COMPARE_STOPPING_MONITORS_SQL = """
WITH e AS (SELECT file_path, epoch, min(val_loss) AS loss, max(val_f1) AS f1 FROM run_logs GROUP BY ALL),
m AS (SELECT file_path, epoch, f1, 'loss' AS monitor, loss AS v FROM e
      UNION ALL SELECT file_path, epoch, f1, 'f1', -f1 FROM e),
i AS (SELECT *, NOT EXISTS (SELECT 1 FROM m o WHERE o.file_path = m.file_path AND o.monitor = m.monitor
                            AND o.epoch < m.epoch AND o.v <= m.v) AS improved FROM m),
s AS (SELECT i.*, (SELECT count(*) FROM i o WHERE o.file_path = i.file_path AND o.monitor = i.monitor AND o.epoch <= i.epoch
        AND o.epoch > (SELECT max(b.epoch) FROM i b WHERE b.file_path = i.file_path AND b.monitor = i.monitor
                       AND b.epoch <= i.epoch AND b.improved)) >= 3 AS stop FROM i),
k AS (SELECT *, min(CASE WHEN stop THEN epoch END) OVER (PARTITION BY file_path, monitor) AS end_epoch FROM s)
SELECT file_path, monitor, max(CASE WHEN improved THEN epoch END) AS best_epoch, max(epoch) AS last_epoch,
       bool_or(stop) AS stopped, arg_max(f1, epoch) FILTER (WHERE improved) AS best_f1
FROM k WHERE end_epoch IS NULL OR epoch <= end_epoch GROUP BY file_path, monitor
"""

# Seconds per epoch from the log timestamps.
SECONDS_PER_EPOCH_SQL = f"""
SELECT file_path, modality, task, model, CAST(count(DISTINCT epoch) AS INTEGER) AS epochs,
       CASE WHEN count(DISTINCT epoch) > 1
            THEN date_diff('second', min(ts), max(ts)) / (count(DISTINCT epoch) - 1.0) END AS seconds_per_epoch
FROM ({_LOGS_SQL}) GROUP BY ALL
"""

# Rounded epoch rows as written to the log files.
WRITE_RUN_LOG_SQL = """
SELECT file_path, run_id, epoch, round(train_loss, 6) AS train_loss, round(val_loss, 6) AS val_loss,
       round(val_acc, 4) AS val_acc, round(val_precision, 4) AS val_precision, round(val_recall, 4) AS val_recall,
       round(val_f1, 4) AS val_f1, timestamp
FROM run_logs
"""

import os

import pytest
from pyspark.sql import functions as F

from domainsift.operators import runs
from domainsift.plans import runs as run_jobs
from domainsift.sources import runlogs
from domainsift.sources.runlogs import LOG_COLUMNS, LOG_SCHEMA, append_lines, append_run_log, load_run_logs, read_run_logs
from tests.oracle import assert_matches

ORACLES = [
    (run_jobs.load_run_logs, run_jobs.LOAD_RUN_LOGS_SQL),
    (run_jobs.compare_training_runs, run_jobs.COMPARE_TRAINING_RUNS_SQL),
    (run_jobs.metric_maxima, run_jobs.METRIC_MAXIMA_SQL),
    (run_jobs.learning_curves, run_jobs.LEARNING_CURVES_SQL),
    (run_jobs.early_stop_trace, run_jobs.EARLY_STOP_TRACE_SQL),
    (run_jobs.seconds_per_epoch, run_jobs.SECONDS_PER_EPOCH_SQL),
    (run_jobs.write_run_log, run_jobs.WRITE_RUN_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_run_log_jobs_match_sql(spark, sf, job, sql):
    assert_matches(job(spark, sf), sf, sql)


def _log_rows(spark, runs_spec):
    rows = []
    for path, series in runs_spec.items():
        for epoch, (f1, loss, minute) in enumerate(series, start=1):
            rows.append((path, "20250101_000000", epoch, 0.5, loss, 0.9, 0.9, 0.9, f1, f"2025-01-01 00:{minute:02d}:00"))
    schema = ("file_path string, run_id string, epoch int, train_loss double, val_loss double, val_acc double, "
              "val_precision double, val_recall double, val_f1 double, timestamp string")
    return load_run_logs(spark.createDataFrame(rows, schema))


def test_first_best_epoch_and_pareto_ties(spark):
    logs = _log_rows(spark, {
        "logs/domain/dga_a_20250101_000000.csv": [(0.9, 0.1, 0), (0.9, 0.1, 10)],
        "logs/domain/dga_b_20250101_000000.csv": [(0.9, 0.1, 0), (0.9, 0.1, 10)],
        "logs/domain/dga_c_20250101_000000.csv": [(0.8, 0.1, 0), (0.8, 0.1, 2)],
        "logs/domain/dga_d_training_logs_20250101_000000.csv": [(0.85, 0.1, 0), (0.5, 0.1, 12)],
    })
    board = runs.run_leaderboard(logs)
    assert {r.model: r.best_epoch for r in board.collect()}["a"] == 1
    front = {r.model: r.on_front for r in runs.pareto_front(board).collect()}
    assert front == {"a": False, "b": False, "c": True, "d": False}
    strict = {r.model: r.on_front for r in runs.pareto_front(board, strict=True).collect()}
    assert strict == {"a": True, "b": True, "c": True, "d": False}


def test_early_stop_example(spark):
    losses = [0.5, 0.4, 0.4, 0.45, 0.41, 0.3]
    logs = _log_rows(spark, {"logs/rdap/phish_m_20250101_000000.csv": [(0.5, x, i) for i, x in enumerate(losses)]})
    trace = sorted(runs.early_stop_trace(logs).collect(), key=lambda r: r.epoch)
    assert [r.epoch for r in trace] == [1, 2, 3, 4, 5]
    assert trace[-1].best_epoch == 2 and trace[-1].stop
    assert [r.improved for r in trace] == [True, True, False, False, False]


def test_bad_path_fails(spark):
    logs = _log_rows(spark, {"logs/domain/not-a-run.csv": [(0.5, 0.1, 0)]})
    with pytest.raises(Exception):
        logs.collect()


def test_append_writes_header_once(spark, tmp_path):
    logs = spark.createDataFrame(
        [("logs/dns/malware_m_20250101_000000.csv", "20250101_000000", e, 0.1234567, 0.7654321, 0.91234, 0.5, 0.5,
          0.5, "2025-01-01 00:00:00") for e in (2, 1)],
        "file_path string, run_id string, epoch int, train_loss double, val_loss double, val_acc double, "
        "val_precision double, val_recall double, val_f1 double, timestamp string")
    root = str(tmp_path / "logs_out")
    append_run_log(logs, root)
    append_run_log(logs, root)
    lines = open(os.path.join(root, "logs/dns/malware_m_20250101_000000.csv")).read().splitlines()
    assert lines[0] == ",".join(LOG_COLUMNS)
    assert len(lines) == 5 and lines.count(lines[0]) == 1
    assert lines[1].startswith("20250101_000000,1,0.123457,0.765432,0.9123,")
    assert [line.split(",")[1] for line in lines[1:]] == ["1", "2", "1", "2"]
    read = run_jobs.read_log_folder(spark, root).collect()
    assert {(r.file_path, r.modality, r.task, r.model) for r in read} == {
        ("logs/dns/malware_m_20250101_000000.csv", "dns", "malware", "m")}
    assert len(read) == 4
    assert sorted(os.listdir(root)) == ["_batches", "logs"]


def test_unreadable_log_value_fails(spark, tmp_path):
    # A made-up log line whose epoch is not a number.
    folder = tmp_path / "logs" / "dns"
    folder.mkdir(parents=True)
    line = "20250101_000000,first,0.1,0.1,0.1,0.1,0.1,0.1,2025-01-01 00:00:00"
    (folder / "malware_m_20250101_000000.csv").write_text(",".join(LOG_COLUMNS) + "\n" + line + "\n")
    with pytest.raises(Exception):
        run_jobs.read_log_folder(spark, str(tmp_path)).collect()


def test_interrupted_append_is_completed_once(spark, tmp_path, monkeypatch):
    """A made-up crash between two renames: repeating the call, or the next one, leaves every line once."""
    root = str(tmp_path)
    values = (0.5, 0.5, 0.9, 0.9, 0.9, 0.9, "2025-01-01 00:00:00")

    def rows(epoch):
        names = [f"logs/geo/malware_m{i}_20250101_000000.csv" for i in range(4)]
        return spark.createDataFrame([(n, "r", epoch, *values) for n in names], "file_path string, " + LOG_SCHEMA)

    def lines():
        found = read_run_logs(spark, root).groupBy("file_path").agg(F.sort_array(F.collect_list("epoch")).alias("epochs"))
        return sorted(tuple(r.epochs) for r in found.collect())

    append_lines(rows(1), root, "first")
    moved, replace = [], runlogs._LogFolder.replace

    def crash(self, source, target):
        if target.getName().endswith(".csv"):
            moved.append(target)
            if len(moved) == 3:
                raise RuntimeError("lost")
        replace(self, source, target)

    with monkeypatch.context() as broken:
        broken.setattr(runlogs._LogFolder, "replace", crash)
        with pytest.raises(RuntimeError):
            append_lines(rows(2), root, "second / half")
    assert lines() == [(1,), (1,), (1, 2), (1, 2)]
    append_lines(rows(2), root, "second / half")
    assert lines() == [(1, 2)] * 4
    for name in ("first", "second / half"):
        append_lines(rows(9), root, name)
    assert lines() == [(1, 2)] * 4
    append_lines(rows(3), root)
    assert lines() == [(1, 2, 3)] * 4


def test_many_small_logs_are_spread_over_tasks(spark, tmp_path, monkeypatch):
    values = (1, 0.5, 0.5, 0.9, 0.9, 0.9, 0.9, "2025-01-01 00:00:00")
    names = [f"logs/geo/malware_m{i}_20250101_000000.csv" for i in range(40)]
    rows = spark.createDataFrame([(n, "r", *values) for n in names], "file_path string, " + LOG_SCHEMA)
    parts, replace = set(), runlogs._LogFolder.replace

    def note(self, source, target):
        if target.getName().endswith(".csv"):
            parts.add(source.getName())
        replace(self, source, target)

    monkeypatch.setattr(runlogs._LogFolder, "replace", note)
    append_lines(rows, str(tmp_path))
    assert len(parts) > 1
    assert read_run_logs(spark, str(tmp_path)).count() == 40

"""Training run logs: one CSV file per run, one line per epoch.

A log path looks like ``logs/<modality>/<task>_<model>_<run_id>.csv`` or
``logs/<modality>/<task>_<model>_training_logs_<run_id>.csv``. The path is
the run's identity: ``run_id`` is only its start time.
"""

from __future__ import annotations

import re
from urllib.parse import quote, unquote, urlsplit
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

# Columns of a log file, in file order.
LOG_COLUMNS = ["run_id", "epoch", "train_loss", "val_loss", "val_acc", "val_precision", "val_recall", "val_f1", "timestamp"]
LOSS_COLUMNS = ["train_loss", "val_loss"]
METRIC_COLUMNS = ["val_acc", "val_precision", "val_recall", "val_f1"]
LOG_SCHEMA = (
    "run_id string, epoch int, train_loss double, val_loss double, val_acc double, "
    "val_precision double, val_recall double, val_f1 double, timestamp string"
)
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Decimals the logger keeps: losses 6, metrics 4.
LOSS_DECIMALS = 6
METRIC_DECIMALS = 4

PATH_PATTERN = r"^(?:.*/)?logs/([^/]+)/([^/_]+)_([^/_]+)(?:_training_logs)?_([0-9]{8}_[0-9]{6})\.csv$"
TASK_SPELLINGS = {"phish": "phishing"}


def run_identity(path: Column) -> dict[str, Column]:
    """``modality``, ``task`` (``phish`` read as ``phishing``) and ``model`` from a log path.

    A path of any other shape fails the job.
    """
    checked = F.when(path.rlike(PATH_PATTERN), path).otherwise(
        F.raise_error(F.concat(F.lit("not a run log path: "), F.coalesce(path, F.lit("null"))))
    )
    task = F.regexp_extract(checked, PATH_PATTERN, 2)
    for spelled, normal in TASK_SPELLINGS.items():
        task = F.when(task == spelled, F.lit(normal)).otherwise(task)
    return {
        "modality": F.regexp_extract(checked, PATH_PATTERN, 1),
        "task": task,
        "model": F.regexp_extract(checked, PATH_PATTERN, 3),
    }


def parse_log_time(ts: Column) -> Column:
    """Epoch end time as ``timestamp_ntz``; text that does not parse fails the job."""
    parsed = F.to_timestamp_ntz(ts, F.lit(TIMESTAMP_FORMAT))
    return F.when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("bad log timestamp: "), F.coalesce(ts, F.lit("null"))))
    )


def with_identity(logs: DataFrame, path_col: str = "file_path") -> DataFrame:
    ident = run_identity(F.col(path_col))
    return logs.select("*", *[c.alias(n) for n, c in ident.items()])


def _below(root: str) -> Column:
    """Path of the file being read, relative to ``root`` (a path or a URL)."""
    url = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    folder = re.escape(urlsplit(root).path.rstrip("/"))
    return F.regexp_replace(url, rf"^(?:[a-zA-Z0-9]+:(?://[^/]*)?)?{folder}/", "")


def _log_files(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")


def read_run_logs(spark: SparkSession, root: str) -> DataFrame:
    """Read all run-log CSV files below ``root`` as one table.

    ``file_path`` is the file's path below ``root``. A value that can't be read fails the job.
    """
    lines = _log_files(spark).option("header", "true").option("mode", "FAILFAST").schema(LOG_SCHEMA).csv(root)
    return lines.select(_below(root).alias("file_path"), *LOG_COLUMNS)


def load_run_logs(logs: DataFrame) -> DataFrame:
    """Add run identity and the parsed epoch time ``ts`` to raw log rows."""
    return with_identity(logs).select(
        "file_path",
        "modality",
        "task",
        "model",
        "run_id",
        "epoch",
        *LOSS_COLUMNS,
        *METRIC_COLUMNS,
        parse_log_time(F.col("timestamp")).alias("ts"),
    )


def rounded_log_rows(rows: DataFrame) -> DataFrame:
    """Epoch results with the logger's rounding: losses 6 decimals, metrics 4."""
    return rows.select(
        "file_path",
        "run_id",
        "epoch",
        *[F.round(c, LOSS_DECIMALS).alias(c) for c in LOSS_COLUMNS],
        *[F.round(c, METRIC_DECIMALS).alias(c) for c in METRIC_COLUMNS],
        "timestamp",
    )


class _LogFolder:
    """A folder of log files and the records of the batches that were appended to it, on any shared file system.

    A batch is first written aside as complete new files. A record then names that place: from there on the batch
    will be appended, whoever finishes it. Each new file replaces its old one by one rename, and a last record closes the batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        conf = spark._jsc.hadoopConfiguration()
        self.files = self._hadoop.Path(root).getFileSystem(conf)
        self.root = self.files.makeQualified(self._hadoop.Path(root))
        self._records = self.path(self.root, "_batches")
        self.files.mkdirs(self._records)
        self._context = self._hadoop.FileContext.getFileContext(self.root.toUri(), conf)
        self._overwrite = spark.sparkContext._gateway.new_array(self._hadoop.Options.Rename, 1)
        self._overwrite[0] = self._hadoop.Options.Rename.OVERWRITE

    def path(self, folder, name: str):
        return self._hadoop.Path(folder, name)

    def replace(self, source, target) -> None:
        """Put a file in place by one rename. The plain one is the quickest; some stores refuse it where a file is already."""
        self.files.mkdirs(target.getParent())
        if not self.files.rename(source, target):
            self._context.rename(source, target, self._overwrite)

    def _record(self, batch: str, state: str):
        return self.path(self._records, f"{quote(batch, safe='')}.{state}")

    def is_done(self, batch: str) -> bool:
        return self.files.exists(self._record(batch, "done"))

    def record(self, batch: str, state: str, text: str = "") -> None:
        draft = self.path(self._records, f"_{uuid4().hex}")
        out = self.files.create(draft)
        out.write(text.encode())
        out.close()
        self.replace(draft, self._record(batch, state))

    def pending(self) -> list[tuple[str, str]]:
        """Batches that were promised but not closed, with the place of their files."""
        names = [f.getPath().getName() for f in self.files.listStatus(self._records)]
        found = []
        for name in names:
            if name.endswith(".ready") and name.removesuffix("ready") + "done" not in names:
                held = self.files.open(self.path(self._records, name))
                found.append((unquote(name.removesuffix(".ready")), bytes(held.readAllBytes()).decode()))
                held.close()
        return found

    def finish(self, batch: str, aside: str) -> None:
        """Put the files of a promised batch in place. Those that are there already are no longer aside."""
        folder = self.path(self.root, aside)
        for status in self.files.listStatus(folder):
            if status.isDirectory():
                name = unquote(status.getPath().getName().removeprefix("file_path="))
                for f in self.files.listStatus(status.getPath()):
                    if f.getPath().getName().startswith("part-"):
                        self.replace(f.getPath(), self.path(self.root, name))
        self.record(batch, "done")


def append_lines(rows: DataFrame, root: str, batch: str | None = None) -> None:
    """Append epoch rows to one CSV file per ``file_path`` under ``root``, on any shared file system.

    Lines follow those the file already holds, in epoch order; the header goes only into a new or
    empty file. A named ``batch`` is appended once: after a crash, the same call or any later one completes it, and
    repeating a complete one does nothing. One program at a time may append to a folder.
    """
    spark, batch = rows.sparkSession, batch or uuid4().hex
    folder = _LogFolder(spark, root)
    for unfinished in folder.pending():
        folder.finish(*unfinished)
    if folder.is_done(batch):
        return
    line = F.struct("epoch", F.to_csv(F.struct(*LOG_COLUMNS)).alias("line"))
    new = rows.groupBy("file_path").agg(F.sort_array(F.collect_list(line))["line"].alias("new"))
    held = _log_files(spark).text(root, wholetext=True).select(
        _below(root).alias("file_path"), F.regexp_replace("value", r"\n+\z", "").alias("held")
    )
    before = F.when(F.col("held") != "", F.col("held")).otherwise(F.lit(",".join(LOG_COLUMNS)))
    whole = F.concat_ws("\n", before, F.array_join("new", "\n"))
    aside = f"_{uuid4().hex}"
    written = folder.path(folder.root, aside)
    files = new.join(held, "file_path", "left").select("file_path", whole.alias("value"))
    # Opening a file takes longer than writing its few lines, so files are spread over all cores however small they are.
    spread = files.repartition(spark.sparkContext.defaultParallelism).write.partitionBy("file_path")
    # Tasks put their files there themselves: none counts before the batch is recorded.
    spread.option("mapreduce.fileoutputcommitter.algorithm.version", "2").text(written.toString())
    folder.record(batch, "ready", aside)
    folder.finish(batch, aside)
    folder.files.delete(written, True)


def append_run_log(rows: DataFrame, root: str, batch: str | None = None) -> None:
    """Append epoch results to their log files with the logger's rounding (see :func:`append_lines`)."""
    append_lines(rounded_log_rows(rows), root, batch)

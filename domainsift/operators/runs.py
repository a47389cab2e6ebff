"""Queries over training run logs: leaderboard, Pareto front, curves and early stopping.

Input is a loaded log table (``sources.runlogs.load_run_logs``): one row per
epoch line with ``file_path`` as the run key. Lines repeating an epoch of the
same file are copies. Per-run work is partitioned by ``file_path``; a run has
at most a few hundred epochs, so no window holds more than one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUN_KEY = "file_path"
IDENTITY = ["modality", "task", "model"]


def distinct_epochs(logs: DataFrame) -> DataFrame:
    """One row per (run, epoch), hash-partitioned by run.

    Partitioning by the run first lets the de-duplication and every later
    per-run window share one exchange.
    """
    return logs.repartition(RUN_KEY).dropDuplicates([RUN_KEY, "epoch"])


def _seconds(start, end):
    return F.timestamp_diff("SECOND", start, end).cast("double")


def run_leaderboard(logs: DataFrame) -> DataFrame:
    """Per run: the first epoch with the highest ``val_f1`` and that epoch's metrics, and minutes trained.

    Repeated lines change nothing, since only maxima and extremes are taken.
    """
    best = F.max(
        F.struct(
            F.col("val_f1").alias("f1"),
            (-F.col("epoch")).alias("neg_epoch"),
            F.col("val_acc").alias("acc"),
            F.col("val_precision").alias("precision"),
            F.col("val_recall").alias("recall"),
        )
    ).alias("best")
    agg = logs.groupBy(RUN_KEY, *IDENTITY).agg(best, F.min("ts").alias("t0"), F.max("ts").alias("t1"))
    return agg.select(
        RUN_KEY,
        *IDENTITY,
        (-F.col("best.neg_epoch")).cast("int").alias("best_epoch"),
        F.col("best.f1").alias("best_f1"),
        F.col("best.acc").alias("best_acc"),
        F.col("best.precision").alias("best_precision"),
        F.col("best.recall").alias("best_recall"),
        (_seconds(F.col("t0"), F.col("t1")) / 60.0).alias("minutes"),
    )


def pareto_front(
    board: DataFrame, by=("modality", "task"), f1: str = "best_f1", time: str = "minutes", strict: bool = False
) -> DataFrame:
    """Add ``on_front``: no other run of the group has F1 >= and time <= this run's.

    Two runs equal in both eliminate each other; ``strict=True`` keeps both.
    Written as windows, not a pairwise comparison: the best F1 among strictly
    faster runs (a running max over one row per distinct time), plus the
    number of equally fast runs with at least this F1.
    """
    groups = list(by)
    per_time = board.groupBy(*groups, time).agg(F.max(f1).alias("__block_max"))
    earlier = Window.partitionBy(*groups).orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    faster = per_time.select(*groups, time, F.max("__block_max").over(earlier).alias("__faster_max"))
    same_time = Window.partitionBy(*groups, time)
    at_least = F.count(F.lit(1)).over(
        same_time.orderBy(F.col(f1).desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    peers = F.count(F.lit(1)).over(Window.partitionBy(*groups, time, f1))
    counted = board.withColumn("__at_least", at_least).withColumn("__peers", peers)
    joined = counted.join(faster, [*groups, time], "left")
    dominated_by_faster = F.coalesce(F.col("__faster_max") >= F.col(f1), F.lit(False))
    if strict:
        dominated_same = (F.col("__at_least") - F.col("__peers")) >= 1
    else:
        dominated_same = F.col("__at_least") >= 2
    return joined.select(*board.columns, (~(dominated_by_faster | dominated_same)).alias("on_front"))


def metric_maxima(logs: DataFrame) -> DataFrame:
    """Per run, the maximum of each validation metric taken independently."""
    return logs.groupBy(RUN_KEY, *IDENTITY).agg(
        F.max("val_acc").alias("max_acc"),
        F.max("val_precision").alias("max_precision"),
        F.max("val_recall").alias("max_recall"),
        F.max("val_f1").alias("max_f1"),
    )


def learning_curves(logs: DataFrame) -> DataFrame:
    """Per (run, epoch) losses and metrics, with training loss min-max scaled within the run."""
    epochs = distinct_epochs(logs)
    run = Window.partitionBy(RUN_KEY)
    lo, hi = F.min("train_loss").over(run), F.max("train_loss").over(run)
    return epochs.select(
        RUN_KEY,
        "epoch",
        *IDENTITY,
        "train_loss",
        "val_loss",
        "val_acc",
        "val_f1",
        F.try_divide(F.col("train_loss") - lo, hi - lo).alias("train_loss_scaled"),
    )


def early_stop_trace(logs: DataFrame, patience: int = 3, monitor: str = "val_loss") -> DataFrame:
    """Replay early stopping on every run: improvement, best epoch, epochs since best, stop.

    An epoch improves when its monitored loss is strictly below that of every
    earlier epoch (the first epoch always does). Epochs after the first stop
    are cut.
    """
    epochs = distinct_epochs(logs)
    ordered = Window.partitionBy(RUN_KEY).orderBy("epoch")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_best = F.min(monitor).over(before)
    traced = epochs.withColumn("improved", prev_best.isNull() | (F.col(monitor) < prev_best))
    traced = traced.withColumn("best_epoch", F.max(F.when(F.col("improved"), F.col("epoch"))).over(so_far).cast("int"))
    traced = traced.withColumn("since_best", (F.col("epoch") - F.col("best_epoch")).cast("int"))
    traced = traced.withColumn("stop", F.col("since_best") >= patience)
    first_stop = F.min(F.when(F.col("stop"), F.col("epoch"))).over(Window.partitionBy(RUN_KEY))
    traced = traced.withColumn("__first_stop", first_stop)
    kept = traced.filter(F.col("__first_stop").isNull() | (F.col("epoch") <= F.col("__first_stop")))
    return kept.select(RUN_KEY, "epoch", monitor, "improved", "best_epoch", "since_best", "stop")


def compare_monitors(logs: DataFrame, patience: int = 3) -> DataFrame:
    """Replay early stopping by validation loss and by F1: the epoch each rule keeps, and where it stops.

    An epoch logged several times counts once, with its lowest loss and highest F1. Returns one row
    per (run, monitor) with ``best_epoch, last_epoch, stopped, best_f1``.
    """
    epochs = logs.groupBy(RUN_KEY, "epoch").agg(F.min("val_loss").alias("loss"), F.max("val_f1").alias("f1"))
    # Both values fall as a run gets better.
    monitors = F.array(
        F.struct(F.lit("loss").alias("monitor"), F.col("loss").alias("value")),
        F.struct(F.lit("f1").alias("monitor"), (-F.col("f1")).alias("value")),
    )
    watched = epochs.select(RUN_KEY, "epoch", "f1", F.inline(monitors))
    ordered = Window.partitionBy(RUN_KEY, "monitor").orderBy("epoch")
    lowest = F.min("value").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    watched = watched.withColumn("place", F.row_number().over(ordered))
    watched = watched.withColumn("improved", lowest.isNull() | (F.col("value") < lowest))
    since = F.col("place") - F.max(F.when(F.col("improved"), F.col("place"))).over(ordered)
    watched = watched.withColumn("stop", since >= patience)
    stops_before = F.max("stop").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    watched = watched.withColumn("ended", F.coalesce(stops_before, F.lit(False))).filter(~F.col("ended"))
    best = F.max(F.when(F.col("improved"), F.struct("epoch", "f1")))
    return watched.groupBy(RUN_KEY, "monitor").agg(
        best["epoch"].alias("best_epoch"), F.max("epoch").alias("last_epoch"), F.max("stop").alias("stopped"),
        best["f1"].alias("best_f1"),
    )


def seconds_per_epoch(logs: DataFrame) -> DataFrame:
    """Per run: distinct epochs and (last - first timestamp) / (epochs - 1); null for one epoch."""
    agg = logs.groupBy(RUN_KEY, *IDENTITY).agg(
        F.count_distinct("epoch").cast("int").alias("epochs"), F.min("ts").alias("t0"), F.max("ts").alias("t1")
    )
    return agg.select(
        RUN_KEY,
        *IDENTITY,
        "epochs",
        F.try_divide(_seconds(F.col("t0"), F.col("t1")), (F.col("epochs") - 1).cast("double")).alias(
            "seconds_per_epoch"
        ),
    )

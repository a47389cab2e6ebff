"""Structured Streaming jobs: continuous ingest, daily feed counts, run-log monitoring, scoring.

Every job reads a folder as a file stream, so new files are picked up as they
land, and keeps its progress in a checkpoint folder: stopping and restarting
a job resumes after the last committed micro-batch. Sinks are replay-safe:
``foreachBatch`` writes each micro-batch under its own batch folder with
overwrite, so a batch replayed after a failure replaces its earlier
attempt instead of adding rows twice; plain file sinks are exactly-once by
their commit log.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from domainsift.operators.model import score
from domainsift.sources.records import dns_typed, dns_typed_view, parse_docs, quarantine, rdap_typed, rdap_typed_view


def file_stream(spark: SparkSession, path: str, schema, max_files: int = 1) -> DataFrame:
    """A table as a stream, ``max_files`` of its Parquet files per micro-batch.

    ``path`` is a folder to which files are added, at any depth, or a single file.
    """
    options = {"recursiveFileLookup": "true", "maxFilesPerTrigger": max_files}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Start the query, process everything available, then stop (restart-safe via the checkpoint)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- ingest


def ingest_stream(stream: DataFrame, root: str, typed_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Parse each micro-batch into the typed table; quarantine empty and malformed lines."""
    build = rdap_typed if root == "rdap" else dns_typed

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_docs(batch, root)
        build(parsed).write.mode("overwrite").parquet(_batch_path(typed_path, batch_id))
        quarantine(batch).write.mode("overwrite").parquet(_batch_path(quarantine_path, batch_id))

    run_until_caught_up(stream.writeStream.foreachBatch(write_batch), checkpoint)


def rdap_ingested_view(typed: DataFrame) -> DataFrame:
    """Per-line columns of the typed RDAP table."""
    return rdap_typed_view(typed)


def dns_ingested_view(typed: DataFrame) -> DataFrame:
    """Per-line columns of the typed DNS table."""
    return dns_typed_view(typed)


# ---------------------------------------------------------- daily counts


def daily_count_stream(stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """Per micro-batch: line counts and the distinct names per (feed, listing day).

    Lines with null ``listed_at`` are left out. A late line counts in its own
    day whenever it arrives, because nothing is finalised by event time.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        dated = batch.filter(F.col("listed_at").isNotNull()).withColumn("day", F.to_date("listed_at"))
        dated.groupBy("feed", "day").agg(F.count(F.lit(1)).alias("lines")).write.mode("overwrite").parquet(
            _batch_path(f"{out_root}/lines", batch_id)
        )
        dated.filter(F.col("domain_name").isNotNull()).select("feed", "day", "domain_name").distinct().write.mode(
            "overwrite"
        ).parquet(_batch_path(f"{out_root}/names", batch_id))

    run_until_caught_up(stream.writeStream.foreachBatch(write_batch), checkpoint)


def daily_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Current ``feed, day, lines, names`` from everything the stream has committed."""
    lines = spark.read.parquet(f"{out_root}/lines").groupBy("feed", "day").agg(F.sum("lines").cast("bigint").alias("lines"))
    names = spark.read.parquet(f"{out_root}/names").groupBy("feed", "day").agg(
        F.count_distinct("domain_name").cast("bigint").alias("names")
    )
    return lines.join(names, ["feed", "day"], "left").select(
        "feed", "day", "lines", F.coalesce(F.col("names"), F.lit(0)).cast("bigint").alias("names")
    )


# ------------------------------------------------------ run-log monitor

MONITOR_STATE = "epochs array<int>, losses array<double>"
MONITOR_OUT = (
    "file_path string, epochs int, last_epoch int, best_val_loss double, best_epoch int, since_best int, stopped boolean"
)


def run_state(epochs: list[int], losses: list[float], patience: int) -> dict:
    """Early-stopping state of one run from its (epoch, val_loss) pairs in any arrival order."""
    pairs = sorted(dict(zip(epochs, losses)).items())
    best, best_epoch, since, stopped = None, None, 0, False
    for epoch, loss in pairs:
        if best is None or loss < best:
            best, best_epoch = loss, epoch
        if epoch - best_epoch >= patience:
            stopped = True
    last = pairs[-1][0]
    lowest = min(loss for _, loss in pairs)
    first_lowest = min(e for e, loss in pairs if loss == lowest)
    return {
        "epochs": len(pairs), "last_epoch": last, "best_val_loss": lowest, "best_epoch": first_lowest,
        "since_best": last - first_lowest, "stopped": stopped,
    }


def _monitor(patience: int):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        epochs, losses = ([], [])
        if state.exists:
            epochs, losses = list(state.get[0]), list(state.get[1])
        for pdf in batches:
            epochs.extend(int(e) for e in pdf["epoch"])
            losses.extend(float(x) for x in pdf["val_loss"])
        # A run's state is its (epoch, loss) pairs: a few hundred at most.
        merged = dict(zip(epochs, losses))
        epochs, losses = list(merged), [merged[e] for e in merged]
        state.update((epochs, losses))
        yield pd.DataFrame([{"file_path": key[0], **run_state(epochs, losses, patience)}])

    return update


def run_monitor_stream(stream: DataFrame, out_root: str, checkpoint: str, patience: int = 3) -> None:
    """Keep each run's early-stopping state across micro-batches and restarts."""
    states = stream.select("file_path", "epoch", "val_loss").groupBy("file_path").applyInPandasWithState(
        _monitor(patience), MONITOR_OUT, MONITOR_STATE, "update", GroupStateTimeout.NoTimeout
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(_batch_path(out_root, batch_id))

    run_until_caught_up(states.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def latest_run_states(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest state row of every run."""
    rows = spark.read.parquet(out_root)
    newest = Window.partitionBy("file_path").orderBy(F.col("batch_id").desc())
    return rows.withColumn("__r", F.row_number().over(newest)).filter("__r = 1").select(
        "file_path", "epochs", "last_epoch", "best_val_loss", "best_epoch", "since_best", "stopped"
    )


# --------------------------------------------------------------- scoring


def scoring_stream(stream: DataFrame, model: PipelineModel, out_path: str, checkpoint: str) -> None:
    """Score every arriving non-null name with a fixed model into a Parquet table (exactly-once file sink)."""
    names = stream.filter(F.col("domain_name").isNotNull()).select("line_no", "domain_name")
    scored = score(model, names, ["line_no"]).select("line_no", "probability", "prediction")
    run_until_caught_up(scored.writeStream.format("parquet").option("path", out_path), checkpoint)

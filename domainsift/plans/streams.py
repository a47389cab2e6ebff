"""Streaming jobs over the data folder: each runs until it has caught up and returns its result table."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from domainsift.plans.training import fit_name_model
from domainsift.session import new_output_path
from domainsift.streaming import jobs
from domainsift.tables import read_table, table_path


# Files of a table that a micro-batch takes in.
FILES_PER_BATCH = 64


def _stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return jobs.file_stream(spark, table_path(data_dir, table), read_table(spark, data_dir, table).schema, FILES_PER_BATCH)


def _ingest(spark: SparkSession, data_dir: str, root: str, state_dir: str | None) -> DataFrame:
    base = state_dir or new_output_path(spark, f"stream_{root}_ingest")
    jobs.ingest_stream(_stream(spark, data_dir, f"{root}_docs"), root, f"{base}/typed", f"{base}/quarantine", f"{base}/_checkpoint")
    typed = spark.read.parquet(f"{base}/typed")
    return jobs.rdap_ingested_view(typed) if root == "rdap" else jobs.dns_ingested_view(typed)


def stream_ingest_rdap_docs(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """RDAP export lines ingested as a stream into the typed table, bad lines quarantined."""
    return _ingest(spark, data_dir, "rdap", state_dir)


def stream_ingest_dns_docs(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """DNS export lines ingested as a stream into the typed table, bad lines quarantined."""
    return _ingest(spark, data_dir, "dns", state_dir)


def stream_feed_daily_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Lines and distinct names per feed and listing day, maintained as feed lines stream in."""
    base = state_dir or new_output_path(spark, "stream_daily_counts")
    jobs.daily_count_stream(_stream(spark, data_dir, "feed_entries"), f"{base}/counts", f"{base}/_checkpoint")
    return jobs.daily_counts(spark, f"{base}/counts")


def stream_run_log_monitor(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each run's early-stopping state, kept across micro-batches as epoch lines arrive."""
    base = state_dir or new_output_path(spark, "stream_run_monitor")
    jobs.run_monitor_stream(_stream(spark, data_dir, "run_logs"), f"{base}/states", f"{base}/_checkpoint")
    return jobs.latest_run_states(spark, f"{base}/states")


def stream_score_feed_entries(spark: SparkSession, data_dir: str, model_path: str | None = None, state_dir: str | None = None) -> DataFrame:
    """Newly listed names scored as they arrive by a DGA classifier fixed before the stream starts."""
    feeds = read_table(spark, data_dir, "feed_entries")
    model = PipelineModel.load(model_path) if model_path else fit_name_model(spark, feeds, "dga")
    base = state_dir or new_output_path(spark, "stream_scores")
    jobs.scoring_stream(_stream(spark, data_dir, "feed_entries"), model, f"{base}/scores", f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/scores")

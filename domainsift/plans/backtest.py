"""How well a name classifier would have recognised the threats that were listed after it was trained."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainsift.operators.model import ClassifierParams, evaluate, score, train_in_rounds
from domainsift.operators.sampling import split_stratified
from domainsift.plans.datasets import BENIGN_FEEDS
from domainsift.plans.training import NAME_PARAMS, PARALLEL_FITS
from domainsift.session import materialize, new_output_path
from domainsift.sources.runlogs import append_run_log
from domainsift.tables import read_table

# Earlier lines of each class without which a quarter is not judged.
MIN_LINES = 10
ROUNDS, PATIENCE = 20, 3

BACKTEST_SCHEMA = (
    "quarter string, train_rows bigint, test_rows bigint, rounds int, best_round int, majority_share double, accuracy double, f1 double"
)
LOG_SCHEMA = (
    "file_path string, run_id string, epoch int, train_loss double, val_loss double, val_acc double, val_precision double, "
    "val_recall double, val_f1 double, timestamp string"
)


def quarters_to_judge(lines: DataFrame, min_lines: int = MIN_LINES) -> list[tuple[str, int]]:
    """(quarter, earlier lines) of the quarters of ``lines`` (quarter, label) with enough earlier lines of both classes."""
    counts = lines.groupBy("quarter").agg(F.count_if(F.col("label") == 0).alias("benign"), F.count_if(F.col("label") == 1).alias("malicious"))
    found, benign, malicious = [], 0, 0
    for r in sorted(counts.collect()):  # four rows a year
        if min(benign, malicious) >= min_lines:
            found.append((r["quarter"], benign + malicious))
        benign, malicious = benign + r["benign"], malicious + r["malicious"]
    return found


def backtest(lines: DataFrame, root: str, name: str, params: ClassifierParams = NAME_PARAMS) -> list[tuple]:
    """Judge each quarter of ``lines`` (line_no, domain_name, label, quarter) by a model of all earlier ones.

    Of the earlier lines a fifth is held out; training stops once their F1 no longer rises, and the best
    round's model judges the quarter. Both that model and the last one are saved under ``root``, with one log file per quarter.
    ``lines`` should be stored: each quarter reads them anew.
    """

    def judge(quarter: str, earlier: int) -> tuple[tuple, list[tuple]]:
        split = materialize(split_stratified(lines.filter(F.col("quarter") < quarter), "label", "line_no"), "backtest_split")
        history, best, final = train_in_rounds(
            split.filter("split = 'train'"), split.filter("split = 'val'"), "domain_name", "label", params,
            rounds=ROUNDS, patience=PATIENCE, monitor="f1",
        )
        best.write().save(f"{root}/{quarter}/best_model")
        final.write().save(f"{root}/{quarter}/final_model")
        e = evaluate(score(best, lines.filter(F.col("quarter") == quarter), ["label"]))
        best_round = next(h["round"] for h in history if h["best"])
        run_id = history[0]["ended"].strftime("%Y%m%d_%H%M%S")
        metrics = ("round", "train_loss", "val_loss", "val_acc", "val_precision", "val_recall", "val_f1")
        path = f"logs/domain/{name}-{quarter}_trigram-logreg_{run_id}.csv"
        log = [(path, run_id, *(h[m] for m in metrics), h["ended"].strftime("%Y-%m-%d %H:%M:%S")) for h in history]
        return (quarter, earlier, e["rows"], len(history), best_round, e["majority_share"], e["accuracy"], e["f1"]), log

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        judged = list(pool.map(lambda q: judge(*q), quarters_to_judge(lines)))
    if judged:
        log = lines.sparkSession.createDataFrame([row for _, rows in judged for row in rows], LOG_SCHEMA)
        append_run_log(log, f"{root}/logs")
    return [result for result, _ in judged]


def backtest_domain_classifier(spark: SparkSession, data_dir: str, task: str = "malware") -> DataFrame:
    """Per quarter of the lists: how a name classifier trained on all earlier quarters does on it."""
    feeds = read_table(spark, data_dir, "feed_entries").filter(F.col("feed").isin(*BENIGN_FEEDS, task))
    quarter = F.concat(F.year("listed_at"), F.lit("Q"), F.quarter("listed_at"))
    lines = feeds.filter("domain_name is not null and listed_at is not null").select(
        "line_no", "domain_name", (F.col("feed") == task).cast("int").alias("label"), quarter.alias("quarter")
    )
    root = new_output_path(spark, "backtests")
    return spark.createDataFrame(backtest(materialize(lines, "backtest_lines"), root, task), BACKTEST_SCHEMA)

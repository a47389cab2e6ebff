"""Model-evaluation jobs over validation logits: predictions, metrics, ROC and AUC.

The validation table is aggregated once into a histogram with one row per
(model, rounded margin) and its label counts; every metric below is computed
from that histogram, so the large table is scanned and shuffled once and the
shuffle carries at most one row per distinct score per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainsift.operators.metrics import (
    batch_averaged_loss,
    binary_metrics,
    logit_margin,
    logits_to_prediction,
    roc_auc_from_histogram,
    roc_curve as roc_points,
    score_histogram,
    sigmoid,
    softplus,
)
from domainsift.session import materialize
from domainsift.sources.runlogs import load_run_logs
from domainsift.tables import read_table

MODEL_KEY = ["modality", "task", "model"]
# Bins of the approximate AUC histogram: even up to a magnitude, then 1,000 to each factor of e.
APPROX_BIN_WIDTH = 0.01
APPROX_EVEN_LIMIT = 50.0


def margin_histogram(val_logits: DataFrame) -> DataFrame:
    """One row per (model, d) with label counts; d = l1 - l0 rounded to 2 decimals."""
    scored = val_logits.filter(F.col("logits").isNotNull()).select(*MODEL_KEY, "label", logit_margin(F.col("logits")).alias("d"))
    return score_histogram(scored, MODEL_KEY, "d")


def evaluation_report(hist: DataFrame) -> DataFrame:
    """Confusion counts, accuracy, precision, recall, F1, log loss and exact ROC AUC per model."""
    d, pos, neg = F.col("d"), F.col("pos"), F.col("neg")
    predicted_1 = d > 0
    counts = hist.groupBy(*MODEL_KEY).agg(
        F.sum(pos + neg).alias("rows"),
        F.sum(F.when(predicted_1, pos).otherwise(0)).alias("tp"),
        F.sum(F.when(predicted_1, neg).otherwise(0)).alias("fp"),
        F.sum(F.when(predicted_1, 0).otherwise(neg)).alias("tn"),
        F.sum(F.when(predicted_1, 0).otherwise(pos)).alias("fn"),
        F.sum(pos * softplus(-d) + neg * softplus(d)).alias("__loss"),
    )
    metrics = binary_metrics(counts).withColumn("log_loss", F.col("__loss") / F.col("rows")).drop("__loss")
    report = metrics.join(roc_auc_from_histogram(hist, MODEL_KEY, "d"), MODEL_KEY, "left")
    return report.select(
        *MODEL_KEY,
        *[F.col(c).cast("bigint").alias(c) for c in ("rows", "tp", "fp", "tn", "fn")],
        "accuracy", "precision", "recall", "f1", "log_loss", "roc_auc",
    )


def stored_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The margin histogram, stored once: both the counts and the AUC read it."""
    return materialize(margin_histogram(read_table(spark, data_dir, "val_logits")), "margin_histogram")


def evaluate_trained_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per evaluated model: confusion counts, accuracy, precision, recall, F1, log loss and ROC AUC."""
    return evaluation_report(stored_histogram(spark, data_dir))


def check_logged_losses(spark: SparkSession, data_dir: str, batch_size: int = 512) -> DataFrame:
    """Each model's validation loss averaged by rows and by batches, beside the lowest one in its logs."""
    losses = batch_averaged_loss(read_table(spark, data_dir, "val_logits"), MODEL_KEY, "example_id", batch_size)
    logs = load_run_logs(read_table(spark, data_dir, "run_logs"))
    return losses.join(logs.groupBy(*MODEL_KEY).agg(F.min("val_loss").alias("logged_loss")), MODEL_KEY, "left")


def logits_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities, predicted class, class name and confidence of every validation row."""
    df = read_table(spark, data_dir, "val_logits")
    return logits_to_prediction(df).select(
        "example_id", *MODEL_KEY, "label", "p_benign", "p_malicious", "prediction", "class_name", "confidence"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of every evaluated model without collinear interior points."""
    pts = roc_points(stored_histogram(spark, data_dir), MODEL_KEY, "d")
    return pts.withColumn("threshold", sigmoid(F.col("threshold")))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC per model from a bounded histogram of margins.

    Margins are put in bins of width 0.01 up to a magnitude of 50 and in bins a thousandth wide in
    proportion beyond, so large margins keep their order and the state per model stays small however
    many rows it has.
    """
    df = read_table(spark, data_dir, "val_logits").filter(F.col("logits").isNotNull())
    margin = logit_margin(F.col("logits"))
    size = F.abs(margin)
    beyond = F.log(F.greatest(size, F.lit(APPROX_EVEN_LIMIT)) / APPROX_EVEN_LIMIT) * 1000
    binned = F.round(F.signum(margin) * (F.least(size, F.lit(APPROX_EVEN_LIMIT)) / APPROX_BIN_WIDTH + beyond)).cast("int")
    hist = materialize(score_histogram(df.select(*MODEL_KEY, "label", binned.alias("bin")), MODEL_KEY, "bin"), "auc_bins")
    rows = hist.groupBy(*MODEL_KEY).agg(F.sum(F.col("pos") + F.col("neg")).cast("bigint").alias("rows"))
    auc = roc_auc_from_histogram(hist, MODEL_KEY, "bin").withColumnRenamed("roc_auc", "auc_estimate")
    return rows.join(auc, MODEL_KEY).select(*MODEL_KEY, "rows", "auc_estimate")


# ------------------------------------------ the same results as DuckDB SQL, for tests

_SCORED_SQL = """
SELECT modality, task, model, label, round(logits[2] - logits[1], 2) AS d
FROM val_logits WHERE logits IS NOT NULL
"""

# Row-weighted and batch-weighted losses beside the logged ones.
CHECK_LOGGED_LOSSES_SQL = """
WITH l AS (
  SELECT modality, task, model, example_id, ln(1 + exp(CASE WHEN label = 1 THEN logits[1] - logits[2]
                                                       ELSE logits[2] - logits[1] END)) AS loss
  FROM val_logits WHERE logits IS NOT NULL
),
n AS (SELECT *, (row_number() OVER (PARTITION BY modality, task, model ORDER BY example_id, loss) - 1) // 512 AS batch FROM l),
b AS (SELECT modality, task, model, batch, count(*) AS n, avg(loss) AS mean FROM n GROUP BY ALL),
m AS (SELECT modality, task, model, CAST(sum(n) AS BIGINT) AS rows, count(*) AS batches, sum(n * mean) / sum(n) AS row_loss,
             avg(mean) AS batch_loss FROM b GROUP BY ALL),
g AS (SELECT split_part(file_path, '/', 2) AS modality, split_part(split_part(file_path, '/', 3), '_', 2) AS model,
             replace(split_part(split_part(file_path, '/', 3), '_', 1) || '.', 'phish.', 'phishing.') AS task,
             min(val_loss) AS logged_loss FROM run_logs GROUP BY ALL)
SELECT m.*, g.logged_loss FROM m LEFT JOIN g
ON m.modality = g.modality AND m.model = g.model AND m.task || '.' = g.task
"""

# Per-model evaluation report (AUC by the pairwise-count formula over distinct scores).
EVALUATE_TRAINED_MODELS_SQL = f"""
WITH s AS ({_SCORED_SQL}),
h AS (SELECT modality, task, model, d, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY ALL),
a AS (
  SELECT modality, task, model,
         sum(neg * (coalesce(pos_above, 0) + pos / 2.0)) AS w, sum(pos) AS p, sum(neg) AS n
  FROM (SELECT *, sum(pos) OVER (PARTITION BY modality, task, model ORDER BY d DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pos_above FROM h)
  GROUP BY ALL
),
c AS (
  SELECT modality, task, model, count(*) AS rows,
         count(*) FILTER (WHERE label = 1 AND d > 0) AS tp, count(*) FILTER (WHERE label = 0 AND d > 0) AS fp,
         count(*) FILTER (WHERE label = 0 AND d <= 0) AS tn, count(*) FILTER (WHERE label = 1 AND d <= 0) AS fn,
         avg(CASE WHEN label = 1 THEN -ln(1 / (1 + exp(-d))) ELSE -ln(1 - 1 / (1 + exp(-d))) END) AS log_loss
  FROM s GROUP BY ALL
)
SELECT c.modality, c.task, c.model, rows, tp, fp, tn, fn,
       coalesce((tp + tn) / nullif(rows, 0), 0.0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1,
       log_loss,
       CASE WHEN p > 0 AND n > 0 THEN w / (p * n) END AS roc_auc
FROM c JOIN a USING (modality, task, model)
"""

# Softmax predictions of every validation row.
LOGITS_TO_PREDICTIONS_SQL = """
SELECT example_id, modality, task, model, label,
       1 - 1 / (1 + exp(logits[1] - logits[2])) AS p_benign,
       1 / (1 + exp(logits[1] - logits[2])) AS p_malicious,
       CAST(CASE WHEN logits[2] > logits[1] THEN 1 ELSE 0 END AS INTEGER) AS prediction,
       CASE WHEN logits[2] > logits[1] THEN 'malicious' ELSE 'benign' END AS class_name,
       greatest(1 / (1 + exp(logits[1] - logits[2])), 1 - 1 / (1 + exp(logits[1] - logits[2]))) AS confidence
FROM val_logits WHERE logits IS NOT NULL
"""

# ROC points with collinear interior points dropped.
ROC_CURVE_SQL = f"""
WITH h AS (SELECT modality, task, model, d, count(*) FILTER (WHERE label = 1) AS pos,
                  count(*) FILTER (WHERE label = 0) AS neg FROM ({_SCORED_SQL}) GROUP BY ALL),
p AS (
  SELECT *, sum(neg) OVER w AS fps, sum(pos) OVER w AS tps,
         row_number() OVER (PARTITION BY modality, task, model ORDER BY d DESC) AS i,
         count(*) OVER (PARTITION BY modality, task, model) AS m,
         sum(neg) OVER (PARTITION BY modality, task, model) AS n0,
         sum(pos) OVER (PARTITION BY modality, task, model) AS n1
  FROM h WINDOW w AS (PARTITION BY modality, task, model ORDER BY d DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
q AS (
  SELECT *, lag(fps) OVER o - 2 * fps + lead(fps) OVER o AS dd_f, lag(tps) OVER o - 2 * tps + lead(tps) OVER o AS dd_t
  FROM p WINDOW o AS (PARTITION BY modality, task, model ORDER BY d DESC)
),
k AS (SELECT * FROM q WHERE n0 > 0 AND n1 > 0 AND (i = 1 OR i = m OR dd_f <> 0 OR dd_t <> 0))
SELECT modality, task, model, 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
FROM k GROUP BY ALL
UNION ALL
SELECT modality, task, model, CAST(row_number() OVER (PARTITION BY modality, task, model ORDER BY d DESC) AS INTEGER),
       1 / (1 + exp(-d)), fps / n0, tps / n1
FROM k
"""

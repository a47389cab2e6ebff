"""Scoring texts with a model that was trained elsewhere and comes as a file.

The file goes to every worker once, and each Python worker loads it once for all its batches. A loader turns the
file into a function of token ids and mask, two arrays of (texts, length), that returns two raw scores per text,
benign first. :func:`load_numpy_model` reads small NumPy networks; for other formats pass a loader of your own, such as
one that opens an ONNX session.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from posixpath import basename

import numpy as np
from pyspark import SparkFiles
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domainsift.operators.metrics import binary_metrics, confusion_counts, roc_auc_from_histogram, score_histogram

Predict = Callable[[np.ndarray, np.ndarray], np.ndarray]


def load_numpy_model(path: str) -> Predict:
    """A bag-of-embeddings network from an ``.npz`` file: ``embedding`` (ids x width), ``weight`` (width x 2) and ``bias`` (2).

    Embeddings of a text's tokens are added up, negative sums become zero, and the rest is linear.
    """
    with np.load(path) as held:
        embedding, weight, bias = (held[name].astype(np.float64) for name in ("embedding", "weight", "bias"))

    def predict(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        summed = np.einsum("nlw,nl->nw", embedding[ids.astype(np.int64)], mask.astype(np.float64))
        return np.maximum(summed, 0) @ weight + bias

    return predict


def score_with_file(
    texts: DataFrame, ids: str, length: int, path: str, keep: Sequence[str], load: Callable[[str], Predict] = load_numpy_model,
    batch_size: int = 1024,
) -> DataFrame:
    """``keep..., probability, prediction`` for every row by the model in the file ``path``.

    ``ids`` is an array of at most ``length`` token ids. ``path`` may lie in any store that Spark reads; within a
    session, files of different models need different names. The class is 1 only if its raw score is the larger one.
    """
    texts.sparkSession.sparkContext.addFile(path)
    name = basename(path)
    infer = predict_batch_udf(
        lambda: load(SparkFiles.get(name)), return_type=T.ArrayType(T.DoubleType()), batch_size=batch_size,
        input_tensor_shapes=[[length], [length]],
    )
    size = F.size(ids)
    padded = F.concat(ids, F.array_repeat(F.lit(0), F.lit(length) - size))
    mask = F.concat(F.array_repeat(F.lit(1), size), F.array_repeat(F.lit(0), F.lit(length) - size))
    scored = texts.select(*keep, infer(padded, mask).alias("logits"))
    benign, malicious = F.col("logits")[0], F.col("logits")[1]
    return scored.select(
        *keep, (1 / (1 + F.exp(benign - malicious))).alias("probability"), F.when(malicious > benign, 1).otherwise(0).alias("prediction")
    )


def quality_report(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Accuracy, precision, recall, F1 and ROC AUC per group of rows with ``label``, ``probability`` and ``prediction``."""
    metrics = binary_metrics(scored.groupBy(*by).agg(*confusion_counts(scored, by)))
    return metrics.join(roc_auc_from_histogram(score_histogram(scored, by, "probability"), by, "probability"), list(by))

"""Names and serialised records judged by a user's own model."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainsift.operators.own_model import Predict, load_numpy_model, quality_report, score_with_file
from domainsift.operators.subwords import subword_ids
from domainsift.plans.feeds import task_lines
from domainsift.plans.text_lengths import MAX_LENGTHS
from domainsift.plans.training import record_texts
from domainsift.session import materialize, new_output_path
from domainsift.tables import read_table

NAME_LENGTH = 32


def score_with_own_model(
    spark: SparkSession, data_dir: str, model_path: str, task: str = "malware", load: Callable[[str], Predict] = load_numpy_model
) -> DataFrame:
    """``modality, line_no, label, probability, prediction`` of every listed name and record of a task.

    Texts are cut into subword tokens by the data folder's vocabulary. A table with accuracy, precision, recall, F1
    and ROC AUC per modality is stored beside the scores in the shared folder.
    """
    vocabulary = {r.token: r.token_id for r in read_table(spark, data_dir, "subword_vocab").dropna().select("token", "token_id").collect()}
    names = task_lines(read_table(spark, data_dir, "feed_entries"), [task]).filter("domain_name is not null")
    texts = {"domain": (names.select("line_no", F.col("domain_name").alias("text"), "label"), NAME_LENGTH)}
    texts |= {m: (record_texts(spark, data_dir, m, task), MAX_LENGTHS[m, task]) for m in ("rdap", "dns", "geo")}
    scored = []
    for modality, (rows, length) in texts.items():
        encoded = rows.select(F.lit(modality).alias("modality"), "line_no", "label", subword_ids(F.col("text"), vocabulary, length).alias("ids"))
        scored.append(score_with_file(encoded, "ids", length, model_path, ["modality", "line_no", "label"], load))
    found = materialize(reduce(DataFrame.unionByName, scored), "own_model_scores")
    quality_report(found, ["modality"]).write.parquet(new_output_path(spark, "own_model_report"))
    return found

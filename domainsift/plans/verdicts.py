"""Domains judged by all kinds of records together."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainsift.functions.text import normalize_domain
from domainsift.operators.model import score, train_classifier
from domainsift.plans.text_lengths import listed_pieces, subword_vocabulary
from domainsift.plans.training import PARALLEL_FITS, record_params, record_split

MODALITIES = ("rdap", "dns", "geo")


def combine_verdicts(scored: DataFrame) -> DataFrame:
    """One row per domain from ``modality, domain, probability`` of its records.

    Every modality that holds the domain has one vote, the mean over its records. Only sums are shuffled, so a
    domain with very many records is no burden to one task.
    """
    per_kind = scored.groupBy("domain").agg(*[
        f(F.when(F.col("modality") == m, F.col("probability"))).alias(f"{m}_{name}")
        for m in MODALITIES for f, name in ((F.count, "records"), (F.avg, "mean"))
    ])
    votes = F.array_compact(F.array(*[F.col(f"{m}_mean") for m in MODALITIES]))
    probability = F.aggregate(votes, F.lit(0.0), lambda total, vote: total + vote) / F.size(votes)
    return per_kind.select("domain", *[f"{m}_records" for m in MODALITIES], probability.alias("probability")).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0)
    )


def combined_domain_verdicts(
    spark: SparkSession, data_dir: str, task: str = "malware", model_paths: Mapping[str, str] | None = None
) -> DataFrame:
    """Each domain of the record exports as benign or malicious by its RDAP, DNS and geolocation records.

    ``model_paths`` names a saved record classifier per modality; without it they are trained here. A modality with
    records of one class only can't be learnt and fails.
    """
    pieces = () if model_paths else listed_pieces(subword_vocabulary(spark, data_dir))

    def judge(modality: str) -> DataFrame:
        records = record_split(spark, data_dir, modality, task)
        if model_paths:
            model = PipelineModel.load(model_paths[modality])
        else:
            model = train_classifier(records.filter("split = 'train'"), "text", "label", record_params(modality, task, pieces))
        named = records.filter("domain_name is not null").withColumn("domain", normalize_domain(F.col("domain_name")))
        return score(model, named, ["domain"]).select(F.lit(modality).alias("modality"), "domain", "probability")

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        return combine_verdicts(reduce(DataFrame.unionByName, pool.map(judge, MODALITIES)))

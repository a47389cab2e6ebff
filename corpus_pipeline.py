"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns what it keeps. Results are written as Parquet between
stages, so a lost executor or a failed stage never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainsift.llm.decontaminate import drop_contaminated
from domainsift.llm.language import identify_language, train_language_model
from domainsift.llm.packing import pack_pieces, token_pieces
from domainsift.llm.passages import remove_repeated_passages
from domainsift.llm.queries import tokenizer_path
from domainsift.llm.simhash import drop_near_duplicates
from domainsift.session import materialize
from domainsift.tables import read_table

# A document goes if no language is more likely than all others together.
MIN_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language of the corpus, with ``lang`` as found in the text."""
    found = identify_language(docs, train_language_model(docs)).filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, less the passages of 35 words and more that occur again."""
    return remove_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 4,096 tokens."""
    pieces = materialize(token_pieces(docs, tokenizer_path()), "pipeline_pieces")
    return pack_pieces(pieces).drop("__part")


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs

"""Queries over the standard text tables, one function of (spark, data_dir) per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainsift.llm.cotraining import score_quality, train_quality_model
from domainsift.llm.decontaminate import benchmark_matches
from domainsift.llm.language import identify_language, train_language_model
from domainsift.llm.packing import pack_pieces, token_pieces
from domainsift.llm.page_text import extract_text
from domainsift.llm.passages import remove_repeated_passages
from domainsift.llm.quality_rules import quality_rules
from domainsift.llm.sharding import assign_shards
from domainsift.llm.simhash import near_duplicates
from domainsift.llm.suffixes import remove_earlier_strings
from domainsift.llm.token_totals import TokenTotals, count_tokens, signed_changes
from domainsift.llm.vector_codes import compress_vectors
from domainsift.session import materialize, new_output_path
from domainsift.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of 35 words that occur again are cut."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(text, 256).alias("kept_sha256"))


def documents_without_earlier_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once strings of 100 bytes that occurred earlier are cut."""
    kept = remove_earlier_strings(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate component of each document."""
    found = near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "kept")


def benchmark_passages_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item and the share of it that was found."""
    docs, benchmark = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    share = (F.col("tiled_words") / F.col("item_words")).alias("coverage")
    return benchmark_matches(docs.select("doc_id", "text"), benchmark).select("doc_id", "item_id", "tiled_words", share)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of each document, with labelled good documents as trusted text."""
    return quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document by a model trained on three quarters of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = train_language_model(docs.filter(~F.col("held_out")).select("doc_id", "text", "lang"))
    found = identify_language(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each tokenised document in training sequences of 4,096 tokens."""
    pieces = token_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_path())
    pieces = materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token_pieces")
    return pack_pieces(pieces).drop("__part")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training shard and slot of each document, with equal texts together and bytes balanced."""
    placed = assign_shards(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("__part")
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document by two views that were trained together."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(docs, read_table(spark, data_dir, "labels")))


def corpus_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of the corpus as loaded, and after documents labelled toxic were withdrawn.

    The withdrawal is a second batch of signed changes; nothing is tokenised twice.
    """
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    counts = materialize(count_tokens(docs, tokenizer_path(), TOKENIZER_FILE.removesuffix(".json")), "token_counts")
    totals = TokenTotals(spark, new_output_path(spark, "token_totals"))
    totals.commit("load", signed_changes(None, counts))
    loaded = materialize(totals.totals(), "loaded_totals")
    toxic = labels.filter("toxic = 1").select("doc_id").distinct()
    totals.commit("withdraw-toxic", signed_changes(counts.join(toxic, "doc_id", "left_semi"), None))
    return loaded.withColumn("state", F.lit("loaded")).unionByName(totals.totals().withColumn("state", F.lit("toxic withdrawn")))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page, without what its site repeats around it."""
    return extract_text(read_table(spark, data_dir, "pages"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding as eight small numbers, with the error that this makes for it and for its label."""
    return compress_vectors(read_table(spark, data_dir, "embeddings"))

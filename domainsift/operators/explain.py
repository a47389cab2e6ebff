"""Token attributions to word attributions, for every explained example.

Input rows are ``(id, pos, token, score)``: one sub-word token of one example.
All steps run per example after a single exchange on the example key: the
window that finds word starts, the grouping into words and the final
ranking all reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tokens that mark structure rather than text.
SPECIAL_TOKENS = ("[CLS]", "[SEP]", "[PAD]", "[UNK]", "[MASK]")
CONTINUATION = "##"
# A word character: a Unicode letter, a decimal digit or an underscore.
WORD_CHAR = r"[\p{L}\p{Nd}_]"


def merge_subwords(
    tokens: DataFrame, key: str = "example_id", special: Sequence[str] = SPECIAL_TOKENS
) -> DataFrame:
    """Drop special and non-word tokens, then glue ``##`` pieces onto the previous word.

    Returns one row per word occurrence: ``key, word_no, word, score, first_pos``
    with ``score`` the sum of its pieces. A ``##`` piece with no earlier word
    starts a word without the ``##``.
    """
    kept = tokens.filter(~F.col("token").isin(list(special)) & F.col("token").rlike(WORD_CHAR))
    order = Window.partitionBy(key).orderBy("pos")
    first_kept = F.row_number().over(order) == 1
    is_piece = F.col("token").startswith(CONTINUATION)
    starts = kept.withColumn("__start", (~is_piece | first_kept).cast("int"))
    numbered = starts.withColumn(
        "word_no", F.sum("__start").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn(
        "__piece", F.when(is_piece, F.substring(F.col("token"), len(CONTINUATION) + 1, 1 << 30)).otherwise(F.col("token"))
    )
    pieces = F.array_sort(F.collect_list(F.struct("pos", "__piece")))
    return numbered.groupBy(key, "word_no").agg(
        F.array_join(F.transform(pieces, lambda p: p["__piece"]), "").alias("word"),
        F.sum("score").alias("score"),
        F.min("pos").cast("int").alias("first_pos"),
    )


def word_attributions(words: DataFrame, key: str = "example_id") -> DataFrame:
    """Sum repeated words of an example; drop one-character words unless none would be left.

    Returns ``key, word, score, first_pos`` (``first_pos`` of the first occurrence).
    """
    merged = words.groupBy(key, "word").agg(F.sum("score").alias("score"), F.min("first_pos").alias("first_pos"))
    longest = F.max(F.length("word")).over(Window.partitionBy(key))
    return (
        merged.withColumn("__longest", longest)
        .filter((F.length("word") > 1) | (F.col("__longest") <= 1))
        .select(key, "word", "score", "first_pos")
    )


def error_words(word_scores: DataFrame, wrong: DataFrame, by: Sequence[str], k: int = 20, key: str = "example_id") -> DataFrame:
    """The ``k`` words that pushed wrong predictions of each group most, missed threats and false alarms apart.

    ``wrong`` has ``key``, the ``by`` columns and ``label`` of each wrongly predicted example. ``push`` sums a
    word's scores toward the wrong class; words that pushed the other way are left out.
    """
    missed = F.col("label") == 1
    pushes = word_scores.join(wrong, key).groupBy(
        *by, F.when(missed, F.lit("missed")).otherwise(F.lit("false_alarm")).alias("error"), "word"
    ).agg(F.count(F.lit(1)).alias("examples"), F.sum(F.when(missed, F.col("score")).otherwise(-F.col("score"))).alias("push"))
    order = Window.partitionBy(*by, "error").orderBy(F.col("push").desc(), "word")
    ranked = pushes.filter(F.col("push") > 0).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(*by, "error", "rank", "word", "examples", "push")


def top_attributions(word_scores: DataFrame, k: int = 20, key: str = "example_id") -> DataFrame:
    """The ``k`` words with the largest absolute score per example; ties go to the earlier word.

    ``supports`` is ``benign`` for a positive score, else ``malicious``.
    """
    order = Window.partitionBy(key).orderBy(F.abs("score").desc(), F.col("first_pos").asc())
    ranked = word_scores.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)
    return ranked.select(
        key,
        "rank",
        "word",
        "score",
        F.when(F.col("score") > 0, F.lit("benign")).otherwise(F.lit("malicious")).alias("supports"),
    )

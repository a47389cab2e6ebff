"""Attribution jobs: per-token scores of explained examples to word scores and top words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainsift.operators.explain import error_words, merge_subwords, top_attributions, word_attributions as merge_words
from domainsift.tables import read_table


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    # One exchange on the example key serves the de-duplication and every later per-example step.
    tokens = read_table(spark, data_dir, "token_scores").repartition("example_id").dropDuplicates(["example_id", "pos"])
    return merge_words(merge_subwords(tokens))


def word_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-word scores of every explained example, repeated words summed."""
    return _words(spark, data_dir)


def explain_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most influential words of every explained example, marked benign or malicious."""
    return top_attributions(_words(spark, data_dir), k=20)


def explain_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that most pushed each model's wrong predictions.

    Examples whose validation rows disagree on the label or the prediction are left out.
    """
    model = ["modality", "task", "model"]
    explained = read_table(spark, data_dir, "token_scores").select("example_id", *model).distinct()
    logits = read_table(spark, data_dir, "val_logits").filter(F.col("logits").isNotNull())
    predicted = (F.col("logits")[1] > F.col("logits")[0]).cast("int")
    outcomes = logits.join(explained, ["example_id", *model], "left_semi").groupBy("example_id", *model).agg(
        F.min("label").alias("label"), F.max("label").alias("other_label"),
        F.min(predicted).alias("predicted"), F.max(predicted).alias("other_predicted"),
    )
    wrong = outcomes.filter("label = other_label and predicted = other_predicted and label != predicted")
    return error_words(_words(spark, data_dir), wrong.select("example_id", *model, "label"), model)


# ------------------------------------------ the same results as DuckDB SQL, for tests

_WORDS_SQL = r"""
WITH t AS (
  SELECT DISTINCT ON (example_id, pos) example_id, pos, token, score FROM token_scores
), k AS (
  SELECT * FROM t
  WHERE token NOT IN ('[CLS]', '[SEP]', '[PAD]', '[UNK]', '[MASK]') AND regexp_matches(token, '[\p{L}\p{Nd}_]')
), s AS (
  SELECT *, CASE WHEN starts_with(token, '##') AND row_number() OVER (PARTITION BY example_id ORDER BY pos) > 1
                 THEN 0 ELSE 1 END AS is_start,
         CASE WHEN starts_with(token, '##') THEN substr(token, 3) ELSE token END AS piece
  FROM k
), n AS (
  SELECT *, sum(is_start) OVER (PARTITION BY example_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS word_no
  FROM s
), w AS (
  SELECT example_id, word_no, string_agg(piece, '' ORDER BY pos) AS word, sum(score) AS score, min(pos) AS first_pos
  FROM n GROUP BY example_id, word_no
), m AS (
  SELECT example_id, word, sum(score) AS score, CAST(min(first_pos) AS INTEGER) AS first_pos FROM w GROUP BY ALL
)
SELECT example_id, word, score, first_pos FROM (
  SELECT *, max(length(word)) OVER (PARTITION BY example_id) AS longest FROM m
) WHERE length(word) > 1 OR longest <= 1
"""

# Whole-word scores of every explained example.
WORD_ATTRIBUTIONS_SQL = _WORDS_SQL

# Top 20 words per example by absolute score.
EXPLAIN_TOP_WORDS_SQL = f"""
SELECT example_id, CAST(rank AS INTEGER) AS rank, word, score,
       CASE WHEN score > 0 THEN 'benign' ELSE 'malicious' END AS supports
FROM (
  SELECT *, row_number() OVER (PARTITION BY example_id ORDER BY abs(score) DESC, first_pos) AS rank
  FROM ({_WORDS_SQL})
) WHERE rank <= 20
"""

# Top 20 words behind the wrong predictions of each model.
EXPLAIN_MODEL_ERRORS_SQL = f"""
WITH p AS (SELECT example_id, modality, task, model, label, CASE WHEN logits[2] > logits[1] THEN 1 ELSE 0 END AS predicted
           FROM val_logits WHERE logits IS NOT NULL),
x AS (SELECT example_id, modality, task, model, min(label) AS label FROM p
      GROUP BY ALL HAVING count(DISTINCT (label, predicted)) = 1 AND min(label) <> min(predicted)),
e AS (SELECT DISTINCT x.* FROM x JOIN token_scores USING (example_id, modality, task, model)),
s AS (SELECT modality, task, model, CASE WHEN label = 1 THEN 'missed' ELSE 'false_alarm' END AS error, word,
             count(*) AS examples, sum(CASE WHEN label = 1 THEN score ELSE -score END) AS push
      FROM e JOIN ({_WORDS_SQL}) USING (example_id) GROUP BY ALL)
SELECT modality, task, model, error, CAST(rank AS INTEGER) AS rank, word, examples, push FROM (
  SELECT *, row_number() OVER (PARTITION BY modality, task, model, error ORDER BY push DESC, word) AS rank FROM s WHERE push > 0
) WHERE rank <= 20
"""

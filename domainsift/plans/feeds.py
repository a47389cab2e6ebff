"""Jobs over the domain lists: splits, shards, vocabularies, encodings and length statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainsift.operators import tokens
from domainsift.operators.sampling import assign_batches, split_random, split_stratified as stratify
from domainsift.operators.sketches import approx_distinct, approx_quantiles
from domainsift.plans.datasets import BENIGN_FEEDS, DOMAIN_TASKS
from domainsift.session import materialize, new_output_path
from domainsift.tables import read_table

# Feeds whose names make up the vocabulary training text.
VOCAB_FEEDS = ("benign_a", "dga")
# Sequence limit for bare names.
NAME_MAX_LENGTH = 32
TRIGRAM = 3


def feed_label(feed: str = "feed"):
    """0 for the benign lists, 1 for every other list."""
    return F.when(F.col(feed).isin(*BENIGN_FEEDS), F.lit(0)).otherwise(F.lit(1)).cast("tinyint")


def task_lines(feed_entries: DataFrame, tasks=DOMAIN_TASKS) -> DataFrame:
    """``task, line_no, label, domain_name`` for each task: both benign lists and the task's list."""
    per_task = [
        feed_entries.filter(F.col("feed").isin(*BENIGN_FEEDS, task)).select(
            F.lit(task).alias("task"), "line_no", feed_label().alias("label"), "domain_name"
        )
        for task in tasks
    ]
    out = per_task[0]
    for df in per_task[1:]:
        out = out.unionByName(df)
    return out


def vocab_text(feed_entries: DataFrame) -> DataFrame:
    return feed_entries.filter(F.col("feed").isin(*VOCAB_FEEDS) & F.col("domain_name").isNotNull())


def _feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_entries")


# ---------------------------------------------------------------- splits


def split_train_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every geolocation record as 'train' or 'val', with exactly ceil(0.2 N) 'val' rows."""
    geo = read_table(spark, data_dir, "geo_docs").select("line_no")
    return split_random(geo, "line_no", fraction=0.2).select("line_no", "split")


def split_stratified(spark: SparkSession, data_dir: str, fraction: float = 0.2) -> DataFrame:
    """Per task, bare-name lines split with exact per-class validation quotas."""
    lines = task_lines(_feeds(spark, data_dir)).drop("domain_name")
    return stratify(lines, "label", "line_no", fraction=fraction, by=["task"]).select("task", "line_no", "label", "split")


def assign_training_shards(
    spark: SparkSession, data_dir: str, epochs: int = 3, shards: int = 2, batch_size: int = 512
) -> DataFrame:
    """Per-epoch shuffled shard and batch of every line, written partitioned by epoch and shard."""
    lines = _feeds(spark, data_dir).select("line_no")
    out = assign_batches(lines, "line_no", epochs, shards, batch_size).select("epoch", "line_no", "position", "shard", "batch")
    path = new_output_path(spark, "training_shards")
    out.write.mode("errorifexists").partitionBy("epoch", "shard").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select(F.col("epoch").cast("int"), "line_no", "position", F.col("shard").cast("int"), "batch")


# ---------------------------------------------------------- vocabularies


def char_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character vocabulary of the training names."""
    return tokens.build_vocab(vocab_text(_feeds(spark, data_dir)), "domain_name", "char")


def trigram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character-trigram vocabulary of the training names."""
    return tokens.build_vocab(vocab_text(_feeds(spark, data_dir)), "domain_name", "ngram", TRIGRAM)


def _encode(spark: SparkSession, data_dir: str, strategy: str) -> DataFrame:
    feeds = _feeds(spark, data_dir)
    vocab = materialize(tokens.build_vocab(vocab_text(feeds), "domain_name", strategy, TRIGRAM), f"{strategy}_vocabulary")
    rows = feeds.filter(F.col("domain_name").isNotNull()).select("line_no", "domain_name", feed_label().alias("label"))
    enc = tokens.encode(rows, vocab, "domain_name", "line_no", NAME_MAX_LENGTH, strategy, TRIGRAM, keep=["label"])
    return enc.select("line_no", "input_ids", "attention_mask", "label")


def encode_char_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed name as 32 character ids and an attention mask."""
    return _encode(spark, data_dir, "char")


def encode_trigram_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed name as 32 character-trigram ids and an attention mask."""
    return _encode(spark, data_dir, "ngram")


# ------------------------------------------------------ length statistics


def _length_hist(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens.length_histogram(_feeds(spark, data_dir), ["feed"], "domain_name")


def token_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: rows, mean and percentiles of name length in characters."""
    return tokens.token_length_stats(_length_hist(spark, data_dir), ["feed"])


def token_length_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: 200 points of the Gaussian kernel density of name lengths."""
    return tokens.token_length_density(_length_hist(spark, data_dir), ["feed"])


def truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: how many names exceed the 32-token limit as characters and as trigrams."""
    return tokens.truncation_report(_length_hist(spark, data_dir), ["feed"], NAME_MAX_LENGTH, TRIGRAM)


def approx_distinct_names_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: exact line count and a sketch estimate of distinct names."""
    return approx_distinct(_feeds(spark, data_dir), ["feed"], "domain_name").select("feed", F.col("lines").cast("bigint"), "distinct_estimate")


def approx_name_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: median and tail name lengths from a quantile sketch."""
    lengths = _feeds(spark, data_dir).select("feed", F.length("domain_name").alias("length"))
    return approx_quantiles(lengths, ["feed"], "length", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


# ------------------------------------------ the same results as DuckDB SQL, for tests

_VOCAB_TEXT_SQL = "SELECT domain_name FROM feed_entries WHERE feed IN ('benign_a', 'dga') AND domain_name IS NOT NULL"
_CHAR_UNITS_SQL = (
    f"SELECT DISTINCT unnest(string_split(domain_name, '')) AS token FROM ({_VOCAB_TEXT_SQL}) WHERE domain_name <> ''"
)
_TRIGRAM_UNITS_SQL = (
    f"SELECT DISTINCT substr(domain_name, i, 3) AS token FROM ({_VOCAB_TEXT_SQL}), "
    "LATERAL range(1, length(domain_name) - 1) AS r(i) WHERE length(domain_name) >= 3"
)


def _vocab_sql(units: str) -> str:
    return f"""
SELECT '<pad>' AS token, 0 AS token_id UNION ALL SELECT '<unk>', 1 UNION ALL
SELECT token, CAST(row_number() OVER (ORDER BY token) + 1 AS INTEGER) FROM ({units})
WHERE token NOT IN ('<pad>', '<unk>')
"""


# Character vocabulary of the training names.
CHAR_VOCABULARY_SQL = _vocab_sql(_CHAR_UNITS_SQL)
# Trigram vocabulary of the training names.
TRIGRAM_VOCABULARY_SQL = _vocab_sql(_TRIGRAM_UNITS_SQL)


def _encode_sql(vocab_sql: str, units_of_name: str) -> str:
    return f"""
WITH v AS ({vocab_sql}),
rows AS (SELECT line_no, domain_name, CAST(CASE WHEN feed IN ('benign_a', 'benign_b') THEN 0 ELSE 1 END AS TINYINT) AS label
         FROM feed_entries WHERE domain_name IS NOT NULL),
u AS (SELECT line_no, label, list_slice({units_of_name}, 1, 32) AS units FROM rows),
e AS (SELECT line_no, unnest(units) AS token, generate_subscripts(units, 1) AS pos FROM u),
j AS (SELECT e.line_no, e.pos, coalesce(v.token_id, 1) AS id FROM e LEFT JOIN v ON e.token = v.token),
g AS (SELECT u.line_no, u.label, coalesce(list(j.id ORDER BY j.pos) FILTER (WHERE j.id IS NOT NULL), []) AS got
      FROM u LEFT JOIN j USING (line_no) GROUP BY u.line_no, u.label)
SELECT line_no, CAST(got || list_transform(range(32 - len(got)), lambda i: 0) AS INTEGER[]) AS input_ids,
       CAST(list_transform(got || list_transform(range(32 - len(got)), lambda i: 0),
                           lambda x: CASE WHEN x <> 0 THEN 1 ELSE 0 END) AS INTEGER[]) AS attention_mask,
       label
FROM g
"""


_TRIGRAMS_OF_NAME = (
    "CASE WHEN length(domain_name) >= 3 THEN list_transform(range(1, length(domain_name) - 1), "
    "lambda i: substr(domain_name, i, 3)) ELSE [] END"
)
# Character ids of every listed name.
ENCODE_CHAR_SEQUENCES_SQL = _encode_sql(
    CHAR_VOCABULARY_SQL, "CASE WHEN domain_name = '' THEN [] ELSE string_split(domain_name, '') END"
)
# Trigram ids of every listed name.
ENCODE_TRIGRAM_SEQUENCES_SQL = _encode_sql(TRIGRAM_VOCABULARY_SQL, _TRIGRAMS_OF_NAME)

_LENGTHS_SQL = "SELECT feed, length(domain_name) AS len FROM feed_entries WHERE domain_name IS NOT NULL"

# Length statistics per feed.
TOKEN_LENGTH_STATS_SQL = f"""
SELECT feed, count(*) AS rows, round(avg(len), 2) AS mean,
       round(quantile_cont(len, 0.5), 2) AS p50, round(quantile_cont(len, 0.75), 2) AS p75,
       round(quantile_cont(len, 0.9), 2) AS p90, round(quantile_cont(len, 0.95), 2) AS p95,
       round(quantile_cont(len, 0.99), 2) AS p99, round(quantile_cont(len, 1.0), 2) AS p100
FROM ({_LENGTHS_SQL}) GROUP BY feed
"""

# Kernel density of name lengths per feed (brute force over every row).
TOKEN_LENGTH_DENSITY_SQL = f"""
WITH l AS ({_LENGTHS_SQL}),
s AS (SELECT feed, count(*) AS n, stddev_samp(len) AS sd, min(len) AS lo, max(len) AS hi FROM l GROUP BY feed
      HAVING count(*) >= 2 AND stddev_samp(len) > 0),
b AS (SELECT *, 0.8 * sd * pow(n, -0.2) AS bw FROM s),
g AS (SELECT feed, n, bw, CAST(p AS INTEGER) AS point, lo - 3 * bw + p * (hi - lo + 6 * bw) / 199 AS x
      FROM b, range(200) AS r(p))
SELECT g.feed, g.point, g.x, sum(exp(-0.5 * ((g.x - l.len) / g.bw) ^ 2)) / (g.n * g.bw * sqrt(2 * pi())) AS density
FROM g JOIN l USING (feed) GROUP BY g.feed, g.point, g.x, g.n, g.bw
"""

# Names over the 32-token limit per feed.
TRUNCATION_REPORT_SQL = f"""
SELECT feed, 32 AS max_length, count(*) AS rows, count(*) FILTER (WHERE len > 32) AS over_char,
       count(*) FILTER (WHERE len > 34) AS over_trigram,
       count(*) FILTER (WHERE len > 32) / count(*) AS share_char,
       count(*) FILTER (WHERE len > 34) / count(*) AS share_trigram
FROM ({_LENGTHS_SQL}) GROUP BY feed
"""

# Validation split of every geolocation record (seed 42).
SPLIT_TRAIN_VALIDATION_SQL = """
SELECT line_no, CASE WHEN row_number() OVER (ORDER BY md5('42:split:' || CAST(line_no AS VARCHAR)), line_no)
                          <= ceil(0.2 * count(*) OVER ()) THEN 'val' ELSE 'train' END AS split
FROM geo_docs
"""

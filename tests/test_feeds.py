import math

import pytest
from pyspark.sql import functions as F

from domainsift.operators import tokens
from domainsift.operators.sampling import assign_batches, split_random
from domainsift.plans import feeds
from tests.oracle import assert_matches, duck

ORACLES = [
    (feeds.char_vocabulary, feeds.CHAR_VOCABULARY_SQL),
    (feeds.trigram_vocabulary, feeds.TRIGRAM_VOCABULARY_SQL),
    (feeds.encode_char_sequences, feeds.ENCODE_CHAR_SEQUENCES_SQL),
    (feeds.encode_trigram_sequences, feeds.ENCODE_TRIGRAM_SEQUENCES_SQL),
    (feeds.token_length_stats, feeds.TOKEN_LENGTH_STATS_SQL),
    (feeds.token_length_density, feeds.TOKEN_LENGTH_DENSITY_SQL),
    (feeds.truncation_report, feeds.TRUNCATION_REPORT_SQL),
    (feeds.split_train_validation, feeds.SPLIT_TRAIN_VALIDATION_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_feed_jobs_match_sql(spark, sf, job, sql):
    assert_matches(job(spark, sf), sf, sql)


def test_vocab_and_encoding_hand_cases(spark):
    train = spark.createDataFrame([("abab",), ("bc",)], "t string")
    chars = {r.token: r.token_id for r in tokens.build_vocab(train, "t", "char").collect()}
    assert chars == {"<pad>": 0, "<unk>": 1, "a": 2, "b": 3, "c": 4}
    rows = spark.createDataFrame([(1, "abz")], "id long, t string")
    enc = tokens.encode(rows, tokens.build_vocab(train, "t", "char"), "t", "id", 5).first()
    assert enc.input_ids == [2, 3, 1, 0, 0] and enc.attention_mask == [1, 1, 1, 0, 0]
    tri = tokens.build_vocab(train, "t", "ngram", 3)
    assert {r.token: r.token_id for r in tri.collect()} == {"<pad>": 0, "<unk>": 1, "aba": 2, "bab": 3}
    rows = spark.createDataFrame([(1, "ababx"), (2, "bc")], "id long, t string")
    got = {r.id: r.input_ids for r in tokens.encode(rows, tri, "t", "id", 5, "ngram", 3).collect()}
    assert got == {1: [2, 3, 1, 0, 0], 2: [0, 0, 0, 0, 0]}


def test_length_stats_example(spark):
    df = spark.createDataFrame([("a",), ("ab",), ("abcdefghij",)], "t string").withColumn("g", F.lit(1))
    r = tokens.token_length_stats(tokens.length_histogram(df, ["g"], "t"), ["g"]).first()
    assert (r.mean, r.p50, r.p90) == (4.33, 2.0, 8.4)


def test_stratified_split_quotas(spark, sf):
    out = feeds.split_stratified(spark, sf)
    for task in ("dga", "malware", "phishing"):
        part = out.filter(F.col("task") == task)
        n = part.count()
        val = part.filter(F.col("split") == "val").count()
        assert val == math.ceil(0.2 * n)


def test_splits_do_not_depend_on_partitioning(spark, sf):
    geo = spark.read.parquet(f"{sf}/geo_docs.parquet").select("line_no")
    a = sorted(split_random(geo, "line_no").collect())
    b = sorted(split_random(geo.repartition(5), "line_no").collect())
    assert a == b


def test_shards_laws(spark, sf):
    out = feeds.assign_training_shards(spark, sf)
    n = spark.read.parquet(f"{sf}/feed_entries.parquet").count()
    per_epoch = out.groupBy("epoch").agg(F.count("*").alias("c"), F.countDistinct("line_no").alias("d")).collect()
    assert all(r.c == n and r.d == n for r in per_epoch) and len(per_epoch) == 3
    sizes = out.groupBy("epoch", "shard").count().collect()
    assert max(r["count"] for r in sizes) - min(r["count"] for r in sizes) <= 1
    batches = out.groupBy("epoch", "shard", "batch").count().collect()
    assert max(r["count"] for r in batches) <= 512


def test_batches_small_case(spark):
    df = spark.range(5).withColumnRenamed("id", "k")
    rows = assign_batches(df, "k", epochs=1, shards=2, batch_size=2).collect()
    assert sorted(r.position for r in rows) == [0, 1, 2, 3, 4]
    assert sorted((r.shard, r.batch) for r in rows) == [(0, 0), (0, 0), (0, 1), (1, 0), (1, 0)]


def test_sketches_within_bounds(spark, sf):
    est = {r.feed: r for r in feeds.approx_distinct_names_per_feed(spark, sf).collect()}
    exact = duck(sf, "SELECT feed, count(*) AS lines, count(DISTINCT domain_name) AS d FROM feed_entries GROUP BY feed")
    for _, row in exact.iterrows():
        r = est[row.feed]
        assert r.lines == row.lines
        if row.d < 100:
            assert r.distinct_estimate == row.d
        else:
            assert abs(r.distinct_estimate - row.d) <= 0.05 * row.d
    lengths = duck(sf, "SELECT feed, length(domain_name) AS l FROM feed_entries WHERE domain_name IS NOT NULL")
    for r in feeds.approx_name_length_quantiles(spark, sf).collect():
        ls = sorted(lengths[lengths.feed == r.feed].l)
        n = len(ls)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = ls[max(0, math.floor((q - 0.01) * n) - 1)]
            hi = ls[min(n - 1, math.ceil((q + 0.01) * n))]
            assert lo <= v <= hi


def test_encoding_by_join_gives_the_same_ids(spark):
    # Made-up names: unknown characters, an emoji, empty, null, and longer than the limit.
    rows = spark.createDataFrame([(1, "abcab"), (2, "xy\U0001f600a"), (3, ""), (4, None), (5, "abcabcabc")], "id long, t string")
    for strategy in tokens.STRATEGIES:
        vocab = tokens.build_vocab(rows.filter("id = 1"), "t", strategy)
        by_lookup = tokens.encode(rows, vocab, "t", "id", 6, strategy)
        by_join = tokens.encode(rows, vocab, "t", "id", 6, strategy, max_lookup=1)
        assert by_lookup.dtypes == by_join.dtypes
        assert sorted(by_lookup.collect()) == sorted(by_join.collect())
        assert "Exchange" not in by_lookup._jdf.queryExecution().executedPlan().toString()

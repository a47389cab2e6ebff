"""A model from a file, and verdicts over several kinds of records."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from domainsift.operators.own_model import quality_report, score_with_file
from domainsift.plans import verdicts


@pytest.fixture(scope="module")
def model(tmp_path_factory):
    """A made-up network over ten token ids."""
    draw = np.random.default_rng(1)
    held = dict(embedding=draw.normal(size=(10, 3)), weight=draw.normal(size=(3, 2)), bias=draw.normal(size=2))
    path = str(tmp_path_factory.mktemp("own") / "network.npz")
    np.savez(path, **held)
    return path, held


def test_scores_equal_direct_computation(spark, model):
    path, held = model
    draw = np.random.default_rng(2)
    rows = [(i, [int(x) for x in draw.integers(10, size=i % 7)], i % 2) for i in range(200)]
    table = spark.createDataFrame(rows, "id long, ids array<int>, label int").repartition(5)
    found = {r.id: r for r in score_with_file(table, "ids", 6, path, ["id", "label"]).collect()}
    assert len(found) == len(rows)
    for i, ids, _ in rows:
        benign, malicious = np.maximum(held["embedding"][ids].sum(0), 0) @ held["weight"] + held["bias"]
        assert math.isclose(found[i].probability, math.exp(malicious) / (math.exp(benign) + math.exp(malicious)), rel_tol=1e-9)
        assert found[i].prediction == (malicious > benign)


def test_a_loader_of_another_format(spark, model):
    def load(path):
        return lambda ids, mask: np.stack([mask.sum(1) * 0, ids.sum(1) - 5.0], 1)

    table = spark.createDataFrame([(1, [1, 2]), (2, [9]), (3, [5])], "id long, ids array<int>")
    found = {r.id: (round(r.probability, 6), r.prediction) for r in score_with_file(table, "ids", 4, model[0], ["id"], load).collect()}
    assert found == {1: (0.119203, 0), 2: (0.982014, 1), 3: (0.5, 0)}


def test_quality_report(spark):
    rows = [("a", 1, 0.9, 1), ("a", 0, 0.8, 1), ("a", 1, 0.7, 1), ("a", 0, 0.1, 0), ("b", 1, 0.2, 0)]
    scored = spark.createDataFrame(rows, "kind string, label int, probability double, prediction int")
    a, b = quality_report(scored, ["kind"]).orderBy("kind").collect()
    assert (a.accuracy, a.precision, a.recall, a.roc_auc) == (0.75, 2 / 3, 1.0, 0.75) and math.isclose(a.f1, 0.8)
    assert (b.accuracy, b.f1, b.roc_auc) == (0.0, 0.0, None)


def test_each_kind_of_record_has_one_vote(spark):
    # Made-up verdicts on domains known from one, two and three kinds of records.
    rows = [("rdap", "one", 0.9), ("rdap", "one", 0.5), ("rdap", "two", 1.0), ("dns", "two", 0.0), ("dns", "two", 0.2),
            ("rdap", "all", 0.3), ("dns", "all", 0.6), ("geo", "all", 0.9), ("geo", "all", 0.9), ("geo", "half", 0.5)]
    found = verdicts.combine_verdicts(spark.createDataFrame(rows, "modality string, domain string, probability double")).collect()
    assert {r.domain: (r.rdap_records, r.dns_records, r.geo_records, round(r.probability, 9), r.prediction) for r in found} == {
        "one": (2, 0, 0, 0.7, 1), "two": (1, 2, 0, 0.55, 1), "all": (1, 1, 2, 0.6, 1), "half": (0, 0, 1, 0.5, 0)}


def test_combined_verdicts_beat_the_common_label(spark, sf):
    found = verdicts.combined_domain_verdicts(spark, sf).persist()
    assert found.columns == ["domain", "rdap_records", "dns_records", "geo_records", "probability", "prediction"]
    assert found.count() == found.select("domain").distinct().count()
    assert found.filter("probability not between 0 and 1 or rdap_records + dns_records + geo_records = 0").count() == 0
    geo = spark.read.parquet(f"{sf}/geo_docs.parquet").filter("source in ('benign', 'malware') and domain_name is not null")
    named = geo.withColumn("domain", F.regexp_replace(F.lower("domain_name"), "^[w.]+", "")).groupBy("domain")
    labels = named.agg(F.min("source").alias("low"), F.max("source").alias("high"), F.count("*").alias("n")).filter("low = high")
    both = found.join(labels, "domain").filter("rdap_records + dns_records = 0 and n = geo_records")
    row = both.selectExpr("avg(int(prediction = int(low = 'malware'))) as right", "avg(int(low = 'malware')) as bad").first()
    assert row.right > max(row.bad, 1 - row.bad)

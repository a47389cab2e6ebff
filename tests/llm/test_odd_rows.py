"""Every corpus operator on empty tables, null columns, repeated rows and clashing column names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from domainsift.llm import (
    cotraining, decontaminate, language, packing, passages, quality_rules, sharding, simhash, suffixes, token_totals,
)
from domainsift.llm.queries import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Made-up documents: nulls in each column, no words, one long word, ties and repeated rows.
ROWS = [
    (1, "one two three four five six seven eight", "en", "a", 10),
    (1, "one two three four five six seven eight", "en", "a", 10),
    (1, "another text under the same id", "en", None, 10),
    (None, "one two three four five six seven eight", None, "a", None),
    (None, None, None, None, None),
    (2, None, "en", "a", 0),
    (3, "", "fr", "b", 0),
    (4, " \n\t ", "fr", "b", 3),
    (5, "x" * 50_000, "fr", "b", 50_000),
    (6, "le la les " * 5_000, "fr", "b", 50_000),
    (7, "... 123 ---", "fr", "b", 11),
]
CLASHING = ["part", "runs", "spans", "anchor", "start", "length", "hit", "first", "kept", "n_removed", "n_words",
            "fingerprint", "shard", "slot", "size", "group", "score", "lang_pred", "trusted", "label", "fold", "item_id"]


def benchmark(spark, rows=((1, "three four five six seven eight"), (2, None), (None, "few words"))):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def labels(spark, rows=((1, 1, 0), (5, 0, 0), (6, 1, None), (None, 1, 0), (3, None, None), (1, 1, 0))):
    return spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int")


OPERATORS = {
    "simhash": lambda s, d: simhash.near_duplicates(d),
    "simhash_drop": lambda s, d: simhash.drop_near_duplicates(d),
    "passages": lambda s, d: passages.remove_repeated_passages(d),
    "suffixes": lambda s, d: suffixes.remove_earlier_strings(d),
    "packing": lambda s, d: packing.pack_pieces(packing.token_pieces(d, tokenizer_path())),
    "sharding": lambda s, d: sharding.assign_shards(d),
    "rules": lambda s, d: quality_rules.quality_rules(d, labels(s)),
    "language": lambda s, d: language.identify_language(d, language.train_language_model(d)),
    "quality": lambda s, d: cotraining.score_quality(d, cotraining.train_quality_model(d, labels(s))),
    "tokens": lambda s, d: token_totals.count_tokens(d, tokenizer_path(), "v1"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    docs = spark.createDataFrame(ROWS, SCHEMA).withColumns({c: F.lit("given") for c in CLASHING})
    expected = {"simhash_drop": 6, "packing": None}.get(name, len(ROWS))
    found = OPERATORS[name](spark, docs).collect()
    assert len(found) == expected or expected is None and len(found) >= len(ROWS)
    assert OPERATORS[name](spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_decontamination_of_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).withColumns({c: F.lit("given") for c in CLASHING})
    found = decontaminate.benchmark_matches(docs, benchmark(spark)).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1), (1, 1), (None, 1)]
    assert decontaminate.drop_contaminated(docs, benchmark(spark)).count() == len(ROWS) - 3
    assert decontaminate.drop_contaminated(docs, benchmark(spark, [])).count() == len(ROWS)


def test_thousands_of_texts_without_an_id_stay_apart(spark):
    # Made-up texts: every other one ends in a passage that the others don't have.
    texts = [" ".join(f"w{i}x{j}" for j in range(40)) + (" shared" * 60 if i % 2 else "") for i in range(6_000)]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string").repartition(8)
    short = docs.withColumn("text", F.substring_index("text", " ", 4))
    assert simhash.drop_near_duplicates(short).count() == len(texts)
    docs = docs.withColumn("__clean", ~F.col("text").endswith("shared"))
    for remove in (passages.remove_repeated_passages, suffixes.remove_earlier_strings):
        found = remove(docs).groupBy("__clean").agg(F.count_if(F.col("n_removed") > 0).alias("cut")).collect()
        cut = {r["__clean"]: r["cut"] for r in found}
        assert cut[True] == 0 < cut[False]


def test_pipeline_stages_chain_on_odd_rows(spark, tmp_path):
    benchmark(spark).write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, rows in (("odd", ROWS), ("none", [])):
        docs = spark.createDataFrame(rows, SCHEMA)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, str(tmp_path))
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
        assert (packed.count() > 0) == (name == "odd")


def test_numbers_are_in_no_language(spark):
    labelled = spark.createDataFrame([(i, "der die das" if i % 2 else "the of and", "de" if i % 2 else "en") for i in range(9)], "doc_id long, text string, lang string")
    texts = ["½ 12 ²", "12", "²", "the ½"]
    found = language.identify_language(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), language.train_language_model(labelled))
    assert [(r.lang_pred, r.score > 0) for r in found.orderBy("doc_id").collect()] == [("und", False)] * 3 + [("en", True)]

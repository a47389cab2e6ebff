"""Edge cases of parsing and estimates that small test tables do not hold."""

from pyspark.sql import functions as F

from domainsift.functions.jsondoc import is_json_object
from domainsift.operators.sketches import approx_distinct
from domainsift.plans import evaluation, streams
from domainsift.sources.runlogs import parse_log_time


def test_only_whole_json_objects_pass(spark):
    # Deliberately malformed lines, made up for the test.
    lines = {'{"a":1}': True, ' {"a":{"b":[1,"}]"]}} ': True, "{}": True, '{"a":1}]': False, '{"a":1}] junk': False,
             "{'a':1}": False, '{"a":1}}': False, '{"a":1},{"b":2}': False, "[1]": False, "": False, '{"a":1,"a":2}': False}
    df = spark.createDataFrame([(k,) for k in lines], "doc string")
    assert {r[0]: r[1] for r in df.select("doc", is_json_object(F.col("doc"))).collect()} == lines


def test_empty_names_count_as_distinct(spark):
    df = spark.createDataFrame([("f", ""), ("f", "a"), ("f", "b"), ("f", None), ("g", None)], "feed string, name string")
    assert {r.feed: r.distinct_estimate for r in approx_distinct(df, ["feed"], "name").collect()} == {"f": 3, "g": 0}


def test_log_times_have_no_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = spark.createDataFrame([("2025-03-09 02:30:00",)], "t string").select(parse_log_time(F.col("t")).cast("string"))
        assert found.first()[0] == "2025-03-09 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_approximate_auc_ranks_large_margins(spark, tmp_path):
    rows = [("d", "t", "m", y, [0.0, s]) for y, s in ((0, 60.0), (1, 80.0), (0, -90.0), (1, -70.0))]
    spark.createDataFrame(rows, "modality string, task string, model string, label tinyint, logits array<double>").write.parquet(
        f"{tmp_path}/val_logits.parquet"
    )
    assert evaluation.approx_roc_auc(spark, str(tmp_path)).first().auc_estimate == 0.75


def test_stream_resumes_from_its_state_folder(spark, sf, tmp_path):
    first = streams.stream_run_log_monitor(spark, sf, state_dir=str(tmp_path)).collect()
    again = streams.stream_run_log_monitor(spark, sf, state_dir=str(tmp_path)).collect()
    assert sorted(first) == sorted(again) and len(list((tmp_path / "_checkpoint" / "commits").glob("[0-9]*"))) >= 1

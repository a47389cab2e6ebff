from pyspark.sql import functions as F

from domainsift.operators.sampling import balance_classes, stratified_quotas
from domainsift.operators.serialize import geo_text
from domainsift.plans import datasets
from domainsift.sources.labeled import read_labeled_text, write_dataset
from tests.oracle import assert_matches


def test_geo_text_matches_sql(spark, sf):
    assert_matches(datasets.render_geo_text(spark, sf), sf, datasets.GEO_TEXT_SQL)


def test_geo_training_set_matches_sql(spark, sf):
    assert_matches(datasets.build_geo_training_set(spark, sf), sf, datasets.GEO_TRAINING_SET_SQL)


def test_domain_training_set_matches_sql(spark, sf):
    assert_matches(datasets.build_domain_training_set(spark, sf), sf, datasets.DOMAIN_TRAINING_SET_SQL)


def test_geo_text_hand_case(spark):
    # Made-up record: country fallback, an entry without geo and the discarded NA code.
    rows = [("cdn.example", [
        {"geo": {"country": "Peru", "country_code": None, "region": None, "city": "Lima", "timezone": "America/Lima"}},
        {"geo": {"country": "", "country_code": "DE", "region": None, "city": None, "timezone": None}},
        {"geo": None},
        {"geo": {"country": None, "country_code": "NA", "region": None, "city": "Lima", "timezone": None}},
    ])]
    schema = ("domain_name string, ip_data array<struct<geo: struct<country: string, country_code: string, "
              "region: string, city: string, timezone: string>>>")
    df = spark.createDataFrame(rows, schema)
    text = df.select(geo_text(F.col("domain_name"), F.col("ip_data"))).first()[0]
    assert text == ("[CLS] domain: cdn.example [SEP] ip_count: 4 [SEP] countries: DE, Peru [SEP] regions: NA "
                    "[SEP] cities: Lima [SEP] timezones: America/Lima [SEP]")


def test_balance_and_quotas(spark):
    df = spark.createDataFrame([(i, 1 if i < 3 else 0) for i in range(10)], "id long, label int")
    out = balance_classes(df, "label", "id").groupBy("label").count().collect()
    assert sorted((r["label"], r["count"]) for r in out) == [(0, 3), (1, 3)]
    assert stratified_quotas({0: 7, 1: 3}, 0.25) == {0: 2, 1: 1}


def test_geo_training_set_does_not_depend_on_partitioning(spark, sf):
    geo = spark.read.parquet(f"{sf}/geo_docs.parquet")
    a = datasets.build_geo_dataset(geo, "phishing").collect()
    b = datasets.build_geo_dataset(geo.repartition(7, "domain_name"), "phishing").collect()
    assert sorted(a) == sorted(b)


def test_equal_tables_give_equal_files(spark, tmp_path):
    rows = [(f"name{i}, \"{i % 7}\"", i % 2, i) for i in range(1000)]
    table = spark.createDataFrame(rows, "domain_name string, label int, position long")
    written = []
    for run, parts in enumerate((3, 11)):
        folder = tmp_path / str(run)
        write_dataset(table.repartition(parts), str(folder), order_by="position", rows_per_file=300)
        written.append([f.read_bytes() for f in sorted(folder.glob("part-*"))])
    assert written[0] == written[1] and len(written[0]) == 4
    names = [r.text for r in read_labeled_text(spark, str(tmp_path / "0"), "domain").collect()]
    assert sorted(names) == sorted(r[0] for r in rows)

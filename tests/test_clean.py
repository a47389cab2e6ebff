from domainsift.operators import clean


def test_flatten_blank_drop_and_fill(spark):
    # Made-up records with nested dates, blank strings and empty lists.
    rows = [
        ({"$oid": "a"}, "x.example", {"handle": " ", "registration_date": {"$date": "2020"}, "status": [], "dnssec": None}),
        ({"$oid": "b"}, "y.example", {"handle": "H", "registration_date": None, "status": ["ok"], "dnssec": True}),
    ]
    schema = ("_id struct<`$oid`: string>, domain_name string, rdap struct<handle: string, "
              "registration_date: struct<`$date`: string>, status: array<string>, dnssec: boolean>")
    df = spark.createDataFrame(rows, schema)
    flat = clean.flatten_records(df, root="rdap")
    assert flat.columns == ["domain_name", "handle", "registration_date.$date", "status", "dnssec"]
    blanked = clean.blank_to_null(flat)
    first = {r.domain_name: r for r in blanked.collect()}["x.example"]
    assert first["handle"] is None and first["status"] is None
    filled = clean.fill_flag(blanked, "dnssec")
    assert sorted(r.dnssec for r in filled.collect()) == [False, True]
    assert clean.empty_columns(blanked.filter("domain_name = 'x.example'")) == ["handle", "status", "dnssec"]


def test_featureless_union_and_align(spark):
    a = spark.createDataFrame([("n1", None, None), ("n2", "v", None)], "domain_name string, f1 string, f2 string")
    b = spark.createDataFrame([("n3", "w")], "domain_name string, f3 string")
    kept = clean.drop_featureless_rows(a, ["domain_name"])
    assert [r.domain_name for r in kept.collect()] == ["n2"]
    both = clean.label_and_union([(a, 0), (b, 1)])
    assert sorted(both.columns) == ["domain_name", "f1", "f2", "f3", "label"] and both.count() == 3
    left, right, report = clean.align_columns(a, b, trim="right")
    assert report == {"both": ["domain_name"], "left_only": ["f1", "f2"], "right_only": ["f3"]}
    assert right.columns == ["domain_name"]

"""Domains across lists and exports against nested loops."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from domainsift.operators.domains import lookalikes, matching_name
from domainsift.plans import domains


def plain(name):
    if not isinstance(name, str):
        return None
    return name.strip().lower().removeprefix("www.").removesuffix(".") or None


def one_slip(a, b):
    """All that one slip makes of ``a`` includes ``b``."""
    for i in range(len(a) + 1):
        if a[:i] + a[i + 1 :] == b or (len(b) == len(a) + 1 and b[:i] + b[i + 1 :] == a):
            return a != b
        if i < len(a) and len(a) == len(b) and a[:i] == b[:i] and a[i + 1 :] == b[i + 1 :]:
            return a != b
        if i + 1 < len(a) and a[:i] + a[i + 1] + a[i] + a[i + 2 :] == b:
            return a != b
    return False


def records(spark, folder):
    """(name, source) of all records, read one by one."""
    for table, column in (("feed_entries", "feed"), ("geo_docs", "source")):
        yield from ((plain(r[0]), r[1]) for r in spark.read.parquet(f"{folder}/{table}.parquet").select("domain_name", column).collect())
    for table in ("rdap_docs", "dns_docs"):
        for r in spark.read.parquet(f"{folder}/{table}.parquet").collect():
            try:
                doc = json.loads(r.doc)
            except ValueError:
                continue
            if isinstance(doc, dict):
                yield plain(doc.get("domain_name")), r.source


def test_names_match_after_trimming(spark):
    names = [" WWW.Shop.test. ", "www.www.a", "a..", ".", "www.", "", None, "\tx\n", "ww.x"]
    found = spark.createDataFrame([(n,) for n in names], "n string").select(matching_name(F.col("n"))).collect()
    assert [r[0] for r in found] == ["shop.test", "www.a", "a.", None, None, None, None, "x", "ww.x"]


def test_lookalikes_of_made_up_names(spark):
    genuine = ["paylink.test", "ab", "a", "aab", "éa", "x1.test"]
    suspects = ["paylnik.test", "paylink.test", "paylink.tes", "pajlink.test", "ppaylink.test", "pailnik.test", "ba", "b", "aba", "aé", "x2.test", "abcd"]
    tables = [spark.createDataFrame([(n,) for n in names], "n string") for names in (suspects, genuine)]
    found = {tuple(r) for r in lookalikes(*tables).collect()}
    assert found == {(a, b) for a in suspects for b in genuine if one_slip(a, b)}
    assert ("paylnik.test", "paylink.test") in found and ("pailnik.test", "paylink.test") not in found


def test_conflicts_and_lookalikes_equal_nested_loops(spark, data_root):
    folder = f"{data_root}/sf0.001"
    known = {}
    for name, source in records(spark, folder):
        if name:
            known.setdefault(name, []).append(source)
    benign = {"benign", "benign_a", "benign_b"}
    good = {n for n, s in known.items() if benign & set(s)}
    bad = {n: sorted(set(s) - benign) for n, s in known.items() if set(s) - benign}
    conflicts = {r.domain: (r.benign_records, r.malicious_records, r.sources) for r in domains.find_label_conflicts(spark, folder).collect()}
    counts = {n: sum(s in benign for s in known[n]) for n in good & set(bad)}
    assert conflicts == {n: (c, len(known[n]) - c, sorted(set(known[n]))) for n, c in counts.items()}
    found = {(r.domain, r.benign_domain): r.sources for r in domains.find_lookalike_domains(spark, folder).collect()}
    assert found == {(a, b): s for a, s in bad.items() for b in good if abs(len(a) - len(b)) < 2 and one_slip(a, b)}


def test_age_and_name_servers_of_made_up_names(spark, tmp_path):
    day = datetime(2024, 5, 10, 12)
    feeds = [(1, " WWW.a.test.", day), (2, "a.test", day - timedelta(days=9)), (3, "b.test", day), (4, None, day), (5, "a.test", None), (6, "c.test", day)]

    def rdap(name, date):
        return json.dumps({"domain_name": name, "rdap": {"registration_date": {"$date": date}}})

    registered = [(1, day, rdap("A.test", "2024-05-09T12:00:01Z")), (2, day, rdap("a.test", "2024-05-08T12:00:00.500Z")),
                  (3, day + timedelta(seconds=1), rdap("a.test", "2020-01-01T00:00:00Z")), (4, day, rdap("b.test", "2024-05-10T12:00:01Z")),
                  (5, day, rdap("c.test", "yesterday")), (6, day, "{"), (7, day - timedelta(days=10), rdap("a.test", "2024-05-01T00:00:00Z"))]
    hosts = [(1, day, '{"domain_name": "a.test", "dns": {"NS": {"z.x": {}, "b.x": {}}}}'), (2, day, '{"domain_name": 5, "dns": {}}'),
             (3, day, '{"domain_name": "b.test", "dns": {"NS": ["q", null]}}'), (4, day, '{"domain_name": "c.test", "dns": {}}')]
    spark.createDataFrame(feeds, "line_no long, domain_name string, listed_at timestamp_ntz").write.parquet(f"{tmp_path}/feed_entries.parquet")
    for name, rows in (("rdap", registered), ("dns", hosts)):
        table = spark.createDataFrame(rows, "line_no long, exported_at timestamp_ntz, doc string")
        table.withColumn("source", F.lit("benign")).write.parquet(f"{tmp_path}/{name}_docs.parquet")
    found = [tuple(r) for r in domains.enrich_listed_domains(spark, str(tmp_path)).orderBy("line_no").collect()]
    assert found == [(1, 2, 1, 1, ["z.x", "b.x"]), (2, 7, None, 0, None), (3, 4, 3, -1, ["q", None]), (4, None, None, None, None),
                     (5, None, None, None, None), (6, 5, 4, None, None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_what_was_known_at_listing(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    history = {}
    for kind in ("rdap", "dns"):
        for r in spark.read.parquet(f"{folder}/{kind}_docs.parquet").collect():
            try:
                doc = json.loads(r.doc or "")
            except ValueError:
                continue
            if isinstance(doc, dict) and plain(doc.get("domain_name")):
                history.setdefault((kind, plain(doc["domain_name"])), []).append((r.exported_at, r.line_no, doc.get(kind) or {}))
    found = {r.line_no: r for r in domains.enrich_listed_domains(spark, folder).collect()}
    lines = spark.read.parquet(f"{folder}/feed_entries.parquet").collect()
    assert len(found) == len(lines)
    for line in lines:
        r, age, hosts = found[line.line_no], None, None
        latest = [max((h for h in history.get((k, plain(line.domain_name)), ()) if line.listed_at and h[0] <= line.listed_at),
                      key=lambda h: h[:2], default=None) for k in ("rdap", "dns")]
        assert (r.rdap_line_no, r.dns_line_no) == tuple(x and x[1] for x in latest)
        if latest[0] and (latest[0][2].get("registration_date") or {}).get("$date"):
            date = datetime.fromisoformat(latest[0][2]["registration_date"]["$date"].removesuffix("Z"))
            age = (line.listed_at - date) // timedelta(days=1)
        if latest[1] and latest[1][2].get("NS") is not None:
            hosts = list(latest[1][2]["NS"])
        assert (r.age_days, r.name_servers) == (age, hosts)


def clusters(hosts, malicious):
    """Union-find over domains that share a host which is no hub: {domain: (cluster, domains, malicious)}."""
    parent = {d: d for d in hosts}

    def top(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for host in set().union(*hosts.values()):
        users = [d for d in hosts if host in hosts[d]]
        if len(users) <= 10 or 100 * len(users) <= len(hosts):
            for d in users:
                a, b = sorted((top(users[0]), top(d)))
                parent[b] = a
    groups = {}
    for d in hosts:
        groups.setdefault(top(d), []).append(d)
    return {d: (c, len(g), len(malicious & set(g))) for c, g in groups.items() if len(g) > 1 for d in g}


def test_clusters_of_made_up_domains(spark, tmp_path):
    def dns(name, ns):
        return json.dumps({"domain_name": name, "dns": {"NS": ns}})

    def rdap(name, ns):
        return json.dumps({"domain_name": name, "rdap": {"nameservers": ns}})

    # A host with 11 users is a hub among 19 domains; one with 10 is not.
    hub = [(dns(f"h{i:02}.test", {"NS.hub.test.": {}}), "benign") for i in range(11)]
    dns_rows = [*hub, (dns("b.test", {"ns1.x": {}, "ns2.x": None}), "malware"), (dns("C.test.", ["NS2.x.", 5, None, ""]), "benign"),
                (dns("e.test", "ns1.x"), "benign"), (dns(7, {"ns1.x": {}}), "benign"), ("{", "benign"), (None, "benign")]
    rdap_rows = [(rdap("www.a.test", ["ns1.x"]), "benign"), (rdap("a.test", ["ns1.x"]), "phishing"), (rdap("d.test", {"ns1.x": 1}), "benign"),
                 (rdap("f.test", ["5", None]), "benign"), (rdap("g.test", None), "benign"), ('{"domain_name": "i.test"}', "benign")]
    for name, rows in (("rdap", rdap_rows), ("dns", dns_rows)):
        spark.createDataFrame(rows, "doc string, source string").write.parquet(f"{tmp_path}/{name}_docs.parquet")
    found = {r.domain: tuple(r)[1:] for r in domains.cluster_shared_infrastructure(spark, str(tmp_path)).collect()}
    assert found == {d: ("a.test", 3, 2) for d in ("a.test", "b.test", "c.test")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clusters_equal_union_find(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    hosts, malicious = {}, set()
    for kind, member in (("rdap", "nameservers"), ("dns", "NS")):
        for r in spark.read.parquet(f"{folder}/{kind}_docs.parquet").collect():
            try:
                doc = json.loads(r.doc or "")
            except ValueError:
                continue
            name = plain(doc.get("domain_name")) if isinstance(doc, dict) else None
            if name:
                held = (doc.get(kind) or {}).get(member)
                hosts.setdefault(name, set()).update(filter(None, map(plain, held or ())))
                malicious |= {name} if r.source != "benign" else set()
    rows = domains.cluster_shared_infrastructure(spark, folder).collect()
    found = {r.domain: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows) and found == clusters(hosts, malicious) and found

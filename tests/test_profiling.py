"""Profiling jobs checked against a plain-Python reading of the same export lines."""

import collections
import json
import math

import duckdb
import pytest

from domainsift.operators import profile as prof
from domainsift.sources.records import parse_docs
from domainsift.plans import profiling as P
from tests.oracle import assert_matches

SOURCES = ("benign", "malware", "phishing")


def _docs(path, table):
    rows = duckdb.connect().execute(f"SELECT line_no, source, doc FROM '{path}/{table}.parquet'").fetchall()
    out = []
    for line_no, source, doc in rows:
        try:
            d = json.loads(doc)
        except (ValueError, TypeError):
            continue
        if isinstance(d, dict):
            out.append((line_no, source, d))
    return out


def _leaves(obj, prefix=""):
    for k, v in obj.items():
        path = f"{prefix}{k}"
        if isinstance(v, dict) and v:
            yield from _leaves(v, path + ".")
        elif not isinstance(v, dict):
            yield path, v


def _rdap_cells(d):
    cells = {"domain_name": d.get("domain_name")} if "domain_name" in d else {}
    rdap = d.get("rdap")
    if isinstance(rdap, dict):
        for path, v in _leaves(rdap):
            if not any(part.startswith("_id") for part in path.split(".")):
                cells[path] = v
    return cells


def _dns_cells(d):
    cells = {"domain_name": d.get("domain_name")} if "domain_name" in d else {}
    dns = d.get("dns")
    if isinstance(dns, dict):
        cells.update(dns)
    return cells


def _rdap_missing(v):
    return v is None or (isinstance(v, str) and v.strip() == "") or (isinstance(v, list) and not v)


def _dns_missing(v):
    return v is None


KINDS = {"rdap": (_rdap_cells, _rdap_missing), "dns": (_dns_cells, _dns_missing)}


def _profile(path, root):
    cells_of, missing = KINDS[root]
    docs = _docs(path, f"{root}_docs")
    rows = collections.Counter(s for _, s, _ in docs)
    present = collections.Counter()
    seen = set()
    for _, s, d in docs:
        for col, v in cells_of(d).items():
            seen.add((col, s))
            if not missing(v):
                present[(col, s)] += 1
    columns = {c for c, _ in seen}
    return {(c, s): (rows[s], rows[s] - present[(c, s)]) for c in columns for s in SOURCES}, seen, docs


@pytest.mark.parametrize("root", ["rdap", "dns"])
def test_missing_profile(spark, sf, root):
    expect, _, _ = _profile(sf, root)
    job = getattr(P, f"{root}_missing_profile")
    got = {(r.column, r.source): (r.rows, r.missing) for r in job(spark, sf).collect()}
    assert got == expect


@pytest.mark.parametrize("root", ["rdap", "dns"])
def test_table_summary(spark, sf, root):
    expect, _, _ = _profile(sf, root)
    got = {r.source: (r.rows, r.columns, r.any_missing, r.all_missing) for r in getattr(P, f"{root}_table_summary")(spark, sf).collect()}
    for s in SOURCES:
        cols = [v for (c, src), v in expect.items() if src == s]
        assert got[s] == (cols[0][0], len(cols), sum(m > 0 for _, m in cols), sum(m == n for n, m in cols))


def _task_table(sf, root):
    expect, seen, _ = _profile(sf, root)
    out = {}
    for task in ("malware", "phishing"):
        cols = {c for c, s in seen if s in ("benign", task)}
        for c in cols:
            n0, a = expect[(c, "benign")]
            n1, cc = expect[(c, task)]
            out[(task, c)] = (a, n0 - a, cc, n1 - cc)
    return out


@pytest.mark.parametrize("root", ["rdap", "dns"])
def test_chi_square_and_effect_size(spark, sf, root):
    table = _task_table(sf, root)
    got = {(r.task, r.column): r for r in getattr(P, f"{root}_missing_chi_square")(spark, sf).collect()}
    assert set(got) == set(table)
    for key, (a, b, c, d) in table.items():
        r = got[key]
        assert (r.a, r.b, r.c, r.d) == (a, b, c, d)
        n = a + b + c + d
        margins = (a + b) * (c + d) * (a + c) * (b + d)
        chi2 = 0.0 if margins == 0 else n * max(0.0, abs(a * d - b * c) - n / 2) ** 2 / margins
        assert math.isclose(r.chi2, chi2, rel_tol=1e-9, abs_tol=1e-12)
        assert abs(r.p - math.erfc(math.sqrt(chi2 / 2))) <= 2e-7
    eff = {(r.task, r.column): r.h for r in getattr(P, f"{root}_missing_effect_size")(spark, sf).collect()}
    for key, (a, b, c, d) in table.items():
        h = abs(2 * math.asin(math.sqrt(c / (c + d))) - 2 * math.asin(math.sqrt(a / (a + b))))
        assert math.isclose(eff[key], h, abs_tol=1e-12)


def test_chi_square_hand_case(spark):
    from pyspark.sql import functions as F

    from domainsift.functions.stats import chi_square_p, yates_chi_square
    row = spark.range(1).select(yates_chi_square(F.lit(10), F.lit(20), F.lit(20), F.lit(10)).alias("x")).select(
        "x", chi_square_p(F.col("x")).alias("p")).first()
    assert math.isclose(row.x, 5.4) and abs(row.p - 0.020137) < 1e-6


def test_rdap_prune_and_featureless(spark, sf):
    table = _task_table(sf, "rdap")
    got = {(r.task, r.column): r.decision for r in P.rdap_prune_decisions(spark, sf).collect()}
    kept = collections.defaultdict(set)
    for (task, c), (a, b, cc, d) in table.items():
        drop = c == "name" or ((a / (a + b) > 0.7 or cc / (cc + d) > 0.7) and c != "dnssec")
        assert got[(task, c)] == ("drop" if drop else "keep")
        if not drop:
            kept[task].add(c)
    expect = set()
    for line_no, s, d in _docs(sf, "rdap_docs"):
        cells = _rdap_cells(d)
        for task in ("malware", "phishing"):
            if s in ("benign", task):
                informative = kept[task] - {"domain_name", "dnssec"}
                if all(_rdap_missing(cells.get(c)) for c in informative):
                    expect.add((task, line_no))
    assert {(r.task, r.line_no) for r in P.rdap_featureless_lines(spark, sf).collect()} == expect


def test_dns_prune_and_alignment(spark, sf):
    table = _task_table(sf, "dns")
    got = {(r.task, r.column): r.decision for r in P.dns_prune_decisions(spark, sf).collect()}
    for (task, c), (a, b, cc, d) in table.items():
        if c in ("A", "dnssec", "sources"):
            want = "drop"
        elif c == "MX" or (task == "phishing" and c in ("NS", "SOA")):
            want = "keep"
        else:
            want = "drop" if (a / (a + b) > 0.7 or cc / (cc + d) > 0.7) else "keep"
        assert got[(task, c)] == want
    side = {(r.task, r.column): r.side for r in P.dns_column_alignment(spark, sf).collect()}
    for (task, c), (a, b, cc, d) in table.items():
        want = {(True, True): "both", (True, False): "benign_only", (False, True): "malicious_only"}.get((b > 0, d > 0))
        assert side.get((task, c)) == want


def _compact(v):
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def test_flat_cells_and_singletons(spark, sf):
    expect = {}
    for line_no, _, d in _docs(sf, "rdap_docs"):
        for c, v in _rdap_cells(d).items():
            if not _rdap_missing(v):
                expect[(line_no, c)] = _compact(v)
    got = {(r.line_no, r.column): r.value for r in P.rdap_flat_cells(spark, sf).collect()}
    assert got.keys() == expect.keys()
    bad = [(k, got[k], expect[k]) for k in expect if got[k] != expect[k]]
    assert not bad, bad[:3]
    per_col = collections.defaultdict(list)
    for (line_no, c), v in expect.items():
        if c.startswith("entities."):
            per_col[c].append(line_no)
    singles = {c: ls[0] for c, ls in per_col.items() if len(ls) == 1}
    assert {r.column: r.line_no for r in P.rdap_singleton_entity_columns(spark, sf).collect()} == singles


def test_element_counts_and_entity_keys(spark, sf):
    counts = collections.Counter()
    keys = set()
    for _, _, d in _docs(sf, "rdap_docs"):
        rdap = d.get("rdap") if isinstance(d.get("rdap"), dict) else {}
        lists = {"nameservers": rdap.get("nameservers"), "status": rdap.get("status")}
        ents = rdap.get("entities") if isinstance(rdap.get("entities"), dict) else {}
        for role, items in ents.items():
            lists[f"entities.{role}"] = items
            if isinstance(items, list):
                keys.update((role, k) for e in items if isinstance(e, dict) for k in e)
        for col, items in lists.items():
            if isinstance(items, list):
                for it in items:
                    if it is not None:
                        counts[(col, it if isinstance(it, str) else json.dumps(it, sort_keys=True, separators=(",", ":"), ensure_ascii=False))] += 1
    got = {(r.column, r.element): r["count"] for r in P.rdap_element_counts(spark, sf).collect()}
    assert sum(got.values()) == sum(counts.values())
    assert {k for k in got if not k[1].startswith("{")} == {k for k in counts if not k[1].startswith("{")}
    assert {(r.role, r.key) for r in P.rdap_entity_keys(spark, sf).collect()} == keys


def test_dns_nested_keys_and_hosts(spark, sf):
    keys, hosts = set(), collections.Counter()
    docs = _docs(sf, "dns_docs")
    for _, _, d in docs:
        dns = d.get("dns") if isinstance(d.get("dns"), dict) else {}
        for m in ("SOA", "zone_SOA", "remarks", "dnssec", "sources"):
            if isinstance(dns.get(m), dict):
                keys.update((m, k) for k in dns[m])
        ns = dns.get("NS")
        hs = list(ns) if isinstance(ns, dict) else (ns if isinstance(ns, list) else [])
        hosts.update({h for h in hs if h is not None})
    assert {(r.member, r.key) for r in P.dns_nested_keys(spark, sf).collect()} == keys
    m = len(docs)
    got = {r.host: r.count_estimate for r in P.approx_top_name_servers(spark, sf).collect()}
    for h, n in hosts.items():
        if n > 0.01 * m:
            assert h in got and abs(got[h] - n) <= 0.001 * m
        if n < 0.005 * m:
            assert h not in got


@pytest.mark.parametrize("root", ["rdap", "dns"])
def test_value_counts_cover_sparse_columns(spark, sf, root):
    table = _task_table(sf, root)
    sparse = {k for k, (a, b, c, d) in table.items() if a / (a + b) > 0.7 or c / (c + d) > 0.7}
    rows = getattr(P, f"{root}_high_missing_value_counts")(spark, sf).collect()
    assert {(r.task, r.column) for r in rows} == sparse
    for r in rows:
        if r.value is None:
            a, b, c, d = table[(r.task, r.column)]
            assert r["count"] == (a if r.label == 0 else c)
    per_group = collections.Counter((r.task, r.column, r.label) for r in rows)
    assert max(per_group.values()) <= 5


SQL_ORACLES = [
    (P.dns_missing_profile, P.DNS_MISSING_PROFILE_SQL),
    (P.dns_table_summary, P.DNS_TABLE_SUMMARY_SQL),
    (P.dns_missing_effect_size, P.DNS_MISSING_EFFECT_SIZE_SQL),
    (P.dns_prune_decisions, P.DNS_PRUNE_DECISIONS_SQL),
    (P.dns_column_alignment, P.DNS_COLUMN_ALIGNMENT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_ORACLES, ids=[j.__name__ for j, _ in SQL_ORACLES])
def test_dns_profiles_match_sql(spark, sf, job, sql):
    assert_matches(job(spark, sf), sf, sql)


def test_a_second_name_in_a_record_counts_a_line_once(spark):
    # Made-up exports whose record repeats the name.
    for kind, cells in (("rdap", prof.rdap_cells), ("dns", prof.dns_cells)):
        docs = [f'{{"domain_name": "a", "{kind}": {{"domain_name": "b", "url": "u"}}}}', f'{{"domain_name": "c", "{kind}": {{}}}}']
        parsed = parse_docs(spark.createDataFrame([(i, "benign", d) for i, d in enumerate(docs)], "line_no long, source string, doc string"), kind)
        found = {r.column: (r.rows, r.missing) for r in prof.missing_profile(cells(parsed), ["benign"]).collect()}
        assert found == {"domain_name": (2, 0), "url": (2, 1)}

import json

import pytest

from domainsift.operators.profile import flat_cells, rdap_cells
from domainsift.operators.serialize import dns_text, rdap_text
from domainsift.plans import records
from domainsift.sources.records import dns_typed, parse_docs, quarantine, rdap_typed
from tests.oracle import assert_matches

# Made-up export lines for the hand-computed cases.
RDAP_DOC = (
    '{"domain_name":"WWW.Shop.example","rdap":{"entities":{"registrar":[{"name":" Acme ","email":""}],'
    '"admin":[{"name":"A"},{"handle":"H2"}],"abuse":[]},"nameservers":["NS2.EXAMPLE",""," ns1.example "],"status":[]}}'
)
DNS_DOC = (
    '{"domain_name":"www.web.example","dns":{"MX":{"z.example":{"p":10},"a.example":{"p":20}},"NS":{},'
    '"SOA":{"primary_ns":"ns.example"},"remarks":{"zone":"web.example","signed":true,"note":" ","flag":"true"}}}'
)


def _exports(spark, docs):
    rows = [(i + 1, "benign", None, d) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "line_no long, source string, exported_at timestamp_ntz, doc string")


def test_rdap_text_malware_hand_case(spark):
    parsed = parse_docs(_exports(spark, [RDAP_DOC]), "rdap")
    text = rdap_text(parsed, "malware").first()["text"]
    assert text == (
        "[CLS] domain: shop.example [SEP] abuse: NA [SEP] registrar: name: Acme | email: NA | whois_server: NA | "
        "url: NA | tel: NA | handle: NA | type: NA [SEP] registrant: NA [SEP] admin: name: A | email: NA | "
        "handle: NA | type: NA ; name: NA | email: NA | handle: H2 | type: NA [SEP] nameservers: NS2.EXAMPLE, "
        "ns1.example [SEP] status: NA [SEP]"
    )


def test_rdap_text_phishing_keeps_spaces_zero_and_false(spark):
    doc = json.dumps({"domain_name": "a.example", "rdap": {"entities": {"abuse": [
        {"name": " Acme ", "type": 0, "email": False, "url": True, "tel": [], "handle": {"b": 1, "a": 2}}]}}})
    parsed = parse_docs(_exports(spark, [doc]), "rdap")
    phishing = rdap_text(parsed, "phishing").first()["text"]
    malware = rdap_text(parsed, "malware").first()["text"]
    assert "abuse: name:  Acme  | type: 0 | email: False | url: True | tel: NA | handle: {\"b\":1,\"a\":2}" in phishing
    assert "abuse: name: Acme | type: NA | email: NA | url: True | tel: NA | handle: {\"b\":1,\"a\":2}" in malware


def test_dns_text_hand_case(spark):
    parsed = parse_docs(_exports(spark, [DNS_DOC]), "dns")
    assert dns_text(parsed).first()["text"] == (
        "[CLS] domain: eb.example [SEP] MX: z.example, a.example [SEP] NS: NA [SEP] SOA: primary_ns: ns.example | "
        "resp_mailbox_dname: NA [SEP] zone_SOA: NA [SEP] remarks: zone: web.example | flag: true [SEP]"
    )


def test_malformed_lines_are_quarantined(spark):
    # Made-up broken lines: trailing brace, missing colon, empty, a bare list.
    docs = ['{"a":1}', '{"a":1}}', '{"_id" {"x":1}}', "", "[1]", '  {"b":2}']
    exports = _exports(spark, docs)
    assert sorted(r.line_no for r in parse_docs(exports, "dns").collect()) == [1, 6]
    bad = {r.line_no: r.reason for r in quarantine(exports).collect()}
    assert bad == {2: "malformed", 3: "malformed", 4: "empty", 5: "malformed"}


def test_typed_tables_keep_unexpected_members(spark):
    # Made-up documents with members of unexpected types and an extra top-level key.
    rdap = '{"_id_old":7,"domain_name":"a.example","rdap":{"handle":12,"dnssec":"signed","name":"N","port43":null,"new":[1]}}'
    row = rdap_typed(parse_docs(_exports(spark, [rdap]), "rdap")).selectExpr(
        "name", "to_json(other) as other", "to_json(other_top) as top").first()
    assert row.name == "N" and json.loads(row.top) == {"_id_old": 7}
    assert json.loads(row.other) == {"handle": 12, "dnssec": "signed", "port43": None, "new": [1]}
    dns = '{"_id_old":7,"dns":{"A":"192.0.2.1","MX":{"m.example":{}}}}'
    row = dns_typed(parse_docs(_exports(spark, [dns]), "dns")).selectExpr("to_json(other) as other", "to_json(other_top) as top").first()
    assert json.loads(row.other) == {"A": "192.0.2.1"} and json.loads(row.top) == {"_id_old": 7}


def test_ingest_rdap_matches_sql(spark, sf):
    assert_matches(records.ingest_rdap_docs(spark, sf), sf, records.INGEST_RDAP_SQL)


def test_ingest_dns_matches_sql(spark, sf):
    assert_matches(records.ingest_dns_docs(spark, sf), sf, records.INGEST_DNS_SQL)


# Keys shown for the entities of each role.
ROLE_KEYS = {
    "abuse": "name type email url tel handle",
    "registrar": "name email whois_server url tel handle type",
    "registrant": "name email whois_server url rir tel handle type",
    "admin": "name email handle type",
}


def _expected_text(doc: str, empty: tuple, trim: bool) -> str:
    """RDAP text by plain string building; ``empty`` lists the values shown as NA."""
    document = json.loads(doc)
    rdap = document["rdap"]
    parts = ["domain: " + (document["domain_name"] or "NA").lower().lstrip("w.")]
    for role, keys in ROLE_KEYS.items():
        shown = []
        for entity in (rdap.get("entities") or {}).get(role) or []:
            pairs = []
            for key in keys.split():
                value = entity.get(key)
                text = json.dumps(value, separators=(",", ":"), ensure_ascii=False) if isinstance(value, (dict, list)) else str(value)
                text = "NA" if any(value is e or value == e for e in empty) else text.strip() if trim else text
                pairs.append(f"{key}: {text or 'NA'}")
            shown.append(" | ".join(pairs))
        parts.append(f"{role}: " + (" ; ".join(shown) or "NA"))
    for name in ("nameservers", "status"):
        parts.append(f"{name}: " + (", ".join(v.strip() for v in rdap.get(name) or [] if v) or "NA"))
    return "[CLS] " + " [SEP] ".join(parts) + " [SEP]"


@pytest.mark.parametrize(
    "job, empty, trim",
    [
        (records.render_rdap_text_malware, (None, "", 0, False, [], {}), True),
        (records.render_rdap_text_phishing, (None, "", []), False),
    ],
)
def test_rdap_text_of_every_line(spark, sf, job, empty, trim):
    exports = spark.read.parquet(f"{sf}/rdap_docs.parquet")
    want = {r.line_no: _expected_text(r.doc, empty, trim) for r in parse_docs(exports, "rdap").select("line_no", "doc").collect()}
    assert {r.line_no: r.text for r in job(spark, sf).collect()} == want


def test_rdap_text_of_odd_entities(spark):
    # Made-up entities: an item that is no object, an empty object as a value, a number with its own spelling,
    # half a surrogate pair, and a role that is no list.
    doc = ('{"domain_name":null,"rdap":{"entities":{"abuse":["x",{"name":{},"type":1.50,"email":"\\ud800"}],'
           '"admin":{"name":"A"}},"status":"ok"}}')
    parsed = parse_docs(_exports(spark, [doc, '{"rdap":[]}']), "rdap")
    first, second = [r.text for r in rdap_text(parsed, "phishing").orderBy("line_no").collect()]
    assert "domain: NA [SEP] abuse: name: {} | type: 1.50 | email: ? | url: NA | tel: NA | handle: NA [SEP]" in first
    assert "admin: NA [SEP] nameservers: NA [SEP] status: NA" in first
    assert second.count(": NA") == 7
    assert "abuse: name: NA | type: 1.50 |" in rdap_text(parsed, "malware").orderBy("line_no").first().text


def test_rdap_objects_are_flattened_at_any_depth(spark):
    # Made-up document with objects six levels deep.
    doc = '{"domain_name":"a.example","rdap":{"a":{"b":{"c":{"d":{"e":{"f":"x"}}}}},"g":{"_id":1,"h":[{"i":1}],"j":" "},"k":{}}}'
    cells = flat_cells(rdap_cells(parse_docs(_exports(spark, [doc]), "rdap")))
    assert {r.column: r.value for r in cells.collect()} == {
        "domain_name": '"a.example"', "a.b.c.d.e.f": '"x"', "g.h": '[{"i":1}]'}


def test_dns_text_covers_every_well_formed_line(spark, sf):
    n = parse_docs(spark.read.parquet(f"{sf}/dns_docs.parquet"), "dns").count()
    assert records.render_dns_text(spark, sf).filter("text like '[CLS] domain: %'").count() == n

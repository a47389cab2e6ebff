"""Record serialisation: one text per record in the model's input format.

A record becomes ``[CLS] name: value [SEP] name: value [SEP] ... [SEP]``.
Rendering works row by row with no shuffle: DNS and geolocation records with
native column expressions, RDAP entities in Arrow batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainsift.functions.jsondoc import variant_string, variant_type
from domainsift.functions.text import NA, field, join_or_na, normalize_domain, record_text
from domainsift.operators.rdap_docs import RDAP_ENTITY_KEYS, RDAP_LIST_FIELDS, rendered_fields
from domainsift.sources.records import member_raw, member_type, member_value, ordered_keys, string_list

_WS_EDGES = r"(?U)^\s+|\s+$"


def strip_ws(c: Column) -> Column:
    """Trim Unicode white space from both ends (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(c, _WS_EDGES, "")


def domain_field(name_col: Column, strip: str = "charset") -> Column:
    return field("domain", normalize_domain(name_col, strip))


# ---------------------------------------------------------------- geolocation


def _geo_values(ip_data: Column, pick) -> Column:
    values = F.transform(ip_data, pick)
    kept = F.filter(values, lambda v: v.isNotNull() & (v != "") & (v != NA))
    return F.array_sort(F.array_distinct(kept))


def geo_summary(ip_data: Column) -> dict[str, Column]:
    """IP count and sorted distinct countries, regions, cities and time zones.

    A null or empty country falls back to ``country_code``; empty values and
    the text ``NA`` are discarded; entries without ``geo`` only count in
    ``ip_count``. A missing list counts as empty.
    """
    data = F.coalesce(ip_data, F.array())

    def country(e: Column) -> Column:
        name = e["geo"]["country"]
        return F.when(name.isNull() | (name == ""), e["geo"]["country_code"]).otherwise(name)

    return {
        "ip_count": F.size(data).cast("string"),
        "countries": join_or_na(_geo_values(data, country)),
        "regions": join_or_na(_geo_values(data, lambda e: e["geo"]["region"])),
        "cities": join_or_na(_geo_values(data, lambda e: e["geo"]["city"])),
        "timezones": join_or_na(_geo_values(data, lambda e: e["geo"]["timezone"])),
    }


def geo_text(domain_name: Column, ip_data: Column, strip: str = "charset") -> Column:
    """Serialised geolocation record: domain, ip_count, countries, regions, cities, timezones."""
    parts = geo_summary(ip_data)
    return record_text([domain_field(domain_name, strip)] + [field(k, v) for k, v in parts.items()])


# ---------------------------------------------------------------------- RDAP


# Column (flattened field name) behind each rendered RDAP field.
RDAP_FIELD_COLUMNS = {
    "domain": "domain_name",
    **{role: f"entities.{role}" for role in RDAP_ENTITY_KEYS},
    **{name: name for name in RDAP_LIST_FIELDS},
}
# Column behind each rendered DNS field.
DNS_FIELD_COLUMNS = {"domain": "domain_name", "MX": "MX", "NS": "NS", "SOA": "SOA", "zone_SOA": "zone_SOA", "remarks": "remarks"}


def _masked(name: str, rendered: Column, available: dict | None, columns: dict) -> Column:
    """``rendered``, or ``"<name>: NA"`` where the field's column was pruned."""
    if available is None or columns[name] not in available:
        return rendered
    return F.when(available[columns[name]], rendered).otherwise(F.lit(f"{name}: {NA}"))


def rdap_fields(
    dialect: str = "malware", strip: str = "charset", available: dict | None = None, doc: str = "doc"
) -> list[Column]:
    """Rendered fields of a parsed RDAP document (see ``sources.records.parse_docs``).

    ``available`` maps a column name to a boolean column; where it is false
    the field renders as ``NA``, as a pruned column does.
    """
    rendered = rendered_fields(F.col(doc), dialect)
    fields = {"domain": domain_field(F.col("raw.domain_name"), strip)}
    fields |= {name: rendered[name] for name in [*RDAP_ENTITY_KEYS, *RDAP_LIST_FIELDS]}
    return [_masked(name, text, available, RDAP_FIELD_COLUMNS) for name, text in fields.items()]


def rdap_text(
    parsed: DataFrame, dialect: str = "malware", out: str = "text", strip: str = "charset", available: dict | None = None
) -> DataFrame:
    """Add the serialised RDAP text of every parsed document."""
    return parsed.withColumn(out, record_text(rdap_fields(dialect, strip, available)))


# ----------------------------------------------------------------------- DNS


def render_hosts(root: str, key: str) -> Column:
    """``"<key>: h1, h2"``: keys of an object member in document order, or list items."""
    kind = member_type(root, key)
    raw = member_raw(root, key)
    hosts = F.when(kind == "OBJECT", ordered_keys(raw)).when(
        kind == "ARRAY", F.filter(string_list(raw), lambda h: h.isNotNull())
    )
    return field(key, F.when(F.size(hosts) > 0, F.array_join(hosts, ", ")))


def render_soa(root: str, key: str) -> Column:
    """``"<key>: primary_ns: x | resp_mailbox_dname: y"``; ``NA`` unless the member is an object."""
    soa = member_value(root, key)

    def part(k: str) -> Column:
        value = variant_string(F.try_variant_get(soa, f"$['{k}']", "variant"))
        return F.concat(F.lit(f"{k}: "), F.coalesce(value, F.lit(NA)))

    body = F.concat(part("primary_ns"), F.lit(" | "), part("resp_mailbox_dname"))
    return field(key, F.when(variant_type(soa) == "OBJECT", body))


def render_remarks(root: str, key: str = "remarks") -> Column:
    """``"remarks: k: v | k: v"`` for string values that are not blank, in document order, untrimmed."""
    entries = F.map_entries(
        F.when(member_type(root, key) == "OBJECT", F.from_json(member_raw(root, key), "map<string,variant>"))
    )
    strings = F.transform(entries, lambda e: F.struct(e["key"].alias("k"), variant_string(e["value"]).alias("v")))
    kept = F.filter(strings, lambda e: e["v"].isNotNull() & (strip_ws(e["v"]) != ""))
    pairs = F.transform(kept, lambda e: F.concat(e["k"], F.lit(": "), e["v"]))
    return field(key, F.when(F.size(pairs) > 0, F.array_join(pairs, " | ")))


def dns_fields(strip: str = "charset", available: dict | None = None) -> list[Column]:
    root = "dns"
    fields = {
        "domain": domain_field(F.col("raw.domain_name"), strip),
        "MX": render_hosts(root, "MX"),
        "NS": render_hosts(root, "NS"),
        "SOA": render_soa(root, "SOA"),
        "zone_SOA": render_soa(root, "zone_SOA"),
        "remarks": render_remarks(root),
    }
    return [_masked(name, col, available, DNS_FIELD_COLUMNS) for name, col in fields.items()]


def dns_text(parsed: DataFrame, out: str = "text", strip: str = "charset", available: dict | None = None) -> DataFrame:
    """Add the serialised DNS text of every parsed document."""
    return parsed.withColumn(out, record_text(dns_fields(strip, available)))

"""RDAP, DNS and geolocation exports: parsing, typed tables and quarantine.

An export row is ``(line_no, source, exported_at, doc)`` with one JSON
document per line. Each document is parsed twice in one projection:

* ``raw``: members as ``map<string,string>``. Maps keep document order, and a
  nested object or list comes back as its compact JSON text, so host order
  and the original spelling of nested values survive.
* ``types``: members as ``map<string,variant>``, which tells ``true`` from
  ``"true"`` and ``0`` from ``"0"``.

Lines that are empty or not exactly one JSON object go to a quarantine table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domainsift.functions.jsondoc import is_json_object, variant_string, variant_type
from domainsift.functions.text import is_blank

RAW_SCHEMA = {
    "rdap": "struct<_id: struct<`$oid`: string>, domain_name: string, rdap: map<string,string>>",
    "dns": "struct<_id: struct<`$oid`: string>, domain_name: string, dns: map<string,string>>",
}
TYPES_SCHEMA = {
    "rdap": "struct<domain_name: variant, rdap: map<string,variant>>",
    "dns": "struct<domain_name: variant, dns: map<string,variant>>",
}

# Members of an RDAP document that the typed table stores as columns.
RDAP_STRING_FIELDS = [
    "handle",
    "name",
    "whois_server",
    "url",
    "terms_of_service_url",
    "copyright_notice",
    "port43",
]
RDAP_DATE_FIELDS = ["last_changed_date", "registration_date", "expiration_date"]
RDAP_LIST_FIELDS = ["description", "nameservers", "status"]

# Members of a DNS document that the typed table stores as columns.
DNS_LIST_FIELDS = ["A", "TXT"]
DNS_ORDERED_OBJECTS = ["MX", "remarks"]
DNS_OBJECT_FIELDS = ["SOA", "zone_SOA", "dnssec", "sources"]


# Columns of an export table that its typed table keeps.
EXPORT_COLUMNS = ("line_no", "source", "exported_at")

GEO_SCHEMA = (
    "struct<ip_data: array<struct<ip: string, asn: bigint, geo: struct<country: string, country_code: string, "
    "region: string, city: string, timezone: string>>>>"
)


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of JSON-lines files under ``<folder>/source=<name>/``: ``doc, source, file``.

    Empty and blank lines are left out. Compressed files are read by their extension.
    """
    lines = spark.read.schema("doc string, source string").text(folder)
    return lines.select("doc", "source", F.col("_metadata.file_path").alias("file")).filter(~is_blank(F.col("doc")))


def parse_docs(exports: DataFrame, root: str, doc_col: str = "doc") -> DataFrame:
    """Keep well-formed lines and add ``raw`` and ``types`` parses of ``doc``.

    ``root`` is ``"rdap"`` or ``"dns"``: the member holding the record.
    Export columns other than ``doc`` are carried through.
    """
    doc = F.col(doc_col)
    return (
        exports.filter(is_json_object(doc))
        .withColumn("raw", F.from_json(doc, RAW_SCHEMA[root]))
        .withColumn("types", F.from_json(doc, TYPES_SCHEMA[root]))
    )


def quarantine(exports: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Empty or malformed lines: ``line_no, source, raw_text, reason``."""
    doc = F.col(doc_col)
    return exports.filter(~is_json_object(doc)).select(
        "line_no",
        "source",
        doc.alias("raw_text"),
        F.when(doc.isNull() | (F.trim(doc) == ""), F.lit("empty")).otherwise(F.lit("malformed")).alias("reason"),
    )


def member_raw(root: str, key: str) -> Column:
    """Raw text of a member of the record object (compact JSON for nested values)."""
    return F.col(f"raw.{root}")[key]


def member_value(root: str, key: str) -> Column:
    """Variant value of a member of the record object."""
    return F.col(f"types.{root}")[key]


def member_type(root: str, key: str) -> Column:
    return variant_type(member_value(root, key))


def ordered_keys(raw_object: Column) -> Column:
    """Keys of a JSON object given as text, in document order."""
    return F.map_keys(F.from_json(raw_object, "map<string,string>"))


def string_list(raw_list: Column) -> Column:
    """A JSON list given as text as ``array<string>`` (items in order, nulls kept)."""
    return F.from_json(raw_list, "array<string>")


def _when_type(root: str, key: str, kind: str, value: Column) -> Column:
    return F.when(member_type(root, key) == kind, value)


def oid() -> Column:
    return F.col("raw._id.`$oid`")


def _remaining(root: str, types: dict[str, str]) -> list[Column]:
    """What the typed columns don't hold, so that no member of a document is lost.

    ``other`` has members of the record that have no column or are not of its type, nulls included;
    ``other_top`` has further members beside the record.
    """
    expected = F.create_map(*[F.lit(x) for pair in types.items() for x in pair])
    typed = ["_id", "domain_name", root]
    return [
        F.map_filter(F.col(f"types.{root}"), lambda k, v: ~variant_type(v).eqNullSafe(F.try_element_at(expected, k))).alias("other"),
        F.map_filter(F.from_json("doc", "map<string,variant>"), lambda k, _v: ~k.isin(typed)).alias("other_top"),
    ]


def rdap_typed(parsed: DataFrame, keep: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
    """The typed RDAP table: every documented member as a column, entity order kept.

    ``entities`` is ``map<role, array<map<key, variant>>>``; roles and entity
    keys stay in document order. All other members are kept in ``other`` and ``other_top``.
    """
    root = "rdap"
    entities_raw = F.from_json(member_raw(root, "entities"), "map<string,string>")
    entities = F.transform_values(entities_raw, lambda _k, v: F.from_json(v, "array<map<string,variant>>"))
    types = dict.fromkeys(RDAP_STRING_FIELDS, "STRING") | dict.fromkeys([*RDAP_DATE_FIELDS, "entities"], "OBJECT")
    types |= dict.fromkeys(RDAP_LIST_FIELDS, "ARRAY") | {"dnssec": "BOOLEAN"}
    cols = [
        *keep,
        oid().alias("oid"),
        F.col("raw.domain_name").alias("domain_name"),
    ]
    cols += [_when_type(root, k, "STRING", member_raw(root, k)).alias(k) for k in RDAP_STRING_FIELDS]
    cols += [
        F.try_variant_get(member_value(root, k), "$['$date']", "string").alias(k) for k in RDAP_DATE_FIELDS
    ]
    cols += [_when_type(root, k, "ARRAY", string_list(member_raw(root, k))).alias(k) for k in RDAP_LIST_FIELDS]
    cols += [
        _when_type(root, "dnssec", "BOOLEAN", member_raw(root, "dnssec") == "true").alias("dnssec"),
        _when_type(root, "entities", "OBJECT", entities).alias("entities"),
        *_remaining(root, types),
    ]
    return parsed.select(*cols)


def dns_ns_hosts() -> Column:
    """Name-server hosts of a DNS document: object keys in order, or list items."""
    root = "dns"
    kind = member_type(root, "NS")
    raw = member_raw(root, "NS")
    return F.when(kind == "OBJECT", ordered_keys(raw)).when(kind == "ARRAY", string_list(raw))


def dns_typed(parsed: DataFrame, keep: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
    """The typed DNS table: MX, NS and remarks keep key order and value types."""
    root = "dns"
    types = dict.fromkeys(DNS_LIST_FIELDS, "ARRAY") | dict.fromkeys([*DNS_ORDERED_OBJECTS, *DNS_OBJECT_FIELDS, "NS"], "OBJECT")
    cols = [
        *keep,
        oid().alias("oid"),
        F.col("raw.domain_name").alias("domain_name"),
    ]
    cols += [_when_type(root, k, "ARRAY", string_list(member_raw(root, k))).alias(k) for k in DNS_LIST_FIELDS]
    cols += [
        _when_type(root, k, "OBJECT", F.from_json(member_raw(root, k), "map<string,variant>")).alias(k)
        for k in DNS_ORDERED_OBJECTS
    ]
    cols += [
        _when_type(root, "NS", "OBJECT", F.from_json(member_raw(root, "NS"), "map<string,variant>")).alias("NS"),
        _when_type(root, "NS", "ARRAY", string_list(member_raw(root, "NS"))).alias("NS_list"),
    ]
    cols += [member_value(root, k).alias(k) for k in DNS_OBJECT_FIELDS]
    return parsed.select(*cols, *_remaining(root, types))


def geo_typed(lines: DataFrame, keep: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
    """The typed geolocation table; ``document`` holds each record whole, members without a column included."""
    document = F.parse_json("doc")
    return lines.filter(is_json_object(F.col("doc"))).select(
        *keep,
        F.try_variant_get(document, "$._id['$oid']", "string").alias("oid"),
        F.try_variant_get(document, "$.domain_name", "string").alias("domain_name"),
        F.from_json("doc", GEO_SCHEMA)["ip_data"].alias("ip_data"),
        document.alias("document"),
    )


def write_ingest(parsed_typed: DataFrame, bad_lines: DataFrame, typed_path: str, quarantine_path: str) -> None:
    """Append the typed table and the quarantine table as Parquet."""
    parsed_typed.write.mode("append").parquet(typed_path)
    bad_lines.write.mode("append").parquet(quarantine_path)


def rdap_typed_view(typed: DataFrame) -> DataFrame:
    """Per-line columns of a stored typed RDAP table (roles keep document order)."""
    return typed.select(
        "line_no", "source", F.col("exported_at").cast("timestamp_ntz").alias("exported_at"), "oid", "domain_name",
        "dnssec", "nameservers", "status", F.map_keys("entities").alias("roles"),
    )


def dns_typed_view(typed: DataFrame) -> DataFrame:
    """Per-line columns of a stored typed DNS table (host and remark order kept)."""
    soa = F.col("SOA")
    primary = F.try_variant_get(soa, "$.primary_ns", "variant")
    return typed.select(
        "line_no", "source", F.col("exported_at").cast("timestamp_ntz").alias("exported_at"), "oid", "domain_name",
        F.map_keys("MX").alias("mx_hosts"),
        F.coalesce(F.map_keys("NS"), F.col("NS_list")).alias("ns_hosts"),
        F.when(variant_type(soa) == "OBJECT", variant_string(primary)).alias("soa_primary_ns"),
        F.when(F.col("A").isNotNull(), F.size("A")).cast("int").alias("a_count"),
        F.map_keys("remarks").alias("remark_keys"),
    )

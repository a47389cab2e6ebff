"""RDAP and DNS export jobs: ingest into typed tables, and serialise to model text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainsift.functions.jsondoc import is_json_object, variant_string
from domainsift.operators.serialize import dns_text, rdap_text
from domainsift.session import new_output_path
from domainsift.sources.records import (
    dns_typed,
    dns_typed_view,
    geo_typed,
    parse_docs,
    quarantine,
    rdap_typed,
    rdap_typed_view,
    read_export_lines,
    write_ingest,
)
from domainsift.tables import read_table

STORED_VIEWS = {"rdap": rdap_typed_view, "dns": dns_typed_view}
TYPED_TABLES = {"rdap": rdap_typed, "dns": dns_typed}


def ingest_exports(exports: DataFrame, root: str, typed_path: str, quarantine_path: str) -> None:
    """Append well-formed documents to the typed table and bad lines to the quarantine table."""
    parsed = parse_docs(exports, root)
    write_ingest(TYPED_TABLES[root](parsed), quarantine(exports), typed_path, quarantine_path)


def _ingest_query(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    exports = read_table(spark, data_dir, f"{root}_docs")
    typed_path = new_output_path(spark, f"{root}_typed")
    ingest_exports(exports, root, typed_path, new_output_path(spark, f"{root}_quarantine"))
    # Read back the stored typed table: the documents are parsed once, by the write.
    return STORED_VIEWS[root](spark.read.parquet(typed_path))


def ingest_rdap_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse RDAP export lines into the typed table; quarantine empty and malformed lines."""
    return _ingest_query(spark, data_dir, "rdap")


def ingest_dns_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse DNS export lines into the typed table (host order kept); quarantine bad lines."""
    return _ingest_query(spark, data_dir, "dns")


def load_record_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read exports kept as JSON-lines files: ``modality, source, oid, domain_name`` of every record.

    Files lie under ``<folder>/<rdap, dns or geo>/source=<name>/``. Every record goes whole to the typed table of
    its modality; lines that are not exactly one JSON object go to a quarantine table with their file.
    """
    listed = []
    for modality in ("rdap", "dns", "geo"):
        lines = read_export_lines(spark, f"{folder}/{modality}")
        # What identifies a record, null where it is no string.
        top = F.from_json("doc", "struct<_id: variant, domain_name: variant>")
        lines = lines.withColumn("identity", F.struct(
            variant_string(F.try_variant_get(top["_id"], "$['$oid']", "variant")).alias("oid"),
            variant_string(top["domain_name"]).alias("domain_name"),
        ))
        keep = ["source", "file", "identity"]
        typed = geo_typed(lines, keep) if modality == "geo" else TYPED_TABLES[modality](parse_docs(lines, modality), keep)
        bad = lines.filter(~is_json_object(F.col("doc"))).select("source", "file", F.col("doc").alias("raw_text"))
        typed_path = new_output_path(spark, f"{modality}_typed_files")
        write_ingest(typed, bad, typed_path, new_output_path(spark, f"{modality}_quarantined_files"))
        listed.append(spark.read.parquet(typed_path).select(F.lit(modality).alias("modality"), "source", "identity.*"))
    return listed[0].unionByName(listed[1]).unionByName(listed[2])


def render_rdap_text(spark: SparkSession, data_dir: str, dialect: str) -> DataFrame:
    parsed = parse_docs(read_table(spark, data_dir, "rdap_docs"), "rdap")
    return rdap_text(parsed, dialect).select("line_no", "text")


def render_rdap_text_malware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialised text of every RDAP document, malware dialect."""
    return render_rdap_text(spark, data_dir, "malware")


def render_rdap_text_phishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialised text of every RDAP document, phishing dialect."""
    return render_rdap_text(spark, data_dir, "phishing")


def render_dns_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialised text of every DNS document."""
    parsed = parse_docs(read_table(spark, data_dir, "dns_docs"), "dns")
    return dns_text(parsed).select("line_no", "text")


# ------------------------------------------ the same results as DuckDB SQL, for tests

_WELL_FORMED_SQL = "json_valid(doc) AND json_type(doc) = 'OBJECT'"


def _keys_when_object(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') = 'OBJECT' THEN json_keys(doc, '{path}') END"


def _list_when_array(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') = 'ARRAY' THEN CAST(json_extract(doc, '{path}') AS VARCHAR[]) END"


# Per-line view of the parsed RDAP export.
INGEST_RDAP_SQL = f"""
SELECT line_no, source, exported_at,
       json_extract_string(doc, '$._id."$oid"') AS oid,
       json_extract_string(doc, '$.domain_name') AS domain_name,
       CASE WHEN json_type(doc, '$.rdap.dnssec') = 'BOOLEAN' THEN CAST(json_extract(doc, '$.rdap.dnssec') AS BOOLEAN) END AS dnssec,
       {_list_when_array('$.rdap.nameservers')} AS nameservers,
       {_list_when_array('$.rdap.status')} AS status,
       {_keys_when_object('$.rdap.entities')} AS roles
FROM rdap_docs WHERE {_WELL_FORMED_SQL}
"""

# Per-line view of the parsed DNS export.
INGEST_DNS_SQL = f"""
SELECT line_no, source, exported_at,
       json_extract_string(doc, '$._id."$oid"') AS oid,
       json_extract_string(doc, '$.domain_name') AS domain_name,
       {_keys_when_object('$.dns.MX')} AS mx_hosts,
       CASE WHEN json_type(doc, '$.dns.NS') = 'OBJECT' THEN json_keys(doc, '$.dns.NS')
            WHEN json_type(doc, '$.dns.NS') = 'ARRAY' THEN CAST(json_extract(doc, '$.dns.NS') AS VARCHAR[]) END AS ns_hosts,
       CASE WHEN json_type(doc, '$.dns.SOA') = 'OBJECT' AND json_type(doc, '$.dns.SOA.primary_ns') = 'VARCHAR'
            THEN json_extract_string(doc, '$.dns.SOA.primary_ns') END AS soa_primary_ns,
       CAST(CASE WHEN json_type(doc, '$.dns.A') = 'ARRAY' THEN json_array_length(doc, '$.dns.A') END AS INTEGER) AS a_count,
       {_keys_when_object('$.dns.remarks')} AS remark_keys
FROM dns_docs WHERE {_WELL_FORMED_SQL}
"""

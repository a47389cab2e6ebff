"""Jobs on domains across all lists and exports: contradictions, look-alikes, shared name servers, and what was known at listing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainsift.functions.jsondoc import is_json_object, variant_string, variant_type
from domainsift.operators.domains import latest_before, lookalikes, matching_name
from domainsift.operators.graph import clusters_by_shared
from domainsift.plans.datasets import BENIGN_FEEDS
from domainsift.session import materialize
from domainsift.sources.records import RDAP_DATE_FIELDS, dns_ns_hosts, parse_docs
from domainsift.tables import read_table

# A registration date as the exports write it.
UTC_DATE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$"

# A name server used by more domains than this, and by a larger share of all, says nothing about who runs them.
HUB_DOMAINS, HUB_SHARE = 10, 0.01


def domain_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``domain, source, malicious`` of every record with a name in the lists and exports."""
    feeds = read_table(spark, data_dir, "feed_entries").select("domain_name", F.col("feed").alias("source"))
    parts = [feeds, read_table(spark, data_dir, "geo_docs").select("domain_name", "source")]
    for table in ("rdap_docs", "dns_docs"):
        name = variant_string(F.from_json("doc", "struct<domain_name: variant>")["domain_name"])
        parts.append(read_table(spark, data_dir, table).filter(is_json_object(F.col("doc"))).select(name.alias("domain_name"), "source"))
    named = reduce(DataFrame.unionByName, parts).select(matching_name(F.col("domain_name")).alias("domain"), "source")
    return named.filter("domain is not null").withColumn("malicious", ~F.col("source").isin("benign", *BENIGN_FEEDS))


def find_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domains that some lists or exports call benign and others malicious."""
    counted = domain_records(spark, data_dir).groupBy("domain").agg(
        F.count_if(~F.col("malicious")).alias("benign_records"), F.count_if("malicious").alias("malicious_records"),
        F.sort_array(F.collect_set("source")).alias("sources"),
    )
    return counted.filter("benign_records > 0 and malicious_records > 0")


def find_lookalike_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malicious domains one typing slip away from a benign one, with the lists and exports that name them."""
    sources = F.sort_array(F.collect_set(F.when(F.col("malicious"), F.col("source")))).alias("sources")
    known = domain_records(spark, data_dir).groupBy("domain").agg(F.bool_or(~F.col("malicious")).alias("benign"), sources)
    known = materialize(known, "known_domains")
    suspects = known.filter(F.size("sources") > 0)
    pairs = lookalikes(suspects.select("domain"), known.filter("benign").select("domain"))
    return pairs.join(suspects, F.col("suspect") == F.col("domain")).select("domain", F.col("genuine").alias("benign_domain"), "sources")


def enrich_listed_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed name with its latest registration and DNS record of that time, its age in days and its name servers."""
    feeds = read_table(spark, data_dir, "feed_entries").select("line_no", "listed_at", matching_name(F.col("domain_name")).alias("domain"))

    def records(kind: str, **facts) -> DataFrame:
        parsed = parse_docs(read_table(spark, data_dir, f"{kind}_docs"), kind)
        fields = [F.col("exported_at"), F.col("line_no"), *[c.alias(n) for n, c in facts.items()]]
        name = matching_name(variant_string(F.col("types.domain_name")))
        # Stored, so that each document is parsed once and names join as plain tables.
        return materialize(parsed.select(name.alias("domain"), F.struct(*fields).alias(kind)).filter("domain is not null"), f"{kind}_history")

    registered = F.try_variant_get(F.col("types.rdap")[RDAP_DATE_FIELDS[1]], "$['$date']", "string")
    with_rdap = latest_before(feeds, "domain", "listed_at", records("rdap", registered=registered), "rdap")
    found = latest_before(with_rdap, "domain", "listed_at", records("dns", hosts=dns_ns_hosts()), "dns")
    date = F.when(F.col("rdap.registered").rlike(UTC_DATE), F.expr("try_to_timestamp(replace(rdap.registered, 'Z', '+00:00'))"))
    listed = F.expr("unix_micros(to_utc_timestamp(cast(listed_at as timestamp), 'UTC'))")
    age = F.floor((listed - F.unix_micros(date)) / F.lit(86_400_000_000)).cast("long")
    return found.select(
        "line_no", F.col("rdap.line_no").alias("rdap_line_no"), F.col("dns.line_no").alias("dns_line_no"), age.alias("age_days"),
        F.col("dns.hosts").alias("name_servers"),
    )


def record_name_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``domain, malicious, hosts`` of every registration and DNS record with a name; hosts as they are compared."""
    parts = []
    for kind, member in (("rdap", "nameservers"), ("dns", "NS")):
        fields = f"struct<domain_name: variant, {kind}: variant>"
        exports = read_table(spark, data_dir, f"{kind}_docs").filter(is_json_object(F.col("doc")))
        read = exports.select("source", F.from_json("doc", fields).alias("d")).select(
            "source", matching_name(variant_string(F.col("d.domain_name"))).alias("domain"),
            F.try_variant_get(F.col(f"d.{kind}"), f"$.{member}", "variant").alias("servers"),
        )
        listed = F.transform(F.try_variant_get("servers", "$", "array<variant>"), variant_string)
        hosts = F.when(variant_type(F.col("servers")) == "ARRAY", listed)
        if kind == "dns":
            keys = F.map_keys(F.try_variant_get("servers", "$", "map<string,variant>"))
            hosts = hosts.when(variant_type(F.col("servers")) == "OBJECT", keys)
        parts.append(read.select("domain", (F.col("source") != "benign").alias("malicious"), F.transform(hosts, matching_name).alias("hosts")))
    return parts[0].unionByName(parts[1]).filter("domain is not null")


def cluster_shared_infrastructure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domains that share name servers, directly or through others, with how many of their cluster are known threats.

    Large providers serve domains of all kinds and are set aside. A domain without a partner is in no cluster.
    """
    records = materialize(record_name_servers(spark, data_dir), "record_name_servers")
    known = materialize(records.groupBy("domain").agg(F.bool_or("malicious").alias("malicious")), "known_domains")
    uses = records.select(F.col("domain").alias("node"), F.explode("hosts").alias("item")).filter("item is not null").distinct()
    found = clusters_by_shared(materialize(uses, "name_server_uses"), known.count(), HUB_DOMAINS, HUB_SHARE)
    members = found.select(F.col("node").alias("domain"), F.col("component").alias("cluster")).join(known, "domain")
    # Sizes are summed before they meet the members, so a cluster of any size is spread over many tasks.
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("domains"), F.count_if("malicious").alias("malicious"))
    return members.select("domain", "cluster").join(sizes, "cluster").select("domain", "cluster", "domains", "malicious")

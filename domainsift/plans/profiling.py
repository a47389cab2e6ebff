"""Missingness profiling jobs over the RDAP and DNS exports.

Each job parses the export, builds the per-document cell array and runs one
profile aggregate. Jobs that need both the profile and a second pass over
the cells store the cells once in the shared folder first, so documents are
parsed a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainsift.operators import profile as prof
from domainsift.operators.sketches import heavy_hitters
from domainsift.session import materialize
from domainsift.sources.records import dns_ns_hosts, parse_docs
from domainsift.tables import read_table

# Pooled missing rate above which a column with no class signal is flagged.
CHI_SQUARE_MIN_RATE = {"rdap": 0.9, "dns": 0.7}
# Host share thresholds of the name-server concentration report: every host above 1% is
# reported, none below 0.5%; counts are exact, so a cut between the two is used.
TOP_HOST_REPORT_SHARE = 0.0075


def _parsed(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    return parse_docs(read_table(spark, data_dir, f"{root}_docs"), root)


def _cells(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    parsed = _parsed(spark, data_dir, root)
    cells = prof.rdap_cells(parsed) if root == "rdap" else prof.dns_cells(parsed)
    return cells.select("line_no", "source", "cells")


def _stored_cells(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    return materialize(_cells(spark, data_dir, root), f"{root}_cells")


def _rates(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    return prof.task_rates(prof.missing_profile(_cells(spark, data_dir, root)))


def _missing_profile(spark, data_dir, root):
    return prof.with_pct(prof.missing_profile(_cells(spark, data_dir, root)))


def _table_summary(spark, data_dir, root):
    return prof.table_summary(prof.missing_profile(_cells(spark, data_dir, root)))


def _effect(spark, data_dir, root):
    return prof.missing_effect_size(_rates(spark, data_dir, root))


def _chi(spark, data_dir, root):
    return prof.missing_chi_square(_rates(spark, data_dir, root), CHI_SQUARE_MIN_RATE[root])


def _decisions(rates: DataFrame, root: str) -> DataFrame:
    return prof.rdap_prune_decisions(rates) if root == "rdap" else prof.dns_prune_decisions(rates)


def _alignment(spark, data_dir, root):
    return prof.column_alignment(_rates(spark, data_dir, root))


def _featureless(spark, data_dir, root):
    cells = _stored_cells(spark, data_dir, root)
    decisions = _decisions(prof.task_rates(prof.missing_profile(cells)), root)
    ignore = ("domain_name", "dnssec") if root == "rdap" else ("domain_name",)
    return prof.featureless_lines(cells, prof.kept_columns(decisions), ignore)


def _value_counts(spark, data_dir, root):
    cells = _stored_cells(spark, data_dir, root)
    profile = materialize(prof.missing_profile(cells), f"{root}_profile")
    return prof.top_values(cells, prof.task_rates(profile), profile)


# ---------------------------------------------------------------- RDAP


def rdap_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per RDAP field and export source."""
    return _missing_profile(spark, data_dir, "rdap")


def rdap_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and missing-column counts per RDAP export source."""
    return _table_summary(spark, data_dir, "rdap")


def rdap_missing_effect_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohen's h of missing rates, benign versus malicious, per task and RDAP field."""
    return _effect(spark, data_dir, "rdap")


def rdap_missing_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of missingness against class per task and RDAP field."""
    return _chi(spark, data_dir, "rdap")


def rdap_prune_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or drop per task and RDAP field, by missing rate and the preset lists."""
    return _decisions(_rates(spark, data_dir, "rdap"), "rdap")


def rdap_column_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """RDAP fields present in both classes or only one, per task."""
    return _alignment(spark, data_dir, "rdap")


def rdap_featureless_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """RDAP lines with no kept field left after pruning, per task."""
    return _featureless(spark, data_dir, "rdap")


def rdap_high_missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent values of each mostly-missing RDAP field per task and class."""
    return _value_counts(spark, data_dir, "rdap")


def rdap_singleton_entity_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity fields with a value in exactly one RDAP document."""
    return prof.singleton_columns(_cells(spark, data_dir, "rdap"))


def rdap_flat_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every present RDAP cell in long form: line, dotted field, compact JSON value."""
    return prof.flat_cells(_cells(spark, data_dir, "rdap"))


def rdap_element_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct elements of each RDAP list field with counts."""
    return prof.element_counts(_parsed(spark, data_dir, "rdap"))


def rdap_entity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys inside RDAP entity objects per role."""
    return prof.entity_keys(_parsed(spark, data_dir, "rdap"))


# ----------------------------------------------------------------- DNS


def dns_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per DNS member and export source."""
    return _missing_profile(spark, data_dir, "dns")


def dns_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and missing-column counts per DNS export source."""
    return _table_summary(spark, data_dir, "dns")


def dns_missing_effect_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohen's h of missing rates per task and DNS member."""
    return _effect(spark, data_dir, "dns")


def dns_missing_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of missingness against class per task and DNS member."""
    return _chi(spark, data_dir, "dns")


def dns_prune_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or drop per task and DNS member, by missing rate and the preset lists."""
    return _decisions(_rates(spark, data_dir, "dns"), "dns")


def dns_column_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """DNS members present in both classes or only one, per task."""
    return _alignment(spark, data_dir, "dns")


def dns_featureless_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """DNS lines with no kept member left after pruning, per task."""
    return _featureless(spark, data_dir, "dns")


def dns_high_missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent values of each mostly-missing DNS member per task and class."""
    return _value_counts(spark, data_dir, "dns")


def dns_nested_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct own keys of the object-valued DNS members."""
    return prof.nested_keys(_parsed(spark, data_dir, "dns"))


def approx_top_name_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name-server hosts serving a notable share of DNS documents, with their document counts."""
    parsed = materialize(_parsed(spark, data_dir, "dns").select("line_no", F.array_distinct(dns_ns_hosts()).alias("hosts")), "dns_hosts")
    total = parsed.count()
    hosts = parsed.select(F.explode("hosts").alias("host")).filter(F.col("host").isNotNull())
    return heavy_hitters(hosts, "host", total, TOP_HOST_REPORT_SHARE).select("host", "count_estimate")


# ------------------------------------------ the same results as DuckDB SQL, for tests

_DNS_PROFILE_SQL = """
WITH d AS (SELECT line_no, source, doc FROM dns_docs WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'),
cells AS (
  SELECT source, 'domain_name' AS col, coalesce(json_type(doc, '$.domain_name'), 'NULL') = 'NULL' AS missing FROM d
  UNION ALL
  SELECT source, k AS col, json_type(json_extract(doc, '$.dns'), '$."' || k || '"') = 'NULL' AS missing
  FROM (SELECT source, doc, unnest(json_keys(doc, '$.dns')) AS k FROM d WHERE json_type(doc, '$.dns') = 'OBJECT')
),
n AS (SELECT source, count(*) AS n FROM d GROUP BY source),
present AS (SELECT col, source, count(*) FILTER (WHERE NOT missing) AS p, count(*) AS seen FROM cells GROUP BY col, source),
grid AS (SELECT col, unnest(['benign', 'malware', 'phishing']) AS source FROM (SELECT DISTINCT col FROM cells))
SELECT g.col AS "column", g.source, CAST(coalesce(n.n, 0) AS BIGINT) AS rows,
       CAST(coalesce(n.n, 0) - coalesce(p.p, 0) AS BIGINT) AS missing, p.seen IS NOT NULL AS seen
FROM grid g LEFT JOIN n USING (source) LEFT JOIN present p USING (col, source)
"""

_DNS_RATES_SQL = f"""
WITH prof AS ({_DNS_PROFILE_SQL}),
t AS (SELECT unnest(['malware', 'phishing']) AS task)
SELECT t.task, b."column",
       b.missing AS a, b.rows - b.missing AS b, m.missing AS c, m.rows - m.missing AS d,
       b.missing / b.rows AS rate_benign, m.missing / m.rows AS rate_malicious
FROM t JOIN prof m ON m.source = t.task JOIN prof b ON b."column" = m."column" AND b.source = 'benign'
WHERE b.seen OR m.seen
"""

# Missing cells per DNS member and source.
DNS_MISSING_PROFILE_SQL = f"""
SELECT "column", source, rows, missing, 100.0 * missing / rows AS missing_pct FROM ({_DNS_PROFILE_SQL})
"""

# Per-source summary of the DNS export.
DNS_TABLE_SUMMARY_SQL = f"""
SELECT source, max(rows) AS rows, count(*) AS columns, count(*) FILTER (WHERE missing > 0) AS any_missing,
       count(*) FILTER (WHERE missing = rows) AS all_missing
FROM ({_DNS_PROFILE_SQL}) GROUP BY source
"""

# Cohen's h per task and DNS member.
DNS_MISSING_EFFECT_SIZE_SQL = f"""
SELECT task, "column", rate_benign, rate_malicious,
       abs(2 * asin(sqrt(rate_malicious)) - 2 * asin(sqrt(rate_benign))) AS h,
       abs(2 * asin(sqrt(rate_malicious)) - 2 * asin(sqrt(rate_benign))) < 0.2 AS small
FROM ({_DNS_RATES_SQL})
"""

# Keep or drop per task and DNS member.
DNS_PRUNE_DECISIONS_SQL = f"""
SELECT task, "column", rate_benign, rate_malicious,
       CASE WHEN "column" IN ('A', 'dnssec', 'sources') THEN 'drop'
            WHEN "column" = 'MX' OR (task = 'phishing' AND "column" IN ('NS', 'SOA')) THEN 'keep'
            WHEN rate_benign > 0.7 OR rate_malicious > 0.7 THEN 'drop' ELSE 'keep' END AS decision
FROM ({_DNS_RATES_SQL})
"""

# Which class each DNS member occurs in, per task.
DNS_COLUMN_ALIGNMENT_SQL = f"""
SELECT task, "column", CASE WHEN b > 0 AND d > 0 THEN 'both' WHEN b > 0 THEN 'benign_only' ELSE 'malicious_only' END AS side
FROM ({_DNS_RATES_SQL}) WHERE b > 0 OR d > 0
"""
